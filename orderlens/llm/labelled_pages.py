"""Labelled web pages for training the main-text classifier.

The pages are made up. Each comes with the texts of the blocks that belong to
its article; all its other blocks do not.
"""

LABELLED_PAGES = (
    ("""<header class="site"><h1>Harbour Daily</h1><p>All the news from the quay</p></header>
        <nav><ul><li><a href="/a">Home</a></li><li><a href="/b">Weather</a></li></ul></nav>
        <article><h1>New ferry starts in May</h1>
        <p>The town has bought a second ferry, which will cross the bay every hour from May on.</p>
        <p>Yes.</p><p>Tickets cost two coins, and <a href="/c">children</a> travel for free.</p>
        <div class="comments"><p>I have waited years for this boat, thank you very much!</p></div></article>
        <footer>Harbour Daily, all rights reserved. <a href="/i">Imprint</a></footer>""",
     {"New ferry starts in May",
      "The town has bought a second ferry, which will cross the bay every hour from May on.",
      "Yes.", "Tickets cost two coins, and children travel for free."}),
    ("""<div class="cookie-notice"><p>We use cookies to make this site better for all our readers.</p></div>
        <div class="menu"><a href="/1">Soups</a><a href="/2">Cakes</a></div>
        <div class="text"><h2>Plum cake</h2>
        <p>Stone the plums, halve them and lay them close together on the dough before baking it.</p>
        <p>Bake the cake for forty minutes at a medium heat and let it cool on a rack for an hour.</p></div>
        <div class="sidebar"><p>Our cook writes about plums, pears and all that grows in the garden.</p></div>
        <form><p>Enter your address to get our letter</p></form>""",
     {"Plum cake",
      "Stone the plums, halve them and lay them close together on the dough before baking it.",
      "Bake the cake for forty minutes at a medium heat and let it cool on a rack for an hour."}),
    ("""<nav><a href="/x">Up</a></nav><div class="ad">Buy two lamps and pay for only one of them this week.</div>
        <main><h1>Owls</h1><p>Owls hunt at night.</p><ul><li>They hear well.</li><li>They fly silently.</li></ul>
        <aside><p>Read more about night birds in the large book of birds by our own staff.</p></aside>
        <p>See also <a href="/y">bats and other hunters</a></p></main><footer>Write to us</footer>""",
     {"Owls", "Owls hunt at night.", "They hear well.", "They fly silently.",
      "See also bats and other hunters"}),
    ("""<p><a href="/1">Older</a> <a href="/2">Newer</a> <a href="/3">Archive</a></p>
        <p>We walked along the river until the path ended at a gate, and there we had to turn round.</p>
        <p>On the way back it rained, so we sat under the bridge and ate what was left of the bread.</p>
        <p><a href="/4">Print</a> <a href="/5">Send this page to a friend of yours</a></p><p>Page 3</p>""",
     {"We walked along the river until the path ended at a gate, and there we had to turn round.",
      "On the way back it rained, so we sat under the bridge and ate what was left of the bread."}),
    ("""<div class="ad">Sale.</div><div class="ad">All coats, hats and gloves are half price until the end of the month.</div>
        <article><h1>Stop.</h1><p>It snowed.</p><p>The road was closed.</p><p>Why?</p>
        <p>Nobody in the village knew how long the snow would last or where the plough had gone.</p><p>We waited.</p>
        <p><a href="/m">The map of closed roads</a></p><p>Then, at noon, we heard an engine.</p><p>It was the plough!</p>
        <p>Its driver had slept in the valley, because the pass had been closed since the evening before, and had
        started again as soon as there was light enough to see the poles along the road.</p><p>The end.</p></article>
        <aside>Weather: snow</aside><footer>Made in the hills. Printed on paper from the mill next door.</footer>""",
     {"Stop.", "It snowed.", "The road was closed.", "Why?",
      "Nobody in the village knew how long the snow would last or where the plough had gone.", "We waited.",
      "The map of closed roads", "Then, at noon, we heard an engine.", "It was the plough!",
      "Its driver had slept in the valley, because the pass had been closed since the evening before, and had "
      "started again as soon as there was light enough to see the poles along the road.", "The end."}),
    ("""<nav>Start</nav><article><p>Ink.</p><p>Soot, glue and water make a good black ink.</p><p>Stir it.</p>
        <p>Let it stand.</p><div class="notice">This page moves to a new address soon.</div><p>Write!</p>
        <div class="comments"><p>Works.</p><p>Mine was far too thin, so I added more soot on the second day.</p>
        <p>Thanks</p></div><p>Keep the rest in a jar.</p></article><footer>Bye</footer>""",
     {"Ink.", "Soot, glue and water make a good black ink.", "Stir it.", "Let it stand.", "Write!",
      "Keep the rest in a jar."}),
    ("""<div id="top">Green Valley Walks</div><div><a href="/1">Maps</a> <a href="/2">Huts</a></div>
        <div class="body"><h1>Round the lake</h1><p>By a walker</p>
        <p>The path round the lake takes four hours and has no steep parts, so children can come along.</p>
        <h2>What to take</h2><ul><li>Water</li><li>Bread and cheese</li><li>A hat</li><li><a href="/m">A map</a></li>
        <li>Good shoes, since the stones are wet</li></ul><p>That is all.</p>
        <p>Start at the church, cross the bridge and keep the water on your left until you reach the old boat house.</p>
        <p>Rest there.</p><p>Then go on.</p></div>
        <div><a href="/3">Next walk</a></div><div>Printed in the valley</div><div>Version 4</div>""",
     {"Round the lake", "By a walker",
      "The path round the lake takes four hours and has no steep parts, so children can come along.",
      "What to take", "Water", "Bread and cheese", "A hat", "A map", "Good shoes, since the stones are wet",
      "That is all.",
      "Start at the church, cross the bridge and keep the water on your left until you reach the old boat house.",
      "Rest there.", "Then go on."}),
    ("""<div>The Evening Reader</div><div>New stories</div>
        <div><ul><li><a href="/1">New</a></li><li><a href="/2">Old</a></li></ul></div>
        <div><div><h1>The key</h1></div><div><p>"Who is there?"</p><p>"Me."</p><p>"And who is that?"</p>
        <p>Nobody answered, and for a while there was only the rain on the roof and the clock in the hall.</p>
        <p>"I have lost my key," said the voice at last.</p><p>She laughed.</p><p>"Again?"</p><p>"Again."</p>
        <p>So she went down the stairs with the lamp in her hand and opened the door, as she did every Friday.</p>
        <p>He came in.</p><p>The end</p></div></div>
        <div>Write to the reader</div><div><a href="/5">Imprint</a></div><div>Free to read</div>""",
     {"The key", '"Who is there?"', '"Me."', '"And who is that?"',
      "Nobody answered, and for a while there was only the rain on the roof and the clock in the hall.",
      '"I have lost my key," said the voice at last.', "She laughed.", '"Again?"', '"Again."',
      "So she went down the stairs with the lamp in her hand and opened the door, as she did every Friday.",
      "He came in.", "The end"}),
    ("""<div>Tea shop</div><div><a href="/1">Tea</a><a href="/2">Cups</a></div>
        <div><h2>How to make tea</h2><p>Boil fresh water.</p><p>Warm the pot.</p>
        <p>Put in one spoon of leaves for each cup, pour on the water.</p><p>Wait four minutes.</p><p>Pour.</p></div>
        <div class="related"><p>Coffee needs water that is a little cooler than the water which you use for tea.</p></div>
        <div>Closed on Sunday</div>""",
     {"How to make tea", "Boil fresh water.", "Warm the pot.",
      "Put in one spoon of leaves for each cup, pour on the water.", "Wait four minutes.", "Pour."}),
    ("""<h1>Snow</h1><p>It has snowed since the morning, and the bus to the upper village does not run today.</p>
        <p>Stay at home.</p>""",
     {"Snow", "It has snowed since the morning, and the bus to the upper village does not run today.",
      "Stay at home."}),
    ("""<p>Dear all,</p><p>the meeting is moved to Monday, because the hall is being painted until the end of the week.</p>
        <p>Bring chairs.</p><p>Yours, Ada</p>""",
     {"Dear all,", "the meeting is moved to Monday, because the hall is being painted until the end of the week.",
      "Bring chairs.", "Yours, Ada"}),
    ("""<p>The library is closed.</p>""", {"The library is closed."}),
    ("""<div><a href="/1">Home</a> <a href="/2">Garden</a></div>
        <div><div>Beans</div><div>Sow beans in May, when the soil is warm, and give each plant a pole of two metres.</div>
        <div>Water them.</div><div>See <a href="/b">our list of beans</a></div><div>Pick often.</div>
        <div>The more you pick the more will grow, until the first cold night of autumn ends it all.</div>
        <div>Enjoy!</div></div><div><a href="/3">Contact</a></div>""",
     {"Beans", "Sow beans in May, when the soil is warm, and give each plant a pole of two metres.", "Water them.",
      "See our list of beans", "Pick often.",
      "The more you pick the more will grow, until the first cold night of autumn ends it all.", "Enjoy!"}),
    ("""<div>Hill Farm</div><div><a href="/1">Eggs</a> <a href="/2">Milk</a></div>
        <div><div><h2>Spring</h2><p>The lambs are born in March, and we sleep in the barn to be near them at night.</p></div>
        <div><p>It is cold.</p><p>We drink tea.</p></div>
        <div><h2>Summer</h2><p>We cut the hay.</p><p>All hands are needed when a storm comes up behind the hill.</p></div>
        <div><p><a href="/h">How hay is made</a></p><p>Swallows fly low.</p></div>
        <div><h2>Autumn</h2><p>The sheep come down from the high meadows, and the whole village meets them on the road.</p>
        <p>There is music.</p></div></div>
        <div><p>Hill Farm</p><p>Open on Saturday</p></div><div><a href="/3">Way here</a></div>""",
     {"Spring", "The lambs are born in March, and we sleep in the barn to be near them at night.", "It is cold.",
      "We drink tea.", "Summer", "We cut the hay.", "All hands are needed when a storm comes up behind the hill.",
      "How hay is made", "Swallows fly low.", "Autumn",
      "The sheep come down from the high meadows, and the whole village meets them on the road.", "There is music."}),
    ("""<p><a href="/1">Start</a></p><p><a href="/2">All letters</a></p><h1>A letter</h1><p>Dear Tom,</p>
        <p>I am well.</p><p>The sea is calm.</p><p>We eat fish.</p><p><a href="/f">A picture of the fish</a></p>
        <p>Do you still have the dog?</p><p>Write soon.</p><p>Your Ann</p>
        <p><a href="/3">Next letter</a></p><p><a href="/4">Imprint</a></p>""",
     {"A letter", "Dear Tom,", "I am well.", "The sea is calm.", "We eat fish.", "A picture of the fish",
      "Do you still have the dog?", "Write soon.", "Your Ann"}),
    ("""<footer>Town paper</footer><div><a href="/1">Sport</a> <a href="/2">Music</a></div>
        <div><h1>New bells</h1></div><div>The church has new bells, and on Sunday the town will hear them for the first time.</div>
        <div><p>They were cast in the north and came by ship, since no lorry could carry the largest of them.</p>
        <p>It weighs four tons.</p><p>Its name is Anna.</p><h2>The old bells</h2><p>They were sold.</p>
        <p>A museum has bought the smallest, which is three hundred years old and has a crack from top to bottom.</p>
        <p>Entry is free.</p></div><footer>Town paper</footer><div><a href="/3">Imprint</a></div>""",
     {"New bells", "The church has new bells, and on Sunday the town will hear them for the first time.",
      "They were cast in the north and came by ship, since no lorry could carry the largest of them.",
      "It weighs four tons.", "Its name is Anna.", "The old bells", "They were sold.",
      "A museum has bought the smallest, which is three hundred years old and has a crack from top to bottom.",
      "Entry is free."}),
    ("""<p><a href="/1">Forest school</a></p><p><a href="/2">Courses and teachers</a></p>
        <p>Three trees grow in every wood of this county, and each of them is easy to know by its leaves.</p>
        <ul><li><a href="/o">Oak</a></li><li><a href="/e">Elm</a></li><li><a href="/a">Ash</a></li></ul>
        <p>Look.</p><p><a href="/l">Leaves</a></p><p>Learn.</p>
        <p>In winter you can tell them by their buds, which are brown, red and black in the order given above.</p>
        <p><a href="/3">More about our school in the forest</a></p><p><a href="/4">Write to the teachers of the school</a></p>
        <p><a href="/5">Imprint</a></p>""",
     {"Three trees grow in every wood of this county, and each of them is easy to know by its leaves.",
      "Oak", "Elm", "Ash", "Look.", "Leaves", "Learn.",
      "In winter you can tell them by their buds, which are brown, red and black in the order given above."}),
    ("""<div class="promo"><p>New!</p><p>Now you can read our paper on the train, in the bath and wherever else you like.</p>
        <p>Try it.</p><p>The first month is free, and after that it costs no more than a cup of coffee a week.</p></div>
        <div><a href="/1">Home</a></div><div><h1>The lost dog</h1></div>
        <div>A dog that ran away in spring has come home by itself, thin and tired but in good health.</div>
        <div>It barked.</div>
        <div><p>It had been seen at the harbour, at the market and once on the roof of the school, but nobody caught it.</p>
        <p>Its name is Max.</p><p>On Friday it sat at the door as if it had never been away, and asked for its dinner.</p>
        <p>It got two.</p><p>The family thinks that it followed a circus, because it can now walk on its hind legs.</p></div>
        <div><h2>What the vet says</h2></div><div>Max should rest for a week, eat little but often, and stay away from any circus.</div>
        <footer>Town paper</footer><div><a href="/2">Imprint</a></div>
        <div class="sidebar"><p>Most read</p><p>A cat that can open doors has moved into the town hall and will not leave.</p></div>""",
     {"The lost dog", "A dog that ran away in spring has come home by itself, thin and tired but in good health.",
      "It barked.",
      "It had been seen at the harbour, at the market and once on the roof of the school, but nobody caught it.",
      "Its name is Max.", "On Friday it sat at the door as if it had never been away, and asked for its dinner.",
      "It got two.", "The family thinks that it followed a circus, because it can now walk on its hind legs.",
      "What the vet says", "Max should rest for a week, eat little but often, and stay away from any circus."}),
    ("""<header><h1>Lake Post</h1><p>The only paper on the lake that is printed on a boat and brought to you by boat.</p></header>
        <aside><h3>Sail</h3><p>Our sailing school takes new pupils from the first of May until the lake freezes over.</p>
        <h3>Row</h3><p>Rowing boats can be had by the hour at the pier, and dogs may come along without a ticket.</p></aside>
        <article><p>The pier is being mended.</p></article>
        <div class="related"><h3>Piers</h3><p>Why every pier on this lake is longer than the one that was built before it.</p>
        <h3>Ice</h3><p>How thick the ice must be before you may walk, ride or drive across the lake in winter.</p></div>
        <footer><h1>Lake Post</h1><p>All texts belong to those who wrote them, and all boats belong to the sailing school.</p></footer>""",
     {"The pier is being mended."}),
    ("""<footer>Sea stories</footer><div><a href="/1">Home</a></div><div><h1>The light</h1></div>
        <div>For forty years one man kept the light on the rock, and he never missed a single night.</div>
        <div><p>Every evening he climbed the two hundred steps with a can of oil in each hand, filled the lamp, wiped
        the glass and wound up the clockwork that turned the great lens. Then he sat down with a book and a pot of
        tea, and every hour he wrote the wind, the waves and the passing ships into a list that nobody ever read.</p>
        <p>He liked it.</p><p>When the storm of that long winter broke the door and put out the fire in his kitchen, he
        burned his table and both of his chairs, one after the other, so that his hands stayed warm enough to light
        the lamp again.</p><p>It burned.</p></div>
        <div><h2>Today</h2></div><div>Now a machine lights the lamp, and the man grows roses in a garden from which he can see it.</div>
        <footer>Sea stories</footer><div><a href="/2">Imprint</a></div>""",
     {"The light", "For forty years one man kept the light on the rock, and he never missed a single night.",
      "Every evening he climbed the two hundred steps with a can of oil in each hand, filled the lamp, wiped "
      "the glass and wound up the clockwork that turned the great lens. Then he sat down with a book and a pot of "
      "tea, and every hour he wrote the wind, the waves and the passing ships into a list that nobody ever read.",
      "He liked it.", "When the storm of that long winter broke the door and put out the fire in his kitchen, he "
      "burned his table and both of his chairs, one after the other, so that his hands stayed warm enough to light "
      "the lamp again.", "It burned.", "Today",
      "Now a machine lights the lamp, and the man grows roses in a garden from which he can see it."}),
)
