"""The main text of web pages, from flat text blocks.

A page is cut into blocks at its block-level tags. Each block is described by
its words, the share of them inside links, the same figures of the blocks
before and after it, whether the article has text on either side of it, and the
containers around it. On pages without an article element, the innermost
container with all longer running text takes its place. A decision tree trained on
a small table of labelled blocks picks those that belong to the article.

Containers such as forms and sidebars are marked as standing beside the
article, by their element or by whole words of their names. Where a name may
also be a topic, as "related-work" or "menu", the links and length of the text
decide. A container that wraps the page's article, or a form with most of the
page's words, is a wrapper, and its mark does not count.

Character references are decoded, and white space inside a block becomes one
space. Null pages count as empty and have an empty text. Repeated rows and rows
without an id come back as they are. Broken markup, such
as missing end tags or pages that break off, is read as far as it goes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from html import unescape
from itertools import accumulate

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.labelled_pages import LABELLED_PAGES

# Elements whose content is never text; one without an end tag lasts to the end of the page.
# A head needs no end tag, and its only text is in elements named here.
RAW = "script|style|noscript|template|svg|iframe|textarea|title"
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<svg(?=[\s/])(?:[^>\"'/]++|\"[^\"]*\"|'[^']*'|/(?!>))*+/>"
    rf"|<({RAW})(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([A-Za-z][A-Za-z0-9:-]*)((?:[^>\"']++|\"[^\"]*\"|'[^']*')*+|[^>]*)>|<[!?/][^>]*>",
    re.S | re.I)
INLINE = frozenset("a abbr b bdi bdo big cite code del dfn em font i ins kbd label mark q s samp "
                   "small span strike strong sub sup time tt u var wbr img".split())
CONTAINERS = frozenset("article main section div nav header footer aside form ul ol dl table menu "
                       "figure blockquote details dialog fieldset button select".split())
ARTICLE = frozenset(("article", "main"))
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Containers that are part of the text around them.
WITHIN_TEXT = frozenset("ul ol dl table figure blockquote details".split())
ASIDE = frozenset("nav header footer aside form menu dialog fieldset button select".split())
# Words in class, id and role attributes that name what is not part of an article, alone or with words of layout.
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertisements advertising banner breadcrumb breadcrumbs comment comments "
    "consent contentinfo cookie cookies disqus footer header menu modal nav navbar navigation newsletter notice "
    "pagination popup promo promos related replies reply share sharing sidebar social sponsor sponsored sponsors "
    "subscribe tags toolbar widget widgets".split())
LAYOUT_WORDS = frozenset(
    "area article articles bar block body bottom box button buttons card cards column container content desktop fixed "
    "floating form global group icons inner item items left link links list main mobile outer overlay page panel post "
    "posts primary rail reader readers region right row secondary section signup site slot small sticky stories story "
    "thread top unit user users wrap wrapper".split())
# These name a part of the page even next to other words, and the following may also be what a passage is about.
CLEAR_WORDS = frozenset("advertisement advertising breadcrumb breadcrumbs comments disqus navbar newsletter pagination sidebar".split())
TOPICS = frozenset("banner header menu notice promo share sharing social tags".split())
# What a name says about the layout around such a part, as in "has-sidebar" and "sidebar-open".
MODIFIERS = frozenset("has have no not with without hide show".split())
STATES = frozenset("layout open closed enabled disabled".split())
NAMING = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
# Running text has no larger share of its words inside links.
MOST_LINKED = 0.3

FEATURES = ("words", "link_density", "words_before", "link_density_before",
            "words_after", "link_density_after", "in_article", "in_aside",
            "prose_before", "prose_after", "heading")
Block = tuple[str, float, int, int, int]
# How surely the names of a container say that it stands beside the article.
UNNAMED, IF_LINKED, IF_SHORT, NAMED = range(4)
# A passage with more words and few links is text, whatever its name.
SHORT = 15


@lru_cache(maxsize=10_000)
def name_of_aside(attributes: str) -> int:
    """What the names in a tag's attributes say: ``NAMED``, or a weaker sign that needs the text to agree."""
    sign = UNNAMED
    for kind, *values in NAMING.findall(attributes):
        for name in "".join(values).split():
            words = [word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", name)]
            named = ASIDE_WORDS.intersection(words)
            if not named or MODIFIERS.intersection(words) or STATES.intersection(words):
                continue
            if named.union(words) <= ASIDE_WORDS | LAYOUT_WORDS:
                sign = max(sign, IF_SHORT if named <= TOPICS else NAMED)
            else:
                sign = max(sign, NAMED if kind.lower() == "class" and named & CLEAR_WORDS else IF_LINKED)
    return sign


def _agrees(sign: int, words: int, linked: int) -> bool:
    """Whether a container with these figures stands beside the article, given the sign in its names."""
    return (sign == NAMED or sign > UNNAMED and linked > MOST_LINKED * words
            or sign == IF_SHORT and words <= SHORT)


def _beside_article(tags: list[str], parents: list[int], signs: list[int], own: list[int], links: list[int]) -> list[bool]:
    """Whether each container of a page stands beside its article, by the marks at and above it.

    Marks of containers that turn out to wrap the page are cleared. ``own`` and
    ``links`` have the words and linked words directly in each container; the
    first container is the page.
    """
    words, linked = own.copy(), links.copy()
    for at in range(len(tags) - 1, 0, -1):
        words[parents[at]] += words[at]
        linked[parents[at]] += linked[at]
    marked = [tag in ASIDE or _agrees(sign, n, m) for tag, sign, n, m in zip(tags, signs, words, linked)]
    cleared = [True] + [False] * (len(tags) - 1)

    def clear(at: int) -> None:
        while not cleared[at]:
            marked[at], cleared[at] = False, True
            at = parents[at]

    def inherited() -> list[bool]:
        aside = marked.copy()
        for at in range(1, len(tags)):
            aside[at] = aside[at] or aside[parents[at]]
        return aside

    nested = [False] * len(tags)  # in an article element
    for at in range(1, len(tags)):
        nested[at] = nested[parents[at]] or tags[parents[at]] == "article"
        if tags[at] == "form" and 2 * words[at] > words[0]:
            marked[at] = False
        if tags[at] == "main" and not nested[at]:
            clear(at)
    aside = inherited()
    # An article with more words than all that is outside marked containers is what the page is about.
    largest = max((at for at in range(1, len(tags)) if tags[at] == "article" and not nested[at]),
                  key=words.__getitem__, default=0)
    if aside[largest] and words[largest] > sum(n for n, beside in zip(own, aside) if not beside):
        clear(largest)
        aside = inherited()
    return aside


def _text_container(tags: list[str], parents: list[int], in_article: list[int], aside: list[bool],
                    found: list[tuple[str, float, int, int]]) -> list[bool]:
    """Whether each container is in the innermost one with all longer running text.

    None is if articles have half of that text or more.
    """
    held, running, other = [0] * len(tags), [0] * len(tags), [0] * len(tags)
    for text, density, at, _ in found:
        held[at] += 1
        if density <= MOST_LINKED and not aside[at]:
            running[at] += text.count(" ") + 1
        else:
            other[at] += 1
    if 2 * sum(n for n, article in zip(running, in_article) if article) >= max(1, sum(running)):
        return [False] * len(tags)
    # No block as long as the average one is left outside.
    average = sum(running) / max(1, len(found) - sum(other))
    long = [0] * len(tags)
    for text, density, at, _ in found:
        long[at] += density <= MOST_LINKED and not aside[at] and text.count(" ") + 1 >= average
    for at in range(len(tags) - 1, 0, -1):
        held[parents[at]] += held[at]
        long[parents[at]] += long[at]
        other[parents[at]] += other[at]
    # Containers of a single block, lists and the like are part of the text around them.
    inner = max((at for at in range(1, len(tags)) if long[at] == long[0]
                 and held[at] > 1 and tags[at] not in WITHIN_TEXT), default=0)
    while inner and other[parents[inner]] == other[inner]:
        inner = parents[inner]  # it adds nothing but running text, such as a heading
    inside = [inner == 0]
    for at in range(1, len(tags)):
        inside.append(at == inner or inside[parents[at]])
    return inside


def blocks(html: str | None) -> list[Block]:
    """(text, link density, in an article, in a container beside it, a heading) of each block.

    The third is 2 in an article element and 1 in the container that takes its place.
    """
    found: list[tuple[str, float, int, int]] = []  # text, link density, container, heading
    parts: list[str] = []
    linked = 0
    in_link = False
    heading = 0
    # Containers in the order in which they open; the first is the page itself.
    tags, parents, signs, own, links, in_article = [""], [0], [UNNAMED], [0], [0], [0]
    open_tags = [0]
    places: dict[str, list[int]] = {}  # where in open_tags each tag stands

    def add(text: str) -> None:
        nonlocal linked
        if text:
            text = unescape(text)
            parts.append(text)
            if in_link:
                linked += len(text.split())

    def close_block() -> None:
        nonlocal linked
        words = "".join(parts).split()
        parts.clear()
        if words:
            found.append((" ".join(words), min(1.0, linked / len(words)), open_tags[-1], heading))
            own[open_tags[-1]] += len(words)
            links[open_tags[-1]] += linked
        linked = 0

    last = 0
    page = html or ""
    # A tag that the page breaks off in is no text. Cutting it off also keeps the search for its end from being repeated.
    ended = page.rfind(">") + 1
    if broken := re.compile("<[A-Za-z/!?]").search(page, ended):
        page = page[:broken.start()]
    for token in TOKEN.finditer(page):
        add(page[last:token.start()])
        last = token.end()
        tag = (token[3] or "").lower()
        if tag == "a":
            in_link = not token[2]
        if not tag or tag in INLINE:
            continue
        close_block()
        heading = int(not token[2] and tag in HEADINGS)
        if tag not in CONTAINERS:
            continue
        if token[2]:
            if places.get(tag):
                start = places[tag][-1]
                for at in open_tags[start:]:
                    places[tags[at]].pop()
                del open_tags[start:]
            continue
        tags.append(tag)
        parents.append(open_tags[-1])
        signs.append(name_of_aside(token[4]))
        own.append(0)
        links.append(0)
        places.setdefault(tag, []).append(len(open_tags))
        in_article.append(int(in_article[open_tags[-1]] or tag in ARTICLE))
        open_tags.append(len(tags) - 1)
    add(page[last:])
    close_block()
    aside = _beside_article(tags, parents, signs, own, links)
    in_text = _text_container(tags, parents, in_article, aside, found)
    return [(text, density, 2 * in_article[at] or int(in_text[at]), int(aside[at]), heading)
            for text, density, at, heading in found]


def describe(page: list[Block]) -> list[list[float]]:
    """The features of each block of a page, in the order of ``FEATURES``."""
    own = [(float(block[0].count(" ") + 1), block[1]) for block in page]
    padded = [(0.0, 0.0), *own, (0.0, 0.0)]
    prose = [density <= MOST_LINKED and block[2] > 0 and not block[3] for (_, density), block in zip(own, page)]
    before = list(accumulate(prose, max, initial=False))
    after = list(accumulate(reversed(prose), max, initial=False))[::-1]
    # An article element shows its own ends, so links first or last in it belong to it too.
    return [[*padded[i + 1], *padded[i], *padded[i + 2], float(article > 0), float(aside),
             float(before[i] or article == 2), float(after[i + 1] or article == 2), float(heading)]
            for i, (_, _, article, aside, heading) in enumerate(page)]


Rule = tuple[int, float, "Rule", "Rule"] | bool  # feature, threshold, rule up to it, rule above it; or the answer


def train(spark: SparkSession) -> Rule:
    """A decision tree over the labelled blocks, a table of fixed size."""
    rows = []
    for html, main in LABELLED_PAGES:
        page = blocks(html)
        rows += [(features, float(block[0] in main)) for block, features in zip(page, describe(page))]
    table = spark.createDataFrame(rows, "features array<double>, label double")
    model = DecisionTreeClassifier(maxDepth=5, minInstancesPerNode=3, seed=7).fit(
        table.select(array_to_vector("features").alias("features"), "label").coalesce(1))

    def rule(node: JavaObject) -> Rule:
        if not node.subtreeDepth():
            return node.prediction() == 1
        return node.split().featureIndex(), node.split().threshold(), rule(node.leftChild()), rule(node.rightChild())

    return rule(model._java_obj.rootNode())


def belongs(features: list[float], rule: Rule) -> bool:
    """Whether a block belongs to the article by the trained tree."""
    while not isinstance(rule, bool):
        feature, threshold, below, above = rule
        rule = below if features[feature] <= threshold else above
    return rule


def article(html: str | None, rule: Rule) -> str:
    """The main text of one page."""
    page = blocks(html)
    return " ".join(block[0] for block, features in zip(page, describe(page)) if belongs(features, rule))


def main_text(pages: DataFrame, rule: Rule) -> DataFrame:
    """One row per page: page_id, url and text. Only the page itself passes through Python."""

    @F.arrow_udf("string")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([article(html.as_py(), rule) for html in batch], pa.string())

    return pages.select("page_id", "url", run("html").alias("text"))
