"""Operators over whole tables, against brute force, exact laws or held-out accuracy."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

import corpus_pipeline
from orderlens.llm import jobs, packing, quality_classifier, shard_shuffle, simhash, vector_search
from tests.llm.conftest import PLAIN, by_id


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints: list[int]) -> list[int]:
    """The smallest member of each fingerprint's component, by comparing all pairs."""
    root = {p: p for p in prints}

    def find(p):
        while root[p] != p:
            p = root[p]
        return p

    distinct = sorted(root)
    for i, a in enumerate(distinct):
        for b in distinct[i + 1:]:
            if (a ^ b).bit_count() <= 2:
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return [find(p) for p in prints]


def test_fingerprints_and_components(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "text").collect()
    prints = [plain_fingerprint(r["text"]) for r in docs]
    least = defaultdict(lambda: float("inf"))
    roots = plain_components(prints)
    for row, root in zip(docs, roots):
        least[root] = min(least[root], row["doc_id"])
    found = by_id(jobs.near_duplicate_documents(spark, f"{data_dir}/sf0.001"))
    for row, fp, root in zip(docs, prints, roots):
        assert found[row["doc_id"]] == {"doc_id": row["doc_id"], "fingerprint": f"{fp:016x}",
                                        "component_id": least[root]}


def test_links_in_crowded_blocks(spark):
    """Clusters of hundreds of close fingerprints, chains, and far ones in between."""
    rng = random.Random(11)
    prints = {rng.getrandbits(64) for _ in range(200)}
    for _ in range(3):
        centre = rng.getrandbits(64)
        prints |= {centre ^ sum(1 << b for b in rng.sample(range(64), rng.choice((1, 2, 3, 4)))) for _ in range(300)}
    chain = rng.getrandbits(64)
    for bit in range(0, 60, 2):
        chain ^= 3 << bit
        prints.add(chain)
    prints = sorted(prints)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    rows = spark.createDataFrame([(i, p) for i, p in enumerate(signed)], "doc_id long, fp long")
    found = {r["doc_id"]: r["component_id"] for r in simhash.components(rows).collect()}
    least = {}
    roots = plain_components(prints)
    for i, root in enumerate(roots):
        least.setdefault(root, i)
    assert found == {i: least[root] for i, root in enumerate(roots)}


def test_one_document_of_each_group_stays(documents, no_documents):
    kept = simhash.keep_one_each(documents)
    assert kept.columns == documents.columns
    texts = Counter(r["text"] for r in kept.collect())
    assert texts[PLAIN] == 1
    # Texts without words are near-duplicates of each other.
    assert sum(texts[t] for t in (None, "", " \n\t ")) == 1
    assert kept.filter("text like 'Write to%'").count() == 1
    assert simhash.keep_one_each(no_documents).count() == 0
    assert simhash.near_duplicates(documents).count() == documents.count()


def test_packing_keeps_every_token_and_fits():
    rng = random.Random(2)
    lengths = [rng.choice((0, 1, 7, 100, rng.randrange(1, 1025))) for _ in range(2_000)]
    placed, positions, capacities = packing.pack(lengths, (128, 256, 1024))
    used = Counter()
    spans = defaultdict(list)
    for length, sequence, position in zip(lengths, placed, positions):
        used[sequence] += length
        spans[sequence].append((position, position + length))
    for sequence, capacity in enumerate(capacities):
        assert capacity == min(c for c in (128, 256, 1024) if c >= used[sequence])
        ordered = sorted(spans[sequence])
        assert all(a[1] == b[0] for a, b in zip(ordered, ordered[1:])) and ordered[0][0] == 0
    assert sum(lengths) > 0.97 * sum(capacities)
    assert packing.pack([], (128,)) == ([], [], [])


def cheapest_packing(lengths, capacities) -> float:
    """The least cost over all ways to put the lengths into sequences."""
    best = float("inf")

    def place(at, used, so_far):
        nonlocal best
        if so_far >= best:
            return
        if at == len(lengths):
            best = so_far
            return
        fee = lambda n: packing.cost(min(c for c in capacities if c >= n))
        for i, n in enumerate(used):
            if n + lengths[at] <= max(capacities):
                place(at + 1, [*used[:i], n + lengths[at], *used[i + 1:]], so_far - fee(n) + fee(n + lengths[at]))
        place(at + 1, [*used, lengths[at]], so_far + fee(lengths[at]))

    # Adding to a sequence never makes it cheaper, so costs only grow on the way.
    place(0, [], 0.0)
    return best


def test_packing_is_close_to_the_cheapest():
    rng, capacities = random.Random(6), (2048, 8192, 32768)
    spent, least = 0.0, 0.0
    for _ in range(60):
        lengths = [int(2 ** rng.uniform(7, 15)) for _ in range(7)]
        spent += sum(map(packing.cost, packing.pack(lengths, capacities)[2]))
        least += cheapest_packing(lengths, capacities)
    assert spent < 1.05 * least
    many = [int(2 ** rng.uniform(6, 15)) for _ in range(3_000)]
    placed, _, sealed = packing.pack(many)
    assert all(sealed.count(c) > 20 for c in packing.CAPACITIES)
    alone = {c: sum(map(packing.cost, packing.pack(many, (c,))[2])) for c in packing.CAPACITIES if c >= max(many)}
    assert sum(map(packing.cost, sealed)) < 0.95 * min(alone.values())


def test_documents_are_packed_whole(spark, documents, no_documents):
    docs = documents.select("doc_id", F.length("text").alias("length"), "kept", "text")
    rows = packing.pack_documents(docs, capacities=(512, 2048)).collect()
    assert sum(r["length"] for r in rows) == docs.agg(F.sum("length")).first()[0]
    assert max(r["position"] + r["length"] - r["capacity"] for r in rows) <= 0
    assert {r["doc_id"] for r in rows} == {r["doc_id"] for r in docs.collect()}
    assert packing.pack_documents(no_documents.select("doc_id", F.lit(1).alias("length"))).count() == 0


def test_shards_have_exact_sizes_and_hold_every_row(spark, documents, no_documents):
    many = documents.select("doc_id", "text", "shard").unionAll(
        spark.range(1_000).selectExpr("id + 100", "repeat('x', int(id % 9))", "0")).repartition(7)
    rows = shard_shuffle.shuffle_into_shards(many, shards=16).collect()
    places = defaultdict(list)
    for r in rows:
        places[r["shard"]].append(r["slot"])
    assert sorted(places) == list(range(16))
    assert {len(p) for p in places.values()} <= {len(rows) // 16, len(rows) // 16 + 1}
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    assert Counter(r["text"] for r in rows) == Counter(r["text"] for r in many.collect())
    assert shard_shuffle.shuffle_into_shards(no_documents).count() == 0


def test_communication_matrix_has_the_hypergeometric_law():
    rng = random.Random(1)
    matrix = shard_shuffle.draw_matrix(rng, [5, 0, 9, 2], [4, 4, 4, 4])
    assert [sum(line) for line in matrix] == [5, 0, 9, 2]
    assert [sum(column) for column in zip(*matrix)] == [4, 4, 4, 4]
    seen = Counter(shard_shuffle.draw_overlap(rng, 10, 4, 5) for _ in range(20_000))
    exact = {0: 6, 1: 60, 2: 120, 3: 60, 4: 6}  # of 252 ways to choose 5 of 10
    assert all(abs(seen[k] / 20_000 - ways / 252) < 0.015 for k, ways in exact.items())
    # Far more rows than a loop over them could handle.
    large = shard_shuffle.draw_overlap(rng, 30_000_000_000, 2_000_000_000, 300_000)
    assert abs(large - 20_000) < 1_000


def test_shard_columns(spark, data_dir):
    texts = {r["doc_id"]: r["text"] or "" for r in
             spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").collect()}
    for r in jobs.uniform_shards(spark, f"{data_dir}/sf0.001").collect():
        data = texts[r["doc_id"]].encode()
        assert (r["size"], r["text_crc32"], r["law"]) == (len(data) + 1, zlib.crc32(data), "rows")


def test_nearest_vectors(spark):
    rng = random.Random(4)
    rows = [(i, [rng.choice((0.0, rng.uniform(-1, 1))) for _ in range(6)]) for i in range(300)]
    rows += [(50, rows[50][1]), (301, None), (302, [1.0, None]), (303, [float("nan")]), (304, [float("inf")] * 6),
             (350, []), (305, [0.5, 0.5])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    usable = vector_search.as_integers(vectors)
    whole = [(r["vec_id"], r["terms"]) for r in usable.collect()]
    assert len(whole) == 303
    want = []
    for at, (query, x) in enumerate(whole):
        if query % 50 == 0:
            scores = sorted((-sum(a * b for a, b in zip(x, y)), other)
                            for i, (other, y) in enumerate(whole) if i != at)[:5]
            want += [(query, rank, other, -score) for rank, (score, other) in enumerate(scores, 1)]
    found = vector_search.top_k(usable.repartition(5), F.col("vec_id") % 50 == 0, query_rows=4)
    assert sorted(map(tuple, found.collect())) == sorted(want)
    assert vector_search.top_k(usable.limit(0), F.col("vec_id") % 50 == 0).count() == 0


def test_quality_on_documents_without_a_label(spark, data_dir):
    """Train on half of the labels and compare with the other half."""
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet").limit(4_000)
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    half = F.pmod(F.hash("doc_id"), F.lit(2)) == 0
    model = quality_classifier.co_train(docs, labels.filter(half))
    scored = quality_classifier.score(docs, model).select("row.doc_id", "kept")
    wrong = scored.join(labels.filter(~half), "doc_id").agg(
        F.avg((F.col("kept") != (F.col("quality") == 1)).cast("double"))).first()[0]
    assert wrong < 0.03


def test_quality_without_labels(spark, documents, no_documents, data_dir):
    labels = spark.createDataFrame([(1, 1, 0), (None, 0, 0), (2, None, 0)], "doc_id long, quality int, toxic int")
    assert quality_classifier.co_train(documents, labels) is None
    assert quality_classifier.score(documents, None).filter("kept").count() == documents.count()
    assert quality_classifier.co_train(no_documents, labels) is None


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_pipeline(spark, data_dir, folder):
    docs = spark.read.parquet(f"{data_dir}/{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, f"{data_dir}/{folder}")
        assert kept.columns == docs.columns, name
        assert 0 < kept.count() <= docs.count(), name
    assert corpus_pipeline.run(spark, f"{data_dir}/{folder}").count() > 0


@pytest.mark.parametrize("job", [
    jobs.personal_data_spans, jobs.page_main_text, jobs.quality_scores, jobs.packed_sequences,
    jobs.quality_rule_ledger, jobs.nearest_vectors, jobs.uniform_shards, jobs.token_ids, jobs.secret_spans,
    jobs.near_duplicate_documents])
def test_jobs_take_odd_tables(spark, data_dir, job):
    assert job(spark, f"{data_dir}/odd").count() > 0
