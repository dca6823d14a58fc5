"""Near-duplicate documents by SimHash fingerprints.

A text's fingerprint is 64 bits, each the majority vote of its word shingles'
hashes, so texts that share most shingles differ in few bits. Documents whose
fingerprints differ in at most two bits are linked, and every document gets
the smallest ``doc_id`` it can reach over links.

Close fingerprints are found by the pigeonhole principle: of five blocks of
bits, two fingerprints that differ in two bits agree on at least three. They
are joined on each choice of three blocks and then compared bit by bit.

Null texts count as empty; texts without words have fingerprint zero. Rows
with a null ``doc_id`` take part but never give their id to a component, unless
it holds nothing else. Repeated rows give repeated result rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from orderlens.session import materialize

MAX_BITS = 2
BLOCKS = 5
# Blocks shared by more fingerprints than this are linked without listing pairs.
CROWD = 32


def fingerprint(text: str | None, width: int = 3, seed: int = 42) -> int:
    """64-bit SimHash of a text's ``width``-word shingles, repeats included.

    ASCII letters are lower-cased; words are separated by ASCII white space.
    A text with fewer words is one shingle; one without words gives 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) < width:
        return xxh64_intdigest(b" ".join(words), seed)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
    hashes = np.array([xxh64_intdigest(s, seed) for s in shingles], dtype=">u8")
    votes = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 4096):
        part = hashes[start:start + 4096].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(hashes)).tobytes(), "big")


def fingerprint_column(text: Column, width: int = 3) -> Column:
    """``fingerprint`` of a string column, as a signed 64-bit integer."""

    @F.pandas_udf("long")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            values = np.array([fingerprint(t, width) for t in texts], dtype=np.uint64)
            yield pd.Series(values.view(np.int64))

    return run(text)


def _block_keys() -> Column:
    """One (choice, bits) key for each choice of blocks that close pairs may agree on."""
    edges = [64 * i // BLOCKS for i in range(BLOCKS + 1)]
    masks = [((1 << hi) - 1) ^ ((1 << lo) - 1) for lo, hi in zip(edges, edges[1:])]
    keys = []
    for choice, chosen in enumerate(combinations(masks, BLOCKS - MAX_BITS)):
        mask = sum(chosen)
        signed = mask - (1 << 64) if mask >> 63 else mask
        keys.append(F.struct(F.lit(choice).alias("choice"),
                             F.col("fp").bitwiseAND(F.lit(signed).cast("long")).alias("bits")))
    return F.inline(F.array(*keys))


def _one_bit_neighbours() -> Column:
    """The fingerprint itself and all that differ from it in one bit."""
    flips = [F.lit(0).cast("long")] + [F.lit((1 << b) - (1 << 64) if b == 63 else 1 << b).cast("long")
                                      for b in range(64)]
    return F.explode(F.array(*[F.col("fp").bitwiseXOR(f) for f in flips]))


def close_pairs(prints: DataFrame) -> DataFrame:
    """Links (a, b), a < b, that connect all distinct ``fp`` within two bits.

    Blocks shared by few fingerprints are joined and each pair is verified. In
    a crowded block the number of pairs would grow with its square. Two
    fingerprints two bits apart have a common neighbour one bit from both, and
    all that share a neighbour are within two bits of each other; so there each
    is linked to the smallest one sharing a neighbour. That lists fewer pairs,
    but connects exactly the same fingerprints.
    """
    keyed = prints.select("fp", _block_keys())
    shared = keyed.groupBy("choice", "bits").agg(F.count("*").alias("n")).filter("n > 1")
    members = materialize(keyed.join(shared, ["choice", "bits"]), name="simhash-blocks")
    few = members.filter(F.col("n") <= CROWD)
    pairs = (few.select("choice", "bits", F.col("fp").alias("a"))
             .join(few.select("choice", "bits", F.col("fp").alias("b")), ["choice", "bits"])
             .filter("a < b").filter(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS)
             .select("a", "b"))
    crowded = members.filter(F.col("n") > CROWD).select("fp").distinct()
    spread = crowded.select("fp", _one_bit_neighbours().alias("near"))
    hubs = spread.groupBy("near").agg(F.min("fp").alias("a"), F.max("fp").alias("z")).filter("a < z")
    stars = spread.join(hubs, "near").filter("fp > a").select("a", F.col("fp").alias("b"))
    return pairs.union(stars).distinct()


def connect(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b): the smallest node it reaches.

    Alternating star contraction: each node's neighbours are re-linked to the
    smallest of them, larger neighbours first and smaller ones next, until
    every link points to a root. The number of rounds grows with the logarithm
    of the longest chain, and no round has more links than the last.
    """
    links = materialize(links, name="links")
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        large = (both.filter("b > a").join(least, "a").select(F.col("root").alias("a"), "b").distinct())
        least = large.groupBy("b").agg(F.min("a").alias("root"), F.count("*").alias("n"))
        small = materialize(
            large.join(least, "b").select(
                F.col("root").alias("a"),
                F.when(F.col("a") == F.col("root"), F.col("b")).otherwise(F.col("a")).alias("b"))
            .distinct(), name="links")
        roots = small.select("a").distinct()
        if small.join(roots.withColumnRenamed("a", "b"), "b", "left_semi").isEmpty() \
                and small.groupBy("b").count().filter("count > 1").isEmpty():
            return small.select(F.col("b").alias("node"), F.col("a").alias("root")).union(
                roots.select(F.col("a").alias("node"), F.col("a").alias("root")))
        links = small


def components(rows: DataFrame) -> DataFrame:
    """``rows`` (doc_id, fp, ...) with ``root``, one fingerprint that names the
    component, and ``component_id``, the smallest doc_id reachable.

    Equal fingerprints are first reduced to one, so a text copied a million
    times costs no more than one in the search for links.
    """
    prints = materialize(rows.groupBy("fp").agg(F.min("doc_id").alias("least_id")), name="fingerprints")
    roots = connect(close_pairs(prints.select("fp")))
    linked = materialize(
        prints.join(roots.withColumnRenamed("node", "fp"), "fp", "left")
        .select("fp", "least_id", F.coalesce("root", "fp").alias("root")), name="fingerprint-roots")
    ids = linked.groupBy("root").agg(F.min("least_id").alias("component_id"))
    # Stored, so that the join below sits on plain shuffles, which Spark can split at a hot fingerprint.
    named = materialize(linked.join(ids, "root").select("fp", "root", "component_id"),
                        name="fingerprint-components")
    return rows.join(named, "fp")


def near_duplicates(docs: DataFrame, width: int = 3) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits) and component_id."""
    rows = materialize(docs.select("doc_id", fingerprint_column(F.col("text"), width).alias("fp")),
                       name="document-fingerprints")
    return components(rows).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_each(docs: DataFrame, width: int = 3) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: one document of each component.

    The document with the smallest doc_id stays (one without id only where the
    component has no other); of several rows with that id, the first by
    content, and of rows repeated whole, one.
    """
    columns = [F.col(f"`{c}`") for c in docs.columns]
    # 96 bits of hash name a row by its content, whatever partition it is read in.
    content = F.struct(F.xxhash64(*columns), F.hash(*columns)).alias("content")
    rows = materialize(docs.select("doc_id", content, fingerprint_column(F.col("text"), width).alias("fp")),
                       name="document-fingerprints")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "content")
    best = components(rows).groupBy("root").agg(F.min(order)["content"].alias("content"))
    row = docs.select(content, F.struct(*columns).alias("row"))
    return row.join(best, "content").dropDuplicates(["content"]).select("row.*")
