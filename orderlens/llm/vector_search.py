"""Exact top-k search by inner product, one term at a time.

Vectors are turned into integers, so that scores are exact. Each dimension is
a term with a postings list: the vectors that have weight there. A query row
adds its weight times the postings of each of its terms to a dense array of
scores, from which the best are selected. Queries go to all vectors in blocks of
bounded size. The vectors stay where they are stored: each task keeps its best
for every query of the block, and only those are shuffled and merged.

Vectors that are null, hold a null or non-finite component or have no id take
no part. An empty vector scores 0. Shorter vectors count as zero where longer
ones go on. A repeated row is a candidate of its own, also for its twin.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.session import materialize

# As many queries are sent to all tasks at once.
QUERY_ROWS = 8_192


def as_integers(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """vec_id and ``terms``, the floor of each component times ``scale``, of usable vectors."""
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return (vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("x"))
            .filter(F.col("vec_id").isNotNull() & F.col("x").isNotNull() & ~F.exists("x", odd))
            .select("vec_id", F.transform("x", lambda x: F.floor(x * scale).cast("long")).alias("terms")))


def _matrix(rows: pd.Series) -> np.ndarray:
    """Term by vector; shorter vectors are filled up with zeros."""
    width = max(map(len, rows), default=0)
    out = np.zeros((len(rows), width), dtype=np.int64)
    for i, row in enumerate(rows):
        out[i, :len(row)] = row
    return np.ascontiguousarray(out.T)


def best_in_block(queries: pd.DataFrame, candidates: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best candidates of each query, ties to the smaller vec_id."""
    candidates = candidates.sort_values("vec_id", kind="stable")
    ids, rows = candidates["vec_id"].to_numpy(), candidates["row"].to_numpy()
    weights = _matrix(candidates["terms"])
    postings = []
    for term in weights:
        at = np.flatnonzero(term)
        # A list that names most vectors is faster to add in whole.
        postings.append((slice(None), term) if 2 * len(at) > len(term) else (at, term[at]))
    place = pd.Series(np.arange(len(rows)), index=rows)
    out = []
    for query_row, query_id, terms in zip(queries["row"], queries["vec_id"], queries["terms"]):
        scores = np.zeros(len(ids), dtype=np.int64)
        for (at, values), weight in zip(postings, terms):
            if weight:
                scores[at] += weight * values
        others = np.ones(len(ids), dtype=bool)
        if query_row in place.index:
            others[place[query_row]] = False
        found = np.flatnonzero(others)
        if len(found) > k:
            least = np.partition(scores[found], len(found) - k)[len(found) - k]
            found = found[scores[found] >= least]
        found = found[np.argsort(-scores[found], kind="stable")][:k]
        out.append(pd.DataFrame({"query_row": query_row, "query_id": query_id,
                                 "vec_id": ids[found], "score": scores[found]}))
    return pd.concat(out) if out else pd.DataFrame(
        {"query_row": [], "query_id": [], "vec_id": [], "score": []}, dtype="int64")


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, query_rows: int = QUERY_ROWS) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the ``k`` best other rows.

    ``vectors`` has vec_id and ``terms`` (see ``as_integers``); ``is_query``
    picks the query rows by vec_id. Each pass over the vectors takes about
    ``query_rows`` queries.
    """
    rows = materialize(vectors.withColumn("row", F.monotonically_increasing_id()), name="search-vectors")
    context = rows.sparkSession.sparkContext
    queries = rows.filter(is_query)
    passes = -(-queries.count() // query_rows) or 1
    found = None
    for at in range(passes):
        block = context.broadcast(queries.filter(F.pmod(F.xxhash64("row"), F.lit(passes)) == at).toPandas())

        def run(batches: Iterator[pd.DataFrame], block=block) -> Iterator[pd.DataFrame]:
            best = None
            for batch in batches:
                more = best_in_block(block.value, batch, k)
                best = more if best is None else (
                    pd.concat((best, more)).sort_values(["score", "vec_id"], ascending=[False, True], kind="stable")
                    .groupby("query_row", sort=False).head(k))
            if best is not None:
                yield best

        matches = materialize(rows.mapInPandas(run, "query_row long, query_id long, vec_id long, score long"), name="search-matches")
        block.unpersist()
        found = matches if found is None else found.unionByName(matches)
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
