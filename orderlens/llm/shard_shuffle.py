"""A uniform shuffle of all rows into shards of exact size.

How many rows go from each partition to each shard is drawn first, as a matrix
with fixed row and column sums (a multivariate hypergeometric draw per
partition), which is how a uniform shuffle would spread them. Each partition
is then put in random order and cut by its row of the matrix, the pieces are
exchanged, and each shard is put in random order again.

Shard sizes differ by one row at most, whatever the rows hold: null texts,
repeated rows and hot keys are rows like any other. An empty table gives no rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from random import Random

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.session import materialize

# A shard's second permutation is made in groups of about this many rows.
GROUP_ROWS = 5_000


def draw_overlap(rng: Random, total: int, good: int, draws: int) -> int:
    """How many of ``good`` marked rows are among ``draws`` of ``total`` rows.

    Inverts the hypergeometric distribution from its mode outwards, so the
    work grows with its spread, not with the number of rows.
    """
    low, high = max(0, draws - (total - good)), min(good, draws)
    mode = min(high, max(low, (draws + 1) * (good + 1) // (total + 2)))
    choose = lambda n, k: math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
    p_mode = math.exp(choose(good, mode) + choose(total - good, draws - mode) - choose(total, draws))
    left = rng.random() - p_mode
    down, up, p_down, p_up = mode, mode, p_mode, p_mode
    while left > 0 and (down > low or up < high):
        if up < high:
            p_up *= (good - up) * (draws - up) / ((up + 1) * (total - good - draws + up + 1))
            up += 1
            left -= p_up
            if left <= 0:
                return up
        if down > low:
            p_down *= down * (total - good - draws + down) / ((good - down + 1) * (draws - down + 1))
            down -= 1
            left -= p_down
            if left <= 0:
                return down
    return mode


def draw_matrix(rng: Random, rows: Sequence[int], shards: Sequence[int]) -> list[list[int]]:
    """Rows that go from each partition to each shard; sums are ``rows`` and ``shards``."""
    free = list(shards)
    matrix = []
    for draws in rows:
        total, line = sum(free), []
        for room in free:
            line.append(draw_overlap(rng, total, room, draws))
            total, draws = total - room, draws - line[-1]
        free = [room - n for room, n in zip(free, line)]
        matrix.append(line)
    return matrix


def shuffle_into_shards(docs: DataFrame, shards: int = 16, seed: int = 1) -> DataFrame:
    """``docs`` with ``shard`` and ``slot``, its place there, counted from 0.

    Columns of ``docs`` that already have these names are replaced.
    """
    spark = docs.sparkSession
    columns = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("shard", "slot")]
    rows = materialize(
        docs.select(F.struct(*columns).alias("row"), F.rand(seed).alias("draw"))
        .sortWithinPartitions("draw")
        .select("row", F.monotonically_increasing_id().alias("at")), name="shuffle-rows")
    part = F.shiftright("at", 33)
    parts = sorted((r["part"], r["n"]) for r in
                   rows.groupBy(part.alias("part")).agg(F.count("*").alias("n")).collect())
    total = sum(n for _, n in parts)
    sizes = [total // shards + (s < total % shards) for s in range(shards)]
    matrix = draw_matrix(Random(seed), [n for _, n in parts], sizes)
    cuts = [(p, [sum(line[:s + 1]) for s in range(shards)]) for (p, _), line in zip(parts, matrix)]
    # One short row per input partition, so it is small enough to send to every task.
    cuts = F.broadcast(spark.createDataFrame(cuts, "part long, cuts array<long>"))
    within = F.col("at").bitwiseAND(F.lit((1 << 33) - 1))
    groups = max(1, -(-total // (shards * GROUP_ROWS)))

    def dealt(table: DataFrame) -> DataFrame:
        order = F.xxhash64("at", F.lit(seed))
        return (table.withColumn("part", part).join(cuts, "part")
                .withColumn("shard", F.size(F.filter("cuts", lambda c: c <= within)))
                .withColumn("order", order)
                .withColumn("group", F.pmod(order, F.lit(groups)).cast("int")).drop("part", "cuts"))

    counts = dealt(rows.select("at")).groupBy("shard", "group").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select("shard", "group", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    inside = Window.partitionBy("shard", "group").orderBy("order", "at")
    return (dealt(rows).join(first, ["shard", "group"])
            .withColumn("slot", F.col("first") + F.row_number().over(inside) - 1)
            .select("row.*", "shard", "slot"))
