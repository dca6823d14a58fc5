"""Pearson correlation among order measures, strength bands and a verdict.

All pairs come from one aggregate pass. Each pair uses only rows where both
values are present; r is NULL when it is undefined (under two rows or a
constant column) instead of raising a division error. Equal rows may be given
once with their count.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MEASURES = ("rating", "returned", "discount_pct", "quantity")

# Strength bands on |r|: below 0.2, 0.4 and 0.7, else strong.
BANDS = ((0.2, "negligible"), (0.4, "weak"), (0.7, "moderate"))
STRONG = "strong"


def _pair_stats(df: DataFrame, cols: tuple[str, ...], count: str | None = None) -> DataFrame:
    """Sums of squares and products around the means; ``count`` names a column that says how often a row occurs."""
    aggs = []
    for i, a in enumerate(cols):
        for b in cols[i:]:
            x, y = F.col(a).cast("double"), F.col(b).cast("double")
            n = F.when(x.isNotNull() & y.isNotNull(), F.col(count) if count else F.lit(1)).cast("double")
            # Plain sums of such small numbers are exact, so a constant column has exactly no spread.
            total = lambda v, n=n: F.sum(n * v)
            around = lambda v, w, n=n, total=total: total(v * w) - F.try_divide(total(v) * total(w), F.sum(n))
            aggs += [around(x, y).alias(f"sxy_{a}_{b}"), around(x, x).alias(f"sxx_{a}_{b}"), around(y, y).alias(f"syy_{a}_{b}")]
    return df.agg(*aggs)


def _r(a: str, b: str):
    sxy, sxx, syy = F.col(f"sxy_{a}_{b}"), F.col(f"sxx_{a}_{b}"), F.col(f"syy_{a}_{b}")
    if a == b:
        return F.when(sxx > 0, F.lit(1.0))
    return F.when((sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))


def correlation_matrix(df: DataFrame, cols: tuple[str, ...] = MEASURES, count: str | None = None) -> DataFrame:
    """Long form (col_a, col_b, r) for every ordered pair, diagonal included."""
    stats = _pair_stats(df, cols, count)
    entries = []
    for a in cols:
        for b in cols:
            lo, hi = (a, b) if cols.index(a) <= cols.index(b) else (b, a)
            entries.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                                    _r(lo, hi).alias("r")))
    return stats.select(F.inline(F.array(*entries)))


def band(abs_r):
    """Strength band of an unrounded |r|; NULL stays NULL."""
    expr = F.when(abs_r.isNull(), F.lit(None).cast("string"))
    for limit, name in BANDS:
        expr = expr.when(abs_r < F.lit(limit), F.lit(name))
    return expr.otherwise(F.lit(STRONG))


def correlation_bands(df: DataFrame, cols: tuple[str, ...] = MEASURES, count: str | None = None) -> DataFrame:
    """Each unordered pair once (col_a earlier): r to 3 places and its band."""
    stats = _pair_stats(df, cols, count)
    entries = [F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), _r(a, b).alias("r"))
               for a, b in combinations(cols, 2)]
    pairs = stats.select(F.inline(F.array(*entries)))
    return pairs.select("col_a", "col_b", F.round("r", 3).alias("r"),
                        band(F.abs(F.col("r"))).alias("band"))


def correlation_hypothesis(df: DataFrame, a: str = "discount_pct", b: str = "returned",
                           threshold: float = 0.2,
                           expected_sign: int | None = None, count: str | None = None) -> DataFrame:
    """'Busted' if |r(a, b)| is under the threshold, else 'Supported'.

    The sign is ignored unless ``expected_sign`` (+1 or -1) is given, in
    which case an r of the other sign is also 'Busted'.
    """
    pair = (a, b) if a <= b else (b, a)
    r = _pair_stats(df, pair, count).select(_r(pair[0], pair[1]).alias("r"))
    weak = F.abs(F.col("r")) < F.lit(threshold)
    if expected_sign is not None:
        weak = weak | (F.signum(F.col("r")) != F.lit(float(expected_sign)))
    verdict = (F.when(F.col("r").isNull(), F.lit(None).cast("string"))
               .when(weak, F.lit("Busted")).otherwise(F.lit("Supported")))
    return r.select("r", verdict.alias("verdict"))
