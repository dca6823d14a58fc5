"""Return rates per segment, verdicts, ratios and rankings.

A rate counts orders, not units: 100 x sum(returned) / count of non-NULL
``returned``, rounded half-up to one decimal exactly. Segments with a NULL
key are left out. Every verdict and ranking reads the *rounded* rate, as
the published figures do, and ties go to the smallest key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.expressions import rate_pct, year_month

FOCUS_METHOD = "COD"
CARD_METHOD = "CARD"


def return_rates(df: DataFrame, keys: list[str]) -> DataFrame:
    """Per observed combination of ``keys`` (none NULL): counts and rate.

    Columns: keys, order_count (non-NULL returned), returned_orders,
    return_mean, return_rate_pct.
    """
    kept = df
    for k in keys:
        kept = kept.filter(F.col(k).isNotNull())
    agg = kept.groupBy(*keys).agg(
        F.count("returned").alias("order_count"),
        F.sum("returned").cast("bigint").alias("returned_orders"))
    return agg.select(
        *keys, "order_count", "returned_orders",
        F.try_divide(F.col("returned_orders").cast("double"),
                     F.col("order_count").cast("double")).alias("return_mean"),
        rate_pct("returned_orders", "order_count").alias("return_rate_pct"))


def payment_return_rates(clean: DataFrame) -> DataFrame:
    """Rate per payment method, highest first, then method ascending."""
    return (return_rates(clean, ["payment_method"])
            .orderBy(F.col("return_rate_pct").desc_nulls_last(), "payment_method"))


def segment_return_rates(enriched: DataFrame,
                         keys: tuple[str, ...] = ("payment_method", "city_tier")) -> DataFrame:
    """Rate per method and city tier (observed combinations only)."""
    return return_rates(enriched, list(keys)).drop("return_mean")


def rate_hypothesis(rates: DataFrame, focus: str = FOCUS_METHOD,
                    key: str = "payment_method", by: list[str] | None = None) -> DataFrame:
    """Does the focus group's rounded rate beat every other group's strictly?

    One row (per ``by`` group): focus_rate, other_max_rate, verdict
    ('Confirmed' or 'Rejected'; NULL when either rate is missing). This is
    a comparison of published rates, not a significance test.
    """
    by = by or []
    is_focus = F.col(key) == F.lit(focus)
    out = rates.groupBy(*by).agg(
        F.max(F.when(is_focus, F.col("return_rate_pct"))).alias("focus_rate"),
        F.max(F.when(~is_focus, F.col("return_rate_pct"))).alias("other_max_rate"))
    return out.withColumn("verdict", _verdict(F.col("focus_rate"), F.col("other_max_rate")))


def _verdict(focus: Column, other: Column) -> Column:
    return (F.when(focus.isNull() | other.isNull(), F.lit(None).cast("string"))
            .when(focus > other, F.lit("Confirmed"))
            .otherwise(F.lit("Rejected")))


def segment_drilldown(segments: DataFrame, method: str = FOCUS_METHOD) -> DataFrame:
    """One method's order count and rate in each city tier."""
    return (segments.filter(F.col("payment_method") == F.lit(method))
            .select("city_tier", "order_count", "return_rate_pct"))


def rate_ratio(rates: DataFrame, a: str = FOCUS_METHOD, b: str = CARD_METHOD,
               key: str = "payment_method") -> DataFrame:
    """How many times group a's rounded rate is group b's (NULL if missing or zero)."""
    out = rates.agg(
        F.max(F.when(F.col(key) == F.lit(a), F.col("return_rate_pct"))).alias("a_rate"),
        F.max(F.when(F.col(key) == F.lit(b), F.col("return_rate_pct"))).alias("b_rate"))
    return out.select(
        F.col("a_rate").alias(f"{a.lower()}_rate"),
        F.col("b_rate").alias(f"{b.lower()}_rate"),
        F.when(F.col("b_rate") != 0, F.col("a_rate") / F.col("b_rate")).alias("ratio"))


def top_by_rate(rates: DataFrame, keys: list[str], by: list[str] | None = None,
                extra: list[str] | None = None) -> DataFrame:
    """The segment with the highest rounded rate per ``by`` group.

    Ties go to the smallest keys, in order. ``min_by`` over the ordering
    (-rate, keys) is one aggregate with map-side partial state; segments
    without a rate are skipped.
    """
    by = by or []
    payload = [*keys, *(extra or []), "return_rate_pct"]
    order = F.when(F.col("return_rate_pct").isNotNull(),
                   F.struct(-F.col("return_rate_pct"), *[F.col(k) for k in keys]))
    best = rates.groupBy(*by).agg(F.min_by(F.struct(*payload), order).alias("best"))
    return best.select(*by, *[F.col(f"best.{c}").alias(c) for c in payload]).filter(
        F.col(keys[0]).isNotNull())


def highest_risk_segment(segments: DataFrame) -> DataFrame:
    """Method and tier with the highest rounded rate, with its order count."""
    return top_by_rate(segments, ["payment_method", "city_tier"], extra=["order_count"]).select(
        "payment_method", "city_tier", "order_count", "return_rate_pct")


def highest_risk_segment_by_city(enriched: DataFrame) -> DataFrame:
    """Per city: the method with the top rounded rate and the city's COD verdict.

    One aggregate over the (city, method) rates gives both the winner
    (``min_by`` over (-rate, method)) and the COD comparison. A city without any
    known ``returned`` has NULL in all of them.
    """
    rates = return_rates(enriched, ["city", "payment_method"])
    rate = F.col("return_rate_pct")
    is_cod = F.col("payment_method") == F.lit(FOCUS_METHOD)
    best = F.min_by(F.struct("payment_method", "return_rate_pct", "order_count"),
                    F.when(rate.isNotNull(), F.struct(-rate, F.col("payment_method"))))
    out = rates.groupBy("city").agg(
        best.alias("best"),
        F.max(F.when(is_cod, rate)).alias("cod"),
        F.max(F.when(~is_cod, rate)).alias("other"))
    return out.select("city", "best.payment_method", "best.return_rate_pct", "best.order_count",
                      _verdict(F.col("cod"), F.col("other")).alias("cod_verdict"))


def cod_hypothesis_by_segment(enriched: DataFrame,
                              segment: tuple[str, ...] = ("city_tier", "category")) -> DataFrame:
    """The COD verdict and COD / CARD ratio in every segment."""
    keys = list(segment)
    rates = return_rates(enriched, [*keys, "payment_method"])
    is_cod = F.col("payment_method") == F.lit(FOCUS_METHOD)
    out = rates.groupBy(*keys).agg(
        F.max(F.when(is_cod, F.col("return_rate_pct"))).alias("cod_rate"),
        F.max(F.when(~is_cod, F.col("return_rate_pct"))).alias("other_max_rate"),
        F.max(F.when(F.col("payment_method") == F.lit(CARD_METHOD),
                     F.col("return_rate_pct"))).alias("card_rate"))
    return out.select(
        *keys, "cod_rate", "other_max_rate",
        _verdict(F.col("cod_rate"), F.col("other_max_rate")).alias("verdict"),
        F.when(F.col("card_rate") != 0, F.col("cod_rate") / F.col("card_rate")).alias("ratio"))


def return_rate_series(rates: DataFrame, focus: str = FOCUS_METHOD) -> DataFrame:
    """The data behind the return-rate bar chart.

    ``rates`` has one row per method, so the ranking window runs over a
    handful of rows, not over orders.
    """
    pos = F.row_number().over(Window.orderBy(F.col("return_rate_pct").desc_nulls_last(),
                                             "payment_method"))
    return rates.select(
        "payment_method", "return_rate_pct", pos.alias("position"),
        F.when(F.col("return_rate_pct").isNotNull(),
               F.format_string("%.1f%%", F.col("return_rate_pct"))).alias("label"),
        (F.col("payment_method") == F.lit(focus)).alias("is_focus"))


def return_rate_changes(enriched: DataFrame, segment: tuple[str, ...] = ("payment_method", "city_tier")) -> DataFrame:
    """Why the return rate changed from one order month with orders to the next.

    Per month and segment with orders in either month: ``rate_effect`` (the
    segment returns more) and ``mix_effect`` (it makes up more of the orders), in
    percentage points. Before rounding, a month's effects add up to its change.
    """
    keys = list(segment)
    known = enriched.filter(F.greatest(*[F.col(c).isNull() for c in (*keys, "returned")]) == F.lit(False))
    counts = known.groupBy(year_month("order_date").alias("order_month"), *keys).agg(
        F.count(F.lit(1)).alias("n"), (F.lit(100.0) * F.sum("returned")).alias("r"))
    months = counts.groupBy("order_month").agg(F.sum("n").alias("all_n"), F.sum("r").alias("all_r"))
    # One row per month, so the window is small.
    order = Window.orderBy("order_month")
    steps = months.select("order_month", *[F.lag(c).over(order).alias(name) for c, name in (
        ("order_month", "compared_month"), ("all_n", "old_n"), ("all_r", "old_r"))], "all_n", "all_r").filter("compared_month is not null")
    now = counts.join(steps, "order_month").select("order_month", *keys, F.col("n").alias("n1"), F.col("r").alias("r1"))
    then = counts.withColumnRenamed("order_month", "compared_month").join(steps, "compared_month").select(
        "order_month", *keys, F.col("n").alias("n0"), F.col("r").alias("r0"))
    both = now.join(then, ["order_month", *keys], "full").join(steps, "order_month")
    n0, n1 = (F.coalesce(c, F.lit(0)) for c in ("n0", "n1"))
    s0, s1 = n0 / F.col("old_n"), n1 / F.col("all_n")
    rate0, rate1 = F.col("r0") / F.col("n0"), F.col("r1") / F.col("n1")
    rate0, rate1 = F.coalesce(rate0, rate1), F.coalesce(rate1, rate0)
    overall = F.col("old_r") / F.col("old_n") + F.col("all_r") / F.col("all_n")
    return both.select("order_month", *keys, "compared_month", n1.cast("bigint").alias("orders"),
                       F.round((s0 + s1) / 2 * (rate1 - rate0), 4).alias("rate_effect"),
                       F.round((s1 - s0) * (rate0 + rate1 - overall) / 2, 4).alias("mix_effect"))
