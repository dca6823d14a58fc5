"""Equal orders that are separate purchases, and what cleaning loses by dropping them.

Cleaning keeps one of several equal orders. A double submission follows the one
before it within minutes; an equal order much later was probably meant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.expressions import order_value, round_money, year_month
from orderlens.operators.cleaning import NATURAL_KEY, normalize_methods

SUBMIT_MINUTES = 10


def genuine_repeats(orders: DataFrame, products: DataFrame, minutes: int = SUBMIT_MINUTES) -> DataFrame:
    """Per order month with dropped orders: how many were double submissions, how many genuine repeats, and their value.

    Gaps are counted within each hour of a group of equal orders, and then
    between its hours, so that a group with a large share of all orders is split.
    """
    close = lambda later, earlier: (F.unix_micros(later) - F.unix_micros(earlier) <= minutes * 60_000_000).cast("long")
    once = normalize_methods(orders.dropDuplicates(["order_id"])).withColumn("hour", F.date_trunc("hour", "loaded_at"))
    before = F.lag("loaded_at").over(Window.partitionBy(*NATURAL_KEY, "hour").orderBy("loaded_at", "order_id"))
    hours = once.select(*NATURAL_KEY, "hour", "loaded_at", close(F.col("loaded_at"), before).alias("double")).groupBy(*NATURAL_KEY, "hour").agg(
        F.count(F.lit(1)).alias("n"), F.sum("double").alias("doubles"), F.min("loaded_at").alias("first"), F.max("loaded_at").alias("last"))
    last = F.lag("last").over(Window.partitionBy(*NATURAL_KEY).orderBy("hour"))
    groups = hours.withColumn("double", close(F.col("first"), last)).groupBy(*NATURAL_KEY).agg(
        (F.sum("n") - 1).alias("dropped"), (F.coalesce(F.sum("doubles"), F.lit(0)) + F.coalesce(F.sum("double"), F.lit(0))).alias("doubles"))
    value = F.coalesce(order_value(), F.lit(0).cast("decimal(24,4)"))
    repeats = F.col("dropped") - F.col("doubles")
    return (groups.filter("dropped > 0").join(products.select("product_id", "price"), "product_id", "left")
            .groupBy(year_month("order_date").alias("order_month")).agg(
                F.sum("dropped").alias("dropped_orders"), F.sum("doubles").alias("double_submissions"),
                F.sum(repeats).alias("genuine_repeats"), round_money(F.sum(value * F.col("dropped"))).alias("dropped_revenue"),
                round_money(F.sum(value * repeats)).alias("repeat_revenue")))
