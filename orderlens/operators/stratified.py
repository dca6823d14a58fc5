"""Comparing return rates of payment methods with everything else held equal.

Orders paid on delivery may return more often only because they are of other
categories or from other cities. The Mantel-Haenszel estimate compares methods
inside strata of like orders and combines the strata.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.expressions import year_month
from orderlens.operators.joins import distinct_customers
from orderlens.operators.rates import FOCUS_METHOD

STRATUM = ["city_tier", "category", "discount_pct", "order_month"]
# Above this, a chi-square value with one degree of freedom is unlikely (5 %) to be chance.
SIGNIFICANT = 3.841


def return_counts(clean: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Returned and kept orders per stratum and payment method.

    Orders are counted per customer and product before the joins, so that a
    customer with a large share of the orders reaches them as a few rows.
    """
    counts = (clean.filter("payment_method is not null and returned is not null")
              .groupBy("customer_id", "product_id", "payment_method", "discount_pct", year_month("order_date").alias("order_month"))
              .agg(F.sum("returned").alias("returned"), F.count(F.lit(1)).alias("orders")))
    return (counts.join(products.select("product_id", "category"), "product_id")
            .join(distinct_customers(customers).select("customer_id", "city_tier"), "customer_id")
            .filter("city_tier is not null and category is not null")
            .groupBy(*STRATUM, "payment_method")
            .agg(F.sum("returned").alias("returned"), (F.sum("orders") - F.sum("returned")).alias("kept")))


def adjusted_return_odds(counts: DataFrame, focus: str = FOCUS_METHOD) -> DataFrame:
    """How the odds of a return compare between ``focus`` and every other method.

    Only strata with orders of both count. Columns: payment_method, strata,
    orders, crude_odds_ratio (strata thrown together), adjusted_odds_ratio,
    chi_square and verdict: Confirmed if the adjusted odds are higher for
    ``focus`` and that is significant. Division by zero gives NULL, also in the verdict.
    """
    is_focus = F.col("payment_method") == focus
    a, b, c, d, n = (F.col(x).cast("double") for x in "abcdn")
    pairs = (counts.filter(~is_focus).withColumnsRenamed({"returned": "c", "kept": "d"})
             .join(counts.filter(is_focus).select(*STRATUM, F.col("returned").alias("a"), F.col("kept").alias("b")), STRATUM)
             .withColumn("n", F.expr("a + b + c + d")))
    sums = pairs.groupBy("payment_method").agg(
        F.count(F.lit(1)).alias("strata"), F.sum("n").cast("bigint").alias("orders"),
        F.try_divide(F.sum(a) * F.sum(d), F.sum(b) * F.sum(c)).alias("crude_odds_ratio"),
        F.try_divide(F.sum(a * d / n), F.sum(b * c / n)).alias("adjusted_odds_ratio"),
        F.try_divide(F.pow(F.sum(a - (a + b) * (a + c) / n), F.lit(2)),
                     F.sum((a + b) * (c + d) * (a + c) * (b + d) / (n * n * (n - 1)))).alias("chi_square"))
    odds, chi = F.col("adjusted_odds_ratio"), F.col("chi_square")
    return sums.withColumn("verdict", F.when(odds.isNotNull() & chi.isNotNull(), F.when(
        (odds > 1) & (chi > SIGNIFICANT), "Confirmed").otherwise("Rejected")))
