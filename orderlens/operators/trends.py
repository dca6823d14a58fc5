"""Monthly revenue, outlier-corrected revenue and peak months.

One grouped pass per month gives both series: all clean orders, and the
same without quantity outliers. A peak is the top *rounded* monthly
revenue, ties to the earlier month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.expressions import MONEY, order_value, round_money, year_month
from orderlens.operators.outliers import flag_outliers, iqr_fences


def order_counts(kept: DataFrame) -> DataFrame:
    """How many orders share month, product, quantity and discount.

    That is all that monthly revenue depends on, and the number of such
    combinations does not grow with the number of orders.
    """
    return (kept.groupBy(year_month().alias("year_month"), "product_id", "quantity", "discount_pct")
            .agg(F.count("*").alias("orders")))


def valued_counts(counts: DataFrame, products: DataFrame) -> DataFrame:
    """``order_counts`` with the value of one such order and its outlier flag."""
    valued = (counts.join(products.select("product_id", "price"), "product_id", "left")
              .withColumn("order_value", order_value()))
    return flag_outliers(valued, iqr_fences(counts, "quantity", count="orders"), "quantity")


def monthly_series(enriched: DataFrame, by: list[str] | None = None, count: str | None = None) -> DataFrame:
    """Per (by..., year_month): revenue with and without outliers.

    ``count`` may name a column with how many orders each row stands for.

    Columns: by, year_month, revenue (all clean orders, 0.00 when every
    value is NULL), corrected_revenue (NULL when the month has no
    non-outlier order), outlier_orders.
    """
    by = by or []
    zero = F.lit(0).cast("decimal(38,4)")
    normal = ~F.col("is_outlier")
    n = F.lit(1) if count is None else F.col(count)
    value = F.col("order_value") * n
    orders_where = lambda condition: F.sum(F.when(condition, n).otherwise(0)).cast("bigint")
    agg = enriched.groupBy(*by, "year_month").agg(
        F.sum(value).cast("decimal(38,4)").alias("all_sum"),
        F.sum(F.when(normal, value)).cast("decimal(38,4)").alias("normal_sum"),
        orders_where(normal).alias("normal_orders"),
        orders_where(F.col("is_outlier")).alias("outlier_orders"))
    return agg.select(
        *by, "year_month",
        round_money(F.coalesce("all_sum", zero)).alias("revenue"),
        F.when(F.col("normal_orders") > 0,
               round_money(F.coalesce("normal_sum", zero))).alias("corrected_revenue"),
        "outlier_orders")


def monthly_revenue(monthly: DataFrame) -> DataFrame:
    """Clean-basis revenue per month, outliers included, in month order."""
    return monthly.select("year_month", "revenue").orderBy("year_month")


def monthly_revenue_corrected(monthly: DataFrame) -> DataFrame:
    """Clean-basis revenue per month without outliers, in month order."""
    return (monthly
            .filter(F.col("corrected_revenue").isNotNull())
            .select("year_month", F.col("corrected_revenue").alias("revenue"))
            .orderBy("year_month"))


def peak_months(monthly: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Apparent peak, its corrected revenue, and the true (corrected) peak.

    ``monthly`` is ``monthly_series`` output. Two ``min_by`` in one
    aggregate; a NULL revenue never wins.
    """
    by = by or []
    rev, cor, ym = F.col("revenue"), F.col("corrected_revenue"), F.col("year_month")
    apparent = F.min_by(F.struct(ym, rev, cor), F.when(rev.isNotNull(), F.struct(-rev, ym)))
    true = F.min_by(F.struct(ym, cor), F.when(cor.isNotNull(), F.struct(-cor, ym)))
    out = monthly.groupBy(*by).agg(apparent.alias("a"), true.alias("t"))
    return out.select(
        *by,
        F.col("a.year_month").alias("apparent_month"),
        F.col("a.revenue").cast(MONEY).alias("apparent_revenue"),
        F.col("a.corrected_revenue").cast(MONEY).alias("apparent_corrected_revenue"),
        F.col("t.year_month").alias("true_month"),
        F.col("t.corrected_revenue").cast(MONEY).alias("true_revenue"))


def revenue_trend_series(monthly: DataFrame) -> DataFrame:
    """The data behind the corrected monthly revenue line chart.

    The window runs over one row per month, not over orders.
    """
    series = monthly_revenue_corrected(monthly)
    by_month = Window.orderBy("year_month")
    by_peak = Window.orderBy(F.col("revenue").desc(), "year_month")
    is_peak = F.row_number().over(by_peak) == 1
    label = F.concat(F.lit("Peak: INR "),
                     F.format_number(F.round("revenue", 0).cast("double"), 0))
    return (series
            .select("year_month", "revenue",
                    F.row_number().over(by_month).alias("position"),
                    is_peak.alias("is_peak"))
            .withColumn("peak_label", F.when(F.col("is_peak"), label))
            .orderBy("year_month"))
