"""Quartiles, IQR fences and outlier flags.

Exact quartiles use Spark's ``percentile``, which interpolates linearly at
position p x (n - 1) like pandas. Its state is one counter per distinct
value, pre-aggregated per partition, which is cheap for integer columns
such as quantity. For continuous columns at very large scale the
approximate variants use ``percentile_approx`` (bounded memory; the rank
error is 1/accuracy of n).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.expressions import order_value

DEFAULT_K = 1.5
# Relative rank error 1/accuracy = 0.01% of n.
DEFAULT_ACCURACY = 10000


def _fences(q1, q3, k: float) -> list:
    iqr = q3 - q1
    return [q1.alias("q1"), q3.alias("q3"), iqr.alias("iqr"),
            (q1 - F.lit(k) * iqr).alias("lower"), (q3 + F.lit(k) * iqr).alias("upper")]


def iqr_fences(df: DataFrame, col: str = "quantity", k: float = DEFAULT_K,
               count: str | None = None, by: list[str] | None = None) -> DataFrame:
    """One row: interpolated q1, q3, iqr and fences q1 - k iqr, q3 + k iqr.

    ``count`` may name a column with how many orders each row stands for,
    ``by`` columns that each get fences of their own.
    """
    by = by or []
    frequency = F.lit(1) if count is None else F.col(count)
    qs = df.groupBy(*by).agg(F.percentile(F.col(col).cast("double"), [0.25, 0.75], frequency).alias("qs"))
    q1, q3 = F.col("qs")[0], F.col("qs")[1]
    return qs.select(*by, *_fences(q1, q3, k))


def approx_iqr_fences(df: DataFrame, col: str = "quantity", k: float = DEFAULT_K,
                      accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """As ``iqr_fences`` from approximate percentiles (actual values of ``col``)."""
    qs = df.agg(F.percentile_approx(F.col(col).cast("double"), [0.25, 0.75], accuracy).alias("qs"))
    q1, q3 = F.col("qs")[0], F.col("qs")[1]
    return qs.select(*_fences(q1, q3, k))


def flag_outliers(df: DataFrame, fences: DataFrame, col: str = "quantity",
                  flag: str = "is_outlier") -> DataFrame:
    """Add ``flag``: true when ``col`` is strictly outside the fences.

    The one-row ``fences`` enters as a scalar subquery, evaluated once and
    used as a constant. Equal to a fence, or NULL, is not an outlier.
    """
    bounds = fences.select(F.struct("lower", "upper")).scalar()
    value = F.col(col)
    outside = (value < bounds.getField("lower")) | (value > bounds.getField("upper"))
    return df.withColumn(flag, F.coalesce(outside, F.lit(False)))


def outlier_orders(enriched: DataFrame) -> DataFrame:
    """Flagged clean orders: order_id, order_date, quantity, order_value."""
    return (enriched.filter("is_outlier")
            .select("order_id", "order_date", "quantity", "order_value"))


def approx_value_fences(clean: DataFrame, products: DataFrame, k: float = DEFAULT_K,
                        accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Fences on clean order value from approximate quartiles, and how many lie beyond.

    One row: q1, q3, lower, upper, outlier_orders.
    """
    valued = (clean.join(products.select("product_id", "price"), "product_id", "left")
              .select(order_value().cast("double").alias("v")))
    fences = approx_iqr_fences(valued, "v", k, accuracy)
    bounds = fences.select(F.struct("q1", "q3", "lower", "upper")).scalar()
    v = F.col("v")
    beyond = (v < bounds.getField("lower")) | (v > bounds.getField("upper"))
    return (valued
            .agg(F.count_if(F.coalesce(beyond, F.lit(False))).alias("outlier_orders"))
            .select(bounds.getField("q1").alias("q1"), bounds.getField("q3").alias("q3"),
                    bounds.getField("lower").alias("lower"),
                    bounds.getField("upper").alias("upper"), "outlier_orders"))
