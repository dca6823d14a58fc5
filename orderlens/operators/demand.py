"""How many units of each product the coming months will need.

A product's level is a weighted mean of its past months, recent ones counting
most, after taking out the season. The season is that of its category, since one
product sells too little to show it. Bulk orders, those beyond the quantity
fences, are left out, as they would make a peak that does not come again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.expressions import year_month
from orderlens.operators.outliers import flag_outliers, iqr_fences

FADE = 0.8  # weight of a month against the one after it
TESTED_MONTHS = 3


def monthly_units(counts: DataFrame, products: DataFrame) -> DataFrame:
    """Units per product and month without bulk orders, from ``trends.order_counts``.

    Columns: product_id, category, month (its first day), units. Unknown products are left out.
    """
    usual = flag_outliers(counts, iqr_fences(counts, count="orders")).filter(~F.col("is_outlier"))
    return (usual.groupBy("product_id", F.to_date(F.concat("year_month", F.lit("-01"))).alias("month"))
            .agg(F.coalesce(F.sum(F.col("quantity") * F.col("orders")), F.lit(0)).alias("units"))
            .join(products.select("product_id", "category"), "product_id")
            .select("product_id", "category", "month", "units"))


def _seasons(past: DataFrame) -> DataFrame:
    """Per category a map from calendar month to its units against the average month.

    Only whole years back from the newest month count; with less than one there is no row.
    """
    whole = past.agg(F.max("age")).scalar()
    year = Window.partitionBy("category", "year")
    shares = (past.withColumn("year", F.floor((F.col("age") - 1) / 12)).filter((F.col("year") + 1) * 12 <= whole)
              .groupBy("category", "year", F.month("month").alias("calendar")).agg(F.sum("units").alias("units"))
              .withColumn("share", F.try_divide("units", F.sum("units").over(year)))
              .groupBy("category", "calendar").agg(F.sum("share").alias("share"))
              .withColumn("season", F.try_divide(12 * F.col("share"), F.sum("share").over(Window.partitionBy("category")))))
    return shares.filter("season is not null").groupBy("category").agg(
        F.map_from_entries(F.collect_list(F.struct("calendar", "season"))).alias("seasons"))


def _season(month: Column) -> Column:
    """The season of a month: 1 for a category without seasons, 0 for a month in which it never sells."""
    return F.when(F.col("seasons").isNull(), 1.0).otherwise(F.coalesce(F.try_element_at("seasons", F.month(month)), F.lit(0.0)))


def forecast_units(units: DataFrame, start: Column, months: int) -> DataFrame:
    """Expected units per product for ``months`` months from ``start``, using only earlier months.

    Columns: product_id, month, expected.
    """
    past = units.filter(F.col("month") < start).withColumn("age", F.months_between(start, "month").cast("int"))
    seasons = _seasons(past)
    season = _season(F.col("month"))
    usual = F.col("units") / F.when(season > 0, season).otherwise(1.0)
    # Months without sales since the first one count as 0: they are in the sum of weights only.
    weights = (1 - F.pow(F.lit(FADE), F.max("age"))) / (1 - FADE)
    levels = past.join(seasons, "category", "left").groupBy("product_id", "category").agg(
        (F.sum(usual * F.pow(F.lit(FADE), F.col("age") - 1)) / weights).alias("level"))
    coming = F.explode(F.sequence(start.cast("date"), F.add_months(start, months - 1), F.expr("interval 1 month")))
    return (levels.join(seasons, "category", "left").withColumn("month", coming)
            .select("product_id", "month", (F.col("level") * season).alias("expected")))


def demand_forecast(units: DataFrame, newest: Column, months: int = 12) -> DataFrame:
    """Forecast of ``monthly_units`` for the months after the last whole one before the date ``newest``.

    Columns: product_id, forecast_month, forecast_units, is_peak (the product's
    strongest coming month, ties to the earlier), and past_error_pct: how far a forecast of the last three
    months, made from those before them, was off, as a share of the units sold.
    """
    start = F.trunc(F.date_add(newest, 1), "month")
    tested = F.add_months(start, -TESTED_MONTHS)
    sold = units.filter((F.col("month") >= tested) & (F.col("month") < start)).select("product_id", "month", "units")
    errors = (forecast_units(units, tested, TESTED_MONTHS).join(sold, ["product_id", "month"], "left")
              .withColumn("units", F.coalesce("units", F.lit(0))).groupBy("product_id")
              .agg(F.round(100 * F.try_divide(F.sum(F.abs(F.col("expected") - F.col("units"))), F.sum("units")), 1).alias("past_error_pct")))
    strongest = Window.partitionBy("product_id").orderBy(F.col("expected").desc(), "month")
    return (forecast_units(units, start, months).withColumn("is_peak", F.row_number().over(strongest) == 1)
            .join(errors, "product_id", "left")
            .select("product_id", year_month("month").alias("forecast_month"), F.round("expected", 1).alias("forecast_units"),
                    "is_peak", "past_error_pct"))
