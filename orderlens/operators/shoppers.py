"""One clean row per customer, so that reports don't split on spellings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.expressions import OUTER_WHITESPACE
from orderlens.operators.joins import distinct_customers
from orderlens.operators.reports import loyalty_tier


def _with_common_spelling(customers: DataFrame, column: str) -> DataFrame:
    """``column`` with values that differ only in case replaced by the most frequent of them.

    Ties go to the smallest spelling. There is one row per spelling to join, not per customer.
    """
    folded = F.lower(column)
    counts = customers.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    common = counts.groupBy(folded.alias("folded")).agg(F.min_by(column, F.struct(-F.col("n"), F.col(column))).alias("common"))
    return customers.join(common, folded == F.col("folded"), "left").withColumn(column, F.col("common")).drop("folded", "common")


def clean_customers(customers: DataFrame) -> DataFrame:
    """Customers once each, texts without outer white space, cities and sources in one spelling, tiers computed anew.

    Texts that are empty then become NULL. Names keep their case. Cleaning the result again changes nothing.
    """
    trimmed = {c: F.nullif(F.regexp_replace(c, OUTER_WHITESPACE, ""), F.lit("")) for c in ("name", "city", "acquisition_source")}
    clean = distinct_customers(customers).withColumns(trimmed)
    for column in ("city", "acquisition_source"):
        clean = _with_common_spelling(clean, column)
    return clean.select("customer_id", "name", "city", "city_tier", "signup_date", "acquisition_source",
                        loyalty_tier().alias("loyalty_tier"))
