"""What happens after the sale: late orders, returning buyers and returned goods.

All three start from the deduplicated orders and first reduce them to sums per
product (and month or customer), so that prices and customer attributes join a
small table and a heavy buyer or a best-seller adds no skew. Prices are applied
after the sum, exactly. Unknown values count as 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.expressions import (normalize_text, order_value, rate_pct, round_money,
                                             share_pct, year_month)
from orderlens.operators.joins import distinct_customers

SUM = "decimal(38,4)"


def _units_value():
    """An order's value at a price of 1."""
    return order_value(price=F.lit(1).cast("decimal(10,2)"))


def _money(units: str):
    """Summed units times the product's price, 0 where either is unknown."""
    return F.coalesce((F.col(units) * F.col("price")).cast(SUM), F.lit(0).cast(SUM))


def late_revenue_restatement(kept: DataFrame, products: DataFrame) -> DataFrame:
    """How the revenue of each order month grew with each month of loading.

    One row per order month and load month (UTC) with orders: the orders and
    revenue added, the revenue to date, and its share of the final revenue.
    """
    # Times are stored as instants; the session's time zone must not move a load to another month.
    loaded = F.to_utc_timestamp("loaded_at", F.current_timezone())
    per_product = (kept.groupBy(year_month().alias("order_month"), year_month(loaded).alias("load_month"),
                                "product_id")
                   .agg(F.count("*").alias("n"), F.sum(_units_value()).alias("units")))
    loads = (per_product.join(products.select("product_id", "price"), "product_id", "left")
             .groupBy("order_month", "load_month")
             .agg(F.sum("n").alias("new_orders"), F.sum(_money("units")).cast(SUM).alias("new")))
    month = Window.partitionBy("order_month")
    so_far = month.orderBy("load_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (loads.withColumn("to_date", F.sum("new").over(so_far).cast(SUM))
            .withColumn("final", F.sum("new").over(month).cast(SUM))
            .select("order_month", "load_month", "new_orders", round_money("new").alias("new_revenue"),
                    round_money("to_date").alias("revenue_to_date"),
                    share_pct("to_date", "final").alias("final_share_pct")))


def acquisition_cohort_retention(kept: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Per acquisition source and month of first order: who orders again later, and for how much.

    ``months_since`` counts calendar months from the first order. Customers
    without a source, or not in the customer table, form the NULL source.
    """
    month = F.trunc("order_date", "month")
    per_product = (kept.filter("customer_id is not null")
                   .groupBy("customer_id", month.alias("month"), "product_id")
                   .agg(F.sum(_units_value()).alias("units")))
    # One row per customer and month with an order.
    active = (per_product.join(products.select("product_id", "price"), "product_id", "left")
              .groupBy("customer_id", "month").agg(F.sum(_money("units")).alias("spent"))
              .withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id"))))
    sources = distinct_customers(customers).select("customer_id", normalize_text("acquisition_source").alias("source"))
    since = F.months_between("month", "cohort").cast("int")
    per_month = (active.join(sources, "customer_id", "left")
                 .groupBy("source", F.date_format("cohort", "yyyy-MM").alias("cohort_month"),
                          since.alias("months_since"))
                 .agg(F.count("*").alias("active_customers"), F.sum("spent").alias("spent")))
    # Every customer of a cohort orders in its first month.
    whole = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(
        Window.partitionBy("source", "cohort_month"))
    return per_month.withColumn("cohort_customers", whole).select(
        "source", "cohort_month", "months_since", "cohort_customers", "active_customers",
        rate_pct("active_customers", "cohort_customers").alias("retention_pct"),
        round_money("spent").alias("revenue"))


def product_return_losses(kept: DataFrame, products: DataFrame) -> DataFrame:
    """Per catalogue product, sold or not: how often it comes back, and the revenue that remains."""
    returned = F.col("returned") == 1
    sold = kept.groupBy("product_id").agg(
        F.count("*").alias("n"), F.count_if(returned).alias("back"), F.count("returned").alias("known"),
        F.sum(_units_value()).alias("units"), F.sum(F.when(returned, _units_value())).alias("units_back"))
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint")
    return (products.select("product_id", "category", "price").join(sold, "product_id", "left")
            .select("product_id", "category", count("n").alias("order_count"), count("back").alias("returned_orders"),
                    rate_pct("back", "known").alias("return_rate_pct"),
                    round_money(_money("units")).alias("gross_revenue"),
                    round_money(_money("units_back")).alias("returned_revenue"),
                    round_money(_money("units") - _money("units_back")).alias("net_revenue")))
