"""The findings as each month's end would have shown them.

Equal orders count once from the month in which the first of them was loaded.
So every order gets that month, orders are summed by it, and each month's
record takes the sums up to it: the orders are read once, not once per month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.expressions import order_value, year_month
from orderlens.operators.cleaning import NATURAL_KEY, normalize_methods
from orderlens.operators.joins import distinct_customers
from orderlens.operators.outliers import iqr_fences
from orderlens.plans.findings import FINDINGS_COLUMNS, Store, findings_from_facts

AS_OF = "as_of_month"


def findings_history(orders: DataFrame, products: DataFrame, customers: DataFrame, store: Store) -> DataFrame:
    """One findings record per month (UTC) in which orders were loaded, over all orders loaded by its end.

    Columns: as_of_month, clean_orders, then the findings. Customers and products
    are taken as they are now. ``store`` saves a table that is read several times.
    """
    load_month = lambda time: year_month(F.to_utc_timestamp(time, F.current_timezone()))
    units = order_value(price=F.lit(1).cast("decimal(10,2)"))
    priced = products.select("product_id", "price")
    value = F.sum((F.col("units") * F.col("price")).cast("decimal(38,4)"))

    loads = store(orders.groupBy(load_month("loaded_at").alias("loaded"), "product_id").agg(F.sum(units).alias("units"))
                  .join(priced, "product_id", "left").groupBy("loaded").agg(value.alias("raw_sum")))
    months = loads.agg(F.array_sort(F.collect_set("loaded"))).scalar()

    def by_month(sums: DataFrame) -> DataFrame:
        """Each row once for every month that it counts in."""
        return sums.withColumn(AS_OF, F.explode(months)).filter(F.col(AS_OF) >= F.col("loaded"))

    once = normalize_methods(orders).groupBy(*NATURAL_KEY).agg(F.min("loaded_at").alias("first"))
    per_pair = once.groupBy(load_month("first").alias("loaded"), "customer_id", "product_id", "payment_method",
                            year_month().alias("year_month"), "quantity").agg(
        F.sum(units).alias("units"), F.count("returned").alias("rated_n"), F.sum("returned").alias("returned_sum"),
        F.count(F.lit(1)).alias("orders"))
    sums = store(per_pair.join(priced, "product_id", "left")
                 .join(distinct_customers(customers).select("customer_id", "city_tier"), "customer_id", "left")
                 .groupBy("loaded", "payment_method", "city_tier", "year_month", "quantity")
                 .agg(value.alias("value_sum"), *[F.sum(c).alias(c) for c in ("rated_n", "returned_sum", "orders")]))

    quantities = by_month(sums.groupBy("loaded", "quantity").agg(F.sum("orders").alias("orders")))
    fences = iqr_fences(quantities, "quantity", count="orders", by=[AS_OF])
    outside = (F.col("quantity") < F.col("lower")) | (F.col("quantity") > F.col("upper"))
    facts = store(by_month(sums).join(fences, AS_OF)
                  .groupBy(AS_OF, "payment_method", "city_tier", "year_month", F.coalesce(outside, F.lit(False)).alias("is_outlier"))
                  .agg(*[F.sum(c).alias(c) for c in ("value_sum", "rated_n", "returned_sum", "orders")]))
    kept = facts.groupBy(AS_OF).agg(F.sum("orders").alias("clean_orders"))
    return findings_from_facts(facts, by_month(loads), [AS_OF]).join(kept, AS_OF).select(AS_OF, "clean_orders", *FINDINGS_COLUMNS)
