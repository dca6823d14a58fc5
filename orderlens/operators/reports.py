"""Raw-basis sales reports: every landed order row counts, repeats included.

These are the shop's standing SQL reports (totals, coverage, customers
without orders, return-heavy cities, spend rankings, category revenue, name
lookup, acquisition sources, loyalty tiers), written as DataFrame plans.
Money sums stay exact decimals and are rounded half-up once, at the end.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.expressions import MONEY, order_value, rate_pct, round_money
from orderlens.operators.joins import (
    customers_not_in_orders,
    customers_without_orders,
    distinct_customers,
    star_join,
    stored_customers,
)
from orderlens.session import materialize

CITY_RATE_MIN_PCT = 20
TOP_N = 5


def order_totals(orders: DataFrame, products: DataFrame) -> DataFrame:
    """One row: total_orders, total_revenue and avg_order_value (2 dp, half-up).

    The average is the exact sum over the count of non-NULL values, rounded
    once; both money columns are NULL when no value exists.
    """
    valued = star_join(orders, products, product_cols=("price",)).select(order_value().alias("v"))
    agg = valued.agg(F.count(F.lit(1)).alias("total_orders"),
                     F.sum("v").alias("s"), F.count("v").alias("n"))
    return _totals(agg)


def _totals(agg: DataFrame) -> DataFrame:
    return agg.select(
        "total_orders",
        round_money("s").alias("total_revenue"),
        F.when(F.col("n") > 0, _avg_half_up(F.col("s"), F.col("n"))).alias("avg_order_value"))


def _avg_half_up(total, count):
    # round(total / count, 2) half-up, exactly: total has 4 decimals, so
    # total x 10^4 is an integer and the quotient in cents is an integral
    # division, with no intermediate rounding.
    units = (total * F.lit(10000)).cast("decimal(38,0)")
    den = count.cast("decimal(38,0)") * F.lit(100)
    num = F.abs(units) * F.lit(2) + den
    cents = F.call_function("div", num, den * F.lit(2))
    signed = F.when(units < 0, -cents).otherwise(cents).cast("decimal(38,0)")
    return (signed * F.lit(Decimal("0.01"))).cast(MONEY)


def rating_coverage(orders: DataFrame, col: str = "rating") -> DataFrame:
    """One row: total_rows, rated_rows, unrated_diff."""
    return _coverage(orders.agg(F.count(F.lit(1)).alias("total_rows"), F.count(col).alias("rated_rows")))


def _coverage(agg: DataFrame) -> DataFrame:
    return agg.select(
        "total_rows", "rated_rows",
        (F.col("total_rows") - F.col("rated_rows")).alias("unrated_diff"))


def city_return_rates(orders: DataFrame, customers: DataFrame,
                      min_pct: float = CITY_RATE_MIN_PCT) -> DataFrame:
    """Cities whose rounded raw return rate is strictly above ``min_pct``.

    Orders are pre-aggregated per customer before the customer join, so
    the join moves one row per customer, not one per order.
    """
    per_customer = orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("returned").alias("r"))
    return _city_rates(per_customer, customers, min_pct)


def _city_rates(per_customer: DataFrame, customers: DataFrame, min_pct: float) -> DataFrame:
    dims = distinct_customers(customers).select("customer_id", "city")
    per_city = (per_customer.join(dims, "customer_id", "inner")
                .groupBy("city")
                .agg(F.sum("n").alias("total_orders"),
                     F.sum("r").cast("bigint").alias("returned_orders")))
    rated = per_city.withColumn("return_rate_pct", rate_pct("returned_orders", "total_orders"))
    return (rated.filter(F.col("return_rate_pct") > F.lit(float(min_pct)))
            .orderBy(F.col("return_rate_pct").desc(), "city"))


def customer_spend(orders: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Raw spend per (customer_id, name), rounded, for the spend ranking."""
    valued = star_join(orders, products, product_cols=("price",)).select(
        "customer_id", order_value().alias("v"))
    return _spend(valued.groupBy("customer_id").agg(F.sum("v").alias("s")), customers)


def _spend(per_customer: DataFrame, customers: DataFrame) -> DataFrame:
    dims = distinct_customers(customers).select("customer_id", "name")
    return (per_customer.join(dims, "customer_id", "inner")
            .select("customer_id", "name", round_money("s").alias("total_spend")))


def _ranked(spend: DataFrame, offset: int, limit: int) -> DataFrame:
    ordered = spend.orderBy(F.col("total_spend").desc_nulls_last(), "customer_id")
    page = ordered.offset(offset).limit(limit) if offset else ordered.limit(limit)
    rank = F.row_number().over(Window.orderBy(F.col("total_spend").desc_nulls_last(),
                                              "customer_id")) + F.lit(offset)
    return page.select("customer_id", "name", "total_spend", rank.cast("int").alias("rank"))


def top_customers(orders: DataFrame, products: DataFrame, customers: DataFrame,
                  n: int = TOP_N) -> DataFrame:
    """The n biggest spenders (rounded spend descending, then id), with rank."""
    return _ranked(customer_spend(orders, products, customers), 0, n)


def customer_page(orders: DataFrame, products: DataFrame, customers: DataFrame,
                  limit: int = 3, offset: int = 2) -> DataFrame:
    """One page of the spend ranking: ``limit`` rows after skipping ``offset``."""
    return _ranked(customer_spend(orders, products, customers), offset, limit)


def category_revenue(orders: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Raw order count and revenue per category; orders of unknown customers drop out.

    Few orders share both customer and product, so summing them first would
    fill a task's memory with sums. They stream past the known customers and
    are then summed per product.
    """
    known = orders.join(stored_customers(customers), "customer_id", "inner")
    return _per_category(order_sums(known, "product_id"), products)


def order_sums(orders: DataFrame, *by: str) -> DataFrame:
    """Orders summed per customer and product (or ``by``), from which every raw report can be made.

    Columns: customer_id, product_id, n (orders), rated, r (returned),
    valued (orders of known quantity) and units_value, their value at a price of 1.
    """
    value = order_value(price=F.lit(1).cast("decimal(10,2)"))
    return orders.groupBy(*(by or ("customer_id", "product_id"))).agg(
        F.count(F.lit(1)).alias("n"), F.count("rating").alias("rated"), F.sum("returned").alias("r"),
        F.count(value).alias("valued"), F.sum(value).alias("units_value"))


def _value_of(sums: DataFrame, products: DataFrame) -> DataFrame:
    """``order_sums`` of known products with their value ``v``."""
    value = (F.col("units_value") * F.col("price")).cast("decimal(38,4)")
    return sums.join(products.select("product_id", "category", "price"), "product_id", "inner").withColumn("v", value)


def _category_revenue(per_pair: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    known = distinct_customers(customers).select("customer_id")
    return _per_category(per_pair.join(known, "customer_id", "inner"), products)


def _per_category(sums: DataFrame, products: DataFrame) -> DataFrame:
    per_category = _value_of(sums, products).groupBy("category").agg(
        F.sum("n").alias("order_count"), F.sum("v").alias("s"))
    return (per_category.select("category", "order_count",
                                round_money("s").alias("category_revenue"))
            .orderBy(F.col("category_revenue").desc_nulls_last(), "category"))


def name_prefix_filter(customers: DataFrame, prefix: str = "A") -> DataFrame:
    """Customers whose name starts with ``prefix``, ignoring case only.

    No trimming or accent folding; ``%`` and ``_`` are literal characters.
    """
    return (customers.select("customer_id", "name").distinct()
            .filter(F.lower(F.col("name")).startswith(prefix.lower())))


def distinct_values(df: DataFrame, col: str = "acquisition_source") -> DataFrame:
    """Sorted distinct stored values of ``col`` (NULL first)."""
    return df.select(col).distinct().orderBy(F.col(col).asc_nulls_first())


def loyalty_tier(city_tier_col: str = "city_tier"):
    """'Gold' for city tier 1, otherwise 'Silver' (a NULL tier included)."""
    return F.when(F.col(city_tier_col) == 1, F.lit("Gold")).otherwise(F.lit("Silver"))


def loyalty_tier_counts(customers: DataFrame) -> DataFrame:
    """Customers (copies counted once) per recomputed loyalty tier."""
    return (distinct_customers(customers)
            .groupBy(loyalty_tier().alias("loyalty_tier"))
            .agg(F.count(F.lit(1)).alias("customer_count")))


def raw_order_reports(orders: DataFrame, customers: DataFrame, products: DataFrame,
                      name_prefix: str = "A") -> DataFrame:
    """All nine raw reports as one run: (report, row as JSON).

    The orders are read once, into sums per customer and product that are
    stored and shared by the reports. Few orders share both, so they are dealt
    out by them before they are summed, not summed per input file first. Missing values are written as JSON nulls.
    """
    sums = materialize(order_sums(orders.repartition("customer_id", "product_id")), name="order-sums")
    valued = _value_of(sums, products)
    spend = _spend(valued.groupBy("customer_id").agg(F.sum("v").alias("s")), customers)
    reports = {
        "order_totals": _totals(valued.agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("total_orders"), F.sum("v").alias("s"),
            F.sum(F.when(F.col("price").isNotNull(), F.col("valued"))).alias("n"))),
        "rating_coverage": _coverage(sums.agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("total_rows"), F.coalesce(F.sum("rated"), F.lit(0)).alias("rated_rows"))),
        "customers_without_orders": customers_without_orders(customers, sums),
        "customers_not_in_orders": customers_not_in_orders(customers, sums),
        "city_return_rates": _city_rates(
            sums.groupBy("customer_id").agg(F.sum("n").alias("n"), F.sum("r").alias("r")), customers, CITY_RATE_MIN_PCT),
        "top_customers": _ranked(spend, 0, TOP_N),
        "customer_page": _ranked(spend, 2, 3),
        "category_revenue": _category_revenue(sums, products, customers),
        "name_prefix": name_prefix_filter(customers, name_prefix),
        "acquisition_sources": distinct_values(customers, "acquisition_source"),
        "loyalty_tier_counts": loyalty_tier_counts(customers),
    }
    parts = []
    for name, df in reports.items():
        parts.append(df.select(F.lit(name).alias("report"),
                               F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("row")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
