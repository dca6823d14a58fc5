"""Joins of the order fact to its dimensions, and the shared analysis base.

Dimension joins are plain equi-joins: Catalyst broadcasts a side only when
its measured size is under ``spark.sql.autoBroadcastJoinThreshold`` (and
AQE re-checks that with runtime sizes), otherwise it sort-merges. The
product catalogue is small and is broadcast in practice; the customer
table grows with the business and is not assumed small. A customer that
places a large share of all orders is a skewed join key. Joins of single
orders therefore hash a partition's customers and let its orders stream past,
so that a task never holds the orders of such a customer. AQE also splits
such a key, but only if nothing stands between the join and its shuffles, so
these joins read the distinct customers from a stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.expressions import order_value, year_month
from orderlens.operators.cleaning import clean_orders, dedupe_orders, impute_orders
from orderlens.operators.outliers import flag_outliers, iqr_fences
from orderlens.session import materialize


def distinct_customers(customers: DataFrame) -> DataFrame:
    """One row per customer id (landed copies of a customer row counted once)."""
    return customers.dropDuplicates(["customer_id"])


def stored_customers(customers: DataFrame, *columns: str) -> DataFrame:
    """``distinct_customers`` with the given columns, computed once and stored for a join of single orders."""
    return materialize(distinct_customers(customers).select("customer_id", *columns), name="customers").hint("shuffle_hash")


def star_join(orders: DataFrame, products: DataFrame | None = None,
              customers: DataFrame | None = None,
              product_cols: tuple[str, ...] = ("category", "price"),
              customer_cols: tuple[str, ...] = ()) -> DataFrame:
    """Inner equi-join of orders to products and/or customers.

    Orders whose product (or customer) is unknown or NULL drop out, as in
    an SQL inner join. Repeated customer rows are counted once.
    """
    out = orders
    if products is not None:
        out = out.join(products.select("product_id", *product_cols), "product_id", "inner")
    if customers is not None:
        dims = distinct_customers(customers).select("customer_id", *customer_cols)
        out = out.join(dims, "customer_id", "inner")
    return out


def valued_orders(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Raw-basis value of every order row whose product is known."""
    return (star_join(orders, products, product_cols=("price",))
            .select("order_id", "customer_id", "product_id", "order_date",
                    order_value().alias("order_value")))


def enrich_orders(clean: DataFrame, products: DataFrame, customers: DataFrame,
                  fences: DataFrame) -> DataFrame:
    """Clean orders with product and customer attributes, value, outlier flag, month.

    Left joins: an order with an unknown product or customer stays, with
    NULL attributes. ``fences`` is the one-row result of ``iqr_fences``.
    """
    dims_c = stored_customers(customers, "city", "city_tier")
    out = (clean
           .join(products.select("product_id", "category", "price"), "product_id", "left")
           .join(dims_c, "customer_id", "left")
           .withColumn("order_value", order_value())
           .withColumn("year_month", year_month("order_date")))
    out = flag_outliers(out, fences, "quantity")
    return out.select(
        "order_id", "customer_id", "product_id", "order_date", "quantity",
        "discount_pct", "payment_method", "rating", "returned", "category", "price",
        "city", "city_tier", "order_value", "is_outlier", "year_month")


def enriched_orders(orders: DataFrame, products: DataFrame, customers: DataFrame,
                    kept: DataFrame | None = None) -> DataFrame:
    """The shared clean-basis analysis base, built from the landed tables.

    ``kept`` may be a stored table of the deduplicated orders (as
    ``dedupe_orders`` returns them): the rating median and the quantity
    fences are then read from it instead of deduplicating again.
    """
    if kept is None:
        fences = iqr_fences(dedupe_orders(orders), "quantity")
        clean = clean_orders(orders)
    else:
        fences = iqr_fences(kept, "quantity")
        clean = impute_orders(kept)
    return enrich_orders(clean, products, customers, fences)


def _ordering_customers(orders: DataFrame) -> DataFrame:
    # Distinct ids first: Spark pre-aggregates per partition, so a customer
    # with a huge share of the orders reaches the anti join as one row.
    return orders.select("customer_id").distinct()


def customers_without_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Customers (distinct id and name) with no order at all: an anti join."""
    return (customers.select("customer_id", "name").distinct()
            .join(_ordering_customers(orders), "customer_id", "left_anti"))


def customers_not_in_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """``customer_id NOT IN (SELECT customer_id FROM orders)`` with SQL semantics.

    One NULL among the orders' ids makes NOT IN unknown for every customer,
    so the result is empty; that test is an EXISTS subquery on a pushed-down
    ``IS NULL`` filter. Otherwise it is the anti join, planned as a
    shuffle join rather than broadcasting every order's customer id.
    """
    any_null = orders.filter(F.col("customer_id").isNull()).select("customer_id").exists()
    return (customers.select("customer_id", "name").distinct()
            .filter(F.col("customer_id").isNotNull() & ~any_null)
            .join(_ordering_customers(orders), "customer_id", "left_anti"))
