"""Loading landing order lines into the stored orders table under the shop's rules.

A line is loaded if it can be read, holds every required value, names a known
customer and product, and is neither a known order nor a double submission. The
first rule that a line breaks is its outcome, and later rules look only at lines
that got as far. "Earlier" and "smaller" are decided by grouped minima, so lines
are judged in parallel although each one's outcome depends on others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.cleaning import NATURAL_KEY, normalize_methods
from orderlens.session import materialize
from orderlens.sources.csv_lines import ORDER_CSV_COLUMNS, judged_lines

REQUIRED = ["order_id", "customer_id", "product_id", "order_date", "quantity", "payment_method", "returned"]
PLACE = ["file_name", "line_no"]


def _known(table: DataFrame, key: str) -> DataFrame:
    # Stored, so that a customer or product with a large share of the lines can be split in the join.
    return materialize(table.select(key).distinct().withColumn(f"known_{key}", F.lit(True)), name="known-keys")


def _first_by_id(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """The place of the first line of every order id that the stored orders don't have."""
    first = materialize(lines.groupBy("order_id").agg(F.min(F.struct(*PLACE)).alias("at")), name="first-lines")
    # The orders are cut down to the lines' few ids before anything is shuffled.
    stored = orders.select("order_id").join(first.select("order_id"), "order_id", "left_semi").distinct()
    return first.join(stored, "order_id", "left_anti").select("at.*")


def _repeats(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """For every double submission among ``lines``, its place and the order that it repeats.

    A line repeats the stored orders with an equal natural key, or else an equal
    line with a smaller order id.
    """
    # Structs are equal if their fields are, NULLs included.
    same = F.struct(*NATURAL_KEY).alias("key")
    lines = normalize_methods(lines).select(*PLACE, "order_id", same)
    orders = normalize_methods(orders).select("order_id", same)
    keys = materialize(lines.groupBy("key").agg(F.min("order_id").alias("first_line")), name="line-keys")
    equal = orders.join(keys, "key", "left_semi").groupBy("key").agg(F.min("order_id").alias("first_order"))
    repeated = F.coalesce("first_order", F.when(F.col("first_line") < F.col("order_id"), F.col("first_line")))
    return (lines.join(keys, "key").join(equal, "key", "left")
            .select(*PLACE, repeated.alias("repeats_order_id")).filter("repeats_order_id is not null"))


def admit_order_lines(lines: DataFrame, orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Every data line with its outcome, stored.

    Columns: file_name, line_no, the nine order columns (NULL for unreadable
    lines), line (raw), outcome and repeats_order_id. Outcomes: unreadable,
    missing_value, unknown_customer, unknown_product, known_order (the id is
    stored or on an earlier line), double_submission, loaded.
    """
    read = materialize(judged_lines(lines), name="read-lines")
    missing = F.greatest(*[F.col(c).isNull() for c in REQUIRED])
    early = (F.when(F.col("reason").isNotNull(), "unreadable").when(missing, "missing_value")
             .when(F.col("known_customer_id").isNull(), "unknown_customer")
             .when(F.col("known_product_id").isNull(), "unknown_product"))
    checked = materialize(read.join(_known(customers, "customer_id"), "customer_id", "left")
                          .join(_known(products, "product_id"), "product_id", "left")
                          .select(*PLACE, *ORDER_CSV_COLUMNS, "line", early.alias("outcome")), name="checked-lines")
    passed = checked.filter("outcome is null")
    new = materialize(passed.join(_first_by_id(passed, orders), PLACE, "left_semi"), name="new-lines")
    late = new.select(*PLACE).join(_repeats(new, orders), PLACE, "left").withColumn(
        "late", F.when(F.col("repeats_order_id").isNull(), "loaded").otherwise("double_submission"))
    return materialize(checked.join(late, PLACE, "left").select(
        *PLACE, *ORDER_CSV_COLUMNS, "line", F.coalesce("outcome", "late", F.lit("known_order")).alias("outcome"),
        "repeats_order_id"), name="admitted-lines")


def append_new_orders(rows: DataFrame, table: str) -> None:
    """Add the orders of ``rows`` whose id ``table`` does not hold yet; doing it again adds nothing."""
    stored = rows.sparkSession.table(table)
    known = stored.select("order_id").join(rows.select("order_id"), "order_id", "left_semi").distinct()
    rows.join(known, "order_id", "left_anti").select(*stored.columns).write.insertInto(table)
