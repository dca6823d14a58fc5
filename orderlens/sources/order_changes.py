"""Nightly batches of new, changed and cancelled orders.

A change store is a folder with two tables: ``orders``, kept in a folder per
order month, and ``versions``, the newest change seen of every changed order,
cancelled ones included. A change takes effect only if it is newer than that,
so batches may repeat changes or bring them late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlens.functions.expressions import order_value, round_money, year_month
from orderlens.session import materialize
from orderlens.sources.tables import ORDERS_SCHEMA
from orderlens.sources.warehouse import MONTH, read_months, rewrite_months, with_month

ORDER = StructType([f for f in ORDERS_SCHEMA.fields if f.name != "loaded_at"])
VERSIONS = "order_id string, version struct<changed_at: timestamp, change_id: bigint>"


def create_change_store(spark: SparkSession, path: str, orders: DataFrame) -> None:
    """A change store at a new path, holding each order id of ``orders`` once."""
    with_month(one_per_id(orders)).write.partitionBy(MONTH).parquet(f"{path}/orders")
    spark.createDataFrame([], VERSIONS).write.parquet(f"{path}/versions")


def one_per_id(orders: DataFrame) -> DataFrame:
    """Each order id once, of unequal copies the smallest row.

    Few orders have copies. Dealt out by id first, they are sorted once and in small shares.
    """
    row = F.min(F.struct(*[c for c in ORDER.names if c != "order_id"])).alias("row")
    return orders.select(*ORDER.names).repartition("order_id").groupBy("order_id").agg(row).select("order_id", "row.*")


def stored_orders(spark: SparkSession, path: str) -> DataFrame:
    """The orders of a change store as they are now."""
    return read_months(spark, f"{path}/orders", ORDER).filter("order_id is not null").drop(MONTH)


def _totals(orders: DataFrame, products: DataFrame, *by: str) -> DataFrame:
    """Number and value of orders per ``by`` and order month; a row counts ``n`` times. Unknown values are 0."""
    units = order_value(price=F.lit(1).cast("decimal(10,2)")) * F.col("n")
    return (orders.groupBy(*by, year_month().alias(MONTH), "product_id").agg(F.sum("n").alias("n"), F.sum(units).alias("units"))
            .join(products.select("product_id", "price"), "product_id", "left").groupBy(*by, MONTH)
            .agg(F.sum("n").alias("orders"),
                 F.sum(F.coalesce((F.col("units") * F.col("price")).cast("decimal(38,4)"), F.lit(0))).cast("decimal(38,4)").alias("revenue")))


def apply_order_changes(spark: SparkSession, path: str, changes: DataFrame, products: DataFrame) -> DataFrame:
    """Apply one or more nights of changes to the store at ``path``; returns the months that each night restated.

    After a night an order is as in its newest change so far (by changed_at,
    then change_id); one whose change_type is 'cancel' is not in the store.
    Only months in which an order came, went or changed are written. One row per batch_date and such
    month: orders and revenue of that month before and after the night. A
    night applied again restates nothing; a run that broke off may be repeated.
    """
    version = F.struct("changed_at", "change_id")
    row = F.when(~F.col("change_type").eqNullSafe("cancel"), F.struct(*ORDER.names))
    nightly = changes.groupBy("order_id", "batch_date").agg(
        F.max_by(F.struct(row.alias("row")), version).alias("new"), F.max(version).alias("version"))
    seen = (spark.read.schema(VERSIONS).parquet(f"{path}/versions").join(nightly.select("order_id"), "order_id", "left_semi")
            .groupBy("order_id").agg(F.max("version").alias("seen")))
    nights = Window.partitionBy("order_id").orderBy("batch_date")
    earlier = F.max("version").over(nights.rowsBetween(Window.unboundedPreceding, -1))
    newest = F.greatest(F.col("seen"), F.col("earlier"))
    newer = (nightly.join(seen, "order_id", "left").withColumn("earlier", earlier)
             .filter(newest.isNull() | (F.col("version") > newest)))

    stored = read_months(spark, f"{path}/orders", ORDER)
    met = (stored.join(nightly.select("order_id"), "order_id", "left_semi")
           .select("order_id", F.struct(*ORDER.names).alias("stored")))
    steps = materialize(
        newer.join(met, "order_id", "left").select(
            "order_id", "batch_date", "version", "stored", F.col("new.row").alias("new"),
            F.when(F.row_number().over(nights) == 1, F.col("stored")).otherwise(F.lag("new.row").over(nights)).alias("old")),
        name="order-steps")

    moves = steps.filter(~F.col("old").eqNullSafe(F.col("new"))).select(
        "batch_date", F.inline(F.array(F.struct(F.col("old").alias("order"), F.lit(-1).alias("n")),
                                       F.struct(F.col("new").alias("order"), F.lit(1).alias("n")))))
    changed = _totals(moves.filter("order is not null").select("batch_date", "n", "order.*"), products, "batch_date")
    start = _totals(stored.filter("order_id is not null").drop(MONTH).withColumn("n", F.lit(1)), products)
    so_far = Window.partitionBy(MONTH).orderBy("batch_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = lambda c: F.coalesce(F.col(f"start.{c}"), F.lit(0)) + F.sum(f"changed.{c}").over(so_far)
    restated = (changed.alias("changed").join(start.alias("start"), MONTH, "left").select(
        "batch_date", MONTH, F.col("changed.orders").alias("more"), F.col("changed.revenue").alias("gain"),
        after("orders").alias("orders_after"), after("revenue").alias("revenue"))
        .select("batch_date", MONTH, (F.col("orders_after") - F.col("more")).alias("orders_before"), "orders_after",
                round_money(F.col("revenue") - F.col("gain")).alias("revenue_before"), round_money("revenue").alias("revenue_after")))
    restated = materialize(restated, name="restated-months")  # before the months it was computed from are replaced

    last = materialize(steps.groupBy("order_id").agg(
        F.any_value("stored").alias("stored"), F.max_by(F.struct("new"), "batch_date").alias("last"), F.max("version").alias("version"))
        .select("order_id", "stored", F.col("last.new").alias("new"), "version"), name="order-changes")
    differing = last.filter(~F.col("stored").eqNullSafe(F.col("new")))
    months = differing.select(F.explode(F.array_compact(F.array(year_month("stored.order_date"), year_month("new.order_date"))))).distinct()
    rewrite_months(spark, f"{path}/orders", stored, sorted(r[0] for r in months.collect()), differing.select("order_id"),
                   with_month(differing.filter("new is not null").select("new.*")))
    # Written last: until then, applying the changes again completes what a broken run left undone.
    last.select("order_id", "version").write.mode("append").parquet(f"{path}/versions")
    return restated
