"""Structured Streaming jobs over landed order files.

Orders arrive as Parquet files in load order. Every job reads them with
``readStream``, keeps its progress in a checkpoint folder and writes
append-only output, so a stopped job resumes where it left off and a
micro-batch that is replayed after a failure writes nothing twice.

* ``start_clean_ingest``: normalises payment methods and keeps one row per
  natural key, the first to arrive (earliest ``loaded_at``, then smallest
  ``order_id``), however late a repeat arrives. It also writes an alert for
  every double-submitted order, naming the order it repeats. Few orders are
  repeated, so hashes of the keys are counted first and only orders whose
  hash occurs again are sorted into groups; across batches the stored clean table is the keyed
  state. Of it, only the order months that the batch holds are read, and only
  rows whose key has the hash of one in the batch are compared in full. Replaying a batch finds its rows already stored and adds none.
* ``start_running_aggregate``: a streaming ``groupBy`` in update mode (state
  per month or per method, so it stays small); each batch appends its
  updated rows tagged with the batch id, and ``read_running_aggregate``
  takes the latest row per key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from orderlens.functions.expressions import normalize_text, order_value, rate_pct, round_money
from orderlens.operators.cleaning import NATURAL_KEY, ORDER_COLUMNS
from orderlens.session import materialize
from orderlens.sources.tables import ORDERS_SCHEMA

PARTITION = "order_month"


def read_order_stream(spark: SparkSession, source: str, schema: StructType = ORDERS_SCHEMA,
                      files_per_batch: int | None = 1) -> DataFrame:
    """Landed order files under ``source`` as a stream, oldest file first."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(source)


def _key_match(left: str, right: str) -> Column:
    # Plain equality on the partition column (never NULL: order dates are
    # always present) lets Spark prune the stored table's partitions.
    same_month = F.col(f"{left}.{PARTITION}") == F.col(f"{right}.{PARTITION}")
    return reduce(lambda a, b: a & b, [
        F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in NATURAL_KEY
    ], same_month)


def _read_if_present(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


CLEAN_SCHEMA = StructType(list(ORDERS_SCHEMA.fields)).add(PARTITION, "string")
ALERT_SCHEMA = (StructType()
                .add("order_id", "string").add("first_order_id", "string")
                .add("customer_id", "string").add("order_date", "date")
                .add("loaded_at", "timestamp").add("first_loaded_at", "timestamp")
                .add(PARTITION, "string"))
ALERT_COLUMNS = [f.name for f in ALERT_SCHEMA.fields if f.name != PARTITION]


def clean_batch(batch: DataFrame, clean_path: str, alerts_path: str) -> None:
    """Fold one micro-batch into the clean table and the alert table.

    Appends the first order of every new key, then alerts for the orders that repeat one.
    """
    spark = batch.sparkSession
    orders = (batch.withColumn("payment_method", normalize_text("payment_method"))
              .withColumn(PARTITION, F.date_format("order_date", "yyyy-MM")))
    # A few dozen months at most, given to the scans as literals so that they list only those partitions.
    months = [r[0] for r in orders.select(PARTITION).distinct().collect()]
    touched = F.col(PARTITION).isin(months)

    stored = _read_if_present(spark, clean_path, CLEAN_SCHEMA).filter(touched)
    known = _stored_firsts(orders, stored)
    marked = _mark_repeated(orders, known).persist()
    try:
        several = marked.filter("repeated").drop("repeated")
        groups = _batch_groups(several, known)
        firsts = groups.filter(F.col("stored").isNull()).select(*NATURAL_KEY, PARTITION, "first.*")
        (marked.filter("repeated is null").drop("repeated").unionByName(firsts).select(*ORDER_COLUMNS, PARTITION)
         .write.mode("append").partitionBy(PARTITION).parquet(clean_path))
        seen = _read_if_present(spark, alerts_path, ALERT_SCHEMA).filter(touched).select("order_id", PARTITION)
        (_repeats(several, groups).join(seen, ["order_id", PARTITION], "left_anti")
         .write.mode("append").partitionBy(PARTITION).parquet(alerts_path))
    finally:
        marked.unpersist()


def _mark_repeated(orders: DataFrame, known: DataFrame) -> DataFrame:
    """``orders`` with ``repeated``: true if the hash of the natural key occurs again in them or in ``known``, else NULL.

    Orders stream past the hashes that occur again, so no task sorts them.
    """
    key = F.xxhash64(PARTITION, *NATURAL_KEY).alias("key")
    again = materialize(orders.select(key).groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("key")
                        .union(known.select(key)).distinct().withColumn("repeated", F.lit(True)), name="repeated-keys")
    return orders.withColumn("key", key).join(again.hint("shuffle_hash"), "key", "left").drop("key")


def _batch_groups(orders: DataFrame, known: DataFrame) -> DataFrame:
    """One row per natural key of ``orders``: its first and last order, their number and the stored first one, if any."""
    order = F.struct("loaded_at", "order_id")
    groups = orders.groupBy(*NATURAL_KEY, PARTITION).agg(
        F.min(order).alias("first"), F.max(order).alias("last"), F.count(F.lit(1)).alias("group_rows"))
    stored = F.when(F.col("s.order_id").isNotNull(), F.struct("s.loaded_at", "s.order_id"))
    return materialize(groups.alias("b").join(known.alias("s"), _key_match("b", "s"), "left")
                       .select("b.*", stored.alias("stored")), name="repeated-orders")


def _stored_firsts(orders: DataFrame, stored: DataFrame) -> DataFrame:
    """The rows of ``stored`` whose natural key may be in ``orders``; others only by a hash collision.

    Orders are seldom repeated in a later batch, so hashes are matched first. What they
    leave is stored, so that its measured size decides how it is joined.
    """
    key = F.xxhash64(PARTITION, *NATURAL_KEY).alias("key")
    met = materialize(stored.select(key).join(orders.select(key), "key", "left_semi").distinct(), name="met-keys")
    return materialize(stored.withColumn("key", key).join(met, "key", "left_semi").drop("key"), name="met-orders")


def _repeats(orders: DataFrame, groups: DataFrame) -> DataFrame:
    """An alert for every order that repeats its key's first one.

    One or two orders of a key stand in its group; larger groups, which are few, are looked up in ``orders``.
    """
    groups = (groups.filter((F.col("group_rows") > 1) | F.col("stored").isNotNull())
              .withColumn("origin", F.coalesce("stored", "first")))
    few = groups.filter(F.col("group_rows") <= 2).select(
        "customer_id", "order_date", PARTITION, "origin", F.inline(F.array("first", "last")))
    larger = materialize(groups.filter(F.col("group_rows") > 2).select(*NATURAL_KEY, PARTITION, "origin"), name="larger-groups")
    many = (orders.alias("o").join(larger.alias("g"), _key_match("o", "g"))
            .select("o.customer_id", "o.order_date", f"o.{PARTITION}", "g.origin", "o.loaded_at", "o.order_id"))
    return (few.unionByName(many).filter(F.col("order_id") != F.col("origin.order_id"))
            .select("order_id", F.col("origin.order_id").alias("first_order_id"), "customer_id", "order_date",
                    "loaded_at", F.col("origin.loaded_at").alias("first_loaded_at"), PARTITION)
            .dropDuplicates(["order_id", PARTITION]))


def start_clean_ingest(spark: SparkSession, source: str, clean_path: str, alerts_path: str,
                       checkpoint: str, available_now: bool = True,
                       files_per_batch: int | None = 1) -> StreamingQuery:
    """Start the clean-ingest stream; it also writes duplicate alerts."""
    stream = read_order_stream(spark, source, files_per_batch=files_per_batch)
    writer = (stream.writeStream
              .foreachBatch(lambda df, _batch_id: clean_batch(df, clean_path, alerts_path))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_clean_orders(spark: SparkSession, clean_path: str) -> DataFrame:
    """The stream's clean table: one row per natural key, methods normalised."""
    return _read_if_present(spark, clean_path, CLEAN_SCHEMA).select(*ORDER_COLUMNS)


def read_duplicate_alerts(spark: SparkSession, alerts_path: str) -> DataFrame:
    """The stream's alerts: one row per double-submitted order id."""
    return _read_if_present(spark, alerts_path, ALERT_SCHEMA).select(*ALERT_COLUMNS)


# Running aggregates ------------------------------------------------------


def monthly_revenue_stream(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Raw revenue and order count per order month over a stream of orders.

    The catalogue is a static table joined to every micro-batch; the month
    comes from the order date, so late rows still update their month.
    """
    joined = orders.join(products.select("product_id", "price"), "product_id", "inner")
    return (joined.groupBy(F.date_format("order_date", "yyyy-MM").alias("year_month"))
            .agg(F.count(F.lit(1)).alias("order_count"),
                 F.sum(order_value()).alias("value_sum")))


def finish_monthly_revenue(latest: DataFrame) -> DataFrame:
    """Round the running sums: year_month, order_count, revenue."""
    zero = F.lit(0).cast("decimal(38,4)")
    return latest.select("year_month", "order_count",
                         round_money(F.coalesce("value_sum", zero)).alias("revenue"))


def payment_rates_stream(orders: DataFrame) -> DataFrame:
    """Running order and return counts per normalised payment method."""
    method = normalize_text("payment_method")
    return (orders.filter(method.isNotNull())
            .groupBy(method.alias("payment_method"))
            .agg(F.count("returned").alias("order_count"),
                 F.sum("returned").cast("bigint").alias("returned_orders")))


def finish_payment_rates(latest: DataFrame) -> DataFrame:
    """Add the rounded rate: payment_method, order_count, returned_orders, return_rate_pct."""
    return latest.select("payment_method", "order_count", "returned_orders",
                         rate_pct("returned_orders", "order_count").alias("return_rate_pct"))


def start_running_aggregate(aggregated: DataFrame, out_path: str, checkpoint: str,
                            available_now: bool = True) -> StreamingQuery:
    """Run a streaming aggregate in update mode, appending each batch's updates."""
    def append(df: DataFrame, batch_id: int) -> None:
        df.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(out_path)

    writer = (aggregated.writeStream.outputMode("update").foreachBatch(append)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_running_aggregate(spark: SparkSession, out_path: str, keys: list[str]) -> DataFrame:
    """The latest appended row per key (a replayed batch's rows are identical)."""
    updates = spark.read.parquet(out_path)
    values = [c for c in updates.columns if c not in keys and c != "batch_id"]
    latest = updates.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col("batch_id")).alias("v"))
    return latest.select(*keys, "v.*")
