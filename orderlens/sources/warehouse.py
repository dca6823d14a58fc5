"""The typed order store: table definitions, full reloads, backfills and upserts.

Tables are Spark SQL tables over Parquet in a database of their own. A
reload replaces all rows with ``INSERT OVERWRITE`` semantics and binds
columns by name, so reruns give the same tables. A column backfill writes
the table again to a new location, since Parquet tables do not update in
place. The order store keeps a folder per order month, so that merging a batch
rewrites only the months that it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from orderlens.functions.expressions import year_month
from orderlens.operators.reports import loyalty_tier
from orderlens.sources.tables import conform

# Column definitions of the stored tables, in table order.
TABLE_DDL = {
    "orders": (
        "order_id STRING, customer_id STRING, product_id STRING, order_date DATE, "
        "quantity INT, discount_pct INT, payment_method STRING, rating INT, returned INT"
    ),
    "customers": (
        "customer_id STRING, name STRING, city STRING, city_tier INT, signup_date DATE, "
        "acquisition_source STRING"
    ),
    "products": "product_id STRING, product_name STRING, category STRING, price DECIMAL(10,2)",
}


def define_tables(spark: SparkSession, database: str, location: str) -> None:
    """Create the database and its three tables if absent."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    for table, ddl in TABLE_DDL.items():
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.`{table}` ({ddl}) USING parquet "
                  f"LOCATION '{location}/{table}'")


def reload_table(spark: SparkSession, df: DataFrame, table: str) -> None:
    """Replace every row of ``table`` with ``df``, columns bound by name."""
    columns = spark.table(table).columns
    df.select(*columns).write.insertInto(table, overwrite=True)


def reload_warehouse(spark: SparkSession, database: str, location: str,
                     orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Define the tables if needed, reload all three, report their shapes.

    Nothing is cleaned or deduplicated: the tables hold the landed rows.
    Columns: table_name, row_count, column_count.
    """
    define_tables(spark, database, location)
    for table, df in (("orders", orders), ("customers", customers), ("products", products)):
        reload_table(spark, df, f"`{database}`.`{table}`")
    shapes = None
    for table in TABLE_DDL:
        stored = spark.table(f"`{database}`.`{table}`")
        shape = stored.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(table).alias("table_name"), "row_count",
            F.lit(len(stored.columns)).alias("column_count"))
        shapes = shape if shapes is None else shapes.unionByName(shape)
    return shapes


def recreate_tables(spark: SparkSession, database: str, location: str,
                    orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Replace the three tables by ones of the declared columns and load all landed rows.

    Whatever columns, partitions and rows the tables had before are gone: the rows
    overwrite everything at a table's location before it is defined again. Returns one row per column of
    the new tables: table_name, position (from 1), column_name, column_type and
    filled_rows, the rows with a value in it.
    """
    tables = {"orders": orders, "customers": customers, "products": products}
    for table, df in tables.items():
        spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{table}`")
        columns = StructType.fromDDL(TABLE_DDL[table])
        conform(df, columns).write.mode("overwrite").parquet(f"{location}/{table}")
    define_tables(spark, database, location)
    parts = []
    for table in tables:
        name = f"`{database}`.`{table}`"
        fields = spark.table(name).schema.fields
        filled = spark.table(name).agg(*[F.count(f.name).alias(f.name) for f in fields])
        parts.append(filled.select(F.inline(F.array(*[
            F.struct(F.lit(table).alias("table_name"), F.lit(i).alias("position"), F.lit(f.name).alias("column_name"),
                     F.lit(f.dataType.simpleString()).alias("column_type"), F.col(f.name).alias("filled_rows"))
            for i, f in enumerate(fields, start=1)]))))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def backfill_loyalty_tier(customers: DataFrame) -> DataFrame:
    """Customers with ``loyalty_tier`` recomputed from city_tier for every row.

    Stored tiers are ignored; other columns and repeated rows are kept, so
    running it on its own output gives the same table.
    """
    cols = ["customer_id", "name", "city", "city_tier", "signup_date", "acquisition_source"]
    return customers.select(*cols, loyalty_tier().alias("loyalty_tier"))


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to a new location and return the stored table."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


MONTH = "order_month"  # partition column of an order store


def with_month(orders: DataFrame) -> DataFrame:
    """Orders with the partition column of an order store."""
    return orders.withColumn(MONTH, F.coalesce(year_month("order_date"), F.lit("none")))


def read_months(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """An order store with its months; rows without an order id only keep a month's folder."""
    return spark.read.schema(StructType([*schema.fields, StructField(MONTH, StringType())])).parquet(path)


def create_order_store(spark: SparkSession, path: str, schema: StructType) -> None:
    """An empty order store at a new path, with a folder per order month to come."""
    with_month(spark.createDataFrame([], schema)).write.partitionBy(MONTH).parquet(path)


def read_order_store(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The stored orders, one row per order id."""
    return read_months(spark, path, schema).filter("order_id is not null").drop(MONTH)


def merge_orders(spark: SparkSession, path: str, batch: DataFrame, version: str = "loaded_at") -> list[str]:
    """Upsert ``batch`` into the store at ``path`` by ``order_id``; returns the months written.

    A new id is inserted; a known one is replaced only by a strictly later
    ``version``. Copies within the batch collapse to the latest (of equal ones the
    smallest row), and rows without an id are left out, so running a batch again
    changes nothing. New orders are added to their months as further files. Only months that lose
    or change an order are written again; of the others, no more than ids, versions and months are read.
    """
    schema = batch.schema
    others = [c for c in schema.names if c not in ("order_id", version)]
    latest = with_month(batch.filter("order_id is not null").groupBy("order_id").agg(
        F.min(F.struct((-F.unix_micros(version)).alias("age"), *others)).alias("row")).select(
        *[F.timestamp_micros(-F.col("row.age")).alias(c) if c == version else c if c == "order_id" else f"row.{c}" for c in schema.names]))
    met = read_months(spark, path, schema).filter("order_id is not null").select(
        "order_id", F.col(version).alias("old_version"), F.col(MONTH).alias("old_month"))
    later = F.col("old_month").isNull() | (F.col(version) > F.col("old_version"))
    changes = latest.join(met, "order_id", "left").filter(F.coalesce(later, F.lit(False))).persist()
    try:
        touched = changes.select(MONTH, "old_month").distinct().collect()
        # Added first: the changes were found in files that the second step replaces.
        if any(r["old_month"] is None for r in touched):
            (changes.filter(F.col("old_month").isNull()).drop("old_version", "old_month")
             .write.mode("append").partitionBy(MONTH).parquet(path))
        replaced = changes.filter(F.col("old_month").isNotNull())
        rewrite_months(spark, path, read_months(spark, path, schema), sorted({m for r in touched if r["old_month"] for m in r}),
                       replaced.select("order_id"), replaced.drop("old_version", "old_month"))
    finally:
        changes.unpersist()
    return sorted({m for r in touched for m in r if m})


def rewrite_months(spark: SparkSession, path: str, stored: DataFrame, months: list[str],
                   replaced: DataFrame, rows: DataFrame) -> None:
    """Write ``months`` of the store at ``path`` again: without the order ids ``replaced``, and with ``rows``.

    ``stored`` is read from the same folders. Spark replaces them only after all new files are written.
    """
    if not months:
        return
    kept = stored.filter(F.col(MONTH).isin(months)).join(replaced, "order_id", "left_anti").filter("order_id is not null")
    # A row without an id keeps a month's folder in the overwrite when its last order has moved away.
    marks = spark.createDataFrame([(m,) for m in months], f"{MONTH} string")
    new = kept.unionByName(rows).unionByName(marks, allowMissingColumns=True)
    new.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(MONTH).parquet(path)
