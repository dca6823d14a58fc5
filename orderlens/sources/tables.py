"""Loading the landed tables with their declared schemas.

A folder holds one Parquet dataset per table. Columns are selected by name
and cast to the declared types, so a reader never depends on column order
and Spark prunes every column a job does not use.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ORDERS_SCHEMA = StructType([
    StructField("order_id", StringType()),
    StructField("customer_id", StringType()),
    StructField("product_id", StringType()),
    StructField("order_date", DateType()),
    StructField("quantity", IntegerType()),
    StructField("discount_pct", IntegerType()),
    StructField("payment_method", StringType()),
    StructField("rating", IntegerType()),
    StructField("returned", IntegerType()),
    StructField("loaded_at", TimestampType()),
])

CUSTOMERS_SCHEMA = StructType([
    StructField("customer_id", StringType()),
    StructField("name", StringType()),
    StructField("city", StringType()),
    StructField("city_tier", IntegerType()),
    StructField("signup_date", DateType()),
    StructField("acquisition_source", StringType()),
    StructField("loyalty_tier", StringType()),
])

PRODUCTS_SCHEMA = StructType([
    StructField("product_id", StringType()),
    StructField("product_name", StringType()),
    StructField("category", StringType()),
    StructField("price", DecimalType(10, 2)),
])

CSV_LINES_SCHEMA = StructType([
    StructField("file_name", StringType()),
    StructField("line_no", IntegerType()),
    StructField("line", StringType()),
])

MODEL_REPLIES_SCHEMA = StructType([
    StructField("reply_id", LongType()),
    StructField("scope", StringType()),
    StructField("scope_value", StringType()),
    StructField("status", StringType()),
    StructField("narrative", StringType()),
    StructField("tokens", LongType()),
    StructField("message", StringType()),
    StructField("received_at", TimestampType()),
])

# Landed table name -> declared schema.
SCHEMAS = {
    "shop_orders": ORDERS_SCHEMA,
    "shoppers": CUSTOMERS_SCHEMA,
    "catalog": PRODUCTS_SCHEMA,
    "order_csv_lines": CSV_LINES_SCHEMA,
    "model_replies": MODEL_REPLIES_SCHEMA,
}


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns by name and cast them to its types.

    A column the input lacks is added as NULL, so an optional column such
    as ``loyalty_tier`` may be absent from a landed file.
    """
    from pyspark.sql import functions as F

    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landed table ``<folder>/<name>.parquet`` with its schema."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    schema = SCHEMAS.get(name)
    return conform(df, schema) if schema is not None else df


@dataclass(frozen=True)
class ShopTables:
    """The three core tables of the shop."""

    orders: DataFrame
    customers: DataFrame
    products: DataFrame


def load_shop(spark: SparkSession, folder: str, file_format: str = "parquet") -> ShopTables:
    """Orders, customers and products from a folder of landed tables.

    With ``file_format="csv"`` the tables are CSV files named after them.
    """
    def table(name: str) -> DataFrame:
        if file_format == "csv":
            return csv_scan(spark, f"{folder.rstrip('/')}/{name}.csv", SCHEMAS[name])
        return read_table(spark, folder, name)

    return ShopTables(orders=table("shop_orders"), customers=table("shoppers"), products=table("catalog"))


# How tables are saved as CSV: fields with commas, quotes or line breaks are quoted, white space is
# kept, an empty text is written as "" and NULL as nothing.
_SAVED_CSV = {"header": "true", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
              "ignoreTrailingWhiteSpace": "false", "lineSep": "\n"}
# A file with quoted line breaks is read by one task, so files are kept small.
_ROWS_PER_CSV_FILE = 1_000_000
# What the reader puts in place of nothing before it becomes NULL: a private character, so that "" stays apart.
_NOTHING = "\ue000"


def save_as_csv(df: DataFrame, path: str) -> None:
    """Write a table as CSV files with a header row, such that ``read_saved_csv`` gives the same rows."""
    (df.write.options(**_SAVED_CSV, emptyValue='""', nullValue="").option("maxRecordsPerFile", _ROWS_PER_CSV_FILE)
     .csv(path))


def read_saved_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A table saved by ``save_as_csv``, its columns bound to ``schema`` by header name."""
    raw = spark.read.options(**_SAVED_CSV, multiLine="true", emptyValue="", nullValue=_NOTHING, maxCharsPerColumn="-1").csv(path)
    return conform(raw, schema)


def csv_scan(spark: SparkSession, path: str, schema: StructType | None = None,
             null_values: tuple[str, ...] = ("NULL", "")) -> DataFrame:
    """Read CSV files with a header and quoted fields.

    Fields are read as text and bound to ``schema`` by header name, so
    column order in the file does not matter and extra columns are
    dropped; the listed tokens (and empty fields) are NULL. Values that do
    not fit their declared type become NULL rather than failing the read.
    Without a schema Spark infers the types from the data.
    """
    from pyspark.sql import functions as F

    raw = (spark.read.option("header", "true").option("quote", '"').option("escape", '"')
           .option("mode", "PERMISSIVE"))
    if schema is None:
        return (raw.option("inferSchema", "true")
                .option("nullValue", next((t for t in null_values if t), "")).csv(path))
    raw = raw.csv(path)
    present = set(raw.columns)
    tokens = [t for t in null_values if t != ""]

    def value(name: str):
        c = F.col(f"`{name}`")
        return F.when(c.isNull() | c.isin(*tokens) if tokens else c.isNull(), F.lit(None)).otherwise(c)

    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(value(field.name).try_cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return raw.select(*cols)
