"""Data-quality audits the landing store never enforces.

Parquet tables accept repeated keys, orphan references, NULLs in NOT NULL
columns and over-long text. These jobs list or count such rows so they
can be fixed at the source. Each is one grouped pass or one anti join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.expressions import normalize_text
from orderlens.operators.joins import stored_customers


def key_violations(df: DataFrame, key: str) -> DataFrame:
    """Key values held by more than one row, plus NULL if any row has none.

    Columns: key, row_count. Values compare exactly.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
    return counts.filter((F.col("row_count") > 1) | F.col(key).isNull())


def orphan_rows(child: DataFrame, parent: DataFrame, key: str, child_id: str,
                parent_name: str) -> DataFrame:
    """Child rows whose non-NULL ``key`` matches no parent row (anti join).

    Columns: child_id, parent (``parent_name``), missing_id.
    """
    return (child.filter(F.col(key).isNotNull())
            .join(parent.select(key), key, "left_anti")
            .select(child_id, F.lit(parent_name).alias("parent"),
                    F.col(key).alias("missing_id")))


def order_orphans(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Orders whose customer or product reference has no parent row.

    Customer ids are hashed and the orders stream past them, so that a
    customer holding a large share of the orders takes no more memory than others.
    """
    return (orphan_rows(orders, customers.hint("shuffle_hash"), "customer_id", "order_id", "customer")
            .unionByName(orphan_rows(orders, products, "product_id", "order_id", "product")))


@dataclass(frozen=True)
class ColumnRule:
    """A declared column constraint: NOT NULL and/or a maximum length."""

    column: str
    not_null: bool = False
    max_length: int | None = None


# The source's declared column constraints, per landed table.
DECLARED_RULES: dict[str, tuple[ColumnRule, ...]] = {
    "shoppers": (
        ColumnRule("customer_id", True, 10),
        ColumnRule("name", True, 50),
        ColumnRule("city", True, 50),
        ColumnRule("city_tier", True),
        ColumnRule("signup_date", True),
        ColumnRule("acquisition_source", True, 20),
        ColumnRule("loyalty_tier", False, 10),
    ),
    "catalog": (
        ColumnRule("product_id", True, 10),
        ColumnRule("product_name", True, 100),
        ColumnRule("category", True, 30),
        ColumnRule("price", True),
    ),
    "shop_orders": (
        ColumnRule("order_id", True, 10),
        ColumnRule("customer_id", True, 10),
        ColumnRule("product_id", True, 10),
        ColumnRule("order_date", True),
        ColumnRule("quantity", True),
        ColumnRule("payment_method", True, 10),
        ColumnRule("returned", True),
    ),
}


def column_violations(df: DataFrame, table_name: str,
                      rules: tuple[ColumnRule, ...]) -> DataFrame:
    """Rows breaking each rule, zero counts included, from one aggregate pass.

    Length counts Unicode characters of the stored value; NULL has no
    length. Columns: table_name, column_name, rule, violations.
    """
    aggs, entries = [], []
    for i, rule in enumerate(rules):
        if rule.not_null:
            aggs.append(F.count_if(F.col(rule.column).isNull()).alias(f"v{i}n"))
            entries.append((rule.column, "not_null", f"v{i}n"))
        if rule.max_length is not None:
            too_long = F.char_length(F.col(rule.column)) > F.lit(rule.max_length)
            aggs.append(F.count_if(F.coalesce(too_long, F.lit(False))).alias(f"v{i}m"))
            entries.append((rule.column, "max_length", f"v{i}m"))
    counts = df.agg(*aggs)
    structs = [F.struct(F.lit(table_name).alias("table_name"), F.lit(c).alias("column_name"),
                        F.lit(r).alias("rule"), F.col(v).alias("violations"))
               for c, r, v in entries]
    return counts.select(F.inline(F.array(*structs)))


def table_shape(df: DataFrame, table_name: str) -> DataFrame:
    """One row: table_name, row_count, column_count."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(table_name).alias("table_name"), "row_count",
        F.lit(len(df.columns)).alias("column_count"))


def table_shapes(tables: dict[str, DataFrame]) -> DataFrame:
    """Row and column counts of each table, one row per table."""
    shapes = [table_shape(df, name) for name, df in tables.items()]
    out = shapes[0]
    for s in shapes[1:]:
        out = out.unionByName(s)
    return out


def value_profile(df: DataFrame, col: str, normalize: bool = False) -> DataFrame:
    """Distinct non-NULL values with their row counts and the number of values."""
    value = normalize_text(col) if normalize else F.col(col)
    counts = (df.select(value.alias(col)).filter(F.col(col).isNotNull())
              .groupBy(col).agg(F.count(F.lit(1)).alias("order_count")))
    distinct_n = counts.agg(F.count(F.lit(1))).scalar()
    return counts.withColumn("distinct_in_stage", distinct_n)


def payment_method_profile(orders: DataFrame) -> DataFrame:
    """Payment method spellings and counts, as stored and after normalising."""
    raw = value_profile(orders, "payment_method").withColumn("stage", F.lit("raw"))
    norm = (value_profile(orders, "payment_method", normalize=True)
            .withColumn("stage", F.lit("normalized")))
    return (raw.unionByName(norm)
            .select("stage", "payment_method", "order_count", "distinct_in_stage"))


def orders_before_signup(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders dated before their customer's signup, with the gap in days.

    One row per distinct order id; orders of NULL or unknown customers are
    not listed.
    """
    signups = stored_customers(customers, "signup_date")
    early = (orders.select("order_id", "customer_id", "order_date")
             .join(signups, "customer_id", "inner")
             .filter(F.col("order_date") < F.col("signup_date")))
    return (early.dropDuplicates(["order_id"])
            .select("order_id", "customer_id", "order_date", "signup_date",
                    F.datediff("signup_date", "order_date").alias("days_early")))
