"""Findings: the whole clean-basis analysis condensed to one record per group.

A findings record holds the cleaned and raw revenue totals and their
difference, the return rate per payment method, the riskiest
(method, city tier) segment, the true (outlier-corrected) peak month and
the outlier-inflated apparent peak. With no grouping it is one record for
the whole shop; grouped by city, category or customer it gives every group
its own record. Dedupe, the rating median and the quantity fences stay
global, so group totals add up to the overall total before rounding.

Plan shape: clean orders are reduced once to a fine fact table at
(group columns, method, tier, month, outlier flag) grain, which Spark
pre-aggregates per partition, so even a customer holding a large share of
the orders becomes a few rows. Every figure is then a small aggregate of
that table, and the figures of a group are assembled by a union and one
final group-by rather than by joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from collections.abc import Callable

from orderlens.functions.expressions import order_value, rate_pct, round_money, year_month
from orderlens.operators.cleaning import counted_orders
from orderlens.operators.joins import distinct_customers, stored_customers
from orderlens.operators.outliers import flag_outliers, iqr_fences

FINDINGS_SCHEMA = StructType([
    StructField("cleaned_total_revenue_inr", DoubleType()),
    StructField("raw_total_revenue_inr", DoubleType()),
    StructField("duplicate_reconciliation_delta_inr", DoubleType()),
    StructField("return_rate_by_payment", MapType(StringType(), DoubleType())),
    StructField("highest_risk_segment", StructType([
        StructField("payment_method", StringType()),
        StructField("city_tier", IntegerType()),
        StructField("return_rate_pct", DoubleType()),
    ])),
    StructField("true_peak_month", StructType([
        StructField("month", StringType()),
        StructField("revenue_inr", DoubleType()),
    ])),
    StructField("outlier_inflated_month", StructType([
        StructField("month", StringType()),
        StructField("apparent_revenue_inr", DoubleType()),
        StructField("corrected_revenue_inr", DoubleType()),
    ])),
    StructField("outlier_orders_in_month", LongType()),
])

FINDINGS_COLUMNS = [f.name for f in FINDINGS_SCHEMA.fields]


def findings_facts(kept: DataFrame, products: DataFrame, customers: DataFrame,
                   dims: list[str], only: DataFrame | None = None) -> DataFrame:
    """Clean orders reduced to (dims, method, tier, month, outlier) totals.

    ``kept`` holds the deduplicated orders. Each order is flagged against
    the global quantity fences. Per customer, orders are summed before the
    customers join on, so one placing a large share of all orders reaches the
    join as a few rows. For other groups, single orders stream past the
    hashed customers, which is their only shuffle. Columns: dims,
    payment_method, city_tier, year_month, is_outlier, value_sum, rated_n,
    returned_sum, orders and, if ``kept`` has ``group_rows`` (how many landed
    rows each order stands for), raw_sum, the value of all landed rows.
    ``only`` may hold the customer ids whose orders are summed.
    """
    flagged = flag_outliers(kept, iqr_fences(kept, "quantity"), "quantity")
    if only is not None:
        flagged = flagged.join(only, flagged["customer_id"].eqNullSafe(only[only.columns[0]]), "left_semi")
    priced = (flagged.join(products.select("product_id", "category", "price"), "product_id", "left")
              .withColumn("year_month", year_month()))
    value = order_value()
    sums = [F.sum(value).cast("decimal(38,4)").alias("value_sum"), F.count("returned").alias("rated_n"),
            F.sum("returned").alias("returned_sum"), F.count(F.lit(1)).alias("orders")]
    if "group_rows" in kept.columns:
        sums.append(F.sum(value * F.col("group_rows").cast("decimal(10,0)")).cast("decimal(38,4)").alias("raw_sum"))
    if "customer_id" in dims:
        per_customer = priced.groupBy(*[d for d in dims if d != "city"], "payment_method", "year_month", "is_outlier").agg(*sums)
        return per_customer.join(distinct_customers(customers).select("customer_id", "city", "city_tier"), "customer_id", "left")
    return (priced.join(stored_customers(customers, "city", "city_tier"), "customer_id", "left")
            .groupBy(*dims, "payment_method", "city_tier", "year_month", "is_outlier").agg(*sums))


def raw_facts(orders: DataFrame, products: DataFrame, customers: DataFrame,
              dims: list[str]) -> DataFrame:
    """Raw-basis value (all landed rows) at the ``dims`` grain.

    Rows are first summed per product, and per customer if ``dims`` needs
    that, as quantity x (100 - discount) / 100; the price, category and city
    then join onto those few rows. Unknown products have no value and a NULL category.
    """
    units = order_value(price=F.lit(1).cast("decimal(10,2)"))
    buyer = ["customer_id"] if set(dims) - {"category"} else []
    pairs = orders.groupBy(*buyer, "product_id").agg(F.sum(units).alias("units"))
    out = pairs.join(products.select("product_id", "category", "price"), "product_id", "left")
    if "city" in dims or "city_tier" in dims:
        dims_c = distinct_customers(customers).select("customer_id", "city", "city_tier")
        out = out.join(dims_c, "customer_id", "left")
    value = (F.col("units") * F.col("price")).cast("decimal(38,4)")
    return out.groupBy(*dims).agg(F.sum(value).alias("raw_sum"))


def findings_from_facts(facts: DataFrame, raw: DataFrame | None, by: list[str]) -> DataFrame:
    """One findings record per ``by`` group from the fine and raw fact tables; ``raw`` is None if ``facts`` has ``raw_sum``."""
    zero = F.lit(0).cast("decimal(38,4)")
    if by:
        # A group has few facts. Brought together, they are summed in steps without another shuffle.
        facts = facts.repartition(*by)

    rate = rate_pct("r", "n")
    riskiest = F.min(F.when(F.col("city_tier").isNotNull() & rate.isNotNull(),
                            F.struct((-rate).alias("rank"), "payment_method", "city_tier"))).alias("riskiest")
    methods = (facts.filter(F.col("payment_method").isNotNull())
               .groupBy(*by, "payment_method", "city_tier")
               .agg(F.sum("returned_sum").alias("r"), F.sum("rated_n").alias("n"))
               .groupBy(*by, "payment_method")
               .agg(F.sum("r").alias("r"), F.sum("n").alias("n"), riskiest)
               .groupBy(*by)
               .agg(F.map_from_entries(F.array_sort(F.collect_list(F.struct("payment_method", rate)))).alias("rates"),
                    F.min("riskiest").alias("riskiest")))
    segment = F.when(F.col("riskiest").isNotNull(), F.struct(
        "riskiest.payment_method", "riskiest.city_tier", (-F.col("riskiest.rank")).alias("return_rate_pct")))

    normal = ~F.col("is_outlier")
    raw_sum = F.sum("raw_sum" if raw is None else F.lit(None).cast("decimal(38,4)")).alias("raw_sum")
    monthly = (facts.groupBy(*by, "year_month")
               .agg(F.sum("value_sum").alias("all_sum"), F.sum("orders").alias("orders"), raw_sum,
                    F.sum(F.when(normal, F.col("value_sum"))).alias("normal_sum"),
                    F.sum(F.when(normal, F.col("orders"))).alias("normal_orders"),
                    F.sum(F.when(F.col("is_outlier"), F.col("orders"))).alias("outlier_orders"))
               .select(*by, "year_month", "all_sum", "orders", "raw_sum",
                       round_money(F.coalesce("all_sum", zero)).alias("rev"),
                       F.when(F.col("normal_orders") > 0,
                              round_money(F.coalesce("normal_sum", zero))).alias("cor"),
                       F.coalesce("outlier_orders", F.lit(0)).alias("outliers")))
    ym, rev, cor = F.col("year_month"), F.col("rev"), F.col("cor")
    peaks = monthly.groupBy(*by).agg(
        F.sum("all_sum").alias("clean_sum"), F.sum("orders").alias("clean_orders"), raw_sum,
        F.min_by(F.struct(ym.alias("month"), rev.cast("double").alias("apparent_revenue_inr"),
                          cor.cast("double").alias("corrected_revenue_inr"),
                          F.col("outliers")),
                 F.struct(-rev, ym)).alias("apparent"),
        F.min_by(F.struct(ym.alias("month"), cor.cast("double").alias("revenue_inr")),
                 F.when(cor.isNotNull(), F.struct(-cor, ym))).alias("true_peak"))

    union = peaks.unionByName(methods.select(*by, "rates", segment.alias("segment")), allowMissingColumns=True)
    if raw is not None:
        union = union.unionByName(raw.groupBy(*by).agg(F.sum("raw_sum").alias("raw_sum")), allowMissingColumns=True)

    def one(name: str):
        return F.any_value(name, ignoreNulls=True).alias(name)

    combined = union.groupBy(*by).agg(
        one("clean_orders"), one("clean_sum"), one("raw_sum"), one("rates"), one("segment"),
        one("apparent"), one("true_peak"))
    clean_total = round_money(F.coalesce("clean_sum", zero))
    raw_total = round_money(F.coalesce("raw_sum", zero))
    apparent = F.col("apparent")
    inflated = F.when(apparent.isNotNull(), F.struct(
        apparent.getField("month").alias("month"),
        apparent.getField("apparent_revenue_inr").alias("apparent_revenue_inr"),
        apparent.getField("corrected_revenue_inr").alias("corrected_revenue_inr")))
    true_peak = F.when(F.col("true_peak").isNotNull(), F.col("true_peak"))
    return combined.filter(F.col("clean_orders") > 0).select(
        *by,
        clean_total.cast("double").alias("cleaned_total_revenue_inr"),
        raw_total.cast("double").alias("raw_total_revenue_inr"),
        (raw_total - clean_total).cast("double").alias("duplicate_reconciliation_delta_inr"),
        F.col("rates").alias("return_rate_by_payment"),
        F.col("segment").cast(FINDINGS_SCHEMA["highest_risk_segment"].dataType)
        .alias("highest_risk_segment"),
        true_peak.cast(FINDINGS_SCHEMA["true_peak_month"].dataType).alias("true_peak_month"),
        inflated.cast(FINDINGS_SCHEMA["outlier_inflated_month"].dataType)
        .alias("outlier_inflated_month"),
        apparent.getField("outliers").cast("bigint").alias("outlier_orders_in_month"))


Store = Callable[[DataFrame], DataFrame]


def _as_is(df: DataFrame) -> DataFrame:
    return df


def build_findings(orders: DataFrame, products: DataFrame, customers: DataFrame,
                   by: str | None = None, kept: DataFrame | None = None,
                   store: Store = _as_is, only: DataFrame | None = None) -> DataFrame:
    """Findings for the whole shop (``by=None``) or per ``by`` group.

    ``by`` is ``city``, ``category`` or ``customer_id``; a NULL group value
    (an unknown customer or product, or a NULL attribute) is a group too.
    ``kept`` may be a stored table of the deduplicated orders; with their
    ``group_rows`` the landed orders need not be read again. ``store``
    is applied to the fact tables, which every figure reads; passing a
    function that writes them to shared storage (``session.materialize``)
    computes each once instead of once per figure. ``only`` may hold, in its one
    column, the customer ids to make records for. The quantity fences stay those of all orders.
    """
    dims = [by] if by else []
    kept = counted_orders(orders) if kept is None else kept
    facts = store(findings_facts(kept, products, customers, dims, only))
    raw = None if "raw_sum" in facts.columns else store(raw_facts(orders, products, customers, dims))
    return findings_from_facts(facts, raw, dims)


def findings_for_groupings(orders: DataFrame, products: DataFrame, customers: DataFrame,
                           groupings: list[list[str]], kept: DataFrame | None = None,
                           store: Store = _as_is) -> list[DataFrame]:
    """Findings for several groupings from shared fact tables.

    The fact tables are built once at the union of all grouping columns
    (e.g. ``[[], ["city"]]`` builds them per city) and every grouping rolls
    up from them. Returns one DataFrame per grouping, in order.
    """
    dims = sorted({c for g in groupings for c in g})
    kept = counted_orders(orders) if kept is None else kept
    facts = store(findings_facts(kept, products, customers, dims))
    raw = None if "raw_sum" in facts.columns else store(raw_facts(orders, products, customers, dims))
    return [findings_from_facts(facts, raw, list(g)) for g in groupings]


SCOPES = ("all", "city", "category")


def scoped_findings(orders: DataFrame, products: DataFrame, customers: DataFrame,
                    kept: DataFrame | None = None, store: Store = _as_is) -> DataFrame:
    """Findings per narrative scope: the shop, each city, each category.

    Columns: scope, scope_value, then the findings fields. The fine fact
    table is built once at (city, category) grain and every scope is
    rolled up from it.
    """
    groupings = [[] if scope == "all" else [scope] for scope in SCOPES]
    parts = findings_for_groupings(orders, products, customers, groupings, kept, store)
    out = None
    for scope, part in zip(SCOPES, parts):
        value = F.lit(None).cast("string") if scope == "all" else F.col(scope)
        part = part.select(F.lit(scope).alias("scope"), value.alias("scope_value"),
                           *FINDINGS_COLUMNS)
        out = part if out is None else out.unionByName(part)
    return out
