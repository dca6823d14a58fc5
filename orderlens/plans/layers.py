"""Do the layers agree? Figures that two layers both hold, side by side.

The store, the raw reports, the analysis and the narrative are each made from
what the one before saved. A figure lost or altered on the way fails its check.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.expressions import MONEY, order_value
from orderlens.plans.narrative import check_counts
from orderlens.sources.tables import ShopTables


@dataclass(frozen=True)
class SavedLayers:
    """What the layers saved, as read back."""

    store: ShopTables
    raw_reports: DataFrame
    clean_orders: DataFrame
    dropped_orders: DataFrame
    findings: DataFrame
    narrative: DataFrame


def _value(orders: DataFrame, products: DataFrame, sign: int = 1) -> DataFrame:
    """Unrounded order value per month. Orders are summed per product before prices join."""
    units = F.sum(order_value(price=F.lit(sign).cast("decimal(10,2)"))).alias("units")
    return (orders.groupBy(F.trunc("order_date", "month").alias("month"), "product_id").agg(units)
            .join(products.select("product_id", "price"), "product_id")
            .groupBy("month").agg(F.sum((F.col("units") * F.col("price")).cast("decimal(38,4)")).alias("value")))


def _total(values: DataFrame) -> Column:
    return values.agg(F.round(F.sum("value"), 2)).scalar()


def layer_checks(landed: ShopTables, saved: SavedLayers) -> DataFrame:
    """One row per check: check_name, expected (the earlier layer's figure), actual (the later one's), passed.

    Without orders, all figures are 0.
    """
    rows = lambda df: df.agg(F.count(F.lit(1))).scalar()
    store, products = saved.store, saved.store.products
    report = saved.raw_reports.filter("report = 'order_totals'").agg(F.max(F.get_json_object("row", "$.total_revenue"))).scalar()
    text = saved.narrative.agg(F.max("narrative")).scalar()
    tested, missed = check_counts(F.col("narrative"))
    figures = saved.findings.withColumn("narrative", text).select(tested.alias("tested"), (tested - missed).alias("found"))
    found = lambda df, column: df.agg(F.max(column)).scalar()
    cleaned = found(saved.findings, "cleaned_total_revenue_inr")
    kept_value = _value(store.orders, products).unionByName(_value(saved.dropped_orders, products, sign=-1))
    checks = {
        "stored_orders": (rows(landed.orders), rows(store.orders)),
        "stored_customers": (rows(landed.customers), rows(store.customers)),
        "stored_products": (rows(landed.products), rows(store.products)),
        "raw_total": (report, found(saved.findings, "raw_total_revenue_inr")),
        "cleaned_total": (_total(kept_value), cleaned),
        "monthly_total": (cleaned, _total(_value(saved.clean_orders, products))),
        "narrative_figures": (found(figures, "tested"), found(figures, "found")),
    }
    money = lambda figure: F.coalesce(figure.cast(MONEY), F.lit(0).cast(MONEY))
    both = F.array(*[F.struct(F.lit(name).alias("check_name"), money(expected).alias("expected"), money(actual).alias("actual"))
                     for name, (expected, actual) in checks.items()])
    one = saved.findings.sparkSession.range(1)
    return one.select(F.inline(both)).withColumn("passed", F.col("expected") == F.col("actual"))
