"""The run of all raw reports, which shares sums, against each report on its own."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from orderlens.functions.expressions import WHITESPACE_CLASS, normalize_text
from orderlens.operators import cleaning, joins, reports
from orderlens.sources.tables import load_shop
from tests.conftest import rows


@pytest.mark.parametrize("source", ["sf0.01", "odd", "empty"])
def test_shared_sums_give_the_same_reports(spark, data_dir, source):
    t = load_shop(spark, f"{data_dir}/{'odd' if source == 'empty' else source}")
    orders = t.orders.limit(0) if source == "empty" else t.orders
    apart = {
        "order_totals": reports.order_totals(orders, t.products), "rating_coverage": reports.rating_coverage(orders),
        "customers_without_orders": joins.customers_without_orders(t.customers, orders),
        "customers_not_in_orders": joins.customers_not_in_orders(t.customers, orders),
        "city_return_rates": reports.city_return_rates(orders, t.customers),
        "top_customers": reports.top_customers(orders, t.products, t.customers),
        "customer_page": reports.customer_page(orders, t.products, t.customers),
        "category_revenue": reports.category_revenue(orders, t.products, t.customers)}
    together = {}
    for r in reports.raw_order_reports(orders, t.customers, t.products).collect():
        together.setdefault(r["report"], []).append(r["row"])
    for name, df in apart.items():
        rows = df.select(F.to_json(F.struct("*"), {"ignoreNullFields": "false"})).collect()
        assert sorted(together.get(name, [])) == sorted(r[0] for r in rows), name
    assert all(isinstance(json.loads(row), dict) for rows in together.values() for row in rows)


def _before_shuffle(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString().rsplit("Exchange", 1)[1]


def test_orders_are_dealt_out_before_they_are_summed(spark, data_dir, monkeypatch):
    t = load_shop(spark, f"{data_dir}/odd")
    stored = []
    monkeypatch.setattr(reports, "materialize", lambda df, name: stored.append(df) or df)
    reports.raw_order_reports(t.orders, t.customers, t.products)
    assert "Aggregate" not in _before_shuffle(stored[0])


def test_orders_are_dealt_out_before_they_are_counted(spark, data_dir):
    orders = load_shop(spark, f"{data_dir}/odd").orders
    counted = cleaning.counted_orders(orders)
    assert "Aggregate" not in _before_shuffle(counted)
    assert rows(counted) == rows(cleaning.natural_key_groups(orders).select(*counted.columns))


def test_trimmed_characters_are_those_of_the_white_space_class(spark):
    chars = spark.createDataFrame([(chr(i),) for i in range(1, 0x3100)], "c string")
    trimmed = chars.filter(normalize_text("c") == "")
    assert rows(trimmed) == rows(chars.filter(F.col("c").rlike(f"^{WHITESPACE_CLASS}$")))
