"""Nightly changes, past findings, agreeing layers, baskets and forecasts on small tables made up for the tests."""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import functions as F

from orderlens import jobs
from orderlens.operators import baskets, demand
from orderlens.plans.findings import FINDINGS_COLUMNS, build_findings
from orderlens.plans.history import findings_history
from orderlens.plans.layers import layer_checks
from orderlens.session import materialize, new_run_dir
from orderlens.sources import order_changes
from orderlens.sources.tables import ORDERS_SCHEMA, PRODUCTS_SCHEMA, load_shop
from tests.conftest import rows

ORDER = "order_id string, customer_id string, product_id string, order_date date, quantity int, discount_pct int, payment_method string, rating int, returned int"
CHANGE = f"change_id long, batch_date date, change_type string, changed_at timestamp, {ORDER}"


def order(order_id, month, quantity, customer="C1", product="P1"):
    return (order_id, customer, product, dt.date(2025, month, 5), quantity, None, "UPI", None, 0)


def change(change_id, night, kind, hour, *row):
    return (change_id, dt.date(2026, 1, night), kind, dt.datetime(2026, 1, 1, hour), *row)


def catalog(spark, *products):
    return spark.createDataFrame([(p, p, "Soap", 10) for p in products], "product_id string, product_name string, category string, price int").select(
        *[F.col(f.name).cast(f.dataType) for f in PRODUCTS_SCHEMA])


def test_changes_take_effect_once_and_in_order(spark):
    orders = spark.createDataFrame([order("O1", 1, 1), order("O1", 1, 1), order("O2", 1, 2), order("O3", 3, 3)], ORDER)
    nights = [
        [change(1, 1, "upsert", 5, *order("O1", 2, 1)), change(2, 1, "upsert", 5, *order("O4", 3, None))],  # moved; new
        [change(3, 2, "cancel", 9, *order("O2", 1, 2)), change(4, 2, "upsert", 4, *order("O1", 1, 9)),  # cancelled; overtaken
         change(5, 2, "upsert", 6, *order("O4", 3, None))],  # sent again
        [change(6, 3, "upsert", 8, *order("O2", 1, 7)), change(7, 3, "Cancel", 9, *order("O3", 3, 4))],  # late; no cancellation
        [change(8, 4, "upsert", 9, *order("O2", 1, 5)), change(9, 4, "cancel", 9, *order("O9", 6, 5))],  # comes back; was never there
    ]
    expected = [[("2025-01", 2, 1, 30, 20), ("2025-02", 0, 1, 0, 10), ("2025-03", 1, 2, 30, 30)], [("2025-01", 1, 0, 20, 0)],
                [("2025-03", 2, 2, 30, 40)], [("2025-01", 0, 1, 0, 50)]]
    prices = catalog(spark, "P1")
    store = new_run_dir(spark, "changed-orders")
    order_changes.create_change_store(spark, store, orders)
    months = lambda df: sorted((r["order_month"], r["orders_before"], r["orders_after"], int(r["revenue_before"]), int(r["revenue_after"]))
                               for r in df.collect())
    for night, restated in zip(nights, expected, strict=True):
        batch = spark.createDataFrame(night, CHANGE)
        assert months(order_changes.apply_order_changes(spark, store, batch, prices)) == restated
        assert months(order_changes.apply_order_changes(spark, store, batch, prices)) == []
    end = rows(order_changes.stored_orders(spark, store))
    assert end == sorted(rows(spark.createDataFrame([order("O1", 2, 1), order("O2", 1, 5), order("O3", 3, 4), order("O4", 3, None)], ORDER)))

    at_once = new_run_dir(spark, "changed-orders")
    order_changes.create_change_store(spark, at_once, orders)
    every = order_changes.apply_order_changes(spark, at_once, spark.createDataFrame(sum(nights, []), CHANGE), prices)
    assert months(every) == sorted(sum(expected, []))
    assert rows(order_changes.stored_orders(spark, at_once)) == end


def test_orders_are_dealt_out_before_they_are_sorted(spark):
    orders = spark.createDataFrame([order("O1", 2, 1), order("O1", 1, 9), order("O2", 1, 2)], ORDER)
    once = order_changes.one_per_id(orders)
    assert rows(once) == rows(spark.createDataFrame([order("O1", 1, 9), order("O2", 1, 2)], ORDER))
    before_shuffle = once._jdf.queryExecution().executedPlan().toString().rsplit("Exchange", 1)[1]
    assert "Aggregate" not in before_shuffle and "Sort" not in before_shuffle


def test_past_findings_equal_those_of_the_orders_loaded_by_then(spark, data_dir):
    shop = load_shop(spark, f"{data_dir}/odd")
    found = materialize(findings_history(shop.orders, shop.products, shop.customers, materialize))
    months = [r[0] for r in found.select("as_of_month").orderBy("as_of_month").collect()]
    assert months == sorted(r[0] for r in shop.orders.select(F.date_format("loaded_at", "yyyy-MM")).distinct().collect())
    for month in (months[0], months[13], months[-1]):
        loaded = shop.orders.filter(F.date_format("loaded_at", "yyyy-MM") <= month)
        then = build_findings(loaded, shop.products, shop.customers, store=materialize)
        assert found.filter(F.col("as_of_month") == month).select(*FINDINGS_COLUMNS).collect() == then.collect()


def test_altered_figures_fail_their_checks(spark, data_dir, monkeypatch):
    seen = {}
    monkeypatch.setattr(jobs.layers, "layer_checks", lambda landed, saved: seen.update(landed=landed, saved=saved))
    jobs.three_layer_run(spark, f"{data_dir}/odd")
    landed, saved = seen["landed"], seen["saved"]
    failed = lambda **altered: {r["check_name"] for r in layer_checks(landed, dataclasses.replace(saved, **altered)).collect() if not r["passed"]}
    assert failed() == set()
    more = saved.findings.withColumn("cleaned_total_revenue_inr", F.col("cleaned_total_revenue_inr") + 1)
    assert failed(findings=more) == {"cleaned_total", "monthly_total", "narrative_figures"}
    assert failed(narrative=saved.narrative.withColumn("narrative", F.lit("Nothing"))) == {"narrative_figures"}
    assert failed(clean_orders=saved.clean_orders.filter("order_date > '2024-03-01'")) == {"monthly_total"}


def test_layers_agree_without_orders(spark, data_dir, tmp_path):
    shop = load_shop(spark, f"{data_dir}/odd")
    for name, df in (("shop_orders", spark.createDataFrame([], ORDERS_SCHEMA)), ("shoppers", shop.customers), ("catalog", shop.products)):
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    checks = jobs.three_layer_run(spark, str(tmp_path)).collect()
    assert len(checks) == 7 and all(r["passed"] for r in checks)


def test_large_sets_of_products_are_paired_whole(spark, monkeypatch):
    monkeypatch.setattr(baskets, "SPREAD", 3)
    bought = {"C1": range(10), "C2": [1, 4], "C3": [4], None: [1, 2], "C4": [4, 99]}
    orders = spark.createDataFrame([(c, f"P{p}") for c, ps in bought.items() for p in ps for _ in range(2)], "customer_id string, product_id string")
    found = {(r[0], r[1]): tuple(r)[2:] for r in baskets.products_bought_together(orders, catalog(spark, *[f"P{i}" for i in range(10)])).collect()}
    assert set(found) == {(f"P{a}", f"P{b}") for a in range(10) for b in range(a + 1, 10)}
    assert found["P1", "P4"] == (2, 4, 2, 2 * 4 / 8) and found["P0", "P9"] == (1, 1, 1, 4.0)


def test_forecast_follows_season_and_level(spark):
    """Two products of one category sell double in November; one of them has doubled since; a bulk order is ignored."""
    usual = lambda month: 40 if month == 11 else 20
    counts = [(f"{year}-{month:02}", product, 1, 0, usual(month) * (2 if product == "P2" and year == 2025 else 1))
              for year in (2024, 2025) for month in range(1, 13) for product in ("P1", "P2")]
    counts += [("2025-06", "P1", 5000, 0, 1), ("2025-12", "P3", 1, 0, 8), ("2025-12", "unknown", 1, 0, 8)]
    df = spark.createDataFrame(counts, "year_month string, product_id string, quantity int, discount_pct int, orders long")
    units = demand.monthly_units(df, catalog(spark, "P1", "P2", "P3"))
    found = {(r["product_id"], r["forecast_month"]): r for r in demand.demand_forecast(units, F.lit(dt.date(2025, 12, 31))).collect()}
    assert len(found) == 36 and min(found)[1] == "2026-01"
    assert {k for k, r in found.items() if r["is_peak"]} == {("P1", "2026-11"), ("P2", "2026-11"), ("P3", "2026-11")}
    assert abs(found["P1", "2026-11"]["forecast_units"] - 40) < 3 and abs(found["P2", "2026-05"]["forecast_units"] - 40) < 4
    assert found["P1", "2026-01"]["past_error_pct"] < 35 and found["P3", "2026-01"]["past_error_pct"] is None
    # With December not over, the forecast starts with it and does not use it.
    assert min(r["forecast_month"] for r in demand.demand_forecast(units, F.lit(dt.date(2025, 12, 30)), 2).collect()) == "2025-12"
