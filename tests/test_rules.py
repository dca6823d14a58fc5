"""Semantic rules on small rows built here, including odd ones."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderlens.functions.expressions import normalize_text, order_value, rate_pct
from orderlens.operators import cleaning, correlation, joins, outliers, rates, trends
from orderlens.plans.findings import build_findings
from orderlens.sources.tables import CUSTOMERS_SCHEMA, ORDERS_SCHEMA, PRODUCTS_SCHEMA

D = dt.date(2025, 1, 5)
T = dt.datetime(2025, 1, 6, 10, 0, 0)


def order(oid, cust="C1", prod="P1", date=D, qty=1, disc=0, method="CARD", rating=4, ret=0,
          loaded=T):
    return (oid, cust, prod, date, qty, disc, method, rating, ret, loaded)


def orders_df(spark, rows):
    return spark.createDataFrame(rows, ORDERS_SCHEMA)


def test_order_value_is_exact_decimal(spark):
    df = spark.createDataFrame([(3, Decimal("19.99"), 15)], "quantity int, price decimal(10,2), discount_pct int")
    got = df.select(order_value().alias("v")).first()["v"]
    assert got == Decimal("50.9745")


def test_rate_rounds_half_up_exactly(spark):
    df = spark.createDataFrame([(1, 16), (2004, 10000), (1, 0)], "r long, n long")
    got = [r["x"] for r in df.select(rate_pct("r", "n").alias("x")).collect()]
    assert got == [6.3, 20.0, None]


def test_normalize_strips_unicode_space(spark):
    df = spark.createDataFrame([("\t upi ",), (" Card",), (None,), ("co d",)], "m string")
    assert [r[0] for r in df.select(normalize_text("m")).collect()] == ["UPI", "CARD", None, "CO D"]


def test_dedupe_keeps_smallest_id_after_normalising(spark):
    rows = [
        order("O2", method=" CARD "), order("O1", method="card"),          # same order
        order("O3", prod="P3", disc=None), order("O4", prod="P3", disc=0),  # NULL vs 0: both kept
        order("O5", rating=None, prod="P2"), order("O6", rating=None, prod="P2"),  # one kept
        order("O1", method="card"),                                         # replayed copy
    ]
    df = orders_df(spark, rows)
    kept = {r["order_id"] for r in cleaning.dedupe_orders(df).collect()}
    assert kept == {"O1", "O3", "O4", "O5"}
    dropped = sorted(r["order_id"] for r in cleaning.duplicate_orders(df).collect())
    assert dropped == ["O1", "O2", "O6"]


def test_dedupe_and_duplicates_partition_the_input(spark, data_dir):
    from orderlens.sources.tables import read_table

    orders = read_table(spark, f"{data_dir}/odd", "shop_orders")
    kept = cleaning.dedupe_orders(orders).count()
    dropped = cleaning.duplicate_orders(orders).count()
    assert kept + dropped == orders.count()


def test_dedupe_is_unchanged_by_repartitioning(spark, data_dir):
    from orderlens.sources.tables import read_table

    orders = read_table(spark, f"{data_dir}/sf0.001", "shop_orders")
    a = cleaning.clean_orders(orders)
    b = cleaning.clean_orders(orders.repartition(7).orderBy(F.rand(3)))
    assert sorted(a.collect()) == sorted(b.collect())


def test_quartiles_interpolate_and_median_fills(spark):
    df = spark.createDataFrame([(1,), (2,), (4,), (9,), (None,)], "quantity int")
    f = outliers.iqr_fences(df).first()
    assert (f["q1"], f["q3"]) == (1.75, 5.25)
    kept = spark.createDataFrame([(2,), (3,), (None,)], "rating int").withColumn("discount_pct", F.lit(None).cast("int"))
    filled = sorted(r["rating"] for r in cleaning.impute_orders(kept).collect())
    assert filled == [2.0, 2.5, 3.0]


def test_fence_value_and_null_are_not_outliers(spark):
    fences = spark.createDataFrame([(1.0, 2.0, -0.5, 3.5)], "q1 double, q3 double, lower double, upper double")
    df = spark.createDataFrame([(3,), (4,), (None,), (-1,)], "quantity int")
    got = {r["quantity"]: r["is_outlier"] for r in outliers.flag_outliers(df, fences).collect()}
    assert got == {3: False, 4: True, None: False, -1: True}


def test_correlation_skips_incomplete_pairs_and_constant_columns(spark):
    df = spark.createDataFrame([(1, 1, 5), (2, 3, 5), (3, 2, 5), (9, None, 5)], "a int, b int, c int")
    bands = {(r["col_a"], r["col_b"]): (r["r"], r["band"])
             for r in correlation.correlation_bands(df, ("a", "b", "c")).collect()}
    assert bands[("a", "b")] == (0.5, "moderate")
    assert bands[("a", "c")] == (None, None)


def test_not_in_is_empty_when_an_order_has_no_customer(spark):
    customers = spark.createDataFrame(
        [("C1", "Ann", "X", 1, D, "Ad", None), ("C2", "Bo", "X", 2, D, "Ad", None)], CUSTOMERS_SCHEMA)
    orders = orders_df(spark, [order("O1", cust="C1"), order("O2", cust=None)])
    assert joins.customers_not_in_orders(customers, orders).count() == 0
    assert [r[0] for r in joins.customers_without_orders(customers, orders).collect()] == ["C2"]


def test_unknown_product_drops_from_inner_and_stays_in_left_join(spark):
    products = spark.createDataFrame([("P1", "Soap", "Bath", Decimal("10.00"))], PRODUCTS_SCHEMA)
    orders = orders_df(spark, [order("O1", prod="P1"), order("O2", prod="P9")])
    assert joins.valued_orders(orders, products).count() == 1
    customers = spark.createDataFrame([("C1", "Ann", "X", 1, D, "Ad", None)], CUSTOMERS_SCHEMA)
    enriched = joins.enriched_orders(orders, products, customers)
    values = {r["order_id"]: r["order_value"] for r in enriched.collect()}
    assert values == {"O1": Decimal("10.0000"), "O2": None}


def test_peak_ties_go_to_the_earlier_month(spark):
    monthly = spark.createDataFrame(
        [("2025-02", Decimal("5.00"), Decimal("5.00"), 0), ("2025-01", Decimal("5.00"), Decimal("5.00"), 0),
         ("2025-03", Decimal("1.00"), None, 1)],
        "year_month string, revenue decimal(38,2), corrected_revenue decimal(38,2), outlier_orders long")
    p = trends.peak_months(monthly).first()
    assert (p["apparent_month"], p["true_month"]) == ("2025-01", "2025-01")


def test_highest_risk_ties_to_smallest_keys(spark):
    seg = spark.createDataFrame([("UPI", 1, 10, 50.0), ("COD", 2, 10, 50.0), ("COD", 1, 3, 50.0)],
                                "payment_method string, city_tier int, order_count long, return_rate_pct double")
    r = rates.highest_risk_segment(seg).first()
    assert (r["payment_method"], r["city_tier"]) == ("COD", 1)


def test_dedupe_is_exact_when_one_order_holds_a_third_of_the_rows(spark):
    # One order replayed many times and double-submitted under new ids, next
    # to ordinary orders: the hot group must not change any count.
    rows = [order("O100", method="cod")] * 150 + [order(f"O2{i:02d}", method=" COD") for i in range(50)]
    rows += [order(f"O5{i:03d}", cust=f"C{i}", prod=f"P{i % 7}") for i in range(250)]
    df = orders_df(spark, rows).repartition(5)
    kept = {r["order_id"] for r in cleaning.dedupe_orders(df).collect()}
    assert "O100" in kept and not any(k.startswith("O2") for k in kept)
    dropped = cleaning.duplicate_orders(df)
    assert dropped.count() == 149 + 50
    assert {r["kept_order_id"] for r in dropped.collect()} == {"O100"}
    assert len(kept) + dropped.count() == len(rows)


def test_duplicate_audit_from_stored_groups_is_the_same(spark, data_dir):
    from tests.conftest import rows
    from orderlens.sources.tables import read_table

    orders = read_table(spark, f"{data_dir}/odd", "shop_orders")
    groups = cleaning.natural_key_groups(orders)
    assert rows(cleaning.duplicate_orders(orders, groups)) == rows(cleaning.duplicate_orders(orders))
    assert rows(cleaning.kept_from_groups(groups)) == rows(cleaning.dedupe_orders(orders))


def test_findings_keep_groups_without_a_valued_order(spark):
    products = spark.createDataFrame([("P1", "Soap", "Bath", Decimal("10.00")), ("P2", "Comb", "Hair", None)],
                                     PRODUCTS_SCHEMA)
    customers = spark.createDataFrame([("C1", "Ann", "Pune", 2, D, "Ad", None)], CUSTOMERS_SCHEMA)
    orders = orders_df(spark, [
        order("O1", qty=2, method="COD", ret=1), order("O2", qty=2, method="COD", ret=1),  # submitted twice
        order("O3", qty=1, disc=50), order("O4", prod="P2", ret=1), order("O5", cust=None, prod=None)])
    found = {r["category"]: r for r in build_findings(orders, products, customers, "category").collect()}
    assert set(found) == {"Bath", "Hair", None}
    bath = found["Bath"]
    assert (bath["cleaned_total_revenue_inr"], bath["raw_total_revenue_inr"]) == (25.0, 45.0)
    assert bath["duplicate_reconciliation_delta_inr"] == 20.0
    assert bath["return_rate_by_payment"] == {"CARD": 0.0, "COD": 100.0}
    assert tuple(bath["highest_risk_segment"]) == ("COD", 2, 100.0)
    # Kept quantities are 2, 1, 1, 1, so the upper fence is 1.625 and the pair of soaps is an outlier.
    assert tuple(bath["true_peak_month"]) == ("2025-01", 5.0)
    assert tuple(bath["outlier_inflated_month"]) == ("2025-01", 25.0, 5.0)
    assert found["Hair"]["cleaned_total_revenue_inr"] == 0.0
    assert found["Hair"]["return_rate_by_payment"] == {"CARD": 100.0}


def test_a_method_without_a_rate_has_no_label(spark):
    series = rates.return_rate_series(spark.createDataFrame(
        [("COD", 12.5), ("UPI", None)], "payment_method string, return_rate_pct double"))
    assert {r["payment_method"]: r["label"] for r in series.collect()} == {"COD": "12.5%", "UPI": None}


def test_correlation_of_counted_rows(spark):
    rng = random.Random(9)
    rows = [(rng.choice([None, 1.0, 2.5]), rng.choice([None, 0, 1]), 7) for _ in range(300)]
    df = spark.createDataFrame(rows, "a double, b int, c int")
    found = [{(r["col_a"], r["col_b"]): r["r"] for r in table.collect()}
             for table in (correlation.correlation_matrix(df, ("a", "b", "c")),
                           correlation.correlation_matrix(df.groupBy("a", "b", "c").count(), ("a", "b", "c"), "count"))]
    assert found[0]["a", "c"] is None and found[0] == pytest.approx(found[1])
