"""Landing CSV parsing, stores, the typed warehouse, merges and streams."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import functions as F

from orderlens import jobs
from orderlens.operators import cleaning, reports
from orderlens.plans import findings as findings_plan
from orderlens.sources import csv_lines, warehouse
from orderlens.sources.tables import ORDERS_SCHEMA, load_shop, read_table
from orderlens.streaming import orders_stream
from tests.conftest import rows


def _run_dir(spark, name):
    root = spark.conf.get("spark.checkpoint.dir")
    path = f"{root}/{name}-{uuid.uuid4().hex[:8]}"
    os.makedirs(path)
    return path


def test_csv_lines_bind_by_header_and_quarantine(spark):
    # Landing lines made up for the test: reordered header with an extra
    # column, CR endings, quoted commas and padding, NULL tokens, blanks, bad values.
    header = "returned,order_id,payment_method,quantity,order_date,customer_id,product_id,discount_pct,rating,channel\r"
    lines = [
        ("f1", 1, header),
        ("f1", 2, '0,O1," CARD ",2,2025-01-31,C1,P1,NULL,,"web, north"\r'),
        ("f1", 3, ""),
        ("f1", 4, "1,O2,UPI,two,2025-01-31,C1,P1,0,3,app"),
        ("f1", 5, "1,O3,UPI,1,2025-13-40,C1,P1,0,3,app"),
        ("f1", 6, "1,O4,UPI,1,2025-01-31,C1"),
        ("f2", 1, "order_id,customer_id,product_id,order_date,quantity,discount_pct,payment_method,rating,returned"),
        ("f2", 2, "O5,C2,P2,2024-02-29,1.5,0,COD,5,0"),
        ("f2", 3, "O6,C2,P2,2024-02-29,1,10,COD,5,1"),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no int, line string")
    good = {r["order_id"]: r for r in csv_lines.ingest_order_lines(df).collect()}
    assert set(good) == {"O1", "O6"}
    o1 = good["O1"]
    assert (o1["payment_method"], o1["quantity"], o1["discount_pct"], o1["rating"]) == (" CARD ", 2, None, None)
    assert o1["order_date"] == dt.date(2025, 1, 31)
    bad = {(r["file_name"], r["line_no"]): (r["reason"], r["bad_column"])
           for r in csv_lines.reject_order_lines(df).collect()}
    assert bad == {("f1", 4): ("bad_value", "quantity"), ("f1", 5): ("bad_value", "order_date"),
                   ("f1", 6): ("field_count", None), ("f2", 2): ("bad_value", "quantity")}


def test_landing_files_are_numbered_across_splits(spark, tmp_path):
    (tmp_path / "orders.csv").write_bytes(b"order_id,quantity\r\nO1,2\r\n\r\nO2,x\r\n")
    (tmp_path / "long.csv").write_text("".join(f"line {i}\n" for i in range(1, 5_001)))
    (tmp_path / "open.csv").write_text("\n\nno newline at the end")
    default = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        lines = csv_lines.read_landing_files(spark, str(tmp_path))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", default)
    found = {}
    for r in lines.collect():
        found.setdefault(os.path.basename(r["file_name"]), {})[r["line_no"]] = r["line"]
    assert found == {"orders.csv": {1: "order_id,quantity\r", 2: "O1,2\r", 3: "\r", 4: "O2,x\r"},
                     "long.csv": {i: f"line {i}" for i in range(1, 5_001)},
                     "open.csv": {1: "", 2: "", 3: "no newline at the end"}}


def test_group_findings_add_up_to_the_shop_total(spark, data_dir):
    t = load_shop(spark, f"{data_dir}/sf0.01")
    total = findings_plan.build_findings(t.orders, t.products, t.customers).first()
    by_cat = findings_plan.build_findings(t.orders, t.products, t.customers, "category")
    summed = by_cat.agg(F.sum("cleaned_total_revenue_inr")).first()[0]
    assert abs(summed - total["cleaned_total_revenue_inr"]) < 0.01 * by_cat.count()


def test_warehouse_reload_is_idempotent(spark, data_dir):
    t = load_shop(spark, f"{data_dir}/odd")
    run = _run_dir(spark, "wh")
    first = rows(warehouse.reload_warehouse(spark, "wh_test", run, t.orders, t.customers, t.products))
    second = rows(warehouse.reload_warehouse(spark, "wh_test", run, t.orders, t.customers, t.products))
    assert first == second
    assert dict((r[0], r[1]) for r in first)["orders"] == t.orders.count()


def test_loyalty_backfill_twice_gives_the_same_table(spark, data_dir):
    customers = read_table(spark, f"{data_dir}/odd", "shoppers")
    once = warehouse.backfill_loyalty_tier(customers)
    twice = warehouse.backfill_loyalty_tier(once)
    assert rows(once) == rows(twice)


def _files(path: str) -> dict[str, set[str]]:
    return {month: {f for f in os.listdir(f"{path}/{month}") if f.endswith(".parquet")}
            for month in os.listdir(path) if "=" in month}


def test_merge_rewrites_only_touched_months(spark):
    days = [dt.datetime(2025, 1, d) for d in range(1, 5)]

    def batch(*orders):
        return spark.createDataFrame([(i, "C1", "P1", date, 1, 0, "CARD", 5, returned, at) for i, date, returned, at in orders],
                                     ORDERS_SCHEMA)

    jan, feb, mar = (dt.date(2025, m, 9) for m in (1, 2, 3))
    store = _run_dir(spark, "merge") + "/orders"
    warehouse.create_order_store(spark, store, ORDERS_SCHEMA)
    current = lambda: {r["order_id"]: (r["order_date"], r["returned"])
                       for r in warehouse.read_order_store(spark, store, ORDERS_SCHEMA).collect()}
    assert current() == {}
    first = batch(("O1", jan, 0, days[0]), ("O2", feb, 0, days[0]), ("O3", mar, 0, days[0]), ("O4", None, 0, days[0]), (None, jan, 0, days[0]))
    assert warehouse.merge_orders(spark, store, first) == ["2025-01", "2025-02", "2025-03", "none"]
    before = _files(store)
    # O1 moves from January, which is left without orders, to February; an older row of O3 changes nothing.
    second = batch(("O1", feb, 0, days[1]), ("O1", feb, 1, days[2]), ("O3", jan, 1, days[0] - dt.timedelta(1)))
    assert warehouse.merge_orders(spark, store, second) == ["2025-01", "2025-02"]
    want = {"O1": (feb, 1), "O2": (feb, 0), "O3": (mar, 0), "O4": (None, 0)}
    assert current() == want
    after = _files(store)
    assert {m for m in after if after[m] == before[m]} == {"order_month=2025-03", "order_month=none"}
    assert warehouse.merge_orders(spark, store, second) == [] and warehouse.merge_orders(spark, store, first) == []
    assert current() == want and _files(store) == after


def test_new_orders_leave_the_files_of_their_month(spark, data_dir):
    orders = read_table(spark, f"{data_dir}/sf0.001", "shop_orders").filter("order_date < '2024-02-01'")
    early = F.col("loaded_at") < F.lit("2024-01-20").cast("timestamp")
    store = _run_dir(spark, "merge-new") + "/orders"
    warehouse.create_order_store(spark, store, orders.schema)
    warehouse.merge_orders(spark, store, orders.filter(early))
    before = _files(store)["order_month=2024-01"]
    assert warehouse.merge_orders(spark, store, orders.filter(~early)) == ["2024-01"]
    assert set(before) < set(_files(store)["order_month=2024-01"])
    assert rows(warehouse.read_order_store(spark, store, orders.schema)) == rows(orders.distinct())


def test_a_batch_meets_only_the_stored_orders_of_its_keys(spark, data_dir):
    orders = (cleaning.dedupe_orders(read_table(spark, f"{data_dir}/sf0.001", "shop_orders"))
              .withColumn(orders_stream.PARTITION, F.date_format("order_date", "yyyy-MM")))
    batch = orders.filter("order_id like '%7'")
    assert rows(orders_stream._stored_firsts(batch, orders)) == rows(batch)


def test_only_repeated_orders_of_a_batch_are_grouped(spark):
    row = lambda i, customer: (f"O{i}", customer, "P1", dt.date(2025, 1, 9), 1, None, "CARD", 4, 0, dt.datetime(2025, 1, 9), "2025-01")
    orders = spark.createDataFrame([row(1, "C1"), row(2, "C2"), row(3, "C2"), row(4, None), row(5, "C3")], orders_stream.CLEAN_SCHEMA)
    known = spark.createDataFrame([row(0, "C3")], orders_stream.CLEAN_SCHEMA)
    marked = orders_stream._mark_repeated(orders, known)
    assert {r["order_id"]: r["repeated"] for r in marked.collect()} == {"O1": None, "O2": True, "O3": True, "O4": None, "O5": True}


def test_orders_repeated_many_times_and_later_are_all_alerted(spark):
    def batch(*ids: int):
        return spark.createDataFrame([(f"O{i}", "C1", "P1", dt.date(2025, 1, 9), 1, None, " card" if i % 2 else "CARD", 4, 0,
                                       dt.datetime(2025, 1, 9, 0, i)) for i in ids], ORDERS_SCHEMA)

    clean, alerts = (f"{_run_dir(spark, 'alerts')}/{name}" for name in ("clean", "alerts"))
    for ids in ((3, 1, 2, 2, 4), (5, 5), (6, 7, 8), (1, 4, 8)):
        orders_stream.clean_batch(batch(*ids), clean, alerts)
    assert [r["order_id"] for r in orders_stream.read_clean_orders(spark, clean).collect()] == ["O1"]
    got = orders_stream.read_duplicate_alerts(spark, alerts).collect()
    assert sorted((r["order_id"], r["first_order_id"]) for r in got) == [(f"O{i}", "O1") for i in range(2, 9)]


def test_stream_ingest_survives_a_restart(spark, data_dir):
    orders = read_table(spark, f"{data_dir}/sf0.001", "shop_orders")
    run = _run_dir(spark, "stream")
    cuts = ["2024-07-01", "2025-01-01", "2025-07-01"]
    parts = []
    lo = None
    for hi in cuts + [None]:
        cond = F.lit(True)
        if lo:
            cond = cond & (F.col("loaded_at") >= F.lit(lo).cast("timestamp"))
        if hi:
            cond = cond & (F.col("loaded_at") < F.lit(hi).cast("timestamp"))
        parts.append(orders.filter(cond))
        lo = hi
    args = (f"{run}/landing/*", f"{run}/clean", f"{run}/alerts", f"{run}/ckpt")
    for i, part in enumerate(parts[:2]):
        part.coalesce(1).write.parquet(f"{run}/landing/b{i}")
    orders_stream.start_clean_ingest(spark, *args).awaitTermination()
    for i, part in enumerate(parts[2:], start=2):
        part.coalesce(1).write.parquet(f"{run}/landing/b{i}")
    orders_stream.start_clean_ingest(spark, *args).awaitTermination()
    # A replay of the last batch's work must add nothing.
    orders_stream.clean_batch(parts[-1], f"{run}/clean", f"{run}/alerts")
    clean = orders_stream.read_clean_orders(spark, f"{run}/clean")
    keys = cleaning.natural_key_groups(orders)
    assert clean.count() == keys.count()
    alerts = orders_stream.read_duplicate_alerts(spark, f"{run}/alerts")
    assert alerts.count() == alerts.select("order_id").distinct().count()
    assert alerts.count() == orders.select("order_id").distinct().count() - keys.count()


def test_return_risk_model_beats_the_base_rate_on_held_out_orders(spark, data_dir):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    scored = jobs.return_risk_model(spark, f"{data_dir}/sf0.01")
    held = scored.filter((F.col("split") == "holdout") & F.col("returned").isNotNull())
    auc = BinaryClassificationEvaluator(rawPredictionCol="return_probability", labelCol="label") \
        .evaluate(held.withColumn("label", F.col("returned").cast("double")))
    assert auc > 0.6


def test_csv_scan_binds_by_name_with_null_tokens(spark, tmp_path):
    from orderlens.sources.tables import PRODUCTS_SCHEMA, csv_scan

    # A small product file made up for the test: columns reordered, an extra
    # column, a NULL token, an empty field and a quoted comma.
    (tmp_path / "p.csv").write_text(
        'category,product_id,extra,price,product_name\n'
        'Bath,P1,x,10.50,"Soap, large"\n'
        'Hair,P2,y,NULL,Oil\n'
        ',P3,z,abc,\n', encoding="utf-8")
    got = sorted(tuple(r) for r in csv_scan(spark, str(tmp_path / "p.csv"), PRODUCTS_SCHEMA).collect())
    from decimal import Decimal
    assert got == [("P1", "Soap, large", "Bath", Decimal("10.50")), ("P2", "Oil", "Hair", None),
                   ("P3", None, None, None)]


def test_running_aggregates_survive_a_restart(spark, data_dir):
    from orderlens.functions.expressions import normalize_text

    orders = read_table(spark, f"{data_dir}/sf0.001", "shop_orders")
    products = read_table(spark, f"{data_dir}/sf0.001", "catalog")
    run = _run_dir(spark, "running")
    early = F.col("loaded_at") < F.lit("2025-01-01").cast("timestamp")
    orders.filter(early).coalesce(1).write.parquet(f"{run}/landing/b0")
    out, ckpt = f"{run}/out", f"{run}/ckpt"

    def run_once():
        stream = orders_stream.read_order_stream(spark, f"{run}/landing/*")
        orders_stream.start_running_aggregate(
            orders_stream.payment_rates_stream(stream), out, ckpt).awaitTermination()

    run_once()
    orders.filter(~early).coalesce(1).write.parquet(f"{run}/landing/b1")
    run_once()
    got = orders_stream.finish_payment_rates(
        orders_stream.read_running_aggregate(spark, out, ["payment_method"]))
    method = normalize_text("payment_method")
    want = (orders.filter(method.isNotNull()).groupBy(method.alias("payment_method"))
            .agg(F.count("returned").alias("n"), F.sum("returned").alias("r")))
    assert {(r[0], r[1], r[2]) for r in got.select("payment_method", "order_count", "returned_orders").collect()} \
        == {(r[0], r[1], r[2]) for r in want.collect()}


def test_approximate_quantiles_stay_within_the_rank_bound(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    kept = cleaning.dedupe_orders(read_table(spark, folder, "shop_orders"))
    approx = jobs.approx_quantity_fences(spark, folder).first()
    values = kept.filter(F.col("quantity").isNotNull())
    n = values.count()
    for p, q in ((0.25, approx["q1"]), (0.75, approx["q3"])):
        below = values.filter(F.col("quantity") < q).count()
        at_most = values.filter(F.col("quantity") <= q).count()
        # The exact rank p*n falls within the value's rank range, give or take 0.1% of n.
        assert below - 0.001 * n <= p * n <= at_most + 0.001 * n
    median = jobs.approx_rating_median(spark, folder).first()["rating_median"]
    exact = jobs.rating_median(spark, folder).first()["rating_median"]
    assert median in {float(int(exact)), float(-(-exact // 1))}


def test_pre_aggregated_findings_equal_a_row_level_build(spark, data_dir):
    from orderlens.operators import joins

    t = load_shop(spark, f"{data_dir}/odd")
    kept = cleaning.dedupe_orders(t.orders)
    enriched = joins.enriched_orders(t.orders, t.products, t.customers)
    for dims in ([], ["city"], ["customer_id"]):
        # Brute force: aggregate the row-level enriched orders directly.
        row_level = enriched.groupBy(*dims, "payment_method", "city_tier", "year_month",
                                     "is_outlier").agg(
            F.sum("order_value").alias("value_sum"), F.count("returned").alias("rated_n"),
            F.sum("returned").alias("returned_sum"), F.count(F.lit(1)).alias("orders"))
        raw = findings_plan.raw_facts(t.orders, t.products, t.customers, dims)
        want = findings_plan.findings_from_facts(row_level, raw, dims)
        got = findings_plan.findings_from_facts(
            findings_plan.findings_facts(kept, t.products, t.customers, dims), raw, dims)
        assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_landing_lines_without_a_header_or_a_good_line(spark, tmp_path):
    lines = spark.createDataFrame([("a.csv", 2, "O1,C1"), ("b.csv", 1, "order_id,customer_id"), ("b.csv", 2, "x")],
                                  "file_name string, line_no int, line string")
    assert csv_lines.store_landing_lines(lines, f"{tmp_path}/landed").filter("kind = 'orders'").count() == 0
    reasons = {r["file_name"]: r["reason"] for r in csv_lines.reject_order_lines(lines).collect()}
    assert reasons == {"a.csv": "no_header", "b.csv": "field_count"}


def test_shop_tables_from_csv_files(spark, data_dir, tmp_path):
    t = load_shop(spark, f"{data_dir}/sf0.001")
    for name, df in (("shop_orders", t.orders), ("shoppers", t.customers), ("catalog", t.products)):
        df.write.option("header", "true").option("escape", '"').csv(f"{tmp_path}/{name}.csv")
    back = load_shop(spark, str(tmp_path), file_format="csv")
    assert rows(reports.order_totals(back.orders, back.products)) == rows(reports.order_totals(t.orders, t.products))
