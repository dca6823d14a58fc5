"""Plan shape: no Python UDFs, pre-aggregation before shuffles, pushed-down scans."""

from __future__ import annotations

from orderlens import jobs
from orderlens.operators import quality
from orderlens.sources.tables import load_shop


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_jobs_stay_on_the_jvm(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    for job in (jobs.order_totals, jobs.enriched_orders, jobs.payment_return_rates,
                jobs.findings_by_customer, jobs.template_narratives, jobs.order_csv_rejects):
        plan = _plan(job(spark, folder))
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_dedupe_pre_aggregates_before_the_shuffle(spark, data_dir):
    from orderlens.operators.cleaning import dedupe_orders
    from orderlens.sources.tables import read_table

    orders = read_table(spark, f"{data_dir}/sf0.001", "shop_orders")
    plan = _plan(dedupe_orders(orders))
    assert "partial_min" in plan
    # Statistics that need no kept row let Catalyst drop the min entirely.
    median_plan = _plan(jobs.rating_median(spark, f"{data_dir}/sf0.001"))
    assert median_plan.count("HashAggregate") >= 2


def test_scans_read_only_needed_columns(spark, data_dir):
    df = jobs.rating_coverage(spark, f"{data_dir}/sf0.001")
    plan = _plan(df)
    assert "ReadSchema: struct<rating:int>" in plan


def test_a_hot_customer_is_split(spark, data_dir, tmp_path):
    """With thresholds low enough for small tables, Spark splits the join of single orders."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
                "spark.sql.adaptive.coalescePartitions.enabled": "false",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2"}
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        shop = load_shop(spark, f"{data_dir}/sf0.01")
        # The test table is one file; Spark splits a key only between the tasks that wrote it.
        early = quality.orders_before_signup(shop.orders.repartition(8), shop.customers)
        for df in (jobs.enriched_orders(spark, f"{data_dir}/sf0.01"), early):
            df.collect()
            assert "skew=true" in _plan(df)
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_tier_rates_leave_the_catalogue_alone(spark, data_dir):
    assert "category" not in _plan(jobs.segment_return_rates(spark, f"{data_dir}/sf0.001"))


def test_return_risk_features_are_stored_once(spark, data_dir):
    assert "risk-features" in _plan(jobs.return_risk_model(spark, f"{data_dir}/sf0.001"))


def test_orders_stream_past_their_customers(spark, data_dir):
    """No task sorts, and so holds, all orders of a customer with a large share of them."""
    plan = _plan(jobs.enriched_orders(spark, f"{data_dir}/sf0.001"))
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan


def test_orders_stream_past_the_customers_that_they_refer_to(spark, data_dir):
    plan = _plan(jobs.order_orphan_rows(spark, f"{data_dir}/sf0.001"))
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan


def test_dropped_orders_of_pairs_come_from_the_stored_groups(spark, data_dir):
    from orderlens.operators.cleaning import duplicate_orders, natural_key_groups

    orders = load_shop(spark, f"{data_dir}/sf0.001").orders
    groups = natural_key_groups(orders)
    pairs = groups.filter("group_rows = 2").count()
    assert pairs > 0 and duplicate_orders(orders.limit(0), groups).count() == pairs


def test_raw_totals_of_the_shop_need_no_customers(spark, data_dir):
    from orderlens.plans.findings import raw_facts

    shop = load_shop(spark, f"{data_dir}/sf0.001")
    for dims in ([], ["category"]):
        assert "customer_id" not in _plan(raw_facts(shop.orders, shop.products, shop.customers, dims))


def test_category_revenue_keeps_no_sums_per_customer(spark, data_dir):
    plan = _plan(jobs.category_revenue(spark, f"{data_dir}/sf0.001"))
    assert "keys=[product_id" in plan and "keys=[customer_id" not in plan


def test_only_repeated_orders_are_sorted_into_groups(spark, data_dir, monkeypatch):
    from orderlens.operators import cleaning

    grouped = []
    groups = cleaning.natural_key_groups
    monkeypatch.setattr(cleaning, "natural_key_groups", lambda orders: grouped.append(orders.count()) or groups(orders))
    shop = load_shop(spark, f"{data_dir}/sf0.001")
    jobs.order_cleaning(spark, f"{data_dir}/sf0.001")
    repeated = groups(shop.orders).filter("group_rows > 1").agg({"group_rows": "sum"}).first()[0]
    assert grouped == [repeated] and 0 < repeated < shop.orders.count() / 2


def test_findings_read_the_landed_orders_once(spark, data_dir, monkeypatch):
    from orderlens.plans import findings

    monkeypatch.delattr(findings, "raw_facts")
    plan = _plan(jobs.findings_by_customer(spark, f"{data_dir}/sf0.001"))
    # One shuffle for the months, one for the methods; the groups' records need no other.
    assert plan.count("Exchange hashpartitioning(customer_id") + plan.count("REPARTITION_BY_COL") <= 5


def test_only_customers_with_replies_get_records(spark, data_dir, monkeypatch):
    seen = {}
    monkeypatch.setattr(jobs.invented_figures, "invented_figures", lambda found, replies: seen.update(found=found, replies=replies))
    jobs.reply_invented_figures(spark, f"{data_dir}/sf0.01")
    of = lambda df: {r[0] for r in df.filter("scope = 'customer'").select("scope_value").collect()}
    assert of(seen["found"]) and of(seen["found"]) <= of(seen["replies"])
