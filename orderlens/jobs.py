"""Runnable jobs: each takes a session and the folder of landed tables.

Every job reads the landed Parquet tables (shop_orders, shoppers, catalog,
order_csv_lines, model_replies) from ``folder``, builds its plan from the
operators and returns the result DataFrame. Jobs whose purpose is to store
something (the clean table, findings JSON, narratives, the typed store)
write it under a fresh folder below ``spark.checkpoint.dir`` and return
what they stored, read back.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.expressions import order_value
from orderlens.operators import (
    baskets,
    cleaning,
    cohorts,
    correlation,
    demand,
    joins,
    outliers,
    quality,
    rates,
    repeats,
    reports,
    shoppers,
    stratified,
    trends,
)
from orderlens.operators.risk_model import return_risk_scores
from orderlens.plans import findings as findings_plan
from orderlens.plans import history, invented_figures, layers, narrative
from orderlens.session import checkpoint_root, materialize, new_run_dir
from orderlens.sources import csv_lines, csv_types, order_changes, order_load, stores, warehouse
from orderlens.sources.tables import (CUSTOMERS_SCHEMA, ORDERS_SCHEMA, PRODUCTS_SCHEMA, ShopTables, conform, load_shop,
                                      read_saved_csv, read_table, save_as_csv)


def _shop(spark: SparkSession, folder: str):
    t = load_shop(spark, folder)
    return t.orders, t.customers, t.products


def _stored_kept(orders: DataFrame, *columns: str) -> DataFrame:
    """The deduplicated orders (all columns, or those named), computed once and
    stored for the job's later steps."""
    return materialize(cleaning.dedupe_orders(orders).select(*(columns or ("*",))), name="kept-orders")


def _stored_counts(orders: DataFrame, *columns: str) -> DataFrame:
    """How many deduplicated orders (``orders``) have each combination of the columns' values, stored."""
    return materialize(cleaning.dedupe_orders(orders).groupBy(*columns).agg(F.count(F.lit(1)).alias("orders")), name="order-counts")


def _stored_purchases(orders: DataFrame) -> DataFrame:
    """What findings need of the deduplicated orders, with the landed rows that each stands for, stored."""
    return materialize(cleaning.counted_orders(orders).drop("rating"), name="purchases")


def _store(df: DataFrame) -> DataFrame:
    return materialize(df, name="findings-facts")


def _enriched(spark: SparkSession, folder: str) -> DataFrame:
    orders, customers, products = _shop(spark, folder)
    return joins.enriched_orders(orders, products, customers, _stored_kept(orders))


# Loading and the typed store -------------------------------------------------


def _store_of(spark: SparkSession, folder: str, name: str) -> tuple[str, str]:
    """Database and location of a folder's store: loading the folder again meets the same tables."""
    database = f"{name}_{hashlib.md5(folder.rstrip('/').encode()).hexdigest()[:12]}"
    return database, f"{checkpoint_root(spark)}/{database}"


def warehouse_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Full refresh of the typed store tables from the landed rows; their shapes."""
    orders, customers, products = _shop(spark, folder)
    return warehouse.reload_warehouse(spark, *_store_of(spark, folder, "shop_store"), orders, customers, products)


def order_csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed orders from landing CSV lines; bad lines go to a quarantine table."""
    lines = read_table(spark, folder, "order_csv_lines")
    judged = csv_lines.store_landing_lines(lines, f"{new_run_dir(spark, 'csv-ingest')}/landed")
    return judged.filter("kind = 'orders'").select("file_name", "line_no", *csv_lines.ORDER_CSV_COLUMNS)


def order_csv_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Landing CSV lines that cannot become order rows, with the reason."""
    return csv_lines.reject_order_lines(read_table(spark, folder, "order_csv_lines"))


def landed_order_load(spark: SparkSession, folder: str) -> DataFrame:
    """Landing lines loaded into the stored orders table; every line with its outcome.

    The table starts as the landed orders. Loaded lines are added to it once,
    however often the job runs; the others are stored with their raw line and outcome.
    """
    orders, customers, products = _shop(spark, folder)
    database, location = _store_of(spark, folder, "order_load")
    table = f"`{database}`.`orders`"
    warehouse.define_tables(spark, database, location)
    if spark.table(table).isEmpty():
        warehouse.reload_table(spark, orders, table)
    lines = order_load.admit_order_lines(read_table(spark, folder, "order_csv_lines"), orders, customers, products)
    loaded = F.col("outcome") == "loaded"
    order_load.append_new_orders(lines.filter(loaded), table)
    lines.filter(~loaded).write.parquet(f"{new_run_dir(spark, 'order-load')}/quarantine")
    return lines.select("file_name", "line_no", "order_id", "outcome", "repeats_order_id")


def landing_column_types(spark: SparkSession, folder: str) -> DataFrame:
    """Inferred column types of the landing files, which are then stored as one table of these types."""
    lines = read_table(spark, folder, "order_csv_lines")
    types = materialize(csv_types.column_types(lines), name="column-types")
    # One row per column name; a column without any value is kept as text.
    overall = {r["column_name"]: r["set_type"] or "string"
               for r in types.select("column_name", "set_type").distinct().collect()}
    csv_types.typed_lines(lines, overall).write.parquet(f"{new_run_dir(spark, 'typed-lines')}/orders")
    return types


def nightly_change_load(spark: SparkSession, folder: str) -> DataFrame:
    """Nightly changes applied to the stored orders; the months that each night restated."""
    orders, _, products = _shop(spark, folder)
    store = new_run_dir(spark, "changed-orders")
    order_changes.create_change_store(spark, store, orders)
    return order_changes.apply_order_changes(spark, store, read_table(spark, folder, "order_batches"), products)


def loyalty_tier_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Customers with loyalty_tier recomputed, stored again at a new location."""
    customers = read_table(spark, folder, "shoppers")
    run = new_run_dir(spark, "loyalty-backfill")
    return warehouse.write_table(warehouse.backfill_loyalty_tier(customers), f"{run}/customers")


# Raw-basis reports -------------------------------------------------------------


def raw_order_reports(spark: SparkSession, folder: str) -> DataFrame:
    """The nine raw-basis reports as one run (report name, row as JSON)."""
    orders, customers, products = _shop(spark, folder)
    return reports.raw_order_reports(orders, customers, products)


def order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Raw order count, total revenue and average order value."""
    orders, _, products = _shop(spark, folder)
    return reports.order_totals(orders, products)


def order_values(spark: SparkSession, folder: str) -> DataFrame:
    """Raw value of every order row with a known product."""
    orders, _, products = _shop(spark, folder)
    return joins.valued_orders(orders, products)


def rating_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """All order rows against rated rows."""
    orders, _, _ = _shop(spark, folder)
    return reports.rating_coverage(orders)


def shoppers_without_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Customers with no order (anti join)."""
    orders, customers, _ = _shop(spark, folder)
    return joins.customers_without_orders(customers, orders)


def shoppers_not_in_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Customers with no order under SQL NOT IN semantics."""
    orders, customers, _ = _shop(spark, folder)
    return joins.customers_not_in_orders(customers, orders)


def city_return_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Cities with a raw return rate above 20 percent."""
    orders, customers, _ = _shop(spark, folder)
    return reports.city_return_rates(orders, customers)


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Top five customers by raw spend."""
    orders, customers, products = _shop(spark, folder)
    return reports.top_customers(orders, products, customers)


def customer_rank_page(spark: SparkSession, folder: str) -> DataFrame:
    """Ranks 3 to 5 of the customer spend ranking."""
    orders, customers, products = _shop(spark, folder)
    return reports.customer_page(orders, products, customers)


def category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Raw order count and revenue per category."""
    orders, customers, products = _shop(spark, folder)
    return reports.category_revenue(orders, products, customers)


def shopper_name_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Customers whose name starts with 'A', ignoring case."""
    _, customers, _ = _shop(spark, folder)
    return reports.name_prefix_filter(customers, "A")


def acquisition_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Sorted distinct acquisition sources."""
    _, customers, _ = _shop(spark, folder)
    return reports.distinct_values(customers, "acquisition_source")


def loyalty_tier_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Customers per recomputed loyalty tier."""
    _, customers, _ = _shop(spark, folder)
    return reports.loyalty_tier_counts(customers)


# Quality audits ----------------------------------------------------------------


def order_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Order ids that are repeated or NULL."""
    orders, _, _ = _shop(spark, folder)
    return quality.key_violations(orders, "order_id")


def shopper_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Customer ids that are repeated or NULL."""
    _, customers, _ = _shop(spark, folder)
    return quality.key_violations(customers, "customer_id")


def order_orphan_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose customer or product has no parent row."""
    orders, customers, products = _shop(spark, folder)
    return quality.order_orphans(orders, customers, products)


def column_rule_violations(spark: SparkSession, folder: str) -> DataFrame:
    """NOT NULL and length violations per table, column and rule."""
    parts = [quality.column_violations(read_table(spark, folder, name), name, rules)
             for name, rules in quality.DECLARED_RULES.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Row and column counts of the landed tables."""
    return quality.table_shapes({name: spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
                                 for name in ("shop_orders", "shoppers", "catalog")})


def null_counts_before_after(spark: SparkSession, folder: str) -> DataFrame:
    """Missing discount and rating counts as landed, deduped and imputed."""
    orders, _, _ = _shop(spark, folder)
    return cleaning.null_counts_by_stage(orders, _stored_counts(orders, "discount_pct", "rating"), "orders")


def payment_method_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Payment method spellings before and after normalising."""
    orders, _, _ = _shop(spark, folder)
    return quality.payment_method_profile(orders)


def orders_before_signup(spark: SparkSession, folder: str) -> DataFrame:
    """Orders dated before their customer's signup."""
    orders, customers, _ = _shop(spark, folder)
    return quality.orders_before_signup(orders, customers)


# Cleaning ------------------------------------------------------------------------


def order_cleaning(spark: SparkSession, folder: str) -> DataFrame:
    """Store the clean order table, the dropped duplicates and the NULL counts
    before and after imputation; return the clean table."""
    orders, _, _ = _shop(spark, folder)
    run = new_run_dir(spark, "order-cleaning")
    groups = cleaning.stored_groups(orders)
    kept = cleaning.kept_from_groups(groups)
    cleaning.impute_orders(kept).write.parquet(f"{run}/clean_orders")
    cleaning.duplicate_orders(orders, groups).write.parquet(f"{run}/dropped_duplicates")
    cleaning.null_counts_by_stage(orders, kept).write.parquet(f"{run}/null_counts")
    return spark.read.parquet(f"{run}/clean_orders")


def shopper_cleaning(spark: SparkSession, folder: str) -> DataFrame:
    """Store the clean customer table: one row per customer, one spelling per city and source."""
    clean = shoppers.clean_customers(read_table(spark, folder, "shoppers"))
    return warehouse.write_table(clean, f"{new_run_dir(spark, 'clean-customers')}/customers")


def genuine_repeats_dropped(spark: SparkSession, folder: str) -> DataFrame:
    """Dropped equal orders per month that were separate purchases, not double submissions."""
    orders, _, products = _shop(spark, folder)
    return repeats.genuine_repeats(orders, products)


def customer_double_submit_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer, how many landed rows cleaning drops as double submissions."""
    orders, _, _ = _shop(spark, folder)
    return cleaning.double_submit_share(orders)


def normalized_payment_methods(spark: SparkSession, folder: str) -> DataFrame:
    """Every order row with its stored and normalised payment method."""
    orders, _, _ = _shop(spark, folder)
    return cleaning.normalized_payment_methods(orders)


def duplicate_orders_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The double-submitted rows cleaning drops, in full."""
    orders, _, _ = _shop(spark, folder)
    return cleaning.duplicate_orders(orders)


def rating_median(spark: SparkSession, folder: str) -> DataFrame:
    """Exact rating median after dedupe, with rated and unrated counts."""
    orders, _, _ = _shop(spark, folder)
    return cleaning.rating_median(cleaning.dedupe_orders(orders))


def approx_rating_median(spark: SparkSession, folder: str) -> DataFrame:
    """Rating median from an approximate percentile, for very large order sets."""
    orders, _, _ = _shop(spark, folder)
    kept = cleaning.dedupe_orders(orders)
    return kept.agg(
        F.percentile_approx(F.col("rating").cast("double"), 0.5, outliers.DEFAULT_ACCURACY)
        .alias("rating_median"),
        F.count("rating").alias("rated_rows"),
        F.count_if(F.col("rating").isNull()).alias("unrated_rows"))


def enriched_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Clean orders with attributes, value, outlier flag and month."""
    return _enriched(spark, folder)


def revenue_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Raw against cleaned revenue and the dropped duplicates' value."""
    orders, _, products = _shop(spark, folder)
    return cleaning.reconcile_revenue(orders, products)


def reconciliation_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue reconciliation per product category."""
    orders, _, products = _shop(spark, folder)
    return cleaning.reconcile_revenue(orders, products, ["category"])


# Outliers and trends -------------------------------------------------------------


def quantity_iqr_fences(spark: SparkSession, folder: str) -> DataFrame:
    """Interpolated quantity quartiles and 1.5 IQR fences of clean orders."""
    orders, _, _ = _shop(spark, folder)
    return outliers.iqr_fences(cleaning.dedupe_orders(orders), "quantity")


def approx_quantity_fences(spark: SparkSession, folder: str) -> DataFrame:
    """Quantity fences from approximate percentiles."""
    orders, _, _ = _shop(spark, folder)
    return outliers.approx_iqr_fences(cleaning.dedupe_orders(orders), "quantity")


def approx_order_value_fences(spark: SparkSession, folder: str) -> DataFrame:
    """Order value fences from approximate percentiles, and the orders beyond."""
    orders, _, products = _shop(spark, folder)
    return outliers.approx_value_fences(_stored_kept(orders, "product_id", "quantity", "discount_pct"), products)


def outlier_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Clean orders with a quantity outside the IQR fences."""
    orders, _, products = _shop(spark, folder)
    kept = _stored_kept(orders, "order_id", "order_date", "product_id", "quantity", "discount_pct")
    flagged = outliers.flag_outliers(kept, outliers.iqr_fences(kept), "quantity")
    return outliers.outlier_orders(
        flagged.join(products.select("product_id", "price"), "product_id", "left")
        .withColumn("order_value", order_value()))


def _monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per month with and without outliers, from stored counts of like orders."""
    orders, _, products = _shop(spark, folder)
    counts = materialize(trends.order_counts(cleaning.dedupe_orders(orders)), name="order-counts")
    return trends.monthly_series(trends.valued_counts(counts, products), count="orders")


def monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Clean revenue per month, outliers included."""
    return trends.monthly_revenue(_monthly(spark, folder))


def monthly_revenue_corrected(spark: SparkSession, folder: str) -> DataFrame:
    """Clean revenue per month without outliers."""
    return trends.monthly_revenue_corrected(_monthly(spark, folder))


def peak_months(spark: SparkSession, folder: str) -> DataFrame:
    """Apparent and true revenue peak months."""
    return trends.peak_months(_monthly(spark, folder))


def peak_months_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Apparent and true revenue peak months per city."""
    monthly = trends.monthly_series(_enriched(spark, folder), ["city"])
    return trends.peak_months(monthly, ["city"])


def revenue_trend_chart_series(spark: SparkSession, folder: str) -> DataFrame:
    """Corrected monthly revenue with the peak month marked."""
    return trends.revenue_trend_series(_monthly(spark, folder))


def late_revenue_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """How each order month's revenue grew as late orders arrived."""
    orders, _, products = _shop(spark, folder)
    return cohorts.late_revenue_restatement(cleaning.dedupe_orders(orders), products)


def acquisition_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Later orders and spend of each month's new buyers, per acquisition source."""
    orders, customers, products = _shop(spark, folder)
    return cohorts.acquisition_cohort_retention(cleaning.dedupe_orders(orders), customers, products)


def product_return_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Return rate and revenue after returns of every product."""
    orders, _, products = _shop(spark, folder)
    return cohorts.product_return_losses(cleaning.dedupe_orders(orders), products)


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of products that the same customers buy, against chance."""
    orders, _, products = _shop(spark, folder)
    return baskets.products_bought_together(orders, products)


def product_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Units of every product in the coming twelve months, bulk orders set aside."""
    orders, _, products = _shop(spark, folder)
    counts = materialize(trends.order_counts(cleaning.dedupe_orders(orders)), name="order-counts")
    units = materialize(demand.monthly_units(counts, products), name="monthly-units")
    return demand.demand_forecast(units, orders.agg(F.max("order_date")).scalar())


# Return rates -------------------------------------------------------------------------


def _clean(spark: SparkSession, folder: str) -> DataFrame:
    orders, _, _ = _shop(spark, folder)
    return cleaning.dedupe_orders(orders)


def _kept_with(spark: SparkSession, folder: str, customer: tuple[str, ...] = (),
               product: tuple[str, ...] = ()) -> DataFrame:
    """Kept orders with the named customer and product columns; rates need no more."""
    orders, customers, products = _shop(spark, folder)
    kept = cleaning.dedupe_orders(orders)
    if product:
        kept = kept.join(products.select("product_id", *product), "product_id", "left")
    if customer:
        kept = kept.join(joins.stored_customers(customers, *customer), "customer_id", "left")
    return kept


def payment_return_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Clean return rate per payment method."""
    return rates.payment_return_rates(_clean(spark, folder))


def segment_return_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Clean return rate per method and city tier."""
    return rates.segment_return_rates(_kept_with(spark, folder, ("city_tier",)))


def cod_return_hypothesis(spark: SparkSession, folder: str) -> DataFrame:
    """Does COD return more often than every other method?"""
    per_method = rates.return_rates(_clean(spark, folder), ["payment_method"])
    return rates.rate_hypothesis(per_method).select("focus_rate", "other_max_rate", "verdict")


def cod_tier_drilldown(spark: SparkSession, folder: str) -> DataFrame:
    """COD order count and return rate per city tier."""
    return rates.segment_drilldown(rates.segment_return_rates(_kept_with(spark, folder, ("city_tier",))))


def cod_card_rate_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """COD return rate as a multiple of the card rate."""
    return rates.rate_ratio(rates.return_rates(_clean(spark, folder), ["payment_method"]))


def highest_risk_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Method and city tier with the highest return rate."""
    return rates.highest_risk_segment(rates.segment_return_rates(_kept_with(spark, folder, ("city_tier",))))


def highest_risk_segment_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Per city, the riskiest method and the COD verdict."""
    return rates.highest_risk_segment_by_city(_kept_with(spark, folder, ("city",)))


def monthly_method_return_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return rate per order month and payment method."""
    kept = _clean(spark, folder).withColumn("year_month", F.date_format("order_date", "yyyy-MM"))
    return (rates.return_rates(kept, ["year_month", "payment_method"]).drop("return_mean")
            .orderBy("year_month", "payment_method"))


def return_rate_change_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Each month's change of the return rate, by segment: returning more, or making up more of the orders."""
    return rates.return_rate_changes(_kept_with(spark, folder, ("city_tier",)))


def category_method_return_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return rate per product category and payment method."""
    return rates.return_rates(_kept_with(spark, folder, product=("category",)),
                              ["category", "payment_method"]).drop("return_mean")


def cod_hypothesis_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """COD verdict and COD / card ratio per city tier and category."""
    return rates.cod_hypothesis_by_segment(
        _kept_with(spark, folder, ("city_tier",), ("category",)))


def cod_return_adjusted_odds(spark: SparkSession, folder: str) -> DataFrame:
    """Odds of a return for cash on delivery against each other method, among otherwise like orders."""
    orders, customers, products = _shop(spark, folder)
    clean = cleaning.dedupe_orders(orders).withColumn("discount_pct", F.coalesce("discount_pct", F.lit(0)))
    counts = materialize(stratified.return_counts(clean, customers, products), name="return-counts")
    return stratified.adjusted_return_odds(counts)


def return_rate_chart_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return rates by method, ranked and labelled for the bar chart."""
    return rates.return_rate_series(rates.return_rates(_clean(spark, folder), ["payment_method"]))


# Correlation ----------------------------------------------------------------------------


def _clean_imputed(spark: SparkSession, folder: str) -> DataFrame:
    """The measures of clean orders, equal ones once with their number ``orders``."""
    orders, _, _ = _shop(spark, folder)
    counts = _stored_counts(orders, *correlation.MEASURES)
    return cleaning.impute_orders(counts, counts.agg(F.percentile("rating", 0.5, F.col("orders"))).scalar())


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson r among rating, returned, discount and quantity."""
    return correlation.correlation_matrix(_clean_imputed(spark, folder), count="orders")


def correlation_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Strength band of each pairwise correlation."""
    return correlation.correlation_bands(_clean_imputed(spark, folder), count="orders")


def discount_return_hypothesis(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on whether discounts relate to returns."""
    return correlation.correlation_hypothesis(_clean_imputed(spark, folder), count="orders")


def return_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Each clean order's learned return probability, with held-out quality."""
    return return_risk_scores(_enriched(spark, folder))


# Findings ---------------------------------------------------------------------------------


def order_findings(spark: SparkSession, folder: str) -> DataFrame:
    """The shop's findings record, from a stored clean table; stores the JSON too."""
    return _shop_findings(*_shop(spark, folder))


def findings_from_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """The findings record of the orders in the landing files, with customers and products from CSV files too."""
    _, customers, products = _shop(spark, folder)
    run = new_run_dir(spark, "csv-findings")
    save_as_csv(customers, f"{run}/customers")
    save_as_csv(products, f"{run}/products")
    lines = read_table(spark, folder, "order_csv_lines")
    orders = materialize(conform(csv_lines.ingest_order_lines(lines), ORDERS_SCHEMA), name="csv-orders")
    return _shop_findings(orders, read_saved_csv(spark, f"{run}/customers", CUSTOMERS_SCHEMA),
                          read_saved_csv(spark, f"{run}/products", PRODUCTS_SCHEMA))


def findings_history(spark: SparkSession, folder: str) -> DataFrame:
    """The findings record as each month's end would have shown it, stored as JSON lines."""
    orders, customers, products = _shop(spark, folder)
    found = history.findings_history(orders, products, customers, _store)
    path = f"{new_run_dir(spark, 'findings-history')}/findings"
    stores.write_findings(found, path)
    return spark.read.schema(found.schema).json(path)


def three_layer_run(spark: SparkSession, folder: str) -> DataFrame:
    """Store, raw reports, analysis and narrative, each from what the one before saved; do their figures agree?"""
    landed = load_shop(spark, folder)
    run = new_run_dir(spark, "three_layers")
    database = run.rsplit("/", 1)[1].replace("-", "_")
    warehouse.reload_warehouse(spark, database, f"{run}/store", landed.orders, landed.customers, landed.products)
    stored = ShopTables(*[conform(spark.table(f"`{database}`.`{table}`"), schema) for table, schema in (
        ("orders", ORDERS_SCHEMA), ("customers", CUSTOMERS_SCHEMA), ("products", PRODUCTS_SCHEMA))])
    reports.raw_order_reports(stored.orders, stored.customers, stored.products).write.parquet(f"{run}/raw_reports")
    found = _shop_findings(stored.orders, stored.customers, stored.products, run)
    narrative.render_narratives(found, []).write.text(f"{run}/narrative")
    return layers.layer_checks(landed, layers.SavedLayers(
        stored, spark.read.parquet(f"{run}/raw_reports"), spark.read.parquet(f"{run}/clean_orders"),
        spark.read.parquet(f"{run}/dropped_duplicates"), found, stores.read_text_narratives(spark, f"{run}/narrative")))


def _shop_findings(orders: DataFrame, customers: DataFrame, products: DataFrame, run: str | None = None) -> DataFrame:
    """The shop's findings record, stored under ``run`` with the clean and the dropped orders."""
    spark = orders.sparkSession
    run = run or new_run_dir(spark, "order-findings")
    groups = cleaning.stored_groups(orders)
    kept = cleaning.kept_from_groups(groups)
    cleaning.impute_orders(kept).write.parquet(f"{run}/clean_orders")
    cleaning.duplicate_orders(orders, groups).write.parquet(f"{run}/dropped_duplicates")
    found = findings_plan.build_findings(orders, products, customers, None, groups, _store)
    stores.write_findings_document(found, f"{run}/findings")
    return stores.read_findings(spark, f"{run}/findings", multi_line=True)


def _findings_by(spark: SparkSession, folder: str, by: str, store: bool) -> DataFrame:
    orders, customers, products = _shop(spark, folder)
    found = findings_plan.build_findings(orders, products, customers, by, _stored_purchases(orders), _store)
    if not store:
        return found
    path = f"{new_run_dir(spark, f'findings-{by}')}/findings"
    stores.write_findings(found, path)
    return stores.read_findings(spark, path, [by])


def findings_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Findings per city, stored as JSON lines."""
    return _findings_by(spark, folder, "city", store=True)


def findings_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Findings per category, stored as JSON lines."""
    return _findings_by(spark, folder, "category", store=True)


def findings_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Findings per customer."""
    return _findings_by(spark, folder, "customer_id", store=False)


def findings_json_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Per-city findings written as JSON lines and read back with the schema.

    The shop-wide record is also written as one pretty-printed document
    and read back by the same loader; the rows read back from the JSON
    lines are returned.
    """
    orders, customers, products = _shop(spark, folder)
    run = new_run_dir(spark, "findings-json")
    by_city, shop = findings_plan.findings_for_groupings(
        orders, products, customers, [["city"], []], _stored_purchases(orders), _store)
    stores.write_findings(by_city, f"{run}/by_city")
    stores.write_findings_document(shop, f"{run}/all")
    document = stores.read_findings(spark, f"{run}/all", multi_line=True)
    lines = stores.read_findings(spark, f"{run}/by_city", ["city"])
    # The document must load as exactly one record: keep the lines only if it does.
    loaded_one = document.agg(F.count(F.lit(1)) == 1).scalar()
    return lines.filter(loaded_one)


# Narratives -------------------------------------------------------------------------------


def _scoped(spark: SparkSession, folder: str) -> DataFrame:
    orders, customers, products = _shop(spark, folder)
    # One row per group: stored once, read by every narrative step.
    scoped = findings_plan.scoped_findings(orders, products, customers, _stored_purchases(orders), _store)
    return materialize(scoped, name="scoped-findings")


def template_narratives(spark: SparkSession, folder: str) -> DataFrame:
    """Template narrative per findings group."""
    return narrative.render_narratives(_scoped(spark, folder), narrative.SCOPE_KEYS)


def findings_by_customer_narratives(spark: SparkSession, folder: str) -> DataFrame:
    """Template narrative per customer, stored, with the outcome of its figure checks."""
    found = materialize(findings_by_customer(spark, folder), name="customer-findings")
    checked = narrative.checked_templates(found, ["customer_id"])
    return warehouse.write_table(checked, f"{new_run_dir(spark, 'customer-narratives')}/narratives")


def narrative_prompts(spark: SparkSession, folder: str) -> DataFrame:
    """System and user prompts per findings group."""
    return narrative.build_prompts(_scoped(spark, folder), narrative.SCOPE_KEYS)


def narrative_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Model reply or template text per findings group."""
    replies = read_table(spark, folder, "model_replies")
    return narrative.resolve_narratives(_scoped(spark, folder), replies)


def narrative_figure_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Six figure checks per resolved narrative, plus the overall result."""
    replies = read_table(spark, folder, "model_replies")
    scoped = _scoped(spark, folder)
    resolved = narrative.resolve_narratives(scoped, replies)
    return narrative.figure_checks(resolved, scoped, narrative.SCOPE_KEYS)


def narrative_check_only(spark: SparkSession, folder: str) -> DataFrame:
    """Figure checks of every successful stored model reply."""
    replies = read_table(spark, folder, "model_replies")
    return narrative.check_replies(_scoped(spark, folder), replies)


def reply_invented_figures(spark: SparkSession, folder: str) -> DataFrame:
    """Numbers in the model's replies that their group's findings don't hold, customers included."""
    orders, customers, products = _shop(spark, folder)
    kept = _stored_purchases(orders)
    scoped = findings_plan.scoped_findings(orders, products, customers, kept, _store)
    replies = read_table(spark, folder, "model_replies")
    # Only customers that a reply is about need a record; stored, so that their measured size decides how they are joined.
    asked = materialize(replies.filter("scope = 'customer'").select("scope_value").distinct(), name="asked-customers")
    by_customer = findings_plan.build_findings(orders, products, customers, "customer_id", kept, _store, only=asked)
    found = scoped.unionByName(invented_figures.with_scope(by_customer, "customer", "customer_id"))
    return invented_figures.invented_figures(found, replies)


def _store_scoped_findings(spark: SparkSession, folder: str, run: str) -> DataFrame:
    stores.write_findings(_scoped(spark, folder), f"{run}/findings")
    return stores.read_findings(spark, f"{run}/findings", narrative.SCOPE_KEYS)


def narrative_generation(spark: SparkSession, folder: str) -> DataFrame:
    """Whole narrator run: findings stored as JSON, narratives chosen,
    checked and stored by route."""
    run = new_run_dir(spark, "narratives")
    scoped = _store_scoped_findings(spark, folder, run)
    replies = read_table(spark, folder, "model_replies")
    generated = narrative.generate_narratives(scoped, replies)
    generated.write.partitionBy("route").parquet(f"{run}/narratives")
    stored = spark.read.parquet(f"{run}/narratives")
    return stored.select("scope", "scope_value", "route", "narrative", "tokens", "passed")


def saved_text_check(spark: SparkSession, folder: str) -> DataFrame:
    """Narratives saved as one text file per group, checked against the saved findings."""
    run = new_run_dir(spark, "saved-texts")
    scoped = _store_scoped_findings(spark, folder, run)
    replies = read_table(spark, folder, "model_replies")
    stores.write_narrative_files(narrative.generate_narratives(scoped, replies), f"{run}/texts")
    return narrative.check_texts(stores.read_narrative_files(spark, f"{run}/texts"), scoped)


def narrative_store_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Narratives stored by route and as loose text files; the rows of the store
    with their texts as read back from the files."""
    run = new_run_dir(spark, "narrative-store")
    scoped = _store_scoped_findings(spark, folder, run)
    replies = read_table(spark, folder, "model_replies")
    stores.write_narratives(narrative.generate_narratives(scoped, replies), f"{run}/store")
    stored = stores.read_narratives(spark, f"{run}/store")
    stores.write_narrative_files(stored, f"{run}/texts")
    texts = stores.read_narrative_files(spark, f"{run}/texts").select("text_id", "narrative")
    return (stored.drop("narrative").withColumn("text_id", stores.text_id()).join(texts, "text_id")
            .select(*stores.NARRATIVE_COLUMNS))

