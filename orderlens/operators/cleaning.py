"""Cleaning the order table: normalise, dedupe, impute, reconcile.

Order of steps matters: payment methods are normalised *before* dedupe
(``card`` and `` CARD `` are the same submission) and values are imputed
*after* it (a NULL and a 0 discount are different submissions).

A double submission is the same order entered again under a new, larger
id. Rows equal on the natural key (every column but ``order_id`` and
``loaded_at``, NULLs equal) form one group and the smallest ``order_id``
in binary order is kept. The kept row is found with one grouped ``min``,
which Spark pre-aggregates on the map side, so a key holding a large share
of all rows never lands whole in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.expressions import normalize_text, order_value, round_money
from orderlens.session import materialize

# The natural key of an order: equal on all of these means the same order.
NATURAL_KEY = [
    "customer_id", "product_id", "order_date", "quantity", "discount_pct",
    "payment_method", "rating", "returned",
]

ORDER_COLUMNS = [
    "order_id", "customer_id", "product_id", "order_date", "quantity",
    "discount_pct", "payment_method", "rating", "returned", "loaded_at",
]


def normalize_methods(orders: DataFrame, col: str = "payment_method") -> DataFrame:
    """Replace ``col`` by its normalised form: outer white space removed, upper case."""
    return orders.withColumn(col, normalize_text(col))


def normalized_payment_methods(orders: DataFrame) -> DataFrame:
    """Every order row with its stored and its normalised payment method."""
    return orders.select(
        "order_id",
        F.col("payment_method").alias("payment_method_raw"),
        normalize_text("payment_method").alias("payment_method"),
    )


def natural_key_groups(orders: DataFrame) -> DataFrame:
    """One row per natural key: the kept order and the size of its group.

    Columns: the natural key (method normalised), ``kept_order_id``,
    ``kept_loaded_at``, ``group_rows`` (all rows of the group, repeated
    copies included) and ``dropped``: of a group of two rows the other one's
    order_id, loaded_at and method as stored, else NULL.
    """
    first = F.min(F.struct("order_id", "loaded_at")).alias("first")
    last = F.max(F.struct("order_id", "loaded_at", F.col("_stored_method").alias("payment_method"))).alias("last")
    return (normalize_methods(orders.withColumn("_stored_method", F.col("payment_method")))
            .groupBy(*NATURAL_KEY)
            .agg(first, last, F.count(F.lit(1)).alias("group_rows"))
            .select(*NATURAL_KEY,
                    F.col("first.order_id").alias("kept_order_id"),
                    F.col("first.loaded_at").alias("kept_loaded_at"),
                    "group_rows",
                    F.when(F.col("group_rows") == 2, F.col("last")).alias("dropped")))


def kept_from_groups(groups: DataFrame) -> DataFrame:
    """The kept orders, as ``dedupe_orders`` returns them, from ``natural_key_groups``."""
    return groups.select(
        F.col("kept_order_id").alias("order_id"),
        *NATURAL_KEY,
        F.col("kept_loaded_at").alias("loaded_at"),
    ).select(*ORDER_COLUMNS)


def dedupe_orders(orders: DataFrame) -> DataFrame:
    """The kept row of each natural key, methods normalised, values as stored."""
    return kept_from_groups(natural_key_groups(orders))


def counted_orders(orders: DataFrame) -> DataFrame:
    """The kept orders by their natural key alone, with ``group_rows``, the landed rows that each stands for.

    Without ids there is nothing to choose, so Spark counts the rows in a hash table instead of sorting them.
    Few orders are equal: counted per input file first, they would fill its task's memory and still all be
    shuffled, so they are dealt out by key before they are counted.
    """
    keys = normalize_methods(orders).select(*NATURAL_KEY).repartition(*NATURAL_KEY)
    return keys.groupBy(*NATURAL_KEY).agg(F.count(F.lit(1)).alias("group_rows"))


def stored_groups(orders: DataFrame) -> DataFrame:
    """``natural_key_groups``, computed once and stored.

    Few orders are repeated. Hashes of the keys are counted first, and only
    orders whose hash occurs again are sorted into groups; any other order is a group of its own.
    """
    rows = normalize_methods(orders.withColumn("_stored_method", F.col("payment_method"))).withColumn("_key", F.xxhash64(*NATURAL_KEY))
    repeated = materialize(rows.groupBy("_key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
                           .select("_key", F.lit(True).alias("_repeated")), name="repeated-keys")
    marked = materialize(rows.join(repeated.hint("shuffle_hash"), "_key", "left").drop("_key"), name="marked-orders")
    several = materialize(natural_key_groups(
        marked.filter("_repeated").withColumn("payment_method", F.col("_stored_method")).select(*ORDER_COLUMNS)), name="order-groups")
    single = marked.filter("_repeated is null").select(
        *NATURAL_KEY, F.col("order_id").alias("kept_order_id"), F.col("loaded_at").alias("kept_loaded_at"),
        F.lit(1).cast("bigint").alias("group_rows"), F.lit(None).cast(several.schema["dropped"].dataType).alias("dropped"))
    return single.unionByName(several)


def null_safe_join_condition(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    """``left.c <=> right.c`` for every column: NULL matches NULL."""
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])


def duplicate_orders(orders: DataFrame, groups: DataFrame | None = None) -> DataFrame:
    """The rows dedupe drops, in full and as stored, with the kept order's id.

    Together with one row per kept order the result partitions the input.
    ``groups`` may be a stored ``natural_key_groups`` table of the same orders.
    It holds the dropped row of every pair, so only larger groups, which
    are few, are looked up among the orders.
    """
    if groups is None:
        return _dropped_copies(_order_copies(orders), None)
    pairs = groups.filter(F.col("group_rows") == 2).select(
        *[F.col(f"dropped.{c}" if c in ("order_id", "loaded_at", "payment_method") else c).alias(c) for c in ORDER_COLUMNS],
        "kept_order_id")
    # Stored, so that their measured size decides how they are joined.
    larger = materialize(groups.filter(F.col("group_rows") > 2).select(*NATURAL_KEY, "kept_order_id"), name="larger-groups")
    members = orders.withColumn("_method", normalize_text("payment_method")).alias("c").join(
        larger.alias("k"), _same_order("c", "k"), "left_semi")
    return pairs.unionByName(_dropped_copies(_order_copies(members), larger))


def _order_copies(orders: DataFrame) -> DataFrame:
    """Equal rows as one with their number, so a file replayed many times costs one row per order."""
    return (orders
            .withColumn("_method", normalize_text("payment_method"))
            .groupBy(*ORDER_COLUMNS, "_method")
            .agg(F.count(F.lit(1)).alias("_copies")))


def _same_order(copies: str, kept: str) -> Column:
    """Equal on the natural key, of which ``copies`` has the normalised method as ``_method``."""
    return reduce(lambda a, b: a & b, [
        F.col(f"{copies}.{'_method' if c == 'payment_method' else c}").eqNullSafe(F.col(f"{kept}.{c}")) for c in NATURAL_KEY])


def _dropped_copies(copies: DataFrame, kept: DataFrame | None) -> DataFrame:
    """The dropped rows among ``copies``, expanded again; ``kept`` names the kept order of each group."""
    if kept is None:
        kept = (copies
                .withColumnRenamed("payment_method", "_raw_method")
                .withColumnRenamed("_method", "payment_method")
                .groupBy(*NATURAL_KEY)
                .agg(F.min("order_id").alias("kept_order_id"), F.sum("_copies").alias("group_rows"))
                .filter(F.col("group_rows") > 1))
    joined = copies.alias("c").join(kept.alias("k"), _same_order("c", "k"), "inner")
    dropped_copies = F.col("c._copies") - F.when(
        F.col("c.order_id") == F.col("k.kept_order_id"), 1).otherwise(0)
    return (joined
            .select(*[F.col(f"c.{col}") for col in ORDER_COLUMNS],
                    F.col("k.kept_order_id"), dropped_copies.alias("_n"))
            .filter(F.col("_n") > 0)
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_n"))))
            .drop("_n", "_copy"))


def rating_median(kept: DataFrame) -> DataFrame:
    """Exact median of non-NULL ratings (mean of the two middle values).

    Spark's ``median`` keeps a count per distinct value and pre-aggregates
    per partition, so for a 1-5 rating its state is five counters no matter
    how many orders there are. One row: rating_median, rated_rows,
    unrated_rows.
    """
    return kept.agg(
        F.median("rating").cast("double").alias("rating_median"),
        F.count("rating").alias("rated_rows"),
        F.count_if(F.col("rating").isNull()).alias("unrated_rows"),
    )


def impute_orders(kept: DataFrame, median: Column | None = None) -> DataFrame:
    """Fill NULL discount with 0 and NULL rating with the exact median.

    The median is a scalar subquery over ``kept``: Spark runs it once and
    uses the value as a constant, no join or collect needed. ``rating``
    becomes a double, since the median of an even count can be x.5.
    """
    if median is None:
        median = kept.agg(F.median("rating").cast("double")).scalar()
    return (kept
            .withColumn("discount_pct", F.coalesce("discount_pct", F.lit(0)))
            .withColumn("rating", F.coalesce(F.col("rating").cast("double"), median)))


def clean_orders(orders: DataFrame) -> DataFrame:
    """Normalise methods, drop double submissions, impute discount and rating."""
    return impute_orders(dedupe_orders(orders))


def null_counts_by_stage(orders: DataFrame, kept: DataFrame | None = None, count: str | None = None) -> DataFrame:
    """NULL discount and rating counts as landed, after dedupe and after imputing.

    ``kept`` may be a stored table of the deduplicated orders, or of their
    values with the number of like orders in the column ``count``.
    """
    kept = dedupe_orders(orders) if kept is None else kept
    imputed = impute_orders(kept, kept.agg(F.percentile("rating", 0.5, F.col(count))).scalar() if count else None)

    def stage(df: DataFrame, name: str) -> DataFrame:
        each = F.col(count) if count in df.columns else F.lit(1)
        missing = lambda c: F.coalesce(F.sum(F.when(F.col(c).isNull(), each)), F.lit(0)).cast("bigint").alias(c)
        counts = df.agg(missing("discount_pct"), missing("rating"))
        return (counts.unpivot([], ["discount_pct", "rating"], "column_name", "null_count")
                .withColumn("stage", F.lit(name)))

    return (stage(orders, "raw")
            .unionByName(stage(kept, "deduped"))
            .unionByName(stage(imputed, "imputed"))
            .select("column_name", "stage", "null_count"))


def _with_price(df: DataFrame, products: DataFrame, extra: list[str] | None = None) -> DataFrame:
    cols = ["product_id", "price", *(extra or [])]
    return df.join(products.select(*cols), "product_id", "left")


def reconcile_revenue(orders: DataFrame, products: DataFrame,
                      by: list[str] | None = None) -> DataFrame:
    """Raw against cleaned revenue; the gap must be the dropped rows' value.

    ``raw_total`` sums every landed row; ``cleaned_total`` sums the kept
    rows and ``dropped_total`` the rest, each from the natural-key groups
    (a group's rows share quantity, product and discount, so its dropped
    value is (rows - 1) x value). ``is_reconciled`` compares the unrounded
    sums. ``by`` may name product columns (e.g. ``category``) to reconcile
    per group; products are left-joined, so unknown products have NULL
    value and a NULL group.
    """
    by = by or []
    value = order_value()
    none = F.lit(None).cast("decimal(38,4)")
    raw = _with_price(orders, products, by).select(
        *by, value.alias("raw_v"), none.alias("kept_v"), none.alias("dropped_v"),
        F.lit(0).cast("bigint").alias("dropped_n"))
    groups = _with_price(natural_key_groups(orders), products, by).select(
        *by, none.alias("raw_v"), value.alias("kept_v"),
        (value * (F.col("group_rows") - 1)).alias("dropped_v"),
        (F.col("group_rows") - 1).alias("dropped_n"))
    zero = F.lit(0).cast("decimal(38,4)")
    totals = raw.unionByName(groups).groupBy(*by).agg(
        F.coalesce(F.sum("raw_v"), zero).alias("raw_sum"),
        F.coalesce(F.sum("kept_v"), zero).alias("kept_sum"),
        F.coalesce(F.sum("dropped_v"), zero).alias("dropped_sum"),
        F.sum("dropped_n").alias("dropped_rows"))
    raw_sum, kept_sum, dropped_sum = F.col("raw_sum"), F.col("kept_sum"), F.col("dropped_sum")
    return totals.select(
        *by,
        round_money(raw_sum).alias("raw_total"),
        round_money(kept_sum).alias("cleaned_total"),
        (round_money(raw_sum) - round_money(kept_sum)).cast("decimal(38,2)").alias("delta"),
        round_money(dropped_sum).alias("dropped_total"),
        F.coalesce("dropped_rows", F.lit(0)).cast("bigint").alias("dropped_rows"),
        (raw_sum == kept_sum + dropped_sum).alias("is_reconciled"),
    )


def double_submit_share(orders: DataFrame) -> DataFrame:
    """Per customer: landed rows, kept orders, dropped rows and the dropped share.

    Built from the natural-key groups (one pre-aggregated row per order),
    so a customer holding a large share of all orders adds no skew. NULL
    customer_id is one group. dropped_share_pct is round(100 x dropped /
    landed, 1), half-up. Ordered by dropped rows descending, then id.
    """
    from orderlens.functions.expressions import rate_pct

    per_customer = natural_key_groups(orders).groupBy("customer_id").agg(
        F.sum("group_rows").alias("landed_rows"),
        F.count(F.lit(1)).alias("kept_orders"))
    dropped = F.col("landed_rows") - F.col("kept_orders")
    return (per_customer
            .select("customer_id", "landed_rows", "kept_orders", dropped.alias("dropped_rows"),
                    rate_pct(dropped, F.col("landed_rows")).alias("dropped_share_pct"))
            .orderBy(F.col("dropped_rows").desc(), F.col("customer_id").asc_nulls_first()))
