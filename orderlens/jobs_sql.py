"""Reference SQL for the jobs, written for DuckDB over the landed tables.

Each constant states, in plain SQL over views named after the landed
tables (shop_orders, shoppers, catalog, order_csv_lines, model_replies),
what the job of the same name returns. The test suite runs both and
compares them. Rounding is half-up; return rates use integer arithmetic,
floor((2000 r + n) / 2n) / 10, so no intermediate rounding creeps in.
"""

from orderlens.functions.expressions import WHITESPACE_CLASS

_TRIM = f"'^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$'"
_METHOD = f"upper(regexp_replace(payment_method, {_TRIM}, '', 'g'))"
_VALUE = ("CAST(CAST(quantity AS DECIMAL(10,0)) * price * "
          "CAST(100 - coalesce(discount_pct, 0) AS DECIMAL(10,0)) * 0.01 AS DECIMAL(24,4))")
_KEY = "customer_id, product_id, order_date, quantity, discount_pct, method, rating, returned"

# Natural-key groups: the kept (smallest) order id, its load time, the group size.
_GROUPS = f"""
groups AS (
  SELECT {_KEY}, min(order_id) AS order_id, arg_min(loaded_at, order_id) AS loaded_at,
         count(*) AS group_rows
  FROM (SELECT *, {_METHOD} AS method FROM shop_orders) t
  GROUP BY {_KEY}
),
kept AS (
  SELECT order_id, customer_id, product_id, order_date, quantity, discount_pct,
         method AS payment_method, rating, returned, loaded_at FROM groups
)"""

_IMPUTED = f"""{_GROUPS},
imputed AS (
  SELECT order_id, customer_id, product_id, order_date, quantity,
         coalesce(discount_pct, 0) AS discount_pct, payment_method,
         coalesce(CAST(rating AS DOUBLE), (SELECT median(rating) FROM kept)) AS rating,
         returned, loaded_at
  FROM kept
)"""

_DISTINCT_SHOPPERS = "(SELECT DISTINCT * FROM shoppers)"

_ENRICHED = f"""{_IMPUTED},
fences AS (
  SELECT quantile_cont(quantity, 0.25) AS q1, quantile_cont(quantity, 0.75) AS q3 FROM kept
),
enriched AS (
  SELECT i.order_id, i.customer_id, i.product_id, i.order_date, i.quantity, i.discount_pct,
         i.payment_method, i.rating, i.returned, c.category, c.price, s.city, s.city_tier,
         CAST(CAST(i.quantity AS DECIMAL(10,0)) * c.price *
              CAST(100 - i.discount_pct AS DECIMAL(10,0)) * 0.01 AS DECIMAL(24,4)) AS order_value,
         coalesce(i.quantity < f.q1 - 1.5 * (f.q3 - f.q1) OR i.quantity > f.q3 + 1.5 * (f.q3 - f.q1),
                  false) AS is_outlier,
         strftime(i.order_date, '%Y-%m') AS year_month
  FROM imputed i
  LEFT JOIN catalog c ON i.product_id = c.product_id
  LEFT JOIN {_DISTINCT_SHOPPERS} s ON i.customer_id = s.customer_id
  CROSS JOIN fences f
)"""


def _rate(r: str, n: str) -> str:
    return f"CASE WHEN {n} > 0 THEN CAST((2000 * {r} + {n}) // (2 * {n}) AS DOUBLE) / 10 END"


def _money(x: str) -> str:
    return f"CAST(round({x}, 2) AS DECIMAL(38,2))"


ORDER_TOTALS_SQL = f"""
SELECT count(*) AS total_orders, {_money('sum(v)')} AS total_revenue,
       {_money('avg(v)')} AS avg_order_value
FROM (SELECT {_VALUE} AS v FROM shop_orders o JOIN catalog c USING (product_id))
"""

ORDER_VALUES_SQL = f"""
SELECT o.order_id, o.customer_id, o.product_id, o.order_date, {_VALUE} AS order_value
FROM shop_orders o JOIN catalog c USING (product_id)
"""

RATING_COVERAGE_SQL = """
SELECT count(*) AS total_rows, count(rating) AS rated_rows, count(*) - count(rating) AS unrated_diff
FROM shop_orders
"""

SHOPPERS_WITHOUT_ORDERS_SQL = """
SELECT DISTINCT customer_id, name FROM shoppers s
WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.customer_id = s.customer_id)
"""

SHOPPERS_NOT_IN_ORDERS_SQL = """
SELECT DISTINCT customer_id, name FROM shoppers
WHERE customer_id NOT IN (SELECT DISTINCT customer_id FROM shop_orders)
"""

CITY_RETURN_RATES_SQL = f"""
SELECT city, total_orders, returned_orders, {_rate('returned_orders', 'total_orders')} AS return_rate_pct
FROM (
  SELECT s.city, count(*) AS total_orders, CAST(sum(o.returned) AS BIGINT) AS returned_orders
  FROM shop_orders o JOIN {_DISTINCT_SHOPPERS} s USING (customer_id)
  GROUP BY s.city
)
WHERE {_rate('returned_orders', 'total_orders')} > 20
ORDER BY return_rate_pct DESC, city
"""

_SPEND = f"""
spend AS (
  SELECT customer_id, s.name, {_money('sum(' + _VALUE + ')')} AS total_spend
  FROM shop_orders o JOIN catalog c USING (product_id) JOIN {_DISTINCT_SHOPPERS} s USING (customer_id)
  GROUP BY customer_id, s.name
),
ranked AS (
  SELECT *, CAST(row_number() OVER (ORDER BY total_spend DESC NULLS LAST, customer_id) AS INTEGER)
         AS rank
  FROM spend
)"""

TOP_CUSTOMERS_SQL = f"""
WITH {_SPEND}
SELECT customer_id, name, total_spend, rank FROM ranked WHERE rank <= 5 ORDER BY rank
"""

CUSTOMER_RANK_PAGE_SQL = f"""
WITH {_SPEND}
SELECT customer_id, name, total_spend, rank FROM ranked WHERE rank BETWEEN 3 AND 5 ORDER BY rank
"""

CATEGORY_REVENUE_SQL = f"""
SELECT c.category, count(*) AS order_count, {_money('sum(' + _VALUE + ')')} AS category_revenue
FROM shop_orders o JOIN catalog c USING (product_id)
JOIN {_DISTINCT_SHOPPERS} s USING (customer_id)
GROUP BY c.category
ORDER BY category_revenue DESC NULLS LAST, category
"""

SHOPPER_NAME_PREFIX_SQL = """
SELECT DISTINCT customer_id, name FROM shoppers WHERE starts_with(lower(name), 'a')
"""

ACQUISITION_SOURCES_SQL = """
SELECT DISTINCT acquisition_source FROM shoppers ORDER BY acquisition_source NULLS FIRST
"""

LOYALTY_TIER_COUNTS_SQL = f"""
SELECT CASE WHEN city_tier = 1 THEN 'Gold' ELSE 'Silver' END AS loyalty_tier,
       count(*) AS customer_count
FROM (SELECT DISTINCT ON (customer_id) * FROM shoppers)
GROUP BY 1
"""

LOYALTY_TIER_BACKFILL_SQL = """
SELECT customer_id, name, city, city_tier, signup_date, acquisition_source,
       CASE WHEN city_tier = 1 THEN 'Gold' ELSE 'Silver' END AS loyalty_tier
FROM shoppers
"""

ORDER_KEY_VIOLATIONS_SQL = """
SELECT order_id, count(*) AS row_count FROM shop_orders GROUP BY order_id
HAVING count(*) > 1 OR order_id IS NULL
"""

SHOPPER_KEY_VIOLATIONS_SQL = """
SELECT customer_id, count(*) AS row_count FROM shoppers GROUP BY customer_id
HAVING count(*) > 1 OR customer_id IS NULL
"""

ORDER_ORPHAN_ROWS_SQL = """
SELECT order_id, 'customer' AS parent, customer_id AS missing_id FROM shop_orders o
WHERE customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM shoppers s WHERE s.customer_id = o.customer_id)
UNION ALL
SELECT order_id, 'product' AS parent, product_id AS missing_id FROM shop_orders o
WHERE product_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM catalog c WHERE c.product_id = o.product_id)
"""


def _rule_rows() -> str:
    rules = {
        "shoppers": [("customer_id", 10), ("name", 50), ("city", 50), ("city_tier", None),
                     ("signup_date", None), ("acquisition_source", 20)],
        "catalog": [("product_id", 10), ("product_name", 100), ("category", 30), ("price", None)],
        "shop_orders": [("order_id", 10), ("customer_id", 10), ("product_id", 10),
                        ("order_date", None), ("quantity", None), ("payment_method", 10),
                        ("returned", None)],
    }
    parts = []
    for table, cols in rules.items():
        for col, limit in cols:
            parts.append(f"SELECT '{table}' AS table_name, '{col}' AS column_name, 'not_null' AS rule, "
                         f"count(*) FILTER (WHERE {col} IS NULL) AS violations FROM {table}")
            if limit is not None:
                parts.append(f"SELECT '{table}', '{col}', 'max_length', "
                             f"count(*) FILTER (WHERE length({col}) > {limit}) FROM {table}")
    parts.append("SELECT 'shoppers', 'loyalty_tier', 'max_length', "
                 "count(*) FILTER (WHERE length(loyalty_tier) > 10) FROM shoppers")
    return "\nUNION ALL\n".join(parts)


COLUMN_RULE_VIOLATIONS_SQL = _rule_rows()

TABLE_SHAPES_SQL = """
SELECT 'shop_orders' AS table_name, count(*) AS row_count, 10 AS column_count FROM shop_orders
UNION ALL SELECT 'shoppers', count(*), 7 FROM shoppers
UNION ALL SELECT 'catalog', count(*), 4 FROM catalog
"""

WAREHOUSE_RELOAD_SQL = """
SELECT 'orders' AS table_name, count(*) AS row_count, 9 AS column_count FROM shop_orders
UNION ALL SELECT 'customers', count(*), 6 FROM shoppers
UNION ALL SELECT 'products', count(*), 4 FROM catalog
"""

NULL_COUNTS_BEFORE_AFTER_SQL = f"""
WITH {_IMPUTED}
SELECT 'discount_pct' AS column_name, 'raw' AS stage, count(*) FILTER (WHERE discount_pct IS NULL)
       AS null_count FROM shop_orders
UNION ALL SELECT 'rating', 'raw', count(*) FILTER (WHERE rating IS NULL) FROM shop_orders
UNION ALL SELECT 'discount_pct', 'deduped', count(*) FILTER (WHERE discount_pct IS NULL) FROM kept
UNION ALL SELECT 'rating', 'deduped', count(*) FILTER (WHERE rating IS NULL) FROM kept
UNION ALL SELECT 'discount_pct', 'imputed', count(*) FILTER (WHERE discount_pct IS NULL) FROM imputed
UNION ALL SELECT 'rating', 'imputed', count(*) FILTER (WHERE rating IS NULL) FROM imputed
"""

PAYMENT_METHOD_PROFILE_SQL = f"""
WITH raw AS (
  SELECT payment_method, count(*) AS order_count FROM shop_orders
  WHERE payment_method IS NOT NULL GROUP BY 1
), norm AS (
  SELECT {_METHOD} AS payment_method, count(*) AS order_count FROM shop_orders
  WHERE payment_method IS NOT NULL GROUP BY 1
)
SELECT 'raw' AS stage, payment_method, order_count, (SELECT count(*) FROM raw) AS distinct_in_stage
FROM raw
UNION ALL
SELECT 'normalized', payment_method, order_count, (SELECT count(*) FROM norm) FROM norm
"""

ORDERS_BEFORE_SIGNUP_SQL = """
SELECT DISTINCT o.order_id, o.customer_id, o.order_date, s.signup_date,
       CAST(s.signup_date - o.order_date AS INTEGER) AS days_early
FROM shop_orders o JOIN (SELECT DISTINCT ON (customer_id) * FROM shoppers) s USING (customer_id)
WHERE o.order_date < s.signup_date
"""

NORMALIZED_PAYMENT_METHODS_SQL = f"""
SELECT order_id, payment_method AS payment_method_raw, {_METHOD} AS payment_method FROM shop_orders
"""

DUPLICATE_ORDERS_AUDIT_SQL = f"""
WITH {_GROUPS},
numbered AS (
  SELECT o.*, g.order_id AS kept_order_id,
         row_number() OVER (PARTITION BY o.customer_id, o.product_id, o.order_date, o.quantity,
                                         o.discount_pct, o.method, o.rating, o.returned
                            ORDER BY o.order_id) AS rn
  FROM (SELECT *, {_METHOD} AS method FROM shop_orders) o
  JOIN groups g ON o.customer_id IS NOT DISTINCT FROM g.customer_id
   AND o.product_id IS NOT DISTINCT FROM g.product_id
   AND o.order_date IS NOT DISTINCT FROM g.order_date
   AND o.quantity IS NOT DISTINCT FROM g.quantity
   AND o.discount_pct IS NOT DISTINCT FROM g.discount_pct
   AND o.method IS NOT DISTINCT FROM g.method
   AND o.rating IS NOT DISTINCT FROM g.rating
   AND o.returned IS NOT DISTINCT FROM g.returned
)
SELECT order_id, customer_id, product_id, order_date, quantity, discount_pct, payment_method,
       rating, returned, loaded_at, kept_order_id
FROM numbered WHERE rn > 1
"""

CUSTOMER_DOUBLE_SUBMIT_SHARE_SQL = f"""
WITH {_GROUPS},
c AS (SELECT customer_id, CAST(sum(group_rows) AS BIGINT) AS landed_rows, count(*) AS kept_orders
      FROM groups GROUP BY customer_id)
SELECT customer_id, landed_rows, kept_orders, landed_rows - kept_orders AS dropped_rows,
       {_rate('(landed_rows - kept_orders)', 'landed_rows')} AS dropped_share_pct
FROM c ORDER BY dropped_rows DESC, customer_id NULLS FIRST
"""

RATING_MEDIAN_SQL = f"""
WITH {_GROUPS}
SELECT CAST(median(rating) AS DOUBLE) AS rating_median, count(rating) AS rated_rows,
       count(*) - count(rating) AS unrated_rows
FROM kept
"""

ORDER_CLEANING_SQL = f"""
WITH {_IMPUTED}
SELECT * FROM imputed
"""

ENRICHED_ORDERS_SQL = f"""
WITH {_ENRICHED}
SELECT * FROM enriched
"""


def _reconcile(by: str) -> str:
    cols = f"{by}, " if by else ""
    return f"""
WITH {_GROUPS},
raw AS (
  SELECT {cols}sum({_VALUE}) AS raw_sum FROM shop_orders LEFT JOIN catalog USING (product_id)
  {'GROUP BY ' + by if by else ''}
),
kept_sums AS (
  SELECT {cols}sum({_VALUE}) AS kept_sum, sum({_VALUE} * (group_rows - 1)) AS dropped_sum,
         sum(group_rows - 1) AS dropped_rows
  FROM groups LEFT JOIN catalog USING (product_id)
  {'GROUP BY ' + by if by else ''}
)
SELECT {('r.' + by + ', ') if by else ''}
       {_money('coalesce(raw_sum, 0)')} AS raw_total,
       {_money('coalesce(kept_sum, 0)')} AS cleaned_total,
       CAST({_money('coalesce(raw_sum, 0)')} - {_money('coalesce(kept_sum, 0)')} AS DECIMAL(38,2))
         AS delta,
       {_money('coalesce(dropped_sum, 0)')} AS dropped_total,
       CAST(coalesce(dropped_rows, 0) AS BIGINT) AS dropped_rows,
       coalesce(raw_sum, 0) = coalesce(kept_sum, 0) + coalesce(dropped_sum, 0) AS is_reconciled
FROM raw r {'FULL JOIN kept_sums k ON r.' + by + ' IS NOT DISTINCT FROM k.' + by if by
             else 'CROSS JOIN kept_sums k'}
"""


REVENUE_RECONCILIATION_SQL = _reconcile("")
RECONCILIATION_BY_CATEGORY_SQL = _reconcile("category")

QUANTITY_IQR_FENCES_SQL = f"""
WITH {_GROUPS},
q AS (SELECT CAST(quantile_cont(quantity, 0.25) AS DOUBLE) AS q1,
             CAST(quantile_cont(quantity, 0.75) AS DOUBLE) AS q3 FROM kept)
SELECT q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q
"""

OUTLIER_ORDERS_SQL = f"""
WITH {_ENRICHED}
SELECT order_id, order_date, quantity, order_value FROM enriched WHERE is_outlier
"""

_MONTHLY = f"""{_ENRICHED},
monthly AS (
  SELECT year_month, {_money('coalesce(sum(order_value), 0)')} AS revenue,
         CASE WHEN count(*) FILTER (WHERE NOT is_outlier) > 0
              THEN {_money('coalesce(sum(order_value) FILTER (WHERE NOT is_outlier), 0)')} END
           AS corrected_revenue
  FROM enriched GROUP BY year_month
)"""

MONTHLY_REVENUE_SQL = f"""
WITH {_MONTHLY}
SELECT year_month, revenue FROM monthly ORDER BY year_month
"""

MONTHLY_REVENUE_CORRECTED_SQL = f"""
WITH {_MONTHLY}
SELECT year_month, corrected_revenue AS revenue FROM monthly
WHERE corrected_revenue IS NOT NULL ORDER BY year_month
"""

PEAK_MONTHS_SQL = f"""
WITH {_MONTHLY},
a AS (SELECT * FROM monthly ORDER BY revenue DESC, year_month LIMIT 1),
t AS (SELECT * FROM monthly WHERE corrected_revenue IS NOT NULL
      ORDER BY corrected_revenue DESC, year_month LIMIT 1)
SELECT a.year_month AS apparent_month, a.revenue AS apparent_revenue,
       a.corrected_revenue AS apparent_corrected_revenue,
       t.year_month AS true_month, t.corrected_revenue AS true_revenue
FROM a LEFT JOIN t ON true
"""

PEAK_MONTHS_BY_CITY_SQL = f"""
WITH {_ENRICHED},
monthly AS (
  SELECT city, year_month, {_money('coalesce(sum(order_value), 0)')} AS revenue,
         CASE WHEN count(*) FILTER (WHERE NOT is_outlier) > 0
              THEN {_money('coalesce(sum(order_value) FILTER (WHERE NOT is_outlier), 0)')} END
           AS corrected_revenue
  FROM enriched GROUP BY city, year_month
),
a AS (SELECT *, row_number() OVER (PARTITION BY city ORDER BY revenue DESC, year_month) AS rn
      FROM monthly),
t AS (SELECT *, row_number() OVER (PARTITION BY city ORDER BY corrected_revenue DESC, year_month)
             AS rn FROM monthly WHERE corrected_revenue IS NOT NULL)
SELECT a.city, a.year_month AS apparent_month, a.revenue AS apparent_revenue,
       a.corrected_revenue AS apparent_corrected_revenue,
       t.year_month AS true_month, t.corrected_revenue AS true_revenue
FROM a LEFT JOIN t ON a.city IS NOT DISTINCT FROM t.city AND t.rn = 1
WHERE a.rn = 1
"""

REVENUE_TREND_CHART_SERIES_SQL = f"""
WITH {_MONTHLY},
s AS (SELECT year_month, corrected_revenue AS revenue FROM monthly WHERE corrected_revenue IS NOT NULL),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY year_month) AS INTEGER) AS position,
             row_number() OVER (ORDER BY revenue DESC, year_month) = 1 AS is_peak FROM s)
SELECT year_month, revenue, position, is_peak,
       CASE WHEN is_peak THEN 'Peak: INR ' || format('{{:,}}', CAST(round(revenue, 0) AS BIGINT)) END
         AS peak_label
FROM r ORDER BY year_month
"""


def _rates(keys: str, source: str, extra_filter: str = "") -> str:
    nn = " AND ".join(f"{k.strip()} IS NOT NULL" for k in keys.split(","))
    cond = f"WHERE {nn}" + (f" AND {extra_filter}" if extra_filter else "")
    return f"""
  SELECT {keys}, count(returned) AS order_count, CAST(sum(returned) AS BIGINT) AS returned_orders
  FROM {source} {cond} GROUP BY {keys}"""


_KEPT_ENRICHED = f"""{_GROUPS},
ke AS (
  SELECT k.*, c.category, s.city, s.city_tier, strftime(k.order_date, '%Y-%m') AS year_month
  FROM kept k LEFT JOIN catalog c USING (product_id)
  LEFT JOIN {_DISTINCT_SHOPPERS} s USING (customer_id)
)"""

PAYMENT_RETURN_RATES_SQL = f"""
WITH {_GROUPS}, r AS ({_rates('payment_method', 'kept')})
SELECT payment_method, order_count, returned_orders,
       CAST(returned_orders AS DOUBLE) / order_count AS return_mean,
       {_rate('returned_orders', 'order_count')} AS return_rate_pct
FROM r ORDER BY return_rate_pct DESC NULLS LAST, payment_method
"""

SEGMENT_RETURN_RATES_SQL = f"""
WITH {_KEPT_ENRICHED}, r AS ({_rates('payment_method, city_tier', 'ke')})
SELECT payment_method, city_tier, order_count, returned_orders,
       {_rate('returned_orders', 'order_count')} AS return_rate_pct FROM r
"""

MONTHLY_METHOD_RETURN_RATES_SQL = f"""
WITH {_KEPT_ENRICHED}, r AS ({_rates('year_month, payment_method', 'ke')})
SELECT year_month, payment_method, order_count, returned_orders,
       {_rate('returned_orders', 'order_count')} AS return_rate_pct
FROM r ORDER BY year_month, payment_method
"""

CATEGORY_METHOD_RETURN_RATES_SQL = f"""
WITH {_KEPT_ENRICHED}, r AS ({_rates('category, payment_method', 'ke')})
SELECT category, payment_method, order_count, returned_orders,
       {_rate('returned_orders', 'order_count')} AS return_rate_pct FROM r
"""

COD_RETURN_HYPOTHESIS_SQL = f"""
WITH {_GROUPS}, r AS (SELECT payment_method, {_rate('returned_orders', 'order_count')} AS rate
                      FROM ({_rates('payment_method', 'kept')}))
SELECT focus_rate, other_max_rate,
       CASE WHEN focus_rate IS NULL OR other_max_rate IS NULL THEN NULL
            WHEN focus_rate > other_max_rate THEN 'Confirmed' ELSE 'Rejected' END AS verdict
FROM (SELECT max(rate) FILTER (WHERE payment_method = 'COD') AS focus_rate,
             max(rate) FILTER (WHERE payment_method <> 'COD') AS other_max_rate FROM r)
"""

COD_TIER_DRILLDOWN_SQL = f"""
WITH {_KEPT_ENRICHED}, r AS ({_rates('payment_method, city_tier', 'ke')})
SELECT city_tier, order_count, {_rate('returned_orders', 'order_count')} AS return_rate_pct
FROM r WHERE payment_method = 'COD'
"""

COD_CARD_RATE_RATIO_SQL = f"""
WITH {_GROUPS}, r AS (SELECT payment_method, {_rate('returned_orders', 'order_count')} AS rate
                      FROM ({_rates('payment_method', 'kept')}))
SELECT cod_rate, card_rate, CASE WHEN card_rate <> 0 THEN cod_rate / card_rate END AS ratio
FROM (SELECT max(rate) FILTER (WHERE payment_method = 'COD') AS cod_rate,
             max(rate) FILTER (WHERE payment_method = 'CARD') AS card_rate FROM r)
"""

HIGHEST_RISK_SEGMENT_SQL = f"""
WITH {_KEPT_ENRICHED}, r AS ({_rates('payment_method, city_tier', 'ke')})
SELECT payment_method, city_tier, order_count, {_rate('returned_orders', 'order_count')}
       AS return_rate_pct
FROM r WHERE order_count > 0
ORDER BY return_rate_pct DESC, payment_method, city_tier LIMIT 1
"""

HIGHEST_RISK_SEGMENT_BY_CITY_SQL = f"""
WITH {_KEPT_ENRICHED},
r AS (SELECT city, payment_method, order_count, {_rate('returned_orders', 'order_count')} AS rate
      FROM ({_rates('city, payment_method', 'ke')})),
best AS (SELECT *, row_number() OVER (PARTITION BY city ORDER BY rate DESC NULLS LAST, payment_method)
                AS rn FROM r WHERE rate IS NOT NULL),
v AS (SELECT city, max(rate) FILTER (WHERE payment_method = 'COD') AS cod,
             max(rate) FILTER (WHERE payment_method <> 'COD') AS other FROM r GROUP BY city)
SELECT city, b.payment_method, b.rate AS return_rate_pct, b.order_count,
       CASE WHEN v.cod IS NULL OR v.other IS NULL THEN NULL
            WHEN v.cod > v.other THEN 'Confirmed' ELSE 'Rejected' END AS cod_verdict
FROM v LEFT JOIN (SELECT * FROM best WHERE rn = 1) b USING (city)
"""

COD_HYPOTHESIS_BY_SEGMENT_SQL = f"""
WITH {_KEPT_ENRICHED},
r AS (SELECT city_tier, category, payment_method, {_rate('returned_orders', 'order_count')} AS rate
      FROM ({_rates('city_tier, category, payment_method', 'ke')})),
g AS (SELECT city_tier, category,
             max(rate) FILTER (WHERE payment_method = 'COD') AS cod_rate,
             max(rate) FILTER (WHERE payment_method <> 'COD') AS other_max_rate,
             max(rate) FILTER (WHERE payment_method = 'CARD') AS card_rate
      FROM r GROUP BY city_tier, category)
SELECT city_tier, category, cod_rate, other_max_rate,
       CASE WHEN cod_rate IS NULL OR other_max_rate IS NULL THEN NULL
            WHEN cod_rate > other_max_rate THEN 'Confirmed' ELSE 'Rejected' END AS verdict,
       CASE WHEN card_rate <> 0 THEN cod_rate / card_rate END AS ratio
FROM g
"""

RETURN_RATE_CHART_SERIES_SQL = f"""
WITH {_GROUPS}, r AS (SELECT payment_method, {_rate('returned_orders', 'order_count')} AS rate
                      FROM ({_rates('payment_method', 'kept')}))
SELECT payment_method, rate AS return_rate_pct,
       CAST(row_number() OVER (ORDER BY rate DESC NULLS LAST, payment_method) AS INTEGER) AS position,
       printf('%.1f', rate) || '%' AS label, payment_method = 'COD' AS is_focus
FROM r
"""

_PAIRS = [("rating", "returned"), ("rating", "discount_pct"), ("rating", "quantity"),
          ("returned", "discount_pct"), ("returned", "quantity"), ("discount_pct", "quantity")]

CORRELATION_BANDS_SQL = f"""
WITH {_IMPUTED},
c AS (SELECT {', '.join(f"corr(CAST({b} AS DOUBLE), CAST({a} AS DOUBLE)) AS r_{a}_{b}"
                        for a, b in _PAIRS)} FROM imputed),
p AS ({' UNION ALL '.join(f"SELECT '{a}' AS col_a, '{b}' AS col_b, "
                          f"CASE WHEN isnan(r_{a}_{b}) THEN NULL ELSE r_{a}_{b} END AS r FROM c"
                          for a, b in _PAIRS)})
SELECT col_a, col_b, round(r, 3) AS r,
       CASE WHEN r IS NULL THEN NULL WHEN abs(r) < 0.2 THEN 'negligible'
            WHEN abs(r) < 0.4 THEN 'weak' WHEN abs(r) < 0.7 THEN 'moderate' ELSE 'strong' END AS band
FROM p
"""

ORDER_INCREMENTAL_MERGE_SQL = """
SELECT DISTINCT ON (order_id) * FROM shop_orders ORDER BY order_id, loaded_at
"""

ORDER_STREAM_INGEST_SQL = f"""
SELECT DISTINCT ON (customer_id, product_id, order_date, quantity, discount_pct, method, rating, returned)
       order_id, customer_id, product_id, order_date, quantity, discount_pct,
       method AS payment_method, rating, returned, loaded_at
FROM (SELECT *, {_METHOD} AS method FROM shop_orders)
ORDER BY customer_id, product_id, order_date, quantity, discount_pct, method, rating, returned,
         loaded_at, order_id
"""

STREAMING_DUPLICATE_ALERTS_SQL = f"""
WITH o AS (SELECT *, {_METHOD} AS method FROM shop_orders),
f AS (SELECT {_KEY}, arg_min(order_id, (loaded_at, order_id)) AS first_order_id,
             min(loaded_at) AS first_loaded_at FROM o GROUP BY {_KEY}),
d AS (SELECT order_id, min(loaded_at) AS loaded_at, any_value(customer_id) AS customer_id,
             any_value(order_date) AS order_date, {', '.join('any_value(' + k + ') AS ' + k
             for k in ['product_id', 'quantity', 'discount_pct', 'method', 'rating', 'returned'])}
      FROM o GROUP BY order_id)
SELECT d.order_id, f.first_order_id, d.customer_id, d.order_date, d.loaded_at, f.first_loaded_at
FROM d JOIN f ON {' AND '.join(f'd.{k} IS NOT DISTINCT FROM f.{k}' for k in _KEY.split(', '))}
WHERE d.order_id <> f.first_order_id
"""

STREAMING_MONTHLY_REVENUE_SQL = f"""
SELECT strftime(order_date, '%Y-%m') AS year_month, count(*) AS order_count,
       {_money('coalesce(sum(' + _VALUE + '), 0)')} AS revenue
FROM shop_orders JOIN catalog USING (product_id)
GROUP BY 1
"""

STREAMING_PAYMENT_RETURN_RATES_SQL = f"""
SELECT payment_method, order_count, returned_orders,
       {_rate('returned_orders', 'order_count')} AS return_rate_pct
FROM (SELECT {_METHOD} AS payment_method, count(returned) AS order_count,
             CAST(sum(returned) AS BIGINT) AS returned_orders
      FROM shop_orders WHERE {_METHOD} IS NOT NULL GROUP BY 1)
"""

_KEPT_VALUES = f"""WITH {_GROUPS},
valued AS (
  SELECT k.*, coalesce({_VALUE}, 0) AS v FROM kept k LEFT JOIN catalog c USING (product_id)
)"""

LATE_REVENUE_RESTATEMENT_SQL = f"""{_KEPT_VALUES},
loads AS (
  SELECT strftime(order_date, '%Y-%m') AS order_month, strftime(loaded_at, '%Y-%m') AS load_month,
         count(*) AS new_orders, sum(v) AS new
  FROM valued GROUP BY ALL
),
running AS (
  SELECT *, sum(new) OVER (PARTITION BY order_month ORDER BY load_month) AS to_date,
         sum(new) OVER (PARTITION BY order_month) AS final
  FROM loads
)
SELECT order_month, load_month, new_orders, {_money('new')} AS new_revenue,
       {_money('to_date')} AS revenue_to_date,
       {_rate('CAST(to_date * 10000 AS HUGEINT)', 'CAST(final * 10000 AS HUGEINT)')} AS final_share_pct
FROM running
"""

ACQUISITION_COHORT_RETENTION_SQL = f"""{_KEPT_VALUES},
firsts AS (
  SELECT customer_id, date_trunc('month', min(order_date)) AS cohort FROM valued
  WHERE customer_id IS NOT NULL GROUP BY customer_id
),
sourced AS (
  SELECT f.*, upper(regexp_replace(s.acquisition_source, {_TRIM}, '', 'g')) AS source
  FROM firsts f LEFT JOIN {_DISTINCT_SHOPPERS} s USING (customer_id)
),
sizes AS (
  SELECT source, cohort, count(*) AS cohort_customers FROM sourced GROUP BY source, cohort
),
active AS (
  SELECT source, cohort, datediff('month', cohort, order_date) AS months_since,
         count(DISTINCT customer_id) AS active_customers, sum(v) AS s
  FROM valued JOIN sourced USING (customer_id) GROUP BY ALL
)
SELECT a.source, strftime(a.cohort, '%Y-%m') AS cohort_month, months_since, cohort_customers,
       active_customers, {_rate('active_customers', 'cohort_customers')} AS retention_pct,
       {_money('s')} AS revenue
FROM active a JOIN sizes z ON a.source IS NOT DISTINCT FROM z.source AND a.cohort = z.cohort
"""

PRODUCT_RETURN_LOSSES_SQL = f"""{_KEPT_VALUES},
sold AS (
  SELECT product_id, count(*) AS n, count(*) FILTER (returned = 1) AS back, count(returned) AS known,
         sum(v) AS gross, coalesce(sum(v) FILTER (returned = 1), 0) AS lost
  FROM valued GROUP BY product_id
)
SELECT product_id, category, coalesce(n, 0) AS order_count, coalesce(back, 0) AS returned_orders,
       {_rate('back', 'known')} AS return_rate_pct, {_money('coalesce(gross, 0)')} AS gross_revenue,
       {_money('coalesce(lost, 0)')} AS returned_revenue,
       {_money('coalesce(gross - lost, 0)')} AS net_revenue
FROM catalog LEFT JOIN sold USING (product_id)
"""

COD_RETURN_ADJUSTED_ODDS_SQL = f"""
WITH {_IMPUTED.lstrip()},
strata AS (
  SELECT s.city_tier, c.category, i.discount_pct, strftime(i.order_date, '%Y-%m') AS month, i.payment_method,
         CAST(sum(i.returned) AS DOUBLE) AS returned, CAST(sum(1 - i.returned) AS DOUBLE) AS kept
  FROM imputed i JOIN catalog c USING (product_id) JOIN {_DISTINCT_SHOPPERS} s USING (customer_id)
  WHERE i.payment_method IS NOT NULL AND i.returned IS NOT NULL AND s.city_tier IS NOT NULL AND c.category IS NOT NULL
  GROUP BY ALL
),
pairs AS (
  SELECT m.payment_method, f.returned AS a, f.kept AS b, m.returned AS c, m.kept AS d,
         f.returned + f.kept + m.returned + m.kept AS n
  FROM strata m JOIN strata f USING (city_tier, category, discount_pct, month)
  WHERE f.payment_method = 'COD' AND m.payment_method <> 'COD'
),
sums AS (
  SELECT payment_method, count(*) AS strata, CAST(sum(n) AS BIGINT) AS orders,
         sum(a) * sum(d) / nullif(sum(b) * sum(c), 0) AS crude_odds_ratio,
         sum(a * d / n) / nullif(sum(b * c / n), 0) AS adjusted_odds_ratio,
         pow(sum(a - (a + b) * (a + c) / n), 2)
           / nullif(sum((a + b) * (c + d) * (a + c) * (b + d) / (n * n * (n - 1))), 0) AS chi_square
  FROM pairs GROUP BY payment_method
)
SELECT *, CASE WHEN adjusted_odds_ratio IS NULL OR chi_square IS NULL THEN NULL
               WHEN adjusted_odds_ratio > 1 AND chi_square > 3.841 THEN 'Confirmed' ELSE 'Rejected' END AS verdict
FROM sums
"""

SHOPPER_CLEANING_SQL = f"""
WITH trimmed AS (
  SELECT customer_id, nullif(regexp_replace(name, {_TRIM}, '', 'g'), '') AS name,
         nullif(regexp_replace(city, {_TRIM}, '', 'g'), '') AS city, city_tier, signup_date,
         nullif(regexp_replace(acquisition_source, {_TRIM}, '', 'g'), '') AS source
  FROM {_DISTINCT_SHOPPERS}
),
cities AS (SELECT DISTINCT ON (lower(city)) lower(city) AS folded, city AS common
           FROM (SELECT city, count(*) AS n FROM trimmed WHERE city IS NOT NULL GROUP BY city) ORDER BY lower(city), n DESC, city),
sources AS (SELECT DISTINCT ON (lower(source)) lower(source) AS folded, source AS common
            FROM (SELECT source, count(*) AS n FROM trimmed WHERE source IS NOT NULL GROUP BY source) ORDER BY lower(source), n DESC, source)
SELECT customer_id, name, c.common AS city, city_tier, signup_date, s.common AS acquisition_source,
       CASE WHEN city_tier = 1 THEN 'Gold' ELSE 'Silver' END AS loyalty_tier
FROM trimmed t LEFT JOIN cities c ON lower(t.city) = c.folded LEFT JOIN sources s ON lower(t.source) = s.folded
"""

GENUINE_REPEATS_DROPPED_SQL = f"""
WITH once AS (SELECT DISTINCT ON (order_id) *, {_METHOD} AS method FROM shop_orders ORDER BY order_id, loaded_at),
placed AS (
  SELECT *, row_number() OVER w AS place, loaded_at - lag(loaded_at) OVER w <= INTERVAL 10 MINUTE AS double
  FROM once WINDOW w AS (PARTITION BY {_KEY} ORDER BY loaded_at, order_id)
)
SELECT strftime(order_date, '%Y-%m') AS order_month, count(*) AS dropped_orders,
       count(*) FILTER (WHERE double) AS double_submissions, count(*) FILTER (WHERE NOT double) AS genuine_repeats,
       {_money(f'sum(coalesce({_VALUE}, 0))')} AS dropped_revenue,
       {_money(f'coalesce(sum(coalesce({_VALUE}, 0)) FILTER (WHERE NOT double), 0)')} AS repeat_revenue
FROM placed LEFT JOIN catalog USING (product_id) WHERE place > 1 GROUP BY order_month
"""

RETURN_RATE_CHANGE_DRIVERS_SQL = f"""
WITH {_GROUPS.lstrip()},
counts AS (
  SELECT strftime(order_date, '%Y-%m') AS month, payment_method, city_tier, count(*) AS n, 100.0::DOUBLE * sum(returned) AS r
  FROM kept JOIN {_DISTINCT_SHOPPERS} s USING (customer_id)
  WHERE payment_method IS NOT NULL AND returned IS NOT NULL AND city_tier IS NOT NULL GROUP BY ALL
),
months AS (SELECT month, lag(month) OVER (ORDER BY month) AS before, sum(n) AS n, sum(r) AS r FROM counts GROUP BY month),
segments AS (SELECT DISTINCT m.month, m.before, c.payment_method, c.city_tier
             FROM months m JOIN counts c ON c.month IN (m.month, m.before) WHERE m.before IS NOT NULL),
shares AS (
  SELECT g.*, coalesce(b.n, 0) AS orders, coalesce(a.n, 0) / m0.n AS s0, coalesce(b.n, 0) / m1.n AS s1,
         coalesce(a.r / a.n, b.r / b.n) AS r0, coalesce(b.r / b.n, a.r / a.n) AS r1, m0.r / m0.n AS t0, m1.r / m1.n AS t1
  FROM segments g JOIN months m1 ON m1.month = g.month JOIN months m0 ON m0.month = g.before
  LEFT JOIN counts a ON a.month = g.before AND a.payment_method = g.payment_method AND a.city_tier = g.city_tier
  LEFT JOIN counts b ON b.month = g.month AND b.payment_method = g.payment_method AND b.city_tier = g.city_tier
)
SELECT month AS order_month, payment_method, city_tier, before AS compared_month, CAST(orders AS BIGINT) AS orders,
       round((s0 + s1) / 2 * (r1 - r0), 4) AS rate_effect, round((s1 - s0) * (r0 + r1 - t0 - t1) / 2, 4) AS mix_effect
FROM shares
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH bought AS (SELECT DISTINCT customer_id, product_id FROM shop_orders JOIN catalog USING (product_id) WHERE customer_id IS NOT NULL),
buyers AS (SELECT product_id, count(*) AS n FROM bought GROUP BY product_id),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS customers_both
  FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product_id < b.product_id GROUP BY ALL
)
SELECT product_a, product_b, a.n AS customers_a, b.n AS customers_b, customers_both,
       customers_both * (SELECT count(DISTINCT customer_id) FROM bought)::DOUBLE / (a.n::DOUBLE * b.n) AS lift
FROM pairs JOIN buyers a ON a.product_id = product_a JOIN buyers b ON b.product_id = product_b
"""

_ORDER_FIELDS = ("order_id, customer_id, product_id, order_date, quantity, discount_pct, payment_method, "
                 "rating, returned")

# Every night's whole store, and what differs from the night before.
NIGHTLY_CHANGE_LOAD_SQL = f"""
WITH once AS (SELECT DISTINCT {_ORDER_FIELDS} FROM shop_orders),
nights AS (SELECT batch_date, row_number() OVER (ORDER BY batch_date) AS night FROM (SELECT DISTINCT batch_date FROM order_batches)),
newest AS (
  SELECT * FROM nights n JOIN order_batches b ON b.batch_date <= n.batch_date
  QUALIFY row_number() OVER (PARTITION BY night, order_id ORDER BY changed_at DESC, change_id DESC) = 1
),
states AS (
  SELECT 0 AS night, * FROM once
  UNION ALL SELECT night, once.* FROM nights CROSS JOIN once WHERE (night, order_id) NOT IN (SELECT night, order_id FROM newest)
  UNION ALL SELECT night, {_ORDER_FIELDS} FROM newest WHERE change_type <> 'cancel'
),
nexts AS (SELECT night + 1 AS night, * EXCLUDE (night) FROM states),
touched AS (
  SELECT DISTINCT night, strftime(order_date, '%Y-%m') AS order_month
  FROM ((SELECT * FROM states EXCEPT SELECT * FROM nexts) UNION ALL (SELECT * FROM nexts EXCEPT SELECT * FROM states))
),
totals AS (
  SELECT night, strftime(order_date, '%Y-%m') AS order_month, count(*) AS n, sum(coalesce({_VALUE}, 0)) AS v
  FROM states LEFT JOIN catalog USING (product_id) GROUP BY ALL
)
SELECT batch_date, order_month, coalesce(b.n, 0) AS orders_before, coalesce(a.n, 0) AS orders_after,
       {_money('coalesce(b.v, 0)')} AS revenue_before, {_money('coalesce(a.v, 0)')} AS revenue_after
FROM touched t JOIN nights USING (night)
LEFT JOIN totals a USING (night, order_month) LEFT JOIN totals b ON b.night = t.night - 1 AND b.order_month = t.order_month
"""
