"""DuckDB statements restating the sales jobs over the ``order_lines`` table."""

from tabreport.plans.sql_fragments import amount, clean, day_first_flag, parse_date, tok


def floor_div(s: str, n: str) -> str:
    """Integer division rounded toward negative infinity (null when ``n`` is 0)."""
    return f"(CASE WHEN {n} > 0 THEN (({s}) - ((({s}) % ({n}) + ({n})) % ({n}))) // ({n}) END)::BIGINT"


_TEXT = ["order_id", "customer_id", "region", "product_id", "product_name", "category",
         "status", "source_file"]

# Typed sales lines: the rules of the Spark job, written independently.
ORDER_LINES_TYPED_SQL = f"""
WITH flag AS ({day_first_flag('order_lines', 'order_date')})
SELECT {tok('order_id')} AS order_id,
       {parse_date(clean('order_date'), '(SELECT day_first FROM flag)')} AS order_date,
       {tok('customer_id')} AS customer_id, {tok('region')} AS region,
       {tok('product_id')} AS product_id, {tok('product_name')} AS product_name,
       {tok('category')} AS category,
       {amount('unit_price')} AS unit_price, {amount('quantity')} AS quantity,
       {amount('discount')} AS discount, {amount('revenue')} AS revenue,
       {tok('status')} AS status, {tok('source_file')} AS source_file,
       loaded_at::TIMESTAMP AS loaded_at
FROM order_lines
"""

_BACKFILL = f"""
WITH typed AS ({ORDER_LINES_TYPED_SQL}),
dated AS (SELECT * FROM typed WHERE order_date IS NOT NULL)
SELECT order_id, order_date, customer_id, region, product_id, product_name, category,
       unit_price, quantity, discount, revenue AS revenue_raw,
       coalesce(revenue, unit_price * quantity * (1 - discount)) AS revenue,
       revenue IS NULL AS backfilled, status, source_file, loaded_at
FROM dated
"""

REVENUE_BACKFILL_SQL = _BACKFILL

REVENUE_BY_CATEGORY_SQL = f"""
WITH r AS ({_BACKFILL})
SELECT category, count(*)::BIGINT AS orders, coalesce(sum(revenue), 0)::DOUBLE AS revenue_total,
       avg(revenue)::DOUBLE AS revenue_avg
FROM r GROUP BY category
"""

REVENUE_BY_REGION_SQL = f"""
WITH r AS ({_BACKFILL})
SELECT region, count(*)::BIGINT AS orders, coalesce(sum(revenue), 0)::DOUBLE AS revenue_total,
       avg(revenue)::DOUBLE AS revenue_avg
FROM r GROUP BY region
"""

REVENUE_OVERALL_SQL = f"""
WITH r AS ({_BACKFILL})
SELECT count(*)::BIGINT AS orders, coalesce(sum(revenue), 0)::DOUBLE AS revenue_total,
       avg(revenue)::DOUBLE AS revenue_avg
FROM r
"""

PRODUCT_TOTALS_SQL = f"""
WITH r AS ({_BACKFILL})
SELECT product_id, product_name, count(*)::BIGINT AS orders,
       coalesce(sum(revenue), 0)::DOUBLE AS revenue_total,
       coalesce(sum(quantity), 0)::DOUBLE AS quantity_total
FROM r GROUP BY product_id, product_name
"""

TOP_PRODUCTS_SQL = f"""
WITH p AS ({PRODUCT_TOTALS_SQL})
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY revenue_total DESC, product_id ASC NULLS LAST,
                                     product_name ASC NULLS LAST)::INT AS rank, *
  FROM p) WHERE rank <= 50
"""

ORDER_LINES_DATED_SQL = f"""
WITH typed AS ({ORDER_LINES_TYPED_SQL}) SELECT * FROM typed WHERE order_date IS NOT NULL
"""

INVALID_ORDER_DATES_SQL = f"""
WITH flag AS ({day_first_flag('order_lines', 'order_date')})
SELECT order_id, order_date, customer_id, region, product_id, product_name, category,
       unit_price, quantity, discount, revenue, status, source_file,
       loaded_at::TIMESTAMP AS loaded_at
FROM order_lines
WHERE {parse_date(clean('order_date'), '(SELECT day_first FROM flag)')} IS NULL
"""

PARSED_ORDER_DATES_SQL = f"""
WITH flag AS ({day_first_flag('order_lines', 'order_date')})
SELECT order_date AS raw,
       {parse_date(clean('order_date'), '(SELECT day_first FROM flag)')} AS order_date,
       count(*)::BIGINT AS lines
FROM order_lines GROUP BY order_date
"""

PARSED_ORDER_AMOUNTS_SQL = f"""
WITH cells AS (
  SELECT 'unit_price' AS field, unit_price AS raw FROM order_lines
  UNION ALL SELECT 'quantity', quantity FROM order_lines
  UNION ALL SELECT 'discount', discount FROM order_lines
  UNION ALL SELECT 'revenue', revenue FROM order_lines)
SELECT field, raw, {amount('raw')} AS value, count(*)::BIGINT AS cells
FROM cells GROUP BY field, raw
"""

_FILL = f"""
WITH typed AS ({ORDER_LINES_TYPED_SQL}),
s AS (
  SELECT count(order_date) AS valid, count_if(order_date IS NULL) AS missing,
         make_timestamp(floor(quantile_cont(epoch_us(order_date), 0.5))::BIGINT) AS median_fill,
         make_timestamp({floor_div('sum(epoch_us(order_date))::HUGEINT', 'count(order_date)')})
           AS mean_fill
  FROM typed)
"""

ORDER_DATE_FILL_VALUES_SQL = _FILL + """
SELECT mode, fill_value, (CASE WHEN fill_value IS NULL THEN 0 ELSE missing END)::BIGINT AS filled
FROM (
  SELECT 'median' AS mode, median_fill AS fill_value, missing FROM s
  UNION ALL SELECT 'mean', mean_fill, missing FROM s
  UNION ALL SELECT 'const', TIMESTAMP '2022-01-01 00:00:00', missing FROM s)
"""

SALES_RUN_METRICS_SQL = f"""
WITH typed AS ({ORDER_LINES_TYPED_SQL}),
s AS (
  SELECT count(*) AS n, count_if(order_date IS NULL) AS nat,
         count_if(revenue IS NULL) AS recalc_all,
         count_if(revenue IS NULL AND order_date IS NOT NULL) AS recalc_dated,
         make_timestamp(floor(quantile_cont(epoch_us(order_date), 0.5))::BIGINT) AS median_fill,
         make_timestamp({floor_div('sum(epoch_us(order_date))::HUGEINT', 'count(order_date)')})
           AS mean_fill
  FROM typed)
SELECT policy, label, n::BIGINT AS rows_original, nat::BIGINT AS nat_before, impute_value_used,
       recalc::BIGINT AS revenue_recalc, rows_final::BIGINT AS rows_final
FROM (
  SELECT 'none' AS policy, 'NONE' AS label, NULL::TIMESTAMP AS impute_value_used,
         recalc_all AS recalc, n AS rows_final, n, nat FROM s
  UNION ALL SELECT 'drop', CASE WHEN nat > 0 THEN 'DROP' ELSE 'NONE' END, NULL,
         recalc_dated, n - nat, n, nat FROM s
  UNION ALL SELECT 'median', 'IMPUTE(median)', median_fill, recalc_all, n, n, nat FROM s
  UNION ALL SELECT 'mean', 'IMPUTE(mean)', mean_fill, recalc_all, n, n, nat FROM s
  UNION ALL SELECT 'const', 'IMPUTE(const)', TIMESTAMP '2022-01-01 00:00:00', recalc_all, n, n,
         nat FROM s)
"""

ORDER_LINES_DATE_IMPUTED_SQL = f"""
WITH typed AS ({ORDER_LINES_TYPED_SQL}),
m AS (SELECT make_timestamp(floor(quantile_cont(epoch_us(order_date), 0.5))::BIGINT) AS fill
      FROM typed)
SELECT order_id, coalesce(order_date, (SELECT fill FROM m)) AS order_date,
       (order_date IS NULL AND (SELECT fill FROM m) IS NOT NULL) AS imputed,
       customer_id, region, product_id, product_name, category, unit_price, quantity, discount,
       revenue, status, source_file, loaded_at
FROM typed
"""

LINE_REVENUE_MISMATCHES_SQL = f"""
WITH typed AS ({ORDER_LINES_TYPED_SQL})
SELECT order_id, source_file, unit_price, quantity, discount, revenue,
       unit_price * quantity * (1 - discount) AS calc,
       revenue - unit_price * quantity * (1 - discount) AS diff
FROM typed
WHERE revenue IS NOT NULL AND unit_price * quantity * (1 - discount) IS NOT NULL
  AND abs(revenue - unit_price * quantity * (1 - discount)) > 0.01
"""

ORDER_ID_DUPLICATES_SQL = """
SELECT order_id, count(*)::BIGINT AS lines, count(DISTINCT source_file)::BIGINT AS files,
       count(DISTINCT (order_id, order_date, customer_id, region, product_id, product_name,
                       category, unit_price, quantity, discount, revenue, status))::BIGINT
         AS versions
FROM order_lines GROUP BY order_id HAVING count(*) > 1
"""

ORDER_LINES_DEDUP_SQL = """
SELECT order_id, order_date, customer_id, region, product_id, product_name, category,
       unit_price, quantity, discount, revenue, status, source_file,
       loaded_at::TIMESTAMP AS loaded_at, count(*)::BIGINT AS copies
FROM order_lines
GROUP BY ALL
"""

REVENUE_DERIVED_SQL = f"""
WITH d AS ({ORDER_LINES_DATED_SQL})
SELECT order_id, order_date, category, region, unit_price, quantity, discount,
       unit_price * quantity * (1 - discount) AS revenue
FROM d
"""

SALES_REPORT_SQL = f"""
WITH r AS ({_BACKFILL}), t AS (SELECT count(*) AS n FROM order_lines)
SELECT (SELECT n FROM t)::BIGINT AS rows_original, ((SELECT n FROM t) - count(*))::BIGINT AS nat_before,
       CASE WHEN (SELECT n FROM t) - count(*) > 0 THEN 'DROP' ELSE 'NONE' END AS policy,
       NULL::TIMESTAMP AS impute_value_used, count_if(backfilled)::BIGINT AS revenue_recalc,
       count(*)::BIGINT AS rows_final
FROM r
"""

_PER_FILE = f"""
flag AS ({day_first_flag('order_lines', 'order_date', by='source_file')}),
lines AS (
  SELECT o.source_file,
         {parse_date(clean('o.order_date'), 'flag.day_first')} AS d,
         {amount('o.unit_price')} AS unit_price, {amount('o.quantity')} AS quantity,
         {amount('o.discount')} AS discount, {amount('o.revenue')} AS revenue
  FROM order_lines o JOIN flag ON o.source_file IS NOT DISTINCT FROM flag.source_file)
"""

SALES_REPORT_PER_FILE_SQL = f"""
WITH {_PER_FILE}
SELECT source_file, count(*)::BIGINT AS rows_original, count_if(d IS NULL)::BIGINT AS nat_before,
       count_if(d IS NOT NULL)::BIGINT AS rows_final,
       count_if(d IS NOT NULL AND revenue IS NULL)::BIGINT AS revenue_recalc,
       coalesce(sum(CASE WHEN d IS NOT NULL
                    THEN coalesce(revenue, unit_price * quantity * (1 - discount)) END), 0)::DOUBLE
         AS revenue_total
FROM lines GROUP BY source_file
"""

CLEAN_ORDERS_CSV_EXPORT_SQL = f"""
WITH r AS ({_BACKFILL}) SELECT count(*)::BIGINT AS rows_written FROM r
"""

SALES_REPORT_BY_POLICY_SQL = f"""
WITH typed AS ({ORDER_LINES_TYPED_SQL}),
runs AS (
  SELECT policy, category, region, coalesce(revenue, unit_price * quantity * (1 - discount)) AS revenue,
         order_date IS NULL AND (policy = 'const' OR policy IN ('median', 'mean')
           AND (SELECT count(order_date) FROM typed) > 0) AS filled
  FROM typed CROSS JOIN (VALUES ('none'), ('drop'), ('median'), ('mean'), ('const')) AS p(policy)
  WHERE policy <> 'drop' OR order_date IS NOT NULL),
grouped AS (
  SELECT policy, 'category' AS summary, category AS group_key, revenue, filled FROM runs
  UNION ALL SELECT policy, 'region', region, revenue, filled FROM runs
  UNION ALL SELECT policy, 'overall', NULL, revenue, filled FROM runs)
SELECT policy, summary, group_key, count(*)::BIGINT AS orders,
       coalesce(sum(revenue), 0)::DOUBLE AS revenue_total, avg(revenue)::DOUBLE AS revenue_avg,
       count_if(filled)::BIGINT AS dates_filled
FROM grouped GROUP BY ALL
"""
