"""DuckDB statements restating the final results of the streaming and merge jobs."""

from tabreport.plans.sql_fragments import amount, clean, parse_date, tok

_LINE = f"""
SELECT {tok('category')} AS category,
       {parse_date(clean('order_date'), 'false')} AS order_date,
       {amount('unit_price')} AS unit_price, {amount('quantity')} AS quantity,
       {amount('discount')} AS discount, {amount('revenue')} AS revenue
FROM order_lines
"""

STREAMING_SALES_SUMMARY_SQL = f"""
WITH l AS ({_LINE}),
r AS (SELECT category, coalesce(revenue, unit_price * quantity * (1 - discount)) AS revenue
      FROM l WHERE order_date IS NOT NULL)
SELECT category, count(*)::BIGINT AS orders, coalesce(sum(revenue), 0)::DOUBLE AS revenue_total,
       avg(revenue)::DOUBLE AS revenue_avg
FROM r GROUP BY category
"""

STREAMING_INVALID_DATES_SQL = f"""
SELECT order_id, order_date, customer_id, region, product_id, product_name, category,
       unit_price, quantity, discount, revenue, status, source_file,
       loaded_at::TIMESTAMP AS loaded_at
FROM order_lines
WHERE {parse_date(clean('order_date'), 'false')} IS NULL
"""

_DATA = ("order_id, order_date, customer_id, region, product_id, product_name, category, "
         "unit_price, quantity, discount, revenue, status")
_DESC = ", ".join(f"{c} DESC NULLS LAST" for c in _DATA.split(", "))

INCREMENTAL_CLEAN_ORDERS_SQL = f"""
WITH v AS (SELECT order_id, count(DISTINCT ({_DATA})) AS versions FROM order_lines GROUP BY order_id),
r AS (SELECT *, row_number() OVER (PARTITION BY order_id
                                   ORDER BY loaded_at DESC, {_DESC}, source_file DESC) AS rn
      FROM order_lines)
SELECT {_DATA}, source_file, loaded_at::TIMESTAMP AS loaded_at, v.versions::BIGINT AS versions
FROM r JOIN v USING (order_id) WHERE rn = 1
"""
