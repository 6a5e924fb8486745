"""DuckDB statements restating the KPI jobs over the ``registrations`` table."""

from tabreport.plans.sql_fragments import amount, clean, day_first_flag, parse_date, tok

REGISTRATIONS_TYPED_SQL = f"""
WITH flag AS ({day_first_flag('registrations', 'Registration_Date')})
SELECT ID, {parse_date(clean('Registration_Date'), '(SELECT day_first FROM flag)')}
         AS Registration_Date,
       {tok('Category')} AS Category, {amount('Monthly_Income', False)} AS Monthly_Income,
       {tok('Status')} AS Status, {tok('source_file')} AS source_file,
       uploaded_at::TIMESTAMP AS uploaded_at
FROM registrations
"""

INVALID_REGISTRATION_DATES_SQL = f"""
WITH flag AS ({day_first_flag('registrations', 'Registration_Date')})
SELECT ID, Registration_Date, Category, Monthly_Income, Status, source_file,
       uploaded_at::TIMESTAMP AS uploaded_at
FROM registrations
WHERE {parse_date(clean('Registration_Date'), '(SELECT day_first FROM flag)')} IS NULL
"""

_FRAME = f"""typed AS ({REGISTRATIONS_TYPED_SQL}),
frame AS (SELECT Registration_Date AS Date, Category, Monthly_Income AS Revenue FROM typed),
s AS (SELECT count(*) AS n, count_if(Date IS NULL) AS nat,
             coalesce(sum(coalesce(Revenue, 0)), 0) AS total_all,
             coalesce(sum(CASE WHEN Date IS NOT NULL THEN coalesce(Revenue, 0) END), 0)
               AS total_dated,
             make_timestamp(floor(quantile_cont(epoch_us(Date), 0.5))::BIGINT) AS median_fill
      FROM frame)"""

KPI_RUN_METRICS_SQL = f"""
WITH {_FRAME},
p AS (SELECT 'drop' AS policy, n - nat AS rows_after, total_dated AS total, '' AS imputed, n, nat
      FROM s
      UNION ALL SELECT 'median', n, total_all, coalesce(strftime(median_fill, '%Y-%m-%d %H:%M:%S'), ''),
             n, nat FROM s
      UNION ALL SELECT 'const', n, total_all, '2022-01-01 12:00:00', n, nat FROM s)
SELECT policy, rows_after::BIGINT AS orders, total::DOUBLE AS total_revenue,
       coalesce(total / nullif(rows_after, 0), 0.0)::DOUBLE AS avg_revenue,
       nat::BIGINT AS nat_before, imputed AS imputed_value, n::BIGINT AS rows_before,
       rows_after::BIGINT AS rows_after, 0::BIGINT AS recalc_rows
FROM p
"""

KPI_REPORT_SQL = f"WITH k AS ({KPI_RUN_METRICS_SQL}) SELECT * FROM k WHERE policy = 'median'"

KPI_CLEAN_DATA_SQL = f"""
WITH {_FRAME}
SELECT coalesce(Date, (SELECT median_fill FROM s)) AS Date, Category, Revenue FROM frame
"""

REGISTRATION_KPIS_BY_FILE_SQL = f"""
WITH flag AS ({day_first_flag('registrations', 'Registration_Date', by='source_file')}),
typed AS (
  SELECT r.source_file,
         {parse_date(clean('r.Registration_Date'), 'flag.day_first')} AS d,
         {amount('r.Monthly_Income', False)} AS amount
  FROM registrations r JOIN flag ON r.source_file IS NOT DISTINCT FROM flag.source_file)
SELECT source_file, count(*)::BIGINT AS rows_before, count_if(d IS NULL)::BIGINT AS nat_before,
       make_timestamp(floor(quantile_cont(epoch_us(d), 0.5))::BIGINT) AS fill_value,
       count(*)::BIGINT AS orders, coalesce(sum(coalesce(amount, 0)), 0)::DOUBLE AS total_revenue,
       (coalesce(sum(coalesce(amount, 0)), 0) / count(*))::DOUBLE AS avg_revenue
FROM typed GROUP BY source_file
"""

REGISTRATION_CATEGORY_KPIS_SQL = f"""
WITH flag AS ({day_first_flag('registrations', 'Registration_Date', by='source_file')}),
typed AS (
  SELECT r.source_file, {tok('r.Category')} AS Category,
         {parse_date(clean('r.Registration_Date'), 'flag.day_first')} AS d,
         coalesce({amount('r.Monthly_Income', False)}, 0) AS amount
  FROM registrations r JOIN flag ON r.source_file IS NOT DISTINCT FROM flag.source_file)
SELECT source_file, Category, count(*)::BIGINT AS orders, count_if(d IS NULL)::BIGINT AS nat_before,
       sum(amount)::DOUBLE AS total_revenue, avg(amount)::DOUBLE AS avg_revenue
FROM typed GROUP BY source_file, Category
"""

KPI_REPORT_BY_POLICY_SQL = f"""
WITH typed AS ({REGISTRATIONS_TYPED_SQL}),
fills AS (
  SELECT 'drop' AS policy, NULL::TIMESTAMP AS fill
  UNION ALL SELECT 'const', TIMESTAMP '2022-01-01 12:00:00'
  UNION ALL SELECT 'median', make_timestamp(floor(quantile_cont(epoch_us(Registration_Date), 0.5))::BIGINT)
  FROM typed)
SELECT policy, coalesce(Registration_Date, fill) AS Date, Category, Monthly_Income AS Revenue,
       Registration_Date IS NULL AND fill IS NOT NULL AS imputed
FROM typed CROSS JOIN fills WHERE policy <> 'drop' OR Registration_Date IS NOT NULL
"""
