"""DuckDB statements restating the subscriber jobs over the ``subscribers`` table."""

from tabreport.plans.sql_fragments import amount, clean, day_first_flag, parse_date, tok, whole

_FLAG_WORDS = ("(CASE WHEN lower(regexp_replace(Suscripcion_Activa, '^\\s+|\\s+$', '', 'g')) "
               "IN ('true','1','t','yes','y','si','sí') THEN true "
               "WHEN lower(regexp_replace(Suscripcion_Activa, '^\\s+|\\s+$', '', 'g')) "
               "IN ('false','0','f','no') THEN false END)")

SUBSCRIBERS_TYPED_SQL = f"""
WITH flag AS ({day_first_flag('subscribers', 'Fecha_Registro')})
SELECT {whole('ID')} AS ID, {tok('Nombre')} AS Nombre, {whole('Edad')} AS Edad,
       {amount('Ingreso_Mensual', False)} AS Ingreso_Mensual,
       {parse_date(clean('Fecha_Registro'), '(SELECT day_first FROM flag)')} AS Fecha_Registro,
       {_FLAG_WORDS} AS Suscripcion_Activa, {tok('Categoria')} AS Categoria,
       {amount('Puntaje', False)} AS Puntaje
FROM subscribers
"""

SUBSCRIPTION_FLAGS_SQL = f"""
SELECT Suscripcion_Activa AS raw, {_FLAG_WORDS} AS active, count(*)::BIGINT AS rows
FROM subscribers GROUP BY Suscripcion_Activa
"""

SUBSCRIBER_DATE_ORDER_SQL = f"""
SELECT count(*)::BIGINT AS cells,
       count_if({parse_date(clean('Fecha_Registro'), 'false')} IS NULL)::BIGINT AS month_first_failed,
       count_if({parse_date(clean('Fecha_Registro'), 'true')} IS NULL)::BIGINT AS day_first_failed,
       coalesce(count_if({parse_date(clean('Fecha_Registro'), 'false')} IS NULL)::DOUBLE
                / nullif(count(*), 0), 0.0) AS month_first_ratio,
       coalesce(count_if({parse_date(clean('Fecha_Registro'), 'false')} IS NULL)::DOUBLE
                / nullif(count(*), 0), 0.0) > 0.4
         AND count_if({parse_date(clean('Fecha_Registro'), 'true')} IS NULL)
           < count_if({parse_date(clean('Fecha_Registro'), 'false')} IS NULL) AS day_first
FROM subscribers
"""

_T = f"typed AS ({SUBSCRIBERS_TYPED_SQL})"
_COLS = "ID, Nombre, Edad, Ingreso_Mensual, Fecha_Registro, Suscripcion_Activa, Categoria, Puntaje"
_ANY_NULL = " OR ".join(f"{c} IS NULL" for c in _COLS.split(", "))
_ALL_NULL = " AND ".join(f"{c} IS NULL" for c in _COLS.split(", "))
_CLEAN = f"{_T}, clean AS (SELECT DISTINCT * FROM typed WHERE NOT ({_ALL_NULL}))"

SUBSCRIBER_DUPLICATE_IDS_SQL = f"""
WITH {_T}, sizes AS (SELECT ID, count(*) AS n FROM typed GROUP BY ID HAVING count(*) > 1)
SELECT typed.*, sizes.n::BIGINT AS ids_in_group
FROM typed JOIN sizes ON typed.ID IS NOT DISTINCT FROM sizes.ID
"""

SUBSCRIBER_AGE_OUT_OF_RANGE_SQL = f"WITH {_T} SELECT * FROM typed WHERE Edad < 0 OR Edad > 120"

SUBSCRIBER_INVALID_INCOME_SQL = (
    f"WITH {_T} SELECT * FROM typed WHERE Ingreso_Mensual IS NULL OR Ingreso_Mensual <= 0")

_ORDER_ALL = ", ".join(f"{c} ASC NULLS LAST" for c in _COLS.split(", "))

SUBSCRIBER_INCOMPLETE_ROWS_SQL = f"""
WITH {_T}
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY {_ORDER_ALL})::INT AS pos, *
  FROM typed WHERE {_ANY_NULL}) WHERE pos <= 50
"""

SUBSCRIBER_VALIDATION_SUMMARY_SQL = f"""
WITH {_T},
d AS (SELECT coalesce(sum(n), 0) AS v FROM (SELECT count(*) AS n FROM typed GROUP BY ID)
      WHERE n > 1),
c AS (SELECT count_if(Edad < 0 OR Edad > 120) AS age,
             count_if(Ingreso_Mensual IS NULL OR Ingreso_Mensual <= 0) AS income,
             count_if({_ANY_NULL}) AS incomplete FROM typed),
r AS (SELECT 1 AS pos, 'duplicate_ids' AS rule, (SELECT v FROM d) AS violations
      UNION ALL SELECT 2, 'age_out_of_range', age FROM c
      UNION ALL SELECT 3, 'invalid_income', income FROM c
      UNION ALL SELECT 4, 'incomplete_rows', incomplete FROM c)
SELECT pos::INT AS pos, rule, CASE WHEN violations = 0 THEN 'OK' ELSE 'FAIL' END AS status,
       violations::BIGINT AS violations FROM r
"""

SUBSCRIBERS_CLEAN_SQL = f"WITH {_CLEAN} SELECT * FROM clean"

_PRIORITY = ("Categoria ASC NULLS LAST, (CASE WHEN Suscripcion_Activa THEN 0 ELSE 1 END) ASC, "
             "Puntaje DESC NULLS LAST, Ingreso_Mensual DESC NULLS LAST, "
             "Fecha_Registro ASC NULLS LAST, ID ASC NULLS LAST, Nombre ASC NULLS LAST, "
             "Edad ASC NULLS LAST, Suscripcion_Activa ASC NULLS LAST")

SUBSCRIBERS_PRIORITY_ORDER_SQL = f"""
WITH {_CLEAN}
SELECT row_number() OVER (ORDER BY {_PRIORITY})::BIGINT AS pos, * FROM clean
"""

CLEAN_DATA_PREVIEW_SQL = f"""
WITH p AS ({SUBSCRIBERS_PRIORITY_ORDER_SQL}) SELECT * FROM p WHERE pos <= 200
"""


def _stats(source: str, key: str | None) -> str:
    parts = ["count(*)::BIGINT AS row_count"]
    for c, t in (("ID", "BIGINT"), ("Edad", "BIGINT"), ("Ingreso_Mensual", "DOUBLE"),
                 ("Puntaje", "DOUBLE")):
        parts += [f"coalesce(sum({c}), 0)::{t} AS {c}_sum", f"avg({c})::DOUBLE AS {c}_mean",
                  f"quantile_cont({c}, 0.5)::DOUBLE AS {c}_median"]
    sel = ", ".join(parts)
    if key:
        return f"SELECT {key}, {sel} FROM {source} GROUP BY {key}"
    return f"SELECT {sel} FROM {source}"


CATEGORY_STATS_SQL = f"WITH {_CLEAN} {_stats('clean', 'Categoria')}"

CATEGORY_SHARE_SQL = f"""
WITH {_CLEAN}, g AS (SELECT Categoria, count(*)::BIGINT AS row_count FROM clean GROUP BY Categoria)
SELECT Categoria, row_count, row_count::DOUBLE / (SELECT sum(row_count) FROM g) AS share FROM g
"""

_STAT_COLS = [f"{c}_{s}" for c in ("ID", "Edad", "Ingreso_Mensual", "Puntaje")
              for s in ("sum", "mean", "median")]
_GROUPS = f"""
{_CLEAN}, s AS ({_stats('clean', 'Categoria')}),
g AS (SELECT Categoria, false AS is_total, row_count,
             row_count::DOUBLE / (SELECT sum(row_count) FROM s) AS share, {', '.join(_STAT_COLS)}
      FROM s)
"""

CATEGORY_STATS_WITH_TOTAL_SQL = f"""
WITH {_GROUPS}
SELECT * FROM g
UNION ALL
SELECT 'TOTAL', true, sum(row_count)::BIGINT, coalesce(sum(share), 0)::DOUBLE,
       {', '.join(f"coalesce(sum({c}), 0)::{'BIGINT' if c in ('ID_sum', 'Edad_sum') else 'DOUBLE'}" for c in _STAT_COLS)}
FROM g
"""

CATEGORY_RANKING_SQL = f"""
WITH t AS ({CATEGORY_STATS_WITH_TOTAL_SQL})
SELECT row_number() OVER (ORDER BY is_total, row_count DESC, Categoria ASC NULLS LAST)::INT AS pos,
       Categoria, is_total, row_count, share FROM t
"""

CATEGORY_STATS_POOLED_SQL = f"""
WITH {_GROUPS}, a AS ({_stats('clean', None)})
SELECT * FROM g
UNION ALL
SELECT 'TOTAL', true, row_count, 1.0::DOUBLE, {', '.join(_STAT_COLS)} FROM a
"""

_NUM = ("ID", "Edad", "Ingreso_Mensual", "Puntaje")

PROFILE_NUMERIC_SQL = f"WITH {_CLEAN} " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c})::BIGINT AS count, avg({c})::DOUBLE AS mean, "
    f"stddev_samp({c})::DOUBLE AS std, min({c})::DOUBLE AS min, "
    f"quantile_cont({c}::DOUBLE, 0.25) AS p25, quantile_cont({c}::DOUBLE, 0.5) AS p50, "
    f"quantile_cont({c}::DOUBLE, 0.75) AS p75, max({c})::DOUBLE AS max FROM clean" for c in _NUM)

PROFILE_DISPERSION_SQL = f"""
WITH n AS ({PROFILE_NUMERIC_SQL})
SELECT column_name, p75 - p25 AS iqr,
       CASE WHEN mean <> 0 AND std IS NOT NULL THEN std / mean END AS cv FROM n
"""

PROFILE_CATEGORICAL_SQL = f"WITH {_CLEAN}, cells AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c}::VARCHAR AS value FROM clean"
    for c in ("Nombre", "Suscripcion_Activa", "Categoria")) + """),
pairs AS (SELECT column_name, value, count(*) AS n FROM cells WHERE value IS NOT NULL
          GROUP BY ALL),
names AS (SELECT * FROM (VALUES ('Nombre'), ('Suscripcion_Activa'), ('Categoria')) v(column_name)),
stats AS (SELECT column_name, sum(n) AS count, count(*) AS uniq,
                 arg_min(value, (-n, value)) AS top, max(n) AS freq FROM pairs GROUP BY ALL)
SELECT names.column_name, coalesce(count, 0)::BIGINT AS count, coalesce(uniq, 0)::BIGINT AS unique,
       top, freq::BIGINT AS freq
FROM names LEFT JOIN stats USING (column_name)
"""

PROFILE_TEMPORAL_SQL = f"""
WITH {_CLEAN}, m AS (SELECT epoch_us(Fecha_Registro) AS us FROM clean)
SELECT 'Fecha_Registro' AS column_name, count(us)::BIGINT AS count,
       make_timestamp(CASE WHEN count(us) > 0 THEN
         ((sum(us)::HUGEINT - ((sum(us)::HUGEINT % count(us)) + count(us)) % count(us))
          // count(us))::BIGINT END) AS ts_mean,
       make_timestamp(min(us)) AS ts_min,
       make_timestamp(floor(quantile_cont(us::DOUBLE, 0.25))::BIGINT) AS ts_p25,
       make_timestamp(floor(quantile_cont(us::DOUBLE, 0.5))::BIGINT) AS ts_p50,
       make_timestamp(floor(quantile_cont(us::DOUBLE, 0.75))::BIGINT) AS ts_p75,
       make_timestamp(max(us)) AS ts_max,
       avg(floor((epoch_us(TIMESTAMP '2026-01-01 00:00:00') - us) / 86400000000.0))::DOUBLE
         AS mean_age_days
FROM m
"""

SUBSCRIBER_TENURE_SQL = f"""
WITH {_CLEAN}
SELECT ID, Fecha_Registro,
       floor((epoch_us(TIMESTAMP '2026-01-01 00:00:00') - epoch_us(Fecha_Registro))
             / 86400000000.0)::BIGINT AS age_days
FROM clean
"""

_RAW = ("ID", "Nombre", "Edad", "Ingreso_Mensual", "Fecha_Registro", "Suscripcion_Activa",
        "Categoria", "Puntaje")
LATIN1_SAFE_SUBSCRIBERS_SQL = "SELECT " + ", ".join(
    f"regexp_replace({c}, '[^\\x{{00}}-\\x{{FF}}]', '?', 'g') AS {c}" for c in _RAW) + ", (" + " + ".join(
    f"coalesce(length({c}) - length(regexp_replace({c}, '[^\\x{{00}}-\\x{{FF}}]', '', 'g')), 0)"
    for c in _RAW) + ")::INT AS replaced FROM subscribers"
