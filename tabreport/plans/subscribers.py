"""Subscriber jobs over the raw subscriber export (the ``subscribers`` table).

The export is coerced (:func:`subscribers_typed`), validated, cleaned
(:func:`subscribers_clean`), ordered, profiled and grouped by plan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreport.functions.booleans import parse_flag
from tabreport.functions.dates import age_days, parse_date
from tabreport.functions.formats import format_columns
from tabreport.functions.text import latin1_safe, non_latin1_count
from tabreport.operators import groups, ordering, profile, validate
from tabreport.operators.coerce import date_order_stats, type_subscribers
from tabreport.sources.tables import read_table

AS_OF = dt.datetime(2026, 1, 1, 0, 0, 0)  # ages are measured up to this fixed instant
DATE_NAME_HINTS = ("fecha", "date", "registro")
PREVIEW_ROWS = 200
INCOMPLETE_SAMPLE = 50


def raw_subscribers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "subscribers")


def subscribers_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbers, flags and registration dates parsed; names and plans unchanged."""
    return type_subscribers(raw_subscribers(spark, tables_dir))


def subscription_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct raw subscription-active text, the boolean it means and its rows."""
    raw = raw_subscribers(spark, tables_dir)
    texts = raw.groupBy(F.col("Suscripcion_Activa").alias("raw")).agg(
        F.count(F.lit(1)).alias("rows"))
    return texts.select("raw", parse_flag(F.col("raw")).alias("active"), "rows")


def date_columns(df: DataFrame) -> list[str]:
    """Text columns named like dates in which at least one value parses either way.

    Which columns qualify shapes the plan, so one small aggregate decides it.
    """
    candidates = [c for c in df.columns if any(h in c.lower() for h in DATE_NAME_HINTS)]
    if not candidates:
        return []
    row = df.agg(*[
        F.count_if(parse_date(F.col(c), False).isNotNull() | parse_date(F.col(c), True).isNotNull())
        .alias(c) for c in candidates]).first()
    return [c for c in candidates if row[c] > 0]


def subscriber_date_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failure counts of month-first and day-first readings and the decision."""
    raw = raw_subscribers(spark, tables_dir)
    cols = date_columns(raw)
    return date_order_stats(raw, cols).select(
        "cells", "month_first_failed", "day_first_failed", "month_first_ratio",
        F.col("day_first").cast("boolean").alias("day_first"))


def subscriber_duplicate_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate.duplicate_keys(subscribers_typed(spark, tables_dir), "ID")


def subscriber_age_out_of_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate.out_of_range(subscribers_typed(spark, tables_dir), "Edad", 0, 120)


def subscriber_invalid_income(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate.non_positive(subscribers_typed(spark, tables_dir), "Ingreso_Mensual")


def subscriber_incomplete_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 50 incomplete rows in full column order (false before true, nulls last)."""
    typed = subscribers_typed(spark, tables_dir)
    bad = validate.incomplete(typed)
    return ordering.first_n(bad, INCOMPLETE_SAMPLE, ordering.all_columns_order(typed),
                            pos_type="int")


def subscriber_validation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate.validation_summary(subscribers_typed(spark, tables_dir))


def subscribers_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows without all-null rows and without exact repeats."""
    return validate.clean(subscribers_typed(spark, tables_dir))


def subscribers_priority_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = subscribers_clean(spark, tables_dir)
    return ordering.with_position(clean, ordering.priority_order(clean))


def clean_data_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 200 rows of the ordered clean table (a top-k, not a full sort)."""
    clean = subscribers_clean(spark, tables_dir)
    return ordering.first_n(clean, PREVIEW_ROWS, ordering.priority_order(clean))


def category_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return groups.category_stats(subscribers_clean(spark, tables_dir))


def category_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return groups.category_share(subscribers_clean(spark, tables_dir))


def category_stats_with_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    return groups.with_total_row(category_stats(spark, tables_dir))


def category_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    ranked = groups.category_ranking(category_stats_with_total(spark, tables_dir))
    return ranked.select("pos", "Categoria", "is_total", "row_count", "share")


def category_stats_pooled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return groups.pooled_total_row(subscribers_clean(spark, tables_dir))


def profile_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.profile_numeric(subscribers_clean(spark, tables_dir))


def profile_categorical(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.profile_categorical(subscribers_clean(spark, tables_dir))


def profile_temporal(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.profile_temporal(subscribers_clean(spark, tables_dir), AS_OF)


def profile_dispersion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.profile_dispersion(profile_numeric(spark, tables_dir))


def profile_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.profile_table(subscribers_clean(spark, tables_dir), AS_OF)


def subscriber_tenure(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = subscribers_clean(spark, tables_dir)
    return clean.select("ID", "Fecha_Registro",
                        age_days(F.col("Fecha_Registro"), F.lit(AS_OF)).alias("age_days"))


def formatted_subscribers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return format_columns(subscribers_clean(spark, tables_dir))


def latin1_safe_subscribers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw export with every code point above U+00FF replaced by ``?``, and the count."""
    raw = raw_subscribers(spark, tables_dir)
    replaced = sum((non_latin1_count(F.col(c)) for c in raw.columns), F.lit(0))
    return raw.select(*[latin1_safe(F.col(c)).alias(c) for c in raw.columns],
                      replaced.cast("int").alias("replaced"))
