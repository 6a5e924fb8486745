"""Sales jobs over delivered sales lines (the ``order_lines`` table).

Each function takes ``(spark, tables_dir)`` and returns a lazy DataFrame; the
lines are parsed as in :func:`order_lines_typed`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabreport.functions.dates import from_micros, to_micros
from tabreport.functions.numbers import parse_amount
from tabreport.operators.coerce import (
    AMOUNT_COLUMNS,
    ORDER_LINE_COLUMNS,
    add_parsed_dates,
    type_order_lines,
)
from tabreport.operators.partitions import spread
from tabreport.operators.repair import (
    SALES_CONST_FILL,
    apply_date_policy,
    backfill_revenue,
    date_fill_stats,
    derive_revenue,
    lit_ts,
    line_revenue,
)
from tabreport.operators.summaries import (
    product_totals as _product_totals,
    revenue_by,
    revenue_overall as _revenue_overall,
    top_products as _top_products,
)
from tabreport.sources.tables import read_table

DATA_COLUMNS = ORDER_LINE_COLUMNS[:12]  # order_id .. status: the line's content


def raw_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "order_lines")


def order_lines_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sales line with null tokens, amounts and the order date parsed."""
    return type_order_lines(raw_lines(spark, tables_dir))


def parsed_order_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dictionary of distinct raw order-date texts, their timestamp and line count.

    The texts are counted first (one small aggregate), and the column-wide
    day-first decision is weighted by those counts, so each distinct text is
    parsed once.
    """
    texts = raw_lines(spark, tables_dir).groupBy(F.col("order_date").alias("raw")).agg(
        F.count(F.lit(1)).alias("lines"))
    parsed = add_parsed_dates(texts, {"raw": "order_date"}, weight="lines")
    return parsed.select("raw", "order_date", "lines")


def parsed_order_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dictionary of distinct raw amount texts per field and the number they mean."""
    raw = raw_lines(spark, tables_dir).select(*AMOUNT_COLUMNS)
    cells = raw.unpivot([], list(AMOUNT_COLUMNS), "field", "raw")
    counted = cells.groupBy("field", "raw").agg(F.count(F.lit(1)).alias("cells"))
    return counted.select("field", "raw", parse_amount(F.col("raw")).alias("value"), "cells")


def invalid_order_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose order date is blank or unparsable, exactly as stored."""
    raw = raw_lines(spark, tables_dir)
    flagged = add_parsed_dates(raw, {"order_date": "__parsed"})
    return flagged.filter(F.col("__parsed").isNull()).select(*raw.columns)


def order_lines_dated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed lines kept under the drop policy (order date parsed)."""
    return order_lines_typed(spark, tables_dir).filter(F.col("order_date").isNotNull())


def revenue_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dated lines with null revenue replaced by price * quantity * (1 - discount)."""
    return backfill_revenue(order_lines_dated(spark, tables_dir))


def revenue_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue_by(revenue_backfill(spark, tables_dir), ["category"])


def revenue_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue_by(revenue_backfill(spark, tables_dir), ["region"])


def revenue_overall(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _revenue_overall(revenue_backfill(spark, tables_dir))


def product_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _product_totals(revenue_backfill(spark, tables_dir))


def top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _top_products(product_totals(spark, tables_dir), 50)


def fill_values(typed: DataFrame, const=SALES_CONST_FILL) -> DataFrame:
    """The value each fill mode puts into null dates, and how many dates it fills."""
    stats = date_fill_stats(typed, "order_date")
    rows = F.stack(
        F.lit(3),
        F.lit("median"), F.col("median_fill"),
        F.lit("mean"), F.col("mean_fill"),
        F.lit("const"), lit_ts(const),
    ).alias("mode", "fill_value")
    out = stats.select("missing", rows)
    return out.select(
        "mode", "fill_value",
        F.when(F.col("fill_value").isNotNull(), F.col("missing")).otherwise(F.lit(0))
        .cast("long").alias("filled"),
    )


def order_date_fill_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fill_values(order_lines_typed(spark, tables_dir))


def run_metrics(typed: DataFrame, const=SALES_CONST_FILL) -> DataFrame:
    """Run metrics of every date policy, from one pass over the typed lines."""
    d = F.col("order_date")
    rev_null = F.col("revenue").isNull() if "revenue" in typed.columns else F.lit(False)
    m = to_micros(d)
    from tabreport.operators.quantiles import materialize, median_of_materialized
    from tabreport.operators.repair import mean_micros

    # Counts and the median both read the lines: parse once, keep the two fields.
    narrow = materialize(typed.select(m.alias("__m"), rev_null.alias("__rev_null")))
    m, rev_null = F.col("__m"), F.col("__rev_null")
    stats = narrow.agg(
        F.count(F.lit(1)).alias("rows_original"),
        F.count_if(m.isNull()).alias("nat_before"),
        F.count_if(rev_null).alias("recalc_all"),
        F.count_if(rev_null & m.isNotNull()).alias("recalc_dated"),
        from_micros(mean_micros(m)).alias("mean_fill"),
    ).crossJoin(median_of_materialized(narrow, m).select(
        from_micros(F.col("median")).alias("median_fill")))
    none_ts = F.lit(None).cast("timestamp")
    drop_label = F.when(F.col("nat_before") > 0, F.lit("DROP")).otherwise(F.lit("NONE"))
    kept = F.col("rows_original") - F.col("nat_before")
    rows = F.stack(
        F.lit(5),
        F.lit("none"), F.lit("NONE"), none_ts, F.col("recalc_all"), F.col("rows_original"),
        F.lit("drop"), drop_label, none_ts, F.col("recalc_dated"), kept,
        F.lit("median"), F.lit("IMPUTE(median)"), F.col("median_fill"), F.col("recalc_all"),
        F.col("rows_original"),
        F.lit("mean"), F.lit("IMPUTE(mean)"), F.col("mean_fill"), F.col("recalc_all"),
        F.col("rows_original"),
        F.lit("const"), F.lit("IMPUTE(const)"), lit_ts(const), F.col("recalc_all"),
        F.col("rows_original"),
    ).alias("policy", "label", "impute_value_used", "revenue_recalc", "rows_final")
    out = stats.select("rows_original", "nat_before", rows)
    return out.select(
        "policy", "label", F.col("rows_original").cast("long"),
        F.col("nat_before").cast("long"), "impute_value_used",
        F.col("revenue_recalc").cast("long"), F.col("rows_final").cast("long"),
    )


def sales_run_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_metrics(order_lines_typed(spark, tables_dir))


def order_lines_date_imputed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed lines with null order dates filled by the median valid order date."""
    typed = order_lines_typed(spark, tables_dir)
    return apply_date_policy(typed, "order_date", "median", flag_col="imputed")


def line_revenue_mismatches(spark: SparkSession, tables_dir: str,
                            tolerance: float = 0.01) -> DataFrame:
    """Lines whose stated revenue differs from the line revenue by more than ``tolerance``."""
    typed = order_lines_typed(spark, tables_dir)
    calc = line_revenue(typed)
    out = typed.select("order_id", "source_file", "unit_price", "quantity", "discount",
                       "revenue", calc.alias("calc"))
    out = out.withColumn("diff", F.col("revenue") - F.col("calc"))
    return out.filter(F.col("revenue").isNotNull() & F.col("calc").isNotNull()
                      & (F.abs(F.col("diff")) > F.lit(tolerance)))


def order_id_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order ids on more than one line, with their lines, files and distinct contents.

    Lines of an order are ranked by content and by file; equal ones share a rank, nulls are equal.
    """
    rows = spread(raw_lines(spark, tables_dir), "order_id")
    order = Window.partitionBy("order_id")
    ranked = rows.select(
        "order_id", F.col("source_file").isNull().cast("long").alias("unnamed"),
        F.dense_rank().over(order.orderBy("source_file")).cast("long").alias("file"),
        F.dense_rank().over(order.orderBy(*DATA_COLUMNS)).cast("long").alias("version"))
    per = ranked.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"), (F.max("file") - F.max("unnamed")).alias("files"), F.max("version").alias("versions"))
    return per.filter(F.col("lines") > 1)


def order_lines_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct raw line (all 14 columns, nulls equal) with its copy count."""
    raw = raw_lines(spark, tables_dir)
    return spread(raw, *raw.columns).groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies"))


def revenue_derived(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue derived for every dated line, as for files that carry no revenue column."""
    dated = order_lines_dated(spark, tables_dir).drop("revenue")
    return derive_revenue(dated).select(
        "order_id", "order_date", "category", "region", "unit_price", "quantity",
        "discount", "revenue")


def order_lines_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One profile row per column of the typed sales lines (numeric, text, timestamp)."""
    import datetime as dt

    from tabreport.operators.profile import profile_table

    return profile_table(order_lines_typed(spark, tables_dir), dt.datetime(2026, 1, 1))
