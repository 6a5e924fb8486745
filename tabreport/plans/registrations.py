"""KPI jobs over registration uploads (the ``registrations`` table).

The KPI job maps a date, a category and an amount column, applies a date
policy (drop, median or const), and reports orders, total and average amount
with missing amounts counted as zero.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreport.functions.dates import from_micros, to_micros
from tabreport.operators.coerce import add_parsed_dates, type_registrations
from tabreport.operators.quantiles import materialize, median_of_materialized
from tabreport.operators.repair import KPI_CONST_FILL, apply_date_policy, lit_ts, with_median_date
from tabreport.plans.report_writer import as_name_value, write_report
from tabreport.session import output_dir
from tabreport.sources.tables import read_table

KPI_POLICIES = ("drop", "median", "const")
KPI_METRIC_NAMES = ("orders", "total_revenue", "avg_revenue", "nat_before", "policy",
                    "imputed_value", "rows_before", "rows_after", "recalc_rows")
TEXT_TS = "yyyy-MM-dd HH:mm:ss"


def raw_registrations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "registrations")


def registrations_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registrations with parsed dates and strict amounts (decimal commas are null)."""
    return type_registrations(raw_registrations(spark, tables_dir))


def invalid_registration_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registration rows whose date is blank or unparsable, exactly as stored."""
    raw = raw_registrations(spark, tables_dir)
    flagged = add_parsed_dates(raw, {"Registration_Date": "__parsed"})
    return flagged.filter(F.col("__parsed").isNull()).select(*raw.columns)


def kpi_frame(typed: DataFrame, date: str, category: str, revenue: str) -> DataFrame:
    """The three mapped roles as ``Date``, ``Category`` and ``Revenue``."""
    if not typed.columns:
        raise ValueError("the input has no columns")
    missing = [c for c in (date, category, revenue) if c not in typed.columns]
    if missing:
        raise ValueError(f"columns not in the input: {missing}")
    return typed.select(F.col(date).alias("Date"), F.col(category).alias("Category"),
                        F.col(revenue).alias("Revenue"))


def _ts_text(c: Column) -> Column:
    return F.coalesce(F.date_format(c, TEXT_TS), F.lit(""))


def kpi_metrics(frame: DataFrame) -> DataFrame:
    """One row per policy (drop, median, const) from a single aggregate.

    ``total_revenue`` sums amounts with nulls as 0; ``avg_revenue`` is that
    total over the rows kept, 0.0 when none.
    """
    # Counts and the median both read the rows: parse once, keep the two fields.
    frame = materialize(frame.select(to_micros(F.col("Date")).alias("__m"),
                                     F.coalesce(F.col("Revenue"), F.lit(0.0)).alias("__r")))
    d, r = F.col("__m"), F.col("__r")
    s = frame.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(d.isNull()).alias("nat"),
        F.coalesce(F.sum(r), F.lit(0.0)).alias("total_all"),
        F.coalesce(F.sum(F.when(d.isNotNull(), r)), F.lit(0.0)).alias("total_dated"),
    ).crossJoin(median_of_materialized(frame, d).select(
        from_micros(F.col("median")).alias("median_fill")))
    kept = F.col("n") - F.col("nat")
    rows = F.stack(
        F.lit(3),
        F.lit("drop"), kept, F.col("total_dated"), F.lit(""),
        F.lit("median"), F.col("n"), F.col("total_all"), _ts_text(F.col("median_fill")),
        F.lit("const"), F.col("n"), F.col("total_all"), _ts_text(lit_ts(KPI_CONST_FILL)),
    ).alias("policy", "rows_after", "total_revenue", "imputed_value")
    out = s.select("n", "nat", rows)
    orders = F.col("rows_after").cast("long")
    return out.select(
        "policy", orders.alias("orders"), F.col("total_revenue").cast("double"),
        F.coalesce(F.try_divide(F.col("total_revenue"), orders), F.lit(0.0)).cast("double")
        .alias("avg_revenue"),
        F.col("nat").cast("long").alias("nat_before"), "imputed_value",
        F.col("n").cast("long").alias("rows_before"), orders.alias("rows_after"),
        F.lit(0).cast("long").alias("recalc_rows"))


def registration_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpi_frame(registrations_typed(spark, tables_dir), "Registration_Date", "Category",
                     "Monthly_Income")


def kpi_run_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpi_metrics(registration_frame(spark, tables_dir))


def kpi_clean_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date filled by the median valid date (null without any), Category, Revenue."""
    return apply_date_policy(registration_frame(spark, tables_dir), "Date", "median")


def kpi_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole KPI job: write ``clean_data`` and ``metrics`` (name/value rows), return the
    median-policy metrics row."""
    out_dir = out_dir or output_dir(spark, "kpi_report", tables_dir)
    frame = registration_frame(spark, tables_dir)
    metrics = kpi_metrics(frame).filter(F.col("policy") == "median")
    clean = apply_date_policy(frame, "Date", "median")
    write_report(spark, out_dir, [
        ("clean_data", clean),
        ("metrics", as_name_value(metrics, KPI_METRIC_NAMES)),
    ])
    return metrics


def registration_kpis_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The KPI job run separately per uploaded file: date reading and median per file."""
    raw = raw_registrations(spark, tables_dir)
    typed = type_registrations(raw, by=["source_file"])
    d = F.col("Registration_Date")
    r = F.coalesce(F.col("Monthly_Income"), F.lit(0.0))
    per = typed.groupBy("source_file").agg(
        F.count(F.lit(1)).cast("long").alias("rows_before"),
        F.count_if(d.isNull()).cast("long").alias("nat_before"),
        F.coalesce(F.sum(r), F.lit(0.0)).cast("double").alias("total_revenue"),
    )
    per = with_median_date(per, typed, "Registration_Date", ["source_file"], "fill_value")
    return per.select(
        "source_file", "rows_before", "nat_before", "fill_value",
        F.col("rows_before").alias("orders"), "total_revenue",
        F.coalesce(F.try_divide(F.col("total_revenue"), F.col("rows_before")), F.lit(0.0))
        .cast("double").alias("avg_revenue"))


def kpi_report_by_policy(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The KPI job under each date policy, so that their effect can be compared.

    Writes ``policy=<name>/clean_data`` and ``metrics`` and returns the clean rows of all
    policies, with ``imputed`` true where a missing date was filled.
    """
    out_dir = out_dir or output_dir(spark, "kpi_report_by_policy", tables_dir)
    frame = registration_frame(spark, tables_dir)
    metrics = materialize(kpi_metrics(frame))
    results = []
    for policy in KPI_POLICIES:
        clean = apply_date_policy(frame, "Date", policy, KPI_CONST_FILL, flag_col="imputed")
        written = write_report(spark, f"{out_dir}/policy={policy}", [
            ("clean_data", clean),
            ("metrics", as_name_value(metrics.where(F.col("policy") == policy), KPI_METRIC_NAMES)),
        ])
        results.append(written["clean_data"].select(
            F.lit(policy).alias("policy"), "Date", "Category", "Revenue", "imputed"))
    return reduce(DataFrame.unionByName, results)


def registration_category_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registrations, missing dates and amounts per category within each uploaded file."""
    typed = type_registrations(raw_registrations(spark, tables_dir), by=["source_file"])
    amount = F.coalesce(F.col("Monthly_Income"), F.lit(0.0))
    return typed.groupBy("source_file", "Category").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("Registration_Date").isNull()).alias("nat_before"),
        F.sum(amount).alias("total_revenue"), F.avg(amount).alias("avg_revenue"))
