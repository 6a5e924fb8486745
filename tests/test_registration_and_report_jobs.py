"""KPI jobs and whole report jobs compared with DuckDB statements, plus written outputs."""

from __future__ import annotations

import os
import tempfile

import pytest

from tabreport.operators.summaries import revenue_by, revenue_subtotals, subtotals_by
from tabreport.plans import registrations, registrations_sql, reports, sales, sales_sql
from tabreport.session import output_dir
from tests.conftest import assert_same_rows

CASES = [
    ("registrations_typed", registrations.registrations_typed,
     registrations_sql.REGISTRATIONS_TYPED_SQL),
    ("invalid_registration_dates", registrations.invalid_registration_dates,
     registrations_sql.INVALID_REGISTRATION_DATES_SQL),
    ("kpi_run_metrics", registrations.kpi_run_metrics, registrations_sql.KPI_RUN_METRICS_SQL),
    ("kpi_clean_data", registrations.kpi_clean_data, registrations_sql.KPI_CLEAN_DATA_SQL),
    ("kpi_report", registrations.kpi_report, registrations_sql.KPI_REPORT_SQL),
    ("registration_kpis_by_file", registrations.registration_kpis_by_file,
     registrations_sql.REGISTRATION_KPIS_BY_FILE_SQL),
    ("registration_category_kpis", registrations.registration_category_kpis,
     registrations_sql.REGISTRATION_CATEGORY_KPIS_SQL),
    ("kpi_report_by_policy", registrations.kpi_report_by_policy,
     registrations_sql.KPI_REPORT_BY_POLICY_SQL),
    ("sales_report_by_policy", reports.sales_report_by_policy, sales_sql.SALES_REPORT_BY_POLICY_SQL),
    ("sales_report", reports.sales_report, sales_sql.SALES_REPORT_SQL),
    ("sales_report_per_file", reports.sales_report_per_file, sales_sql.SALES_REPORT_PER_FILE_SQL),
    ("clean_orders_csv_export", reports.clean_orders_csv_export,
     sales_sql.CLEAN_ORDERS_CSV_EXPORT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, sf001, name, job, sql):
    assert_same_rows(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("name,job,sql", CASES[:9], ids=[c[0] for c in CASES[:9]])
def test_job_matches_sql_on_odd_rows(spark, odd_dir, name, job, sql):
    assert_same_rows(job(spark, odd_dir), sql, odd_dir)


def test_csv_export_round_trips(spark, sf0001):
    out = tempfile.mkdtemp(prefix="csv-export-")
    reports.clean_orders_csv_export(spark, sf0001, out)
    rows = sales.revenue_backfill(spark, sf0001).drop("revenue_raw", "backfilled")
    back = reports.read_clean_orders_csv(spark, os.path.join(out, "clean_orders"), rows.schema)
    assert back.exceptAll(rows).count() == 0 and rows.exceptAll(back).count() == 0


def test_profile_report_tables(spark, sf0001):
    out = tempfile.mkdtemp(prefix="profile-report-")
    m = reports.profile_report(spark, sf0001, out).first()
    assert m["rows_in"] == m["empty_rows"] + m["duplicate_rows"] + m["rows_clean"]
    ranking = spark.read.parquet(os.path.join(out, "category_stats")).orderBy("pos").collect()
    assert ranking[-1]["is_total"] and ranking[-1]["Categoria"] == "TOTAL"
    assert "share" in ranking[0].asDict()
    assert spark.read.parquet(os.path.join(out, "clean_data")).count() == m["rows_clean"]


def test_kpi_report_writes_metrics_in_order_and_refuses_empty_input(spark, sf0001):
    out = tempfile.mkdtemp(prefix="kpi-report-")
    row = registrations.kpi_report(spark, sf0001, out).first()
    metrics = spark.read.parquet(os.path.join(out, "metrics")).orderBy("pos").collect()
    assert [m["name"] for m in metrics] == list(registrations.KPI_METRIC_NAMES)
    assert metrics[0]["value"] == str(row["orders"])
    clean = spark.read.parquet(os.path.join(out, "clean_data"))
    assert clean.columns == ["Date", "Category", "Revenue"] and clean.count() == row["orders"]
    with pytest.raises(ValueError):
        registrations.kpi_frame(spark.range(1).select(), "Date", "Category", "Revenue")


def test_profile_report_without_category_writes_a_note(spark, sf0001):
    tables = tempfile.mkdtemp(prefix="no-category-")
    raw = spark.read.parquet(os.path.join(sf0001, "subscribers.parquet")).drop("Categoria")
    raw.write.parquet(os.path.join(tables, "subscribers.parquet"))
    out = tempfile.mkdtemp(prefix="profile-note-")
    m = reports.profile_report(spark, tables, out).first()
    note = spark.read.parquet(os.path.join(out, "category_stats")).collect()
    assert len(note) == 1 and "Categoria" in note[0]["note"]
    assert m["groups"] == 0


def test_sales_report_binds_columns_and_leaves_out_absent_summaries(spark, tmp_path):
    # Made-up lines without revenue, region or category; 3 * 10 less 50 % is 15.
    lines = spark.createDataFrame([("a", "2024-01-02", "10", "3", "0.5"), ("b", "soon", "4", "1", "0")],
                                  "order_id string, sold string, unit_price string, quantity string, discount string")
    out = str(tmp_path / "out")
    written = reports.write_sales_reports(spark, lines, {"median": out}, {"date": "sold"})["median"]
    assert list(written) == ["clean_data", "invalid_dates", "overall", "metrics"]
    assert tuple(written["overall"].first()) == (2, 19.0, 9.5)
    assert [str(r["order_date"]) for r in written["clean_data"].collect()] == ["2024-01-02 00:00:00"] * 2
    assert [r["order_date"] for r in written["invalid_dates"].collect()] == ["soon"]
    metrics = written["metrics"].first()
    assert (metrics["policy"], metrics["nat_before"], metrics["rows_final"]) == ("IMPUTE(median)", 1, 2)


def test_summaries_of_all_policies_come_from_one_set_of_subtotals(spark):
    lines = spark.createDataFrame([("A", "x", 1.0), ("A", "y", None), (None, "x", 3.0), (None, "x", 4.0), ("B", "y", None)],
                                  "category string, region string, revenue double")
    subtotals = revenue_subtotals(lines, ["category", "region"])
    for keys in (["category"], ["region"], []):
        assert set(subtotals_by(subtotals, keys).collect()) == set(revenue_by(lines, keys).collect())
    assert tuple(subtotals_by(subtotals.where("false")).first()) == (0, 0.0, None)


def test_each_job_and_input_folder_has_one_output_folder(spark):
    assert output_dir(spark, "job", "/data/a/") == output_dir(spark, "job", "/data/a")
    assert output_dir(spark, "job", "/data/a") != output_dir(spark, "job", "/data/b")
