"""Sales jobs compared with independent DuckDB statements over the same tables."""

from __future__ import annotations

import pytest

from tabreport.plans import sales, sales_sql
from tests.conftest import assert_same_rows

CASES = [
    ("order_lines_typed", sales.order_lines_typed, sales_sql.ORDER_LINES_TYPED_SQL),
    ("order_lines_dated", sales.order_lines_dated, sales_sql.ORDER_LINES_DATED_SQL),
    ("invalid_order_dates", sales.invalid_order_dates, sales_sql.INVALID_ORDER_DATES_SQL),
    ("parsed_order_dates", sales.parsed_order_dates, sales_sql.PARSED_ORDER_DATES_SQL),
    ("parsed_order_amounts", sales.parsed_order_amounts, sales_sql.PARSED_ORDER_AMOUNTS_SQL),
    ("revenue_backfill", sales.revenue_backfill, sales_sql.REVENUE_BACKFILL_SQL),
    ("revenue_by_category", sales.revenue_by_category, sales_sql.REVENUE_BY_CATEGORY_SQL),
    ("revenue_by_region", sales.revenue_by_region, sales_sql.REVENUE_BY_REGION_SQL),
    ("revenue_overall", sales.revenue_overall, sales_sql.REVENUE_OVERALL_SQL),
    ("product_totals", sales.product_totals, sales_sql.PRODUCT_TOTALS_SQL),
    ("top_products", sales.top_products, sales_sql.TOP_PRODUCTS_SQL),
    ("order_date_fill_values", sales.order_date_fill_values,
     sales_sql.ORDER_DATE_FILL_VALUES_SQL),
    ("sales_run_metrics", sales.sales_run_metrics, sales_sql.SALES_RUN_METRICS_SQL),
    ("order_lines_date_imputed", sales.order_lines_date_imputed,
     sales_sql.ORDER_LINES_DATE_IMPUTED_SQL),
    ("line_revenue_mismatches", sales.line_revenue_mismatches,
     sales_sql.LINE_REVENUE_MISMATCHES_SQL),
    ("order_id_duplicates", sales.order_id_duplicates, sales_sql.ORDER_ID_DUPLICATES_SQL),
    ("order_lines_dedup", sales.order_lines_dedup, sales_sql.ORDER_LINES_DEDUP_SQL),
    ("revenue_derived", sales.revenue_derived, sales_sql.REVENUE_DERIVED_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_sales_job_matches_sql(spark, sf001, name, job, sql):
    assert_same_rows(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("name,job,sql", CASES[:8], ids=[c[0] for c in CASES[:8]])
def test_sales_job_matches_sql_on_odd_rows(spark, odd_dir, name, job, sql):
    assert_same_rows(job(spark, odd_dir), sql, odd_dir)


def test_drop_policy_accounts_for_every_row(spark, sf001):
    typed = sales.order_lines_typed(spark, sf001).count()
    kept = sales.order_lines_dated(spark, sf001).count()
    quarantined = sales.invalid_order_dates(spark, sf001).count()
    assert kept + quarantined == typed


def test_top_products_order(spark, sf001):
    rows = sales.top_products(spark, sf001).collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    totals = [r["revenue_total"] for r in rows]
    assert totals == sorted(totals, reverse=True)
