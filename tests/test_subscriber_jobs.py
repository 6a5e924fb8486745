"""Subscriber jobs compared with independent DuckDB statements over the same tables."""

from __future__ import annotations

import pytest

from tabreport.plans import subscribers, subscribers_sql
from tests.conftest import assert_same_rows

CASES = [
    ("subscribers_typed", subscribers.subscribers_typed, subscribers_sql.SUBSCRIBERS_TYPED_SQL),
    ("subscription_flags", subscribers.subscription_flags, subscribers_sql.SUBSCRIPTION_FLAGS_SQL),
    ("subscriber_date_order", subscribers.subscriber_date_order,
     subscribers_sql.SUBSCRIBER_DATE_ORDER_SQL),
    ("subscriber_duplicate_ids", subscribers.subscriber_duplicate_ids,
     subscribers_sql.SUBSCRIBER_DUPLICATE_IDS_SQL),
    ("subscriber_age_out_of_range", subscribers.subscriber_age_out_of_range,
     subscribers_sql.SUBSCRIBER_AGE_OUT_OF_RANGE_SQL),
    ("subscriber_invalid_income", subscribers.subscriber_invalid_income,
     subscribers_sql.SUBSCRIBER_INVALID_INCOME_SQL),
    ("subscriber_incomplete_rows", subscribers.subscriber_incomplete_rows,
     subscribers_sql.SUBSCRIBER_INCOMPLETE_ROWS_SQL),
    ("subscriber_validation_summary", subscribers.subscriber_validation_summary,
     subscribers_sql.SUBSCRIBER_VALIDATION_SUMMARY_SQL),
    ("subscribers_clean", subscribers.subscribers_clean, subscribers_sql.SUBSCRIBERS_CLEAN_SQL),
    ("subscribers_priority_order", subscribers.subscribers_priority_order,
     subscribers_sql.SUBSCRIBERS_PRIORITY_ORDER_SQL),
    ("clean_data_preview", subscribers.clean_data_preview, subscribers_sql.CLEAN_DATA_PREVIEW_SQL),
    ("category_stats", subscribers.category_stats, subscribers_sql.CATEGORY_STATS_SQL),
    ("category_share", subscribers.category_share, subscribers_sql.CATEGORY_SHARE_SQL),
    ("category_stats_with_total", subscribers.category_stats_with_total,
     subscribers_sql.CATEGORY_STATS_WITH_TOTAL_SQL),
    ("category_ranking", subscribers.category_ranking, subscribers_sql.CATEGORY_RANKING_SQL),
    ("category_stats_pooled", subscribers.category_stats_pooled,
     subscribers_sql.CATEGORY_STATS_POOLED_SQL),
    ("profile_numeric", subscribers.profile_numeric, subscribers_sql.PROFILE_NUMERIC_SQL),
    ("profile_dispersion", subscribers.profile_dispersion, subscribers_sql.PROFILE_DISPERSION_SQL),
    ("profile_categorical", subscribers.profile_categorical,
     subscribers_sql.PROFILE_CATEGORICAL_SQL),
    ("profile_temporal", subscribers.profile_temporal, subscribers_sql.PROFILE_TEMPORAL_SQL),
    ("subscriber_tenure", subscribers.subscriber_tenure, subscribers_sql.SUBSCRIBER_TENURE_SQL),
    ("latin1_safe_subscribers", subscribers.latin1_safe_subscribers,
     subscribers_sql.LATIN1_SAFE_SUBSCRIBERS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_subscriber_job_matches_sql(spark, sf001, name, job, sql):
    assert_same_rows(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_subscriber_job_matches_sql_on_odd_rows(spark, odd_dir, name, job, sql):
    assert_same_rows(job(spark, odd_dir), sql, odd_dir)
