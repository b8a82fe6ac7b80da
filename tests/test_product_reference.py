"""Product jobs against their DuckDB statements on the sf0.01 tables."""

import pytest

from strata.plans.product import alerts, cube, kpis, reference, segments
from tests.oracle import compare, duck

JOBS = {
    "daily_kpis": kpis.daily_kpis_job,
    "bucket_metrics": kpis.bucket_metrics_job,
    "daily_feed_report": kpis.daily_feed_report_job,
    "period_comparison": kpis.period_comparison_job,
    "core_audience": kpis.core_audience_job,
    "audience_overlap": kpis.audience_overlap_job,
    "cohort_retention": kpis.cohort_retention_job,
    "cohort_retention_curve": kpis.cohort_retention_curve_job,
    "top_posts": kpis.top_posts_job,
    "message_flow": kpis.message_flow_job,
    "hourly_feed_resample": kpis.hourly_feed_resample_job,
    "daily_activity_cube": cube.daily_activity_cube_job,
    "anomaly_alert_replay": alerts.anomaly_alert_replay_job,
    "anomaly_alert_run": alerts.anomaly_alert_run_job,
    "feed_null_report": segments.feed_null_report_job,
    "feed_duplicate_report": segments.feed_duplicate_report_job,
    "os_value_counts": segments.os_value_counts_job,
    "top_posts_in_time_window": segments.top_posts_in_time_window_job,
    "country_views_top_with_other": segments.country_views_top_with_other_job,
    "ctr_by_age_band": segments.ctr_by_age_band_job,
    "user_lifespan": segments.user_lifespan_job,
    "user_views_quantiles": segments.user_views_quantiles_job,
    "views_likes_trend": segments.views_likes_trend_job,
    "feed_dedupe": segments.feed_dedupe_job,
}


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference(spark, sf001, con, name):
    compare(JOBS[name](spark, sf001), con, reference.statements()[name])
