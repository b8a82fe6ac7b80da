"""DuckDB statements of what the product jobs return at their default parameters.

Used by the tests: each statement runs over the raw tables registered as views and
must give the same rows as the Spark job.
"""

from __future__ import annotations

from datetime import timedelta

from strata.plans import reference_sql
from strata.plans.product import alerts, cube, kpis
from strata.plans.product.events import floor_15

PKG = "strata.plans.product"


def _ts(t) -> str:
    return t.strftime("%Y-%m-%d %H:%M:%S")


def statements() -> dict[str, str]:
    a = kpis.AS_OF
    run = kpis.RUN_TIME
    run_start = (run - timedelta(days=1)).date()
    ca = kpis.COHORT_AS_OF
    out = {
        "daily_kpis": reference_sql.load(PKG, "daily_kpis", first=a - timedelta(days=kpis.KPI_DAYS), end=a),
        "bucket_metrics": reference_sql.load(PKG, "bucket_metrics", start=run_start, end=_ts(floor_15(run))),
        "daily_feed_report": reference_sql.load(PKG, "daily_feed_report", first=a - timedelta(days=7), end=a),
        "period_comparison": reference_sql.load(
            PKG, "period_comparison", d1=a - timedelta(days=1), d7=a - timedelta(days=7),
            d30=a - timedelta(days=30)),
        "core_audience": reference_sql.load(
            PKG, "core_audience", first=a - timedelta(days=kpis.AUDIENCE_DAYS), end=a, tenure=kpis.TENURE_DAYS),
        "audience_overlap": reference_sql.load(
            PKG, "audience_overlap", first=a - timedelta(days=kpis.AUDIENCE_DAYS), end=a),
        "cohort_retention": reference_sql.load(
            PKG, "cohort_retention", first=ca - timedelta(days=kpis.COHORT_LOOKBACK), last=ca - timedelta(days=1)),
        "cohort_retention_curve": reference_sql.load(
            PKG, "cohort_retention_curve", cohorts=reference_sql.load(
                PKG, "cohort_retention", first=ca - timedelta(days=kpis.COHORT_LOOKBACK), last=ca - timedelta(days=1))),
        "top_posts": reference_sql.load(PKG, "top_posts", k=kpis.TOP_POSTS),
        "message_flow": reference_sql.load(PKG, "message_flow", day=a - timedelta(days=1)),
        "hourly_feed_resample": reference_sql.load(PKG, "hourly_feed_resample"),
        "daily_activity_cube": reference_sql.load(PKG, "daily_activity_cube", day=cube.CUBE_DAY),
        "anomaly_alert_replay": reference_sql.load(
            PKG, "anomaly_alert_replay", where="", final="", n=alerts.BAND_N, a=alerts.BAND_A),
        "anomaly_alert_run": reference_sql.load(
            PKG, "anomaly_alert_replay", n=alerts.BAND_N, a=alerts.BAND_A,
            where=f"WHERE time >= TIMESTAMP '{run_start}' AND time < TIMESTAMP '{_ts(floor_15(run))}'",
            final="QUALIFY ts = MAX(ts) OVER (PARTITION BY metric)"),
        "feed_null_report": reference_sql.load(PKG, "feed_null_report"),
        "feed_duplicate_report": reference_sql.load(PKG, "feed_duplicate_report"),
        "os_value_counts": reference_sql.load(PKG, "os_value_counts"),
        "top_posts_in_time_window": reference_sql.load(
            PKG, "top_posts_in_time_window", weekday=0, t1="07:00:00", t2="11:00:00", k=10),
        "country_views_top_with_other": reference_sql.load(PKG, "country_views_top_with_other"),
        "latest_user_profile": reference_sql.load(PKG, "latest_user_profile"),
        "ctr_by_age_band": reference_sql.load(PKG, "ctr_by_age_band"),
        "user_lifespan": reference_sql.load(PKG, "user_lifespan"),
        "user_views_quantiles": reference_sql.load(PKG, "user_views_quantiles"),
        "views_likes_trend": reference_sql.load(PKG, "views_likes_trend"),
        "feed_dedupe": reference_sql.load(PKG, "feed_dedupe"),
    }
    return out
