"""Chat reports as outbox rows: the daily KPI digest, alerts, and the full product report.

Every section is computed by the Spark job that owns it (KPIs, alerts, audiences,
cohorts, top posts) and reduced to a bounded table first: six metrics, one day, a
top-k list. Only those small results are folded into message text, with an up
marker (▲) where a metric rose against its comparison value and a down marker (▼)
where it fell. Messages go to the date-partitioned outbox, replaced per run.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.product.alerts import anomaly_alert_run
from strata.plans.product.events import load_logs
from strata.plans.product.kpis import (AS_OF, AUDIENCE_DAYS, COHORT_LOOKBACK, KPI_METRICS, RUN_TIME, TOP_POSTS,
                                       audience_overlap, cohort_retention, core_audience, kpis_on_dates,
                                       period_comparison, top_posts)
from strata.sources import sinks
from strata.sources.sinks import OUTBOX_SCHEMA
from strata.session import table_path

UP, DOWN, FLAT = "▲", "▼", "="


def marker(now: Column, then: Column) -> Column:
    return F.when(now > then, F.lit(UP)).when(now < then, F.lit(DOWN)).otherwise(F.lit(FLAT))


def fmt(value: Column, metric: Column) -> Column:
    """Counts as integers with thousands separators, the click-through rate with 3 decimals."""
    return F.when(metric == "ctr", F.format_number(value, 3)).otherwise(F.format_number(value, 0))


def joined_lines(rows: DataFrame, order: Column, line: Column) -> Column:
    """Aggregate expression joining ``line`` over a bounded set of rows, in ``order``."""
    return F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(order.alias("o"), line.alias("l")))),
                                    lambda s: s["l"]), "\n")


def kpi_digest(feed: DataFrame, messages: DataFrame, as_of: date) -> DataFrame:
    """One message: each KPI of the day before ``as_of`` against the day before that."""
    d1, d2 = as_of - timedelta(days=1), as_of - timedelta(days=2)
    daily = kpis_on_dates(feed, messages, [d1, d2])
    long = daily.select("event_date", F.inline(F.array(*[
        F.struct(F.lit(i).alias("pos"), F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
        for i, m in enumerate(KPI_METRICS)])))
    wide = long.groupBy("pos", "metric").agg(
        F.max(F.when(F.col("event_date") == F.lit(d1), F.col("value"))).alias("now"),
        F.max(F.when(F.col("event_date") == F.lit(d2), F.col("value"))).alias("then"))
    change = F.try_divide((F.col("now") - F.col("then")) * 100.0, F.when(F.col("then") != 0, F.col("then")))
    line = F.format_string("%s %s %s %s%%", F.col("metric"), F.coalesce(fmt(F.col("now"), F.col("metric")), F.lit("n/a")),
                           marker(F.col("now"), F.col("then")),
                           F.coalesce(F.format_number(change, 1), F.lit("n/a")))
    return wide.agg(joined_lines(wide, F.col("pos"), line).alias("text")).select(
        F.lit("kpi_digest").alias("kind"), F.lit(f"Product KPIs for {d1}").alias("subject"), "text")


def alert_lines(verdicts: DataFrame) -> DataFrame:
    """One message per alerting metric, marked by the side of the band it left."""
    v = verdicts.where("is_alert")
    side = F.when(F.col("value") > F.col("up"), F.lit(UP)).otherwise(F.lit(DOWN))
    return v.select(
        F.lit("alert").alias("kind"),
        F.format_string("Alert: %s at %s", "metric", F.date_format("ts", "yyyy-MM-dd HH:mm")).alias("subject"),
        F.format_string("%s %s %s, %s%% from the previous bucket (band %s .. %s)", "metric", side,
                        F.format_number("value", 3), F.format_number(F.col("deviation") * 100.0, 1),
                        F.format_number("low", 3), F.format_number("up", 3)).alias("text"))


def report_outbox(feed: DataFrame, messages: DataFrame, as_of: date, run_time: datetime) -> DataFrame:
    return kpi_digest(feed, messages, as_of).unionByName(alert_lines(anomaly_alert_run(feed, messages, run_time)))


def report_outbox_job(spark: SparkSession, base: str, as_of: date = AS_OF, run_time: datetime = RUN_TIME) -> DataFrame:
    """Compose the digest and alert messages, replace this run's outbox partition, return it."""
    feed, messages = load_logs(spark, base)
    run = f"report {as_of} {run_time:%Y-%m-%d %H:%M}"
    path = table_path(spark, "report_outbox")
    sinks.write_outbox(spark, report_outbox(feed, messages, as_of, run_time), path, run)
    return spark.read.schema(OUTBOX_SCHEMA).parquet(path).where(F.col("created_for") == run)


def comparison_message(cmp: DataFrame, as_of: date) -> DataFrame:
    pos = F.array_position(F.array(*[F.lit(m) for m in KPI_METRICS]), F.col("metric"))
    line = F.format_string("%s %s | vs 7 days %s %s%% | vs 30 days %s %s%%", "metric",
                           F.coalesce(fmt(F.col("value_1"), F.col("metric")), F.lit("n/a")),
                           marker(F.col("value_1"), F.col("value_7")),
                           F.coalesce(F.format_number("change_7", 1), F.lit("n/a")),
                           marker(F.col("value_1"), F.col("value_30")),
                           F.coalesce(F.format_number("change_30", 1), F.lit("n/a")))
    return cmp.agg(joined_lines(cmp, pos, line).alias("text")).select(
        F.lit("period_comparison").alias("kind"),
        F.lit(f"Yesterday ({as_of - timedelta(days=1)}) against a week and a month before").alias("subject"), "text")


def audience_message(core: DataFrame, overlap: DataFrame, as_of: date) -> DataFrame:
    d1 = as_of - timedelta(days=1)
    c = core.where(F.col("event_date") == F.lit(d1))
    o = overlap.where(F.col("event_date") == F.lit(d1))
    j = c.join(o, "event_date", "full")
    return j.select(
        F.lit("audience").alias("kind"), F.lit(f"Audience on {d1}").alias("subject"),
        F.format_string("active feed users %s (core %s, new %s); feed only %s, messenger only %s, both %s",
                        *[F.coalesce(F.col(c).cast("string"), F.lit("0")) for c in
                          ("active_users", "core_users", "new_users", "feed_only", "messenger_only", "both")]
                        ).alias("text"))


def cohort_message(cohorts: DataFrame, as_of: date) -> DataFrame:
    """Per product, the newest cohorts' size and how many of them were active yesterday."""
    d1 = as_of - timedelta(days=1)
    per = cohorts.groupBy("product", "start_date").agg(
        F.max(F.when(F.col("event_date") == F.col("start_date"), F.col("active_users"))).alias("size"),
        F.max(F.when(F.col("event_date") == F.lit(d1), F.col("active_users"))).alias("yesterday"))
    line = F.format_string("%s cohort %s: %s users, %s active on %s", "product", F.col("start_date").cast("string"),
                           F.coalesce(F.col("size").cast("string"), F.lit("0")),
                           F.coalesce(F.col("yesterday").cast("string"), F.lit("0")), F.lit(str(d1)))
    return per.agg(joined_lines(per, F.struct("product", "start_date"), line).alias("text")).select(
        F.lit("cohorts").alias("kind"), F.lit("Cohorts of the last weeks").alias("subject"), "text")


def full_product_report_job(spark: SparkSession, base: str, as_of: date = AS_OF) -> DataFrame:
    """All report sections as outbox rows; the top posts travel as a CSV attachment."""
    feed, messages = load_logs(spark, base)
    top = top_posts(feed, TOP_POSTS)
    csv_path = table_path(spark, f"full_product_report/top_posts/as_of={as_of}")
    sinks.export_csv(top, csv_path, [F.desc("coverage"), F.asc("post_id")])
    sections = [
        comparison_message(period_comparison(feed, messages, as_of), as_of),
        audience_message(core_audience(feed, as_of, AUDIENCE_DAYS), audience_overlap(feed, messages, as_of,
                                                                                       AUDIENCE_DAYS), as_of),
        cohort_message(cohort_retention(feed, messages, as_of, COHORT_LOOKBACK), as_of),
        kpi_digest(feed, messages, as_of),
        spark.createDataFrame([("top_posts", f"Top {TOP_POSTS} posts by reach",
                                f"attached as CSV: {csv_path}")], "kind string, subject string, text string"),
    ]
    out = sections[0]
    for s in sections[1:]:
        out = out.unionByName(s)
    run = f"full_product_report {as_of}"
    path = table_path(spark, "report_outbox")
    sinks.write_outbox(spark, out, path, run)
    return spark.read.schema(OUTBOX_SCHEMA).parquet(path).where(F.col("created_for") == run)
