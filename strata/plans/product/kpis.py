"""Daily and intraday product KPIs, audience and retention reports.

Each job has a pure form taking DataFrames and parameters, and a ``*_job`` form
taking ``(spark, base)`` that reads the raw tables under ``base`` and applies the
default parameters.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import floor_time, safe_ratio
from strata.operators.clean import distinct_rows
from strata.plans.product.events import (
    bucket_measures, event_date, feed_measures, floor_15, in_days, in_time, is_like, is_view,
    load_logs, merge_feed_messenger, messenger_measures, ts_literal)
from strata.sources import sinks
from strata.session import stored, table_path

# Default run parameters of the scheduled jobs.
AS_OF = date(2026, 4, 15)
KPI_DAYS = 14
RUN_TIME = datetime(2026, 4, 12, 14, 40)
COHORT_AS_OF = date(2026, 3, 17)
COHORT_LOOKBACK = 16
AUDIENCE_DAYS = 30
TENURE_DAYS = 14
TOP_POSTS = 20


def daily_kpis(feed: DataFrame, messages: DataFrame, as_of: date, days: int) -> DataFrame:
    """Per date from ``as_of - days`` to ``as_of - 1``: feed users, views, likes, ctr,
    messenger users (senders) and messages, for dates with rows in either log."""
    first, last = as_of - timedelta(days=days), as_of - timedelta(days=1)
    f = distinct_rows(in_days(feed, first, last)).groupBy(event_date()).agg(*feed_measures())
    m = distinct_rows(in_days(messages, first, last)).groupBy(event_date()).agg(*messenger_measures())
    out = merge_feed_messenger(f, m, ["event_date"])
    return out.select("event_date", "feed_users", "views", "likes", "ctr", "messenger_users", "messages")


def daily_kpis_job(spark: SparkSession, base: str, as_of: date = AS_OF, days: int = KPI_DAYS) -> DataFrame:
    feed, messages = load_logs(spark, base)
    return daily_kpis(feed, messages, as_of, days)


def bucket_metrics(feed: DataFrame, messages: DataFrame, run_time: datetime) -> DataFrame:
    """Measures per closed 15-minute bucket from the start of yesterday up to ``run_time``.

    A bucket is closed when it ends at or before the run time, so rows are read up to
    the start of the bucket holding ``run_time``.
    """
    start = (run_time - timedelta(days=1)).date()
    end = floor_15(run_time)
    return bucket_measures(in_time(feed, start, end), in_time(messages, start, end))


def bucket_metrics_job(spark: SparkSession, base: str, run_time: datetime = RUN_TIME) -> DataFrame:
    feed, messages = load_logs(spark, base)
    return bucket_metrics(feed, messages, run_time)


def feed_daily(feed: DataFrame, first: date, last: date) -> DataFrame:
    """DAU, views, likes and ctr per date in ``[first, last]`` with feed rows."""
    d = distinct_rows(in_days(feed, first, last))
    out = d.groupBy(event_date()).agg(
        F.count_distinct("user_id").alias("dau"),
        F.count_if(is_view()).alias("views"), F.count_if(is_like()).alias("likes"))
    return out.withColumn("ctr", safe_ratio("likes", "views"))


def daily_feed_report(feed: DataFrame, as_of: date) -> DataFrame:
    """The seven days before ``as_of``; rows dated ``as_of`` or later are ignored."""
    return feed_daily(feed, as_of - timedelta(days=7), as_of - timedelta(days=1))


def feed_report_message(rows: DataFrame, as_of: date) -> DataFrame:
    """One outbox message for the day before ``as_of``."""
    y = rows.where(F.col("event_date") == F.lit(as_of - timedelta(days=1)))
    return y.select(
        F.lit("daily_feed").alias("kind"),
        F.format_string("Feed report for %s", F.col("event_date").cast("string")).alias("subject"),
        F.format_string("DAU %d, views %d, likes %d, CTR %s", "dau", "views", "likes",
                        F.coalesce(F.format_number("ctr", 3), F.lit("n/a"))).alias("text"))


def daily_feed_report_job(spark: SparkSession, base: str, as_of: date = AS_OF) -> DataFrame:
    """Seven-day feed table; writes it as the chart table and the summary message."""
    feed, _ = load_logs(spark, base)
    rows = daily_feed_report(feed, as_of)
    sinks.write_table(rows, table_path(spark, f"feed_report_chart/as_of={as_of}"))
    chart = spark.read.parquet(table_path(spark, f"feed_report_chart/as_of={as_of}"))
    sinks.write_outbox(spark, feed_report_message(chart, as_of), table_path(spark, "outbox"),
                       f"daily_feed_report {as_of}")
    return chart.select("event_date", "dau", "views", "likes", "ctr")


KPI_METRICS = ["feed_users", "views", "likes", "ctr", "messenger_users", "messages"]


def kpis_on_dates(feed: DataFrame, messages: DataFrame, dates: list[date]) -> DataFrame:
    """KPIs of the given dates only; the scan reads just those days."""
    def pick(df):
        cond = F.lit(False)
        for d in dates:
            cond = cond | ((F.col("time") >= ts_literal(d)) & (F.col("time") < ts_literal(d + timedelta(days=1))))
        return df.where(cond)

    f = distinct_rows(pick(feed)).groupBy(event_date()).agg(*feed_measures())
    m = distinct_rows(pick(messages)).groupBy(event_date()).agg(*messenger_measures())
    return merge_feed_messenger(f, m, ["event_date"])


def period_comparison(feed: DataFrame, messages: DataFrame, as_of: date, base: str = "current") -> DataFrame:
    """Each KPI on ``as_of - 1`` against ``as_of - 7`` and ``as_of - 30``.

    change = round(100 * (now - then) / divisor, 1), half to even, where the divisor is
    the current value (``base='current'``, the report's convention) or the earlier one
    (``base='previous'``).
    """
    d1, d7, d30 = (as_of - timedelta(days=k) for k in (1, 7, 30))
    daily = kpis_on_dates(feed, messages, [d1, d7, d30])
    long = daily.select("event_date", F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in KPI_METRICS])))

    def at(d):
        return F.max(F.when(F.col("event_date") == F.lit(d), F.col("value")))

    wide = long.groupBy("metric").agg(at(d1).alias("v1"), at(d7).alias("v7"), at(d30).alias("v30"))
    # every metric gets a row even when no date has rows
    metrics = long.sparkSession.createDataFrame([(m,) for m in KPI_METRICS], "metric string")
    wide = metrics.join(wide, "metric", "left")
    is_count = F.col("metric") != F.lit("ctr")

    def filled(c):
        return F.when(is_count, F.coalesce(F.col(c), F.lit(0.0))).otherwise(F.col(c))

    wide = wide.select("metric", filled("v1").alias("value_1"), filled("v7").alias("value_7"),
                       filled("v30").alias("value_30"))

    def change(other):
        divisor = F.col("value_1") if base == "current" else F.col(other)
        ok = F.col("value_1").isNotNull() & (F.col("value_1") != 0) & F.col(other).isNotNull()
        return F.when(ok, F.bround(F.try_divide((F.col("value_1") - F.col(other)) * 100.0,
                                                F.when(divisor != 0, divisor)), 1))

    return wide.select("metric", "value_1", "value_7", "value_30",
                       change("value_7").alias("change_7"), change("value_30").alias("change_30"))


def period_comparison_job(spark: SparkSession, base: str, as_of: date = AS_OF) -> DataFrame:
    feed, messages = load_logs(spark, base)
    return period_comparison(feed, messages, as_of)


def first_seen(df: DataFrame, user: str = "user_id") -> DataFrame:
    """Earliest calendar date per user over the whole log (partial aggregation per task)."""
    return df.groupBy(F.col(user).alias("user_id")).agg(F.to_date(F.min("time")).alias("first_date"))


def user_days(df: DataFrame, first: date, last: date, user: str = "user_id") -> DataFrame:
    """Distinct (user, date) pairs with rows in ``[first, last]``."""
    return (in_days(df, first, last)
            .select(F.col(user).alias("user_id"), event_date()).distinct())


def core_audience(feed: DataFrame, as_of: date, days: int, tenure: int = TENURE_DAYS) -> DataFrame:
    """Per date: active users, core users first seen at least ``tenure`` days earlier, new users."""
    first, last = as_of - timedelta(days=days), as_of - timedelta(days=1)
    ud = user_days(feed, first, last).join(first_seen(feed), "user_id")
    return ud.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("active_users"),
        F.count_if(F.col("first_date") <= F.date_sub("event_date", tenure)).alias("core_users"),
        F.count_if(F.col("first_date") == F.col("event_date")).alias("new_users"))


def core_audience_job(spark: SparkSession, base: str, as_of: date = AS_OF, days: int = AUDIENCE_DAYS) -> DataFrame:
    feed, _ = load_logs(spark, base)
    return core_audience(feed, as_of, days)


def audience_overlap(feed: DataFrame, messages: DataFrame, as_of: date, days: int) -> DataFrame:
    """Per date: users only in the feed, only sending messages, or both."""
    first, last = as_of - timedelta(days=days), as_of - timedelta(days=1)
    f = in_days(feed, first, last).select("user_id", event_date(), F.lit(1).alias("in_feed"), F.lit(0).alias("in_msg"))
    m = in_days(messages, first, last).select("user_id", event_date(), F.lit(0).alias("in_feed"), F.lit(1).alias("in_msg"))
    per_user = (f.unionByName(m).groupBy("event_date", "user_id")
                .agg(F.max("in_feed").alias("f"), F.max("in_msg").alias("m")))
    return per_user.groupBy("event_date").agg(
        F.count_if((F.col("f") == 1) & (F.col("m") == 0)).alias("feed_only"),
        F.count_if((F.col("f") == 0) & (F.col("m") == 1)).alias("messenger_only"),
        F.count_if((F.col("f") == 1) & (F.col("m") == 1)).alias("both"))


def audience_overlap_job(spark: SparkSession, base: str, as_of: date = AS_OF, days: int = AUDIENCE_DAYS) -> DataFrame:
    feed, messages = load_logs(spark, base)
    return audience_overlap(feed, messages, as_of, days)


def cohort_retention(feed: DataFrame, messages: DataFrame, as_of: date, lookback: int = COHORT_LOOKBACK) -> DataFrame:
    """Active users per (product, start date, activity date) for cohorts of the lookback window.

    The start date comes from the whole log; only the window's days are then scanned
    for activity, and each user counts once per day.
    """
    first, last = as_of - timedelta(days=lookback), as_of - timedelta(days=1)
    parts = []
    for product, df in (("feed", feed), ("messenger", messages)):
        cohort = first_seen(df).where(F.col("first_date").between(F.lit(first), F.lit(last)))
        active = user_days(df, first, last).join(cohort, "user_id")
        active = active.where(F.col("event_date") >= F.col("first_date"))
        parts.append(active.groupBy(F.col("first_date").alias("start_date"), "event_date")
                     .agg(F.count(F.lit(1)).alias("active_users"))
                     .select(F.lit(product).alias("product"), "start_date", "event_date", "active_users"))
    return parts[0].unionByName(parts[1])


def cohort_retention_job(spark: SparkSession, base: str, as_of: date = COHORT_AS_OF,
                         lookback: int = COHORT_LOOKBACK) -> DataFrame:
    feed, messages = load_logs(spark, base)
    return cohort_retention(feed, messages, as_of, lookback)


def cohort_retention_curve(feed: DataFrame, messages: DataFrame, as_of: date,
                           lookback: int = COHORT_LOOKBACK) -> DataFrame:
    """Retention of each cohort n days after its start: active users over cohort size.

    Built on :func:`cohort_retention`; a cohort's size is its activity on its start
    date, when every member is active by definition of the start date.
    """
    act = cohort_retention(feed, messages, as_of, lookback)
    size = act.where(F.col("event_date") == F.col("start_date")).select(
        "product", "start_date", F.col("active_users").alias("cohort_size"))
    return act.join(size, ["product", "start_date"]).select(
        "product", "start_date", F.datediff("event_date", "start_date").alias("day_n"), "cohort_size",
        "active_users", safe_ratio("active_users", "cohort_size").alias("retention"))


def cohort_retention_curve_job(spark: SparkSession, base: str, as_of: date = COHORT_AS_OF,
                               lookback: int = COHORT_LOOKBACK) -> DataFrame:
    feed, messages = load_logs(spark, base)
    return cohort_retention_curve(feed, messages, as_of, lookback)


def post_reach(feed: DataFrame) -> DataFrame:
    """Per post: distinct users reached, views, likes and ctr (repeats dropped)."""
    d = distinct_rows(feed)
    out = d.groupBy("post_id").agg(
        F.count_distinct("user_id").alias("coverage"),
        F.count_if(is_view()).alias("views"), F.count_if(is_like()).alias("likes"))
    return out.withColumn("ctr", safe_ratio("likes", "views"))


def top_posts(feed: DataFrame, k: int = TOP_POSTS) -> DataFrame:
    """The ``k`` posts with most distinct users; ties by smaller post_id."""
    return post_reach(feed).orderBy(F.desc("coverage"), F.asc("post_id")).limit(k)


def top_posts_job(spark: SparkSession, base: str, k: int = TOP_POSTS) -> DataFrame:
    """Top posts; also exported as a CSV attachment ordered by coverage.

    The result is stored between the export and the return, so it is computed once and
    always from the current input.
    """
    feed, _ = load_logs(spark, base)
    top = stored(top_posts(feed, k), "top-posts")
    sinks.export_csv(top, table_path(spark, "top_posts_csv"), [F.desc("coverage"), F.asc("post_id")])
    return top


def message_flow(messages: DataFrame, day: date) -> DataFrame:
    """Per user on ``day``: messages and distinct peers, sent and received."""
    d = distinct_rows(in_days(messages, day, day))
    sent = d.groupBy("user_id").agg(F.count(F.lit(1)).alias("messages_sent"),
                                   F.count_distinct("receiver_id").alias("users_sent"))
    received = d.groupBy(F.col("receiver_id").alias("user_id")).agg(
        F.count(F.lit(1)).alias("messages_received"), F.count_distinct(F.col("user_id")).alias("users_received"))
    zero = F.lit(0).cast("long")
    return sent.join(received, "user_id", "full").select(
        "user_id", F.lit(day).alias("event_date"),
        *[F.coalesce(F.col(c), zero).alias(c) for c in
          ("messages_sent", "users_sent", "messages_received", "users_received")])


def message_flow_job(spark: SparkSession, base: str, day: date = AS_OF - timedelta(days=1)) -> DataFrame:
    _, messages = load_logs(spark, base)
    return message_flow(messages, day)


def hourly_feed_resample(feed: DataFrame) -> DataFrame:
    """Views and likes per hour on a dense grid from the first to the last hour.

    The grid is generated from the min and max hour (one row), so its size follows the
    time span, not the row count; hours without rows get 0.
    """
    d = distinct_rows(feed)
    counts = d.groupBy(floor_time("time", "1 hour").alias("ts")).agg(
        F.count_if(is_view()).alias("views"), F.count_if(is_like()).alias("likes"))
    span = counts.agg(F.min("ts").alias("lo"), F.max("ts").alias("hi"))
    grid = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("ts"))
    zero = F.lit(0).cast("long")
    return grid.join(counts, "ts", "left").select(
        "ts", F.coalesce("views", zero).alias("views"), F.coalesce("likes", zero).alias("likes"))


def hourly_feed_resample_job(spark: SparkSession, base: str) -> DataFrame:
    feed, _ = load_logs(spark, base)
    return hourly_feed_resample(feed)
