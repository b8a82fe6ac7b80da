"""Interquartile anomaly alerts on 15-minute product metrics.

For each metric the buckets form a series (absent buckets are skipped, not zero).
At position i the raw band uses the n values before i: q25 and q75 by linear
interpolation, widened by a times the interquartile range on both sides; it is
undefined unless all n earlier values are present. The band of i is the mean of the
defined raw bands at i-2, i-1 and i, which uses only the past, so replaying history
gives the verdict the live job would have given at the end of each bucket.

Windows partition by metric over bucket rows, whose number follows the time span
(96 buckets a day), never the raw row count.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.plans.product.events import bucket_measures, load_logs
from strata.plans.product.kpis import RUN_TIME, bucket_metrics
from strata.sources import sinks
from strata.session import stored, table_path

ALERT_METRICS = ["feed_users", "views", "likes", "ctr", "messenger_users", "messages"]
BAND_N = 5
BAND_A = 4.0


def metric_series(buckets: DataFrame, metrics: list[str] = ALERT_METRICS) -> DataFrame:
    """Bucket rows to long form ``(metric, ts, value)``."""
    return buckets.select("ts", F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])))


def iqr_verdicts(series: DataFrame, n: int = BAND_N, a: float = BAND_A) -> DataFrame:
    """Band, alert flag and deviation for every ``(metric, ts)`` of a long series."""
    w = Window.partitionBy("metric").orderBy("ts")
    before = w.rowsBetween(-n, -1)
    full = F.count("value").over(before) == n
    q25 = F.percentile("value", 0.25).over(before)
    q75 = F.percentile("value", 0.75).over(before)
    banded = (series
              .withColumn("_low", F.when(full, q25 - F.lit(a) * (q75 - q25)))
              .withColumn("_up", F.when(full, q75 + F.lit(a) * (q75 - q25))))
    smooth = w.rowsBetween(-2, 0)
    banded = (banded.withColumn("low", F.avg("_low").over(smooth))
              .withColumn("up", F.avg("_up").over(smooth))
              .withColumn("_prev", F.lag("value", 1).over(w)))
    outside = (F.col("value") < F.col("low")) | (F.col("value") > F.col("up"))
    return banded.select(
        "metric", "ts", "value", "low", "up",
        F.coalesce(outside, F.lit(False)).alias("is_alert"),
        F.abs(F.lit(1.0) - F.try_divide(F.col("value"), F.when(F.col("_prev") != 0, F.col("_prev")))).alias("deviation"))


def anomaly_alert_run(feed: DataFrame, messages: DataFrame, run_time: datetime,
                      n: int = BAND_N, a: float = BAND_A) -> DataFrame:
    """Verdict per metric for the latest closed bucket at ``run_time``."""
    verdicts = iqr_verdicts(metric_series(bucket_metrics(feed, messages, run_time)), n, a)
    last = F.max("ts").over(Window.partitionBy("metric"))
    return verdicts.withColumn("_last", last).where(F.col("ts") == F.col("_last")).drop("_last")


def alert_messages(verdicts: DataFrame) -> DataFrame:
    """One outbox message per alerting metric, with value and deviation."""
    return verdicts.where("is_alert").select(
        F.lit("alert").alias("kind"),
        F.format_string("Alert: %s at %s", "metric", F.date_format("ts", "yyyy-MM-dd HH:mm")).alias("subject"),
        F.format_string("%s is %s, %s%% from the previous bucket (band %s .. %s)", "metric",
                        F.format_number("value", 3),
                        F.format_number(F.col("deviation") * 100.0, 1),
                        F.format_number("low", 3), F.format_number("up", 3)).alias("text"))


def anomaly_alert_run_job(spark: SparkSession, base: str, run_time: datetime = RUN_TIME) -> DataFrame:
    """Latest verdicts; alerting metrics are written to the outbox."""
    feed, messages = load_logs(spark, base)
    verdicts = stored(anomaly_alert_run(feed, messages, run_time), "alert-verdicts")
    sinks.write_outbox(spark, alert_messages(verdicts), table_path(spark, "outbox"),
                       f"alerts {run_time:%Y-%m-%d %H:%M}")
    return verdicts


def anomaly_alert_replay(feed: DataFrame, messages: DataFrame, n: int = BAND_N, a: float = BAND_A) -> DataFrame:
    """Causal verdicts for every bucket of the whole history."""
    return iqr_verdicts(metric_series(bucket_measures(feed, messages)), n, a)


def anomaly_alert_replay_job(spark: SparkSession, base: str) -> DataFrame:
    feed, messages = load_logs(spark, base)
    return anomaly_alert_replay(feed, messages)
