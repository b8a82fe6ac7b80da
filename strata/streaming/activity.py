"""Streaming product jobs: bucket metrics, anomaly alerts and the daily cube.

Both event logs are read as file streams from a landing folder. Every sink is written
per micro-batch with overwrite semantics keyed by the batch id or by date, so a batch
that Spark replays after a failure rewrites the same rows instead of adding more, and
the checkpoint makes a restarted query resume where it stopped.

* Bucket metrics: the two streams are unioned into one shape and cut into 15-minute
  buckets. Exact repeats are dropped by one streaming dedupe, and one row per
  (bucket, product, user) is kept by another, so counts and exact distinct users are
  plain sums per bucket. The watermark trails the latest bucket by the promised
  lateness (72 hours) plus a margin, which bounds all state. State holds a short digest
  of each row and lies in RocksDB, on disk and outside the heap. In update mode each
  batch emits the buckets it changed; the bucket table is the latest emitted
  version of every bucket.
* Alerts: after the bucket rows of a batch are stored, every closed bucket not yet
  judged is judged once against the few buckets before it, and alerting verdicts go to
  the outbox. A bucket is closed once the clock is past its end; those that closed after
  the last batch are judged when the stream has drained.
* Cube: every batch files its rows by event date. The dates it touches are recomputed in
  full from those files and only their partitions of the cube are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.columns import safe_ratio
from strata.plans.product.alerts import BAND_N, alert_messages, iqr_verdicts, metric_series
from strata.plans.product.cube import CUBE_SCHEMA, activity_cube_days
from strata.sources import sinks
from strata.sources.tables import SCHEMAS, read_stream
from strata.session import checkpoint_dir, source_tag, table_path

LATENESS = "72 hours"
WATERMARK_DELAY = "73 hours"
BUCKET = "15 minutes"

#: Buckets before a bucket that its smoothed band looks back on.
LOOK_BACK = BAND_N + 2
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

BUCKET_COLUMNS = ["ts", "hm", "feed_users", "views", "likes", "ctr", "messenger_users", "messages"]
VERDICT_SCHEMA = T.StructType([
    T.StructField("metric", T.StringType()), T.StructField("ts", T.TimestampNTZType()),
    T.StructField("value", T.DoubleType()), T.StructField("low", T.DoubleType()),
    T.StructField("up", T.DoubleType()), T.StructField("is_alert", T.BooleanType()),
    T.StructField("deviation", T.DoubleType()), T.StructField("batch_id", T.LongType()),
])
BUCKET_LOG_SCHEMA = T.StructType([
    T.StructField("ts", T.TimestampNTZType()), T.StructField("feed_users", T.LongType()),
    T.StructField("views", T.LongType()), T.StructField("likes", T.LongType()),
    T.StructField("messenger_users", T.LongType()), T.StructField("messages", T.LongType()),
    T.StructField("batch_id", T.LongType()),
])


def unified_events(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Both logs in one shape (all columns kept, so exact repeats stay detectable)."""
    null_l, null_s = F.lit(None).cast("long"), F.lit(None).cast("string")
    common = ["time", "age", "gender", "os", "source", "city", "country", "exp_group"]
    f = feed.select(F.lit("feed").alias("kind"), "user_id", "post_id", "action", null_l.alias("receiver_id"), *common)
    m = messages.select(F.lit("msg").alias("kind"), "user_id", null_l.alias("post_id"), null_s.alias("action"),
                        "receiver_id", *common)
    return f.unionByName(m)


def row_digest(columns: list[str]) -> list[Column]:
    """128 bits that stand for a whole row; which values are null counts too."""
    values = [*columns, *[F.col(c).isNull() for c in columns]]
    return [F.xxhash64(*values).alias("digest"), F.xxhash64(F.lit(1), *values).alias("digest2")]


def streaming_bucket_aggregate(events: DataFrame, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Per-bucket counts and exact distinct users, with bounded state.

    The watermark sits on the bucket start. One branch drops exact repeat rows and
    contributes the view, like and message counts; the other keeps one row per
    (bucket, product, user) and contributes the user counts. Both dedupes are keyed
    on the watermarked bucket, so their state expires, and the final aggregate is a
    plain sum per bucket: no bucket ever holds a set of its users in state, and no
    state entry holds an event row, only its digest.
    """
    e = (events.withColumn("bucket", F.window(F.col("time").cast("timestamp"), BUCKET).start)
         .withWatermark("bucket", delay))
    is_feed, is_msg = F.col("kind") == "feed", F.col("kind") == "msg"
    zero = F.lit(0).cast("long")
    rows = e.select("bucket", "kind", "action", *row_digest(events.columns)).dropDuplicates(["bucket", "digest", "digest2"])
    counts = rows.select(
        "bucket", zero.alias("feed_users"),
        (is_feed & (F.col("action") == "view")).cast("long").alias("views"),
        (is_feed & (F.col("action") == "like")).cast("long").alias("likes"),
        zero.alias("messenger_users"), is_msg.cast("long").alias("messages"))
    users = e.select("bucket", "kind", "user_id").dropDuplicates(["bucket", "kind", "user_id"]).select(
        "bucket", is_feed.cast("long").alias("feed_users"), zero.alias("views"), zero.alias("likes"),
        is_msg.cast("long").alias("messenger_users"), zero.alias("messages"))
    agg = counts.unionByName(users).groupBy("bucket").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("feed_users", "views", "likes", "messenger_users", "messages")])
    return agg.select(F.col("bucket").cast("timestamp_ntz").alias("ts"), "feed_users", "views", "likes",
                      "messenger_users", "messages")


def latest_buckets(log: DataFrame) -> DataFrame:
    """The latest emitted version of every bucket, with the derived columns."""
    latest = log.groupBy("ts").agg(F.max_by(F.struct("feed_users", "views", "likes", "messenger_users", "messages"),
                                            F.col("batch_id")).alias("r"))
    return latest.select(
        "ts", F.date_format("ts", "HH:mm").alias("hm"), F.col("r.feed_users").alias("feed_users"),
        F.col("r.views").alias("views"), F.col("r.likes").alias("likes"),
        safe_ratio(F.col("r.likes"), F.col("r.views")).alias("ctr"),
        F.col("r.messenger_users").alias("messenger_users"), F.col("r.messages").alias("messages"))


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Replace this batch's partition: a replayed batch rewrites instead of appending."""
    sinks.write_partitions(df.withColumn("batch_id", F.lit(batch_id).cast("long")), path, "batch_id")


def _read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        # nothing written yet
        return spark.createDataFrame([], schema)


class StreamPaths:
    """Where one streaming job keeps its checkpoint and tables."""

    def __init__(self, spark: SparkSession, name: str, landing: str):
        tag = source_tag(landing)
        self.checkpoint = f"{checkpoint_dir(spark)}/{name}_{tag}"
        self.buckets = table_path(spark, f"{name}_{tag}/buckets")
        self.verdicts = table_path(spark, f"{name}_{tag}/verdicts")
        self.outbox = table_path(spark, f"{name}_{tag}/outbox")
        self.arrivals = table_path(spark, f"{name}_{tag}/arrivals")
        self.cube = table_path(spark, f"{name}_{tag}/cube")


def _events_stream(spark: SparkSession, landing: str, max_files: int | None) -> DataFrame:
    return unified_events(read_stream(spark, landing, "feed_actions", max_files),
                          read_stream(spark, landing, "message_actions", max_files))


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started in here keep their state in RocksDB. One that restarts keeps the store it began with."""
    before = {key: spark.conf.get(key, None) for key in STATE_SETTINGS}
    for key, value in STATE_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def run_bucket_stream(spark: SparkSession, landing: str, paths: StreamPaths, max_files: int | None = None,
                      on_batch=None) -> None:
    """Process everything available in ``landing`` and stop (resumable from the checkpoint)."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, paths.buckets, batch_id)
        if on_batch is not None:
            on_batch(batch_id)

    agg = streaming_bucket_aggregate(_events_stream(spark, landing, max_files))
    with state_on_disk(spark):
        q = (agg.writeStream.outputMode("update").foreachBatch(handle)
             .option("checkpointLocation", paths.checkpoint).trigger(availableNow=True).start())
        q.awaitTermination()


def stream_bucket_metrics(spark: SparkSession, landing: str, max_files: int | None = None) -> DataFrame:
    paths = StreamPaths(spark, "stream_bucket_metrics", landing)
    run_bucket_stream(spark, landing, paths, max_files)
    return latest_buckets(_read_or_empty(spark, paths.buckets, BUCKET_LOG_SCHEMA)).select(*BUCKET_COLUMNS)


def stream_bucket_metrics_job(spark: SparkSession, base: str) -> DataFrame:
    return stream_bucket_metrics(spark, base)


def judge_new_buckets(spark: SparkSession, paths: StreamPaths, batch_id: int, now: datetime) -> None:
    """Judge every closed bucket not judged by another batch; store alerts and verdicts.

    Only buckets from the first waiting one on are judged, with the few before it that their
    bands look back on. Verdicts are stored last: a bucket counts as judged only once its alerts are out.
    """
    buckets = latest_buckets(_read_or_empty(spark, paths.buckets, BUCKET_LOG_SCHEMA))
    judged = _read_or_empty(spark, paths.verdicts, VERDICT_SCHEMA).where(F.col("batch_id") != batch_id)
    now_lit = F.lit(now.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    closed = F.col("ts") + F.expr(f"INTERVAL {BUCKET}") <= now_lit
    waiting = buckets.where(closed).join(judged, "ts", "left_anti").agg(F.min("ts")).first()[0]
    if waiting is None:
        return
    before = buckets.where(F.col("ts") < F.lit(waiting)).orderBy(F.col("ts").desc()).select("ts").limit(LOOK_BACK).collect()
    since = min((row["ts"] for row in before), default=waiting)
    verdicts = iqr_verdicts(metric_series(buckets.where(F.col("ts") >= F.lit(since))))
    fresh = (verdicts.where(closed & (F.col("ts") >= F.lit(waiting)))
             .join(judged.select("metric", "ts"), ["metric", "ts"], "left_anti"))
    fresh = fresh.checkpoint()
    _write_batch(alert_messages(fresh), paths.outbox, batch_id)
    _write_batch(fresh, paths.verdicts, batch_id)


def judge_waiting_buckets(spark: SparkSession, paths: StreamPaths, now: datetime) -> None:
    """Judge buckets that closed after the last batch, so that none waits for new events.

    Such verdicts get batch numbers below zero, which no batch of the stream uses.
    """
    lowest = _read_or_empty(spark, paths.verdicts, VERDICT_SCHEMA).agg(F.min("batch_id")).first()[0]
    judge_new_buckets(spark, paths, min(lowest or 0, 0) - 1, now)


def stream_anomaly_alerts(spark: SparkSession, landing: str, max_files: int | None = None,
                          now: datetime | None = None) -> DataFrame:
    """Verdict rows, one per (metric, bucket) judged so far."""
    paths = StreamPaths(spark, "stream_anomaly_alerts", landing)
    checkpoint_dir(spark)

    def clock() -> datetime:
        return now or datetime.now(timezone.utc).replace(tzinfo=None)

    run_bucket_stream(spark, landing, paths, max_files,
                      on_batch=lambda batch_id: judge_new_buckets(spark, paths, batch_id, clock()))
    judge_waiting_buckets(spark, paths, clock())
    v = _read_or_empty(spark, paths.verdicts, VERDICT_SCHEMA)
    return v.select("metric", "ts", "value", "low", "up", "is_alert", "deviation")


def stream_anomaly_alerts_job(spark: SparkSession, base: str) -> DataFrame:
    return stream_anomaly_alerts(spark, base)


def stream_daily_cube(spark: SparkSession, landing: str, max_files: int | None = None) -> DataFrame:
    """Keep the cube table current: each batch recomputes the dates it touches."""
    paths = StreamPaths(spark, "stream_daily_cube", landing)
    events = _events_stream(spark, landing, max_files)
    filed = events.schema.add("event_date", "date").add("batch_id", "long")

    def handle(batch: DataFrame, batch_id: int) -> None:
        dated = batch.withColumn("event_date", F.to_date("time")).withColumn("batch_id", F.lit(batch_id).cast("long"))
        sinks.write_partitions(dated.hint("rebalance", "event_date"), paths.arrivals, ["event_date", "batch_id"])
        arrivals = _read_or_empty(spark, paths.arrivals, filed)
        # the set of dates in one batch is bounded by the calendar, so it is collected
        days = sorted(r[0] for r in arrivals.where(F.col("batch_id") == batch_id).select("event_date").distinct().collect())
        if not days:
            return
        touched = arrivals.where(F.col("event_date").isin(days))
        feed, messages = (touched.where(F.col("kind") == kind).select(*SCHEMAS[name].names)
                          for kind, name in (("feed", "feed_actions"), ("msg", "message_actions")))
        sinks.write_partitions(activity_cube_days(feed, messages, days), paths.cube, "event_date")

    q = (events.writeStream.foreachBatch(handle).option("checkpointLocation", paths.checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    cube = _read_or_empty(spark, paths.cube, CUBE_SCHEMA)
    return cube.select(*[f.name for f in CUBE_SCHEMA.fields])


def stream_daily_cube_job(spark: SparkSession, base: str) -> DataFrame:
    return stream_daily_cube(spark, base)

