"""Streaming jobs: one pass equals the batch result; incremental arrival and restarts
neither lose nor double-count rows."""

import os
import tempfile
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from strata.plans.product import alerts, cube
from strata.plans.product.events import bucket_measures
from strata.streaming import activity
from tests.oracle import _close


def rows(df, cols=None):
    pdf = df.toPandas()
    cols = cols or list(pdf.columns)
    return sorted(tuple(None if (isinstance(v, float) and v != v) else v for v in r)
                  for r in pdf[cols].itertuples(index=False, name=None))


def same(a, b):
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert all(_close(p, q) for p, q in zip(x, y)), (x, y)


@pytest.fixture
def landing(sf001):
    """A landing folder holding the sf0.01 logs split into three arrival-ordered files each."""
    folder = tempfile.mkdtemp(prefix="landing-")
    parts = {}
    for name in ("feed_actions", "message_actions"):
        table = pq.read_table(os.path.join(sf001, f"{name}.parquet"))
        n = table.num_rows
        cuts = [0, n // 3, 2 * n // 3, n]
        parts[name] = [table.slice(cuts[i], cuts[i + 1] - cuts[i]) for i in range(3)]
    return folder, parts


def land(folder, parts, i):
    sub = os.path.join(folder, f"arrival={i}")
    os.makedirs(sub, exist_ok=True)
    for name, pieces in parts.items():
        pq.write_table(pieces[i], os.path.join(sub, f"{name}_{i}.parquet"))


def test_bucket_stream_incremental_with_restarts_equals_batch(spark, sf001, landing):
    folder, parts = landing
    for i in range(3):
        land(folder, parts, i)
        out = activity.stream_bucket_metrics(spark, folder)
    # a rerun with nothing new changes nothing
    again = activity.stream_bucket_metrics(spark, folder)
    feed = spark.read.parquet(f"{sf001}/feed_actions.parquet")
    msgs = spark.read.parquet(f"{sf001}/message_actions.parquet")
    want = rows(bucket_measures(feed, msgs))
    got = rows(out)
    assert len({r[0] for r in got}) == len(got)
    same(got, want)
    same(rows(again), want)


def test_state_holds_digests_and_not_event_rows(spark, landing):
    folder, parts = landing
    land(folder, parts, 0)
    activity.stream_bucket_metrics(spark, folder)
    checkpoint = activity.StreamPaths(spark, "stream_bucket_metrics", folder).checkpoint
    operators = spark.read.format("state-metadata").load(checkpoint).where(F.col("operatorName") == "dedupe").collect()
    keys = set()
    for operator in operators:
        state = spark.read.format("statestore").option("operatorId", operator["operatorId"]).load(checkpoint)
        keys.add(tuple(sorted(state.schema["key"].dataType.names)))
    assert keys == {("bucket", "digest", "digest2"), ("bucket", "kind", "user_id")}


def test_digests_tell_nulls_apart(spark):
    rows = spark.createDataFrame([(None, "a"), ("a", None), ("a", "a"), (None, None)], "x string, y string")
    assert rows.select(*activity.row_digest(["x", "y"])).distinct().count() == 4


def test_alert_stream_one_pass_equals_replay(spark, sf001, landing):
    folder, parts = landing
    for i in range(3):
        land(folder, parts, i)
    got = rows(activity.stream_anomaly_alerts(spark, folder, now=datetime(2030, 1, 1)))
    feed = spark.read.parquet(f"{sf001}/feed_actions.parquet")
    msgs = spark.read.parquet(f"{sf001}/message_actions.parquet")
    want = rows(alerts.anomaly_alert_replay(feed, msgs))
    same(got, want)


def test_alert_stream_restart_judges_each_bucket_once(spark, landing):
    folder, parts = landing
    for i in range(3):
        land(folder, parts, i)
        out = activity.stream_anomaly_alerts(spark, folder, max_files=1, now=datetime(2030, 1, 1))
    keys = out.select("metric", "ts")
    assert keys.count() == keys.distinct().count()
    assert keys.count() > 0


def test_buckets_closed_during_silence_are_judged_without_new_rows(spark, landing):
    folder, parts = landing
    land(folder, parts, 0)
    assert activity.stream_anomaly_alerts(spark, folder, now=datetime(2000, 1, 1)).count() == 0
    later = activity.stream_anomaly_alerts(spark, folder, now=datetime(2030, 1, 1)).select("metric", "ts")
    judged = later.count()
    assert judged > 0
    again = activity.stream_anomaly_alerts(spark, folder, now=datetime(2031, 1, 1)).select("metric", "ts")
    assert again.count() == again.distinct().count() == judged


def test_cube_stream_equals_batch_per_date_and_replay_is_stable(spark, sf001, landing):
    folder, parts = landing
    for i in range(3):
        land(folder, parts, i)
        got = activity.stream_daily_cube(spark, folder, max_files=1)
    feed = spark.read.parquet(f"{sf001}/feed_actions.parquet")
    msgs = spark.read.parquet(f"{sf001}/message_actions.parquet")
    days = sorted(r[0] for r in feed.select(F.to_date("time")).union(msgs.select(F.to_date("time")))
                  .distinct().collect())
    want = rows(cube.activity_cube_days(feed, msgs, days))
    same(rows(got), want)
    same(rows(activity.stream_daily_cube(spark, folder)), want)
