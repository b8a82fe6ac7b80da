"""Daily activity cube: per-user feed and messenger activity summed by os, gender and age.

One day is read from each log, every event becomes one row of a common long shape,
and a single aggregate keyed by user gives all measures and the user's attributes.
The per-user rows are then expanded once per dimension and summed, which yields the
three slices in one pass without a grand total.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.columns import canonical_os
from strata.operators.clean import distinct_rows
from strata.plans.product.events import load_logs, ts_literal
from strata.plans.product.kpis import AS_OF
from strata.sources import sinks
from strata.session import table_path

CUBE_DIMENSIONS = ("os", "gender", "age")
CUBE_MEASURES = ("views", "likes", "messages_received", "messages_sent", "users_received", "users_sent")
CUBE_DAY = AS_OF - timedelta(days=1)

CUBE_SCHEMA = T.StructType([
    T.StructField("event_date", T.DateType()),
    T.StructField("dimension", T.StringType()),
    T.StructField("dimension_value", T.StringType()),
    *[T.StructField(m, T.LongType()) for m in CUBE_MEASURES],
])


def user_activity(feed_day: DataFrame, messages_day: DataFrame) -> DataFrame:
    """Per (date, user) active in the given rows: measures and latest-row attributes.

    Attributes come from the user's latest feed or sent-message row (ties: smallest
    os, then gender, then age, nulls last); a user without one, or a null attribute,
    gets 'unknown'.
    """
    f = distinct_rows(feed_day)
    m = distinct_rows(messages_day)
    null_l, null_s, null_i = F.lit(None).cast("long"), F.lit(None).cast("string"), F.lit(None).cast("int")
    shape = ["event_date", "user_id", "kind", "action", "peer", "time", "os", "gender", "age"]
    f = f.withColumn("event_date", F.to_date("time"))
    m = m.withColumn("event_date", F.to_date("time"))
    events = (
        f.select("event_date", "user_id", F.lit("feed").alias("kind"), "action", null_l.alias("peer"), "time",
                 canonical_os("os").alias("os"), "gender", "age")
        .unionByName(m.select("event_date", "user_id", F.lit("sent").alias("kind"), null_s.alias("action"),
                              F.col("receiver_id").alias("peer"), "time", canonical_os("os").alias("os"),
                              "gender", "age"))
        .unionByName(m.select("event_date", F.col("receiver_id").alias("user_id"), F.lit("recv").alias("kind"),
                              null_s.alias("action"), F.col("user_id").alias("peer"),
                              F.lit(None).cast("timestamp_ntz").alias("time"), null_s.alias("os"),
                              null_s.alias("gender"), null_i.alias("age")))
        .select(*shape))
    # Smallest key = latest time, then smallest os, gender, age; nulls after values.
    order_key = F.struct(
        (-F.unix_micros(F.col("time").cast("timestamp"))).alias("t"),
        F.col("os").isNull().alias("os_null"), F.col("os").alias("os"),
        F.col("gender").isNull().alias("g_null"), F.col("gender").alias("gender"),
        F.col("age").isNull().alias("a_null"), F.col("age").alias("age"))
    kind = F.col("kind")
    per_user = events.groupBy("event_date", "user_id").agg(
        F.count_if((kind == "feed") & (F.col("action") == "view")).alias("views"),
        F.count_if((kind == "feed") & (F.col("action") == "like")).alias("likes"),
        F.count_if(kind == "recv").alias("messages_received"),
        F.count_if(kind == "sent").alias("messages_sent"),
        F.count_distinct(F.when(kind == "recv", F.col("peer"))).alias("users_received"),
        F.count_distinct(F.when(kind == "sent", F.col("peer"))).alias("users_sent"),
        F.min(F.when(kind != "recv", order_key)).alias("latest"))
    unknown = F.lit("unknown")
    return per_user.select(
        "event_date", "user_id", *CUBE_MEASURES,
        F.coalesce(F.col("latest.os"), unknown).alias("os"),
        F.coalesce(F.col("latest.gender"), unknown).alias("gender"),
        F.coalesce(F.col("latest.age").cast("string"), unknown).alias("age"))


def activity_cube_days(feed: DataFrame, messages: DataFrame, days: list[date]) -> DataFrame:
    """Cube rows of the given days: (event_date, dimension, dimension_value) and six sums."""
    def pick(df):
        cond = F.lit(False)
        for d in days:
            cond = cond | ((F.col("time") >= ts_literal(d)) & (F.col("time") < ts_literal(d + timedelta(days=1))))
        return df.where(cond)

    users = user_activity(pick(feed), pick(messages))
    slices = users.select(
        "event_date",
        F.inline(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("dimension_value"))
                           for d in CUBE_DIMENSIONS])),
        *CUBE_MEASURES)
    summed = slices.groupBy("event_date", "dimension", "dimension_value").agg(
        *[F.sum(m).cast("long").alias(m) for m in CUBE_MEASURES])
    return summed.select("event_date", "dimension", "dimension_value", *CUBE_MEASURES)


def activity_cube(feed: DataFrame, messages: DataFrame, day: date) -> DataFrame:
    """Cube rows of one day."""
    return activity_cube_days(feed, messages, [day])


def load_cube_day(spark: SparkSession, feed: DataFrame, messages: DataFrame, day: date, path: str) -> DataFrame:
    """Compute the cube of ``day`` and replace that partition of the cube table at ``path``."""
    sinks.replace_partition(activity_cube(feed, messages, day), path, "event_date", day.isoformat())
    return read_cube(spark, path).where(F.col("event_date") == F.lit(day))


def read_cube(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.schema(CUBE_SCHEMA).parquet(path)
    return df.select(*[f.name for f in CUBE_SCHEMA.fields])


def daily_activity_cube_job(spark: SparkSession, base: str, day: date = CUBE_DAY) -> DataFrame:
    feed, messages = load_logs(spark, base)
    from strata.session import source_tag

    return load_cube_day(spark, feed, messages, day, table_path(spark, f"activity_cube_{source_tag(base)}"))
