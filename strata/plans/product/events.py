"""Shared building blocks for the feed and messenger logs.

The logs arrive dirty: exact repeat rows, late rows stored in arrival order, and os
labels in several spellings. Every job filters the raw ``time`` column with literal
bounds first, so Parquet row groups outside the range are skipped, then drops exact
repeats on the narrowed rows.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import canonical_os, floor_time, safe_ratio
from strata.operators.clean import distinct_rows
from strata.sources.tables import read_table

FEED = "feed_actions"
MESSAGES = "message_actions"


def load_logs(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base, FEED), read_table(spark, base, MESSAGES)


def ts_literal(value: date | datetime) -> Column:
    """A date (at midnight) or datetime as a ``timestamp_ntz`` literal."""
    if not isinstance(value, datetime):
        value = datetime(value.year, value.month, value.day)
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def in_time(df: DataFrame, start: date | datetime | None, end: date | datetime | None,
            col: str = "time") -> DataFrame:
    """Rows with ``start <= col < end``; either bound may be open."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(col) >= ts_literal(start))
    if end is not None:
        cond = cond & (F.col(col) < ts_literal(end))
    return df.where(cond)


def in_days(df: DataFrame, first: date, last: date) -> DataFrame:
    """Rows whose calendar date of ``time`` lies in ``[first, last]``."""
    return in_time(df, first, last + timedelta(days=1))


def event_date() -> Column:
    return F.to_date("time").alias("event_date")


def is_view() -> Column:
    return F.col("action") == F.lit("view")


def is_like() -> Column:
    return F.col("action") == F.lit("like")


def feed_measures() -> list[Column]:
    return [F.count_distinct("user_id").alias("feed_users"),
            F.count_if(is_view()).alias("views"),
            F.count_if(is_like()).alias("likes")]


def messenger_measures() -> list[Column]:
    return [F.count_distinct("user_id").alias("messenger_users"),
            F.count(F.lit(1)).alias("messages")]


def merge_feed_messenger(feed_agg: DataFrame, msg_agg: DataFrame, keys: list[str]) -> DataFrame:
    """Full join of feed and messenger aggregates on ``keys``; absent measures become 0."""
    joined = feed_agg.join(msg_agg, keys, "full")
    zero = F.lit(0).cast("long")
    out = joined.select(
        *keys,
        *[F.coalesce(F.col(c), zero).alias(c) for c in ("feed_users", "views", "likes")],
        *[F.coalesce(F.col(c), zero).alias(c) for c in ("messenger_users", "messages")])
    return out.withColumn("ctr", safe_ratio("likes", "views"))


def bucket_measures(feed: DataFrame, messages: DataFrame, width: str = "15 minutes") -> DataFrame:
    """Feed and messenger measures per time bucket of the given rows (repeats dropped)."""
    f = (distinct_rows(feed).groupBy(floor_time("time", width).alias("ts"))
         .agg(*feed_measures()))
    m = (distinct_rows(messages).groupBy(floor_time("time", width).alias("ts"))
         .agg(*messenger_measures()))
    out = merge_feed_messenger(f, m, ["ts"])
    return out.select("ts", F.date_format("ts", "HH:mm").alias("hm"), "feed_users", "views",
                      "likes", "ctr", "messenger_users", "messages")


def floor_15(t: datetime) -> datetime:
    return t.replace(minute=t.minute - t.minute % 15, second=0, microsecond=0)


def with_os(df: DataFrame) -> DataFrame:
    return df.withColumn("os", canonical_os("os"))
