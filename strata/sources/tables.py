"""Table access by name under a base folder, with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Declared schemas of the raw tables the jobs read. Parquet carries its own schema;
# these are used for streaming reads and delimited exports, which need one up front.
SCHEMAS: dict[str, T.StructType] = {
    "feed_actions": T.StructType([
        T.StructField("user_id", T.LongType()), T.StructField("post_id", T.LongType()),
        T.StructField("action", T.StringType()), T.StructField("time", T.TimestampNTZType()),
        T.StructField("age", T.IntegerType()), T.StructField("gender", T.StringType()),
        T.StructField("os", T.StringType()), T.StructField("source", T.StringType()),
        T.StructField("city", T.StringType()), T.StructField("country", T.StringType()),
        T.StructField("exp_group", T.IntegerType()),
    ]),
    "message_actions": T.StructType([
        T.StructField("user_id", T.LongType()), T.StructField("receiver_id", T.LongType()),
        T.StructField("time", T.TimestampNTZType()), T.StructField("age", T.IntegerType()),
        T.StructField("gender", T.StringType()), T.StructField("os", T.StringType()),
        T.StructField("source", T.StringType()), T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()), T.StructField("exp_group", T.IntegerType()),
    ]),
    "calls": T.StructType([
        T.StructField("id", T.StringType()), T.StructField("user_id", T.LongType()),
        T.StructField("call_date", T.DateType()), T.StructField("duration", T.DoubleType()),
    ]),
    "messages": T.StructType([
        T.StructField("id", T.StringType()), T.StructField("user_id", T.LongType()),
        T.StructField("message_date", T.DateType()),
    ]),
    "sessions": T.StructType([
        T.StructField("unnamed_0", T.LongType()), T.StructField("id", T.StringType()),
        T.StructField("mb_used", T.DoubleType()), T.StructField("session_date", T.DateType()),
        T.StructField("user_id", T.LongType()),
    ]),
    "account_holders": T.StructType([
        T.StructField("customer_id", T.LongType()), T.StructField("customer_type", T.StringType()),
        T.StructField("current_address_country", T.StringType()),
        T.StructField("customer_since_date", T.DateType()),
    ]),
    "transfers": T.StructType([
        T.StructField("transaction_id", T.LongType()), T.StructField("customer_id", T.LongType()),
        T.StructField("amount_gbp", T.DoubleType()), T.StructField("currency_route", T.StringType()),
        T.StructField("transaction_date", T.DateType()),
    ]),
}


def table_file(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Scan one raw table; Catalyst pushes later filters and projections into the scan."""
    return spark.read.parquet(table_file(base, name))


def read_stream(spark: SparkSession, base: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream the files of one table from a landing folder.

    The folder ``base`` may hold ``<name>.parquet`` files, or sub-folders of them as
    new files land; each file is read once.
    """
    reader = (spark.readStream.schema(SCHEMAS[name])
              .option("pathGlobFilter", f"{name}*.parquet")
              .option("recursiveFileLookup", "true"))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(base)
