"""Writing results: date-partitioned tables, CSV attachments and the message outbox."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

OUTBOX_SCHEMA = T.StructType([
    T.StructField("created_for", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("subject", T.StringType()),
    T.StructField("text", T.StringType()),
])


def write_partitions(df: DataFrame, path: str, partition_col: str | list[str]) -> None:
    """Create the table if absent and replace only the partitions present in ``df``.

    Dynamic partition overwrite makes a rerun for the same day leave exactly one copy,
    and leaves all other days untouched.
    """
    (df.write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(partition_col)
       .parquet(path))


def replace_partition(df: DataFrame, path: str, partition_col: str, value: str) -> None:
    """Replace one partition of a table, also by no rows, and leave the others untouched."""
    names = df.sparkSession._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
    folder = names.getPartitionPathString(partition_col, value)
    df.drop(partition_col).write.mode("overwrite").parquet(f"{path}/{folder}")


def write_table(df: DataFrame, path: str) -> None:
    """Replace a whole table."""
    df.write.mode("overwrite").parquet(path)


def append_table(df: DataFrame, path: str) -> None:
    df.write.mode("append").parquet(path)


def export_csv(df: DataFrame, path: str, order: list | None = None) -> None:
    """Write one CSV file with a header, rows in ``order``.

    Only for bounded report results (a top-k table): the rows are gathered into a
    single file so they can travel as an attachment.
    """
    out = df.orderBy(*order) if order else df
    out.coalesce(1).write.mode("overwrite").option("header", True).csv(path)


def write_outbox(spark: SparkSession, messages: DataFrame, path: str, created_for: str) -> None:
    """Replace the outbox messages of one run (``created_for``) and keep the others.

    The outbox is partitioned by run, so a rerun replaces its own messages instead of
    sending them twice.
    """
    out = messages.select(F.lit(created_for).alias("created_for"), "kind", "subject", "text")
    replace_partition(out, path, "created_for", created_for)


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)
