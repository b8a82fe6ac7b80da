"""Session helpers: a configured SparkSession and the shared folders jobs use."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_KEY = "spark.strata.output.dir"


def build_session(master: str | None = None, app_name: str = "strata",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Return a session with the settings every job here assumes.

    UTC session time zone, ANSI on, adaptive execution with skew-join handling and
    partition coalescing, and no web UI.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.ansi.enabled": "true",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs cut long lineage with ``DataFrame.checkpoint()`` into this folder and keep
    streaming checkpoints under it. The cluster sets it; where it is unset, a folder
    beside the output tables is used.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        # Unset (a local run): keep checkpoints beside the output tables, which are shared.
        path = f"{output_dir(spark)}/_checkpoints"
        spark.conf.set("spark.checkpoint.dir", path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder beside the checkpoints and read it back.

    Cuts lineage as a checkpoint does. Spark knows the size of a stored table, so it can
    choose by itself whether to broadcast it.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/{name}-{run_token()}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def output_dir(spark: SparkSession) -> str:
    """Shared folder for tables the jobs write: ``spark.strata.output.dir``, else the warehouse."""
    path = spark.conf.get(OUTPUT_DIR_KEY, None)
    if not path:
        path = spark.conf.get("spark.sql.warehouse.dir")
    if path.startswith("file:"):
        path = path[len("file:"):]
    return path.rstrip("/")


def table_path(spark: SparkSession, name: str) -> str:
    """Location of an output table called ``name`` under :func:`output_dir`."""
    return f"{output_dir(spark)}/{name}"


def run_token() -> str:
    """A fresh name part for folders made by one run."""
    return uuid.uuid4().hex[:12]


def source_tag(base: str) -> str:
    """Short stable tag for an input folder, so outputs of different inputs stay apart."""
    import hashlib

    place = base if "://" in base else os.path.abspath(base)
    return hashlib.sha1(place.encode()).hexdigest()[:10]
