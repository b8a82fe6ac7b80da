"""Positions and running sums over any number of rows, without one task per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import checkpoint_dir


def running_totals(df: DataFrame, by: Sequence[Column | str], order: Sequence[Column | str],
                   sums: dict[str, Column]) -> DataFrame:
    """Add cumulative sums within each group, and the group's total, as ``<name>`` and ``<name>_total``.

    ``order`` sorts ascending; where it leaves ties, their order is arbitrary. A sum of ones
    gives positions from 1. Null is a group like any other.

    The rows are range-partitioned by group and order and written once to the checkpoint
    folder, so that every later step sees the same ranges. One row per group and range carries
    the sum before it, and windows run within a range. A group of any size thus spreads over
    as many tasks as it needs. ``df`` is read twice, first to sample the ranges: pass stored
    rows if they are dear to compute.
    """
    checkpoint_dir(df.sparkSession)
    names = list(sums)
    measures = [sums[name].alias(f"s{i}") for i, name in enumerate(names)]
    ranged = (df.select(F.struct("*").alias("row"), F.struct(*(by or [F.lit(0)])).alias("key"),
                        F.struct(*order).alias("place"), *measures)
              .repartitionByRange("key", "place").withColumn("part", F.spark_partition_id()).checkpoint())
    before = Window.partitionBy("key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("key")
    parts = (ranged.groupBy("key", "part").agg(*[F.sum(f"s{i}").alias(f"s{i}") for i in range(len(names))])
             .select("key", "part", *[F.coalesce(F.sum(f"s{i}").over(before), F.lit(0)).alias(f"b{i}")
                                      for i in range(len(names))],
                     *[F.sum(f"s{i}").over(whole).alias(f"t{i}") for i in range(len(names))]))
    within = (Window.partitionBy("key", "part").orderBy("place")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = ranged.select("row", "key", "part", *[F.sum(f"s{i}").over(within).alias(f"r{i}")
                                                    for i in range(len(names))])
    return running.join(parts, ["key", "part"]).select(
        "row.*", *[(F.col(f"r{i}") + F.col(f"b{i}")).alias(name) for i, name in enumerate(names)],
        *[F.col(f"t{i}").alias(f"{name}_total") for i, name in enumerate(names)])


def forward_filled(df: DataFrame, by: Sequence[str], order: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Replace each null by the last earlier value of its column within the group; leading nulls stay.

    Rows are range-partitioned by group and order and written once. One row per group and
    range carries the last values before it, so a long series spreads over many tasks.
    """
    checkpoint_dir(df.sparkSession)
    last = {c: f"_last{i}" for i, c in enumerate(columns)}
    ranged = (df.withColumn("_key", F.struct(*by)).withColumn("_place", F.struct(*order))
              .repartitionByRange("_key", "_place").withColumn("_part", F.spark_partition_id()).checkpoint())
    ends = ranged.groupBy("_key", "_part").agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), F.col("_place"))).alias(name) for c, name in last.items()])
    before = Window.partitionBy("_key").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select("_key", "_part", *[F.last(name, True).over(before).alias(name) for name in last.values()])
    within = (Window.partitionBy("_key", "_part").orderBy("_place")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    filled = ranged.select("*", *[F.last(c, True).over(within).alias(f"_own{name}") for c, name in last.items()])
    return filled.join(carried, ["_key", "_part"]).select(
        *[F.coalesce(f"_own{last[c]}", last[c]).alias(c) if c in last else F.col(c) for c in df.columns])


def with_previous(df: DataFrame, order: str, columns: Sequence[str]) -> DataFrame:
    """Add every column's value on the row before, as ``previous_<name>``; null on the first row.

    All rows form one series in ascending ``order``. It is cut into ranges, which are written once. One row per
    range carries the last values into the next, so no task sees more than its range.
    """
    checkpoint_dir(df.sparkSession)
    before = {c: f"previous_{c}" for c in columns}
    ranged = df.repartitionByRange(order).withColumn("_part", F.spark_partition_id()).checkpoint()
    ends = ranged.groupBy("_part").agg(F.max_by(F.struct(*columns), order).alias("_last"))
    carried = ends.select("_part", F.lag("_last").over(Window.orderBy("_part")).alias("_carried"))
    within = Window.partitionBy("_part").orderBy(order)
    own = ranged.select("*", F.row_number().over(within).alias("_row"), *[F.lag(c).over(within).alias(n) for c, n in before.items()])
    return own.join(carried, "_part").select(*df.columns, *[
        F.when(F.col("_row") == 1, F.col(f"_carried.{c}")).otherwise(F.col(n)).alias(n) for c, n in before.items()])
