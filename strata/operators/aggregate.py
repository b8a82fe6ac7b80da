"""Aggregations: shares, segment rates, histograms, quantiles, top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.columns import safe_ratio
from strata.operators.ordered import running_totals


def with_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Attach a one-row totals frame to every row of ``df``.

    ``totals`` must be a global aggregate (one row), so broadcasting it is bounded;
    the join needs no shuffle of ``df``.
    """
    return df.join(F.broadcast(totals), how="inner")


def value_counts(df: DataFrame, value: Column | str, name: str = "value",
                 count_name: str = "rows", share_name: str = "share") -> DataFrame:
    """Frequency and share of each non-null value; the share is over non-null rows."""
    v = F.col(value) if isinstance(value, str) else value
    counted = (df.select(v.alias(name)).where(F.col(name).isNotNull())
               .groupBy(name).agg(F.count(F.lit(1)).alias(count_name)))
    total = counted.agg(F.sum(count_name).alias("_total"))
    return (with_totals(counted, total)
            .withColumn(share_name, safe_ratio(count_name, "_total")).drop("_total"))


def rate_by_segments(df: DataFrame, flag: str, segments: dict[str, Column]) -> DataFrame:
    """Rows, positives and rate per segment value, with shares of all positives and rows.

    ``segments`` maps a dimension name to the column giving its value. All dimensions
    come from one pass: the rows are expanded once per dimension and grouped on
    ``(dimension, value)``.
    """
    dims = F.array(*[F.struct(F.lit(name).alias("dimension"), c.cast("string").alias("value"))
                     for name, c in segments.items()])
    expanded = df.select(F.inline(dims), F.col(flag).cast("long").alias("_flag"))
    grouped = expanded.groupBy("dimension", "value").agg(
        F.count(F.lit(1)).alias("users"), F.sum("_flag").alias("positives"))
    totals = df.agg(F.count(F.lit(1)).alias("_n"), F.sum(F.col(flag).cast("long")).alias("_pos"))
    return (with_totals(grouped, totals)
            .withColumn("rate", safe_ratio("positives", "users"))
            .withColumn("share_of_positives", safe_ratio("positives", F.when(F.col("_pos") > 0, F.col("_pos"))))
            .withColumn("share_of_rows", safe_ratio("users", "_n"))
            .drop("_n", "_pos"))


def equal_width_histogram(df: DataFrame, value: str, by: Sequence[str], bins: int) -> DataFrame:
    """Equal-width counts per group from the group's min to max; the last bin is closed.

    Edges come from a grouped min/max (one row per group); every bin of a group is
    present, empty ones with count 0. When min = max all values land in bin 1.
    """
    by = list(by)
    bounds = df.groupBy(*by).agg(F.min(value).alias("_lo"), F.max(value).alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    near = F.floor((F.col(value) - F.col("_lo")) / F.when(width > 0, width)) + 1
    # the division may miss an edge by rounding: compare with the edges as they are reported
    raw_bin = (F.when(F.col(value) < F.col("_lo") + (near - 1) * width, near - 1)
               .when(F.col(value) >= F.col("_lo") + near * width, near + 1).otherwise(near))
    binned = (df.join(bounds, by)
              .withColumn("bin", F.least(F.coalesce(raw_bin, F.lit(1)), F.lit(bins)).cast("int"))
              .groupBy(*by, "bin").agg(F.count(F.lit(1)).alias("count")))
    grid = bounds.select(*by, "_lo", "_hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    grid = grid.select(
        *by, "bin",
        (F.col("_lo") + (F.col("bin") - 1) * width).cast("double").alias("lo"),
        F.when(F.col("bin") == bins, F.col("_hi"))
         .otherwise(F.col("_lo") + F.col("bin") * width).cast("double").alias("hi"))
    return (grid.join(binned, by + ["bin"], "left")
            .withColumn("count", F.coalesce(F.col("count"), F.lit(0).cast("long"))))


def quantiles_from_counts(counts: DataFrame, by: Sequence[str], value: str, weight: str,
                          probs: dict[str, float]) -> DataFrame:
    """Exact linearly interpolated quantiles from ``(group, value, weight)`` counts.

    For measures with few distinct values (counts per user and day, months, days)
    this is exact and scales with the number of distinct values, not rows: the
    rows never gather in one task. Position ``h = (n - 1) p`` over the sorted values;
    the result interpolates between the values at ``floor(h)`` and ``ceil(h)``.
    """
    by = list(by)
    cum = (running_totals(counts.select(*by, value, weight), by, [value], {"_hi_pos": F.col(weight)})
           .withColumn("_lo_pos", F.col("_hi_pos") - F.col(weight))
           .withColumnRenamed("_hi_pos_total", "_n"))
    aggs = []
    for name, p in probs.items():
        h = (F.col("_n") - 1) * F.lit(float(p))
        lo_i, hi_i = F.floor(h), F.ceil(h)
        # value whose 0-based position range [_lo_pos, _hi_pos) holds index i
        at_lo = F.min(F.when((F.col("_lo_pos") <= lo_i) & (lo_i < F.col("_hi_pos")), F.col(value)))
        at_hi = F.min(F.when((F.col("_lo_pos") <= hi_i) & (hi_i < F.col("_hi_pos")), F.col(value)))
        frac = F.max(h - lo_i)
        aggs.append((at_lo.cast("double") + (at_hi.cast("double") - at_lo.cast("double")) * frac).alias(name))
    return cum.groupBy(*by).agg(*aggs)


def top_k_per_group(df: DataFrame, by: Sequence[str], order: Sequence[Column], k: int,
                    rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered from 1.

    Spark plans the rank filter as a window group limit, so each task keeps at most
    ``k`` rows per group before the final sort.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= k)


def running_sums_desc(df: DataFrame, order: str, cols: Sequence[str], parts: int) -> DataFrame:
    """Cumulative sums of ``cols`` over rows in descending ``order`` (one row per distinct
    ``order`` value expected), as ``cum_<col>``.

    The rows are range-partitioned on ``order``; each partition's totals (one row per
    partition) give its starting offsets, and a window within the partition adds the
    rest. No task ever holds more than one range, unlike an unpartitioned window.
    """
    cols = list(cols)
    ranged = df.repartitionByRange(parts, F.col(order).desc()).withColumn("_pid", F.spark_partition_id())
    totals = ranged.groupBy("_pid").agg(*[F.sum(c).alias(f"_t_{c}") for c in cols])
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}")
                                      for c in cols])
    within = Window.partitionBy("_pid").orderBy(F.col(order).desc()).rowsBetween(Window.unboundedPreceding,
                                                                                 Window.currentRow)
    j = ranged.join(F.broadcast(offsets), "_pid")
    return j.select(*df.columns, *[(F.col(f"_o_{c}") + F.sum(c).over(within)).alias(f"cum_{c}") for c in cols])
