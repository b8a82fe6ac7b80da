"""Seeded splits and rebalancing, fixed by the seed and the key alone.

Randomness is a 64-bit hash of (seed, key), so an assignment never depends on
partitioning, file order or the number of tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.columns import safe_ratio

_TWO_63 = float(2 ** 63)


def unit_hash(seed: int, *keys: str | Column) -> Column:
    """A uniform number in [0, 1) from a seeded hash of the key columns."""
    h = F.xxhash64(F.lit(seed), *[F.col(k) if isinstance(k, str) else k for k in keys])
    return (h.bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)).cast("double") / F.lit(_TWO_63))


def split_by_hash(df: DataFrame, key: str, weights: dict[str, float], seed: int, name: str = "split") -> DataFrame:
    """Assign each row to a named part with probability given by ``weights``."""
    total = sum(weights.values())
    u = unit_hash(seed, key)
    edge, out = 0.0, None
    for label, w in weights.items():
        edge += w / total
        cond = u < F.lit(edge)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return df.withColumn(name, out.otherwise(F.lit(list(weights)[-1])))


def exact_share_split(df: DataFrame, key: str, by: Sequence[str], fraction: float, seed: int,
                      first: str = "train", second: str = "test", name: str = "split") -> DataFrame:
    """Put exactly ``floor(fraction * n)`` rows of each group in ``first``, chosen by seeded hash.

    The k-th smallest hash per group is found without sorting a group in one task:
    rows are counted per (group, hash bucket) over 65,536 buckets, cumulative counts
    locate the bucket holding the cut, and only that bucket's rows are ranked.
    """
    by = list(by)
    h = F.xxhash64(F.lit(seed), F.col(key))
    rows = df.withColumn("_h", h).withColumn("_b", F.shiftright("_h", 48))
    counts = rows.groupBy(*by, "_b").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = (counts.withColumn("_after", F.sum("_n").over(w))
              .withColumn("_before", F.col("_after") - F.col("_n"))
              .withColumn("_k", F.floor(F.sum("_n").over(Window.partitionBy(*by)) * F.lit(float(fraction)))))
    j = rows.join(counts.select(*by, "_b", "_before", "_after", "_k"), by + ["_b"])
    cut = (F.col("_before") < F.col("_k")) & (F.col("_k") < F.col("_after"))
    # only the rows of the one bucket holding the cut need ranking
    at_cut = j.where(cut).withColumn("_r", F.row_number().over(Window.partitionBy(*by, "_b").orderBy("_h", key)))
    rest = j.where(~cut).withColumn("_r", F.lit(None).cast("int"))
    ranked = at_cut.unionByName(rest)
    in_first = (F.col("_after") <= F.col("_k")) | (F.col("_r").isNotNull() & (F.col("_before") + F.col("_r") <= F.col("_k")))
    return ranked.withColumn(name, F.when(in_first, F.lit(first)).otherwise(F.lit(second))).drop(
        "_h", "_b", "_before", "_after", "_k", "_r")


def upsample(df: DataFrame, label: str, repeat: int, positive=1, copy_name: str = "copy") -> DataFrame:
    """Each positive row appears ``repeat`` times, others once, numbered from 1."""
    n = F.when(F.col(label) == F.lit(positive), F.lit(repeat)).otherwise(F.lit(1))
    return df.withColumn(copy_name, F.explode(F.sequence(F.lit(1), n)))


def downsample(df: DataFrame, key: str, label: str, fraction: float, seed: int, positive=1) -> DataFrame:
    """All positive rows, and each other row kept with probability ``fraction``."""
    keep = (F.col(label) == F.lit(positive)) | (unit_hash(seed, key) < F.lit(float(fraction)))
    return df.where(keep)


def class_weights(df: DataFrame, label: str) -> DataFrame:
    """Balanced weights ``N / (C * N_class)`` per class; rows without a label belong to none."""
    counts = df.where(F.col(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    n = F.sum("rows").over(Window.partitionBy())
    c = F.count(F.lit(1)).over(Window.partitionBy())
    return counts.withColumn("weight", safe_ratio(n, c * F.col("rows")))
