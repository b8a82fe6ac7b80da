"""Cleaning operators: repeats, ambiguous keys, entity filters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def copies_together(df: DataFrame) -> DataFrame:
    """Bring equal rows into the same partition.

    Whole rows hardly ever repeat, so a task that groups them before a shuffle only fills its memory with all rows
    of its part of a file. After this shuffle, a task groups one partition's rows, and needs no other shuffle.
    Floating-point columns do not decide the partition, as equal numbers may differ in their bits there.
    """
    keys = [name for name, kind in df.dtypes if kind not in ("double", "float")]
    return df.repartition(*keys) if keys else df


def distinct_rows(df: DataFrame) -> DataFrame:
    """Drop exact repeat rows (all columns equal, nulls equal to nulls).

    One hash shuffle over every column. Hot values of one column do not skew it,
    because the partitioning key is the whole row.
    """
    return copies_together(df).dropDuplicates()


def key_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows per key; partial aggregation keeps a hot key cheap."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))


def drop_ambiguous_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop every row of a key that occurs on more than one row.

    Counted with a grouped aggregate and applied with a semi join rather than a
    window, so a key carried by many rows never lands whole on one task.
    """
    unique = key_counts(df, keys).where(F.col("_rows") == 1).select(*keys)
    return df.join(unique, list(keys), "left_semi")


def keep_entities_with(df: DataFrame, key: str, min_rows: int) -> DataFrame:
    """Keep the rows of entities having at least ``min_rows`` rows."""
    good = key_counts(df, [key]).where(F.col("_rows") >= min_rows).select(key)
    return df.join(good, key, "left_semi")


def drop_entities_where(df: DataFrame, key: str, bad: DataFrame) -> DataFrame:
    """Drop all rows of entities listed in ``bad`` (a frame with column ``key``)."""
    return df.join(bad.select(key).distinct(), key, "left_anti")


def last_entries(lookup: DataFrame, key: str, value: str, order: str) -> DataFrame:
    """One row per non-null key: its value on the row with the highest ``order`` among those that have a value."""
    given = lookup.where(F.col(key).isNotNull() & F.col(value).isNotNull())
    return given.groupBy(key).agg(F.max_by(value, order).alias(value))


def patched(df: DataFrame, lookup: DataFrame, key: str, column: str, before: str) -> DataFrame:
    """Overwrite ``column`` by the lookup's value for the row's key, and keep the old value as ``before``.

    The lookup has one row per key and the same column names. Rows whose key it lacks, or whose key is null, keep
    their value and have a null in ``<column>_patch``, which otherwise holds the value that was put in.
    """
    patch = f"{column}_patch"
    return (df.join(lookup.select(key, F.col(column).alias(patch)), key, "left").withColumn(before, F.col(column))
            .withColumn(column, F.coalesce(patch, column)))
