"""Column profile of a table: type, counts, distinct values, mode and numeric summary.

Every column is unpivoted into ``(column_name, text, number)`` in one scan, so a
wide table costs one pass, not one job per column. Value counts per column feed the
distinct count, the mode and the exact quantiles; mean, standard deviation, min and
max are plain partial aggregates over the unpivoted rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.columns import is_missing, safe_ratio
from strata.operators.aggregate import quantiles_from_counts, with_totals

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
PROFILE_QUANTILES = {"q25": 0.25, "q50": 0.50, "q75": 0.75}


def type_name(dt: T.DataType) -> str:
    """Spark SQL type name."""
    return dt.simpleString()


def column_profile(df: DataFrame) -> DataFrame:
    fields = df.schema.fields
    cells = F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.lit(type_name(f.dataType)).alias("data_type"),
                 F.col(f"`{f.name}`").cast("string").alias("txt"),
                 (F.col(f"`{f.name}`").cast("double") if isinstance(f.dataType, NUMERIC_TYPES)
                  else F.lit(None).cast("double")).alias("num"))
        for f in fields])
    long = df.select(F.inline(cells))
    counts = long.groupBy("column_name", "data_type", "txt", "num").agg(F.count(F.lit(1)).alias("c"))
    present = F.col("txt").isNotNull()
    summary = counts.groupBy("column_name", "data_type").agg(
        F.sum(F.when(present, F.col("c")).otherwise(0)).cast("long").alias("non_null"),
        F.sum(F.when(~present, F.col("c")).otherwise(0)).cast("long").alias("nulls"),
        F.count_if(present).alias("distinct"),
        # smallest (-count, text): the most frequent value, ties by smallest text
        F.min(F.when(present, F.struct((-F.col("c")).alias("neg"), F.col("txt").alias("txt")))).alias("_top"))
    numeric = long.where(F.col("num").isNotNull()).groupBy("column_name").agg(
        F.avg("num").alias("mean"), F.stddev_samp("num").alias("std"),
        F.min("num").alias("min"), F.max("num").alias("max"))
    quants = quantiles_from_counts(counts.where(F.col("num").isNotNull()), ["column_name"], "num", "c",
                                   PROFILE_QUANTILES)
    out = summary.join(numeric, "column_name", "left").join(quants, "column_name", "left")
    return out.select(
        "column_name", "data_type", "non_null", "nulls", F.col("distinct").cast("long").alias("distinct"),
        F.col("_top.txt").alias("top"), (-F.col("_top.neg")).cast("long").alias("top_count"),
        "mean", "std", "min", "q25", "q50", "q75", "max")


def missing_patterns(df: DataFrame) -> DataFrame:
    """How many rows lack exactly which columns: one row per set of columns that occurs.

    ``missing`` names the columns in their own order, joined by commas. The rows are counted in one pass.
    """
    names = F.array_compact(F.array(*[F.when(is_missing(f), F.lit(f.name)) for f in df.schema]))
    counted = df.groupBy(names.alias("names")).agg(F.count("*").alias("rows"))
    return with_totals(counted, counted.agg(F.sum("rows").alias("all_rows"))).select(
        F.concat_ws(",", "names").alias("missing"), F.size("names").alias("columns_missing"), "rows",
        safe_ratio("rows", "all_rows").alias("share"))
