"""Upfront quote accuracy and ride-level features.

A ride try's upfront quote is judged against the metered price: within 20% either
way counts as a hit (0), anything else, including a missing quote, as a miss (1).
Rows equal in ``order_try_id_new`` are copies, so exact repeats are dropped first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.ordered import running_totals
from strata.functions.columns import pct_gap, right_closed_bin, round_half_even, safe_ratio, within_tolerance_flag
from strata.operators.clean import distinct_rows
from strata.sources.tables import read_table

DISTANCE_BIN_M = 5000.0
DURATION_BIN_S = 500.0
TOLERANCE = 0.2


def load(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "rides")


def price_check() -> F.Column:
    return within_tolerance_flag("upfront_price", "metered_price", TOLERANCE).alias("price_check")


def ride_price_accuracy(rides: DataFrame) -> DataFrame:
    """Rides, misses and miss share per value of each dimension, all from one expanded pass."""
    d = distinct_rows(rides).select(
        price_check(),
        F.array(
            F.struct(F.lit("weekday").alias("dimension"), F.weekday("calc_created").cast("string").alias("value")),
            F.struct(F.lit("hour").alias("dimension"), F.hour("calc_created").cast("string").alias("value")),
            F.struct(F.lit("distance_bin").alias("dimension"),
                     right_closed_bin("predicted_distance", DISTANCE_BIN_M).cast("string").alias("value")),
            F.struct(F.lit("duration_bin").alias("dimension"),
                     right_closed_bin("predicted_duration", DURATION_BIN_S).cast("string").alias("value")),
            F.struct(F.lit("gps_confidence").alias("dimension"), F.col("gps_confidence").cast("string").alias("value")),
            F.struct(F.lit("eu_indicator").alias("dimension"), F.col("eu_indicator").cast("string").alias("value")),
            F.struct(F.lit("entered_by").alias("dimension"), F.col("entered_by").alias("value")),
        ).alias("_dims"))
    long = d.select("price_check", F.inline("_dims"))
    out = long.groupBy("dimension", "value").agg(
        F.count(F.lit(1)).alias("rides"), F.sum("price_check").cast("long").alias("outside"))
    return out.withColumn("share", safe_ratio("outside", "rides"))


def ride_price_accuracy_job(spark: SparkSession, base: str) -> DataFrame:
    return ride_price_accuracy(load(spark, base))


def ride_error_features(rides: DataFrame) -> DataFrame:
    d = distinct_rows(rides)
    return d.select(
        "order_try_id_new", price_check(),
        F.hour("calc_created").alias("hour"), F.weekday("calc_created").alias("weekday"),
        pct_gap("distance", "predicted_distance").alias("distance_diff"),
        pct_gap("duration", "predicted_duration").alias("duration_diff"),
        pct_gap("metered_price", "upfront_price").alias("price_diff"))


def ride_error_features_job(spark: SparkSession, base: str) -> DataFrame:
    return ride_error_features(load(spark, base))


def box_stats(df: DataFrame, value: str, by: list[str]) -> DataFrame:
    """Quartiles, whiskers at the last points within 1.5 IQR, and the outlier count per group.

    Quartiles are exact and linearly interpolated, computed from value counts
    (``quantiles_from_counts``): repeats collapse in a partial aggregation and no group's
    values are gathered into one task.
    """
    from strata.operators.aggregate import quantiles_from_counts

    present = df.where(F.col(value).isNotNull())
    n = df.groupBy(*by).agg(F.count(value).alias("n"))
    counts = present.groupBy(*by, value).agg(F.count(F.lit(1)).alias("_w"))
    q = quantiles_from_counts(counts, by, value, "_w", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    quart = n.join(q, by, "left").select(*by, "n", "q1", "median", "q3")
    fences = quart.withColumn("_lo", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))) \
                  .withColumn("_hi", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1")))
    j = df.select(*by, value).join(fences.select(*by, "_lo", "_hi"), by)
    x = F.col(value)
    whiskers = j.groupBy(*by).agg(
        F.min(F.when(x >= F.col("_lo"), x)).alias("lower_whisker"),
        F.max(F.when(x <= F.col("_hi"), x)).alias("upper_whisker"),
        F.count_if((x < F.col("_lo")) | (x > F.col("_hi"))).alias("_out"))
    return quart.join(whiskers, by).select(*by, "n", "q1", "median", "q3", "lower_whisker", "upper_whisker",
                                           F.col("_out").alias("outliers"))


def ride_box_stats_job(spark: SparkSession, base: str) -> DataFrame:
    d = distinct_rows(load(spark, base))
    return box_stats(d, "metered_price", ["eu_indicator", "gps_confidence"])


def impute_by_ratio(df: DataFrame, target: str, base_col: str, by: list[str], key: str) -> DataFrame:
    """Fill a null or 0 ``target`` as ``round(base / mean(base / target), 1)`` per group."""
    usable = F.col(target).isNotNull() & F.col(base_col).isNotNull() & (F.col(target) != 0)
    ratios = df.groupBy(*by).agg(F.avg(F.when(usable, F.col(base_col) / F.col(target))).alias("_ratio"))
    j = df.join(ratios, by, "left") if len(by) else df
    missing = F.col(target).isNull() | (F.col(target) == 0)
    filled = F.when(missing, round_half_even(F.try_divide(F.col(base_col), F.col("_ratio")), 1)) \
              .otherwise(F.col(target))
    return j.select(key, target, filled.alias("filled"),
                    (missing & filled.isNotNull()).alias("imputed"))


def impute_quote_by_ratio_job(spark: SparkSession, base: str) -> DataFrame:
    """Missing upfront quotes filled from the metered price and the region's mean ratio.

    The grouping key is a region flag with a handful of values, so the ratio table
    is broadcast back to the rides.
    """
    d = distinct_rows(load(spark, base))
    return impute_by_ratio(d, "upfront_price", "metered_price", ["eu_indicator"], "order_try_id_new")


def category_levels(df: DataFrame, col: str) -> list[str]:
    """Sorted distinct non-null values of a categorical column (a bounded list)."""
    return sorted(r[0] for r in df.select(col).where(F.col(col).isNotNull()).distinct().collect())


def one_hot(df: DataFrame, cols: list[str], keep: list[str]) -> DataFrame:
    """Indicator columns ``<col>_<level>``; the first level in sort order gets none; null is all zeros."""
    out = [F.col(k) for k in keep]
    for c in cols:
        for level in category_levels(df, c)[1:]:
            out.append(F.coalesce((F.col(c) == F.lit(level)).cast("int"), F.lit(0)).alias(f"{c}_{level}"))
    return df.select(*out)


def one_hot_encode_job(spark: SparkSession, base: str) -> DataFrame:
    return one_hot(load(spark, base), ["entered_by", "prediction_price_type"], ["order_try_id_new"])


def ordinal_codes(df: DataFrame, col: str, code: str) -> DataFrame:
    """0-based rank of each distinct non-null value in ascending order.

    Ranked over the distinct values only, whose number is the column's cardinality.
    """
    values = df.select(col).where(F.col(col).isNotNull()).distinct()
    placed = running_totals(values, [], [col], {"_position": F.lit(1)})
    return placed.select(col, (F.col("_position") - 1).cast("int").alias(code))


def ordinal_encode_job(spark: SparkSession, base: str) -> DataFrame:
    d = distinct_rows(load(spark, base))
    dev = ordinal_codes(d, "device_name", "device_code")
    ver = ordinal_codes(d, "rider_app_version", "version_code")
    return (d.select("order_try_id_new", "device_name", "rider_app_version")
            .join(dev, "device_name", "left").join(ver, "rider_app_version", "left")
            .select("order_try_id_new", "device_code", "version_code"))


STRATIFIED_TRAIN = 0.75
SPLIT_SEED = 42


def ride_tries(rides: DataFrame) -> DataFrame:
    """One row per ride try (copies dropped) with its quote check."""
    return distinct_rows(rides).withColumn("price_check", within_tolerance_flag("upfront_price", "metered_price", TOLERANCE))


def split_stratified_job(spark: SparkSession, base: str, seed: int = SPLIT_SEED) -> DataFrame:
    """75/25 split of ride tries keeping each quote-check class's share exact."""
    from strata.operators.sampling import exact_share_split

    tries = ride_tries(load(spark, base)).select("order_try_id_new", "price_check")
    return exact_share_split(tries, "order_try_id_new", ["price_check"], STRATIFIED_TRAIN, seed).select(
        "order_try_id_new", "price_check", "split")
