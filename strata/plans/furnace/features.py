"""Per-batch feature table from arc heatings and temperature readings.

Each table is aggregated to one row per batch before anything is joined, so the join
is between two batch-level tables. First and last readings come from ``min``/``max``
over ``(measured_at, temperature)`` structs, which aggregate partially on every task
instead of sorting a window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import safe_ratio, seconds_between
from strata.operators.aggregate import with_totals
from strata.operators.stats import pearson_pairs
from strata.sources import sinks
from strata.sources.tables import read_table
from strata.session import source_tag, table_path

LOW_TEMPERATURE = 1500.0
MIN_READINGS = 2
FAULT_REASONS = ["negative_reactive_power", "low_temperature", "few_readings", "no_heating"]
FEATURES = ["heat_count", "heating_seconds", "mean_active", "mean_reactive", "power_ratio", "first_temp"]
TARGET = "last_temp"
PRUNE_THRESHOLD = 0.9


def load(spark: SparkSession, base: str):
    return read_table(spark, base, "arc_readings"), read_table(spark, base, "temp_readings")


def arc_per_batch(arc: DataFrame) -> DataFrame:
    return arc.groupBy("key").agg(
        F.count(F.lit(1)).alias("heat_count"),
        F.sum(seconds_between("heat_start", "heat_end")).alias("heating_seconds"),
        F.avg("active_power").alias("mean_active"),
        F.avg("reactive_power").alias("mean_reactive"),
        F.count_if(F.col("reactive_power") < 0).alias("_negative"))


def temperature_per_batch(temp: DataFrame) -> DataFrame:
    reading = F.when(F.col("temperature").isNotNull(), F.struct("measured_at", "temperature"))
    return temp.groupBy("key").agg(
        F.count("temperature").alias("readings"),
        F.min(reading).alias("_first"), F.max(reading).alias("_last"),
        F.count_if(F.col("temperature") < LOW_TEMPERATURE).alias("_low"))


def batch_status(arc: DataFrame, temp: DataFrame) -> DataFrame:
    """Every batch seen in either table, with its aggregates and fault reasons."""
    j = arc_per_batch(arc).join(temperature_per_batch(temp), "key", "full")
    checks = {
        "negative_reactive_power": F.coalesce(F.col("_negative"), F.lit(0)) > 0,
        "low_temperature": F.coalesce(F.col("_low"), F.lit(0)) > 0,
        "few_readings": F.coalesce(F.col("readings"), F.lit(0)) < MIN_READINGS,
        "no_heating": F.col("heat_count").isNull(),
    }
    return j.withColumn("reasons", F.array_compact(F.array(*[F.when(c, F.lit(r)) for r, c in checks.items()])))


def batch_features(status: DataFrame) -> DataFrame:
    good = status.where(F.size("reasons") == 0)
    return good.select(
        "key", "heat_count", "heating_seconds", "mean_active", "mean_reactive",
        safe_ratio("mean_active", "mean_reactive").alias("power_ratio"),
        F.col("_first.temperature").alias("first_temp"), F.col("_last.temperature").alias("last_temp"),
        F.col("_first.measured_at").alias("first_measured_at"), F.col("_last.measured_at").alias("last_measured_at"))


def furnace_batch_features(arc: DataFrame, temp: DataFrame) -> DataFrame:
    return batch_features(batch_status(arc, temp))


def furnace_batch_features_job(spark: SparkSession, base: str) -> DataFrame:
    """Feature table; writes it and the excluded batches with their reasons."""
    arc, temp = load(spark, base)
    status = batch_status(arc, temp)
    tag = source_tag(base)
    sinks.write_table(batch_features(status), table_path(spark, f"furnace_features_{tag}"))
    sinks.write_table(status.where(F.size("reasons") > 0).select("key", "reasons"),
                      table_path(spark, f"furnace_excluded_{tag}"))
    return spark.read.parquet(table_path(spark, f"furnace_features_{tag}"))


def faulty_batches_job(spark: SparkSession, base: str) -> DataFrame:
    arc, temp = load(spark, base)
    return batch_status(arc, temp).where(F.size("reasons") > 0).select("key", "reasons")


def batch_first_last_temperature_job(spark: SparkSession, base: str) -> DataFrame:
    """First and last non-null reading of every batch, with times and reading count."""
    _, temp = load(spark, base)
    t = temperature_per_batch(temp).where(F.col("readings") > 0)
    return t.select("key", "readings", F.col("_first.temperature").alias("first_temp"),
                    F.col("_first.measured_at").alias("first_at"), F.col("_last.temperature").alias("last_temp"),
                    F.col("_last.measured_at").alias("last_at"))


def heating_duration_stats_job(spark: SparkSession, base: str) -> DataFrame:
    """Heating durations and powers summarised per batch heat count, to spot sensor faults."""
    arc, _ = load(spark, base)
    counts = arc.groupBy("key").agg(F.count(F.lit(1)).alias("heat_count"))
    rows = arc.join(counts, "key").withColumn("seconds", seconds_between("heat_start", "heat_end"))
    return rows.groupBy("heat_count").agg(
        F.count_distinct("key").alias("batches"), F.avg("seconds").alias("mean_seconds"),
        F.min("seconds").alias("min_seconds"), F.max("seconds").alias("max_seconds"),
        F.avg("active_power").alias("mean_active"),
        F.count_if(F.col("reactive_power") < 0).alias("negative_reactive"))


def feature_table(spark: SparkSession, base: str) -> DataFrame:
    return furnace_batch_features(*load(spark, base))


def furnace_feature_correlation_job(spark: SparkSession, base: str) -> DataFrame:
    """Pearson r between every ordered pair of features and the target."""
    return pearson_pairs(feature_table(spark, base), FEATURES + [TARGET])


def prune_correlated(corr: DataFrame, features: list[str], threshold: float = PRUNE_THRESHOLD):
    """Walk the features in order and drop one whose |r| with an earlier kept feature exceeds
    ``threshold``. The pair table is bounded by the number of features, so it is collected."""
    r = {(row["x"], row["y"]): row["r"] for row in corr.collect()}
    kept, rows = [], []
    for f in features:
        values = [abs(r[(k, f)]) for k in kept if r.get((k, f)) is not None]
        r_max = max(values) if values else None
        keep = not any(v > threshold for v in values)
        rows.append((f, r_max, keep))
        if keep:
            kept.append(f)
    return rows


def prune_correlated_features_job(spark: SparkSession, base: str) -> DataFrame:
    corr = pearson_pairs(feature_table(spark, base), FEATURES)
    rows = prune_correlated(corr, FEATURES)
    return spark.createDataFrame(rows, "feature string, r_max double, kept boolean")


def standardize(df: DataFrame, cols: list[str]) -> DataFrame:
    """z = (x - mean) / population deviation, fitted on all rows; constant columns give null."""
    stats = df.agg(*[F.avg(c).alias(f"_m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"_s_{c}") for c in cols])
    j = with_totals(df, stats)
    out = j.select(*[F.try_divide(F.col(c) - F.col(f"_m_{c}"), F.when(F.col(f"_s_{c}") > 0, F.col(f"_s_{c}"))).alias(c)
                     if c in cols else F.col(c) for c in df.columns])
    return out


def standardize_features_job(spark: SparkSession, base: str) -> DataFrame:
    feats = feature_table(spark, base).select("key", *[F.col(c).cast("double").alias(c) for c in FEATURES], TARGET)
    return standardize(feats, FEATURES)
