"""Gold process log: gaps filled forward in time, metal by stage, and training against test inputs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import row_statistics
from strata.operators.aggregate import quantiles_from_counts
from strata.operators.ordered import forward_filled
from strata.session import source_tag, stored, table_path
from strata.sources import sinks
from strata.sources.tables import read_table

KEYS = ("line_id", "date", "split")
METALS = ("au", "ag", "pb")
#: Stages in process order, with the prefix of their concentration columns.
STAGES = {
    "feed": "rougher_input_feed",
    "rougher": "rougher_output_concentrate",
    "primary_cleaner": "primary_cleaner_output_concentrate",
    "final": "final_output_concentrate",
}
#: A stage whose shares sum to no more than this held no material.
LEAST_MATERIAL = 1.0


def filled_log(log: DataFrame, by: Sequence[str] = ("line_id",)) -> DataFrame:
    """The log with every reading carried forward until the next one. A repeated hour counts once."""
    return forward_filled(log.dropDuplicates(["line_id", "date"]), by, ["date"],
                          [c for c in log.columns if c not in KEYS])


def stage_sum(prefix: str) -> F.Column:
    """Share of the metals and the solids together."""
    return reduce(add, [F.coalesce(f"{prefix}_{part}", F.lit(0.0)) for part in (*METALS, "sol")])


def gold_process_clean_job(spark: SparkSession, base: str) -> DataFrame:
    """Hours in which every stage held material; also written with all filled columns."""
    sums = {"feed_sum": "feed", "rougher_sum": "rougher", "primary_sum": "primary_cleaner", "final_sum": "final"}
    log = filled_log(read_table(spark, base, "gold_process"))
    log = log.withColumns({name: stage_sum(STAGES[stage]) for name, stage in sums.items()})
    kept = stored(log.where(reduce(lambda a, b: a & b, [F.col(c) > LEAST_MATERIAL for c in sums])), "gold_process")
    sinks.write_table(kept, table_path(spark, f"gold_process_clean_{source_tag(base)}"))
    return kept.select("line_id", "date", *sums, "rougher_output_recovery", "final_output_recovery")


def gold_metal_by_stage_job(spark: SparkSession, base: str) -> DataFrame:
    """Mean concentration of each metal at each stage."""
    pairs = [(metal, stage, f"{prefix}_{metal}") for metal in METALS for stage, prefix in STAGES.items()]
    means = filled_log(read_table(spark, base, "gold_process")).agg(*[F.avg(c).alias(c) for _, _, c in pairs])
    return means.select(F.inline(F.array(*[
        F.struct(F.lit(metal).alias("metal"), F.lit(stage).alias("stage"), F.col(c).alias("mean_share"))
        for metal, stage, c in pairs])))


def gold_split_comparison_job(spark: SparkSession, base: str) -> DataFrame:
    """Distribution of every model input in the training and in the test rows, with exact quartiles."""
    log = read_table(spark, base, "gold_process").where(F.col("split").isin("train", "test"))
    inputs = [c for c in log.columns if c not in KEYS and "_output_" not in c]
    long = filled_log(log, ("split", "line_id")).select("split", F.inline(F.array(*[
        F.struct(F.lit(c).alias("input"), F.col(c).cast("double").alias("x")) for c in inputs])))
    counts = stored(long.groupBy("input", "split", "x").agg(F.count("*").alias("n")), "gold_inputs")
    x, n = F.col("x"), F.when(F.col("x").isNotNull(), F.col("n"))
    means = counts.groupBy("input", "split").agg(
        F.coalesce(F.sum(n), F.lit(0)).alias("count"), F.try_divide(F.sum(x * n), F.sum(n)).alias("mean"),
        F.min("x").alias("min"), F.max("x").alias("max"))
    spread = counts.join(means, ["input", "split"]).groupBy("input", "split").agg(
        F.sqrt(F.try_divide(F.sum(n * (x - F.col("mean")) ** 2), F.nullif(F.sum(n) - 1, F.lit(0)))).alias("std"))
    quartiles = quantiles_from_counts(counts.where("x is not null"), ["input", "split"], "x", "n",
                                      {"q25": 0.25, "median": 0.5, "q75": 0.75})
    return (means.join(spread, ["input", "split"]).join(quartiles, ["input", "split"], "left")
            .select("input", "split", "count", "mean", "std", "min", "q25", "median", "q75", "max"))


def gold_stage_readings_job(spark: SparkSession, base: str) -> DataFrame:
    """Per hour and stage: how many shares were measured, their total and their spread."""
    stages = [F.struct(F.lit("primary" if stage == "primary_cleaner" else stage).alias("stage"), *[
        c.alias(name) for name, c in row_statistics([f"{prefix}_{part}" for part in (*METALS, "sol")]).items()])
        for stage, prefix in STAGES.items()]
    return read_table(spark, base, "gold_process").select("line_id", "date", F.inline(F.array(*stages)))
