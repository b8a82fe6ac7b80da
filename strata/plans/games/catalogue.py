"""Game catalogue: cleaning, corrected years, platform shares per region, and user scores."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.columns import grid_cell, safe_ratio
from strata.operators.clean import last_entries, patched
from strata.operators.stats import pooled_t_test
from strata.session import source_tag, stored, table_path
from strata.sources import sinks
from strata.sources.tables import read_table

#: Youngest age each rating allows.
RATING_AGES = {"EC": 0, "E": 6, "K-A": 6, "E10+": 10, "T": 13, "M": 17, "AO": 18}
REGIONS = ("na", "eu", "jp", "other")
TOP_PLATFORMS = 5
#: Groups whose mean scores are compared: name of the comparison, column, first and second value.
COMPARISONS = (("platform", "platform", "OrbOne", "PC"), ("genre", "genre", "Action", "Sports"))


def numeric_score() -> Column:
    """The user score as a number; null where it is yet to be given."""
    score = F.col("user_score").try_cast("double")
    return F.when(~F.isnan(score), score)


def games_clean(games: DataFrame) -> DataFrame:
    """One row per game with a name and a year; corrections win over the given year."""
    age = F.coalesce(*[F.when(F.col("rating") == rating, age) for rating, age in RATING_AGES.items()])
    year = F.coalesce("corrected_year", "year_of_release")
    return games.where(F.col("name").isNotNull() & year.isNotNull()).select(
        "game_id", "name", "platform", year.alias("year_of_release"), "genre", *[f"{r}_sales" for r in REGIONS],
        (F.col("na_sales") + F.col("eu_sales") + F.col("jp_sales") + F.col("other_sales")).alias("total_sales"),
        "critic_score", numeric_score().alias("user_score"),
        F.coalesce("rating", F.lit("other")).alias("rating"), age.cast("int").alias("rating_age"))


def games_clean_job(spark: SparkSession, base: str) -> DataFrame:
    return games_clean(read_table(spark, base, "games"))


def game_sales_shares_job(spark: SparkSession, base: str) -> DataFrame:
    """Sales and share of each region's five best-selling platforms, the rest as 'other', with their years."""
    sales = F.inline(F.array(*[F.struct(F.lit(r).alias("region"), F.col(f"{r}_sales").alias("sales"))
                               for r in REGIONS]))
    per_platform = (games_clean_job(spark, base).select("platform", "year_of_release", sales)
                    .groupBy("region", "platform").agg(
                        F.sum("sales").alias("sales"), F.min("year_of_release").alias("first_year"),
                        F.max("year_of_release").alias("last_year")))
    best = Window.partitionBy("region").orderBy(F.desc("sales"), "platform")
    named = F.when(F.row_number().over(best) <= TOP_PLATFORMS, F.col("platform")).otherwise("other")
    summed = per_platform.withColumn("platform", named).groupBy("region", "platform").agg(
        F.sum("sales").alias("sales"), F.min("first_year").alias("first_year"), F.max("last_year").alias("last_year"))
    whole = F.sum("sales").over(Window.partitionBy("region"))
    return summed.select("region", "platform", "sales", safe_ratio("sales", whole).alias("share"),
                         "first_year", "last_year")


def game_score_ttests_job(spark: SparkSession, base: str) -> DataFrame:
    """Do mean user scores differ between two platforms, and between two genres?"""
    return pooled_t_test(games_clean_job(spark, base), "user_score", COMPARISONS)


def game_score_density_job(spark: SparkSession, base: str) -> DataFrame:
    """Games and mean sales per platform in a grid of critic scores (tens) against user scores (ones)."""
    cells = {"critic_from": grid_cell("critic_score", 10, 10), "user_from": grid_cell(numeric_score(), 1, 10)}
    sales = reduce(add, [F.col(f"{region}_sales") for region in REGIONS])
    return (read_table(spark, base, "games").select("platform", *[c.alias(name) for name, c in cells.items()], sales.alias("sales"))
            .dropna(subset=list(cells)).groupBy("platform", *cells)
            .agg(F.count("*").alias("games"), F.avg("sales").alias("mean_sales")))


def game_year_patches_job(spark: SparkSession, base: str) -> DataFrame:
    """Correct release years by title, write the whole catalogue, and list every game a correction applies to.

    A title's correction is the one given with its latest entry. It holds on all platforms and
    replaces years that were given.
    """
    games = read_table(spark, base, "games")
    corrections = last_entries(games, "name", "corrected_year", "game_id").withColumnRenamed("corrected_year", "year_of_release")
    catalogue = stored(patched(games, corrections, "name", "year_of_release", "old_year"), "patched-games")
    sinks.write_table(catalogue.select(*games.columns), table_path(spark, f"games_patched_{source_tag(base)}"))
    return catalogue.where(F.col("year_of_release_patch").isNotNull()).select(
        "game_id", "name", "platform", "old_year", F.col("year_of_release").alias("new_year"),
        (~F.col("old_year").eqNullSafe(F.col("year_of_release"))).alias("changed"))
