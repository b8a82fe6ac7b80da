"""Column profile of the raw ride table, repeats included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.operators.profile import column_profile
from strata.sources.tables import read_table


def ride_profile_job(spark: SparkSession, base: str) -> DataFrame:
    return column_profile(read_table(spark, base, "rides"))
