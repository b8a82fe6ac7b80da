"""Masking numeric subscriber features with a random invertible matrix.

Multiplying the feature matrix X by an invertible P hides the raw values while a
linear model keeps its fit: the least-squares fit on XP spans the same column space
as the fit on X, so R^2 is unchanged, and X is recovered as (XP)P^-1. The matrix is
drawn from a seed and never written next to the masked rows.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.billing.usage import load_usage, monthly_usage, with_revenue
from strata.sources import sinks
from strata.sources.tables import read_table
from strata.session import source_tag, table_path

FEATURES = ["calls", "minutes", "messages", "mb_used"]
TARGET = "revenue"
SEED = 42
MAX_CONDITION = 1e6


def random_invertible(n: int, seed: int, max_condition: float = MAX_CONDITION) -> np.ndarray:
    """A seeded standard-normal n x n matrix, redrawn until its condition number is small."""
    rng = np.random.default_rng(seed)
    while True:
        p = rng.normal(size=(n, n))
        if np.linalg.cond(p) < max_condition:
            return p


def times_matrix(cols: list[Column], m: np.ndarray) -> list[Column]:
    """Row vector of ``cols`` times ``m``, one output column per column of ``m``."""
    return [sum((c * F.lit(float(m[i, j])) for i, c in enumerate(cols)), F.lit(0.0))
            for j in range(m.shape[1])]


def ols_r2(df: DataFrame, inputs: list[str], label: str) -> float:
    """R^2 of an ordinary least-squares fit with intercept, solved from the normal equations."""
    data = VectorAssembler(inputCols=inputs, outputCol="_x").transform(df)
    fit = LinearRegression(featuresCol="_x", labelCol=label, solver="normal", regParam=0.0,
                           standardization=False, fitIntercept=True).fit(data)
    return float(fit.summary.r2)


def feature_masking_check_job(spark: SparkSession, base: str, seed: int = SEED) -> DataFrame:
    rows = with_revenue(monthly_usage(*load_usage(spark, base)), read_table(spark, base, "subscribers"),
                        read_table(spark, base, "plans"))
    x = rows.select("user_id", "month", *[F.col(c).cast("double").alias(c) for c in FEATURES],
                    F.col(TARGET).cast("double").alias(TARGET))
    p = random_invertible(len(FEATURES), seed)
    masked_names = [f"masked_{i + 1}" for i in range(len(FEATURES))]
    masked = x.select("user_id", "month", *[c.alias(n) for c, n in zip(times_matrix([F.col(c) for c in FEATURES], p),
                                                                        masked_names)], TARGET)
    path = table_path(spark, f"feature_masking_{source_tag(base)}/masked")
    sinks.write_table(masked, path)
    masked = spark.read.parquet(path)

    restored = times_matrix([F.col(n) for n in masked_names], np.linalg.inv(p))
    both = masked.join(x.select("user_id", "month", *FEATURES), ["user_id", "month"])
    error = both.agg(F.max(F.greatest(*[F.abs(r - F.col(c)) for r, c in zip(restored, FEATURES)]))).first()[0]
    return spark.createDataFrame([(ols_r2(x, FEATURES, TARGET), ols_r2(masked, masked_names, TARGET), float(error))],
                                 "r2_original double, r2_masked double, restore_error double")
