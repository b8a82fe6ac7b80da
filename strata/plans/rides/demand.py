"""Hourly ride demand: the dense series, lag features, decomposition, splits, folds and
a unit-root test.

The series has one row per hour of the period, so its size follows the time span, not
the ride count. Windows over it are ordered by hour within one series; several series
(cities, products) would run in parallel by adding a series key to ``partitionBy``.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.columns import floor_time
from strata.operators.clean import distinct_rows
from strata.session import stored
from strata.sources.tables import read_table

MAX_LAG = 32
ROLLING = 32
PERIOD = 24
FOLDS = 5
SPLIT_WEIGHTS = (0.8, 0.1, 0.1)


def hourly_demand(rides: DataFrame) -> DataFrame:
    """Ride tries per hour, every hour from the first to the last present, empty hours 0."""
    counts = distinct_rows(rides).groupBy(floor_time("calc_created", "1 hour").alias("ts")).agg(
        F.count(F.lit(1)).alias("num_orders"))
    span = counts.agg(F.min("ts").alias("lo"), F.max("ts").alias("hi"))
    grid = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("ts"))
    return grid.join(counts, "ts", "left").select("ts", F.coalesce("num_orders", F.lit(0).cast("long")).alias("num_orders"))


def hourly_ride_demand_job(spark: SparkSession, base: str) -> DataFrame:
    return hourly_demand(read_table(spark, base, "rides"))


def _series_window():
    return Window.partitionBy(F.lit(1)).orderBy("ts")


def lag_features(series: DataFrame, max_lag: int = MAX_LAG, rolling: int = ROLLING) -> DataFrame:
    """Calendar parts, lags 1..max_lag and the mean of the previous ``rolling`` hours.

    Rows without ``max(max_lag, rolling)`` earlier hours are warm-up and dropped.
    """
    w = _series_window()
    prev = w.rowsBetween(-rolling, -1)
    cols = [F.lag("num_orders", k).over(w).alias(f"lag_{k}") for k in range(1, max_lag + 1)]
    out = series.select(
        "ts", "num_orders", F.month("ts").alias("month"), F.dayofmonth("ts").alias("day"),
        F.weekday("ts").alias("dayofweek"), F.hour("ts").alias("hour"), *cols,
        F.avg("num_orders").over(prev).alias("rolling_mean"),
        F.row_number().over(w).alias("_pos"))
    return out.where(F.col("_pos") > max(max_lag, rolling)).drop("_pos")


def demand_lag_features_job(spark: SparkSession, base: str) -> DataFrame:
    return lag_features(hourly_demand(read_table(spark, base, "rides")))


def decompose(series: DataFrame, period: int = PERIOD) -> DataFrame:
    """Additive decomposition: centred moving-average trend, mean seasonal profile, residual.

    For an even period the trend averages ``period + 1`` hours with half weight on both
    ends. The seasonal profile is the mean detrended value per phase, centred on 0.
    """
    w = _series_window()
    half = period // 2
    x = F.col("value")
    if period % 2 == 0:
        inner = F.sum(x).over(w.rowsBetween(-half + 1, half - 1))
        ends = F.lag(x, half).over(w) + F.lead(x, half).over(w)
        trend = (inner + 0.5 * ends) / F.lit(float(period))
    else:
        trend = F.avg(x).over(w.rowsBetween(-half, half))
    s = series.select("ts", F.col("num_orders").cast("double").alias("value"))
    s = s.withColumn("_pos", F.row_number().over(w) - 1).withColumn("trend", trend)
    s = s.withColumn("trend", F.when(F.lag(x, half).over(w).isNotNull() & F.lead(x, half).over(w).isNotNull(),
                                     F.col("trend")))
    s = s.withColumn("_phase", F.col("_pos") % period)
    means = s.groupBy("_phase").agg(F.avg(F.col("value") - F.col("trend")).alias("_m"))
    means = means.withColumn("seasonal", F.col("_m") - F.avg("_m").over(Window.partitionBy(F.lit(1))))
    out = s.join(F.broadcast(means.select("_phase", "seasonal")), "_phase")
    return out.select("ts", "value", "trend", "seasonal",
                      (F.col("value") - F.col("trend") - F.col("seasonal")).alias("residual"))


def demand_decomposition_job(spark: SparkSession, base: str) -> DataFrame:
    return decompose(hourly_demand(read_table(spark, base, "rides")))


def chronological_split(rows: DataFrame, weights=SPLIT_WEIGHTS) -> DataFrame:
    """train / validation / test by position in time order: cuts at floor(0.8 N) and floor(0.9 N)."""
    w = _series_window()
    n = F.count(F.lit(1)).over(Window.partitionBy(F.lit(1)))
    pos = F.row_number().over(w) - 1
    c1 = F.floor(n * F.lit(weights[0]))
    c2 = F.floor(n * F.lit(weights[0] + weights[1]))
    return rows.withColumn("_pos", pos).withColumn("_c1", c1).withColumn("_c2", c2).withColumn(
        "split", F.when(F.col("_pos") < F.col("_c1"), "train").when(F.col("_pos") < F.col("_c2"), "validation")
        .otherwise("test")).drop("_pos", "_c1", "_c2")


def split_chronological_job(spark: SparkSession, base: str) -> DataFrame:
    feats = lag_features(hourly_demand(read_table(spark, base, "rides")))
    return chronological_split(feats).select("ts", "split")


def time_series_folds(rows: DataFrame, k: int = FOLDS) -> DataFrame:
    """Expanding-window folds: fold f tests block f of size floor(N / (k + 1)) at the end,
    training on every earlier row."""
    w = _series_window()
    n = F.count(F.lit(1)).over(Window.partitionBy(F.lit(1)))
    pos = rows.withColumn("_pos", F.row_number().over(w) - 1).withColumn("_n", n)
    m = F.floor(F.col("_n") / F.lit(k + 1))
    folds = pos.withColumn("fold", F.explode(F.sequence(F.lit(1), F.lit(k))))
    lo = F.col("_n") - (F.lit(k) - F.col("fold") + 1) * m
    hi = F.col("_n") - (F.lit(k) - F.col("fold")) * m
    role = F.when(F.col("_pos") < lo, "train").when(F.col("_pos") < hi, "test")
    return folds.select(F.col("fold").cast("int"), "ts", role.alias("role")).where(F.col("role").isNotNull())


def demand_time_series_folds_job(spark: SparkSession, base: str) -> DataFrame:
    return time_series_folds(lag_features(hourly_demand(read_table(spark, base, "rides"))))


# MacKinnon (2010) response-surface coefficients of the Dickey-Fuller critical values,
# regression with a constant only: value = b0 + b1/T + b2/T^2 + b3/T^3 for 1%, 5%, 10%.
ADF_CRITICAL_CONSTANT = {
    "1%": (-3.43035, -6.5393, -16.786, -79.433),
    "5%": (-2.86154, -2.8903, -4.234, -40.040),
    "10%": (-2.56677, -1.5384, -2.809, 0.0),
}


def _adf_gram(series: DataFrame, value: str, lags: int):
    """Cross-product sums of the ADF design with ``lags`` lagged differences, over the
    rows having all of them: one aggregate pass, a (lags + 3)-square matrix back."""
    w = _series_window()
    d = series.select("ts", F.col(value).cast("double").alias("y"))
    d = d.withColumn("dy", F.col("y") - F.lag("y", 1).over(w)).withColumn("ylag", F.lag("y", 1).over(w))
    for k in range(1, lags + 1):
        d = d.withColumn(f"dl{k}", F.lag("dy", k).over(w))
    d = d.withColumn("_pos", F.row_number().over(w) - 1).where(F.col("_pos") > lags).withColumn("one", F.lit(1.0))
    names = ["dy", "one", "ylag"] + [f"dl{k}" for k in range(1, lags + 1)]
    sums = d.agg(*[F.sum(F.col(a) * F.col(b)).alias(f"{a}__{b}") for i, a in enumerate(names) for b in names[i:]],
                 F.count(F.lit(1)).alias("_n")).first()
    p = len(names)
    g = np.zeros((p, p))
    for i, a in enumerate(names):
        for j in range(i, p):
            g[i, j] = g[j, i] = sums[f"{a}__{names[j]}"]
    return g, int(sums["_n"])


def _adf_fit(g: np.ndarray, nobs: int, lag: int):
    idx = list(range(1, 3 + lag))
    xtx, xty = g[np.ix_(idx, idx)], g[idx, 0]
    beta = np.linalg.solve(xtx, xty)
    ssr = g[0, 0] - 2 * beta @ xty + beta @ xtx @ beta
    aic = nobs * np.log(ssr / nobs) + 2 * len(idx)
    se = np.sqrt(ssr / (nobs - len(idx)) * np.linalg.inv(xtx)[1, 1])
    return aic, beta[1] / se


def adf_test(series: DataFrame, value: str = "num_orders", max_lag: int | None = None) -> DataFrame:
    """Augmented Dickey-Fuller test with a constant, lag chosen by AIC.

    Spark builds the lagged design with window functions and reduces it to a Gram
    matrix of cross-products; only that small matrix (bounded by the lag count) is
    solved on the driver. Lags are compared on the common sample, then the chosen lag
    is refitted on every row it allows.
    """
    spark = series.sparkSession
    if max_lag is None:
        n_total = series.count()
        max_lag = int(np.ceil(12.0 * (n_total / 100.0) ** 0.25))
    g, nobs = _adf_gram(series, value, max_lag)
    lag = min(range(max_lag + 1), key=lambda k: _adf_fit(g, nobs, k)[0])
    g, nobs = _adf_gram(series, value, lag)
    stat = float(_adf_fit(g, nobs, lag)[1])
    crit = {k: b0 + b1 / nobs + b2 / nobs ** 2 + b3 / nobs ** 3 for k, (b0, b1, b2, b3) in ADF_CRITICAL_CONSTANT.items()}
    row = [(stat, int(lag), int(nobs), float(crit["1%"]), float(crit["5%"]), float(crit["10%"]),
            bool(stat < crit["5%"]))]
    return spark.createDataFrame(row, "statistic double, used_lag int, n_obs int, crit_1 double, crit_5 double, "
                                      "crit_10 double, stationary boolean")


def demand_stationarity_test_job(spark: SparkSession, base: str) -> DataFrame:
    return adf_test(stored(hourly_demand(read_table(spark, base, "rides")), "hourly-demand"))  # it is read several times
