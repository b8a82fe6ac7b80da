"""Statistical tests and summaries over grouped aggregates.

Every test reduces the data with Spark aggregates first (counts, means, variances,
co-moments); only the bounded result rows reach Python, for the Student-t tail.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

from strata.functions.columns import safe_ratio


def _betacf(a: float, b: float, x: float) -> float:
    """Continued fraction of the incomplete beta function (modified Lentz)."""
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = tiny if abs(d) < tiny else d
    d = 1.0 / d
    h = d
    for m in range(1, 400):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = tiny if abs(d) < tiny else d
        c = 1.0 + aa / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = tiny if abs(d) < tiny else d
        c = 1.0 + aa / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return h


def incomplete_beta(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta I_x(a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    ln_front = (math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
                + a * math.log(x) + b * math.log1p(-x))
    front = math.exp(ln_front)
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _betacf(a, b, x) / a
    return 1.0 - front * _betacf(b, a, 1.0 - x) / b


def student_t_two_sided_p(t: float, df: float) -> float:
    """Two-sided tail probability P(|T| >= |t|) of Student's t with ``df`` degrees."""
    if t is None or df is None or not np.isfinite(t) or not np.isfinite(df) or df <= 0:
        return float("nan")
    return incomplete_beta(df / 2.0, 0.5, df / (df + t * t))


@pandas_udf(DoubleType())
def t_two_sided_p(t: pd.Series, df: pd.Series) -> pd.Series:
    out = [student_t_two_sided_p(float(a), float(b)) if pd.notna(a) and pd.notna(b) else np.nan
           for a, b in zip(t, df)]
    return pd.Series(out, dtype="float64")


def welch_from_moments(n1: Column, m1: Column, v1: Column, n2: Column, m2: Column, v2: Column):
    """Welch t statistic and Welch-Satterthwaite degrees of freedom from group moments."""
    s1 = v1 / n1
    s2 = v2 / n2
    t = F.try_divide(m1 - m2, F.sqrt(s1 + s2))
    df = F.try_divide((s1 + s2) * (s1 + s2), s1 * s1 / (n1 - 1) + s2 * s2 / (n2 - 1))
    return t, df


def welch_t_test(df: DataFrame, value: str, group: Column, first, second,
                 names: Sequence[str] = ("n1", "n2", "mean1", "mean2"), alpha: float = 0.05) -> DataFrame:
    """Two-sided Welch test of mean ``value`` between rows where ``group`` is ``first`` or ``second``.

    One aggregate pass gives count, mean and sample variance per side; the result is
    one row: the named counts and means, t, df, p_value and reject = p_value < alpha.
    """
    is1, is2 = group == F.lit(first), group == F.lit(second)
    x = F.col(value).cast("double")
    moments = df.agg(
        F.count(F.when(is1, x)).alias("_n1"), F.avg(F.when(is1, x)).alias("_m1"),
        F.var_samp(F.when(is1, x)).alias("_v1"),
        F.count(F.when(is2, x)).alias("_n2"), F.avg(F.when(is2, x)).alias("_m2"),
        F.var_samp(F.when(is2, x)).alias("_v2"))
    t, dof = welch_from_moments(F.col("_n1"), F.col("_m1"), F.col("_v1"),
                                F.col("_n2"), F.col("_m2"), F.col("_v2"))
    out = moments.select(
        F.col("_n1").alias(names[0]), F.col("_n2").alias(names[1]),
        F.col("_m1").alias(names[2]), F.col("_m2").alias(names[3]),
        t.alias("t"), dof.alias("df"))
    out = out.withColumn("p_value", t_two_sided_p(F.col("t"), F.col("df")))
    out = out.withColumn("p_value", F.when(~F.isnan("p_value"), F.col("p_value")))
    return out.withColumn("reject", F.coalesce(F.col("p_value") < F.lit(alpha), F.lit(False)))


def pearson_pairs(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered pair of distinct columns, on pairwise-complete rows.

    One aggregate pass computes, per unordered pair, the count and co-moments over the
    rows where both values are present; r is null when either side is constant.
    """
    cols = list(cols)
    aggs = []
    pairs = []
    for i, a in enumerate(cols):
        for b in cols[i + 1:]:
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            xa = F.when(both, F.col(a).cast("double"))
            xb = F.when(both, F.col(b).cast("double"))
            tag = f"{i}_{cols.index(b)}"
            aggs += [F.count(xa).alias(f"n_{tag}"), F.covar_pop(xa, xb).alias(f"c_{tag}"),
                     F.var_pop(xa).alias(f"va_{tag}"), F.var_pop(xb).alias(f"vb_{tag}")]
            pairs.append((a, b, tag))
    moments = df.agg(*aggs)
    rows = []
    for a, b, tag in pairs:
        r = F.try_divide(F.col(f"c_{tag}"),
                         F.sqrt(F.col(f"va_{tag}") * F.col(f"vb_{tag}")))
        r = F.when((F.col(f"va_{tag}") > 0) & (F.col(f"vb_{tag}") > 0), F.least(F.lit(1.0), F.greatest(F.lit(-1.0), r)))
        for x, y in ((a, b), (b, a)):
            rows.append(F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"),
                                 F.col(f"n_{tag}").alias("n"), r.alias("r")))
    return moments.select(F.inline(F.array(*rows)))


def ols_line(df: DataFrame, x: str, y: str, by: Sequence[str]) -> DataFrame:
    """Least-squares line ``y = intercept + slope * x`` per group, with r2; null for constant x."""
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope(F.col(y).cast("double"), F.col(x).cast("double")).alias("slope"),
        F.regr_intercept(F.col(y).cast("double"), F.col(x).cast("double")).alias("intercept"),
        F.regr_r2(F.col(y).cast("double"), F.col(x).cast("double")).alias("r2"))


def dispersion(df: DataFrame, by: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """n, mean, sample variance and sample deviation of each measure per group, in long form."""
    stacked = df.select(*by, F.inline(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("_x")) for m in measures])))
    return (stacked.groupBy(*by, "measure").agg(
        F.count("_x").alias("n"), F.avg("_x").alias("mean"), F.var_samp("_x").alias("variance"))
        .withColumn("variance", F.when(F.col("n") >= 2, F.col("variance")))
        .withColumn("std", F.sqrt("variance")))


def share(part: str | Column, whole: str | Column) -> Column:
    return safe_ratio(part, whole)


def pooled_t_test(df: DataFrame, value: str, comparisons: Sequence[tuple[str, str, str, str]],
                  alpha: float = 0.05) -> DataFrame:
    """Student's tests of equal means with pooled variance, two-sided and for the first mean being larger.

    Each comparison is ``(name, column, a, b)``: rows where ``column`` is ``a`` against those where
    it is ``b``. All come from one aggregation. The statistic and what follows from it are null
    where it is undefined: an empty group, no degrees of freedom, or no variance.
    """
    sides = [F.when(F.col(column) == label, F.col(value).cast("double"))
             for _, column, *labels in comparisons for label in labels]
    moments = df.agg(*[f(x).alias(f"{name}{i}") for i, x in enumerate(sides)
                       for name, f in (("n", F.count), ("m", F.avg), ("v", F.var_pop))])
    rows = moments.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("comparison"),
                 *[F.col(f"{c}{2 * i + side}").alias(f"{long}_{label}") for side, label in enumerate("ab")
                   for c, long in (("n", "n"), ("m", "mean"), ("v", "var"))])
        for i, (name, *_) in enumerate(comparisons)])))
    n_a, n_b, df_ = F.col("n_a"), F.col("n_b"), F.col("df")
    pooled = F.try_divide(n_a * F.col("var_a") + n_b * F.col("var_b"), F.when(df_ >= 1, df_))
    error = F.sqrt(F.when(pooled > 0, pooled) * F.try_divide(n_a + n_b, n_a * n_b))
    t = F.try_divide(F.col("mean_a") - F.col("mean_b"), error)
    tested = rows.withColumn("df", n_a + n_b - 2).withColumn("t", t)
    tested = tested.withColumn("p", F.when(F.col("t").isNotNull(), t_two_sided_p("t", F.col("df").cast("double"))))
    return tested.select("comparison", "n_a", "mean_a", "n_b", "mean_b", "t", "df", F.col("p").alias("p_two_sided"),
                         F.when(F.col("t") > 0, F.col("p") / 2).otherwise(1 - F.col("p") / 2).alias("p_greater"),
                         (F.col("p") < alpha).alias("rejected"))
