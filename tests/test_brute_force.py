"""Jobs without a SQL statement, checked against brute-force computations."""

import math
import os

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from strata.operators.stats import welch_t_test
from strata.plans.furnace import features
from strata.plans.furnace import reference as furnace_reference
from strata.plans.product import segments
from tests.oracle import duck


def student_t_two_sided(t: float, df: float) -> float:
    """Two-sided p-value by numeric integration of the t density."""
    x = np.linspace(abs(t), abs(t) + 400.0, 2_000_001)
    log_c = math.lgamma((df + 1) / 2) - math.lgamma(df / 2) - 0.5 * math.log(df * math.pi)
    pdf = np.exp(log_c - (df + 1) / 2 * np.log1p(x * x / df))
    return float(2 * np.trapezoid(pdf, x))


def welch(a, b):
    a, b = np.asarray(a, float), np.asarray(b, float)
    va, vb = a.var(ddof=1) / len(a), b.var(ddof=1) / len(b)
    t = (a.mean() - b.mean()) / math.sqrt(va + vb)
    dof = (va + vb) ** 2 / (va ** 2 / (len(a) - 1) + vb ** 2 / (len(b) - 1))
    return t, dof, student_t_two_sided(t, dof)


def test_welch_test_on_built_rows(spark):
    rng = np.random.default_rng(5)
    # made-up samples with unequal sizes and spreads
    a, b = rng.normal(10, 2, 40), rng.normal(11, 5, 25)
    rows = [("a", float(v)) for v in a] + [("b", float(v)) for v in b] + [("c", 99.0), ("a", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    r = welch_t_test(df, "v", F.col("g"), "a", "b").first()
    t, dof, p = welch(a, b)
    assert (r["n1"], r["n2"]) == (40, 25)
    assert abs(r["t"] - t) < 1e-9 and abs(r["df"] - dof) < 1e-9
    assert abs(r["p_value"] - p) < 1e-7
    assert r["reject"] == (p < 0.05)


def test_exp_group_ttest_matches_brute_force(spark, sf001):
    feed = pd.read_parquet(os.path.join(sf001, "feed_actions.parquet")).drop_duplicates()
    per = feed.groupby("user_id").agg(views=("action", lambda s: (s == "view").sum()),
                                      likes=("action", lambda s: (s == "like").sum()),
                                      groups=("exp_group", "nunique"), exp_group=("exp_group", "min"))
    per = per[(per.views >= 1) & (per.groups == 1)]
    per["ctr"] = per.likes / per.views
    t, dof, _ = welch(per[per.exp_group == 1].ctr, per[per.exp_group == 2].ctr)
    r = segments.exp_group_ctr_ttest_job(spark, sf001).first()
    assert abs(r["t"] - t) < 1e-9 and abs(r["df"] - dof) < 1e-9


def test_sample_rows_exact_size_and_stable(spark, sf001):
    feed = spark.read.parquet(os.path.join(sf001, "feed_actions.parquet"))
    a = segments.sample_rows(feed, 500, 42).collect()
    b = segments.sample_rows(feed.repartition(7), 500, 42).collect()
    c = segments.sample_rows(feed, 500, 43).collect()
    assert len(a) == 500 and sorted(map(tuple, a)) == sorted(map(tuple, b))
    assert sorted(map(tuple, a)) != sorted(map(tuple, c))
    table = {tuple(r) for r in feed.collect()}
    assert all(tuple(r) in table for r in a)


def test_prune_correlated_matches_greedy_walk(spark, sf001):
    feats = duck(sf001).execute(furnace_reference.statements()["furnace_batch_features"]).fetchdf()
    corr = feats[features.FEATURES].astype(float).corr()
    kept, want = [], []
    for f in features.FEATURES:
        ok = all(abs(corr.loc[k, f]) <= features.PRUNE_THRESHOLD for k in kept)
        want.append((f, ok))
        if ok:
            kept.append(f)
    got = [(r["feature"], r["kept"]) for r in features.prune_correlated_features_job(spark, sf001).collect()]
    assert got == want
