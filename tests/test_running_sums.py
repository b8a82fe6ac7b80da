"""Range-partitioned running sums and the ROC curve against brute force."""

import random

from strata.operators.aggregate import running_sums_desc
from strata.plans.text.model import roc_curve


def test_running_sums_match_brute_force(spark):
    rng = random.Random(7)
    rows = [(float(i), rng.randint(0, 5), rng.randint(0, 3)) for i in range(500)]
    df = spark.createDataFrame(rows, "s double, a long, b long")
    got = {r["s"]: (r["cum_a"], r["cum_b"]) for r in running_sums_desc(df, "s", ["a", "b"], 7).collect()}
    ca = cb = 0
    for s, a, b in sorted(rows, reverse=True):
        ca, cb = ca + a, cb + b
        assert got[s] == (ca, cb)


def test_roc_curve_matches_brute_force(spark):
    rng = random.Random(3)
    # made-up scores with ties and both labels
    rows = [(round(rng.random(), 1), int(rng.random() < 0.3)) for _ in range(300)]
    df = spark.createDataFrame(rows, "score double, toxic int")
    curve = sorted(roc_curve(df, "score", "toxic", 5).collect(), key=lambda r: -r["threshold"])
    P = sum(y for _, y in rows)
    N = len(rows) - P
    thresholds = [float("inf")] + sorted({s for s, _ in rows}, reverse=True)
    assert [r["threshold"] for r in curve] == thresholds
    pts = []
    for t in thresholds:
        tp = sum(1 for s, y in rows if s >= t and y == 1)
        fp = sum(1 for s, y in rows if s >= t and y == 0)
        pts.append((fp / N, tp / P))
    for r, (fpr, tpr) in zip(curve, pts):
        assert abs(r["fpr"] - fpr) < 1e-12 and abs(r["tpr"] - tpr) < 1e-12
    auc = sum((x1 - x0) * (y1 + y0) / 2 for (x0, y0), (x1, y1) in zip(pts, pts[1:]))
    assert all(abs(r["auc"] - auc) < 1e-12 for r in curve)
