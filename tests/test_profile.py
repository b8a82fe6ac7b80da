"""Column profile against a brute-force computation on rows the test builds."""

import statistics
from datetime import datetime

import numpy as np

from strata.operators.profile import column_profile


def test_profile_matches_brute_force(spark):
    # made-up rows with nulls, repeated values and a tie for the most frequent text
    rows = [(1, 2.5, "b", datetime(2026, 3, 1, 8)), (2, None, "a", None), (2, 2.5, "a", datetime(2026, 3, 1, 8)),
            (None, 7.0, "b", datetime(2026, 3, 2, 9)), (5, -1.0, None, datetime(2026, 3, 2, 9)),
            (5, 2.5, "c", None)]
    df = spark.createDataFrame(rows, "n bigint, x double, s string, t timestamp_ntz")
    got = {r["column_name"]: r for r in column_profile(df).collect()}
    assert got["n"]["data_type"] == "bigint" and got["t"]["data_type"] == "timestamp_ntz"
    for i, name in enumerate(["n", "x", "s", "t"]):
        values = [r[i] for r in rows if r[i] is not None]
        r = got[name]
        assert (r["non_null"], r["nulls"], r["distinct"]) == (len(values), len(rows) - len(values), len(set(values)))
        texts = [str(v) if not isinstance(v, (int, float)) or isinstance(v, bool) else None for v in values]
        if name in ("s",):
            counts = {v: texts.count(v) for v in set(texts)}
            best = min(counts, key=lambda v: (-counts[v], v))
            assert (r["top"], r["top_count"]) == (best, counts[best])
        if name in ("n", "x"):
            v = [float(a) for a in values]
            assert abs(r["mean"] - statistics.mean(v)) < 1e-12
            assert abs(r["std"] - statistics.stdev(v)) < 1e-12
            assert (r["min"], r["max"]) == (min(v), max(v))
            for q, col in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
                assert abs(r[col] - float(np.quantile(v, q))) < 1e-12
        else:
            assert r["mean"] is None and r["q50"] is None
