"""Furnace jobs against their DuckDB statements on the sf0.01 tables."""

import pytest

from strata.plans.furnace import features, reference
from tests.oracle import compare, duck

JOBS = {
    "furnace_batch_features": features.furnace_batch_features_job,
    "faulty_batches": features.faulty_batches_job,
    "batch_first_last_temperature": features.batch_first_last_temperature_job,
    "heating_duration_stats": features.heating_duration_stats_job,
    "standardize_features": features.standardize_features_job,
}


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference(spark, sf001, con, name):
    compare(JOBS[name](spark, sf001), con, reference.statements()[name])


def test_correlation_is_symmetric_and_bounded(spark, sf001):
    rows = features.furnace_feature_correlation_job(spark, sf001).collect()
    r = {(x["x"], x["y"]): x["r"] for x in rows}
    names = features.FEATURES + [features.TARGET]
    assert len(rows) == len(names) * (len(names) - 1)
    for (a, b), v in r.items():
        assert v is None or -1.0 <= v <= 1.0
        assert r[(b, a)] == v


def test_prune_walk_drops_later_feature():
    spark_rows = [{"x": "a", "y": "b", "r": 0.95}, {"x": "b", "y": "a", "r": 0.95},
                  {"x": "a", "y": "c", "r": 0.2}, {"x": "c", "y": "a", "r": 0.2},
                  {"x": "b", "y": "c", "r": 0.99}, {"x": "c", "y": "b", "r": 0.99}]

    class Rows:
        def collect(self):
            return spark_rows

    out = features.prune_correlated(Rows(), ["a", "b", "c"])
    assert out == [("a", None, True), ("b", 0.95, False), ("c", 0.2, True)]
