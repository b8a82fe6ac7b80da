"""Backward elimination of the furnace model's inputs."""

from strata.plans.furnace import model
from strata.plans.furnace.features import FEATURES


def test_inputs_go_one_by_one(spark, sf001):
    steps = sorted(model.furnace_feature_elimination_job(spark, sf001).collect())
    assert [s["inputs_left"] for s in steps] == list(range(len(FEATURES), 0, -1))
    dropped = [s["dropped"] for s in steps]
    assert dropped[0] is None and len(set(dropped[1:])) == len(FEATURES) - 1 and set(dropped[1:]) < set(FEATURES)
    best = min(steps, key=lambda s: (s["mae_cv"], s["inputs_left"]))
    assert [s for s in steps if s["chosen"]] == [best]
    assert best["mae_cv"] <= steps[0]["mae_cv"]
