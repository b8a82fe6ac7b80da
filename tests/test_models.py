"""Model jobs on the sf0.01 tables: each meets the quality bar its purpose sets, and
searches and splits keep their structure."""

import json

import pytest

from strata.plans.billing import masking
from strata.plans.billing import model as billing_model
from strata.plans.furnace import model as furnace_model
from strata.plans.refining import model as gold_model
from strata.plans.rides import model as ride_model
from strata.plans.text import model as text_model


def rows_by(df, *keys):
    return {tuple(r[k] for k in keys): r for r in df.collect()}


def test_furnace_temperature_model_beats_mean(spark, sf001):
    got = rows_by(furnace_model.furnace_temperature_model_job(spark, sf001), "model")
    assert set(got) == {("linear",), ("forest",), ("boosted",), ("baseline",)}
    best = min((k for k in got if k != ("baseline",)), key=lambda k: got[k]["mae_cv"])
    assert got[best]["mae_test"] < got[("baseline",)]["mae_test"]


def test_furnace_cv_stability_counts_every_fold(spark, sf001):
    got = rows_by(furnace_model.furnace_cv_stability_job(spark, sf001, folds=3, repeats=2), "model")
    assert {k: r["folds"] for k, r in got.items()} == {(m,): 6 for m in ("linear", "forest", "boosted", "baseline")}
    assert min(got, key=lambda k: got[k]["mae_mean"]) != ("baseline",)
    assert all(r["mae_std"] > 0 for r in got.values())


def test_gold_recovery_model_beats_mean(spark, sf001):
    got = rows_by(gold_model.gold_recovery_model_job(spark, sf001), "model", "target")
    assert len(got) == 6
    overall = {m: r["weighted_smape"] for (m, _), r in got.items()}
    assert min(overall, key=overall.get) != "baseline"


def test_recovery_and_smape_by_hand(spark):
    df = spark.createDataFrame([(8.0, 20.0, 2.0)], "f double, c double, t double")
    assert df.select(gold_model.recovery(df.f, df.c, df.t)).first()[0] == pytest.approx(100 * 20 * 6 / (8 * 18))
    pairs = spark.createDataFrame([(100.0, 50.0), (0.0, 0.0)], "y double, p double")
    assert pairs.agg(gold_model.smape(pairs.y, pairs.p)).first()[0] == pytest.approx(100 / 3)


def test_furnace_halving_search_keeps_one(spark, sf001):
    rows = furnace_model.furnace_halving_search_job(spark, sf001).collect()
    rounds = sorted({r["round"] for r in rows})
    assert len([r for r in rows if r["round"] == rounds[-1] and r["survives"]]) == 1
    used = [next(r["rows_used"] for r in rows if r["round"] == k) for k in rounds]
    assert used == sorted(used) and used[0] < used[-1]
    for k in rounds[1:]:
        before = {r["candidate"] for r in rows if r["round"] == k - 1 and r["survives"]}
        assert {r["candidate"] for r in rows if r["round"] == k} == before


def test_furnace_random_search_marks_best(spark, sf001):
    rows = furnace_model.furnace_random_search_job(spark, sf001, trials=4).collect()
    assert [r["trial"] for r in rows] == [1, 2, 3, 4]
    best = [r for r in rows if r["best"]]
    assert len(best) == 1 and best[0]["mae_cv"] == min(r["mae_cv"] for r in rows)
    assert all(set(json.loads(r["params"])) == {"depth", "rate", "trees"} for r in rows)


def test_plan_recommendation_beats_baseline(spark, sf001):
    got = rows_by(billing_model.plan_recommendation_model_job(spark, sf001), "model", "split")
    models = {m for m, _ in got} - {"baseline"}
    chosen = max(models, key=lambda m: got[(m, "validation")]["accuracy"])
    assert got[(chosen, "test")]["accuracy"] >= got[("baseline", "test")]["accuracy"]


def test_plan_grid_search(spark, sf001):
    rows = billing_model.plan_grid_search_job(spark, sf001).collect()
    assert len(rows) == 50
    best = [r for r in rows if r["best"]]
    assert len(best) == 1
    top = max(r["accuracy"] for r in rows)
    first = min((r["max_depth"], r["num_trees"]) for r in rows if r["accuracy"] == top)
    assert (best[0]["max_depth"], best[0]["num_trees"]) == first


def test_ride_quote_miss_model(spark, sf001):
    got = rows_by(ride_model.ride_quote_miss_model_job(spark, sf001), "split")
    test = got[("test",)]
    assert test["roc_auc"] > 0.5
    majority = max(test["positives"], test["rows"] - test["positives"]) / test["rows"]
    assert test["accuracy"] >= majority


def test_ride_demand_forecast_beats_previous_hour(spark, sf001):
    got = rows_by(ride_model.ride_demand_forecast_job(spark, sf001), "model", "split")
    assert {s: sorted(m for m, of in got if of == s) for s in ("validation", "test")} == dict.fromkeys(
        ("validation", "test"), sorted([*ride_model.DEMAND_CANDIDATES, "lag_1"]))
    valid = {m: r["rmse"] for (m, s), r in got.items() if s == "validation" and m != "lag_1"}
    chosen = min(valid, key=valid.get)
    assert got[(chosen, "test")]["rmse"] < got[("lag_1", "test")]["rmse"]


def test_toxic_classifier_and_roc(spark, sf001):
    got = rows_by(text_model.toxic_comment_classifier_job(spark, sf001), "variant")
    assert len(got) == 6
    chosen = max(got, key=lambda k: got[k]["f1_cv"])
    out, _, model, cut, test, rows = text_model.train_classifier(spark, sf001)
    p = test.agg({"toxic": "avg"}).first()[0]
    assert got[chosen]["f1_test"] > 2 * p / (1 + p)
    curve = text_model.toxic_roc_curve_job(spark, sf001).collect()
    assert curve[0]["auc"] > 0.5
    assert max(r["threshold"] for r in curve) == float("inf")


def test_a_term_of_one_document_reaches_the_toxicity_model(spark):
    # made-up comments; one word occurs once
    rows = spark.createDataFrame([(1, ["awful", "rarest"], 1.0), (2, ["kind"], 0.0), (3, ["awful"], 1.0),
                                  (4, ["kind"], 0.0)], "doc_id long, tokens array<string>, toxic double")
    asked = spark.createDataFrame([(1, ["rarest"]), (2, [])], "doc_id long, tokens array<string>")
    for features in text_model.FEATURES:
        model = text_model.fit_variant(rows, features, "as_is")
        score = {r["doc_id"]: r["score"] for r in text_model.predict(model, asked, 0.5).collect()}
        assert score[1] > score[2]


def test_feature_masking_check(spark, sf001):
    row = masking.feature_masking_check_job(spark, sf001).first()
    assert row["r2_masked"] == pytest.approx(row["r2_original"], abs=1e-9)
    assert row["restore_error"] < 1e-6 * 1e5
