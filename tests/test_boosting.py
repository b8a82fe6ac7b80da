"""Boosting that stops by itself."""

import random

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from strata.operators.boosting import BoostedTrees, Boosting, boost
from strata.operators.learn import regression_metrics, regressor, stopping_point
from strata.plans.furnace import model
from strata.plans.furnace.features import TARGET
from strata.session import source_tag, table_path


def test_stop_after_a_flat_stretch():
    assert stopping_point([5, 4, 4, 4, 3], 2) == 4
    assert stopping_point([5, 4, 4, 3, 3], 2) is None
    assert stopping_point([5, 4, 3, 2], 2) is None and stopping_point([], 2) is None
    assert stopping_point([1, 2, 2, 0], 3) is None and stopping_point([1, 2, 2, 1], 3) == 4


def test_the_stored_model_has_the_lowest_watched_error(spark, sf001):
    patience = 8
    curve = sorted(model.furnace_boosting_curve_job(spark, sf001, patience=patience, most=64).collect())
    assert [r["trees"] for r in curve] == list(range(1, len(curve) + 1))
    best = min(curve, key=lambda r: (r["mae_watched"], r["trees"]))
    assert [r for r in curve if r["chosen"]] == [best]
    assert len(curve) == min(best["trees"] + patience, 64)
    kept = PipelineModel.load(table_path(spark, f"furnace_boosted_{source_tag(sf001)}/model"))
    train = model.model_rows(spark, sf001).where("split = 'train'")
    watched = train.where("fold = 0")
    assert abs(regression_metrics(kept.transform(watched), TARGET)["mae"] - best["mae_watched"]) < 1e-6
    mean = train.where("fold > 0").agg(F.avg(TARGET)).first()[0]
    assert best["mae_watched"] < watched.agg(F.avg(F.abs(F.col(TARGET) - mean))).first()[0]


@pytest.fixture(scope="module")
def measured(spark):
    """Made-up rows with few values for each input, so that bins hold one value each."""
    draw = random.Random(3)
    rows = []
    for i in range(400):
        a, b, c = (float(draw.randrange(10)) for _ in range(3))
        rows.append((i % 2, i % 5 == 0, a, b, c, 3 * a + b * b / 9 + a * (c > 4) + draw.gauss(0, 1)))
    df = spark.createDataFrame(rows, "data int, watched boolean, a double, b double, c double, label double")
    return VectorAssembler(inputCols=["a", "b", "c"], outputCol="features").transform(df).cache()


@pytest.mark.parametrize("loss", ["squared", "absolute"])
def test_models_side_by_side_equal_models_fitted_alone(spark, measured, loss):
    models = [Boosting(data, trees, depth, rate, loss) for data in (0, 1) for trees, depth, rate in ((4, 3, 0.3), (7, 2, 0.1))]
    for model, grown in zip(models, boost(measured, models)):
        rows = measured.where(F.col("data") == model.data)
        alone = regressor("boosted", "label", **{k: v for k, v in model._asdict().items() if k != "data"}).fit(rows.where("not watched"))
        for errors, part in zip(zip(*grown.errors), ("not watched", "watched")):
            assert errors == pytest.approx(alone.evaluateEachIteration(rows.where(part), "absolute"))
        kept = BoostedTrees.of(grown, model.rate, 3).transform(rows.where("watched"))
        assert regression_metrics(kept, "label")["mae"] == pytest.approx(grown.errors[2][1])


def test_more_models_take_no_more_jobs(spark, measured):
    def jobs(models: int) -> int:
        spark.sparkContext.setJobGroup(f"boosting-{models}", "")
        boost(measured, [Boosting(0, 3, 2, 0.1 + i / 100) for i in range(models)])
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"boosting-{models}"))

    try:
        assert jobs(60) <= jobs(1) + 3
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
