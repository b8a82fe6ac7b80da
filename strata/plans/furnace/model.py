"""Final-temperature models for furnace batches, and their hyperparameter searches.

Rows are the batch feature table; the target is the last temperature reading. Batches
are split 75/25 by a seeded hash of the batch key, and five folds of the training part
(again by hashed key) score every candidate. The test part is touched once, after
the choice. Every fit is distributed over the batches.
"""

from __future__ import annotations

import json
from functools import reduce

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators import learn
from strata.operators.boosting import BoostedTrees, Boosting, boost
from strata.operators.sampling import split_by_hash
from strata.plans.furnace.features import FEATURES, TARGET, feature_table
from strata.sources import sinks
from strata.session import source_tag, table_path

SEED = 42
TEST_SHARE = 0.25
FOLDS = 5
CANDIDATES = {
    "linear": {},
    "forest": {"trees": 60, "depth": 6, "min_rows": 2},
    "boosted": {"trees": 40, "depth": 3, "rate": 0.1},
}
# Ranges sampled by the random search over the boosted model.
SEARCH_TRIALS = 20
SEARCH_DEPTH = (2, 5)
SEARCH_RATE = (0.05, 0.3)
SEARCH_TREES = (20, 100)  # at the lowest rate, 100 trees leave under one percent of the first error to learn
# Forest settings tried by successive halving, in grid order.
HALVING_GRID = [{"depth": d, "trees": t} for d in (3, 5, 7, 9) for t in (20, 50)]
# Boosting that stops by itself. With absolute error each tree moves a prediction by the rate at most, in degrees.
CURVE = {"depth": 4, "rate": 0.5, "loss": "absolute"}
CURVE_PATIENCE = 100
CURVE_TREES = 1000


def model_rows(spark: SparkSession, base: str, seed: int = SEED) -> DataFrame:
    """Batch features with a train/test part and, on training rows, a fold number."""
    rows = feature_table(spark, base).select("key", *[F.col(c).cast("double").alias(c) for c in FEATURES],
                                              F.col(TARGET).cast("double").alias(TARGET))
    rows = split_by_hash(rows, "key", {"train": 1 - TEST_SHARE, "test": TEST_SHARE}, seed)
    return learn.sized(learn.with_folds(rows, "key", FOLDS, seed))


def cv_maes(train: DataFrame, makers: list, rows_filter=None, inputs: list[str] = FEATURES) -> list[float]:
    """Fold-averaged mean absolute error of every estimator maker.

    All (candidate, fold) fits go to the thread pool at once, so Spark runs them side
    by side instead of one small job after another.
    """
    stages = learn.numeric_stages(inputs)
    data = train if rows_filter is None else train.where(rows_filter)

    def one(make, fold: int):
        return lambda: learn.regression_metrics(
            learn.fit(stages, make(), data.where(F.col("fold") != fold))
            .transform(data.where(F.col("fold") == fold)), TARGET)["mae"]

    flat = learn.run_parallel([one(m, f) for m in makers for f in range(FOLDS)])
    out = []
    for i in range(len(makers)):
        maes = [m for m in flat[i * FOLDS:(i + 1) * FOLDS] if m is not None]
        out.append(float(np.mean(maes)))
    return out


def watched_fold(train: DataFrame, fold: int) -> tuple[PipelineModel, DataFrame]:
    """Training rows for boosting, of which one fold is only watched; and the input stages, fitted on the others."""
    inputs = Pipeline(stages=learn.numeric_stages(FEATURES)).fit(train.where(F.col("fold") != fold))
    return inputs, inputs.transform(train).select(F.lit(fold).alias("data"), (F.col("fold") == fold).alias("watched"),
                                                  "features", F.col(TARGET).alias("label"))


def baseline_cv_mae(train: DataFrame) -> float:
    """MAE of predicting the fold-training mean, averaged over the folds (one aggregation)."""
    per_fold = train.groupBy("fold").agg(F.sum(TARGET).alias("fold_sum"), F.count(F.lit(1)).alias("fold_n"))
    everything = Window.partitionBy()
    means = per_fold.select("fold", ((F.sum("fold_sum").over(everything) - F.col("fold_sum"))
                                     / (F.sum("fold_n").over(everything) - F.col("fold_n"))).alias("m"))
    maes = (train.join(F.broadcast(means), "fold").groupBy("fold")
            .agg(F.avg(F.abs(F.col(TARGET) - F.col("m"))).alias("mae")))
    return float(maes.agg(F.avg("mae")).first()[0])


def furnace_temperature_model_job(spark: SparkSession, base: str) -> DataFrame:
    """Linear, forest and boosted regressors against the training-mean baseline.

    The candidate with the lowest cross-validated MAE is refitted on all training rows,
    stored, and its ranked feature importances written beside it.
    """
    rows = model_rows(spark, base)
    train, test = rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test")
    stages = learn.numeric_stages(FEATURES)
    makers = [lambda n=name, p=params: learn.regressor(n, TARGET, **p) for name, params in CANDIDATES.items()]
    results = list(zip(CANDIDATES, cv_maes(train, makers)))
    fitted = learn.run_parallel([lambda n=name, p=params: learn.fit(stages, learn.regressor(n, TARGET, **p), train)
                                 for name, params in CANDIDATES.items()])
    out = []
    for (name, mae_cv), model in zip(results, fitted):
        out.append((name, mae_cv, learn.regression_metrics(model.transform(test), TARGET)["mae"]))
    mean = train.agg(F.avg(TARGET)).first()[0]
    base_test = test.agg(F.avg(F.abs(F.col(TARGET) - F.lit(mean)))).first()[0]
    out.append(("baseline", baseline_cv_mae(train), base_test))

    best = min(range(len(results)), key=lambda i: results[i][1])
    tag = source_tag(base)
    learn.save_model(fitted[best], table_path(spark, f"furnace_temperature_model_{tag}/model"))
    ranked = learn.ranked_importances(fitted[best], FEATURES, train)
    sinks.write_table(spark.createDataFrame([(i + 1, f, float(v)) for i, (f, v) in enumerate(ranked)],
                                            "rank int, feature string, importance double"),
                      table_path(spark, f"furnace_temperature_model_{tag}/importances"))
    rows.unpersist()
    return spark.createDataFrame(out, "model string, mae_cv double, mae_test double")


def furnace_cv_stability_job(spark: SparkSession, base: str, folds: int = 10, repeats: int = 3,
                             seed: int = SEED) -> DataFrame:
    """Mean and spread of every model's error over repeated cross-validation.

    All models share the folds. Within a repeat every training batch is predicted once, by a
    model that did not see it, so the spread shows whether one model's lead exceeds the noise.
    """
    rows = model_rows(spark, base, seed)
    train = rows.where(F.col("split") == "train")
    repeated = [learn.with_folds(train, "key", folds, seed + 1 + r) for r in range(repeats)]
    stages = learn.numeric_stages(FEATURES)

    def error(name: str, data: DataFrame, fold: int) -> float | None:
        seen, unseen = data.where(F.col("fold") != fold), data.where(F.col("fold") == fold)
        if name == "baseline":
            scored = unseen.withColumn("prediction", F.lit(seen.agg(F.avg(TARGET)).first()[0]))
        else:
            scored = learn.fit(stages, learn.regressor(name, TARGET, **CANDIDATES[name]), seen).transform(unseen)
        return learn.regression_metrics(scored, TARGET)["mae"]

    out = []
    for name in (*CANDIDATES, "baseline"):
        maes = learn.run_parallel([lambda d=data, k=k: error(name, d, k) for data in repeated for k in range(folds)])
        maes = [m for m in maes if m is not None]
        out.append((name, len(maes), float(np.mean(maes)), float(np.std(maes, ddof=1))))
    rows.unpersist()
    return spark.createDataFrame(out, "model string, folds long, mae_mean double, mae_std double")


def sample_trials(trials: int, seed: int) -> list[dict]:
    """Seeded draws: depth a uniform integer, learning rate and tree count log-uniform."""
    rng = np.random.default_rng(seed)
    out = []
    for _ in range(trials):
        out.append({"depth": int(rng.integers(SEARCH_DEPTH[0], SEARCH_DEPTH[1] + 1)),
                    "rate": float(round(np.exp(rng.uniform(np.log(SEARCH_RATE[0]), np.log(SEARCH_RATE[1]))), 4)),
                    "trees": int(round(np.exp(rng.uniform(np.log(SEARCH_TREES[0]), np.log(SEARCH_TREES[1])))))})
    return out


def furnace_random_search_job(spark: SparkSession, base: str, trials: int = SEARCH_TRIALS,
                              seed: int = SEED) -> DataFrame:
    """Sampled settings of the boosted model by fold-averaged absolute error; all trials and folds grow side by side."""
    rows = model_rows(spark, base, SEED)
    train = rows.where(F.col("split") == "train")
    params = sample_trials(trials, seed)
    folds = learn.run_parallel([lambda k=k: watched_fold(train, k)[1] for k in range(FOLDS)])
    grown = boost(reduce(DataFrame.unionByName, folds), [Boosting(k, **p) for p in params for k in range(FOLDS)])
    errors = np.array([model.errors[-1][1] for model in grown]).reshape(trials, FOLDS)
    maes = np.nanmean(errors, axis=1).tolist()  # a fold without rows has no error
    best = min(range(trials), key=lambda i: (maes[i], i))
    rows.unpersist()
    return spark.createDataFrame(
        [(i + 1, json.dumps(p, sort_keys=True), maes[i], i == best) for i, p in enumerate(params)],
        "trial int, params string, mae_cv double, best boolean")


def furnace_halving_search_job(spark: SparkSession, base: str, seed: int = SEED) -> DataFrame:
    """Successive halving over the forest grid.

    With ``c`` candidates there are ``ceil(log2 c)`` rounds; round ``r`` (from 0) trains
    on the rows whose seeded hash falls below ``2 ** (r - last)``, so the share doubles
    and the last round uses every training row. The better half, rounded up, survives;
    ties go to the earlier grid point.
    """
    from strata.operators.sampling import unit_hash

    rows = model_rows(spark, base, SEED)
    train = rows.where(F.col("split") == "train").withColumn("_u", unit_hash(seed + 1, "key")).cache()
    alive = list(range(len(HALVING_GRID)))
    rounds = int(np.ceil(np.log2(len(HALVING_GRID))))
    out = []
    for r in range(rounds):
        share = 2.0 ** (r - (rounds - 1))
        cond = F.col("_u") < F.lit(share) if share < 1 else None
        used = train.count() if cond is None else train.where(cond).count()
        scores = cv_maes(train, [lambda p=HALVING_GRID[i]: learn.regressor("forest", TARGET, seed=seed, **p)
                                 for i in alive], cond)
        maes = dict(zip(alive, scores))
        keep = sorted(alive, key=lambda i: (maes[i], i))[: (len(alive) + 1) // 2]
        for i in alive:
            out.append((r, json.dumps(HALVING_GRID[i], sort_keys=True), used, maes[i], i in keep))
        alive = sorted(keep)
    train.unpersist()
    rows.unpersist()
    return spark.createDataFrame(out, "round int, candidate string, rows_used long, mae_cv double, survives boolean")


def furnace_feature_elimination_job(spark: SparkSession, base: str, kind: str = "linear") -> DataFrame:
    """Drop the weakest input again and again, and keep the inputs that predict best.

    Each step refits the model without the input that mattered least to the one before, down to a
    single input. All steps share the folds. The model on the chosen inputs is stored.
    """
    rows = model_rows(spark, base)
    train = rows.where(F.col("split") == "train")
    inputs, dropped, steps, models = list(FEATURES), None, [], []
    while inputs:
        estimator = lambda: learn.regressor(kind, TARGET, **CANDIDATES[kind])
        (mae,) = cv_maes(train, [estimator], inputs=inputs)
        models.append(learn.fit(learn.numeric_stages(inputs), estimator(), train))
        steps.append((len(steps), dropped, len(inputs), mae))
        dropped = learn.ranked_importances(models[-1], inputs, train)[-1][0]
        inputs = [name for name in inputs if name != dropped]
    best = min(steps, key=lambda step: (step[3], step[2]))
    learn.save_model(models[best[0]], table_path(spark, f"furnace_fewest_inputs_{source_tag(base)}/model"))
    rows.unpersist()
    return spark.createDataFrame([(*step, step is best) for step in steps],
                                 "step int, dropped string, inputs_left int, mae_cv double, chosen boolean")


def furnace_boosting_curve_job(spark: SparkSession, base: str, patience: int = CURVE_PATIENCE,
                               most: int = CURVE_TREES) -> DataFrame:
    """How many boosted trees the model needs: mean absolute errors after every tree.

    One fold of the training rows is only watched, the others are fitted for the lowest absolute error. Trees are
    added until ``patience`` in a row bring no new lowest error on the watched rows. The model with the
    chosen number of trees is stored.
    """
    rows = model_rows(spark, base)
    train = rows.where(F.col("split") == "train")
    inputs, watched = watched_fold(train, 0)
    (grown,) = boost(watched, [Boosting(0, most, **CURVE)], patience)
    best = min(range(len(grown.errors)), key=lambda n: grown.errors[n][1]) + 1
    model = BoostedTrees.of(grown, CURVE["rate"], best)
    learn.save_model(PipelineModel([*inputs.stages, model]), table_path(spark, f"furnace_boosted_{source_tag(base)}/model"))
    rows.unpersist()
    return spark.createDataFrame([(n, *errors, n == best) for n, errors in enumerate(grown.errors, 1)],
                                 "trees int, mae_train double, mae_watched double, chosen boolean")
