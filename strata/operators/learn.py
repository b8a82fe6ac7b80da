"""Model training helpers on Spark ML: pipelines, seeded folds, metrics and parallel fits.

Estimators are Spark ML's, so fitting is distributed over the rows; metrics are single
aggregations over the scored rows. Fold and split membership come from a seeded hash
of a key, so they never depend on partitioning. Independent fits (candidates, folds,
grid points) are submitted from a small thread pool, which lets Spark schedule their
jobs side by side, the way ``CrossValidator(parallelism=...)`` does.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (DecisionTreeClassifier, GBTClassifier, LogisticRegression,
                                       RandomForestClassifier)
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.ordered import running_totals
from strata.operators.sampling import unit_hash
from strata.session import stored

FIT_THREADS = 8
SEED = 42


def sized(df: DataFrame, rows_per_partition: int = 200_000) -> DataFrame:
    """Cache a training frame spread over partitions of a bounded number of rows.

    Iterative learners run several jobs per iteration, each with one task per
    partition; a small training set on one partition avoids paying that per-task cost
    hundreds of times, while a large one still spreads across the cluster. The frame is
    stored first, so counting its rows does not compute them twice.
    """
    rows = stored(df, "training-rows")
    return rows.repartition(max(1, -(-rows.count() // rows_per_partition))).cache()


def with_folds(df: DataFrame, key: str, k: int, seed: int, name: str = "fold") -> DataFrame:
    """Fold number 0..k-1 from a seeded hash of ``key``."""
    return df.withColumn(name, F.least(F.floor(unit_hash(seed + 7919, key) * k), F.lit(k - 1)).cast("int"))


def with_stratified_folds(df: DataFrame, key: str, label: str, k: int, seed: int, name: str = "fold") -> DataFrame:
    """Fold number 0..k-1, dealt out within each class, so that its fold sizes differ by one at most.

    Rows are dealt in the order of a seeded hash of ``key``, which must be unique.
    """
    place = F.xxhash64(F.lit(seed + 7919), F.col(key))
    ranked = running_totals(df, [label], [place, key], {"_rank": F.lit(1)})
    return ranked.withColumn(name, ((F.col("_rank") - 1) % k).cast("int")).drop("_rank", "_rank_total")


def numeric_stages(numeric: Sequence[str], categorical: Sequence[str] = (), out: str = "features") -> list:
    """Mean imputation of numeric inputs, index codes for categories, one vector column.

    Every statistic (means, category levels) is learned from the rows the pipeline is
    fitted on, so held-out rows never inform them.
    """
    numeric = list(numeric)
    stages: list = []
    filled = [f"{c}__f" for c in numeric]
    if numeric:
        stages.append(Imputer(inputCols=numeric, outputCols=filled, strategy="mean"))
    coded = []
    for c in categorical:
        stages.append(StringIndexer(inputCol=c, outputCol=f"{c}__i", handleInvalid="keep",
                                    stringOrderType="alphabetAsc"))
        coded.append(f"{c}__i")
    stages.append(VectorAssembler(inputCols=filled + coded, outputCol=out, handleInvalid="keep"))
    return stages


def regressor(kind: str, label: str, seed: int = SEED, **params):
    if kind == "linear":
        return LinearRegression(labelCol=label, featuresCol="features", regParam=params.get("reg", 0.0),
                                elasticNetParam=0.0, standardization=True)
    if kind == "forest":
        return RandomForestRegressor(labelCol=label, featuresCol="features", seed=seed,
                                     numTrees=params.get("trees", 50), maxDepth=params.get("depth", 6),
                                     minInstancesPerNode=params.get("min_rows", 1))
    if kind == "boosted":
        return GBTRegressor(labelCol=label, featuresCol="features", seed=seed,
                            maxIter=params.get("trees", 50), maxDepth=params.get("depth", 4),
                            stepSize=params.get("rate", 0.1), lossType=params.get("loss", "squared"))
    raise ValueError(f"unknown regressor {kind}")


def classifier(kind: str, label: str, seed: int = SEED, weight: str | None = None, **params):
    """A classifier; ``weight`` names a column that says how much each row counts in the fit."""
    estimator = _classifier(kind, label, seed, **params)
    return estimator.setWeightCol(weight) if weight else estimator


def _classifier(kind: str, label: str, seed: int, **params):
    if kind == "tree":
        return DecisionTreeClassifier(labelCol=label, featuresCol="features", seed=seed,
                                      maxDepth=params.get("depth", 5))
    if kind == "forest":
        return RandomForestClassifier(labelCol=label, featuresCol="features", seed=seed,
                                      numTrees=params.get("trees", 50), maxDepth=params.get("depth", 6))
    if kind == "logistic":
        return LogisticRegression(labelCol=label, featuresCol="features", regParam=params.get("reg", 0.0),
                                  maxIter=params.get("iters", 100))
    if kind == "boosted":
        return GBTClassifier(labelCol=label, featuresCol="features", seed=seed,
                             maxIter=params.get("trees", 50), maxDepth=params.get("depth", 4),
                             stepSize=params.get("rate", 0.1), subsamplingRate=params.get("subsample", 1.0),
                             minInstancesPerNode=params.get("min_rows", 1))
    raise ValueError(f"unknown classifier {kind}")


def fit(stages: list, estimator, train: DataFrame) -> PipelineModel:
    return Pipeline(stages=[*stages, estimator]).fit(train)


def stopping_point(errors: Sequence[float], patience: int) -> int | None:
    """Number of errors after which ``patience`` in a row have brought no new lowest; null if they never do."""
    lowest = 0
    for n, error in enumerate(errors):
        if error < errors[lowest]:
            lowest = n
        elif n - lowest >= patience:
            return n + 1
    return None


def regression_metrics(scored: DataFrame, label: str, prediction: str = "prediction") -> dict:
    """MAE, RMSE and R^2 in one aggregation over the scored rows."""
    y, p = F.col(label).cast("double"), F.col(prediction).cast("double")
    r = scored.agg(F.count(F.lit(1)).alias("n"), F.avg(F.abs(y - p)).alias("mae"),
                   F.avg((y - p) * (y - p)).alias("mse"), F.var_pop(y).alias("var")).first()
    if not r["n"]:
        return {"rows": 0, "mae": None, "rmse": None, "r2": None}
    r2 = 1.0 - r["mse"] / r["var"] if r["var"] else None
    return {"rows": r["n"], "mae": r["mae"], "rmse": r["mse"] ** 0.5, "r2": r2}


def classification_metrics(scored: DataFrame, label: str, prediction: str = "prediction",
                           score: Column | None = None) -> dict:
    """Rows, positives, accuracy and positive-class precision, recall and F1; the confusion matrix
    (``tp``, ``fp``, ``fn``, ``tn``) and the share predicted positive; ROC area when a score column is given."""
    y, p = F.col(label).cast("double"), F.col(prediction).cast("double")
    r = scored.agg(
        F.count(F.lit(1)).alias("n"), F.sum(y).alias("pos"),
        F.sum(F.when(y == p, 1).otherwise(0)).alias("hit"),
        F.sum(F.when((y == 1) & (p == 1), 1).otherwise(0)).alias("tp"),
        F.sum(F.when((y == 0) & (p == 1), 1).otherwise(0)).alias("fp"),
        F.sum(F.when((y == 1) & (p == 0), 1).otherwise(0)).alias("fn")).first()
    n, tp, fp, fn = r["n"] or 0, r["tp"] or 0, r["fp"] or 0, r["fn"] or 0
    precision = tp / (tp + fp) if tp + fp else 0.0
    recall = tp / (tp + fn) if tp + fn else 0.0
    f1 = 2 * precision * recall / (precision + recall) if precision + recall else 0.0
    out = {"rows": n, "positives": int(r["pos"] or 0), "accuracy": (r["hit"] / n) if n else None,
           "precision": precision, "recall": recall, "f1": f1,
           "tp": tp, "fp": fp, "fn": fn, "tn": n - tp - fp - fn, "predicted_share": (tp + fp) / n if n else None}
    if score is not None:
        ev = BinaryClassificationEvaluator(rawPredictionCol="_score", labelCol="_label",
                                           metricName="areaUnderROC", numBins=0)
        out["roc_auc"] = ev.evaluate(scored.select(score.alias("_score"), y.alias("_label")))
    return out


def positive_probability(col: str = "probability") -> Column:
    from pyspark.ml.functions import vector_to_array

    return vector_to_array(F.col(col))[1]


def run_parallel(tasks: Sequence[Callable[[], object]], threads: int = FIT_THREADS) -> list:
    """Run independent fits concurrently; results keep the order of ``tasks``."""
    with ThreadPoolExecutor(max_workers=max(1, min(threads, len(tasks)))) as pool:
        return list(pool.map(lambda t: t(), tasks))


def timed(task: Callable[[], object]) -> tuple[object, float]:
    start = time.perf_counter()
    result = task()
    return result, time.perf_counter() - start


def ranked_importances(model: PipelineModel, names: Sequence[str], train: DataFrame) -> list[tuple[str, float]]:
    """Feature importances of the last stage, largest first.

    Tree ensembles report their split-gain importances. A linear model's coefficients are in
    the inputs' own units, so each counts times its input's deviation over the training rows.
    """
    last = model.stages[-1]
    if hasattr(last, "featureImportances"):
        values = last.featureImportances.toArray().tolist()
    else:
        spread = model.transform(train).select(Summarizer.std(F.col("features"))).first()[0]
        values = [abs(c * s) for c, s in zip(last.coefficients.toArray().tolist(), spread.toArray().tolist())]
    return sorted(zip(names, values), key=lambda t: (-t[1], t[0]))


def save_model(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)
