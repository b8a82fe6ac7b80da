"""Tariff recommendation: predict whether a subscriber-month belongs to the richer tariff.

Rows are monthly usage joined to subscribers; the four usage counts are the features
and ``is_ultra`` the label. Users are split 60/20/20 into train, validation and test by
a seeded hash of ``user_id``, so all months of a user land in one part. Parameters
are chosen on validation accuracy; test rows are scored once, at the end.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import learn
from strata.operators.sampling import split_by_hash
from strata.plans.billing.usage import SPLIT_SEED, SPLIT_WEIGHTS, load_usage, monthly_usage
from strata.sources import sinks
from strata.sources.tables import read_table
from strata.session import source_tag, table_path

FEATURES = ["calls", "minutes", "messages", "mb_used"]
LABEL = "is_ultra"
# Parameter grids searched on the validation part, in order (ties keep the earlier point).
MODEL_GRIDS = {
    "decision_tree": [{"depth": d} for d in range(1, 11)],
    "random_forest": [{"depth": d, "trees": t} for d in (3, 6, 9) for t in (20, 50)],
    "logistic_regression": [{"reg": r} for r in (0.0, 0.01, 0.1)],
}
ESTIMATOR_KIND = {"decision_tree": "tree", "random_forest": "forest", "logistic_regression": "logistic"}
GRID_DEPTHS = range(1, 11)
GRID_TREES = (10, 20, 30, 40, 50)


def tariff_rows(spark: SparkSession, base: str, seed: int = SPLIT_SEED) -> DataFrame:
    usage = monthly_usage(*load_usage(spark, base))
    subs = read_table(spark, base, "subscribers").select("user_id", "tariff")
    rows = usage.join(subs, "user_id").select(
        "user_id", "month", *[F.col(c).cast("double").alias(c) for c in FEATURES],
        (F.col("tariff") == "ultra").cast("double").alias(LABEL))
    return learn.sized(split_by_hash(rows, "user_id", SPLIT_WEIGHTS, seed))


def _accuracy(model, rows: DataFrame) -> float:
    return learn.classification_metrics(model.transform(rows), LABEL)["accuracy"]


def plan_recommendation_model_job(spark: SparkSession, base: str) -> DataFrame:
    """Validation and test accuracy of the tuned tree, forest and logistic models and of
    the majority-class baseline. The model best on validation is stored, and a
    leaderboard with fit times is written beside it."""
    rows = tariff_rows(spark, base)
    train, valid, test = (rows.where(F.col("split") == s) for s in ("train", "validation", "test"))
    stages = learn.numeric_stages(FEATURES)
    points = [(name, p) for name, grid in MODEL_GRIDS.items() for p in grid]

    def task(name, params):
        def run():
            model, seconds = learn.timed(
                lambda: learn.fit(stages, learn.classifier(ESTIMATOR_KIND[name], LABEL, **params), train))
            return model, seconds, _accuracy(model, valid)
        return run

    fitted = learn.run_parallel([task(n, p) for n, p in points])
    best_of = {}
    for (name, params), (model, seconds, acc) in zip(points, fitted):
        if name not in best_of or acc > best_of[name][3]:
            best_of[name] = (params, model, seconds, acc)

    majority = float(train.agg(F.avg(LABEL)).first()[0] >= 0.5)
    base_valid = valid.agg(F.avg((F.col(LABEL) == majority).cast("double"))).first()[0]
    chosen = max(best_of, key=lambda n: (best_of[n][3], -list(MODEL_GRIDS).index(n)))

    out, board = [], []
    for name, (params, model, seconds, acc) in best_of.items():
        out.append((name, "validation", acc))
        out.append((name, "test", _accuracy(model, test)))
        board.append((name, json.dumps(params, sort_keys=True), seconds, acc, name == chosen))
    out.append(("baseline", "validation", base_valid))
    out.append(("baseline", "test", test.agg(F.avg((F.col(LABEL) == majority).cast("double"))).first()[0]))
    board.append(("baseline", json.dumps({"predict": majority}), 0.0, base_valid, False))

    tag = source_tag(base)
    learn.save_model(best_of[chosen][1], table_path(spark, f"plan_recommendation_{tag}/model"))
    sinks.write_table(spark.createDataFrame(
        board, "model string, params string, fit_seconds double, validation_accuracy double, chosen boolean"),
        table_path(spark, f"plan_recommendation_{tag}/leaderboard"))
    rows.unpersist()
    return spark.createDataFrame(out, "model string, split string, accuracy double")


def plan_grid_search_job(spark: SparkSession, base: str) -> DataFrame:
    """Validation accuracy of a random forest at every (depth, trees) grid point."""
    rows = tariff_rows(spark, base)
    train, valid = rows.where(F.col("split") == "train"), rows.where(F.col("split") == "validation")
    stages = learn.numeric_stages(FEATURES)
    grid = [(d, t) for d in GRID_DEPTHS for t in GRID_TREES]
    accs = learn.run_parallel([
        lambda d=d, t=t: _accuracy(learn.fit(stages, learn.classifier("forest", LABEL, depth=d, trees=t), train), valid)
        for d, t in grid])
    best = max(range(len(grid)), key=lambda i: (accs[i], -i))
    rows.unpersist()
    return spark.createDataFrame([(d, t, accs[i], i == best) for i, (d, t) in enumerate(grid)],
                                 "max_depth int, num_trees int, accuracy double, best boolean")
