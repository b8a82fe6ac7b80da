"""Gold recovery of the rougher stage and of the whole process, predicted from the process inputs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import learn
from strata.plans.refining.process import KEYS, LEAST_MATERIAL, STAGES, filled_log, stage_sum
from strata.sources.tables import read_table

#: Stages whose recovery is predicted, with their weight in the overall error.
TARGETS = {"rougher": 0.25, "final": 0.75}
MODELS = {"linear": {}, "forest": {"trees": 50, "depth": 8}}


def recovery(feed: Column, concentrate: Column, tail: Column) -> Column:
    """Percentage of the feed's gold that reaches the concentrate, from the gold shares of all three."""
    return F.try_divide(100 * concentrate * (feed - tail), feed * (concentrate - tail))


def smape(actual: Column, predicted: Column) -> Column:
    """Mean error in percent of the mean magnitude of both values; two zeros agree."""
    size = F.abs(actual) + F.abs(predicted)
    return F.avg(F.when(size == 0, 0.0).otherwise(F.try_divide(200 * F.abs(actual - predicted), size)))


def gold_recovery_model_job(spark: SparkSession, base: str) -> DataFrame:
    """Test error of each model and target, and over both targets by weight.

    Only inputs are used, as outputs are not known in time. ``recovery_gap`` is the mean distance
    between the logged recovery and the one that follows from the gold shares. Gaps in the log are
    filled within the training and the test hours apart. Hours in which a stage held no material
    are left out.
    """
    log = filled_log(read_table(spark, base, "gold_process"), ("split", "line_id"))
    for prefix in STAGES.values():
        log = log.where(stage_sum(prefix) > LEAST_MATERIAL)
    inputs = [c for c in log.columns if c not in KEYS and "_output_" not in c]
    shares = {t: recovery(F.col("rougher_input_feed_au"), F.col(f"{t}_output_concentrate_au"),
                          F.col(f"{t}_output_tail_au")) for t in TARGETS}
    rows = learn.sized(log.select("split", *inputs, *[F.col(f"{t}_output_recovery").alias(t) for t in TARGETS],
                                  *[F.abs(F.col(f"{t}_output_recovery") - s).alias(f"{t}_gap")
                                    for t, s in shares.items()]).dropna(subset=list(TARGETS)))
    train, test = rows.where("split = 'train'"), rows.where("split = 'test'")
    about = rows.agg(*[F.avg(f"{t}_gap").alias(t) for t in TARGETS]).first()
    means = train.agg(*[F.avg(t).alias(t) for t in TARGETS]).first()

    def error(name: str, target: str) -> float:
        if name == "baseline":
            scored = test.withColumn("prediction", F.lit(means[target]))
        else:
            fitted = learn.fit(learn.numeric_stages(inputs), learn.regressor(name, target, **MODELS[name]), train)
            scored = fitted.transform(test)
        return scored.agg(smape(F.col(target), F.col("prediction"))).first()[0]

    pairs = [(name, target) for name in (*MODELS, "baseline") for target in TARGETS]
    errors = dict(zip(pairs, learn.run_parallel([lambda p=pair: error(*p) for pair in pairs])))
    rows.unpersist()
    overall = {name: sum(w * errors[name, t] for t, w in TARGETS.items()) for name, _ in pairs}
    return spark.createDataFrame([(name, t, errors[name, t], overall[name], about[t]) for name, t in pairs],
                                 "model string, target string, smape double, weighted_smape double, "
                                 "recovery_gap double")
