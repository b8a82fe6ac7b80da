"""Learned ride models: will the upfront quote miss, and how many orders next hour.

The quote model sees only what is known when the quote is made (time, predicted
distance and duration, GPS quality, entry channel, region, price type, fraud score),
never the metered values. The demand model learns next-hour orders from the lagged
hourly series, chooses among regressors on the validation hours and is scored once
on the final tenth of the period.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import learn
from strata.operators.sampling import exact_share_split
from strata.plans.rides.demand import MAX_LAG, chronological_split, hourly_demand, lag_features
from strata.plans.rides.pricing import SPLIT_SEED, STRATIFIED_TRAIN, load, ride_tries
from strata.sources import sinks
from strata.sources.tables import read_table
from strata.session import source_tag, table_path

QUOTE_NUMERIC = ["hour", "weekday", "predicted_distance", "predicted_duration", "gps_confidence",
                 "eu_indicator", "fraud_score"]
QUOTE_CATEGORICAL = ["entered_by", "prediction_price_type"]
QUOTE_LABEL = "price_check"
QUOTE_MODEL = {"trees": 50, "depth": 3, "rate": 0.05, "subsample": 0.8, "min_rows": 20}

DEMAND_FEATURES = ["month", "day", "dayofweek", "hour", *[f"lag_{k}" for k in range(1, MAX_LAG + 1)],
                   "rolling_mean"]
DEMAND_TARGET = "num_orders"
DEMAND_CANDIDATES = {
    "linear": {},
    "forest": {"trees": 60, "depth": 8},
    "boosted": {"trees": 60, "depth": 4, "rate": 0.1},
}


def quote_rows(rides: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    tries = ride_tries(rides).select(
        "order_try_id_new", F.hour("calc_created").alias("hour"), F.weekday("calc_created").alias("weekday"),
        *[F.col(c).cast("double").alias(c) for c in QUOTE_NUMERIC if c not in ("hour", "weekday")],
        *QUOTE_CATEGORICAL, F.col(QUOTE_LABEL).cast("double").alias(QUOTE_LABEL))
    tries = tries.withColumn("hour", F.col("hour").cast("double")).withColumn("weekday", F.col("weekday").cast("double"))
    return exact_share_split(tries, "order_try_id_new", [QUOTE_LABEL], STRATIFIED_TRAIN, seed)


def ride_quote_miss_model_job(spark: SparkSession, base: str) -> DataFrame:
    """Boosted trees on pre-ride inputs; metrics per split.

    Stores the model, its ranked feature importances, and the row count and mean label
    of every leaf of its first tree over the training rows.
    """
    rows = learn.sized(quote_rows(load(spark, base)))
    train, test = rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test")
    stages = learn.numeric_stages(QUOTE_NUMERIC, QUOTE_CATEGORICAL)
    model = learn.fit(stages, learn.classifier("boosted", QUOTE_LABEL, **QUOTE_MODEL), train)
    out = []
    for name, part in (("train", train), ("test", test)):
        m = learn.classification_metrics(model.transform(part), QUOTE_LABEL, score=learn.positive_probability())
        out.append((name, m["rows"], m["positives"], m["accuracy"], m["f1"], m["roc_auc"]))

    tag = source_tag(base)
    learn.save_model(model, table_path(spark, f"ride_quote_miss_{tag}/model"))
    names = QUOTE_NUMERIC + QUOTE_CATEGORICAL
    ranked = learn.ranked_importances(model, names, train)
    sinks.write_table(spark.createDataFrame([(i + 1, f, float(v)) for i, (f, v) in enumerate(ranked)],
                                            "rank int, feature string, importance double"),
                      table_path(spark, f"ride_quote_miss_{tag}/importances"))
    booster = model.stages[-1].copy()
    booster.setLeafCol("leaves")
    leaves = booster.transform(model.transform(train).drop("prediction", "probability", "rawPrediction"))
    first_tree = leaves.groupBy(vector_to_array("leaves")[0].cast("int").alias("leaf")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg(QUOTE_LABEL).alias("mean_label"))
    sinks.write_table(first_tree, table_path(spark, f"ride_quote_miss_{tag}/first_tree_leaves"))
    rows.unpersist()
    return spark.createDataFrame(out, "split string, rows long, positives long, accuracy double, f1 double, "
                                      "roc_auc double")


def ride_demand_forecast_job(spark: SparkSession, base: str) -> DataFrame:
    """Linear, forest and boosted next-hour regressors chosen on validation RMSE.

    The choice made, every candidate is also scored on the test hours, next to the
    previous-hour reference ``lag_1``. The chosen model's test forecasts are written with
    their hour and the actual count.
    """
    feats = lag_features(hourly_demand(read_table(spark, base, "rides")))
    rows = learn.sized(chronological_split(feats).select(
        "ts", "split", F.col(DEMAND_TARGET).cast("double").alias(DEMAND_TARGET),
        *[F.col(c).cast("double").alias(c) for c in DEMAND_FEATURES]))
    train, valid, test = (rows.where(F.col("split") == s) for s in ("train", "validation", "test"))
    stages = learn.numeric_stages(DEMAND_FEATURES)
    fitted = learn.run_parallel([lambda n=n, p=p: learn.fit(stages, learn.regressor(n, DEMAND_TARGET, **p), train)
                                 for n, p in DEMAND_CANDIDATES.items()])
    scores = {n: learn.regression_metrics(m.transform(valid), DEMAND_TARGET)
              for n, m in zip(DEMAND_CANDIDATES, fitted)}
    chosen = min(DEMAND_CANDIDATES, key=lambda n: scores[n]["rmse"])
    model = fitted[list(DEMAND_CANDIDATES).index(chosen)]
    forecasts = model.transform(test).select("ts", F.col(DEMAND_TARGET).alias("actual"),
                                             F.col("prediction").alias("predicted"))
    out = [(n, "validation", s["rmse"], s["mae"], s["r2"]) for n, s in scores.items()]
    for n, m in zip(DEMAND_CANDIDATES, fitted):
        s = learn.regression_metrics(m.transform(test), DEMAND_TARGET)
        out.append((n, "test", s["rmse"], s["mae"], s["r2"]))
    for split, part in (("validation", valid), ("test", test)):
        s = learn.regression_metrics(part, DEMAND_TARGET, "lag_1")
        out.append(("lag_1", split, s["rmse"], s["mae"], s["r2"]))
    sinks.write_table(forecasts, table_path(spark, f"ride_demand_forecast_{source_tag(base)}/test_forecasts"))
    rows.unpersist()
    return spark.createDataFrame(out, "model string, split string, rmse double, mae double, r2 double")
