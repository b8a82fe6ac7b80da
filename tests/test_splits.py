"""Seeded splits: sizes within bounds, stable under repartitioning, exact stratified shares."""

import math

from pyspark.sql import functions as F

from strata.operators.sampling import exact_share_split, split_by_hash
from strata.plans.billing import usage
from strata.plans.rides import pricing


def test_split_random_sizes_and_stability(spark, sf001):
    out = usage.split_random_job(spark, sf001).toPandas()
    n = len(out)
    for name, w in usage.SPLIT_WEIGHTS.items():
        k = (out.split == name).sum()
        assert abs(k - w * n) <= 4 * math.sqrt(n * w * (1 - w)) + 1
    subs = spark.read.parquet(f"{sf001}/subscribers.parquet").select("user_id").repartition(7)
    again = split_by_hash(subs, "user_id", usage.SPLIT_WEIGHTS, usage.SPLIT_SEED).toPandas()
    assert dict(zip(out.user_id, out.split)) == dict(zip(again.user_id, again.split))


def test_split_random_large_key_set(spark):
    ids = spark.range(20000).withColumnRenamed("id", "user_id")
    out = split_by_hash(ids, "user_id", usage.SPLIT_WEIGHTS, 7).groupBy("split").count().toPandas()
    for _, row in out.iterrows():
        w = usage.SPLIT_WEIGHTS[row["split"]]
        assert abs(row["count"] - w * 20000) <= 4 * math.sqrt(20000 * w * (1 - w)) + 1


def test_split_stratified_exact_per_class(spark, sf001):
    out = pricing.split_stratified_job(spark, sf001).toPandas()
    assert out.order_try_id_new.is_unique
    for c, g in out.groupby("price_check"):
        train = (g.split == "train").sum()
        assert abs(train - math.floor(0.75 * len(g))) <= 1


def test_exact_share_split_on_many_rows_and_skewed_classes(spark):
    # one class holds most rows, one holds a handful, including a single-row class
    df = spark.range(50000).select(F.col("id").alias("k"),
                                   F.when(F.col("id") < 45000, 0).when(F.col("id") < 49999, 1).otherwise(2).alias("c"))
    out = exact_share_split(df, "k", ["c"], 0.75, 3).groupBy("c", "split").count().toPandas()
    sizes = {0: 45000, 1: 4999, 2: 1}
    for c, n in sizes.items():
        train = out[(out.c == c) & (out.split == "train")]["count"].sum()
        assert train == math.floor(0.75 * n)
    a = exact_share_split(df.repartition(5), "k", ["c"], 0.75, 3).where("split = 'train'").select("k")
    b = exact_share_split(df.repartition(3), "k", ["c"], 0.75, 3).where("split = 'train'").select("k")
    assert a.exceptAll(b).count() == 0
