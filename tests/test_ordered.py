"""Distributed running totals against a plain walk over the sorted rows."""

import random

from pyspark.sql import functions as F

from strata.operators.ordered import running_totals


def test_positions_and_sums_match_a_sorted_walk(spark):
    rng = random.Random(5)
    # one group holds most rows; some have no group
    rows = [(i, rng.choice(["a"] * 8 + ["b", None]), rng.randint(0, 9)) for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, part string, key long")
    got = {r["id"]: r for r in running_totals(df, ["part"], ["id"], {"pos": F.lit(1), "sum": F.col("key")}).collect()}
    seen = {}
    for i, group, size in sorted(rows):
        n, total = seen.get(group, (0, 0))
        seen[group] = n + 1, total + size
        assert (got[i]["pos"], got[i]["sum"], got[i]["key"]) == (n + 1, total + size, size)
    for i, group, _ in rows:
        assert (got[i]["pos_total"], got[i]["sum_total"]) == seen[group]


def test_positions_over_the_whole_table_and_over_nothing(spark):
    df = spark.range(1000).withColumn("x", -F.col("id"))
    got = {r["id"]: r["pos"] for r in running_totals(df, [], ["x"], {"pos": F.lit(1)}).collect()}
    assert got == {i: 1000 - i for i in range(1000)}
    assert running_totals(df.where("id < 0"), [], ["x"], {"pos": F.lit(1)}).count() == 0
