"""Hand-written cases: rounding ties, bin edges, labels that are missing, and reruns over changed input."""

import tempfile
from datetime import date

from pyspark.sql import functions as F

from strata.functions.columns import pct_gap
from strata.operators import learn
from strata.operators.aggregate import equal_width_histogram, quantiles_from_counts
from strata.operators.sampling import class_weights
from strata.session import source_tag
from strata.sources.sinks import replace_partition


def test_percent_gap_multiplies_before_it_divides(spark):
    df = spark.createDataFrame([(1.83, 1.60)], "a double, b double")
    assert df.select(pct_gap("a", "b")).first()[0] == 14.38


def test_values_on_an_edge_open_the_next_bin(spark):
    df = spark.range(45).select(F.lit("g").alias("g"), F.col("id").cast("double").alias("x"))
    rows = equal_width_histogram(df, "x", ["g"], 20).collect()
    for r in rows:
        inside = [x for x in range(45) if r["lo"] <= x and (x < r["hi"] or r["bin"] == 20)]
        assert r["count"] == len(inside)


def test_rows_without_a_label_are_no_class(spark):
    df = spark.createDataFrame([(1,), (0,), (0,), (0,), (None,)], "toxic int")
    assert {r["toxic"]: r["weight"] for r in class_weights(df, "toxic").collect()} == {1: 2.0, 0: 4 / 6}


def test_exact_quantiles_of_one_large_group(spark):
    counts = spark.range(5001).select(F.lit("g").alias("g"), F.col("id").alias("x"), F.lit(1).alias("n"))
    got = quantiles_from_counts(counts, ["g"], "x", "n", {"q1": 0.25, "q2": 0.5}).first()
    assert (got["q1"], got["q2"]) == (1250.0, 2500.0)


def test_a_partition_is_replaced_by_no_rows(spark):
    path = tempfile.mkdtemp(prefix="partitions-") + "/t"
    df = spark.createDataFrame([(date(2026, 1, 1), 1), (date(2026, 1, 2), 2)], "day date, x int")
    for day in ("2026-01-01", "2026-01-02"):
        replace_partition(df.where(F.col("day") == F.lit(day).cast("date")), path, "day", day)
    replace_partition(df.limit(0), path, "day", "2026-01-01")
    assert [tuple(r) for r in spark.read.parquet(path).collect()] == [(2, date(2026, 1, 2))]


def test_tags_of_remote_paths_do_not_depend_on_the_folder(monkeypatch, tmp_path):
    before = source_tag("s3a://bucket/in")
    monkeypatch.chdir(tmp_path)
    assert source_tag("s3a://bucket/in") == before


def test_linear_importances_do_not_depend_on_units(spark):
    rows = [(float(i), float(i * 7 % 11) / 1000, 2.0 * i + 9000 * (i * 7 % 11) / 1000) for i in range(50)]
    df = spark.createDataFrame(rows, "large double, small double, y double")
    model = learn.fit(learn.numeric_stages(["large", "small"]), learn.regressor("linear", "y"), df)
    (first, a), (second, b) = learn.ranked_importances(model, ["large", "small"], df)
    assert (first, second) == ("large", "small") and 0 < b < a
