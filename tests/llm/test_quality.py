"""Importance resampling: exact size, preference for target-like texts, fresh ratios against a plain count."""

import random
from collections import Counter

import numpy as np

from strata.llm.quality import hashed_ngrams, log_ratios, quality_sample_job, resample


def test_target_like_texts_are_preferred(spark):
    rng = random.Random(13)
    good, other = [f"good{i}" for i in range(50)], [f"other{i}" for i in range(50)]
    rows = [(i, " ".join(rng.choice(good if i % 4 == 0 else other) for _ in range(rng.randint(5, 60))), "x") for i in range(800)]
    rows += [(1000, None, "x"), (1001, "", "x"), (1002, "good1 " * 50_000, "x"), (0, rows[0][1], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, selected string")
    target = spark.createDataFrame([(i,) for i in range(0, 400, 4)], "doc_id long")
    got = resample(docs, target, share=0.25).collect()
    chosen = [r["doc_id"] for r in got if r["selected"]]
    assert len(got) == len(rows) and len(chosen) == -(-len(rows) // 4)
    assert sum(i % 4 == 0 for i in chosen) > 0.9 * len(chosen)
    assert {r["log_weight"] for r in got if r["doc_id"] in (1000, 1001)} == {0.0}
    again = resample(docs.repartition(7), target, share=0.25).where("selected").collect()
    assert sorted(chosen) == sorted(r["doc_id"] for r in again)


def test_ratios_match_a_plain_count(spark):
    texts = [("a b c a", True), ("a x y", None), (None, None), ("b b", True)]
    got = log_ratios(spark.createDataFrame(texts, "text string, wanted boolean"), 64)
    total, target = Counter(), Counter()
    for text, wanted in texts:
        total.update(hashed_ngrams(text, 64).tolist())
        target.update(hashed_ngrams(text, 64).tolist() if wanted else [])
    n, m = sum(total.values()) + 64, sum(target.values()) + 64
    assert np.allclose(got, [np.log((target[b] + 1) / m) - np.log((total[b] + 1) / n) for b in range(64)])


def test_no_documents_or_no_target(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    nobody = spark.createDataFrame([], "doc_id long")
    assert resample(docs.limit(0), nobody).count() == 0
    assert resample(docs, nobody).first()["log_weight"] == 0


def test_documents_table_is_judged_whole(spark, sf0001):
    assert quality_sample_job(spark, sf0001).count() == spark.read.parquet(f"{sf0001}/documents.parquet").count()
