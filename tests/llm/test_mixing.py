"""Mixing: targets against repeated resharing, totals near them, and stable choices."""

import random
import re

from strata.llm.mixing import mix, mixed_sources_job, prose_share, source_targets, word_count
from pyspark.sql import functions as F


def reshared(sizes, weights, total, most):
    """Targets by cutting and resharing until nothing is above its limit."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: [ord(c) for c in s]) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full, words = {}, total * sum(sizes.values())
    while True:
        rest = [s for s in names if s not in full]
        share = (words - sum(full.values())) / (sum(weight[s] for s in rest) or 1)
        over = [s for s in rest if share * weight[s] > most * sizes[s]]
        if not over:
            return full | {s: share * weight[s] for s in rest}
        full |= {s: most * sizes[s] for s in over}


def test_targets_match_repeated_resharing(spark):
    rng = random.Random(4)
    for n in (1, 2, 5, 12):
        sizes = {f"s{i}": rng.choice([0, 3, 10, 100, 5000]) + i for i in range(n)} | {None: 50, "É": 7}
        df = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
        got = {r["source"]: r["target"] for r in source_targets(df).collect()}
        expected = reshared(sizes, (5, 2, 1), 1.5, 2)
        assert all(abs(got[s] - expected[s]) < 1e-6 * (1 + expected[s]) for s in sizes)


def test_copies_reach_the_targets_and_repeat(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice(["a"] * 6 + ["b", "c", None]), rng.randint(0, 300), 1.0 + i % 3, "x") for i in range(4000)]
    rows += [rows[0]]
    # an extra column that is named like a result
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long, liked double, target string")
    for preference, total in ((None, 1.5), ("liked", 0.2)):
        got = mix(docs, preference=preference, total=total).collect()
        assert len(got) == len(rows)
        for source in ("a", "b", "c", None):
            own = [r for r in got if r["source"] == source]
            taken = sum(r["size"] * r["copies"] for r in own)
            assert abs(taken - own[0]["target"]) <= 600 and own[0]["source_size"] == sum(r["size"] for r in own)
        assert {r["copies"] for r in got} <= {0, 1, 2}
        again = mix(docs.repartition(7), preference=preference, total=total).collect()
        assert sorted((r["doc_id"], r["copies"]) for r in got) == sorted((r["doc_id"], r["copies"]) for r in again)
    liked = [sum(r["copies"] for r in got if r["liked"] == x and r["source"] == "a") for x in (1.0, 2.0, 3.0)]
    assert liked[0] < liked[1] < liked[2]


def test_preference_holds_the_targets_at_every_total(spark):
    rng = random.Random(6)
    rows = [(i, rng.choice("ab"), rng.randint(0, 300), rng.choice([None, -1.0, 0.0, 0.2, 0.5, 0.9, 1.0, float("nan")]))
            for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long, liked double")
    for total in (0.1, 0.9, 1.5, 1.9, 2.5):
        got = mix(docs, preference="liked", total=total).collect()
        for source in "ab":
            own = [r for r in got if r["source"] == source]
            assert abs(sum(r["size"] * r["copies"] for r in own) - own[0]["target"]) <= 300
            mean = {x: sum(c) / len(c) for x in (0.0, 0.2, 0.5, 0.9, 1.0) if (c := [r["copies"] for r in own if r["liked"] == x])}
            if own[0]["target"] < 1.95 * own[0]["source_size"]:
                assert mean[0.0] < mean[0.5] < mean[1.0]
        assert {r["copies"] for r in got} <= {0, 1, 2}
    # with a low total, expected copies are in proportion to the preference
    got = mix(docs, preference="liked", total=0.3).collect()
    mean = {x: sum(r["copies"] for r in got if r["liked"] == x) / sum(r["liked"] == x for r in got) for x in (0.0, 0.5, 1.0)}
    assert mean[0.0] == 0 and 0.35 < mean[0.5] / mean[1.0] < 0.65


def test_prose_goes_before_figures(spark):
    texts = spark.createDataFrame([(None,), ("",), ("12 34",), ("ab 1",), ("\u00e9a",)], "t string")
    assert [r[0] for r in texts.select(prose_share(F.col("t"))).collect()] == [0.0, 0.0, 0.0, 0.5, 1.0]


def test_no_documents_and_no_words(spark):
    schema = "doc_id long, source string, size long"
    assert mix(spark.createDataFrame([], schema)).count() == 0
    got = mix(spark.createDataFrame([(1, None, 0), (2, "a", 0)], schema)).collect()
    assert len(got) == 2 and all(r["source_size"] == 0 for r in got)


def test_words_are_split_at_ascii_white_space(spark):
    texts = [None, "", " ", "a b\tc\n\x0bd", "a\xa0b  c ", "x\x1cy é"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(word_count(F.col("t"))).collect()]
    assert got == [len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for t in texts]


def test_documents_table_meets_its_targets(spark, sf0001):
    rows = mixed_sources_job(spark, sf0001).collect()
    by_target = {}
    for r in rows:
        assert 0 <= r["taken"] <= 2 * r["size"]
        by_target.setdefault((r["source_size"], r["target"]), []).append(r["taken"])
    assert abs(sum(t for _, t in by_target) - 1.5 * sum(r["size"] for r in rows)) < 1
    for (size, target), taken in by_target.items():
        assert abs(sum(taken) - target) <= max(r["size"] for r in rows)
