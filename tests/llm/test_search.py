"""Top-k search against the scores of all pairs, in Python's own integers."""

import math
import random

import pytest

from strata.llm import search


def brute(queries, rows, k):
    def fit(v):
        return v and all(x is not None and math.isfinite(x) for x in v)

    found = []
    for q, a in queries:
        if q is None or not fit(a):
            continue
        scores = [(-sum(int(x) * int(y) for x, y in zip(a, b)), v) for v, b in rows
                  if v is not None and v != q and fit(b) and len(a) == len(b)]
        found += [(q, i + 1, v, -s) for i, (s, v) in enumerate(sorted(scores)[:k])]
    return sorted(found)


@pytest.fixture
def small(monkeypatch):
    """Small shards, blocks and leaves, so that a few rows fill many."""
    monkeypatch.setattr(search, "SHARD", 60)
    monkeypatch.setattr(search, "BLOCK", 9)
    monkeypatch.setattr(search, "LEAF", 5)


def matches(spark, rows, k=4):
    table = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, vector array<double>, shard string")
    return sorted(tuple(r) for r in search.best_matches(table.where("vec_id % 7 = 0"), table.repartition(3), k).collect())


def test_equals_brute_force(spark, small):
    """Clusters, ties, copies, three lengths, a lone length and vectors that take no part."""
    draw = random.Random(1)
    centres = [[draw.randint(-9, 9) for _ in range(6)] for _ in range(12)]
    rows = [(i, [float(c + draw.randint(-1, 1)) for c in draw.choice(centres)][:draw.choice([6, 6, 3])]) for i in range(400)]
    rows += [(1000 + i, rows[7 * i][1]) for i in range(40)]
    nan, inf = float("nan"), float("inf")
    rows += [(7 * i + 7000, v) for i, v in enumerate([None, [], [None, 1.0, 2.0], [nan] * 3, [1.0, inf, 0.0], [1.0], [0.0] * 6])]
    rows += [(None, [1.0, 2.0, 3.0]), (2**60 + 1, [5.0, 5.0, 5.0])]
    assert matches(spark, rows) == brute([r for r in rows if r[0] is not None and r[0] % 7 == 0], rows, 4)


def test_large_numbers(spark, small):
    """Scores beyond 53 bits stay exact."""
    draw = random.Random(2)
    rows = [(i, [float(draw.randint(2**28, 2**28 + 3)) for _ in range(4)]) for i in range(150)]
    assert matches(spark, rows) == brute([r for r in rows if r[0] % 7 == 0], rows, 4)


def test_empty(spark):
    assert matches(spark, []) == []


def test_bound_skips_leaves():
    """Far clusters are ruled out without comparing their rows."""
    import numpy as np

    rng = np.random.default_rng(0)
    vectors = np.round(np.concatenate([rng.normal(c, 3, (500, 8)) for c in (-900, -300, 300, 900)]))
    tree, compared = search.BallTree(np.arange(2000), vectors), []
    original = search.Search.compare
    try:
        search.Search.compare = lambda self, start, end, rows: (compared.append(end - start), original(self, start, end, rows))
        search.Search(tree, np.array([-1]), np.full((1, 8), 50.0), np.array([search.INT64.min]), 3)
    finally:
        search.Search.compare = original
    assert sum(compared) < 1000
