"""Near vectors against all pairs."""

import numpy as np

from strata.llm.vectors import BLOCK, near_embeddings_job, near_vectors


def all_pairs(vectors, least=0.9):
    matrix = np.stack(vectors).astype(float)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    near = matrix @ matrix.T >= least
    np.fill_diagonal(near, False)
    return near


def test_links_match_all_pairs(spark):
    rng = np.random.default_rng(14)
    vectors = []
    for size in [2 * BLOCK + 50] + [1, 2, 3, 5] * 40:  # one group spans several blocks
        centre = rng.standard_normal(64)
        vectors += [(centre + 0.15 * rng.standard_normal(64)).astype("f4") for _ in range(size)]
    vectors += vectors[:5] + [vectors[-1]] * 30
    near = all_pairs(vectors)
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 64, [float("nan")] * 64, [1.0, None] * 32, [float("inf")] + [0.0] * 63, [1.0, 2.0]]
    rows += [(10_000 + i, v, 1) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, kept int")
    got = {r["vec_id"]: r for r in near_vectors(table).collect()}
    assert len(got) == len(rows)
    assert all(got[10_000 + i][1:] == (0, 10_000 + i, True) for i in range(len(odd)))
    found, expected = np.array([got[i]["n_links"] for i in range(len(vectors))]), near.sum(axis=1)
    assert (found <= expected).all() and found.sum() >= 0.98 * expected.sum()
    label = np.arange(len(vectors))
    for _ in range(20):
        label = np.minimum(label, np.where(near, label, len(label)).min(axis=1))
    same = [got[i]["component_id"] == label[i] for i in range(len(vectors))]
    assert np.mean(same) >= 0.99 and all(got[i]["kept"] == (got[i]["component_id"] == i) for i in range(len(vectors)))


def test_table_recall_and_emptiness(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/embeddings.parquet").orderBy("vec_id").limit(1000).collect()
    rng = np.random.default_rng(15)
    vectors = [np.array(r["embedding"]) for r in rows]
    for v in vectors[:500]:  # the table has few near pairs of its own, so some are planted
        noise = rng.standard_normal(len(v))
        vectors.append(v + rng.uniform(0.1, 0.45) * np.linalg.norm(v) * noise / np.linalg.norm(noise))
    expected = all_pairs(vectors).sum()
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = sum(r["n_links"] for r in near_vectors(table).collect())
    assert expected >= 900 and 0.9 * expected <= found <= expected
    assert near_embeddings_job(spark, sf001).count() == spark.read.parquet(f"{sf001}/embeddings.parquet").count()
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_missing_and_large_ids(spark):
    big = (1 << 60) + 1
    rows = [(None, [1.0, 2.0]), (big, [1.0, 2.0]), (big + 1, [1.0, 2.0]), (None, [1.0, 2.0]), (7, [2.0, -1.0])]
    got = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted(map(tuple, got), key=str) == sorted(
        [(None, 0, None, True)] * 2 + [(big, 1, big, True), (big + 1, 1, big, False), (7, 0, 7, True)], key=str)
