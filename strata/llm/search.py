"""Exact top-k search by inner product with a ball tree in every shard.

The vectors are dealt to shards of a bounded size, and each shard gets a ball tree once. Queries come in blocks.
A block first searches one shard. The k-th best score found there goes along to all other shards, where it
rules out every ball whose centre and radius allow no better score.
"""

from __future__ import annotations

import pickle

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.aggregate import top_k_per_group
from strata.session import checkpoint_dir, stored
from strata.sources.tables import read_table

BEST = 5
#: Vectors in a shard, queries in a block and vectors in a leaf of a tree.
SHARD, BLOCK, LEAF = 8_192, 16_384, 64
INT64 = np.iinfo(np.int64)


class BallTree:
    """Vectors in tree order. Node ``i`` has the children ``2i + 1`` and ``2i + 2``, each with half of its rows."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order, self.spans = np.arange(len(ids)), []
        nodes = [(0, len(ids))]
        while nodes:
            self.spans += nodes
            if nodes[0][1] - nodes[0][0] <= LEAF:
                break
            halves = []
            for start, end in nodes:
                rows, middle = order[start:end], (start + end) // 2
                away = vectors[rows[np.argmax(_distances(vectors[rows], vectors[rows].mean(axis=0)))]]
                opposite = vectors[rows[np.argmax(_distances(vectors[rows], away))]]
                order[start:end] = rows[np.argpartition(vectors[rows] @ (opposite - away), middle - start)]
                halves += [(start, middle), (middle, end)]
            nodes = halves
        self.ids, self.vectors = ids[order], vectors[order]
        self.centres = np.stack([self.vectors[start:end].mean(axis=0) for start, end in self.spans])
        self.radii = np.array([_distances(self.vectors[start:end], c).max() for (start, end), c in zip(self.spans, self.centres)])


def _distances(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    return np.linalg.norm(vectors - point, axis=1)


def scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers that are held as floating point.

    Products that may leave the 53 bits of a float are computed with Python's integers. Those beyond 64 bits become
    the largest or smallest 64-bit number.
    """
    if np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * queries.shape[1] < 2.0 ** 53:
        return (queries @ vectors.T).astype(np.int64)
    whole = np.frompyfunc(int, 1, 1)
    exact = whole(queries).astype(object) @ whole(vectors).astype(object).T
    return np.clip(exact, INT64.min, INT64.max).astype(np.int64)


class Search:
    """The best ``k`` rows of one tree for each query, among those that score its ``floor`` at least.

    Equal scores go to the smaller id. ``ids`` and ``scores`` hold the result, best first. A place without a row
    has the largest id.
    """

    def __init__(self, tree: BallTree, own: np.ndarray, queries: np.ndarray, floors: np.ndarray, k: int):
        self.tree, self.own, self.queries, self.floors, self.k = tree, own, queries, floors.copy(), k
        self.lengths = np.linalg.norm(queries, axis=1)
        self.ids = np.full((len(own), k), INT64.max)
        self.scores = np.full((len(own), k), INT64.min)
        self.visit(0, np.arange(len(own)))

    def bounds(self, node: int, rows: np.ndarray) -> np.ndarray:
        """No row below the node scores higher than this; the last term covers rounding."""
        centre, radius = self.tree.centres[node], self.tree.radii[node]
        slack = 1e-9 * (radius + np.linalg.norm(centre)) + 1e-9
        return self.queries[rows] @ centre + self.lengths[rows] * (radius + slack)

    def visit(self, node: int, rows: np.ndarray) -> None:
        """Search below a node for these queries, the more promising child first, and skip what can't win any more."""
        rows = rows[~(self.bounds(node, rows) < self.floors[rows])]
        left, right = 2 * node + 1, 2 * node + 2
        if not len(rows):
            return
        if left >= len(self.tree.spans):
            self.compare(*self.tree.spans[node], rows)
            return
        ahead = self.bounds(left, rows) >= self.bounds(right, rows)
        for near, far, part in ((left, right, rows[ahead]), (right, left, rows[~ahead])):
            self.visit(near, part)
            self.visit(far, part)

    def compare(self, start: int, end: int, rows: np.ndarray) -> None:
        ids = np.tile(self.tree.ids[start:end], (len(rows), 1))
        found = scores(self.queries[rows], self.tree.vectors[start:end])
        itself = ids == self.own[rows, None]
        ids[itself], found[itself] = INT64.max, INT64.min
        ids, found = np.hstack([self.ids[rows], ids]), np.hstack([self.scores[rows], found])
        best = np.lexsort((ids, ~found), axis=1)[:, :self.k]
        self.ids[rows], self.scores[rows] = np.take_along_axis(ids, best, 1), np.take_along_axis(found, best, 1)
        full = self.ids[rows, -1] != INT64.max
        self.floors[rows[full]] = np.maximum(self.floors[rows[full]], self.scores[rows[full], -1])


def _parted(vectors: DataFrame, limit: int, name: str) -> DataFrame:
    """Number parts of at most about ``limit`` vectors of one length, as ``<name>``, with their count ``<name>s``."""
    sizes = vectors.groupBy("size").agg(F.ceil(F.count("*") / limit).cast("int").alias(f"{name}s"))
    return vectors.join(sizes, "size").withColumn(name, F.pmod(F.xxhash64("vec_id"), F.col(f"{name}s")).cast("int"))


def usable(vectors: DataFrame) -> DataFrame:
    """``(vec_id, vector, size)`` of the rows that can be compared: not null or empty, and all components finite."""
    broken = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.select("vec_id", "vector", F.size("vector").alias("size")).where((F.size("vector") > 0) & ~broken)


def best_matches(queries: DataFrame, candidates: DataFrame, k: int = BEST) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` candidates with the highest inner product for every query.

    Both tables have ``vec_id`` and ``vector``, an array of doubles that are whole numbers. Scores are exact; equal
    ones go to the smaller ``vec_id``. Candidates with the query's own id don't count. Vectors that are null or
    empty, or hold a null or non-finite component, take no part, nor do rows without an id; vectors of different lengths
    are not compared. A query with fewer candidates gets all of them, one without any gets no row.
    """
    checkpoint_dir(queries.sparkSession)
    rows = stored(_parted(usable(candidates.where("vec_id is not null")), SHARD, "shard"), "search-rows")
    asked = _parted(usable(queries.where("vec_id is not null")), BLOCK, "block")
    shards = rows.select("size", "shards").distinct()
    asked = stored(asked.join(shards, "size").withColumn("first", F.pmod("block", "shards")), "search-queries")

    def plant(vectors: pd.DataFrame) -> pd.DataFrame:
        tree = BallTree(vectors["vec_id"].to_numpy(), np.stack(vectors["vector"]))
        return vectors[["size", "shard"]][:1].assign(tree=[pickle.dumps(tree)])

    def search(trees: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        if not len(trees) or not len(wanted):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        own = wanted["vec_id"].to_numpy()
        found = Search(pickle.loads(trees["tree"][0]), own, np.stack(wanted["vector"]), wanted["floor"].to_numpy(), k)
        some = found.ids != INT64.max
        return pd.DataFrame({"query_id": np.repeat(own, some.sum(axis=1)), "vec_id": found.ids[some], "score": found.scores[some]})

    def searched(wanted: DataFrame) -> DataFrame:
        """Search the shard named in each row of ``wanted``; a shard's tree goes to every block that asks for it."""
        unit = ["size", "shard", "block"]
        asking = wanted.groupBy(*unit).agg(F.count("*")).select(*[F.col(c).alias(c) for c in unit])
        sent = trees.join(asking, ["size", "shard"]).select(*[F.col(c).alias(c) for c in unit], "tree")
        return sent.groupBy(*unit).cogroup(wanted.groupBy(*unit)).applyInPandas(search, "query_id long, vec_id long, score long")

    trees = stored(rows.groupBy("size", "shard").applyInPandas(plant, "size int, shard int, tree binary"), "search-trees")
    plain = asked.select("vec_id", "vector", "size", "block", "first", "shards")
    begun = stored(searched(plain.withColumn("shard", F.col("first")).withColumn("floor", F.lit(int(INT64.min)))), "search-begun")
    floors = begun.groupBy(F.col("query_id").alias("vec_id")).agg(F.when(F.count("*") == k, F.min("score")).alias("floor"))
    others = (plain.join(floors, "vec_id", "left").withColumn("floor", F.coalesce("floor", F.lit(int(INT64.min))))
              .withColumn("shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1))).where("shard != first"))
    return top_k_per_group(begun.unionByName(searched(others)), ["query_id"], [F.col("score").desc(), F.col("vec_id")], k).select(
        "query_id", "rank", "vec_id", "score")


def scaled(embedding: Column, factor: int = 256) -> Column:
    """Components as whole numbers: ``factor`` times their value, rounded down."""
    return F.transform(embedding, lambda x: F.floor(x.cast("double") * factor).cast("double"))


def top_matches_job(spark: SparkSession, base: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    vectors = read_table(spark, base, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    whole = usable(vectors).select("vec_id", scaled(F.col("vector")).alias("vector"))
    return best_matches(whole.where(F.col("vec_id") % 50 == 0), whole)
