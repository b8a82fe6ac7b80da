"""Boosted regression trees that grow side by side.

A boosted model adds tree after tree, and every level of a tree needs totals over all rows. Models that are grown
one by one spend most of their time on starting Spark jobs. Here one job gives a level's totals for all
models, so a whole search takes as many jobs as its longest model. Where few models grow, totals for pairs of
inputs give two levels in one job. Rows stay spread over the cluster as compact blocks; only totals by bin
reach the driver.

Trees follow Spark ML's ``GBTRegressor``: inputs in 32 bins, least squares splits, a first tree that counts in full and
later ones on the loss's gradient that count ``rate`` times.
"""

from __future__ import annotations

import json
import math
import pickle
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel, keyword_only
from pyspark.ml import Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasPredictionCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.learn import stopping_point

BINS = 32
#: Rows that make another task worth its start, and rows that a task holds at most where cores are few.
TASK_ROWS, MOST_ROWS = 25_000, 500_000
#: After so many trees, predictions are derived from the first rows again, so that their lineage stays short.
LINEAGE = 50
#: Predictions are kept after so many trees at most, over all models; what came since is cheap to add again.
UNKEPT = 8
#: Totals that one job may give for pairs of inputs.
MOST_PAIRED = 1 << 19
#: Tasks whose totals the driver adds up by itself.
FAN_IN = 64


class Boosting(NamedTuple):
    """A model to grow: the number of its data set, and its settings."""

    data: int
    trees: int
    depth: int
    rate: float
    loss: str = "squared"


class Grown(NamedTuple):
    """Trees, each a list of levels and the values of its leaves; and the mean absolute errors on trained and on
    watched rows after every tree."""

    trees: list[tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]]
    errors: list[tuple[float, float]]


class Block(NamedTuple):
    """Rows of one data set, trained ones first: bins by input, labels, and each model's predictions."""

    data: int
    trained: int
    bins: np.ndarray
    label: np.ndarray
    predictions: dict[int, np.ndarray]


def _leaves(inputs: np.ndarray, levels: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The node that each column of ``inputs`` reaches: to the right where the node's input exceeds its cut."""
    node, row = np.zeros(inputs.shape[1], np.intp), np.arange(inputs.shape[1])
    for feature, cut in levels:
        node = 2 * node + (inputs[feature[node], row] > cut[node])
    return node


def _steepest(label: np.ndarray, prediction: np.ndarray | None, loss: str) -> np.ndarray:
    """What the next tree learns: the labels at first, then the loss's falling gradient."""
    if prediction is None:
        return label
    return 2 * (label - prediction) if loss == "squared" else np.where(label < prediction, -1.0, 1.0)


def _split(counts: np.ndarray, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each node's input and last bin to the left that leave the least squared error, and the means of both sides.

    A node that no cut improves sends all its rows to the left.
    """
    nodes = np.arange(len(counts))
    n, total = counts.cumsum(axis=2), sums.cumsum(axis=2)
    all_n, all_total = n[:, :1, -1:], total[:, :1, -1:]
    sides = [(n, total), (all_n - n, all_total - total)]
    left, right, both = (t * t / np.maximum(m, 1) for m, t in (*sides, (all_n, all_total)))
    gain = np.where((n > 0) & (n < all_n), left + right - both, 0).reshape(len(counts), -1)
    best = gain.argmax(axis=1)
    splits = gain[nodes, best] > 0
    feature, cut = np.divmod(best, BINS)
    means = np.stack([(t / np.maximum(m, 1))[nodes, feature, cut] for m, t in sides], axis=1)
    whole = (all_total / np.maximum(all_n, 1))[:, 0]
    return feature, np.where(splits, cut, BINS), np.where(splits[:, None], means, whole).ravel()


def _grow(levels: list[tuple[np.ndarray, np.ndarray]], tables: np.ndarray, depth: int) -> np.ndarray:
    """Add the levels that ``tables`` suffice for, and return the values below them.

    Tables hold counts and totals by input, node and bin, or by pair of inputs, node and both bins. The latter also tell
    how the rows on either side of a cut spread over the bins of every input, which gives another level.
    """
    paired = tables.ndim == 5
    if paired:
        inputs = int((2 * len(tables)) ** 0.5) + 1
        full = np.zeros((inputs, inputs, *tables.shape[1:]))
        for table, i, j in zip(tables, *np.triu_indices(inputs, 1)):
            full[i, j], full[j, i] = table, table.swapaxes(-1, -2)
        tables = np.stack([full[i, i - 1].sum(axis=-1) for i in range(inputs)])
        for i, bins in enumerate(tables):
            full[i, i] = bins[..., None] * np.eye(BINS)
    feature, cut, values = _split(*tables.transpose(1, 2, 0, 3))
    levels.append((feature, cut))
    if not paired or len(levels) == depth:
        return values
    left = np.stack([full[f][:, :, node, :c + 1].sum(axis=2) for node, (f, c) in enumerate(zip(feature, cut))], axis=2)
    return _grow(levels, np.stack([left, tables - left], axis=3).reshape(inputs, 2, -1, BINS), depth)


def _cuts(trained: DataFrame) -> dict[int, list[np.ndarray]]:
    """For each data set and input, the cuts between bins: halfway between values of the trained rows.

    Up to 32 different values have a bin each. More are put in bins of about equally many rows.
    """
    values = trained.select("data", F.posexplode("features").alias("input", "value"))
    quantiles = F.percentile_approx("value", [i / BINS for i in range(1, BINS)], 10_000)
    each = values.distinct().groupBy("data", "input").agg(F.count(F.lit(1)).alias("different"), quantiles.alias("each"))
    ends = (values.groupBy("data", "input").agg(quantiles.alias("ends")).join(each, ["data", "input"])
            .select("data", "input", F.when(F.col("different") <= BINS, F.col("each")).otherwise(F.col("ends")).alias("ends")))
    bins = (values.join(ends, ["data", "input"])
            .groupBy("data", "input", F.size(F.filter("ends", lambda end: end < F.col("value"))).alias("bin"))
            .agg(F.min("value").alias("low"), F.max("value").alias("high")).orderBy("data", "input", "bin").collect())
    cuts = defaultdict(list)
    for (data, _), group in groupby(bins, lambda row: (row["data"], row["input"])):
        cuts[data].append(np.array([(a["high"] + b["low"]) / 2 for a, b in pairwise(group)]))
    return dict(cuts)


def _blocks(rows: DataFrame, cuts: dict[int, list[np.ndarray]]) -> RDD:
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filled = [batch for batch in batches if len(batch)]
        held = pa.Table.from_batches(filled) if filled else None
        for data in held["data"].unique().to_pylist() if filled else ():
            part = held.filter(pc.equal(held["data"], data)).sort_by("watched").combine_chunks()
            values = part["features"].combine_chunks().flatten().to_numpy().reshape(len(part), -1)
            bins = np.stack([np.searchsorted(c, v) for c, v in zip(cuts[data], values.T)]).astype(np.uint8)
            trained = len(part) - pc.sum(part["watched"]).as_py()
            block = Block(data, trained, bins, part["label"].to_numpy(), {})
            yield pa.RecordBatch.from_pydict({"block": [pickle.dumps(block)]})

    return rows.mapInArrow(blocks, "block binary").rdd.map(lambda row: pickle.loads(row["block"]))


def _totals(blocks: RDD, models: Sequence[Boosting], growing: dict[int, list]) -> dict[int, tuple]:
    """For each growing model: rows and totals by node, input and bin, and the absolute errors so far."""
    def paired(inputs: int, levels: list) -> bool:
        return inputs > 1 and (len(growing) * inputs * inputs * BINS * BINS << len(levels)) <= MOST_PAIRED

    def totals(part: Iterator[Block]) -> Iterator[tuple[tuple[int, str], np.ndarray]]:
        found = defaultdict(int)
        for block in part:
            bins, n = block.bins[:, :block.trained], block.trained
            for m, levels in growing.items():
                if models[m].data != block.data:
                    continue
                prediction = block.predictions.get(m)
                wanted = _steepest(block.label[:n], None if prediction is None else prediction[:n], models[m].loss)
                place, shape = _leaves(bins, levels) * BINS, (1 << len(levels), BINS)
                cells = (place + values for values in bins)
                if paired(len(bins), levels):
                    cells = ((place + bins[i]) * BINS + bins[j] for i, j in zip(*np.triu_indices(len(bins), 1)))
                    shape = (*shape, BINS)
                size = math.prod(shape)
                found[m, "nodes"] += np.array([[np.bincount(cell, minlength=size).reshape(shape),
                                                np.bincount(cell, wanted, size).reshape(shape)] for cell in cells])
                if not levels:
                    error = np.abs(block.label - (0 if prediction is None else prediction))
                    found[m, "errors"] += np.array([error[:n].sum(), n, error[n:].sum(), len(error) - n])
        return iter(found.items())

    parts = blocks.mapPartitions(totals)
    if blocks.getNumPartitions() > FAN_IN:
        parts = parts.reduceByKey(lambda a, b: a + b, FAN_IN)
    added = defaultdict(int)
    for key, table in parts.collect():
        added[key] += table
    return added


def _with_trees(blocks: RDD, models: Sequence[Boosting], trees: dict[int, list], first: int) -> RDD:
    """Blocks whose predictions include ``trees`` of each model, of which the first is its tree number ``first``."""
    def grown(block: Block) -> Block:
        predictions = {}
        for m, more in trees.items():
            if models[m].data == block.data:
                prediction = block.predictions.get(m, 0)
                for number, (levels, values) in enumerate(more, first):
                    prediction = prediction + (models[m].rate if number else 1.0) * values[_leaves(block.bins, levels)]
                predictions[m] = prediction
        return block._replace(predictions=predictions)

    return blocks.map(grown)


def boost(rows: DataFrame, models: Sequence[Boosting], patience: int | None = None) -> list[Grown]:
    """Grow all ``models`` side by side.

    ``rows`` has a data set's number ``data``, ``watched`` (true for rows that are only predicted), a vector ``features`` and
    a ``label``. With ``patience``, a model stops once so many trees in a row bring no new lowest error on
    its watched rows. The trees' cuts are values of the inputs.
    """
    rows = rows.select(F.col("data").cast("int"), "watched", vector_to_array("features").alias("features"),
                       F.col("label").cast("double")).persist()
    cuts = _cuts(rows.where(~F.col("watched")))
    count = rows.count()
    tasks = min(-(-count // TASK_ROWS), max(rows.sparkSession.sparkContext.defaultParallelism, -(-count // MOST_ROWS)))
    spread = rows.repartitionByRange(max(1, tasks), "data", F.xxhash64("features", "label"))
    start = _blocks(spread, cuts).persist(StorageLevel.MEMORY_AND_DISK)

    out, growing, blocks, kept = [Grown([], []) for _ in models], set(range(len(models))), start, []
    for number in range(max(model.trees for model in models) + 1):
        levels = {m: [] for m in growing}
        totals = _totals(blocks, models, levels)
        while len(kept) > 1:
            kept.pop(0).unpersist()
        for m in growing if number else ():
            trained, n, watched, n_watched = totals[m, "errors"]
            out[m].errors.append((float(trained / n), float(watched / n_watched) if n_watched else math.nan))
        growing = {m for m in growing if number < models[m].trees
                   and not (patience and stopping_point([e for _, e in out[m].errors], patience))}
        if not growing:
            break
        values, deeper = {}, growing
        while deeper:
            for m in deeper:
                values[m] = _grow(levels[m], totals[m, "nodes"], models[m].depth)
            deeper = {m for m in deeper if len(levels[m]) < models[m].depth}
            totals = _totals(blocks, models, {m: levels[m] for m in deeper}) if deeper else {}
        for m in growing:
            out[m].trees.append((levels[m], values[m]))
        again = number % LINEAGE == LINEAGE - 1
        blocks = _with_trees(start if again else blocks, models, {m: out[m].trees[0 if again else -1:] for m in growing},
                             0 if again else number)
        if again or (number + 1) % max(1, UNKEPT // len(growing)) == 0:
            kept.append(blocks.persist(StorageLevel.MEMORY_AND_DISK))
    for held in (rows, start, *kept):
        held.unpersist()
    return [Grown([([(feature, _values(cuts[model.data], feature, cut)) for feature, cut in levels], values)
                   for levels, values in grown.trees], grown.errors) for model, grown in zip(models, out)]


def _values(cuts: list[np.ndarray], feature: np.ndarray, cut: np.ndarray) -> np.ndarray:
    """The inputs' own values at the cuts; infinity where all rows go to the left."""
    return np.array([cuts[f][c] if c < BINS else np.inf for f, c in zip(feature, cut)])


class BoostedTrees(Model, HasFeaturesCol, HasPredictionCol, DefaultParamsReadable, DefaultParamsWritable):
    """Predicts with the trees of a grown model. It can be a stage of a pipeline, and be stored with it."""

    trees = Param(Params._dummy(), "trees", "levels and leaf values of each tree, and its weight, as JSON", TypeConverters.toString)

    @keyword_only
    def __init__(self, *, trees: str = "[]", featuresCol: str = "features", predictionCol: str = "prediction"):
        super().__init__()
        self._set(**self._input_kwargs)

    @classmethod
    def of(cls, grown: Grown, rate: float, trees: int) -> BoostedTrees:
        """The model cut off after so many trees."""
        return cls(trees=json.dumps([
            [[[feature.tolist(), cut.tolist()] for feature, cut in levels], (values * (rate if number else 1.0)).tolist()]
            for number, (levels, values) in enumerate(grown.trees[:trees])]))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        trees = [([(np.array(feature), np.array(cut)) for feature, cut in levels], np.array(values))
                 for levels, values in json.loads(self.getOrDefault(self.trees))]

        def predicted(features: pd.Series) -> pd.Series:
            inputs = np.stack(features).T
            return pd.Series(sum(values[_leaves(inputs, levels)] for levels, values in trees))

        return dataset.withColumn(self.getPredictionCol(),
                                  F.pandas_udf(predicted, "double")(vector_to_array(self.getFeaturesCol())))
