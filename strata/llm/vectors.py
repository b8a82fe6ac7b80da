"""Near-duplicate embeddings by cross-polytope hashing.

Every vector is turned by fast random rotations (sign flips and Hadamard transforms). Its hash is the
axis it then lies nearest to. Vectors at a small angle mostly share it. Several tables of two
such hashes each are kept. A vector also goes to the buckets of its second-best axes, so few pairs are
missed. Pairs that share a bucket are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.graph import components
from strata.session import checkpoint_dir, stored
from strata.sources.tables import read_table

COSINE = 0.9
TABLES = 4
#: Vectors of a bucket that one task holds against each other; larger buckets are split.
BLOCK = 256
SEED = 42
NOWHERE = np.iinfo(np.int64).max


def rotated(vectors: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Three rounds of random signs and a Hadamard transform over the next power of two dimensions."""
    size = 1 << max(1, (vectors.shape[1] - 1).bit_length())
    out = np.zeros((len(vectors), size))
    out[:, :vectors.shape[1]] = vectors
    for _ in range(3):
        out *= rng.choice([-1.0, 1.0], size)
        half = 1
        while half < size:
            pairs = out.reshape(len(out), -1, 2, half)
            out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(out), size)
            half *= 2
        out /= size ** 0.5
    return out


def buckets(vectors: np.ndarray, tables: int = TABLES, seed: int = SEED) -> np.ndarray:
    """Bucket numbers of each vector: for each table its own bucket and two with a second-best axis."""
    rng = np.random.default_rng(seed)
    rows, found = np.arange(len(vectors)), []
    for table in range(tables):
        axes = []
        for _ in range(2):
            turned = rotated(vectors, rng)
            best = np.argpartition(-np.abs(turned), 1, axis=1)[:, :2]
            strength = np.abs(turned[rows[:, None], best])
            best = np.where((strength[:, 0] >= strength[:, 1])[:, None], best, best[:, ::-1])
            axes.append(2 * best + (turned[rows[:, None], best] < 0))
        (a, a2), (b, b2) = axes[0].T, axes[1].T
        sides = 2 * turned.shape[1]
        found += [(table * sides + x) * sides + y for x, y in ((a, b), (a2, b), (a, b2))]
    return np.stack(found, axis=1).astype(np.int64)


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unit vectors with their buckets, as bytes; rows that can link with nothing have neither."""
    for batch in batches:
        unit, places = [None] * len(batch), [None] * len(batch)
        vectors = [np.asarray(v, dtype=np.float64) if v is not None else np.zeros(0) for v in batch["embedding"].to_pandas()]
        usable = [i for i, v in enumerate(vectors) if batch["vec_id"][i].is_valid and len(v) and np.isfinite(v).all() and v.any()]
        for size in {len(vectors[i]) for i in usable}:
            own = [i for i in usable if len(vectors[i]) == size]
            matrix = np.stack([vectors[i] for i in own])
            matrix /= np.abs(matrix).max(axis=1, keepdims=True)
            matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
            for i, v, b in zip(own, matrix + 0.0, buckets(matrix)):
                unit[i], places[i] = v.tobytes(), b.tolist()
        yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(unit, pa.binary()),
                                          pa.array(places, pa.list_(pa.int64()))], ["vec_id", "unit", "buckets"])


def _linked(rows: pd.DataFrame, least: float) -> pd.DataFrame | None:
    """Links within one part of a bucket: for each vector the copies linked to it, and a smaller vector to hang on.

    A pair counts only in the first bucket that both vectors share. Where two blocks of a bucket meet, only
    pairs across them count.
    """
    matrix = np.frombuffer(b"".join(rows["unit"]), dtype=np.float64).reshape(len(rows), -1)
    near = matrix @ matrix.T >= least
    np.fill_diagonal(near, False)
    if rows["low"].iloc[0] != rows["high"].iloc[0]:
        side = rows["own"].to_numpy()
        near &= side[:, None] != side
    one, two = np.nonzero(near)
    if not len(one):
        return None
    places = np.array(rows["buckets"].tolist())
    first = np.full(len(one), NOWHERE)
    for k in range(places.shape[1]):
        mine = places[one, k]
        shared = (places[two] == mine[:, None]).any(axis=1)
        first = np.where(shared, np.minimum(first, mine), first)
    counted = first == rows["bucket"].iloc[0]
    links = np.bincount(one[counted], rows["copies"].to_numpy()[two[counted]], len(rows)).astype(np.int64)
    label = np.arange(len(rows))  # rows come sorted by id
    while True:
        lower = label.copy()
        np.minimum.at(lower, one, label[two])
        if (lower == label).all():
            break
        label = lower
    ids = rows["rep"].to_numpy()
    return pd.DataFrame({"rep": ids, "links": links, "root": ids[label]})[(links > 0) | (label != np.arange(len(rows)))]


def near_vectors(table: DataFrame, cosine: float = COSINE) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row with ``vec_id`` and ``embedding``.

    ``n_links`` counts the other vectors found at this cosine or more, ``component_id`` is the smallest
    ``vec_id`` reachable over links, and ``kept`` marks the row that has it. Vectors that are null, empty or
    zero, or hold a null or non-finite number, link with nothing; so do vectors of different
    lengths. Equal directions are compared once and counted with all their copies. Crowded buckets
    are split into blocks, and each pair of blocks is a task's work of bounded size. What comes out of
    a block is one row per vector, never its pairs.

    Rows without an id link with nothing and are kept. Different vectors under one id count as one:
    their links add up and they share a group. An empty table gives an empty table.
    """
    checkpoint_dir(table.sparkSession)
    hashed = table.select(F.col("vec_id").cast("long"), "embedding").mapInArrow(
        _hashed, "vec_id long, unit binary, buckets array<long>").withColumn("mark", F.sha2("unit", 256)).checkpoint()
    distinct = (hashed.where("unit is not null").groupBy("mark")
                .agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies"), F.min_by(
                    F.struct("unit", "buckets"), "vec_id").alias("v"))
                .select("mark", "rep", "copies", F.col("v.unit").alias("unit"), F.col("v.buckets").alias("buckets")).checkpoint())
    placed = distinct.select("rep", "copies", "unit", "buckets", F.length("unit").alias("size"),
                             F.explode(F.array_distinct("buckets")).alias("bucket"))
    crowded = stored(placed.groupBy("size", "bucket").count().where(F.col("count") > 1)
                     .select("size", "bucket", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")), "vector-buckets")
    own = F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int")
    parts = (placed.join(crowded, ["size", "bucket"]).withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other")))
    unit = ["size", "bucket", "low", "high"]

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting = None
        for batch in batches:
            rows = batch if waiting is None else pd.concat([waiting, batch], ignore_index=True)
            keys = rows[unit].to_numpy()
            cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist()]
            found = [_linked(rows.iloc[a:b], cosine) for a, b in zip(cuts, cuts[1:]) if b - a > 1]
            waiting = rows.iloc[cuts[-1]:]
            if found := [f for f in found if f is not None]:
                yield pd.concat(found)
        if waiting is not None and len(waiting) > 1 and (last := _linked(waiting, cosine)) is not None:
            yield last

    links = (parts.repartition(*unit).sortWithinPartitions(*unit, "rep")
             .mapInPandas(compared, "rep long, links long, root long").checkpoint())
    counts = links.groupBy("rep").agg(F.sum("links").alias("links"))
    groups = components(links.select("rep", "root"))
    known = (distinct.select("mark", "rep", "copies").join(counts, "rep", "left")
             .join(groups.withColumnRenamed("node", "rep"), "rep", "left")
             .select("mark", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component_id", "rep").alias("component_id")))
    component = F.coalesce("component_id", "vec_id")
    return hashed.select("vec_id", "mark").join(known, "mark", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"))


def near_embeddings_job(spark: SparkSession, base: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return near_vectors(read_table(spark, base, "embeddings"))
