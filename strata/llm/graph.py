"""Connected components of a graph of links, found by Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import checkpoint_dir


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the smallest node near it."""
    both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = both.groupBy("high").agg(F.least(F.min("low"), F.first("high")).alias("root"))
    return (both.join(least, "high").where(F.col("low") > F.col("high"))
            .select(F.col("low").alias("high"), F.col("root").alias("low")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("root"))
    moved = edges.join(least, "high").where(F.col("low") != F.col("root")).select(
        F.col("low").alias("high"), F.col("root").alias("low"))
    return moved.unionByName(least.withColumnRenamed("root", "low")).distinct()


def components(links: DataFrame) -> DataFrame:
    """``(node, component_id)`` for every linked node; the id is the smallest node it can reach.

    ``links`` has two integer columns, in any direction and with repeats. Large-star and
    small-star steps alternate until every node hangs on its component's smallest node
    (Kiveris et al., 2014): a few rounds, whatever the length of the chains. A node with very
    many links is only ever aggregated and joined, so Spark can split it.
    """
    checkpoint_dir(links.sparkSession)
    a, b = (F.col(c) for c in links.columns)
    edges = links.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct().checkpoint()
    state = None
    while True:
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if now == state:
            break
        state = now
        edges = _small_star(_large_star(edges)).checkpoint()
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component_id")).unionByName(
        edges.select(F.col("low").alias("node"), F.col("low").alias("component_id")).distinct())
