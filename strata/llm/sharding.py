"""Assignment of documents to shards that all hold the same mixture of sources.

Within each source, documents are shuffled by a seeded hash and ranked. A document's fractional
rank is its place in its source from 0 to 1. Sorted by that fraction, sources are interleaved in
proportion to their sizes, and equal cuts of this order have the corpus's mixture.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.ordered import running_totals
from strata.session import checkpoint_dir
from strata.sources.tables import read_table

SHARDS = 24
SEED = 42


def interleave(docs: DataFrame, shards: int = SHARDS, source: str = "source", seed: int = SEED) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (the place in it, gapless from 0) to every document.

    Row counts of two shards differ by one at most. Each source's share of a shard differs from
    its share of the corpus by two rows at most. Null is a source of its own. Repeated rows are
    placed one by one. Columns named like the results are replaced. With fewer documents than
    shards some shards stay empty. All other columns are carried along: pass ids alone if texts
    are not needed.
    """
    docs = docs.drop("shard", "slot")
    carried = docs.select(F.struct("*").alias("doc"), F.struct(source).alias("of"), "doc_id",
                          F.xxhash64("doc_id", F.lit(seed)).alias("drawn"))
    ranked = running_totals(carried, ["of"], ["drawn", "doc_id"], {"rank": F.lit(1)})
    share = (F.col("rank") - 0.5) / F.col("rank_total")
    placed = running_totals(ranked.select("doc", "doc_id", "drawn", share.alias("share")), [],
                            ["share", "drawn", "doc_id"], {"place": F.lit(1)})
    shard = F.expr(f"(place - 1) * {shards} div place_total")
    first = F.expr(f"(shard * place_total + {shards - 1}) div {shards}")
    return (placed.withColumn("shard", shard).withColumn("slot", F.col("place") - 1 - first)
            .select("doc.*", F.col("shard").cast("int").alias("shard"), "slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write documents as one folder per shard, each in the order of its slots.

    A large shard is written by several tasks, as consecutive files.
    """
    (sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))


def sharded_documents_job(spark: SparkSession, base: str) -> DataFrame:
    """Shard, place, size and checksum of every document."""
    checkpoint_dir(spark)
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, base, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"))
    return interleave(docs.checkpoint()).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
