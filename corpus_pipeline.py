"""From raw documents to packed training sequences, in five stages.

Each stage is a function of ``(spark, docs, base)``. Its result is written as Parquet and read back as the
next stage's documents. All but the last return the columns they were given. The last gives the pieces
of the sequences with their token ids; `packing.sequences` joins them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import language, mixing, packing, secrets, simhash
from strata.session import stored
from strata.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that are in no language: null texts and texts without letters, and no others.

    The network learns from the documents' own labels and gives every text with letters its likeliest
    language, so texts in languages it never learned stay too. Only a label for unknown languages
    among the documents' own makes it reject more.
    """
    network = language.train(docs)
    judged = language.identify(docs.select(F.struct("*").alias("doc"), F.col("text")), network)
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    kept = F.col("lang_pred") != language.UNKNOWN if network.languages else lettered
    return judged.where(kept).select("doc.*")


def distinct_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Mask secrets in the texts; ``n_chars`` follows the new length."""
    masked = secrets.mask_secrets(docs)
    length = F.length("text").cast("long")
    return masked.withColumn("n_chars", length) if "n_chars" in docs.columns else masked


def mixed(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their target weights; running prose goes first."""
    text = F.col("text")
    sized = docs.select(F.struct("*").alias("doc"), "doc_id", "source", mixing.word_count(text).alias("size"),
                        mixing.prose_share(text).alias("prose"))
    copies = F.explode(F.sequence(F.lit(1), F.col("copies")))
    return mixing.mix(sized, preference="prose").where("copies > 0").select("doc", copies).select("doc.*")


def packed(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences."""
    return packing.pack_documents(docs, packing.default_vocabulary(), with_ids=True)


STAGES = [
    ("language", known_language),
    ("near_duplicates", distinct_documents),
    ("secrets", without_secrets),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents table under ``base``."""
    docs = read_table(spark, base, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base), name)
    return docs
