"""Selection of documents that resemble a target, by importance resampling.

Two generative models of hashed word n-grams are fitted: one on the target texts, one on all texts.
A document's weight is the ratio of its probabilities under the two. Adding Gumbel noise to the
logarithms and keeping the largest draws documents without replacement in proportion to their
weights (Xie et al., 2023).
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.ordered import running_totals
from strata.session import checkpoint_dir
from strata.sources.tables import read_table

BUCKETS = 10_000
#: Every document is weighed as if it had so many n-grams, so that length alone does not decide.
LENGTH = 100
#: Share of the documents that is selected.
SHARE = 0.5
SEED = 42


def hashed_ngrams(text: str | None, buckets: int = BUCKETS) -> np.ndarray:
    """Buckets of the text's words and word pairs; words are lower-case, between ASCII white space."""
    words = (text or "").lower().encode().split()
    one = np.fromiter(map(crc32, words), np.uint64, len(words))
    two = one[:-1] * np.uint64(0x9E3779B97F4A7C15) + one[1:]
    return (np.concatenate([one, two ^ two >> np.uint64(32)]) % np.uint64(buckets)).astype(np.int64)


def log_ratios(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """Logarithm of the target's over all texts' n-gram probability, for every bucket.

    ``texts`` has ``text`` and the boolean ``wanted``. Every task adds up its texts, so only one row per
    bucket and task is shuffled, and one per bucket reaches Spark's driver. One is added to
    each count. Without target texts all ratios are 0.
    """
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, target = np.zeros(buckets, np.int64), np.zeros(buckets, np.int64)
        for batch in batches:
            for text, wanted in zip(batch["text"], batch["wanted"]):
                found = hashed_ngrams(text, buckets)
                np.add.at(total, found, 1)
                if wanted:
                    np.add.at(target, found, 1)
        yield pd.DataFrame({"bucket": np.arange(buckets), "total": total, "target": target})

    rows = (texts.select("text", "wanted").mapInPandas(counted, "bucket int, total long, target long")
            .groupBy("bucket").agg(F.sum("total").alias("total"), F.sum("target").alias("target")).toPandas())
    if not rows["target"].sum():
        return np.zeros(buckets)
    rows = rows.sort_values("bucket")
    total, target = rows["total"].to_numpy() + 1.0, rows["target"].to_numpy() + 1.0
    return np.log(target / target.sum()) - np.log(total / total.sum())


def resample(docs: DataFrame, wanted_ids: DataFrame, share: float = SHARE, buckets: int = BUCKETS,
             seed: int = SEED) -> DataFrame:
    """``(doc_id, log_weight, sampling_key, selected)`` for every document.

    ``wanted_ids`` holds the ``doc_id`` of the target documents. The share of documents with the
    largest keys is selected. The noise follows from a hash of the id, so runs agree. A null text, or one
    without words, has weight 0 on the logarithmic scale, like a text both models find equally
    likely. Repeated rows are judged one by one. An empty table gives an empty table.
    """
    checkpoint_dir(docs.sparkSession)
    # The ids grow with the corpus, so they are never broadcast; hashing them spares sorting the texts.
    wanted = wanted_ids.select("doc_id").where("doc_id is not null").distinct().withColumn("wanted", F.lit(True))
    ratios = log_ratios(docs.select("doc_id", "text").join(wanted.hint("shuffle_hash"), "doc_id", "left"), buckets)

    @F.pandas_udf("double")
    def weighed(texts: pd.Series) -> pd.Series:
        found = [hashed_ngrams(text, buckets) for text in texts]
        return pd.Series([float(ratios[f].mean() * LENGTH) if len(f) else 0.0 for f in found])

    drawn = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    keyed = (docs.select("doc_id", weighed("text").alias("log_weight"))
             .withColumn("sampling_key", F.col("log_weight") - F.log(-F.log(drawn))).checkpoint())
    ranked = running_totals(keyed, [], [-F.col("sampling_key"), "doc_id"], {"rank": F.lit(1)})
    return ranked.select("doc_id", "log_weight", "sampling_key",
                         (F.col("rank") <= F.ceil(F.lit(share) * F.col("rank_total"))).alias("selected"))


def quality_sample_job(spark: SparkSession, base: str) -> DataFrame:
    """Sample documents that read like those labelled good and not toxic."""
    good = read_table(spark, base, "labels").where("quality = 1 and coalesce(toxic, 0) = 0")
    return resample(read_table(spark, base, "documents"), good)
