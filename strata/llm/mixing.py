"""Mixing of sources to target weights, in copies of whole documents.

Every source has a target number of words. Where the target exceeds what the source holds, each
document first gets the whole copies it is certain of. The rest is a Pareto order sample:
documents are ranked by random odds divided by their inclusion odds, and the lowest ranks are
taken until the source's words are reached. Inclusion odds follow a preference: by default, running
prose goes before tables, code and other texts with few letters. The random odds come from a hash of the
document id, so the choice depends neither on partitioning nor on the run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.ordered import running_totals
from strata.session import checkpoint_dir, stored
from strata.sources.tables import read_table

#: Relative weights of the sources in order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: Words of the mix as a multiple of all words.
TOTAL = 1.5
MOST_COPIES = 2
SEED = 42
WORD = r"[^\x20\x09-\x0D]+"
ADDED = ("source_size", "target", "copies")


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def prose_share(text: Column) -> Column:
    """Share of a text's characters that are letters, from 0 to 1; 0 for null and empty texts."""
    letters = F.length(text) - F.length(F.regexp_replace(text, r"\p{L}+", ""))
    return F.coalesce(F.try_divide(letters, F.length(text)), F.lit(0.0))


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, total: float = TOTAL,
                   most_copies: int = MOST_COPIES) -> DataFrame:
    """Target words per source from ``(source, source_size)``, one row per source.

    Sources take weights in order of their names by code point, null last. They share
    ``total`` times all words by weight. No target exceeds ``most_copies`` times its source;
    what is cut there goes to the others by weight. In order of the share at which they reach
    their limit, the sources at their limit come first, so one pass over that order finds them.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    position = (F.row_number().over(by_name) - 1) % len(weights)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (position + 1).cast("int"))
    limit = (F.lit(most_copies) * F.col("source_size")).cast("double")
    limited = sizes.withColumn("weight", weight).withColumn("limit", limit)
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier, onward = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    words = F.lit(total) * F.sum("source_size").over(everything)
    share = (words - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))) / F.sum("weight").over(onward)
    judged = limited.withColumn("share", share).withColumn("full", F.col("share") * F.col("weight") >= F.col("limit"))
    common = F.min(F.when(~F.col("full"), F.struct(F.col("limit") / F.col("weight"), "source", "share"))).over(everything)
    return judged.withColumn("common", common["share"]).select(
        "source", "source_size", F.when(F.col("full"), F.col("limit"))
        .otherwise(F.col("common") * F.col("weight")).alias("target"))


def _odds(p: Column) -> Column:
    return p / (F.lit(1.0) - p)


def mix(docs: DataFrame, size: str = "size", preference: str | None = None, weights: Sequence[float] = WEIGHTS,
        total: float = TOTAL, most_copies: int = MOST_COPIES, seed: int = SEED) -> DataFrame:
    """Add ``source_size``, ``target`` (words of the document's source) and ``copies`` to every document.

    ``docs`` needs ``doc_id``, ``source`` and the column named by ``size`` (words, not null).
    ``preference`` names a column of numbers: within a source, a document's expected copies are
    in proportion to it. Where that would give the preferred ones over ``most_copies``, it is what
    documents lack of these that is in proportion to what they lack of the highest preference. Null and
    negative ones count as 0. Without a preference, or where all are equal, expected copies are equal. The
    copies of a source hold its target up to half the size of one document. Null is a source of its own. Rows with the same ``doc_id`` and source get the same copies. Columns named like the
    results are replaced. Documents without words get copies like others and add nothing.
    """
    checkpoint_dir(docs.sparkSession)
    docs = docs.drop(*ADDED)
    liking = F.greatest(F.coalesce(F.nanvl(F.col(preference).cast("double"), F.lit(0.0)), F.lit(0.0)),
                        F.lit(0.0)) if preference else F.lit(1.0)
    sizes = docs.groupBy("source").agg(F.sum(size).alias("source_size"), F.max(liking).alias("highest"),
                                       F.sum(F.col(size) * liking).alias("liked"))
    targets = source_targets(sizes.select("source", "source_size"), weights, total, most_copies)
    joined = targets.alias("t").join(sizes.alias("s"), F.col("t.source").eqNullSafe(F.col("s.source")))
    # expected copies are the mean plus a slope times the preference above its mean, both weighted by words
    mean = F.coalesce(F.try_divide("target", "t.source_size"), F.lit(0.0))
    middle = F.coalesce(F.try_divide(F.try_divide("liked", "highest"), "t.source_size"), F.lit(0.0))
    slope = F.least(F.try_divide(mean, middle), F.try_divide(F.lit(float(most_copies)) - mean, F.lit(1.0) - middle))
    plan = stored(joined.select(F.col("t.source").alias("of"), "t.source_size", "target", "highest", mean.alias("mean"),
                                middle.alias("middle"), F.greatest(slope, F.lit(0.0)).alias("slope")), "source-targets")

    above = F.coalesce(F.try_divide(liking, "highest"), F.lit(0.0)) - F.col("middle")
    expected = F.greatest(F.least(F.col("mean") + F.col("slope") * above, F.lit(float(most_copies))), F.lit(0.0))
    certain = F.floor(expected + 1e-9)
    chance = F.greatest(expected - certain, F.lit(0.0))
    drawn = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    # a document that is sure of its copies, or wanted by none, has no odds and takes no part
    rank = F.when((chance > 0) & (certain < most_copies), _odds(drawn) / _odds(chance))

    known = docs.join(plan, F.col("source").eqNullSafe(F.col("of")))
    ranked = known.select("of", "target", "doc_id", F.col(size).alias("words"), certain.alias("certain"), rank.alias("rank"))
    fixed = ranked.groupBy("of").agg(F.sum(F.col("words") * F.col("certain")).alias("fixed"))
    order = running_totals(ranked.where("rank is not null"), ["of"], ["rank", "doc_id"], {"sum": F.col("words")})
    needed = F.col("target") - F.col("fixed")
    last = (order.alias("o").join(fixed.alias("f"), F.col("o.of").eqNullSafe(F.col("f.of")))
            .where(F.col("sum") - F.col("words") / 2 <= needed)
            .groupBy("o.of").agg(F.max("rank").alias("last_rank")))
    cut = stored(plan.join(last.withColumnRenamed("of", "cut_of"), F.col("of").eqNullSafe(F.col("cut_of")), "left")
                 .drop("cut_of"), "source-cuts")
    more = F.coalesce((rank <= F.col("last_rank")).cast("int"), F.lit(0))
    return docs.join(cut, F.col("source").eqNullSafe(F.col("of"))).select(
        *[docs[c] for c in docs.columns], "source_size", "target", (certain + more).cast("int").alias("copies"))


def mixed_sources_job(spark: SparkSession, base: str) -> DataFrame:
    """Words that a mix of all documents takes from each of them."""
    checkpoint_dir(spark)
    sized = read_table(spark, base, "documents").select(
        "doc_id", "source", word_count(F.col("text")).alias("size"), prose_share(F.col("text")).alias("prose"))
    return mix(sized.checkpoint(), preference="prose").select("doc_id", "size", "source_size", "target",
                                          (F.col("size") * F.col("copies")).alias("taken"), "copies")
