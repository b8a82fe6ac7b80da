"""Spelling variants: words one edit apart, found by sorting the rotations of every word.

A word and its end mark are written in a circle and read from each place. Two words that differ in one
character have the rotations that end in it equal up to that character. Without it, they are also the full
rotations of the word that lacks it. So every pair one edit apart meets among the rotations that share a
prefix, and a word brings two rotations per character. No group outgrows the alphabet by more than one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import checkpoint_dir

#: Marks the end of a word in its rotations. Words that hold it have no neighbours.
END = "\x00"
LEAST_LENGTH = 7
LEAST_COUNT = 2
#: A word is a variant of a neighbour that is so many times as frequent.
DOMINANCE = 10
LETTERS = "A-Za-zÀ-ÿ"


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and leave other letters alone."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def word_occurrences(docs: DataFrame, least_length: int = LEAST_LENGTH) -> DataFrame:
    """``(doc_id, word)`` for every maximal run of Latin letters of at least this length in ``text``."""
    runs = F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{least_length},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word")).withColumn("word", lower_ascii(F.col("word")))


def neighbours(words: DataFrame) -> DataFrame:
    """``(word, n_near, nearest)`` for every word with another one edit away.

    ``words`` has distinct ``word`` and their count ``n``. One character is inserted, deleted or replaced.
    ``nearest`` is the neighbour with the largest count (ties: smallest word), as ``(n, word)``.
    """
    whole, size, at = F.col("word"), F.length("word"), F.col("at")
    ahead = F.substring(whole, F.lit(1), at)
    # Read from `at`, the full rotation has no edited character. One place further, it ends in character `at`.
    full = F.struct(F.concat(F.substring(whole, at + 1, size), F.lit(END), ahead).alias("prefix"),
                    F.lit(None).cast("boolean").alias("first"))
    edited = F.substring(whole, at + 1, F.lit(1))
    # Deleting any of several equal characters in a row gives the same word: only the first counts.
    first = (at == 0) | (edited != F.substring(whole, F.greatest(at, F.lit(1)), F.lit(1)))
    less = F.struct(F.concat(F.substring(whole, at + 2, size), F.lit(END), ahead).alias("prefix"), first.alias("first"))
    rotations = (words.where(~whole.contains(END)).select("word", "n", F.explode(F.sequence(F.lit(0), size)).alias("at"))
                 .select("word", "n", F.inline(F.when(at < size, F.array(full, less)).otherwise(F.array(full)))))
    group = Window.partitionBy("prefix").orderBy(F.col("n").desc(), "word").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    entry = F.struct((-F.col("n")).alias("rank"), "word")
    scanned = rotations.select(
        "word", "first", F.first(entry).over(group).alias("top"), F.nth_value(entry, 2).over(group).alias("second"),
        F.count("first").over(group).alias("longer"), F.count_if("first").over(group).alias("longer_once"),
        F.count_if(F.col("first").isNull()).over(group).alias("shorter"))
    near = (F.when(F.col("first").isNull(), F.col("longer_once"))
            .otherwise(F.col("longer") - 1 + F.when(F.col("first"), F.col("shorter")).otherwise(0)))
    best = F.when(F.col("top.word") == whole, F.col("second")).otherwise(F.col("top"))
    found = (scanned.where("second is not null").select("word", near.alias("near"), best.alias("best"))
             .groupBy("word").agg(F.sum("near").alias("n_near"), F.min("best").alias("best")))
    return found.select("word", "n_near", F.struct((-F.col("best.rank")).alias("n"), F.col("best.word").alias("word"))
                        .alias("nearest"))


def spelling_forms(occurrences: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT,
                   dominance: int = DOMINANCE) -> DataFrame:
    """Group spelling variants under the frequent word they stand for.

    ``occurrences`` has a ``word`` column with one row per occurrence. Words that are long and frequent enough
    give a row each: ``form`` is the most frequent word one edit away if it is at least ``dominance`` times as
    frequent, ``root`` the last word that following forms leads to, ``n_near`` the number of neighbours.

    Null words count nowhere, and an empty table gives an empty table. Other columns are ignored.
    """
    checkpoint_dir(occurrences.sparkSession)
    words = (occurrences.where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
             .where(F.col("n") >= least_count).checkpoint())
    better = F.col("nearest.n") >= dominance * F.col("n")
    linked = words.join(neighbours(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(better, F.col("nearest.word")).alias("form"),
        F.when(better, F.col("nearest.n")).alias("form_n")).checkpoint()
    # Counts grow along every step, so paths are short; each round doubles the distance covered.
    paths, ends = linked.where("form is not null").select("word", F.col("form").alias("root")), None
    while True:
        state = paths.agg(F.count("*"), F.bit_xor(F.xxhash64("word", "root"))).first()
        if state == ends:
            break
        ends = state
        onward = paths.select(F.col("word").alias("root"), F.col("root").alias("further"))
        paths = paths.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root")).checkpoint()
    return linked.join(paths, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
