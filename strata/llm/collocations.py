"""Phrases whose words occur together far more often than chance would have it.

Phrases are counted with a suffix tree over words that is never held in one place. First passes count phrases in
tables of hashed counters, longer ones only where all their parts are frequent. This shows how far the word
sequence that starts at each position can matter, and it is cut there. The cut sequences are sorted by their
first word, so that each task builds the subtrees of a few first words at a time, as many as fit its memory
budget. A phrase's count is the total of the leaves below its node.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.aggregate import top_k_per_group
from strata.session import checkpoint_dir, stored
from strata.sources.tables import read_table

LEAST = 100
LONGEST = 5
BEST = 2000
UNKNOWN = "und"
#: Bytes of text whose words a task holds at a time; a longer text is held alone.
TEXT_BYTES = 3_000_000
#: Cut sequences that a task holds, and builds subtrees of, at a time.
BUDGET = 600_000
#: Bytes of text from which the tasks that read texts may outnumber the cores.
TASK_BYTES = 256_000_000
#: A table of counters has one for so many bytes of text, within these powers of two, and is added up in parts. In
#: corpora too large for that, more sequences stay long; counts are exact all the same.
BYTES_PER_SLOT, SLOT_BITS, PARTS = 64, (16, 26), 64
#: Tables that one task adds up.
FAN_IN = 64

SPACE, BREAK = 0x20, 0x0A
#: What each byte of a text becomes: A-Z turn to lower case, a tab to a space, and what ends a piece to a line break.
BYTES = np.arange(256, dtype=np.uint8)
BYTES[ord("A"):ord("Z") + 1] += 32
BYTES[0x09] = SPACE
BYTES[np.frombuffer(b".,;:!?\x0a\x0b\x0c\x0d", np.uint8)] = BREAK
MIX, MIX_NEXT = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


class Words:
    """The words of some texts in order, with their languages.

    ``codes`` point into ``known``, ``lang`` into ``langs``. ``follows`` tells whether the next word stands in
    the same piece. ``numbers`` are hashes of language and word, the same in every task.
    """

    def __init__(self, langs: pa.Array, texts: pa.Array):
        texts = texts.fill_null("").cast(pa.large_string())
        ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = BYTES[np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]]]
        ends = ends - ends[0]
        gap, border = (data == SPACE) | (data == BREAK), np.zeros(len(data) + 1, bool)
        border[ends] = True
        edges = np.concatenate([[True], gap, [True]])
        start = np.flatnonzero(~gap & (edges[:-2] | border[:-1]))
        stop = np.flatnonzero(~gap & (edges[2:] | border[1:])) + 1
        text = np.searchsorted(ends, start, "right") - 1
        piece = np.cumsum(data == BREAK)[start] + text
        self.follows = np.append(piece[1:] == piece[:-1], [False] * bool(len(start)))
        cuts = np.append(np.stack([start, stop], axis=1).ravel(), len(data)).astype(np.int64)
        words_and_gaps = pa.LargeStringArray.from_buffers(2 * len(start), pa.py_buffer(cuts), pa.py_buffer(data))
        coded = words_and_gaps.take(pa.array(np.arange(0, 2 * len(start), 2))).dictionary_encode()
        self.known, self.codes = coded.dictionary, coded.indices.to_numpy().astype(np.int64)
        named = langs.fill_null(UNKNOWN).dictionary_encode()
        self.langs, self.lang = named.dictionary, named.indices.to_numpy().astype(np.int64)[text]
        self.numbers = _hashes(self.known)[self.codes] + _hashes(self.langs)[self.lang] * MIX_NEXT

    def phrases(self, frequent: list[bytes], longest: int, bits: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """``(length, starts, slots)`` for each length: where phrases start, and their counters.

        ``frequent`` has a bit for every counter of the first lengths. Phrases whose own bit or a part's is not set are left out.
        """
        hashes, alive = self.numbers, np.ones(len(self.codes), bool)
        for length in range(1, longest + 1):
            if length > 1:
                hashes = hashes[:-1] * MIX_NEXT + self.numbers[length - 1:]
                alive = alive[:-1] & alive[1:]
            if length == 2:
                alive &= self.follows[:-1]
            starts = np.flatnonzero(alive)
            slots = (hashes[starts] * MIX >> np.uint64(64 - bits)).astype(np.int64)
            if length <= len(frequent):
                flags = np.frombuffer(frequent[length - 1], np.uint8)
                kept = (flags[slots >> 3] >> (7 - (slots & 7)) & 1).astype(bool)
                alive[starts] = kept
                starts, slots = starts[kept], slots[kept]
            yield length, starts, slots


def _hashes(words: pa.Array) -> np.ndarray:
    return pd.util.hash_array(words.to_numpy(zero_copy_only=False).astype(object), categorize=False)


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[Words]:
    """Words of groups of texts of a bounded size."""
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy().astype(np.int64))
        at = 0
        while at < len(batch):
            before = size[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(size, before + TEXT_BYTES, "right")))
            yield Words(batch["lang"][at:end], batch["text"][at:end])
            at = end


def _numbered(nodes: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Child nodes of ``nodes`` along ``words``: for each node its first row, and for each row its node."""
    _, first, node = np.unique(nodes * (words.max(initial=0) + 1) + words, return_index=True, return_inverse=True)
    return first, node


def _phrases(known: pa.Array, codes: np.ndarray, start: np.ndarray, size: np.ndarray) -> pa.Array:
    """Space-joined phrases of ``size`` words each, from ``start`` in ``codes``."""
    ends = np.append(0, np.cumsum(size))
    places = np.arange(ends[-1]) + np.repeat(start - ends[:-1], size)
    words = pa.ListArray.from_arrays(ends.astype(np.int32), known.take(pa.array(codes[places])))
    return pc.binary_join(words, pa.scalar(" ", known.type)).cast(pa.string())


def _frequent(texts: DataFrame, known: list[bytes], longest: int, least: int, bits: int) -> tuple[list[bytes], DataFrame]:
    """Which counters reach ``least``, one bit each, for the lengths after ``known`` up to ``longest``; and each language's words.

    Every task fills tables of its own. They are added up in parts, a bounded number of them in a task, over as
    many rounds as that takes. Counts stop at ``least``, so they take few bytes.
    """
    kind, size, fan_in = np.min_scalar_type(least), (1 << bits) // PARTS, FAN_IN
    lengths = range(len(known) + 1, longest + 1)

    def packed(counts: np.ndarray) -> bytes:
        return pa.compress(counts.astype(kind).tobytes(), "zstd", asbytes=True)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, totals = {length: np.zeros(1 << bits, kind) for length in lengths}, Counter()
        for words in _texts(batches):
            for length, _, slots in words.phrases(known, longest, bits):
                if length in counts:
                    met, times = np.unique(slots, return_counts=True)
                    counts[length][met] = np.minimum(counts[length][met] + times, least)
            totals.update(dict(zip(words.langs.to_pylist(), np.bincount(words.lang, minlength=len(words.langs)).tolist())))
        for length, table in counts.items() if totals else ():
            yield pa.RecordBatch.from_pylist([{"length": length, "part": i, "counts": packed(part)}
                                              for i, part in enumerate(table.reshape(PARTS, -1))], rows)
        yield pa.RecordBatch.from_pylist([{"lang": lang, "words": n} for lang, n in totals.items()], rows)

    def total(tables: pd.DataFrame) -> np.ndarray:
        summed = np.zeros(size, np.int64)
        for table in tables["counts"]:
            summed += np.frombuffer(pa.decompress(table, size * kind.itemsize, "zstd"), kind)
        return np.minimum(summed, least)

    def added(tables: pd.DataFrame) -> pd.DataFrame:
        return tables[:1].assign(task=tables["task"][:1] // fan_in, counts=[packed(total(tables))])

    def flagged(tables: pd.DataFrame) -> pd.DataFrame:
        return tables[:1].assign(counts=[np.packbits(total(tables) >= least).tobytes()])

    rows = pa.schema([("length", pa.int32()), ("part", pa.int32()), ("counts", pa.binary()), ("lang", pa.string()), ("words", pa.int64())])
    counted = texts.mapInArrow(count, "length int, part int, counts binary, lang string, words long").withColumn(
        "task", F.spark_partition_id()).checkpoint()
    tables, left = counted.where("part is not null").select("length", "part", "task", "counts"), counted.rdd.getNumPartitions()
    while left > fan_in:
        tables = tables.groupBy("length", "part", F.floor(F.col("task") / fan_in)).applyInPandas(added, tables.schema)
        left = -(-left // fan_in)
    found = {(row["length"], row["part"]): row["counts"]
             for row in tables.groupBy("length", "part").applyInPandas(flagged, tables.schema).collect()}
    flags = [b"".join(found.get((length, part), bytes(size // 8)) for part in range(PARTS)) for length in lengths]
    return flags, counted.where("lang is not null").groupBy("lang").agg(F.sum("words").alias("n"))


def phrase_counts(texts: DataFrame, least: int = LEAST, longest: int = LONGEST) -> tuple[DataFrame, DataFrame]:
    """``(lang, phrase, words, n)`` for every phrase of up to ``longest`` words found ``least`` times or more in a
    language, and ``(lang, n)`` with each language's number of words."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(max((size // BYTES_PER_SLOT).bit_length(), SLOT_BITS[0]), SLOT_BITS[1])
    # most tasks meet most frequent phrases, and each passes on its own counts of them: fewer tasks, fewer rows
    texts = texts.coalesce(max(texts.sparkSession.sparkContext.defaultParallelism, -(-size // TASK_BYTES)))
    frequent, totals = _frequent(texts, [], min(2, longest), least, bits)
    for length in sorted({min(3, longest), longest} - {1, 2}):
        frequent += _frequent(texts, frequent, length, least, bits)[0]

    def merged(batches: list[pa.RecordBatch]) -> pa.Table:
        once = pa.Table.from_batches(batches).group_by(["place", "lang", "phrase"], use_threads=False).aggregate([("n", "sum")])
        return once.rename_columns(["place", "lang", "phrase", "n"]).combine_chunks()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Equal sequences of a task come out once with their count. If too many differ to be held together, the
        rarer half comes out early."""
        held = []
        for sequences in cut_sequences(batches):
            held.append(sequences)
            if sum(map(len, held)) > BUDGET:
                once = merged(held)
                if len(once) > BUDGET // 2:
                    often = pc.greater(once["n"], np.median(once["n"].to_numpy()))
                    yield from once.filter(pc.invert(often)).to_batches()
                    once = once.filter(often)
                held = once.to_batches()
        if held:
            yield from merged(held).to_batches()

    def cut_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in _texts(batches):
            size = np.zeros(len(words.codes), np.int64)
            for length, starts, _ in words.phrases(frequent, longest, bits):
                size[starts] = length
            start = np.flatnonzero(size)
            if not len(start):
                continue
            size, node = size[start], words.lang[start]
            padded = np.append(words.codes, np.zeros(longest, np.int64))
            for depth in range(longest):
                first, node = _numbered(node, np.where(size > depth, padded[start + depth] + 1, 0))
            yield pa.RecordBatch.from_arrays([
                pa.array(words.numbers[start[first]].view(np.int64)), words.langs.take(pa.array(words.lang[start[first]])),
                _phrases(words.known, words.codes, start[first], size[first]), pa.array(np.bincount(node))],
                ["place", "lang", "phrase", "n"])

    def subtrees(rows: pa.Table, open_places: list[int]) -> pa.RecordBatch:
        """Nodes of the subtrees with their leaf totals; rare ones only where another group may add to them."""
        words = pc.split_pattern(rows["phrase"].combine_chunks(), " ")
        start, size = words.offsets.to_numpy()[:-1].astype(np.int64), pc.list_value_length(words).to_numpy()
        coded, named = words.values.dictionary_encode(), rows["lang"].combine_chunks().dictionary_encode()
        codes, n = coded.indices.to_numpy().astype(np.int64), rows["n"].to_numpy()
        unfinished = np.isin(rows["place"].to_numpy(), open_places)
        row, node, found = np.arange(len(n)), named.indices.to_numpy().astype(np.int64), []
        for depth in range(longest):
            deeper = size[row] > depth
            row = row[deeper]
            first, node = _numbered(node[deeper], codes[start[row] + depth])
            total = np.bincount(node, n[row]).astype(np.int64)
            kept = (total >= least) | unfinished[row[first]]
            origin = row[first[kept]]
            found.append(pa.RecordBatch.from_arrays([
                named.dictionary.take(named.indices.take(pa.array(origin))),
                _phrases(coded.dictionary, codes, start[origin], np.full(len(origin), depth + 1)),
                pa.array(np.full(len(origin), depth + 1, np.int32)), pa.array(total[kept])], ["lang", "phrase", "words", "n"]))
        return found

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, held, open_places = [], 0, []
        for batch in batches:
            if not len(batch):
                continue
            # a task's first and last place may go on in another task
            open_places = open_places or [batch["place"][0].as_py()]
            waiting.append(batch)
            held += len(batch)
            if held >= BUDGET:
                rows = pa.Table.from_batches(waiting)
                last = rows["place"][-1].as_py()
                whole = int(np.searchsorted(rows["place"].to_numpy(), last)) or held
                if whole == held:
                    open_places.append(last)
                yield from subtrees(rows[:whole], open_places)
                open_places = open_places[-1:]
                waiting, held = rows[whole:].to_batches(), held - whole
        if held:
            rows = pa.Table.from_batches(waiting)
            yield from subtrees(rows, [*open_places, rows["place"][-1].as_py()])

    cuts = stored(texts.mapInArrow(cut, "place long, lang string, phrase string, n long"), "cut-sequences")
    nodes = (cuts.repartitionByRange("place", "phrase").sortWithinPartitions("place")
             .mapInArrow(count, "lang string, phrase string, words int, n long"))
    return nodes.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")).where(F.col("n") >= least), totals


def _words_of(phrase: str, count: Column) -> Column:
    """The first ``count`` words of a phrase, or the last ones if it is negative."""
    return F.call_function("substring_index", F.col(phrase), F.lit(" "), count)


def collocations(docs: DataFrame, least: int = LEAST, longest: int = LONGEST, best: int = BEST) -> DataFrame:
    """The ``best`` phrases of each language by how far their count exceeds what chance would give.

    Texts are split at ``. , ; : ! ?`` and line ends, and then at spaces and tabs; only A-Z are lower-cased. Phrases
    have two to ``longest`` words and at least ``least`` occurrences, overlaps included. A phrase is cut in two
    where its parts explain it best: ``score`` is 1000 times count times words of the language over the product of the
    parts' counts ``l`` and ``r``, rounded down. A phrase that only ever occurs inside a longer one is left out.

    A null text has no words. A null language counts as ``und``. Repeated documents count each time, an
    empty table gives no phrases, and columns other than ``lang`` and ``text`` are ignored.
    """
    checkpoint_dir(docs.sparkSession)
    counts, totals = phrase_counts(docs.select("lang", "text"), least, longest)
    counts = stored(counts, "phrase-counts")
    part = counts.select("lang", F.col("phrase").alias("part"), F.col("n").alias("count"))
    cuts = (counts.where("words > 1").withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
            .withColumn("left", _words_of("phrase", F.col("k")))
            .withColumn("right", _words_of("phrase", F.col("k") - F.col("words"))))
    sides = (cuts.join(part.withColumnsRenamed({"part": "left", "count": "l"}), ["lang", "left"])
             .join(part.withColumnsRenamed({"part": "right", "count": "r"}), ["lang", "right"])
             .withColumnRenamed("n", "a").join(totals, "lang"))
    exact = {c: F.col(c).cast("decimal(19,0)") for c in "anlr"}
    score = F.call_function("div", F.lit(1000).cast("decimal(4,0)") * exact["a"] * exact["n"], exact["l"] * exact["r"])
    scored = (sides.withColumn("score", score).groupBy("lang", "phrase", "a", "n")
              .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "n", "cut.*"))
    shorter = F.explode(F.array(_words_of("phrase", F.col("words") - 1),
                                _words_of("phrase", 1 - F.col("words"))))
    inside = (counts.where("words > 2").select("lang", shorter.alias("phrase"), "n")
              .groupBy("lang", "phrase").agg(F.max("n").alias("within")))
    alone = scored.join(inside, ["lang", "phrase"], "left").where(F.coalesce("within", F.lit(0)) < F.col("a"))
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    return top_k_per_group(alone, ["lang"], order, best).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations_job(spark: SparkSession, base: str) -> DataFrame:
    """The best collocations of each language over all documents."""
    return collocations(read_table(spark, base, "documents"))
