"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Comparing all fingerprints is out of the question, so each is first mapped to the bit counts of
its 32 two-bit segments. The Manhattan distance of two such vectors never exceeds the number of
bits in which the fingerprints differ. Near vectors are found through a grid, and only pairs
that pass this lower bound are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from strata.llm.graph import components
from strata.session import checkpoint_dir
from strata.sources.tables import read_table

SHINGLE = 4
MOST_BITS = 4
SEED = 42
#: Shingles whose bits are counted at once.
BLOCK = 1 << 16
#: The grid's slabs: groups of four neighbouring segments, one byte of the fingerprint each.
SLABS = 8
LOW_BITS = 0x5555555555555555
SLAB_BITS = 0x0101010101010101


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """SimHash of the text's word shingles as a signed 64-bit number.

    Words are split at ASCII white space, with A-Z in lower case. A text of fewer words has one
    shingle of all its words; one without words, or null, has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)
    width = min(shingle, len(words))
    starts, ends = starts[:len(words) - width + 1], ends[width - 1:]
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, len(starts), BLOCK):
        spans = zip(starts[at:at + BLOCK].tolist(), ends[at:at + BLOCK].tolist())
        hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in spans], dtype=">u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(starts)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle: int = SHINGLE, keys: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The ``keys``, whole numbers or null, and ``fingerprint`` of every row, a signed 64-bit number."""
    names = [*keys, "fingerprint"]

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = [fingerprint(text.as_py(), shingle) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([*[batch[key] for key in keys], pa.array(marks, pa.int64())], names)

    return docs.select(*[F.col(key).cast("long") for key in keys], "text").mapInArrow(
        hashed, ", ".join(f"{name} long" for name in names))


def _signed(bits: int) -> Column:
    return F.lit(bits - (1 << 64) if bits >> 63 else bits)


def segment_counts(mark: Column) -> Column:
    """The bit counts of the 32 two-bit segments, as one number.

    A count of 0, 1 or 2 is written as the bits 00, 01 or 11. The Manhattan distance of two
    count vectors is then the number of bits in which their numbers differ.
    """
    other = F.shiftrightunsigned(mark, 1)
    both, either = mark.bitwiseAND(other), mark.bitwiseOR(other)
    return F.shiftleft(both.bitwiseAND(F.lit(LOW_BITS)), 1).bitwiseOR(either.bitwiseAND(F.lit(LOW_BITS)))


def _grid(most_bits: int) -> list[tuple[int, int]]:
    """The grid's projections, each as two masks: its slabs, and the skipped slabs before its last.

    Vectors within Manhattan distance k differ in k slabs at most, so they agree in the rest.
    """
    found = []
    for slabs in combinations(range(SLABS), SLABS - most_bits):
        skipped = set(range(slabs[-1])) - set(slabs)
        found.append((sum(0xFF << 8 * s for s in slabs), sum(1 << 8 * s for s in skipped)))
    return found


def near_fingerprints(marks: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """All pairs ``(a, b)``, a < b, of distinct fingerprints that differ in ``most_bits`` bits or fewer.

    Every fingerprint goes to one cell in each projection of the grid. Pairs that share a cell
    are held against the Manhattan bound and then compared exactly. A pair is taken only in
    the projection made of the first slabs in which it agrees, so it comes out once. Spark splits
    crowded cells between tasks. At most 7 bits are supported.
    """
    if not 0 <= most_bits < SLABS:
        raise ValueError(f"most_bits must be from 0 to {SLABS - 1}")
    counts = segment_counts(F.col("fingerprint"))
    cells = F.array(*[F.struct(F.xxhash64(F.lit(i), counts.bitwiseAND(_signed(slabs))).alias("cell"),
                               F.lit(skipped).cast("long").alias("skipped"))
                      for i, (slabs, skipped) in enumerate(_grid(most_bits))])
    placed = marks.select("fingerprint", F.inline(cells))
    a, b = placed.alias("a"), placed.alias("b")
    one, two = F.col("a.fingerprint"), F.col("b.fingerprint")
    apart = segment_counts(one).bitwiseXOR(segment_counts(two))
    spread = apart.bitwiseOR(F.shiftrightunsigned(apart, 4))
    spread = spread.bitwiseOR(F.shiftrightunsigned(spread, 2))
    spread = spread.bitwiseOR(F.shiftrightunsigned(spread, 1))
    differing = spread.bitwiseAND(F.lit(SLAB_BITS))
    return a.join(b, (F.col("a.cell") == F.col("b.cell")) & (one < two)
                  & (F.bit_count(apart) <= most_bits)
                  & (F.bit_count(one.bitwiseXOR(two)) <= most_bits)
                  & (F.col("a.skipped") == F.col("b.skipped"))
                  & (differing.bitwiseAND(F.col("a.skipped")) == F.col("a.skipped"))).select(
        one.alias("a"), two.alias("b"))


def _grouped(distinct: DataFrame, most_bits: int) -> DataFrame:
    """Add ``group``, the smallest fingerprint that can be reached, to stored distinct fingerprints."""
    groups = components(near_fingerprints(distinct.select("fingerprint"), most_bits))
    return distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        *distinct.columns, F.coalesce("component_id", "fingerprint").alias("group"))


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, most_bits: int = MOST_BITS) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` of every document.

    ``component_id`` is the smallest ``doc_id`` that can be reached over documents whose
    fingerprints differ in ``most_bits`` bits or fewer, the document itself included. It is null
    where all of these have a null id. Different texts with the same id stay apart. The
    fingerprint is given as 16 hexadecimal digits. Documents without words share fingerprint 0.
    Equal fingerprints are compared once, however many documents have them. Repeated rows come
    out repeatedly; an empty table gives an empty table.
    """
    checkpoint_dir(docs.sparkSession)
    marked = fingerprints(docs, shingle).checkpoint()
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least")).checkpoint()
    grouped = _grouped(distinct, most_bits).checkpoint()
    named = grouped.groupBy("group").agg(F.min("least").alias("component_id"))
    labels = grouped.join(named, "group").select("fingerprint", "component_id")
    return marked.join(labels, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = SHINGLE, most_bits: int = MOST_BITS) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest ``doc_id``.

    Null ids come last, and a hash of the text decides between equal ids. Every group thus keeps
    one row, also where ids are missing or different texts share one.
    """
    checkpoint_dir(docs.sparkSession)
    # Two hashes name a row; neither is ever null, so that texts are dealt out once for the join and for repeated rows.
    row = {"row_hash": F.xxhash64("doc_id", "text"), "text_hash": F.xxhash64("text", F.lit(1))}
    marked = fingerprints(docs.select("doc_id", "text", *[c.alias(name) for name, c in row.items()]), shingle, ["doc_id", *row]).checkpoint()
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash", "row_hash")).alias("first")
    grouped = _grouped(marked.groupBy("fingerprint").agg(first).checkpoint(), most_bits)
    kept = grouped.groupBy("group").agg(F.min("first").alias("first")).select("first.row_hash", "first.text_hash")
    rows = docs.select(F.struct("*").alias("doc"), *[c.alias(name) for name, c in row.items()])
    return rows.join(kept, list(row), "left_semi").dropDuplicates(list(row)).select("doc.*")


def near_duplicate_documents_job(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, base, "documents"))
