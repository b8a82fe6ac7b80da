"""Document fingerprints as Merkle trees over sections, paragraphs and sentences.

A section ends at a blank line, a paragraph at a line end. Long sentences are cut further, at places that
follow from the characters before them, so equal passages give equal leaves in any script. The parts
of a level put together give the text, and each digest covers the digests below it. Equal roots
therefore mean equal texts. Where two roots differ, the branches that differ lead to the edit.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.session import checkpoint_dir
from strata.sources.tables import read_table

SECTION = re.compile(r"(?<=\n)(?=[^\n])(?<=\n\n)")
PARAGRAPH = re.compile(r"(?<=\n)(?=[^\n])")
SENTENCE = re.compile(r"(?<=[.!?] )")
ROOT_BYTES, BRANCH_BYTES = 16, 8
#: Characters of a leaf cut from a longer sentence; only a sentence's last leaf may be shorter.
LEAST, MOST = 24, 64
#: Odd multipliers that hash four characters in a row; one hash in 16 allows a cut.
MIXERS = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F)


@dataclass(slots=True)
class Branch:
    """A part of a text: its digest, its length in code points, and the parts it is made of."""

    digest: bytes
    length: int
    parts: list[Branch]


def _places(text: str) -> list[int]:
    """Where a leaf may end: after four characters whose hash is in the lowest sixteenth."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    if len(codes) <= LEAST:
        return []
    size = len(codes) - len(MIXERS) + 1
    mixed = sum(codes[k:k + size] * np.uint32(m) for k, m in enumerate(MIXERS))
    return (np.flatnonzero(mixed < 1 << 28) + len(MIXERS)).tolist()


def _leaf_splitter(text: str) -> Callable[[str], Iterator[str]]:
    """Splits the text's paragraphs into leaves; they must be given in order."""
    places, at = _places(text), 0

    def split(paragraph: str) -> Iterator[str]:
        nonlocal at
        for sentence in SENTENCE.split(paragraph):
            end = at + len(sentence)
            while end - at > LEAST:
                k = bisect_left(places, at + LEAST)
                cut = min(places[k], at + MOST) if k < len(places) else at + MOST
                if cut >= end:
                    break
                yield text[at:cut]
                at = cut
            yield text[at:end]
            at = end

    return split


def _grown(text: str, levels: tuple[Callable[[str], Iterable[str]], ...], size: int = BRANCH_BYTES) -> Branch:
    if not levels:
        return Branch(blake2b(text.encode(), digest_size=size).digest(), len(text), [])
    parts = [_grown(part, levels[1:]) for part in levels[0](text)]
    return Branch(blake2b(b"".join(p.digest for p in parts), digest_size=size).digest(), len(text), parts)


def tree(text: str | None) -> Branch:
    """The text's Merkle tree; null counts as empty."""
    text = text or ""
    return _grown(text, (SECTION.split, PARAGRAPH.split, _leaf_splitter(text)), ROOT_BYTES)


def _leaves(branch: Branch) -> Iterator[Branch]:
    for section in branch.parts:
        for paragraph in section.parts:
            yield from paragraph.parts


def likeness(one: Branch, two: Branch) -> float:
    """Share of the longer text that lies in leaves both trees have, from 0 to 1."""
    if one.digest == two.digest:
        return 1.0
    a, b = (Counter(leaf.digest for leaf in _leaves(t)) for t in (one, two))
    lengths = {leaf.digest: leaf.length for leaf in _leaves(one)}
    return sum(lengths[d] * min(n, b[d]) for d, n in a.items() if d in b) / max(one.length, two.length)


def _equal_length(one: Branch, two: Branch, step: int) -> int:
    """Length of the equal leaves at the start (``step`` 1) or at the end (-1) of both trees.

    Equal branches are skipped whole. The search goes on inside the first two that differ.
    """
    length = 0
    while True:
        for mine, other in zip(one.parts[::step], two.parts[::step]):
            if mine.digest != other.digest:
                break
            length += mine.length
        else:
            return length
        one, two = mine, other


def edited_span(one: Branch, two: Branch) -> tuple[int, int] | None:
    """Where the first text differs from the second, in code points, end exclusive; null if nowhere.

    The span is empty where the second text only has more.
    """
    if one.digest == two.digest:
        return None
    start = _equal_length(one, two, 1)
    return start, one.length - min(_equal_length(one, two, -1), min(one.length, two.length) - start)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """``(doc_id, fingerprint, sections)`` of every row: the root and the section digests, in hexadecimal.

    Null ids stay null and repeated rows come out repeatedly. An empty table gives an empty table.
    """
    def grown(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            trees = [tree(text.as_py()) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([t.digest.hex() for t in trees], pa.string()),
                 pa.array([[s.digest.hex() for s in t.parts] for t in trees], pa.list_(pa.string()))],
                ["doc_id", "fingerprint", "sections"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        grown, "doc_id long, fingerprint string, sections array<string>")


COMPARED = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
            "near_edited double, near_next double, edit_start long, edit_end long")
COMPARED_NAMES = [column.split()[0] for column in COMPARED.split(", ")]
ARROW = {"int": pa.int32(), "long": pa.int64(), "double": pa.float64(), "string": pa.string()}


def _batch(rows: list[tuple], columns: str) -> pa.RecordBatch:
    """Rows as an Arrow batch, which keeps whole numbers exact beside nulls."""
    schema = pa.schema([(name, ARROW[kind]) for name, kind in map(str.split, columns.split(", "))])
    return pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def _compared(doc_id: int, text: str, own: Branch, following: str, next_tree: Branch) -> tuple:
    """One result row: a text against its edited form, whose end comes from the following text."""
    half = len(text) // 2
    edited = text[:len(text) - half] + following[:half]
    changed = tree(edited)
    span = edited_span(own, changed) or (None, None)
    return (doc_id, len(text), sha256(edited.encode()).hexdigest(), own.digest.hex(), changed.digest.hex(),
            likeness(own, changed), likeness(own, next_tree), *span)


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and its edited form, whose last half is the start of the next document.

    The next document has the next smaller ``doc_id``; after the smallest comes the largest. Documents
    are range-partitioned by id, and each task walks its range holding two texts at a time. Only the
    first and last text of each range are left over; these few are paired in a second step. Null
    texts count as empty. Rows with the same id follow each other in the order of their texts, and
    rows without an id come last. An empty table gives an empty table.
    """
    checkpoint_dir(docs.sparkSession)
    order = (F.desc("doc_id"), F.asc("text"))

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before, blank = TaskContext.get().partitionId(), None, (None,) * (len(COMPARED_NAMES) - 1)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                doc_id, text = doc_id.as_py(), text.as_py()
                now = (doc_id, text, tree(text))
                if before is None:
                    rows.append((doc_id, *blank, part, 0, text))
                else:
                    rows.append((*_compared(*before, text, now[2]), part, None, None))
                before = now
            yield _batch(rows, columns)
        if before is not None:
            yield _batch([(before[0], *blank, part, 1, before[1])], columns)

    columns = f"{COMPARED}, part int, end int, text string"
    walked = (docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
              .repartitionByRange(order[0]).sortWithinPartitions(*order)
              .mapInArrow(walk, columns).checkpoint())

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(batch["doc_id"], batch["text"], batch["following"]):
                doc_id, text, following = (value.as_py() for value in row)
                yield _batch([_compared(doc_id, text, tree(text), following, tree(following))], COMPARED)

    # Only the numbers of the ranges are put in order; the texts then find each other by them.
    first, last = walked.where("end = 0"), walked.where("end = 1")
    following = F.coalesce(F.lead("part").over(Window.orderBy("part")), F.min("part").over(Window.partitionBy()))
    ends = (last.select("doc_id", "text", "part").join(first.select("part", following.alias("next")), "part")
            .join(first.select(F.col("part").alias("next"), F.col("text").alias("following")), "next"))
    return walked.where("end is null").select(*COMPARED_NAMES).unionByName(
        ends.select("doc_id", "text", "following").mapInArrow(pair, COMPARED))


def document_fingerprints_job(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts, with likenesses and the edit's place."""
    return compare_with_edits(read_table(spark, base, "documents"))
