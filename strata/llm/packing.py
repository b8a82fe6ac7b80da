"""Packing of tokenised documents into training sequences of a fixed length.

A document's ids are never cut unless they exceed a sequence. Lengths are whole numbers up to
the capacity, so the number of pieces per length describes the whole packing problem, however
many documents there are. The plan is made on that small table and then applied to the pieces
as a join.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tokens import encoder
from strata.operators.ordered import running_totals
from strata.session import checkpoint_dir, stored
from strata.sources.tables import read_table

CAPACITY = 4096
END_ID = 1
#: Texts whose words are held in memory together.
TOGETHER = 3000
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def tokenised_pieces(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, end_id: int = END_ID,
                     with_ids: bool = False) -> DataFrame:
    """Cut every document's ids, closed by ``end_id``, into pieces of at most ``capacity``.

    Only longer documents are cut. A null text counts as empty and gives one piece holding the
    end id. ``start`` counts the document's ids before the piece. ``with_ids`` adds the ids
    themselves as little-endian unsigned 32-bit numbers.
    """
    end, step = end_id.to_bytes(4, "little"), 4 * capacity

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(vocabulary)
        for batch in batches:
            for at in range(0, len(batch), TOGETHER):
                group = batch.slice(at, TOGETHER)
                rows = []
                for doc_id, ids in zip(group["doc_id"].to_pylist(), words.encode(group["text"])):
                    ids += end
                    for k, start in enumerate(range(0, len(ids), step)):
                        piece = ids[start:start + step]
                        rows.append((doc_id, k, start // 4, len(piece) // 4, zlib.crc32(piece), piece))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()] + [pa.binary()] * with_ids
    return docs.select("doc_id", "text").mapInArrow(cut, PIECES + ", ids binary" * with_ids)


class Plan:
    """Sequences for a number of pieces per length.

    ``slots`` lists ``(length, first_rank, last_rank, sequence_id, offset)``: pieces of this
    length with ranks from first to last go to as many consecutive sequences, each at ``offset``.
    """

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity, self.left = capacity, {n: c for n, c in counts.items() if c}
        self.lengths = sorted(self.left)
        self.taken = dict.fromkeys(self.left, 0)
        self.slots: list[tuple[int, int, int, int, int]] = []
        self.sequences = 0
        self._fix_dominant_sets()
        self._fit_the_rest()

    def _place(self, length: int, count: int, sequence: int, offset: int) -> None:
        first = self.taken[length] + 1
        self.taken[length] += count
        self.left[length] -= count
        self.slots.append((length, first, first + count - 1, sequence, offset))
        if not self.left[length]:
            self.lengths.pop(bisect_left(self.lengths, length))

    def _fix(self, members: list[int], copies: int) -> None:
        """Close ``copies`` sequences that each hold these lengths."""
        offset = 0
        for length in members:
            self._place(length, copies, self.sequences, offset)
            offset += length
        self.sequences += copies

    def _least_beside(self, length: int) -> list[int]:
        """The two shortest pieces left beside one of this length."""
        found: list[int] = []
        for other in self.lengths:
            found += [other] * min(2, self.left[other] - (other == length))
            if len(found) >= 2:
                break
        return found[:2]

    def _partner(self, length: int) -> int | None:
        """The longest piece that fits beside one of this length."""
        at = bisect_left(self.lengths, self.capacity - length + 1)
        while at:
            at -= 1
            if self.lengths[at] != length or self.left[length] > 1:
                return self.lengths[at]
        return None

    def _fix_dominant_sets(self) -> None:
        """Martello and Toth's reduction: close every set that no other choice can beat.

        A piece beside which nothing fits goes alone. A piece and its longest partner belong
        together if they fill the sequence, or if no two pieces fit beside the first: whatever
        another packing puts there fits in the partner's place, so swapping costs nothing.
        Equal pieces are fixed at once, as long as the reason holds for all of them.
        """
        for length in sorted(self.left, reverse=True):
            while self.left[length]:
                partner = self._partner(length)
                if partner is None:
                    lone = 1 if 2 * length <= self.capacity else self.left[length]
                    self._fix([length], lone)
                    continue
                least = self._least_beside(length)
                if length + partner < self.capacity and len(least) == 2 and length + sum(least) <= self.capacity:
                    break
                copies = self.left[length] // 2 if partner == length else min(self.left[length], self.left[partner])
                self._fix([length, partner], copies)

    def _fit_the_rest(self) -> None:
        """Best fit, longest first: each piece goes where the least room stays free."""
        open_: dict[int, list[tuple[int, int]]] = {}  # by free room: (first sequence, how many)
        rooms: list[int] = []

        def offer(room: int, first: int, count: int) -> None:
            if room and count:
                if room not in open_:
                    open_[room] = []
                    insort(rooms, room)
                open_[room].append((first, count))

        for length in sorted(self.left, reverse=True):
            while left := self.left[length]:
                at = bisect_left(rooms, length)
                if at == len(rooms):
                    each = min(self.capacity // length, left)
                    count = left // each
                    for k in range(each):
                        self._place(length, count, self.sequences, k * length)
                    offer(self.capacity - each * length, self.sequences, count)
                    self.sequences += count
                    continue
                room = rooms[at]
                first, count = open_[room].pop()
                if not open_[room]:
                    del open_[room], rooms[at]
                used = min(left, count)
                self._place(length, used, first, self.capacity - room)
                offer(room - length, first, used)
                offer(room, first + used, count - used)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give every piece a ``sequence_id`` and an ``offset`` in it, in as few sequences as it can.

    ``pieces`` needs ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``) and should be
    stored, as it is read several times. Repeated rows are packed once each; columns named
    like the results are replaced. An empty table gives an empty table. Only the number of
    pieces per length (at most ``capacity`` rows) reaches Spark's driver, and the plan sent
    back has a few rows per length, so both stay small for any corpus.
    """
    spark = pieces.sparkSession
    pieces = pieces.drop("sequence_id", "offset", "rank", "rank_total")
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    slots = spark.createDataFrame(Plan(counts, capacity).slots,
                                  "slot_length long, first long, last long, sequence long, place long")
    ranked = running_totals(pieces, ["length"], ["doc_id", "piece"], {"rank": F.lit(1)})
    found = ranked.join(F.broadcast(slots), (F.col("length") == F.col("slot_length"))
                        & F.col("rank").between(F.col("first"), F.col("last")))
    return found.select(*[ranked[c] for c in pieces.columns],
                        (F.col("sequence") + F.col("rank") - F.col("first")).alias("sequence_id"),
                        F.col("place").alias("offset"))


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, end_id: int = END_ID,
                   with_ids: bool = False) -> DataFrame:
    """Tokenise documents and pack them: one row per piece, see `tokenised_pieces` and `pack`.

    The ids stay behind in a stored table while the pieces are ranked, and join them once at the end, by
    hashing the places and not by sorting the ids.
    """
    if not with_ids:
        checkpoint_dir(docs.sparkSession)
        return pack(tokenised_pieces(docs, vocabulary, capacity, end_id).checkpoint(), capacity)
    pieces = tokenised_pieces(docs, vocabulary, capacity, end_id, with_ids)
    keyed = stored(pieces.withColumn("row", F.monotonically_increasing_id()), "token-pieces")
    packed = pack(keyed.drop("ids"), capacity).hint("shuffle_hash").join(keyed.select("row", "ids"), "row")
    return packed.select(*pieces.columns, "sequence_id", "offset")


def sequences(packed: DataFrame) -> DataFrame:
    """The training sequences themselves: ``sequence_id``, ``ids`` (binary) and the ``doc_ids`` within.

    Takes packed pieces that carry their ids. A sequence is bounded by the capacity, and so is
    each group.
    """
    members = F.array_sort(F.collect_list(F.struct("offset", "ids", "doc_id")))
    joined = F.aggregate("members", F.lit(b""), lambda acc, m: F.concat(acc, m["ids"]))
    return (packed.groupBy("sequence_id").agg(members.alias("members"))
            .select("sequence_id", joined.alias("ids"), F.col("members.doc_id").alias("doc_ids")))


def default_vocabulary() -> str:
    """The word-end vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents_job(spark: SparkSession, base: str) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens."""
    return pack_documents(read_table(spark, base, "documents"), default_vocabulary())
