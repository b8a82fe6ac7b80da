"""Packing: exact ids, full coverage, and sequence counts against an exhaustive search."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from strata.llm.packing import Plan, default_vocabulary, pack_documents, packed_documents_job, sequences
from strata.llm.tokens import WordEncoder


def fewest(lengths, capacity):
    """Fewest sequences, by trying every place for every piece."""
    lengths = sorted(lengths, reverse=True)
    best = [len(lengths)]

    def go(i, free):
        if len(free) >= best[0]:
            return
        if i == len(lengths):
            best[0] = len(free)
            return
        for room in {r for r in free if r >= lengths[i]}:
            rest = list(free)
            rest.remove(room)
            go(i + 1, rest + [room - lengths[i]])
        go(i + 1, free + [capacity - lengths[i]])

    go(0, [])
    return best[0]


def laid_out(plan):
    """Sequence -> its (offset, length) pairs."""
    out = {}
    for length, first, last, sequence, offset in plan.slots:
        for k in range(last - first + 1):
            out.setdefault(sequence + k, []).append((offset, length))
    return out


def test_plan_is_gapless_complete_and_near_the_fewest():
    rng = random.Random(1)
    over = 0
    for _ in range(150):
        lengths = [rng.randint(1, 20) for _ in range(rng.randint(1, 9))]
        counts = {n: lengths.count(n) for n in lengths}
        plan = Plan(counts, 20)
        layout = laid_out(plan)
        assert sorted(n for members in layout.values() for _, n in members) == sorted(lengths)
        for members in layout.values():
            at = 0
            for offset, length in sorted(members):
                assert offset == at
                at += length
            assert at <= 20
        assert len(layout) == plan.sequences
        over += plan.sequences - fewest(lengths, 20)
    assert over <= 3


def test_reduction_alone_never_costs_a_sequence():
    class Reduced(Plan):
        def _fit_the_rest(self):
            pass

    rng = random.Random(2)
    for _ in range(150):
        lengths = [rng.randint(1, 20) for _ in range(rng.randint(1, 8))]
        plan = Reduced({n: lengths.count(n) for n in lengths}, 20)
        rest = [n for n, c in plan.left.items() for _ in range(c)]
        assert plan.sequences + fewest(rest, 20) == fewest(lengths, 20)


def test_word_encoder_equals_the_tokenizer():
    path = default_vocabulary()
    texts = ["Don't stop, it's 12 o'clock!!", "a<|endoftext|>b", "İstanbul ΑΣ H̱ x_y", "a\x1cb\x85c　d", "", " \n",
             "word " * 500, "ñandú café 日本語 🙂",
             "Ÿſß'S «été» x'''ll THE,, " + "ab" * 200]
    words, whole = WordEncoder(path), Tokenizer.from_file(path)
    expected = [whole.encode(text, add_special_tokens=False).ids for text in texts]
    for _ in range(2):
        assert [np.frombuffer(ids, "<u4").tolist() for ids in words.encode(pa.array(texts))] == expected
    assert list(words.encode(pa.array([None, ""], pa.string()))) == [b"", b""]


def test_sequences_hold_every_document_once(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choice(["tree", "river", "stone", "x"]) for _ in range(rng.randint(0, 60))) for _ in range(200)]
    texts += [None, "", "long " * 700, texts[0]]
    # an extra column that is named like a result
    rows = [(i, t, i) for i, t in enumerate(texts)] + [(0, texts[0], 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, offset long")
    packed = pack_documents(docs, default_vocabulary(), capacity=128, with_ids=True)
    pieces = packed.collect()
    whole = Tokenizer.from_file(default_vocabulary())
    rebuilt = {}
    for p in sorted(pieces, key=lambda p: (p["doc_id"], p["piece"])):
        assert p["ids_crc32"] == zlib.crc32(p["ids"]) and len(p["ids"]) == 4 * p["length"]
        rebuilt[p["doc_id"]] = rebuilt.get(p["doc_id"], b"") + bytes(p["ids"])
    for i, text in enumerate(texts):
        expected = np.array(whole.encode(text or "", add_special_tokens=False).ids + [1], "<u4").tobytes()
        assert rebuilt[i] == expected * (2 if i == 0 else 1)
    total = sum(p["length"] for p in pieces)
    made = sequences(packed).collect()
    assert sum(len(s["ids"]) for s in made) == 4 * total and max(len(s["ids"]) for s in made) <= 512
    assert len(made) <= -(-total // 128) + 1


def test_an_empty_table_gives_no_pieces(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pack_documents(docs, default_vocabulary()).count() == 0


def test_documents_table_is_packed_tightly(spark, sf0001):
    rows = packed_documents_job(spark, sf0001).collect()
    total = sum(r["length"] for r in rows)
    assert len({r["sequence_id"] for r in rows}) <= -(-total // 4096) + 1
