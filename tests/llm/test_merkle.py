"""Merkle trees: equality of roots, place of edits, and the pairing of neighbouring documents."""

import hashlib
import random

from strata.llm.merkle import compare_with_edits, edited_span, fingerprint_documents, likeness, tree


def test_roots_are_equal_for_equal_texts_only():
    texts = ["", "a", "a\n", "a\n\nb", "a\nb", "a\n\n\nb", "a. b", "a.  b", "a. b.\n\nc d. e! f"]
    roots = {tree(t).digest for t in texts}
    assert len(roots) == len(texts) and tree(None).digest == tree("").digest
    assert tree("x. y\nz").digest == tree("x. y\nz").digest


def test_edits_are_located():
    text = "One. Two. Three.\nFour. Five.\n\nSix. Seven. Eight.\nNine."
    other = text.replace("Seven.", "Changed, it is.")
    start, end = edited_span(tree(text), tree(other))
    assert text[start:end] == "Seven. " and edited_span(tree(text), tree(text)) is None
    assert abs(likeness(tree(text), tree(other)) - (len(text) - 7) / len(other)) < 1e-12
    assert likeness(tree("a. b."), tree("c. d.")) == 0 and likeness(tree(""), tree("")) == 1


def test_equal_halves_are_found_without_sentence_ends():
    rng = random.Random(14)
    for letters in ("abcdefgh    ", "天地玄黄宇宙洪荒。", "0123456789,", "a"):
        for size in (200, 1000, 20_000):
            one, two = ("".join(rng.choice(letters) for _ in range(size)) for _ in range(2))
            half = size // 2
            own, edited = tree(one), tree(one[:half] + "#" + two[half + 1:])
            assert likeness(own, edited) >= (half - 64) / size
            start, end = edited_span(own, edited)
            assert half - 64 <= start <= half < end <= size
    text = "".join(rng.choice("abcdefgh ") for _ in range(5000))
    assert likeness(tree(text), tree("shifted " + text)) > 0.9
    assert edited_span(tree("x. x. "), tree("x. x. x. ")) == (6, 6)


def test_every_document_meets_the_next(spark):
    rng = random.Random(12)
    texts = {i * 3: " ".join(rng.choice(["é.", "tree", "stone!", "\n", "\n\n"]) for _ in range(rng.randint(0, 80)))
             for i in range(500)}
    texts |= {7: None, 8: "", 10: "long. " * 50_000}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, part string")
    got = {r["doc_id"]: r for r in compare_with_edits(docs).collect()}
    ids = sorted(texts, reverse=True)
    assert len(got) == len(ids)
    for i, following in zip(ids, ids[1:] + ids[:1]):
        own, other = texts[i] or "", texts[following] or ""
        half = len(own) // 2
        edited = own[:len(own) - half] + other[:half]
        r = got[i]
        assert r["n_chars"] == len(own) and r["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert r["fingerprint"] == tree(own).digest.hex() and r["edited_fingerprint"] == tree(edited).digest.hex()
        assert r["near_edited"] == likeness(tree(own), tree(edited)) and 0 <= r["near_next"] <= 1
        assert (r["edit_start"] is None) == (own == edited)


def test_one_or_no_document_and_repeated_rows(spark):
    schema = "doc_id long, text string"
    assert compare_with_edits(spark.createDataFrame([], schema)).count() == 0
    assert compare_with_edits(spark.createDataFrame([(1, "abcd")], schema)).first()["edited_sha256"] == \
        hashlib.sha256(b"abab").hexdigest()
    assert compare_with_edits(spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], schema)).count() == 3
    assert fingerprint_documents(spark.createDataFrame([(1, None)], schema)).first()["fingerprint"] == tree("").digest.hex()


def test_ids_stay_exact_beside_missing_ones(spark):
    big = (1 << 60) + 1
    docs = spark.createDataFrame([(big, "a b"), (None, "c"), (big + 1, "d")], "doc_id long, text string")
    for result in (compare_with_edits(docs), fingerprint_documents(docs)):
        assert {r["doc_id"] for r in result.collect()} == {big, big + 1, None}
