"""Spelling variants against a comparison of all pairs of words."""

import random
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from strata.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[k + 1:] == b[k + 1:] if len(a) == len(b) else a[k:] == b[k + 1:]


def brute(occurrences, least_length, least_count, dominance):
    counts = {w: n for w, n in Counter(occurrences).items() if w and len(w) >= least_length and n >= least_count}
    form, rows = {}, []
    for w, n in counts.items():
        near = [(-m, v) for v, m in counts.items() if "\x00" not in w + v and one_edit(w, v)]
        top = min(near, default=(0, None))
        form[w] = top[1] if near and -top[0] >= dominance * n else None
        rows.append((w, n, len(near)))
    found = []
    for w, n, near in rows:
        root = w
        while form[root]:
            root = form[root]
        found.append((w, form[w], root, n, near, counts.get(form[w])))
    return sorted(found, key=lambda r: r[0])


def forms(spark, words, *limits):
    table = spark.createDataFrame([(w, 1) for w in words], "word string, n int")
    return sorted((tuple(r) for r in spelling.spelling_forms(table, *limits).collect()), key=lambda r: r[0])


def test_equals_brute_force(spark):
    """Short words over few letters, so that runs of equal letters, ties and chains of forms are common."""
    draw = random.Random(3)
    words = ["".join(draw.choice("aabé語\U0001F600") for _ in range(draw.randint(1, 6))) for _ in range(400)]
    counted = [w for i, w in enumerate(words) for _ in range(3 ** draw.randint(0, 4) if i % 3 else 1)]
    odd = [None, None, "", "", "a\x00b", "a\x00b", "aab\x00", "aab\x00"]
    found = forms(spark, counted + odd, 1, 1, 3)
    assert found == brute(counted + odd, 1, 1, 3)
    assert any(r[1] and r[1] != r[2] for r in found)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.text("ab", min_size=1, max_size=5), max_size=25))
def test_any_words(spark, words):
    assert forms(spark, words, 1, 1, 2) == brute(words, 1, 1, 2)


def test_occurrences(spark):
    docs = spark.createDataFrame([(1, "Straßen-Élément2 STRASSEN ab abcdefg"), (2, None), (3, "")], "doc_id long, text string")
    assert [tuple(r) for r in spelling.word_occurrences(docs).collect()] == [
        (1, "straßen"), (1, "Élément"), (1, "strassen"), (1, "abcdefg")]


def test_empty(spark):
    assert forms(spark, [], 7, 2, 10) == []
