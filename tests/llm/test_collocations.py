"""Collocations against a count of every phrase in plain Python."""

import random
import re
from collections import Counter

from strata.llm import collocations as phrases


def brute(rows, least, best, longest=5):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    kept = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    beaten = {(p[0], *part) for p, a in kept.items() for part in (p[1:-1], p[2:]) if counts[(p[0], *part)] <= a}
    found = []
    for p, a in kept.items():
        if p in beaten:
            continue
        sides = [(counts[p[:k]], counts[(p[0], *p[k:])]) for k in range(2, len(p))]
        score, _, l, r = min((1000 * a * totals[p[0]] // (l * r), k, l, r) for k, (l, r) in enumerate(sides))
        found.append((p[0], -score, -a, " ".join(p[1:]).encode(), l, r, totals[p[0]]))
    ranked, out = Counter(), []
    for lang, score, a, phrase, l, r, n in sorted(found):
        ranked[lang] += 1
        if ranked[lang] <= best:
            out.append((lang, ranked[lang], phrase.decode(), -a, l, r, n, -score))
    return out


def some_texts(seed=5):
    """Made-up texts over few words, so that phrases repeat, with odd characters and a very long one."""
    draw = random.Random(seed)
    words = ["the", "The", "a", "new", "York", "city", "état", "ÉTAT", "\x01a", "a\x00b", "ny c", "x", "語"]
    gaps = [" ", "  ", "\t", " ", " ", " ", ". ", ",", "\n", "\x0b", "!? "]

    def text(n):
        return "".join(draw.choice(words[:draw.randint(2, 13)]) + draw.choice(gaps) for _ in range(n))

    rows = [(draw.choice(["en", "en", "fr", None]), text(draw.randint(0, 60))) for _ in range(300)]
    return rows + rows[:20] + [("en", None), ("en", ""), (None, " .\n"), ("fr", text(6000)), ("de", "only once")]


def stored_tables(monkeypatch):
    """The tables that are stored on the way, by name, once a job has run."""
    made = {}

    def stored(df, name, store=phrases.stored):
        made[name] = store(df, name)
        return made[name]

    monkeypatch.setattr(phrases, "stored", stored)
    return made


def test_equals_brute_force(spark):
    rows = some_texts()
    docs = spark.createDataFrame([(*row, "x", 1) for row in rows], "lang string, text string, phrase string, n int")
    found = [tuple(r) for r in phrases.collocations(docs.repartition(5), least=8, best=40).collect()]
    expected = brute(rows, 8, 40)
    assert len(expected) > 80
    assert sorted(found) == sorted(expected)


def test_small_budgets_change_nothing(spark, monkeypatch):
    """Prefixes that are split over groups and tasks still add up."""
    rows = some_texts(6)
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(7)
    monkeypatch.setattr(phrases, "BUDGET", 20)
    monkeypatch.setattr(phrases, "TEXT_BYTES", 500)
    monkeypatch.setattr(phrases, "FAN_IN", 2)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        found = [tuple(r) for r in phrases.collocations(docs, least=5, best=1000).collect()]
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted(found) == sorted(brute(rows, 5, 1000))


def test_sequences_do_not_multiply_with_partitions(spark, monkeypatch):
    """Texts in many partitions give no more sequences to sort than each core's distinct ones."""
    rows, made = some_texts(7), stored_tables(monkeypatch)
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(40)
    found = [tuple(r) for r in phrases.collocations(docs, least=8, best=1000).collect()]
    assert sorted(found) == sorted(brute(rows, 8, 1000))
    sequences = made["cut-sequences"]
    distinct = sequences.select("lang", "phrase").distinct().count()
    assert distinct > 80
    assert sequences.count() <= spark.sparkContext.defaultParallelism * distinct


def test_frequent_sequences_stay_held(spark, monkeypatch):
    """Where too many sequences differ to be held, the frequent ones still come out of a task once."""
    names = [f"name{i}" for i in range(400)]
    rows = [("en", f"as ever. {a}. {b}") for a, b in zip(names, names[::-1])] * 2
    made = stored_tables(monkeypatch)
    monkeypatch.setattr(phrases, "BUDGET", 50)
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(1)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 10)
    try:
        found = [tuple(r) for r in phrases.collocations(docs, least=4, best=10).collect()]
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert found == brute(rows, 4, 10)
    assert made["cut-sequences"].where("phrase = 'as ever'").count() == 1


def test_empty_table(spark):
    docs = spark.createDataFrame([], "lang string, text string")
    assert phrases.collocations(docs).collect() == []
