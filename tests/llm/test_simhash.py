"""SimHash fingerprints, near pairs and groups against brute force."""

import random

from xxhash import xxh64_intdigest

from strata.llm.graph import components
from strata.llm.simhash import (drop_near_duplicates, fingerprint, near_duplicate_documents_job, near_duplicates,
                                near_fingerprints)


def plain_fingerprint(text, n=4):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in lowered.translate({c: 32 for c in range(9, 14)}).split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))]
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups_of(marks, most=4):
    """Smallest reachable id by repeated relaxation over all pairs."""
    ids = sorted(marks)
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for i in ids:
            for j in ids:
                if (marks[i] ^ marks[j]).bit_count() <= most and label[j] < label[i]:
                    label[i], changed = label[j], True
    return label


def test_near_pairs_match_all_pairs(spark):
    rng = random.Random(7)
    marks = {0, 1, (1 << 64) - 1, (1 << 63)}
    for _ in range(60):
        seed = rng.getrandbits(64)
        marks.add(seed)
        for _ in range(5):
            near = seed
            for bit in rng.sample(range(64), rng.randint(1, 6)):
                near ^= 1 << bit
            marks.add(near)
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    df = spark.createDataFrame([(signed(m),) for m in marks], "fingerprint long")
    for most in (0, 1, 4, 6):
        got = [(r["a"], r["b"]) for r in near_fingerprints(df, most).collect()]
        expected = {tuple(sorted((signed(a), signed(b)))) for a in marks for b in marks
                    if a < b and (a ^ b).bit_count() <= most}
        assert len(got) == len(set(got)) and set(got) == expected


def test_documents_match_brute_force(spark):
    rng = random.Random(8)
    words = [f"w{i}" for i in range(300)]
    texts = [None, "", " \n", "One", "one", "One two\tTHREE", "É è a b c"]
    for _ in range(25):
        base = [rng.choice(words) for _ in range(rng.randint(3, 400))]
        texts += [" ".join(base), " ".join(base).upper(), " ".join(base + ["end"])]
        base[len(base) // 2] = "changed"
        texts.append("\n".join(base))
    texts.append("word " * 70_000 + "end")
    marks = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert all(fingerprint(t) % (1 << 64) == marks[i] for i, t in enumerate(texts))
    # an extra column that is named like a result, and a repeated row
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(3, "One", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    got = near_duplicates(docs).collect()
    label = groups_of(marks)
    assert len(got) == len(rows)
    assert all((r["fingerprint"], r["component_id"]) == (f"{marks[r['doc_id']]:016x}", label[r["doc_id"]]) for r in got)
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == sorted(set(label.values()))


def test_missing_and_reused_ids(spark):
    texts = [" ".join(f"{name}{k}" for k in range(40)) for name in "abcde"]
    big = (1 << 60) + 1
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (big, texts[2]), (big, texts[3]), (big, texts[3]),
            (None, texts[4]), (9, texts[4]), (8, texts[4])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, drop_near_duplicates(docs).collect()), key=lambda r: r[1]) == [
        (None, texts[0]), (None, texts[1]), (big, texts[2]), (big, texts[3]), (8, texts[4])]
    got = near_duplicates(docs).collect()
    assert len(got) == len(rows) and len({r["fingerprint"] for r in got}) == 5
    assert sorted((r["component_id"] or 0) for r in got) == [0, 0, 0, 8, 8, 8, big, big, big]


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_chains_stars_and_rings(spark):
    rng = random.Random(9)
    links = [(i, i + 1) for i in range(200)] + [(1000, i) for i in range(500, 900)]
    links += [(2000 + i, 2000 + (i + 1) % 50) for i in range(50)] + [(5, 5), (1, 0), (3001, 3000)]
    names = list(range(4000))
    rng.shuffle(names)
    links = [(names[a], names[b]) for a, b in links]
    got = {r["node"]: r["component_id"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    label = {n: n for pair in links for n in pair}
    for _ in range(300):
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    assert got == label


def test_documents_table_has_groups(spark, sf0001):
    rows = near_duplicate_documents_job(spark, sf0001).collect()
    marks = {r["doc_id"]: int(r["fingerprint"], 16) for r in rows}
    assert {r["doc_id"]: r["component_id"] for r in rows} == groups_of(marks)
