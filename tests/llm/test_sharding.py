"""Sharding: equal counts, gapless slots, the corpus's mixture in every shard, files in order."""

import random
import tempfile
import zlib
from collections import Counter

from strata.llm.sharding import interleave, sharded_documents_job, write_shards


def test_every_shard_has_the_mixture(spark):
    rng = random.Random(6)
    rows = [(i, rng.choice(["big"] * 7 + ["mid", "mid", None]), "x") for i in range(2403)] + [(0, "big", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, shard string")
    got = interleave(docs, 24).collect()
    assert sorted(r["doc_id"] for r in got) == sorted(r[0] for r in rows)
    counts = Counter(r["shard"] for r in got)
    assert set(counts) == set(range(24)) and max(counts.values()) - min(counts.values()) <= 1
    for shard in range(24):
        own = [r for r in got if r["shard"] == shard]
        assert sorted(r["slot"] for r in own) == list(range(len(own)))
        for source, n in Counter(r[1] for r in rows).items():
            assert abs(sum(r["source"] == source for r in own) - n * len(own) / len(rows)) <= 2
    again = interleave(docs.repartition(5), 24).collect()
    place = lambda rs: {(r["doc_id"], r["shard"], r["slot"]) for r in rs}
    assert place(got) == place(again)


def test_few_or_no_documents(spark):
    few = interleave(spark.createDataFrame([(1, None), (2, "a")], "doc_id long, source string"), 24).collect()
    assert len({r["shard"] for r in few}) == 2 and {r["slot"] for r in few} == {0}
    assert interleave(spark.createDataFrame([], "doc_id long, source string")).count() == 0


def test_written_shards_hold_all_documents(spark):
    docs = spark.createDataFrame([(i, "ab"[i % 2], "t" * i) for i in range(50)], "doc_id long, source string, text string")
    path = tempfile.mkdtemp(prefix="shards-") + "/out"
    write_shards(interleave(docs, 4), path)
    back = spark.read.parquet(path).collect()
    assert sorted((r["doc_id"], r["text"]) for r in back) == [(i, "t" * i) for i in range(50)]
    assert Counter(r["shard"] for r in back) == Counter({0: 13, 1: 12, 2: 13, 3: 12})


def test_documents_table_is_sharded_whole(spark, sf0001):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    rows = sharded_documents_job(spark, sf0001).collect()
    assert len(rows) == len(texts)
    for r in rows:
        raw = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(raw) + 8, zlib.crc32(raw))
