"""The corpus pipeline stage by stage, on made-up documents with odd rows."""

import pyarrow as pa

import corpus_pipeline
from strata.llm import packing
from strata.llm.tokens import encoder


def test_every_stage_keeps_clean_documents(spark):
    text = "the river runs past the old stone bridge and the tree number {} stands there {} today"
    rows = [(i, " ".join(text.format(i * 7 + k, i * 13 + k) for k in range(6)), "en", f"s{i % 3}", 0) for i in range(60)]
    # a copy, texts without letters, and a made-up credential
    rows += [(100, rows[0][1], "en", "s0", 0), (101, None, "en", None, None), (102, "123 456", None, "s1", 7),
             (103, "password=abcdefgh12345 " + "der Baum und die Steine für den Fluß " * 9, "de", "s1", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    seen = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "").checkpoint()
        seen[name] = docs.collect()
        if name != "packing":
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert {r["doc_id"] for r in seen["language"]} == {*range(60), 100, 103}
    assert 100 not in {r["doc_id"] for r in seen["near_duplicates"]}
    masked = next(r for r in seen["secrets"] if r["doc_id"] == 103)
    assert masked["text"].startswith("[SECRET] der Baum") and masked["n_chars"] == len(masked["text"])
    assert {r["doc_id"] for r in seen["packing"]} == {r["doc_id"] for r in seen["mixing"]}
    # the sequences hold the ids of every mixed text, repeated ones included
    words = encoder(packing.default_vocabulary())
    end = packing.END_ID.to_bytes(4, "little")
    expected = sorted(bytes(ids) + end for ids in words.encode(pa.array([r["text"] for r in seen["mixing"]])))
    assert sorted(bytes(r["ids"]) for r in seen["packing"]) == expected
    joined = packing.sequences(docs).collect()
    assert sum(len(r["ids"]) for r in joined) == sum(map(len, expected))


def test_pipeline_over_tables_and_over_nothing(spark, sf0001):
    assert corpus_pipeline.run(spark, sf0001).count() > 0
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "")
    assert docs.count() == 0
