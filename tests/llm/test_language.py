"""Language identification by held-out accuracy, and on texts without letters."""

from strata.llm.language import ByteNetwork, document_languages_job, identify, train, windows


def test_held_out_documents_are_recognised(spark, sf001):
    labels = {r["doc_id"]: r["lang"] for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = document_languages_job(spark, sf001).collect()
    held_out = [r for r in rows if r["held_out"]]
    assert len(rows) == len(labels) and 0.15 < len(held_out) / len(rows) < 0.35
    assert sum(r["lang_pred"] == labels[r["doc_id"]] for r in held_out) >= 0.95 * len(held_out)


def test_odd_texts_and_labels(spark):
    rows = [(i, "the tree and the stone of the river " * 5, "en") for i in range(30)]
    rows += [(100 + i, "der Baum und die Steine für den Fluß " * 5, "de") for i in range(30)]
    rows += [(200, None, "en"), (201, "", "de"), (202, "123 !?", None), (203, "the river " * 50_000, None)]
    docs = spark.createDataFrame([(*r, 0.5) for r in rows], "doc_id long, text string, lang string, score double")
    got = {r["doc_id"]: r for r in identify(docs, train(docs)).collect()}
    assert len(got) == len(rows)
    assert all(got[i]["lang_pred"] == "und" and got[i]["score"] == 0 for i in (200, 201, 202))
    assert got[203]["lang_pred"] == "en" and all(got[i]["lang_pred"] == lang for i, _, lang in rows[:60])
    unlabelled = train(docs.where("lang is null"))
    assert identify(docs.where("doc_id = 1"), unlabelled).first()["lang_pred"] == "und"


def test_every_byte_is_in_a_window():
    for n in (0, 1, 256, 257, 1000):
        assert windows("x" * n).tobytes().rstrip(b"\0") == b"x" * n


def test_gradients_match_differences():
    import numpy as np

    rng = np.random.default_rng(1)
    network = ByteNetwork.fresh(["a", "b", "c"])
    rows, labels = rng.integers(0, 256, (5, 256), dtype=np.uint8), np.array([0, 1, 2, 1, 0])
    loss = lambda: -np.log(network.probabilities(rows)[np.arange(5), labels].astype(float)).mean()
    for weights, gradient in zip(network._weights(), network._gradients(rows, labels)):
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        old = weights[at]
        weights[at] = old + 1e-3
        up = loss()
        weights[at] = old - 1e-3
        down = loss()
        weights[at] = old
        assert abs((up - down) / 2e-3 - gradient[at]) < 0.02 + 0.05 * abs(gradient[at])
