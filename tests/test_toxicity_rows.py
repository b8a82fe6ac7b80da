"""What the fits of the toxicity model read."""

from strata.operators import learn
from strata.plans.text import model


def test_texts_are_hashed_once_and_stored(spark, tmp_path, capsys):
    # made-up comments; one id has two texts, one text is null, one label is unknown
    docs = [(1, "Red red blue"), (1, "green"), (2, None), (3, "blue sky"), (4, "red"), (5, "never labelled")]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, 1), (2, 0), (3, 0), (4, None)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    rows = model.labelled_rows(spark, str(tmp_path))
    assert sorted(rows.columns) == ["doc_id", "fold", "split", "tf", "toxic"]
    rows.explain()
    assert "Exchange" not in capsys.readouterr().out
    got = rows.collect()
    assert sorted((r["doc_id"], r["toxic"], sorted(r["tf"].values.tolist())) for r in got) == [
        (1, 1.0, [1.0]), (1, 1.0, [1.0, 2.0]), (2, 0.0, []), (3, 0.0, [1.0, 1.0])]
    assert sorted((r["toxic"], r["split"]) for r in got) == [(0.0, "test"), (0.0, "train"), (1.0, "test"), (1.0, "train")]


def test_a_fit_adds_up_few_partitions_however_many_its_rows_have(spark, monkeypatch):
    fitted = []
    monkeypatch.setattr(learn, "fit", lambda stages, estimator, rows: fitted.append(rows))
    rows = spark.range(200).selectExpr("id doc_id", "array('word') tokens", "double(id % 2) toxic").repartition(40)
    for how in model.REBALANCING:
        model.fit_variant(rows, "counts", how)
    share = -(-spark.sparkContext.defaultParallelism // model.FITS_AT_ONCE)
    assert [r.rdd.getNumPartitions() for r in fitted] == [share] * 3
