"""Stratified folds, class weights in training, and the bank churn model."""

from strata.operators import learn


def test_weights_change_the_fit(spark):
    """Rows that overlap: a heavier class wins the places where both occur."""
    rows = [(float(i % 10), 1.0 if i % 10 > 4 and i % 3 == 0 else 0.0, 1.0 if i % 10 > 4 and i % 3 == 0 else 0.2) for i in range(300)]
    df = spark.createDataFrame(rows, "x double, label double, weight double")
    found = []
    for weight in (None, "weight"):
        model = learn.fit(learn.numeric_stages(["x"]), learn.classifier("tree", "label", weight=weight), df)
        found.append(learn.classification_metrics(model.transform(df), "label"))
    plain, weighted = found
    assert plain["recall"] == 0.0 and weighted["recall"] == 1.0
    assert weighted["tp"] == 50 and weighted["tp"] + weighted["fp"] + weighted["fn"] + weighted["tn"] == 300
