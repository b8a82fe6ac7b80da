"""Toxic comment classifier and its ROC curve.

Labelled documents are split 75/25, keeping each class's share, by a seeded hash of
``doc_id``. Six variants are compared: term counts or tf-idf, each as is, with toxic
rows repeated, or with other rows down-sampled. Terms are hashed to features, so every
term counts, however rare, and no vocabulary is gathered. Each labelled text is hashed once and
stored as its term counts, which all fits read. Term weights, idf and rebalancing
are learned from the training rows of each fold only (they are stages of the fitted
pipeline), and the variant with the best cross-validated F1 of the toxic class wins.
Toxic rows are a minority, so each variant's probability cut is tuned on its
out-of-fold training scores and reported F1 values use that cut.
Tokens are the same built-in regular-expression terms the term tables use, so whole
texts are processed inside the JVM.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import learn
from strata.operators.aggregate import running_sums_desc
from strata.operators.sampling import downsample, exact_share_split, upsample
from strata.plans.text.terms import DOWNSAMPLE_FRACTION, SEED, UPSAMPLE_REPEAT, load_docs, terms
from strata.sources import sinks
from strata.sources.tables import read_table
from strata.session import checkpoint_dir, source_tag, stored, table_path

LABEL = "toxic"
TRAIN_SHARE = 0.75
FOLDS = 3
FEATURES = ("counts", "tfidf")
# Probability cuts tried on the out-of-fold training scores.
THRESHOLDS = [round(0.05 * i, 2) for i in range(1, 11)]
REBALANCING = ("as_is", "upsampled", "downsampled")
# Fits that run side by side. Each keeps its rows in memory, and rows that do not fit there are written to disk.
FITS_AT_ONCE = 4


def tokens() -> F.Column:
    """Terms of the text; a document without text has none."""
    return F.coalesce(terms("text"), F.array().cast("array<string>")).alias("tokens")


def hashing() -> HashingTF:
    return HashingTF(inputCol="tokens", outputCol="tf")


def hashed(rows: DataFrame) -> DataFrame:
    """Rows with the counts of their hashed terms, ``tf``."""
    return rows if "tf" in rows.columns else hashing().transform(rows)


def labelled_rows(spark: SparkSession, base: str, seed: int = SEED) -> DataFrame:
    """Term counts of the documents whose toxicity label is known, with their part and fold.

    Parts and folds are dealt to ids and labels alone, so the term counts are shuffled at most once.
    """
    labels = read_table(spark, base, "labels").where(F.col(LABEL).isNotNull()).select("doc_id", LABEL)
    docs = load_docs(spark, base).join(labels, "doc_id")
    rows = hashed(docs.select("doc_id", tokens(), F.col(LABEL).cast("double").alias(LABEL))).drop("tokens")
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()), "term-vectors")
    parts = exact_share_split(rows.select("row", "doc_id", LABEL), "doc_id", [LABEL], TRAIN_SHARE, seed)
    parts = learn.with_stratified_folds(parts, "doc_id", LABEL, FOLDS, seed).select("row", "split", "fold")
    return stored(rows.join(parts, "row").drop("row"), "training-rows")


def rebalance(rows: DataFrame, how: str, seed: int) -> DataFrame:
    if how == "upsampled":
        return upsample(rows, LABEL, UPSAMPLE_REPEAT, positive=1.0).drop("copy")
    if how == "downsampled":
        return downsample(rows, "doc_id", LABEL, DOWNSAMPLE_FRACTION, seed, positive=1.0)
    return rows


def stages(features: str) -> list:
    return [IDF(inputCol="tf", outputCol="tfidf")] if features == "tfidf" else []


def estimator(features: str):
    """L2-regularised logistic regression on the sparse term vectors as they are."""
    return LogisticRegression(labelCol=LABEL, featuresCol="tfidf" if features == "tfidf" else "tf", regParam=0.01,
                              standardization=False, maxIter=50)


def best_threshold(scored: DataFrame) -> tuple[float, float]:
    """The probability cut with the best toxic-class F1 over ``(score, toxic)`` rows, and
    that F1; every cut on the grid is scored in one aggregation. Ties keep the higher cut."""
    grid = F.array(*[F.lit(t) for t in THRESHOLDS])
    x = scored.select(F.explode(grid).alias("t"), "score", LABEL)
    hit = F.col("score") >= F.col("t")
    y = F.col(LABEL) == 1
    counts = x.groupBy("t").agg(F.count_if(hit & y).alias("tp"), F.count_if(hit & ~y).alias("fp"),
                                F.count_if(~hit & y).alias("fn"))
    f1 = counts.select("t", F.try_divide(2 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + F.col("fn")).alias("f1"))
    best = f1.orderBy(F.coalesce("f1", F.lit(0.0)).desc(), F.col("t").desc()).first()
    return float(best["t"]), float(best["f1"] or 0.0)


def predict(model, rows: DataFrame, threshold: float) -> DataFrame:
    return model.transform(hashed(rows)).withColumn("score", learn.positive_probability()).withColumn(
        "prediction", (F.col("score") >= F.lit(threshold)).cast("double"))


def fit_variant(train: DataFrame, features: str, how: str, seed: int = SEED):
    """Stages from hashed terms to a probability.

    A fit adds up one number per hashed term from every partition, many times over. So it gets no more partitions
    than its share of the cluster's cores, whatever the number of rows.
    """
    cores = train.sparkSession.sparkContext.defaultParallelism
    rows = rebalance(hashed(train), how, seed).coalesce(-(-cores // FITS_AT_ONCE))
    return learn.fit(stages(features), estimator(features), rows)


def train_classifier(spark: SparkSession, base: str, seed: int = SEED):
    """Compare the variants; returns (result rows, chosen name, chosen model, its cut, test rows, all labelled rows)."""
    rows = labelled_rows(spark, base, seed)
    train, test = rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test")
    variants = [(f, h) for f in FEATURES for h in REBALANCING]

    def out_of_fold(f, h, k):
        return lambda: fit_variant(train.where(F.col("fold") != k), f, h, seed).transform(
            train.where(F.col("fold") == k)).select(learn.positive_probability().alias("score"), LABEL)

    flat = learn.run_parallel([out_of_fold(f, h, k) for f, h in variants for k in range(FOLDS)], FITS_AT_ONCE)
    cuts = []
    for i in range(len(variants)):
        pooled = flat[i * FOLDS]
        for part in flat[i * FOLDS + 1:(i + 1) * FOLDS]:
            pooled = pooled.unionByName(part)
        cuts.append(best_threshold(pooled))
    f1_cv = [c[1] for c in cuts]
    models = learn.run_parallel([lambda f=f, h=h: fit_variant(train, f, h, seed) for f, h in variants],
                                FITS_AT_ONCE)
    out = []
    for (f, h), (cut, cv), model in zip(variants, cuts, models):
        m = learn.classification_metrics(predict(model, test, cut), LABEL)
        out.append((f"{f}_{h}", cv, m["f1"], m["precision"], m["recall"]))
    best = max(range(len(variants)), key=lambda i: (f1_cv[i], -i))
    return out, out[best][0], models[best], cuts[best][0], test, rows


def toxic_comment_classifier_job(spark: SparkSession, base: str) -> DataFrame:
    """Per variant: cross-validated and test F1, test precision and recall.

    The chosen pipeline is stored, and every document is scored with its toxic
    probability and predicted label.
    """
    out, chosen, model, cut, _, _ = train_classifier(spark, base)
    tag = source_tag(base)
    learn.save_model(PipelineModel([hashing(), *model.stages]), table_path(spark, f"toxic_classifier_{tag}/model"))
    docs = load_docs(spark, base).select("doc_id", tokens())
    scored = predict(model, docs, cut).select("doc_id", F.col("score").alias("toxic_probability"),
                                              F.col("prediction").cast("int").alias("toxic_label"),
                                              F.lit(chosen).alias("variant"), F.lit(cut).alias("threshold"))
    sinks.write_table(scored, table_path(spark, f"toxic_classifier_{tag}/scores"))
    return spark.createDataFrame(out, "variant string, f1_cv double, f1_test double, precision_test double, "
                                      "recall_test double")


def roc_curve(scored: DataFrame, score: str, label: str, parts: int) -> DataFrame:
    """ROC points at every distinct score (positive when score >= threshold), a start
    point at +infinity, and the trapezoid area repeated on every row."""
    per_score = scored.groupBy(F.col(score).alias("threshold")).agg(
        F.sum(F.col(label).cast("long")).alias("pos"), F.sum((1 - F.col(label)).cast("long")).alias("neg"))
    totals = per_score.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    cum = running_sums_desc(per_score, "threshold", ["pos", "neg"], parts).join(F.broadcast(totals), how="inner")
    pts = cum.select(
        "threshold",
        (F.col("cum_neg") / F.col("N")).alias("fpr"), (F.col("cum_pos") / F.col("P")).alias("tpr"),
        ((F.col("cum_neg") - F.col("neg")) / F.col("N")).alias("fpr_prev"),
        ((F.col("cum_pos") - F.col("pos")) / F.col("P")).alias("tpr_prev"))
    area = pts.agg(F.sum((F.col("fpr") - F.col("fpr_prev")) * (F.col("tpr") + F.col("tpr_prev")) / 2).alias("auc"))
    start = scored.sparkSession.createDataFrame([(float("inf"), 0.0, 0.0)], "threshold double, fpr double, tpr double")
    curve = start.unionByName(pts.select("threshold", "fpr", "tpr"))
    return curve.join(F.broadcast(area), how="inner").select("threshold", "fpr", "tpr", "auc")


def toxic_roc_curve_job(spark: SparkSession, base: str) -> DataFrame:
    checkpoint_dir(spark)
    _, _, model, _, test, _ = train_classifier(spark, base)
    # the curve reads the scores several times
    scored = stored(model.transform(test).select(learn.positive_probability().alias("score"), F.col(LABEL)), "test-scores")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return roc_curve(scored, "score", LABEL, parts).checkpoint()
