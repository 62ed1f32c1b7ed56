"""Model recipes: class codes not indices, save and load, closed-form naive Bayes."""

from __future__ import annotations

import math
import os
import subprocess
import sys

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.sql import functions as F

from reviewlens.operators import features
from reviewlens.plans import feature_jobs, models, naive_bayes, training

# Made-up reviews: positive wording dominates, as in real review dumps.
POSITIVE = ["great strap holds well", "great sound great price", "love this great cable", "works great love it"]
NEGATIVE = ["broke after one week", "terrible cable broke fast"]
NEUTRAL = ["okay cable average sound"]


def _tiny_corpus(spark):
    rows = []
    rid = 0
    for texts, label in ((POSITIVE, 2), (NEGATIVE, 0), (NEUTRAL, 1)):
        for copy in range(6 if label == 2 else 3):
            for t in texts:
                rid += 1
                rows.append((rid, t, label))
    return spark.createDataFrame(rows, "review_id long, review_text string, label int")


def test_bigram_unit_predicts_class_codes_and_survives_save(spark, scratch):
    rows = _tiny_corpus(spark).withColumn("clean_text", F.col("review_text"))
    stages = models.bigram_feature_stages(rows)
    train = models.featurize(stages, rows)
    lr = models.classifier("logistic_regression", maxIter=50).fit(models.training_layout(train))
    unit = models.bigram_unit(stages, lr)
    # Made-up raw texts: markup and case are removed by the saved cleaner.
    raw = spark.createDataFrame([(1, "<b>GREAT</b> sound, great price!"), (2, "Terrible cable &amp; broke fast")],
                                "review_id long, review_text string")
    before = {r["review_id"]: r["prediction"] for r in models.predict(unit, raw).collect()}
    assert before == {1: 2, 2: 0}
    unit.write().overwrite().save(f"{scratch}/unit")
    loaded = PipelineModel.load(f"{scratch}/unit")
    after = {r["review_id"]: r["prediction"] for r in models.predict(loaded, raw).collect()}
    assert after == before
    # A process that cannot see this package loads the model and scores raw text.
    script = """
import importlib.util
from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession
assert importlib.util.find_spec("reviewlens") is None
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
raw = spark.createDataFrame([("Terrible cable &amp; broke fast",)], "review_text string")
print("prediction", PipelineModel.load("unit").transform(raw).first().prediction)
"""
    env = {k: v for k, v in os.environ.items() if not k.startswith(("PYTHONPATH", "PYSPARK_GATEWAY"))}
    done = subprocess.run([sys.executable, "-c", script], cwd=scratch, env=env, capture_output=True, text=True)
    assert "prediction 0.0" in done.stdout, done.stderr


def test_hashed_unit_scores_raw_text(spark):
    rows = _tiny_corpus(spark)
    unit = models.fit_hashed_unit(rows)
    raw = spark.createDataFrame([(1, "Great price, LOVE it!!!"), (2, "")], "review_id long, review_text string")
    got = {r["review_id"]: r["prediction"] for r in models.predict(unit, raw).collect()}
    assert got[1] == 2 and got[2] in (0, 1, 2)


def test_keyword_rule_model(spark):
    model = models.keyword_rule_model()
    df = spark.createDataFrame([(1, "Très BON"), (2, "nul"), (3, None)], "review_id long, review_text string")
    assert {r["review_id"]: r["prediction"] for r in models.predict(model, df).collect()} == {1: 2, 2: 0, 3: 1}


def test_tuning_picks_best_in_grid_order(spark):
    rows = _tiny_corpus(spark).withColumn("clean_text", F.col("review_text"))
    train = models.featurize(models.bigram_feature_stages(rows), rows)
    result = models.tune("logistic_regression", train, parallelism=3)
    f1s = [c["validation_f1"] for c in result.candidates]
    assert len(f1s) == 3
    assert result.best_index == max(range(3), key=lambda i: (f1s[i], -i))


def test_forests_take_turns_when_their_rows_do_not_fit_together(spark, monkeypatch):
    rows = _tiny_corpus(spark).withColumn("clean_text", F.col("review_text"))
    train = models.featurize(models.bigram_feature_stages(rows), rows)
    running, most, make = [], [], models.classifier

    class Watched:
        def __init__(self, family, **params):
            self.family, self.learner = family, make(family, **params)

        def fit(self, data):
            running.append(self.family)
            most.append(running.count("random_forest"))
            try:
                return self.learner.fit(data)
            finally:
                running.remove(self.family)

    monkeypatch.setattr(models, "classifier", Watched)
    monkeypatch.setattr(models, "FOREST_BYTES", 1, raising=False)
    assert len(models.tune("random_forest", train).candidates) == 4
    assert len(most) == 5 and max(most) == 1


def test_select_model_prefers_earliest_on_ties(spark):
    board = spark.createDataFrame(
        [(1, "logistic_regression", 0.7, 0.8, 0.6, 0.7), (2, "random_forest", 0.7, 0.9, 0.9, 0.9),
         (3, "naive_bayes", 0.5, 0.5, 0.5, 0.5)],
        "position int, family string, f1_test double, accuracy_test double, f1_validation double, "
        "accuracy_validation double")
    assert training.select_model(board, "test").first()["family"] == "logistic_regression"
    assert training.select_model(board, "validation").first()["family"] == "random_forest"


def test_closed_form_naive_bayes_equals_spark(spark, sf0001):
    rows = feature_jobs.nonempty_corpus(spark, sf0001)
    docs = rows.select("review_id", "review_text").dropDuplicates(["review_id"]).withColumnRenamed(
        "review_text", "clean_text")
    vocab = features.bigram_vocabulary(features.with_bigrams(rows.withColumnRenamed("review_text", "clean_text")))
    arrays = features.with_bigrams(docs).select("review_id", "bigrams")
    x = features.tf_idf(features.count_vectors(arrays, vocab), docs.count())
    size = vocab.count()
    fitted = naive_bayes.fit(rows.select("review_id", "label"), x, size)
    ours = {r["review_id"]: r for r in naive_bayes.predict(fitted, docs, x).collect()}
    # The same model through Spark's NaiveBayes on vectors built from the same weights.
    from pyspark.ml.linalg import SparseVector, VectorUDT
    from pyspark.sql.types import DoubleType, LongType, StructField, StructType

    entries = {}
    for r in x.collect():
        entries.setdefault(r["review_id"], {})[r["term_index"]] = r["weight"]
    labels = [(r["review_id"], r["label"]) for r in rows.select("review_id", "label").collect()]
    train = spark.createDataFrame(
        [(rid, float(label), SparseVector(size, entries.get(rid, {}))) for rid, label in labels],
        StructType([StructField("review_id", LongType()), StructField("label", DoubleType()),
                    StructField("features", VectorUDT())]))
    spark_nb = NaiveBayes(smoothing=1.0, modelType="multinomial").fit(train)
    distinct = train.dropDuplicates(["review_id"])
    for r in spark_nb.transform(distinct).collect():
        mine = ours[r["review_id"]]
        assert mine["prediction"] == int(r["prediction"])
        for c in range(3):
            assert math.isclose(mine[f"probability_{c}"], r["probability"][c], rel_tol=1e-6, abs_tol=1e-9)


def test_collapsed_copies_train_the_same_naive_bayes(spark):
    rows = _tiny_corpus(spark).withColumn("clean_text", F.col("review_text"))
    train = models.featurize(models.bigram_feature_stages(rows), rows)
    # Give every text the same review id per label, so copies collapse into weighted rows.
    copied = train.withColumn("review_id", F.hash("clean_text").cast("long"))
    collapsed = models.collapse_copies(copied)
    assert collapsed.count() < copied.count()
    assert collapsed.agg(F.sum("weight")).first()[0] == copied.count()
    weighted = NaiveBayes(weightCol="weight").fit(collapsed)
    plain = NaiveBayes().fit(copied)
    assert weighted.theta.toArray().round(9).tolist() == plain.theta.toArray().round(9).tolist()
    assert weighted.pi.toArray().round(9).tolist() == plain.pi.toArray().round(9).tolist()


@pytest.mark.parametrize("family", ["random_forest", "boosted_trees"])
def test_seeded_trees_ignore_input_partitioning(spark, family):
    rows = _tiny_corpus(spark).withColumn("clean_text", F.col("review_text"))
    train = models.featurize(models.bigram_feature_stages(rows), rows)
    params = {"numTrees": 5} if family == "random_forest" else {"maxIter": 3}
    a = models.classifier(family, **params).fit(models.training_layout(train, 4))
    b = models.classifier(family, **params).fit(models.training_layout(train.repartition(3), 4))
    pa = sorted(tuple(r) for r in models.predict(a, train).collect())
    pb = sorted(tuple(r) for r in models.predict(b, train).collect())
    assert pa == pb


def test_fit_partitions_grow_slower_than_many_rows():
    # Few rows keep their layout, and with it their seeded models.
    assert [models.fit_partitions(n) for n in (0, 4_000, 4_001, 24_819, 64_000)] == [1, 1, 2, 7, 16]
    assert models.fit_partitions(6_400_000) == 160
    sizes = [models.fit_partitions(n) for n in range(0, 1_000_000, 4_000)]
    assert sizes == sorted(sizes)


def test_learners_with_many_steps_get_few_partitions(spark):
    rows = spark.range(300).select(F.col("id").alias("review_id"))
    assert [models.for_short_steps(rows.repartition(n, "review_id")).rdd.getNumPartitions() for n in (7, 244)] == [7, 64]
    assert models.for_short_steps(rows.repartition(244, "review_id")).count() == 300


def test_oversampled_weights_stay_on_minority_rows(spark):
    rows = _tiny_corpus(spark).withColumn("clean_text", F.col("review_text"))
    train = models.featurize(models.bigram_feature_stages(rows), rows)
    collapsed = models.collapse_copies(train)
    before = {r["label"]: r["w"] for r in collapsed.groupBy("label").agg(F.sum("weight").alias("w")).collect()}
    after = {r["label"]: r["w"] for r in models.oversample_weights(collapsed, 5.0).groupBy("label")
             .agg(F.sum("weight").alias("w")).collect()}
    assert after[2] == before[2]
    for label in (0, 1):
        assert abs(after[label] - 5 * before[label]) <= 4 * math.sqrt(5 * before[label]) + 1


def test_indexed_labels_decode_back_to_classes(spark):
    rows = _tiny_corpus(spark)
    indexer = models.label_indexer().fit(rows)
    assert indexer.labels[0] == "2"
    indexed = indexer.transform(rows).withColumn("prediction", F.col("label_index"))
    decoded = models.label_decoder(indexer).transform(indexed)
    assert decoded.where(F.col("predicted_class") != F.col("label").cast("string")).count() == 0
