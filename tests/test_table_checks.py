"""Whole-table checks of jobs that have no SQL statement: brute force, round trips, held-out accuracy."""

from __future__ import annotations

import html
import json
import math
import os
import re
import subprocess
import sys
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from reviewlens import tables
from reviewlens.functions.stopwords import corpus_stop_words
from reviewlens.operators import messages
from reviewlens.operators.sampling import split_column
from reviewlens.plans import feature_jobs, io_jobs, model_jobs, review_jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def records(folder):
    return pd.read_parquet(f"{folder}/review_records.parquet").drop_duplicates("review_id")


def test_decode_entities_equals_html_unescape(spark, folder, records):
    sf001 = folder
    got = {r["review_id"]: r["text"] for r in review_jobs.decode_entities(spark, sf001).collect()}
    for r in records.itertuples():
        text = r.review_text if isinstance(r.review_text, str) else None
        assert got[r.review_id] == (html.unescape(text) if text is not None else None)


def test_corpus_cleaner_equals_python(spark, folder, records):
    sf001 = folder
    stop = set(corpus_stop_words())

    def clean(s):
        if not isinstance(s, str):
            return ""
        s = re.sub(r"[^a-z0-9\s]", " ", html.unescape(s).lower())
        return " ".join(w for w in re.sub(r"\s+", " ", s).strip().split() if w not in stop)

    got = {r["review_id"]: r["clean_text"] for r in review_jobs.clean_corpus_text(spark, sf001).collect()}
    assert got == {r.review_id: clean(r.review_text) for r in records.itertuples()}


def test_inferred_schema_of_the_dump(spark, sf001):
    got = {r["column_name"]: r["data_type"] for r in io_jobs.infer_review_schema(spark, sf001).collect()}
    assert got == {"review_id": "bigint", "reviewer_id": "string", "reviewer_name": "string", "asin": "string",
                   "helpful": "array<bigint>", "review_text": "string", "overall": "double", "summary": "string",
                   "unix_review_time": "bigint", "review_date": "string"}


def test_index_labels_equals_counting(spark, sf001):
    rows = [r["label"] for r in feature_jobs.nonempty_corpus(spark, sf001).select("label").collect()]
    counts = Counter(rows)
    order = sorted(counts, key=lambda c: (-counts[c], str(c)))
    got = {r["label"]: (r["count"], r["label_index"]) for r in feature_jobs.index_labels(spark, sf001).collect()}
    assert got == {c: (counts[c], float(i)) for i, c in enumerate(order)}


def test_hashed_recipe_beats_the_majority_baseline_on_held_out_rows(spark, sf001):
    board = {r["recipe"]: r for r in model_jobs.compare_recipes(spark, sf001).collect()}
    baseline = board["majority_baseline"]
    hashed = board["hashed_logistic_regression"]
    assert hashed["f1_test"] > baseline["f1_test"]
    assert hashed["f1_validation"] > baseline["f1_validation"]
    for row in board.values():
        assert all(0.0 <= row[k] <= 1.0 for k in ("f1_test", "accuracy_test", "f1_validation", "accuracy_validation"))


def test_labelled_csv_round_trip_is_exact(spark, sf001):
    written = feature_jobs.labelled_corpus(spark, sf001)
    back = feature_jobs.labelled_csv_roundtrip(spark, sf001)
    assert back.exceptAll(written).count() == 0 and written.exceptAll(back).count() == 0
    assert back.where("review_text = ''").count() == written.where("review_text = ''").count() > 0


def test_saved_model_scores_like_the_batch_and_the_stream(spark, sf0001):

    from reviewlens import tables
    from reviewlens.plans import models, stream_jobs

    roundtrip = model_jobs.model_roundtrip(spark, sf0001)
    assert roundtrip.count() > 0
    assert roundtrip.where("prediction_before <> prediction_after").count() == 0
    assert roundtrip.where(~F.col("prediction_before").isin(0, 1, 2)).count() == 0

    model = model_jobs.load_model(spark, sf0001)
    accepted = messages.accepted(messages.with_payload(tables.review_messages(spark, sf0001)))
    batch = messages.prediction_record(
        models.predict(model, accepted.withColumn("review_text", F.col("reviewText")),
                       accepted.columns), "prediction", "ts").drop("created_at")
    streamed = stream_jobs.score_review_stream(spark, sf0001).drop("created_at")
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_training_with_the_hashed_recipe_beats_the_baseline(spark, sf001):
    from pyspark.ml import PipelineModel

    from reviewlens.plans import models, training

    run = training.train_sentiment_model(spark, sf001, recipes=("bigram", "hashed"))
    result = run.result.first()
    assert run.board.count() == 4
    assert result["f1_test"] > result["baseline_f1"]
    loaded = PipelineModel.load(run.model_path)
    raw = spark.createDataFrame([(1, 'Great <b>product</b>!')], 'review_id long, review_text string')
    assert models.predict(loaded, raw).count() == 1
    scored = models.predict(loaded, model_jobs.scorable_reviews(spark, sf001))
    assert scored.where("prediction not in (0, 1, 2)").count() == 0


def test_leaderboard_has_the_baseline_beside_it(spark, sf0001):
    from pyspark.storagelevel import StorageLevel

    from reviewlens import workspace
    from reviewlens.operators import metrics
    from reviewlens.plans import feature_jobs

    board = model_jobs.compare_models(spark, sf0001).orderBy("position").collect()
    assert [r.family for r in board] == ["logistic_regression", "random_forest", "naive_bayes"]
    stored = spark.read.parquet(workspace.stable_dir(spark, "leaderboard")).orderBy(F.desc("written_at"), "position").limit(4).collect()
    baseline, *families = stored
    assert [tuple(r)[:6] for r in families] == [tuple(r) for r in board]
    rows = feature_jobs.nonempty_corpus(spark, sf0001).withColumn("split", split_column("review_id")).cache()
    commonest = rows.where("split = 'train'").groupBy("label").count().orderBy(F.desc("count"), "label").first().label
    assert baseline.family == "majority_baseline" and baseline.position is None
    for split in ("test", "validation"):
        constant = rows.where(F.col("split") == split).withColumn("predicted_label", F.lit(commonest))
        want = metrics.scores_from_confusion(metrics.confusion_counts(constant)).first()
        assert abs(baseline[f"f1_{split}"] - want.f1) < 1e-12 and abs(baseline[f"accuracy_{split}"] - want.accuracy) < 1e-12
    rows.unpersist()
    # Nothing that a model job kept in memory stays there.
    assert rows.storageLevel == StorageLevel.NONE
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


def test_the_trained_model_is_found_by_name_and_scores_alike_elsewhere(spark, sf0001, scratch):
    roundtrip = model_jobs.model_roundtrip(spark, sf0001)
    want = {r.review_id: r.prediction_before for r in roundtrip.collect()}
    assert all(r.prediction_before == r.prediction_after for r in roundtrip.collect())
    model_jobs.scorable_reviews(spark, sf0001).write.parquet(f"{scratch}/reviews")
    # A process of its own, which cannot see this package, loads the model that the training job published.
    script = f"""
import importlib.util
from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession
assert importlib.util.find_spec("reviewlens") is None
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
scored = PipelineModel.load({model_jobs.model_path(spark, sf0001, "bigram")!r}).transform(spark.read.parquet("reviews"))
scored.selectExpr("review_id", "int(prediction) AS prediction").write.parquet("scored")
"""
    env = {k: v for k, v in os.environ.items() if not k.startswith(("PYTHONPATH", "PYSPARK_GATEWAY"))}
    done = subprocess.run([sys.executable, "-c", script], cwd=scratch, env=env, capture_output=True, text=True)
    assert done.returncode == 0, done.stderr
    assert {r.review_id: r.prediction for r in spark.read.parquet(f"{scratch}/scored").collect()} == want


def test_ratings_that_are_no_finite_number_stay_numbers(spark):
    values = [float("nan"), float("inf"), float("-inf"), 0.0, None]
    log = spark.createDataFrame([(str(i), "t" if i % 2 else None, v) for i, v in enumerate(values)], "doc_id string, reviewText string, overall double")
    for field in tables.SENTIMENT_LOG.split(", "):
        if field.split()[0] not in log.columns:
            log = log.withColumn(field.split()[0], F.lit(None).cast(field.split()[1]))
    found = [json.loads(r.document) for r in messages.sparse_documents(log).orderBy("doc_id").collect()]
    assert repr(found) == repr([{"overall": values[0]}, {"overall": values[1], "reviewText": "t"}, {"overall": values[2]},
                                {"reviewText": "t", "overall": 0.0}, {}])
