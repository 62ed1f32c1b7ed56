"""Physical-plan checks: top-n instead of sorts, no Python where none is needed, pruned scans."""

from __future__ import annotations

from pyspark.sql import functions as F

from reviewlens import tables
from reviewlens.operators import dashboard, features
from reviewlens.plans import dashboard_jobs, models, review_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_newest_rows_are_a_top_n_not_a_sort(spark, sf001):
    plan = _plan(dashboard_jobs.latest_reviews(spark, sf001))
    assert "TakeOrderedAndProject" in plan
    assert "Exchange rangepartitioning" not in plan


def test_reports_and_serving_cleaner_stay_on_the_jvm(spark, sf001):
    for df in (dashboard_jobs.sentiment_counts(spark, sf001), dashboard_jobs.daily_volume(spark, sf001),
               review_jobs.clean_message_text(spark, sf001), dashboard_jobs.history(spark, sf001)):
        plan = _plan(df)
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_serving_side_model_scores_without_python(spark):
    rows = spark.createDataFrame(
        [(i, t, label) for i, (t, label) in enumerate([("great price", 2), ("broke fast", 0), ("okay", 1)] * 10)],
        "review_id long, review_text string, label int")
    unit = models.fit_hashed_unit(rows)
    plan = _plan(models.predict(unit, rows.select("review_id", "review_text")))
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_scans_read_only_the_needed_columns(spark, sf001):
    plan = _plan(dashboard.sentiment_counts(tables.sentiment_log(spark, sf001)))
    assert "ReadSchema: struct<predicted_sentiment:string>" in plan


def test_vocabulary_join_is_a_broadcast(spark):
    docs = spark.createDataFrame([(1, ["a b", "b c"])], "review_id long, bigrams array<string>")
    plan = _plan(features.count_vectors(docs, features.bigram_vocabulary(docs)))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_corpus_cleaner_stays_in_the_jvm(spark, sf001):
    plan = _plan(review_jobs.clean_corpus_text(spark, sf001).where(F.col("clean_text") != ""))
    assert "Python" not in plan
