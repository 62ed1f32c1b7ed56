"""Tables as files or folders, payloads of any size, exact CSV text, strict JSON lines, published models."""

import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from reviewlens import tables
from reviewlens.operators import corpus, metrics
from reviewlens.plans import model_jobs
from reviewlens.sources import csv_files, jsonl


@pytest.fixture(scope="module")
def many_files(spark, sf0001, tmp_path_factory):
    """The tables as folders of several part files."""
    folder = str(tmp_path_factory.mktemp("parts"))
    for name in tables.SCHEMAS:
        tables.read_table(spark, sf0001, name).repartition(3).write.parquet(tables.table_path(folder, name))
    return folder


def test_csv_keeps_every_string(spark, scratch):
    texts = ["", "\\N", "null", '"', ',"', "a\nb", " edge ", "\\", "NaN"]
    rows = spark.createDataFrame([(t, "x", t, t, 1.0) for t in texts], csv_files.HISTORY_SCHEMA)
    csv_files.write_csv(rows, f"{scratch}/history")
    assert sorted(csv_files.read_history_csv(spark, f"{scratch}/history").collect()) == sorted(rows.collect())


def test_a_json_line_holds_one_object(spark, scratch):
    good = ['{"review_id": 1}', '\t {"review_id": 2}', '{"review_id": 3}  ', '{"review_id": 4, "review_text": "} ] {"}']
    bad = ['{"review_id": 5} x', '{"review_id": 6} {"review_id": 7}', '{"review_id": 8}, {}', "null", "[]", "", '{"review_id": 9']
    spark.createDataFrame([(x,) for x in good + bad], "value string").write.text(f"{scratch}/lines")
    load = jsonl.load_jsonl(spark, f"{scratch}/lines")
    assert sorted(r.review_id for r in load.rows.collect()) == [1, 2, 3, 4]
    assert sorted(r.line for r in load.rejected.collect()) == sorted(bad)
    with pytest.raises(Exception, match="malformed"):
        jsonl.load_jsonl(spark, f"{scratch}/lines", mode="FAILFAST").rows.collect()


def test_plans_scan_once_and_drop_copies_without_a_sort(spark, sf0001):
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    assert plan(metrics.weighted_f1(tables.sentiment_log(spark, sf0001))).count("FileScan") == 1
    assert "Sort" not in plan(corpus.distinct_reviews(tables.review_records(spark, sf0001), "review_text"))


def test_published_model_beats_the_baseline_and_needs_only_spark(spark, sf001, scratch):
    scored = model_jobs.batch_score_reviews(spark, sf001).select("review_id", "prediction")
    rated = corpus.distinct_reviews(corpus.complete_reviews(tables.review_records(spark, sf001)), "overall").select(
        "review_id", F.when(F.col("overall") < 3, 0).when(F.col("overall") > 3, 2).otherwise(1).alias("label"))
    rows = rated.join(scored, "review_id")
    assert scored.select("prediction").distinct().count() > 1
    own = metrics.weighted_f1(rows, prediction="prediction").first()[0]
    assert own > metrics.majority_baseline(rows).first()["weighted_f1"]
    path = model_jobs.model_path(spark, sf001)
    code = ("import sys; from pyspark.sql import SparkSession; from pyspark.ml import PipelineModel\n"
            "s = SparkSession.builder.master('local[1]').config('spark.ui.enabled', 'false').getOrCreate()\n"
            "m = PipelineModel.load(sys.argv[1])\n"
            "df = s.createDataFrame([(1, 'Great <b>product</b>!')], 'review_id long, review_text string')\n"
            "print('CLASS', m.transform(df).first()['prediction']); assert 'reviewlens' not in sys.modules")
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", code, path], capture_output=True, text=True, env=env, cwd=scratch, timeout=300)
    assert "CLASS" in done.stdout, done.stderr[-2000:]
