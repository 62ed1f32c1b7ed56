"""The merged history and the comparison of topic and log against plain versions."""

import re
from collections import Counter
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import functions as F

from reviewlens import tables
from reviewlens.functions.labels import day_key
from reviewlens.plans import dashboard_jobs, log_jobs, models
from reviewlens.streaming import alerts, compaction


def plain_day(text):
    m = re.fullmatch(r"([0-9]{4})-([0-9]{2})-([0-9]{2})(T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?", text or "")
    d = m and m.groups()[:3]
    if m := re.fullmatch(r"([0-9]{2})/([0-9]{2})/([0-9]{4})", text or ""):
        d = m.groups()[::-1]
    try:
        return d and date(*map(int, d))
    except ValueError:
        return None


def test_stored_days(spark):
    texts = [None, "", "2025-09-30", "2025-09-31", "2025-09-30T23:59:59", "2025-09-30T24:00:00", "2025-09-30 10:00:00", "30/09/2025",
             "09/30/2025", "0000-01-01", "0001-01-01", "2025-9-30", " 2025-09-30", "2025-09-30\n", "29/02/2024", "29/02/2023", "٢٠٢٥-09-30"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", log_jobs.stored_day(F.col("t")).alias("d")).collect()
    assert [r.d for r in rows] == [plain_day(t) for t in texts]


def test_merged_history_keeps_every_document(spark, sf001):
    rows = log_jobs.merge_prediction_history(spark, sf001).collect()
    log, legacy = tables.sentiment_log(spark, sf001).collect(), tables.legacy_predictions(spark, sf001).collect()
    assert Counter(r.source for r in rows) == {"log": len(log), "legacy": len(legacy)}
    found = {(r.source, r.doc_id): r for r in rows}
    for r in legacy:
        f = found["legacy", r.doc_id]
        assert (f.day, f.asin, f.text) == (plain_day(r.date), r.asin, r.text)
    for r in log:
        f = found["log", r.doc_id]
        assert (f.text, f.label) == (r.reviewText, r.predicted_label if r.predicted_label in (0, 1, 2) else None)
        assert f.sentiment == {0: "Negative", 1: "Neutral", 2: "Positive", None: "Unknown"}[f.label]


def test_rescoring_replaces_names_and_labels(spark, sf001):
    log = tables.sentiment_log(spark, sf001)
    once = log_jobs.rescored_log(log, models.keyword_rule_model())
    assert once.select("doc_id", "reviewText", "summary", "overall", "label", "created_at", "previous_label").exceptAll(log.select(
        "doc_id", "reviewText", "summary", "overall", "label", "created_at", "predicted_label")).isEmpty()
    assert {(r.predicted_label, r.predicted_sentiment) for r in once.collect()} == {(0, "Negative"), (1, "Neutral"), (2, "Positive")}
    twice = log_jobs.rescored_log(once.drop("previous_label"), models.keyword_rule_model())
    assert twice.drop("previous_label").exceptAll(once.drop("previous_label")).isEmpty() and twice.count() == log.count()


def test_compaction_keeps_rows_and_takes_late_batches(spark, sf001, scratch):
    path = f"{scratch}/sentiment_log.parquet"
    rows = tables.sentiment_log(spark, sf001).withColumn("day", day_key("created_at"))

    def append(part, first):
        batch = F.pmod(F.xxhash64("doc_id"), F.lit(4)) + first
        part.withColumn("batch", batch).write.mode("append").partitionBy("day", "batch").parquet(path)

    def files():
        return {r.day: r.files for r in compaction.files_per_day(spark, path).collect()}

    def check(part):
        found = compaction.read_log(spark, path).withColumn("day", F.col("day").cast("string"))
        assert found.count() == part.count() and found.exceptAll(part).isEmpty()

    early = rows.where("substring(doc_id, -1, 1) < '8'")
    append(early, 0)
    before = files()
    assert compaction.compact_log(spark, path) == len(before) - 1
    after = files()
    newest = max(before)
    assert after[newest] == before[newest] and all(after[d] == 1 for d in before if d != newest)
    check(early)
    assert compaction.compact_log(spark, path) == 0
    append(rows.exceptAll(early), 4)
    check(rows)
    assert compaction.compact_log(spark, path) > 0 and compaction.compact_log(spark, path) == 0
    check(rows)
    # Reports read the same folder, and finished days cost them no small folder.
    listed = compaction.open_folders(spark, path, compaction._compacted(spark, path))
    assert listed == [f"{path}/day={newest}"]
    for report in (dashboard_jobs.daily_volume, dashboard_jobs.latest_reviews):
        assert report(spark, scratch).collect() == report(spark, sf001).collect()


def test_a_batch_that_arrives_during_compaction_counts_once(spark, sf001, scratch, monkeypatch):
    path = f"{scratch}/log"
    rows = tables.sentiment_log(spark, sf001).withColumn("day", day_key("created_at"))

    def append(part, batch):
        part.withColumn("batch", F.lit(batch)).write.mode("append").partitionBy("day", "batch").parquet(path)

    early = rows.where("substring(doc_id, -1, 1) < '8'")
    append(early, 0)
    first_look = compaction.files_per_day

    def look(*args):
        found = first_look(*args)
        if not late:
            found = spark.createDataFrame(found.collect(), found.schema)
            late.append(append(rows.exceptAll(early), 1))
        return found

    late = []
    monkeypatch.setattr(compaction, "files_per_day", look)
    assert compaction.compact_log(spark, path) > 0 and late
    assert sorted(r.doc_id for r in compaction.read_log(spark, path).collect()) == sorted(r.doc_id for r in rows.collect())


def test_alerts_come_once_per_review_and_text(spark, sf001, scratch):
    records = tables.review_messages(spark, sf001)
    # A model with a probability: certain of what the keyword rule says.
    rule = models.keyword_rule_model()
    certain = SQLTransformer(statement="SELECT *, double(prediction = 0) AS negative FROM __THIS__")
    model = PipelineModel(stages=[*rule.stages, certain, VectorAssembler(inputCols=["negative"], outputCol="probability")])
    want = {(r.review_id, r.reviewText) for r in alerts.negative_reviews(records, model).collect()}
    for part in (0, 1):
        records.where(F.pmod("offset", F.lit(2)) == part).write.mode("append").parquet(f"{scratch}/topic")
        stream = tables.stream_files(spark, f"{scratch}/topic", "review_messages", 1)
        alerts.start_alerts(stream, model, f"{scratch}/alerts", f"{scratch}/checkpoint").awaitTermination()
    found = [(r.review_id, r.reviewText) for r in spark.read.parquet(f"{scratch}/alerts").collect()]
    assert want and len(found) == len(want) and set(found) == want
