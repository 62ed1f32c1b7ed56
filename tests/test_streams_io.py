"""Streams equal the batch result, survive restarts; files round-trip."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from reviewlens import tables
from reviewlens.operators import dashboard, messages
from reviewlens.plans import models
from reviewlens.sources import csv_files, jsonl
from reviewlens.streaming import scoring, snapshots


def _split_into_files(df, folder, parts):
    """Adds ``df`` to ``folder`` as ``parts`` new Parquet files, as a stream source sees arrivals."""
    df.repartition(parts).write.mode("append").parquet(folder)
    return folder


def _batch_scored(spark, base):
    records = tables.review_messages(spark, base)
    accepted = messages.accepted(messages.with_payload(records))
    scored = messages.prediction_record(messages.keyword_scored(accepted), "prediction", "ts")
    return scored.drop("created_at")


def test_scoring_stream_equals_batch_and_restart_adds_nothing(spark, sf001, scratch):
    source = f"{scratch}/topic"
    records = tables.review_messages(spark, sf001)
    first, second = records.where("partition % 2 = 0"), records.where("partition % 2 = 1")
    _split_into_files(first, source, 2)
    log, rejects, ckpt = f"{scratch}/log", f"{scratch}/dead", f"{scratch}/ckpt"
    model = models.keyword_rule_model()

    def run():
        stream = spark.readStream.schema(tables.REVIEW_MESSAGES).option("maxFilesPerTrigger", 1).parquet(source)
        scoring.start_scoring(stream, model, log, rejects, ckpt, {"availableNow": True}).awaitTermination()

    run()
    _split_into_files(second, source, 3)
    run()
    run()
    got_log = scoring.read_log(spark, log)
    got_rejects = scoring.read_rejects(spark, rejects)
    assert got_log.count() + got_rejects.count() == records.count()
    expected = _batch_scored(spark, sf001)
    assert got_log.drop("created_at").exceptAll(expected).count() == 0
    assert expected.exceptAll(got_log.drop("created_at")).count() == 0
    reasons = messages.classify_messages(records).where("reject_reason is not null")
    assert got_rejects.select("partition", "offset", "reject_reason").exceptAll(reasons).count() == 0
    assert reasons.exceptAll(got_rejects.select("partition", "offset", "reject_reason")).count() == 0
    days = {r[0] for r in spark.read.parquet(log).select("day").distinct().collect()}
    assert days and all(len(str(d)) == 10 for d in days)
    # The stored log feeds the dashboard reports directly.
    documents = scoring.read_log_documents(spark, log)
    assert documents.select("doc_id").distinct().count() == got_log.count()
    counts = {r["predicted_sentiment"]: r["total"] for r in dashboard.sentiment_counts(documents).collect()}
    assert sum(counts.values()) == got_log.count() and {"Positive", "Neutral", "Negative"} <= set(counts)


def test_scoring_can_stamp_the_record_time(spark, sf0001, scratch):
    source = _split_into_files(tables.review_messages(spark, sf0001), f"{scratch}/topic", 2)
    stream = spark.readStream.schema(tables.REVIEW_MESSAGES).parquet(source)
    scoring.start_scoring(stream, models.keyword_rule_model(), f"{scratch}/log", f"{scratch}/dead",
                          f"{scratch}/ckpt", {"availableNow": True}, time_col="ts").awaitTermination()
    got = scoring.read_log(spark, f"{scratch}/log")
    expected = _batch_scored(spark, sf0001)
    with_time = messages.prediction_record(
        messages.keyword_scored(messages.accepted(messages.with_payload(tables.review_messages(spark, sf0001)))),
        "prediction", "ts")
    assert got.exceptAll(with_time).count() == 0 and with_time.exceptAll(got).count() == 0
    assert expected.count() == got.count()


def test_latest_snapshot_equals_batch_top_n(spark, sf001, scratch):
    log = tables.sentiment_log(spark, sf001)
    source = _split_into_files(log, f"{scratch}/log", 4)
    stream = spark.readStream.schema(tables.SENTIMENT_LOG).option("maxFilesPerTrigger", 1).parquet(source)
    snapshots.start_latest(stream, f"{scratch}/snap", f"{scratch}/ckpt", 10, {"availableNow": True}).awaitTermination()
    got = [tuple(r) for r in snapshots.latest_snapshot(spark, f"{scratch}/snap")
           .select(*snapshots.LATEST_COLUMNS).orderBy(F.desc("created_at"), F.desc("doc_id")).collect()]
    expected = [tuple(r) for r in dashboard.latest_reviews(log, 10).collect()]
    assert got == expected


def test_running_counts_equal_batch(spark, sf001, scratch):
    log = tables.sentiment_log(spark, sf001)
    source = _split_into_files(log, f"{scratch}/log", 3)
    stream = spark.readStream.schema(tables.SENTIMENT_LOG).option("maxFilesPerTrigger", 1).parquet(source)
    snapshots.start_counts(stream, F.col("predicted_sentiment"), "predicted_sentiment", f"{scratch}/snap",
                           f"{scratch}/ckpt", ("Positive", "Neutral", "Negative"),
                           {"availableNow": True}).awaitTermination()
    got = sorted(tuple(r) for r in snapshots.latest_snapshot(spark, f"{scratch}/snap").collect())
    assert got == sorted(tuple(r) for r in dashboard.sentiment_counts(log).collect())


def test_csv_round_trip_keeps_every_string(spark, scratch):
    # Made-up rows with the characters CSV tends to lose.
    rows = [("", "a", " edge ", "x,y", 1.0), ("2025-10-01", 'q"uote', "line\nbreak", "cr\rhere", float("nan")),
            ("d", "", '"', "#hash", 0.0), ("  ", "\\N-like", "tab\there", "", 5.0)]
    df = spark.createDataFrame(rows, csv_files.HISTORY_SCHEMA)
    back = csv_files.read_history_csv(spark, csv_files.write_csv(df, f"{scratch}/h"))
    def key(r):
        return tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r)
    assert sorted(map(key, df.collect())) == sorted(map(key, back.collect()))
    header = open([os.path.join(f"{scratch}/h", f) for f in os.listdir(f"{scratch}/h") if f.endswith(".csv")][0]).readline()
    assert header.strip() == "date,asin,text,sentiment,score"


def test_jsonl_load_sets_bad_lines_aside(spark, sf0001, scratch):
    folder = f"{scratch}/dump"
    records = tables.review_records(spark, sf0001)
    jsonl.write_jsonl(records.repartition(3), folder)
    # Made-up malformed lines.
    bad = ['{"review_id": 1, "review_text": "cut', "plain text", '[{"review_id": 2}]', "[1, 2]", "7", ""]
    with open(os.path.join(folder, "extra.txt"), "w") as fh:
        fh.write("\n".join(bad) + "\n")
    loaded = jsonl.load_jsonl(spark, folder)
    assert loaded.rows.exceptAll(records).count() == 0 and records.exceptAll(loaded.rows).count() == 0
    assert loaded.rejected.count() == len(bad)
    assert loaded.rejected.where(F.col("file").endswith("extra.txt")).count() == len(bad)
    strict = jsonl.load_jsonl(spark, folder, mode="FAILFAST")
    with pytest.raises(Exception):
        strict.rows.collect()


def test_schema_inference_reads_all_lines(spark, scratch):
    folder = f"{scratch}/infer"
    os.makedirs(folder)
    with open(os.path.join(folder, "a.json"), "w") as fh:
        fh.write('{"a": 1, "b": null, "c": [1, 2], "d": "x"}\n{"a": 2, "b": null, "c": [1.5], "d": 3}\n')
    got = {r["column_name"]: r["data_type"] for r in jsonl.infer_schema(spark, folder).collect()}
    assert got == {"a": "bigint", "b": "string", "c": "array<double>", "d": "string"}


def test_failed_batch_is_replayed_without_loss_or_repeats(spark, sf0001, scratch):
    source = _split_into_files(tables.review_messages(spark, sf0001), f"{scratch}/topic", 2)
    log, rejects, ckpt = f"{scratch}/log", f"{scratch}/dead", f"{scratch}/ckpt"
    # A plain file where the dead-letter folder should be makes the first batch's write fail.
    with open(rejects, "w") as fh:
        fh.write("in the way")

    def run():
        stream = spark.readStream.schema(tables.REVIEW_MESSAGES).option("maxFilesPerTrigger", 1).parquet(source)
        scoring.start_scoring(stream, models.keyword_rule_model(), log, rejects, ckpt,
                              {"availableNow": True}).awaitTermination()

    with pytest.raises(Exception):
        run()
    os.remove(rejects)
    run()
    records = tables.review_messages(spark, sf0001)
    got_log = scoring.read_log(spark, log)
    assert got_log.count() + scoring.read_rejects(spark, rejects).count() == records.count()
    expected = _batch_scored(spark, sf0001)
    assert got_log.drop("created_at").exceptAll(expected).count() == 0
    assert expected.exceptAll(got_log.drop("created_at")).count() == 0


def test_replay_publishes_one_line_per_message(spark, sf001, scratch):
    import json

    from reviewlens.plans import feature_jobs, io_jobs
    from reviewlens.sources import topic

    messages_df = io_jobs.replay_messages(feature_jobs.labelled_corpus(spark, sf001), 50, 42)
    topic.publish(messages_df, folder=f"{scratch}/topic")
    lines = [r["value"] for r in spark.read.text(f"{scratch}/topic").collect()]
    assert sorted(lines) == sorted(r["value"] for r in messages_df.collect())
    assert len(lines) == 50
    for line in lines:
        doc = json.loads(line)
        assert list(doc)[:2] == ["review_id", "reviewText"]
        assert set(doc) <= {"review_id", "reviewText", "label", "overall"}
    again = sorted(r["review_id"] for r in io_jobs.replay_messages(
        feature_jobs.labelled_corpus(spark, sf001).repartition(5), 50, 42).collect())
    assert again == sorted(r["review_id"] for r in messages_df.collect())


def test_summary_follows_new_rows_only(spark, sf001, scratch):
    rows = tables.sentiment_log(spark, sf001)
    for part in range(3):
        rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(3)) == part).repartition(2).write.mode("append").parquet(f"{scratch}/log")
        for _ in range(2):  # the second refresh finds nothing new
            stream = tables.stream_files(spark, f"{scratch}/log", "sentiment_log", 1)
            snapshots.start_summary(stream, f"{scratch}/summary", f"{scratch}/checkpoint").awaitTermination()
            found = snapshots.latest_snapshot(spark, f"{scratch}/summary")
            fresh = snapshots.summarize(spark.read.parquet(f"{scratch}/log"))
            assert found.exceptAll(fresh).isEmpty() and fresh.exceptAll(found).isEmpty()
    assert found.agg(F.sum("total")).first()[0] == rows.count()
