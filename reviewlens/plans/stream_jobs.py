"""Streaming jobs run to completion over the tables in a folder.

Each job streams its table (each Parquet file is new input), drains it with
an ``availableNow`` trigger and returns the final output read back from
storage.  Output and checkpoints go to a fresh folder under the shared
checkpoint root.  In production the same ``start_*`` functions run with a
Kafka source and a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens import tables, workspace
from reviewlens.functions.labels import MAIN_CLASS_NAMES, day_key
from reviewlens.plans import model_jobs, models
from reviewlens.streaming import alerts, scoring, snapshots

DRAIN = {"availableNow": True}


def run_scoring(spark: SparkSession, records: DataFrame, model) -> tuple[str, str]:
    """Drains a stream of topic records through the scorer; returns (log path, dead-letter path)."""
    work = workspace.fresh_dir(spark, "scoring")
    log_path, rejects_path = f"{work}/prediction_log", f"{work}/dead_letters"
    query = scoring.start_scoring(records, model, log_path, rejects_path, f"{work}/checkpoint", DRAIN)
    query.awaitTermination()
    return log_path, rejects_path


def score_review_stream(spark: SparkSession, base: str) -> DataFrame:
    """The prediction log after scoring the topic stream with the trained model."""
    model = model_jobs.load_model(spark, base)
    log_path, _ = run_scoring(spark, tables.stream_table(spark, base, "review_messages"), model)
    return scoring.read_log(spark, log_path)


def stream_rejects(spark: SparkSession, base: str) -> DataFrame:
    """The dead-letter output of the scoring stream (keyword rule as the classifier)."""
    records = tables.stream_table(spark, base, "review_messages")
    _, rejects_path = run_scoring(spark, records, models.keyword_rule_model())
    return scoring.read_rejects(spark, rejects_path)


def negative_review_alerts(spark: SparkSession, base: str, threshold: float = alerts.THRESHOLD) -> DataFrame:
    """One alert for each strongly negative review on the topic, however often it was sent."""
    work = workspace.fresh_dir(spark, "alerts")
    alerts.start_alerts(tables.stream_table(spark, base, "review_messages"), model_jobs.load_model(spark, base),
                        f"{work}/alerts", f"{work}/checkpoint", threshold, DRAIN).awaitTermination()
    return spark.read.schema(alerts.ALERTS).parquet(f"{work}/alerts")


def refresh_live_latest(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """The ten newest log rows, kept current while the log streams in."""
    work = workspace.fresh_dir(spark, "latest")
    query = snapshots.start_latest(tables.stream_table(spark, base, "sentiment_log"), f"{work}/snapshots",
                                   f"{work}/checkpoint", n, DRAIN)
    query.awaitTermination()
    snap = snapshots.latest_snapshot(spark, f"{work}/snapshots")
    if snap is None:
        return spark.createDataFrame([], "doc_id string, created_at timestamp, reviewText string, "
                                         "predicted_sentiment string, overall double")
    return snap.select(*snapshots.LATEST_COLUMNS)


def _counts(spark: SparkSession, base: str, key, key_name: str, always=(), finish=None) -> DataFrame:
    work = workspace.fresh_dir(spark, f"counts-{key_name}")
    query = snapshots.start_counts(tables.stream_table(spark, base, "sentiment_log"), key, key_name,
                                   f"{work}/snapshots", f"{work}/checkpoint", always, DRAIN, finish)
    query.awaitTermination()
    snap = snapshots.latest_snapshot(spark, f"{work}/snapshots")
    if snap is None:
        return spark.createDataFrame([(v, 0) for v in always], f"{key_name} string, total bigint")
    return snap


def stream_dashboard_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per-class totals of the log, kept current while it streams in."""
    return _counts(spark, base, F.col("predicted_sentiment"), "predicted_sentiment", MAIN_CLASS_NAMES)


def stream_daily_volume(spark: SparkSession, base: str) -> DataFrame:
    """Per-day totals of the log, kept current while it streams in."""
    return _counts(spark, base, day_key("created_at"), "day", finish=lambda t: t.orderBy("day"))


def refresh_report_summary(spark: SparkSession, base: str) -> DataFrame:
    """The log's rows per day, class and rating, kept current while it streams in."""
    work = workspace.fresh_dir(spark, "summary")
    snapshots.start_summary(tables.stream_table(spark, base, "sentiment_log"), f"{work}/snapshots",
                            f"{work}/checkpoint", DRAIN).awaitTermination()
    snap = snapshots.latest_snapshot(spark, f"{work}/snapshots")
    return spark.createDataFrame([], snapshots.SUMMARY) if snap is None else snap


# The drained streams equal their batch reports over the whole table.
STREAM_DASHBOARD_COUNTS_SQL = """
WITH c AS (SELECT predicted_sentiment, COUNT(*) AS total FROM sentiment_log GROUP BY predicted_sentiment),
k AS (SELECT * FROM (VALUES ('Positive'), ('Neutral'), ('Negative')) t(predicted_sentiment))
SELECT COALESCE(c.predicted_sentiment, k.predicted_sentiment) AS predicted_sentiment,
       CAST(COALESCE(c.total, 0) AS BIGINT) AS total
FROM c FULL OUTER JOIN k ON c.predicted_sentiment = k.predicted_sentiment
"""

STREAM_DAILY_VOLUME_SQL = """
SELECT strftime(timezone('UTC', created_at), '%Y-%m-%d') AS day, CAST(COUNT(*) AS BIGINT) AS total
FROM sentiment_log GROUP BY 1 ORDER BY 1
"""

REFRESH_LIVE_LATEST_SQL = """
SELECT doc_id, created_at, reviewText, predicted_sentiment, overall
FROM sentiment_log ORDER BY created_at DESC, doc_id DESC LIMIT 10
"""

REFRESH_REPORT_SUMMARY_SQL = """
SELECT CAST(timezone('UTC', created_at) AS DATE) AS day, predicted_sentiment, overall, CAST(COUNT(*) AS BIGINT) AS total
FROM sentiment_log GROUP BY 1, 2, 3
"""
