"""Jobs that move data in and out: topic replay, history export, JSON dumps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens import tables, workspace
from reviewlens.operators import corpus, history, sampling
from reviewlens.sources import csv_files, jsonl, topic


def replay_messages(corpus_rows: DataFrame, n: int = 50, seed: int = 42) -> DataFrame:
    """A seeded sample of labelled rows with text, each as the producer's JSON message.

    Keys are those of review_id, reviewText, label and overall present in
    the input, in that order; null values are left out.
    """
    wanted = [("review_id", "review_id"), ("review_text", "reviewText"), ("label", "label"),
              ("overall", "overall")]
    present = [(src, key) for src, key in wanted if src in corpus_rows.columns]
    rows = corpus_rows.where(F.col("review_text").isNotNull())
    drawn = sampling.sample_rows(rows, n, seed)
    value = F.to_json(F.struct(*[F.col(src).alias(key) for src, key in present]))
    return drawn.select("review_id", value.alias("value"))


def replay_reviews_to_topic(spark: SparkSession, base: str, servers: str | None = None,
                            topic_name: str = "reviews") -> DataFrame:
    """Publishes 50 seeded labelled reviews to the topic (or an offline folder) and returns them."""
    # Drawn before cleaning, so only the drawn rows are decoded and cleaned.
    drawn = sampling.sample_rows(corpus.complete_reviews(tables.review_records(spark, base)))
    messages = replay_messages(corpus.prepare_labelled_corpus(drawn))
    folder = None if servers else f"{workspace.fresh_dir(spark, 'topic')}/messages"
    work = workspace.fresh_dir(spark, "replay")
    messages.write.mode("overwrite").parquet(work)
    published = spark.read.parquet(work)
    topic.publish(published, topic_name, servers, folder)
    return published


def export_history_csv(spark: SparkSession, base: str) -> DataFrame:
    """Writes the history collection as a headed CSV with defaults and returns it read back."""
    rows = tables.legacy_predictions(spark, base).select(*history.fill_history_defaults())
    path = f"{workspace.fresh_dir(spark, 'export')}/history_csv"
    csv_files.write_csv(rows, path)
    return csv_files.read_history_csv(spark, path)


def infer_review_schema(spark: SparkSession, base: str) -> DataFrame:
    """Writes the review dump as JSON lines (NaN as null) and infers its schema from every line."""
    path = f"{workspace.fresh_dir(spark, 'jsonl')}/reviews"
    jsonl.write_jsonl(tables.review_records(spark, base), path, nan_as_null=True)
    return jsonl.infer_schema(spark, path)


EXPORT_HISTORY_CSV_SQL = """
SELECT COALESCE(date, '') AS date, COALESCE(asin, '') AS asin, COALESCE(text, '') AS text,
       COALESCE(sentiment, '') AS sentiment, COALESCE(score, 0.0) AS score
FROM legacy_predictions
"""
