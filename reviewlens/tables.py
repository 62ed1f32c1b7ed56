"""Declared schemas of the review tables and their readers.

Schemas are declared as DDL strings, never inferred: inference costs a full pass over the
data and can change type between runs.  Readers take the folder that holds
one Parquet dataset per table, so a caller can point them at any storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reviewlens.streaming import compaction

REVIEW_RECORDS = (
    "review_id bigint, reviewer_id string, reviewer_name string, asin string, "
    "helpful array<bigint>, review_text string, overall double, summary string, "
    "unix_review_time bigint, review_date string"
)

REVIEW_MESSAGES = (
    "partition int, offset bigint, ts timestamp, topic string, value string"
)

SENTIMENT_LOG = (
    "doc_id string, reviewText string, cleanedReview string, predicted_label int, "
    "predicted_sentiment string, summary string, overall double, label int, "
    "created_at timestamp"
)

LEGACY_PREDICTIONS = (
    "doc_id string, date string, asin string, text string, sentiment string, score double"
)

LABELLED_CORPUS = (
    "review_id bigint, review_text string, overall double, sentiment string, label int"
)

SCHEMAS = {
    "review_records": REVIEW_RECORDS,
    "review_messages": REVIEW_MESSAGES,
    "sentiment_log": SENTIMENT_LOG,
    "legacy_predictions": LEGACY_PREDICTIONS,
}


def table_path(base: str, name: str) -> str:
    """Path of table ``name`` (one Parquet dataset) inside the folder ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one review table from ``base`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def review_records(spark: SparkSession, base: str) -> DataFrame:
    """The raw review dump."""
    return read_table(spark, base, "review_records")


def review_messages(spark: SparkSession, base: str) -> DataFrame:
    """Records of the review topic: partition, offset, producer time, topic and JSON value."""
    return read_table(spark, base, "review_messages")


def sentiment_log(spark: SparkSession, base: str) -> DataFrame:
    """The prediction log the dashboards read.

    This may be the log folder of the scoring stream itself; days that were compacted then come from their few files.
    """
    path = table_path(base, "sentiment_log")
    if compaction.is_log(spark, path):
        return compaction.read_log(spark, path).select(*StructType.fromDDL(SENTIMENT_LOG).names)
    return read_table(spark, base, "sentiment_log")


def legacy_predictions(spark: SparkSession, base: str) -> DataFrame:
    """The older history collection (date, asin, text, sentiment, score)."""
    return read_table(spark, base, "legacy_predictions")


def stream_files(spark: SparkSession, folder: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder of Parquet files of table ``name`` as a file stream.

    Each new file is new input.  ``files_per_trigger`` bounds a micro-batch.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def stream_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Stream one review table from the folder that holds all of them.

    A stream's path must be a folder or a pattern; as a pattern, the path matches the
    table whether it is a single file or a folder of part files.
    """
    return stream_files(spark, f"{table_path(base, name)[:-1]}[t]", name)
