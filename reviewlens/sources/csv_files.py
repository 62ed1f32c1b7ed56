"""Headed CSV folders that round-trip text exactly.

Spark's CSV writer trims edge spaces by default and its reader turns an
empty field into null; both are switched off so that empty strings, edge
spaces, commas, quotes and line breaks all survive a write and a read.
The files hold no null strings: no text is set aside to mark them, and an
empty field is the empty string.
Files are written in parallel by the executors, one part file per task,
each with its own header line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.tables import LABELLED_CORPUS

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "false",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "mode": "FAILFAST",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

HISTORY_SCHEMA = "date string, asin string, text string, sentiment string, score double"


def write_csv(df: DataFrame, path: str) -> str:
    """Writes ``df`` as a headed CSV folder at ``path``, replacing what is there."""
    df.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Reads a headed CSV folder with a declared schema (no inference); no string is null."""
    return spark.read.schema(schema).options(**READ_OPTIONS).csv(path).fillna("")


def write_labelled_csv(corpus: DataFrame, path: str) -> str:
    """The labelled corpus as CSV with header review_id,review_text,overall,sentiment,label."""
    return write_csv(corpus.select("review_id", "review_text", "overall", "sentiment", "label"), path)


def read_labelled_csv(spark: SparkSession, path: str) -> DataFrame:
    """Reads a labelled corpus written by :func:`write_labelled_csv`."""
    return read_csv(spark, path, LABELLED_CORPUS)


def read_history_csv(spark: SparkSession, path: str) -> DataFrame:
    """Reads a history export (date, asin, text, sentiment, score)."""
    return read_csv(spark, path, HISTORY_SCHEMA)
