"""Reports over the legacy history collection (date, asin, text, sentiment, score)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.labels import CLOSED_CLASS_NAMES, normalize_sentiment

HISTORY_COLUMNS = ("date", "asin", "text", "sentiment", "score")


# Defaults of the history page and its CSV export: empty strings and a zero score.
HISTORY_DEFAULTS = {"date": "", "asin": "", "text": "", "sentiment": "", "score": 0.0}
# Defaults of the older offline history view: unknown date, no product, an
# ellipsis for the text, neutral sentiment and a zero score.
OFFLINE_HISTORY_DEFAULTS = {"date": "inconnu", "asin": "N/A", "text": "...", "sentiment": "neutre", "score": 0.0}


def fill_history_defaults(defaults: dict | None = None) -> list:
    """The five history columns with a default for each missing value.

    Non-null values, empty strings and NaN are kept as stored.
    """
    defaults = HISTORY_DEFAULTS if defaults is None else defaults
    return [F.coalesce(F.col(c), F.lit(defaults[c])).alias(c) for c in HISTORY_COLUMNS]


def history(rows: DataFrame, defaults: dict | None = None) -> DataFrame:
    """Every row, newest stored date string first (null dates last), with defaults.

    ``doc_id`` breaks ties; the order among equal dates is free, and the
    extra key lets the range partitioner split a date shared by many rows.
    """
    return (rows.orderBy(F.desc_nulls_last("date"), F.asc("doc_id"))
            .select("doc_id", *fill_history_defaults(defaults)))


def closed_class_counts(rows: DataFrame) -> DataFrame:
    """Counts of the three French class names exactly as spelled, 0 if absent.

    Every other value is dropped, so the filter runs before the aggregate.
    """
    spark = rows.sparkSession
    zeros = spark.createDataFrame([(v, 0) for v in CLOSED_CLASS_NAMES], "sentiment string, _w int")
    hits = (rows.where(F.col("sentiment").isin(list(CLOSED_CLASS_NAMES)))
            .select("sentiment", F.lit(1).alias("_w")))
    return hits.unionByName(zeros).groupBy("sentiment").agg(F.sum("_w").cast("bigint").alias("total"))


def volume_by_date(rows: DataFrame) -> DataFrame:
    """Rows per stored date string, not parsed or truncated, ascending with null first."""
    return (rows.groupBy("date").agg(F.count(F.lit(1)).alias("total"))
            .orderBy(F.asc_nulls_first("date")))


def product_scores(rows: DataFrame) -> DataFrame:
    """Mean non-null score per product, highest first; a NaN score makes the mean NaN."""
    return (rows.groupBy("asin").agg(F.avg("score").alias("avg_score"))
            .orderBy(F.desc_nulls_last("avg_score")))


def stored_sentiment_breakdown(rows: DataFrame) -> DataFrame:
    """Rows per stored sentiment value, compared exactly; only values that occur."""
    return rows.groupBy("sentiment").agg(F.count(F.lit(1)).alias("count"))


def normalized_sentiments(rows: DataFrame) -> DataFrame:
    """Each row's stored class name mapped to a class code (null when unrecognised)."""
    return rows.select("doc_id", "sentiment", normalize_sentiment("sentiment").alias("label"))
