"""Topic records: validation outcomes, decoded fields, encoding and prediction records.

These are plain DataFrame transforms, so the scoring stream and the batch
jobs share them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.labels import (
    KEYWORD_NEGATIVE,
    KEYWORD_NEUTRAL,
    KEYWORD_POSITIVE,
    MAIN_CLASS_NAMES,
    keyword_label,
    keyword_sentiment,
    prediction_name,
    rating_label,
    usable_rating,
)
from reviewlens.functions.payloads import with_parsed_payload
from reviewlens.functions.text import clean_message_text

RECORD_KEY = ("partition", "offset")
DECODED_FIELDS = ("review_id", "asin", "reviewText", "overall", "label", "summary", "unix_review_time")


def with_payload(records: DataFrame) -> DataFrame:
    """Records with a ``payload`` struct: ``reject_reason`` plus the decoded fields."""
    return with_parsed_payload(records, "value", "payload")


def classify_messages(records: DataFrame) -> DataFrame:
    """Each record's outcome: null when accepted, else the first reason it fails."""
    return with_payload(records).select(*RECORD_KEY, F.col("payload.reject_reason").alias("reject_reason"))


def decode_messages(records: DataFrame) -> DataFrame:
    """Each record's typed payload fields; absent or mistyped fields are null."""
    return with_payload(records).select(*RECORD_KEY, *[F.col(f"payload.{f}").alias(f) for f in DECODED_FIELDS])


def rejected(parsed: DataFrame) -> DataFrame:
    """Dead-letter rows of parsed records: key, reason and the raw value."""
    return (parsed.where(F.col("payload.reject_reason").isNotNull())
            .select(*RECORD_KEY, F.col("payload.reject_reason").alias("reject_reason"), "value"))


def accepted(parsed: DataFrame, *extra: str) -> DataFrame:
    """Accepted parsed records, flattened to key, record time, ``extra`` columns and decoded fields."""
    return (parsed.where(F.col("payload.reject_reason").isNull())
            .select(*RECORD_KEY, "ts", *extra, *[F.col(f"payload.{f}").alias(f) for f in DECODED_FIELDS]))


def prediction_record(scored: DataFrame, prediction: str = "prediction", time_col: str = "created_at") -> DataFrame:
    """The stored prediction-log record of accepted, scored records.

    ``reviewText`` is the raw text, ``cleanedReview`` the serving-cleaned text,
    ``predicted_label`` the class code and ``predicted_sentiment`` its name.
    """
    code = F.col(prediction).try_cast("int")
    return scored.select(
        *RECORD_KEY, "review_id", "asin", "reviewText",
        clean_message_text("reviewText").alias("cleanedReview"),
        code.alias("predicted_label"),
        prediction_name(code).alias("predicted_sentiment"),
        "summary", "overall", "label",
        F.col(time_col).cast("timestamp").alias("created_at"))


def keyword_scored(accepted_rows: DataFrame) -> DataFrame:
    """Accepted records classified by the keyword rule on the raw text."""
    return accepted_rows.withColumn("prediction", keyword_label("reviewText"))


def keyword_sentiment_counts(accepted_rows: DataFrame) -> DataFrame:
    """Accepted records per keyword-rule class, the three classes always listed."""
    spark = accepted_rows.sparkSession
    name = (F.when(F.col("kw") == KEYWORD_POSITIVE, "Positive")
            .when(F.col("kw") == KEYWORD_NEGATIVE, "Negative")
            .when(F.col("kw") == KEYWORD_NEUTRAL, "Neutral"))
    zeros = spark.createDataFrame([(v, 0) for v in MAIN_CLASS_NAMES], "predicted_sentiment string, _w int")
    rows = (accepted_rows.select(keyword_sentiment("reviewText").alias("kw"))
            .select(name.alias("predicted_sentiment"), F.lit(1).alias("_w")))
    return (rows.unionByName(zeros).groupBy("predicted_sentiment")
            .agg(F.sum("_w").cast("bigint").alias("total")))


def encode_messages(reviews: DataFrame) -> DataFrame:
    """The producer's JSON payload per review: review_id, asin, reviewText, overall, label.

    Null fields, and a NaN rating, are left out of the object.
    """
    obj = F.struct(
        F.col("review_id"), F.col("asin"), F.col("review_text").alias("reviewText"),
        usable_rating("overall").alias("overall"), rating_label("overall").alias("label"))
    return reviews.select("review_id", F.to_json(obj).alias("value"))


SPARSE_FIELDS = ("reviewText", "cleanedReview", "predicted_label", "predicted_sentiment",
                 "summary", "overall", "label", "created_at")


def sparse_documents(log: DataFrame) -> DataFrame:
    """Each log row as the stored JSON document; null fields are left out.

    ``created_at`` is written as an ISO-8601 UTC instant with microseconds.  A rating that is no finite number is
    written as the bare literal ``NaN``, ``Infinity`` or ``-Infinity``, as topic payloads have it.
    """
    options = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'", "timeZone": "UTC"}
    bare = F.col("overall").cast("string").isin("NaN", "Infinity", "-Infinity")
    fields = [F.when(~bare, F.col(f)).alias(f) if f == "overall" else F.col(f) for f in SPARSE_FIELDS]
    document = F.to_json(F.struct(*fields), options)
    # Such a rating goes in front of the other fields.
    rating = F.concat(F.lit('{"overall":'), F.col("overall").cast("string"), F.when(document == "{}", "").otherwise(","),
                      F.substring(document, 2, 2 ** 31 - 1))
    return log.select("doc_id", F.when(bare, rating).otherwise(document).alias("document"))
