"""Jobs over the prediction log as a whole: one history with the older collection, a check against the topic, re-scoring."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens import tables, workspace
from reviewlens.functions.labels import day_key, normalize_sentiment, prediction_name
from reviewlens.functions.text import clean_message_text
from reviewlens.plans import model_jobs
from reviewlens.plans.message_jobs import accepted_messages

_TIME = r"(?:T(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?"
_ISO_DATE = rf"\A([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}){_TIME}\z"
_SLASH_DATE = r"\A([0-9]{2})/([0-9]{2})/([0-9]{4})\z"


def stored_day(date: Column) -> Column:
    """The day of a stored date string: ISO with or without a time, or day/month/year; else null."""
    iso = F.when(date.rlike(_ISO_DATE), F.substring(date, 1, 10)).when(
        date.rlike(_SLASH_DATE), F.regexp_replace(date, _SLASH_DATE, "$3-$2-$1"))
    return F.when(~iso.startswith("0000"), iso.try_cast("date"))


def merged_history(log: DataFrame, legacy: DataFrame) -> DataFrame:
    """Every document of both collections in one typed shape; nothing is dropped or de-duplicated."""
    label = F.when(F.col("predicted_label").isin(0, 1, 2), F.col("predicted_label"))
    rows = log.select(F.lit("log").alias("source"), "doc_id", day_key("created_at").cast("date").alias("day"),
                      F.lit(None).cast("string").alias("asin"), F.col("reviewText").alias("text"), label.alias("label"),
                      F.col("overall").alias("score"))
    rows = rows.unionByName(legacy.select(
        F.lit("legacy").alias("source"), "doc_id", stored_day(F.col("date")).alias("day"), "asin", "text",
        normalize_sentiment("sentiment").alias("label"), "score"))
    name = F.when(F.col("label") == 0, "Negative").when(F.col("label") == 1, "Neutral").when(
        F.col("label") == 2, "Positive").otherwise("Unknown")
    return rows.select("source", "doc_id", "day", "asin", "text", "label", name.alias("sentiment"), "score")


def merge_prediction_history(spark: SparkSession, base: str) -> DataFrame:
    """Writes the merged history by day and returns it read back.

    Beside it lie ``trend`` (rows per day and class) and ``unreadable`` (older documents whose date says no day).
    """
    work = workspace.fresh_dir(spark, "merged-history")
    legacy = tables.legacy_predictions(spark, base)
    rows = merged_history(tables.sentiment_log(spark, base), legacy)
    # Rows of a day come together, and adaptive execution splits a day that is too large.
    rows.hint("rebalance", "day").write.partitionBy("day").parquet(f"{work}/history")
    saved = spark.read.schema(rows.schema).parquet(f"{work}/history").select(*rows.columns)
    saved.groupBy("day", "sentiment").agg(F.count("*").alias("total")).write.parquet(f"{work}/trend")
    (legacy.where((F.col("date") != "") & stored_day(F.col("date")).isNull()).select("doc_id", "date")
     .write.parquet(f"{work}/unreadable"))
    return saved


def reconcile_prediction_log(spark: SparkSession, base: str) -> DataFrame:
    """Review texts that the topic's accepted records and the prediction log hold in different numbers."""
    sides = [rows.select("reviewText", F.lit(a).alias("accepted"), F.lit(b).alias("logged")) for rows, a, b in (
        (accepted_messages(spark, base), 1, 0), (tables.sentiment_log(spark, base), 0, 1))]
    return (sides[0].unionByName(sides[1]).groupBy("reviewText")
            .agg(F.sum("accepted").alias("accepted"), F.sum("logged").alias("logged")).where("accepted <> logged"))


def rescored_log(log: DataFrame, model: PipelineModel) -> DataFrame:
    """``log`` cleaned and classified again; ``previous_label`` keeps the stored class.  A null text counts as empty."""
    rows = model.transform(log.withColumn("review_text", F.coalesce("reviewText", F.lit(""))))
    code = F.col("prediction").cast("int")
    return rows.select("doc_id", "reviewText", clean_message_text("reviewText").alias("cleanedReview"), code.alias("predicted_label"),
                       prediction_name(code).alias("predicted_sentiment"), "summary", "overall", "label", "created_at",
                       F.col("predicted_label").alias("previous_label"))


def rescore_prediction_log(spark: SparkSession, base: str) -> DataFrame:
    """Scores the whole log with the current model and publishes the corrected log, partitioned by UTC day.

    Readers find it with ``workspace.published(spark, "rescored-log")`` once it is complete.  Rows per
    previous and new class go to the report table ``rescored-labels``.
    """
    rows = rescored_log(tables.sentiment_log(spark, base), model_jobs.load_model(spark, base))
    path = workspace.fresh_dir(spark, "rescored-log")
    (rows.withColumn("day", day_key("created_at")).hint("rebalance", "day").write.partitionBy("day").parquet(path))
    workspace.publish(spark, "rescored-log", path)
    saved = spark.read.schema(rows.schema).parquet(path).select(*rows.columns)
    workspace.append_report(saved.groupBy("previous_label", "predicted_label").agg(F.count("*").alias("total")), "rescored-labels")
    return saved


def with_products(log: DataFrame, reviews: DataFrame) -> DataFrame:
    """``log`` with ``products``, the number of products whose reviews have the row's text, and ``asin`` if it is one.

    Reviews are first reduced to one row per text, so no log row is doubled, however common its text.
    """
    sources = (reviews.where("review_text is not null").select("review_text", "asin").distinct().groupBy("review_text")
               .agg(F.count("asin").alias("products"), F.min("asin").alias("asin")))
    found = log.join(sources, log["reviewText"] == sources["review_text"], "left")
    products = F.coalesce("products", F.lit(0)).cast("bigint")
    return found.select(*[log[c] for c in log.columns], F.when(products == 1, sources["asin"]).alias("asin"), products.alias("products"))


def restore_log_products(spark: SparkSession, base: str) -> DataFrame:
    """Writes the log with the product of every row and publishes it as ``log-with-products``.

    How many rows found no product, one or several goes to the report table ``restored-products``.
    """
    rows = with_products(tables.sentiment_log(spark, base), tables.review_records(spark, base))
    path = workspace.fresh_dir(spark, "log-with-products")
    rows.write.parquet(path)
    workspace.publish(spark, "log-with-products", path)
    saved = spark.read.schema(rows.schema).parquet(path)
    found = F.when(F.col("products") == 0, "none").when(F.col("products") == 1, "one").otherwise("several")
    workspace.append_report(saved.groupBy(found.alias("found")).agg(F.count("*").alias("total")), "restored-products")
    return saved.select("doc_id", "created_at", "asin", "reviewText", "predicted_sentiment", "overall", "products")


RESTORE_LOG_PRODUCTS_SQL = """
WITH sources AS (
    SELECT review_text, COUNT(DISTINCT asin) AS products, MIN(asin) AS asin FROM review_records
    WHERE review_text IS NOT NULL GROUP BY review_text)
SELECT doc_id, created_at, CASE WHEN products = 1 THEN asin END AS asin, reviewText, predicted_sentiment, overall,
       CAST(COALESCE(products, 0) AS BIGINT) AS products
FROM sentiment_log LEFT JOIN sources ON reviewText = review_text
"""
