"""Dashboard reports over the prediction log.

Each report is a function from the log DataFrame to a small DataFrame.  All
counts are hash aggregates with a map-side partial step, so a hot class or a
burst day is combined before the shuffle; "newest N" reports are top-n
(``TakeOrderedAndProject``), never a full sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.labels import MAIN_CLASS_NAMES, day_key


def _zero_filled_counts(rows: DataFrame, key: str, always: Sequence[str], out: str = "total") -> DataFrame:
    """Counts per ``key`` value, with every value in ``always`` present (0 if absent).

    The always-present values join the aggregate as zero-weight rows, so no
    join is needed and other values keep their own rows.
    """
    spark = rows.sparkSession
    zeros = spark.createDataFrame([(v, 0) for v in always], f"{key} string, _w int")
    weighted = rows.select(F.col(key), F.lit(1).alias("_w"))
    return (weighted.unionByName(zeros).groupBy(key)
            .agg(F.sum("_w").cast("bigint").alias(out)))


def sentiment_counts(log: DataFrame) -> DataFrame:
    """Rows per stored predicted class; Positive, Neutral and Negative always listed."""
    return _zero_filled_counts(log, "predicted_sentiment", MAIN_CLASS_NAMES)


def sentiment_kpis(log: DataFrame) -> DataFrame:
    """Positive, neutral and negative counts and their sum; other classes are left out."""
    ps = F.col("predicted_sentiment")
    counts = [F.coalesce(F.sum(F.when(ps == name, 1).otherwise(0)), F.lit(0)).cast("bigint").alias(name.lower())
              for name in ("Positive", "Neutral", "Negative")]
    return (log.agg(*counts)
            .withColumn("total", F.col("positive") + F.col("neutral") + F.col("negative")))


def daily_volume(log: DataFrame, time_col: str = "created_at") -> DataFrame:
    """Rows per UTC day of ``time_col``, in day order; empty days are not filled."""
    return (log.groupBy(day_key(time_col).alias("day"))
            .agg(F.count(F.lit(1)).alias("total")).orderBy("day"))


def rating_distribution(log: DataFrame) -> DataFrame:
    """Rows per exact stored rating; missing ratings form one group, listed first."""
    return (log.groupBy("overall").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.asc_nulls_first("overall")))


def sentiment_breakdown(log: DataFrame) -> DataFrame:
    """Rows per stored predicted class, only classes that occur."""
    return log.groupBy("predicted_sentiment").agg(F.count(F.lit(1)).alias("count"))


def newest(log: DataFrame, n: int) -> DataFrame:
    """The ``n`` newest rows; equal times are broken by the greater ``doc_id``."""
    return log.orderBy(F.desc_nulls_last("created_at"), F.desc_nulls_last("doc_id")).limit(n)


def recent_reviews(log: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` newest rows as date, text and sentiment."""
    return newest(log, n).select(
        "doc_id", F.col("created_at").alias("date"), F.col("reviewText").alias("text"),
        F.col("predicted_sentiment").alias("sentiment"))


def latest_reviews(log: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` newest rows with time, text, predicted class and rating."""
    return newest(log, n).select("doc_id", "created_at", "reviewText", "predicted_sentiment", "overall")


def prediction_names(log: DataFrame) -> DataFrame:
    """Each row's predicted class code with its name; the stored name is ignored."""
    from reviewlens.functions.labels import prediction_name

    return log.select("doc_id", "predicted_label", prediction_name("predicted_label").alias("name"))


def day_keys(log: DataFrame) -> DataFrame:
    """Each row's UTC day of processing as ``YYYY-MM-DD``."""
    return log.select("doc_id", day_key("created_at").alias("day"))


def review_daily_volume(records: DataFrame) -> DataFrame:
    """Distinct reviews per UTC day of the review's own time, in day order.

    Counting distinct ids per day de-duplicates within the aggregate; copies
    share their day, so they count once.
    """
    from reviewlens.functions.labels import epoch_day_key

    days = records.select(epoch_day_key("unix_review_time").alias("day"), "review_id").distinct()
    return days.groupBy("day").agg(F.count("review_id").alias("total")).orderBy("day")
