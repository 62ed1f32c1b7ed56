"""Dashboard and history reports as table-level jobs.

Each job takes the folder holding the review tables and returns the report
as a DataFrame.  The ``*_SQL`` constants state the same results in plain SQL
over tables registered under their names; the test suite runs them in
DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens import tables
from reviewlens.operators import dashboard, history as hist, metrics


def sentiment_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows per stored predicted class; Positive, Neutral and Negative always listed."""
    return dashboard.sentiment_counts(tables.sentiment_log(spark, base))


SENTIMENT_COUNTS_SQL = """
WITH c AS (SELECT predicted_sentiment, COUNT(*) AS total FROM sentiment_log GROUP BY predicted_sentiment),
k AS (SELECT * FROM (VALUES ('Positive'), ('Neutral'), ('Negative')) t(predicted_sentiment))
SELECT COALESCE(c.predicted_sentiment, k.predicted_sentiment) AS predicted_sentiment,
       CAST(COALESCE(c.total, 0) AS BIGINT) AS total
FROM c FULL OUTER JOIN k ON c.predicted_sentiment = k.predicted_sentiment
"""


def sentiment_kpis(spark: SparkSession, base: str) -> DataFrame:
    """Positive, neutral and negative predictions and their sum."""
    return dashboard.sentiment_kpis(tables.sentiment_log(spark, base))


SENTIMENT_KPIS_SQL = """
SELECT CAST(COUNT(*) FILTER (WHERE predicted_sentiment = 'Positive') AS BIGINT) AS positive,
       CAST(COUNT(*) FILTER (WHERE predicted_sentiment = 'Neutral') AS BIGINT) AS neutral,
       CAST(COUNT(*) FILTER (WHERE predicted_sentiment = 'Negative') AS BIGINT) AS negative,
       CAST(COUNT(*) FILTER (WHERE predicted_sentiment IN ('Positive', 'Neutral', 'Negative')) AS BIGINT) AS total
FROM sentiment_log
"""


def daily_volume(spark: SparkSession, base: str) -> DataFrame:
    """Rows per UTC day of processing time, in day order."""
    return dashboard.daily_volume(tables.sentiment_log(spark, base))


DAILY_VOLUME_SQL = """
SELECT strftime(timezone('UTC', created_at), '%Y-%m-%d') AS day, CAST(COUNT(*) AS BIGINT) AS total
FROM sentiment_log GROUP BY 1 ORDER BY 1
"""


def rating_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Rows per exact stored rating, missing ratings first."""
    return dashboard.rating_distribution(tables.sentiment_log(spark, base))


RATING_DISTRIBUTION_SQL = """
SELECT overall, CAST(COUNT(*) AS BIGINT) AS count FROM sentiment_log GROUP BY overall ORDER BY overall NULLS FIRST
"""


def sentiment_breakdown(spark: SparkSession, base: str) -> DataFrame:
    """Rows per stored predicted class that occurs."""
    return dashboard.sentiment_breakdown(tables.sentiment_log(spark, base))


SENTIMENT_BREAKDOWN_SQL = """
SELECT predicted_sentiment, CAST(COUNT(*) AS BIGINT) AS count FROM sentiment_log GROUP BY predicted_sentiment
"""


def recent_reviews(spark: SparkSession, base: str) -> DataFrame:
    """The five newest log rows as date, text and sentiment."""
    return dashboard.recent_reviews(tables.sentiment_log(spark, base), 5)


RECENT_REVIEWS_SQL = """
SELECT doc_id, created_at AS date, reviewText AS text, predicted_sentiment AS sentiment
FROM sentiment_log ORDER BY created_at DESC, doc_id DESC LIMIT 5
"""


def latest_reviews(spark: SparkSession, base: str) -> DataFrame:
    """The ten newest log rows with time, text, class and rating."""
    return dashboard.latest_reviews(tables.sentiment_log(spark, base), 10)


LATEST_REVIEWS_SQL = """
SELECT doc_id, created_at, reviewText, predicted_sentiment, overall
FROM sentiment_log ORDER BY created_at DESC, doc_id DESC LIMIT 10
"""


def prediction_name(spark: SparkSession, base: str) -> DataFrame:
    """Each log row's predicted class code and its name."""
    return dashboard.prediction_names(tables.sentiment_log(spark, base))


PREDICTION_NAME_SQL = """
SELECT doc_id, predicted_label,
       CASE predicted_label WHEN 0 THEN 'Negative' WHEN 1 THEN 'Neutral' WHEN 2 THEN 'Positive'
            ELSE 'Unknown' END AS name
FROM sentiment_log
"""


def day_key(spark: SparkSession, base: str) -> DataFrame:
    """Each log row's UTC day of processing."""
    return dashboard.day_keys(tables.sentiment_log(spark, base))


DAY_KEY_SQL = """
SELECT doc_id, strftime(timezone('UTC', created_at), '%Y-%m-%d') AS day FROM sentiment_log
"""


def confusion_counts(spark: SparkSession, base: str) -> DataFrame:
    """Logged predictions per (true label, predicted label)."""
    return metrics.confusion_counts(tables.sentiment_log(spark, base))


CONFUSION_COUNTS_SQL = """
SELECT label, predicted_label, CAST(COUNT(*) AS BIGINT) AS count
FROM sentiment_log WHERE label IS NOT NULL GROUP BY label, predicted_label
"""


def weighted_f1(spark: SparkSession, base: str) -> DataFrame:
    """Support-weighted F1 of the logged predictions."""
    return metrics.weighted_f1(tables.sentiment_log(spark, base))


_PER_CLASS_SQL = """
WITH r AS (SELECT label, predicted_label FROM sentiment_log WHERE label IS NOT NULL),
s AS (SELECT label AS c, COUNT(*) AS support,
             COUNT(*) FILTER (WHERE predicted_label = label) AS tp FROM r GROUP BY label),
p AS (SELECT predicted_label AS c, COUNT(*) AS predicted FROM r GROUP BY predicted_label)
"""

WEIGHTED_F1_SQL = _PER_CLASS_SQL + """
SELECT SUM(s.support * 2.0 * s.tp / (s.support + COALESCE(p.predicted, 0))) / SUM(s.support) AS f1
FROM s LEFT JOIN p ON s.c = p.c
"""


def accuracy(spark: SparkSession, base: str) -> DataFrame:
    """Share of logged predictions equal to the true label."""
    return metrics.accuracy(tables.sentiment_log(spark, base))


ACCURACY_SQL = """
SELECT CAST(COUNT(*) FILTER (WHERE predicted_label = label) AS DOUBLE) / NULLIF(COUNT(*), 0) AS accuracy
FROM sentiment_log WHERE label IS NOT NULL
"""


def majority_baseline(spark: SparkSession, base: str) -> DataFrame:
    """Scores of always answering the commonest true label."""
    return metrics.majority_baseline(tables.sentiment_log(spark, base))


MAJORITY_BASELINE_SQL = """
WITH c AS (SELECT label, COUNT(*) AS n FROM sentiment_log WHERE label IS NOT NULL GROUP BY label),
t AS (SELECT (SELECT label FROM c ORDER BY n DESC, label ASC LIMIT 1) AS majority_label,
             CAST(MAX(n) AS DOUBLE) / SUM(n) AS share FROM c)
SELECT CAST(majority_label AS INTEGER) AS majority_label, share, share AS accuracy,
       2.0 * share * share / (1.0 + share) AS weighted_f1
FROM t
"""


def history(spark: SparkSession, base: str) -> DataFrame:
    """The whole legacy history, newest stored date first, with defaults."""
    return hist.history(tables.legacy_predictions(spark, base))


HISTORY_SQL = """
SELECT doc_id, COALESCE(date, '') AS date, COALESCE(asin, '') AS asin, COALESCE(text, '') AS text,
       COALESCE(sentiment, '') AS sentiment, COALESCE(score, 0.0) AS score
FROM legacy_predictions ORDER BY legacy_predictions.date DESC NULLS LAST
"""


def closed_class_counts(spark: SparkSession, base: str) -> DataFrame:
    """Counts of positif, neutre and negatif exactly as spelled."""
    return hist.closed_class_counts(tables.legacy_predictions(spark, base))


CLOSED_CLASS_COUNTS_SQL = """
SELECT k.sentiment, CAST(COUNT(l.sentiment) AS BIGINT) AS total
FROM (VALUES ('positif'), ('neutre'), ('negatif')) k(sentiment)
LEFT JOIN legacy_predictions l ON l.sentiment = k.sentiment
GROUP BY k.sentiment
"""


def volume_by_date(spark: SparkSession, base: str) -> DataFrame:
    """History rows per stored date string."""
    return hist.volume_by_date(tables.legacy_predictions(spark, base))


VOLUME_BY_DATE_SQL = """
SELECT date, CAST(COUNT(*) AS BIGINT) AS total FROM legacy_predictions GROUP BY date ORDER BY date NULLS FIRST
"""


def product_scores(spark: SparkSession, base: str) -> DataFrame:
    """Mean stored score per product, highest first."""
    return hist.product_scores(tables.legacy_predictions(spark, base))


PRODUCT_SCORES_SQL = """
SELECT asin, AVG(score) AS avg_score FROM legacy_predictions GROUP BY asin ORDER BY avg_score DESC NULLS LAST
"""


def stored_sentiment_breakdown(spark: SparkSession, base: str) -> DataFrame:
    """History rows per stored sentiment value."""
    return hist.stored_sentiment_breakdown(tables.legacy_predictions(spark, base))


STORED_SENTIMENT_BREAKDOWN_SQL = """
SELECT sentiment, CAST(COUNT(*) AS BIGINT) AS count FROM legacy_predictions GROUP BY sentiment
"""


def normalize_sentiment(spark: SparkSession, base: str) -> DataFrame:
    """Each history row's class name mapped to a class code."""
    return hist.normalized_sentiments(tables.legacy_predictions(spark, base))


NORMALIZE_SENTIMENT_SQL = """
SELECT doc_id, sentiment,
       CASE WHEN lower(sentiment) IN ('positive', 'positif') THEN 2
            WHEN lower(sentiment) IN ('negative', 'négatif', 'negatif') THEN 0
            WHEN lower(sentiment) IN ('neutral', 'neutre') THEN 1 END AS label
FROM legacy_predictions
"""
