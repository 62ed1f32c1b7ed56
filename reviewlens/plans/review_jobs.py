"""Per-review text, label and corpus jobs over the raw review dump.

Per-review jobs first reduce the dump to one row per ``review_id`` (copies
are equal rows) on just the columns they need, then apply native column
expressions.  The ``*_SQL`` constants state the results in SQL for the test
suite's DuckDB comparison.  ``{stop_list}`` in a statement stands for the
stop list as a SQL list literal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens import tables
from reviewlens.functions import labels, text
from reviewlens.functions import entities
from reviewlens.operators import corpus, dashboard

_WS = "\\t-\\r\\x1c-\\x1f\\x85\\p{Z}"


def _distinct_text(spark: SparkSession, base: str) -> DataFrame:
    return corpus.distinct_reviews(tables.review_records(spark, base), "review_text")


def _text_job(spark: SparkSession, base: str, fn, out: str = "text") -> DataFrame:
    return _distinct_text(spark, base).select("review_id", fn("review_text").alias(out))


def strip_tags(spark: SparkSession, base: str) -> DataFrame:
    """Each review's text with markup tags removed line by line."""
    return _text_job(spark, base, text.strip_tags)


STRIP_TAGS_SQL = """
SELECT DISTINCT review_id, regexp_replace(review_text, '<[^>\\n]*>', '', 'g') AS text FROM review_records
"""


def strip_urls(spark: SparkSession, base: str) -> DataFrame:
    """Each review's text with links removed."""
    return _text_job(spark, base, text.strip_urls)


STRIP_URLS_SQL = f"""
SELECT DISTINCT review_id, regexp_replace(review_text, '(?:http|www)[^{_WS}]+', '', 'g') AS text
FROM review_records
"""


def strip_digits(spark: SparkSession, base: str) -> DataFrame:
    """Each review's text without decimal digits of any script."""
    return _text_job(spark, base, text.strip_digits)


STRIP_DIGITS_SQL = """
SELECT DISTINCT review_id, regexp_replace(review_text, '\\p{Nd}+', '', 'g') AS text FROM review_records
"""


def strip_punctuation(spark: SparkSession, base: str) -> DataFrame:
    """Each review's text without characters other than letters, numbers, _ and white space."""
    return _text_job(spark, base, text.strip_punctuation)


STRIP_PUNCTUATION_SQL = f"""
SELECT DISTINCT review_id, regexp_replace(review_text, '[^\\p{{L}}\\p{{N}}_{_WS}]', '', 'g') AS text
FROM review_records
"""

_EMOJI_SQL = "[\\x{1F1E0}-\\x{1F1FF}\\x{1F300}-\\x{1F64F}\\x{1F680}-\\x{1F6FF}]+"


def strip_emoji(spark: SparkSession, base: str) -> DataFrame:
    """Each review's text without characters of the four emoji blocks."""
    return _text_job(spark, base, text.strip_emoji)


STRIP_EMOJI_SQL = f"""
SELECT DISTINCT review_id, regexp_replace(review_text, '{_EMOJI_SQL}', '', 'g') AS text FROM review_records
"""


def clean_message_text(spark: SparkSession, base: str) -> DataFrame:
    """Each review's text through the serving cleaner."""
    return _text_job(spark, base, text.clean_message_text, "clean_text")


CLEAN_MESSAGE_TEXT_SQL = f"""
SELECT DISTINCT review_id,
  regexp_replace(
    regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
      lower(COALESCE(review_text, '')),
      '<[^>\\n]*>', '', 'g'),
      '(?:http|www)[^{_WS}]+', '', 'g'),
      '\\p{{Nd}}+', '', 'g'),
      '[^\\p{{L}}\\p{{N}}_{_WS}]', '', 'g'),
      '{_EMOJI_SQL}', '', 'g'),
    '^[{_WS}]+|[{_WS}]+\\z', '', 'g') AS clean_text
FROM review_records
"""


def ascii_words(spark: SparkSession, base: str) -> DataFrame:
    """Each review's text lower-cased and reduced to ASCII words."""
    return _text_job(spark, base, text.ascii_words)


# Full lower-casing maps U+0130 to "i" plus U+0307; DuckDB's lower() maps it to "i" alone.
_FULL_LOWER_SQL = f"lower(replace(COALESCE(review_text, ''), '{chr(0x130)}', 'i{chr(0x307)}'))"
_ASCII_SQL = f"trim(regexp_replace({_FULL_LOWER_SQL}, '[^a-z0-9]+', ' ', 'g'))"

ASCII_WORDS_SQL = f"""
SELECT DISTINCT review_id, {_ASCII_SQL} AS text FROM review_records
"""


def drop_stop_words(spark: SparkSession, base: str) -> DataFrame:
    """Each review's ASCII words without the corpus stop words."""
    return _text_job(spark, base, lambda c: text.drop_stop_words(text.ascii_words(c)))


DROP_STOP_WORDS_SQL = f"""
SELECT DISTINCT review_id,
  array_to_string(list_filter(string_split({_ASCII_SQL}, ' '), lambda w: NOT list_contains({{stop_list}}, w)), ' ')
    AS text
FROM review_records
"""


def decode_entities(spark: SparkSession, base: str) -> DataFrame:
    """Each review's text with HTML character references decoded."""
    return _text_job(spark, base, entities.decode_entities)


def clean_corpus_text(spark: SparkSession, base: str) -> DataFrame:
    """Each review's text through the training cleaner."""
    return _text_job(spark, base, text.clean_corpus_text, "clean_text")


def rating_label(spark: SparkSession, base: str) -> DataFrame:
    """Each review's three-class label from its rating."""
    reviews = corpus.distinct_reviews(tables.review_records(spark, base), "overall")
    return reviews.select("review_id", "overall", labels.rating_label("overall").alias("label"))


RATING_LABEL_SQL = """
SELECT DISTINCT review_id, overall,
  CASE WHEN isnan(overall) THEN NULL WHEN overall < 3 THEN 0 WHEN overall = 3 THEN 1 WHEN overall > 3 THEN 2 END
    AS label
FROM review_records
"""


def rating_sentiment(spark: SparkSession, base: str) -> DataFrame:
    """Each review's rating class as a lower-case English word."""
    reviews = corpus.distinct_reviews(tables.review_records(spark, base), "overall")
    return reviews.select("review_id", labels.rating_sentiment("overall").alias("sentiment"))


RATING_SENTIMENT_SQL = """
SELECT DISTINCT review_id,
  CASE WHEN isnan(overall) THEN NULL WHEN overall < 3 THEN 'negative' WHEN overall = 3 THEN 'neutral'
       WHEN overall > 3 THEN 'positive' END AS sentiment
FROM review_records
"""


def keyword_sentiment(spark: SparkSession, base: str) -> DataFrame:
    """Each review classified by the keyword rule."""
    return _text_job(spark, base, labels.keyword_sentiment, "sentiment")


KEYWORD_SENTIMENT_SQL = """
SELECT DISTINCT review_id,
  CASE WHEN contains(lower(COALESCE(review_text, '')), 'bon') OR contains(lower(COALESCE(review_text, '')), 'excellent')
         THEN 'positif'
       WHEN contains(lower(COALESCE(review_text, '')), 'mauvais') OR contains(lower(COALESCE(review_text, '')), 'nul')
         THEN 'négatif'
       ELSE 'neutre' END AS sentiment
FROM review_records
"""


def complete_reviews(spark: SparkSession, base: str) -> DataFrame:
    """Rows with text and a usable rating, copies kept."""
    return corpus.complete_reviews(tables.review_records(spark, base))


COMPLETE_REVIEWS_SQL = """
SELECT review_id, review_text, overall FROM review_records
WHERE review_text IS NOT NULL AND overall IS NOT NULL AND NOT isnan(overall)
"""


def nonblank_text(spark: SparkSession, base: str) -> DataFrame:
    """Rows whose raw text has a character outside white space."""
    return corpus.nonblank_text(tables.review_records(spark, base))


NONBLANK_TEXT_SQL = f"""
SELECT review_id, review_text FROM review_records
WHERE review_text IS NOT NULL AND regexp_matches(review_text, '[^{_WS}]')
"""


def require_text(spark: SparkSession, base: str) -> DataFrame:
    """Rows whose text is present; other nulls stay."""
    return corpus.require_text(tables.review_records(spark, base))


REQUIRE_TEXT_SQL = """
SELECT review_id, review_text, overall, summary FROM review_records WHERE review_text IS NOT NULL
"""


def preview_reviews(spark: SparkSession, base: str) -> DataFrame:
    """The five smallest distinct review ids with all their columns."""
    return corpus.preview_reviews(tables.review_records(spark, base), 5)


PREVIEW_REVIEWS_SQL = """
SELECT DISTINCT * FROM review_records
WHERE review_id IN (SELECT DISTINCT review_id FROM review_records ORDER BY review_id LIMIT 5)
ORDER BY review_id
"""


def review_daily_volume(spark: SparkSession, base: str) -> DataFrame:
    """Distinct reviews per UTC review day."""
    return dashboard.review_daily_volume(tables.review_records(spark, base))


REVIEW_DAILY_VOLUME_SQL = """
SELECT strftime(DATE '1970-01-01' + CAST(floor(unix_review_time / 86400) AS INTEGER), '%Y-%m-%d') AS day,
       CAST(COUNT(DISTINCT review_id) AS BIGINT) AS total
FROM review_records GROUP BY 1 ORDER BY 1
"""


def label_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Labelled corpus rows per label, largest first.

    The label does not depend on the cleaned text, so the count runs on the
    complete rows without cleaning them.
    """
    rows = corpus.complete_reviews(tables.review_records(spark, base))
    return corpus.label_distribution(rows.select(labels.rating_label("overall").alias("label")))


LABEL_DISTRIBUTION_SQL = """
SELECT CASE WHEN overall < 3 THEN 0 WHEN overall = 3 THEN 1 ELSE 2 END AS label, CAST(COUNT(*) AS BIGINT) AS count
FROM review_records WHERE review_text IS NOT NULL AND overall IS NOT NULL AND NOT isnan(overall)
GROUP BY 1 ORDER BY count DESC, label
"""
