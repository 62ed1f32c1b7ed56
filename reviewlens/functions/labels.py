"""Rating labels, class names and the keyword rule, as native column expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Class codes: 0 negative, 1 neutral, 2 positive.
NEGATIVE, NEUTRAL, POSITIVE = 0, 1, 2

# Names the scorer stores for predicted class codes.
PREDICTION_NAMES = {NEGATIVE: "Negative", NEUTRAL: "Neutral", POSITIVE: "Positive"}
UNKNOWN_NAME = "Unknown"
MAIN_CLASS_NAMES = ("Positive", "Neutral", "Negative")

# Lower-case English names used by the labelled corpus.
RATING_NAMES = {NEGATIVE: "negative", NEUTRAL: "neutral", POSITIVE: "positive"}

# Keyword rule of the dashboard's quick classifier: French keywords matched as
# plain substrings of the lower-cased text, positive keywords first.
POSITIVE_KEYWORDS = ("bon", "excellent")
NEGATIVE_KEYWORDS = ("mauvais", "nul")
KEYWORD_POSITIVE, KEYWORD_NEGATIVE, KEYWORD_NEUTRAL = "positif", "négatif", "neutre"

# Stored class names accepted by the normaliser, per class code.
NORMALIZED_NAMES = {
    POSITIVE: ("positive", "positif"),
    NEGATIVE: ("negative", "négatif", "negatif"),
    NEUTRAL: ("neutral", "neutre"),
}

# The three French names the legacy class counter lists, exactly as spelled.
CLOSED_CLASS_NAMES = ("positif", "neutre", "negatif")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def usable_rating(c: Column | str) -> Column:
    """The rating, with NaN turned into null (``NaN > 3`` is true in Spark)."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def rating_label(c: Column | str) -> Column:
    """Below 3 gives 0, exactly 3 gives 1, above 3 gives 2; null and NaN give null."""
    r = usable_rating(c)
    return (F.when(r < 3, F.lit(NEGATIVE)).when(r == 3, F.lit(NEUTRAL))
            .when(r > 3, F.lit(POSITIVE)).cast("int"))


def rating_sentiment(c: Column | str) -> Column:
    """The same cuts as :func:`rating_label`, named in lower-case English."""
    r = usable_rating(c)
    return (F.when(r < 3, RATING_NAMES[NEGATIVE]).when(r == 3, RATING_NAMES[NEUTRAL])
            .when(r > 3, RATING_NAMES[POSITIVE]))


def label_name(c: Column | str) -> Column:
    """Lower-case English name of a label code (0, 1, 2)."""
    c = _col(c)
    expr = F.when(c == NEGATIVE, RATING_NAMES[NEGATIVE])
    expr = expr.when(c == NEUTRAL, RATING_NAMES[NEUTRAL])
    return expr.when(c == POSITIVE, RATING_NAMES[POSITIVE])


def prediction_name(c: Column | str) -> Column:
    """Name a predicted class code; the code is truncated to an integer first.

    0, 1 and 2 give Negative, Neutral and Positive; anything else Unknown.
    """
    code = _col(c).try_cast("int")
    expr = F.when(code == NEGATIVE, PREDICTION_NAMES[NEGATIVE])
    expr = expr.when(code == NEUTRAL, PREDICTION_NAMES[NEUTRAL])
    expr = expr.when(code == POSITIVE, PREDICTION_NAMES[POSITIVE])
    return expr.otherwise(UNKNOWN_NAME)


def _contains_any(text: Column, words: Iterable[str]) -> Column:
    cond = F.lit(False)
    for w in words:
        cond = cond | text.contains(w)
    return cond


def keyword_sentiment(
    c: Column | str,
    positive: Iterable[str] = POSITIVE_KEYWORDS,
    negative: Iterable[str] = NEGATIVE_KEYWORDS,
) -> Column:
    """Keyword rule: a positive keyword anywhere wins, then a negative one, else neutral.

    Matching is on plain substrings of the lower-cased text; null counts as empty.
    """
    text = F.lower(F.coalesce(_col(c), F.lit("")))
    return (F.when(_contains_any(text, positive), KEYWORD_POSITIVE)
            .when(_contains_any(text, negative), KEYWORD_NEGATIVE)
            .otherwise(KEYWORD_NEUTRAL))


def keyword_label(
    c: Column | str,
    positive: Iterable[str] = POSITIVE_KEYWORDS,
    negative: Iterable[str] = NEGATIVE_KEYWORDS,
) -> Column:
    """The keyword rule as a class code: 2 positive, 0 negative, 1 neutral."""
    text = F.lower(F.coalesce(_col(c), F.lit("")))
    return (F.when(_contains_any(text, positive), F.lit(POSITIVE))
            .when(_contains_any(text, negative), F.lit(NEGATIVE))
            .otherwise(F.lit(NEUTRAL)).cast("int"))


def normalize_sentiment(c: Column | str) -> Column:
    """Map English or French class names in any case to a class code; else null.

    Spaces are not trimmed and accents are not folded.
    """
    lowered = F.lower(_col(c))
    expr = None
    for code, names in NORMALIZED_NAMES.items():
        cond = lowered.isin(list(names))
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return expr.cast("int")


def day_key(ts: Column | str) -> Column:
    """UTC calendar day of a timestamp as ``YYYY-MM-DD``, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    days = F.floor(micros / F.lit(86_400_000_000)).cast("int")
    return F.date_from_unix_date(days).cast("string")


def epoch_day_key(seconds: Column | str) -> Column:
    """UTC calendar day of a count of seconds since 1970 as ``YYYY-MM-DD``."""
    days = F.floor(_col(seconds) / F.lit(86_400)).cast("int")
    return F.date_from_unix_date(days).cast("string")
