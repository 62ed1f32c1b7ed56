"""Column-to-column text cleaners.

Everything here is a native Spark expression (regular expressions, ``lower``,
higher-order array functions), so it runs inside whole-stage code generation
on the executors and works the same on batch and streaming DataFrames.  The
two full cleaners also exist as SQL text, for steps that are saved with a model.

Java's ``\\s``, ``\\w`` and ``\\d`` are ASCII-only, while the cleaners are
defined over Unicode.  The character classes below spell the Unicode sets out
so that Spark and DuckDB (RE2) read them the same way.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewlens.functions.entities import decode_entities_sql
from reviewlens.functions.stopwords import corpus_stop_words

# Body of the white-space class: U+0009-U+000D, U+001C-U+001F, U+0085 and all
# Unicode separators (Zs, Zl, Zp).  Equals Python's str.isspace() set.
WS = "\\t-\\r\\x1c-\\x1f\\x85\\p{Z}"

# Patterns of the serving cleaner and its parts.
TAG_PATTERN = "<[^>\\n]*>"
URL_PATTERN = f"(?:http|www)[^{WS}]+"
DIGIT_PATTERN = "\\p{Nd}+"
PUNCT_PATTERN = f"[^\\p{{L}}\\p{{N}}_{WS}]"
# Emoji blocks removed by the serving cleaner: regional indicators, symbols and
# pictographs, emoticons, transport and map symbols.
EMOJI_PATTERN = "[\\x{1F1E0}-\\x{1F1FF}\\x{1F300}-\\x{1F64F}\\x{1F680}-\\x{1F6FF}]+"
EDGE_WS_PATTERN = f"^[{WS}]+|[{WS}]+\\z"
NON_ALNUM_RUN = "[^a-z0-9]+"
NONBLANK_PATTERN = f"[^{WS}]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_tags(c: Column | str) -> Column:
    """Delete each ``<...>`` span that closes on the same line."""
    return F.regexp_replace(_col(c), TAG_PATTERN, "")


def strip_urls(c: Column | str) -> Column:
    """Delete from ``http`` or ``www`` to the next white space, even mid-word."""
    return F.regexp_replace(_col(c), URL_PATTERN, "")


def strip_digits(c: Column | str) -> Column:
    """Delete decimal digits of every script (Unicode category Nd)."""
    return F.regexp_replace(_col(c), DIGIT_PATTERN, "")


def strip_punctuation(c: Column | str) -> Column:
    """Delete characters that are neither letters, numbers, ``_`` nor white space."""
    return F.regexp_replace(_col(c), PUNCT_PATTERN, "")


def strip_emoji(c: Column | str) -> Column:
    """Delete characters of the four emoji blocks."""
    return F.regexp_replace(_col(c), EMOJI_PATTERN, "")


def trim_white_space(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (``F.trim`` only removes spaces)."""
    return F.regexp_replace(_col(c), EDGE_WS_PATTERN, "")


def is_nonblank(c: Column | str) -> Column:
    """True when the text is not null and has a character outside white space."""
    c = _col(c)
    return c.isNotNull() & c.rlike(NONBLANK_PATTERN)


def ascii_words(c: Column | str) -> Column:
    """Lower-case, then reduce to ``a-z0-9`` words joined by single spaces.

    Null gives the empty string.
    """
    lowered = F.lower(F.coalesce(_col(c), F.lit("")))
    return F.trim(F.regexp_replace(lowered, NON_ALNUM_RUN, " "))


def drop_stop_words(c: Column | str, stop_words: Iterable[str] | None = None) -> Column:
    """Drop listed words from a space-separated text, keeping order and repeats.

    ``array_except`` would de-duplicate, so this filters the split array.
    """
    stop = list(corpus_stop_words() if stop_words is None else stop_words)
    words = F.split(_col(c), " ")
    kept = F.filter(words, lambda w: ~w.isin(stop)) if stop else words
    return F.array_join(kept, " ")


def clean_corpus_text(column: str, stop_words: Iterable[str] | None = None) -> Column:
    """Training-side cleaner of a column: decode entities, lower-case, ASCII words, drop stop words.

    Never null: a null text gives the empty string.
    """
    return F.expr(clean_corpus_sql(column, stop_words))


def clean_corpus_sql(column: str, stop_words: Iterable[str] | None = None) -> str:
    """:func:`clean_corpus_text` as SQL text."""
    # The words are ASCII letters and digits, so no other stop word can occur.
    stop = [w for w in (corpus_stop_words() if stop_words is None else stop_words) if w.isascii() and w.isalnum()]
    words = f"trim(regexp_replace(lower(coalesce({decode_entities_sql(column)}, '')), '{NON_ALNUM_RUN}', ' '))"
    if not stop:
        return words
    listed = ", ".join(f"'{w}'" for w in stop)
    return f"array_join(filter(split({words}, ' '), w -> w NOT IN ({listed})), ' ')"


def clean_message_text(c: Column | str) -> Column:
    """Serving-side cleaner: lower-case, strip tags, links, digits, punctuation, emoji, trim.

    Inner white space is kept as it is, so a deleted word can leave a double
    space.  Null or empty gives the empty string.  The emoji step cannot
    change anything after punctuation is gone, but it is kept so the cleaner
    stays step-for-step the one the scorer documents.
    """
    text = F.lower(F.coalesce(_col(c), F.lit("")))
    for step in (strip_tags, strip_urls, strip_digits, strip_punctuation, strip_emoji):
        text = step(text)
    return trim_white_space(text)


def clean_message_sql(column: str) -> str:
    """:func:`clean_message_text` of ``column`` as SQL text, for steps that are saved with a model."""
    text = f"lower(coalesce({column}, ''))"
    for pattern in (TAG_PATTERN, URL_PATTERN, DIGIT_PATTERN, PUNCT_PATTERN, EMOJI_PATTERN, EDGE_WS_PATTERN):
        text = f"regexp_replace({text}, r'{pattern}', '')"
    return text
