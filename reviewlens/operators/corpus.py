"""Corpus preparation: row filters, the labelled training corpus and its summaries."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.labels import rating_label, rating_sentiment
from reviewlens.functions.text import clean_corpus_text, is_nonblank
from reviewlens.operators import broadcast

KEY = "review_id"


def distinct_reviews(records: DataFrame, *columns: str) -> DataFrame:
    """One row per ``review_id`` with the given columns.

    Copies of a review are equal rows, so whole rows are compared: a hash
    aggregate, where picking a copy per key would sort all texts.
    Projecting first keeps the de-duplicating shuffle to the needed columns,
    and the partial aggregate collapses copies before they are shuffled.
    """
    return records.select(KEY, *columns).distinct()


def complete_reviews(records: DataFrame) -> DataFrame:
    """Rows that have text and a usable rating (not null, not NaN); copies stay."""
    return (records.select(KEY, "review_text", "overall")
            .where(F.col("review_text").isNotNull() & F.col("overall").isNotNull()
                   & ~F.isnan("overall")))


def nonblank_text(records: DataFrame) -> DataFrame:
    """Rows whose raw text has a character outside white space; copies stay."""
    return records.select(KEY, "review_text").where(is_nonblank("review_text"))


def require_text(records: DataFrame) -> DataFrame:
    """Rows whose text is not null; every other null stays."""
    return (records.select(KEY, "review_text", "overall", "summary")
            .where(F.col("review_text").isNotNull()))


def prepare_labelled_corpus(records: DataFrame, stop_words: Iterable[str] | None = None) -> DataFrame:
    """The labelled training corpus: complete rows, corpus-cleaned text, sentiment and label.

    One output row per complete input row, so copies stay.  Out-of-range
    ratings are kept and follow the same cuts.
    """
    return (complete_reviews(records)
            .select(KEY,
                    clean_corpus_text("review_text", stop_words).alias("review_text"),
                    "overall",
                    rating_sentiment("overall").alias("sentiment"),
                    rating_label("overall").alias("label")))


def labelled_with_raw_text(records: DataFrame, stop_words: Iterable[str] | None = None) -> DataFrame:
    """The labelled corpus with the raw text kept beside the cleaned one (as ``raw_text``).

    For recipes that clean text themselves: they train on the raw text of
    the same rows, with no join back to the dump.
    """
    return (complete_reviews(records)
            .select(KEY, F.col("review_text").alias("raw_text"),
                    clean_corpus_text("review_text", stop_words).alias("review_text"),
                    "overall",
                    rating_sentiment("overall").alias("sentiment"),
                    rating_label("overall").alias("label")))


def nonempty_clean_text(corpus: DataFrame) -> DataFrame:
    """Corpus rows whose cleaned text is neither null nor empty."""
    return corpus.where(F.col("review_text").isNotNull() & (F.col("review_text") != ""))


def label_distribution(corpus: DataFrame) -> DataFrame:
    """Rows per label, largest class first, then by label."""
    return (corpus.groupBy("label").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.desc("count"), F.asc("label")))


def preview_reviews(records: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` smallest distinct review ids with every column of the review.

    The ids are chosen first on the id column alone (a small top-n), then
    only those reviews are read back and de-duplicated.
    """
    first_ids = (records.select(KEY).where(F.col(KEY).isNotNull()).distinct()
                 .orderBy(KEY).limit(n))
    chosen = records.join(broadcast.bounded(first_ids, n), KEY, "left_semi")
    return chosen.dropDuplicates([KEY]).orderBy(KEY)
