"""Feature and corpus jobs: tokens, bigrams, vocabulary, counts, TF-IDF, splits, samples.

All jobs run over the whole review dump.  The labelled corpus is built with
the corpus cleaner; serving-side token jobs start from the serving cleaner.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens import tables, workspace
from reviewlens.functions import text as text_fn
from reviewlens.operators import corpus, features, sampling
from reviewlens.sources import csv_files


def labelled_corpus(spark: SparkSession, base: str) -> DataFrame:
    """The labelled corpus of the dump (complete rows, corpus-cleaned, labelled)."""
    return corpus.prepare_labelled_corpus(tables.review_records(spark, base))


def nonempty_corpus(spark: SparkSession, base: str) -> DataFrame:
    """Labelled corpus rows with non-empty cleaned text, copies included."""
    return corpus.nonempty_clean_text(labelled_corpus(spark, base))


def prepare_labelled_corpus(spark: SparkSession, base: str) -> DataFrame:
    """Writes the labelled corpus as a headed CSV folder and returns the rows read back.

    The rows per label go to the report table ``corpus-labels``.
    """
    path = f"{workspace.fresh_dir(spark, 'corpus')}/labelled_corpus"
    csv_files.write_labelled_csv(labelled_corpus(spark, base), path)
    rows = csv_files.read_labelled_csv(spark, path)
    workspace.append_report(corpus.label_distribution(rows), "corpus-labels")
    return rows


def labelled_csv_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    """The labelled corpus after a CSV write and a read with the declared schema."""
    return prepare_labelled_corpus(spark, base)


def nonempty_clean_text(spark: SparkSession, base: str) -> DataFrame:
    """Labelled corpus rows whose cleaned text is not empty."""
    return nonempty_corpus(spark, base)


def split_dataset(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct labelled review's split: train, validation or test."""
    return sampling.split_dataset(nonempty_corpus(spark, base))


def split_sizes(spark: SparkSession, base: str) -> DataFrame:
    """Row counts of the three splits of the labelled corpus."""
    return sampling.split_sizes(nonempty_corpus(spark, base))


def training_rows(spark: SparkSession, base: str) -> DataFrame:
    """Labelled rows of the training split, copies included."""
    rows = nonempty_corpus(spark, base)
    return rows.where(sampling.split_column("review_id") == "train")


def oversample_minority(spark: SparkSession, base: str) -> DataFrame:
    """Training rows with neutral and negative rows resampled about five times."""
    rows = training_rows(spark, base).select("review_id", "review_text", "label")
    return sampling.oversample(rows, 5.0, 42)


def balanced_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Rows per label after rebalancing the training rows."""
    rows = training_rows(spark, base).select("review_id", "review_text", "label")
    return sampling.oversampled_label_counts(rows, 5.0, 42)


def sample_reviews(spark: SparkSession, base: str) -> DataFrame:
    """Fifty distinct reviews drawn by a seeded hash of the key."""
    return sampling.sample_reviews(tables.review_records(spark, base), 50, 42)


def message_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct review's serving-cleaned text and its ``tokens`` array."""
    reviews = corpus.distinct_reviews(tables.review_records(spark, base), "review_text")
    cleaned = reviews.select("review_id", text_fn.clean_message_text("review_text").alias("clean_text"))
    return features.tokenizer("clean_text", "tokens").transform(cleaned)


def tokenize(spark: SparkSession, base: str) -> DataFrame:
    """Tokens of each review's serving-cleaned text, with their positions."""
    return features.long_form(message_tokens(spark, base), "tokens", "token")


def filter_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Tokens left after Spark's English stop words, renumbered per review."""
    kept = features.stop_word_remover("tokens", "filtered").transform(message_tokens(spark, base))
    return features.long_form(kept, "filtered", "token")


def bigrams(spark: SparkSession, base: str) -> DataFrame:
    """Adjacent pairs of kept tokens per review."""
    kept = features.stop_word_remover("tokens", "filtered").transform(message_tokens(spark, base))
    pairs = features.bigram_maker("filtered", "bigrams").transform(kept)
    return features.long_form(pairs, "bigrams", "bigram")


def hashed_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Per review, token counts hashed into 1,000 buckets."""
    return features.hashed_vectors(message_tokens(spark, base))


def _corpus_bigrams(rows: DataFrame) -> DataFrame:
    return features.with_bigrams(rows.withColumnRenamed("review_text", "clean_text"))


def bigram_vocabulary(spark: SparkSession, base: str) -> DataFrame:
    """The 3,000 most frequent bigrams of the labelled corpus, copies included."""
    return features.bigram_vocabulary(_corpus_bigrams(nonempty_corpus(spark, base)))


def corpus_bigrams(spark: SparkSession, base: str) -> DataFrame:
    """Bigram arrays of the non-empty corpus rows (copies included), cleaned once and written.

    The vocabulary, the per-review counts and the document count all read
    these files, so the corpus cleaner runs once per job.
    """
    rows = nonempty_corpus(spark, base).select("review_id", "review_text", "label")
    return workspace.materialize(_corpus_bigrams(rows).select("review_id", "label", "bigrams"), "corpus-bigrams")


def _distinct_docs(rows: DataFrame) -> DataFrame:
    return rows.select("review_id", "bigrams").dropDuplicates(["review_id"])


def count_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Per distinct review, counts of the vocabulary bigrams it contains."""
    rows = corpus_bigrams(spark, base)
    return features.count_vectors(_distinct_docs(rows), features.bigram_vocabulary(rows))


def tf_idf(spark: SparkSession, base: str) -> DataFrame:
    """Count vectors weighted by inverse document frequency over the distinct reviews."""
    rows = corpus_bigrams(spark, base)
    docs = _distinct_docs(rows)
    counts = features.count_vectors(docs, features.bigram_vocabulary(rows))
    return features.tf_idf(counts, docs.count())


def index_labels(spark: SparkSession, base: str) -> DataFrame:
    """Labels of the non-empty corpus numbered by falling frequency."""
    return features.index_labels(nonempty_corpus(spark, base))

