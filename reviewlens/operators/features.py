"""Text features of the model pipelines, as reusable stages and long-form tables.

The array columns come from Spark ML's JVM transformers (``Tokenizer``,
``StopWordsRemover``, ``NGram``, ``HashingTF``), so features computed here are
exactly what the fitted pipelines see.  The long-form tables (one row per
review and term) are what reports and checks read; they are built with
``posexplode`` and aggregates, and vectors are opened with ``to_json``, all on
the JVM.

The bigram vocabulary is ranked by count, then by the bigram's string, so the
cut at ``k`` never depends on partitioning (Spark's ``CountVectorizer``
breaks ties arbitrarily).  The vocabulary is at most ``k`` rows, which bounds
every broadcast of it (see :mod:`reviewlens.operators.broadcast`).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml.feature import HashingTF, NGram, StopWordsRemover, Tokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.stopwords import spark_english_stop_words
from reviewlens.operators import broadcast

VOCABULARY_SIZE = 3000
HASH_BUCKETS = 1000


def tokenizer(input_col: str = "clean_text", output_col: str = "tokens") -> Tokenizer:
    """Lower-cases and splits at each single white-space character (``\\s`` in Java)."""
    return Tokenizer(inputCol=input_col, outputCol=output_col)


def stop_word_remover(input_col: str = "tokens", output_col: str = "filtered",
                      stop_words: Iterable[str] | None = None) -> StopWordsRemover:
    """Drops stop words ignoring case; Spark's English list by default."""
    words = list(stop_words) if stop_words is not None else spark_english_stop_words()
    return StopWordsRemover(inputCol=input_col, outputCol=output_col, stopWords=words,
                            caseSensitive=False, locale="en_US")


def bigram_maker(input_col: str = "filtered", output_col: str = "bigrams") -> NGram:
    """Adjacent token pairs joined by one space; fewer than two tokens give none."""
    return NGram(n=2, inputCol=input_col, outputCol=output_col)


def hasher(input_col: str = "tokens", output_col: str = "term_counts", buckets: int = HASH_BUCKETS) -> HashingTF:
    """MurmurHash3 (x86, 32-bit, seed 42) of each term's UTF-8 bytes, modulo ``buckets``."""
    return HashingTF(inputCol=input_col, outputCol=output_col, numFeatures=buckets)


def with_bigrams(df: DataFrame, text_col: str = "clean_text",
                 stop_words: Iterable[str] | None = None) -> DataFrame:
    """Adds ``tokens``, ``filtered`` and ``bigrams`` array columns for ``text_col``."""
    df = tokenizer(text_col, "tokens").transform(df)
    df = stop_word_remover("tokens", "filtered", stop_words).transform(df)
    return bigram_maker("filtered", "bigrams").transform(df)


def long_form(df: DataFrame, array_col: str, value_name: str, key: str = "review_id") -> DataFrame:
    """One row per array element: key, 0-based position and the element."""
    return df.select(key, F.posexplode(array_col).alias("position", value_name))


def bigram_vocabulary(docs: DataFrame, k: int = VOCABULARY_SIZE, bigram_col: str = "bigrams") -> DataFrame:
    """The ``k`` most frequent bigrams with ``term_index`` 0..k-1 and their ``total``.

    Ties at equal totals are broken by the bigram's string order.  Counting is
    a partial-then-final hash aggregate; the ranking is a top-k, so only ``k``
    rows per partition ever leave a task.
    """
    totals = (docs.select(F.explode(bigram_col).alias("bigram"))
              .groupBy("bigram").agg(F.count(F.lit(1)).alias("total")))
    top = totals.orderBy(F.desc("total"), F.asc("bigram")).limit(k)
    rank = Window.orderBy(F.desc("total"), F.asc("bigram"))
    return top.select((F.row_number().over(rank) - 1).cast("int").alias("term_index"), "bigram", "total")


def count_vectors(docs: DataFrame, vocabulary: DataFrame, bigram_col: str = "bigrams",
                  key: str = "review_id", vocabulary_size: int = VOCABULARY_SIZE) -> DataFrame:
    """Per document, the count of each vocabulary bigram it contains.

    The vocabulary has at most ``vocabulary_size`` rows, so it is broadcast
    to the documents when that bound is small.
    """
    occurrences = docs.select(key, F.explode(bigram_col).alias("bigram"))
    terms = broadcast.bounded(vocabulary.select("bigram", "term_index"), vocabulary_size)
    return (occurrences.join(terms, "bigram")
            .groupBy(key, "term_index").agg(F.count(F.lit(1)).alias("count")))


def document_frequencies(counts: DataFrame) -> DataFrame:
    """Documents per term of a long-form count table (at most vocabulary-size rows)."""
    return counts.groupBy("term_index").agg(F.count(F.lit(1)).alias("df"))


def tf_idf(counts: DataFrame, n_docs: int, frequencies: DataFrame | None = None,
           vocabulary_size: int = VOCABULARY_SIZE) -> DataFrame:
    """``count * ln((N + 1) / (df + 1))`` per document and term; no normalisation.

    ``frequencies`` defaults to those of ``counts`` itself; pass training-set
    frequencies to weight other documents with a fitted IDF.
    """
    frequencies = document_frequencies(counts) if frequencies is None else frequencies
    idf = F.log((F.lit(float(n_docs)) + 1.0) / (F.col("df") + 1.0))
    return (counts.join(broadcast.bounded(frequencies, vocabulary_size), "term_index")
            .select("review_id", "term_index", (F.col("count") * idf).alias("weight")))


def hashed_vectors(token_docs: DataFrame, buckets: int = HASH_BUCKETS, tokens_col: str = "tokens",
                   key: str = "review_id") -> DataFrame:
    """Per document, token counts hashed into ``buckets`` buckets: key, bucket, count.

    Each document is hashed where it lies; no shuffle is involved.
    """
    hashed = hasher(tokens_col, "_hashed", buckets).transform(token_docs.select(key, tokens_col))
    entries = hashed.select(key, F.posexplode(vector_to_array("_hashed")).alias("bucket", "_n"))
    return entries.where("_n <> 0").select(key, "bucket", F.col("_n").cast("bigint").alias("count"))


def index_labels(rows: DataFrame, label_col: str = "label") -> DataFrame:
    """Labels numbered by falling frequency, ties by the label's decimal string.

    This is the order of ``StringIndexer(stringOrderType="frequencyDesc")``.
    The ranking window runs over one row per label, a handful of rows.
    """
    counts = (rows.where(F.col(label_col).isNotNull())
              .groupBy(F.col(label_col).alias("label")).agg(F.count(F.lit(1)).alias("count")))
    rank = Window.orderBy(F.desc("count"), F.asc(F.col("label").cast("string")))
    return counts.select(F.col("label").cast("int").alias("label"), "count",
                         (F.row_number().over(rank) - 1).cast("double").alias("label_index"))
