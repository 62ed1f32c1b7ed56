"""The corpus operators applied to a folder of tables.

Each job takes ``(spark, base)``, reads its table in full from ``base`` and returns a
DataFrame.  ``base`` holds ``documents`` (doc_id, text, lang, source), ``benchmark``
(item_id, text), ``labels`` (doc_id, quality, toxic) and ``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm import (divergence, embeddings, language, leaks, licenses, mixing, pieces, quality, shards, simhash,
                            substrings, token_totals)
from reviewlens.tables import table_path
from reviewlens.workspace import fresh_dir

TOKENIZER = "byte_bpe_50k"
PIECES = "piece_bpe_32k.model"


def read(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Table ``name`` of the folder ``base``."""
    return spark.read.parquet(table_path(base, name))


def vocabulary_path(name: str = TOKENIZER) -> str:
    """The rank file of a tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], f"{name}.tiktoken")


def good_documents(spark: SparkSession, base: str) -> DataFrame:
    """(doc_id, good): labelled documents; good ones are of quality and not toxic."""
    return read(spark, base, "labels").select(
        "doc_id", ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).alias("good"))


def document_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read(spark, base, "documents")).withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, learned from four fifths of them; the others are held out."""
    docs = read(spark, base, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    models = language.train(docs.where(~held_out))
    return language.predict(docs, models).select(
        "doc_id", F.coalesce(held_out, F.lit(True)).alias("held_out"), "lang_pred", "score", "rejected")


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """How much of every document repeats an earlier one, and a digest of the rest."""
    found = substrings.repeated_passages(read(spark, base, "documents"))
    removed = F.aggregate("repeats", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return found.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept_text", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """The documents that hold a benchmark item, and which."""
    return leaks.find_leaks(read(spark, base, "documents"), read(spark, base, "benchmark"))


def document_token_totals(spark: SparkSession, base: str) -> DataFrame:
    """Tokens by source, language and tokenizer, after all documents came in as one batch."""
    store = fresh_dir(spark, "token-totals")
    counted = token_totals.count_tokens(read(spark, base, "documents"), vocabulary_path(), TOKENIZER)
    token_totals.commit(store, "documents", token_totals.changes(inserted=counted))
    return token_totals.totals(spark, store)


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality of every document, and whether to keep it."""
    found = quality.classify(read(spark, base, "documents"), good_documents(spark, base))
    return found.select("doc.doc_id", "evidence", "site", "quality", "keep")


def training_shards(spark: SparkSession, base: str) -> DataFrame:
    """Writes all documents as shuffled training shards; returns where each sequence is."""
    path = fresh_dir(spark, "shards")
    index = shards.write_shards(read(spark, base, "documents"), path, vocabulary_path())
    return index.withColumn("path", F.concat(F.lit(f"{path}/shard="), "shard"))


def document_licenses(spark: SparkSession, base: str) -> DataFrame:
    """The licences that every document names."""
    return licenses.scan_licenses(read(spark, base, "documents"))


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words of every document the mix of sources takes."""
    return mixing.mix_sources(read(spark, base, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def embedding_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Links and near-duplicate group of every vector; the first of each group is kept."""
    found = embeddings.near_duplicates(read(spark, base, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def source_divergence(spark: SparkSession, base: str) -> DataFrame:
    """How far the sources of each language lie apart, and the words that set each source apart."""
    return divergence.source_divergence(read(spark, base, "documents"))


def document_pieces(spark: SparkSession, base: str) -> DataFrame:
    """Digests of every document's SentencePiece ids, and of the text that they give back."""
    model = pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], PIECES))
    coded = pieces.decode_ids(pieces.encode_texts(read(spark, base, "documents"), model), model)
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))
