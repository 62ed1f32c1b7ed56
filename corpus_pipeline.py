"""From raw documents to training shards, in stages.

Each stage takes (spark, docs, base), works on all documents that the one before it kept, and
returns them with the columns of ``documents``; the last writes the shards and returns their index.
Every result is written to shared storage and read again, so a failed run can go on from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.llm import jobs, leaks, mixing, quality, shards, simhash
from reviewlens.workspace import fresh_dir, materialize


def keep_quality(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drops documents that the quality classifier rejects."""
    return quality.classify(docs, jobs.good_documents(spark, base)).where("keep").select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return simhash.keep_first(docs, shingle_words=4, max_distance=4)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    return leaks.remove_leaks(docs, jobs.read(spark, base, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Takes each document as often as the target weights of the sources ask for."""
    return mixing.mixed_documents(docs)


def write_shards(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Writes the training shards."""
    return shards.write_shards(docs, fresh_dir(spark, "shards"), jobs.vocabulary_path())


STAGES = [
    ("quality", keep_quality),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("source_mix", mix_sources),
    ("shards", write_shards),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the ``documents`` table in the folder ``base``."""
    docs = jobs.read(spark, base, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, base), f"stage-{name}")
    return docs
