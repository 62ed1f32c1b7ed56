"""Token totals by source, language and tokenizer version, kept up by signed changes.

A batch of changes adds the counts of new documents and takes off those of deleted
ones; a revised document does both.  Totals are the sum of all committed batches,
so no document is counted again when others change.  Now and then ``fold`` writes the sum of
all batches so far, and totals are read from there and from later batches only.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.tokens import Encoder, read_vocabulary
from reviewlens.workspace import path_exists

KEYS = ["source", "lang", "tokenizer"]
_CHANGES = "source string, lang string, tokenizer string, documents long, tokens long"
_COMMITS = "batch string, attempt string, recorded long"
_FOLDS = "attempt string, covers array<string>, recorded long"


def count_tokens(docs: DataFrame, vocabulary: str, tokenizer: str) -> DataFrame:
    """(doc_id, source, lang, tokenizer, tokens) of each whole text; a null text has 0 tokens.

    ``vocabulary`` is the path of a rank file, ``tokenizer`` the version name to file its counts under.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        for batch in batches:
            n = [len(encoder.encode(t)) // 2 if t else 0 for t in batch.column(3).to_pylist()]
            yield pa.RecordBatch.from_arrays(batch.columns[:3] + [pa.array(n, pa.int64())],
                                             ["doc_id", "source", "lang", "tokens"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                        *[F.col(c).cast("string").alias(c) for c in ("source", "lang", "text")])
            .mapInArrow(run, "doc_id long, source string, lang string, tokens long")
            .select("doc_id", "source", "lang", F.lit(tokenizer).alias("tokenizer"), "tokens"))


def changes(inserted: DataFrame | None = None, deleted: DataFrame | None = None) -> DataFrame:
    """Signed sums of the counted documents that came and went.

    For a revised document, its old count is in ``deleted`` and its new one in ``inserted``.
    """
    sides = [df.select(*KEYS, F.lit(sign).alias("documents"), (F.col("tokens") * sign).alias("tokens"))
             for df, sign in ((inserted, 1), (deleted, -1)) if df is not None]
    both = sides[0] if len(sides) == 1 else sides[0].unionByName(sides[1])
    return both.groupBy(*KEYS).agg(F.sum("documents").cast("long").alias("documents"), F.sum("tokens").alias("tokens"))


def commit(store: str, batch: str, signed: DataFrame) -> bool:
    """Adds a batch of ``changes`` to the store; False if a batch of that name is there already.

    An attempt writes to a folder of its own and counts from the moment its commit record
    exists.  Should two attempts at one batch both get that far, the first record counts.
    """
    spark = signed.sparkSession
    if committed(spark, store).where(F.col("batch") == batch).count():
        return False
    attempt = _write(store, signed)
    _record(spark, f"{store}/commits", (batch, attempt), _COMMITS)
    return True


def _write(store: str, signed: DataFrame) -> str:
    attempt = uuid.uuid4().hex
    signed.coalesce(1).write.parquet(f"{store}/changes/attempt={attempt}")
    return attempt


def _record(spark: SparkSession, path: str, values: tuple, schema: str) -> None:
    """Adds one row with the time it is written."""
    spark.createDataFrame([(*values, time.time_ns())], schema).coalesce(1).write.mode("append").parquet(path)


def committed(spark: SparkSession, store: str) -> DataFrame:
    """(batch, attempt): the attempt that counts for each batch."""
    if not path_exists(spark, f"{store}/commits"):
        return spark.createDataFrame([], "batch string, attempt string")
    return (spark.read.schema(_COMMITS).parquet(f"{store}/commits").groupBy("batch")
            .agg(F.min_by("attempt", F.struct("recorded", "attempt")).alias("attempt")))


def _live(spark: SparkSession, store: str) -> list[str]:
    """The attempts that totals are read from: the last fold and the batches it does not cover."""
    attempts = committed(spark, store).select("attempt")
    if not path_exists(spark, f"{store}/folds"):
        return [r.attempt for r in attempts.collect()]
    last = spark.read.schema(_FOLDS).parquet(f"{store}/folds").orderBy(F.desc("recorded"), "attempt").limit(1)
    later = attempts.join(last.select(F.explode("covers").alias("attempt")), "attempt", "left_anti")
    return [r.attempt for r in later.unionByName(last.select("attempt")).collect()]


def fold(spark: SparkSession, store: str) -> int:
    """Writes the sum of all committed batches as one; returns how many files of changes it stands for.

    A fold that breaks off changes nothing, and batches committed meanwhile are read beside it.
    """
    live = _live(spark, store)
    if len(live) < 2:
        return 0
    covers = [r.attempt for r in committed(spark, store).select("attempt").collect() if r.attempt in set(live)]
    if path_exists(spark, f"{store}/folds"):
        last = spark.read.schema(_FOLDS).parquet(f"{store}/folds").orderBy(F.desc("recorded"), "attempt").first()
        covers += last.covers
    _record(spark, f"{store}/folds", (_write(store, _sum(spark, store, live)), covers), _FOLDS)
    return len(live)


def _sum(spark: SparkSession, store: str, attempts: list[str]) -> DataFrame:
    rows = spark.read.schema(_CHANGES).parquet(*[f"{store}/changes/attempt={a}" for a in attempts])
    return (rows.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
            .where("documents <> 0 or tokens <> 0"))


def totals(spark: SparkSession, store: str) -> DataFrame:
    """(source, lang, tokenizer, documents, tokens) over all committed batches; empty groups are left out."""
    live = _live(spark, store)
    return _sum(spark, store, live) if live else spark.createDataFrame([], _CHANGES)
