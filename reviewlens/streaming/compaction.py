"""Upkeep of the prediction log: many small streaming files of a finished day become few.

The scoring stream leaves one folder per day and micro-batch (``day=<day>/batch=<id>``).  A
day is finished once the log holds a later one.  Its rows are written again to a new folder of
``_compacted`` inside the log, which plain readers of the log skip, and a single small file then makes all days
of that run current.  Readers take a compacted day from there and open only its later batches, so they see its
old files or its new ones, and finished days cost them no listing of small folders.  A run that breaks off before
that file is written changes nothing.  Covered batches stay where they are, for the owner of the log to expire.

Batch ids must grow from batch to batch, as those of one stream do.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions.labels import day_key
from reviewlens.workspace import folders, path_exists

_CURRENT = "day string, last_batch bigint, folder string, run bigint"
STORE = "_compacted"


def _compacted(spark: SparkSession, log: str) -> list:
    """The current version of each compacted day: a row per day, however many rows it has."""
    if not path_exists(spark, f"{log}/{STORE}/current"):
        return []
    days = spark.read.schema(_CURRENT).parquet(f"{log}/{STORE}/current")
    return days.groupBy("day").agg(F.max_by(F.struct("last_batch", "folder", "run"), "run").alias("v")).select("day", "v.*").collect()


def open_folders(spark: SparkSession, log: str, compacted: list) -> list[str]:
    """The folders that compacted days do not cover: whole days, and later batches of compacted days."""
    covered = {f"day={r.day}": r.last_batch for r in compacted}
    found = []
    for day in (name for name in folders(spark, log) if name.startswith("day=")):
        if day in covered:
            found += [f"{log}/{day}/{name}" for name in folders(spark, f"{log}/{day}")
                      if name.startswith("batch=") and int(name.removeprefix("batch=")) > covered[day]]
        else:
            found.append(f"{log}/{day}")
    return found


def _read(spark: SparkSession, log: str, compacted: list) -> DataFrame:
    """Rows with their ``day``, ``batch`` (null in compacted files) and ``file``."""
    def shaped(rows: DataFrame, day: Column, batch: Column) -> DataFrame:
        columns = [c for c in rows.columns if c not in ("day", "batch")]
        return rows.select(*columns, day.alias("day"), batch.cast("bigint").alias("batch"), F.col("_metadata.file_path").alias("file"))

    parts = []
    if later := open_folders(spark, log, compacted):
        rows = spark.read.option("basePath", log).parquet(*later)
        parts.append(shaped(rows, F.col("day").cast("string"), F.col("batch")))
    if compacted:
        rows = spark.read.parquet(*[f"{r.folder}/day={r.day}" for r in compacted])
        parts.append(shaped(rows, day_key("created_at"), F.lit(None)))
    return reduce(DataFrame.unionByName, parts)


def is_log(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds a log laid out by day, as the scoring stream writes it."""
    return any(name.startswith("day=") for name in folders(spark, path))


def read_log(spark: SparkSession, log: str) -> DataFrame:
    """Every row of the log with its UTC ``day``, from compacted files where there are any."""
    rows = _read(spark, log, _compacted(spark, log)).drop("batch", "file")
    return rows.withColumn("day", F.col("day").cast("date"))


def files_per_day(spark: SparkSession, log: str) -> DataFrame:
    """(day, files, last_batch): files that readers open per day, and the newest batch not compacted yet."""
    return (_read(spark, log, _compacted(spark, log)).groupBy("day")
            .agg(F.count_distinct("file").alias("files"), F.max("batch").alias("last_batch")))


def compact_log(spark: SparkSession, log: str) -> int:
    """Compacts all finished days with new batches; returns how many.

    ``_compacted/files`` tells the files of each such day before and after.  Rows without a day stay as they are.
    """
    compacted = _compacted(spark, log)
    before = files_per_day(spark, log).where("day is not null").collect()
    newest = max((r.day for r in before), default=None)
    due = [r for r in before if r.day < newest and r.last_batch is not None]
    if not due:
        return 0
    folder = f"{log}/{STORE}/run-{uuid.uuid4().hex[:12]}"
    # Batches that arrive from now on stay out of this run: they count as new until the next one.
    last = spark.createDataFrame([(r.day, r.last_batch) for r in due], "day string, last_batch bigint")
    rows = (_read(spark, log, compacted).where(F.col("day").isin([r.day for r in due]))
            .join(F.broadcast(last), "day").where("batch is null or batch <= last_batch")
            .drop("batch", "file", "last_batch"))
    # Rows of a day come together, and adaptive execution splits a day that is too large for one file.
    rows.hint("rebalance", "day").write.partitionBy("day").parquet(folder)
    run = max((r.run for r in compacted), default=0) + 1
    (spark.createDataFrame([(r.day, r.last_batch, folder, run) for r in due], _CURRENT).coalesce(1)
     .write.mode("append").parquet(f"{log}/{STORE}/current"))
    after = {r.day: r.files for r in files_per_day(spark, log).collect()}
    (spark.createDataFrame([(run, r.day, r.files, after[r.day]) for r in due], "run bigint, day string, before bigint, after bigint")
     .coalesce(1).write.mode("append").parquet(f"{log}/{STORE}/files"))
    return len(due)
