"""Dashboard streams over the growing prediction log: live top-N and running counts.

Both keep a small, bounded result current and write it once per micro-batch
as a snapshot stamped with the batch id.  Snapshots alternate between two
slots (``slot=0`` and ``slot=1`` by batch-id parity), so storage stays at two
small snapshots however long the stream runs, and batch ``N`` never
overwrites the snapshot of batch ``N - 1`` it reads.  A replayed batch
rewrites its own slot from the same inputs, so replays leave the result
unchanged; the current result is the slot with the higher batch id.

* The live top-N keeps no Spark state: each batch merges its own top N
  (a distributed top-n) with the previous snapshot, at most 2N rows.
* Running counts are a streaming aggregation in complete mode, so Spark's
  state store holds one row per class or per day; the always-listed classes
  are added at zero when the snapshot is written.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reviewlens.functions.labels import day_key
from reviewlens.operators import dashboard


def _write_snapshot(df: DataFrame, path: str, batch_id: int) -> None:
    """Writes a (small, bounded) snapshot into the batch's slot as one file."""
    (df.withColumn("batch", F.lit(batch_id).cast("long")).coalesce(1)
     .write.mode("overwrite").parquet(f"{path}/slot={batch_id % 2}"))


def _snapshots(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def latest_snapshot(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """The snapshot with the highest batch id (below ``before`` if given), or None."""
    snaps = _snapshots(spark, path)
    if snaps is None:
        return None
    if before is not None:
        snaps = snaps.where(F.col("batch") < before)
    top = snaps.agg(F.max("batch").alias("b")).first()["b"]
    if top is None:
        return None
    # Read only the slot holding that batch: the other slot may be rewritten next.
    slot = spark.read.parquet(f"{path}/slot={top % 2}")
    return slot.where(F.col("batch") == top).drop("batch")


LATEST_COLUMNS = ("doc_id", "created_at", "reviewText", "predicted_sentiment", "overall")


def start_latest(log_stream: DataFrame, path: str, checkpoint: str, n: int = 10,
                 trigger: dict | None = None) -> StreamingQuery:
    """Keeps the ``n`` newest log rows (ties: greater ``doc_id`` first) as a snapshot per batch.

    The default trigger is a fixed three-second processing-time interval.
    """
    rows = log_stream.select(*LATEST_COLUMNS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        merged = dashboard.newest(batch, n)
        previous = latest_snapshot(spark, path, before=batch_id)
        if previous is not None:
            merged = dashboard.newest(merged.unionByName(previous.select(*LATEST_COLUMNS)), n)
        _write_snapshot(merged, path, batch_id)

    return (rows.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "3 seconds"})).start())


def start_counts(log_stream: DataFrame, key: Column, key_name: str, path: str, checkpoint: str,
                 always: Sequence[str] = (), trigger: dict | None = None,
                 finish: Callable[[DataFrame], DataFrame] | None = None,
                 state_partitions: int = 8) -> StreamingQuery:
    """Keeps row counts per ``key`` current, writing the complete table after each batch.

    Values in ``always`` are listed at zero until they occur.  The state (one
    row per key: a class or a day) lives in ``state_partitions`` partitions;
    Spark fixes that number when the query first starts and keeps it in the
    checkpoint, so it is set only around the start.
    """
    counts = log_stream.groupBy(key.alias(key_name)).agg(F.count(F.lit(1)).alias("total"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        table = batch
        if always:
            zeros = batch.sparkSession.createDataFrame([(v, 0) for v in always], f"{key_name} string, total long")
            table = batch.unionByName(zeros).groupBy(key_name).agg(F.sum("total").cast("bigint").alias("total"))
        if finish is not None:
            table = finish(table)
        _write_snapshot(table, path, batch_id)

    spark = log_stream.sparkSession
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        return (counts.writeStream.outputMode("complete").foreachBatch(handle)
                .option("checkpointLocation", checkpoint)
                .trigger(**(trigger or {"processingTime": "3 seconds"})).start())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


SUMMARY = "day date, predicted_sentiment string, overall double, total bigint"


def summarize(log: DataFrame) -> DataFrame:
    """Log rows per UTC day, stored class and rating: every dashboard count is a sum over these few rows."""
    return (log.groupBy(day_key("created_at").cast("date").alias("day"), "predicted_sentiment", "overall")
            .agg(F.count(F.lit(1)).alias("total")))


def start_summary(log_stream: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keeps :func:`summarize` of the log current; each batch adds the counts of its own rows to the last snapshot.

    A batch that is replayed starts from the snapshot before it, so no row is lost or counted twice.
    """
    keys = ["day", "predicted_sentiment", "overall"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        table = summarize(batch)
        previous = latest_snapshot(batch.sparkSession, path, before=batch_id)
        if previous is not None:
            table = table.unionByName(previous).groupBy(*keys).agg(F.sum("total").alias("total"))
        _write_snapshot(table, path, batch_id)

    return (log_stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())
