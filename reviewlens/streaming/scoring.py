"""The scoring stream: topic records in, prediction log and dead letters out.

Each micro-batch is parsed once (payload validation is the one Python step),
persisted, and split: accepted records are cleaned and classified by the
fitted model and appended to the prediction log, partitioned by UTC day;
rejected records go to the dead-letter folder with their reason and raw
value.  Nothing is lost or repeated across restarts:

* progress lives in the query's checkpoint, so a restart resumes after the
  last committed batch;
* each batch writes only its own ``batch=<id>`` partitions with dynamic
  partition overwrite, so replaying a batch after a failure rewrites exactly
  what it wrote before.  ``created_at`` is the micro-batch timestamp, which
  Spark records in the offset log and reuses on replay;
* a failing write raises, failing the batch, which is replayed on restart.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reviewlens.functions.labels import day_key
from reviewlens.operators import messages
from reviewlens.streaming import compaction
from reviewlens.tables import SENTIMENT_LOG
from reviewlens.workspace import folders

LOG_COLUMNS = ("partition", "offset", "review_id", "asin", "reviewText", "cleanedReview", "predicted_label",
               "predicted_sentiment", "summary", "overall", "label", "created_at")
REJECT_COLUMNS = ("partition", "offset", "reject_reason", "value")


def _write_batch(df: DataFrame, path: str, batch_id: int, partitions: tuple[str, ...]) -> None:
    (df.withColumn("batch", F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partitions, "batch").parquet(path))


def document_id(partition: Column, offset: Column) -> Column:
    """A stable 24-hex document id for a topic record, from its partition and offset.

    Replays of a record get the same id, and the dashboard reports use it
    to break ties between rows of one micro-batch.
    """
    return F.substring(F.md5(F.concat_ws(":", partition.cast("string"), offset.cast("string"))), 1, 24)


def score_batch(parsed: DataFrame, model: PipelineModel) -> tuple[DataFrame, DataFrame]:
    """Splits one parsed batch into scored log rows and dead-letter rows."""
    accepted = messages.accepted(parsed, "created_at")
    scored = model.transform(accepted.withColumn("review_text", F.col("reviewText")))
    log = messages.prediction_record(scored, "prediction", "created_at")
    log = log.withColumn("doc_id", document_id(F.col("partition"), F.col("offset")))
    return log.withColumn("day", day_key("created_at")), messages.rejected(parsed)


def start_scoring(records: DataFrame, model: PipelineModel, log_path: str, rejects_path: str,
                  checkpoint: str, trigger: dict | None = None, name: str | None = None,
                  time_col: str | None = None) -> StreamingQuery:
    """Starts the scoring stream over a streaming DataFrame of topic records.

    ``records`` needs ``partition``, ``offset``, ``ts`` and ``value``.
    ``trigger`` is passed to ``DataStreamWriter.trigger`` (default
    ``availableNow``: drain what is there and stop).  ``created_at`` is the
    processing time unless ``time_col`` names a column to stamp instead
    (for example ``ts``, the record time, which makes the log reproducible).
    """
    stamp = F.col(time_col) if time_col else F.current_timestamp()
    parsed = messages.with_payload(records).withColumn("created_at", stamp)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            log, rejects = score_batch(batch, model)
            _write_batch(log, log_path, batch_id, ("day",))
            _write_batch(rejects, rejects_path, batch_id, ())
        finally:
            batch.unpersist()

    writer = (parsed.writeStream.foreachBatch(handle)
              .option("checkpointLocation", checkpoint)
              .trigger(**(trigger or {"availableNow": True})))
    if name:
        writer = writer.queryName(name)
    return writer.start()


LOG_SCHEMA = (
    "partition int, offset bigint, review_id bigint, asin string, reviewText string, cleanedReview string, "
    "predicted_label int, predicted_sentiment string, summary string, overall double, label int, "
    "created_at timestamp")
REJECT_SCHEMA = "partition int, offset bigint, reject_reason string, value string"


def read_log(spark, log_path: str) -> DataFrame:
    """The prediction log written by the scoring stream (empty if nothing was accepted yet).

    Written to ``sentiment_log.parquet`` in a folder of tables, the log also serves all dashboard reports.
    """
    if not compaction.is_log(spark, log_path):
        return spark.createDataFrame([], LOG_SCHEMA)
    return compaction.read_log(spark, log_path).select(*LOG_COLUMNS)


SENTIMENT_LOG_COLUMNS = ("doc_id", "reviewText", "cleanedReview", "predicted_label", "predicted_sentiment",
                         "summary", "overall", "label", "created_at")


def read_log_documents(spark, log_path: str) -> DataFrame:
    """The prediction log shaped like the ``sentiment_log`` table, for the dashboard reports."""
    if not compaction.is_log(spark, log_path):
        return spark.createDataFrame([], SENTIMENT_LOG)
    return compaction.read_log(spark, log_path).select(*SENTIMENT_LOG_COLUMNS)


def read_rejects(spark, rejects_path: str) -> DataFrame:
    """The dead-letter records written by the scoring stream (empty if none were rejected)."""
    if not folders(spark, rejects_path):
        return spark.createDataFrame([], REJECT_SCHEMA)
    return spark.read.parquet(rejects_path).select(*REJECT_COLUMNS)
