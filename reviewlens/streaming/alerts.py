"""Alerts on strongly negative reviews as they arrive on the topic, one for each review text."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reviewlens.operators import messages

ALERTS = "review_id bigint, reviewText string, asin string, overall double, ts timestamp, negative_probability double"
THRESHOLD = 0.9


def negative_reviews(records: DataFrame, model: PipelineModel, threshold: float = THRESHOLD) -> DataFrame:
    """Accepted topic records whose probability of the negative class is at least ``threshold``, one per review and text.

    On a stream, Spark keeps the pairs alerted so far as state.  Only alerts get there, but they stay
    for good, since a repeat may come at any time; a long-lived stream should use the RocksDB state store.
    """
    rows = messages.accepted(messages.with_payload(records)).select("review_id", "reviewText", "asin", "overall", "ts")
    scored = model.transform(rows.withColumn("review_text", F.col("reviewText")))
    scored = scored.withColumn("negative_probability", vector_to_array("probability")[0])
    return (scored.where(F.col("negative_probability") >= threshold)
            .select("review_id", "reviewText", "asin", "overall", "ts", "negative_probability")
            .dropDuplicates(["review_id", "reviewText"]))


def start_alerts(records: DataFrame, model: PipelineModel, path: str, checkpoint: str, threshold: float = THRESHOLD,
                 trigger: dict | None = None) -> StreamingQuery:
    """Appends alerts to Parquet files in ``path``; each comes with the micro-batch that brings its record.

    The file sink and the checkpoint together write every alert exactly once, restarts included.
    """
    return (negative_reviews(records, model, threshold).writeStream.outputMode("append").format("parquet")
            .option("path", path).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())
