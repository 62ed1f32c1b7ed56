"""The review topic: publishing messages and reading them as a stream.

With a broker, messages go to and come from Kafka (the ``spark-sql-kafka``
package must be on the classpath).  Offline, a folder stands in for the
topic: publishing writes one text line per message, and the stream reads
Parquet files of topic records (partition, offset, ts, topic, value) as
they arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.tables import REVIEW_MESSAGES


def publish(messages: DataFrame, topic: str | None = None, servers: str | None = None,
            folder: str | None = None) -> None:
    """Publishes each row's ``value`` as one keyless message.

    The batch write returns only after every task has flushed its messages.
    """
    values = messages.select(F.col("value").cast("string").alias("value"))
    if servers:
        (values.write.format("kafka").option("kafka.bootstrap.servers", servers)
         .option("topic", topic).save())
    elif folder:
        values.write.mode("overwrite").text(folder)
    else:
        raise ValueError("give Kafka servers and a topic, or a folder")


def kafka_records(spark: SparkSession, servers: str, topic: str, starting: str = "earliest") -> DataFrame:
    """A stream of topic records from Kafka, shaped like the review_messages table."""
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic).option("startingOffsets", starting).load())
    return raw.select(F.col("partition").cast("int"), F.col("offset").cast("long"),
                      F.col("timestamp").alias("ts"), F.col("topic"),
                      F.col("value").cast("string").alias("value"))


def folder_records(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """A stream of topic records from Parquet files landing in ``folder``."""
    reader = spark.readStream.schema(REVIEW_MESSAGES)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)
