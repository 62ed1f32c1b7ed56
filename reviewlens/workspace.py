"""Shared working folders for jobs that write intermediate or output data.

Jobs write under the folder named by ``spark.checkpoint.dir``, which on a
cluster is shared storage every executor can reach.  Each call gets a fresh
sub-folder, so concurrent runs never collide and nothing has to be deleted.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster the setting is required.  A local-mode session without it
    (a laptop or a test run) gets a fresh local folder, which is then
    registered as the session's checkpoint folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "that every executor can reach before running this job")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="reviewlens-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/reviewlens/{label}-{uuid.uuid4().hex[:12]}"


def stable_dir(spark: SparkSession, label: str) -> str:
    """A folder under the shared checkpoint root that is the same on every call."""
    return f"{checkpoint_root(spark)}/reviewlens/{label}"


def materialize(df, label: str):
    """Writes ``df`` as Parquet under a fresh shared folder and returns it read back.

    Used where a costly intermediate (such as the cleaned corpus) feeds more
    than one pass: later passes read the files instead of recomputing, and a
    lost executor costs a re-read, not a replay of the whole lineage.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, label)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders right below ``path``, in order; none if it is a file or missing."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hadoop_path) if s.isDirectory())


def path_fingerprint(spark: SparkSession, path: str) -> str:
    """Size and last modification time of ``path`` (a file or a folder), for cache keys."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return "missing"
    size = fs.getContentSummary(hadoop_path).getLength()
    modified = fs.getFileStatus(hadoop_path).getModificationTime()
    return f"{size}-{modified}"


def publish(spark: SparkSession, name: str, path: str) -> None:
    """Makes ``path`` the current version of ``name``; readers of an earlier version keep theirs."""
    append_report(spark.createDataFrame([(path,)], "path string"), name)


def published(spark: SparkSession, name: str) -> str | None:
    """Path of the version of ``name`` published last, if any."""
    folder = stable_dir(spark, name)
    if not path_exists(spark, folder):
        return None
    latest = spark.read.parquet(folder).orderBy(F.desc("written_at")).first()
    return latest and latest["path"]


def append_report(rows: DataFrame, name: str) -> None:
    """Adds a job's small report, with the time, to the table ``name`` under the checkpoint root."""
    rows.coalesce(1).withColumn("written_at", F.current_timestamp()).write.mode("append").parquet(
        stable_dir(rows.sparkSession, name))
