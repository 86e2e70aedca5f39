"""Shared storage the jobs use for checkpoints, saved rounds and job outputs.

On a cluster every job writes to the shared folder the session names in
``spark.checkpoint.dir`` (or the one set with ``SparkContext.setCheckpointDir``),
never to a machine-local folder. File checks go through Hadoop's FileSystem API,
so the same code works on HDFS, object stores and local disks.
"""

from __future__ import annotations

import logging
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


class MissingCheckpointDir(RuntimeError):
    """Raised when a job needs shared storage and the session names none."""


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise MissingCheckpointDir(
            "set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a shared folder"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder under the checkpoint root."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex}"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under a folder ([] if it does not exist)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return [status.getPath().getName() for status in fs.listStatus(p)]


def remove_own_output(spark: SparkSession, path: str) -> None:
    """Delete a folder this job wrote earlier in the same run (never an input)."""
    fs, p = _fs_path(spark, path)
    fs.delete(p, True)


def join_files(spark: SparkSession, parts_dir: str, path: str) -> None:
    """Join the part files of a text folder, in name order, into one file in a new folder.

    Bytes are copied as they are, one buffer at a time. The folder is complete once its
    ``_SUCCESS`` marker exists, like any folder that Spark writes.
    """
    ensure_absent(spark, path)
    fs, parts = _fs_path(spark, parts_dir)
    out_fs, target = _fs_path(spark, f"{path.rstrip('/')}/part-00000.txt")
    jvm = spark.sparkContext._jvm
    names = sorted(s.getPath().getName() for s in fs.listStatus(parts) if s.getPath().getName().startswith("part-"))
    out = out_fs.create(target, False)
    try:
        for name in names:
            part = fs.open(jvm.org.apache.hadoop.fs.Path(parts, name))
            try:
                jvm.org.apache.hadoop.io.IOUtils.copyBytes(part, out, 1 << 20, False)
            finally:
                part.close()
    finally:
        out.close()
    out_fs.create(_fs_path(spark, f"{path.rstrip('/')}/_SUCCESS")[1], False).close()


def write_is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` committed (its _SUCCESS marker exists)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def ensure_absent(spark: SparkSession, path: str) -> None:
    """Fail early, before any work, when an output path already exists."""
    if path_exists(spark, path):
        raise FileExistsError(f"output path already exists: {path}")


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` into the shared checkpoint folder and cut its lineage.

    The checkpointed frame keeps its output partitioning, so joins against
    frames partitioned the same way still avoid a shuffle.
    """
    checkpoint_root(df.sparkSession)
    # Writing a checkpoint is a second job over the same rows: keep them cached
    # for it, so the plan runs once.
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()


def set_aside(rejected: DataFrame, path: str) -> int:
    """Save rejected input rows under ``path`` for inspection; returns and logs their number."""
    ensure_absent(rejected.sparkSession, path)
    rejected.write.mode("errorifexists").parquet(path)
    number = rejected.sparkSession.read.schema(rejected.schema).parquet(path).count()
    logging.getLogger(__name__).info("%d rows set aside in %s", number, path)
    return number


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new parquet table at ``path`` and read it back.

    Unlike a checkpoint the table can be read column by column, and it stays.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
