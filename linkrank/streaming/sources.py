"""Streaming intake of corpus lines and exactly-once batch outputs.

Corpus lines arrive as parquet files in a folder; each micro-batch picks up new
files. Outputs written from ``foreachBatch`` go to one folder per batch
attempt, ``batch=<id>-<attempt>``, never overwriting anything: a batch replayed
after a failure writes a second attempt with the same content, and readers keep
exactly one committed attempt per batch id.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.workspace import list_children, write_is_complete


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def line_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A streaming DataFrame over the parquet files of a corpus table.

    ``path`` is a folder of parquet files (or a single file, which is watched
    through a pattern on its folder). The schema is taken from the files.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        pattern = f"{folder}/{name[:-1]}[{name[-1]}]"
        return reader.option("basePath", folder).parquet(pattern)
    return reader.parquet(path)


def write_batch(df: DataFrame, out_dir: str, batch_id: int, by: Sequence[str] = ()) -> str:
    """Write one micro-batch's rows to a fresh attempt folder; returns the folder.

    ``by`` names columns whose values get a folder each.
    """
    path = f"{out_dir}/batch={batch_id:010d}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").partitionBy(*by).parquet(path)
    return path


def committed_batches(spark: SparkSession, out_dir: str) -> dict[int, str]:
    """Batch id to one committed attempt folder, for every committed batch."""
    found: dict[int, str] = {}
    for name in sorted(list_children(spark, out_dir)):
        if name.startswith("batch="):
            batch_id = int(name[len("batch=") :].split("-", 1)[0])
            path = f"{out_dir}/{name}"
            if batch_id not in found and write_is_complete(spark, path):
                found[batch_id] = path
    return found


def read_batches(spark: SparkSession, out_dir: str, schema: str) -> DataFrame:
    """All committed batches as one frame (a single scan), with their ``batch_id``."""
    batches = committed_batches(spark, out_dir)
    if not batches:
        return spark.createDataFrame([], schema).withColumn("batch_id", F.lit(0).cast("bigint"))
    paths = [path for _, path in sorted(batches.items())]
    batch_id = F.regexp_extract(F.col("_metadata.file_path"), r"batch=([0-9]+)-", 1)
    return spark.read.schema(schema).parquet(*paths).withColumn(
        "batch_id", batch_id.cast("bigint")
    )
