"""The stored link-graph table: one record per title, in buckets of titles with versions.

A merge reads the buckets that its records fall into, merges them, and writes those
buckets anew under its version number; all others stay as they are. Readers take the last
complete version of each bucket. A merge that is repeated after a failure starts from the
same earlier versions and gives the same table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators.upsert import TABLE_COLUMNS, merge_graph_records
from linkrank.streaming.sources import committed_batches, write_batch
from linkrank.workspace import list_children

TABLE_SCHEMA = "title string, links array<string>, line_id bigint, loaded_at timestamp"
#: Fixed for every table: a title's bucket must not change.
BUCKETS = 64


def _bucket(title: str | Column) -> Column:
    return F.pmod(F.xxhash64(title), F.lit(BUCKETS)).cast("int")


def _last_buckets(spark: SparkSession, folder: str, before: int | None) -> dict[str, str]:
    """The newest folder of each bucket, among versions ``before`` a number."""
    newest: dict[str, str] = {}
    for version, path in sorted(committed_batches(spark, folder).items()):
        if before is None or version < before:
            newest |= {name: f"{path}/{name}" for name in list_children(spark, path) if name.startswith("bucket=")}
    return newest


def _read(spark: SparkSession, paths: list[str]) -> DataFrame:
    if not paths:
        return spark.createDataFrame([], TABLE_SCHEMA)
    return spark.read.schema(TABLE_SCHEMA).parquet(*paths).select(*TABLE_COLUMNS)


def read_graph_table(spark: SparkSession, folder: str, before: int | None = None) -> DataFrame:
    """The table as it is now (or as it was ``before`` a version); empty if there is none."""
    return _read(spark, sorted(_last_buckets(spark, folder, before).values()))


def merge_into_graph_table(records: DataFrame, folder: str, version: int | None = None) -> dict[str, str]:
    """Merge ``records`` into the table; returns the buckets written and their folders.

    ``version`` numbers the merge (default: the next one). A version that exists is left
    as it is, and nothing is written or returned.
    """
    spark = records.sparkSession
    versions = committed_batches(spark, folder)
    if version is None:
        version = max(versions, default=-1) + 1
    if version in versions:
        return {}
    # Merged among themselves first: the buckets to read depend on it, and it is read twice.
    own = merge_graph_records(None, records).persist()
    touched = {f"bucket={r[0]}" for r in own.select(_bucket("title")).distinct().collect()}
    table = _last_buckets(spark, folder, version)
    before = _read(spark, sorted(path for name, path in table.items() if name in touched))
    merged = merge_graph_records(before, own).withColumn("bucket", _bucket("title"))
    path = write_batch(merged.repartition("bucket"), folder, version, by=["bucket"])
    own.unpersist()
    return {name: f"{path}/{name}" for name in sorted(touched)}
