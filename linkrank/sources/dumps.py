"""Reading dump files whose pages span many lines, and writing them one page per line.

A folder of dumps has one subfolder ``dump=<name>`` per dump with one or more text files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.workspace import ensure_absent, list_children

OPENING, CLOSING = "<page>", "</page>"
CORPUS_SCHEMA = "value string, dump string"


def _has_dumps(spark: SparkSession, path: str) -> bool:
    return any(name.startswith("dump=") for name in list_children(spark, path))


def _read(spark: SparkSession, path: str, line_end: str) -> DataFrame:
    return spark.read.schema(CORPUS_SCHEMA).text(path, lineSep=line_end)


def read_dump_pages(spark: SparkSession, path: str) -> DataFrame:
    """``dump, value``: every finished page of the dumps, its line breaks turned into spaces.

    A page runs from ``<page>`` to the next ``</page>``; one that another ``<page>`` or the
    end of its file cuts off gives no row. Files are cut at ``</page>``, so large ones are
    read by many tasks. Compressed files must not end right after a ``</page>``.
    """
    if not _has_dumps(spark, path):
        return spark.createDataFrame([], "dump string, value string")
    pieces = _read(spark, path, CLOSING).select(
        "dump",
        "value",
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_size").alias("file_size"),
        F.struct(F.col("_metadata.file_block_start").alias("start"), F.monotonically_increasing_id().alias("n")).alias("place"),
    )
    # The reader drops the mark that ends a piece, also where the file's last piece had
    # none. Such a file is shorter than its pieces with a mark each.
    length = F.sum(F.octet_length("value") + len(CLOSING))
    cut_off = (
        pieces.groupBy("file")
        .agg(length.alias("length"), F.max("file_size").alias("file_size"), F.max("place").alias("place"))
        .filter("length > file_size")
        .select("file", "place")
    )
    page = F.concat(F.lit(OPENING), F.substring_index("value", OPENING, -1), F.lit(CLOSING))
    return (
        pieces.filter(F.contains("value", F.lit(OPENING)))
        # One row per file at most; without the hint all pages would be shuffled for it.
        .join(F.broadcast(cut_off), ["file", "place"], "left_anti")
        .select("dump", F.translate(page, "\n\r", "  ").alias("value"))
    )


def write_corpus(pages: DataFrame, path: str) -> DataFrame:
    """Write ``dump, value`` rows as gzipped text, one page per line, and read them back.

    Every task writes files of its own, so reading them is spread over tasks again.
    """
    spark = pages.sparkSession
    ensure_absent(spark, path)
    pages.select("dump", "value").write.partitionBy("dump").text(path, compression="gzip")
    return _read(spark, path, "\n").select("dump", "value") if _has_dumps(spark, path) else pages.select("dump", "value")
