"""Reading the corpus: the wiki line table and plain text dump files."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named parquet table inside a tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_wiki_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw corpus table: ``line_id, dump, loaded_at, value``, one page per row."""
    return read_table(spark, tables_dir, "wiki_lines")


def read_pages(lines: DataFrame, dumps: Iterable[str] | None = None) -> DataFrame:
    """Corpus lines of the chosen dump files: ``line_id, dump, value``.

    ``dumps=None`` keeps every dump. Names match exactly; naming a dump twice
    does not repeat rows. The filter is pushed down to the parquet scan.
    """
    selected = lines.select("line_id", "dump", "value")
    if dumps is None:
        return selected
    names = sorted(set(dumps))
    if not names:
        return selected.limit(0)
    return selected.filter(F.col("dump").isin(names))


def read_text_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Text dump files (or folders of them), one row per line: ``value``.

    A comma-separated string of paths is accepted, as well as a list.
    """
    if isinstance(paths, str):
        paths = [p for p in paths.split(",") if p]
    return spark.read.text(list(paths))
