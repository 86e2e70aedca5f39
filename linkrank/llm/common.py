"""Helpers the corpus operators share: words, line keys, saved tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.workspace import new_work_dir

#: Blank, tab, line feed, vertical tab, form feed and carriage return.
BLANKS = " \t\n\x0b\x0c\r"
BLANK_RUN = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once per row, however often it is used.

    Without this the optimizer may inline ``value`` into a lambda of ``body`` and
    evaluate it again for every array element.
    """
    return F.transform(F.array(value), body)[0]


def text_of(text: Column | str) -> Column:
    """The text, or an empty string for null."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def words_of(text: Column | str) -> Column:
    """The words of a text: runs of anything but ASCII blanks (null: none)."""
    return F.array_remove(F.split(text_of(text), BLANK_RUN), "")


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case, everything else as it is."""
    pure_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(pure_ascii, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def saved(df: DataFrame, label: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    This cuts the lineage: later jobs read files that every executor can reach.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)
