"""Rankings and page counts in their text forms.

A ranking file holds ``title<TAB>rank`` lines, best first, unquoted. A page count
file holds the single line ``numLines<TAB>N``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.doubles import double_text
from linkrank.functions.records import ranking_parts
from linkrank.workspace import ensure_absent, join_files, new_work_dir, remove_own_output


def read_ranking(lines: DataFrame, keys: tuple[str, ...] = ("line_id", "run")) -> DataFrame:
    """Published ranking lines as ``keys, title, rank``; malformed lines are dropped.

    The title is the text before the last tab, verbatim; the rank is the number
    after it, surrounding spaces ignored.
    """
    parts = ranking_parts("value")
    return (
        lines.select(
            *keys,
            parts["ok"].alias("_ok"),
            parts["title"].alias("title"),
            parts["rank_text"].alias("_rank_text"),
        )
        .filter("_ok")
        .select(*keys, "title", F.col("_rank_text").try_cast("double").alias("rank"))
    )


def ranking_quarantine(lines: DataFrame, keys: tuple[str, ...] = ("line_id", "run")) -> DataFrame:
    """Ranking lines that do not parse, kept aside with their keys."""
    return lines.filter(~ranking_parts("value")["ok"]).select(*keys, "value")


def ranking_line(title: str = "title", rank: str = "rank"):
    """Column ``title<TAB>rank`` with the rank in the rank-file layout."""
    return F.concat(F.col(title), F.lit("\t"), double_text(rank))


def format_ranking(ranking: DataFrame) -> DataFrame:
    """``line``: ``title<TAB>rank`` with the rank in the rank-file layout."""
    return ranking.select(ranking_line().alias("line"))


def write_ranking(
    ranking: DataFrame, path: str, order_column: str = "position", single_file: bool = True
) -> None:
    """Save a ranking as ordered text of ``title<TAB>rank`` lines.

    ``ranking`` needs ``title``, ``rank`` and an order column. Ranges of the order are
    sorted and written in parallel, one task each. With ``single_file`` (the default) the
    parts are then joined, byte by byte, into one file; otherwise they stay as they are,
    and in name order they are the ranking. Fails if ``path`` exists.
    """
    spark = ranking.sparkSession
    ensure_absent(spark, path)
    parts = new_work_dir(spark, "ranking-parts") if single_file else path
    lines = ranking.select(order_column, ranking_line().alias("line")).orderBy(order_column)
    lines.select("line").write.mode("errorifexists").text(parts)
    if single_file:
        join_files(spark, parts, path)
        remove_own_output(spark, parts)


def page_count_line(count: DataFrame) -> DataFrame:
    """``line = 'numLines<TAB>N'`` from a one-row ``n_pages`` frame."""
    return count.select(
        F.concat(F.lit("numLines\t"), F.col("n_pages").cast("string")).alias("line")
    )


def write_page_count(count: DataFrame, path: str) -> DataFrame:
    """Save the page count as the single text line ``numLines<TAB>N``."""
    spark = count.sparkSession
    ensure_absent(spark, path)
    page_count_line(count).coalesce(1).write.mode("errorifexists").text(path)
    return spark.read.text(path).withColumnRenamed("value", "line")
