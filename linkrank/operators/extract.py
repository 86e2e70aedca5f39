"""From raw corpus lines to page records: counting, titles, text regions and links.

Every operator here is a narrow projection or filter: no shuffle, no Python.
Inputs are DataFrames with at least ``value STRING`` (one raw line per row) and
whatever key columns the caller wants carried along (``line_id``, ``dump`` ...).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.text import (
    is_non_blank,
    last_title,
    clean_link_tokens,
    raw_link_tokens,
    text_blocks,
    title_matches,
)


def non_blank_pages(lines: DataFrame) -> DataFrame:
    """Lines holding at least one character above U+0020, values unchanged."""
    return lines.filter(is_non_blank("value"))


def count_pages(lines: DataFrame) -> DataFrame:
    """One row, ``n_pages``: the number of non-blank lines (0 for empty input)."""
    return lines.agg(F.count_if(is_non_blank("value")).cast("bigint").alias("n_pages"))


def _with_parsed(lines: DataFrame, keys: Sequence[str], **columns) -> DataFrame:
    """Project the keys plus parsed columns, then keep lines with a non-empty title.

    The parsed columns are produced by a one-element ``inline`` so that the title
    filter sits above them: pushing it below would make Spark evaluate the title
    regex twice per line.
    """
    parsed = F.inline(F.array(F.struct(*[expr.alias(name) for name, expr in columns.items()])))
    return (
        lines.select(*keys, parsed)
        .filter(F.col("title") != "")
    )


def extract_titles(lines: DataFrame, keys: Sequence[str] = ("line_id",)) -> DataFrame:
    """The last ``<title>`` content of each line; lines without a non-empty one are dropped."""
    return _with_parsed(lines, keys, title=last_title("value"))


def extract_text_blocks(lines: DataFrame, keys: Sequence[str] = ("line_id",)) -> DataFrame:
    """One row per ``<text ... </text>`` region: keys, ``pos`` (1-based) and ``block``."""
    return lines.select(
        *keys, F.posexplode(text_blocks("value")).alias("pos", "block")
    ).withColumn("pos", (F.col("pos") + 1).cast("int"))


def build_link_graph(lines: DataFrame, keys: Sequence[str] = ("line_id",)) -> DataFrame:
    """One adjacency row per titled line: keys, ``title`` and ordered ``links``.

    Dangling pages (``links = []``), repeated titles and repeated lines each keep
    their row. Narrow: no shuffle.
    """
    parsed = _with_parsed(lines, keys, title=last_title("value"), _raw=raw_link_tokens("value"))
    # A second one-element generator keeps later filters on ``links`` from
    # being pushed below it, which would clean every token list twice.
    cleaned = F.inline(F.array(F.struct(clean_link_tokens("_raw").alias("links"))))
    return parsed.select(*keys, "title", cleaned)


def extract_links(lines: DataFrame, keys: Sequence[str] = ("line_id",)) -> DataFrame:
    """One row per link token of every titled line: keys, title, ``pos`` (1-based) and ``link``."""
    graph = build_link_graph(lines, keys)
    return graph.select(
        *keys, "title", F.posexplode("links").alias("pos", "link")
    ).withColumn("pos", (F.col("pos") + 1).cast("int"))


def line_quality(lines: DataFrame, keys: Sequence[str] = ("line_id",)) -> DataFrame:
    """Classify each line as blank, untitled, empty_title, dangling or linked.

    ``n_tokens`` counts the line's link tokens (empty ones too), 0 for lines that
    yield no page. This is the validation that decides which lines become pages.
    """
    titles = title_matches("value")
    tokens = raw_link_tokens("value")
    parsed = F.inline(
        F.array(
            F.struct(
                is_non_blank("value").alias("_non_blank"),
                F.size(titles).alias("_n_titles"),
                F.try_element_at(titles, F.lit(-1)).alias("_title"),
                F.size(tokens).alias("_n_tokens"),
            )
        )
    )
    status = (
        F.when(~F.col("_non_blank"), F.lit("blank"))
        .when(F.col("_n_titles") <= 0, F.lit("untitled"))
        .when(F.col("_title") == "", F.lit("empty_title"))
        .when(F.col("_n_tokens") == 0, F.lit("dangling"))
        .otherwise(F.lit("linked"))
    )
    return lines.select(*keys, parsed).select(
        *keys,
        status.alias("status"),
        F.when(status.isin("dangling", "linked"), F.col("_n_tokens"))
        .otherwise(F.lit(0))
        .cast("int")
        .alias("n_tokens"),
    )
