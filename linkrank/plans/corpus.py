"""Corpus intake jobs over the wiki line table: counting, extraction, validation.

Each function takes a Spark session and the folder holding the tables
(``wiki_lines.parquet``, ``pages.parquet`` ...) and returns a lazy DataFrame.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators import extract
from linkrank.operators.graph import drop_dangling as drop_dangling_records
from linkrank.sources.corpus import read_pages as select_dumps
from linkrank.workspace import new_work_dir, set_aside
from linkrank.sources.corpus import read_table, read_wiki_lines


def corpus_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Graph records of the corpus: ``line_id, title, links``."""
    return extract.build_link_graph(read_wiki_lines(spark, tables_dir))


def read_pages(spark: SparkSession, tables_dir: str, dumps: Iterable[str] | None = None) -> DataFrame:
    """Corpus lines of the chosen dumps (all by default): ``line_id, dump, value``."""
    return select_dumps(read_wiki_lines(spark, tables_dir), dumps)


def non_blank_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that are not blank: ``line_id, value``."""
    return extract.non_blank_pages(read_wiki_lines(spark, tables_dir)).select("line_id", "value")


def count_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``n_pages``: the number of non-blank corpus lines."""
    return extract.count_pages(read_wiki_lines(spark, tables_dir))


def extract_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``line_id, title``: each line's last title, lines without a non-empty one dropped."""
    return extract.extract_titles(read_wiki_lines(spark, tables_dir))


def page_html_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``page_id, title``: the title rule applied to raw web pages."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", F.col("html").alias("value"))
    return extract.extract_titles(pages, keys=("page_id",))


def extract_text_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``line_id, pos, block``: every text region of every line."""
    return extract.extract_text_blocks(read_wiki_lines(spark, tables_dir))


def extract_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``line_id, title, pos, link``: every link token of every page."""
    return extract.extract_links(read_wiki_lines(spark, tables_dir))


def build_link_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``line_id, title, links``: one adjacency row per titled line."""
    return corpus_graph(spark, tables_dir)


def drop_dangling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Graph records that have at least one link element."""
    return drop_dangling_records(corpus_graph(spark, tables_dir))


def line_quality(
    spark: SparkSession, tables_dir: str, rejects_dir: str | None = None
) -> DataFrame:
    """``line_id, status, n_tokens``: how each line fares in page validation.

    Lines that give no page (blank, untitled, empty title) are saved with their status
    in ``rejects_dir``, by default a new folder under the checkpoint folder.
    """
    quality = extract.line_quality(read_wiki_lines(spark, tables_dir))
    rejected = quality.filter(F.col("status").isin("blank", "untitled", "empty_title"))
    set_aside(rejected.select("line_id", "status"), rejects_dir or new_work_dir(spark, "rejected-lines"))
    return quality


def pages_per_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dump file: lines, blank, untitled, pages and link tokens."""
    quality = extract.line_quality(read_wiki_lines(spark, tables_dir), keys=("dump",))
    status = F.col("status")
    return quality.groupBy("dump").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(status == "blank").alias("blank"),
        F.count_if(status.isin("untitled", "empty_title")).alias("untitled"),
        F.count_if(status.isin("dangling", "linked")).alias("pages"),
        F.sum("n_tokens").cast("bigint").alias("link_tokens"),
    )
