"""Graph jobs over the corpus: seeding, the first round's messages, graph reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators import analysis, extract
from linkrank.operators import graph as ops
from linkrank.operators.order import top_k
from linkrank.sources.corpus import read_wiki_lines
from linkrank.workspace import reliable_checkpoint


def seeded_state(lines: DataFrame, keys: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Graph records of ``lines`` with the starting rank ``1/N``: keys, title, links, rank.

    N, the number of non-blank lines, is computed once by a scalar subquery.
    """
    graph = extract.build_link_graph(lines, keys)
    return ops.seed_ranks(graph, extract.count_pages(lines).scalar())


def _lines_and_graph(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    lines = read_wiki_lines(spark, tables_dir)
    return lines, extract.build_link_graph(lines)


def _kept(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.collapse_duplicate_titles(_lines_and_graph(spark, tables_dir)[1])


def seed_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``line_id, title, links, rank``: every graph record at rank 1/N."""
    return seeded_state(read_wiki_lines(spark, tables_dir))


def out_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``line_id, title, out_degree`` for every graph record."""
    return ops.out_degrees(_lines_and_graph(spark, tables_dir)[1])


def distribute_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``line_id, pos, src, dst, share``: the first round's messages."""
    return ops.distribute_rank(seed_ranks(spark, tables_dir), keys=("line_id",))


def sum_inbound(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``dst, inbound``: first-round shares summed per target."""
    return ops.sum_inbound(distribute_rank(spark, tables_dir))


def collapse_duplicate_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``title, links, n_records``: one kept link list per page."""
    return _kept(spark, tables_dir)


def match_known_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``title, inbound``: first-round inbound rank of every page, 0.0 if none."""
    # Stored, so that the corpus is parsed once for the pages and their messages.
    state = reliable_checkpoint(seed_ranks(spark, tables_dir))
    inbound = ops.sum_inbound(ops.distribute_rank(state, keys=("line_id",)))
    return ops.match_known_pages(analysis.page_titles(state), inbound)


def link_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``src, pos, dst, out_degree, dst_is_page`` over the kept lists."""
    kept = _kept(spark, tables_dir)
    return ops.link_edges(kept, kept.select("title"))


def in_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``title, in_links, in_sources`` for every page of the kept graph."""
    return analysis.in_degrees(_kept(spark, tables_dir))


def in_degree_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``in_links, n_pages``: how many pages have each in-link count."""
    return analysis.in_degree_histogram(in_degrees(spark, tables_dir))


def out_degree_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``out_degree, n_records`` over all graph records."""
    return analysis.out_degree_histogram(_lines_and_graph(spark, tables_dir)[1])


def duplicate_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``title, n_records, n_lists`` for titles carried by two or more lines."""
    return analysis.duplicate_titles(_lines_and_graph(spark, tables_dir)[1])


def corpus_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row profile of the corpus and its link graph."""
    lines, graph = _lines_and_graph(spark, tables_dir)
    # Stored, so that the corpus is parsed once for all figures of the graph.
    return analysis.corpus_stats(lines, reliable_checkpoint(graph))


def reciprocal_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``page_a, page_b``: pages that link to each other in the kept graph."""
    return analysis.reciprocal_links(_kept(spark, tables_dir))


def top_link_targets(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """``position, target, occurrences, is_page``: the k most linked targets."""
    graph = _lines_and_graph(spark, tables_dir)[1]
    order = [F.col("occurrences").desc(), F.col("target").asc()]
    # Stored, because the k rows are used twice: to pick their pages, and for the result.
    best = reliable_checkpoint(top_k(analysis.link_target_counts(graph), k, order))
    titles = analysis.page_titles(graph).select(F.col("title").alias("target"))
    # Both broadcast sides hold at most k rows; the page list itself never moves.
    pages = (
        titles.join(F.broadcast(best), "target", "left_semi")
        .distinct()
        .withColumn("_page", F.lit(True))
    )
    return best.join(F.broadcast(pages), "target", "left").select(
        "position",
        "target",
        "occurrences",
        F.coalesce("_page", F.lit(False)).alias("is_page"),
    )


def red_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``target, occurrences, sources`` for link targets that match no title."""
    return analysis.red_links(_lines_and_graph(spark, tables_dir)[1])


def self_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``title, self_links``: links by which pages point to themselves."""
    return analysis.self_links(_lines_and_graph(spark, tables_dir)[1])


def dangling_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``title, n_records, inbound_links`` for titles that drop out of ranking."""
    return analysis.dangling_pages(_lines_and_graph(spark, tables_dir)[1])


def orphan_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``title, out_degree`` for pages no kept link points to."""
    return analysis.orphan_pages(_kept(spark, tables_dir))
