"""Namespace reports, the title-keyed graph table and bounded-memory estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators import approx, extract
from linkrank.operators.analysis import link_occurrences
from linkrank.operators.namespaces import assign_namespaces
from linkrank.operators.order import rank_order, top_k_per_group
from linkrank.plans.rank import page_ranks
from linkrank.sources.corpus import read_table, read_wiki_lines
from linkrank.sources.graph_table import merge_into_graph_table, read_graph_table
from linkrank.workspace import new_work_dir


def _ranked_with_namespaces(spark: SparkSession, tables_dir: str) -> DataFrame:
    ranks = page_ranks(spark, tables_dir)
    return assign_namespaces(ranks, read_table(spark, tables_dir, "wiki_namespaces"))


def namespace_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``ns_id, name, pages, total_rank, max_rank`` per namespace after ten rounds."""
    ranked = _ranked_with_namespaces(spark, tables_dir)
    return ranked.groupBy("ns_id", F.col("namespace").alias("name")).agg(
        F.count(F.lit(1)).alias("pages"),
        F.sum("rank").alias("total_rank"),
        F.max("rank").alias("max_rank"),
    )


def top_pages_by_namespace(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """``ns_id, place, title, rank``: the ``k`` best pages of each namespace."""
    ranked = _ranked_with_namespaces(spark, tables_dir)
    return top_k_per_group(ranked, ["ns_id"], k, rank_order()).select(
        "ns_id", "place", "title", "rank"
    )


def graph_records_with_load_time(lines: DataFrame) -> DataFrame:
    """``line_id, loaded_at, title, links`` for every titled line."""
    return extract.build_link_graph(lines, keys=("line_id", "loaded_at"))


def upsert_graph_table(
    spark: SparkSession, tables_dir: str, table_dir: str | None = None
) -> DataFrame:
    """``title, links, line_id, loaded_at``: each title's latest loaded record.

    The corpus lines are merged into the table stored in ``table_dir`` (default: a new
    table under the checkpoint folder).
    """
    table_dir = table_dir or new_work_dir(spark, "graph-table")
    records = graph_records_with_load_time(read_wiki_lines(spark, tables_dir))
    merge_into_graph_table(records, table_dir)
    return read_graph_table(spark, table_dir)


def _graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract.build_link_graph(read_wiki_lines(spark, tables_dir))


def approx_distinct_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``estimate``: approximate number of distinct page titles."""
    titles = extract.extract_titles(read_wiki_lines(spark, tables_dir))
    return approx.approx_distinct(titles, "title")


def approx_distinct_link_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``estimate``: approximate number of distinct non-empty link targets."""
    return approx.approx_distinct(link_occurrences(_graph(spark, tables_dir)), "dst")


def approx_top_link_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``target, occurrences``: heavily linked targets with estimated counts."""
    targets = link_occurrences(_graph(spark, tables_dir)).select(F.col("dst").alias("target"))
    return approx.approx_heavy_targets(targets)
