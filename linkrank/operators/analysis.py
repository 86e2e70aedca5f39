"""Reports on the link graph: degrees, red and self links, duplicates, profiles.

Inputs are graph records ``(title, links)`` (titles may repeat) or kept lists
(one row per page). Titles and links compare by bytes. Every aggregation that
could meet a hot key (a page drawing a large share of all links, a title
repeated on many lines) is a plain ``groupBy`` whose partial aggregation
combines rows map-side before the shuffle; distinct counts are taken in two
grouping steps for the same reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.text import out_degree
from linkrank.operators.graph import collapse_duplicate_titles, drop_dangling


def link_occurrences(graph: DataFrame) -> DataFrame:
    """``(src, dst)``: one row per non-empty link element of every record."""
    return graph.select(
        F.col("title").alias("src"), F.explode("links").alias("dst")
    ).filter(F.col("dst") != "")


def page_titles(graph: DataFrame) -> DataFrame:
    """Distinct titles of records with at least one link element: the ranked pages."""
    return drop_dangling(graph).select("title").distinct()


def record_titles(graph: DataFrame) -> DataFrame:
    """Distinct titles of all records, dangling ones included."""
    return graph.select("title").distinct()


def in_degrees(kept: DataFrame) -> DataFrame:
    """Per page: ``in_links`` (kept-list elements equal to it) and ``in_sources``."""
    per_pair = (
        link_occurrences(kept)
        .groupBy("src", "dst")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_target = per_pair.groupBy("dst").agg(
        F.sum("n").alias("in_links"), F.count(F.lit(1)).alias("in_sources")
    )
    return (
        kept.select("title")
        .join(per_target.withColumnRenamed("dst", "title"), "title", "left")
        .select(
            "title",
            F.coalesce("in_links", F.lit(0)).cast("bigint").alias("in_links"),
            F.coalesce("in_sources", F.lit(0)).cast("bigint").alias("in_sources"),
        )
    )


def in_degree_histogram(degrees: DataFrame) -> DataFrame:
    return degrees.groupBy("in_links").agg(F.count(F.lit(1)).alias("n_pages"))


def out_degree_histogram(graph: DataFrame) -> DataFrame:
    return (
        graph.select(out_degree("links").alias("out_degree"))
        .groupBy("out_degree")
        .agg(F.count(F.lit(1)).alias("n_records"))
    )


def duplicate_titles(graph: DataFrame) -> DataFrame:
    """Titles held by two or more records, with the number of distinct link lists."""
    per_list = graph.groupBy("title", "links").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_list.groupBy("title")
        .agg(F.sum("n").alias("n_records"), F.count(F.lit(1)).alias("n_lists"))
        .filter(F.col("n_records") >= 2)
    )


def red_links(graph: DataFrame) -> DataFrame:
    """Non-empty targets that equal no record title: occurrences and distinct sources."""
    per_pair = link_occurrences(graph).groupBy("dst", "src").agg(F.count(F.lit(1)).alias("n"))
    per_target = per_pair.groupBy("dst").agg(
        F.sum("n").alias("occurrences"), F.count(F.lit(1)).alias("sources")
    )
    titles = record_titles(graph).withColumnRenamed("title", "dst")
    return per_target.join(titles, "dst", "left_anti").select(
        F.col("dst").alias("target"), "occurrences", "sources"
    )


def self_links(graph: DataFrame) -> DataFrame:
    """Per title, the link elements of its records that equal the title itself."""
    return (
        link_occurrences(graph)
        .filter(F.col("src") == F.col("dst"))
        .groupBy(F.col("src").alias("title"))
        .agg(F.count(F.lit(1)).alias("self_links"))
    )


def dangling_pages(graph: DataFrame) -> DataFrame:
    """Titles none of whose records has a link element, with how often they are linked."""
    per_title = graph.groupBy("title").agg(
        F.count(F.lit(1)).alias("n_records"), F.max(F.size("links")).alias("_most")
    )
    dangling = per_title.filter(F.col("_most") == 0).drop("_most")
    inbound = (
        link_occurrences(graph)
        .groupBy(F.col("dst").alias("title"))
        .agg(F.count(F.lit(1)).alias("inbound_links"))
    )
    return dangling.join(inbound, "title", "left").select(
        "title",
        "n_records",
        F.coalesce("inbound_links", F.lit(0)).cast("bigint").alias("inbound_links"),
    )


def orphan_pages(kept: DataFrame) -> DataFrame:
    """Pages no kept link points to, with their own out-degree."""
    targets = link_occurrences(kept).select(F.col("dst").alias("title")).distinct()
    return kept.join(targets, "title", "left_anti").select(
        "title", out_degree("links").alias("out_degree")
    )


def reciprocal_links(kept: DataFrame) -> DataFrame:
    """Unordered pairs of distinct pages linking to each other in the kept graph.

    Both directions are joined on the pair itself, so no key is hot: each pair
    of pages meets once, whatever the popularity of either page.
    """
    pairs = link_occurrences(kept).filter(F.col("src") != F.col("dst")).distinct()
    forward = pairs.select(F.col("src").alias("a"), F.col("dst").alias("b"))
    backward = pairs.select(F.col("dst").alias("a"), F.col("src").alias("b"))
    both = forward.join(backward, ["a", "b"], "left_semi")
    return both.filter(F.col("a") < F.col("b")).select(
        F.col("a").alias("page_a"), F.col("b").alias("page_b")
    )


def link_target_counts(graph: DataFrame) -> DataFrame:
    """``(target, occurrences)`` over every non-empty link element."""
    return (
        link_occurrences(graph)
        .groupBy(F.col("dst").alias("target"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def corpus_stats(lines: DataFrame, graph: DataFrame) -> DataFrame:
    """One-row profile of a corpus and its graph records.

    ``graph`` must be built from ``lines``. Each figure is its own aggregate,
    run as a scalar subquery; none moves rows to the driver.
    """
    from linkrank.functions.text import is_non_blank

    spark = lines.sparkSession
    line_counts = lines.agg(
        F.struct(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(is_non_blank("value")).alias("n_pages"),
        )
    ).scalar()
    record_counts = graph.agg(
        F.struct(
            F.count(F.lit(1)).alias("graph_rows"),
            F.count_if(F.size("links") == 0).alias("dangling_rows"),
            F.sum(F.size("links")).alias("link_tokens"),
            F.sum(F.size(F.filter("links", lambda x: x != ""))).alias("nonempty_links"),
            F.sum(F.size(F.filter("links", lambda x: x == F.col("title")))).alias("self_links"),
        )
    ).scalar()
    titles = record_titles(graph)
    # Count occurrences per target first, so a hot target is one row in the join.
    red = (
        link_occurrences(graph)
        .groupBy("dst")
        .agg(F.count(F.lit(1)).alias("n"))
        .join(titles.withColumnRenamed("title", "dst"), "dst", "left_anti")
    )

    def rows(df: DataFrame):
        return df.agg(F.count(F.lit(1))).scalar()

    def whole(c):
        return F.coalesce(c, F.lit(0)).cast("bigint")

    return spark.range(1).select(
        whole(line_counts["lines"]).alias("lines"),
        whole(line_counts["n_pages"]).alias("n_pages"),
        whole(record_counts["graph_rows"]).alias("graph_rows"),
        whole(rows(titles)).alias("distinct_titles"),
        whole(record_counts["dangling_rows"]).alias("dangling_rows"),
        whole(record_counts["link_tokens"]).alias("link_tokens"),
        whole(record_counts["nonempty_links"]).alias("nonempty_links"),
        whole(red.agg(F.sum("n")).scalar()).alias("red_links"),
        whole(record_counts["self_links"]).alias("self_links"),
        whole(rows(page_titles(graph))).alias("ranked_pages"),
    )
