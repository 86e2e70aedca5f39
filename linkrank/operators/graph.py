"""Graph records: degrees, seeding, the first round's messages and page matching.

A *graph record* is one row ``(title, links)`` per titled corpus line; titles may
repeat. A *page* is the distinct title of a record with at least one link
element. Rank sent to anything that is not a page is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.functions.text import out_degree


def drop_dangling(graph: DataFrame) -> DataFrame:
    """Records with at least one link element and a non-empty title.

    A record whose only tokens are empty (``[[]]``) stays; nothing cascades.
    """
    return graph.filter((F.size("links") > 0) & (F.col("title") != ""))


def out_degrees(graph: DataFrame, keys: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Keys, title and ``out_degree``, the divisor of the rank each record sends."""
    return graph.select(*keys, "title", out_degree("links").alias("out_degree"))


def seed_ranks(graph: DataFrame, n_pages: Column) -> DataFrame:
    """Give every record the starting rank ``1 / N``, computed in doubles.

    ``n_pages`` is a scalar column, typically ``count_pages(lines).scalar()``;
    Spark runs it once as a subquery and hands the value to every task.
    """
    return graph.withColumn("rank", F.try_divide(F.lit(1.0), n_pages.cast("double")))


def distribute_rank(state: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Each record's rank sent in equal shares along its non-empty link occurrences.

    Returns keys, ``pos`` (1-based), ``src``, ``dst`` and ``share = rank / out_degree``.
    Repeated titles each send their own shares. Narrow: no shuffle.
    """
    per_record = state.select(
        *keys,
        F.col("title").alias("src"),
        F.try_divide(F.col("rank"), out_degree("links")).alias("share"),
        "links",
    )
    return (
        per_record.select(*keys, "src", "share", F.posexplode("links").alias("pos", "dst"))
        .filter(F.col("dst") != "")
        .select(*keys, (F.col("pos") + 1).cast("int").alias("pos"), "src", "dst", "share")
    )


def sum_inbound(shares: DataFrame) -> DataFrame:
    """``(dst, inbound)``: shares summed per target, pages or not.

    Partial sums are taken before the shuffle, so a target drawing a large part
    of all links costs one row per map task, not one per link.
    """
    return shares.groupBy("dst").agg(F.sum("share").alias("inbound"))


def collapse_duplicate_titles(graph: DataFrame) -> DataFrame:
    """One row per page: its greatest link list and how many records carry the title.

    Lists compare element by element in byte order, a prefix being smaller. The
    maximum is combined map-side, so a title repeated on a large share of all
    lines is reduced before the shuffle.
    """
    return drop_dangling(graph).groupBy("title").agg(
        F.max("links").alias("links"), F.count(F.lit(1)).alias("n_records")
    )


def match_known_pages(pages: DataFrame, inbound: DataFrame) -> DataFrame:
    """``(title, inbound)`` for every page, 0.0 when nothing was sent to it.

    Inbound rank sent to titles that are not pages disappears here.
    """
    received = inbound.select(F.col("dst").alias("title"), "inbound")
    return pages.select("title").join(received, "title", "left").select(
        "title", F.coalesce(F.col("inbound"), F.lit(0.0)).alias("inbound")
    )


def damped(inbound: Column, damping: float) -> Column:
    """``(1 - d) + d * inbound``, with ``1 - d`` computed in doubles."""
    return (F.lit(1.0) - F.lit(float(damping))) + F.lit(float(damping)) * inbound


def kept_edges(kept: DataFrame) -> DataFrame:
    """One row per distinct (src, dst) of the kept lists: ``src, dst, out_degree, n``.

    ``n`` counts the non-empty occurrences of ``dst`` in the list. Red links and
    self links stay. Grouping by ``src`` first needs no shuffle when ``kept`` is
    already partitioned by title.
    """
    per_page = kept.select(
        F.col("title").alias("src"), out_degree("links").alias("out_degree"), "links"
    )
    return (
        per_page.select("src", "out_degree", F.explode("links").alias("dst"))
        .filter(F.col("dst") != "")
        .groupBy("src", "dst", "out_degree")
        .agg(F.count(F.lit(1)).alias("n"))
    )


# A target drawing at least this share of all link occurrences is handled as a
# hot key. There can be at most 1 / HOT_TARGET_SHARE such targets, which bounds
# what is broadcast for them.
HOT_TARGET_SHARE = 0.001


def flag_pages(occurrences: DataFrame, pages: DataFrame, hot_share: float = HOT_TARGET_SHARE) -> DataFrame:
    """Add ``dst_is_page`` to rows keyed by ``dst``, without a hot target in one task.

    Targets holding at least ``hot_share`` of all rows (at most ``1 / hot_share``
    of them) are flagged through a broadcast of just those targets; all other
    rows are flagged by a shuffle join in which no key can be hot.
    """
    page_titles = pages.select(F.col("title").alias("dst"), F.lit(True).alias("_is_page"))
    counts = occurrences.groupBy("dst").agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n")).scalar()
    hot = counts.filter(F.col("_n") >= F.lit(hot_share) * total).select("dst")
    hot_flags = hot.join(page_titles, "dst", "left")
    flag = F.coalesce(F.col("_is_page"), F.lit(False)).alias("dst_is_page")
    hot_rows = occurrences.join(F.broadcast(hot_flags), "dst")
    cold_rows = occurrences.join(F.broadcast(hot), "dst", "left_anti").join(page_titles, "dst", "left")
    columns = [c for c in occurrences.columns]
    return hot_rows.select(*columns, flag).unionByName(cold_rows.select(*columns, flag))


def link_edges(kept: DataFrame, pages: DataFrame) -> DataFrame:
    """Edge list of the kept graph: ``src, pos, dst, out_degree, dst_is_page``.

    One row per non-empty element of each kept list; empty elements still count
    in positions.
    """
    per_page = kept.select(
        F.col("title").alias("src"), out_degree("links").alias("out_degree"), "links"
    )
    edges = per_page.select(
        "src", "out_degree", F.posexplode("links").alias("pos", "dst")
    ).filter(F.col("dst") != "")
    return flag_pages(edges, pages).select(
        "src",
        (F.col("pos") + 1).cast("int").alias("pos"),
        "dst",
        "out_degree",
        "dst_is_page",
    )
