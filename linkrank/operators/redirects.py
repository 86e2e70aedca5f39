"""Redirect pages: where they end, and ranks of a graph that links past them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.rank import DEFAULT_ITERATIONS, rank_pages
from linkrank.operators.skew import join_facts
from linkrank.workspace import new_work_dir, stored


def _saved(df: DataFrame) -> DataFrame:
    return stored(df, new_work_dir(df.sparkSession, "redirects"))


def destinations(redirects: DataFrame, pages: DataFrame) -> DataFrame:
    """``title, destination``: the page that each redirect leads to in the end.

    ``redirects`` has one row ``title, target`` per redirect, ``pages`` the titles of all
    other pages. Redirects that end at no page, or run in a circle, give no row. Every
    round doubles the steps taken, so long ways need few rounds.
    """
    ways = _saved(redirects.select("title", F.col("target").alias("at")))
    n_redirects, steps = ways.count(), 1
    while steps < n_redirects:
        drawn = ways.groupBy("at").agg(F.count(F.lit(1)).alias("drawn"))
        onward = _saved(drawn.join(ways.select(F.col("title").alias("at"), F.col("at").alias("next")), "at"))
        if onward.isEmpty():
            break
        ways = _saved(
            join_facts(ways, onward, ["at"], "drawn", ["title"]).select(
                "title", F.coalesce("fact.next", "at").alias("at")
            )
        )
        steps *= 2
    return ways.join(pages.select(F.col("title").alias("at")), "at").select("title", F.col("at").alias("destination"))


def link_past_redirects(pages: DataFrame, ends: DataFrame) -> DataFrame:
    """``title, links`` of ``pages``, each link to a redirect replaced by its destination.

    Links keep their positions. ``pages`` has one row per title and no empty lists;
    ``ends`` is what :func:`destinations` gives.
    """
    links = _saved(pages.select("title", F.posexplode("links").alias("pos", "link")))
    uses = links.groupBy("link").agg(F.count(F.lit(1)).alias("uses"))
    used = _saved(uses.join(ends.withColumnRenamed("title", "link"), "link"))
    lists = join_facts(links, used, ["link"], "uses", ["title", "pos"]).groupBy("title").agg(
        F.array_sort(F.collect_list(F.struct("pos", F.coalesce("fact.destination", "link").alias("link")))).alias("found")
    )
    return lists.select("title", F.col("found.link").alias("links"))


def rank_merged(
    kept: DataFrame, redirects: DataFrame, n_pages: int, iterations: int = DEFAULT_ITERATIONS
) -> DataFrame:
    """``title, rank, redirects`` of every page that is no redirect.

    ``kept`` has one link list per title, ``redirects`` a row ``title, target`` for some
    of them. Links made through redirects count for their destinations; ``redirects``
    says how many lead to a page. Ranks start at ``1 / n_pages``.
    """
    pages = _saved(kept.join(redirects, "title", "left_anti").select("title", "links"))
    ends = _saved(destinations(redirects, pages))
    seeded = link_past_redirects(pages, ends).withColumn("rank", F.lit(1.0 / max(n_pages, 1)))
    ranks = rank_pages(seeded, iterations, keep_links=False)
    merged = ends.groupBy(F.col("destination").alias("title")).agg(F.count(F.lit(1)).alias("redirects"))
    return ranks.join(merged, "title", "left").select(
        "title", "rank", F.coalesce("redirects", F.lit(0)).cast("bigint").alias("redirects")
    )
