"""Categories with all pages below them, however deep.

Categories that lie under each other hold the same pages. They are merged into one group
first, so a circle of categories is one row and not all its pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.operators.regions import mutual_groups, numbered_links
from linkrank.workspace import new_work_dir, stored

PREFIX = "Category:"


def _saved(df: DataFrame) -> DataFrame:
    return stored(df, new_work_dir(df.sparkSession, "categories"))


def categories_named(links: Column | str) -> Column:
    """The categories that a list of links names, without labels and sections."""
    cut = F.transform(
        F.filter(links, lambda link: link.startswith(PREFIX)),
        lambda link: F.substring_index(F.substring_index(link, "|", 1), "#", 1),
    )
    return F.array_distinct(F.filter(cut, lambda name: name.startswith(PREFIX)))


def direct_members(pages: DataFrame) -> DataFrame:
    """``title, category``: the categories that each page's links name."""
    return pages.select("title", F.explode(categories_named("links")).alias("category")).distinct()


def _groups_above(edges: DataFrame, groups: DataFrame) -> DataFrame:
    """``root, above``: every group with itself and all groups that it lies under."""
    below = groups.select(F.col("node").alias("a"), F.col("root").alias("root"))
    over = groups.select(F.col("node").alias("b"), F.col("root").alias("above"))
    itself = groups.select("root", F.col("root").alias("above"))
    ways = _saved(edges.join(below, "a").join(over, "b").select("root", "above").unionByName(itself).distinct())
    number = ways.count()
    while True:
        # Ways join end to end, so each round doubles their length.
        onward = ways.select(F.col("root").alias("above"), F.col("above").alias("top"))
        ways = _saved(ways.join(onward, "above").select("root", F.col("top").alias("above")).distinct())
        before, number = number, ways.count()
        if number == before:
            return ways


def category_tree(pages: DataFrame, ranks: DataFrame) -> DataFrame:
    """``category, pages, subcategories, total_rank`` of every category with a direct member.

    ``pages`` has ``title, links``, one row per title; ``ranks`` has ``title, rank``. A
    page counts once per category, however many ways lead there. Category pages count as
    subcategories, a category's own page aside; the others' ranks add up to ``total_rank``.
    """
    members = _saved(direct_members(pages))
    categories = members.select(F.col("category").alias("title")).distinct()
    parents = members.filter(F.col("title").startswith(PREFIX)).groupBy("title").agg(F.collect_set("category").alias("links"))
    no_links = F.array().cast("array<string>")
    linked = _saved(categories.join(parents, "title", "left").select("title", F.coalesce("links", no_links).alias("links")))
    nodes, edges = numbered_links(linked)
    groups = _saved(mutual_groups(edges.filter("a <> b"), nodes.select("node")).join(nodes, "node"))
    above = _groups_above(edges, groups)

    direct = members.join(groups.select(F.col("title").alias("category"), "root"), "category").select("title", "root")
    under = _saved(direct.distinct().join(above, "root").select("title", F.col("above").alias("root")).distinct())
    is_category = F.col("title").startswith(PREFIX)
    totals = (
        under.join(ranks.select("title", "rank"), "title", "left")
        .groupBy("root")
        .agg(
            F.count_if(~is_category).alias("pages"),
            F.count_if(is_category).alias("subcategories"),
            F.coalesce(F.sum(F.when(~is_category, F.col("rank"))), F.lit(0.0)).alias("total_rank"),
        )
    )
    own = under.filter(is_category).join(groups.select("title", "root"), ["title", "root"]).select("title", F.lit(1).alias("own"))
    return (
        groups.join(totals, "root")
        .join(own, "title", "left")
        .select(
            F.col("title").alias("category"),
            "pages",
            (F.col("subcategories") - F.coalesce("own", F.lit(0))).alias("subcategories"),
            "total_rank",
        )
    )
