"""The history of every page's links: when each appeared and when it went.

A title may have a version on a large share of all lines, and one link may stand in all of
them. So no step gathers the rows of a title: versions are numbered by one sort over all
titles, and a run of versions is found by looking for the version before and after.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.order import with_position


def link_history(records: DataFrame) -> DataFrame:
    """``title, link, valid_from, valid_to``: each unbroken time a page held a link.

    ``records`` has ``title, links, line_id, loaded_at``. Of records of a title loaded at
    the same time the one with the greatest ``line_id`` counts. ``valid_to`` is null while
    the link still stands; empty links are left out.
    """
    versions = records.groupBy("title", "loaded_at").agg(F.max_by("links", "line_id").alias("links"))
    numbered = with_position(versions, [F.col("title"), F.col("loaded_at")], "version")
    later = numbered.select("title", (F.col("version") - 1).alias("version"), F.col("loaded_at").alias("valid_to"))
    held = numbered.select("title", "version", "loaded_at", F.explode(F.array_distinct("links")).alias("link")).filter(
        "link <> ''"
    )

    def without(step: int) -> DataFrame:
        """Rows whose link is not held by the version ``step`` away."""
        other = held.select("title", "link", (F.col("version") - step).alias("version"))
        return held.join(other, ["title", "link", "version"], "left_anti")

    in_order = [F.col("title"), F.col("link"), F.col("version")]
    # Every run has one first and one last version, so in this order both lists agree.
    first = with_position(without(-1), in_order, "run").select("run", "title", "link", F.col("loaded_at").alias("valid_from"))
    last = with_position(without(1), in_order, "run").join(later, ["title", "version"], "left").select("run", "valid_to")
    return first.join(last, "run").select("title", "link", "valid_from", "valid_to")


def links_at(history: DataFrame, time: str) -> DataFrame:
    """``title, link``: the links that stood at a time."""
    at = F.lit(time).cast("timestamp")
    return history.filter((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).select(
        "title", "link"
    )
