"""Connected components of a table of links, by alternating stars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.llm.common import saved
from linkrank.operators.skew import join_facts

#: Fewest links worth a file and a task of their own.
FILE_LINKS = 100_000


def _towards_lowest(links: DataFrame) -> DataFrame:
    """Point every node's larger neighbours at its smallest one (``high, low`` rows)."""
    both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    lowest = both.groupBy("high").agg(F.min("low").alias("lowest"), F.count(F.lit(1)).alias("links"))
    return (
        join_facts(both.filter("low > high"), lowest, ["high"], "links", ["low"])
        .select(F.col("low").alias("high"), F.least("high", "fact.lowest").alias("low"))
        .distinct()
    )


def _gather_lower(links: DataFrame) -> DataFrame:
    """Point every node and its smaller neighbours at the smallest of them."""
    lowest = links.groupBy("high").agg(F.min("low").alias("lowest"), F.count(F.lit(1)).alias("links"))
    others = join_facts(links, lowest, ["high"], "links", ["low"]).filter("low > fact.lowest")
    return (
        others.select(F.col("low").alias("high"), F.col("fact.lowest").alias("low"))
        .unionByName(lowest.select("high", F.col("lowest").alias("low")))
        .distinct()
    )


def _shorten_few(links: DataFrame) -> DataFrame:
    """Both steps in one task without a shuffle, for links that fill no more than one file.

    A shuffled round takes a dozen small jobs, whose plans fill the driver's memory.
    """
    lowest = F.min("low").over(Window.partitionBy("high"))

    def pairs(*ends: tuple[str, str]) -> Column:
        return F.inline(F.array(*[F.struct(F.col(a).alias("high"), F.col(b).alias("low")) for a, b in ends]))

    towards = (
        links.coalesce(1)
        .select(pairs(("high", "low"), ("low", "high")))
        .withColumn("lowest", lowest)
        .filter("low > high")
        .select(F.col("low").alias("high"), F.least("high", "lowest").alias("low"))
        .distinct()
    )
    return (
        towards.withColumn("lowest", lowest)
        .select(pairs(("high", "lowest"), ("low", "lowest")))
        .filter("high > low")
        .distinct()
    )


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node: ``node, root``, root the smallest node.

    ``links`` has two columns of node numbers, in either order, without nulls;
    repeated links and links of a node to itself are allowed. Every round writes its
    links to shared storage, and their number never grows, so a hub with a large
    share of all links stays one row per neighbour, spread over all tasks. Rounds grow with the logarithm
    of the longest path.
    """
    a, b = (F.col(c) for c in links.columns)
    links = saved(
        links.filter(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(),
        "links",
    )
    before = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == before or not state[0]:
            break
        before = state
        files = 1 + state[0] // FILE_LINKS
        shorter = _shorten_few(links) if files == 1 else _gather_lower(_towards_lowest(links)).coalesce(files)
        links = saved(shorter, "links")
    roots = links.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct()
    return links.select(F.col("high").alias("node"), F.col("low").alias("root")).unionByName(roots)
