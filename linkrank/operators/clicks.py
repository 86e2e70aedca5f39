"""How many clicks lead from one page to every other, and by which way."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.regions import numbered_links
from linkrank.workspace import new_work_dir

REACHED_SCHEMA = "node bigint, previous bigint, clicks int"


def clicks_from(pages: DataFrame, start: str) -> DataFrame:
    """``title, clicks, previous`` for every row of ``pages`` (``title, links``, one per title).

    ``previous`` is the page before the last click of a shortest way, the first by UTF-8
    bytes if there are several. Both are null where no way leads, and ``previous`` for
    the start. Each round follows only the links of the pages reached in the round before,
    so there are as many rounds as clicks to the farthest page.
    """
    spark = pages.sparkSession
    nodes, edges = numbered_links(pages.orderBy("title"))
    folder = new_work_dir(spark, "clicks")
    reached = nodes.filter(F.col("title") == start).select("node", F.lit(None).cast("bigint").alias("previous"))
    clicks = 0
    while True:
        reached.write.parquet(f"{folder}/clicks={clicks}")
        last = spark.read.schema("node bigint").parquet(f"{folder}/clicks={clicks}")
        known = spark.read.schema(REACHED_SCHEMA).parquet(folder)
        if last.isEmpty():
            break
        # Nodes are numbered in the order of their titles: the least is the first title.
        told = edges.join(last.withColumnRenamed("node", "a"), "a").groupBy(F.col("b").alias("node"))
        reached = told.agg(F.min("a").alias("previous")).join(known.select("node"), "node", "left_anti")
        clicks += 1
    before = nodes.select(F.col("node").alias("previous"), F.col("title").alias("before"))
    return (
        nodes.join(known.join(before, "previous", "left"), "node", "left")
        .select("title", "clicks", F.col("before").alias("previous"))
    )
