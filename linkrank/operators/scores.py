"""Other scores over the kept link graph: ranks per topic, and hubs with authorities.

Both run over cached edges between pages, partitioned by the page whose score they carry.
A round moves partial sums per target only, as in :mod:`linkrank.operators.rank`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.graph import kept_edges
from linkrank.operators.rank import DEFAULT_CHECKPOINT_EVERY, DEFAULT_DAMPING, DEFAULT_ITERATIONS
from linkrank.operators.regions import numbered_links
from linkrank.workspace import new_work_dir, reliable_checkpoint, stored


def _dealt(df: DataFrame, key: str) -> DataFrame:
    """Rows dealt by ``key`` to a fixed number of tasks, so that joins on it move nothing."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), key)


def _page_edges(kept: DataFrame, pages: DataFrame) -> DataFrame:
    """The kept edges that lead to pages; others would only add sums that are dropped."""
    return kept_edges(kept).join(pages.select(F.col("title").alias("dst")), "dst", "left_semi")


def topic_ranks(
    kept: DataFrame,
    topics: Sequence[str],
    n_pages: int,
    iterations: int = DEFAULT_ITERATIONS,
    damping: float = DEFAULT_DAMPING,
    checkpoint_every: int = DEFAULT_CHECKPOINT_EVERY,
) -> DataFrame:
    """``topic, title, rank``: rank rounds in which only a topic's own pages get the constant.

    A page belongs to a topic if it links to it, label or not. All topics are ranked in the
    same rounds, one column each, so the edges are read once per round for all of them.
    """
    topics = list(dict.fromkeys(topics))
    names = [f"r{i}" for i in range(len(topics))]
    targets = F.transform("links", lambda x: F.substring_index(x, "|", 1))
    base = [
        F.when(F.array_contains(targets, topic), 1.0 - damping).otherwise(0.0).alias(f"base_{name}")
        for name, topic in zip(names, topics)
    ]
    pages = reliable_checkpoint(_dealt(kept.select("title", *base), "title"))
    edges = _dealt(_page_edges(kept, pages), "src").persist(StorageLevel.MEMORY_AND_DISK)
    seed = 1.0 / n_pages if n_pages else 0.0
    ranks = pages.select("title", *[F.lit(seed).alias(n) for n in names])
    for r in range(1, iterations + 1):
        sent = edges.join(ranks.withColumnRenamed("title", "src"), "src")
        share = F.col("n") / F.col("out_degree")
        got = sent.groupBy(F.col("dst").alias("title")).agg(*[F.sum(F.col(n) * share).alias(n) for n in names])
        new = [(F.col(f"base_{n}") + damping * F.coalesce(n, F.lit(0.0))).alias(n) for n in names]
        ranks = pages.join(got, "title", "left").select("title", *new)
        if r % checkpoint_every == 0 or r == iterations:
            ranks = reliable_checkpoint(ranks)
    edges.unpersist()
    rows = F.array(*[F.struct(F.lit(t).alias("topic"), F.col(n).alias("rank")) for t, n in zip(topics, names)])
    return ranks.select("title", F.inline(rows)).select("topic", "title", "rank")


def _normalised(scores: DataFrame, name: str) -> DataFrame:
    """Scores divided by the root of the sum of their squares (all zero: unchanged)."""
    length = (scores.agg(F.sum(F.col(name) * F.col(name))).first()[0] or 0.0) ** 0.5
    return scores.withColumn(name, F.col(name) / F.lit(length or 1.0))


def hubs_and_authorities(kept: DataFrame, iterations: int = DEFAULT_ITERATIONS) -> DataFrame:
    """``title, hub, authority``: pages that link to good pages, and pages that good hubs link to.

    Rounds pass numbers instead of titles, and only pages whose score is not 0. Dividing all
    scores by their length changes no proportion, so it is done once in a few rounds, soon
    enough for sums to stay far below the largest double.
    """
    nodes, links = numbered_links(kept, repeats=True)
    # Scores pass both ways, so the links are kept once by either end.
    by_end = {end: _dealt(links, end).persist(StorageLevel.MEMORY_AND_DISK) for end in ("a", "b")}

    def passed(scores: DataFrame, start: str, end: str) -> DataFrame:
        sent = by_end[start].join(scores.hint("shuffle_hash"), start)
        return sent.groupBy(end).agg(F.sum("score").alias("score"))

    def settled(scores: DataFrame) -> DataFrame:
        return _normalised(stored(scores, new_work_dir(kept.sparkSession, "scores")), "score")

    hubs = nodes.select(F.col("node").alias("a"), F.lit(1.0).alias("score"))
    authorities = hubs.withColumnRenamed("a", "b").limit(0)
    for r in range(1, iterations + 1):
        authorities = passed(hubs, "a", "b")
        if r == iterations:
            authorities = settled(authorities)
        hubs = passed(authorities, "b", "a")
        if r % DEFAULT_CHECKPOINT_EVERY == 0 or r == iterations:
            hubs = settled(hubs)
    for ends in by_end.values():
        ends.unpersist()
    hub = hubs.select(F.col("a").alias("node"), F.col("score").alias("hub"))
    authority = authorities.select(F.col("b").alias("node"), F.col("score").alias("authority"))
    return (
        nodes.join(hub, "node", "left")
        .join(authority, "node", "left")
        .select("title", *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("hub", "authority")])
    )
