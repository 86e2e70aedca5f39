"""Damped rank rounds over a link graph.

For every page ``v`` (a distinct title of a record with at least one link)::

    r[k](v) = (1 - d) + d * SUM over link occurrences u -> v of r[k-1](u) / out_degree(u)

The constant term is not divided by the page count, so ranks do not sum to one.
Round 1 uses every record, repeated titles included, each with its own rank;
later rounds use one record per title, its greatest link list. Rank sent to a
target that is not a page is lost.

Execution plan, chosen for very large graphs:

* the kept lists and their (src, dst, multiplicity) edges are built once, hash
  partitioned by page title, and cached;
* each round joins the cached edges with the previous ranks on the source title.
  Both sides share the same partitioning, so the edges never move; the only
  shuffle of a round carries partial sums per target, combined map-side first,
  which also absorbs targets that draw a large part of all links;
* the previous ranks are used exactly once per round, so the plan grows
  linearly, and every few rounds the ranks are checkpointed to the session's
  shared checkpoint folder, which cuts the lineage and bounds recomputation
  after a lost executor.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from linkrank.functions.text import out_degree
from linkrank.operators.graph import (
    damped,
    distribute_rank,
    drop_dangling,
    kept_edges,
    sum_inbound,
)
from linkrank.operators.regions import numbered_links
from linkrank.workspace import (
    new_work_dir,
    reliable_checkpoint,
    stored,
)

DEFAULT_DAMPING = 0.85
DEFAULT_ITERATIONS = 10
DEFAULT_CHECKPOINT_EVERY = 5
#: Rounds that one job runs while ranks converge.
ROUNDS_PER_JOB = 10


class RankGraph:
    """The cached, co-partitioned graph that rank rounds run over.

    It has as many partitions as the session's ``spark.sql.shuffle.partitions``, so
    sums per target arrive partitioned like the graph and rounds move nothing else.

    ``state`` has ``title, rank, links``; titles may repeat. Use as a context
    manager, or call :meth:`release`, to drop the cached pieces.
    """

    def __init__(
        self,
        state: DataFrame,
        damping: float = DEFAULT_DAMPING,
    ):
        # Set by from_lines: every record starts at this rank, and ``rank`` holds 1.
        self.seed: float | None = None
        self.damping = float(damping)
        partitions = int(state.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        # Records are read twice, for their lists and for round 1's shares. The shares are
        # plain numbers, so they are summed in hash tables; only lists have to be sorted.
        self.senders = drop_dangling(state.select("title", "rank", "links")).persist(
            StorageLevel.MEMORY_AND_DISK
        )
        lists = self.senders.groupBy("title").agg(F.max("links").alias("links"))
        inbound = sum_inbound(distribute_rank(self.senders)).withColumnRenamed("dst", "title")
        first = lists.join(inbound, "title", "left")
        # Sorted once here, both stay in order for the joins of every round.
        self.kept = (
            first.repartition(partitions, "title")
            .sortWithinPartitions("title")
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        self.pages = self.kept.select("title")
        self.edges = (
            kept_edges(self.kept).sortWithinPartitions("src").persist(StorageLevel.MEMORY_AND_DISK)
        )
        self._cached = [self.senders, self.kept, self.edges]

    def __enter__(self) -> RankGraph:
        return self

    def __exit__(self, *exc) -> None:
        self.release()

    def release(self) -> None:
        for df in self._cached:
            df.unpersist()
        self._cached = []

    def _update(self, inbound: DataFrame) -> DataFrame:
        received = inbound.select(F.col("dst").alias("title"), "inbound")
        return self.pages.join(received, "title", "left").select(
            "title",
            damped(F.coalesce(F.col("inbound"), F.lit(0.0)), self.damping).alias("rank"),
        )

    @classmethod
    def from_lines(cls, lines: DataFrame, damping: float = DEFAULT_DAMPING) -> RankGraph:
        """The graph of raw corpus lines, every record starting at ``1 / N``.

        N, the number of non-blank lines, is counted in a scan of its own: a metric
        taken while the lines are parsed would count lines again whenever a lost
        executor's work is repeated. Round 1 sums unit shares ``1 / out_degree`` per
        page and scales them by the seed afterwards.
        """
        from linkrank.operators.extract import build_link_graph, count_pages

        n_pages = count_pages(lines).first().n_pages
        return cls.from_records(build_link_graph(lines, keys=()), n_pages, damping)

    @classmethod
    def from_records(cls, records: DataFrame, n_pages: int, damping: float = DEFAULT_DAMPING) -> RankGraph:
        """The graph of parsed lines (``title, links``), every record starting at ``1 / n_pages``."""
        graph = cls(records.withColumn("rank", F.lit(1.0)), damping)
        graph.seed = 1.0 / n_pages if n_pages else 0.0
        return graph

    def first_round(self) -> DataFrame:
        """Round 1: every record sends its own rank, duplicates included."""
        inbound = F.coalesce(F.col("inbound"), F.lit(0.0))
        if self.seed is not None:
            inbound = inbound * F.lit(self.seed)
        return self.kept.select("title", damped(inbound, self.damping).alias("rank"))

    def seed_ranks(self) -> DataFrame:
        """``(title, rank)``: each page's starting rank (the greatest of its records)."""
        if self.seed is not None:
            return self.pages.withColumn("rank", F.lit(self.seed))
        return self.senders.groupBy("title").agg(F.max("rank").alias("rank"))

    def shares(self, ranks: DataFrame) -> DataFrame:
        """``(src, dst, share, n)``: what each kept edge carries from ``ranks``.

        ``share`` is the whole amount sent along the edge, ``rank / out_degree``
        times the ``n`` occurrences of ``dst`` in the list.
        """
        return self.edges.join(
            ranks.select(F.col("title").alias("src"), "rank"), "src"
        ).select(
            "src",
            "dst",
            (F.col("rank") / F.col("out_degree") * F.col("n")).alias("share"),
            "n",
        )

    def step(self, ranks: DataFrame) -> DataFrame:
        """One later round: ``(title, rank)`` in, ``(title, rank)`` out."""
        return self._update(sum_inbound(self.shares(ranks)))

    def rounds(
        self,
        iterations: int | None = DEFAULT_ITERATIONS,
        checkpoint_every: int = DEFAULT_CHECKPOINT_EVERY,
    ) -> Iterator[tuple[int, DataFrame]]:
        """Yield ``(round, ranks)`` for rounds 1, 2, ... (forever if ``iterations`` is None).

        Ranks of every ``checkpoint_every``-th round are checkpointed; the others
        are lazy, so a caller that reads several rounds should persist them.
        """
        ranks = self.first_round()
        r = 1
        while iterations is None or r <= iterations:
            if checkpoint_every and r % checkpoint_every == 0 and r != iterations:
                ranks = reliable_checkpoint(ranks)
            yield r, ranks
            r += 1
            if iterations is not None and r > iterations:
                return
            ranks = self.step(ranks)

    def with_links(self, ranks: DataFrame) -> DataFrame:
        """``(title, rank, links)``: ranks joined back to the kept lists (no shuffle)."""
        return ranks.join(self.kept, "title").select("title", "rank", "links")


def rank_pages(
    state: DataFrame,
    iterations: int = DEFAULT_ITERATIONS,
    damping: float = DEFAULT_DAMPING,
    checkpoint_every: int = DEFAULT_CHECKPOINT_EVERY,
    keep_links: bool = True,
) -> DataFrame:
    """Run ``iterations`` damped rounds; one row per page: title, rank, links.

    No convergence test: the round count is fixed. The result is checkpointed, so
    it stays valid after the cached graph is released. With ``keep_links=False``
    only ``title, rank`` are returned, and the link lists are never written.
    """
    if iterations < 1:
        raise ValueError("iterations must be at least 1")
    with RankGraph(state, damping) as graph:
        ranks = None
        for _, ranks in graph.rounds(iterations, checkpoint_every):
            pass
        return reliable_checkpoint(graph.with_links(ranks) if keep_links else ranks)


def rank_records(records: DataFrame, n_pages: int, iterations: int = DEFAULT_ITERATIONS) -> DataFrame:
    """``title, rank`` of lines that are parsed already, from the seed ``1 / n_pages``."""
    with RankGraph.from_records(records, n_pages) as graph:
        *_, (_, ranks) = graph.rounds(iterations)
        return reliable_checkpoint(ranks)


def rank_lines(
    lines: DataFrame,
    iterations: int = DEFAULT_ITERATIONS,
    damping: float = DEFAULT_DAMPING,
    checkpoint_every: int = DEFAULT_CHECKPOINT_EVERY,
    keep_links: bool = True,
) -> DataFrame:
    """Rank raw corpus lines (``value``) from the seed ``1 / N``."""
    if iterations < 1:
        raise ValueError("iterations must be at least 1")
    with RankGraph.from_lines(lines, damping) as graph:
        ranks = None
        for _, ranks in graph.rounds(iterations, checkpoint_every):
            pass
        return reliable_checkpoint(graph.with_links(ranks) if keep_links else ranks)


def rank_step(state: DataFrame, damping: float = DEFAULT_DAMPING) -> DataFrame:
    """One synchronous damped update of ``state``: title, rank, links."""
    return rank_pages(state, iterations=1, damping=damping)


def rank_until_converged(
    state: DataFrame,
    tolerance: float = 1e-10,
    max_rounds: int = 500,
    damping: float = DEFAULT_DAMPING,
    work_dir: str | None = None,
) -> DataFrame:
    """Repeat rounds on ``state`` until no page's rank moves by more than ``tolerance``."""
    with RankGraph(state, damping) as graph:
        return converge(graph, tolerance, max_rounds, work_dir)


def _numbered_round(edges: DataFrame, ranks: DataFrame, damping: float) -> DataFrame:
    """``a, rank, before`` after one more round; ``ranks`` is read once.

    An edge without ``out_degree`` leads from a page to itself and carries its rank along,
    so that the page stays in even if nothing links to it and its change can be told.
    """
    # Ranks are the small side: hashed, they need not be sorted anew in every round.
    sent = edges.join(ranks.select("a", "rank").hint("shuffle_hash"), "a")
    got = sent.groupBy(F.col("b").alias("a")).agg(
        F.sum(F.col("rank") / F.col("out_degree")).alias("inbound"),
        F.max(F.when(F.col("out_degree").isNull(), F.col("rank"))).alias("before"),
    )
    return got.select("a", damped(F.coalesce("inbound", F.lit(0.0)), damping).alias("rank"), "before")


def converge(
    graph: RankGraph,
    tolerance: float = 1e-10,
    max_rounds: int = 500,
    work_dir: str | None = None,
) -> DataFrame:
    """Run rounds of ``graph`` until no page's rank moves by more than ``tolerance``.

    Returns title, rank and ``rounds`` (rounds run, the same on every row). The
    change is measured against the previous round; for round 1, against the
    page's starting rank (the greatest among its records).

    Rounds pass numbers instead of titles, over links to pages only. Several run in one
    job, which observes the largest change of each. Its last ranks are written as a parquet
    table under ``work_dir`` (a fresh folder under the checkpoint folder by default) and
    read back, so lineage and Spark's size estimates start anew. If an earlier round of the
    job was the last one needed, the job runs again up to that round.
    """
    spark = graph.kept.sparkSession
    work_dir = work_dir or new_work_dir(spark, "converge")
    before = graph.seed_ranks().withColumnRenamed("rank", "before")
    start = graph.first_round().join(before, "title", "left")
    lists = graph.kept.select("title", "links", out_degree("links").alias("out_degree"))
    nodes, links = numbered_links(lists.join(start, "title"), repeats=True)
    graph.release()
    no_degree = F.lit(None).cast(nodes.schema["out_degree"].dataType)
    edges = links.join(nodes.select(F.col("node").alias("a"), "out_degree"), "a").unionByName(
        nodes.select(F.col("node").alias("a"), F.col("node").alias("b"), no_degree.alias("out_degree"))
    )
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    edges = edges.repartition(partitions, "a").persist(StorageLevel.MEMORY_AND_DISK)
    change = F.abs(F.col("rank") - F.coalesce("before", F.lit(0.0)))

    def run(ranks: DataFrame, r: int, n: int) -> tuple[DataFrame, list[float | None]]:
        """The ranks ``n`` rounds after round ``r``, and the largest change of each round."""
        watches = []
        for i in range(n):
            watches.append(Observation(f"moved-{r + i + 1}"))
            ranks = _numbered_round(edges, ranks, graph.damping).observe(watches[-1], F.max(change).alias("moved"))
        path = f"{work_dir}/round={r + n:04d}-{uuid.uuid4().hex}"
        return stored(ranks.select("a", "rank"), path), [w.get["moved"] for w in watches]

    ranks, r = nodes.select(F.col("node").alias("a"), "rank"), 1
    moved = nodes.agg(F.max(change)).first()[0]
    while moved is not None and moved > tolerance and r < max_rounds:
        n = min(ROUNDS_PER_JOB, max_rounds - r)
        later, moves = run(ranks, r, n)
        needed = next((i for i, m in enumerate(moves, start=1) if m <= tolerance), n)
        if needed < n:
            later, moves = run(ranks, r, needed)
        ranks, r, moved = later, r + needed, moves[-1]
    edges.unpersist()
    titled = nodes.select(F.col("node").alias("a"), "title").join(ranks, "a")
    return titled.select("title", "rank", F.lit(r).cast("int").alias("rounds"))
