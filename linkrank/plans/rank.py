"""Ranking jobs over the corpus: rounds, full and top-k rankings, round reports."""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators import graph as ops
from linkrank.operators.order import rank_order, sort_ranking as order_ranking, top_pages, with_position
from linkrank.operators.rank import (
    DEFAULT_DAMPING,
    DEFAULT_ITERATIONS,
    RankGraph,
    converge,
    rank_lines,
    rank_pages as run_rounds,
)
from linkrank.plans.graph import seeded_state
from linkrank.sources.corpus import read_wiki_lines
from linkrank.sources.ranking import write_page_count, write_ranking
from linkrank.operators.extract import build_link_graph, count_pages as count_lines
from linkrank.workspace import new_work_dir, reliable_checkpoint


def corpus_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seeded corpus graph: ``title, rank, links`` (plus ``line_id``)."""
    return seeded_state(read_wiki_lines(spark, tables_dir))


def corpus_graph(spark: SparkSession, tables_dir: str) -> RankGraph:
    """The corpus as a rank graph, seeded with ``1 / N``."""
    return RankGraph.from_lines(read_wiki_lines(spark, tables_dir))


def rank_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``title, rank, links`` after one round of the seeded corpus."""
    return rank_lines(read_wiki_lines(spark, tables_dir), iterations=1)


def rank_pages(
    spark: SparkSession,
    tables_dir: str,
    iterations: int = DEFAULT_ITERATIONS,
    damping: float = DEFAULT_DAMPING,
) -> DataFrame:
    """``title, rank, links`` after ``iterations`` rounds of the seeded corpus."""
    return rank_lines(read_wiki_lines(spark, tables_dir), iterations, damping)


def page_ranks(spark: SparkSession, tables_dir: str, iterations: int = DEFAULT_ITERATIONS) -> DataFrame:
    """``title, rank`` after ``iterations`` rounds, without the link lists."""
    return rank_lines(read_wiki_lines(spark, tables_dir), iterations, keep_links=False)


def sort_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``position, title, rank`` for every page after ten rounds, best first."""
    return order_ranking(page_ranks(spark, tables_dir))


def rank_corpus(
    lines: DataFrame,
    output_dir: str | None = None,
    iterations: int = DEFAULT_ITERATIONS,
    damping: float = DEFAULT_DAMPING,
    k: int = 100,
) -> DataFrame:
    """The whole job: count, seed, rank and cut to the ``k`` best pages.

    The corpus is read twice: once to count, once to parse. With ``output_dir`` it
    also saves ``count`` (``numLines<TAB>N``), ``seeded`` (the seeded graph, parquet)
    and ``ranking`` (``title<TAB>rank`` lines, best first) under it; the folder must
    not exist yet.
    """
    if output_dir is None:
        ranks = rank_lines(lines, iterations, damping, keep_links=False)
        return top_pages(ranks, k).select(F.col("position").cast("int"), "title", "rank")
    spark = lines.sparkSession
    count_line = write_page_count(count_lines(lines), f"{output_dir}/count").first().line
    n_pages = int(count_line.split("\t", 1)[1])
    seed = F.try_divide(F.lit(1.0), F.lit(float(n_pages)))
    seeded = build_link_graph(lines, keys=()).withColumn("rank", seed)
    seeded.write.mode("errorifexists").parquet(f"{output_dir}/seeded")
    state = spark.read.parquet(f"{output_dir}/seeded")
    # The ranks are checkpointed, so the cut is cheap to read again for the file.
    best = top_pages(run_rounds(state, iterations, damping, keep_links=False), k)
    write_ranking(best, f"{output_dir}/ranking")
    return best.select(F.col("position").cast("int"), "title", "rank")


def rank_corpus_top100(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``position, title, rank``: the 100 best pages after ten rounds.

    Saves the count, the seeded graph and the ranking in a fresh folder under
    the session's checkpoint folder.
    """
    lines = read_wiki_lines(spark, tables_dir)
    return rank_corpus(lines, new_work_dir(spark, "rank-corpus"))


def rank_corpus_round9(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 best pages by their rank after round 9, as the published command sequence reports."""
    lines = read_wiki_lines(spark, tables_dir)
    return rank_corpus(lines, new_work_dir(spark, "rank-corpus-9"), iterations=9)


def _round_frames(graph: RankGraph, iterations: int) -> list[DataFrame]:
    """Ranks of rounds 1..iterations, each persisted so later reads reuse it."""
    frames = []
    for _, ranks in graph.rounds(iterations):
        frames.append(ranks.persist(StorageLevel.MEMORY_AND_DISK))
    return frames


def _release(frames: list[DataFrame]) -> None:
    for df in frames:
        df.unpersist()


def rank_totals_by_round(spark: SparkSession, tables_dir: str, iterations: int = 10) -> DataFrame:
    """``round, n_pages, total_rank`` after each round."""
    with corpus_graph(spark, tables_dir) as graph:
        frames = _round_frames(graph, iterations)
        per_round = [
            ranks.agg(
                F.lit(r).cast("int").alias("round"),
                F.count(F.lit(1)).alias("n_pages"),
                F.sum("rank").alias("total_rank"),
            )
            for r, ranks in enumerate(frames, start=1)
        ]
        result = reliable_checkpoint(reduce(DataFrame.unionByName, per_round))
        _release(frames)
        return result


def lost_rank_by_round(spark: SparkSession, tables_dir: str, iterations: int = 10) -> DataFrame:
    """``round, sent, lost, lost_links``: rank sent and rank lost to non-pages per round."""
    with corpus_graph(spark, tables_dir) as graph:
        pages = graph.pages.select(F.col("title").alias("dst"), F.lit(True).alias("_page"))

        def summary(r: int, shares: DataFrame) -> DataFrame:
            # Sum per target first (combined map-side), then flag one row per target.
            per_target = shares.groupBy("dst").agg(
                F.sum("share").alias("share"), F.sum("n").alias("n")
            )
            flagged = per_target.join(pages, "dst", "left")
            lost = F.col("_page").isNull()
            return flagged.agg(
                F.lit(r).cast("int").alias("round"),
                F.sum("share").alias("sent"),
                F.coalesce(F.sum(F.when(lost, F.col("share"))), F.lit(0.0)).alias("lost"),
                F.coalesce(F.sum(F.when(lost, F.col("n"))), F.lit(0)).cast("bigint").alias("lost_links"),
            )

        first = ops.distribute_rank(graph.senders).select(
            "dst", (F.col("share") * F.lit(graph.seed)).alias("share"), F.lit(1).alias("n")
        )
        parts = [summary(1, first)]
        frames = _round_frames(graph, iterations - 1)
        for r, ranks in enumerate(frames, start=2):
            parts.append(summary(r, graph.shares(ranks)))
        result = reliable_checkpoint(reduce(DataFrame.unionByName, parts))
        _release(frames)
        return result


def rank_until_converged(spark: SparkSession, tables_dir: str, tolerance: float = 1e-10) -> DataFrame:
    """``title, rank, rounds``: rounds repeated until no rank moves more than ``tolerance``."""
    with corpus_graph(spark, tables_dir) as graph:
        return converge(graph, tolerance=tolerance)


def rank_round9_vs_10(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``title, rank_9, rank_10, place_9, place_10`` for every page."""
    with corpus_graph(spark, tables_dir) as graph:
        frames = _round_frames(graph, 10)
        r9 = with_position(frames[8], rank_order(), "place_9").withColumnRenamed("rank", "rank_9")
        r10 = with_position(frames[9], rank_order(), "place_10").withColumnRenamed("rank", "rank_10")
        result = reliable_checkpoint(
            r9.join(r10, "title").select("title", "rank_9", "rank_10", "place_9", "place_10")
        )
        _release(frames)
        return result


def top_contributors(spark: SparkSession, tables_dir: str, iterations: int = 10) -> DataFrame:
    """``title, source, amount, share``: each page's largest sender in the last round.

    Ties on the amount go to the source that sorts first. The per-target
    reduction is a map-side-combined ``min_by``, so hot targets are no burden.
    """
    with corpus_graph(spark, tables_dir) as graph:
        frames = _round_frames(graph, iterations - 1)
        per_target = graph.shares(frames[-1]).groupBy(F.col("dst").alias("title")).agg(
            F.min_by(F.struct("share", "src"), F.struct(-F.col("share"), F.col("src"))).alias("_best"),
            F.sum("share").alias("_total"),
        )
        best = per_target.join(graph.pages, "title", "left_semi")
        result = reliable_checkpoint(
            best.select(
                "title",
                F.col("_best.src").alias("source"),
                F.col("_best.share").alias("amount"),
                (F.col("_best.share") / F.col("_total")).alias("share"),
            )
        )
        _release(frames)
        return result


def approx_rank_quantiles(
    spark: SparkSession,
    tables_dir: str,
    quantiles: tuple[float, ...] = (0.5, 0.9, 0.99, 0.999),
    accuracy: int = 100_000,
) -> DataFrame:
    """``q, rank``: approximate rank quantiles after ten rounds.

    ``percentile_approx`` keeps a bounded quantile summary per task and merges
    them; with ``accuracy`` 100000 a returned rank's position is within n/100000
    of ``q * n``, and it is always the rank of some page.
    """
    ranks = page_ranks(spark, tables_dir)
    values = ranks.agg(
        F.percentile_approx("rank", list(quantiles), accuracy).alias("_ranks")
    )
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return values.select(
        F.inline(F.arrays_zip(qs.alias("q"), F.col("_ranks").alias("rank")))
    )


def rank_share_by_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``dump, pages, total_rank, rank_share`` per dump file after ten rounds.

    A page belongs to every dump holding one of its records with links; its
    ten-round rank counts for each of them. ``rank_share`` divides by the total
    rank of all pages, so it shows which imports dominate the ranking.
    """
    lines = read_wiki_lines(spark, tables_dir)
    ranks = page_ranks(spark, tables_dir)
    sources = (
        build_link_graph(lines, keys=("dump",))
        .filter(F.size("links") > 0)
        .select("dump", "title")
        .distinct()
    )
    total = ranks.agg(F.sum("rank")).scalar()
    return (
        sources.join(ranks, "title")
        .groupBy("dump")
        .agg(F.count(F.lit(1)).alias("pages"), F.sum("rank").alias("total_rank"))
        .withColumn("rank_share", F.col("total_rank") / total)
    )


def rank_stability_top100(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """``kept, entered, left``: how the ``k`` best pages change from round 9 to 10.

    ``kept`` counts pages in both cuts, ``entered`` those only in round 10's,
    ``left`` those only in round 9's: the check that ten rounds settle the cut.
    """
    with corpus_graph(spark, tables_dir) as graph:
        frames = _round_frames(graph, 10)
        before = top_pages(frames[8], k).select("title", F.lit(True).alias("_9"))
        after = top_pages(frames[9], k).select("title", F.lit(True).alias("_10"))
        both = before.join(after, "title", "full")
        result = reliable_checkpoint(
            both.agg(
                F.count_if(F.col("_9").isNotNull() & F.col("_10").isNotNull()).alias("kept"),
                F.count_if(F.col("_9").isNull()).alias("entered"),
                F.count_if(F.col("_10").isNull()).alias("left"),
            )
        )
        _release(frames)
        return result
