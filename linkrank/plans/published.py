"""Jobs over published rankings (``ranking_lines``): parse, per-run tops, merges, diffs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators.order import rank_order, top_k_per_group, with_position
from linkrank.sources import ranking as text_ranking
from linkrank.sources.corpus import read_table
from linkrank.workspace import new_work_dir, set_aside


def read_ranking(
    spark: SparkSession, tables_dir: str, rejects_dir: str | None = None
) -> DataFrame:
    """``line_id, run, title, rank`` for every well-formed published line.

    Malformed lines are saved in ``rejects_dir``, by default a new folder under the
    checkpoint folder, and their number is logged.
    """
    lines = read_table(spark, tables_dir, "ranking_lines")
    rejects_dir = rejects_dir or new_work_dir(spark, "malformed-ranking")
    set_aside(text_ranking.ranking_quarantine(lines), rejects_dir)
    return text_ranking.read_ranking(lines)


def best_per_run(rankings: DataFrame) -> DataFrame:
    """``run, title, rank``: each title once per run, with its greatest rank."""
    return rankings.groupBy("run", "title").agg(F.max("rank").alias("rank"))


def ranking_top_per_run(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """``run, place, title, rank``: the ``k`` best titles of each run."""
    per_run = best_per_run(read_ranking(spark, tables_dir))
    return top_k_per_group(per_run, ["run"], k, rank_order()).select(
        "run", "place", "title", "rank"
    )


def latest_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``title, run, rank``: each title's greatest rank in the newest run listing it.

    Runs order by their label as text. ``max_by`` over (run, rank) picks the
    newest run and, within it, the greatest rank, combining map-side.
    """
    rankings = read_ranking(spark, tables_dir)
    newest = rankings.groupBy("title").agg(
        F.max_by(F.struct("run", "rank"), F.struct("run", "rank")).alias("_best")
    )
    return newest.select("title", F.col("_best.run").alias("run"), F.col("_best.rank").alias("rank"))


def rank_changes(
    spark: SparkSession,
    tables_dir: str,
    before: str = "2026-01",
    after: str = "2026-02",
) -> DataFrame:
    """``title, rank_before, place_before, rank_after, place_after`` between two runs."""
    per_run = best_per_run(read_ranking(spark, tables_dir))

    def placed(run: str, suffix: str) -> DataFrame:
        one = per_run.filter(F.col("run") == run).select("title", "rank")
        return with_position(one, rank_order(), f"place_{suffix}").withColumnRenamed(
            "rank", f"rank_{suffix}"
        )

    return placed(before, "before").join(placed(after, "after"), "title", "full").select(
        "title", "rank_before", "place_before", "rank_after", "place_after"
    )
