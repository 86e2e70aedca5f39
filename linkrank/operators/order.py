"""Orderings: full rankings with dense positions, top-k cuts, per-group top-k.

The order is always rank descending, then title ascending by UTF-8 bytes (the
default binary collation); rows equal in both are interchangeable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.workspace import reliable_checkpoint

# monotonically_increasing_id puts the partition index above the low 33 bits.
_PARTITION_SHIFT = 33


def rank_order(rank: str = "rank", title: str = "title") -> list[Column]:
    return [F.col(rank).desc(), F.col(title).asc()]


def with_position(
    df: DataFrame, order: Sequence[Column], name: str = "position"
) -> DataFrame:
    """Add a dense 1-based position in ``order`` without moving rows to one task.

    The sort is range partitioned. Each row takes an id made of its partition
    index and its offset within the partition; the row counts per partition (one
    small row per partition, a bound set by the partition count, not the data)
    are summed into starting offsets and broadcast back. The sorted, tagged rows
    are checkpointed first so both uses see the same partitions.
    """
    tagged = reliable_checkpoint(
        df.orderBy(*order).withColumn("_row_id", F.monotonically_increasing_id())
    )
    part = F.shiftright(F.col("_row_id"), _PARTITION_SHIFT)
    offsets = (
        tagged.groupBy(part.alias("_part"))
        .agg(F.count(F.lit(1)).alias("_rows"))
        .withColumn(
            "_start",
            F.sum("_rows").over(
                Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .select("_part", F.coalesce("_start", F.lit(0)).alias("_start"))
    )
    local = F.col("_row_id") - F.shiftleft(F.col("_part"), _PARTITION_SHIFT)
    return (
        tagged.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_start") + local + 1).cast("bigint"))
        .drop("_part", "_start", "_row_id")
    )


def sort_ranking(ranking: DataFrame) -> DataFrame:
    """Every row of ``(title, rank)`` with its place: ``position, title, rank``."""
    return with_position(ranking.select("title", "rank"), rank_order()).select(
        "position", "title", "rank"
    )


def top_k(
    df: DataFrame, k: int, order: Sequence[Column], name: str = "position"
) -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based position.

    Each task keeps its own best ``k`` before anything moves, so at most
    ``k`` rows per task reach the final merge.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(
        name, F.row_number().over(Window.orderBy(*order)).cast("int")
    )


def top_pages(ranking: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` best rows of ``(title, rank)``: ``position, title, rank``."""
    return top_k(ranking.select("title", "rank"), k, rank_order()).select(
        "position", "title", "rank"
    )


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    k: int,
    order: Sequence[Column],
    name: str = "place",
) -> DataFrame:
    """The first ``k`` rows of each group with their 1-based place.

    Spark applies the ``place <= k`` limit to each task's rows before the
    shuffle, so a group holding a large share of all rows sends at most ``k``
    rows per task.
    """
    window = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(window).cast("int")).filter(
        F.col(name) <= k
    )
