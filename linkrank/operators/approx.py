"""Bounded-memory estimates: distinct counts, quantiles and heavily linked targets."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HyperLogLog++ relative standard deviation; 1% keeps the estimate within 3%
# of the truth with probability above 99%.
DISTINCT_RSD = 0.01


def approx_distinct(values: DataFrame, column: str) -> DataFrame:
    """One row, ``estimate``: HyperLogLog++ distinct count of ``column``.

    Sketches are built per task and merged; never negative and never above the
    number of non-null values.
    """
    return values.agg(
        F.least(
            F.approx_count_distinct(column, DISTINCT_RSD), F.count(column)
        ).cast("bigint").alias("estimate")
    )


def approx_heavy_targets(
    targets: DataFrame,
    report_share: float = 0.00075,
    error_share: float = 0.0001,
) -> DataFrame:
    """``target, occurrences`` for values drawing about ``report_share`` of all rows or more.

    Spark's frequent-items sketch tracks a fixed number of values; its estimates are off by
    at most 3.5 rows in that number, which is set so that they stay within ``error_share``
    of all rows.
    """
    tracked = math.ceil(3.5 / error_share)
    most = math.ceil(1 / (report_share - error_share))
    sketch = F.expr(f"approx_top_k(target, {most}, {tracked})")
    found = targets.filter("target IS NOT NULL").agg(sketch.alias("top"), F.count("target").alias("total"))
    return (
        found.select("total", F.explode("top").alias("t"))
        .filter(F.col("t.count") >= F.lit(report_share) * F.col("total"))
        .select(F.col("t.item").alias("target"), F.col("t.count").alias("occurrences"))
    )
