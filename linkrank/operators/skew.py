"""Joins in which one key may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key with at least this share of all rows is joined by broadcast.
HOT_SHARE = 0.001


def join_facts(rows: DataFrame, facts: DataFrame, keys: list[str], weight: str, spread: list[str]) -> DataFrame:
    """``rows`` with the column ``fact``: the row of ``facts`` with the same keys, or null.

    ``facts`` has one row per key; its column ``weight`` says how many rows share the key.
    Keys that hold a thousandth of all rows or more, a thousand at most, are broadcast,
    and their rows are spread over all tasks by the columns ``spread``; so no task gets
    all rows of a key. Rows whose key is null get no fact.
    """
    packed = facts.select(*keys, F.struct("*").alias("fact"))
    most = facts.agg(F.sum(weight) * F.lit(HOT_SHARE)).scalar()
    is_hot = F.col("fact").getField(weight) >= most
    tagged = rows.join(F.broadcast(packed.filter(is_hot).withColumnRenamed("fact", "hot")), keys, "left")
    # Rows that have their fact already meet no other; their salt only spreads them.
    salt = F.when(F.col("hot").isNull(), F.lit(0)).otherwise(F.pmod(F.xxhash64(*spread), F.lit(1 << 20)) + 1)
    cold = packed.filter(~is_hot).withColumn("salt", F.lit(0).cast("bigint"))
    return (
        tagged.withColumn("salt", salt.cast("bigint"))
        .join(cold, [*keys, "salt"], "left")
        .select(*[F.col(c) for c in rows.columns], F.coalesce("hot", "fact").alias("fact"))
    )
