"""Mix sources to target weights, counted in words.

A source whose target exceeds its size is taken whole as often as it fits. The
budget that remains is fitted exactly: documents are counted by their length, the
counts are chosen by a bounded knapsack over lengths, and a seeded hash picks that
many documents of each length. Only counts are gathered, one row per length.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.llm.common import WORD, read_table, saved, text_of
from linkrank.operators.order import with_position

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
SEED = 17

#: Half the sums that the knapsack table tells apart, and how many of the longest documents
#: it has room for; what is above is filled from counts in proportion first.
KNAPSACK_SUMS, KNAPSACK_DOCUMENTS = 1 << 16, 8
#: Hash ranges per length: bounds what one task ranks to find a length's cutoff.
HASH_BUCKETS = 4096


def _take_in_turn(sizes: np.ndarray, free: np.ndarray, words: int, order: np.ndarray) -> np.ndarray:
    """Of each size in turn, as many documents as fit ``words``."""
    more = np.zeros_like(free)
    for i in order:
        more[i] = min(free[i], max(0, words) // sizes[i])
        words -= more[i] * sizes[i]
    return more


def _subset_sums(sizes: np.ndarray, free: np.ndarray, most: int, unit: int):
    """Sums up to ``most`` that documents can have, and a function giving a sum's documents.

    One sum is kept per ``unit`` words, the first found; with unit 1 that is every sum.
    """
    held = np.full(most // unit + 1, -1, np.int64)
    held[0] = 0
    by = np.full(len(held), -1, np.int32)
    lots: list[tuple[int, int]] = []
    for i in np.argsort(-sizes.astype(np.int64), kind="stable"):
        left, lot = int(free[i]), 1
        while left > 0 and lot * sizes[i] <= most and held[-1] != most and (unit == 1 or held.min() < 0):
            lot = min(lot, left)
            sums = held[held >= 0] + int(lot * sizes[i])
            sums = sums[sums <= most]
            sums = sums[held[sums // unit] < 0]
            held[sums // unit] = sums
            # Of several sums in one place the last one stays; all of them are new.
            by[sums // unit] = len(lots)
            lots.append((i, lot))
            left, lot = left - lot, lot * 2

    def documents(total: int) -> np.ndarray:
        chosen = np.zeros_like(free)
        while total:
            i, lot = lots[by[total // unit]]
            chosen[i] += lot
            total -= int(lot * sizes[i])
        return chosen

    return held[held >= 0], documents


def fit_budget(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each size to take so that their words come to ``budget``.

    An equal share of every size comes first, then whole documents from the longest
    down until there is room for a few more of them. Subset sums fill that room, so that
    a long document can take the place of many short ones. If the room is larger than the
    table, the table keeps one sum of each range, and short documents held back complete
    them. The result never exceeds ``budget``. It is the greatest sum of the documents
    left if the table holds every sum, and comes near it otherwise. The table has a
    fixed size, however long a document is.
    """
    sizes, counts = sizes.astype(object), counts.astype(object)
    total = sum(sizes * counts)
    if budget >= total:
        return counts.astype(np.int64)
    shortest_first = np.argsort(sizes.astype(np.int64), kind="stable")
    room = KNAPSACK_DOCUMENTS * max(sizes)
    take = counts * max(0, budget - room) // total
    take += _take_in_turn(sizes, counts - take, budget - sum(sizes * take) - room, shortest_first[::-1])
    left = budget - sum(sizes * take)
    unit = left // (2 * KNAPSACK_SUMS) + 1
    held_back = _take_in_turn(sizes, counts - take, KNAPSACK_SUMS if unit > 1 else 0, shortest_first)
    sums, documents = _subset_sums(sizes, counts - take - held_back, left, unit)
    small_sums, small_documents = _subset_sums(sizes, held_back, KNAPSACK_SUMS, 1)
    rest = small_sums[np.searchsorted(small_sums, left - sums, side="right") - 1]
    best = int(np.argmax(sums + rest))
    return (take + documents(int(sums[best])) + small_documents(int(rest[best]))).astype(np.int64)


def _fit_source(lengths: pd.DataFrame) -> pd.DataFrame:
    lengths = lengths.sort_values("size", kind="stable")
    take = fit_budget(
        lengths["size"].to_numpy(), lengths["documents"].to_numpy(), int(lengths["budget"].iloc[0])
    )
    return pd.DataFrame({"key": lengths["key"], "size": lengths["size"], "take": take})


def source_targets(
    sources: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS
) -> DataFrame:
    """Add each source's ``target`` to rows of ``key, source, source_size``.

    Sources in order of their names, null last, take the weights in turn and share
    the total size. A target stops at ``max_repeats`` times its source's size; what it
    leaves is shared again by weight until no target is above. Each step is one
    aggregation over the sources, so their number is free.
    """
    weight = F.get(F.array(*map(F.lit, map(float, weights))), F.col("position") % len(weights))
    placed = saved(
        with_position(sources, [F.col("source").asc_nulls_last()])
        .withColumn("position", (F.col("position") - 1).cast("int"))
        .withColumn("weight", weight),
        "source-weights",
    )
    most = max_repeats * F.col("source_size").cast("double")
    share, before = 0.0, -1.0
    total = placed.agg(F.sum("source_size")).first()[0] or 0
    while share > before:
        full = most <= share * F.col("weight")
        sums = placed.agg(
            F.sum(F.when(full, most).otherwise(0.0)).alias("full"),
            F.sum(F.when(full, 0.0).otherwise(F.col("weight"))).alias("weight"),
        ).first()
        before = share
        if sums.weight:
            share = max(share, (total - sums.full) / sums.weight)
    return placed.select(
        "key", "source_size", F.least(most, share * F.col("weight")).alias("target")
    )


def mix_sources(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[float] = WEIGHTS,
    max_repeats: int = MAX_REPEATS,
    seed: int = SEED,
) -> DataFrame:
    """How often to take each document: ``document, size, source_size, target, copies``.

    ``document`` is the whole input row, ``size`` its number of words, ``copies`` 0 to
    ``max_repeats``. Texts that are null or empty have size 0 and are left out. A null
    source is a source of its own. Rows equal in id and text are chosen together, so
    they may push a source past its target by their repeats. The same input and seed
    give the same mix.
    """
    key = F.coalesce(F.concat(F.lit("="), F.col(source_col)), F.lit(""))
    size = F.regexp_count(text_of(text_col), F.lit(WORD)).cast("bigint")
    order = F.xxhash64(F.lit(seed), F.col(id_col), text_of(text_col))
    slim = saved(
        documents.select(
            key.alias("key"),
            F.col(source_col).alias("source"),
            size.alias("size"),
            order.alias("order"),
        ),
        "document-sizes",
    )
    lengths = slim.groupBy("key", "source", "size").agg(F.count(F.lit(1)).alias("documents"))
    sources = lengths.groupBy("key", "source").agg(
        F.sum(F.col("size") * F.col("documents")).alias("source_size")
    )
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size")))
    targets = saved(
        source_targets(sources, weights, max_repeats)
        .withColumn("whole", F.coalesce(whole, F.lit(0)).cast("int"))
        .withColumn(
            "budget", F.round(F.col("target") - F.col("whole") * F.col("source_size")).cast("bigint")
        ),
        "source-targets",
    )
    # One group holds one row per distinct document length of a source.
    taken = (
        lengths.filter("size > 0")
        .join(targets.filter("budget > 0"), "key")
        .groupBy("key")
        .applyInPandas(_fit_source, "key string, size bigint, take bigint")
        .filter("take > 0")
    )
    bucket = F.shiftrightunsigned("order", 64 - HASH_BUCKETS.bit_length() + 1)
    by_length = Window.partitionBy("key", "size").orderBy("bucket")
    edges = (
        slim.groupBy("key", "size", bucket.alias("bucket"))
        .count()
        .withColumn("up_to", F.sum("count").over(by_length))
        .join(taken, ["key", "size"])
        .withColumn("nth", F.col("take") - F.col("up_to") + F.col("count"))
        .filter("nth BETWEEN 1 AND count")
        .select("key", "size", "bucket", "nth")
    )
    in_bucket = Window.partitionBy("key", "size", "bucket").orderBy("unsigned")
    # Signed order differs from the buckets' order, so compare with the sign flipped.
    unsigned = F.col("order").bitwiseXOR(F.lit(-(1 << 63)))
    cutoffs = (
        slim.withColumn("bucket", bucket)
        .withColumn("unsigned", unsigned)
        .join(edges, ["key", "size", "bucket"])
        .withColumn("place", F.row_number().over(in_bucket))
        .filter("place = nth")
        .select("key", "size", F.col("unsigned").alias("cutoff"))
    )
    rows = documents.select(
        F.struct("*").alias("document"),
        key.alias("key"),
        size.alias("size"),
        order.bitwiseXOR(F.lit(-(1 << 63))).alias("unsigned"),
    )
    chosen = F.coalesce(F.col("unsigned") <= F.col("cutoff"), F.lit(False)).cast("int")
    return (
        rows.join(targets, "key")
        .join(cutoffs, ["key", "size"], "left")
        .select(
            "document",
            "size",
            F.col("source_size").cast("bigint").alias("source_size"),
            "target",
            F.when(F.col("size") > 0, F.col("whole") + chosen).otherwise(0).alias("copies"),
        )
    )


def mix_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its size, its source's size and target, and the words taken."""
    return mix_sources(read_table(spark, tables_dir, "documents")).select(
        "document.doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("copies")).cast("bigint").alias("taken"),
    )
