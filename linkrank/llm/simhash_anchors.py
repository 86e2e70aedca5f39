"""Near-duplicate documents by SimHash, found through a covering code.

Fingerprints have 64 bits, cut into three blocks. Anchors are the words of the
binary Golay code of length 23, which covers every block within three bits. If two
fingerprints differ in at most ``max_bits`` bits, some blocks hold only their share
of the difference; there, one fingerprint's nearest anchor lies within covering
radius plus that share of the other. So each fingerprint is sent to every anchor
within that distance and compared, per anchor, with those whose nearest one it is.
No link is lost, and nothing is compared across anchors.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.common import read_table, saved, text_of
from linkrank.llm.components import connected_components
from linkrank.operators.skew import join_facts

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42

#: Shift and width of the three blocks of a fingerprint.
BLOCKS = ((0, 22), (22, 21), (43, 21))
CODE_LENGTH, CODE_RADIUS, CODE_GENERATOR = 23, 3, 0b110001110101

#: An anchor with more fingerprints of its own than this, and than a thousandth of
#: all, is compared in several tasks.
LEAST_SHARE = 4096
#: Bits counted at once when a long text's hashes are summed.
COUNTED_AT_ONCE = 1 << 16


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a text's word shingles, as a signed 64-bit number."""
    # On bytes, lower() and split() know ASCII letters and blanks only.
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shingles = (
        map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
        if len(words) > shingle_words
        else [b" ".join(words)]
    )
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), COUNTED_AT_ONCE):
        part = hashes[i : i + COUNTED_AT_ONCE].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Column of SimHash fingerprints (null or blank text: 0)."""

    def batches(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in texts:
            yield pd.Series([simhash(t, shingle_words) for t in part], dtype="int64")

    return F.pandas_udf(batches, "bigint")(text)


def _syndromes(values: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit words by the code's generator: 0 for code words."""
    rest = values.copy()
    for i in range(CODE_LENGTH - 1, 10, -1):
        rest ^= np.where(rest >> i & 1, CODE_GENERATOR << (i - 11), 0)
    return rest


def _anchor_offsets(spare: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per syndrome, what to xor to a word to reach each anchor near enough.

    Returns first place and number per syndrome, then offsets and by how many bits each
    lies beyond the covering radius (``spare`` at most). The nearest anchor is first.
    """
    # All sums of the generator's shifts: testing all 2**23 words would take 300 MB.
    code = np.zeros(1, np.int64)
    for shift in range(CODE_LENGTH - CODE_GENERATOR.bit_length() + 1):
        code = np.concatenate([code, code ^ (CODE_GENERATOR << shift)])
    code.sort()
    single = 1 << np.arange(CODE_LENGTH, dtype=np.int64)
    errors = [np.zeros(1, np.int64)]
    for n in range(1, CODE_RADIUS + 1):
        errors.append(np.array([sum(c) for c in combinations(single.tolist(), n)], np.int64))
    error = np.zeros(1 << 11, np.int64)
    every = np.concatenate(errors)
    error[_syndromes(every)] = every
    places, offsets, beyond = [], [], []
    for e in error:
        distance = np.bitwise_count(code ^ e)
        near = np.flatnonzero(distance <= CODE_RADIUS + spare)
        near = near[np.argsort(distance[near], kind="stable")]
        places.append(len(near))
        offsets.append(code[near] ^ e)
        beyond.append(np.maximum(distance[near].astype(np.int64) - CODE_RADIUS, 0))
    count = np.array(places)
    return np.cumsum(count) - count, count, np.concatenate(offsets), np.concatenate(beyond)


def _covering_anchors(blocks_together: int, max_bits: int):
    """A function from Arrow batches of fingerprints to ``anchor, home, fingerprint`` rows."""
    spare = max_bits * blocks_together // len(BLOCKS)

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, count, offsets, beyond = _anchor_offsets(spare)
        for batch in batches:
            prints = batch.column(0).to_numpy().view(np.uint64)
            for number, chosen in enumerate(combinations(BLOCKS, blocks_together)):
                row = np.arange(len(prints))
                anchor = np.full(len(prints), number, np.int64)
                over = np.zeros(len(prints), np.int64)
                home = np.ones(len(prints), bool)
                for shift, width in chosen:
                    value = (prints[row] >> np.uint64(shift) & np.uint64((1 << width) - 1)).astype(np.int64)
                    syndrome = _syndromes(value)
                    n = count[syndrome]
                    back = np.repeat(np.arange(len(row)), n)
                    nth = np.arange(len(back)) - np.repeat(np.cumsum(n) - n, n)
                    at = first[syndrome][back] + nth
                    over_now = over[back] + beyond[at]
                    keep = over_now <= spare
                    back, at = back[keep], at[keep]
                    anchor = anchor[back] << CODE_LENGTH | (value[back] ^ offsets[at])
                    row, over, home = row[back], over_now[keep], home[back] & (nth[keep] == 0)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor), pa.array(home), pa.array(prints[row].view(np.int64))],
                    ["anchor", "home", "fingerprint"],
                )

    return anchors


def _forest(near: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links of a spanning forest of a two-sided graph given as a matrix."""
    rows_left = near.any(axis=1)
    cols_left = np.ones(near.shape[1], bool)
    while rows_left.any():
        frontier = np.array([int(np.argmax(rows_left))])
        rows_left[frontier] = False
        while len(frontier):
            block = near[frontier] & cols_left
            cols = np.flatnonzero(block.any(axis=0))
            yield from zip(frontier[np.argmax(block[:, cols], axis=0)], cols)
            cols_left[cols] = False
            reached = near[:, cols] & rows_left[:, None]
            rows = np.flatnonzero(reached.any(axis=1))
            yield from zip(rows, cols[np.argmax(reached[rows], axis=1)] if len(cols) else cols)
            rows_left[rows] = False
            frontier = rows


def _near_links(max_bits: int):
    """Compare an anchor's own fingerprints with all sent to it; return enough links.

    A dense group yields a spanning forest, never all its pairs.
    """

    def compare(table: pa.Table) -> pa.Table:
        side = table.column("own").to_numpy()
        prints = table.column("fingerprint").to_numpy().view(np.uint64)
        own, sent = np.unique(prints[side]), np.unique(prints[~side])
        low, high = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        step = max(1, (1 << 24) // max(1, len(sent)))
        for i in range(0, len(own), step):
            part = own[i : i + step]
            near = np.empty((len(part), len(sent)), bool)
            # Differences take eight times the room of the result, so few rows at a time.
            rows_at_once = max(1, (1 << 20) // max(1, len(sent)))
            for j in range(0, len(part), rows_at_once):
                near[j : j + rows_at_once] = (
                    np.bitwise_count(part[j : j + rows_at_once, None] ^ sent[None, :]) <= max_bits
                )
            if np.count_nonzero(near) > 2 * (len(part) + len(sent)):
                rows, cols = (np.array(x, np.int64) for x in zip(*_forest(near)))
            else:
                rows, cols = np.nonzero(near)
            a, b = part[rows], sent[cols]
            low.append(a[a != b].view(np.int64))
            high.append(b[a != b].view(np.int64))
        return pa.table({"a": np.concatenate(low), "b": np.concatenate(high)})

    return compare


def near_links(prints: DataFrame, max_bits: int = MAX_BITS, blocks_together: int = 1) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints at most ``max_bits`` bits apart.

    ``prints`` has one column of distinct fingerprints. The links hold every
    connection, directly or through others. With ``blocks_together`` 1 each fingerprint
    goes to about 16 anchors out of 12,288; with 2 to about 180 out of 50 million,
    which suits billions of distinct fingerprints.
    """
    sent = prints.mapInArrow(
        _covering_anchors(blocks_together, max_bits), "anchor bigint, home boolean, fingerprint bigint"
    )
    # At most three anchors in a thousandth of all fingerprints each: 3,000 rows.
    share = F.greatest(F.lit(LEAST_SHARE), F.lit(prints.count() // 1000))
    crowded = (
        sent.filter("home")
        .groupBy("anchor")
        .count()
        .filter(F.col("count") > share)
        .select("anchor", F.ceil(F.col("count") / share).cast("int").alias("parts"))
    )
    own = F.explode(F.when(F.col("home"), F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(False))))
    parts = F.coalesce("parts", F.lit(1))
    mine = F.pmod(F.xxhash64("fingerprint"), parts).cast("int")
    tiles = (
        sent.join(F.broadcast(crowded), "anchor", "left")
        .select("anchor", "fingerprint", parts.alias("parts"), mine.alias("mine"), own.alias("own"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select(
            "anchor",
            F.when(F.col("own"), F.col("mine")).otherwise(F.col("other")).alias("row"),
            F.when(F.col("own"), F.col("other")).otherwise(F.col("mine")).alias("col"),
            "own",
            "fingerprint",
        )
    )
    return tiles.groupBy("anchor", "row", "col").applyInArrow(_near_links(max_bits), "a bigint, b bigint")


def near_duplicate_groups(
    marked: DataFrame, id_col: str, max_bits: int = MAX_BITS, blocks_together: int = 1
) -> DataFrame:
    """Add ``component_id`` and ``stays`` to rows with a ``fingerprint``.

    Fingerprints at most ``max_bits`` apart are linked; a component is all that links
    reach. ``component_id`` is its smallest id (null if no row of it has one), and
    ``stays`` is true for exactly one row of it, one with that id.

    ``marked`` is read more than once and must be a stored table whose column ``row``
    numbers its rows.
    """
    first = F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), F.col("row").alias("row"))
    prints = saved(
        marked.groupBy("fingerprint").agg(F.min(first).alias("first"), F.count(F.lit(1)).alias("documents")),
        "fingerprints",
    )
    components = connected_components(
        near_links(prints.select("fingerprint"), max_bits, blocks_together)
    ).withColumnRenamed("node", "fingerprint")
    rooted = saved(
        prints.join(components, "fingerprint", "left").withColumn(
            "root", F.coalesce("root", "fingerprint")
        ),
        "fingerprint-groups",
    )
    firsts = rooted.groupBy("root").agg(F.min("first").alias("first"), F.count(F.lit(1)).alias("fingerprints"))
    # Both joins may meet a group that holds a large share of all rows.
    groups = saved(
        join_facts(rooted.select("fingerprint", "documents", "root"), firsts, ["root"], "fingerprints", ["fingerprint"])
        .select("fingerprint", "documents", "fact.first"),
        "fingerprint-firsts",
    )
    return join_facts(marked, groups, ["fingerprint"], "documents", ["row"]).select(
        *marked.columns,
        F.col("fact.first.id").alias("component_id"),
        (F.col("row") == F.col("fact.first.row")).alias("stays"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """The documents with one row left of each near-duplicate group, same columns.

    Texts without words share the fingerprint 0 and form one group. Repeated rows are
    duplicates of each other. An empty table stays empty.
    """
    marked = saved(
        documents.select(
            F.struct("*").alias("document"),
            F.col(id_col).alias("id"),
            fingerprint(text_of(text_col), shingle_words).alias("fingerprint"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "fingerprinted",
    )
    return near_duplicate_groups(marked, "id", max_bits).filter("stays").select("document.*")


def near_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its fingerprint and the smallest id of its near-duplicate group."""
    marked = saved(
        read_table(spark, tables_dir, "documents").select(
            "doc_id",
            fingerprint(text_of("text")).alias("fingerprint"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "fingerprinted",
    )
    return near_duplicate_groups(marked, "doc_id").select(
        "doc_id",
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
    )
