"""Mine hard negatives: rows of another label that score almost like a positive.

All pairs of an anchor and a row above a score threshold are found by a threshold join.
Its inverted index leaves out a row's weakest dimensions as long as their norm alone
cannot reach the threshold. Scores are summed over the indexed dimensions, and a pair is
dropped once the norms of what remains cannot lift it to the threshold. Thresholds start
high and go down until every anchor's window holds as many rows as are wanted.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.common import saved
from linkrank.operators.order import top_k_per_group

POSITIVES = NEGATIVES = 5
#: A negative scores at least this percentage of the positive, and no more than it.
LEAST_PERCENT = 80
#: Components are multiplied by this and rounded down, so that scores are exact.
SCALE = 256
SHARD_ROWS, ANCHOR_BLOCK, INDEX_DIMENSIONS = 8_192, 256, 8
#: So many blocks of anchors at most, about, meet a shard in one task at a time.
LOT_BLOCKS = 64
#: How far down a window the threshold lies in each round.
DEPTHS = (1 / 16, 1 / 4, 1)

FOUND = "row bigint, high bigint, id bigint, score bigint"


def _tail_norms(vectors: np.ndarray) -> np.ndarray:
    """Per vector and block of dimensions, the norm from that block on (0 after the last)."""
    squares = np.add.reduceat(vectors**2, np.arange(0, vectors.shape[1], INDEX_DIMENSIONS), axis=1)
    tails = np.cumsum(squares[:, ::-1], axis=1)[:, ::-1]
    return np.sqrt(np.concatenate([tails, np.zeros((len(vectors), 1))], axis=1))


def pairs_above(
    queries: np.ndarray, rows: np.ndarray, least: np.ndarray, allowed: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All allowed pairs whose inner product is at least the query's ``least``.

    Components are whole numbers as floats, so products are exact. Returns the pairs'
    queries, rows and products.
    """
    # Strong dimensions come first, so that little remains after them.
    order = np.argsort(-(rows**2).sum(axis=0), kind="stable")
    queries, rows = queries[:, order], rows[:, order]
    query_tails, row_tails = _tail_norms(queries), _tail_norms(rows)
    blocks = row_tails.shape[1] - 1
    lengths = np.maximum(query_tails[:, 0], 1e-9)
    # A row's last blocks are left out of the index while their norm stays below this.
    reach = (np.where(lengths > 1e-9, (least - 0.5) / lengths, -np.inf)).min()
    indexed = (row_tails[:, :-1] >= reach).sum(axis=1)
    partial = np.zeros((len(queries), len(rows)))
    alive = np.flatnonzero(indexed > 0)
    for block in range(blocks):
        alive = alive[indexed[alive] > block]
        if not len(alive):
            break
        part = slice(block * INDEX_DIMENSIONS, (block + 1) * INDEX_DIMENSIONS)
        partial[:, alive] += queries[:, part] @ rows[alive, part].T
        # What remains of a row can add no more than the product of both norms.
        rest = query_tails[:, block + 1 : block + 2] * row_tails[alive, block + 1]
        hopeless = ~(partial[:, alive] + rest >= least[:, None] - 0.5).any(axis=0)
        indexed[alive[hopeless]] = 0
        alive = alive[~hopeless]
    rest = np.take_along_axis(query_tails, np.broadcast_to(indexed, partial.shape), 1)
    rest *= row_tails[np.arange(len(rows)), indexed]
    query, row = np.nonzero(allowed & (indexed > 0) & (partial + rest >= least[:, None] - 0.5))
    scores = partial[query, row]
    open_rows = np.flatnonzero(indexed[row] < blocks)
    for at in range(0, len(open_rows), 1 << 15):
        some = open_rows[at : at + (1 << 15)]
        scores[some] = np.einsum("ij,ij->i", queries[query[some]], rows[row[some]])
    kept = scores >= least[query]
    return query[kept], row[kept], scores[kept]


def fill_windows(
    queries: np.ndarray,
    rows: np.ndarray,
    ids: np.ndarray,
    allowed: np.ndarray,
    window: tuple[np.ndarray, np.ndarray, np.ndarray],
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best rows in each window of scores: the windows, rows and scores found.

    ``window`` holds each window's query, lowest and highest score. Ties go to the
    smaller id.
    """
    of, low, high = window
    longest = math.sqrt((rows**2).sum(axis=1).max(initial=0))
    bound = np.ceil(np.sqrt((queries**2).sum(axis=1)) * longest)[of] + 1
    low, high = np.maximum(low, -bound), np.minimum(high, bound)
    waiting = np.flatnonzero(low <= high)
    found = []
    for depth in DEPTHS:
        if not len(waiting):
            break
        threshold = np.maximum(low, np.floor(high - (high - low) * depth))
        asked = np.unique(of[waiting])
        least = np.full(len(queries), np.inf)
        np.minimum.at(least, of[waiting], threshold[waiting])
        query, row, score = pairs_above(queries[asked], rows, least[asked], allowed[asked])
        order = np.lexsort((ids[row], -score, query))
        query, row, score = asked[query[order]], row[order], score[order]
        starts, ends = np.searchsorted(query, of[waiting]), np.searchsorted(query, of[waiting], "right")
        full = np.zeros(len(waiting), bool)
        for i, (w, start, end) in enumerate(zip(waiting, starts, ends)):
            # Scores fall within a query, so a window is one stretch of its pairs.
            first = start + np.searchsorted(-score[start:end], -high[w])
            last = start + np.searchsorted(-score[start:end], -threshold[w], "right")
            full[i] = last - first >= k or threshold[w] <= low[w]
            if full[i]:
                place = np.arange(first, min(last, first + k))
                found.append((np.full(len(place), w), row[place], score[place]))
        waiting = waiting[~full]
    if not found:
        return np.zeros(0, int), np.zeros(0, int), np.zeros(0)
    return tuple(np.concatenate(c) for c in zip(*found))


def _pack(columns: list[str]):
    """One row per group: keys, and each column's values as bytes of whole numbers."""

    def pack(group: pa.Table) -> pa.Table:
        packed = {c: group.column(c).slice(0, 1) for c in ("size", "part")}
        for c in columns:
            values = group.column(c).combine_chunks()
            flat = values.flatten() if pa.types.is_list(values.type) else values
            packed[c] = pa.array([flat.to_numpy(zero_copy_only=False).astype("<i8").tobytes()], pa.binary())
        return pa.table(packed)

    schema = "size int, part int, " + ", ".join(f"{c} binary" for c in columns)
    return lambda frame: frame.groupBy("size", "part").applyInArrow(pack, schema)


def _searcher(same_label: bool, k: int, percent: int):
    def search(blocks: pa.Table, shard: pa.Table) -> pa.Table:
        found = {"row": [], "high": [], "id": [], "score": []}
        for s in shard.to_pylist():
            rows = np.frombuffer(s["vector"], "<i8").reshape(-1, s["size"]).astype(np.float64)
            ids, labels = np.frombuffer(s["id"], "<i8"), np.frombuffer(s["label"], "<i8")
            for at in range(blocks.num_rows):
                r = blocks.slice(at, 1).to_pylist()[0]
                column = {c: np.frombuffer(v, "<i8") for c, v in r.items() if isinstance(v, bytes)}
                queries = column["a_vector"].reshape(-1, r["size"]).astype(np.float64)
                equal = column["a_label"][:, None] == labels[None, :]
                allowed = (equal == same_label) & (column["a_id"][:, None] != ids[None, :])
                of = np.repeat(np.arange(len(queries)), column["n_highs"])
                high = column["highs"]
                low = -(-percent * high // 100) if not same_label else np.full(len(high), -(1 << 62))
                window, row, score = fill_windows(
                    queries, rows, ids, allowed, (of, low.astype(float), high.astype(float)), k
                )
                found["row"].append(column["row"][of[window]])
                found["high"].append(high[window])
                found["id"].append(ids[row])
                found["score"].append(score.astype(np.int64))
        return pa.table({c: np.concatenate([np.zeros(0, np.int64), *v]) for c, v in found.items()})

    return search


def _best(
    anchors: DataFrame, shards: DataFrame, n_shards: int, n_lots: int, same_label: bool, k: int, percent: int
) -> DataFrame:
    """The ``k`` best rows of all shards per anchor and window: ``row, high, place, id, score``.

    Every block of anchors meets every shard once. They meet in groups of one shard and one
    lot of blocks, both of bounded size, so nothing is collected for a broadcast.
    """
    blocks = _pack(["row", "a_id", "a_label", "a_vector", "n_highs", "highs"])(anchors)
    keys = ["size", "part", "lot"]
    every_shard = F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1)))
    every_lot = F.explode(F.sequence(F.lit(0), F.lit(n_lots - 1)))
    asked = blocks.withColumn("lot", F.pmod("part", F.lit(n_lots))).withColumn("part", every_shard)
    found = (
        asked.groupBy(*keys)
        .cogroup(shards.withColumn("lot", every_lot).groupBy(*keys))
        .applyInArrow(_searcher(same_label, k, percent), FOUND)
    )
    return top_k_per_group(found, ["row", "high"], k, [F.col("score").desc(), F.col("id")], "place")


def whole_components(vectors: DataFrame, vector_col: str, scale: int) -> DataFrame:
    """Rows with finite vectors, each component times ``scale`` and rounded down."""
    x = F.col(vector_col)
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))
    return vectors.filter(x.isNotNull() & F.coalesce(finite, F.lit(False)) & (F.size(x) > 0)).withColumn(
        vector_col, F.transform(x, lambda v: F.floor(v.cast("double") * scale))
    )


def mine_hard_negatives(
    vectors: DataFrame,
    anchors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    least_percent: int = LEAST_PERCENT,
    scale: int = SCALE,
) -> DataFrame:
    """For each anchor and positive, the best rows of other labels in the positive's window.

    Components times ``scale`` are rounded down to whole numbers; a score is the inner
    product of two such vectors (below 2**53). An anchor's positives are its
    ``positives`` best rows of the same label. A positive's negatives are the best
    ``negatives`` rows of other labels that score at least ``least_percent`` of it and no
    more than it, so none if its score is below 0. Ties go to the smaller id.

    Columns: ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.
    Rows without id or label, and vectors that are null, empty or hold null or non-finite
    components, take no part; vectors are compared with those of their own length only.
    Rows that share an anchor's id are never its positives or negatives; other repeated
    rows count each on their own. An empty table gives an empty result.
    """

    def prepared(frame: DataFrame) -> DataFrame:
        given = frame.filter(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
        return whole_components(given, vector_col, scale).select(
            F.col(id_col).cast("bigint").alias("id"),
            F.xxhash64(label_col).alias("label"),
            F.col(vector_col).alias("vector"),
            F.size(vector_col).alias("size"),
        )

    def dealt(frame: DataFrame, key: str, n: int, size: int) -> DataFrame:
        return frame.withColumn("part", F.pmod(F.xxhash64(key), F.lit(max(1, math.ceil(n / size)))).cast("int"))

    rows = saved(prepared(vectors), "vectors")
    n = rows.count()
    shards = saved(_pack(["id", "label", "vector"])(dealt(rows, "id", n, SHARD_ROWS)), "vector-shards")
    n_shards = max(1, math.ceil(n / SHARD_ROWS))
    asked = saved(
        prepared(anchors).select(
            F.monotonically_increasing_id().alias("row"),
            "size",
            *[F.col(c).alias(f"a_{c}") for c in ("id", "label", "vector")],
        ),
        "anchors",
    )
    n_asked = asked.count()
    n_lots = max(1, math.ceil(n_asked / (ANCHOR_BLOCK * LOT_BLOCKS)))

    def best(highs: DataFrame, same_label: bool, k: int) -> DataFrame:
        windows = dealt(highs.withColumn("n_highs", F.size("highs")), "row", n_asked, ANCHOR_BLOCK)
        return _best(windows, shards, n_shards, n_lots, same_label, k, least_percent)

    everything = asked.withColumn("highs", F.array(F.lit(1 << 62)))
    found = saved(
        best(everything, True, positives).select(
            "row", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")
        ),
        "positives",
    )
    highs = found.groupBy("row").agg(F.collect_set("positive_score").alias("highs"))
    closest = best(asked.join(highs, "row"), False, negatives).withColumnRenamed("high", "positive_score")
    return (
        found.join(closest, ["row", "positive_score"])
        .join(asked.select("row", F.col("a_id").alias("anchor_id")), "row")
        .select(
            "anchor_id",
            "positive_id",
            F.col("place").alias("rank"),
            F.col("id").alias("negative_id"),
            "positive_score",
            F.col("score").alias("negative_score"),
        )
    )
