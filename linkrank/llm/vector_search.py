"""Nearest neighbours by inner product, with a vantage-point tree per shard.

Vectors get one more component that gives all of them the same length; then the
largest inner product is the shortest distance, and the triangle inequality holds.
Vectors are dealt to shards of bounded size at random. Each shard's tree splits its
vectors by their distance from a vantage point; a search skips a branch if even its
nearest possible vector is too far, where ``factor`` relaxes what is too far. With
factor 1 no neighbour is lost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.common import read_table, saved
from linkrank.operators.order import top_k_per_group

NEIGHBOURS = 20
QUERY_STEP = 20
#: Branches whose nearest possible vector is farther than the current worst
#: neighbour's distance divided by this factor are skipped.
FACTOR = 1.25

SHARD_VECTORS, LEAF_VECTORS, QUERY_BLOCK = 16_384, 256, 1_024
#: Found beyond the wanted number, so that exact scores decide ties at the end.
SPARE = 4

NODE = np.dtype([("first", "<i4"), ("last", "<i4"), ("skip", "<i4"), ("parent", "<i4"), ("near", "<f8"), ("far", "<f8"), ("vantage", "<i4")])


def usable(vectors: DataFrame, vector_col: str) -> DataFrame:
    """Rows whose vector is neither null, zero, nor holds null, NaN or infinity."""
    x = F.col(vector_col)
    finite = F.forall(
        x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf")))
    )
    return vectors.filter(
        x.isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists(x, lambda v: v != 0)
    )


def _distances(points: np.ndarray, heights: np.ndarray, to: int) -> np.ndarray:
    """Distance of every point from point ``to``, the added component included."""
    square = ((points - points[to]) ** 2).sum(axis=1) + (heights - heights[to]) ** 2
    return np.sqrt(square)


def build_tree(points: np.ndarray, longest: float, seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Order of the points and the tree's nodes, parents before children.

    A node covers ``order[first:last]``; ``near`` and ``far`` bound the distance of its
    points from its parent's vantage point, and ``skip`` is the next node outside it.
    """
    random = np.random.default_rng(seed)
    heights = np.sqrt(np.maximum(longest**2 - (points**2).sum(axis=1), 0))
    order = np.arange(len(points))
    nodes: list[list] = []

    def grow(first: int, last: int, parent: int, near: float, far: float) -> None:
        node = [first, last, 0, parent, near, far, -1]
        nodes.append(node)
        number = len(nodes) - 1
        if last - first > LEAF_VECTORS:
            node[6] = int(order[random.integers(first, last)])
            members = order[first:last]
            away = _distances(points[members], heights[members], int(np.flatnonzero(members == node[6])[0]))
            by_distance = np.argsort(away, kind="stable")
            order[first:last], away = members[by_distance], away[by_distance]
            half = (last - first) // 2
            grow(first, first + half, number, away[0], away[half - 1])
            grow(first + half, last, number, away[half], away[-1])
        node[2] = len(nodes)

    grow(0, len(points), -1, 0.0, math.inf)
    return order, np.array([tuple(n) for n in nodes], NODE)


def search_tree(
    queries: np.ndarray,
    query_ids: np.ndarray,
    points: np.ndarray,
    ids: np.ndarray,
    alone: np.ndarray,
    nodes: np.ndarray,
    longest: float,
    k: int,
    factor: float,
) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best points of each query in a shard: positions (-1: none) and products.

    ``points`` are in tree order. ``ids`` holds each point's smallest id, ``alone`` whether
    it has no other; points with the query's own id alone are passed over.
    """
    n = len(queries)
    best = np.full((n, k), -np.inf)
    found = np.full((n, k), -1)
    lengths = (queries**2).sum(axis=1) + longest**2

    def look(who: np.ndarray, first: int, last: int) -> None:
        products = queries[who] @ points[first:last].T
        own = query_ids[who][:, None] == ids[None, first:last]
        products[own & alone[None, first:last]] = -np.inf
        better = (products > best[who, -1:]).any(axis=1)
        who, products = who[better], products[better]
        if len(who):
            merged = np.concatenate([best[who], products], axis=1)
            places = np.concatenate(
                [found[who], np.broadcast_to(np.arange(first, last), products.shape)], axis=1
            )
            top = np.argsort(-merged, axis=1, kind="stable")[:, :k]
            best[who] = np.take_along_axis(merged, top, 1)
            found[who] = np.take_along_axis(places, top, 1)

    vantage = {}
    for i in np.flatnonzero(nodes["vantage"] >= 0):
        product = queries @ points[nodes["vantage"][i]]
        vantage[i] = np.sqrt(np.maximum(lengths - 2 * product, 0))
    # First the leaf on each query's own side of every split: it gives a first limit.
    leaf = np.zeros(n, int)
    while (inner := nodes["vantage"][leaf] >= 0).any():
        for i in np.unique(leaf[inner]):
            who = np.flatnonzero(leaf == i)
            outer = nodes["skip"][i + 1]
            leaf[who] = np.where(vantage[i][who] <= nodes["far"][i + 1], i + 1, outer)
    for i in np.unique(leaf):
        look(np.flatnonzero(leaf == i), nodes["first"][i], nodes["last"][i])
    # Then all nodes in order; a query leaves out the branches that are too far for it.
    resumes = np.zeros(n, int)
    for i, node in enumerate(nodes):
        who = np.flatnonzero(resumes <= i)
        if node["parent"] >= 0 and len(who):
            away = vantage[node["parent"]][who]
            least = np.maximum(np.maximum(node["near"] - away, away - node["far"]), 0)
            limit = np.sqrt(np.maximum(lengths[who] - 2 * np.maximum(best[who, -1], -1e300), 0))
            far = least * factor > limit
            resumes[who[far]] = node["skip"]
            who = who[~far]
        if node["vantage"] < 0:
            who = who[leaf[who] != i]
            if len(who):
                look(who, node["first"], node["last"])
    found[np.isneginf(best)] = -1
    return found, best


def _equals_at_limit(
    query: np.ndarray, own: int, points: np.ndarray, ids: np.ndarray, alone: np.ndarray, limit: float, k: int
) -> np.ndarray:
    """The ``k`` best of all points that reach ``limit``, by exact product, then smallest id."""
    reach = np.flatnonzero((points @ query >= limit) & ~((ids == own) & alone))
    exact = np.array([_exact(query, points[i]) for i in reach])
    return reach[np.lexsort((ids[reach], -exact))[:k]]


def _tree_row(longest: float):
    def build(shard: pa.Table) -> pa.Table:
        ids = shard.column("id").to_numpy()
        points = np.stack(shard.column("vector").to_pylist()).astype(np.float64)
        # Equal vectors are one point; ``ids`` lists the ids of each, smallest first.
        by_id = np.argsort(ids, kind="stable")
        points, point = np.unique(points[by_id], axis=0, return_inverse=True)
        order, nodes = build_tree(points, longest)
        inverse = np.argsort(order)
        place = inverse[point.reshape(-1)]
        ids = ids[by_id][np.argsort(place, kind="stable")]
        inner = nodes["vantage"] >= 0
        nodes["vantage"][inner] = inverse[nodes["vantage"][inner]]
        return pa.table(
            {
                "size": shard.column("size").slice(0, 1),
                "shard": shard.column("shard").slice(0, 1),
                "ids": pa.array([ids.astype("<i8").tobytes()], pa.binary()),
                "ends": pa.array([np.cumsum(np.bincount(place)).astype("<i8").tobytes()], pa.binary()),
                "points": pa.array([points[order].tobytes()], pa.binary()),
                "nodes": pa.array([nodes.tobytes()], pa.binary()),
            }
        )

    return build


def _exact(a: np.ndarray, b: np.ndarray) -> float:
    """Inner product with one rounding: products of 32-bit components are exact."""
    return math.fsum(a * b)


def _searcher(longest: float, k: int, factor: float):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                size = r["size"]
                points = np.frombuffer(r["points"]).reshape(-1, size)
                ids, nodes = np.frombuffer(r["ids"], "<i8"), np.frombuffer(r["nodes"], NODE)
                queries = np.array(r["queries"], np.float64)
                query_ids = np.array(r["query_ids"], np.int64)
                ends = np.frombuffer(r["ends"], "<i8")
                starts = np.concatenate([[0], ends[:-1]])
                alone = ids[starts] == ids[ends - 1]
                found, best = search_tree(
                    queries, query_ids, points, ids[starts], alone, nodes, longest, k + SPARE, factor
                )
                # If even the spare ones equal the last wanted, more points may: look at all.
                blur = 1e-12 * longest**2
                for i in np.flatnonzero((best[:, -1] >= best[:, k - 1] - blur) & (found[:, -1] >= 0)):
                    at_limit = _equals_at_limit(
                        queries[i], query_ids[i], points, ids[starts], alone, best[i, k - 1] - blur, k + SPARE
                    )
                    found[i] = -1
                    found[i, : len(at_limit)] = at_limit
                row, col = np.nonzero(found >= 0)
                at = found[row, col]
                scores = np.array([_exact(queries[i], points[j]) for i, j in zip(row, at)], np.float64)
                # Of equal vectors, no more than the k smallest ids can be among the nearest.
                same = [ids[starts[j] : ends[j]] for j in at]
                same = [x[x != query_ids[i]][:k] for i, x in zip(row, same)]
                copies = np.array([len(x) for x in same], np.int64)
                row = np.repeat(row, copies)
                yield pa.RecordBatch.from_pydict(
                    {
                        "row": np.array(r["rows"], np.int64)[row],
                        "query_id": query_ids[row],
                        "vec_id": np.concatenate([ids[:0], *same]),
                        "score": np.repeat(scores, copies),
                    }
                )

    return search


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    k: int = NEIGHBOURS,
    factor: float = FACTOR,
) -> DataFrame:
    """Each query's ``k`` vectors with the largest inner product found, nearest first.

    Columns: ``query_id, rank, vec_id, score``; ties go to the smaller id, and a query is
    never its own neighbour. Rows without an id, and vectors that are null, zero or not
    finite, take no part; vectors are compared with those of their own length only.
    Repeated rows count each on their own, as queries and as neighbours. With fewer than
    ``k`` vectors all are returned; an empty table gives an empty result.
    """
    def prepared(frame: DataFrame) -> DataFrame:
        return usable(frame.filter(F.col(id_col).isNotNull()), vector_col).select(
            F.col(id_col).alias("id"),
            F.col(vector_col).cast("array<double>").alias("vector"),
            F.size(vector_col).alias("size"),
        )

    base = saved(prepared(vectors), "vectors")
    square = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)
    stats = base.agg(F.max(square).alias("longest"), F.count(F.lit(1)).alias("n")).first()
    longest, shards = math.sqrt(stats.longest or 0.0), max(1, math.ceil(stats.n / SHARD_VECTORS))
    trees = saved(
        base.withColumn("shard", F.pmod(F.xxhash64("id", "vector"), F.lit(shards)).cast("int"))
        .groupBy("size", "shard")
        .applyInArrow(
            _tree_row(longest), "size int, shard int, ids binary, ends binary, points binary, nodes binary"
        ),
        "vantage-point-trees",
    )
    numbered = saved(prepared(queries).withColumn("row", F.monotonically_increasing_id()), "queries")
    blocks = (
        numbered.withColumn(
            "block", F.pmod(F.xxhash64("row"), F.lit(max(1, math.ceil(numbered.count() / QUERY_BLOCK))))
        )
        .groupBy("size", "block")
        .agg(F.collect_list(F.struct("row", "id", "vector")).alias("q"))
        .select(
            "size",
            F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"),
            F.col("q.row").alias("rows"),
            F.col("q.id").alias("query_ids"),
            F.col("q.vector").alias("queries"),
        )
    )
    # Each block of queries meets each shard once; both have a bounded size.
    found = blocks.join(trees, ["size", "shard"]).mapInArrow(
        _searcher(longest, k, factor), "row bigint, query_id bigint, vec_id bigint, score double"
    )
    nearest = [F.col("score").desc(), F.col("vec_id").asc()]
    return top_k_per_group(found, ["row"], k, nearest, "rank").select(
        "query_id", "rank", "vec_id", "score"
    )


def neighbours_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector among all others."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % QUERY_STEP == 0))
