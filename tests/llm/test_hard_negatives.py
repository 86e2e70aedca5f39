"""Hard negatives against a comparison of all rows."""

from __future__ import annotations

import math

import numpy as np
import pytest

from linkrank.llm import hard_negatives


def plain_negatives(rows, anchor_ids, positives=5, negatives=5, percent=80, scale=256):
    usable = [
        (i, tuple(math.floor(scale * x) for x in v), label)
        for i, v, label in rows
        if i is not None and label is not None and v and all(x is not None and math.isfinite(x) for x in v)
    ]
    out = []
    for anchor, a, label in usable:
        if anchor not in anchor_ids:
            continue
        scored = [
            (-sum(x * y for x, y in zip(a, v)), i, other)
            for i, v, other in usable
            if i != anchor and len(v) == len(a)
        ]
        scored.sort()
        for p, positive, _ in [s for s in scored if s[2] == label][:positives]:
            near = [s for s in scored if s[2] != label and percent * -p <= 100 * -s[0] <= 100 * -p]
            out += [(anchor, positive, r, i, -p, -s) for r, (s, i, _) in enumerate(near[:negatives], 1)]
    return sorted(out)


@pytest.mark.parametrize("shard_rows", [50, 8192])
def test_negatives_equal_a_full_comparison(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(hard_negatives, "SHARD_ROWS", shard_rows)
    rnd = np.random.default_rng(shard_rows)
    centres = rnd.normal(size=(4, 20))
    rows = []
    for i in range(400):
        v = centres[i % 4] + 0.8 * rnd.normal(size=20)
        rows.append((i, [float(x) for x in v / np.linalg.norm(v)], int(rnd.integers(0, 4))))
    # Equal vectors under many ids, other lengths, zeros, and rows that take no part.
    rows += [(1000 + i, rows[0][1], i % 3) for i in range(90)]
    rows += [(2000, [1.0, 2.0], 1), (2001, [1.0, 1.0], 1), (2002, [1.0, 1.5], 2), (2003, [0.0] * 20, 1)]
    rows += [(2004, None, 1), (2005, [1.0, None], 1), (2006, [float("nan")] * 20, 1), (2007, [], 1)]
    rows += [(2008, rows[3][1], None), (None, rows[3][1], 1), (2009, [float("inf")] * 20, 1)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")
    asked = {0, 5, 10, 1000, 2000, 2003, 2004, 2008}
    got = hard_negatives.mine_hard_negatives(table, table.filter(table.vec_id.isin(asked)))
    assert sorted(tuple(r) for r in got.collect()) == plain_negatives(rows, asked)


def test_anchors_meet_shards_without_a_broadcast(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "SHARD_ROWS", 20)
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", 5)
    monkeypatch.setattr(hard_negatives, "LOT_BLOCKS", 2)
    rows = [(i, [float(i % 11 - 5), float(i % 3), 1.0], i % 2) for i in range(100)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")
    got = hard_negatives.mine_hard_negatives(table, table)
    assert sorted(tuple(r) for r in got.collect()) == plain_negatives(rows, set(range(100)))
    # Each anchor's vector is repeated for every shard: a broadcast of them would grow with the square.
    assert "FlatMapCoGroupsInArrow" in got._jdf.queryExecution().toString()


def test_few_wide_windows_and_empty_tables(spark):
    rows = [(i, [float(i % 7 - 3), 1.0], i % 2) for i in range(30)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")
    got = hard_negatives.mine_hard_negatives(table, table, positives=40, negatives=3, least_percent=10)
    expected = plain_negatives(rows, set(range(30)), positives=40, negatives=3, percent=10)
    assert sorted(tuple(r) for r in got.collect()) == expected
    assert hard_negatives.mine_hard_negatives(table.limit(0), table.limit(0)).count() == 0
