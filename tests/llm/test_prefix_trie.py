"""The conversation trie against one built by listing every beginning."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from linkrank.llm.prefix_trie import conversation_trie


def plain_trie(rows, more_ids):
    turns = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    for conv in more_ids:
        turns[conv] += []
    paths = {c: tuple((r, t) for *_, r, t in sorted(v, key=lambda x: x[:2])) for c, v in turns.items()}
    members = defaultdict(list)
    for conv, path in sorted(paths.items()):
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    out = []

    def visit(node):
        below = [visit(c) for c in children[node]]
        leaves = sum(x[0] for x in below) or 1
        saved = sum(x[1] for x in below) + (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
        ends = ",".join(str(c) for c in members[node] if paths[c] == node)
        parent = members[node[:-1]][0] if node else None
        out.append(
            (members[node][0], len(node), parent, len(members[node]), len(below), leaves, saved,
             hashlib.sha256(ends.encode()).hexdigest())
        )
        return leaves, saved

    if members:
        visit(())
    return sorted(out, key=str)


@pytest.mark.parametrize("most", [1, 3, 4096])
def test_trie_equals_all_beginnings(spark, most):
    # Made-up turns: few different ones, so that many conversations share a beginning.
    rnd = random.Random(most)
    texts = ["yes", "no", "", None, "ünï", "yes "]
    rows = []
    for conv in range(120):
        for turn in range(rnd.choice([1, 2, 3, 6])):
            rows.append((conv * 97, turn, rnd.choice(["user", None]), rnd.choice(texts[: rnd.choice([1, 2, 6])])))
    # One conversation that a third of all have, a null turn number, and no id.
    rows += [(100_000 + c, t, "user", "same") for c in range(60) for t in range(4)]
    rows += [(5, 1, "user", "b"), (5, None, "user", "a"), (None, 0, "user", "lost")]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    more = spark.createDataFrame([(5,), (77_777,), (88_888,)], "conv_id bigint")
    got = sorted((tuple(r) for r in conversation_trie(turns, more, most).collect()), key=str)
    assert got == plain_trie(rows, [5, 77_777, 88_888])


def test_empty_table_gives_an_empty_result(spark):
    turns = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    assert conversation_trie(turns).count() == 0
