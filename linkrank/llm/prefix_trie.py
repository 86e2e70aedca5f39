"""The prefix trie of conversations, built by bursting containers of turn sequences.

A node stands for the turns that some conversations begin with. Equal conversations are
one sequence with a count. All sequences start in one container at the root; a container
that holds too many bursts by the next turn into one container each, and its place becomes
a head of the trie. The containers that remain are sorted and swept into nodes, one after
the other, each within bounded memory. Heads are summed up from what lies below them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.llm.common import saved, text_of
from linkrank.operators.skew import join_facts

#: A container with more different sequences than this bursts.
CONTAINER_SEQUENCES = 4096
#: Ids whose quotient by this is equal are joined before a sequence's members meet.
MEMBER_RANGE = 4096

_NODE = (
    "path array<binary>, id binary, parent binary, conv_id bigint, depth bigint, parent_conv_id bigint, "
    "n_convs bigint, n_children bigint, n_leaves bigint, saved_chars bigint, ends_sha256 string"
)
_NODE_SCHEMA = pa.schema(
    [
        ("path", pa.list_(pa.binary())),
        ("id", pa.binary()),
        ("parent", pa.binary()),
        *[(c, pa.int64()) for c in ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars")],
        ("ends_sha256", pa.string()),
    ]
)
_NO_MEMBERS = hashlib.sha256(b"").hexdigest()


def _digest(*parts: Column) -> Column:
    return F.unhex(F.md5(F.concat(*parts)))


def _sequences(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Each distinct conversation: ``turns`` (id and length of each), ``n, first, ends_sha256``."""
    per_turn = turns.select(
        "conv_id",
        F.struct(
            "turn",
            _digest(F.md5(text_of("role").cast("binary")).cast("binary"), text_of("text").cast("binary")).alias("id"),
            F.char_length(text_of("text")).cast("bigint").alias("chars"),
        ).alias("t"),
    )
    every = per_turn.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    listed = every.groupBy("conv_id").agg(
        F.transform(
            # Null turns come first; turns of equal number are put in order of their content.
            F.array_sort(F.collect_list("t")),
            lambda t: F.struct(t["id"].alias("id"), t["chars"].alias("chars")),
        ).alias("turns")
    )
    ids = F.transform("turns", lambda t: F.hex(t["id"]))
    named = saved(listed.withColumn("sequence", _digest(F.array_join(ids, "").cast("binary"))), "conversations")
    # Members are joined range by range, so a sequence that very many conversations
    # share reaches its last task as few rows, which it hashes one after the other.
    ranges = named.groupBy("sequence", F.floor(F.col("conv_id") / MEMBER_RANGE).alias("range")).agg(
        F.sort_array(F.collect_list("conv_id")).alias("members")
    )
    members = ranges.select(
        "sequence",
        "range",
        F.size("members").cast("bigint").alias("n"),
        F.col("members")[0].alias("first"),
        F.array_join("members", ",").alias("text"),
    )
    hashed = (
        members.repartition("sequence")
        .sortWithinPartitions("sequence", "range")
        .mapInArrow(_hash_members, "sequence binary, n bigint, first bigint, ends_sha256 string")
    )
    return hashed.join(named.select(F.col("conv_id").alias("first"), "turns"), "first")


def _hash_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 over each sequence's comma-joined members, which arrive in order."""
    names = ["sequence", "n", "first", "ends_sha256"]
    open_row, state = None, None
    for batch in batches:
        rows = []
        for r in batch.to_pylist():
            if open_row and open_row[0] == r["sequence"]:
                state.update(b"," + r["text"].encode())
                open_row[1] += r["n"]
            else:
                if open_row:
                    rows.append([*open_row, state.hexdigest()])
                open_row, state = [r["sequence"], r["n"], r["first"]], hashlib.sha256(r["text"].encode())
        if rows:
            yield pa.RecordBatch.from_pydict(dict(zip(names, zip(*rows))))
    if open_row:
        yield pa.RecordBatch.from_pydict(dict(zip(names, zip([*open_row, state.hexdigest()]))))


def _burst(sequences: DataFrame, most: int) -> DataFrame:
    """Give every sequence its container: ``head``, its ``depth``, the ``path`` of heads above.

    ``ends`` marks the sequences that end at a head, and so belong to no container.
    """
    placed = sequences.select(
        "*",
        F.lit(b"").alias("head"),
        F.lit(0).alias("depth"),
        F.array().cast("array<binary>").alias("path"),
        F.lit(False).alias("ends"),
    )
    placed = saved(placed, "containers")
    while True:
        sizes = placed.filter("NOT ends").groupBy("head").agg(F.count(F.lit(1)).alias("size"))
        large = saved(sizes.filter(F.col("size") > most), "large-containers")
        if large.isEmpty():
            return placed
        bursts = F.col("fact").isNotNull() & ~F.col("ends")
        moves = bursts & (F.size("turns") > F.col("depth"))
        next_turn = F.get("turns", F.col("depth"))["id"]
        placed = saved(
            join_facts(placed, large, ["head"], "size", ["sequence"]).select(
                *sequences.columns,
                F.when(moves, _digest("head", next_turn)).otherwise(F.col("head")).alias("head"),
                F.when(moves, F.col("depth") + 1).otherwise(F.col("depth")).alias("depth"),
                F.when(moves, F.concat("path", F.array("head"))).otherwise(F.col("path")).alias("path"),
                (F.col("ends") | (bursts & ~moves)).alias("ends"),
            ),
            "containers",
        )


class _Sweep:
    """Turns the sorted sequences of one container into its nodes."""

    def __init__(self, head: bytes, depth: int, path: list[bytes]):
        self.path, self.depth = path, depth
        self.nodes: list[dict] = []
        self.open: list[dict] = []
        self.last: list[bytes] = []
        self._enter(head, path[-1] if path else None, 0)

    def _enter(self, name: bytes, parent: bytes | None, chars: int) -> None:
        node = {"id": name, "parent": parent, "depth": self.depth + len(self.open), "chars": chars}
        node |= {"conv_id": None, "n_convs": 0, "n_children": 0, "n_leaves": 0, "saved_chars": 0}
        node |= {"ends_sha256": _NO_MEMBERS, "above": self.open[-1] if self.open else None}
        self.open.append(node)

    def _leave(self) -> None:
        node = self.open.pop()
        node["n_leaves"] = node["n_leaves"] or 1
        node["saved_chars"] += (node["n_convs"] - 1) * node["chars"]
        self.nodes.append(node)
        if above := node["above"]:
            above["n_children"] += 1
            for c in ("n_convs", "n_leaves", "saved_chars"):
                above[c] += node[c]
            above["conv_id"] = min(x for x in (above["conv_id"], node["conv_id"]) if x is not None)

    def add(self, row: dict) -> None:
        turns = row["turns"]
        ids = [t["id"] for t in turns[self.depth :]]
        if not self.nodes and len(self.open) == 1 and self.depth:
            self.open[0]["chars"] = turns[self.depth - 1]["chars"]
        same = 0
        while same < min(len(ids), len(self.last)) and ids[same] == self.last[same]:
            same += 1
        while len(self.open) > same + 1:
            self._leave()
        for i in range(same, len(ids)):
            above = self.open[-1]["id"]
            self._enter(hashlib.md5(above + ids[i]).digest(), above, turns[self.depth + i]["chars"])
        node = self.open[-1]
        node["n_convs"] += row["n"]
        node["conv_id"] = row["first"] if node["conv_id"] is None else min(node["conv_id"], row["first"])
        node["ends_sha256"] = row["ends_sha256"]
        self.last = ids

    def finish(self) -> pa.RecordBatch:
        while self.open:
            self._leave()
        rows = [
            {
                **{c: node.get(c) for c in _NODE_SCHEMA.names},
                # Only the container's top passes anything on to the heads above it.
                "path": None if node["above"] else self.path,
                "parent_conv_id": node["above"]["conv_id"] if node["above"] else None,
            }
            for node in self.nodes
        ]
        return pa.RecordBatch.from_pylist(rows, _NODE_SCHEMA)


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    head, sweep = None, None
    for batch in batches:
        for row in batch.to_pylist():
            if row["head"] != head:
                if sweep:
                    yield sweep.finish()
                head, sweep = row["head"], _Sweep(row["head"], row["depth"], row["path"])
            sweep.add(row)
    if sweep:
        yield sweep.finish()


def _head_nodes(tops: DataFrame, ended: DataFrame) -> DataFrame:
    """Nodes at which containers burst, from the containers' tops and the sequences ending there."""
    below = tops.select("path", "conv_id", "n_convs", "n_leaves", "saved_chars", F.lit(None).cast("string").alias("sha"))
    here = ended.select(
        F.concat("path", F.array("head")).alias("path"),
        F.col("first").alias("conv_id"),
        F.col("n").alias("n_convs"),
        F.lit(0).alias("n_leaves"),
        F.lit(0).alias("saved_chars"),
        F.col("ends_sha256").alias("sha"),
    )
    above = below.unionByName(here).select("*", F.posexplode("path").alias("depth", "id"))
    is_last = F.col("depth") == F.size("path") - 1
    sums = above.groupBy("id", "depth").agg(
        F.min("conv_id").alias("conv_id"),
        F.sum("n_convs").alias("n_convs"),
        F.sum("n_leaves").alias("n_leaves"),
        F.sum("saved_chars").alias("below_chars"),
        F.max(F.when(is_last, F.col("sha"))).alias("sha"),
        # All rows below a head share the way to it.
        F.min(F.slice("path", 1, F.col("depth") + 1)).alias("path"),
    )
    return sums.withColumn("parent", F.get("path", F.col("depth") - 1))


def conversation_trie(
    turns: DataFrame, conversations: DataFrame | None = None, most: int = CONTAINER_SEQUENCES
) -> DataFrame:
    """One row per distinct beginning of conversations, the empty one included.

    ``turns`` has ``conv_id, turn, role, text``; ``conversations`` may list further
    ``conv_id``s, which have no turns. Turns are equal if role and text are; null ones
    count as empty. Turns are put in order by number, null first, then by their content.

    Columns: ``conv_id``, the smallest conversation that begins so (its first ``depth``
    turns are the node's), ``depth``, ``parent_conv_id`` (null for the root), ``n_convs``,
    ``n_children``, ``n_leaves`` (childless nodes below or here), ``saved_chars``: what the
    subtree saves in code points if every node's last text is stored once, not once per
    conversation, and ``ends_sha256``: SHA-256 of the comma-joined ids, in ascending order,
    of the conversations that end here.

    Rows without a ``conv_id`` take no part. Repeated rows are repeated turns. An empty
    table gives an empty result.
    """
    turns = turns.filter("conv_id IS NOT NULL").select(F.col("conv_id").cast("bigint").alias("conv_id"), "turn", "role", "text")
    if conversations is None:
        conversations = turns.limit(0)
    listed = conversations.filter("conv_id IS NOT NULL").select(F.col("conv_id").cast("bigint").alias("conv_id"))
    placed = _burst(_sequences(turns, listed), most)
    nodes = saved(
        placed.filter("NOT ends")
        .select("head", "depth", "path", "turns", "n", "first", "ends_sha256")
        .repartition("head")
        .sortWithinPartitions("head", "turns")
        .mapInArrow(_sweep, _NODE),
        "nodes",
    )
    result = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars", "ends_sha256"]
    inner = nodes.filter("path IS NULL").select(*result)
    tops = nodes.filter("path IS NOT NULL")
    heads = saved(_head_nodes(tops, placed.filter("ends")), "heads")
    # The length of a head's last text comes from any sequence that passes it.
    lengths = (
        placed.filter(F.size("path") + F.col("ends").cast("int") > 1)
        .select(F.concat("path", F.when(F.col("ends"), F.array("head")).otherwise(F.array().cast("array<binary>"))).alias("way"), "turns")
        .select(F.posexplode("way").alias("depth", "id"), "turns")
        .filter("depth > 0")
        .groupBy("id")
        .agg(F.max(F.get("turns", F.col("depth") - 1)["chars"]).alias("chars"))
    )
    own = saved(
        heads.join(lengths, "id", "left").withColumn(
            "own_chars", (F.col("n_convs") - 1) * F.coalesce("chars", F.lit(0))
        ),
        "heads",
    )
    heads_below = own.select(F.explode("path").alias("id"), "own_chars").groupBy("id").agg(F.sum("own_chars").alias("head_chars"))
    children = (
        tops.select("parent").unionByName(own.select("parent")).groupBy(F.col("parent").alias("id")).agg(F.count("parent").alias("n_children"))
    )
    parents = own.select(F.col("id").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    top_rows = tops.drop("parent_conv_id").join(parents, "parent", "left").select(*result)
    head_rows = (
        own.join(heads_below, "id")
        .join(children, "id")
        .join(parents, "parent", "left")
        .select(
            "conv_id",
            F.col("depth").cast("bigint").alias("depth"),
            "parent_conv_id",
            "n_convs",
            "n_children",
            "n_leaves",
            (F.col("below_chars") + F.col("head_chars")).alias("saved_chars"),
            F.coalesce("sha", F.lit(_NO_MEMBERS)).alias("ends_sha256"),
        )
    )
    return inner.unionByName(top_rows).unionByName(head_rows)
