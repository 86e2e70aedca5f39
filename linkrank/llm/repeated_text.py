"""Remove long strings that start at two places or more, within or across documents.

A suffix array shows repeated strings as neighbours with a long common prefix. To build
it in shards, each string of the wanted length is sent where its equals go: to the
smallest hash among the short grams inside it. Neighbouring strings mostly share that
gram and travel as one slice of text. Slices whose gram occurs nowhere else stay at home;
the others are sorted per shard by external induced sorting.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.common import read_table, saved, text_of
from linkrank.llm.suffix_sort import QUEUE_BYTES, repeated_strings
from linkrank.operators.skew import join_facts

REPEAT_BYTES = 400
GRAM_BYTES = 64
#: Bytes hashed at a time, and bytes sorted as one suffix array.
BLOCK_BYTES, SHARD_BYTES = 1 << 19, 1 << 21
#: Most string starts in a slice, and most different slices sorted under one gram.
SLICE_STARTS, GRAM_SLICES = 1024, 4096

_MIX = np.uint64(0x9E3779B97F4A7C15)
_UNMIX = np.uint64(pow(int(_MIX), -1, 1 << 64))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64."""
    powers = np.full(n, base)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


def _gram_hashes(data: np.ndarray, gram: int) -> np.ndarray:
    """A 64-bit hash of the ``gram`` bytes at each place, joined from shorter ones."""
    values = np.random.default_rng(11).integers(0, 1 << 64, 256, np.uint64)[data]
    size = 1
    while size < gram:
        step = min(size, gram - size)
        left, right = values[:-step] * _MIX, values[step:]
        values = left + (right ^ (right >> np.uint64(31)))
        size += step
    return values ^ (values >> np.uint64(29))


def _window_minima(values: np.ndarray, window: int) -> np.ndarray:
    size = 1
    while size < window:
        step = min(size, window - size)
        values = np.minimum(values[:-step], values[step:])
        size += step
    return values


def slices_of(data: np.ndarray, ends: np.ndarray, length: int, gram: int) -> dict[str, np.ndarray]:
    """Slices of the texts that end at ``ends`` in ``data``, without their bytes.

    ``first`` and ``last`` are the starts in ``data`` of a slice's strings, ``key`` the hash
    of their smallest gram, ``grams`` how often it occurs here, and ``digest`` stands for
    the slice's bytes. At most 2**20 bytes can be given.
    """
    hashes = _gram_hashes(data, gram)
    place = np.arange(len(hashes), dtype=np.uint64)
    low = np.uint64((1 << 20) - 1)
    # The leftmost of equal grams counts, so equal strings choose the same place.
    smallest = _window_minima((hashes & ~low) | place, length - gram + 1)
    n = len(smallest)
    text = np.searchsorted(ends, np.arange(n), "right")
    whole = np.arange(n) + length <= ends[text]
    new_text = np.concatenate([[True], text[1:] != text[:-1]])
    moved = np.flatnonzero(np.concatenate([[True], smallest[1:] != smallest[:-1]]) | new_text)
    keys = hashes[(smallest[moved] & low).astype(np.int64)]
    opens = np.concatenate([[True], keys[1:] != keys[:-1]]) | new_text[moved]
    first, key = moved[opens], keys[opens]
    grams = np.diff(np.append(np.flatnonzero(opens), len(moved)))
    last = np.append(first[1:], n) - 1
    last = np.minimum(last, ends[text[first]] - length)
    kept = whole[first]
    first, last, key, grams = first[kept], last[kept], key[kept], grams[kept]
    # Long runs of one pattern share a gram; cut them.
    parts = (last - first) // SLICE_STARTS + 1
    row = np.repeat(np.arange(len(first)), parts)
    shift = (np.arange(len(row)) - np.repeat(np.cumsum(parts) - parts, parts)) * SLICE_STARTS
    first, last = first[row] + shift, np.minimum(last[row], first[row] + shift + SLICE_STARTS - 1)
    # Sums of the grams' hashes, weighed by place in the slice, tell different slices apart.
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * _powers(_MIX, len(hashes)))])
    end = last + length - gram + 1
    digest = (total[end] - total[first]) * _powers(_UNMIX, len(hashes))[first]
    digest ^= (end - first).astype(np.uint64) * _MIX
    return {"text": text[first], "first": first, "last": last, "key": key[row], "grams": grams[row], "digest": digest}


def _pieces(lengths: np.ndarray, length: int) -> Iterator[list[tuple[int, int, int]]]:
    """Blocks of ``(text, start, end)``: whole texts, or parts of one that overlap."""
    block, size = [], 0
    for text in np.flatnonzero(lengths >= length):
        for start in range(0, int(lengths[text]) - length + 1, BLOCK_BYTES):
            end = min(int(lengths[text]), start + BLOCK_BYTES + length - 1)
            if size and size + end - start > BLOCK_BYTES:
                yield block
                block, size = [], 0
            block.append((int(text), start, end))
            size += end - start
    if block:
        yield block


def _slicer(length: int, gram: int):
    def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, tie, copies = batch.column("id"), batch.column("tie"), batch.column("copies").to_numpy()
            texts = batch.column("text").cast(pa.binary())
            at = np.frombuffer(texts.buffers()[1], "<i4")[texts.offset : texts.offset + len(texts) + 1]
            data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
            for block in _pieces(np.diff(at), length):
                text, start, end = np.array(block).T
                joined = np.concatenate([data[at[t] + a : at[t] + b] for t, a, b in block])
                ends = np.cumsum(end - start)
                found = slices_of(joined, ends, length, gram)
                piece = found["text"]
                shift = start[piece] - (ends - (end - start))[piece]
                rows = pa.array(text[piece])
                yield pa.RecordBatch.from_pydict(
                    {
                        "id": ids.take(rows),
                        "tie": tie.take(rows),
                        "first": (found["first"] + shift).astype(np.int32),
                        "last": (found["last"] + shift).astype(np.int32),
                        "key": found["key"].view(np.int64),
                        "digest": found["digest"].view(np.int64),
                        "grams": (found["grams"] * copies[text[piece]]).astype(np.int64),
                        "copies": copies[text[piece]],
                    }
                )

    return slices


def _cut(length: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, size = [], 0
            for text, wanted in zip(batch.column("text"), batch.column("wanted")):
                text = text.as_buffer().to_pybytes()
                for w in wanted.as_py():
                    part = text[w.pop("first") : w.pop("last") + length]
                    rows.append(w | {"slice": part})
                    size += len(part)
                if size > SHARD_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, SLICE_SCHEMA)
                    rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, SLICE_SCHEMA)

    return cut


SLICE_SCHEMA = pa.schema(
    [("key", pa.int64()), ("digest", pa.int64()), ("copies", pa.int64()), ("crowded", pa.bool_()), ("slice", pa.binary())]
)
FOUND = "key bigint, digest bigint, copies bigint, spans array<struct<first:int,last:int>>"


def _runs(flags: np.ndarray) -> list[dict]:
    """First and last place of every run of true flags."""
    turns = np.flatnonzero(np.diff(flags.astype(np.int8), prepend=0, append=0))
    return [{"first": int(a), "last": int(b) - 1} for a, b in zip(turns[::2], turns[1::2])]


def _suffix_sorter(length: int, memory: int):
    """Sort the suffixes of slices that come in order of their keys, shard by shard."""

    def shard(rows: list[tuple]) -> pa.RecordBatch:
        text = b"\0".join(r[3] for r in rows) + b"\0"
        # Zero ends a slice; UTF-8 leaves room to raise the bytes within by one.
        data = np.frombuffer(text, np.uint8) + np.uint8(1)
        ends = np.cumsum([len(r[3]) + 1 for r in rows])
        data[ends - 1] = 0
        repeated = repeated_strings(data, length, memory)
        out = []
        for (key, digest, copies, part), end in zip(rows, ends):
            flags = repeated[end - 1 - len(part) : end - length]
            # One suffix stands for those of all copies of a slice.
            out.append({"key": key, "digest": digest, "copies": copies, "spans": _runs(flags | (copies > 1))})
        kind = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))
        return pa.RecordBatch.from_pylist(
            out, pa.schema([*list(SLICE_SCHEMA)[:3], ("spans", kind)])
        )

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("key", "digest", "copies", "slice")]
            for row in zip(*columns):
                if rows and row[:2] == rows[-1][:2]:
                    continue
                if size > SHARD_BYTES and row[0] != rows[-1][0]:
                    yield shard(rows)
                    rows, size = [], 0
                rows.append(row)
                size += len(row[3])
        if rows:
            yield shard(rows)

    return sort


def repeated_spans(texts: DataFrame, length: int, gram: int, memory: int) -> DataFrame:
    """Where repeated strings start in each text that has any: ``id, copies, spans``.

    ``texts`` has ``id`` (a digest of the text), ``tie`` (tells rows with equal texts
    apart), ``text`` in bytes and ``copies``. Spans can touch or overlap.
    """
    slices = saved(
        texts.mapInArrow(
            _slicer(length, gram),
            "id binary, tie bigint, first int, last int, key bigint, digest bigint, grams bigint, copies bigint",
        ),
        "slices",
    )
    distinct = slices.groupBy("key", "digest").agg(
        F.sum("grams").alias("grams"),
        F.sum("copies").alias("copies"),
        F.min(F.struct("id", "tie", "first", "last")).alias("one"),
    )
    keys = distinct.groupBy("key").agg(F.sum("grams").alias("grams"), F.count(F.lit(1)).alias("slices"))
    shared = join_facts(distinct, keys.filter("grams > 1"), ["key"], "slices", ["digest"])
    wanted = (
        shared.filter("fact IS NOT NULL")
        .withColumn("crowded", (F.col("fact.slices") > GRAM_SLICES) & F.lit(gram < length))
        .groupBy("one.id", "one.tie")
        .agg(F.collect_list(F.struct("one.first", "one.last", "key", "digest", "copies", "crowded")).alias("wanted"))
    )
    cut = saved(
        texts.join(wanted, ["id", "tie"])
        .select("text", "wanted")
        .mapInArrow(_cut(length), "key bigint, digest bigint, copies bigint, crowded boolean, slice binary"),
        "repeated-slices",
        "zstd",
    )
    found = (
        cut.filter("NOT crowded")
        .repartition("key")
        .sortWithinPartitions("key", "digest")
        .mapInArrow(_suffix_sorter(length, memory), FOUND)
    )
    crowded = cut.filter("crowded").drop("crowded")
    if gram < length and not crowded.isEmpty():
        # Too many different slices share a gram: deal them anew by longer grams.
        crowded = crowded.dropDuplicates(["key", "digest"]).withColumn("id", F.unhex(F.md5("slice")))
        inner = repeated_spans(
            crowded.select("id", F.xxhash64("key", "digest").alias("tie"), F.col("slice").alias("text"), "copies"),
            length,
            (gram + length + 1) // 2 if length - gram > 64 else length,
            memory,
        )
        found = found.unionByName(
            crowded.drop("copies").join(inner, "id").select("key", "digest", "copies", "spans")
        )
    found = saved(found.filter(F.size("spans") > 0), "repeats")
    places = slices.groupBy("id", "first", "key", "digest").agg(F.count(F.lit(1)).alias("copies"))
    moved = F.transform(
        "fact.spans",
        lambda s: F.struct(
            (s["first"] + F.col("first")).alias("first"), (s["last"] + F.col("first")).alias("last")
        ),
    )
    return (
        join_facts(places, found, ["key", "digest"], "copies", ["id"])
        .filter("fact IS NOT NULL")
        .groupBy("id")
        .agg(F.max("copies").alias("copies"), F.flatten(F.collect_list(moved)).alias("spans"))
    )


def _remove(length: int):
    kind = pa.struct([("kept", pa.binary()), ("spans", pa.int64())])

    def remove(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, found in zip(texts.to_pylist(), spans.to_pylist()):
            if text is None:
                out.append(None)
                continue
            kept, end, runs = [], 0, 0
            for s in sorted(found, key=lambda s: s["first"]):
                if s["first"] > end or not runs:
                    kept.append(text[end : s["first"]])
                    runs += 1
                end = max(end, s["last"] + length)
            out.append({"kept": b"".join([*kept, text[end:]]), "spans": runs})
        return pa.array(out, kind)

    return F.arrow_udf(remove, "struct<kept:binary,spans:bigint>")


def drop_repeated_strings(
    documents: DataFrame,
    text_col: str = "text",
    length: int = REPEAT_BYTES,
    gram: int = GRAM_BYTES,
    memory: int = QUEUE_BYTES,
) -> DataFrame:
    """Documents without the bytes of repeated strings: ``document, kept, n_bytes, n_spans``.

    Every byte goes that lies in a string of ``length`` bytes which also starts at another
    place of any document, overlaps included; all strings are judged on the input.
    ``document`` is the whole input row as a struct, ``kept`` the bytes that stay, which can
    begin or end inside a character, and ``n_spans`` counts the runs removed.

    Null texts are empty; texts shorter than ``length`` stay whole. Repeated rows are copies
    of each other, so their long texts go. An empty table gives an empty result. ``gram``
    (shorter than ``length``) decides how strings are dealt to shards, and ``memory`` how
    many bytes of a sort's queues stay off the disk; the result depends on neither.
    """
    body = text_of(text_col).cast("binary")
    rows = documents.select(F.struct("*").alias("document"), body.alias("text")).withColumn(
        "id", F.unhex(F.md5("text"))
    )
    others = [c for c in documents.columns if c != text_col]
    tie = F.xxhash64(*[F.col("document").getField(c).cast("string") for c in others], F.lit(0))
    texts = rows.filter(F.octet_length("text") >= length).select(
        "id", tie.alias("tie"), "text", F.lit(1).cast("bigint").alias("copies")
    )
    found = saved(repeated_spans(texts, length, gram, memory), "spans")
    joined = join_facts(rows, found, ["id"], "copies", ["document"])
    held = F.when(F.col("fact").isNotNull(), F.col("text"))
    return joined.withColumn("cut", _remove(length)(held, F.col("fact.spans"))).select(
        "document",
        F.coalesce("cut.kept", "text").alias("kept"),
        F.octet_length("text").cast("bigint").alias("n_bytes"),
        F.coalesce("cut.spans", F.lit(0)).cast("bigint").alias("n_spans"),
    )


def repeated_text_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its bytes, how many lie in repeated strings, and a digest of the rest."""
    return drop_repeated_strings(read_table(spark, tables_dir, "documents")).select(
        "document.doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).cast("bigint").alias("n_removed"),
        "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )
