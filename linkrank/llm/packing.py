"""Pack tokenized documents into fixed windows with next to no padding.

A document longer than a window fills whole windows; what remains is one piece. The
histogram of piece lengths is matched against shallow combinations of lengths that
fill a window exactly: non-negative least squares says how often to repeat each
combination, the counts are rounded down, and the pieces left over are packed
greedily, first whole, then end to end with cuts at window borders. The plan holds
lengths and counts only, so its size depends on the window and not on the corpus;
every piece finds its place by its number among pieces of its length.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from itertools import count
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.llm.common import read_table, saved, text_of

WINDOW = 2048
END_ID = 1
MAX_PIECES = 4
SWEEPS = 60

RANKS_FILE, DEFINITION_FILE = "byte_bpe_50k.tiktoken", "byte_bpe_50k.json"
#: How the vocabulary splits text before merging, and its one special token.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
SPECIAL = {"<|endoftext|>": 50256}


class Vocabulary(NamedTuple):
    """Contents of the two files that define one vocabulary, for tiktoken and tokenizers."""

    ranks: bytes
    definition: bytes


def tokenized(
    documents: DataFrame, text_col: str, words: Vocabulary, end_id: int = END_ID
) -> DataFrame:
    """Input rows with their token ids: ``document, ids, n_tokens``.

    ``document`` is the row without its text; ``ids`` holds unsigned little-endian
    32-bit numbers and ends with ``end_id``. ``words`` travels with the job, so workers
    need no copy of its files. tiktoken finds the ids; it gives up on about a million
    blanks in a row, and texts that hold so many go to tokenizers, which is slower.
    """
    others = [F.col(f"`{c}`") for c in documents.columns if c != text_col]
    rows = documents.select(
        F.struct(*others, F.lit(None).cast("string").alias(text_col)).alias("document"),
        text_of(text_col).alias("text"),
    )
    shared = documents.sparkSession.sparkContext.broadcast(tuple(words))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken
        from tokenizers import Tokenizer

        ranks, definition = shared.value
        table = {
            base64.b64decode(word): int(rank)
            for word, rank in (line.split() for line in ranks.splitlines() if line)
        }
        encoding = tiktoken.Encoding(
            "corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens=SPECIAL
        )

        def ids_of(text: str) -> list[int]:
            try:
                return encoding.encode(text, allowed_special="all")
            except ValueError:
                return Tokenizer.from_buffer(definition).encode(text, add_special_tokens=False).ids

        for batch in batches:
            ids = [np.array(ids_of(text) + [end_id], "<u4") for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("document"),
                    pa.array([x.tobytes() for x in ids], pa.binary()),
                    pa.array([len(x) for x in ids], pa.int64()),
                ],
                ["document", "ids", "n_tokens"],
            )

    schema = rows.select("document", F.lit(b"").alias("ids"), F.lit(0).cast("bigint").alias("n_tokens")).schema
    return rows.mapInArrow(encode, schema)


def window_fills(window: int, most: int = MAX_PIECES) -> list[tuple[int, int, int, int]]:
    """Combinations ``(a, i, b, j)`` with ``i*a + j*b = window``, ``i + j <= most``, ``a > b``.

    ``j`` is 0 where one length alone fills the window.
    """
    fills = [(window // i, i, 0, 0) for i in range(1, most + 1) if window % i == 0]
    for i in range(1, most):
        for j in range(1, most - i + 1):
            for b in range(1, window // (i + j) + 1):
                a, rest = divmod(window - j * b, i)
                if not rest and a > b:
                    fills.append((a, i, b, j))
    return fills


def repeat_counts(fills: list[tuple[int, int, int, int]], histogram: list[int]) -> list[float]:
    """Non-negative least squares: repeats whose pieces come closest to the histogram.

    Coordinate descent; each step solves one combination's repeats exactly.
    """
    left = [float(n) for n in histogram]
    repeats = [0.0] * len(fills)
    for _ in range(SWEEPS):
        moved = 0.0
        for k, (a, i, b, j) in enumerate(fills):
            step = (i * left[a] + j * left[b]) / (i * i + j * j)
            step = max(step, -repeats[k])
            repeats[k] += step
            left[a] -= i * step
            left[b] -= j * step
            moved = max(moved, abs(step))
        if moved < 0.01:
            break
    return repeats


def plan_windows(
    histogram: list[int], window: int = WINDOW
) -> tuple[list[tuple[int, int, int, int, int]], list[tuple[int, int, int, int]], int, int]:
    """Places for all pieces, given how many there are of each length.

    Returns ``slots``: ``(length, first, last, sequence, offset)`` puts the pieces
    numbered ``first`` to ``last`` of a length at ``offset`` in successive sequences;
    ``loose``: ``(length, first, last, start)`` lays them end to end from token
    ``start`` of a stream; the stream's length; and the first free sequence.
    """
    used = [0] * (window + 1)
    slots: list[tuple[int, int, int, int, int]] = []
    sequence = 0
    fills = window_fills(window)
    solved = repeat_counts(fills, histogram)
    greedy = [float("inf")] * len(fills)
    for wanted in (solved, greedy):
        for (a, i, b, j), n in zip(fills, wanted):
            n = min(n, (histogram[a] - used[a]) // i, (histogram[b] - used[b]) // j if j else n)
            n = int(n)
            if n <= 0:
                continue
            offset = 0
            for length in [a] * i + [b] * j:
                slots.append((length, used[length], used[length] + n - 1, sequence, offset))
                used[length] += n
                offset += length
            sequence += n
    loose, start = [], 0
    for length in range(window, 0, -1):
        n = histogram[length] - used[length]
        if n:
            loose.append((length, used[length], histogram[length] - 1, start))
            start += n * length
    return slots, loose, start, sequence


def _stream_borders(tokens: int, window: int) -> list[tuple[int, int]]:
    """Where the last, partly filled window of a stream is cut: ``(start, number)``.

    It is cut into powers of two, which need no padding.
    """
    start, borders, numbers = tokens - tokens % window, [], count(tokens // window)
    for bit in range(window.bit_length() - 2, -1, -1):
        if tokens % window >> bit & 1:
            borders.append((start, next(numbers)))
            start += 1 << bit
    return borders


def pack_documents(tokens: DataFrame, window: int = WINDOW) -> DataFrame:
    """Cut and place token ids: one row per piece with its sequence and offset.

    ``tokens`` has ``document, ids, n_tokens`` as ``tokenized`` returns them. Columns:
    ``document``, ``start`` and ``length`` in the document, ``ids`` (the piece's own),
    ``doc_tokens``, ``sequence_id``, ``offset``. Every id lies in exactly one piece.
    Sequences hold ``window`` ids, but for at most one of each smaller power of two.
    Repeated rows are packed as often as they occur; an empty table gives no pieces.
    """
    spark = tokens.sparkSession
    # Stored once: the numbering below refers to the parts and rows of these files.
    stored = saved(
        tokens.withColumn("part", F.spark_partition_id()).withColumn(
            "row", F.monotonically_increasing_id()
        ),
        "token-ids",
        compression="zstd",
    )
    full = F.floor(F.col("n_tokens") / window).cast("int")
    rest = F.col("n_tokens") % window
    starts = F.when(full > 0, F.sequence(F.lit(0), full - 1)).otherwise(F.array().cast("array<int>"))
    starts = F.concat(starts, F.when(rest > 0, F.array(full)).otherwise(F.array().cast("array<int>")))
    pieces = stored.select("part", "row", "n_tokens", F.explode(starts).alias("nth")).select(
        "part",
        "row",
        (F.col("nth") * F.lit(window).cast("bigint")).alias("start"),
        F.least(F.lit(window), F.col("n_tokens") - F.col("nth") * F.lit(window)).cast("int").alias("length"),
    )
    # Number the pieces of each length: within each part, then parts after each other.
    per_part = saved(pieces.groupBy("length", "part").count(), "piece-counts")
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.withColumn("before", F.coalesce(F.sum("count").over(before), F.lit(0)))
    in_part = Window.partitionBy("length", "part").orderBy("row", "start")
    numbered = (
        pieces.withColumn("number", F.row_number().over(in_part) - 1)
        .join(offsets, ["length", "part"])
        .withColumn("number", F.col("number") + F.col("before"))
    )
    histogram = [0] * (window + 1)
    for r in per_part.groupBy("length").agg(F.sum("count").alias("n")).collect():
        histogram[r.length] = r.n
    slots, loose, stream, first_free = plan_windows(histogram, window)
    # Both tables are bounded by the number of combinations, whatever the corpus.
    slots_table = spark.createDataFrame(
        [(*slot, None) for slot in slots] + [(n, lo, hi, None, None, at) for n, lo, hi, at in loose],
        "length int, first bigint, last bigint, sequence bigint, offset bigint, stream bigint",
    )
    placed = numbered.join(F.broadcast(slots_table), "length").filter(
        "number BETWEEN first AND last"
    )
    borders = _stream_borders(stream, window)
    tail = stream - stream % window
    ends = F.array(*[F.lit(at).cast("bigint") for at, _ in borders]) if borders else F.array().cast("array<bigint>")
    at = F.col("stream") + (F.col("number") - F.col("first")) * F.col("length")
    # A loose piece starts anew at each window border and each cut of the last window.
    next_border = (F.floor(F.col("at") / window) + 1) * window
    cuts = F.when(
        F.col("stream").isNull(), F.array(F.lit(0).cast("bigint"))
    ).otherwise(
        F.array_sort(
            F.array_distinct(
                F.transform(
                    F.filter(
                        F.concat(F.array(F.col("at"), next_border), ends),
                        lambda x: (x >= F.col("at")) & (x < F.col("at") + F.col("length")),
                    ),
                    lambda x: x - F.col("at"),
                )
            )
        )
    )
    cut = (
        placed.withColumn("at", at)
        .withColumn("cuts", cuts)
        .select("*", F.posexplode("cuts").alias("k", "cut"))
        .withColumn("size", F.coalesce(F.get("cuts", F.col("k") + 1), F.col("length")) - F.col("cut"))
        .withColumn("token", F.col("at") + F.col("cut"))
    )
    number, begin = F.floor(F.col("token") / window), F.floor(F.col("token") / window) * window
    for border, sequence in borders:
        past = (F.col("token") >= tail) & (F.col("token") >= border)
        number, begin = F.when(past, sequence).otherwise(number), F.when(past, border).otherwise(begin)
    where = cut.select(
        "row",
        (F.col("start") + F.col("cut")).alias("start"),
        F.col("size").cast("bigint").alias("length"),
        F.coalesce(F.col("sequence") + F.col("number") - F.col("first"), first_free + number)
        .cast("bigint")
        .alias("sequence_id"),
        F.coalesce("offset", F.col("token") - begin).cast("bigint").alias("offset"),
    )
    return stored.join(where, "row").select(
        "document",
        "start",
        "length",
        F.substring("ids", (4 * F.col("start") + 1).cast("int"), (4 * F.col("length")).cast("int")).alias("ids"),
        F.col("n_tokens").alias("doc_tokens"),
        "sequence_id",
        "offset",
    )


def vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """The vocabulary in a tokenizer folder (default: environment ``TOKENIZER_DIR``)."""
    folder = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    return Vocabulary((folder / RANKS_FILE).read_bytes(), (folder / DEFINITION_FILE).read_bytes())


def pieces_report(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``documents`` and list the pieces with their ids and a checksum of them.

    ``ids`` holds little-endian unsigned 32-bit token ids. Null and empty texts have no
    token but the closing one.
    """
    tokens = tokenized(documents.select("doc_id", "text"), "text", vocabulary(tokenizer_dir))
    return pack_documents(tokens).select(
        "document.doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per piece of all documents: where it comes from and where it lies."""
    return pieces_report(read_table(spark, tables_dir, "documents")).drop("ids")
