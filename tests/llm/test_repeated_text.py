"""Repeated strings: the suffix sort and the whole operator against brute force."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from linkrank.llm import repeated_text, suffix_sort


def random_texts(rnd: random.Random, n: int, letters: str, longest: int) -> list[str]:
    """Texts made of few letters, many of which share a part with an earlier one."""
    texts: list[str] = []
    for _ in range(n):
        text = "".join(rnd.choice(letters) for _ in range(rnd.randint(1, longest)))
        if texts and rnd.random() < 0.5:
            other = rnd.choice(texts)
            text = text[: len(text) // 3] + other[rnd.randrange(len(other)) :]
        texts.append(text)
    return texts


def starts_of_repeats(texts: list[bytes], length: int) -> list[set[int]]:
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    return [{i for i in range(len(t) - length + 1) if seen[t[i : i + length]] > 1} for t in texts]


@pytest.mark.parametrize("per_queue", [0, 1000])
@pytest.mark.parametrize("memory", [16, 1 << 20])
def test_suffixes_are_sorted_like_plain_strings(monkeypatch, per_queue, memory):
    monkeypatch.setattr(suffix_sort, "PER_QUEUE", per_queue)
    rnd = random.Random(per_queue + memory)
    for letters in ["\1", "\1\2", "\1\2\3\4\5"] * 20:
        texts = [t.encode() for t in random_texts(rnd, rnd.randint(1, 6), letters, 40)]
        data = b"\0".join(texts) + b"\0"
        symbols = np.frombuffer(data, np.uint8)
        order = suffix_sort.sort_suffixes(symbols.astype(np.int64), len(data), memory)
        assert order.tolist() == sorted(range(len(data)), key=lambda i: data[i:])
        for length in (1, 4, 9):
            flags, at = suffix_sort.repeated_strings(symbols, length, memory), 0
            for text, expected in zip(texts, starts_of_repeats(texts, length)):
                whole = range(len(text) - length + 1)
                assert {i for i in whole if flags[at + i]} == expected
                at += len(text) + 1


def test_queues_return_entries_in_order_from_memory_and_disk():
    queues = suffix_sort.SymbolQueues(3, 40)
    for start in range(0, 60, 10):
        queues.put(start % 3, np.arange(start, start + 10, dtype=np.int32))
    assert queues.spilled > 0
    assert queues.take(0)[0].tolist() == [*range(0, 10), *range(30, 40)]
    assert queues.take(0) is None


def removed(texts: list[str | None], length: int) -> list[tuple[bytes, int]]:
    """What stays of each text, and how many runs go, by comparing all strings."""
    data = [(t or "").encode() for t in texts]
    out = []
    for text, starts in zip(data, starts_of_repeats(data, length)):
        gone = {i + k for i in starts for k in range(length)}
        runs = sum(i - 1 not in gone for i in gone)
        out.append((bytes(b for i, b in enumerate(text) if i not in gone), runs))
    return out


@pytest.mark.parametrize("length, gram, crowd", [(12, 4, 4096), (12, 4, 1), (20, 20, 4096)])
def test_repeated_strings_go_like_in_brute_force(spark, monkeypatch, length, gram, crowd):
    monkeypatch.setattr(repeated_text, "GRAM_SLICES", crowd)
    rnd = random.Random(length + crowd)
    texts = random_texts(rnd, 60, "ab", 60) + random_texts(rnd, 40, "abcdeé漢", 90)
    texts += [None, "", "short", " " * 3000, "xyz" * 900, texts[5], texts[5], "\0" * 30]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    # A repeated row is one more copy; a row without an id counts like any other.
    rows += [rows[7], (None, "once more " * 4, None)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, kept string")
    got = repeated_text.drop_repeated_strings(documents, length=length, gram=gram, memory=1000)
    found = sorted(
        (-1 if r.document.doc_id is None else r.document.doc_id, bytes(r.kept), r.n_spans, r.n_bytes)
        for r in got.collect()
    )
    expected = sorted(
        (-1 if row[0] is None else row[0], kept, runs, len((row[1] or "").encode()))
        for row, (kept, runs) in zip(rows, removed([r[1] for r in rows], length))
    )
    assert found == expected


def test_long_texts_are_judged_whole(spark, monkeypatch):
    monkeypatch.setattr(repeated_text, "BLOCK_BYTES", 5000)
    rnd = random.Random(3)
    words = ["".join(rnd.choice("abcdefghij") for _ in range(6)) for _ in range(9000)]
    long = " ".join(words)
    passage = long[40_000:40_900]
    documents = spark.createDataFrame([(1, long), (2, f"new |{passage}| words")], "doc_id bigint, text string")
    got = {r.document.doc_id: bytes(r.kept).decode() for r in repeated_text.drop_repeated_strings(documents).collect()}
    assert got == {1: long[:40_000] + long[40_900:], 2: "new || words"}


def test_empty_table_gives_an_empty_result(spark):
    documents = spark.createDataFrame([], "doc_id bigint, text string")
    assert repeated_text.drop_repeated_strings(documents).count() == 0
