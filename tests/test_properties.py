"""Rank rounds against a brute-force evaluation on generated corpora, and invariants."""

from __future__ import annotations

import pytest
from small_corpus import lines_frame
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from linkrank.operators.rank import rank_pages
from linkrank.plans.graph import seeded_state

TITLES = ["A", "B", "C", "D", "a", "A ", "Ö"]
TARGETS = TITLES + ["", "Red", "A|x", "A#s"]


def _line(title: str | None, links: list[str]) -> str:
    head = f"<title>{title}</title>" if title is not None else ""
    return head + "<text>" + " ".join(f"[[{x}]]" for x in links) + "</text>"


corpora = st.lists(
    st.tuples(
        st.one_of(st.none(), st.sampled_from(TITLES)),
        st.lists(st.sampled_from(TARGETS), max_size=5),
    ),
    min_size=1,
    max_size=10,
)


def _degree(links: list[str]) -> int:
    return max((i + 1 for i, x in enumerate(links) if x != ""), default=0)


def brute_force(records: list[tuple[str | None, list[str]]], n_lines: int, rounds: int, d: float = 0.85):
    """Plain Python evaluation of the damped rounds, record by record."""
    graph = [(t, links) for t, links in records if t]
    senders = [(t, links) for t, links in graph if links]
    pages = {t for t, _ in senders}
    kept = {t: max(links for s, links in senders if s == t) for t in pages}
    base = 1.0 - d
    inbound = dict.fromkeys(pages, 0.0)
    for _, links in senders:
        deg = _degree(links)
        for x in links:
            if x != "" and x in inbound:
                inbound[x] += (1.0 / n_lines) / deg
    ranks = {t: base + d * inbound[t] for t in pages}
    for _ in range(rounds - 1):
        inbound = dict.fromkeys(pages, 0.0)
        for t, links in kept.items():
            deg = _degree(links)
            for x in links:
                if x != "" and x in inbound:
                    inbound[x] += ranks[t] / deg
        ranks = {t: base + d * inbound[t] for t in pages}
    return ranks


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(corpora)
def test_rounds_match_brute_force(spark, corpus):
    lines = [_line(t, links) for t, links in corpus]
    got = {r.title: r.rank for r in rank_pages(seeded_state(lines_frame(spark, lines)), 3).collect()}
    expected = brute_force(corpus, n_lines=len(lines), rounds=3)
    assert got.keys() == expected.keys()
    for title, rank in expected.items():
        assert got[title] == pytest.approx(rank, abs=1e-12)
        assert got[title] >= 0.15000000000000002 - 1e-15


def test_partition_count_does_not_change_ranks(spark, data_root):
    import os

    from linkrank.plans.rank import corpus_state

    tables = os.path.join(data_root, "sf0.001")
    default = {r.title: r.rank for r in rank_pages(corpus_state(spark, tables), 10).collect()}
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        other = {r.title: r.rank for r in rank_pages(corpus_state(spark, tables), 10).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert default.keys() == other.keys()
    for title, rank in default.items():
        assert other[title] == pytest.approx(rank, abs=1e-12)
