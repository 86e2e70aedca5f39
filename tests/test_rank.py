"""Rank rounds against hand-computed scores and scores recovered from published output."""

from __future__ import annotations

import pytest
from small_corpus import SMALL_CORPUS, lines_frame

from linkrank.operators import rank
from linkrank.operators.order import sort_ranking, top_pages
from linkrank.plans.graph import seeded_state

TOLERANCE = 1e-11

SMALL_EXPECTED = {
    1: {"A": 0.25625, "B": 0.203125, "C": 0.273958333333, "E": 0.203125, "F": 0.15, "G": 0.15},
    2: {"A": 0.330182291667, "B": 0.25890625, "C": 0.374010416667, "E": 0.236328125, "F": 0.15, "G": 0.15},
    9: {"A": 0.4345814055, "B": 0.333875384113, "C": 0.522295762401, "E": 0.260808100972, "F": 0.15, "G": 0.15},
    10: {"A": 0.43572569902, "B": 0.334697097337, "C": 0.523893148335, "E": 0.260843442913, "F": 0.15, "G": 0.15},
}

DUPLICATES = [
    "<title>X</title><text>[[Y]]</text>",
    "<title>X</title><text>[[Z]]</text>",
    "<title>Y</title><text>[[X]]</text>",
    "<title>Z</title><text>[[X]]</text>",
]

DUPLICATES_EXPECTED = {
    1: {"X": 0.575, "Y": 0.3625, "Z": 0.3625},
    2: {"X": 0.76625, "Y": 0.15, "Z": 0.63875},
    9: {"X": 1.218452636976, "Y": 0.15, "Z": 1.168313470458},
    10: {"X": 1.270566449889, "Y": 0.15, "Z": 1.185684741429},
}


def _ranks(spark, corpus, rounds):
    state = seeded_state(lines_frame(spark, corpus))
    return {r.title: (r.rank, r.links) for r in rank.rank_pages(state, rounds).collect()}


@pytest.mark.parametrize("rounds", [1, 2, 9, 10])
def test_small_corpus_rounds(spark, rounds):
    got = _ranks(spark, SMALL_CORPUS, rounds)
    expected = SMALL_EXPECTED[rounds]
    assert set(got) == set(expected)
    for title, value in expected.items():
        assert got[title][0] == pytest.approx(value, abs=1e-9 if rounds > 1 else TOLERANCE)


@pytest.mark.parametrize("rounds", [1, 2, 9, 10])
def test_duplicate_titles_send_in_round_one_only(spark, rounds):
    got = _ranks(spark, DUPLICATES, rounds)
    for title, value in DUPLICATES_EXPECTED[rounds].items():
        assert got[title][0] == pytest.approx(value, abs=1e-9)
    assert got["X"][1] == ["Z"]


def test_page_without_inbound_scores_the_floor(spark):
    got = _ranks(spark, SMALL_CORPUS, 3)
    assert got["G"][0] == 0.15000000000000002


def _published_shape_corpus(degree_of_sender=None, self_degree=None):
    """Pages shaped after published scores, padded to N = 2427 with untitled lines."""
    lines = []
    if degree_of_sender is not None:
        red = " ".join(f"[[Red{i}]]" for i in range(degree_of_sender - 1))
        lines.append(f"<title>S</title><text>[[T]] {red}</text>")
        lines.append("<title>T</title><text>[[Red]]</text>")
    if self_degree is not None:
        red = " ".join(f"[[Red{i}]]" for i in range(self_degree - 1))
        lines.append(f"<title>T</title><text>[[T]] {red}</text>")
    lines += ["<text>padding</text>"] * (2427 - len(lines))
    return lines


@pytest.mark.parametrize(
    "kwargs, expected",
    [
        ({"degree_of_sender": 1}, 0.2775),
        ({"degree_of_sender": 5}, 0.17550000000000002),
        ({"degree_of_sender": 7}, 0.16821428571428573),
        ({"self_degree": 13}, 0.16049382715699745),
        ({"self_degree": 18}, 0.1574344023321782),
        ({"self_degree": 22}, 0.1560283687942964),
    ],
)
def test_scores_of_published_sample_after_nine_rounds(spark, kwargs, expected):
    got = _ranks(spark, _published_shape_corpus(**kwargs), 9)
    assert got["T"][0] == pytest.approx(expected, abs=1e-15)


def test_rounds_compose(spark):
    state = seeded_state(lines_frame(spark, SMALL_CORPUS))
    three = rank.rank_pages(state, 3)
    two_then_one = rank.rank_pages(rank.rank_pages(state, 2), 1)
    a = {r.title: r.rank for r in three.collect()}
    b = {r.title: r.rank for r in two_then_one.collect()}
    assert a.keys() == b.keys()
    for t in a:
        assert a[t] == pytest.approx(b[t], abs=1e-14)


def test_order_and_cut(spark):
    state = seeded_state(lines_frame(spark, SMALL_CORPUS))
    ranks = rank.rank_pages(state, 10)
    ordered = [r.title for r in sort_ranking(ranks).orderBy("position").collect()]
    assert ordered == ["C", "A", "B", "E", "F", "G"]
    positions = [r.position for r in sort_ranking(ranks).collect()]
    assert sorted(positions) == list(range(1, 7))
    cut = [r.title for r in top_pages(ranks, 5).orderBy("position").collect()]
    assert cut == ["C", "A", "B", "E", "F"]


def test_converges_to_fixed_point(spark):
    state = seeded_state(lines_frame(spark, SMALL_CORPUS))
    result = rank.rank_until_converged(state).collect()
    rounds = {r.rounds for r in result}
    assert len(rounds) == 1
    n = rounds.pop()
    assert 10 < n < 500
    later = {r.title: r.rank for r in rank.rank_pages(state, n + 5).collect()}
    for r in result:
        assert r.rank == pytest.approx(later[r.title], abs=1e-9)


def test_session_shuffle_setting_is_restored(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    state = seeded_state(lines_frame(spark, SMALL_CORPUS))
    rank.rank_pages(state, 2).collect()
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


def test_stops_at_the_first_round_without_larger_changes(spark, monkeypatch):
    monkeypatch.setattr(rank, "ROUNDS_PER_JOB", 4)
    state = seeded_state(lines_frame(spark, SMALL_CORPUS))
    with rank.RankGraph(state) as graph:
        frames = [graph.seed_ranks(), *[ranks for _, ranks in graph.rounds(9)]]
        ranks = [{r.title: r.rank for r in df.collect()} for df in frames]
    changes = [max(abs(b[t] - a[t]) for t in b) for a, b in zip(ranks, ranks[1:])]
    for wanted in (1, 3, 5, 7):
        result = rank.rank_until_converged(state, tolerance=changes[wanted - 1] * (1 + 1e-9)).collect()
        assert {r.rounds for r in result} == {wanted}
        assert {r.title: r.rank for r in result} == pytest.approx(ranks[wanted])
