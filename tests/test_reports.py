"""Estimates, orderings, namespaces and graph reports against exact computations."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from small_corpus import SMALL_CORPUS, lines_frame

from linkrank.operators import analysis, approx, extract
from linkrank.operators.graph import collapse_duplicate_titles
from linkrank.operators.namespaces import assign_namespaces
from linkrank.operators.order import rank_order, top_k_per_group, with_position
from linkrank.plans import rank as rank_plans
from linkrank.plans import reports


def test_distinct_estimates_are_close(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    lines = spark.read.parquet(os.path.join(tables, "wiki_lines.parquet"))
    titles = extract.extract_titles(lines)
    exact = titles.select("title").distinct().count()
    estimate = reports.approx_distinct_titles(spark, tables).first().estimate
    assert abs(estimate - exact) <= 0.03 * exact
    assert estimate <= titles.count()
    targets = analysis.link_occurrences(extract.build_link_graph(lines))
    exact_targets = targets.select("dst").distinct().count()
    estimate_targets = reports.approx_distinct_link_targets(spark, tables).first().estimate
    assert abs(estimate_targets - exact_targets) <= 0.03 * exact_targets


def test_heavy_targets_meet_their_bounds(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    lines = spark.read.parquet(os.path.join(tables, "wiki_lines.parquet"))
    targets = analysis.link_occurrences(extract.build_link_graph(lines))
    truth = {r.dst: r["count"] for r in targets.groupBy("dst").count().collect()}
    m = sum(truth.values())
    got = {r.target: r.occurrences for r in reports.approx_top_link_targets(spark, tables).collect()}
    for target, n in truth.items():
        if n >= 0.001 * m:
            assert target in got
    for target, estimate in got.items():
        assert truth.get(target, 0) >= 0.0005 * m
        assert abs(estimate - truth[target]) <= 0.0001 * m


def test_heavy_targets_with_tiny_summaries(spark):
    """With few counters per task the summary must still bound its error."""
    values = ["hot"] * 400 + ["warm"] * 100 + [f"cold{i}" for i in range(500)]
    df = spark.createDataFrame([(v,) for v in values], "target string").repartition(4)
    got = {
        r.target: r.occurrences
        for r in approx.approx_heavy_targets(df, report_share=0.05, error_share=0.02).collect()
    }
    m = len(values)
    assert set(got) == {"hot", "warm"}
    assert abs(got["hot"] - 400) <= 0.02 * m and abs(got["warm"] - 100) <= 0.02 * m


def test_rank_quantiles_are_ranks_near_their_position(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    ranks = sorted(r.rank for r in rank_plans.rank_pages(spark, tables).collect())
    n = len(ranks)
    for row in rank_plans.approx_rank_quantiles(spark, tables).collect():
        assert row.rank in ranks
        first = ranks.index(row.rank)
        last = n - 1 - ranks[::-1].index(row.rank)
        target = row.q * n
        assert first - 0.001 * n - 1 <= target <= last + 0.001 * n + 1


def test_positions_are_dense_across_many_partitions(spark):
    rows = [(f"t{i % 37}", float(i % 11)) for i in range(500)]
    df = spark.createDataFrame(rows, "title string, rank double").repartition(7)
    placed = with_position(df, rank_order()).collect()
    assert sorted(r.position for r in placed) == list(range(1, 501))
    ordered = [(r.rank, r.title) for r in sorted(placed, key=lambda r: r.position)]
    assert ordered == sorted(ordered, key=lambda x: (-x[0], x[1]))


def test_top_k_per_group_keeps_first_titles_in_ties(spark):
    rows = [("g1", "b", 1.0), ("g1", "a", 1.0), ("g1", "c", 2.0), ("g2", "z", 0.5)]
    df = spark.createDataFrame(rows, "g string, title string, rank double")
    got = sorted(
        (r.g, r.place, r.title) for r in top_k_per_group(df, ["g"], 2, rank_order()).collect()
    )
    assert got == [("g1", 1, "c"), ("g1", 2, "a"), ("g2", 1, "z")]


def test_namespaces_by_prefix(spark):
    # Made-up namespace list and titles.
    namespaces = spark.createDataFrame(
        [(0, "", []), (14, "Category", ["CAT"]), (2, "User", ["U"])],
        "ns_id int, name string, aliases array<string>",
    )
    pages = spark.createDataFrame(
        [("Category:X",), ("CAT:Y",), ("category:Z",), ("Plain",), ("U:me",), ("Odd:thing",), (":lead",)],
        "title string",
    )
    got = {r.title: r.ns_id for r in assign_namespaces(pages, namespaces).collect()}
    assert got == {
        "Category:X": 14,
        "CAT:Y": 14,
        "category:Z": 0,
        "Plain": 0,
        "U:me": 2,
        "Odd:thing": 0,
        ":lead": 0,
    }


def test_graph_reports_on_small_corpus(spark):
    graph = extract.build_link_graph(lines_frame(spark, SMALL_CORPUS))
    kept = collapse_duplicate_titles(graph)
    in_deg = {r.title: (r.in_links, r.in_sources) for r in analysis.in_degrees(kept).collect()}
    assert in_deg == {"A": (2, 2), "B": (1, 1), "C": (3, 2), "E": (1, 1), "F": (0, 0), "G": (0, 0)}
    assert {r.title for r in analysis.orphan_pages(kept).collect()} == {"F", "G"}
    assert {(r.page_a, r.page_b) for r in analysis.reciprocal_links(kept).collect()} == {("A", "C")}
    assert {r.target: r.occurrences for r in analysis.red_links(graph).collect()} == {
        "Missing": 1,
        "A|label": 1,
    }
    assert {r.title: r.self_links for r in analysis.self_links(graph).collect()} == {"E": 1}
    dangling = {r.title: (r.n_records, r.inbound_links) for r in analysis.dangling_pages(graph).collect()}
    assert dangling == {"D": (1, 1)}
    histogram = Counter({r.out_degree: r.n_records for r in analysis.out_degree_histogram(graph).collect()})
    assert histogram == Counter({2: 4, 3: 1, 0: 2})


@pytest.mark.parametrize("scale", ["sf0.001"])
def test_lost_rank_accounts_for_the_total(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    lost = {r.round: r for r in rank_plans.lost_rank_by_round(spark, tables).collect()}
    totals = {r.round: r for r in rank_plans.rank_totals_by_round(spark, tables).collect()}
    for r in range(1, 11):
        kept_share = lost[r].sent - lost[r].lost
        expected_total = totals[r].n_pages * 0.15000000000000002 + 0.85 * kept_share
        assert totals[r].total_rank == pytest.approx(expected_total, rel=1e-9)
        assert 0 <= lost[r].lost <= lost[r].sent


def test_hot_targets_are_flagged_like_a_plain_join(spark):
    from linkrank.operators.graph import flag_pages

    # Made-up skewed edges: one target holds a third of all occurrences.
    rows = [(f"s{i}", i, "Hot") for i in range(300)]
    rows += [(f"s{i}", i, f"t{i % 50}") for i in range(300)]
    rows += [(f"s{i}", i, "Red") for i in range(300)]
    edges = spark.createDataFrame(rows, "src string, pos int, dst string")
    pages = spark.createDataFrame([("Hot",)] + [(f"t{i}",) for i in range(0, 50, 2)], "title string")
    got = sorted(tuple(r) for r in flag_pages(edges, pages, hot_share=0.2).collect())
    page_set = {r.title for r in pages.collect()}
    expected = sorted((s, p, d, d in page_set) for s, p, d in rows)
    assert got == expected
