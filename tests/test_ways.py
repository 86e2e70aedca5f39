"""Clicks, redirects and categories of small random graphs against plain versions."""

from __future__ import annotations

import random

import pytest

from linkrank.operators import categories, clicks, redirects
from linkrank.operators.rank import rank_pages


def frame(spark, graph):
    return spark.createDataFrame(list(graph.items()), "title string, links array<string>")


def plain_clicks(graph, start):
    found, level = ({start: (0, None)} if start in graph else {}), [start]
    while level := [a for a in level if a in graph]:
        told = {}
        for a in sorted(level):
            for b in graph[a]:
                if b in graph and b not in found:
                    told.setdefault(b, a)
        found |= {b: (found[a][0] + 1, a) for b, a in told.items()}
        level = list(told)
    return {a: found.get(a, (None, None)) for a in graph}


@pytest.mark.parametrize("start", ["é5", "Nowhere"])
def test_clicks_equal_a_plain_search(spark, start):
    rnd = random.Random(4)
    names = [f"{c}{i}" for c in "Zaé" for i in range(12)]
    graph = {a: [rnd.choice([*names, "Nowhere", ""]) for _ in range(rnd.choice([0, 1, 1, 2, 4]))] for a in names}
    got = {r.title: (r.clicks, r.previous) for r in clicks.clicks_from(frame(spark, graph), start).collect()}
    assert got == plain_clicks(graph, start)


def test_redirects_end_at_pages(spark):
    ways = {f"r{i:02d}": f"r{i + 1:02d}" for i in range(21)} | {
        "r21": "Page", "x": "y", "y": "z", "z": "x", "self": "self", "lost": "Nowhere", "to lost": "lost", "empty": "",
    }
    given = spark.createDataFrame(list(ways.items()), "title string, target string")
    pages = spark.createDataFrame([("Page",), ("Other",)], "title string")
    got = {r.title: r.destination for r in redirects.destinations(given, pages).collect()}
    assert got == {f"r{i:02d}": "Page" for i in range(22)}
    assert redirects.destinations(given.limit(0), pages).count() == 0


def test_links_through_redirects_count_for_their_destination(spark):
    kept = {"A": ["r", "B", "", "lost"], "B": ["s", "s", "A"], "r": ["s"], "s": ["B"], "lost": ["gone"]}
    ways = spark.createDataFrame([("r", "s"), ("s", "B"), ("lost", "gone")], "title string, target string")
    got = {r.title: (r.rank, r.redirects) for r in redirects.rank_merged(frame(spark, kept), ways, 8).collect()}
    merged = frame(spark, {"A": ["B", "B", "", "lost"], "B": ["B", "B", "A"]}).selectExpr("title", "0.125D rank", "links")
    want = {r.title: r["rank"] for r in rank_pages(merged, 10).collect()}
    assert got == {"A": (pytest.approx(want["A"]), 0), "B": (pytest.approx(want["B"]), 2)}


def plain_tree(graph, ranks):
    direct = {}
    for title, links in graph.items():
        for link in links:
            name = link.split("|")[0].split("#")[0]
            if name.startswith("Category:"):
                direct.setdefault(name, set()).add(title)
    out = {}
    for name in direct:
        under, todo = set(), [name]
        while todo:
            for page in direct.get(todo.pop(), ()):
                if page not in under:
                    under.add(page)
                    todo.append(page)
        own = [p for p in under if not p.startswith("Category:")]
        out[name] = (len(own), len(under - {name}) - len(own), pytest.approx(sum(ranks.get(p, 0.0) for p in own)))
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_categories_equal_those_gathered_one_by_one(spark, seed):
    rnd = random.Random(seed)
    names = [f"Category:{i}" for i in range(14)]
    pages = [*names[:11], *(f"P{i}" for i in range(30))]
    forms = ["{}", "{}|label", "{}#part", "{}#a|b", " {}", "P1"]
    graph = {a: [rnd.choice(forms).format(rnd.choice(names)) for _ in range(rnd.choice([0, 1, 1, 2]))] for a in pages}
    ranks = {a: rnd.random() for a in pages[:35]}
    given = spark.createDataFrame(list(ranks.items()), "title string, rank double")
    rows = categories.category_tree(frame(spark, graph), given).collect()
    assert {r.category: (r.pages, r.subcategories, r.total_rank) for r in rows} == plain_tree(graph, ranks)
    assert len(rows) == len({r.category for r in rows})
    assert categories.category_tree(frame(spark, graph).limit(0), given).count() == 0
