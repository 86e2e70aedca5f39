"""Regions, histories and scores of small random graphs against plain versions."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from pathlib import Path

import pytest

from linkrank.operators import history, scores
from linkrank.operators.upsert import merge_graph_records


def random_graph(rnd: random.Random, n: int, degree: float) -> dict[str, list[str]]:
    names = [f"P{i:02d}" for i in range(n)]
    return {a: [rnd.choice([*names, "Nowhere", ""]) for _ in range(1 + int(rnd.expovariate(1 / degree)))] for a in names}


def kept_frame(spark, graph):
    return spark.createDataFrame(list(graph.items()), "title string, links array<string>")


def reached(graph: dict[str, list[str]], start: str) -> set[str]:
    seen, todo = {start}, [start]
    while todo:
        for other in graph[todo.pop()]:
            if other in graph and other not in seen:
                seen.add(other)
                todo.append(other)
    return seen


def plain_regions(graph):
    leads = {a: reached(graph, a) for a in graph}
    groups = {a: sorted(b for b in leads[a] if a in leads[b]) for a in graph}
    core = min(groups.values(), key=lambda g: (-len(g), g[0]))
    out = []
    for a in graph:
        to, back = core[0] in leads[a], a in leads[core[0]]
        region = {(True, True): "core", (True, False): "in", (False, True): "out", (False, False): "apart"}[to, back]
        out.append((a, groups[a][0], len(groups[a]), region))
    return sorted(out)


def test_history_gives_the_graph_of_any_time(spark):
    rnd, start = random.Random(4), dt.datetime(2026, 3, 1)
    rows = []
    for line in range(150):
        title = "Busy" if line % 3 == 0 else rnd.choice("ABCD")
        links = [rnd.choice(["x", "y", "z", ""]) for _ in range(rnd.randrange(4))]
        rows.append((line, start + dt.timedelta(hours=rnd.randrange(60)), title, links))
    records = spark.createDataFrame(rows, "line_id bigint, loaded_at timestamp, title string, links array<string>")
    found = history.link_history(records).cache()
    for hour in (-1, 0, 7, 31, 60):
        time = start + dt.timedelta(hours=hour)
        stood = sorted(tuple(r) for r in history.links_at(found, str(time)).collect())
        latest = merge_graph_records(None, records.filter(records.loaded_at <= str(time))).collect()
        assert stood == sorted((r.title, x) for r in latest for x in set(r.links) - {""})
    # Unbroken: a row of a link never begins when the one before it ends.
    runs = defaultdict(list)
    for r in found.collect():
        runs[r.title, r.link].append((r.valid_from, r.valid_to))
    for times in runs.values():
        times.sort()
        assert all(a[1] < b[0] for a, b in zip(times, times[1:]))


def test_topics_do_not_change_each_other(spark):
    graph = random_graph(random.Random(5), 20, 2.0)
    graph["P03"] += ["T1|label", "T2"]
    graph["P07"] += ["T1"]
    kept = kept_frame(spark, graph)
    plain = {t: {a: 1 / 30 for a in graph} for t in ("T1", "T2", "T3")}
    for topic, ranks in plain.items():
        for _ in range(10):
            got = defaultdict(float)
            for a, links in graph.items():
                degree = max((i for i, x in enumerate(links, 1) if x), default=0)
                for x in links:
                    if x:
                        got[x] += ranks[a] / degree
            own = {a for a, links in graph.items() if topic in [x.split("|")[0] for x in links]}
            ranks.update({a: 0.85 * got[a] + (0.15 if a in own else 0) for a in graph})
    together = scores.topic_ranks(kept, ["T1", "T2", "T3"], 30).collect()
    assert len(together) == 60
    for r in together:
        assert r["rank"] == pytest.approx(plain[r.topic][r.title], rel=1e-12)
    alone = scores.topic_ranks(kept, ["T2"], 30).collect()
    assert {r.title: r["rank"] for r in alone} == {r.title: r["rank"] for r in together if r.topic == "T2"}


def test_hub_and_authority_scores(spark):
    graph = {"Guide": ["A", "B", "B", "Red"], "Other": ["A"], "A": ["Red"], "B": ["B", ""]}
    hub, authority = dict.fromkeys(graph, 1.0), {}
    for _ in range(10):
        authority = {p: sum(hub[q] * links.count(p) for q, links in graph.items()) for p in graph}
        length = sum(x * x for x in authority.values()) ** 0.5
        authority = {p: x / length for p, x in authority.items()}
        hub = {p: sum(authority.get(x, 0) for x in links) for p, links in graph.items()}
        length = sum(x * x for x in hub.values()) ** 0.5
        hub = {p: x / length for p, x in hub.items()}
    got = {r.title: r for r in scores.hubs_and_authorities(kept_frame(spark, graph)).collect()}
    for p in graph:
        assert (got[p].hub, got[p].authority) == pytest.approx((hub[p], authority[p]), rel=1e-12)
    assert got["Guide"].authority == 0 and got["A"].hub == 0
    none = scores.hubs_and_authorities(kept_frame(spark, {"A": ["Red"], "B": [""]})).collect()
    assert [(r.hub, r.authority) for r in none] == [(0, 0), (0, 0)]


def test_rounds_of_hub_scores_do_not_carry_titles(spark):
    rnd = random.Random(5)
    names = [rnd.randbytes(20_000).hex() for _ in range(20)]
    graph = {a: rnd.sample(names, 2) for a in names}
    root = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))

    def written() -> int:
        return sum(p.stat().st_size for p in root.rglob("*") if p.is_file())

    before = written()
    assert scores.hubs_and_authorities(kept_frame(spark, graph)).count() == len(names)
    assert written() - before < 10 * sum(map(len, names))
