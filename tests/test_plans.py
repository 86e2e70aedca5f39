"""Physical plans: narrow parsing, no Python in the hot path, one shuffle per rank round."""

from __future__ import annotations

import os

import pytest

from linkrank.operators import extract
from linkrank.operators.rank import RankGraph
from linkrank.plans.rank import corpus_state
from linkrank.sources.corpus import read_wiki_lines


def _final_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def _round_operators(df) -> list[str]:
    """One line per operator of the executed plan, not descending into cached data."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    if plan.nodeName() == "AdaptiveSparkPlan":
        plan = plan.executedPlan()
    found: list[str] = []

    def walk(node) -> None:
        name = node.nodeName()
        found.append(node.simpleString(200))
        if name in ("InMemoryTableScan", "TableCacheQueryStage"):
            return
        if name.endswith("QueryStage"):
            walk(node.plan())
            return
        children = node.children()
        for i in range(children.size()):
            walk(children.apply(i))

    walk(plan)
    return found


@pytest.fixture
def no_broadcast(spark):
    """Plan as for a large graph, where no side of a join fits a broadcast."""
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_graph_extraction_is_narrow(spark, data_root):
    lines = read_wiki_lines(spark, os.path.join(data_root, "sf0.001"))
    plan = _final_plan(extract.build_link_graph(lines))
    assert "Exchange" not in plan
    assert "EvalPython" not in plan
    assert plan.count("<title>") == 1
    assert "ReadSchema: struct<line_id:bigint,value:string>" in plan


def test_rank_round_shuffles_only_partial_sums(spark, data_root, no_broadcast):
    state = corpus_state(spark, os.path.join(data_root, "sf0.01"))
    with RankGraph(state) as graph:
        rounds = graph.rounds(3)
        for _ in range(3):
            _, ranks = next(rounds)
        operators = _round_operators(ranks)
    text = "\n".join(operators)
    assert "EvalPython" not in text
    assert "BroadcastExchange" not in text
    # Round 1 comes with the cached pages; rounds 2 and 3 each add one exchange,
    # of partial sums by target. The cached edges never move.
    exchanges = [op for op in operators if op.startswith("Exchange")]
    assert len(exchanges) == 2
    assert all("hashpartitioning(dst" in op for op in exchanges)
    assert any("partial_sum" in op for op in operators)


def test_top_cut_keeps_k_rows_per_task(spark, data_root):
    from linkrank.operators.order import top_pages

    state = corpus_state(spark, os.path.join(data_root, "sf0.001"))
    plan = _final_plan(top_pages(state.select("title", "rank"), 5))
    assert "TakeOrderedAndProject" in plan or "limit=5" in plan.replace(" ", "")
