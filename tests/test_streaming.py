"""Streaming jobs: many batches, a stop and a restart, compared with the batch results."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from linkrank.operators import extract
from linkrank.operators.analysis import link_occurrences
from linkrank.operators.upsert import merge_graph_records
from linkrank.plans.rank import rank_corpus
from linkrank.sources.graph_table import BUCKETS, merge_into_graph_table, read_graph_table
from linkrank.streaming import jobs
from linkrank.streaming.sources import line_stream


@pytest.fixture(scope="module")
def landing(spark, data_root):
    """The small corpus split into five files in no order; two land first, three later."""
    import tempfile

    root = tempfile.mkdtemp(prefix="linkrank-landing-")
    lines = spark.read.parquet(os.path.join(data_root, "sf0.01", "wiki_lines.parquet"))
    # Every file holds lines of all days, so each later one has lines for closed hours.
    parts = lines.withColumn("_part", F.pmod(F.xxhash64("line_id"), F.lit(5)))
    for k in range(5):
        parts.filter(F.col("_part") == k).drop("_part").coalesce(1).write.parquet(
            os.path.join(root, "staged", f"part{k}")
        )
    folder = os.path.join(root, "incoming")
    os.makedirs(folder)
    return {"lines": lines, "staged": os.path.join(root, "staged"), "incoming": folder}


def _land(landing, k):
    staged = os.path.join(landing["staged"], f"part{k}")
    name = [f for f in os.listdir(staged) if f.endswith(".parquet")][0]
    os.link(os.path.join(staged, name), os.path.join(landing["incoming"], f"part{k}.parquet"))


def _run_in_two_sessions(spark, landing, run, work_dir):
    for k in (0, 1):
        if not os.path.exists(os.path.join(landing["incoming"], f"part{k}.parquet")):
            _land(landing, k)
    run(line_stream(spark, landing["incoming"], max_files_per_trigger=1), work_dir)
    for k in (2, 3, 4):
        if not os.path.exists(os.path.join(landing["incoming"], f"part{k}.parquet")):
            _land(landing, k)
    run(line_stream(spark, landing["incoming"], max_files_per_trigger=1), work_dir)


def test_stream_jobs_match_batch_after_restart(spark, landing, scratch_dir):
    lines = landing["lines"]
    graph = extract.build_link_graph(lines)

    count_dir = os.path.join(scratch_dir, "count")
    _run_in_two_sessions(spark, landing, jobs.run_page_count, count_dir)
    assert jobs.current_page_count(spark, count_dir).first().n_pages == extract.count_pages(lines).first().n_pages

    graph_dir = os.path.join(scratch_dir, "graph")
    _run_in_two_sessions(spark, landing, jobs.run_link_graph, graph_dir)
    streamed = spark.read.parquet(os.path.join(graph_dir, "graph"))
    assert streamed.count() == graph.count()
    assert streamed.select("line_id", "title", "links").exceptAll(graph).count() == 0

    inbound_dir = os.path.join(scratch_dir, "inbound")
    _run_in_two_sessions(spark, landing, jobs.run_inbound_counts, inbound_dir)
    expected = link_occurrences(graph).groupBy(F.col("dst").alias("target")).count()
    got = jobs.current_inbound_counts(spark, inbound_dir)
    assert got.count() == expected.count()
    assert got.exceptAll(expected.withColumnRenamed("count", "occurrences")).count() == 0

    upsert_dir = os.path.join(scratch_dir, "upsert")
    _run_in_two_sessions(spark, landing, jobs.run_upsert_graph, upsert_dir)
    records = extract.build_link_graph(lines, keys=("line_id", "loaded_at"))
    table = jobs.current_graph_table(spark, upsert_dir)
    assert table.exceptAll(merge_graph_records(None, records)).count() == 0
    assert table.count() == records.select("title").distinct().count()

    hourly_dir = os.path.join(scratch_dir, "hourly")
    _run_in_two_sessions(spark, landing, jobs.run_lines_per_hour, hourly_dir)
    hours = jobs.current_lines_per_hour(spark, hourly_dir)
    expected_hours = lines.groupBy(F.date_trunc("hour", "loaded_at").alias("window_start")).agg(
        F.count(F.lit(1)).alias("lines")
    )
    assert hours.select("window_start", "lines").exceptAll(expected_hours).count() == 0
    assert hours.count() == expected_hours.count()


def test_merge_is_order_independent(spark, data_root):
    lines = spark.read.parquet(os.path.join(data_root, "odd", "wiki_lines.parquet"))
    records = extract.build_link_graph(lines, keys=("line_id", "loaded_at"))
    whole = merge_graph_records(None, records)
    late, early = records.filter("line_id % 2 = 0"), records.filter("line_id % 2 = 1")
    stepwise = merge_graph_records(merge_graph_records(None, late), early)
    twice = merge_graph_records(stepwise, records)
    assert whole.exceptAll(stepwise).count() == 0
    assert whole.exceptAll(twice).count() == 0 and twice.count() == whole.count()


def test_stored_table_keeps_the_latest_record_of_each_title(spark, scratch_dir):
    def record(title, link, line_id, day):
        return spark.sql(
            f"SELECT '{title}' title, array('{link}') links, {line_id}L line_id, timestamp'2026-03-0{day}' loaded_at"
        )

    folder = os.path.join(scratch_dir, "table")
    assert read_graph_table(spark, folder).count() == 0
    newer = record("A", "new", 2, 5).unionByName(record("B", "b", 3, 5))
    for records in (newer, newer, record("A", "old", 9, 1), record("C", "c", 4, 6)):
        merge_into_graph_table(records, folder)
    expected = [("A", ["new"], 2), ("B", ["b"], 3), ("C", ["c"], 4)]
    found = read_graph_table(spark, folder).orderBy("title").collect()
    assert [tuple(r)[:3] for r in found] == expected
    # A version that exists stays as it is.
    assert merge_into_graph_table(record("A", "again", 10, 9), folder, version=3) == {}
    assert sorted(read_graph_table(spark, folder).collect()) == sorted(found)


def test_merges_rewrite_only_the_buckets_they_touch(spark, scratch_dir):
    many = spark.range(500).selectExpr(
        "concat('T', id) title", "array('x') links", "id line_id", "timestamp'2026-03-01' loaded_at"
    )
    folder = os.path.join(scratch_dir, "table")
    assert len(merge_into_graph_table(many, folder)) == BUCKETS
    one = many.filter("title = 'T7'").withColumn("line_id", F.lit(900).cast("bigint"))
    assert len(merge_into_graph_table(one, folder)) == 1
    table = read_graph_table(spark, folder)
    assert table.count() == 500 and table.filter("line_id = 900").first().title == "T7"


def _hour_lines(spark, hours):
    """Made-up lines, each landing in an hour counted from the first of March."""
    rows = [(i, f"<title>T{i}</title>" if i % 2 else " ", h) for i, h in enumerate(hours)]
    return spark.createDataFrame(rows, "line_id bigint, value string, h int").selectExpr(
        "line_id", "value", "timestamp'2026-03-01 00:30:00' + make_interval(0, 0, 0, 0, h) loaded_at"
    )


def test_hours_are_emitted_once_closed_and_again_when_corrected(spark, scratch_dir):
    incoming, work_dir = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "hours")
    emitted = []
    # Hour 0 closes with the line of hour 26; then two more of its lines arrive.
    for batch in ([0, 0, 20], [26], [0, 27, 0], [28]):
        _hour_lines(spark, batch).coalesce(1).write.mode("append").parquet(incoming)
        jobs.run_lines_per_hour(line_stream(spark, incoming), work_dir)
        rows = jobs.emitted_hours(spark, work_dir).orderBy("batch_id").collect()
        emitted.append([(r.window_start.hour, r.lines) for r in rows])
    assert emitted == [[], [(0, 2)], [(0, 2), (0, 4)], [(0, 2), (0, 4)]]
    current = jobs.current_lines_per_hour(spark, work_dir).orderBy("window_start").collect()
    assert [r.lines for r in current] == [4, 1, 1, 1, 1]
    assert [r.pages for r in current] == [1, 0, 0, 1, 0]


def test_top_pages_are_ranked_anew_after_each_batch(spark, data_root, scratch_dir):
    lines = spark.read.parquet(os.path.join(data_root, "sf0.001", "wiki_lines.parquet"))
    incoming, work_dir = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "rerank")
    lines.repartition(3, "line_id").write.parquet(incoming)
    jobs.run_rerank(line_stream(spark, incoming, max_files_per_trigger=1), work_dir, k=20)
    got, expected = (
        [(r.position, r.title, round(r["rank"], 9)) for r in df.orderBy("position").collect()]
        for df in (jobs.current_top(spark, work_dir), rank_corpus(lines, k=20))
    )
    assert got == expected and len(got) == 20
