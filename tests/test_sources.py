"""Text forms of state, rankings and counts: parsing, printing, writing, resuming."""

from __future__ import annotations

import os
import struct

import pytest
from small_corpus import SMALL_CORPUS, lines_frame
from linkrank.operators.extract import count_pages
from linkrank.operators.order import sort_ranking
from linkrank.operators.rank import rank_pages
from linkrank.plans.graph import seeded_state
from linkrank.sources.ranking import read_ranking, write_page_count, write_ranking

STATE_CASES = [
    ("A\t0.125----B####C####", ("A", 0.125, ["B", "C"])),
    ("D\t0.125----", ("D", 0.125, [])),
    ("F\t0.125----####A########", ("F", 0.125, ["", "A", ""])),
    ("G\t0.125----####", ("G", 0.125, [""])),
    ("1999\t5.0E-4-----x####", ("1999", 0.0005, ["-x"])),
    ("H\t0.5----C#####D####", ("H", 0.5, ["C", "#D"])),
    ("I\t0.5----a----b####", "extra_separator"),
    ("J\tx----A####", "bad_rank"),
    (None, "null"),
    (" \t ", "blank"),
    ("K 0.5----A####", "no_tab"),
    ("\t0.5----A####", "empty_title"),
    ("L\t0.5", "no_separator"),
    ("M\t0,25----A####", "bad_rank"),
    ("N\t1.5e----A####", "bad_rank"),
    ("O\tNaN----A####", "bad_rank"),
    ("P\t0.5----A###", "bad_links"),
    ("Q R\t-1.5E+3----Q R####", ("Q R", -1500.0, ["Q R"])),
]


def _state_lines(spark):
    return lines_frame(spark, [c[0] for c in STATE_CASES])


def test_writers_refuse_existing_paths(spark, scratch_dir):
    count = count_pages(lines_frame(spark, SMALL_CORPUS))
    path = os.path.join(scratch_dir, "count")
    write_page_count(count, path)
    with pytest.raises(FileExistsError):
        write_page_count(count, path)


def test_page_count_and_ranking_files(spark, scratch_dir):
    lines = lines_frame(spark, SMALL_CORPUS)
    written = write_page_count(count_pages(lines), os.path.join(scratch_dir, "count"))
    assert [r.line for r in written.collect()] == ["numLines\t8"]
    ranking = sort_ranking(rank_pages(seeded_state(lines), 10))
    out = os.path.join(scratch_dir, "ranking")
    write_ranking(ranking, out)
    parts = sorted(f for f in os.listdir(out) if f.startswith("part-"))
    assert len(parts) == 1
    text = open(os.path.join(out, parts[0]), encoding="utf-8").read().splitlines()
    assert [t.split("\t")[0] for t in text] == ["C", "A", "B", "E", "F", "G"]
    assert text[-1] == "G\t0.15000000000000002"


def test_ranking_titles_are_unquoted(spark, scratch_dir):
    ranking = spark.createDataFrame(
        [(1, 'Say "hi", now', 0.5), (2, "plain", 0.25)], "position long, title string, rank double"
    )
    out = os.path.join(scratch_dir, "ranking")
    write_ranking(ranking, out)
    part = [f for f in os.listdir(out) if f.startswith("part-")][0]
    assert open(os.path.join(out, part), encoding="utf-8").read().splitlines() == [
        'Say "hi", now\t0.5',
        "plain\t0.25",
    ]


def test_read_ranking_lines(spark):
    # Made-up published lines covering the malformed shapes.
    lines = spark.createDataFrame(
        [
            (1, "r", "A\t0.5"),
            (2, "r", "B 0.5"),
            (3, "r", None),
            (4, "r", "C\t0.25  "),
            (5, "r", "D\tE\t1.5E-3"),
            (6, "r", "\t0.5"),
            (7, "r", "F\tx"),
            (8, "r", "G\t"),
        ],
        "line_id long, run string, value string",
    )
    got = {r.line_id: (r.title, r.rank) for r in read_ranking(lines).collect()}
    assert got == {1: ("A", 0.5), 4: ("C", 0.25), 5: ("D\tE", 0.0015)}


def test_command_line_programs(spark, scratch_dir):
    from linkrank.__main__ import main

    corpus = os.path.join(scratch_dir, "corpus.txt")
    with open(corpus, "w", encoding="utf-8") as f:
        f.write("\n".join(SMALL_CORPUS) + "\n")
    def out(name):
        return os.path.join(scratch_dir, name)

    assert main(["link-graph", corpus, out("count"), out("graph")]) == 0
    assert main(["rank", out("graph"), out("rank")]) == 0
    assert main(["sort", out("rank"), out("sorted")]) == 0
    part = [f for f in os.listdir(out("sorted")) if f.startswith("part-")][0]
    lines = open(os.path.join(out("sorted"), part), encoding="utf-8").read().splitlines()
    assert [x.split("\t")[0] for x in lines] == ["C", "A", "B", "E", "F", "G"]
    assert main(["run", corpus, out("run"), "--top", "3"]) == 0
    part = [f for f in os.listdir(out("run/ranking")) if f.startswith("part-")][0]
    top = open(os.path.join(out("run/ranking"), part), encoding="utf-8").read().splitlines()
    assert [x.split("\t")[0] for x in top] == ["C", "A", "B"]


def test_ranking_in_parallel_parts_reads_back_in_order(spark, scratch_dir):
    rows = [(i, f"t{i:04d}", 1.0 / i) for i in range(1, 301)]
    ranking = spark.createDataFrame(rows, "position long, title string, rank double").repartition(5)
    out = os.path.join(scratch_dir, "parts")
    write_ranking(ranking, out, single_file=False)
    parts = sorted(f for f in os.listdir(out) if f.startswith("part-"))
    lines = []
    for name in parts:
        lines += open(os.path.join(out, name), encoding="utf-8").read().splitlines()
    assert [x.split("\t")[0] for x in lines] == [t for _, t, _ in rows]
