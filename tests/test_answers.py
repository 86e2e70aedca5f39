"""Answers to searches, and pages read from dump files, on rows made up for the test."""

from __future__ import annotations

import os
import random
from linkrank.sources.dumps import read_dump_pages, write_corpus


def test_pages_of_dumps_become_lines(spark, scratch_dir):
    dumps = {
        "2026-03": "<mediawiki>\nlost</page>\n<page>a\r\n b</page> between <page>cut <page>é</page>\n<page>unfinished\n",
        "whole": "<page>1</page><page>2</page>",
        "cut": "<page>1</page><page>2</pag",
        "empty": "",
    }
    for name, text in dumps.items():
        os.makedirs(os.path.join(scratch_dir, "dumps", f"dump={name}"))
        with open(os.path.join(scratch_dir, "dumps", f"dump={name}", "pages.xml"), "w", newline="") as f:
            f.write(text)
    want = [
        ("2026-03", "<page>a   b</page>"), ("2026-03", "<page>é</page>"),
        ("cut", "<page>1</page>"), ("whole", "<page>1</page>"), ("whole", "<page>2</page>"),
    ]
    for split in ("134217728", "16"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
        try:
            pages = read_dump_pages(spark, os.path.join(scratch_dir, "dumps"))
            lines = write_corpus(pages, os.path.join(scratch_dir, f"corpus-{split}"))
            assert sorted(tuple(r) for r in lines.collect()) == want
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_pages_of_dumps_stay_in_place_and_are_stored_compressed(spark, scratch_dir):
    os.makedirs(os.path.join(scratch_dir, "large", "dump=a"))
    text = "".join(f"<page>\nnumber {i} {'text ' * 50}</page>\n" for i in range(500))
    with open(os.path.join(scratch_dir, "large", "dump=a", "pages.xml"), "w") as f:
        f.write(text)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        pages = read_dump_pages(spark, os.path.join(scratch_dir, "large"))
        assert "SortMergeJoin" not in pages._jdf.queryExecution().executedPlan().toString()
        corpus = os.path.join(scratch_dir, "large-corpus")
        assert write_corpus(pages, corpus).count() == 500
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    stored = sum(os.path.getsize(os.path.join(d, f)) for d, _, files in os.walk(corpus) for f in files)
    assert stored < len(text) / 5
