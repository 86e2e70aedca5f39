"""Strict parsing, rows set aside, resumed runs, file order, counts under retries."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from small_corpus import SMALL_CORPUS, lines_frame

from linkrank.operators.rank import RankGraph
from linkrank.sources import ranking as text_ranking


def test_a_ranking_file_keeps_its_order_however_it_is_partitioned(spark, scratch_dir):
    rows = spark.range(1, 2001).select(
        F.col("id").alias("position"), F.concat(F.lit("T"), "id").alias("title"), (1 / F.col("id")).alias("rank")
    )
    text_ranking.write_ranking(rows.repartition(37, "title"), f"{scratch_dir}/out")
    files = [f for f in os.listdir(f"{scratch_dir}/out") if f.startswith("part-")]
    assert len(files) == 1
    with open(f"{scratch_dir}/out/{files[0]}") as f:
        assert [line.split("\t")[0] for line in f] == [f"T{i}" for i in range(1, 2001)]


def test_ranking_leaves_the_session_and_its_partition_count_alone(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    with RankGraph.from_lines(lines_frame(spark, SMALL_CORPUS).checkpoint()) as graph:
        assert graph.kept.rdd.getNumPartitions() == int(before)
        assert spark.conf.get("spark.sql.shuffle.partitions") == before
        assert graph.seed == pytest.approx(1 / 8)
    with pytest.raises(Exception):
        RankGraph(spark.range(1))
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
