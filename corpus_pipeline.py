"""Turn raw documents into packed training sequences.

The stages run in order; each reads what the one before it stored. Toxic documents
go, lines that repeat across documents go, one document of each near-duplicate group
stays, sources are mixed to their target weights, and the rest is packed into
fixed windows.

    from corpus_pipeline import run
    pieces = run(spark, "/data/corpus")   # a folder with documents and labels
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.common import read_table, saved
from linkrank.llm.line_dedup import drop_repeated_lines
from linkrank.llm.packing import pieces_report
from linkrank.llm.simhash_anchors import drop_near_duplicates
from linkrank.llm.source_mix import mix_sources
from linkrank.llm.toxicity import THRESHOLD, toxicity_model, toxicity_score


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that score below the toxicity threshold; the labels train the model."""
    model = toxicity_model(docs, read_table(spark, tables_dir, "labels"))
    return docs.filter(toxicity_score(F.col("text"), model) < THRESHOLD)


def drop_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document without the lines that an earlier document holds."""
    new = {"text": F.col("text"), "n_chars": F.char_length("text").cast("bigint")}
    return drop_repeated_lines(docs).select(
        *[new.get(c, F.col("document").getField(c)).alias(c) for c in docs.columns]
    )


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as their source's target weight asks for."""
    copies = F.explode(F.sequence(F.lit(1), F.col("copies")))
    return (
        mix_sources(docs)
        .filter("copies > 0")
        .select("document", copies.alias("copy"))
        .select("document.*")
    )


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of all documents: their token ids and their places in the packed sequences."""
    return pieces_report(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_lines),
    ("near duplicates", drop_copies),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables.

    The result has one row per piece of a packed sequence; its token ids are in ``ids``,
    little-endian and 32 bits wide. Null and empty texts score like any text with no
    telling word, are near-duplicates of each other, and fill one closing token. Repeated
    rows are near-duplicates. An empty table of documents gives an empty result.
    """
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
