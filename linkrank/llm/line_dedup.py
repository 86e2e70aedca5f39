"""Drop lines that repeat across documents, keeping the first document's copy.

Lines are compared by a normalised key (outer blanks stripped, A-Z in lower case).
The job explodes lines into key hashes, counts the distinct documents per hash,
and reassembles each text from the positions that stay. Only hashes, ids and
positions are shuffled line by line; each text moves once, whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.common import BLANKS, let, lower_ascii, read_table, saved, text_of
from linkrank.operators.skew import join_facts


def _keyed_lines(documents: DataFrame, id_col: str, text_col: str, min_chars: int) -> DataFrame:
    """One row per line with a long enough key: ``id, version, pos, h1, h2``.

    ``version`` is the text's hash; it tells apart rows that share an id. Two
    hashes, 96 bits together, stand for the key.
    """
    key = F.col("key")
    return (
        documents.select(
            F.col(id_col).alias("id"),
            F.xxhash64(text_of(text_col)).alias("version"),
            F.posexplode(F.split(text_of(text_col), "\n", -1)).alias("pos", "line"),
        )
        .select("id", "version", "pos", lower_ascii(F.btrim("line", F.lit(BLANKS))).alias("key"))
        .filter(F.char_length(key) >= min_chars)
        .select("id", "version", "pos", F.xxhash64(key).alias("h1"), F.hash(key).alias("h2"))
    )


def repeated_keys(lines: DataFrame, min_documents: int) -> DataFrame:
    """Keys found in at least ``min_documents`` documents: ``h1, h2, documents, first_id``.

    Documents are counted in two grouping steps, so a line found in a large share
    of all documents is combined in every task before it meets.
    """
    return (
        lines.groupBy("h1", "h2", "id")
        .agg(F.lit(1).alias("one"))
        .groupBy("h1", "h2")
        .agg(F.count("one").alias("documents"), F.min("id").alias("first_id"))
        .filter(F.col("documents") >= min_documents)
    )


def _without(text: Column, dropped: Column) -> Column:
    """The text without the lines at the ``dropped`` positions."""
    return let(
        F.split(text, "\n", -1),
        lambda lines: F.array_join(
            F.transform(
                F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), dropped),
                lambda i: F.get(lines, i),
            ),
            "\n",
        ),
    )


def drop_repeated_lines(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_documents: int = 2,
    min_chars: int = 10,
) -> DataFrame:
    """Documents with repeated lines dropped: ``document, text, n_lines, n_dropped``.

    ``document`` is the whole input row as a struct, so input columns of any name
    are safe; ``text`` is the new text. A key of at least ``min_chars`` code points
    found in at least ``min_documents`` documents keeps its lines only in the
    document with the smallest id.

    A null or empty text is one empty line and comes back as it was. Rows that
    share an id count as one document. Rows without an id count as one document
    that comes after all others. An empty table gives an empty result.
    """
    lines = _keyed_lines(documents, id_col, text_col, min_chars)
    keys = saved(repeated_keys(lines, min_documents), "repeated-lines")
    # A line that most documents hold is looked up everywhere, not in one task.
    dropped = (
        join_facts(lines, keys, ["h1", "h2"], "documents", ["id", "pos"])
        .filter(F.col("fact").isNotNull() & ~F.col("id").eqNullSafe(F.col("fact.first_id")))
        .groupBy("id", "version")
        .agg(F.collect_set("pos").alias("dropped"))
    )
    rows = documents.select(
        F.struct("*").alias("document"),
        F.col(id_col).alias("row_id"),
        F.xxhash64(text_of(text_col)).alias("row_version"),
    )
    text = F.col("document").getField(text_col)
    return rows.join(
        dropped,
        F.col("row_id").eqNullSafe(F.col("id")) & (F.col("row_version") == F.col("version")),
        "left",
    ).select(
        "document",
        F.when(F.col("dropped").isNull(), text)
        .otherwise(_without(text, F.col("dropped")))
        .alias("text"),
        (F.regexp_count(text_of(text), F.lit("\n")) + 1).cast("bigint").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("bigint").alias("n_dropped"),
    )


def line_dedup_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how many lines it has, how many go, and a digest of what stays."""
    return drop_repeated_lines(read_table(spark, tables_dir, "documents")).select(
        "document.doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(text_of("text").cast("binary"), 256).alias("kept_sha256"),
    )
