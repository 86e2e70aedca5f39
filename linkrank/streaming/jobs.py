"""Structured Streaming jobs that keep corpus figures current as lines land.

Every job reads the corpus table as a stream of parquet files, keeps its
progress (and any aggregation state) in a checkpoint folder, and writes its
output exactly once per batch. Running a job again with the same ``work_dir``
continues from its checkpoint: nothing is dropped and nothing counted twice.
Without ``work_dir`` a fresh folder under the session's checkpoint folder is
used. The ``(spark, tables_dir)`` forms process everything available and then
return the job's current result as a batch DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.text import is_non_blank, last_title
from linkrank.operators import extract
from linkrank.operators.analysis import link_occurrences
from linkrank.plans.rank import rank_corpus
from linkrank.sources.corpus import table_path
from linkrank.sources.graph_table import merge_into_graph_table, read_graph_table
from linkrank.streaming.sources import committed_batches, line_stream, read_batches, write_batch
from linkrank.workspace import (
    new_work_dir,
    reliable_checkpoint,
    remove_own_output,
)

LATENESS = "24 hours"


def _work_dir(spark: SparkSession, work_dir: str | None, label: str) -> str:
    return work_dir or new_work_dir(spark, label)


def _run(writer, checkpoint: str) -> None:
    """Process everything available now, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _for_each_batch(fn: Callable[[DataFrame, int], None]):
    def handle(batch: DataFrame, batch_id: int) -> None:
        fn(batch, batch_id)

    return handle


def _source(spark: SparkSession, tables_dir: str, max_files: int | None) -> DataFrame:
    return line_stream(spark, table_path(tables_dir, "wiki_lines"), max_files)


# --- page count ---------------------------------------------------------------


def run_page_count(lines: DataFrame, work_dir: str) -> None:
    """Keep ``n_pages`` (non-blank lines) current; each batch writes the running total."""
    counts = lines.agg(F.count_if(is_non_blank("value")).cast("bigint").alias("n_pages"))
    sink = _for_each_batch(lambda df, i: write_batch(df, f"{work_dir}/out", i))
    _run(counts.writeStream.outputMode("complete").foreachBatch(sink), f"{work_dir}/checkpoint")


def current_page_count(spark: SparkSession, work_dir: str) -> DataFrame:
    batches = read_batches(spark, f"{work_dir}/out", "n_pages bigint")
    latest = batches.agg(F.max_by("n_pages", "batch_id").alias("n_pages"))
    return latest.select(F.coalesce("n_pages", F.lit(0)).cast("bigint").alias("n_pages"))


def stream_page_count(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, max_files: int | None = None
) -> DataFrame:
    """``n_pages`` over every line read so far."""
    work_dir = _work_dir(spark, work_dir, "stream-count")
    run_page_count(_source(spark, tables_dir, max_files), work_dir)
    return current_page_count(spark, work_dir)


# --- graph records --------------------------------------------------------------


def run_link_graph(lines: DataFrame, work_dir: str) -> None:
    """Append one graph row per titled line to a parquet table (exactly once)."""
    records = extract.build_link_graph(lines)
    writer = records.writeStream.outputMode("append").format("parquet").option(
        "path", f"{work_dir}/graph"
    )
    _run(writer, f"{work_dir}/checkpoint")


def stream_link_graph(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, max_files: int | None = None
) -> DataFrame:
    """``line_id, title, links``: the graph table built so far."""
    work_dir = _work_dir(spark, work_dir, "stream-graph")
    run_link_graph(_source(spark, tables_dir, max_files), work_dir)
    return spark.read.parquet(f"{work_dir}/graph").select("line_id", "title", "links")


# --- inbound link counts -------------------------------------------------------------


def run_inbound_counts(lines: DataFrame, work_dir: str) -> None:
    """Running link counts per target in checkpointed state; changed counts per batch."""
    targets = link_occurrences(extract.build_link_graph(lines))
    counts = targets.groupBy(F.col("dst").alias("target")).agg(
        F.count(F.lit(1)).alias("occurrences")
    )
    sink = _for_each_batch(lambda df, i: write_batch(df, f"{work_dir}/changes", i))
    _run(counts.writeStream.outputMode("update").foreachBatch(sink), f"{work_dir}/checkpoint")


def current_inbound_counts(spark: SparkSession, work_dir: str) -> DataFrame:
    changes = read_batches(spark, f"{work_dir}/changes", "target string, occurrences bigint")
    return changes.groupBy("target").agg(
        F.max_by("occurrences", "batch_id").alias("occurrences")
    )


def stream_inbound_counts(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, max_files: int | None = None
) -> DataFrame:
    """``target, occurrences`` over every line read so far."""
    work_dir = _work_dir(spark, work_dir, "stream-inbound")
    run_inbound_counts(_source(spark, tables_dir, max_files), work_dir)
    return current_inbound_counts(spark, work_dir)


# --- lines per hour ----------------------------------------------------------------


HOURS = "window_start timestamp, lines bigint, non_blank bigint, pages bigint, latest timestamp"


def _per_hour(lines: DataFrame) -> DataFrame:
    """Counts per UTC hour of landing time, with the latest landing time in it."""
    title = last_title("value")
    return (
        lines.groupBy(F.window("loaded_at", "1 hour").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(is_non_blank("value")).alias("non_blank"),
            F.count_if(F.coalesce(title != "", F.lit(False))).alias("pages"),
            F.max("loaded_at").alias("latest"),
        )
        .select(F.col("w.start").alias("window_start"), "lines", "non_blank", "pages", "latest")
    )


def _hours(spark: SparkSession, work_dir: str, before: int | None = None, lateness: str = LATENESS) -> DataFrame:
    """All hours counted so far (or before a batch), and whether each is ``closed``."""
    versions = committed_batches(spark, f"{work_dir}/hours")
    wanted = [v for v in versions if before is None or v < before]
    if not wanted:
        return spark.createDataFrame([], HOURS + ", closed boolean")
    hours = spark.read.schema(HOURS).parquet(versions[max(wanted)])
    end = F.col("window_start") + F.expr(f"INTERVAL 1 hour + INTERVAL {lateness}")
    return hours.withColumn("closed", hours.agg(F.max("latest")).scalar() > end)


def run_lines_per_hour(lines: DataFrame, work_dir: str, lateness: str = LATENESS) -> None:
    """Count lines per hour of landing time; emit an hour once it closes, and when corrected.

    An hour closes when a line is seen that landed more than ``lateness`` after its end.
    The job keeps the counts of all hours itself, one small table per batch, so a line
    that comes after its hour has closed still counts: the hour is emitted again.
    """
    spark = lines.sparkSession

    def count(batch: DataFrame, batch_id: int) -> None:
        before = _hours(spark, work_dir, batch_id, lateness)
        if batch_id not in committed_batches(spark, f"{work_dir}/hours"):
            both = before.drop("closed").unionByName(_per_hour(batch))
            sums = [F.sum(c).alias(c) for c in ("lines", "non_blank", "pages")]
            merged = both.groupBy("window_start").agg(*sums, F.max("latest").alias("latest"))
            write_batch(merged.coalesce(1), f"{work_dir}/hours", batch_id)
        known = before.filter("closed").select("window_start", F.col("lines").alias("_emitted"))
        now = _hours(spark, work_dir, batch_id + 1, lateness).filter("closed").join(known, "window_start", "left")
        changed = now.filter(F.col("_emitted").isNull() | (F.col("_emitted") != F.col("lines")))
        write_batch(changed.select("window_start", "lines", "non_blank", "pages"), f"{work_dir}/emitted", batch_id)

    _run(lines.writeStream.foreachBatch(count), f"{work_dir}/checkpoint")


def emitted_hours(spark: SparkSession, work_dir: str) -> DataFrame:
    """Every emission: ``window_start, lines, non_blank, pages, batch_id``; the latest of an hour counts."""
    return read_batches(
        spark, f"{work_dir}/emitted", "window_start timestamp, lines bigint, non_blank bigint, pages bigint"
    )


def current_lines_per_hour(spark: SparkSession, work_dir: str) -> DataFrame:
    """The latest emission of every closed hour, and the hours still open as they stand."""
    latest = emitted_hours(spark, work_dir).groupBy("window_start").agg(
        F.max_by(F.struct("lines", "non_blank", "pages"), "batch_id").alias("_c")
    )
    still_open = _hours(spark, work_dir).filter("NOT closed").select("window_start", "lines", "non_blank", "pages")
    return latest.select("window_start", "_c.lines", "_c.non_blank", "_c.pages").unionByName(still_open)


def stream_lines_per_hour(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, max_files: int | None = None
) -> DataFrame:
    """``window_start, lines, non_blank, pages`` per landing hour."""
    work_dir = _work_dir(spark, work_dir, "stream-hourly")
    run_lines_per_hour(_source(spark, tables_dir, max_files), work_dir)
    return current_lines_per_hour(spark, work_dir)


# --- title-keyed graph table ------------------------------------------------------------


def run_upsert_graph(lines: DataFrame, work_dir: str) -> None:
    """Merge each batch into a stored table keyed by title (latest loaded line wins).

    An older line never replaces a newer one, whatever order the batches land in. A batch
    rewrites only the buckets of titles it touches. What this run wrote of a bucket and
    replaced is removed, but for the last one, which may still have readers.
    """
    spark = lines.sparkSession
    records = extract.build_link_graph(lines, keys=("line_id", "loaded_at"))
    written: dict[str, list[str]] = {}

    def merge(batch: DataFrame, batch_id: int) -> None:
        for bucket, path in merge_into_graph_table(batch, f"{work_dir}/table", batch_id).items():
            own = written.setdefault(bucket, [])
            own.append(path)
            while len(own) > 2:
                remove_own_output(spark, own.pop(0))

    _run(records.writeStream.foreachBatch(merge), f"{work_dir}/checkpoint")


def current_graph_table(spark: SparkSession, work_dir: str) -> DataFrame:
    return read_graph_table(spark, f"{work_dir}/table")


def stream_upsert_graph(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, max_files: int | None = None
) -> DataFrame:
    """``title, links, line_id, loaded_at``: the merged graph table."""
    work_dir = _work_dir(spark, work_dir, "stream-upsert")
    run_upsert_graph(_source(spark, tables_dir, max_files), work_dir)
    return current_graph_table(spark, work_dir)


# --- re-ranking ----------------------------------------------------------------------


def run_rerank(lines: DataFrame, work_dir: str, k: int = 100) -> None:
    """After each batch, rank every line read so far anew and publish the top ``k``."""
    spark = lines.sparkSession

    def rerank(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select("line_id", "value"), f"{work_dir}/lines", batch_id)
        so_far = read_batches(spark, f"{work_dir}/lines", "line_id bigint, value string")
        top = reliable_checkpoint(rank_corpus(so_far.drop("batch_id"), k=k))
        write_batch(top, f"{work_dir}/top", batch_id)

    _run(lines.writeStream.foreachBatch(rerank), f"{work_dir}/checkpoint")


def current_top(spark: SparkSession, work_dir: str) -> DataFrame:
    tops = read_batches(spark, f"{work_dir}/top", "position int, title string, rank double")
    latest = tops.agg(F.max("batch_id")).scalar()
    return tops.filter(F.col("batch_id") == latest).select("position", "title", "rank")


def stream_rerank_top100(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, max_files: int | None = None
) -> DataFrame:
    """``position, title, rank``: the current top 100 of everything read so far."""
    work_dir = _work_dir(spark, work_dir, "stream-rerank")
    run_rerank(_source(spark, tables_dir, max_files), work_dir)
    return current_top(spark, work_dir)
