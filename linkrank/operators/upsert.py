"""A link-graph table keyed by title, merged from corpus lines.

Each title holds the record of its latest loaded line: greatest ``loaded_at``,
ties broken by the greater ``line_id``. The merge is a commutative, idempotent
"latest wins" reduction, so merging lines in any batches, in any order, or
twice gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TABLE_COLUMNS = ("title", "links", "line_id", "loaded_at")


def latest_per_title(records: DataFrame) -> DataFrame:
    """One row per title: the record with the greatest (loaded_at, line_id).

    ``max_by`` is combined map-side, so a title repeated on a large share of all
    lines is reduced before the shuffle.
    """
    best = records.groupBy("title").agg(
        F.max_by(
            F.struct("links", "line_id", "loaded_at"), F.struct("loaded_at", "line_id")
        ).alias("_best")
    )
    return best.select(
        "title",
        F.col("_best.links").alias("links"),
        F.col("_best.line_id").alias("line_id"),
        F.col("_best.loaded_at").alias("loaded_at"),
    )


def merge_graph_records(table: DataFrame | None, records: DataFrame) -> DataFrame:
    """The table after merging ``records`` (``title, links, line_id, loaded_at``).

    New titles are inserted, older records replaced, and a record never
    replaces a newer one.
    """
    incoming = records.select(*TABLE_COLUMNS)
    if table is None:
        return latest_per_title(incoming)
    return latest_per_title(table.select(*TABLE_COLUMNS).unionByName(incoming))
