"""A small corpus of page lines that several tests rank by hand."""

from __future__ import annotations

SMALL_CORPUS = [
    "<title>A</title><text>[[B]] [[C]]</text>",
    "<title>B</title><text>[[C]] [[C]] [[Missing]]</text>",
    "<title>C</title><text>[[A]] [[D]]</text>",
    "<title>D</title><text>no links</text>",
    "<title>E</title><text>[[E]] [[A|label]]</text>",
    "<title>F</title><text>[[]] [[A]] [[]]</text>",
    "<title>G</title><text>[[]]</text>",
    "",
    "<text>[[A]]</text>",
]


def lines_frame(spark, values):
    """A corpus frame with line_id and value from a list of raw lines."""
    return spark.createDataFrame(
        [(i, v) for i, v in enumerate(values, start=1)], "line_id bigint, value string"
    )
