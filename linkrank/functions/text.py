"""Column expressions that read wiki markup out of raw corpus lines.

All of them are built from Spark's own functions, so they stay inside whole-stage
code generation and run on the executors next to the parquet scan.

Matching rules (they decide which pages and links exist, so they are fixed):

* a match never crosses a line terminator: LF, CR, U+0085, U+2028 or U+2029;
* matches are found left to right without overlap, each ending at the first
  closing mark after its start (lazy quantifier);
* the page title is the content of the *last* ``<title>...</title>`` match;
* links are searched only inside ``<text ... </text>`` regions, and the region
  starts right after ``<text``, so attributes are searched too;
* a link token is the content between ``[[`` and the first ``]]``, with every
  ``[[`` and then every ``]]`` removed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A dot is any character except a line terminator: LF, CR, NEXT LINE (U+0085),
# LINE SEPARATOR (U+2028) and PARAGRAPH SEPARATOR (U+2029). Spark evaluates
# patterns with java.util.regex, whose '.' (without DOTALL) excludes exactly
# these five.
TITLE_PATTERN = "<title>(.*?)</title>"
TEXT_PATTERN = "<text(.*?)</text>"
LINK_PATTERN = r"\[\[(.*?)\]\]"

# A line is blank when it holds no character above U+0020.
NON_BLANK_PATTERN = r"[^\x00-\x20]"

# Joins pieces that cannot contain a line feed, so no match can span two pieces.
_PIECE_SEPARATOR = "\n"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_non_blank(value: Column | str) -> Column:
    """True when the value holds a character above U+0020; null values are blank."""
    return F.coalesce(_col(value).rlike(NON_BLANK_PATTERN), F.lit(False))


def title_matches(value: Column | str) -> Column:
    """All ``<title>`` contents of a line, in order (null for a null line)."""
    return F.regexp_extract_all(_col(value), F.lit(TITLE_PATTERN), 1)


def last_title(value: Column | str) -> Column:
    """Content of the last title match: '' when it is empty, null when there is none."""
    return F.try_element_at(title_matches(value), F.lit(-1))


def text_blocks(value: Column | str) -> Column:
    """The ``<text ... </text>`` regions of a line, without the two tags."""
    return F.regexp_extract_all(_col(value), F.lit(TEXT_PATTERN), 1)


def raw_link_tokens(value: Column | str) -> Column:
    """Contents of every ``[[ ... ]]`` token inside the text regions, in order.

    The regions are joined with a line feed, which no region or token can hold,
    so one regex pass finds exactly the tokens of every region in order.
    """
    blocks = F.array_join(text_blocks(value), _PIECE_SEPARATOR)
    return F.regexp_extract_all(blocks, F.lit(LINK_PATTERN), 1)


def clean_link_tokens(raw: Column | str) -> Column:
    """Remove every ``[[`` and then every ``]]`` from each raw token.

    The tokens are joined with a line feed for the two removals: a ``]]`` that
    appears only once ``[[`` is gone is still removed, yet nothing can merge
    across two tokens. This keeps the expression free of lambdas.
    """
    tokens = _col(raw)
    cleaned = F.replace(
        F.replace(F.array_join(tokens, _PIECE_SEPARATOR), F.lit("[["), F.lit("")),
        F.lit("]]"),
        F.lit(""),
    )
    return F.when(F.size(tokens) == 0, F.array().cast("array<string>")).otherwise(
        F.split(cleaned, _PIECE_SEPARATOR, -1)
    )


def link_tokens(value: Column | str) -> Column:
    """Ordered link tokens of a line, empty tokens and repeats included."""
    return clean_link_tokens(raw_link_tokens(value))


def out_degree(links: Column | str) -> Column:
    """1-based position of the last non-empty link, 0 if there is none.

    Repeated, self and red links count; an empty token counts only when a
    non-empty one follows it, as a split that drops trailing empty pieces would.
    """
    positions = F.transform(
        _col(links), lambda x, i: F.when(x != "", i + 1).otherwise(F.lit(0))
    )
    return F.coalesce(F.array_max(positions), F.lit(0)).cast("int")
