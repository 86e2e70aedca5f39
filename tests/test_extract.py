"""Title, region and link extraction on hand-written lines, including odd ones."""

from __future__ import annotations

from small_corpus import SMALL_CORPUS, lines_frame

from linkrank.operators import extract

EXTRACTION_CASES = [
    ("<title>X</title><title>Y</title><text>[[A]]</text>", "Y", ["A"]),
    ("<title>X</title><title></title><text>[[A]]</text>", None, None),
    ("<title> Ö &amp; b </title><text>[[ c ]]</text>", " Ö &amp; b ", [" c "]),
    ('<title>T</title><text a="[[Q]]">[[A]]</text>[[Z]]<text>[[B]]</text>', "T", ["Q", "A", "B"]),
    ("<title>T</title><text>[[A|x]] [[A#s]] [[Category:K]]</text>", "T", ["A|x", "A#s", "Category:K"]),
    ("<title>T</title><text>[[File:p|see [[B]] t]]</text>", "T", ["File:p|see B"]),
    ("<title>T</title><text>[[a][[]b]] [[]] [[open</text>", "T", ["ab", ""]),
    ("<title>T</title><text /> [[A]]", "T", []),
    ("<title>T</title><text>[[A]] </text>", "T", []),
    ("<title>T</title><text>[[A]]\u0085</text><text>[[B]]</text>", "T", ["B"]),
    ("<title>T\nU</title><text>[[A]]</text>", None, None),
    ("<title>T</title><text>[[A\rB]] [[C]]</text>", "T", []),
    ("<title>T</title><text>[[A]] [[B\u2029]] [[C]]</text>", "T", []),
]


def test_count_pages_counts_non_blank_lines(spark):
    lines = lines_frame(spark, SMALL_CORPUS + [" \t", None, " "])
    assert extract.count_pages(lines).first().n_pages == 9


def test_count_pages_of_empty_input_is_zero(spark):
    empty = spark.createDataFrame([], "line_id bigint, value string")
    assert extract.count_pages(empty).first().n_pages == 0


def test_graph_of_small_corpus(spark):
    graph = extract.build_link_graph(lines_frame(spark, SMALL_CORPUS))
    rows = {r.title: r.links for r in graph.collect()}
    assert rows == {
        "A": ["B", "C"],
        "B": ["C", "C", "Missing"],
        "C": ["A", "D"],
        "D": [],
        "E": ["E", "A|label"],
        "F": ["", "A", ""],
        "G": [""],
    }


def test_extraction_cases(spark):
    lines = lines_frame(spark, [c[0] for c in EXTRACTION_CASES])
    got = {r.line_id: (r.title, r.links) for r in extract.build_link_graph(lines).collect()}
    for i, (_, title, links) in enumerate(EXTRACTION_CASES, start=1):
        if title is None:
            assert i not in got, EXTRACTION_CASES[i - 1]
        else:
            assert got[i] == (title, links), EXTRACTION_CASES[i - 1]


def test_text_blocks_keep_attributes(spark):
    lines = lines_frame(spark, ['<text a="1">x</text><text>y</text><text>open'])
    rows = extract.extract_text_blocks(lines).orderBy("pos").collect()
    assert [(r.pos, r.block) for r in rows] == [(1, ' a="1">x'), (2, ">y")]


def test_extract_links_positions(spark):
    lines = lines_frame(spark, ["<title>T</title><text>[[A]] [[]] [[B]]</text>"])
    rows = extract.extract_links(lines).orderBy("pos").collect()
    assert [(r.pos, r.link) for r in rows] == [(1, "A"), (2, ""), (3, "B")]


def test_line_quality(spark):
    lines = lines_frame(
        spark,
        [
            None,
            " \t ",
            "<text>[[A]]</text>",
            "<title>X</title><title></title><text>[[A]]</text>",
            "<title>D</title><text>no links</text>",
            "<title>L</title><text>[[]] [[A]]</text>",
        ],
    )
    rows = extract.line_quality(lines).orderBy("line_id").collect()
    assert [(r.status, r.n_tokens) for r in rows] == [
        ("blank", 0),
        ("blank", 0),
        ("untitled", 0),
        ("empty_title", 0),
        ("dangling", 0),
        ("linked", 2),
    ]


def test_title_filter_does_not_evaluate_regex_twice(spark):
    lines = lines_frame(spark, SMALL_CORPUS)
    plan = extract.build_link_graph(lines)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("regexp_extract_all") <= 3
