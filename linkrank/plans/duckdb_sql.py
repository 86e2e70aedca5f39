"""The queries' results stated in plain SQL, for DuckDB over the same tables.

Each constant is an independent statement of what the Spark job of the same
name returns; the tests run both and compare. Tables are visible under their
own names (``wiki_lines``, ``state_lines``, ``ranking_lines``,
``wiki_namespaces``, ``pages``).

DuckDB's regex '.' matches U+0085, U+2028 and U+2029, so the patterns spell
out the character class that excludes all five line terminators. Rank rounds
are unrolled into one common table expression per round.
"""

from __future__ import annotations

# Any character but LF, CR, U+0085, U+2028 and U+2029.
_CH = r"[^\n\r\x{85}\x{2028}\x{2029}]"
_NON_BLANK = r"regexp_matches({v}, '[^\x{{00}}-\x{{20}}]')"

_PARSED = f"""
parsed AS (
  SELECT line_id, dump, loaded_at, value,
         regexp_extract_all(value, '<title>({_CH}*?)</title>', 1) AS titles,
         regexp_extract_all(
           array_to_string(regexp_extract_all(value, '<text({_CH}*?)</text>', 1), chr(10)),
           '\\[\\[({_CH}*?)\\]\\]', 1) AS raw
  FROM wiki_lines
),
graph AS (
  SELECT line_id, loaded_at, titles[-1] AS title,
         list_transform(raw, lambda t: replace(replace(t, '[[', ''), ']]', '')) AS links
  FROM parsed
  WHERE titles[-1] <> ''
),
n AS (
  SELECT count(*) FILTER (WHERE {_NON_BLANK.format(v="value")}) AS n FROM wiki_lines
)"""

_DEGREE = "coalesce(list_max(list_transform({l}, lambda x, i: CASE WHEN x <> '' THEN i ELSE 0 END)), 0)"

_KEPT = f"""
kept AS (
  SELECT title, max(links) AS links, count(*) AS n_records
  FROM graph WHERE len(links) > 0 GROUP BY title
),
kept_occ AS (
  SELECT title AS src, u.dst, u.pos, {_DEGREE.format(l="links")} AS out_degree
  FROM kept, unnest(links) WITH ORDINALITY AS u(dst, pos)
  WHERE u.dst <> ''
)"""


def _rounds(seed_relation: str, iterations: int, damping: float = 0.85) -> str:
    """CTEs r1..rN: ranks after each round, from ``seed_relation(title, rank, links)``."""
    d = f"{damping!r}::DOUBLE"
    base = f"(1.0::DOUBLE - {d})"
    parts = [
        f"""
senders AS (SELECT title, rank, links FROM {seed_relation} WHERE len(links) > 0 AND title <> ''),
pages AS (SELECT title, max(links) AS links FROM senders GROUP BY title),
edges AS (
  SELECT title AS src, u.dst, {_DEGREE.format(l="links")} AS out_degree
  FROM pages, unnest(links) AS u(dst) WHERE u.dst <> ''
),
r1 AS (
  SELECT p.title, {base} + {d} * coalesce(s.inbound, 0.0) AS rank
  FROM pages p LEFT JOIN (
    SELECT u.dst, sum(s.rank / {_DEGREE.format(l="s.links")}) AS inbound
    FROM senders s, unnest(s.links) AS u(dst) WHERE u.dst <> '' GROUP BY u.dst
  ) s ON s.dst = p.title
)"""
    ]
    for k in range(2, iterations + 1):
        parts.append(
            f"""
r{k} AS (
  SELECT p.title, {base} + {d} * coalesce(s.inbound, 0.0) AS rank
  FROM pages p LEFT JOIN (
    SELECT e.dst, sum(r.rank / e.out_degree) AS inbound
    FROM edges e JOIN r{k - 1} r ON r.title = e.src GROUP BY e.dst
  ) s ON s.dst = p.title
)"""
        )
    return ",".join(parts)


def _corpus_rounds(iterations: int) -> str:
    return f"""WITH {_PARSED},
seeded AS (SELECT title, 1.0::DOUBLE / (SELECT n FROM n) AS rank, links FROM graph),
{_rounds("seeded", iterations)}"""


_STATE = r"""
state_parts AS (
  SELECT line_id, value,
         strpos(value, chr(9)) AS tab,
         split_part(value, chr(9), 1) AS title,
         substr(value, strpos(value, chr(9)) + 1) AS rest
  FROM state_lines
),
state_checked AS (
  SELECT *,
         split_part(rest, '----', 1) AS rank_text,
         substr(rest, strpos(rest, '----') + 4) AS link_text,
         CASE
           WHEN value IS NULL THEN 'null'
           WHEN NOT regexp_matches(value, '[^\x{00}-\x{20}]') THEN 'blank'
           WHEN tab = 0 THEN 'no_tab'
           WHEN tab = 1 THEN 'empty_title'
           WHEN strpos(rest, '----') = 0 THEN 'no_separator'
           WHEN len(string_split(rest, '----')) > 2 THEN 'extra_separator'
           WHEN NOT regexp_full_match(split_part(rest, '----', 1), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN 'bad_rank'
           WHEN substr(rest, strpos(rest, '----') + 4) <> ''
                AND NOT ends_with(substr(rest, strpos(rest, '----') + 4), '####') THEN 'bad_links'
         END AS reason
  FROM state_parts
),
state AS (
  SELECT line_id, title, CAST(rank_text AS DOUBLE) AS rank,
         CASE WHEN link_text = '' THEN []::VARCHAR[]
              ELSE string_split(link_text, '####')[1:-2] END AS links
  FROM state_checked WHERE reason IS NULL
)"""

_RANKING = r"""
ranking_parsed AS (
  SELECT line_id, run,
         regexp_extract(value, '^(?s:(.*))\t[^\t]*$', 1) AS title,
         trim(regexp_extract(value, '\t([^\t]*)$', 1), ' ') AS rank_text,
         value
  FROM ranking_lines
),
rankings AS (
  SELECT line_id, run, title, CAST(rank_text AS DOUBLE) AS rank
  FROM ranking_parsed
  WHERE value IS NOT NULL AND strpos(value, chr(9)) > 0 AND title <> ''
    AND regexp_full_match(rank_text, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
),
per_run AS (SELECT run, title, max(rank) AS rank FROM rankings GROUP BY run, title)"""


COUNT_PAGES_SQL = f"WITH {_PARSED} SELECT n::BIGINT AS n_pages FROM n"

NON_BLANK_PAGES_SQL = f"SELECT line_id, value FROM wiki_lines WHERE {_NON_BLANK.format(v='value')}"

READ_PAGES_SQL = "SELECT line_id, dump, value FROM wiki_lines"

EXTRACT_TITLES_SQL = f"WITH {_PARSED} SELECT line_id, titles[-1] AS title FROM parsed WHERE titles[-1] <> ''"

PAGE_HTML_TITLES_SQL = f"""
SELECT page_id, t[-1] AS title
FROM (SELECT page_id, regexp_extract_all(html, '<title>({_CH}*?)</title>', 1) AS t FROM pages)
WHERE t[-1] <> ''"""

EXTRACT_TEXT_BLOCKS_SQL = f"""
SELECT line_id, u.pos::INTEGER AS pos, u.block
FROM wiki_lines, unnest(regexp_extract_all(value, '<text({_CH}*?)</text>', 1)) WITH ORDINALITY AS u(block, pos)"""

EXTRACT_LINKS_SQL = f"""WITH {_PARSED}
SELECT line_id, title, u.pos::INTEGER AS pos, u.link
FROM graph, unnest(links) WITH ORDINALITY AS u(link, pos)"""

BUILD_LINK_GRAPH_SQL = f"WITH {_PARSED} SELECT line_id, title, links FROM graph"

DROP_DANGLING_SQL = f"WITH {_PARSED} SELECT line_id, title, links FROM graph WHERE len(links) > 0"

_LINE_STATUS = f"""
line_status AS (
  SELECT line_id, dump,
         CASE WHEN value IS NULL OR NOT {_NON_BLANK.format(v="value")} THEN 'blank'
              WHEN len(titles) = 0 THEN 'untitled'
              WHEN titles[-1] = '' THEN 'empty_title'
              WHEN len(raw) = 0 THEN 'dangling'
              ELSE 'linked' END AS status,
         len(raw) AS raw_tokens
  FROM parsed
)"""

LINE_QUALITY_SQL = f"""WITH {_PARSED}, {_LINE_STATUS}
SELECT line_id, status,
       CASE WHEN status IN ('dangling', 'linked') THEN raw_tokens ELSE 0 END::INTEGER AS n_tokens
FROM line_status"""

PAGES_PER_DUMP_SQL = f"""WITH {_PARSED}, {_LINE_STATUS}
SELECT dump, count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE status = 'blank')::BIGINT AS blank,
       count(*) FILTER (WHERE status IN ('untitled', 'empty_title'))::BIGINT AS untitled,
       count(*) FILTER (WHERE status IN ('dangling', 'linked'))::BIGINT AS pages,
       sum(CASE WHEN status IN ('dangling', 'linked') THEN raw_tokens ELSE 0 END)::BIGINT AS link_tokens
FROM line_status GROUP BY dump"""

SEED_RANKS_SQL = f"""WITH {_PARSED}
SELECT line_id, title, links, 1.0::DOUBLE / (SELECT n FROM n) AS rank FROM graph"""

LINK_GRAPH_JOB_SQL = f"""WITH {_PARSED}
SELECT title, 1.0::DOUBLE / (SELECT n FROM n) AS rank, links FROM graph"""

OUT_DEGREES_SQL = f"""WITH {_PARSED}
SELECT line_id, title, {_DEGREE.format(l="links")}::INTEGER AS out_degree FROM graph"""

DISTRIBUTE_RANK_SQL = f"""WITH {_PARSED}
SELECT line_id, u.pos::INTEGER AS pos, title AS src, u.dst,
       (1.0::DOUBLE / (SELECT n FROM n)) / {_DEGREE.format(l="links")} AS share
FROM graph, unnest(links) WITH ORDINALITY AS u(dst, pos)
WHERE u.dst <> ''"""

SUM_INBOUND_SQL = f"SELECT dst, sum(share) AS inbound FROM ({DISTRIBUTE_RANK_SQL}) GROUP BY dst"

COLLAPSE_DUPLICATE_TITLES_SQL = f"""WITH {_PARSED}
SELECT title, max(links) AS links, count(*)::BIGINT AS n_records
FROM graph WHERE len(links) > 0 GROUP BY title"""

MATCH_KNOWN_PAGES_SQL = f"""WITH {_PARSED},
inbound AS ({SUM_INBOUND_SQL})
SELECT p.title, coalesce(i.inbound, 0.0) AS inbound
FROM (SELECT DISTINCT title FROM graph WHERE len(links) > 0) p
LEFT JOIN inbound i ON i.dst = p.title"""

LINK_EDGES_SQL = f"""WITH {_PARSED}, {_KEPT}
SELECT src, pos::INTEGER AS pos, dst, out_degree::INTEGER AS out_degree,
       dst IN (SELECT title FROM kept) AS dst_is_page
FROM kept_occ"""

IN_DEGREES_SQL = f"""WITH {_PARSED}, {_KEPT}
SELECT k.title, count(o.src)::BIGINT AS in_links, count(DISTINCT o.src)::BIGINT AS in_sources
FROM kept k LEFT JOIN kept_occ o ON o.dst = k.title
GROUP BY k.title"""

IN_DEGREE_HISTOGRAM_SQL = f"""
SELECT in_links, count(*)::BIGINT AS n_pages FROM ({IN_DEGREES_SQL}) GROUP BY in_links"""

OUT_DEGREE_HISTOGRAM_SQL = f"""
SELECT out_degree, count(*)::BIGINT AS n_records FROM ({OUT_DEGREES_SQL}) GROUP BY out_degree"""

DUPLICATE_TITLES_SQL = f"""WITH {_PARSED}
SELECT title, count(*)::BIGINT AS n_records, count(DISTINCT links)::BIGINT AS n_lists
FROM graph GROUP BY title HAVING count(*) >= 2"""

CORPUS_STATS_SQL = f"""WITH {_PARSED},
occ AS (SELECT title AS src, u.dst FROM graph, unnest(links) AS u(dst))
SELECT (SELECT count(*) FROM wiki_lines)::BIGINT AS lines,
       (SELECT n FROM n)::BIGINT AS n_pages,
       (SELECT count(*) FROM graph)::BIGINT AS graph_rows,
       (SELECT count(DISTINCT title) FROM graph)::BIGINT AS distinct_titles,
       (SELECT count(*) FROM graph WHERE len(links) = 0)::BIGINT AS dangling_rows,
       (SELECT count(*) FROM occ)::BIGINT AS link_tokens,
       (SELECT count(*) FROM occ WHERE dst <> '')::BIGINT AS nonempty_links,
       (SELECT count(*) FROM occ WHERE dst <> '' AND dst NOT IN (SELECT title FROM graph))::BIGINT AS red_links,
       (SELECT count(*) FROM occ WHERE dst = src)::BIGINT AS self_links,
       (SELECT count(DISTINCT title) FROM graph WHERE len(links) > 0)::BIGINT AS ranked_pages"""

RECIPROCAL_LINKS_SQL = f"""WITH {_PARSED}, {_KEPT},
pairs AS (SELECT DISTINCT src, dst FROM kept_occ WHERE src <> dst)
SELECT a.src AS page_a, a.dst AS page_b
FROM pairs a JOIN pairs b ON a.src = b.dst AND a.dst = b.src
WHERE a.src < a.dst"""

TOP_LINK_TARGETS_SQL = f"""WITH {_PARSED},
counts AS (
  SELECT u.dst AS target, count(*)::BIGINT AS occurrences
  FROM graph, unnest(links) AS u(dst) WHERE u.dst <> '' GROUP BY u.dst
)
SELECT row_number() OVER (ORDER BY occurrences DESC, target)::INTEGER AS position,
       target, occurrences,
       target IN (SELECT title FROM graph WHERE len(links) > 0) AS is_page
FROM counts ORDER BY occurrences DESC, target LIMIT 100"""

RED_LINKS_SQL = f"""WITH {_PARSED}
SELECT u.dst AS target, count(*)::BIGINT AS occurrences, count(DISTINCT title)::BIGINT AS sources
FROM graph, unnest(links) AS u(dst)
WHERE u.dst <> '' AND u.dst NOT IN (SELECT title FROM graph)
GROUP BY u.dst"""

SELF_LINKS_SQL = f"""WITH {_PARSED}
SELECT title, count(*)::BIGINT AS self_links
FROM graph, unnest(links) AS u(dst) WHERE u.dst = title GROUP BY title"""

DANGLING_PAGES_SQL = f"""WITH {_PARSED},
inbound AS (
  SELECT u.dst, count(*) AS n FROM graph, unnest(links) AS u(dst) WHERE u.dst <> '' GROUP BY u.dst
)
SELECT g.title, count(*)::BIGINT AS n_records, coalesce(any_value(i.n), 0)::BIGINT AS inbound_links
FROM graph g LEFT JOIN inbound i ON i.dst = g.title
GROUP BY g.title HAVING max(len(g.links)) = 0"""

ORPHAN_PAGES_SQL = f"""WITH {_PARSED}, {_KEPT}
SELECT title, {_DEGREE.format(l="links")}::INTEGER AS out_degree
FROM kept WHERE title NOT IN (SELECT dst FROM kept_occ)"""

RANK_STEP_SQL = f"""{_corpus_rounds(1)}
SELECT r1.title, r1.rank, pages.links FROM r1 JOIN pages USING (title)"""

RANK_PAGES_SQL = f"""{_corpus_rounds(10)}
SELECT r10.title, r10.rank, pages.links FROM r10 JOIN pages USING (title)"""

SORT_RANKING_SQL = f"""{_corpus_rounds(10)}
SELECT row_number() OVER (ORDER BY rank DESC, title)::BIGINT AS position, title, rank FROM r10"""

RANK_CORPUS_TOP100_SQL = f"""{_corpus_rounds(10)}
SELECT row_number() OVER (ORDER BY rank DESC, title)::INTEGER AS position, title, rank
FROM r10 ORDER BY rank DESC, title LIMIT 100"""

RANK_CORPUS_ROUND9_SQL = f"""{_corpus_rounds(9)}
SELECT row_number() OVER (ORDER BY rank DESC, title)::INTEGER AS position, title, rank
FROM r9 ORDER BY rank DESC, title LIMIT 100"""

RANK_TOTALS_BY_ROUND_SQL = f"""{_corpus_rounds(10)}
{" UNION ALL ".join(f"SELECT {k}::INTEGER AS round, count(*)::BIGINT AS n_pages, sum(rank) AS total_rank FROM r{k}" for k in range(1, 11))}"""

RANK_ROUND9_VS_10_SQL = f"""{_corpus_rounds(10)}
SELECT r9.title, r9.rank AS rank_9, r10.rank AS rank_10,
       row_number() OVER (ORDER BY r9.rank DESC, r9.title)::BIGINT AS place_9,
       row_number() OVER (ORDER BY r10.rank DESC, r10.title)::BIGINT AS place_10
FROM r9 JOIN r10 USING (title)"""

TOP_CONTRIBUTORS_SQL = f"""{_corpus_rounds(9)},
sent AS (
  SELECT e.dst AS title, e.src AS source, sum(r.rank / e.out_degree) AS amount
  FROM edges e JOIN r9 r ON r.title = e.src
  WHERE e.dst IN (SELECT title FROM pages)
  GROUP BY e.dst, e.src
)
SELECT title, arg_min(source, (-amount, source)) AS source, max(amount) AS amount,
       max(amount) / sum(amount) AS share
FROM sent GROUP BY title"""

READ_GRAPH_STATE_SQL = f"WITH {_STATE} SELECT line_id, title, rank, links FROM state"

STATE_QUALITY_SQL = f"WITH {_STATE} SELECT line_id, reason FROM state_checked"

SELECT_RANKS_SQL = f"WITH {_STATE} SELECT line_id, title, rank FROM state"

TOP_PAGES_SQL = f"""WITH {_STATE}
SELECT row_number() OVER (ORDER BY rank DESC, title)::INTEGER AS position, title, rank
FROM state ORDER BY rank DESC, title LIMIT 100"""

RANK_STATE_ONE_ROUND_SQL = f"""WITH {_STATE}, {_rounds("state", 1)}
SELECT r1.title, r1.rank, pages.links FROM r1 JOIN pages USING (title)"""

RANK_JOB_SQL = f"""WITH {_STATE}, {_rounds("state", 10)}
SELECT r10.title, r10.rank, pages.links FROM r10 JOIN pages USING (title)"""

SORT_JOB_SQL = f"""WITH {_STATE}
SELECT row_number() OVER (ORDER BY rank DESC, title)::BIGINT AS position, title, rank FROM state"""

READ_RANKING_SQL = f"WITH {_RANKING} SELECT line_id, run, title, rank FROM rankings"

RANKING_TOP_PER_RUN_SQL = f"""WITH {_RANKING}
SELECT run, place::INTEGER AS place, title, rank FROM (
  SELECT run, title, rank, row_number() OVER (PARTITION BY run ORDER BY rank DESC, title) AS place
  FROM per_run)
WHERE place <= 100"""

LATEST_RANKING_SQL = f"""WITH {_RANKING}
SELECT title, max(run) AS run, arg_max(rank, (run, rank)) AS rank FROM rankings GROUP BY title"""

RANK_CHANGES_SQL = f"""WITH {_RANKING},
b AS (SELECT title, rank, row_number() OVER (ORDER BY rank DESC, title) AS place FROM per_run WHERE run = '2026-01'),
a AS (SELECT title, rank, row_number() OVER (ORDER BY rank DESC, title) AS place FROM per_run WHERE run = '2026-02')
SELECT coalesce(b.title, a.title) AS title, b.rank AS rank_before, b.place::BIGINT AS place_before,
       a.rank AS rank_after, a.place::BIGINT AS place_after
FROM b FULL OUTER JOIN a ON a.title = b.title"""

_NAMESPACED = f"""{_corpus_rounds(10)},
prefixes AS (
  SELECT prefix, min(ns_id) AS ns_id FROM (
    SELECT ns_id, unnest(list_prepend(name, aliases)) AS prefix FROM wiki_namespaces)
  GROUP BY prefix
),
main AS (SELECT ns_id FROM wiki_namespaces WHERE name = '' ORDER BY ns_id LIMIT 1),
placed AS (
  SELECT r10.title, r10.rank,
         coalesce(p.ns_id, (SELECT ns_id FROM main)) AS ns_id
  FROM r10 LEFT JOIN prefixes p
    ON strpos(r10.title, ':') > 0 AND p.prefix = split_part(r10.title, ':', 1)
)"""

NAMESPACE_SUMMARY_SQL = f"""{_NAMESPACED}
SELECT placed.ns_id, ns.name, count(*)::BIGINT AS pages, sum(rank) AS total_rank, max(rank) AS max_rank
FROM placed JOIN wiki_namespaces ns USING (ns_id) GROUP BY placed.ns_id, ns.name"""

TOP_PAGES_BY_NAMESPACE_SQL = f"""{_NAMESPACED}
SELECT ns_id, place::INTEGER AS place, title, rank FROM (
  SELECT ns_id, title, rank, row_number() OVER (PARTITION BY ns_id ORDER BY rank DESC, title) AS place
  FROM placed)
WHERE place <= 10"""

UPSERT_GRAPH_TABLE_SQL = f"""WITH {_PARSED}
SELECT title, arg_max(links, (loaded_at, line_id)) AS links,
       arg_max(line_id, (loaded_at, line_id)) AS line_id,
       max(loaded_at) AS loaded_at
FROM graph GROUP BY title"""

STREAM_INBOUND_COUNTS_SQL = f"""WITH {_PARSED}
SELECT u.dst AS target, count(*)::BIGINT AS occurrences
FROM graph, unnest(links) AS u(dst) WHERE u.dst <> '' GROUP BY u.dst"""

STREAM_LINES_PER_HOUR_SQL = f"""WITH {_PARSED}
SELECT date_trunc('hour', timezone('UTC', loaded_at)) AS window_start,
       count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE {_NON_BLANK.format(v="value")})::BIGINT AS non_blank,
       count(*) FILTER (WHERE titles[-1] <> '')::BIGINT AS pages
FROM parsed GROUP BY 1"""

WRITE_PAGE_COUNT_SQL = f"WITH {_PARSED} SELECT 'numLines' || chr(9) || n::VARCHAR AS line FROM n"

RANK_SHARE_BY_DUMP_SQL = f"""{_corpus_rounds(10)},
sources AS (
  SELECT DISTINCT p.dump, p.titles[-1] AS title
  FROM parsed p WHERE p.titles[-1] <> '' AND len(p.raw) > 0
)
SELECT s.dump, count(*)::BIGINT AS pages, sum(r10.rank) AS total_rank,
       sum(r10.rank) / (SELECT sum(rank) FROM r10) AS rank_share
FROM sources s JOIN r10 USING (title) GROUP BY s.dump"""

RANK_STABILITY_TOP100_SQL = f"""{_corpus_rounds(10)},
t9 AS (SELECT title FROM r9 ORDER BY rank DESC, title LIMIT 100),
t10 AS (SELECT title FROM r10 ORDER BY rank DESC, title LIMIT 100)
SELECT (SELECT count(*) FROM t9 WHERE title IN (SELECT title FROM t10))::BIGINT AS kept,
       (SELECT count(*) FROM t10 WHERE title NOT IN (SELECT title FROM t9))::BIGINT AS entered,
       (SELECT count(*) FROM t9 WHERE title NOT IN (SELECT title FROM t10))::BIGINT AS left"""


def _form(text: str) -> str:
    """A title's text in NFC, trimmed, its first character in upper case."""
    t = f"trim(nfc_normalize({text}), ' ')"
    return f"(CASE WHEN length(upper(left({t}, 1))) = 1 THEN upper(left({t}, 1)) ELSE left({t}, 1) END || substr({t}, 2))"


RESOLVE_LINKS_SQL = f"""WITH {_PARSED},
forms AS (
  SELECT form, coalesce(min(title) FILTER (WHERE title = form), min(title)) AS page
  FROM (SELECT DISTINCT title, {_form("title")} AS form FROM graph) WHERE form <> '' GROUP BY form
),
tokens AS ({EXTRACT_LINKS_SQL}),
formed AS (SELECT *, {_form("split_part(split_part(link, '|', 1), '#', 1)")} AS form FROM tokens)
SELECT line_id, title, pos, link, page FROM formed LEFT JOIN forms USING (form)"""

SEARCH_INDEX_SQL = f"""{_corpus_rounds(10)},
latest AS (SELECT title, arg_max(line_id, (loaded_at, line_id)) AS line_id FROM graph GROUP BY title),
texts AS (
  SELECT title, title AS text FROM latest
  UNION ALL
  SELECT l.title, substr(b.block, strpos(b.block, '>') + 1)
  FROM latest l JOIN wiki_lines w USING (line_id),
       unnest(regexp_extract_all(w.value, '<text({_CH}*?)</text>', 1)) AS b(block)
  WHERE strpos(b.block, '>') > 0
),
words AS (
  SELECT title, unnest(regexp_extract_all(lower(nfc_normalize(text)), '[\\p{{L}}\\p{{M}}\\p{{N}}]+')) AS word FROM texts
)
SELECT w.word, w.title, count(*)::BIGINT AS occurrences, any_value(r.rank) AS rank
FROM words w LEFT JOIN r10 r USING (title) GROUP BY w.word, w.title"""

RELATED_PAGES_SQL = f"""WITH {_PARSED}, {_KEPT},
sources AS (SELECT DISTINCT src, dst AS title FROM kept_occ WHERE dst IN (SELECT title FROM kept)),
sizes AS (SELECT title, count(*) AS n FROM sources GROUP BY title),
shared AS (
  SELECT a.title, b.title AS related, count(*) AS n
  FROM sources a JOIN sources b ON a.src = b.src AND a.title <> b.title
  GROUP BY a.title, b.title HAVING count(*) >= 2
),
scored AS (
  SELECT s.title, s.related, s.n::DOUBLE / (x.n + y.n - s.n) AS similarity
  FROM shared s JOIN sizes x ON x.title = s.title JOIN sizes y ON y.title = s.related
)
SELECT title, place::INTEGER AS place, related, similarity
FROM (SELECT *, row_number() OVER (PARTITION BY title ORDER BY similarity DESC, related) AS place FROM scored)
WHERE place <= 10"""

LINK_HISTORY_SQL = f"""WITH {_PARSED},
versions AS (
  SELECT title, loaded_at, arg_max(links, line_id) AS links FROM graph GROUP BY title, loaded_at
),
numbered AS (
  SELECT *, row_number() OVER t AS version, lead(loaded_at) OVER t AS until
  FROM versions WINDOW t AS (PARTITION BY title ORDER BY loaded_at)
),
held AS (
  SELECT title, version, loaded_at, until, unnest(list_distinct(links)) AS link FROM numbered
),
runs AS (
  SELECT *, version - row_number() OVER (PARTITION BY title, link ORDER BY version) AS run FROM held WHERE link <> ''
)
SELECT title, link, min(loaded_at) AS valid_from, arg_max(until, version) AS valid_to
FROM (SELECT title, link, run, version, loaded_at, coalesce(until, TIMESTAMPTZ 'infinity') AS until FROM runs)
GROUP BY title, link, run"""
LINK_HISTORY_SQL = (
    f"SELECT title, link, valid_from, nullif(valid_to, TIMESTAMPTZ 'infinity') AS valid_to FROM ({LINK_HISTORY_SQL})"
)


def _topic_rounds(topics: tuple[str, ...], iterations: int = 10) -> str:
    names = ", ".join(f"('{t}')" for t in topics)
    parts = [
        f"""
topics AS (SELECT * FROM (VALUES {names}) AS t(topic)),
own AS (
  SELECT DISTINCT t.topic, k.src AS title FROM topics t JOIN kept_occ k ON split_part(k.dst, '|', 1) = t.topic
),
t0 AS (SELECT topic, title, 1.0::DOUBLE / (SELECT n FROM n) AS rank FROM topics, kept)"""
    ]
    for k in range(1, iterations + 1):
        parts.append(
            f"""
t{k} AS (
  SELECT p.topic, p.title, 0.85::DOUBLE * coalesce(s.got, 0.0)
         + CASE WHEN o.title IS NULL THEN 0.0 ELSE 1.0::DOUBLE - 0.85::DOUBLE END AS rank
  FROM t0 p LEFT JOIN own o USING (topic, title) LEFT JOIN (
    SELECT r.topic, e.dst AS title, sum(r.rank / e.out_degree) AS got
    FROM kept_occ e JOIN t{k - 1} r ON r.title = e.src GROUP BY r.topic, e.dst
  ) s USING (topic, title)
)"""
        )
    return ",".join(parts)


TOPICS = ("Category:People", "Category:Places", "Category:Events", "Category:Works", "Category:Living things")

TOPIC_RANK_SQL = f"WITH {_PARSED}, {_KEPT}, {_topic_rounds(TOPICS)} SELECT topic, title, rank FROM t10"
