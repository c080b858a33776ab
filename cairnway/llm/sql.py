"""DuckDB reference SQL for the exact parts of the corpus queries, favouring clarity over speed."""

from __future__ import annotations

import string


def _lower(text: str) -> str:
    return f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def _words(text: str) -> str:
    return rf"regexp_extract_all(coalesce({text}, ''), '[^\x20\x09-\x0D]+')"


_TRIMMED_LINE = r"regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g')"

_LINES_CTE = """
lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
)"""

LINE_DEDUPLICATION = f"""
WITH {_LINES_CTE},
judged AS (
    SELECT *, length(key) >= 40 AND count(DISTINCT doc_id) OVER same >= 5
              AND doc_id < max(doc_id) OVER same AS dropped
    FROM (SELECT *, {_lower(_TRIMMED_LINE)} AS key FROM lines) WINDOW same AS (PARTITION BY key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM judged GROUP BY doc_id
"""

NEAR_DUPLICATES = f"""
WITH RECURSIVE
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, unnest([
        array_to_string(words[n : n + 4], ' ') FOR n IN range(1, greatest(2, len(words) - 3))
    ]) AS shingle
    FROM (SELECT doc_id, {_words(_lower("text"))} AS words FROM documents) WHERE len(words) > 0
),
sizes AS MATERIALIZED (SELECT doc_id, count(*) AS n_shingles FROM shingles GROUP BY doc_id),
links AS MATERIALIZED (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM (FROM shingles JOIN sizes USING (doc_id)) a
    JOIN (FROM shingles JOIN sizes USING (doc_id)) b USING (shingle)
    GROUP BY one, other, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 75 * (a.n_shingles + b.n_shingles - count(*))
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, links.other FROM reached JOIN links ON reached.other = links.one
)
SELECT doc_id, coalesce(any_value(n_shingles), 0) AS n_shingles, min(other) AS component_id,
       doc_id = min(other) AS kept
FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY doc_id
"""

# The first seven columns of ``quality_verdicts``.
TEXT_STATISTICS = f"""
WITH {_LINES_CTE},
split AS (SELECT doc_id, coalesce(text, '') AS text, {_words("text")} AS words FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER own || ' ' || lead(word, 2) OVER own AS run
    FROM placed WINDOW own AS (PARTITION BY doc_id ORDER BY place)
),
twice AS (FROM windows QUALIFY count(run) OVER (PARTITION BY doc_id, run) > 1),
covered AS (SELECT DISTINCT doc_id, unnest([place, place + 1, place + 2]) FROM twice)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       (SELECT count(*) - count(DISTINCT line) FROM lines
        WHERE lines.doc_id = split.doc_id AND len({_words("line")}) > 0) AS n_dup_lines,
       (SELECT count(*) FROM covered WHERE covered.doc_id = split.doc_id) AS n_repeat_words,
       len(words) < 50
           OR 2 * (SELECT count(*) FROM covered WHERE covered.doc_id = split.doc_id) > len(words)
           AS base_failed
FROM split
"""
