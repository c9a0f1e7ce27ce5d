"""Equivalent SQL (DuckDB dialect) for the corpus jobs."""

from __future__ import annotations

#: Token lists per line: one '' for an empty line, none for a line of spaces,
#: else the split on single spaces after trailing spaces are removed.
_TOKENS = """
WITH t AS (
  SELECT doc_id, line_no,
         CASE WHEN line = '' THEN ['']
              WHEN regexp_replace(line, ' +$', '') = '' THEN CAST([] AS VARCHAR[])
              ELSE string_split(regexp_replace(line, ' +$', ''), ' ') END AS tokens
  FROM doc_lines
)
"""

LINE_TOKENS_SQL = _TOKENS + "SELECT doc_id, line_no, tokens FROM t"

WORD_COUNT_FILE_SQL = _TOKENS + """
SELECT word, count(*) AS count FROM (SELECT unnest(tokens) AS word FROM t) GROUP BY word
"""

WORD_COUNT_LINES_SQL = _TOKENS + """
SELECT '(' || word || ',' || count(*) || ')' AS line
FROM (SELECT unnest(tokens) AS word FROM t) GROUP BY word
"""

TOTAL_WORD_TOKENS_SQL = _TOKENS + "SELECT CAST(sum(len(tokens)) AS BIGINT) AS total_tokens FROM t"

LINES_CONTAINING_COUNTS_SQL = """
SELECT count(*) FILTER (WHERE contains(line, 'a')) AS lines_with_a,
       count(*) FILTER (WHERE contains(line, 'b')) AS lines_with_b
FROM doc_lines
"""

DOCUMENT_KEYWORDS_SQL = """
WITH w AS (SELECT doc_id, word, count(*) t FROM (SELECT doc_id, unnest(string_split(line, ' ')) word FROM doc_lines) WHERE word <> '' GROUP BY ALL),
d AS (SELECT word, count(*) d FROM w GROUP BY word),
s AS (SELECT doc_id, word, round(t * ln((SELECT count(DISTINCT doc_id) FROM doc_lines) / d), 6) score FROM w JOIN d USING (word))
SELECT doc_id, row_number() OVER (PARTITION BY doc_id ORDER BY score DESC, word)::INT "position", word, score FROM s WHERE score > 0
QUALIFY "position" <= 5
"""
