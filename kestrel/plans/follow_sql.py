"""Equivalent SQL (DuckDB dialect) for the follower-graph and link-graph jobs."""

from __future__ import annotations

#: Parsed user lines and the attribute list chosen per id (smallest line).
_USERS = """
WITH u AS (
  SELECT line, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM user_lines
),
p AS (
  SELECT CAST(f[1] AS BIGINT) AS id, f[2:] AS attrs, line FROM u
  WHERE regexp_full_match(f[1], '-?[0-9]+') AND try_cast(f[1] AS BIGINT) IS NOT NULL
),
best AS (SELECT id, arg_min(attrs, line) AS attrs FROM p GROUP BY id),
v AS (SELECT src AS id FROM follows UNION SELECT dst FROM follows)
"""

#: Parsed string-id link edges.
_LINKS = """
WITH parsed AS (
  SELECT regexp_split_to_array(regexp_replace(line, '^[ \t]+|[ \t]+$', '', 'g'), '[ \t]+') AS f
  FROM link_lines WHERE line <> '' AND NOT starts_with(line, '#')
),
links AS (SELECT f[1] AS src, f[2] AS dst FROM parsed WHERE len(f) >= 2)
"""

USER_ATTRIBUTE_LISTS_SQL = _USERS + "SELECT id, attrs FROM p"

FOLLOW_GRAPH_WITH_ATTRIBUTES_SQL = _USERS + """
SELECT v.id, coalesce(best.attrs, CAST([] AS VARCHAR[])) AS attrs FROM v LEFT JOIN best USING (id)
"""

NAMED_USER_SUBGRAPH_SQL = _USERS + """
, kept AS (SELECT id FROM best WHERE len(attrs) = 2)
SELECT src, dst FROM follows
WHERE src IN (SELECT id FROM kept) AND dst IN (SELECT id FROM kept)
"""

FOLLOW_VERTEX_IDS_SQL = "SELECT src AS id FROM follows UNION SELECT dst FROM follows"

FOLLOW_DANGLING_USERS_SQL = """
SELECT id FROM (SELECT src AS id FROM follows UNION SELECT dst FROM follows)
WHERE id NOT IN (SELECT src FROM follows)
"""

FOLLOW_TRANSITION_WEIGHTS_SQL = """
SELECT f.src, f.dst, 1.0 / o.n AS weight
FROM follows f JOIN (SELECT src, count(*) AS n FROM follows GROUP BY src) o USING (src)
"""

FOLLOW_INCOMING_WEIGHT_SQL = """
SELECT f.dst AS id, sum(1.0 / o.n) AS in_weight
FROM follows f JOIN (SELECT src, count(*) AS n FROM follows GROUP BY src) o USING (src)
GROUP BY f.dst
"""

LINK_EDGES_PARSED_SQL = _LINKS + "SELECT src, dst FROM links"

LINK_ADJACENCY_LISTS_SQL = _LINKS + "SELECT src, list_sort(list(dst)) AS targets FROM links GROUP BY src"

FOLLOW_RECIPROCAL_PAIRS_SQL = """
SELECT DISTINCT f.src AS user_a, f.dst AS user_b
FROM follows f JOIN follows g ON g.src = f.dst AND g.dst = f.src
WHERE f.src < f.dst
"""

FOLLOW_TRIANGLE_COUNTS_SQL = """
WITH e AS (SELECT src a, dst b FROM follows WHERE src <> dst UNION SELECT dst, src FROM follows WHERE src <> dst),
ids AS (SELECT src id FROM follows UNION SELECT dst FROM follows),
n AS (SELECT a id, count(*) n FROM e GROUP BY a),
t AS (SELECT x.a id, count(*) // 2 t FROM e x JOIN e y ON x.b = y.a JOIN e z ON y.b = z.a AND z.b = x.a GROUP BY x.a)
SELECT ids.id, coalesce(n, 0) neighbour_count, coalesce(t, 0)::BIGINT triangle_count,
  CASE WHEN n >= 2 THEN coalesce(t, 0) / (n * (n - 1) / 2) END clustering
FROM ids LEFT JOIN n ON ids.id = n.id LEFT JOIN t ON ids.id = t.id
"""

FOLLOW_RECOMMENDATIONS_SQL = """
WITH e AS (SELECT DISTINCT src, dst FROM follows WHERE src <> dst),
c AS (SELECT x.src id, y.dst w, count(*) n FROM e x JOIN e y ON x.dst = y.src WHERE x.src <> y.dst GROUP BY ALL)
SELECT id, row_number() OVER (PARTITION BY id ORDER BY n DESC, w)::INT "position", w suggested_id, n common_count
FROM c WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.src = c.id AND e.dst = c.w)
QUALIFY "position" <= 10
"""
