"""Equivalent SQL (DuckDB dialect) for the rank jobs.

The fixed-step and threshold recurrences are recursive CTEs whose every
round emits only the vertices that received rank (the senders of the next
round).  The redistributing recurrence updates every vertex every round, so
it is 30 chained materialised CTEs.
"""

from __future__ import annotations

STEPS = 30


def _fixed_steps(edges: str) -> str:
    return f"""
WITH RECURSIVE e AS ({edges}),
v AS (SELECT src AS id FROM e UNION SELECT dst FROM e),
nv AS (SELECT CAST(count(*) AS DOUBLE) AS n FROM v),
o AS (SELECT src, CAST(count(*) AS DOUBLE) AS out FROM e GROUP BY src),
r(round, id, rank) AS (
  SELECT 0, id, 0.15 / (SELECT n FROM nv) FROM v
  UNION ALL
  SELECT r.round + 1, e.dst, 0.15 / (SELECT n FROM nv) + 0.85 * sum(r.rank / o.out)
  FROM r JOIN e ON e.src = r.id JOIN o ON o.src = r.id
  WHERE r.round < {STEPS}
  GROUP BY r.round, e.dst
),
ranks AS (SELECT id, arg_max(rank, round) AS rank FROM r GROUP BY id)
"""


def _threshold(edges: str, vertices: str | None = None) -> str:
    extra = f" UNION SELECT id FROM ({vertices})" if vertices else ""
    return f"""
WITH RECURSIVE e AS ({edges}),
v AS (SELECT src AS id FROM e UNION SELECT dst FROM e{extra}),
o AS (SELECT src, CAST(count(*) AS DOUBLE) AS out FROM e GROUP BY src),
r(round, id, c) AS (
  SELECT 0, id, CAST(0.15 AS DOUBLE) FROM v
  UNION ALL
  SELECT r.round + 1, e.dst, CAST(0.85 AS DOUBLE) * sum(r.c / o.out)
  FROM r JOIN e ON e.src = r.id JOIN o ON o.src = r.id
  WHERE r.c > 0.001
  GROUP BY r.round, e.dst
),
ranks AS (SELECT id, sum(c) AS rank FROM r GROUP BY id)
"""


def _redistributed(edges: str) -> str:
    rounds = []
    for k in range(1, STEPS + 1):
        rounds.append(f"""
r{k} AS MATERIALIZED (
  SELECT p.id, p.dangling,
         CASE WHEN coalesce(i.inc, 0) + s.spread > 0
              THEN 0.15 / (SELECT n FROM nv) + 0.85 * (coalesce(i.inc, 0) + s.spread)
              ELSE p.rank END AS rank
  FROM r{k - 1} p
  LEFT JOIN (SELECT w.dst AS id, sum(q.rank * w.w) AS inc
             FROM ew w JOIN r{k - 1} q ON q.id = w.src GROUP BY w.dst) i ON i.id = p.id
  CROSS JOIN (SELECT coalesce(sum(rank) FILTER (WHERE dangling), 0) / (SELECT n FROM nv) AS spread
              FROM r{k - 1}) s
)""")
    return f"""
WITH e AS ({edges}),
v AS (SELECT src AS id FROM e UNION SELECT dst FROM e),
nv AS (SELECT CAST(count(*) AS DOUBLE) AS n FROM v),
o AS (SELECT src, CAST(count(*) AS DOUBLE) AS out FROM e GROUP BY src),
ew AS (SELECT e.src, e.dst, 1.0 / o.out AS w FROM e JOIN o USING (src)),
r0 AS MATERIALIZED (
  SELECT v.id, o.src IS NULL AS dangling, 1.0 / (SELECT n FROM nv) AS rank
  FROM v LEFT JOIN o ON o.src = v.id
),{",".join(rounds)},
ranks AS (SELECT id, rank FROM r{STEPS})
"""


_FOLLOWS = "SELECT src, dst FROM follows"
_TRANSFERS = "SELECT src, dst FROM transfers"
_LINKS = """
SELECT f[1] AS src, f[2] AS dst FROM (
  SELECT regexp_split_to_array(regexp_replace(line, '^[ \t]+|[ \t]+$', '', 'g'), '[ \t]+') AS f
  FROM link_lines WHERE line <> '' AND NOT starts_with(line, '#')
) WHERE len(f) >= 2
"""

RANK_FOLLOWS_FIXED_STEPS_SQL = _fixed_steps(_FOLLOWS) + "SELECT id, rank FROM ranks"

RANK_FOLLOWS_UNTIL_CONVERGED_SQL = _threshold(_FOLLOWS) + "SELECT id, rank FROM ranks"

RANK_LINKS_REDISTRIBUTED_SQL = _redistributed(_LINKS) + "SELECT id, rank FROM ranks"

RANK_TRANSFERS_FIXED_STEPS_SQL = _fixed_steps(_TRANSFERS) + "SELECT id, rank FROM ranks"

FOLLOW_RANK_TOTAL_SQL = _fixed_steps(_FOLLOWS) + "SELECT sum(rank) AS total_rank FROM ranks"

FOLLOW_RANKS_SORTED_SQL = _fixed_steps(_FOLLOWS) + """
SELECT row_number() OVER (ORDER BY rank DESC, id) AS position, id, rank FROM ranks
"""

TOP_FOLLOW_RANKS_SQL = _fixed_steps(_FOLLOWS) + "SELECT id, rank FROM ranks ORDER BY rank DESC, id LIMIT 5"

TOP_RANKED_ACCOUNTS_SQL = _fixed_steps(_TRANSFERS) + """
, acc AS (
  SELECT id, bank_code, name FROM (
    SELECT *, row_number() OVER (
      PARTITION BY id ORDER BY bank_code ASC NULLS FIRST, branch_no ASC NULLS FIRST,
                               cif_no ASC NULLS FIRST, name ASC NULLS FIRST) AS rn
    FROM accounts) WHERE rn = 1
),
top AS (SELECT id, rank FROM ranks ORDER BY rank DESC, id LIMIT 20)
SELECT top.id, top.rank, acc.bank_code, acc.name FROM top LEFT JOIN acc USING (id)
"""

_NAMED = """
SELECT id, attrs FROM (
  SELECT id, arg_min(attrs, line) AS attrs FROM (
    SELECT CAST(f[1] AS BIGINT) AS id, f[2:] AS attrs, line FROM (
      SELECT line, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM user_lines)
    WHERE regexp_full_match(f[1], '-?[0-9]+') AND try_cast(f[1] AS BIGINT) IS NOT NULL)
  GROUP BY id)
WHERE len(attrs) = 2 AND id IN (SELECT src FROM follows UNION SELECT dst FROM follows)
"""

_NAMED_EDGES = f"""
SELECT src, dst FROM follows
WHERE src IN (SELECT id FROM ({_NAMED})) AND dst IN (SELECT id FROM ({_NAMED}))
"""

TOP_RANKED_USERS_SQL = _threshold(_NAMED_EDGES, f"SELECT id FROM ({_NAMED})") + f"""
, top AS (SELECT id, rank FROM ranks ORDER BY rank DESC, id LIMIT 5)
SELECT top.id, top.rank, n.attrs[1] AS username, n.attrs[2] AS name
FROM top JOIN ({_NAMED}) n USING (id)
"""

TRANSFER_RANK_BY_BANK_SQL = _fixed_steps(_TRANSFERS) + """
, acc AS (
  SELECT id, bank_code FROM (
    SELECT *, row_number() OVER (
      PARTITION BY id ORDER BY bank_code ASC NULLS FIRST, branch_no ASC NULLS FIRST,
                               cif_no ASC NULLS FIRST, name ASC NULLS FIRST) AS rn
    FROM accounts) WHERE rn = 1
)
SELECT acc.bank_code, count(*) AS accounts, sum(ranks.rank) AS total_rank
FROM ranks LEFT JOIN acc USING (id) GROUP BY 1
"""
