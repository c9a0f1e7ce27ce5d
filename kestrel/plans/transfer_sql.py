"""Equivalent SQL (DuckDB dialect) for the transfer-graph jobs."""

from __future__ import annotations

#: One account row per id: smallest attributes, field by field, nulls first.
_ACC = """
WITH acc AS (
  SELECT id, bank_code, branch_no, cif_no, name FROM (
    SELECT *, row_number() OVER (
      PARTITION BY id ORDER BY bank_code ASC NULLS FIRST, branch_no ASC NULLS FIRST,
                               cif_no ASC NULLS FIRST, name ASC NULLS FIRST) AS rn
    FROM accounts) WHERE rn = 1
)
"""

_T = "transfer_date, src, dst, amount, memo, booked_at"

ACCOUNTS_RESOLVED_SQL = _ACC + "SELECT * FROM acc"

ACCOUNTS_AT_BANK_SQL = _ACC + "SELECT id, branch_no, cif_no, name FROM acc WHERE bank_code = '101'"

ACCOUNTS_SCALED_IDS_SQL = _ACC + """
SELECT id, id * 100 AS scaled_id, bank_code, branch_no, cif_no, name FROM acc
"""

TRANSFER_GRAPH_VERTICES_SQL = _ACC + """
SELECT v.id, acc.bank_code, acc.branch_no, acc.cif_no, acc.name
FROM (SELECT id FROM accounts UNION SELECT src FROM transfers UNION SELECT dst FROM transfers) v
LEFT JOIN acc USING (id)
"""

TRANSFER_GRAPH_SIZE_SQL = """
SELECT (SELECT count(*) FROM (SELECT id FROM accounts UNION SELECT src FROM transfers
                              UNION SELECT dst FROM transfers)) AS vertex_count,
       (SELECT count(*) FROM transfers) AS edge_count
"""

TRANSFERS_SRC_ABOVE_DST_SQL = f"SELECT {_T} FROM transfers WHERE src > dst"

LARGE_TRANSFERS_SQL = f"SELECT {_T} FROM transfers WHERE amount >= 200"

TRANSFER_IN_DEGREES_SQL = "SELECT dst AS id, count(*) AS in_degree FROM transfers GROUP BY dst"

TRANSFER_OUT_DEGREES_SQL = "SELECT src AS id, count(*) AS out_degree FROM transfers GROUP BY src"

TRANSFER_EDGES_PARTITIONED_SQL = f"SELECT {_T} FROM transfers"

TRANSFER_SUMMARY_SQL = _ACC + """
SELECT (SELECT count(*) FROM transfers) AS edge_count,
       (SELECT count(*) FROM acc WHERE bank_code = '101') AS bank_101_accounts,
       (SELECT count(*) FROM transfers WHERE src > dst) AS src_above_dst,
       (SELECT count(*) FROM transfers WHERE amount >= 200) AS large_transfers
"""

TRANSFER_TRIPLETS_SQL = _ACC + f"""
SELECT {_T.replace('src', 't.src').replace('dst', 't.dst')},
       s.bank_code AS src_bank_code, s.branch_no AS src_branch_no, s.cif_no AS src_cif_no,
       s.name AS src_name,
       d.bank_code AS dst_bank_code, d.branch_no AS dst_branch_no, d.cif_no AS dst_cif_no,
       d.name AS dst_name
FROM transfers t LEFT JOIN acc s ON s.id = t.src LEFT JOIN acc d ON d.id = t.dst
"""

TRANSFERS_SAME_BANK_FLAG_SQL = _ACC + """
SELECT t.src, t.dst, t.amount, s.bank_code = d.bank_code AS same_bank
FROM transfers t LEFT JOIN acc s ON s.id = t.src LEFT JOIN acc d ON d.id = t.dst
"""

_N = "coalesce(CAST({} AS VARCHAR), 'null')"

TRANSFER_TRIPLET_TEXTS_SHORT_SQL = _ACC + f"""
SELECT t.src, t.dst,
       {_N.format('s.bank_code')} || ' is the (' || {_N.format('t.transfer_date')} || ','
       || {_N.format('t.amount')} || ',' || {_N.format('t.memo')} || ') of '
       || {_N.format('d.bank_code')} AS fact
FROM transfers t LEFT JOIN acc s ON s.id = t.src LEFT JOIN acc d ON d.id = t.dst
"""

_TUP = ("CASE WHEN {a}.id IS NULL THEN 'null' ELSE '(' || " + _N.format("{a}.bank_code") + " || ',' || "
        + _N.format("{a}.branch_no") + " || ',' || " + _N.format("{a}.cif_no") + " || ',' || "
        + _N.format("{a}.name") + " || ')' END")

TRANSFER_TRIPLET_TEXTS_FULL_SQL = _ACC + f"""
SELECT t.src, t.dst,
       '[srcId:' || t.src || ', srcAttr:' || {_TUP.format(a='s')} || '] -> ('
       || {_N.format('t.transfer_date')} || ',' || {_N.format('t.amount')} || ','
       || {_N.format('t.memo')} || ') ->[dstId:' || t.dst || ', dstAttr:'
       || {_TUP.format(a='d')} || ']' AS text
FROM transfers t LEFT JOIN acc s ON s.id = t.src LEFT JOIN acc d ON d.id = t.dst
"""

TRANSFER_STATEMENTS_SQL = _ACC + f"""
SELECT t.src, t.dst,
       {_N.format('s.name')} || '(' || {_N.format('s.bank_code')} || '-' || {_N.format('s.branch_no')}
       || '-' || {_N.format('s.cif_no')} || ') send ' || {_N.format('d.name')} || '('
       || {_N.format('d.bank_code')} || '-' || {_N.format('d.branch_no')} || '-'
       || {_N.format('d.cif_no')} || ') ¥' || {_N.format('t.amount')} || ' at '
       || {_N.format('t.transfer_date')} AS statement
FROM transfers t LEFT JOIN acc s ON s.id = t.src LEFT JOIN acc d ON d.id = t.dst
"""

BANK_TO_BANK_FLOWS_SQL = _ACC + """
SELECT s.bank_code AS src_bank_code, d.bank_code AS dst_bank_code,
       count(*) AS transfer_count, CAST(sum(t.amount) AS BIGINT) AS total_amount
FROM transfers t LEFT JOIN acc s ON s.id = t.src LEFT JOIN acc d ON d.id = t.dst
GROUP BY 1, 2
"""

ACCOUNT_ACTIVITY_SQL = _ACC + """
SELECT acc.id, acc.bank_code, acc.name,
       coalesce(so.n, 0) AS sent_count, coalesce(ri.n, 0) AS received_count,
       CAST(coalesce(so.a, 0) AS BIGINT) AS sent_amount,
       CAST(coalesce(ri.a, 0) AS BIGINT) AS received_amount
FROM acc
LEFT JOIN (SELECT src AS id, count(*) AS n, sum(amount) AS a FROM transfers GROUP BY src) so USING (id)
LEFT JOIN (SELECT dst AS id, count(*) AS n, sum(amount) AS a FROM transfers GROUP BY dst) ri USING (id)
"""

TRANSFERS_TO_UNKNOWN_ACCOUNTS_SQL = f"""
SELECT {_T}, CASE WHEN sm AND dm THEN 'both' WHEN sm THEN 'src' ELSE 'dst' END AS missing
FROM (SELECT *, src NOT IN (SELECT id FROM accounts) AS sm,
                dst NOT IN (SELECT id FROM accounts) AS dm FROM transfers)
WHERE sm OR dm
"""

_VALUE_DATE = """CASE
  WHEN regexp_full_match(transfer_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    THEN CAST(try_strptime(transfer_date, '%Y-%m-%d') AS DATE)
  WHEN regexp_full_match(transfer_date, '[0-9]{4}/[0-9]{2}/[0-9]{2}')
    THEN CAST(try_strptime(transfer_date, '%Y/%m/%d') AS DATE) END"""

DAILY_TRANSFER_TOTALS_SQL = f"""
SELECT {_VALUE_DATE} AS value_date, count(*) AS transfer_count,
       CAST(sum(amount) AS BIGINT) AS total_amount
FROM transfers GROUP BY 1
"""

TRANSFERS_VALIDATED_SQL = f"""
SELECT * FROM (
  SELECT {_VALUE_DATE} AS value_date, src, dst, amount, memo, booked_at FROM transfers
  WHERE src IS NOT NULL AND dst IS NOT NULL AND amount IS NOT NULL
) WHERE value_date IS NOT NULL
"""

BANK_NET_FLOWS_SQL = _ACC + """
, s AS (SELECT acc.bank_code, count(*) AS n, sum(t.amount) AS a
        FROM transfers t LEFT JOIN acc ON acc.id = t.src GROUP BY 1),
r AS (SELECT acc.bank_code, count(*) AS n, sum(t.amount) AS a
      FROM transfers t LEFT JOIN acc ON acc.id = t.dst GROUP BY 1)
SELECT coalesce(s.bank_code, r.bank_code) AS bank_code,
       coalesce(s.n, 0) AS sent_count, coalesce(r.n, 0) AS received_count,
       CAST(coalesce(s.a, 0) AS BIGINT) AS sent_amount, CAST(coalesce(r.a, 0) AS BIGINT) AS received_amount,
       CAST(coalesce(r.a, 0) - coalesce(s.a, 0) AS BIGINT) AS net_inflow
FROM s FULL JOIN r ON s.bank_code IS NOT DISTINCT FROM r.bank_code
"""
