"""DuckDB SQL that gives the same rows as the jobs of ``ledger_reports``."""

TRANSFER_CIRCULATION_GROUPS_SQL = """
WITH RECURSIVE edges AS (SELECT DISTINCT src, dst FROM transfers WHERE src <> dst),
ids AS (SELECT src id FROM transfers UNION SELECT dst FROM transfers),
reach AS (SELECT src a, dst b FROM edges UNION SELECT r.a, e.dst FROM reach r JOIN edges e ON r.b = e.src),
mates AS (SELECT r.a id, r.b mate FROM reach r JOIN reach s ON r.a = s.b AND r.b = s.a UNION SELECT id, id FROM ids)
SELECT id, min(mate) group_id, count(*) group_size FROM mates GROUP BY id
"""

ACCOUNT_HOLDING_TIMES_SQL = """
WITH t AS (SELECT row_number() OVER () n, * FROM transfers WHERE src <> dst),
waits AS (SELECT r.n, r.dst id, min(epoch_us(s.booked_at) - epoch_us(r.booked_at)) wait
  FROM t r LEFT JOIN t s ON s.src = r.dst AND s.booked_at > r.booked_at GROUP BY r.n, r.dst)
SELECT id, count(*) received_count, count(wait) passed_on_count, min(wait) / 1e6 shortest_wait,
  sum(wait)::DOUBLE / count(wait) / 1e6 mean_wait FROM waits GROUP BY id
"""

ACCOUNT_DAILY_BALANCES_SQL = """
WITH sides AS (SELECT dst id, booked_at::DATE booked_day, amount received, 0 sent FROM transfers
  UNION ALL SELECT src, booked_at::DATE, 0, amount FROM transfers),
days AS (SELECT id, booked_day, coalesce(sum(received), 0)::BIGINT received_amount, coalesce(sum(sent), 0)::BIGINT sent_amount
  FROM sides GROUP BY ALL)
SELECT *, sum(received_amount - sent_amount) OVER (PARTITION BY id ORDER BY booked_day)::BIGINT balance FROM days
"""

ACCOUNT_CONFLICTS_SQL = """
WITH v AS (SELECT DISTINCT id, bank_code, branch_no, cif_no, name FROM accounts)
SELECT id, count(*) version_count, list_filter([
  CASE WHEN count(DISTINCT bank_code) + max((bank_code IS NULL)::INT) > 1 THEN 'bank_code' END,
  CASE WHEN count(DISTINCT branch_no) + max((branch_no IS NULL)::INT) > 1 THEN 'branch_no' END,
  CASE WHEN count(DISTINCT cif_no) + max((cif_no IS NULL)::INT) > 1 THEN 'cif_no' END,
  CASE WHEN count(DISTINCT name) + max((name IS NULL)::INT) > 1 THEN 'name' END], lambda x: x IS NOT NULL) differing
FROM v GROUP BY id HAVING count(*) > 1
"""

UNUSUAL_TRANSFERS_SQL = """
SELECT src, dst, amount, booked_at, history_count, total / history_count AS usual_amount
FROM (
  SELECT src, dst, amount, booked_at, count(*) OVER past AS history_count, sum(amount) OVER past AS total
  FROM transfers WHERE amount > 0
  WINDOW past AS (PARTITION BY src ORDER BY booked_at
                  RANGE BETWEEN INTERVAL 90 DAYS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
) WHERE history_count > 0 AND amount * history_count > 10 * total
"""
