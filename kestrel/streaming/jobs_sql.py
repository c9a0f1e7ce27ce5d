"""Equivalent SQL (DuckDB dialect) for the final state of the streaming jobs.

Once every row has been consumed, a streamed total equals the same total
computed in one batch, so these are plain aggregates over the tables.
"""

from __future__ import annotations

from kestrel.plans.features_sql import _TRAIN
from kestrel.plans.text_sql import WORD_COUNT_FILE_SQL
from kestrel.plans.transfer_sql import _ACC, TRANSFER_SUMMARY_SQL

STREAMING_WORD_COUNTS_SQL = WORD_COUNT_FILE_SQL

STREAMING_FOLLOW_IN_DEGREES_SQL = "SELECT dst AS id, count(*) AS in_degree FROM follows GROUP BY dst"

STREAMING_CUSTOMER_QUOTE_STATS_SQL = _TRAIN + """
SELECT customer_id,
       CAST(count(*) FILTER (WHERE record_type = '0') AS INTEGER) AS quote_count,
       min(cost) FILTER (WHERE record_type = '0') AS min_cost,
       CAST(trunc(sum(cost) FILTER (WHERE record_type = '0')
                  / count(*) FILTER (WHERE record_type = '0')) AS INTEGER) AS mean_cost,
       max(cost) FILTER (WHERE record_type = '0') AS max_cost,
       first(policy ORDER BY line_no) FILTER (WHERE record_type = '1') AS last_policy,
       first(cost ORDER BY line_no) FILTER (WHERE record_type = '1') AS fin_cost
FROM typed GROUP BY customer_id
"""

STREAMING_FIRST_PURCHASE_RECORDS_SQL = _TRAIN + """
SELECT customer_id, line_no, shopping_pt, day, time, policy, cost FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY line_no) AS rn
  FROM typed WHERE record_type = '1'
) WHERE rn = 1
"""

STREAMING_BANK_DAILY_TOTALS_SQL = _ACC + """
SELECT CAST(t.booked_at AS DATE) AS booked_day, acc.bank_code, count(*) AS transfer_count,
       CAST(sum(t.amount) AS BIGINT) AS total_amount
FROM transfers t LEFT JOIN acc ON acc.id = t.src
GROUP BY 1, 2
"""

STREAMING_TRANSFER_SUMMARY_SQL = TRANSFER_SUMMARY_SQL

STREAMING_LINK_IN_DEGREES_SQL = """
SELECT f[2] AS id, count(*) AS in_degree FROM (
  SELECT regexp_split_to_array(regexp_replace(line, '^[ \t]+|[ \t]+$', '', 'g'), '[ \t]+') AS f
  FROM link_lines WHERE line <> '' AND NOT starts_with(line, '#')
) WHERE len(f) >= 2 GROUP BY 1
"""
