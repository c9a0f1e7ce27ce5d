"""Equivalent SQL (DuckDB dialect) for the quote-log queries.

Each constant states, over a table view named as the input, what the
matching DataFrame job returns.  Tests run them with DuckDB and compare.
"""

from __future__ import annotations

#: Typed valid rows of a quote log (``{log}`` is the table view) plus policy.
_TYPED_ROWS = """
WITH valid AS (
  SELECT * FROM {log}
  WHERE regexp_full_match(time, '[0-9]{{2}}:[0-9]{{2}}')
    AND regexp_full_match(shopping_pt, '-?[0-9]+') AND try_cast(shopping_pt AS INTEGER) IS NOT NULL
    AND regexp_full_match(day, '-?[0-9]+') AND try_cast(day AS INTEGER) IS NOT NULL
    AND regexp_full_match(group_size, '-?[0-9]+') AND try_cast(group_size AS INTEGER) IS NOT NULL
    AND regexp_full_match(car_age, '-?[0-9]+') AND try_cast(car_age AS INTEGER) IS NOT NULL
    AND regexp_full_match(age_oldest, '-?[0-9]+') AND try_cast(age_oldest AS INTEGER) IS NOT NULL
    AND regexp_full_match(age_youngest, '-?[0-9]+') AND try_cast(age_youngest AS INTEGER) IS NOT NULL
    AND regexp_full_match(cost, '-?[0-9]+') AND try_cast(cost AS INTEGER) IS NOT NULL
    AND ((regexp_full_match(duration_previous, '-?[0-9]+')
          AND try_cast(duration_previous AS INTEGER) IS NOT NULL)
         OR duration_previous = 'NA')
),
typed AS (
  SELECT line_no, customer_id, shopping_pt, record_type, day, time, state, location,
         CAST(group_size AS INTEGER) AS group_size, homeowner, CAST(car_age AS INTEGER) AS car_age,
         car_value, risk_factor, CAST(age_oldest AS INTEGER) AS age_oldest,
         CAST(age_youngest AS INTEGER) AS age_youngest, married_couple, c_previous,
         CASE WHEN duration_previous = 'NA' THEN 0 ELSE CAST(duration_previous AS INTEGER) END
           AS duration_previous,
         a, b, c, d, e, f, g, CAST(cost AS INTEGER) AS cost,
         a || b || c || d || e || f || g AS policy,
         CAST(substr(time, 1, 2) AS INTEGER) * 60 + CAST(substr(time, 4, 2) AS INTEGER) AS minute_of_day
  FROM valid
)
"""

_TRAIN = _TYPED_ROWS.format(log="quote_train")
_TEST = _TYPED_ROWS.format(log="quote_test")

_LOG_COLUMNS = """shopping_pt, record_type, day, time, state, location, group_size, homeowner,
  car_age, car_value, risk_factor, age_oldest, age_youngest, married_couple, c_previous,
  duration_previous, a, b, c, d, e, f, g, cost"""

QUOTE_ROWS_VALIDATED_SQL = _TRAIN + f"SELECT line_no, customer_id, {_LOG_COLUMNS} FROM typed"

QUOTE_LOG_COUNTS_SQL = _TRAIN + """
SELECT (SELECT count(*) FROM quote_train) AS line_count,
       (SELECT count(DISTINCT customer_id) FROM typed) AS customer_count
"""

QUOTE_ROW_CODES_SQL = _TRAIN + "SELECT line_no, customer_id, policy, minute_of_day FROM typed"

CUSTOMER_QUOTE_COST_STATS_SQL = _TRAIN + """
SELECT customer_id,
       CAST(count(*) FILTER (WHERE record_type = '0') AS INTEGER) AS quote_count,
       min(cost) FILTER (WHERE record_type = '0') AS min_cost,
       CAST(trunc(sum(cost) FILTER (WHERE record_type = '0')
                  / count(*) FILTER (WHERE record_type = '0')) AS INTEGER) AS mean_cost,
       max(cost) FILTER (WHERE record_type = '0') AS max_cost
FROM typed GROUP BY customer_id
"""

CUSTOMER_COST_EXTREME_POLICIES_SQL = _TRAIN + """
SELECT customer_id,
       first(policy ORDER BY cost, line_no) AS min_cost_policy,
       first(policy ORDER BY cost DESC, line_no) AS max_cost_policy
FROM typed GROUP BY customer_id
"""

CUSTOMER_BOUNDARY_POLICIES_SQL = _TRAIN + """
SELECT customer_id,
       first(policy ORDER BY line_no DESC) AS eve_policy,
       first(policy ORDER BY line_no) FILTER (WHERE shopping_pt = '1') AS first_policy
FROM typed GROUP BY customer_id
"""

CUSTOMER_PURCHASE_OUTCOME_SQL = _TRAIN + """
SELECT customer_id,
       first(policy ORDER BY line_no) FILTER (WHERE record_type = '1') AS last_policy,
       first(cost ORDER BY line_no) FILTER (WHERE record_type = '1') AS fin_cost
FROM typed GROUP BY customer_id
"""

CUSTOMER_QUOTE_DAYS_SQL = _TRAIN + """
SELECT customer_id,
       CAST(count(DISTINCT day) FILTER (WHERE record_type = '0') AS INTEGER) AS days_count
FROM typed GROUP BY customer_id
"""

CUSTOMER_LATEST_ATTRIBUTES_SQL = _TRAIN + """
SELECT customer_id,
       first(day ORDER BY line_no DESC) AS day,
       first(state ORDER BY line_no DESC) AS state,
       first(location ORDER BY line_no DESC) AS location,
       first(group_size ORDER BY line_no DESC) AS group_size,
       first(homeowner ORDER BY line_no DESC) AS homeowner,
       first(car_age ORDER BY line_no DESC) AS car_age,
       first(car_value ORDER BY line_no DESC) AS car_value,
       first(risk_factor ORDER BY line_no DESC) AS risk_factor,
       first(age_oldest ORDER BY line_no DESC) AS age_oldest,
       first(age_youngest ORDER BY line_no DESC) AS age_youngest,
       first(married_couple ORDER BY line_no DESC) AS married_couple,
       first(c_previous ORDER BY line_no DESC) AS c_previous,
       first(duration_previous ORDER BY line_no DESC) AS duration_previous
FROM typed GROUP BY customer_id
"""

_ONE_VALUE = "(count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) = 1) AS is_single_{c}"

CUSTOMER_CONSTANCY_FLAGS_SQL = _TRAIN + "SELECT customer_id, " + ", ".join(
    _ONE_VALUE.format(c=c) for c in (
        "state", "location", "group_size", "homeowner", "car_age", "car_value", "risk_factor",
        "age_oldest", "age_youngest", "married_couple", "c_previous", "duration_previous")
) + " FROM typed GROUP BY customer_id"

_HOW_LONG = """
, q AS (
  SELECT customer_id, CAST(day AS INTEGER) AS d, minute_of_day AS m,
         lag(CAST(day AS INTEGER)) OVER (PARTITION BY customer_id ORDER BY {step}, line_no) AS pd,
         count(*) OVER (PARTITION BY customer_id) AS nq
  FROM typed WHERE record_type = '0'
),
hl AS (
  SELECT c.customer_id,
         CAST(coalesce(CASE WHEN max(nq) >= 2
                            THEN sum(CASE WHEN pd IS NULL OR pd <> d THEN m END) END, 0) AS INTEGER)
           AS how_long
  FROM (SELECT DISTINCT customer_id FROM typed) c LEFT JOIN q USING (customer_id)
  GROUP BY c.customer_id
),
r AS (
  SELECT customer_id, policy,
         row_number() OVER w AS rn, first_value(policy) OVER w AS fp,
         count(*) OVER (PARTITION BY customer_id) AS n
  FROM typed
  WINDOW w AS (PARTITION BY customer_id ORDER BY {step} DESC, line_no DESC)
),
hp AS (
  SELECT customer_id,
         CAST(coalesce(min(CASE WHEN rn > 1 AND policy IS NOT DISTINCT FROM fp THEN rn - 1 END),
                       max(n) - 1) AS INTEGER) AS how_prev_policy
  FROM r GROUP BY customer_id
)
"""

_HOW_LONG_TEXT = _TRAIN + _HOW_LONG.format(step="shopping_pt")
_HOW_LONG_INT = _TRAIN + _HOW_LONG.format(step="CAST(shopping_pt AS INTEGER)")

CUSTOMER_HOW_LONG_SQL = _HOW_LONG_TEXT + "SELECT customer_id, how_long FROM hl"

CUSTOMER_HOW_PREV_POLICY_SQL = _HOW_LONG_TEXT + "SELECT customer_id, how_prev_policy FROM hp"

CUSTOMER_STEP_WALKS_NUMERIC_SQL = _HOW_LONG_INT + """
SELECT customer_id, how_long, how_prev_policy FROM hl JOIN hp USING (customer_id)
"""

PURCHASED_POLICY_COUNTS_SQL = _TRAIN + """
SELECT policy, count(*) AS customers FROM (
  SELECT customer_id, first(policy ORDER BY line_no) AS policy
  FROM typed WHERE record_type = '1' GROUP BY customer_id
) GROUP BY policy
"""

FIRST_PURCHASE_RECORDS_SQL = _TRAIN + f"""
SELECT customer_id, line_no, {_LOG_COLUMNS} FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY line_no) AS rn
  FROM typed WHERE record_type = '1'
) WHERE rn = 1
"""

LAST_QUOTE_RECORDS_SQL = _TEST + f"""
SELECT customer_id, line_no, {_LOG_COLUMNS} FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY line_no DESC) AS rn
  FROM typed
) WHERE rn = 1
"""

_ATTRS = ("state", "location", "group_size", "homeowner", "car_age", "car_value", "risk_factor",
          "age_oldest", "age_youngest", "married_couple", "c_previous", "duration_previous")


def _features(typed_rows: str, mode: str) -> str:
    labels = (
        """first(policy ORDER BY line_no) FILTER (WHERE record_type = '1') AS last_policy,
       first(cost ORDER BY line_no) FILTER (WHERE record_type = '1') AS fin_cost"""
        if mode == "train" else "'' AS last_policy, 0 AS fin_cost"
    )
    latest = ",\n       ".join(f"first({c} ORDER BY line_no DESC) AS {c}" for c in ("day",) + _ATTRS)
    flags = ",\n       ".join(_ONE_VALUE.format(c=c) for c in _ATTRS)
    how_prev = "hp.how_prev_policy" if mode == "train" else "0 AS how_prev_policy"
    return typed_rows + _HOW_LONG.format(step="shopping_pt") + f""",
agg AS (
SELECT customer_id,
       {latest},
       {flags},
       CAST(count(*) FILTER (WHERE record_type = '0') AS INTEGER) AS quote_count,
       min(cost) FILTER (WHERE record_type = '0') AS min_cost,
       CAST(trunc(sum(cost) FILTER (WHERE record_type = '0')
                  / count(*) FILTER (WHERE record_type = '0')) AS INTEGER) AS mean_cost,
       max(cost) FILTER (WHERE record_type = '0') AS max_cost,
       first(policy ORDER BY cost, line_no) AS min_cost_policy,
       first(policy ORDER BY cost DESC, line_no) AS max_cost_policy,
       first(policy ORDER BY line_no DESC) AS eve_policy,
       first(policy ORDER BY line_no) FILTER (WHERE shopping_pt = '1') AS first_policy,
       {labels},
       CAST(count(DISTINCT day) FILTER (WHERE record_type = '0') AS INTEGER) AS days_count
FROM typed GROUP BY customer_id
)
SELECT agg.customer_id, agg.day, {", ".join("agg." + c for c in _ATTRS)},
       {", ".join("agg.is_single_" + c for c in _ATTRS)},
       agg.quote_count, agg.min_cost, agg.mean_cost, agg.max_cost,
       agg.min_cost_policy, agg.max_cost_policy, agg.eve_policy, agg.first_policy, agg.last_policy,
       agg.days_count, hl.how_long, {how_prev}, agg.fin_cost
FROM agg JOIN hl USING (customer_id) JOIN hp USING (customer_id)
"""


CUSTOMER_FEATURES_TRAIN_SQL = _features(_TRAIN, "train")

CUSTOMER_FEATURES_TEST_SQL = _features(_TEST, "test")

_POLICY_FIELDS = ("min_cost_policy", "max_cost_policy", "eve_policy", "first_policy", "last_policy")

FEATURE_FILE_LINES_SQL = "WITH f AS (" + CUSTOMER_FEATURES_TRAIN_SQL + ") SELECT concat_ws(',', " + ", ".join(
    (f"'p' || coalesce({c}, '')" if c in _POLICY_FIELDS else f"coalesce(CAST({c} AS VARCHAR), '')")
    for c in ("customer_id", "day") + _ATTRS + tuple("is_single_" + a for a in _ATTRS)
    + ("quote_count", "min_cost", "mean_cost", "max_cost") + _POLICY_FIELDS
    + ("days_count", "how_long", "how_prev_policy", "fin_cost")
) + ") AS line FROM f"

CUSTOMER_STEP_GAPS_SQL = _TRAIN + """
, q AS (
  SELECT customer_id, CAST(day AS INTEGER) AS d, minute_of_day AS m,
         lag(CAST(day AS INTEGER)) OVER w AS pd, lag(minute_of_day) OVER w AS pm
  FROM typed WHERE record_type = '0'
  WINDOW w AS (PARTITION BY customer_id ORDER BY shopping_pt, line_no)
)
SELECT c.customer_id,
       count(*) FILTER (WHERE q.pd = q.d) AS same_day_gaps,
       CAST(coalesce(sum(q.m - q.pm) FILTER (WHERE q.pd = q.d), 0) AS BIGINT) AS total_gap_minutes,
       max(q.m - q.pm) FILTER (WHERE q.pd = q.d) AS max_gap_minutes
FROM (SELECT DISTINCT customer_id FROM typed) c LEFT JOIN q USING (customer_id)
GROUP BY c.customer_id
"""

OPTION_SWITCHES_AT_PURCHASE_SQL = _TRAIN + """
, quoted AS (SELECT * FROM typed WHERE record_type = '0' QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY line_no DESC) = 1),
bought AS (SELECT * FROM typed WHERE record_type = '1' QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY line_no) = 1)
SELECT o.option, o.quoted_value, o.bought_value, count(*) AS customers
FROM (SELECT unnest([""" + ", ".join(f"{{'option': '{o}', 'quoted_value': q.{o}, 'bought_value': b.{o}}}" for o in "abcdefg") + """]) AS o
  FROM quoted q JOIN bought b USING (customer_id)) GROUP BY ALL
"""

OPTION_PRICE_EFFECTS_SQL = _TRAIN + """
, pairs AS (
  SELECT {earlier}, {later}
  FROM valid WHERE record_type = '0' WINDOW w AS (PARTITION BY customer_id ORDER BY line_no)
  QUALIFY row_number() OVER w > 1
),
changes AS (
  SELECT list_filter([{options}], lambda o: o.from_value IS DISTINCT FROM o.to_value) AS changed,
         CAST(new_cost AS BIGINT) - CAST(old_cost AS BIGINT) AS change
  FROM pairs WHERE {same}
)
SELECT changed[1].option AS option, changed[1].from_value AS from_value, changed[1].to_value AS to_value,
       count(*) AS changes, avg(change) AS mean_change
FROM changes WHERE len(changed) = 1 GROUP BY ALL
""".format(
    earlier=", ".join(f"lag({c}) OVER w AS old_{c}" for c in ("cost", *_ATTRS, *"abcdefg")),
    later=", ".join(f"{c} AS new_{c}" for c in ("cost", *_ATTRS, *"abcdefg")),
    options=", ".join(f"{{'option': '{o}', 'from_value': old_{o}, 'to_value': new_{o}}}" for o in "abcdefg"),
    same=" AND ".join(f"old_{c} IS NOT DISTINCT FROM new_{c}" for c in _ATTRS),
)

_LAST_QUOTES = "SELECT * FROM typed WHERE record_type = '0' QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY line_no DESC) = 1"

QUOTE_LOG_DRIFT_SQL = f"""
WITH train AS ({_TRAIN} {_LAST_QUOTES}), test AS ({_TEST} {_LAST_QUOTES}),
sizes AS (SELECT (SELECT count(*) FROM train) AS n_train, (SELECT count(*) FROM test) AS n_test)
""" + " UNION ALL ".join(f"""
SELECT '{a}' AS attribute,
       CASE WHEN n_train > 0 AND n_test > 0 THEN (SELECT sum(abs(coalesce(x.n, 0) / n_train - coalesce(y.n, 0) / n_test)) / 2
         FROM (SELECT {a} AS v, count(*) AS n FROM train GROUP BY 1) x
         FULL JOIN (SELECT {a} AS v, count(*) AS n FROM test GROUP BY 1) y ON x.v IS NOT DISTINCT FROM y.v) END AS distance,
       CASE WHEN n_train > 0 AND n_test > 0 THEN (SELECT count(*) FROM test t
         WHERE NOT EXISTS (SELECT 1 FROM train r WHERE r.{a} IS NOT DISTINCT FROM t.{a})) / n_test END AS unseen_share
FROM sizes""" for a in _ATTRS)
