"""Quote-log reading, validation and the customer feature table."""

from __future__ import annotations

import os

from compare import plan_text

import pytest
from pyspark.sql import functions as F

from kestrel.plans import features as P
from kestrel.plans import records as R
from kestrel.sources.quotes import (
    LOG_FIELDS,
    quote_log_report,
    read_quote_log,
    rejected_quote_rows,
    valid_quote_rows,
)

BASE = {
    "state": "S01", "location": "10001", "group_size": "2", "homeowner": "1", "car_age": "3",
    "car_value": "e", "risk_factor": "NA", "age_oldest": "40", "age_youngest": "38",
    "married_couple": "1", "c_previous": "2", "duration_previous": "NA",
}

# (customer, step, type, day, time, policy, cost): the three small histories
# of the feature examples, in file order.
HISTORY = [
    ("c1", "1", "0", "0", "08:35", "1022122", "637"),
    ("c1", "2", "0", "0", "08:38", "1022121", "630"),
    ("c1", "3", "0", "1", "11:00", "0011001", "630"),
    ("c1", "4", "0", "1", "11:04", "2143133", "637"),
    ("c1", "5", "1", "1", "11:09", "0011001", "620"),
    ("c2", "1", "0", "4", "09:00", "1111111", "500"),
    ("c2", "2", "1", "4", "09:10", "2222222", "510"),
] + [("c3", str(i), "0", "2", f"10:0{i}", "0000000", str(600 + i)) for i in range(1, 9)] + [
    ("c3", "9", "0", "2", "10:09", "2222222", "609"),
    ("c3", "10", "0", "3", "10:10", "1111111", "610"),
    ("c3", "11", "1", "3", "10:11", "1111111", "611"),
]


def _raw(spark, rows):
    out = []
    for i, (cust, step, typ, day, time, policy, cost) in enumerate(rows, start=1):
        r = dict(BASE, customer_id=cust, shopping_pt=step, record_type=typ, day=day, time=time, cost=cost)
        r.update(zip("abcdefg", policy))
        out.append(tuple([i] + [r[f] for f in LOG_FIELDS]))
    schema = "line_no bigint, " + ", ".join(f"{f} string" for f in LOG_FIELDS)
    return spark.createDataFrame(out, schema)


def _features(spark, rows, **kw):
    f = P.customer_features(valid_quote_rows(_raw(spark, rows)), **kw)
    return {r["customer_id"]: r.asDict() for r in f.collect()}


def test_train_features_match_worked_examples(spark):
    f = _features(spark, HISTORY)
    c1, c2, c3 = f["c1"], f["c2"], f["c3"]
    assert (c1["quote_count"], c1["min_cost"], c1["mean_cost"], c1["max_cost"]) == (4, 630, 633, 637)
    assert (c1["min_cost_policy"], c1["max_cost_policy"]) == ("0011001", "1022122")
    assert (c1["eve_policy"], c1["first_policy"], c1["last_policy"]) == ("0011001", "1022122", "0011001")
    assert (c1["days_count"], c1["how_long"], c1["how_prev_policy"], c1["fin_cost"]) == (2, 1175, 2, 620)
    assert (c2["quote_count"], c2["min_cost"], c2["mean_cost"], c2["max_cost"]) == (1, 500, 500, 500)
    assert (c2["min_cost_policy"], c2["max_cost_policy"], c2["eve_policy"]) == ("1111111", "2222222", "2222222")
    assert (c2["how_long"], c2["how_prev_policy"], c2["fin_cost"], c2["last_policy"]) == (0, 1, 510, "2222222")
    assert (c3["quote_count"], c3["min_cost"], c3["mean_cost"], c3["max_cost"]) == (10, 601, 605, 610)
    assert (c3["min_cost_policy"], c3["max_cost_policy"]) == ("0000000", "1111111")
    assert (c3["how_long"], c3["how_prev_policy"], c3["days_count"]) == (1813, 10, 2)
    assert all(c1[f"is_single_{a}"] for a in BASE)
    assert len(P.FEATURE_COLUMNS) == 39


def test_numeric_step_order(spark):
    f = _features(spark, HISTORY, step_order="numeric")
    assert (f["c3"]["how_long"], f["c3"]["how_prev_policy"]) == (1211, 1)


def test_test_mode_with_purchase_removed(spark):
    rows = [r for r in HISTORY if r[0] == "c1" and r[2] == "0"]
    c1 = _features(spark, rows, mode="test")["c1"]
    assert (c1["min_cost_policy"], c1["max_cost_policy"], c1["eve_policy"]) == ("1022121", "1022122", "2143133")
    assert (c1["last_policy"], c1["how_prev_policy"], c1["fin_cost"], c1["how_long"]) == ("", 0, 0, 1175)


def test_missing_purchase_and_quote_give_nulls_or_fail_when_strict(spark):
    rows = [r for r in HISTORY if r[0] == "c2" and r[2] == "0"]
    c2 = _features(spark, rows)["c2"]
    assert c2["last_policy"] is None and c2["fin_cost"] is None
    only_purchase = [r for r in HISTORY if r[0] == "c2" and r[2] == "1"]
    c2 = _features(spark, only_purchase)["c2"]
    assert c2["quote_count"] == 0 and c2["min_cost"] is None and c2["first_policy"] is None
    with pytest.raises(Exception):
        P.customer_features(valid_quote_rows(_raw(spark, only_purchase)), strict=True).collect()
    with pytest.raises(ValueError):
        P.customer_features(valid_quote_rows(_raw(spark, HISTORY)), mode="score")


def test_validation_sets_aside_dirty_lines(spark):
    # Made-up dirty lines: a header row, a clock without its leading zero, a bad number.
    rows = HISTORY[:2] + [
        ("customer_ID", "shopping_pt", "record_type", "day", "time", "1111111", "cost"),
        ("c9", "1", "0", "0", "9:05", "1111111", "600"),
        ("c9", "2", "0", "0", "09:05", "1111111", "6x0"),
        ("c9", "3", "7", "0", "09:06", "1111111", "-5"),
    ]
    raw = _raw(spark, rows)
    kept = valid_quote_rows(raw)
    assert [r["line_no"] for r in kept.orderBy("line_no").collect()] == [1, 2, 6]
    assert kept.filter("line_no = 6").first()["record_type"] == "7"
    assert kept.filter("line_no = 6").first()["duration_previous"] == 0
    assert sorted(r["line_no"] for r in rejected_quote_rows(raw).collect()) == [3, 4, 5]
    report = quote_log_report(raw)
    assert (report.lines_read, report.lines_kept, report.lines_rejected, report.customers) == (6, 3, 3, 2)


def test_feature_lines_prefix_policies(spark):
    rows = [r for r in HISTORY if r[0] == "c2"]
    f = P.customer_features(valid_quote_rows(_raw(spark, rows)), mode="test")
    line = P.feature_lines(f).first()["line"].split(",")
    assert len(line) == 39
    assert line[30:35] == ["p1111111", "p2222222", "p2222222", "p1111111", "p"]
    assert line[14] == "true"


def test_quote_log_text_round_trip_keeps_file_order(spark, scratch):
    raw = _raw(spark, HISTORY).withColumn("car_value", F.when(F.col("line_no") == 2, "").otherwise(F.col("car_value")))
    lines = R.record_lines(raw.orderBy("line_no")).collect()
    # Two files, so line numbers must continue across them in path order.
    for part, chunk in (("a.csv", lines[:9]), ("b.csv", lines[9:])):
        with open(os.path.join(scratch, part), "w") as fh:
            fh.write("\n".join(r["line"] for r in chunk) + "\n")
    back = read_quote_log(spark, scratch)
    got = [(r["line_no"], r["customer_id"], r["shopping_pt"]) for r in back.orderBy("line_no").collect()]
    assert got == [(i, h[0], h[1]) for i, h in enumerate(HISTORY, start=1)]
    assert back.filter("line_no = 2").first()["car_value"] == ""


def test_record_picks(spark):
    h = valid_quote_rows(_raw(spark, HISTORY))
    first = {r["customer_id"]: r["line_no"] for r in R.first_matching_record(h).collect()}
    last = {r["customer_id"]: r["line_no"] for r in R.last_record(h).collect()}
    assert first == {"c1": 5, "c2": 7, "c3": 18}
    assert last == {"c1": 5, "c2": 7, "c3": 18}
    without = h.filter(~((F.col("customer_id") == "c2") & (F.col("record_type") == "1")))
    assert "c2" not in {r["customer_id"] for r in R.first_matching_record(without).collect()}


def test_feature_plan_stays_in_the_jvm_with_two_shuffles(spark):
    h = valid_quote_rows(_raw(spark, HISTORY))
    plan = plan_text(P.customer_features(h))
    assert not any(node in plan for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas"))
    # One shuffle for the partially aggregated features, one for the walks.
    assert plan.count("Exchange hashpartitioning") <= 2


def test_walks_of_huge_customers_take_the_chunked_route(spark):
    h = valid_quote_rows(_raw(spark, HISTORY))
    for order in ("string", "numeric"):
        window = sorted(tuple(r) for r in P.customer_step_walks(h, order).collect())
        chunked = sorted(tuple(r) for r in P.customer_step_walks(h, order, hot_threshold=0).collect())
        assert chunked == window
    f = {r["customer_id"]: r for r in P.customer_features(h, hot_threshold=1).collect()}
    assert (f["c1"]["how_long"], f["c1"]["how_prev_policy"]) == (1175, 2)
    assert (f["c3"]["how_long"], f["c3"]["how_prev_policy"]) == (1813, 10)
