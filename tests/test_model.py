"""The purchase-policy model: held-out accuracy and well-formed predictions."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from kestrel.plans import quote_jobs as QJ
from kestrel.plans.policy_model import candidates, holdout_accuracy, known_options, option_domain


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_holdout_accuracy_reaches_last_quote_baseline(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    row = QJ.purchase_policy_holdout(spark, folder).first()
    assert row["customers"] > 0
    assert row["model_accuracy"] >= row["baseline_accuracy"]


def test_predictions_cover_test_customers_with_valid_codes(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    pred = QJ.purchase_policy_model(spark, folder)
    test_customers = QJ._test(spark, folder).filter(F.col("record_type") == "0").select("customer_id").distinct()
    assert pred.count() == test_customers.count() == pred.select("customer_id").distinct().count()
    domain = {(r["option"], r["value"]) for r in option_domain(QJ._train(spark, folder)).collect()}
    for r in pred.collect():
        assert len(r["policy"]) == 7
        assert all((opt, ch) in domain for opt, ch in zip("abcdefg", r["policy"]))


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_tables_with_a_row_for_every_customer_are_not_broadcast(spark):
    options = [f"string(id % 2) as {o}" for o in "abcdefg"]
    log = spark.range(60).selectExpr("id + 1 as line_no", "string(id div 3) as customer_id", "string(int(id % 3 = 2)) as record_type",
                                     "'09:00' as time", "int(600 + id) as cost", *options)
    assert "BroadcastExchange" not in _plan(candidates(log))
    scored = holdout_accuracy(log)
    assert "HashedRelationBroadcastMode" not in _plan(scored) and scored.first()["customers"] == 2


def test_option_values_are_broadcast_as_one_row(spark):
    policies = spark.createDataFrame([("1234567",), ("1234568",), ("2234567",), ("123456",), ("12345677",), (None,)], "policy string")
    values = spark.createDataFrame([(o, str(i + 1)) for i, o in enumerate("abcdefg")], "option string, value string")
    known = known_options(policies, "policy", values)
    assert _plan(known).count("BroadcastExchange") == 1
    assert [tuple(r) for r in known.collect()] == [("1234567",)]
    assert known_options(policies, "policy", values.limit(0)).count() == 0
