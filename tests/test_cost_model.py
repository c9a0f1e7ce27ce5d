"""The purchase-cost model: cross-fitting, its guard against harm, and neighbours across buckets."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.operators.ordering import neighbours_in_group
from kestrel.plans import quote_jobs as QJ
from kestrel.plans.cost_model import cost_histories, expected_costs, fit_cost_model

COLUMNS = """customer_id string, line_no long, record_type string, cost int, group_size int, car_age int,
             age_oldest int, age_youngest int"""


def _log(spark, customers, paid):
    """Made-up histories of three quotes; ``paid`` gives the purchase cost from them, or None."""
    draw, rows = np.random.default_rng(5), []
    for c in range(customers):
        costs = [int(x) for x in draw.normal(600, 20, 3)]
        price = paid(costs, draw)
        for i, cost in enumerate(costs + ([] if price is None else [price])):
            rows.append((f"c{c}", 10 * c + i, "1" if i == 3 else "0", cost, 1, 3, 40, 30))
    return spark.createDataFrame(rows, COLUMNS)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_errors_do_not_exceed_those_of_the_last_quote(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    row = QJ.purchase_cost_errors(spark, folder).first()
    assert row["customers"] > 0
    assert row["model_error"] <= row["last_quote_error"]
    costs = QJ.purchase_cost_model(spark, folder)
    assert costs.where("expected_cost is null or isnan(expected_cost)").isEmpty()
    assert costs.count() == costs.select("log", "customer_id").distinct().count()


def test_learns_the_mean_of_the_quotes_and_reports_held_out_errors(spark):
    histories = cost_histories(_log(spark, 400, lambda costs, draw: round(sum(costs) / 3)))
    model = fit_cost_model(histories)
    assert model.customers == 400 and model.model_error < 1 < model.last_quote_error
    costs = expected_costs(model, histories, seen=True)
    error = histories.join(costs, "customer_id").agg(F.avg(F.abs(F.col("paid") - F.col("expected_cost")))).first()[0]
    assert error == pytest.approx(model.model_error)


def test_no_customer_is_predicted_from_its_own_purchase(spark):
    log = _log(spark, 300, lambda costs, draw: round(sum(costs) / 3))
    changed = log.withColumn("cost", F.when((F.col("customer_id") == "c7") & (F.col("record_type") == "1"), 900).otherwise(F.col("cost")))
    of_c7 = []
    for rows in (log, changed):
        histories = cost_histories(rows)
        of_c7.append(expected_costs(fit_cost_model(histories), histories, seen=True).where("customer_id = 'c7'").first()[1])
    assert of_c7[0] == pytest.approx(of_c7[1], abs=1e-9)


def test_repeats_the_last_quote_where_nothing_better_is_known(spark):
    # Most pay the last quote exactly; a few pay far more, which least squares would spread over all.
    mostly_last = _log(spark, 300, lambda costs, draw: costs[-1] + (200 if draw.random() < 0.1 else 0))
    unlabelled = _log(spark, 5, lambda costs, draw: None)
    for log in (mostly_last, unlabelled, unlabelled.limit(0)):
        histories = cost_histories(log)
        costs = expected_costs(fit_cost_model(histories), histories, seen=True)
        assert histories.join(costs, "customer_id").where("last != expected_cost").isEmpty()
        assert costs.count() == log.select("customer_id").distinct().count()


def test_neighbours_meet_across_buckets_of_lines(spark):
    rows = [("a", 1), ("b", 2), ("a", 3), ("a", 9), (None, 4), (None, 40), ("b", 41)]
    df = spark.createDataFrame(rows, "key string, line_no long")
    for bucket in (1, 3, 1000):
        pairs = neighbours_in_group(df, "key", ["line_no"], bucket_lines=bucket).collect()
        assert sorted((r["earlier"]["line_no"], r["later"]["line_no"]) for r in pairs) == [(1, 3), (2, 41), (3, 9), (4, 40)]
