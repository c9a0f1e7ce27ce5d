"""Transfers far above their sender's history, against a direct search over made-up rows."""

from __future__ import annotations

import datetime as dt

import numpy as np

from kestrel.plans.ledger_reports import transfers_above_history

COLUMNS = "src long, dst long, amount long, booked_at timestamp_ntz"
START = dt.datetime(2026, 1, 1)


def _direct(rows, times, days):
    found = []
    for src, dst, amount, at in rows:
        past = [a for s, _, a, t in rows if s == src and a and a > 0 and t and at and dt.timedelta(0) < at - t <= dt.timedelta(days=days)]
        if amount and amount > 0 and past and amount * len(past) > times * sum(past):
            found.append((src, dst, amount, at, len(past), sum(past) / len(past)))
    return sorted(found)


def test_limits_of_time_and_amount(spark):
    day = dt.timedelta(days=1)
    rows = [(1, 2, 10, START), (1, 2, 101, START + 90 * day), (2, 3, 10, START), (2, 3, 101, START + 90 * day + day / 86400),
            (3, 4, 10, START), (3, 4, 100, START + day), (4, 5, 10, START), (4, 5, 101, START)]
    got = transfers_above_history(spark.createDataFrame(rows, COLUMNS)).collect()
    assert [tuple(r) for r in got] == [(1, 2, 101, START + 90 * day, 1, 10.0)]


def test_equals_a_direct_search_with_a_busy_sender(spark):
    draw = np.random.default_rng(3)
    rows = [(int(draw.choice([1, 1, 1, 2, 3])), int(draw.integers(9)), int(draw.pareto(1) * 20) - 1,
             START + dt.timedelta(hours=int(draw.integers(0, 2000)))) for _ in range(600)]
    rows += rows[:40] + [(1, 2, None, START), (2, 3, 5000, None)]
    transfers = spark.createDataFrame(rows, COLUMNS).repartition(5)
    for days in (3, 40):
        want = _direct(rows, 4, days)
        assert len(want) > 10
        assert sorted(map(tuple, transfers_above_history(transfers, times=4, days=days).collect())) == want
    assert transfers_above_history(transfers.limit(0)).count() == 0
