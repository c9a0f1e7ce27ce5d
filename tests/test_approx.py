"""Approximate jobs stay within their stated error against exact counts."""

from __future__ import annotations

import os

from compare import duckdb_rows
from pyspark.sql import functions as F

from kestrel.operators.sketches import approx_distinct
from kestrel.plans import quote_jobs as QJ
from kestrel.plans import text_jobs as TJ
from kestrel.plans import transfer_jobs as XJ
from kestrel.plans.features_sql import _TRAIN
from kestrel.plans.text_sql import WORD_COUNT_FILE_SQL
from kestrel.plans.transfer_sql import _ACC


def _folder(data_root):
    return os.path.join(data_root, "sf0.01")


def test_distinct_counterparties(spark, data_root):
    folder = _folder(data_root)
    got = {r["src"]: r["est_receivers"] for r in XJ.approx_distinct_counterparties(spark, folder).collect()}
    _, exact = duckdb_rows(folder, "SELECT src, count(DISTINCT dst) FROM transfers GROUP BY src")
    exact = dict(exact)
    assert set(got) == set(exact)
    close = sum(abs(got[k] - v) <= 0.1 * v for k, v in exact.items())
    assert close >= 0.95 * len(exact) and min(got.values()) >= 1


def test_distinct_quote_customers(spark, data_root):
    folder = _folder(data_root)
    est = QJ.approx_distinct_quote_customers(spark, folder).first()["est_customers"]
    _, exact = duckdb_rows(folder, _TRAIN + "SELECT count(DISTINCT customer_id) FROM typed")
    assert abs(est - exact[0][0]) <= 0.05 * exact[0][0]


def test_amount_quantiles(spark, data_root):
    folder = _folder(data_root)
    got = {r["bank_code"]: r for r in XJ.approx_amount_quantiles(spark, folder).collect()}
    _, rows = duckdb_rows(folder, _ACC + """
        SELECT acc.bank_code, list(t.amount ORDER BY t.amount) FROM transfers t
        LEFT JOIN acc ON acc.id = t.src WHERE t.amount IS NOT NULL GROUP BY 1""")
    assert set(got) == {b for b, _ in rows}
    for bank, amounts in rows:
        n = len(amounts)
        r = got[bank]
        assert r["amount_count"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            lo = sum(a < r[col] for a in amounts)
            hi = sum(a <= r[col] for a in amounts)
            target = q * n
            assert r[col] in amounts
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_top_words(spark, data_root):
    folder = _folder(data_root)
    got = {r["word"]: r["est_count"] for r in TJ.approx_top_words(spark, folder).collect()}
    _, exact = duckdb_rows(folder, WORD_COUNT_FILE_SQL)
    exact = dict(exact)
    total = sum(exact.values())
    for w, n in exact.items():
        if n >= 0.001 * total:
            assert w in got
        if n < 0.0005 * total:
            assert w not in got
    assert all(abs(got[w] - exact[w]) <= 0.0005 * total for w in got)


def test_distinct_sketches_are_built_from_ranged_rows(spark):
    rows = spark.range(4000).selectExpr("if(id < 2000, -1, id div 4) as k", "id as v")
    est = approx_distinct(rows, "k", "v", "n")
    plan = est._jdf.queryExecution().executedPlan().toString()
    assert plan.index("partial_approx_count_distinct") < plan.index("rangepartitioning(k")
    direct = rows.groupBy("k").agg(F.approx_count_distinct("v", rsd=0.04))
    assert sorted(map(tuple, est.collect())) == sorted(map(tuple, direct.collect()))
