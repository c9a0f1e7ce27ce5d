"""Tokenising, word counts and the frequent-token summary."""

from __future__ import annotations

import collections
import os

from pyspark.sql import functions as F

from kestrel.operators import sketches
from kestrel.operators import text as T
from kestrel.plans.text_jobs import word_count_file

CASES = [("a  b ", ["a", "", "b"]), (" a", ["", "a"]), ("", [""]), ("  ", []),
         ("Café\tcafé  x", ["Café\tcafé", "", "x"]), ("end\n ", ["end\n"])]


def _lines(spark, texts):
    return spark.createDataFrame([(1, i + 1, t) for i, t in enumerate(texts)], "doc_id long, line_no int, line string")


def test_tokens_follow_single_space_rules(spark):
    df = T.tokenize(_lines(spark, [c[0] for c in CASES]))
    got = [list(r["tokens"]) for r in df.orderBy("line_no").collect()]
    assert got == [c[1] for c in CASES]


def test_counts_sum_to_total(spark):
    lines = _lines(spark, [c[0] for c in CASES] + ["a a a b"])
    counts = {r["word"]: r["count"] for r in T.word_counts(lines).collect()}
    total = T.total_tokens(lines).first()["total_tokens"]
    assert sum(counts.values()) == total == sum(len(c[1]) for c in CASES) + 4
    assert counts["a"] == 5 and counts[""] == 4
    lines_ab = T.count_lines_containing(lines, {"a": "a", "b": "b"}).first()
    assert (lines_ab["a"], lines_ab["b"]) == (4, 2)


def test_word_count_file_round_trip(spark, scratch):
    lines = _lines(spark, ["x y x", ""])
    out = os.path.join(scratch, "counts")
    run = word_count_file(lines, out)
    assert run.total_tokens == 4
    assert sorted(r.value for r in spark.read.text(out).collect()) == ["(,1)", "(x,2)", "(y,1)"]


def test_frequent_items_bounds_on_skewed_tokens(spark):
    words = [f"w{i}" for i in range(3000)] * 2 + ["hot"] * 900 + ["warm"] * 60 + ["cool"] * 5
    df = spark.createDataFrame([(w,) for w in words], "word string").repartition(6)
    total = len(words)
    truth = collections.Counter(words)
    hits = {r["item"]: r["est_count"] for r in sketches.heavy_hitters(df, "word", total, 0.005, 0.002).collect()}
    for w, n in truth.items():
        if n >= 0.005 * total:
            assert w in hits
        if n < 0.002 * total:
            assert w not in hits
    for w, est in hits.items():
        assert abs(est - truth[w]) <= 0.003 * total
    est = {r["item"]: r["est_count"] for r in sketches.frequent_items(df, "word", k=50).collect()}
    assert est["hot"] <= 900 and est["hot"] >= 900 - total / 51


def test_approx_distinct_and_quantiles(spark):
    rows = [(1, d) for d in range(1000)] + [(2, 5), (2, 5), (3, None)]
    df = spark.createDataFrame(rows, "k long, v long")
    est = {r["k"]: r["n"] for r in sketches.approx_distinct(df, "k", "v", "n").collect()}
    assert abs(est[1] - 1000) <= 50 and est[2] == 1 and est[3] == 1
    q = {r["k"]: r for r in sketches.approx_quantiles(df, "k", "v", {"p50": 0.5, "p90": 0.9}).collect()}
    assert set(q) == {1, 2}
    assert abs(q[1]["p50"] - 500) <= 10 and abs(q[1]["p90"] - 900) <= 10 and q[1]["v_count"] == 1000
    assert df.filter(F.col("k") == 3).count() == 1
