"""The three rank recurrences: worked examples, a direct re-computation and the job."""

from __future__ import annotations

import os
import random
import re

import pytest
from pyspark.sql import functions as F

from kestrel.plans import pagerank as PR
from kestrel.plans.rank_jobs import rank_edge_file

CYCLE = [(1, 2), (2, 3), (3, 1)]
NO_IN_EDGE = [(1, 2), (2, 3), (3, 2)]
REPEATED = [(1, 2), (1, 2), (1, 3), (2, 3)]

EXPECTED = {
    "cycle": (CYCLE, [(1 - 0.85 ** 31) / 3] * 3, [1 - 0.85 ** 32] * 3, [1 / 3] * 3),
    "no_in_edge": (NO_IN_EDGE, [0.05, 0.331171, 0.331553], [0.15, 1.453835, 1.385760],
                   [0.333333, 1.346563, 1.194579]),
    "repeated": (REPEATED, [0.05, 0.078333, 0.116583], [0.15, 0.235, 0.39225], [0.192988, 0.302348, 0.504664]),
}


def _ranks(df):
    return [r["rank"] for r in df.orderBy("id").collect()]


@pytest.mark.parametrize("case,hot", [("cycle", None), ("no_in_edge", None), ("repeated", None), ("repeated", 0)])
def test_worked_examples(spark, case, hot):
    edges, steps, until, spread = EXPECTED[case]
    e = spark.createDataFrame(edges, "src long, dst long")
    g = PR.prepare(e, hot_threshold=hot)
    assert _ranks(PR.pagerank_steps(e, graph=g)) == pytest.approx(steps, abs=1e-6)
    assert _ranks(PR.pagerank_until(e, graph=g)) == pytest.approx(until, abs=1e-6)
    assert _ranks(PR.pagerank_redistributed(e, graph=g)) == pytest.approx(spread, abs=1e-6)


def _direct(edges, method, steps=30, d=0.85, tol=0.001):
    """Straightforward single-machine re-computation of the recurrences."""
    verts = sorted({v for e in edges for v in e})
    out = {v: 0 for v in verts}
    for s, _ in edges:
        out[s] += 1
    n = len(verts)
    if method == "steps":
        r = {v: (1 - d) / n for v in verts}
        active = set(verts)
        for _ in range(steps):
            inc = {}
            for s, t in edges:
                if s in active:
                    inc[t] = inc.get(t, 0.0) + r[s] / out[s]
            if not inc:
                break
            for v, m in inc.items():
                r[v] = (1 - d) / n + d * m
            active = set(inc)
        return r
    if method == "until":
        r = {v: 1 - d for v in verts}
        c = dict(r)
        active = set(verts)
        while True:
            inc = {}
            for s, t in edges:
                if s in active and c[s] > tol:
                    inc[t] = inc.get(t, 0.0) + c[s] / out[s]
            if not inc:
                return r
            for v, m in inc.items():
                c[v] = d * m
                r[v] += c[v]
            active = set(inc)
    r = {v: 1 / n for v in verts}
    for _ in range(steps):
        spread = sum(r[v] for v in verts if out[v] == 0) / n
        inc = {v: spread for v in verts}
        for s, t in edges:
            inc[t] += r[s] / out[s]
        r = {v: ((1 - d) / n + d * inc[v]) if inc[v] > 0 else r[v] for v in verts}
    return r


def test_matches_direct_computation_on_random_graph(spark):
    rnd = random.Random(7)
    # A hub that sends to many, repeated edges, self loops and dangling ends.
    edges = [(rnd.randrange(40), rnd.randrange(60)) for _ in range(300)] + [(0, t) for t in range(60)]
    e = spark.createDataFrame(edges, "src long, dst long")
    g = PR.prepare(e, hot_threshold=20)
    assert 0 in g.hot_ids
    for method, fn in (("steps", PR.pagerank_steps), ("until", PR.pagerank_until),
                       ("spread", PR.pagerank_redistributed)):
        want = _direct(edges, method)
        got = {r["id"]: r["rank"] for r in fn(e, graph=g).collect()}
        assert got == pytest.approx(want, abs=1e-9)


def test_total_rank_laws(spark):
    e = spark.createDataFrame(REPEATED + [(4, 4)], "src long, dst long")
    assert PR.total_rank(PR.pagerank_steps(e)).first()[0] < 1
    assert PR.total_rank(PR.pagerank_redistributed(e)).first()[0] == pytest.approx(1.0)


def test_sorted_positions_and_top_k(spark):
    e = spark.createDataFrame(NO_IN_EDGE, "src long, dst long")
    ranks = PR.pagerank_steps(e)
    pos = [(r["position"], r["id"]) for r in PR.sort_by_rank(ranks).orderBy("position").collect()]
    assert pos == [(1, 3), (2, 2), (3, 1)]
    assert [r["id"] for r in PR.top_ranked(ranks, 2).collect()] == [3, 2]


def test_rank_edge_file_job(spark, scratch):
    path = os.path.join(scratch, "edges.txt")
    with open(path, "w") as fh:
        fh.write("# a comment\n\n1 2\n2\t3\n3 2 extra\nlonely\n")
    out = os.path.join(scratch, "ranks")
    run = rank_edge_file(spark, path, method="steps", output=out)
    assert (run.vertex_count, run.edge_count, run.quarantined_lines) == (3, 3, 1)
    assert run.total_rank == pytest.approx(0.05 + 0.331171 + 0.331553, abs=1e-6)
    lines = spark.read.text(out).collect()
    parsed = {int(line.value.split("\t")[0]): float(line.value.split("\t")[1]) for line in lines}
    assert parsed == pytest.approx({1: 0.05, 2: 0.331171, 3: 0.331553}, abs=1e-6)
    spread = rank_edge_file(spark, path, method="redistributed")
    assert {r["id"] for r in spread.ranks.collect()} == {"1", "2", "3"}
    with pytest.raises(ValueError):
        rank_edge_file(spark, path, method="random-walk")


@pytest.mark.parametrize("buckets", [2, 7])
def test_rounds_exchange_only_messages(spark, buckets):
    """With any bucket count, neither ranks nor edges are shuffled again in a round."""
    e = spark.createDataFrame(REPEATED, "src long, dst long")
    g = PR.prepare(e, partitions=buckets)
    ranks = g.ranks_seed.select("id", F.lit(1.0).alias("value"))
    one_round = ranks.join(PR._incoming(g, ranks.withColumnRenamed("id", "src")), "id", "left")
    plan = one_round._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"Exchange hashpartitioning\(.*?, (\d+)\)", plan) == [str(buckets)]


def test_only_the_result_stays_on_disk(spark, scratch):
    before = spark.sparkContext.getCheckpointDir()
    spark.sparkContext.setCheckpointDir(scratch)
    try:
        ranks = PR.pagerank_steps(spark.createDataFrame(CYCLE, "src long, dst long"), steps=3)
        kept = [name for folder, names, _ in os.walk(scratch) for name in names if os.path.basename(folder).startswith("ranks-")]
        assert kept == ["round2"] and ranks.count() == 3
        assert PR.pagerank_steps(spark.createDataFrame(CYCLE, "src long, dst long"), steps=0).count() == 3
    finally:
        spark.sparkContext.setCheckpointDir(os.path.dirname(before.removeprefix("file:")))


def test_no_edges_give_no_ranks(spark):
    none = spark.createDataFrame([], "src long, dst long")
    for rank in (PR.pagerank_steps, PR.pagerank_until, PR.pagerank_redistributed):
        assert rank(none).collect() == []


def test_parameters_are_checked(spark):
    e = spark.createDataFrame(CYCLE, "src long, dst long")
    with pytest.raises(ValueError):
        PR.pagerank_steps(e, damping=1.0)
    with pytest.raises(ValueError):
        PR.pagerank_until(e, tol=0)
    assert PR.pagerank_steps(e, steps=1).agg(F.count("*")).first()[0] == 3
