"""Circulation groups, triangles and waits on made-up graphs, hubs and long chains among them."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from kestrel.operators import circulation
from kestrel.operators.circulation import circulation_groups
from kestrel.operators.neighbours import triangle_counts
from kestrel.plans.ledger_reports import holding_times
from kestrel.sources.scratch import Scratch


def _groups(edges: list[tuple[int, int]]) -> dict[int, tuple[int, int]]:
    """Smallest id and size of every vertex's group, by a search from each vertex."""
    after = {v: set() for edge in edges for v in edge}
    for a, b in edges:
        after[a].add(b)
    reach = {}
    for start in after:
        found, todo = {start}, [start]
        while todo:
            new = after[todo.pop()] - found
            found |= new
            todo += new
        reach[start] = found
    mates = {v: [w for w in reach[v] if v in reach[w]] for v in after}
    return {v: (min(m), len(m)) for v, m in mates.items()}


def _found(spark, edges):
    rows = circulation_groups(spark.createDataFrame(edges, "src long, dst long")).collect()
    assert len(rows) == len({r["id"] for r in rows})
    return {r["id"]: (r["group_id"], r["group_size"]) for r in rows}


def test_groups_equal_a_search_from_every_vertex(spark):
    draw = random.Random(1)
    edges = [(draw.randrange(60), draw.randrange(60)) for _ in range(90)]
    assert _found(spark, edges + edges[:5]) == _groups(edges)
    loops = [(1, 2), (2, 3), (3, 1), (1, 4), (4, 5), (5, 6), (7, 8), (8, 7), (6, 7), (9, 1), (9, 2), (2, 9)]
    assert _found(spark, loops) == _groups(loops)
    assert _found(spark, [(3, 3), (4, 4)]) == {3: (3, 1), 4: (4, 1)}
    assert circulation_groups(spark.createDataFrame([], "src long, dst long")).count() == 0


def test_long_chains_and_rings_end_in_few_rounds(spark, monkeypatch):
    saved = []
    save = Scratch.save
    monkeypatch.setattr(circulation.Scratch, "save", lambda self, df, name: saved.append(name) or save(self, df, name))
    chain, ring = [(i, i + 1) for i in range(1500)], [(5000 + i, 5000 + (i + 1) % 1500) for i in range(1500)]
    found = _found(spark, chain + ring)
    assert all(found[i] == (i, 1) for i in range(1501)) and all(found[5000 + i] == (5000, 1500) for i in range(1500))
    assert len(saved) < 30


def test_rounds_that_change_few_labels_shuffle_no_edges(spark, monkeypatch):
    plans, save = {}, Scratch.save

    def keep_plan(self, df, name):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return save(self, df, name)

    monkeypatch.setattr(circulation.Scratch, "save", keep_plan)
    size, layers = 4000, 8
    core = [(i, (i * k + k // 2) % size) for i in range(size) for k in (1, 7, 11, 13, 17)] + [(i, (i + 1) % size) for i in range(size)]
    tail = [(size + 2 * i + a, size + 2 * i + 2 + b) for i in range(layers) for a in (0, 1) for b in (0, 1)]
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "12000b")
    try:
        found = _found(spark, core + tail + [(0, size), (1, size + 1)])
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert all(found[i] == ((0, size) if i < size else (i, 1)) for i in range(size + 2 * layers + 2))
    rounds = [plans[f"walk-1-{i}"] for i in range(1, 100) if f"walk-1-{i}" in plans]
    assert "SortMergeJoin" in rounds[1] and "SortMergeJoin" not in rounds[-1]


def test_a_hub_does_not_square_its_neighbours(spark):
    wheel = [(0, i) for i in range(1, 2001)] + [(i, i % 2000 + 1) for i in range(1, 2001)]
    rows = {r["id"]: tuple(r)[1:] for r in triangle_counts(spark.createDataFrame(wheel, "src long, dst long")).collect()}
    assert rows[0] == (2000, 2000, 2000 / (2000 * 1999 / 2)) and all(rows[i] == (3, 2, 2 / 3) for i in range(1, 2001))


def test_waits_of_a_busy_account_equal_brute_force(spark):
    draw, start = random.Random(4), datetime(2026, 1, 1)
    rows = [(draw.choice([1, 1, 1, 2, 3]), draw.choice([1, 1, 2, 4]), start + timedelta(seconds=draw.randrange(900), microseconds=draw.randrange(3)))
            for _ in range(1200)]
    table = spark.createDataFrame(rows, "src long, dst long, booked_at timestamp_ntz").repartition(9)
    got = {r["id"]: tuple(r)[1:] for r in holding_times(table).collect()}
    real = [r for r in rows if r[0] != r[1]]
    for account in (1, 2, 4):
        sent = sorted({t for s, _, t in real if s == account})
        came = [t for _, d, t in real if d == account]
        waits = [min(later) for t in came if (later := [(s - t) // timedelta(microseconds=1) for s in sent if s > t])]
        want = (min(waits) / 1e6, sum(waits) / len(waits) / 1e6) if waits else (None, None)
        assert got[account] == (len(came), len(waits), *want)
    assert set(got) == {1, 2, 4}
