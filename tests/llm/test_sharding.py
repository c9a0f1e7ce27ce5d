"""The shard tree: shares by weight, moves confined to what changed, slots without gaps."""

from __future__ import annotations

from collections import Counter

import pytest
from kestrel.llm import jobs, sharding
from pyspark.sql import functions as F


def _shards(keys, *trees):
    rows = keys.select(*(sharding.shard_of(keys["id"], t).alias(f"s{i}") for i, t in enumerate(trees))).collect()
    return [tuple(r) for r in rows]


def test_rows_follow_weights_and_new_regions_take_rows_into_themselves_only(spark):
    keys = spark.range(40_000)
    tree = sharding.even_tree(2, 2, 2)
    tree["region-0"]["rack-0-0"][0] = 3.0
    tree["region-1"]["rack-1-1"][7] = 0.0
    moves = _shards(keys, tree, sharding.with_new_region(tree))
    counts = Counter(before for before, _ in moves)
    assert counts[7] == 0 and counts[0] == pytest.approx(40_000 * 3 / 9, rel=0.05)
    assert all(counts[s] == pytest.approx(40_000 / 9, rel=0.1) for s in range(1, 7))
    assert {after for before, after in moves if after != before} == {8}
    assert sum(after == 8 for _, after in moves) == pytest.approx(4000, rel=0.1)


def test_a_changed_weight_leaves_other_subtrees_alone(spark):
    tree, heavier = sharding.even_tree(3, 2, 2), sharding.even_tree(3, 2, 2)
    heavier["region-1"]["rack-1-0"][5] = 2.0
    moved = [(a, b) for a, b in _shards(spark.range(20_000), tree, heavier) if a != b]
    assert moved and all(b in (4, 5, 6, 7) for _, b in moved)
    assert all(b in (4, 5) for a, b in moved if a in (6, 7)) and all(b == 5 for a, b in moved if a == 4)


def test_slots_have_no_gaps_with_repeated_null_and_no_keys(spark):
    keys = spark.range(0, 900, 1, 7).select(F.when(F.col("id") % 3 > 0, F.col("id") % 50).alias("doc_id"), F.lit("x").alias("slot"))
    rows = sharding.with_slots(keys.withColumn("shard", sharding.shard_of(keys["doc_id"], sharding.even_tree(1, 1, 3))))
    by_shard = {}
    for r in rows.collect():
        by_shard.setdefault(r["shard"], []).append((r["slot"], r["doc_id"]))
    for places in by_shard.values():
        places.sort()
        assert [slot for slot, _ in places] == list(range(len(places)))
        ids = [-1 if key is None else key for _, key in places]
        assert ids == sorted(ids)
    assert sum(map(len, by_shard.values())) == 900
    assert sharding.with_slots(keys.limit(0).withColumn("shard", F.lit(1))).count() == 0
    with pytest.raises(ValueError):
        sharding.shard_of(F.lit(1), {"a": {"b": {0: 0.0}}})


def test_every_document_has_a_shard_and_its_plan_stays_in_spark(spark, data_root):
    found = jobs.document_shards(spark, f"{data_root}/sf0.001")
    assert "Python" not in found._jdf.queryExecution().executedPlan().toString()
    rows = found.collect()
    assert len(rows) == 200 and all(r["grown_shard"] in (r["shard"], 24) and 0 <= r["shard"] < 24 for r in rows)
