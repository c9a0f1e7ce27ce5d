"""Strongly connected groups of a directed graph: vertices that all lead to each other.

For every vertex two labels are found: the first vertex (in a fixed order) that leads to
it, and the first that it leads to.  If both are the same vertex, it is in that vertex's
group.  Vertices of one group always share both labels, so edges between different
labels are dropped, as are settled vertices, and the rest is labelled again.  The order
prefers vertices with many edges both ways, which lie in the large groups, and at first
only the busiest hand out labels: so the large groups settle at once, and most of their
vertices get one label instead of ever better ones.

Labels travel one edge a round, so long chains are taken out before: vertices with one
edge in and one out look ahead and back twice as far every round, until they see the
ends of their chain, which one edge then joins.  A chain is in a group if its ends are in
the same one; a ring of such vertices is a group by itself.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.sources.scratch import Scratch


#: The two ways that labels travel: the label's name, the end of an edge that hands it on, and the end that gets it.
WAYS = (("ahead", "src", "dst"), ("behind", "dst", "src"))


def first_labels(edges: DataFrame, start: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """``(id, place, ahead, behind)``: the least labels of all vertices that lead to each vertex, and that it leads to.

    A vertex leads to itself.  ``edges`` has ``src`` and ``dst``; ``start`` has each
    vertex's ``place`` and own ``label``, null if it only hands on those of others.  Only
    labels that changed are handed on: when they are few, they are broadcast and no edge
    is shuffled.
    """
    labels, step = start.select("id", "place", F.col("label").alias("ahead"), F.col("label").alias("behind")), 0
    fresh = scratch.save(labels.where("ahead is not null").drop("place"), f"{name}-fresh-0")
    while not fresh.isEmpty():
        step += 1
        rows = labels.select("id", "place", "ahead", "behind", F.col("ahead").alias("old_ahead"), F.col("behind").alias("old_behind"))
        for way, giver, taker in WAYS:
            known = fresh.where(F.col(way).isNotNull()).select(F.col("id").alias(giver), way)
            rows = rows.unionByName(edges.join(known, giver).select(F.col(taker).alias("id"), way), allowMissingColumns=True)
        labels = scratch.save(rows.groupBy("id").agg(*(F.min(c).alias(c) for c in rows.columns[1:])), f"{name}-{step}")
        changed = [F.when(~F.col(way).eqNullSafe(F.col(f"old_{way}")), F.col(way)).alias(way) for way, *_ in WAYS]
        fresh = scratch.save(labels.select("id", *changed).where("ahead is not null or behind is not null"), f"{name}-fresh-{step}")
        scratch.drop(f"{name}-fresh-{step - 1}", *([f"{name}-{step - 1}"] if step > 1 else []))
    return labels


def neighbours(edges: DataFrame) -> DataFrame:
    """Per vertex its number of edges in and out (``n``, ``m``) and the least vertex before and after it."""
    nothing = F.lit(None)
    ends = F.array(F.struct(F.col("dst").alias("id"), F.col("src").alias("back"), nothing.alias("ahead")),
                   F.struct(F.col("src").alias("id"), nothing.alias("back"), F.col("dst").alias("ahead")))
    return edges.select(F.inline(ends)).groupBy("id").agg(
        F.count("back").alias("n"), F.count("ahead").alias("m"), F.min("back").alias("back"), F.min("ahead").alias("ahead"))


def chain_links(around: DataFrame, scratch: Scratch) -> DataFrame:
    """Vertices with one edge in and one out: ``id``, the chain's ends ``back`` and ``ahead``, ``least`` and ``ring``.

    ``around`` comes from ``neighbours``.  In a ring, which has no ends, ``least`` is its smallest id.
    """
    links = scratch.save(around.where("n = 1 and m = 1").select("id", "back", "ahead", F.col("id").alias("least")), "links-0")
    state = F.struct(F.count("*").alias("n"), F.bit_xor(F.xxhash64("id", "back", "ahead")).alias("hash"))
    seen, step, now = None, 0, links.select(state.alias("s")).first()["s"]
    while now != seen and step <= math.log2(max(now["n"], 1)) + 1:
        seen, step = now, step + 1
        further = links.select(F.col("id").alias("ahead"), F.col("ahead").alias("further"), F.col("least").alias("seen"))
        earlier = links.select(F.col("id").alias("back"), F.col("back").alias("earlier"))
        links = scratch.save(links.join(further, "ahead", "left").join(earlier, "back", "left").select(
            "id", F.coalesce("earlier", "back").alias("back"), F.coalesce("further", "ahead").alias("ahead"),
            F.least("least", "seen").alias("least")), f"links-{step}")
        scratch.drop(f"links-{step - 1}")
        now = links.select(state.alias("s")).first()["s"]
    inside = links.select(F.col("id").alias("ahead"), F.lit(True).alias("ring"))
    return scratch.save(links.join(inside, "ahead", "left").withColumn("ring", F.coalesce("ring", F.lit(False))), "chains")


def circulation_groups(edges: DataFrame) -> DataFrame:
    """``id``, ``group_id`` (the smallest id in its group) and ``group_size`` for every vertex of ``edges``.

    ``edges`` has ``src`` and ``dst``; repeated edges and loops change nothing, and rows
    with a null end only add the other end as a vertex.
    """
    scratch = Scratch(edges.sparkSession, "circulation")
    ends = edges.select(F.explode(F.array("src", "dst")).alias("id")).where("id is not null").distinct()
    once = scratch.save(edges.where("src != dst").select("src", "dst").distinct(), "edges")
    around = scratch.save(neighbours(once), "around")
    links = chain_links(around, scratch)
    joined = links.where("not ring and back != ahead").select(F.col("back").alias("src"), F.col("ahead").alias("dst"))
    kept = once.join(links.select(F.col("id").alias("src")), "src", "left_anti").join(
        links.select(F.col("id").alias("dst")), "dst", "left_anti").select("src", "dst")
    left = scratch.save(kept.union(joined.distinct()), "edges-0")
    # Row numbers in sorted order: as plain numbers, labels are compared and shuffled at little cost.
    busy = around.join(links.select("id"), "id", "left_anti").select("id", F.least("n", "m").alias("busy"))
    places = scratch.save(busy.orderBy(F.desc("busy"), "id").withColumn("place", F.monotonically_increasing_id()), "places")
    most = places.agg(F.max("busy")).first()[0]
    start = places.select("id", "place", F.when(F.col("busy") * 2 >= most, F.col("place")).alias("label"))
    settled, step = [links.where("ring").select("id", F.col("least").alias("root"))], 0
    while not left.isEmpty():
        step += 1
        both = first_labels(left, start, scratch, f"walk-{step}")
        roots = both.where("place = ahead and place = behind").select(F.col("id").alias("root"), "ahead")
        settled.append(both.where("ahead = behind").join(roots, "ahead").select("id", "root"))
        open_ = scratch.save(both.where("not coalesce(ahead = behind, false)").select(
            "id", "place", F.struct("ahead", "behind").alias("labels")), f"open-{step}")
        found = open_.select("id", "labels")
        left = scratch.save(left.join(found.toDF("src", "a"), "src").join(found.toDF("dst", "b"), "dst").where(
            "a <=> b").select("src", "dst"), f"edges-{step}")
        start = open_.select("id", "place", F.col("place").alias("label"))
    members = settled[0]
    for more in settled[1:]:
        members = members.union(more)
    members = scratch.save(members, "settled")
    ends_of = links.where("not ring").join(members.toDF("back", "a"), "back", "left").join(members.toDF("ahead", "b"), "ahead", "left")
    between = ends_of.select("id", F.coalesce("a", "back").alias("root"), F.coalesce("b", "ahead").alias("other")).where("root = other")
    # The end that a chain leaves and returns to may be in no other group.
    single = between.select("root").distinct().join(members.select(F.col("id").alias("root")), "root", "left_anti")
    members = scratch.save(members.union(between.select("id", "root")).union(single.select(F.col("root").alias("id"), "root")), "members")
    groups = scratch.save(members.groupBy("root").agg(F.min("id").alias("group_id"), F.count("*").alias("group_size")), "groups")
    found = members.join(groups, "root").select(F.col("id").alias("member"), "group_id", "group_size")
    return ends.join(found, ends["id"] == found["member"], "left").select(
        "id", F.coalesce("group_id", "id").alias("group_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"))
