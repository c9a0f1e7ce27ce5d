"""Connected components of large graphs by alternating star operations.

The large-star step links every larger neighbour of a node to the smallest node
around it; the small-star step does so for the node and its smaller neighbours.
Both keep the components and shorten the paths, until each component is a star
around its smallest node.  A node's neighbours are never gathered: their minimum
is an aggregate, and the edges find it by a join of two written tables, which
splits when one node has very many edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.sources.scratch import Scratch


def _star(edges: DataFrame, scratch: Scratch, name: str, large: bool) -> DataFrame:
    """One step over edges ``(u, v)`` with ``v < u``."""
    if large:
        around = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = around.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("least"))
        moved = edges.select(F.col("v").alias("u"), F.col("u").alias("v"))
    else:
        least = edges.groupBy("u").agg(F.min("v").alias("least"))
        moved = edges
    least = scratch.save(least, f"{name}-least")
    linked = moved.join(least, "u").select(F.col("v").alias("u"), F.col("least").alias("v"))
    if not large:
        linked = linked.union(least.select("u", F.col("least").alias("v")))
    return linked.where("u != v").distinct()


def components(edges: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """``(node, component)`` for every node of ``edges`` (columns ``u`` and ``v``).

    ``component`` is the smallest node reachable.  Loops and edges with a null end
    say nothing and are left out; repeated edges count once.  The result lies in
    ``scratch`` as table ``name``.
    """
    once = edges.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    current, at, seen, step = scratch.save(once, f"{name}-0"), f"{name}-0", None, 0
    state = F.struct(F.count("*"), F.bit_xor(F.xxhash64("u", "v")))
    while (now := current.select(state).first()[0]) != seen:
        seen, step = now, step + 1
        large = scratch.save(_star(current, scratch, f"{name}-{step}a", True), f"{name}-{step}a")
        small = scratch.save(_star(large, scratch, f"{name}-{step}b", False), f"{name}-{step}b")
        scratch.drop(at, f"{name}-{step}a", f"{name}-{step}a-least", f"{name}-{step}b-least")
        current, at = small, f"{name}-{step}b"
    labels = current.select(F.col("u").alias("node"), F.col("v").alias("component"))
    roots = current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    result = scratch.save(labels.union(roots), name)
    scratch.drop(at)
    return result
