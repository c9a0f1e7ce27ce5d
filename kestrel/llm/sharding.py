"""Spread rows over the shards of a cluster by a weighted hash tree.

The cluster is a tree of regions, racks and shards.  A row descends it by its key:
at each node every branch draws an exponential waiting time from a hash of the key
and the branch's name, divided by the branch's weight, and the shortest wins.  So a
branch gets rows in proportion to its weight, and its draws do not depend on its
neighbours.  When a weight changes, rows move only into or out of the branches on
the way to it; the other branches exchange nothing among each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.operators.ordering import PART, PLACE, in_order, with_index
from kestrel.sources.scratch import Scratch

#: Weight of each shard, by region, rack and shard number.
Tree = dict[str, dict[str, dict[int, float]]]

#: Hash values that a draw tells apart.
DRAWS = 1 << 52


def even_tree(regions: int, racks: int, shards: int) -> Tree:
    """Shards of equal weight, numbered from 0, in ``regions`` times ``racks`` racks of ``shards`` each."""
    return {
        f"region-{r}": {
            f"rack-{r}-{k}": {(r * racks + k) * shards + s: 1.0 for s in range(shards)} for k in range(racks)
        } for r in range(regions)
    }


def with_new_region(tree: Tree, weight: float = 1.0) -> Tree:
    """``tree`` and one more shard in a region of its own, so that rows move into that shard only."""
    number = 1 + max((s for racks in tree.values() for shards in racks.values() for s in shards), default=-1)
    return tree | {f"region-of-{number}": {f"rack-of-{number}": {number: weight}}}


def _branch(name: str, weight: float, rest: Column) -> Column:
    return F.struct(F.lit(name).alias("name"), F.lit(float(weight)).alias("weight"), rest.alias("rest"))


def _branches(tree: Tree) -> Column:
    """The tree as one constant; branches without weight are left out."""
    regions = []
    for region, racks in tree.items():
        racks = {rack: {s: w for s, w in shards.items() if w > 0} for rack, shards in racks.items()}
        weights = {rack: sum(shards.values()) for rack, shards in racks.items() if shards}
        below = [
            _branch(f"{region}/{rack}", weight, F.array(*(
                _branch(f"{region}/{rack}/{shard}", w, F.lit(shard)) for shard, w in racks[rack].items()
            ))) for rack, weight in weights.items()
        ]
        if below:
            regions.append(_branch(region, sum(weights.values()), F.array(*below)))
    if not regions:
        raise ValueError("no shard has any weight")
    return F.array(*regions)


def _winner(branches: Column, key: Column) -> Column:
    """What lies below the branch with the shortest draw."""

    def draw(branch: Column) -> Column:
        chance = (F.pmod(F.xxhash64(key, branch["name"]), F.lit(DRAWS)) + F.lit(0.5)) / F.lit(float(DRAWS))
        return F.struct((-F.ln(chance) / branch["weight"]).alias("wait"), branch.alias("branch"))

    return F.array_min(F.transform(branches, draw))["branch"]["rest"]


def shard_of(key: Column, tree: Tree) -> Column:
    """The shard of a key.  It depends on nothing but the key (its type included) and the tree.

    Null is a key like any other, so all rows without a key share a shard.
    """
    return _winner(_winner(_winner(_branches(tree), key), key), key)


def with_slots(rows: DataFrame, shard: str = "shard", key: str = "doc_id", into: str = "slot") -> DataFrame:
    """``rows`` with their place in their shard, without gaps from 0, in order of ``key``.

    Rows of equal key come in any order.  A shard is never gathered in one task: all
    rows are sorted together, and each sorted part continues the count of those
    before it.  A column named ``into`` is replaced.
    """
    rows = rows.drop(into)
    placed = in_order(rows, Scratch(rows.sparkSession, "shards"), "placed", shard, key)
    return with_index(placed, shard, into).drop(PART, PLACE)
