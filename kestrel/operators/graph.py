"""Property graphs as two DataFrames, and the structural operators on them.

A ``Graph`` holds ``vertices`` (column ``id`` plus attributes) and ``edges``
(columns ``src``, ``dst`` plus attributes).  Edges are directed and keep
parallel edges and self loops.  Every operator is a join, filter or
aggregate, so Spark picks the physical strategy: adaptive execution turns a
small side into a broadcast from its measured size and splits a skewed
partition of a sort-merge join (a clearing account that sends a tenth of all
transfers, say) if both sides are plain tables; a side that aggregates on the
join key should be stored first.  Degree and neighbour sums aggregate map-side first, so a
hub vertex is combined before the shuffle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.sources.scratch import Scratch


@dataclass(frozen=True)
class Graph:
    vertices: DataFrame
    edges: DataFrame


def vertex_ids(edges: DataFrame) -> DataFrame:
    """Distinct ids found at either end of an edge: column ``id``."""
    return edges.select(F.col("src").alias("id")).union(edges.select(F.col("dst").alias("id"))).distinct()


def resolve_vertices(table: DataFrame, key: str = "id", attrs: list[str] | None = None) -> DataFrame:
    """One attribute row per id: the row whose attributes are smallest.

    Attributes compare field by field in the given order, text by code
    point, null before any value; exact repeats collapse.  ``min`` over a
    struct is a hash aggregate, combined map-side.
    """
    attrs = attrs or [c for c in table.columns if c != key]
    best = F.min(F.struct(*[F.col(c) for c in attrs])).alias("_a")
    return table.groupBy(key).agg(best).select(key, *[F.col("_a").getField(c).alias(c) for c in attrs])


def conflicting_ids(table: DataFrame, key: str = "id", attrs: list[str] | None = None) -> DataFrame:
    """Ids that have more than one distinct attribute row, with that count."""
    attrs = attrs or [c for c in table.columns if c != key]
    distinct_rows = table.select(key, *attrs).distinct()
    return distinct_rows.groupBy(key).agg(F.count(F.lit(1)).alias("versions")).filter(F.col("versions") > 1)


def build_graph(vertices: DataFrame, edges: DataFrame) -> Graph:
    """Graph of ``vertices`` and ``edges``: keeps isolated vertices and adds
    edge endpoints missing from ``vertices`` with null attributes."""
    all_ids = vertices.select("id").union(vertex_ids(edges)).distinct()
    return Graph(all_ids.join(vertices, "id", "left"), edges)


def outer_join_vertices(g: Graph, table: DataFrame, defaults: dict[str, Column] | None = None) -> Graph:
    """Attach ``table`` (keyed by ``id``) to the vertices; a miss gets ``defaults``."""
    joined = g.vertices.join(table, "id", "left")
    for name, value in (defaults or {}).items():
        joined = joined.withColumn(name, F.coalesce(F.col(name), value))
    return Graph(joined, g.edges)


def subgraph(g: Graph, vertex_cond: Column) -> Graph:
    """Vertices matching ``vertex_cond`` and the edges whose two ends both match."""
    kept = g.vertices.filter(vertex_cond)
    ids = kept.select("id")
    edges = (
        g.edges.join(ids.withColumnRenamed("id", "src"), "src", "left_semi")
        .join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi")
        .select(*g.edges.columns)
    )
    return Graph(kept, edges)


def triplets(g: Graph, attrs: list[str] | None = None) -> DataFrame:
    """One row per edge with ``src_<a>`` and ``dst_<a>`` endpoint attributes.

    Endpoints without a vertex row get nulls; every edge is kept.
    """
    attrs = attrs or [c for c in g.vertices.columns if c != "id"]
    src = g.vertices.select(F.col("id").alias("src"), *[F.col(a).alias(f"src_{a}") for a in attrs])
    dst = g.vertices.select(F.col("id").alias("dst"), *[F.col(a).alias(f"dst_{a}") for a in attrs])
    out = g.edges.join(src, "src", "left").join(dst, "dst", "left")
    return out.select(
        *g.edges.columns, *[f"src_{a}" for a in attrs], *[f"dst_{a}" for a in attrs]
    )


def filter_vertices(g: Graph, cond: Column) -> DataFrame:
    """Vertices matching ``cond`` (for example ``bank_code = '101'``)."""
    return g.vertices.filter(cond)


def filter_edges(g: Graph, cond: Column) -> DataFrame:
    """Edges matching ``cond`` (for example ``src > dst`` or ``amount >= 200``)."""
    return g.edges.filter(cond)


def map_vertices(g: Graph, **cols: Column) -> Graph:
    """Replace or add vertex attributes; ids and edges do not change."""
    return Graph(g.vertices.withColumns(cols), g.edges)


def map_triplets(g: Graph, **cols: Column) -> Graph:
    """Compute edge attributes from endpoint attributes (``src_*``/``dst_*``)."""
    t = triplets(g)
    return Graph(g.vertices, t.withColumns(cols).select(*g.edges.columns, *cols.keys()))


def in_degrees(edges: DataFrame) -> DataFrame:
    """``(id, in_degree)`` for every vertex with at least one in-edge."""
    return edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("in_degree"))


def out_degrees(edges: DataFrame) -> DataFrame:
    """``(id, out_degree)`` for every vertex with at least one out-edge."""
    return edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("out_degree"))


def dangling_vertices(edges: DataFrame) -> DataFrame:
    """Ids at either end of an edge that never appear as ``src``."""
    senders = edges.select(F.col("src").alias("id")).distinct()
    return vertex_ids(edges).join(senders, "id", "left_anti")


def transition_weights(edges: DataFrame) -> DataFrame:
    """Each edge row weighted ``1 / out_degree(src)``; parallel edges count apart.

    The degrees are stored first, so that the join can split the edges of a
    source with very many of them.
    """
    deg = Scratch(edges.sparkSession, "degrees").save(out_degrees(edges).withColumnRenamed("id", "src"), "out")
    return edges.join(deg, "src").select(
        *edges.columns, (F.lit(1.0) / F.col("out_degree")).alias("weight")
    )


def aggregate_neighbors(edges: DataFrame, value: Column, name: str = "value") -> DataFrame:
    """Sum ``value`` (an expression over edge columns) over each vertex's in-edges.

    Vertices that receive nothing get no row.  The sum combines map-side, so a
    heavily followed vertex is no hot spot.
    """
    return edges.groupBy(F.col("dst").alias("id")).agg(F.sum(value).alias(name))


def adjacency_lists(edges: DataFrame) -> DataFrame:
    """``(src, targets)``: every destination of ``src``, repeats kept, sorted."""
    return edges.groupBy("src").agg(F.sort_array(F.collect_list("dst")).alias("targets"))


#: Edge layouts: which edges a strategy keeps in the same partition.
PARTITION_STRATEGIES = ("RandomVertexCut", "EdgePartition1D", "EdgePartition2D", "CanonicalRandomVertexCut")


def partition_edges(edges: DataFrame, strategy: str = "EdgePartition2D", n: int = 4) -> DataFrame:
    """Lay out an edge table in ``n`` partitions; rows do not change.

    - ``RandomVertexCut``: same (src, dst) together.
    - ``EdgePartition1D``: same src together.
    - ``EdgePartition2D``: same cell of a ``s x s`` grid of source and
      destination buckets together, ``s = ceil(sqrt(n))``; a vertex's edges
      then touch at most ``2s`` partitions, and a hub's out-edges spread over
      ``s`` of them instead of one.
    - ``CanonicalRandomVertexCut``: same unordered pair together.
    """
    if strategy == "RandomVertexCut":
        return edges.repartition(n, "src", "dst")
    if strategy == "EdgePartition1D":
        return edges.repartition(n, "src")
    if strategy == "EdgePartition2D":
        s = int(math.ceil(math.sqrt(n)))
        cell = F.pmod(F.xxhash64("src"), F.lit(s)) * s + F.pmod(F.xxhash64("dst"), F.lit(s))
        return edges.repartitionById(n, F.pmod(cell, F.lit(n)).cast("int"))
    if strategy == "CanonicalRandomVertexCut":
        return edges.repartition(n, F.least("src", "dst"), F.greatest("src", "dst"))
    raise ValueError(f"unknown strategy {strategy!r}; expected one of {PARTITION_STRATEGIES}")


def graph_size(g: Graph) -> DataFrame:
    """One row: ``vertex_count`` and ``edge_count``."""
    v = g.vertices.agg(F.count(F.lit(1)).alias("vertex_count"))
    e = g.edges.agg(F.count(F.lit(1)).alias("edge_count"))
    return v.crossJoin(e)
