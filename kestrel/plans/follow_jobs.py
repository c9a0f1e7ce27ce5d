"""Follower-graph and link-graph jobs over a folder of tables.

``follows`` holds ``src`` follows ``dst`` rows; ``user_lines`` the raw
``id,username,name`` lines; ``link_lines`` a raw string-id edge list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import graph as G
from kestrel.operators.neighbours import recommendations, triangle_counts
from kestrel.sources.edgelists import parse_edge_lines, parse_user_lines, user_attributes
from kestrel.sources.tables import read_table


def follow_edges(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "follows").select("src", "dst")


def link_edges(spark: SparkSession, folder: str) -> DataFrame:
    edges, _ = parse_edge_lines(read_table(spark, folder, "link_lines"), id_type="string")
    return edges


def user_attribute_lists(spark: SparkSession, folder: str) -> DataFrame:
    """One ``(id, attrs)`` row per user line whose first field is an integer."""
    users, _ = parse_user_lines(read_table(spark, folder, "user_lines"))
    return users.select("id", "attrs")


def _attributes(spark: SparkSession, folder: str) -> DataFrame:
    users, _ = parse_user_lines(read_table(spark, folder, "user_lines"))
    return user_attributes(users)


def follow_graph(spark: SparkSession, folder: str) -> G.Graph:
    """Follower graph whose vertices carry ``attrs`` (empty list for users without a line)."""
    edges = follow_edges(spark, folder)
    g = G.Graph(G.vertex_ids(edges), edges)
    empty = F.array().cast("array<string>")
    return G.outer_join_vertices(g, _attributes(spark, folder), {"attrs": empty})


def follow_graph_with_attributes(spark: SparkSession, folder: str) -> DataFrame:
    return follow_graph(spark, folder).vertices.select("id", "attrs")


def named_users_graph(spark: SparkSession, folder: str) -> G.Graph:
    """Subgraph of users whose line gives exactly a username and a name."""
    edges = follow_edges(spark, folder)
    named = _attributes(spark, folder).filter(F.size("attrs") == 2)
    g = G.Graph(G.vertex_ids(edges).join(named, "id"), edges)
    return G.subgraph(g, F.lit(True))


def named_user_subgraph(spark: SparkSession, folder: str) -> DataFrame:
    return named_users_graph(spark, folder).edges.select("src", "dst")


def follow_vertex_ids(spark: SparkSession, folder: str) -> DataFrame:
    return G.vertex_ids(follow_edges(spark, folder))


def follow_dangling_users(spark: SparkSession, folder: str) -> DataFrame:
    return G.dangling_vertices(follow_edges(spark, folder))


def follow_transition_weights(spark: SparkSession, folder: str) -> DataFrame:
    return G.transition_weights(follow_edges(spark, folder)).select("src", "dst", "weight")


def follow_incoming_weight(spark: SparkSession, folder: str) -> DataFrame:
    """One neighbourhood step: the sum of transition weights over in-edges."""
    weighted = G.transition_weights(follow_edges(spark, folder))
    return G.aggregate_neighbors(weighted, F.col("weight"), "in_weight")


def link_edges_parsed(spark: SparkSession, folder: str) -> DataFrame:
    """String-id edges of the link list (short lines quarantined)."""
    return link_edges(spark, folder)


def link_adjacency_lists(spark: SparkSession, folder: str) -> DataFrame:
    return G.adjacency_lists(link_edges(spark, folder))


def follow_reciprocal_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Mutual follows: one ``(user_a, user_b)`` row per pair, ``user_a < user_b``,
    where each follows the other.  Self follows are not pairs.

    Edges are deduplicated first, then joined with their reversal on the
    (src, dst) pair, a key no hub can skew.
    """
    e = follow_edges(spark, folder).filter(F.col("src") != F.col("dst")).distinct()
    back = e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    both = e.join(back, ["src", "dst"], "left_semi").filter(F.col("src") < F.col("dst"))
    return both.select(F.col("src").alias("user_a"), F.col("dst").alias("user_b"))


def follow_triangle_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per user the triangles of users who are all connected, and how tightly the user's neighbours are knit."""
    return triangle_counts(follow_edges(spark, folder))


def follow_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Whom to follow: per user the ten users most often followed by those the user follows."""
    return recommendations(follow_edges(spark, folder))
