"""Triangles and recommendations: what the neighbours of a vertex know of each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.sources.scratch import Scratch


def triangle_counts(edges: DataFrame) -> DataFrame:
    """Per vertex of ``edges``: ``neighbour_count``, ``triangle_count`` and ``clustering``.

    Direction, repeated edges and loops don't matter.  Each connection points from the end
    with fewer neighbours to the one with more, so even a hub points to few others, at
    most the square root of twice the connections.  A triangle is found once, at the
    connection whose two ends both point to its third corner.
    """
    scratch = Scratch(edges.sparkSession, "triangles")
    vertices = edges.select(F.explode(F.array("src", "dst")).alias("id")).where("id is not null").distinct()
    pairs = scratch.save(edges.where("src != dst").select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct(), "pairs")
    degrees = scratch.save(pairs.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count("*").alias("n")), "degrees")
    ranked = pairs.join(degrees.toDF("a", "n_a"), "a").join(degrees.toDF("b", "n_b"), "b")
    up = F.struct("n_a", "a") < F.struct("n_b", "b")
    pointing = scratch.save(ranked.select(
        F.when(up, F.col("a")).otherwise(F.col("b")).alias("low"), F.when(up, F.col("b")).otherwise(F.col("a")).alias("high")), "pointing")
    above = scratch.save(pointing.groupBy("low").agg(F.collect_list("high").alias("above")), "above")
    third = F.array_intersect("above", "beyond").alias("third")
    found = pointing.join(above, "low").join(above.toDF("high", "beyond"), "high").select("low", "high", third).where(F.size("third") > 0)
    corners = F.array(F.struct(F.col("low").alias("id"), F.size("third").alias("n")), F.struct(F.col("high").alias("id"), F.size("third").alias("n")))
    each = F.concat(corners, F.transform("third", lambda v: F.struct(v.alias("id"), F.lit(1).alias("n"))))
    triangles = found.select(F.inline(each)).groupBy("id").agg(F.sum("n").alias("triangles"))
    n, count = F.coalesce("n", F.lit(0)).cast("long"), F.coalesce("triangles", F.lit(0)).cast("long")
    return vertices.join(degrees, "id", "left").join(triangles, "id", "left").select(
        "id", n.alias("neighbour_count"), count.alias("triangle_count"),
        F.when(n >= 2, count / (n * (n - 1) / 2)).alias("clustering"))


def recommendations(edges: DataFrame, k: int = 10) -> DataFrame:
    """Per user the ``k`` users most often followed by those the user follows: ``id``, ``position``, ``suggested_id``, ``common_count``.

    Users already followed and the user are no suggestions; equal counts go to the smaller id.
    Two-step paths are counted where they arise before they are shuffled; a user with very
    many followers is split by the join of two stored tables.
    """
    scratch = Scratch(edges.sparkSession, "recommendations")
    follows = scratch.save(edges.where("src != dst").select("src", "dst").distinct(), "follows")
    first, second = follows.toDF("id", "via"), follows.toDF("via", "suggested_id")
    counts = first.join(second, "via").where("id != suggested_id").groupBy("id", "suggested_id").agg(F.count("*").alias("common_count"))
    new = counts.join(follows.toDF("id", "suggested_id"), ["id", "suggested_id"], "left_anti")
    order = Window.partitionBy("id").orderBy(F.desc("common_count"), "suggested_id")
    return new.withColumn("position", F.row_number().over(order)).where(F.col("position") <= k).select(
        "id", "position", "suggested_id", "common_count")
