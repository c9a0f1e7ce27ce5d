"""PageRank in three recurrences, as a loop of Spark joins and aggregates.

The three variants give different numbers on purpose:

- ``pagerank_steps`` (fixed steps): start ``(1-d)/N``; each round only the
  vertices that received rank in the previous round pass it on; a receiver
  gets ``(1-d)/N + d * sum``; stop after ``steps`` rounds or when nobody
  receives.
- ``pagerank_until`` (threshold): start ``r = c = 1-d``; active vertices whose
  last change ``c`` exceeds ``tol`` pass ``c / out`` on; a receiver sets
  ``c = d * sum`` and ``r += c``; stop when nothing is passed on.  Ranks are
  not normalised.
- ``pagerank_redistributed``: start ``1/N``; every vertex sends every round
  and the rank of dangling vertices is spread evenly (``D / N``); a vertex
  with positive input gets ``(1-d)/N + d * input``.

Execution plan.  Parallel edges are first collapsed to one weighted edge
``(src, dst, w = multiplicity / out(src))`` and written once as a table
bucketed on ``src``.  Every round's rank table is written bucketed on ``id``
with the same bucket count.  The loop runs in a session of its own whose shuffle
partitions equal that count, so neither the join of edges with sender ranks nor
the join of ranks with incoming sums exchanges the big sides, whatever the
caller's settings are.

A source with more distinct targets than an average partition holds ("hot",
e.g. a clearing account) would make one task hold a huge share of the
edges.  Hot sources are split off: their edges stay spread by (src, dst)
hash and are joined with a broadcast of just the hot senders' ranks.  There
are fewer hot sources than partitions, so that broadcast has a proven size
bound.  Incoming sums aggregate map-side before the shuffle on ``dst``.

The round tables live in the session's shared checkpoint folder
(``spark.checkpoint.dir``): the lineage and the plan stay one round long, and
a lost executor recomputes at most one round.  A round's table is deleted when
the next one is written; only the result stays.  Each round's one-row summary
(receivers, dangling rank) is observed while its table is written.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.operators.graph import vertex_ids
from kestrel.session import shuffle_partitions
from kestrel.sources.scratch import Scratch

DAMPING = 0.85
STEPS = 30
TOLERANCE = 0.001


#: Settings of the loop's session.  All layouts are fixed beforehand, so nothing is left to re-plan.
LOOP_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false",
}


@dataclass
class WeightedGraph:
    """Materialised inputs of the rank loop; they can serve several runs."""

    spark: SparkSession
    scratch: Scratch
    partitions: int
    vertex_count: int
    edge_count: int
    normal: DataFrame
    hot: DataFrame | None
    hot_ids: list
    ranks_seed: DataFrame
    rounds_saved: int = 0

    def release(self) -> None:
        """Delete the inputs.  Results stay; further runs need a new graph."""
        self.scratch.drop("edges", "vertices", *(["hot_edges"] if self.hot_ids else []))


def prepare(edges: DataFrame, partitions: int | None = None, hot_threshold: int | None = None,
            vertices: DataFrame | None = None, rows_per_partition: int = 2_000_000) -> WeightedGraph:
    """Collapse, weight, split and materialise the edges; seed the vertex table.

    Vertices are the edge endpoints plus the ``id`` column of ``vertices``
    (isolated vertices keep their starting rank).  ``partitions`` is the
    bucket count of the loop's tables; by default one per core, more when
    the weighted edges exceed ``rows_per_partition`` per bucket, and never
    more than the session's shuffle partitions.  ``hot_threshold``: a source with more distinct
    targets than this is hot; by default the weighted edges per partition.
    """
    spark = edges.sparkSession
    loop = spark.newSession()
    loop.catalog.setCurrentDatabase(spark.catalog.currentDatabase())
    scratch = Scratch(loop, "ranks")
    pairs = scratch.save(edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("mult")), "pairs")
    pair_count, edge_count = pairs.agg(F.count(F.lit(1)), F.sum("mult")).first()
    wanted = max(spark.sparkContext.defaultParallelism, -(-pair_count // rows_per_partition))
    p = partitions or max(1, min(shuffle_partitions(spark), wanted))
    for name, value in {**LOOP_CONF, "spark.sql.shuffle.partitions": str(p)}.items():
        loop.conf.set(name, value)

    out = pairs.groupBy("src").agg(F.sum("mult").alias("out"), F.count(F.lit(1)).alias("targets"))
    out = scratch.save_bucketed(out, "out_degrees", "src", p)
    threshold = hot_threshold if hot_threshold is not None else max(pair_count // p, 1)
    # Fewer than p sources can each have more than pairs / p targets, so the
    # hot list is bounded by the partition count.
    hot_ids = [r["src"] for r in out.filter(F.col("targets") > F.lit(threshold)).select("src").collect()]
    is_hot = F.col("src").isin(hot_ids) if hot_ids else F.lit(False)

    weight = (F.col("mult") / F.col("out")).alias("w")
    degrees = out.select("src", "out")
    # Ordinary sources join their degree by key; hot sources (bounded by the
    # partition count) take a broadcast, so no task holds a hot source's edges.
    normal = pairs.filter(~is_hot).join(degrees.filter(~is_hot), "src").select("src", "dst", weight)
    normal, hot = scratch.save_bucketed(normal, "edges", "src", p), None
    if hot_ids:
        hot = pairs.filter(is_hot).join(F.broadcast(degrees.filter(is_hot)), "src").select("src", "dst", weight)
        hot = scratch.save(hot, "hot_edges")

    ids = vertex_ids(pairs)
    if vertices is not None:
        ids = ids.union(vertices.select("id")).distinct()
    senders = out.select(F.col("src").alias("id"), F.lit(False).alias("dangling"))
    seed = ids.join(senders, "id", "left").select("id", F.coalesce("dangling", F.lit(True)).alias("dangling"))
    seed = scratch.save_bucketed(seed, "vertices", "id", p)
    scratch.drop("pairs", "out_degrees")
    return WeightedGraph(spark, scratch, p, seed.count(), int(edge_count or 0), normal, hot, hot_ids, seed)


def _incoming(g: WeightedGraph, senders: DataFrame) -> DataFrame:
    """``(id, m)``: sum of ``value * w`` over each vertex's in-edges from ``senders(src, value)``."""
    parts = [g.normal.join(senders, "src").select("dst", (F.col("value") * F.col("w")).alias("c"))]
    if g.hot_ids:
        hot_senders = F.broadcast(senders.filter(F.col("src").isin(g.hot_ids)))
        parts.append(g.hot.join(hot_senders, "src").select("dst", (F.col("value") * F.col("w")).alias("c")))
    msgs = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return msgs.groupBy(F.col("dst").alias("id")).agg(F.sum("c").alias("m"))


def _loop(g: WeightedGraph, state: DataFrame, step, rounds: int | None, release: bool, on_round=None) -> DataFrame:
    """Run ``step(state) -> (new_state, summary aggregates)`` for ``rounds`` rounds.

    Every round saves the new state as a bucketed table; the one-row summary
    is observed while that write runs (no second pass).  The loop ends early
    when the summary's ``received`` is 0.  ``release``: delete the graph as well.
    """
    done, last = 0, None
    while rounds is None or done < rounds:
        new_state, summary = step(state)
        seen, name = Observation(), f"round{g.rounds_saved}"
        state = g.scratch.save_bucketed(new_state.observe(seen, *summary), name, "id", g.partitions)
        if last:
            g.scratch.drop(last)
        last = name
        g.rounds_saved += 1
        done += 1
        info = seen.get
        if on_round is not None:
            on_round(info)
        if info["received"] == 0:
            break
    if last is None:
        last = f"start{g.rounds_saved}"
        g.rounds_saved += 1
        g.scratch.save(state, last)
    if release:
        g.release()
    return g.spark.read.schema(state.schema).parquet(f"{g.scratch.path}/{last}").select("id", "rank")


def pagerank_steps(edges: DataFrame, steps: int = STEPS, damping: float = DAMPING,
                   graph: WeightedGraph | None = None) -> DataFrame:
    """Fixed-step ranks ``(id, rank)``; only last round's receivers send."""
    _check_damping(damping)
    g = graph or prepare(edges)
    base = (1.0 - damping) / g.vertex_count if g.vertex_count else 0.0
    state = g.ranks_seed.select("id", F.lit(base).alias("rank"), F.lit(True).alias("active"))

    def step(s):
        senders = s.filter("active").select(F.col("id").alias("src"), F.col("rank").alias("value"))
        joined = s.join(_incoming(g, senders), "id", "left")
        got = F.col("m").isNotNull()
        new = joined.select(
            "id",
            F.when(got, F.lit(base) + F.lit(damping) * F.col("m")).otherwise(F.col("rank")).alias("rank"),
            got.alias("active"),
        )
        return new, [F.count_if("active").alias("received")]

    return _loop(g, state, step, steps, release=graph is None)


def pagerank_until(edges: DataFrame, tol: float = TOLERANCE, damping: float = DAMPING,
                   graph: WeightedGraph | None = None, max_rounds: int | None = None) -> DataFrame:
    """Threshold ranks ``(id, rank)``: changes above ``tol`` are passed on until none is."""
    _check_damping(damping)
    if not tol > 0:
        raise ValueError("tol must be positive")
    g = graph or prepare(edges)
    start = 1.0 - damping
    state = g.ranks_seed.select(
        "id", F.lit(start).alias("rank"), F.lit(start).alias("change"), F.lit(True).alias("active")
    )

    def step(s):
        senders = s.filter(F.col("active") & (F.col("change") > F.lit(tol))).select(
            F.col("id").alias("src"), F.col("change").alias("value")
        )
        joined = s.join(_incoming(g, senders), "id", "left")
        got = F.col("m").isNotNull()
        change = F.lit(damping) * F.col("m")
        new = joined.select(
            "id",
            F.when(got, F.col("rank") + change).otherwise(F.col("rank")).alias("rank"),
            F.when(got, change).otherwise(F.col("change")).alias("change"),
            got.alias("active"),
        )
        return new, [F.count_if("active").alias("received")]

    return _loop(g, state, step, max_rounds, release=graph is None)


def pagerank_redistributed(edges: DataFrame, steps: int = STEPS, damping: float = DAMPING,
                           graph: WeightedGraph | None = None) -> DataFrame:
    """Ranks ``(id, rank)`` with dangling rank spread over all vertices each update."""
    _check_damping(damping)
    g = graph or prepare(edges)
    n = max(g.vertex_count, 1)
    state = g.ranks_seed.select("id", "dangling", F.lit(1.0 / n).alias("rank"))
    # Total dangling rank of the current state, a scalar carried between rounds.
    spread = [state.agg(F.sum(F.when(F.col("dangling"), F.col("rank")))).first()[0] or 0.0]

    def step(s):
        senders = s.select(F.col("id").alias("src"), F.col("rank").alias("value"))
        joined = s.join(_incoming(g, senders), "id", "left")
        m = F.coalesce(F.col("m"), F.lit(0.0)) + F.lit(spread[0] / n)
        new = joined.select(
            "id", "dangling",
            F.when(m > 0, F.lit((1.0 - damping) / n) + F.lit(damping) * m).otherwise(F.col("rank")).alias("rank"),
        )
        return new, [
            F.count(F.lit(1)).alias("received"),
            F.sum(F.when(F.col("dangling"), F.col("rank"))).alias("dangling_rank"),
        ]

    def carry(info):
        spread[0] = info["dangling_rank"] or 0.0

    return _loop(g, state, step, steps, release=graph is None, on_round=carry)


def _check_damping(d: float) -> None:
    if not 0.0 < d < 1.0:
        raise ValueError("damping must be between 0 and 1")


def total_rank(ranks: DataFrame) -> DataFrame:
    """One row: the sum of all ranks."""
    return ranks.agg(F.sum("rank").alias("total_rank"))


def sort_by_rank(ranks: DataFrame) -> DataFrame:
    """All ranks from highest to lowest (ties by id) with a 1-based ``position``.

    ``row_number`` over a global order would pull every row into one task;
    the position is instead computed from the range-partitioned sort: a row's
    index inside its partition plus the rows of all earlier partitions.
    """
    ordered = ranks.select("id", "rank").orderBy(F.desc("rank"), F.asc("id"))
    return with_position(ordered)


def with_position(ordered: DataFrame, name: str = "position") -> DataFrame:
    """Add a 1-based position to a globally sorted DataFrame without a single-task window.

    Rows keep their sort (range partitions in order, rows in order inside a
    partition): the position is the row's index in its partition plus the
    number of rows in earlier partitions.  The sorted rows are persisted so
    that both passes see the same partitions; only the per-partition counts
    (one row per partition) are ordered as a whole.
    """
    tagged = ordered.select("*", F.spark_partition_id().alias("_part"),
                            F.monotonically_increasing_id().alias("_mid"))
    tagged = tagged.persist(StorageLevel.MEMORY_AND_DISK)
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    out = tagged.join(F.broadcast(offsets), "_part").select(
        (F.col("_off") + F.col("_mid") - F.col("_first") + 1).alias(name),
        *[c for c in ordered.columns],
    )
    return out


def top_ranked(ranks: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest ranks, ties by smaller id (a bounded top-k, no full sort)."""
    return ranks.orderBy(F.desc("rank"), F.asc("id")).limit(k)


def rank_lines(ranks: DataFrame) -> DataFrame:
    """``id<TAB>rank`` text lines, unsorted."""
    return ranks.select(F.concat_ws("\t", F.col("id").cast("string"), F.col("rank").cast("string")).alias("line"))


def write_ranks(ranks: DataFrame, path: str) -> None:
    """Write ``id<TAB>rank`` lines as text parts."""
    rank_lines(ranks).write.mode("overwrite").text(path)
