"""Rank jobs: the edge-file-to-rank-table entry point and the rank reports.

``rank_edge_file`` is the command-line style job: read an edge list, lay it
out, rank it with one of the three recurrences, report sizes and the total
rank, and optionally write ``id<TAB>rank`` lines.  The other functions are
the reports over the follower, transfer and link graphs of a table folder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.plans import pagerank as PR
from kestrel.plans.follow_jobs import follow_edges, link_edges, named_users_graph
from kestrel.sources.edgelists import read_edge_list
from kestrel.sources.ledger import resolve_accounts
from kestrel.sources.tables import read_table

METHODS = ("steps", "threshold", "redistributed")


@dataclass
class RankRun:
    """Result of ``rank_edge_file``: the rank table and what the job reports."""

    ranks: DataFrame
    vertex_count: int
    edge_count: int
    total_rank: float
    quarantined_lines: int


def rank_edges(edges: DataFrame, method: str = "steps", steps: int = PR.STEPS,
               threshold: float = PR.TOLERANCE, damping: float = PR.DAMPING,
               partitions: int | None = None) -> tuple[DataFrame, PR.WeightedGraph]:
    """Rank an edge table ``(src, dst)`` with the chosen recurrence; the graph is returned for its counts."""
    if method not in METHODS:
        raise ValueError(f"unknown method {method!r}; expected one of {METHODS}")
    g = PR.prepare(edges, partitions=partitions)
    if method == "steps":
        ranks = PR.pagerank_steps(edges, steps=steps, damping=damping, graph=g)
    elif method == "threshold":
        ranks = PR.pagerank_until(edges, tol=threshold, damping=damping, graph=g)
    else:
        ranks = PR.pagerank_redistributed(edges, steps=steps, damping=damping, graph=g)
    g.release()
    return ranks, g


def rank_edge_file(spark: SparkSession, path: str, method: str = "steps", steps: int = PR.STEPS,
                   threshold: float = PR.TOLERANCE, partitions: int | None = None,
                   output: str | None = None, id_type: str | None = None,
                   damping: float = PR.DAMPING) -> RankRun:
    """Edge-list file to rank table.

    ``method``: ``steps`` (fixed-step recurrence, ``steps`` rounds),
    ``threshold`` (changes above ``threshold`` passed on until none is) or
    ``redistributed`` (string ids, dangling rank spread, ``steps`` updates).
    ``partitions`` sets the bucket count of the rank tables (default: the
    session's shuffle partitions).  Lines with fewer than two fields are
    quarantined and counted.  With ``output`` the ranks are also written as
    ``id<TAB>rank`` lines.
    """
    id_type = id_type or ("string" if method == "redistributed" else "long")
    edges, quarantine = read_edge_list(spark, path, id_type=id_type)
    ranks, g = rank_edges(edges, method, steps, threshold, damping, partitions)
    total = ranks.agg(F.sum("rank")).first()[0] or 0.0
    if output:
        PR.write_ranks(ranks, output)
    return RankRun(ranks, g.vertex_count, g.edge_count, total, quarantine.count())


# ---- reports over the table folder -------------------------------------------


def rank_follows_fixed_steps(spark: SparkSession, folder: str) -> DataFrame:
    return PR.pagerank_steps(follow_edges(spark, folder))


def rank_follows_until_converged(spark: SparkSession, folder: str) -> DataFrame:
    return PR.pagerank_until(follow_edges(spark, folder))


def rank_links_redistributed(spark: SparkSession, folder: str) -> DataFrame:
    return PR.pagerank_redistributed(link_edges(spark, folder))


def rank_transfers_fixed_steps(spark: SparkSession, folder: str) -> DataFrame:
    return PR.pagerank_steps(read_table(spark, folder, "transfers").select("src", "dst"))


def follow_rank_total(spark: SparkSession, folder: str) -> DataFrame:
    return PR.total_rank(rank_follows_fixed_steps(spark, folder))


def follow_ranks_sorted(spark: SparkSession, folder: str) -> DataFrame:
    return PR.sort_by_rank(rank_follows_fixed_steps(spark, folder))


def rank_file_lines(spark: SparkSession, folder: str) -> DataFrame:
    return PR.rank_lines(rank_follows_fixed_steps(spark, folder))


def top_follow_ranks(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    return PR.top_ranked(rank_follows_fixed_steps(spark, folder), k)


def top_ranked_accounts(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` best-ranked accounts of the transfer graph with bank and name."""
    top = PR.top_ranked(rank_transfers_fixed_steps(spark, folder), k)
    accounts = resolve_accounts(read_table(spark, folder, "accounts")).select("id", "bank_code", "name")
    return top.join(accounts, "id", "left").select("id", "rank", "bank_code", "name")


def top_ranked_users(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Threshold ranks of the named-user subgraph; the ``k`` best with username and name."""
    g = named_users_graph(spark, folder)
    edges = g.edges.select("src", "dst")
    graph = PR.prepare(edges, vertices=g.vertices)
    ranks = PR.pagerank_until(edges, graph=graph)
    graph.release()
    top = PR.top_ranked(ranks, k)
    return top.join(g.vertices, "id").select(
        "id", "rank", F.col("attrs")[0].alias("username"), F.col("attrs")[1].alias("name")
    )


def transfer_rank_by_bank(spark: SparkSession, folder: str) -> DataFrame:
    """Fixed-step transfer ranks summed per bank (null for accounts not in the
    master): where in the banking system the money flows concentrate."""
    ranks = rank_transfers_fixed_steps(spark, folder)
    banks = resolve_accounts(read_table(spark, folder, "accounts")).select("id", "bank_code")
    return ranks.join(banks, "id", "left").groupBy("bank_code").agg(
        F.count(F.lit(1)).alias("accounts"), F.sum("rank").alias("total_rank")
    )
