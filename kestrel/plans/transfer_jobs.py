"""Transfer-graph jobs over a folder holding ``accounts`` and ``transfers``.

Accounts are the vertices (one attribute row per id after resolution) and
transfers the edges.  Lookups of an endpoint's bank or attributes are left
joins on the id, against accounts that are resolved and stored first: adaptive
execution broadcasts them when their measured size allows and otherwise splits
the clearing account's skewed partition in the sort-merge join.  Per-account sums aggregate before any
join, so the hot sender is combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.render import join_text, text_or_null, tuple_text
from kestrel.operators import graph as G
from kestrel.operators import sketches
from kestrel.sources.ledger import (
    ACCOUNT_ATTRS,
    TRANSFER_COLUMNS,
    bank_of,
    resolve_accounts,
    valid_transfers,
    value_date,
)
from kestrel.sources.scratch import Scratch
from kestrel.sources.tables import read_table

#: Bank code whose accounts the headline summary counts.
HEADLINE_BANK = "101"

#: Amount (yen, inclusive) from which a transfer counts as large.
LARGE_AMOUNT = 200


def _accounts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "accounts")


def _stored_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Resolved accounts as a table, for joins that must split a busy account's transfers.

    Spark splits a skewed partition only if both sides come straight from a
    shuffle; the aggregate that resolves accounts would stand in between.
    """
    return Scratch(spark, "accounts").save(resolve_accounts(_accounts(spark, folder)), "resolved")


def _transfers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "transfers")


def _with_banks(spark: SparkSession, folder: str, *roles: str) -> DataFrame:
    """Transfers with the bank of their ``src``, ``dst`` or both, null for unknown accounts."""
    banks, rows = _stored_accounts(spark, folder).select("id", "bank_code"), _transfers(spark, folder)
    for role in roles:
        rows = rows.join(banks.toDF(role, f"{role}_bank_code"), role, "left")
    return rows


def transfer_graph(spark: SparkSession, folder: str) -> G.Graph:
    """Vertices: every account plus every transfer endpoint; edges: all transfers."""
    return G.build_graph(resolve_accounts(_accounts(spark, folder)), _transfers(spark, folder))


# ---- vertices -------------------------------------------------------------


def accounts_resolved(spark: SparkSession, folder: str) -> DataFrame:
    return resolve_accounts(_accounts(spark, folder))


def accounts_at_bank(spark: SparkSession, folder: str, bank: str = HEADLINE_BANK) -> DataFrame:
    g = G.Graph(resolve_accounts(_accounts(spark, folder)), _transfers(spark, folder))
    return G.filter_vertices(g, F.col("bank_code") == F.lit(bank)).select("id", "branch_no", "cif_no", "name")


def accounts_scaled_ids(spark: SparkSession, folder: str) -> DataFrame:
    g = G.Graph(resolve_accounts(_accounts(spark, folder)), _transfers(spark, folder))
    mapped = G.map_vertices(g, scaled_id=F.col("id") * F.lit(100))
    return mapped.vertices.select("id", "scaled_id", *ACCOUNT_ATTRS)


def transfer_graph_vertices(spark: SparkSession, folder: str) -> DataFrame:
    return transfer_graph(spark, folder).vertices.select("id", *ACCOUNT_ATTRS)


def transfer_graph_size(spark: SparkSession, folder: str) -> DataFrame:
    return G.graph_size(transfer_graph(spark, folder))


# ---- edges ----------------------------------------------------------------


def transfers_src_above_dst(spark: SparkSession, folder: str) -> DataFrame:
    g = G.Graph(None, _transfers(spark, folder))
    return G.filter_edges(g, F.col("src") > F.col("dst"))


def large_transfers(spark: SparkSession, folder: str, threshold: int = LARGE_AMOUNT) -> DataFrame:
    """Transfers of at least ``threshold`` yen (inclusive); null amounts never qualify."""
    g = G.Graph(None, _transfers(spark, folder))
    return G.filter_edges(g, F.col("amount") >= F.lit(threshold))


def transfer_in_degrees(spark: SparkSession, folder: str) -> DataFrame:
    return G.in_degrees(_transfers(spark, folder))


def transfer_out_degrees(spark: SparkSession, folder: str) -> DataFrame:
    return G.out_degrees(_transfers(spark, folder))


def transfer_edges_partitioned(spark: SparkSession, folder: str, partitions: int = 4) -> DataFrame:
    """Transfers laid out on the source/destination bucket grid, rows unchanged.

    Each task sorts its rows by memo before they move: like texts side by side compress
    better, which counts as few tasks read all transfers.
    """
    return G.partition_edges(_transfers(spark, folder).sortWithinPartitions("memo"), "EdgePartition2D", partitions)


def transfer_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Edges, accounts at the headline bank, edges to a lower id, large edges."""
    edges = _transfers(spark, folder).agg(
        F.count(F.lit(1)).alias("edge_count"),
        F.count_if(F.col("src") > F.col("dst")).alias("src_above_dst"),
        F.count_if(F.col("amount") >= F.lit(LARGE_AMOUNT)).alias("large_transfers"),
    )
    banks = resolve_accounts(_accounts(spark, folder)).agg(
        F.count_if(F.col("bank_code") == F.lit(HEADLINE_BANK)).alias("bank_101_accounts")
    )
    return edges.crossJoin(banks).select("edge_count", "bank_101_accounts", "src_above_dst", "large_transfers")


# ---- triplets and their texts ---------------------------------------------


def transfer_triplets(spark: SparkSession, folder: str) -> DataFrame:
    g = G.Graph(_stored_accounts(spark, folder), _transfers(spark, folder))
    return G.triplets(g, ACCOUNT_ATTRS)


def transfers_same_bank_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Edge attribute from endpoint attributes: both accounts at the same bank."""
    t = _with_banks(spark, folder, "src", "dst")
    return t.select("src", "dst", "amount", (F.col("src_bank_code") == F.col("dst_bank_code")).alias("same_bank"))


def transfer_triplet_texts_short(spark: SparkSession, folder: str) -> DataFrame:
    """``<src bank> is the (<date>,<amount>,<memo>) of <dst bank>``."""
    t = _with_banks(spark, folder, "src", "dst")
    fact = F.concat(
        text_or_null("src_bank_code"), F.lit(" is the "),
        tuple_text("transfer_date", "amount", "memo"),
        F.lit(" of "), text_or_null("dst_bank_code"),
    )
    return t.select("src", "dst", fact.alias("fact"))


def _account_tuple(prefix: str):
    known = F.col(f"{prefix}_known")
    return F.when(known, tuple_text(*[f"{prefix}_{a}" for a in ACCOUNT_ATTRS])).otherwise(F.lit("null"))


def _triplets_with_presence(spark: SparkSession, folder: str) -> DataFrame:
    resolved = _stored_accounts(spark, folder).withColumn("known", F.lit(True))
    g = G.Graph(resolved, _transfers(spark, folder))
    return G.triplets(g, ACCOUNT_ATTRS + ["known"])


def transfer_triplet_texts_full(spark: SparkSession, folder: str) -> DataFrame:
    """``[srcId:…, srcAttr:(…)] -> (date,amount,memo) ->[dstId:…, dstAttr:(…)]``."""
    t = _triplets_with_presence(spark, folder)
    text = F.concat(
        F.lit("[srcId:"), text_or_null("src"), F.lit(", srcAttr:"), _account_tuple("src"),
        F.lit("] -> "), tuple_text("transfer_date", "amount", "memo"),
        F.lit(" ->[dstId:"), text_or_null("dst"), F.lit(", dstAttr:"), _account_tuple("dst"),
        F.lit("]"),
    )
    return t.select("src", "dst", text.alias("text"))


def transfer_statements(spark: SparkSession, folder: str) -> DataFrame:
    """``<name>(<bank>-<branch>-<cif>) send <name>(…) ¥<amount> at <date>``."""
    t = G.triplets(G.Graph(_stored_accounts(spark, folder), _transfers(spark, folder)), ACCOUNT_ATTRS)
    statement = join_text(
        F.col("src_name"), "(", F.col("src_bank_code"), "-", F.col("src_branch_no"), "-", F.col("src_cif_no"),
        ") send ",
        F.col("dst_name"), "(", F.col("dst_bank_code"), "-", F.col("dst_branch_no"), "-", F.col("dst_cif_no"),
        ") ¥", F.col("amount"), " at ", F.col("transfer_date"),
    )
    return t.select("src", "dst", statement.alias("statement"))


# ---- reports ----------------------------------------------------------------


def bank_to_bank_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Transfer count and total amount per (sending bank, receiving bank)."""
    t = _with_banks(spark, folder, "src", "dst")
    return t.groupBy("src_bank_code", "dst_bank_code").agg(
        F.count(F.lit(1)).alias("transfer_count"), F.sum("amount").alias("total_amount")
    )


def account_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per account: transfers sent and received, their totals, bank and name."""
    transfers = _transfers(spark, folder)
    sent = transfers.groupBy(F.col("src").alias("id")).agg(
        F.count(F.lit(1)).alias("sent_count"), F.sum("amount").alias("sent_amount")
    )
    received = transfers.groupBy(F.col("dst").alias("id")).agg(
        F.count(F.lit(1)).alias("received_count"), F.sum("amount").alias("received_amount")
    )
    resolved = _stored_accounts(spark, folder)
    out = resolved.join(sent, "id", "left").join(received, "id", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "id", "bank_code", "name",
        F.coalesce("sent_count", zero).alias("sent_count"),
        F.coalesce("received_count", zero).alias("received_count"),
        F.coalesce("sent_amount", zero).alias("sent_amount"),
        F.coalesce("received_amount", zero).alias("received_amount"),
    )


def transfers_to_unknown_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine: transfers whose sender and/or receiver is not an account."""
    ids = _stored_accounts(spark, folder).select("id").withColumn("_k", F.lit(True))
    t = (
        _transfers(spark, folder)
        .join(ids.select(F.col("id").alias("src"), F.col("_k").alias("_src_known")), "src", "left")
        .join(ids.select(F.col("id").alias("dst"), F.col("_k").alias("_dst_known")), "dst", "left")
    )
    src_missing = F.col("_src_known").isNull()
    dst_missing = F.col("_dst_known").isNull()
    missing = (
        F.when(src_missing & dst_missing, F.lit("both"))
        .when(src_missing, F.lit("src"))
        .when(dst_missing, F.lit("dst"))
    )
    return t.filter(src_missing | dst_missing).select(*TRANSFER_COLUMNS, missing.alias("missing"))


def daily_transfer_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Transfer count and total amount per value date (null date one group)."""
    return _transfers(spark, folder).groupBy(value_date().alias("value_date")).agg(
        F.count(F.lit(1)).alias("transfer_count"), F.sum("amount").alias("total_amount")
    )


def transfers_validated(spark: SparkSession, folder: str) -> DataFrame:
    """Valid transfers with a typed value date; see ``ledger.rejected_transfers``."""
    return valid_transfers(_transfers(spark, folder))


# ---- approximate summaries ----------------------------------------------------


def approx_distinct_counterparties(spark: SparkSession, folder: str) -> DataFrame:
    """Per sending account: estimated number of distinct receivers (HyperLogLog++)."""
    return sketches.approx_distinct(_transfers(spark, folder), "src", "dst", "est_receivers")


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per sending bank: amount count and approximate median and 90th percentile."""
    t = _with_banks(spark, folder, "src")
    out = sketches.approx_quantiles(
        t.select(F.col("src_bank_code").alias("bank_code"), "amount"), "bank_code", "amount",
        {"p50": 0.5, "p90": 0.9},
    )
    return out.select("bank_code", "amount_count", "p50", "p90")


def bank_net_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Per bank: transfers and amounts sent and received, and the net inflow.

    A transfer counts for the bank of its sender and for the bank of its
    receiver (null bank for accounts not in the master); transfers within a
    bank count on both sides.  Amounts are summed per account first, so the
    clearing account is combined map-side before any join.
    """
    transfers = _transfers(spark, folder)
    accounts = _accounts(spark, folder)
    sent = transfers.groupBy("src").agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("a"))
    sent = sent.join(bank_of(accounts, "src"), "src", "left").groupBy(F.col("src_bank_code").alias("bank_code")).agg(
        F.sum("n").alias("sent_count"), F.sum("a").alias("sent_amount")
    )
    got = transfers.groupBy("dst").agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("a"))
    got = got.join(bank_of(accounts, "dst"), "dst", "left").groupBy(F.col("dst_bank_code").alias("bank_code")).agg(
        F.sum("n").alias("received_count"), F.sum("a").alias("received_amount")
    )
    both = sent.join(got, sent["bank_code"].eqNullSafe(got["bank_code"]), "full").select(
        F.coalesce(sent["bank_code"], got["bank_code"]).alias("bank_code"),
        F.coalesce("sent_count", F.lit(0)).cast("bigint").alias("sent_count"),
        F.coalesce("received_count", F.lit(0)).cast("bigint").alias("received_count"),
        F.coalesce("sent_amount", F.lit(0)).cast("bigint").alias("sent_amount"),
        F.coalesce("received_amount", F.lit(0)).cast("bigint").alias("received_amount"),
    )
    return both.withColumn("net_inflow", F.col("received_amount") - F.col("sent_amount"))
