"""Edges of one very busy account or user are spread over tasks."""

from __future__ import annotations

import pytest
from kestrel.operators import graph
from kestrel.plans import transfer_jobs
from pyspark.sql import functions as F


@pytest.fixture()
def small_skew_limits(spark):
    """The session with sort-merge joins that split partitions of a few kilobytes."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k", "spark.sql.shuffle.partitions": "16",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_busy_sender_is_split(spark, small_skew_limits, scratch):
    accounts = spark.range(2000).select("id", F.lit("101").alias("bank_code"), F.lit("001").alias("branch_no"), F.lit("1").alias("cif_no"), F.lit("n").alias("name"))
    accounts.write.parquet(f"{scratch}/accounts.parquet")
    transfers = spark.range(0, 80_000, 1, 8).select(
        F.lit("2026-01-02").alias("transfer_date"), F.when(F.col("id") % 2 == 0, 1).otherwise(F.col("id") % 2000).alias("src"),
        (F.col("id") % 1999).alias("dst"), F.col("id").alias("amount"), F.sha2(F.col("id").cast("string"), 256).alias("memo"),
        F.lit("2026-01-02").cast("timestamp").alias("booked_at"),
    )
    transfers.write.parquet(f"{scratch}/transfers.parquet")
    for job in (transfer_jobs.transfer_triplets, transfer_jobs.transfers_same_bank_flag, transfer_jobs.transfer_triplet_texts_short,
                transfer_jobs.bank_to_bank_flows, transfer_jobs.approx_amount_quantiles):
        joined = job(small_skew_limits, scratch)
        joined.collect()
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString(), job.__name__


def test_busy_source_is_split(small_skew_limits, scratch):
    small_skew_limits.range(0, 80_000, 1, 8).select(
        F.when(F.col("id") % 2 == 0, 1).otherwise(F.col("id") % 2000).alias("src"), F.col("id").alias("dst"),
    ).write.parquet(f"{scratch}/edges.parquet")
    weighted = graph.transition_weights(small_skew_limits.read.parquet(f"{scratch}/edges.parquet"))
    assert sum(r["weight"] for r in weighted.where("src = 1").collect()) == pytest.approx(1)
    weighted.collect()
    assert "skew=true" in weighted._jdf.queryExecution().executedPlan().toString()
