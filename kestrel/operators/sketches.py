"""Approximate summaries: distinct counts, quantiles and frequent items.

Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``) and
quantiles its Greenwald-Khanna summaries (``percentile_approx``); both are
mergeable aggregates that combine map-side.

Frequent items use mergeable counter summaries (Misra-Gries style).  Each
partition counts its own items and keeps its ``k`` largest counters minus
the ``(k+1)``-th largest count, so every kept estimate undercounts by at
most ``n_p / (k + 1)``.  Summaries of all partitions are then summed per
item by an ordinary aggregate: an item's estimate undercounts its true total
by at most ``T / (k + 1)`` (``T`` the number of items), and any item with
more than ``T / (k + 1)`` occurrences is certain to have a counter.  No
exact count of every item is ever formed across partitions; each
partition ships at most ``k`` rows.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, key: str, value: str, name: str, rsd: float = 0.04) -> DataFrame:
    """Per ``key``: estimated number of distinct ``value`` (relative std. error ``rsd``).

    A sketch takes about a kilobyte, whatever it has seen.  Rows are therefore ranged by
    key and value first: a task then holds sketches of its own few keys only, and a very
    frequent key is still shared by several tasks.
    """
    est = F.approx_count_distinct(F.col(value), rsd=rsd)
    return df.select(key, value).repartitionByRange(key, value).groupBy(key).agg(F.greatest(est, F.lit(1)).alias(name))


def approx_quantiles(df: DataFrame, key: str, value: str, probs: dict[str, float],
                     accuracy: int = 10_000) -> DataFrame:
    """Per ``key``: the count of non-null ``value`` and approximate quantiles.

    Each quantile is a value of the group whose rank is within
    ``count / accuracy`` of the target rank.  Groups without values are absent.
    """
    q = F.percentile_approx(F.col(value), list(probs.values()), accuracy)
    out = df.groupBy(key).agg(F.count(value).alias(f"{value}_count"), q.alias("_q"))
    return out.filter(F.col(f"{value}_count") > 0).select(
        key, f"{value}_count", *[F.col("_q")[i].alias(name) for i, name in enumerate(probs)]
    )


def _partition_summary(k: int):
    def summarise(batches):
        counts = None
        for batch in batches:
            vc = batch["item"].value_counts(dropna=False)
            counts = vc if counts is None else counts.add(vc, fill_value=0)
            if len(counts) > k:
                counts = counts.sort_values(ascending=False)
                counts = counts.iloc[:k] - counts.iloc[k]
                counts = counts[counts > 0]
        if counts is None or counts.empty:
            return
        yield pd.DataFrame({"item": counts.index.astype(object), "count": counts.to_numpy().astype("int64")})

    return summarise


def frequent_items(items: DataFrame, col: str, k: int = 4000) -> DataFrame:
    """``(item, est_count)`` for items that may be frequent, from partition summaries.

    ``est_count`` is at most the true count and at least the true count minus
    ``T / (k + 1)``, where ``T`` is the number of rows of ``items``.
    """
    src = items.select(F.col(col).alias("item"))
    item_type = src.schema["item"].dataType.simpleString()
    summaries = src.mapInPandas(_partition_summary(k), schema=f"item {item_type}, count bigint")
    return summaries.groupBy("item").agg(F.sum("count").alias("est_count"))


def heavy_hitters(items: DataFrame, col: str, total: int, report_share: float,
                  floor_share: float) -> DataFrame:
    """Items whose share of ``total`` is at least ``report_share`` (all returned), with
    no item below ``floor_share`` returned and estimates within the summary error.

    Picks ``k`` so that the undercount ``T / (k + 1)`` is at most half of the
    gap between the two shares, and returns estimates of at least
    ``floor_share + gap / 4`` of the total: every item at ``report_share``
    keeps an estimate above that cut, and no item below ``floor_share`` can
    reach it because estimates never exceed true counts.
    """
    gap = report_share - floor_share
    if gap <= 0:
        raise ValueError("report_share must exceed floor_share")
    k = int(2.0 / gap) + 1
    cut = (floor_share + gap / 4.0) * total
    return frequent_items(items, col, k).filter(F.col("est_count") >= F.lit(cut))
