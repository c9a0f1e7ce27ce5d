"""Customer feature table: one 39-column row per customer of a quote log.

The plan has two branches over the valid rows, both keyed on
``customer_id``: a hash aggregate of every order-free feature, partially
aggregated before its shuffle, and a narrow window branch for the two step
walks (customers too big for one task take a chunked route there).  They
meet in a join on the key.  Catalyst prunes whatever a caller does not
select, so the same builders also serve the per-feature queries.

Train features deliberately include the purchase row: the cost-extreme
policies, ``eve_policy`` and the latest attributes can all come from it.
Use ``mode='test'`` for features that never look at labels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.functions.quote import ATTRIBUTE_FIELDS, is_purchase
from kestrel.operators.customer import (
    KEY,
    boundary_policies,
    constancy_flags,
    cost_stats,
    distinct_days,
    latest_values,
    purchase_outcome,
    quote_count,
    value_at_extremes,
    with_codes,
)
from kestrel.operators.walks import customer_walks

#: Column order of the feature table and the feature file.
FEATURE_COLUMNS = (
    (KEY, "day") + ATTRIBUTE_FIELDS
    + tuple("is_single_" + c for c in ATTRIBUTE_FIELDS)
    + ("quote_count", "min_cost", "mean_cost", "max_cost",
       "min_cost_policy", "max_cost_policy", "eve_policy", "first_policy", "last_policy",
       "days_count", "how_long", "how_prev_policy", "fin_cost")
)

#: Feature-file fields written with a leading ``p`` (policy codes).
POLICY_COLUMNS = ("min_cost_policy", "max_cost_policy", "eve_policy", "first_policy", "last_policy")

MODES = ("train", "test")


def customer_features(h: DataFrame, mode: str = "train", step_order: str = "string",
                      strict: bool = False, hot_threshold: int | None = None) -> DataFrame:
    """The 39-column feature table of typed valid quote rows ``h``.

    ``mode='train'`` takes labels (``last_policy``, ``fin_cost``) from the first
    purchase row; ``mode='test'`` sets them to ``''``, 0 and 0 and does not
    remove purchase rows.  Customers missing a quote, step ``'1'`` or (in
    train) a purchase get null features, or fail the job with ``strict=True``.
    """
    if mode not in MODES:
        raise ValueError(f"unknown mode {mode!r}; expected one of {MODES}")
    aggs: list[Column] = [
        *latest_values(),
        *constancy_flags(),
        quote_count(),
        *cost_stats(),
        *value_at_extremes(),
        *boundary_policies(),
        distinct_days(),
    ]
    if mode == "train":
        aggs += purchase_outcome()
    # Order-free features aggregate map-side before the shuffle; only the
    # narrow columns of the two step walks are shuffled row by row.  Both
    # sides come out hash-partitioned on the key, so the join adds no exchange.
    summary = with_codes(h).groupBy(KEY).agg(*aggs)
    walks = customer_step_walks(h, step_order=step_order, hot_threshold=hot_threshold)
    features = summary.join(walks, KEY)
    if mode == "test":
        features = features.select(
            "*",
            F.lit("").alias("last_policy"),
            F.lit(0).alias("fin_cost"),
        ).withColumn("how_prev_policy", F.lit(0))
    features = features.select(*FEATURE_COLUMNS)
    if strict:
        needed = ["min_cost", "first_policy"] + (["last_policy"] if mode == "train" else [])
        bad = F.greatest(*[F.col(c).isNull() for c in needed])
        features = features.withColumn(
            KEY, F.when(bad, F.raise_error(F.concat(F.lit("incomplete history: "), F.col(KEY))))
            .otherwise(F.col(KEY)),
        )
    return features


def feature_lines(features: DataFrame) -> DataFrame:
    """Render feature rows as the comma-separated feature-file lines.

    Fields in ``FEATURE_COLUMNS`` order; policy codes get a ``p`` prefix so
    that spreadsheet tools keep their leading zeros (an empty code prints as
    ``p``); flags print ``true``/``false``; nulls print empty.
    """
    fields = []
    for c in FEATURE_COLUMNS:
        value = F.coalesce(F.col(c).cast("string"), F.lit(""))
        if c in POLICY_COLUMNS:
            value = F.concat(F.lit("p"), value)
        fields.append(value)
    return features.select(F.concat_ws(",", *fields).alias("line"))


def write_features(features: DataFrame, path: str) -> None:
    """Write the feature file (one text part per task, no header)."""
    feature_lines(features).write.mode("overwrite").text(path)


# ---- narrower views of the same aggregate ---------------------------------


def customer_quote_cost_stats(h: DataFrame) -> DataFrame:
    return h.groupBy(KEY).agg(quote_count(), *cost_stats())


def customer_cost_extreme_policies(h: DataFrame) -> DataFrame:
    return with_codes(h).groupBy(KEY).agg(*value_at_extremes())


def customer_boundary_policies(h: DataFrame) -> DataFrame:
    return with_codes(h).groupBy(KEY).agg(*boundary_policies())


def customer_purchase_outcome(h: DataFrame) -> DataFrame:
    return with_codes(h).groupBy(KEY).agg(*purchase_outcome())


def customer_quote_days(h: DataFrame) -> DataFrame:
    return h.groupBy(KEY).agg(distinct_days())


def customer_latest_attributes(h: DataFrame) -> DataFrame:
    return h.groupBy(KEY).agg(*latest_values())


def customer_constancy_flags(h: DataFrame) -> DataFrame:
    return h.groupBy(KEY).agg(*constancy_flags())


def customer_step_walks(h: DataFrame, step_order: str = "string", hot_threshold: int | None = None) -> DataFrame:
    """``how_long`` and ``how_prev_policy`` per customer (see ``step_walks``).

    Customers with more rows than an average partition take the chunked,
    skew-safe route of ``kestrel.operators.walks``.
    """
    narrow = with_codes(h).select(KEY, "line_no", "shopping_pt", "record_type", "day", "policy", "minute_of_day")
    return customer_walks(narrow, step_order=step_order, hot_threshold=hot_threshold)


def quote_row_codes(h: DataFrame) -> DataFrame:
    """Per row: ``policy`` code and ``minute_of_day`` of its clock time."""
    return with_codes(h).select("line_no", KEY, "policy", "minute_of_day")


def purchased_policy_counts(h: DataFrame) -> DataFrame:
    """Customers per bought policy (each customer's first purchase row)."""
    bought = (
        with_codes(h).filter(is_purchase()).groupBy(KEY)
        .agg(F.min_by(F.col("policy"), F.col("line_no")).alias("policy"))
    )
    return bought.groupBy("policy").agg(F.count(F.lit(1)).alias("customers"))
