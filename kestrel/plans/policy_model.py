"""Which policy will a shopper buy?  A candidate ranker learned with Spark.

Candidates of a customer are the distinct policies it was quoted.  Each has four
features: whether it is the last quote, how often it was quoted, how many quotes
ago it was last seen, and whether it was the cheapest quote.  A logistic
regression learns from the training customers' first purchases how much each
feature speaks for a purchase, and prediction picks each customer's candidate with
the best odds, preferring the last quote on ties.

All steps are aggregates and joins keyed by customer (quote positions come from
``position_in_group``, so a customer with a huge history is numbered in bounded
chunks).  Tables with a row for every customer are merged, never broadcast: Spark
guesses their size from the compressed log, and a broadcast passes through the
driver.  Purchase rows of the customers being predicted are never used as inputs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.functions.quote import OPTION_FIELDS, is_purchase, is_quote
from kestrel.operators.customer import KEY, with_codes
from kestrel.operators.ordering import position_in_group
from kestrel.sources.scratch import Scratch

FEATURES = ["is_last", "times", "recency", "is_cheapest"]


def candidates(h: DataFrame) -> DataFrame:
    """``(customer_id, policy, is_last, times, recency, is_cheapest)`` from quote rows."""
    q = with_codes(h).filter(is_quote() & F.col("policy").isNotNull()).select(KEY, "line_no", "policy", "cost")
    pos = position_in_group(q, KEY, "line_no", "_pos")
    per_customer = pos.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("_n"),
        F.max_by("policy", "line_no").alias("_last"),
        F.min_by("policy", F.struct("cost", "line_no")).alias("_cheapest"),
    )
    per_policy = pos.groupBy(KEY, "policy").agg(
        F.count(F.lit(1)).alias("_times"), F.max("_pos").alias("_last_pos")
    )
    c = per_policy.join(per_customer.hint("merge"), KEY)
    return c.select(
        KEY, "policy",
        F.col("policy").eqNullSafe(F.col("_last")).alias("is_last"),
        F.col("_times").alias("times"),
        (F.col("_n") - F.col("_last_pos")).alias("recency"),
        F.col("policy").eqNullSafe(F.col("_cheapest")).alias("is_cheapest"),
    )


def purchase_labels(h: DataFrame) -> DataFrame:
    """``(customer_id, label)``: policy of each customer's first purchase row."""
    rows = with_codes(h).filter(is_purchase())
    return rows.groupBy(KEY).agg(F.min_by("policy", "line_no").alias("label"))


@dataclass
class PolicyModel:
    """Weight of each feature in the odds of a purchase, plus the fallback policy."""

    weights: dict[str, float]
    fallback: str | None


def _features() -> dict[str, Column]:
    """Counts enter by their logarithm, so that no value is too large to tell apart."""
    return {name: F.log1p(F.col(name).cast("double")).alias(name) for name in FEATURES}


def known_options(policies: DataFrame, name: str, option_values: DataFrame) -> DataFrame:
    """Rows whose policy ``name`` has seven characters, each a value that its option takes."""
    known = option_values.agg(F.collect_set(F.concat("option", "value")).alias("_known"))  # one row, a few characters an option
    fits = F.length(name) == len(OPTION_FIELDS)
    for i, option in enumerate(OPTION_FIELDS):
        fits &= F.array_contains("_known", F.concat(F.lit(option), F.substring(name, i + 1, 1)))
    return policies.crossJoin(F.broadcast(known)).filter(fits).select(*policies.columns)


def fit(train: DataFrame, customers: DataFrame | None = None) -> PolicyModel:
    """Fit a logistic regression of purchases to labelled training histories ``train``.

    ``customers`` (column ``customer_id``) restricts the customers used.
    """
    labels = purchase_labels(train)
    if customers is not None:
        labels = labels.join(customers.hint("merge"), KEY, "left_semi")
    cand = candidates(train).join(labels.hint("merge"), KEY)
    bought = F.col("policy").eqNullSafe(F.col("label")).cast("double").alias("bought")
    scratch = Scratch(train.sparkSession, "policy-model")
    examples = scratch.save(cand.select(bought, *_features().values()), "examples")
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(examples)
    weights = dict.fromkeys(FEATURES, 0.0)
    if not rows.isEmpty():
        fitted = LogisticRegression(labelCol="bought", maxIter=25).fit(rows)
        weights = dict(zip(FEATURES, fitted.coefficients.tolist()))
    scratch.drop()
    valid = known_options(labels, "label", option_domain(train))
    top = valid.groupBy("label").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "label").first()
    return PolicyModel(weights, top["label"] if top else None)


def predict(model: PolicyModel, history: DataFrame, option_values: DataFrame | None = None) -> DataFrame:
    """``(customer_id, policy)`` for every customer with a quote row in ``history``.

    ``option_values`` (``option``, ``value``) lists the values each option may
    take; a candidate using any other value, or not seven characters long, is
    skipped, and a customer left without candidates gets the fallback.
    """
    cand = candidates(history)
    if option_values is not None:
        cand = known_options(cand, "policy", option_values)
    features = _features()
    scored = cand.withColumn("rate", sum((features[n] * w for n, w in model.weights.items()), F.lit(0.0)))
    best = scored.groupBy(KEY).agg(
        F.max_by("policy", F.struct("rate", "is_last", F.negative("recency"), "policy")).alias("policy")
    )
    customers = history.filter(is_quote()).select(KEY).distinct()
    out = customers.join(best.hint("merge"), KEY, "left")
    return out.select(KEY, F.coalesce("policy", F.lit(model.fallback)).alias("policy"))


def option_domain(h: DataFrame) -> DataFrame:
    """``(option, value)``: every single-character value each option takes in ``h``."""
    pairs = F.array(*(F.struct(F.lit(o).alias("option"), F.col(o).cast("string").alias("value")) for o in OPTION_FIELDS))
    return h.select(F.inline(pairs)).filter(F.length("value") == 1).distinct()


def last_quote_baseline(history: DataFrame) -> DataFrame:
    """``(customer_id, policy)``: the policy of each customer's last quote row."""
    q = with_codes(history).filter(is_quote())
    return q.groupBy(KEY).agg(F.max_by("policy", "line_no").alias("policy"))


def holdout_accuracy(train: DataFrame) -> DataFrame:
    """Fit on training customers whose id does not end in 0; score the rest.

    One row: ``customers`` scored, ``model_accuracy`` and
    ``baseline_accuracy`` (last quote) as exact-match shares.
    """
    held = F.col(KEY).endswith("0")
    fit_ids = train.filter(~held).select(KEY).distinct()
    model = fit(train, fit_ids)
    test_hist = train.filter(held & is_quote())
    labels = purchase_labels(train.filter(held))
    pred = predict(model, test_hist, option_domain(train)).withColumnRenamed("policy", "model")
    base = last_quote_baseline(test_hist).withColumnRenamed("policy", "baseline")
    scored = labels.join(pred.hint("merge"), KEY, "left").join(base.hint("merge"), KEY, "left")
    return scored.agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg(F.col("model").eqNullSafe(F.col("label")).cast("double")).alias("model_accuracy"),
        F.avg(F.col("baseline").eqNullSafe(F.col("label")).cast("double")).alias("baseline_accuracy"),
    )
