"""What will a shopper pay?  A linear model of the purchase cost, fitted on other shoppers.

The model predicts how far the purchase cost will be from the last quoted cost, from
what is known before the purchase: where the last quote stands among the customer's
earlier ones, and a few attributes.  Least squares needs only the sums of products of
its inputs, so one aggregate per fold of customers is all that leaves the executors.
A fold's model is fitted on the sums of the other folds, and no customer is predicted
by a model that has seen it.

Squared error is not what users feel.  A fold therefore keeps its model only where, on
the customers it was fitted on, the model's absolute errors are clearly below those of
repeating the last quote; else it repeats the last quote.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.functions.quote import is_purchase, is_quote
from kestrel.operators.customer import KEY

FOLDS = 5
#: A model must beat the last quote by this many standard errors of the mean gain.
CLEAR_GAIN = 3.0
ATTRIBUTES = ("group_size", "car_age", "age_oldest", "age_youngest")

log = logging.getLogger(__name__)


def cost_histories(h: DataFrame) -> DataFrame:
    """``(customer_id, fold, last, inputs, paid)`` for every customer with a quote.

    ``inputs`` is an array of doubles taken from quote rows alone; ``paid`` is the cost
    of the first purchase row, null without one.
    """
    cost = F.when(is_quote(), F.col("cost").cast("double"))
    quoted = F.struct("cost", *ATTRIBUTES)
    rows = h.groupBy(KEY).agg(
        F.max_by(quoted, F.when(is_quote(), F.col("line_no"))).alias("quote"),
        F.min_by("cost", F.when(is_quote(), F.col("line_no"))).alias("first"),
        F.min(cost).alias("low"), F.max(cost).alias("high"), F.avg(cost).alias("mean"), F.count(cost).alias("n"),
        F.min_by("cost", F.when(is_purchase(), F.col("line_no"))).cast("double").alias("paid"),
    ).where("quote is not null")
    last = F.col("quote.cost").cast("double")
    inputs = [F.lit(1.0), last, last - F.col("mean"), last - F.col("low"), last - F.col("high"), last - F.col("first"),
              F.try_divide(F.lit(1), "n"), F.try_divide(last - F.col("mean"), "n"), *(F.col(f"quote.{a}") for a in ATTRIBUTES)]
    known = F.array(*(F.coalesce(x.cast("double"), F.lit(0.0)) for x in inputs))
    return rows.select(KEY, F.pmod(F.xxhash64(KEY), F.lit(FOLDS)).cast("int").alias("fold"),
                       F.coalesce(last, F.lit(0.0)).alias("last"), known.alias("inputs"), "paid")


@dataclass
class CostModel:
    """Weights per fold (the last ones are for customers of other logs) and held-out errors."""

    weights: list[list[float]]
    customers: int
    model_error: float | None
    last_quote_error: float | None


def _change(weights: list[list[float]], which: Column) -> Column:
    """Predicted purchase cost less the last quote, by the weights at position ``which``."""
    of_fold = F.array(*(F.array(*map(F.lit, w)) for w in weights))[which]
    return F.aggregate(F.zip_with("inputs", of_fold, lambda x, w: x * w), F.lit(0.0), lambda total, x: total + x)


def _least_squares(moments: np.ndarray) -> list[float]:
    """Weights from the products of all inputs (and the target, last) with each other."""
    scale = np.sqrt(np.maximum(np.diag(moments)[:-1], 1e-300))
    products, target = moments[:-1, :-1] / np.outer(scale, scale), moments[:-1, -1] / scale
    return (np.linalg.lstsq(products, target, rcond=1e-9)[0] / scale).tolist()


def fit_cost_model(histories: DataFrame) -> CostModel:
    """Fit to the labelled rows of ``cost_histories`` in two passes; without any, repeat the last quote."""
    known = histories.where("paid is not null")
    values = F.concat("inputs", F.array(F.col("paid") - F.col("last")))
    size = 8 + len(ATTRIBUTES) + 1
    pairs = [(i, j) for i in range(size) for j in range(i + 1)]
    sums = known.select("fold", values.alias("v")).groupBy("fold").agg(
        *(F.sum(F.col("v")[i] * F.col("v")[j]).alias(f"s{i}_{j}") for i, j in pairs)).collect()
    per_fold = np.zeros((FOLDS + 1, size, size))
    for row in sums:
        for (i, j), value in zip(pairs, row[1:]):
            per_fold[row["fold"], i, j] = per_fold[row["fold"], j, i] = value
    weights = [_least_squares(per_fold.sum(axis=0) - own) for own in per_fold]

    plain = F.abs(F.col("paid") - F.col("last"))
    checks = [F.count("*").alias("n"), F.sum(plain).alias("plain")]
    gains = [plain - F.abs(F.col("paid") - F.col("last") - _change(weights, F.lit(k))) for k in range(FOLDS + 1)]
    for k, gain in enumerate(gains):
        checks += [F.sum(gain).alias(f"gain{k}"), F.sum(gain * gain).alias(f"square{k}")]
    by_fold = {r["fold"]: r for r in known.groupBy("fold").agg(*checks).collect()}
    useful, saved = [], 0.0
    for k in range(FOLDS + 1):
        seen = [r for fold, r in by_fold.items() if fold != k]
        n, gain, square = (sum(r[c] for r in seen) for c in ("n", f"gain{k}", f"square{k}"))
        useful.append(n > size and gain > CLEAR_GAIN * np.sqrt(max(square - gain * gain / n, 0.0)))
        if useful[k] and k in by_fold:
            saved += by_fold[k][f"gain{k}"]
    customers, total = sum(r["n"] for r in by_fold.values()), sum(r["plain"] for r in by_fold.values())
    kept = [w if ok else [0.0] * len(w) for w, ok in zip(weights, useful)]
    if not customers:
        return CostModel(kept, 0, None, None)
    model = CostModel(kept, customers, (total - saved) / customers, total / customers)
    log.info("purchase cost of %d customers: mean absolute error %.3f, by the last quote %.3f",
             customers, model.model_error, model.last_quote_error)
    return model


def expected_costs(model: CostModel, histories: DataFrame, seen: bool) -> DataFrame:
    """``(customer_id, expected_cost)``; ``seen`` says that the model was fitted on these customers' log."""
    which = F.col("fold") if seen else F.lit(FOLDS)
    return histories.select(KEY, (F.col("last") + _change(model.weights, which)).alias("expected_cost"))
