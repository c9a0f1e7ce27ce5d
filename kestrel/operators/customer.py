"""Per-customer aggregates and walks over an ordered event log.

Every builder returns Spark Column expressions so that callers compose any
subset of them into a single ``groupBy(key).agg(...)``: the whole feature set
then costs one shuffle on the customer key, with map-side partial
aggregation.  "First" and "last" always mean the smallest and largest value
of an explicit order column (``line_no``), never arrival order.

The two walks (``how_long`` and ``how_prev_policy``) need row order inside a
customer.  ``with_step_walk_columns`` adds their per-row inputs as window
columns over ``partitionBy(key)`` with a single sort order, and
``step_walks`` finishes them in an aggregate on the same key, so the pair
costs one exchange.  ``kestrel.operators.walks`` sends customers too large
for one task through a chunked route instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.quote import (
    ATTRIBUTE_FIELDS,
    is_purchase,
    is_quote,
    minute_of_day,
    policy_code,
)

KEY = "customer_id"
ORDER = "line_no"


def with_codes(h: DataFrame) -> DataFrame:
    """Add ``policy`` (options joined) and ``minute_of_day`` (from ``time``)."""
    return h.withColumn("policy", policy_code()).withColumn("minute_of_day", minute_of_day("time"))


# ---- aggregate builders -------------------------------------------------


def latest_values(cols=("day",) + ATTRIBUTE_FIELDS, order: str = ORDER) -> list[Column]:
    """Each column's value on the row with the largest ``order``.

    One ``max_by`` over a struct keeps all values from the same row.
    """
    last = F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(order))
    return [last.getField(c).alias(c) for c in cols]


def constancy_flags(cols=ATTRIBUTE_FIELDS, prefix: str = "is_single_") -> list[Column]:
    """``is_single_<c>``: the column takes exactly one value over the group.

    Written as ``min <=> max`` plus a null check instead of ``count_distinct``
    so that twelve flags add no ``Expand`` and no second exchange.  A null
    counts as a value of its own.
    """
    out = []
    for c in cols:
        col = F.col(c)
        non_null = F.count(col)
        one_value = F.min(col).eqNullSafe(F.max(col))
        uniform_nulls = (non_null == 0) | (non_null == F.count(F.lit(1)))
        out.append((one_value & uniform_nulls).alias(prefix + c))
    return out


def quote_count(cond: Column | None = None) -> Column:
    """Number of quote rows, repeats counted."""
    return F.count_if(is_quote() if cond is None else cond).cast("int").alias("quote_count")


def truncated_mean(values: Column) -> Column:
    """Sum of the non-null values divided by their count, rounded toward zero.

    Null when there are no values.  The remainder is taken off first so the
    division is exact.
    """
    s = F.sum(values).cast("bigint")
    n = F.count(values)
    return F.when(n > 0, ((s - s % n) / n).cast("bigint")).cast("int")


def cost_stats(cost: str = "cost", cond: Column | None = None) -> list[Column]:
    """Min, truncated mean and max of ``cost`` over quote rows; null without quotes."""
    c = F.when(is_quote() if cond is None else cond, F.col(cost))
    return [
        F.min(c).alias("min_cost"),
        truncated_mean(c).alias("mean_cost"),
        F.max(c).alias("max_cost"),
    ]


def value_at_extremes(value: str = "policy", by: str = "cost", order: str = ORDER) -> list[Column]:
    """``value`` on the row with the smallest and the largest ``by``.

    All rows count, purchases included.  Ties go to the smaller ``order``.
    """
    return [
        F.min_by(F.col(value), F.struct(F.col(by), F.col(order))).alias(f"min_{by}_{value}"),
        F.max_by(F.col(value), F.struct(F.col(by), -F.col(order))).alias(f"max_{by}_{value}"),
    ]


def boundary_policies(value: str = "policy", order: str = ORDER, first_step: str = "1") -> list[Column]:
    """``eve_policy`` from the last row; ``first_policy`` from the first row at step 1.

    ``min_by`` skips rows whose ordering value is null, so rows at other
    steps never win; ``first_policy`` is null when step 1 is missing.
    """
    at_first_step = F.when(F.col("shopping_pt") == F.lit(first_step), F.col(order))
    return [
        F.max_by(F.col(value), F.col(order)).alias("eve_policy"),
        F.min_by(F.col(value), at_first_step).alias("first_policy"),
    ]


def purchase_outcome(order: str = ORDER) -> list[Column]:
    """``last_policy`` and ``fin_cost`` of the first purchase row; null without one."""
    first = F.min_by(F.struct(F.col("policy"), F.col("cost")), F.when(is_purchase(), F.col(order)))
    return [first.getField("policy").alias("last_policy"), first.getField("cost").alias("fin_cost")]


def distinct_days(col: str = "day", cond: Column | None = None) -> Column:
    """Number of distinct ``day`` texts among quote rows (0 without quotes)."""
    d = F.when(is_quote() if cond is None else cond, F.col(col))
    return F.size(F.collect_set(d)).cast("int").alias("days_count")


# ---- walks in step order ------------------------------------------------


def step_key(step_order: str = "string") -> Column:
    """Sort key of ``shopping_pt``: as text (``'10'`` before ``'2'``) or as an int."""
    if step_order == "string":
        return F.col("shopping_pt")
    if step_order == "numeric":
        return F.col("shopping_pt").try_cast("int")
    raise ValueError(f"unknown step_order {step_order!r}")


def with_step_walk_columns(h: DataFrame, step_order: str = "string", key: str = KEY) -> DataFrame:
    """Add the per-row inputs of ``how_long`` and ``how_prev_policy``.

    Rows are ordered by (step, line_no) inside each customer; one window
    specification carries all four columns, so there is a single sort:

    - ``_run_start``: a quote whose previous quote in this order has another
      integer day (or that has no previous quote);
    - ``_match_pos``: for a row other than the final step whose policy equals
      the final step's, its distance back from the final step.
    """
    w = Window.partitionBy(key).orderBy(step_key(step_order), F.col(ORDER))
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    day = F.col("day").try_cast("int")
    prev_quote_day = F.last(F.when(is_quote(), day), ignorenulls=True).over(before)
    rn = F.row_number().over(w)
    n_rows = F.count(F.lit(1)).over(whole)
    final_policy = F.last(F.col("policy")).over(whole)
    return h.select(
        "*",
        (is_quote() & (prev_quote_day.isNull() | (prev_quote_day != day))).alias("_run_start"),
        F.when((rn < n_rows) & F.col("policy").eqNullSafe(final_policy), n_rows - rn).alias("_match_pos"),
    )


def step_walks() -> list[Column]:
    """Finish the walks over rows prepared by ``with_step_walk_columns``.

    ``how_long``: sum of the starting minute of each same-day run of quotes
    (0 with fewer than two quotes) - not a duration.  ``how_prev_policy``:
    steps back from the final step to the nearest row with the same policy,
    or rows - 1 when none matches.
    """
    runs = F.sum(F.when(F.col("_run_start"), F.col("minute_of_day")))
    how_long = F.when(F.count_if(is_quote()) >= 2, F.coalesce(runs, F.lit(0))).otherwise(0)
    how_prev = F.coalesce(F.min("_match_pos"), F.count(F.lit(1)) - 1)
    return [how_long.cast("int").alias("how_long"), how_prev.cast("int").alias("how_prev_policy")]
