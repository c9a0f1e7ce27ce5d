"""Column builders for the insurance quote log.

The log has 25 text fields per line.  These helpers build the typed values
and derived codes as plain Spark expressions so that they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The 25 fields of a quote-log line, in file order.
LOG_FIELDS = (
    "customer_id", "shopping_pt", "record_type", "day", "time", "state",
    "location", "group_size", "homeowner", "car_age", "car_value",
    "risk_factor", "age_oldest", "age_youngest", "married_couple",
    "c_previous", "duration_previous", "a", "b", "c", "d", "e", "f", "g",
    "cost",
)

#: Fields read as integers; ``duration_previous`` also accepts ``NA``.
INT_FIELDS = ("group_size", "car_age", "age_oldest", "age_youngest", "cost")

#: Fields that must hold integers but stay text (step and weekday codes).
INT_TEXT_FIELDS = ("shopping_pt", "day")

#: The seven policy options; joined in this order they form the policy code.
OPTION_FIELDS = ("a", "b", "c", "d", "e", "f", "g")

#: The twelve customer attributes that feed the "latest value" and
#: "constancy" features, in feature-file order.
ATTRIBUTE_FIELDS = (
    "state", "location", "group_size", "homeowner", "car_age", "car_value",
    "risk_factor", "age_oldest", "age_youngest", "married_couple",
    "c_previous", "duration_previous",
)

#: Token that stands for a missing ``duration_previous``.
MISSING_TOKEN = "NA"

QUOTE = "0"
PURCHASE = "1"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_int_text(col: str | Column) -> Column:
    """True when the text is a decimal int: optional '-', digits, in int range."""
    c = _c(col)
    return F.coalesce(c.rlike(r"\A-?[0-9]+\z") & c.try_cast("int").isNotNull(), F.lit(False))


def is_clock_text(col: str | Column) -> Column:
    """True when the text is two digits, a colon and two digits."""
    return F.coalesce(_c(col).rlike(r"\A[0-9]{2}:[0-9]{2}\z"), F.lit(False))


def is_valid_quote_row() -> Column:
    """Row filter of a usable quote-log line.

    Header lines that reappear as data, short clock times such as ``9:05``
    and unparsable numbers make the row invalid.
    """
    cond = is_clock_text("time")
    for name in INT_TEXT_FIELDS + INT_FIELDS:
        cond = cond & is_int_text(name)
    dp = F.col("duration_previous")
    return cond & (is_int_text(dp) | F.coalesce(dp == F.lit(MISSING_TOKEN), F.lit(False)))


def fill_sentinel(col: str | Column, token: str = MISSING_TOKEN, default: int = 0) -> Column:
    """Integer value of a text field where ``token`` stands for ``default``."""
    c = _c(col)
    return F.when(c == F.lit(token), F.lit(default)).otherwise(c.try_cast("int"))


def policy_code(cols=OPTION_FIELDS) -> Column:
    """The composite policy code: the option fields joined with no separator."""
    return F.concat(*[_c(c) for c in cols])


def minute_of_day(col: str | Column = "time") -> Column:
    """``60 * HH + MM`` read by position from ``HH:MM``, with no range check."""
    c = _c(col)
    return (
        F.substring(c, 1, 2).try_cast("int") * F.lit(60)
        + F.substring(c, 4, 2).try_cast("int")
    ).cast("int")


def is_quote(col: str | Column = "record_type") -> Column:
    return _c(col) == F.lit(QUOTE)


def is_purchase(col: str | Column = "record_type") -> Column:
    return _c(col) == F.lit(PURCHASE)
