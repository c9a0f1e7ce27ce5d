"""One representative record per customer, and the record file.

Picking "the first purchase row" or "the last row" is an arg-min / arg-max
per customer.  It is written as ``min_by`` / ``max_by`` over a struct of the
whole row inside a hash aggregate, not as ``row_number`` over a window: the
aggregate combines map-side before the shuffle, so a customer with very many
rows never lands in one task as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.quote import LOG_FIELDS, is_purchase
from kestrel.operators.customer import KEY, ORDER

#: Column order of a representative record.
RECORD_COLUMNS = (KEY, ORDER) + LOG_FIELDS[1:]


def _pick(h: DataFrame, chooser) -> DataFrame:
    fields = [c for c in RECORD_COLUMNS if c != KEY]
    best = chooser(F.struct(*[F.col(c) for c in fields]), F.col(ORDER)).alias("_row")
    return h.groupBy(KEY).agg(best).select(KEY, *[F.col("_row").getField(c).alias(c) for c in fields])


def first_matching_record(h: DataFrame, cond=None) -> DataFrame:
    """Each customer's row with the smallest ``line_no`` among rows matching ``cond``.

    ``cond`` defaults to "is a purchase".  The filter runs before the
    aggregate, so customers without a matching row are absent.
    """
    return _pick(h.filter(is_purchase() if cond is None else cond), F.min_by)


def last_record(h: DataFrame) -> DataFrame:
    """Each customer's row with the largest ``line_no``, whatever its type."""
    return _pick(h, F.max_by)


def record_lines(records: DataFrame) -> DataFrame:
    """Records as comma-separated text: the 25 log fields in log order, no header.

    Nulls print as empty fields.
    """
    fields = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in LOG_FIELDS]
    return records.select(F.concat_ws(",", *fields).alias("line"))


def write_records(records: DataFrame, path: str) -> None:
    """Write the record file (text parts, one line per record)."""
    record_lines(records).write.mode("overwrite").text(path)
