"""The insurance quote log: reading, validating and typing it.

A log line has 25 comma-separated text fields and no quoting.  Raw logs are
dirty: header lines reappear as data, some clock times lack their leading
zero and some numbers do not parse.  ``validate_quote_rows`` splits a raw
log into typed valid rows and a quarantine of rejected lines, each kept with
its ``line_no`` so it can be traced back to the file.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.quote import (
    INT_FIELDS,
    LOG_FIELDS,
    fill_sentinel,
    is_valid_quote_row,
)
from kestrel.sources.text import with_line_numbers


def read_quote_log(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read raw quote-log text files with the fixed 25-field schema.

    No header and no quoting: every line is data and fields are bound by
    position.  An empty or missing field is ``''`` rather than null, and a
    ``line_no`` column gives the line's position in file order, blank lines
    included.
    """
    fields = F.split("value", ",", -1)
    return with_line_numbers(spark.read.text(path)).select(
        "line_no", *(F.coalesce(F.get(fields, F.lit(i)), F.lit("")).alias(name) for i, name in enumerate(LOG_FIELDS))
    )


def typed_quote_columns() -> list:
    """Projection of a raw row to its typed form (line_no plus 25 fields)."""
    cols = [F.col("line_no").cast("bigint").alias("line_no")]
    for name in LOG_FIELDS:
        if name in INT_FIELDS:
            cols.append(F.col(name).try_cast("int").alias(name))
        elif name == "duration_previous":
            cols.append(fill_sentinel(name).alias(name))
        else:
            cols.append(F.col(name))
    return cols


def valid_quote_rows(raw: DataFrame) -> DataFrame:
    """Typed valid rows of a raw log; invalid lines are left out.

    ``group_size``, ``car_age``, ``age_oldest``, ``age_youngest`` and ``cost``
    become ints and ``duration_previous`` an int with ``NA`` read as 0; the
    text fields are copied unchanged (no trimming).
    """
    return raw.filter(is_valid_quote_row()).select(*typed_quote_columns())


def rejected_quote_rows(raw: DataFrame) -> DataFrame:
    """The quarantine: raw lines that fail validation, with their ``line_no``."""
    return raw.filter(~is_valid_quote_row()).select("line_no", *LOG_FIELDS)


@dataclass(frozen=True)
class LogReport:
    lines_read: int
    lines_kept: int
    lines_rejected: int
    customers: int


def quote_log_report(raw: DataFrame) -> LogReport:
    """Counts of lines read, kept and rejected, and valid customers, in one pass."""
    valid = is_valid_quote_row()
    row = raw.agg(
        F.count(F.lit(1)).alias("read"),
        F.count_if(valid).alias("kept"),
        F.count_distinct(F.when(valid, F.col("customer_id"))).alias("customers"),
    ).first()
    return LogReport(row["read"], row["kept"], row["read"] - row["kept"], row["customers"])


def validate_quote_rows(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a raw log into (typed valid rows, rejected raw lines)."""
    return valid_quote_rows(raw), rejected_quote_rows(raw)


def quote_log_counts(raw: DataFrame) -> DataFrame:
    """One row: lines in the log (valid or not) and distinct valid customers."""
    return raw.agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_distinct(F.when(is_valid_quote_row(), F.col("customer_id"))).alias("customer_count"),
    )
