"""Tokenising text lines on single spaces, as built-in Spark expressions.

A line's tokens: an empty line has one token ``''``; otherwise trailing
spaces (U+0020 only) are removed; if nothing is left there are no tokens;
else the rest is split on every single space, so leading and doubled
spaces give ``''`` tokens.  Tabs and all other characters stay inside
tokens; case and Unicode form are kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def tokens(line="line") -> Column:
    """The line's token list (see the module docstring)."""
    c = _c(line)
    kept = F.regexp_replace(c, r" +\z", "")
    return (
        F.when(c == F.lit(""), F.array(F.lit("")))
        .when(kept == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(kept, " ", -1))
    )


def token_count(line="line") -> Column:
    """Number of tokens of the line, without building the list."""
    c = _c(line)
    kept = F.regexp_replace(c, r" +\z", "")
    spaces = F.length(kept) - F.length(F.regexp_replace(kept, " ", ""))
    return (
        F.when(c == F.lit(""), F.lit(1))
        .when(kept == F.lit(""), F.lit(0))
        .otherwise(spaces + 1)
        .cast("bigint")
    )
