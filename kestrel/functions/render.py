"""Text rendering of values and tuples, the way the report lines print them.

Numbers print in plain decimal, text is copied unchanged and a missing
value prints as ``null``.  All of it is ``concat`` over built-in casts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_TEXT = "null"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def text_or_null(col) -> Column:
    """The value as text, or ``null`` when missing."""
    return F.coalesce(_c(col).cast("string"), F.lit(NULL_TEXT))


def tuple_text(*cols, sep: str = ",") -> Column:
    """``(a,b,c)`` with each missing field printed as ``null``."""
    parts = [F.lit("(")]
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(sep))
        parts.append(text_or_null(c))
    parts.append(F.lit(")"))
    return F.concat(*parts)


def join_text(*parts) -> Column:
    """Concatenate literals (``str``) and columns; columns print ``null`` when missing."""
    return F.concat(*[F.lit(p) if isinstance(p, str) else text_or_null(p) for p in parts])
