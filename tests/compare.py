"""Compare a Spark result with an equivalent DuckDB query over the same tables."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import math
import os

import duckdb

TABLES = (
    "quote_train", "quote_test", "accounts", "transfers", "follows",
    "user_lines", "link_lines", "doc_lines",
)


def data_dir(sf: str) -> str:
    """Folder of test tables at scale ``sf`` (``TEST_DATA_DIR`` holds sf0.001 ...)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def _key(row):
    return tuple((x is None, repr(type(x).__name__), x if x is not None else 0) for x in row)


def normalise(rows, digits: int = 9) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def assert_same_rows(spark_rows, sql_rows, digits: int = 9, label: str = "") -> None:
    a = normalise(spark_rows, digits)
    b = normalise(sql_rows, digits)
    if a != b:
        sa, sb = set(a), set(b)
        only_a = [r for r in a if r not in sb][:5]
        only_b = [r for r in b if r not in sa][:5]
        raise AssertionError(
            f"{label}: {len(a)} vs {len(b)} rows; only in Spark: {only_a}; only in SQL: {only_b}"
        )


def plan_text(df) -> str:
    """The formatted physical plan of ``df`` as text."""
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()
