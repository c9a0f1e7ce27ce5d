"""Order and row positions inside a group without gathering the group in one task.

``row_number().over(partitionBy(key).orderBy(line))`` sends all rows of a
key to one task, which stalls when one key holds a large share of the data.
``position_in_group`` cuts each key's rows into buckets of line numbers
(the bucket follows the order), numbers rows inside each (key, bucket) with
a window that sees at most one bucket of lines, and adds the count of the
key's rows in earlier buckets, taken from a small per-bucket table.

Where the order is not one of line numbers, ``in_order`` sorts the whole table
and stores it with the ``PLACE`` of each row.  A large group then covers several
sorted parts, and ``PART`` tells them apart: a window over (group, part) sees no
more than one of them, and what it needs of the parts before it is a small table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.sources.scratch import Scratch

#: Lines per bucket; bounds the rows one window task can see.
BUCKET_LINES = 1_000_000
#: Columns that ``in_order`` adds: places ascend in sort order, with gaps between parts.
PLACE, PART = "_place", "_part"


def position_in_group(df: DataFrame, key: str, line: str = "line_no", name: str = "position",
                      bucket_lines: int = BUCKET_LINES) -> DataFrame:
    """Add the 1-based position of each row among its key's rows in ``line`` order.

    ``line`` must be unique within a key.  The counts hold a row for every key, so they
    are merged, never broadcast.
    """
    tagged = df.withColumn("_bucket", F.floor(F.col(line) / F.lit(bucket_lines)))
    inside = F.row_number().over(Window.partitionBy(key, "_bucket").orderBy(line))
    tagged = tagged.withColumn("_inside", inside)
    counts = tagged.groupBy(key, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(key, "_bucket", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    out = tagged.join(offsets.hint("merge"), [key, "_bucket"])
    return out.select(*df.columns, (F.col("_before") + F.col("_inside")).alias(name))


def neighbours_in_group(df: DataFrame, key: str, columns: list[str], line: str = "line_no",
                        bucket_lines: int = BUCKET_LINES) -> DataFrame:
    """Every two neighbours among a key's rows in ``line`` order, as structs ``earlier`` and ``later`` of ``columns``.

    Neighbours in one bucket of lines meet in a window.  Those on both sides of a bucket's
    edge come from a table with each bucket's first and last row.  A null key is a group.
    """
    rows = df.select(F.col(key).alias("_key"), F.floor(F.col(line) / F.lit(bucket_lines)).alias("_bucket"),
                     F.col(line).alias("_line"), F.struct(*columns).alias("later"))
    inside = rows.withColumn("earlier", F.lag("later").over(Window.partitionBy("_key", "_bucket").orderBy("_line")))
    ends = rows.groupBy("_key", "_bucket").agg(F.max_by("later", "_line").alias("_last"), F.min_by("later", "_line").alias("later"))
    across = ends.withColumn("earlier", F.lag("_last").over(Window.partitionBy("_key").orderBy("_bucket")))
    return inside.select("earlier", "later").union(across.select("earlier", "later")).where("earlier is not null")


def in_order(df: DataFrame, scratch: Scratch, name: str, *order: Column | str) -> DataFrame:
    """``df`` sorted as a whole and stored as table ``name``, with columns ``PLACE`` and ``PART``.

    Rows that tie in ``order`` are spread over parts like any others.
    """
    row = F.monotonically_increasing_id()
    placed = df.withColumn(PART, row).orderBy(*order, PART).withColumn(PLACE, row)
    return scratch.save(placed.withColumn(PART, F.shiftright(PLACE, 33)), name)


def with_index(placed: DataFrame, group: str, name: str) -> DataFrame:
    """Number the rows of each group of an ``in_order`` table from 0 in their order; null is a group.

    ``group`` must lead the sort order.
    """
    runs = placed.groupBy(F.col(group).alias("_group"), F.col(PART).alias("_run")).agg(
        F.min(PLACE).alias("_first"), F.count("*").alias("_n"))
    earlier = Window.partitionBy("_group").orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    shifts = runs.select("_group", "_run", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"))
    same = F.col(group).eqNullSafe(F.col("_group")) & (F.col(PART) == F.col("_run"))
    return placed.join(shifts, same).select(*placed.columns, (F.col(PLACE) + F.col("_shift")).alias(name))
