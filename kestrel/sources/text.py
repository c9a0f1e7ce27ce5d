"""Plain-text sources: one row per line, with a file-order line number.

Spark reads text splits in parallel and gives no global line order.  A
file-order line number is still cheap to build without a single-task
window: number the rows inside each input split with
``monotonically_increasing_id`` (which counts up within a task), count the
rows of every split, and add the running total of the earlier splits.  Only
the per-split counts (one row per split) are ordered as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str | list[str], line_numbers: bool = False) -> DataFrame:
    """One row per line of the text file(s) at ``path``: column ``line``.

    With ``line_numbers=True`` a ``line_no`` column (1-based, in order of
    file path then position) is added.
    """
    df = spark.read.text(path).withColumnRenamed("value", "line")
    return with_line_numbers(df) if line_numbers else df


def with_line_numbers(df: DataFrame, name: str = "line_no") -> DataFrame:
    """Add a 1-based file-order line number to a DataFrame read from files.

    ``df`` must be a file scan (text, csv or json) so that the hidden
    ``_metadata`` column gives each row's file and split.
    """
    tagged = df.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    splits = tagged.groupBy("_file", "_block").agg(
        F.min("_mid").alias("_first_mid"), F.count(F.lit(1)).alias("_rows")
    )
    # One row per input split: the running total is small enough to order whole.
    order = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "_file", "_block", "_first_mid",
        F.coalesce(F.sum("_rows").over(order), F.lit(0)).alias("_offset"),
    )
    numbered = tagged.join(F.broadcast(offsets), ["_file", "_block"])
    return numbered.select(
        *[F.col(c) for c in df.columns],
        (F.col("_offset") + F.col("_mid") - F.col("_first_mid") + 1).alias(name),
    )
