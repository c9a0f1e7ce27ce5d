"""Word and line counts over a corpus of text lines (column ``line``).

Counting is ``explode`` of the token list followed by a hash aggregate,
which combines map-side, so frequent words are summed before the shuffle.
The token total needs no explode at all: it adds up per-line token counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.text import token_count, tokens


def tokenize(lines: DataFrame, keep=("doc_id", "line_no")) -> DataFrame:
    """Each line with its token list in column ``tokens``."""
    cols = [c for c in keep if c in lines.columns]
    return lines.select(*cols, tokens("line").alias("tokens"))


def token_rows(lines: DataFrame) -> DataFrame:
    """One row per token occurrence: column ``word``."""
    return lines.select(F.explode(tokens("line")).alias("word"))


def word_counts(lines: DataFrame) -> DataFrame:
    """``(word, count)``: occurrences of every token, the empty token included."""
    return token_rows(lines).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def total_tokens(lines: DataFrame) -> DataFrame:
    """One row: ``total_tokens`` over all lines."""
    return lines.agg(F.sum(token_count("line")).cast("bigint").alias("total_tokens"))


def count_lines_containing(lines: DataFrame, needles: dict[str, str]) -> DataFrame:
    """One row: for each ``name -> substring``, the lines containing it (case-sensitive)."""
    return lines.agg(*[F.count_if(F.col("line").contains(s)).alias(name) for name, s in needles.items()])


def word_count_lines(counts: DataFrame) -> DataFrame:
    """Counts as ``(word,count)`` text lines."""
    return counts.select(
        F.concat(F.lit("("), F.col("word"), F.lit(","), F.col("count").cast("string"), F.lit(")")).alias("line")
    )


def write_word_counts(counts: DataFrame, path: str) -> None:
    """Write ``(word,count)`` lines as text parts."""
    word_count_lines(counts).write.mode("overwrite").text(path)
