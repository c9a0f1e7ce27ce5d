"""Corpus jobs over the ``doc_lines`` table (one row per line of a document)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.operators import sketches
from kestrel.operators import text as T
from kestrel.sources.scratch import Scratch
from kestrel.sources.tables import read_table

#: Letters whose line counts the corpus report gives.
LETTERS = {"lines_with_a": "a", "lines_with_b": "b"}


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "doc_lines")


def line_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return T.tokenize(_lines(spark, folder))


def word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """``(word, count)`` of every token of the corpus."""
    return T.word_counts(_lines(spark, folder))


def word_count_lines(spark: SparkSession, folder: str) -> DataFrame:
    return T.word_count_lines(T.word_counts(_lines(spark, folder)))


def total_word_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return T.total_tokens(_lines(spark, folder))


def lines_containing_counts(spark: SparkSession, folder: str) -> DataFrame:
    return T.count_lines_containing(_lines(spark, folder), LETTERS)


@dataclass
class WordCountRun:
    counts: DataFrame
    total_tokens: int


def word_count_file(lines: DataFrame, output: str | None = None) -> WordCountRun:
    """Count tokens, optionally write ``(word,count)`` lines, and report the total."""
    counts = T.word_counts(lines)
    if output:
        T.write_word_counts(counts, output)
    total = T.total_tokens(lines).first()["total_tokens"] or 0
    return WordCountRun(counts, total)


def approx_top_words(spark: SparkSession, folder: str, report_share: float = 0.001,
                     floor_share: float = 0.0005) -> DataFrame:
    """Frequent tokens with estimated counts, from mergeable counter summaries.

    Every token with at least ``report_share`` of all tokens is returned, none
    below ``floor_share``; estimates are within half the gap of the truth.
    """
    lines = _lines(spark, folder)
    total = T.total_tokens(lines).first()["total_tokens"] or 0
    hits = sketches.heavy_hitters(T.token_rows(lines), "word", total, report_share, floor_share)
    return hits.select(F.col("item").alias("word"), "est_count")


def document_keywords(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The ``k`` words that characterise each document best: frequent in it, rare in the rest of the corpus.

    A word's score is its count in the document times the logarithm of all documents over
    those that hold it; words in every document score 0 and are left out.  Counts are stored
    before they are joined, so a word that nearly every document holds is spread over tasks.
    """
    lines, scratch = _lines(spark, folder), Scratch(spark, "keywords")
    documents = lines.select(F.count_distinct("doc_id")).first()[0]
    words = lines.select("doc_id", F.explode(F.split("line", " ")).alias("word")).where("word != ''")
    counts = scratch.save(words.groupBy("doc_id", "word").agg(F.count("*").alias("times")), "counts")
    holding = scratch.save(counts.groupBy("word").agg(F.count("*").alias("holding")), "holding")
    score = F.round(F.col("times") * F.ln(F.lit(documents) / F.col("holding")), 6).alias("score")
    order = Window.partitionBy("doc_id").orderBy(F.desc("score"), "word")
    scored = counts.join(holding, "word").select("doc_id", "word", score).where("score > 0")
    return scored.withColumn("position", F.row_number().over(order)).where(F.col("position") <= k).select("doc_id", "position", "word", "score")
