"""Values at the edges of what the inputs may hold."""

from __future__ import annotations

import os

import pytest
from kestrel.functions.quote import is_clock_text, is_int_text
from kestrel.operators.customer import value_at_extremes
from kestrel.operators.graph import partition_edges
from kestrel.plans.policy_model import known_options
from kestrel.sources.quotes import read_quote_log
from pyspark.sql import functions as F


def test_smallest_int_is_a_cost_like_any_other(spark):
    rows = spark.createDataFrame([(1, -2147483648, "a"), (2, 5, "b"), (3, 5, "c")], "line_no long, cost int, policy string")
    assert tuple(rows.agg(*value_at_extremes(order="line_no")).first()) == ("a", "b")


def test_a_final_newline_is_no_digit(spark):
    rows = spark.createDataFrame([("5", "12:30"), ("5\n", "12:30\n")], "n string, t string")
    assert [tuple(r) for r in rows.select(is_int_text("n"), is_clock_text("t")).collect()] == [(True, True), (False, False)]


def test_blank_lines_keep_their_line_number(spark, scratch):
    with open(f"{scratch}/log.csv", "w") as file:
        file.write("1,a\n\n2,b\n")
    rows = read_quote_log(spark, f"{scratch}/log.csv").orderBy("line_no").collect()
    assert [(r[0], r[1], r[2], r[25]) for r in rows] == [(1, "1", "a", ""), (2, "", "", ""), (3, "2", "b", "")]


def test_policies_with_unknown_options_are_no_fallback(spark):
    values = spark.createDataFrame([(o, "1") for o in "abcdefg"], "option string, value string")
    labels = spark.createDataFrame([("1111111",), ("1111112",), ("111111",), (None,)], "label string")
    assert [r[0] for r in known_options(labels, "label", values).collect()] == ["1111111"]


@pytest.mark.parametrize("n", [4, 9])
def test_edge_grid_fills_every_partition(spark, n):
    edges = spark.range(2000).select((F.col("id") % 101).alias("src"), (F.col("id") % 97).alias("dst"))
    laid = partition_edges(edges, "EdgePartition2D", n)
    assert laid.select(F.spark_partition_id()).distinct().count() == n
