"""Graph structure operators, edge layouts and the text parsers of graphs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kestrel.operators import graph as G
from kestrel.plans.transfer_jobs import transfer_edges_partitioned
from kestrel.sources.ledger import resolve_accounts, value_date

EDGES = [(1, 2), (1, 2), (1, 3), (2, 3), (3, 3), (4, 1)]


def _edges(spark, rows=EDGES):
    return spark.createDataFrame(rows, "src long, dst long")


def test_degrees_sum_to_edge_count(spark):
    e = _edges(spark)
    assert G.in_degrees(e).agg(F.sum("in_degree")).first()[0] == len(EDGES)
    assert G.out_degrees(e).agg(F.sum("out_degree")).first()[0] == len(EDGES)
    assert sorted(tuple(r) for r in G.in_degrees(e).collect()) == [(1, 1), (2, 2), (3, 3)]


def test_transition_weights_sum_to_one_per_source(spark):
    w = G.transition_weights(_edges(spark))
    sums = {r["src"]: r["s"] for r in w.groupBy("src").agg(F.sum("weight").alias("s")).collect()}
    assert all(abs(v - 1.0) < 1e-12 for v in sums.values())
    incoming = {r["id"]: r["value"] for r in G.aggregate_neighbors(w, F.col("weight")).collect()}
    assert incoming == pytest.approx({1: 1.0, 2: 2 / 3, 3: 1 / 3 + 1 + 1})


def test_dangling_and_vertex_ids(spark):
    e = _edges(spark, [(1, 2), (2, 3), (5, 5)])
    assert sorted(r["id"] for r in G.vertex_ids(e).collect()) == [1, 2, 3, 5]
    assert [r["id"] for r in G.dangling_vertices(e).collect()] == [3]


def test_build_graph_keeps_isolated_and_adds_unknown(spark):
    v = spark.createDataFrame([(1, "a"), (9, "z")], "id long, name string")
    g = G.build_graph(v, _edges(spark))
    got = {r["id"]: r["name"] for r in g.vertices.collect()}
    assert got == {1: "a", 2: None, 3: None, 4: None, 9: "z"}


def test_subgraph_and_triplets(spark):
    v = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "id long, name string")
    g = G.Graph(v, _edges(spark))
    sub = G.subgraph(g, F.col("name") != "c")
    assert sorted(tuple(r) for r in sub.edges.collect()) == [(1, 2), (1, 2)]
    t = G.triplets(g)
    assert t.count() == len(EDGES)
    row = t.filter("src = 4").first()
    assert (row["src_name"], row["dst_name"]) == (None, "a")


@pytest.mark.parametrize("strategy", G.PARTITION_STRATEGIES)
def test_partition_edges_keeps_rows_and_colocates(spark, strategy):
    rows = [(i % 37, (i * 7) % 41) for i in range(400)]
    e = _edges(spark, rows)
    laid = G.partition_edges(e, strategy, 9)
    assert sorted(tuple(r) for r in laid.collect()) == sorted(rows)
    tagged = laid.withColumn("p", F.spark_partition_id())
    if strategy == "EdgePartition1D":
        key = F.col("src")
    elif strategy == "RandomVertexCut":
        key = F.struct("src", "dst")
    elif strategy == "CanonicalRandomVertexCut":
        key = F.struct(F.least("src", "dst"), F.greatest("src", "dst"))
    else:
        key = F.struct(F.pmod(F.xxhash64("src"), F.lit(3)), F.pmod(F.xxhash64("dst"), F.lit(3)))
    spread = tagged.groupBy(key.alias("k")).agg(F.count_distinct("p").alias("n"))
    assert spread.agg(F.max("n")).first()[0] == 1
    with pytest.raises(ValueError):
        G.partition_edges(e, "Spiral", 4)


def test_partitioned_transfers_move_with_like_memos_side_by_side(spark, tmp_path):
    # Made-up transfers whose memos take turns.
    spark.range(0, 600, 1, 1).selectExpr(
        "'2026-01-01' transfer_date", "id % 37 src", "id % 41 dst", "id amount", "concat('memo ', id % 5) memo",
        "timestamp_ntz'2026-01-01 00:00:00' booked_at").write.parquet(f"{tmp_path}/transfers.parquet")
    laid = transfer_edges_partitioned(spark, str(tmp_path)).select("amount", "memo", F.spark_partition_id().alias("p")).collect()
    assert sorted(r["amount"] for r in laid) == list(range(600))
    for p in range(4):
        memos = [r["memo"] for r in laid if r["p"] == p]
        assert memos and memos == sorted(memos)


def test_resolve_accounts_takes_smallest_row(spark):
    # Made-up account rows: a re-registration, a padded bank code and a null branch.
    rows = [
        (1, "102", "001", "1234567", "B"), (1, "101", "009", "7654321", "A"),
        (2, " 101", "001", "1111111", "C"), (3, "101", None, "2222222", "D"), (3, "101", "000", "2222222", "D"),
    ]
    acc = spark.createDataFrame(rows, "id long, bank_code string, branch_no string, cif_no string, name string")
    got = {r["id"]: tuple(r)[1:] for r in resolve_accounts(acc).collect()}
    assert got == {1: ("101", "009", "7654321", "A"), 2: (" 101", "001", "1111111", "C"),
                   3: ("101", None, "2222222", "D")}


def test_value_dates(spark):
    df = spark.createDataFrame([("2026-01-31",), ("2026/02/01",), ("2026-02-30",), ("",), ("2026-1-5",)], "d string")
    got = [r[0] for r in df.select(value_date("d")).collect()]
    assert [str(x) if x else None for x in got] == ["2026-01-31", "2026-02-01", None, None, None]


def test_position_in_group_matches_row_number(spark):
    from pyspark.sql import Window

    from kestrel.operators.ordering import position_in_group

    rows = [("a" if i % 3 else "b", i * 7) for i in range(200)]
    df = spark.createDataFrame(rows, "k string, line_no long")
    got = position_in_group(df, "k", bucket_lines=50)
    want = df.withColumn("position", F.row_number().over(Window.partitionBy("k").orderBy("line_no")))
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in want.collect())


def test_account_and_transfer_text_readers(spark, scratch):
    import os

    from kestrel.sources.ledger import read_accounts, read_transfers, transfer_report, valid_transfers

    # Made-up account and transfer lines, including an empty name and a bad date.
    with open(os.path.join(scratch, "accounts.csv"), "w") as fh:
        fh.write("1,101,001,1234567,ANN\n2, 101,002,7654321,\n")
    with open(os.path.join(scratch, "transfers.csv"), "w") as fh:
        fh.write("2026-01-05,1,2,300,rent\n2026/01/06,2,1,-5,\n,1,1,10,self\n")
    acc = {r["id"]: tuple(r)[1:] for r in read_accounts(spark, os.path.join(scratch, "accounts.csv")).collect()}
    assert acc == {1: ("101", "001", "1234567", "ANN"), 2: (" 101", "002", "7654321", "")}
    t = read_transfers(spark, os.path.join(scratch, "transfers.csv")).withColumn("booked_at", F.lit(None))
    assert [r["amount"] for r in t.collect()] == [300, -5, 10]
    assert [str(r["value_date"]) for r in valid_transfers(t).collect()] == ["2026-01-05", "2026-01-06"]
    report = transfer_report(t)
    assert (report.rows_read, report.rows_kept, report.rows_rejected) == (3, 2, 1)
