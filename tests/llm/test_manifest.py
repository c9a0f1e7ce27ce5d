"""The manifest against a tree built node by node in plain Python."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from kestrel.llm.manifest import folded_root, merkle_manifest, row_digest
from pyspark.sql import functions as F


def _digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row: tuple) -> str:
    return _digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def _tree(digests: list[str]) -> tuple[str, list[str]]:
    """Root, and for each leaf all digests beside its path, joined."""
    level, of, beside = digests, list(range(len(digests))), [""] * len(digests)
    while len(level) > 1:
        for leaf, place in enumerate(of):
            run = place // 16 * 16
            beside[leaf] += "".join(level[run:place] + level[place + 1:run + 16])
        level = [_digest(*level[i:i + 16]) for i in range(0, len(level), 16)]
        of = [place // 16 for place in of]
    return level[0], beside


SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, leaf string"


@pytest.mark.parametrize("sizes", [{"a": 300, "b": 16, "é": 17, None: 1, "": 2}, {"a": 1}, {f"s{i:02}": 1 + i % 3 for i in range(40)}])
def test_manifest_equals_a_tree_built_in_python(spark, sizes):
    rows = [(i * 7 % 1009 + 10_000 * n, s, None if i % 5 else "en", i, "Täxt " * (i % 4) if i % 3 else None, "old")
            for n, (s, count) in enumerate(sizes.items()) for i in range(count)]
    got = {r["doc_id"]: r for r in merkle_manifest(spark.createDataFrame(rows, SCHEMA), keep=("n_chars",)).withColumn(
        "folded", folded_root(F.col("leaf"), F.col("proof"))).collect()}
    assert len(got) == len(rows)
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda r: r[0]):
        groups[row[1]].append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: _tree([_leaf(r[:5]) for r in groups[s]]) for s in names}
    root, above = _tree([trees[s][0] for s in names])
    for s, beyond in zip(names, above):
        for row, beside in zip(groups[s], trees[s][1]):
            mine = got[row[0]]
            assert (mine["leaf"], mine["subroot"], mine["root"], mine["n_chars"]) == (_leaf(row[:5]), trees[s][0], root, row[3])
            assert "".join(p["left"] + p["right"] for p in mine["proof"]) == beside + beyond
            assert mine["folded"] == root and mine["source"] == s


def test_repeated_rows_changed_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a", None, None, "x")] * 20 + [(3, "a", "en", 1, "Y")], SCHEMA.rsplit(",", 1)[0])
    changed = row_digest("doc_id", "source", "lang", "n_chars", F.lower("text"))
    rows = merkle_manifest(docs.withColumn("found", changed), keep=("found",)).withColumn(
        "same", folded_root(F.col("found"), F.col("proof")) == F.col("root")).collect()
    assert [r["same"] for r in sorted(rows, key=lambda r: r["doc_id"] or 0)] == [True] * 20 + [False]
    assert merkle_manifest(docs.limit(0)).count() == 0
