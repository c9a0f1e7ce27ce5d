"""Operators that compare documents with each other, against brute force over small tables."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import corpus_pipeline
import numpy as np
import pandas as pd
import pytest
from kestrel.llm import jobs
from kestrel.llm.components import components
from kestrel.llm.decontamination import benchmark_matches
from kestrel.llm.language_model_scores import target_scores
from kestrel.llm.mixing import balanced_rate, source_targets, with_copies
from kestrel.llm.near_duplicates import BAND_ROWS, BANDS, _candidate_clusters, near_duplicate_groups
from kestrel.llm.vector_search import SortedLists, best_of_block, top_inner_products
from kestrel.sources.scratch import Scratch
from pyspark.sql import functions as F

LOWER = {c: c + 32 for c in range(65, 91)}


def _sentence(draw: np.random.Generator, words: int) -> list[str]:
    return [f"w{n}" for n in draw.integers(0, 5000, words)]


def _groups(links: list[tuple[int, int]], nodes: int) -> list[int]:
    """Smallest node that each node reaches."""
    least = list(range(nodes))
    for _ in range(nodes):
        before = list(least)
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
        if before == least:
            break
    return least


def test_components_of_paths_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(60, n) for n in range(50, 80)] + [(90, 91), (91, 90), (95, 95)]
    edges = spark.createDataFrame([*links, (None, 3)], "u int, v int")
    got = {r["node"]: r["component"] for r in components(edges, Scratch(spark, "test"), "c").collect()}
    want = _groups(links, 100)
    assert got == {n: want[n] for link in links if link[0] != link[1] for n in link}
    assert components(edges.limit(0), Scratch(spark, "test"), "c").count() == 0


def test_near_duplicates_equal_brute_force(spark):
    draw = np.random.default_rng(1)
    rows: list[tuple] = []
    for _ in range(12):
        base = _sentence(draw, int(draw.integers(3, 120)))
        for _ in range(8):
            copy = list(base)
            for at in draw.integers(0, len(copy), int(draw.integers(0, 5))):
                copy[at] = "changed"
            rows.append((len(rows), " ".join(copy).upper()))
    rows += [(len(rows), None), (len(rows) + 1, " \t"), (len(rows) + 2, ""), (len(rows) + 3, "only two"), (len(rows) + 4, "Only\ntwo")]

    def shingles(text: str | None) -> set:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = [shingles(t) for _, t in rows]
    links = [(a, b) for a in range(len(sets)) for b in range(a) if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_duplicate_groups(docs).collect()}
    least = _groups(links, len(rows))
    assert got == {i: (len(sets[i]), least[i], least[i] == i) for i in range(len(rows))}
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_members_meet_although_all_their_buckets_have_strangers_as_centres(spark):
    # Signatures as of two short texts around a passage, and of long texts that hold it and agree on one band each.
    draw = np.random.default_rng(4)
    signatures = draw.integers(-2**31, 2**31, (2 + 12 * 300, BANDS, BAND_ROWS))
    signatures[1, :12] = signatures[0, :12]
    signatures[np.arange(2, len(signatures)), np.arange(len(signatures) - 2) % 12] = np.tile(signatures[0, :12], (300, 1))
    rows = [(i.to_bytes(2), s) for i, s in enumerate(signatures.reshape(len(signatures), -1).tolist())]
    classes = spark.createDataFrame(rows, "set_key binary, minima array<int>")
    clusters = {bytes(r["node"]): r["component"] for r in _candidate_clusters(classes, Scratch(spark, "test")).collect()}
    assert set(clusters) == {rows[0][0], rows[1][0]} and len(set(map(bytes, clusters.values()))) == 1


def test_near_duplicates_without_a_key(spark):
    text = "one two three four five six seven"
    docs = spark.createDataFrame([(None, text), (4, text), (None, "a b"), (4, text), (7, text)], "doc_id long, text string")
    got = Counter((r["doc_id"], r["component_id"], r["kept"]) for r in near_duplicate_groups(docs).collect())
    assert got == {(None, 4, False): 1, (4, 4, True): 2, (None, None, True): 1, (7, 4, False): 1}


def test_benchmark_matches_equal_brute_force(spark):
    draw = np.random.default_rng(2)
    items = [(n, " ".join(_sentence(draw, size))) for n, size in enumerate((30, 13, 5, 40, 1))] + [(5, None), (6, "..."), (None, "q " * 20)]
    passage = items[0][1].split()
    near = passage[:13]
    near[3], near[4] = near[4], near[3]
    texts = [
        " ".join(_sentence(draw, 50) + passage[4:22] + _sentence(draw, 9)), " ".join(passage[:12]), items[1][1].upper(),
        f"x {items[2][1]} y {items[2][1]}", " ".join(near), None, "", "q " * 30, " ".join(_sentence(draw, 4000)) + " " + items[3][1],
    ]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id int, text string")
    bench = spark.createDataFrame(items, "item_id int, text string")
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    got = {r["doc_id"]: r for r in benchmark_matches(docs, bench).collect()}
    for i, text in enumerate(texts):
        own, hit, found = words(text), set(), set()
        for item, said in ((n, words(t)) for n, t in items):
            for at in range(max(1, len(said) - 12)) if said else ():
                window = said[at:at + 13]
                for start in range(len(own) - len(window) + 1):
                    if own[start:start + len(window)] == window:
                        hit.update(range(start, start + len(window)))
                        found |= {str(item)} - {"None"}
        assert (got[i]["n_words"], got[i]["n_hit"], got[i]["items"]) == (len(own), len(hit), sorted(found)), i
    assert got[4]["near_items"] == ["0"] and got[0]["near_items"] == []
    assert benchmark_matches(docs, bench.limit(0)).agg({"n_hit": "sum"}).first()[0] == 0


def test_top_vectors_equal_brute_force(spark):
    draw = np.random.default_rng(3)
    vectors = [draw.normal(size=6).round(1).tolist() for _ in range(150)]
    vectors[7:11] = [vectors[3]] * 4
    rows = [*enumerate(vectors), (200, None), (220, [1.0, None] * 3), (240, [float("nan")] * 6), (None, vectors[0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = sorted(tuple(r) for r in top_inner_products(table, table["vec_id"] % 20 == 0, k=9).collect())
    scaled = np.floor(64 * np.array(vectors))
    want = []
    for q in range(0, 150, 20):
        scores = scaled @ scaled[q]
        best = sorted((i for i in range(150) if i != q), key=lambda i: (-scores[i], i))[:9]
        want += [(q, rank + 1, i, int(scores[i])) for rank, i in enumerate(best)]
    assert got == want
    found = top_inner_products(table, table["vec_id"] % 20 == 0, k=9)
    assert found.count() == len(want)
    assert sorted(tuple(r) for r in found.select("vec_id", "score").collect()) == sorted(w[2:] for w in want)
    assert top_inner_products(table.limit(0), table["vec_id"] % 20 == 0).count() == 0


def test_reading_stops_early_for_clear_winners():
    draw = np.random.default_rng(4)
    many = draw.normal(size=(4000, 4))
    many[:5] = 50
    places, scores, read = best_of_block(np.ones((1, 4)), np.array([-1]), SortedLists(many), np.arange(4000), 5)[0]
    assert places.tolist() == [0, 1, 2, 3, 4] and scores.tolist() == [200.0] * 5 and read < 4


def test_most_queries_stop_before_the_last_list(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/sf0.01/embeddings.parquet").where("embedding is not null").orderBy("vec_id").collect()
    vectors, ids = np.floor(64 * np.array([r["embedding"] for r in rows], float)), np.array([r["vec_id"] for r in rows])
    asking = ids % 20 == 0
    found = best_of_block(vectors[asking], ids[asking], SortedLists(vectors), ids)
    assert np.mean([read < vectors.shape[1] for *_, read in found]) > 0.5
    for (places, scores, _), query, own in zip(found, vectors[asking], ids[asking]):
        exact = vectors @ query
        best = sorted((i for i in range(len(ids)) if ids[i] != own), key=lambda i: (-exact[i], ids[i]))[:20]
        assert places.tolist() == best and scores.tolist() == exact[best].tolist()


def _targets(sizes: dict[str | None, int], most: float = 3) -> dict[str | None, float]:
    """Shares by weight, filling one round of full sources after another."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    left, free, targets = sum(sizes.values()), set(order), {}
    while free:
        unit = left / sum(weight[s] for s in free)
        full = {s for s in free if unit * weight[s] > most * sizes[s]}
        if not full:
            return targets | {s: unit * weight[s] for s in free}
        targets |= {s: most * sizes[s] for s in full}
        left, free = left - most * sum(sizes[s] for s in full), free - full
    return targets


def test_targets_of_few_and_of_very_many_sources(spark):
    draw = np.random.default_rng(9)
    many = {f"site{i}.example": int(n) for i, n in enumerate(draw.pareto(0.8, 100_000) * 20)}
    few = {"a": 100, "b": 10, "c": 890, None: 0}
    assert _targets(few) == pytest.approx({"a": 300, "b": 30, "c": 670, None: 0})
    for sizes in (few, {"a": 0, None: 0}, {"\uffff": 5, "\U00010000": 500, "a": 500}, many):
        sources = spark.createDataFrame(pd.DataFrame({"source": list(sizes), "size": list(sizes.values())}), "source string, size long")
        rated = source_targets(sources, Scratch(spark, "targets")).withColumn("rate", balanced_rate(F.col("size"), F.col("target"))).toPandas()
        want = _targets(sizes)
        assert len(rated) == len(sizes)
        assert rated["target"].tolist() == pytest.approx([want[s] for s in rated["source"]])
        # Before rounding, the rates meet the targets.
        assert (rated["rate"] * rated["size"]).tolist() == pytest.approx(rated["target"].tolist(), rel=1e-9)


def test_copies_meet_their_targets(spark):
    draw = np.random.default_rng(5)
    rows = [(i, "w " * int(draw.integers(0, 300)), ("a", "b", "c", None)[min(i % 9, 3)], "x") for i in range(900)]
    docs = spark.createDataFrame([*rows, (None, None, "a", "x")], "doc_id int, text string, source string, mix string")
    got = with_copies(docs).collect()
    taken: dict = defaultdict(int)
    for r in got:
        taken[r["source"]] += r["mix"]["copies"] * r["mix"]["size"]
        assert r["mix"]["copies"] <= 3
    targets = {r["source"]: r["mix"]["target"] for r in got}
    assert all(abs(taken[s] - t) <= 300 for s, t in targets.items())
    assert math.fsum(targets.values()) == pytest.approx(sum(len(t.split()) for _, t, *_ in rows))
    again = with_copies(docs.repartition(3)).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))
    assert with_copies(docs.limit(0)).count() == 0


def test_scores_tell_unseen_good_documents_from_bad(spark, data_root):
    folder = f"{data_root}/sf0.01"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    scored = target_scores(docs, labels.where("quality = 1 and doc_id % 2 = 0").select("doc_id"))
    rows = scored.join(labels.where("doc_id % 2 = 1"), "doc_id").select("quality", "score").collect()
    good, bad = (np.array([r["score"] for r in rows if r["quality"] == q]) for q in (1, 0))
    assert (good[:, None] > bad).mean() > 0.9
    odd = spark.createDataFrame([(1, None), (None, "abc"), (2, "")], "doc_id long, text string")
    assert {tuple(r) for r in target_scores(odd, odd.limit(0).select("doc_id")).collect()} == {(1, 0, 0.0), (None, 3, 0.0), (2, 0, 0.0)}


def test_the_language_stage_runs_its_network_once(spark, data_root):
    folder = f"{data_root}/sf0.001"
    staged = corpus_pipeline.keep_known_languages(spark, spark.read.parquet(f"{folder}/documents.parquet"), folder)
    plan = staged._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_pipeline_stages_take_effect(spark, data_root):
    folder = f"{data_root}/sf0.001"
    table = spark.read.parquet(f"{folder}/documents.parquet")
    item = spark.read.parquet(f"{folder}/benchmark.parquet").first()["text"]
    texts = {  # made-up rows, one for each stage to act on
        -1: "12 34", -2: None, -3: item, -4: "the key is password=abcdef123 and that is all there is to say here today",
    }
    extra = table.limit(4).collect()
    made = spark.createDataFrame([{**r.asDict(), "doc_id": k, "text": t} for r, (k, t) in zip(extra, texts.items())], table.schema)
    docs, seen = table.union(made).union(table.limit(5)), []
    for name, stage in corpus_pipeline.STAGES:
        docs = Scratch(spark, "test").save(stage(spark, docs, folder), name)
        assert docs.columns == table.columns
        seen.append({r["doc_id"]: r["text"] for r in docs.collect()})
        if name == "near_duplicates":
            assert docs.count() == len(seen[-1])
        if name == "secrets":
            assert docs.where("text is not null and n_chars != length(text)").isEmpty()
    assert {r["doc_id"] for r in table.collect()} | {-3, -4} == set(seen[0])
    assert -3 in seen[1] and -3 not in seen[2]
    assert "[REDACTED]" in seen[3][-4] and "abcdef" not in seen[3][-4]
    groups = {r["component_id"] for r in jobs.document_near_duplicates(spark, folder).collect()}
    assert {k for k in seen[1] if k >= 0} == groups
