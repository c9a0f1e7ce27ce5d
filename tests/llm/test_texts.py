"""Operators that judge each text or address alone, against the libraries and direct re-computation."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from kestrel.llm import jobs, language_id, license_scan, secret_scan, token_counts, url_filter
from kestrel.llm.text_arrays import PLAIN, SPACED, split_words, stretches

LOWER = {c: c + 32 for c in range(65, 91)}
ODD_TEXTS = [None, "", " ", "\t\n", "a", "É A\x00b  c", "漢字 かな　x", "👍🏽 ok", "Zz " * 3000]


@pytest.mark.parametrize("rule, pattern", [(SPACED, r"[^\x20\x09-\x0D]+"), (PLAIN, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")])
def test_words_equal_those_of_the_pattern(rule, pattern):
    for texts in (ODD_TEXTS, ODD_TEXTS[3:], []):
        words = split_words(pa.array(texts, pa.string()), rule)
        assert [words.of(i) for i in range(len(texts))] == [re.findall(pattern, (t or "").translate(LOWER)) for t in texts]


def test_stretches_cover_every_text_once():
    texts = pa.array(["x" * n for n in (5, 0, 30, 1, 1, 12)] + [None])
    parts = stretches(texts, 10)
    assert [i for start, n in parts for i in range(start, start + n)] == list(range(7)) and len(parts) > 2


def test_token_counts_equal_the_library(spark):
    model = token_counts.read_model()
    counter, library = token_counts.TokenCounter(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    draw = random.Random(3)
    made = ["".join(draw.choice(" ▁ab\nthe é漢👍0 <s>") for _ in range(draw.randint(1, 80))) for _ in range(2000)]
    texts = [*ODD_TEXTS, *made, "a" * 5000, "<s> </s> <unk> <0x0A>", "a ▁ b▁▁c"]
    assert [counter.count(t) for t in texts] == [len(library.encode(t or "")) for t in texts]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(ODD_TEXTS)], "doc_id int, text string, n_tokens string")
    got = token_counts.with_token_counts(docs, model).orderBy("doc_id").collect()
    assert [r["n_tokens"] for r in got] == [counter.count(t) for t in ODD_TEXTS]


def test_known_secrets_are_leftmost_and_long_enough():
    # Made-up credentials.
    text = 'Api_Key = "abc.def-1" token:abc token=token:abcdefgh AKIA' + "Z9" * 8 + " " + "0af" * 8 + " " + "0af" * 7
    spans = secret_scan.secret_spans(text, {})
    assert [(k, text[a:b]) for k, a, b in spans] == [
        ("assign", 'Api_Key = "abc.def-1'), ("access", "AKIA" + "Z9" * 8), ("hex", "0af" * 8),
    ]


def test_random_strings_are_found_among_ordinary_words(spark):
    draw = random.Random(5)
    # Made-up keys, and long words, numbers and identifiers that are none.
    keys = [base64.b64encode(draw.randbytes(36)).decode() for _ in range(60)]
    plain = ["donaudampfschifffahrtsgesellschaft", "1234567890-1234567890-123456", "get_user_by_name_and_address",
             "zzzzzzzzzzzzzzzzzzzzzzzz", "xyxyxyxyxyxyxyxyxyxyxyxyxyxy", "internationalization-and-localization"]
    texts = [f"see {k} and {draw.choice(plain)}" for k in keys] + [f"{w} here" for w in plain for _ in range(50)] + [None, "", keys[0]]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id int, text string")
    rows = {r["doc_id"]: r for r in secret_scan.with_secret_spans(docs).collect()}
    found = [[texts[i][s["start"]:s["end"]] for s in rows[i]["spans"]] for i in range(len(texts))]
    assert sum(found[i] == [k] for i, k in enumerate(keys)) >= 57
    assert not any(set(f) - set(keys) for f in found)
    assert found[-3:-1] == [[], []]
    cleaned = {r["doc_id"]: r["text"] for r in secret_scan.redact_secrets(docs).collect()}
    assert cleaned[len(texts) - 3] is None and cleaned[len(texts) - 1] == "[REDACTED]"
    assert secret_scan.with_secret_spans(docs.limit(0)).count() == 0


def test_rare_short_keys_are_found_among_many_long_words(spark):
    draw = random.Random(6)
    # Made-up keys of 20 to 32 characters, each kind under 1 % of the long strings.
    lower, upper, digits = secret_scan.LOWER, secret_scan.UPPER, secret_scan.DIGITS
    kinds = [(20, lower + upper + digits), (22, lower + upper + digits), (26, lower + digits), (32, upper + "234567"), (32, digits + "ABCDEF")]
    keys = ["".join(draw.choices(letters, k=n)) for n, letters in kinds for _ in range(20)]
    words = """account between customer delivery every folder great history invoice journey kitchen language morning number
        order people quality report server through update village window year zebra gesellschaft fahrt bonjour""".split()
    plain = set()
    while len(plain) < 15000:
        some = draw.choices(words, k=draw.randint(3, 5))
        plain.add(draw.choice(["_".join(some), "-".join(some), "/".join(some), "".join(w.title() for w in some), "".join(some) + "2024"]))
    texts = keys + sorted(w for w in plain if len(w) >= 20)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r["doc_id"] for r in secret_scan.with_secret_spans(docs).where("size(spans) > 0").collect()}
    for kind in range(len(kinds)):
        assert len(found & set(range(20 * kind, 20 * kind + 20))) >= 18, kinds[kind]
    assert len(found - set(range(len(keys)))) <= 2


def test_url_rules_then_vocabulary(spark):
    cases = {  # made-up addresses
        "http://WWW.Example.com/en/1?x": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "http://a.example.com/en/1": ("a.example.com", "/en/1", "example.com/en/", "block"),
        "http://example.com": ("example.com", "", None, "allow"),
        "https://badexample.net/fr/": ("badexample.net", "/fr/", "net/fr/", "block"),
        "https://casino.test/a": ("casino.test", "/a", None, "block"),
        "https://casinos.test/a": ("casinos.test", "/a", None, "allow"),
        "https://cheap.test/pills#top": ("cheap.test", "/pills", None, "block"),
        "https://cheap.test/cheap": ("cheap.test", "/cheap", None, "allow"),
        "https://a.test/free-bets": ("a.test", "/free-bets", None, "block"),
        "https://a.test/bet/bets": ("a.test", "/bet/bets", None, "allow"),
        "https://a.test/apuestas_gratis": ("a.test", "/apuestas_gratis", None, "block"),
        "mailto:x": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "x") for u in cases], "url string, host string")
    for row in url_filter.with_url_verdicts(pages, jobs.PAGE_RULES).collect():
        judged = row["judged"]
        assert (judged["host"], judged["path"], judged["rule"], judged["verdict"]) == cases[row["url"]], row["url"]


def test_terms_found_equal_a_search_for_each():
    draw, strict, soft = random.Random(8), ("ab", "b", "Ca"), ("a", "ab", "c", "cas", "é")
    vocabulary = url_filter.build_vocabulary(strict, soft)
    hard = {t.lower() for t in strict}
    forms = {t + "s": t for t in soft if t not in hard} | {t: t for t in soft} | {t: t for t in hard}
    for _ in range(3000):
        address = "".join(draw.choice("aabbccsé1-/.") for _ in range(draw.randint(0, 12)))
        found = {forms[word] for word in re.split(r"[-/.]", address) if word in forms}
        assert url_filter.terms_in(address, vocabulary) == (sorted(found & hard), sorted(found - hard)), address


def test_license_templates_and_phrases(spark):
    texts = [
        "Released under the terms of the MIT License.", "Released under the BSD MIT License.",
        "x under the mit license under the mit license", "Licensed under CC BY-NC 4.0.", None, "",
        "Copyright (c) 2020 A. Nobody. All rights reserved.", "copyright one two three four five six seven eight nine all rights reserved",
    ]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id int, text string")
    got = [r["license"] for r in license_scan.with_licenses(docs).orderBy("doc_id").collect()]
    assert [r["labels"] for r in got] == [["mit"], [], ["mit"], ["cc-by-nc"], [], [], ["proprietary"], []]
    assert [p["start"] for p in got[2]["phrases"]] == [1, 5] and got[2]["score"] == pytest.approx(8 / 9)
    assert got[0]["phrases"] == [] and got[0]["notices"][0]["end"] == 8 and got[4]["n_words"] == 0


def test_granted_rights_outweigh_reserved_ones(spark):
    opening = "Copyright (c) 2020 A. Nobody. All rights reserved. "
    bsd = next(t for label, t in license_scan.TEMPLATES if label == "bsd")
    grants = [re.sub(r"<<\d+>>", "the authors", re.sub(r"\[\[.*?\]\]", "", bsd)), *(
        f"This is free software; you can redistribute it and/or modify it under the terms of the GNU {kind} General Public License."
        for kind in ("Lesser", "Affero"))]
    docs = spark.createDataFrame([(i, opening + g) for i, g in enumerate(grants)], "doc_id int, text string")
    got = [r["license"]["labels"] for r in license_scan.with_licenses(docs).orderBy("doc_id").collect()]
    assert got == [["bsd"], ["lgpl"], ["agpl"]]


def test_a_changed_clause_takes_the_label_of_a_whole_license_away(spark):
    whole = [(label, re.sub(r"<<\d+>>", "the authors", re.sub(r"\[\[.*?\]\]", "", t)))
             for label, t in license_scan.TEMPLATES if "in no event" in t]
    assert [label for label, _ in whole] == ["mit", "bsd", "bsd", "bsd", "isc"]
    texts = [t for _, t in whole]
    texts += [re.sub("(the|this) software is provided", r"the software shall be used for good not evil \g<0>", t) for t in texts]
    texts += [t.replace("in no event", "in any event") for t in texts[:5]] + [t[:len(t) // 2] for t in texts[:5]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = [r["license"]["labels"] for r in license_scan.with_licenses(docs).orderBy("doc_id").collect()]
    assert got == [[label] for label, _ in whole] + [[]] * 15


def test_language_gradients_and_accuracy():
    draw = np.random.default_rng(0)
    model = language_id.train([("ab", "x"), ("cd", "y"), ("ef", "z")], steps=0)
    model.output[:] = draw.normal(size=model.output.shape)
    rows, truth, real = draw.integers(97, 105, (language_id.PIECE, 3)).astype(np.uint8), np.arange(3), np.array([64, 10, 64])

    def loss() -> float:
        odds = np.log(model.label(rows)[1][:, truth, truth].astype(float))
        return -(odds * (np.arange(len(rows))[:, None] < real)).sum() / real.sum()

    for values, slopes in zip(model.parameters(), language_id._slopes(model, rows, truth, real)):
        at = np.unravel_index(np.abs(slopes).argmax(), slopes.shape)
        start, ends = values[at], []
        for step in (0.01, -0.01):
            values[at] = start + step
            ends.append(loss())
        values[at] = start
        assert (ends[0] - ends[1]) / 0.02 == pytest.approx(slopes[at], rel=0.02, abs=1e-4)


def test_languages_of_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = jobs.document_languages(spark, folder).where("held_out").join(spark.read.parquet(f"{folder}/documents.parquet"), "doc_id")
    rows = got.select("lang", "lang_pred").collect()
    assert len(rows) > 150 and np.mean([r["lang"] == r["lang_pred"] for r in rows]) > 0.97
    model = language_id.train([("the cat", "en"), ("der Hund", "de")] * 20, steps=1)
    odd = spark.createDataFrame([(t, 1) for t in ODD_TEXTS + ["12 %"]], "text string, language int")
    named = {r["text"]: r["language"] for r in language_id.with_language(odd, model).collect()}
    assert all(named[t]["label"] == "und" and named[t]["score"] == 0 for t in (None, "", " ", "\t\n", "12 %"))
    assert named["a"]["label"] in ("en", "de") and 0 <= named["a"]["score"] <= 1
    unlabelled = odd.selectExpr("text", "cast(null as string) lang", "language doc_id")
    assert language_id.training_sample(unlabelled) == []


def test_pieces_cover_every_byte_of_long_and_empty_texts():
    texts = [None, "", "é" * 100, "x" * 64, "y" * 65, "z" * 5000]
    for chosen in (texts, texts[2:], [None], []):
        pieces = language_id.Pieces(pa.array(chosen, pa.string()))
        rows = pieces.rows(slice(None))
        for i, text in enumerate(chosen):
            mine = np.flatnonzero(pieces.owner == i)
            assert b"".join(rows[:pieces.real[p], p].tobytes() for p in mine) == (text or "").encode()
            assert all(not rows[pieces.real[p]:, p].any() for p in mine)


def test_every_language_is_learned_however_many_there_are(spark):
    docs = spark.range(2100).selectExpr("id doc_id", "concat('text ', id) text", "concat('l', id % 260) lang")
    sample = language_id.training_sample(docs)
    assert {language for _, language in sample} == {f"l{i}" for i in range(260)}
    assert len(language_id.train(sample, steps=1).languages) == 260


def test_jobs_give_digests(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    for row in jobs.document_secrets(spark, folder).collect():
        spans = [s for s in row["spans"].split(",") if s and not s.startswith("random")]
        assert row["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert row["n_assign"] + row["n_access"] + row["n_hex"] == len(spans)
    for row in jobs.document_token_counts(spark, folder).collect():
        assert row["n_bytes"] == len(docs[row["doc_id"]].encode()) and row["over_limit"] == (row["n_tokens"] > 4096)
    assert os.environ["TOKENIZER_DIR"]
