"""Secrets in texts: known shapes, and strings that pass for random.

Known shapes are named assignments, access keys and long hexadecimal runs.
Other secrets have no shape but look random, so long unbroken strings go
through a battery of tests in the smallest encoding that holds their letters:

* chi-squared: are the letters of the alphabet equally frequent?
* runs: do letters of its upper and lower half alternate as chance has them?
* serial correlation: does a letter tell anything about the next?

A string that fails any test is not random.  The others are weighed against a
model of ordinary writing, which knows how often letters follow each other and
how seldom writing changes between digits, signs, lower and upper case.  How much
likelier the string is as a random one bounds the probability that writing looks
as random.  Many long words are tested in a corpus, so this probability is
held to the Benjamini-Hochberg bound on false discoveries over all documents,
separately for each length class: short strings carry little evidence and must
not ride on the discoveries among long ones.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASSIGNMENT = re.compile(
    r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX_RUN = re.compile(r"[0-9a-f]{24,}")
UNBROKEN = re.compile(r"[A-Za-z0-9+/_-]{20,}")
#: Kinds of spans in the order in which equal starts are listed.
KINDS = ("assign", "access", "hex", "random")

LOWER, UPPER, DIGITS = string.ascii_lowercase, string.ascii_uppercase, string.digits
#: Encodings from the smallest alphabet to the largest; letters in the order of their values.
ALPHABETS = (
    DIGITS + "abcdef",
    DIGITS + "ABCDEF",
    UPPER + "234567",
    DIGITS + LOWER,
    DIGITS + UPPER,
    DIGITS + UPPER + LOWER,
    UPPER + LOWER + DIGITS + "+/",
    UPPER + LOWER + DIGITS + "-_",
)
#: Half bits that a letter costs after another in writing: a row of a to z for each letter before it.
#: Counted in English, German, French and Spanish text; three in ten letters follow
#: regardless of the one before, as where words are joined.
LETTER_COSTS = """
    ad799hee8hi9c8bff8796ekhgh afbc4efdaah7fb5fgbccagigag 9gce8hg36kfbfb8ghbc9bhliji 9fcc3hge7kkcgb6ghcbc9hlhhh
    8eaa8eed8hi9c6bde679aejdgb 8ba97bcb8ed9da7ce8999cfeec 5bcd4fdb9gfbe8befbaa9ehfge 7bae4hdb8jebdb8cdaa9bcfhie
    9d8c4ddeagjbb77eeaa7celhkh 5cbb5ccbaddbcaaccabaacdcdc adbc2edc9eecdabcebabbedeee 6fcc5ffe5ik6eb9ggcabbhjidi
    9ece3hge4kkdebabhcccbhlhjh 8c996h8d9gfabb9dda95adlihf acbb9cee8gicc4bdf87a7gghjh 4gdd75gebkjafb6dh9cachlhfh
    becd9fedbggcebcefbcb2fgfgf 6bac4hcc9hebcaadf899bdjife 9d6c6hdc9ejbcbaddaa57gligh 6dce4hf87kgcebaeg7babejif9
    9dbd4dedakhac5bcf9a9cfl8kg 7fcd4ffd4ggceb9ffccccfhfgf 9dbc8ed46eebda7ddbbbbeeeee 5d8c6edc9eebca98c9b8bcedee
    8c8b7edc9eeac978db88bdceee 8b9b5dcc9cbbbaadcaba6dfedd
""".split()
#: Bits for the kind of the next character (lower case, upper case, digit, sign) after each kind.
KIND_COSTS = ((0.42, 3.5, 4.5, 3.5), (1.2, 1.2, 5, 4), (5, 5, 0.3, 3), (0.7, 2.5, 2.5, 5.3))
#: Bits for a character of each kind where no letter of the same word stands before it.
PLAIN_COSTS = (math.log2(26), math.log2(26), math.log2(10), 2)


def _writing_costs() -> np.ndarray:
    """Bits of each ASCII character (column) after each other one (row) in ordinary writing."""
    costs = np.zeros((128, 128))
    kinds = (LOWER, UPPER, DIGITS, "+/_-")
    for i, before in enumerate(kinds):
        for j, after in enumerate(kinds):
            for a in before:
                for b in after:
                    # An upper-case letter after a lower-case one begins a word.
                    same_word = i < 2 and j <= i
                    letter = int(LETTER_COSTS[ord(a.lower()) - 97][ord(b.lower()) - 97], 36) / 2 if same_word else PLAIN_COSTS[j]
                    costs[ord(a), ord(b)] = KIND_COSTS[i][j] + letter
    return costs


WRITING_COSTS = _writing_costs()
#: Bits for the first character: one of all that a string may hold.
FIRST_COST = 6
#: A string counts as not random if the battery gives less than this.
BATTERY_LEVEL = 0.001
FALSE_DISCOVERIES = 0.01
#: Steps of evidence per factor of ten, and the last step.
STEPS, LAST_STEP = 4, 400

SPANS = "array<struct<kind:string,start:int,end:int>>"


def _two_sided(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def battery(values: np.ndarray, letters: int) -> float:
    """Probability that random letters do worse on the worst of the three tests."""
    n = len(values)
    counts = np.bincount(values, minlength=letters)
    chi2, free = float(letters / n * (counts.astype(float) ** 2).sum() - n), letters - 1
    spread = 2 / (9 * free)
    uniform = 0.5 * math.erfc(((chi2 / free) ** (1 / 3) - 1 + spread) / math.sqrt(2 * spread)) if chi2 > 0 else 1.0
    high = values >= letters / 2
    ups = int(high.sum())
    downs = n - ups
    if not ups or not downs:
        return min(1.0, 3 * 2.0 ** (1 - n))
    expected = 2 * ups * downs / n + 1
    variance = (expected - 1) * (expected - 2) / (n - 1)
    runs = _two_sided((1 + int((high[1:] != high[:-1]).sum()) - expected) / math.sqrt(variance)) if variance > 0 else 1.0
    centred = values - values.mean()
    total = float((centred**2).sum())
    serial = _two_sided(float((centred[1:] * centred[:-1]).sum()) / total * math.sqrt(n)) if total else 0.0
    return min(1.0, 3 * min(uniform, runs, serial))


def evidence(candidate: str) -> int:
    """Steps of evidence that ``candidate`` is random and not writing; 0 for none.

    The step is ``STEPS`` times the decimal logarithm of how much likelier the
    candidate is as random letters of its alphabet than as ordinary writing.  Writing
    reaches a ratio of r with a probability of at most 1 / r.  Numbers count as writing.
    """
    used = set(candidate)
    alphabet = next((a for a in ALPHABETS if used <= set(a)), None)
    if alphabet is None or used <= set(DIGITS):
        return 0
    codes = np.frombuffer(candidate.encode("ascii"), np.uint8)
    as_writing = FIRST_COST + float(WRITING_COSTS[codes[:-1], codes[1:]].sum())
    as_random = len(candidate) * math.log2(len(alphabet)) + math.log2(len(ALPHABETS))
    step = int((as_writing - as_random) * math.log10(2) * STEPS)
    if step <= 0:
        return 0
    value_of = np.zeros(128, np.int64)
    value_of[[ord(c) for c in alphabet]] = range(len(alphabet))
    if battery(value_of[codes], len(alphabet)) < BATTERY_LEVEL:
        return 0
    return min(LAST_STEP, step)


def length_class(candidate: str) -> int:
    return len(candidate).bit_length() * 2 + (len(candidate) >> (len(candidate).bit_length() - 2) & 1)


def known_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of known shape, each kind leftmost and without overlaps."""
    found = [("assign", *m.span()) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in ACCESS_KEY.finditer(text)]
    return found + [("hex", *m.span()) for m in HEX_RUN.finditer(text)]


def secret_spans(text: str | None, needed: dict[int, int]) -> list[tuple[str, int, int]]:
    """All spans by start, then kind.  ``needed``: steps of evidence by length class."""
    if not text:
        return []
    found = known_spans(text)
    if needed:
        covered = bytearray(len(text)) if found else b""
        for _, start, end in found:
            covered[start:end] = b"\1" * (end - start)
        for m in UNBROKEN.finditer(text):
            start, end = m.span()
            if 1 in covered[start:end]:
                continue
            if evidence(m[0]) >= needed.get(length_class(m[0]), LAST_STEP + 1):
                found.append(("random", start, end))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def evidence_needed(docs: DataFrame, text: str = "text", rate: float = FALSE_DISCOVERIES) -> dict[int, int]:
    """Steps of evidence that each length class needs, from every text of ``docs``.

    A string counts once however often it stands in the corpus, as its copies are no
    further evidence.  The driver gets counts by length class and step only.
    """

    def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            strings = sorted({c for value in batch["text"].to_pylist() if value for c in UNBROKEN.findall(value)})
            yield pa.RecordBatch.from_pydict({
                "length": pa.array(map(length_class, strings), pa.int32()),
                "step": pa.array(map(evidence, strings), pa.int32()),
                "string": pa.array(strings, pa.string()),
            })

    rows = (
        docs.select(F.col(text).cast("string").alias("text"))
        .mapInArrow(test, "length int, step int, string string")
        .groupBy("length", "step").agg(F.count_distinct("string").alias("n"))
        .collect()
    )
    needed = {}
    for length in {r["length"] for r in rows}:
        own = sorted(((r["step"], r["n"]) for r in rows if r["length"] == length), reverse=True)
        tested, found = sum(n for _, n in own), 0
        for step, n in own:
            found += n
            if step and tested * 10 ** (-step / STEPS) <= rate * found:
                needed[length] = step
    return needed


def with_secret_spans(docs: DataFrame, text: str = "text", into: str = "spans",
                      rate: float = FALSE_DISCOVERIES) -> DataFrame:
    """``docs`` with the secrets of each whole ``text``: kind, start and end (exclusive) in characters.

    A null or empty text has none.  Two passes read the texts: one to set the
    evidence that random strings need, one to find the spans.  Repeated rows get
    equal spans; a column named ``into`` is replaced, others stay.
    """
    needed = evidence_needed(docs, text, rate)

    @F.pandas_udf(SPANS)
    def spans(part: pd.Series) -> pd.Series:
        return part.map(lambda t: [{"kind": k, "start": a, "end": b} for k, a, b in secret_spans(t, needed)])

    return docs.withColumn(into, spans(F.col(text).cast("string")))


def redact(text: str, spans: list[tuple[str, int, int]], mark: str) -> str:
    """``text`` with each stretch of touching spans replaced by ``mark``."""
    kept, at = [], 0
    for _, start, end in sorted(spans, key=lambda s: s[1]):
        if start >= at:
            kept += [text[at:start], mark]
        at = max(at, end)
    return "".join([*kept, text[at:]])


def redact_secrets(docs: DataFrame, text: str = "text", mark: str = "[REDACTED]",
                   rate: float = FALSE_DISCOVERIES) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; no row goes and null stays null."""
    needed = evidence_needed(docs, text, rate)

    @F.pandas_udf("string")
    def clean(part: pd.Series) -> pd.Series:
        return part.map(lambda t: redact(t, found, mark) if t and (found := secret_spans(t, needed)) else t)

    return docs.withColumn(text, clean(F.col(text).cast("string")))
