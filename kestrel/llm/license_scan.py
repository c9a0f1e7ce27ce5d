"""Licences that texts grant, found by their wording.

A template is the wording of a licence notice with marks: ``[[...]]`` may be left
out and ``<<n>>`` stands for up to ``n`` words of the author's own, such as
names and years.  All other words are mandatory.  Each template becomes an
automaton over words that accepts a stretch of text only if every mandatory
word is there in order.  Phrases that name a licence in passing are counted
beside the templates.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.text_arrays import PLAIN, Words, split_words, text_udf

#: Phrases that name a licence, and its label.
PHRASES = (
    ("under the mit license", "mit"),
    ("apache license version 2", "apache-2"),
    ("cc by nc", "cc-by-nc"),
)

_AS_IS = "[[as is]] [[“as is”]]"
_BSD_CONDITIONS = (
    "redistribution and use in source and binary forms with or without modification are permitted provided that the "
    "following conditions are met [[1]] redistributions of source code must retain the above copyright notice this list of "
    "conditions and the following disclaimer [[2]] redistributions in binary form must reproduce the above copyright notice "
    "this list of conditions and the following disclaimer in the documentation and or other materials provided with the "
    "distribution "
)
_BSD_ADVERTISING = (
    "[[3]] all advertising materials mentioning features or use of this software must display the following acknowledgement "
    "this product includes software developed by <<16>> "
)
_BSD_NAMES = (
    "[[3]] [[4]] neither the name of <<12>> nor the names of [[its]] [[their]] contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission "
)
_BSD_DISCLAIMER = (
    f"this software is provided by <<12>> {_AS_IS} and any express or implied warranties including but not limited to the "
    "implied warranties of merchantability and fitness for a particular purpose are disclaimed in no event shall <<12>> be "
    "liable for any direct indirect incidental special exemplary or consequential damages including but not limited to "
    "procurement of substitute goods or services loss of use data or profits or business interruption however caused and on "
    "any theory of liability whether in contract strict liability or tort including negligence or otherwise arising in any "
    "way out of the use of this software even if advised of the possibility of such damage"
)

#: Label of texts that reserve all rights.  Many licences open that way and then grant some, so any other label replaces it.
RESERVED = "proprietary"

#: Wording of common licences, in full, and of notices that are complete in themselves.
TEMPLATES = (
    ("mit", "released under the [[terms of the]] mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
            "documentation files [[the software]] [[the “software”]] to deal in the software without restriction including "
            "without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the "
            "software and to permit persons to whom the software is furnished to do so subject to the following conditions "
            "the above copyright notice and this permission notice [[including the next paragraph]] shall be included in all "
            f"copies or substantial portions of the software the software is provided {_AS_IS} without warranty of any kind "
            "express or implied including but not limited to the warranties of merchantability fitness for a particular "
            "purpose and noninfringement in no event shall <<12>> be liable for any claim damages or other liability whether "
            "in an action of contract tort or otherwise arising from out of or in connection with the software or the use or "
            "other dealings in the software"),
    ("apache-2", "licensed under the apache license version 2 [[0]]"),
    ("apache-2", "you may not use this file except in compliance with the license you may obtain a copy of the license at "
                 "[[http]] [[https]] www apache org licenses license 2 0"),
    ("gpl-3", "[[this work is]] licensed under the gnu general public license [[gpl]] version 3"),
    ("gpl", "is free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("lgpl", "is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license"),
    ("agpl", "is free software you can redistribute it and or modify it under the terms of the gnu affero general public license"),
    ("bsd", _BSD_CONDITIONS + _BSD_DISCLAIMER),
    ("bsd", _BSD_CONDITIONS + _BSD_NAMES + _BSD_DISCLAIMER),
    ("bsd", _BSD_CONDITIONS + _BSD_ADVERTISING + _BSD_NAMES + _BSD_DISCLAIMER),
    ("cc-by-nc", "licensed under [[a]] [[the]] [[creative commons]] cc by nc [[4 0]] [[3 0]]"),
    ("cc-by-nc", "licensed under a creative commons attribution noncommercial <<4>> license"),
    ("cc-by", "licensed under a creative commons attribution [[4 0]] [[3 0]] international license"),
    ("cc-by-sa", "licensed under a creative commons attribution sharealike [[4 0]] [[3 0]] <<2>> license"),
    ("isc", "permission to use copy modify [[and]] [[or]] distribute this software for any purpose with or without fee is "
            "hereby granted provided that the above copyright notice and this permission notice appear in all copies the "
            f"software is provided {_AS_IS} and <<12>> [[disclaims]] [[disclaim]] all warranties with regard to this software "
            "including all implied warranties of merchantability and fitness in no event shall <<12>> be liable for any "
            "special direct indirect or consequential damages or any damages whatsoever resulting from loss of use data or "
            "profits whether in an action of contract negligence or other tortious action arising out of or in connection "
            "with the use or performance of this software"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    (RESERVED, "copyright [[c]] <<8>> all rights reserved"),
)

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
MARKUP = re.compile(r"\[\[(.*?)\]\]|<<(\d+)>>|([^\[<]+)")
PLACE = pa.struct([("label", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
RESULT = pa.struct([
    ("n_words", pa.int64()), ("labels", pa.list_(pa.string())), ("score", pa.float64()),
    ("phrases", pa.list_(PLACE)), ("notices", pa.list_(PLACE)),
])


class Automaton(NamedTuple):
    """States run from 0 to the accepting last one; ``steps`` has ``(word or None for any, next)`` for each."""

    label: str
    steps: list[list[tuple[str | None, int]]]
    skips: list[list[int]]
    mandatory: list[str]

    def reachable(self, states: set[int]) -> set[int]:
        """``states`` and all that follow without reading a word."""
        found, fresh = set(states), list(states)
        while fresh:
            new = set(self.skips[fresh.pop()]) - found
            found |= new
            fresh += new
        return found

    def longest_match(self, words: list[str], start: int) -> int | None:
        """Where the longest accepted stretch from ``start`` ends, if there is one."""
        states, end = self.reachable({0}), None
        for at in range(start, len(words)):
            states = self.reachable({n for s in states for w, n in self.steps[s] if w is None or w == words[at]})
            if not states:
                break
            if len(self.steps) - 1 in states:
                end = at + 1
        return end


def compile_template(label: str, template: str) -> Automaton:
    """The automaton of ``template``, which must begin with a word."""
    steps: list[list] = [[]]
    skips: list[list] = [[]]
    mandatory: list[str] = []

    def read(word: str | None) -> None:
        steps[-1].append((word, len(steps)))
        steps.append([])
        skips.append([])

    for optional, free, fixed in MARKUP.findall(template.lower()):
        before = len(steps) - 1
        for word in [None] * int(free or 0) + WORD.findall(optional or fixed):
            read(word)
        last = len(steps) - 1
        if free:
            for state in range(before, last):
                skips[state].append(last)
        elif optional:
            skips[before].append(last)
        else:
            mandatory += WORD.findall(fixed)
    if not mandatory:
        raise ValueError(f"template without a mandatory word: {template!r}")
    return Automaton(label, steps, skips, mandatory)


def _phrase_places(words: Words, code_of: dict[str, int], phrase: list[str]) -> list[tuple[int, int]]:
    """``(text, position)`` wherever the words of ``phrase`` stand one after another."""
    if not phrase or not all(w in code_of for w in phrase) or len(words.codes) < len(phrase):
        return []
    found = np.flatnonzero(words.codes[: len(words.codes) - len(phrase) + 1] == code_of[phrase[0]])
    for i, word in enumerate(phrase[1:], 1):
        found = found[words.codes[found + i] == code_of[word]]
    texts = np.searchsorted(words.starts, found, "right") - 1
    inside = found + len(phrase) <= words.starts[texts + 1]
    return list(zip(texts[inside].tolist(), (found - words.starts[texts])[inside].tolist()))


def _notices(words: Words, code_of: dict[str, int], automaton: Automaton) -> Iterator[tuple[int, int, int]]:
    """``(text, start, end)`` of accepted stretches; only texts with the rarest mandatory word are read."""
    codes = [code_of.get(w) for w in automaton.mandatory]
    if None in codes:
        return
    places = min((np.flatnonzero(words.codes == c) for c in set(codes)), key=len)
    for text in np.unique(np.searchsorted(words.starts, places, "right") - 1).tolist():
        spoken = words.of(text)
        if set(automaton.mandatory) <= set(spoken):
            for start in range(len(spoken)):
                end = automaton.longest_match(spoken, start)
                if end is not None:
                    yield text, start, end


def _coverage(spans: list[tuple[int, int]]) -> int:
    """Words inside at least one span."""
    covered = reached = 0
    for start, end in sorted(spans):
        covered += max(0, end - max(reached, start))
        reached = max(reached, end)
    return covered


def _labels(places: list[tuple[int, int, str]]) -> list[str]:
    """Distinct labels in order."""
    labels = {label for *_, label in places}
    return sorted(labels - {RESERVED} or labels)


def with_licenses(docs: DataFrame, text: str = "text", into: str = "license",
                  phrases: tuple[tuple[str, str], ...] = PHRASES,
                  templates: tuple[tuple[str, str], ...] = TEMPLATES) -> DataFrame:
    """``docs`` with a struct ``into`` on the licences in each whole ``text``.

    The struct holds ``n_words``; ``labels``, distinct and sorted; ``score``, the
    share of the words that stand in a phrase or notice; every place of a
    phrase (``phrases``) and every accepted notice (``notices``), positions in
    words from 0 and ends exclusive.  A null or empty text has no words, no
    labels and score 0.  Repeated rows get equal results; a column named
    ``into`` is replaced and all others stay.
    """
    named = [(WORD.findall(p.lower()), label) for p, label in phrases]
    automata = [compile_template(label, template) for label, template in templates]

    def scan(texts: pa.Array) -> pa.Array:
        words = split_words(texts, PLAIN)
        code_of = words.code_of()
        said: list[list] = [[] for _ in range(len(texts))]
        granted: list[list] = [[] for _ in range(len(texts))]
        for phrase, label in named:
            for i, start in _phrase_places(words, code_of, phrase):
                said[i].append((start, start + len(phrase), label))
        for automaton in automata:
            for i, start, end in _notices(words, code_of, automaton):
                granted[i].append((start, end, automaton.label))
        place = lambda found: [{"label": label, "start": a, "end": b} for a, b, label in sorted(found)]
        return pa.array([
            {
                "n_words": n, "labels": _labels(a + b),
                "score": _coverage([x[:2] for x in a + b]) / n if n else 0.0,
                "phrases": place(a), "notices": place(b),
            }
            for n, a, b in zip(np.diff(words.starts).tolist(), said, granted)
        ], RESULT)

    return docs.withColumn(into, text_udf(scan, RESULT)(F.col(text).cast("string")))
