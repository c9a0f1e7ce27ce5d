"""Keep or block web pages by their address.

Rules name a host and a path prefix and settle every address they fit.  All
other addresses are judged by their vocabulary: an Aho-Corasick automaton finds
all listed terms in one pass, a term counts only where it stands as a word of
its own, and one strict term or several different soft terms block the page.
Strict terms count as listed; soft ones, which never decide alone, also in the plural.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Terms that block an address alone, and terms that are harmless one at a time.
STRICT_TERMS = ("casino", "escort", "hentai", "jackpot", "porn", "porno", "pornhub", "viagra", "xxx", "warez")
SOFT_TERMS = (
    # English
    "adult", "bet", "betting", "bonus", "cheap", "crack", "dating", "discount", "farm", "free", "gambling", "hot", "keygen", "loan",
    "lottery", "nude", "pharmacy", "pill", "poker", "replica", "roulette", "sex", "sexy", "slot", "spam", "torrent", "webcam", "win",
    # German, French, Spanish
    "billig", "gewinnspiel", "glücksspiel", "gratis", "kostenlos", "kredit", "nackt", "sportwetten", "wetten",
    "gratuit", "loterie", "pharmacie", "rencontre", "sexe",
    "apuesta", "barato", "desnuda", "farmacia", "lotería", "préstamo", "sexo",
)
SOFT_HITS = 2

VERDICT = "host string, path string, rule string, verdict string, strict_terms array<string>, soft_terms array<string>"
ASCII_LOWER = {c: c + 32 for c in range(65, 91)}


class Rule(NamedTuple):
    """``verdict`` for all pages of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


def split_url(url: str | None) -> tuple[str, str]:
    """Host in lower case and path of ``url``; both empty without ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    end = min((i for c in "?#" if (i := rest.find(c)) >= 0), default=len(rest))
    host, slash, path = rest[:end].partition("/")
    return host.translate(ASCII_LOWER), slash + path


def longest_rule(host: str, path: str, rules: dict[str, list[Rule]]) -> Rule | None:
    """The longest rule that fits; of equals the one with the longer host.  ``rules`` go by host."""
    fits, rest = [], host
    while rest:
        fits += [r for r in rules.get(rest, ()) if path.startswith(r.path)]
        rest = rest.partition(".")[2]
    return max(fits, key=lambda r: (len(r.host) + len(r.path), len(r.host)), default=None)


def build_vocabulary(strict: Iterable[str], soft: Iterable[str]) -> ahocorasick.Automaton:
    """An automaton over the lower-case terms and the plurals of soft ones.

    A term in both lists is strict only.  A plural counts as its singular, so both together are
    one hit, unless it is listed itself.
    """
    hard = {t.lower(): (t.lower(), True) for t in strict if t}
    single = {t.lower(): (t.lower(), False) for t in soft if t and t.lower() not in hard}
    terms = {t + "s": found for t, found in single.items()} | single | hard
    automaton = ahocorasick.Automaton()
    for written, found in terms.items():
        automaton.add_word(written, (written, *found))
    if terms:
        automaton.make_automaton()
    return automaton


def terms_in(address: str, vocabulary: ahocorasick.Automaton) -> tuple[list[str], list[str]]:
    """Different strict and soft terms that stand between characters other than letters and digits."""
    found: tuple[set, set] = (set(), set())
    if len(vocabulary):
        for last, (written, term, is_strict) in vocabulary.iter(address):
            first = last - len(written) + 1
            if not address[max(first - 1, 0):first].isalnum() and not address[last + 1:last + 2].isalnum():
                found[not is_strict].add(term)
    return sorted(found[0]), sorted(found[1])


def with_url_verdicts(pages: DataFrame, rules: Iterable[Rule], url: str = "url", into: str = "judged",
                      strict: Iterable[str] = STRICT_TERMS, soft: Iterable[str] = SOFT_TERMS,
                      soft_hits: int = SOFT_HITS) -> DataFrame:
    """``pages`` with a struct ``into``: host, path, rule (host and path, or null), verdict and terms found.

    ``verdict`` is ``allow`` or ``block``.  A null address and one without
    ``://`` have an empty host and path; such text is still searched for terms.
    Every row is judged alone: repeated rows get equal verdicts, a column named
    ``into`` is replaced and all others stay.
    """
    by_host: dict[str, list[Rule]] = {}
    for rule in rules:
        by_host.setdefault(rule.host, []).append(rule)
    strict, soft = tuple(strict), tuple(soft)

    @F.pandas_udf(VERDICT)
    def judged(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        vocabulary = build_vocabulary(strict, soft)

        def judge(address: str | None) -> tuple:
            host, path = split_url(address)
            rule = longest_rule(host, path, by_host)
            hard, mild = terms_in((address or "").lower(), vocabulary)
            own = "block" if hard or len(mild) >= soft_hits else "allow"
            return host, path, rule and rule.host + rule.path, rule.verdict if rule else own, hard, mild

        for part in parts:
            yield pd.DataFrame(
                [judge(address) for address in part],
                columns=["host", "path", "rule", "verdict", "strict_terms", "soft_terms"],
            )

    return pages.withColumn(into, judged(F.col(url).cast("string")))
