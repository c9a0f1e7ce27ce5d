"""Token counts of whole texts by byte-pair merging.

The merger keeps the symbols of a piece of text in a linked list and the
mergeable neighbours in a heap.  It pops the pair with the best rank (the
leftmost of equals), joins it and pushes the pairs this makes possible.  Every
merge removes one symbol, so the count is the initial symbols less the merges
and no token id is ever looked up.

The vocabulary is a sentencepiece model of type BPE with byte fallback: a
character outside the vocabulary stands for as many symbols as it has UTF-8
bytes.  No vocabulary entry joins a space mark to what stands before it, so
texts are cut there, and a count is computed once for each distinct cut.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE_MARK = "▁"
MODEL_FILE = "piece_bpe_32k.model"
#: Distinct text cuts whose counts a worker remembers, and the longest one it keeps.
REMEMBERED = 1 << 19
LONGEST_REMEMBERED = 64


def count_after_merges(symbols: str, ranks: dict[str, int]) -> int:
    """Symbols left when no neighbours can be joined any more.

    ``ranks`` maps each vocabulary entry to its rank, lower first.  A symbol is
    known by its first character; ``after`` and ``before`` link it to its
    neighbours, and ``pair`` holds the rank of joining it to the next one.
    """
    count = size = len(symbols)
    if not ranks.keys() >= set(symbols):
        count += sum(len(c.encode("utf-8", "replace")) - 1 for c in symbols if c not in ranks)
    rank_of = ranks.get
    after, before = list(range(1, size + 1)), list(range(-1, size - 1))
    pair = [rank_of(symbols[i:i + 2]) for i in range(size - 1)]
    pair.append(None)
    heap = [rank * size + i for i, rank in enumerate(pair) if rank is not None]
    heapify(heap)
    while heap:
        rank, left = divmod(heappop(heap), size)
        if pair[left] != rank:
            continue  # one of the two was joined elsewhere meanwhile
        right = after[left]
        after[left] = end = after[right]
        pair[left] = pair[right] = None
        count -= 1
        if end < size:
            before[end] = left
            pair[left] = rank = rank_of(symbols[left:after[end]])
            if rank is not None:
                heappush(heap, rank * size + left)
        previous = before[left]
        if previous >= 0:
            pair[previous] = rank = rank_of(symbols[previous:end])
            if rank is not None:
                heappush(heap, rank * size + previous)
    return count


class TokenCounter:
    """Counts the tokens of texts under one serialized sentencepiece model."""

    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(self.processor.get_piece_size())
        ordinary = [i for i in ids if not (self.processor.is_control(i) or self.processor.is_unknown(i) or self.processor.is_byte(i))]
        ordinary.sort(key=lambda i: -self.processor.get_score(i))
        self.ranks = {self.processor.id_to_piece(i): rank for rank, i in enumerate(ordinary)}
        if any(SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in self.ranks):
            raise ValueError("the vocabulary joins text across spaces")
        letters = {c for piece in self.ranks for c in piece}
        if not letters <= self.ranks.keys():
            raise ValueError("the vocabulary joins characters that it does not hold")
        self.cuts = re.compile(f"{SPACE_MARK}*[^{SPACE_MARK}]+|{SPACE_MARK}+")
        self.remembered = lru_cache(REMEMBERED)(self._count)

    def _count(self, cut: str) -> int:
        return count_after_merges(cut, self.ranks)

    def count(self, text: str | None) -> int:
        """Tokens of ``text`` without begin, end or other added tokens."""
        if not text:
            return 0
        cuts = self.cuts.findall(self.processor.normalize(text))
        return sum(self.remembered(c) if len(c) <= LONGEST_REMEMBERED else self._count(c) for c in cuts)


@lru_cache(2)
def _counter(model: bytes) -> TokenCounter:
    return TokenCounter(model)


def read_model(folder: str | None = None, name: str = MODEL_FILE) -> bytes:
    """The model file in ``folder`` (default: the environment's ``TOKENIZER_DIR``)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def with_token_counts(docs: DataFrame, model: bytes, text: str = "text", into: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens of each whole ``text`` in column ``into``.

    A null or empty text has 0 tokens.  A column named ``into`` is replaced; all
    other columns and repeated rows stay as they are.
    """

    @F.pandas_udf("long")
    def tokens(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = _counter(model)
        for part in parts:
            yield part.map(counter.count, na_action=None).astype("int64")

    return docs.withColumn(into, tokens(F.col(text)))
