"""Words of whole Arrow text columns, without a Python object per word.

Both word rules lower-case A-Z and nothing else.  ``SPACED`` words are runs of
anything but space, tab, line feed, vertical tab, form feed and carriage
return.  ``PLAIN`` words are runs of ASCII letters, ASCII digits and any
character beyond ASCII.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type


def _byte_map(separators: list[int]) -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[separators] = 32
    return table


SPACED = _byte_map([0x20, *range(0x09, 0x0E)])
PLAIN = _byte_map([b for b in range(128) if not chr(b).isalnum()])


@dataclass
class Words:
    """Words of several texts in a row; text ``i`` has ``codes[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array

    def hashes(self) -> np.ndarray:
        """A 64-bit hash for each word position, the same in every process."""
        if not len(self.vocabulary):
            return np.zeros(0, np.uint64)
        return pd.util.hash_array(self.vocabulary.to_numpy(zero_copy_only=False), categorize=False)[self.codes]

    def of(self, text: int) -> list[str]:
        """The words of one text."""
        return self.vocabulary.take(pa.array(self.codes[self.starts[text]:self.starts[text + 1]])).to_pylist()

    def code_of(self) -> dict[str, int]:
        return {w: i for i, w in enumerate(self.vocabulary.to_pylist())}


def split_words(texts: pa.Array, rule: np.ndarray) -> Words:
    """The words of each text under ``SPACED`` or ``PLAIN``; null has none."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    if data is None or not len(texts):
        return Words(np.zeros(len(texts) + 1, np.int64), np.zeros(0, np.int32), pa.array([], pa.large_string()))
    mapped = pa.py_buffer(rule[np.frombuffer(data, np.uint8)])
    clean = pa.Array.from_buffers(pa.large_string(), len(texts), [None, offsets, mapped], offset=texts.offset)
    lists = pc.ascii_split_whitespace(clean)
    words = lists.flatten()
    real = pc.binary_length(words).to_numpy(zero_copy_only=False) > 0
    before = np.concatenate([[0], np.cumsum(real)])
    ends = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))])
    coded = words.filter(pa.array(real)).dictionary_encode()
    return Words(before[ends.astype(np.int64)], coded.indices.to_numpy(), coded.dictionary)


def stretches(texts: pa.Array, most_bytes: int = 8 << 20) -> list[tuple[int, int]]:
    """Cut ``texts`` into ``(start, length)`` of about ``most_bytes`` each, or one longer text."""
    if not len(texts):
        return []
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes.astype(np.int64)) // most_bytes
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def text_udf(compute: Callable[[pa.Array], pa.Array], kind: pa.DataType) -> Callable:
    """A column function that runs ``compute`` on bounded stretches of a text column."""

    @F.arrow_udf(from_arrow_type(kind))
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [compute(texts.slice(*part)) for part in stretches(texts)]
            yield pa.concat_arrays(parts) if parts else pa.array([], kind)

    return run
