"""Benchmark passages in a training corpus, found through a positional inverted index.

The corpus is indexed in segments of some thousand documents: for every word of
a segment the index holds all its positions, counted through the segment with a
gap between documents so that no phrase runs from one into the next.  A benchmark
window of consecutive words is looked up from its rarest word on: the positions
of that word are kept only where the next rarer word stands close enough, and so
on.  What survives is a proximity match, and an exact phrase match if all words
also stand at their own offsets.

Segments bound the length of every list, also of words that are in all documents,
and a document lies in one segment whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from kestrel.llm.text_arrays import PLAIN, split_words, stretches
from kestrel.sources.scratch import Scratch

WINDOW = 13
#: How many further words may stand between those of a proximity match.
SLACK = 7
#: Benchmark items that are looked up in one pass over the index.
PASS_ITEMS = 10_000


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """Do at least a twentieth of the words, and at least one, stand in benchmark passages?"""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def _index(batches: Iterator[pa.RecordBatch], gap: int) -> Iterator[pa.RecordBatch]:
    """Postings of each segment, and one row without a word that lists its documents."""
    segment = TaskContext.get().partitionId() << 32
    for batch in batches:
        for start, length in stretches(batch.column("text")):
            words = split_words(batch.column("text").slice(start, length), PLAIN)
            sizes = np.diff(words.starts)
            gaps = gap * np.arange(length)
            positions = np.arange(len(words.codes)) + np.repeat(gaps, sizes)
            counts = np.bincount(words.codes, minlength=len(words.vocabulary))
            ends = np.cumsum([0, *counts, length]).astype(np.int32)
            values = np.concatenate([positions[np.argsort(words.codes, kind="stable")], words.starts[:-1] + gaps])
            no_list = np.zeros(len(counts) + 1, np.int32)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(len(counts) + 1, segment)),
                pa.concat_arrays([words.vocabulary.cast(pa.string()), pa.nulls(1, pa.string())]),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(values.astype(np.int32))),
                pa.ListArray.from_arrays(pa.array([*no_list, length], pa.int32()), pa.array(sizes.astype(np.int32))),
                pa.ListArray.from_arrays(pa.array([*no_list, length], pa.int32()), batch.column("id").slice(start, length)),
            ], ["segment", "word", "positions", "sizes", "ids"])
            segment += 1


def build_index(docs: DataFrame, key: str, text: str, scratch: Scratch, gap: int = WINDOW + SLACK) -> DataFrame:
    """The positional index of every ``text``, written once: segments must not change between reads.

    The row of a segment that has no word lists its documents: where each starts,
    its ``sizes`` in words and its ``ids``.
    """
    rows = docs.select(F.col(key).alias("id"), F.col(text).cast("string").alias("text"))
    columns = StructType.fromDDL("segment long, word string, positions array<int>, sizes array<int>")
    columns = columns.add("ids", ArrayType(rows.schema["id"].dataType))
    return scratch.save(rows.mapInArrow(lambda batches: _index(batches, gap), columns), "index")


def _near(sorted_positions: np.ndarray, around: np.ndarray, reach: int) -> np.ndarray:
    """For each of ``around``: is one of the positions at most ``reach`` away?"""
    at = np.searchsorted(sorted_positions, around - reach)
    return (at < len(sorted_positions)) & (sorted_positions[np.minimum(at, len(sorted_positions) - 1)] <= around + reach)


def _holds(sorted_positions: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    at = np.minimum(np.searchsorted(sorted_positions, wanted), len(sorted_positions) - 1)
    return sorted_positions[at] == wanted


def find_window(window: list[str], postings: dict[str, np.ndarray], slack: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of exact occurrences, and positions of the rarest word with all others close by."""
    none = np.zeros(0, np.int64)
    if not all(w in postings for w in window):
        return none, none
    order = sorted(range(len(window)), key=lambda i: len(postings[window[i]]))
    close = postings[window[order[0]]]
    for i in order[1:]:
        close = close[_near(postings[window[i]], close, len(window) - 1 + slack)]
        if not len(close):
            return none, none
    exact = close - order[0]
    for i in order[1:]:
        exact = exact[_holds(postings[window[i]], exact + i)]
    return exact, close


def windows_of(words: list[str], size: int) -> list[list[str]]:
    """All stretches of ``size`` words; the whole if it is shorter, none without words."""
    return [words[i:i + size] for i in range(max(1, len(words) - size + 1))] if words else []


def _matches(segment: pa.Table, items: list[tuple[str, list[str]]], size: int, slack: int) -> Iterator[dict]:
    """Documents of one segment that hold a window of an item, with the places of all words hit."""
    segment = segment.combine_chunks()
    lists = segment["positions"].chunk(0)
    postings = {w: lists[i].values.to_numpy().astype(np.int64) for i, w in enumerate(segment["word"].to_pylist())}
    starts = postings.pop(None)
    for item, words in items:
        exact: dict[int, set[int]] = {}
        close: set[int] = set()
        for window in windows_of(words, size):
            found, near = find_window(window, postings, slack)
            close.update((np.searchsorted(starts, near, "right") - 1).tolist())
            for doc, at in zip((np.searchsorted(starts, found, "right") - 1).tolist(), found.tolist()):
                first = at - int(starts[doc])
                exact.setdefault(doc, set()).update(range(first, first + len(window)))
        for doc in close:
            yield {"doc": doc, "item": item, "hit": sorted(exact.get(doc, ()))}


def _look_up(index: DataFrame, items: DataFrame, window: int, slack: int) -> DataFrame:
    """Matches of a bounded number of items in all segments."""
    rows = items.collect()
    words = split_words(pa.array([r["text"] for r in rows], pa.string()), PLAIN)
    spoken = [(r["item"], words.of(i)) for i, r in enumerate(rows)]
    wanted = index.sparkSession.createDataFrame([(w,) for w in words.vocabulary.to_pylist()], "word string")
    kind = pa.schema([("segment", pa.int64()), ("doc", pa.int32()), ("item", pa.string()), ("hit", pa.list_(pa.int32()))])

    def look(segment: pa.Table) -> pa.Table:
        number = segment["segment"][0].as_py()
        return pa.Table.from_pylist([{"segment": number, **m} for m in _matches(segment, spoken, window, slack)], kind)

    postings = index.select("segment", "word", "positions")
    needed = postings.join(F.broadcast(wanted), "word", "left_semi").select("segment", "word", "positions")
    listed = postings.where("word is null")
    return needed.union(listed).groupBy("segment").applyInArrow(look, "segment long, doc int, item string, hit array<int>")


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                      item_key: str = "item_id", item_text: str = "text", window: int = WINDOW,
                      slack: int = SLACK) -> DataFrame:
    """Per row of ``docs``: which benchmark items it repeats, and how many of its words that covers.

    Columns: ``key``; ``n_words``; ``n_hit``, words inside an exact occurrence of a
    window of any item; ``items``, the items with such windows; and ``near_items``,
    those of which the words of a window stand close together but nowhere in
    order.  Item keys are listed as text, distinct and sorted; null keys are left
    out.  An item shorter than a window is one window whole.  Null texts have no
    words and match nothing; repeated rows and keys are judged each for itself.
    """
    scratch = Scratch(docs.sparkSession, "decontamination")
    index = build_index(docs, key, text, scratch, window + slack)
    items = benchmark.select(F.col(item_key).cast("string").alias("item"), F.col(item_text).cast("string").alias("text"))
    passes = max(1, -(-items.count() // PASS_ITEMS))
    turn = F.pmod(F.xxhash64("item", "text"), F.lit(passes))
    matches = reduce(DataFrame.union, [_look_up(index, items.where(turn == n), window, slack) for n in range(passes)])
    exact = F.size("hit") > 0
    per_document = scratch.save(
        matches.groupBy("segment", "doc").agg(
            F.size(F.array_distinct(F.flatten(F.collect_list("hit")))).cast("long").alias("n_hit"),
            F.array_sort(F.collect_set(F.when(exact, F.col("item")))).alias("items"),
            F.array_sort(F.collect_set(F.when(~exact, F.col("item")))).alias("near_items"),
        ),
        "matches",
    )
    listed = index.where("word is null").select("segment", F.posexplode(F.arrays_zip("ids", "sizes")).alias("doc", "of"))
    none = F.array().cast("array<string>")
    return listed.join(per_document, ["segment", "doc"], "left").select(
        F.col("of.ids").alias(key),
        F.col("of.sizes").cast("long").alias("n_words"),
        F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", none).alias("items"),
        F.coalesce(F.array_except("near_items", "items"), none).alias("near_items"),
    )
