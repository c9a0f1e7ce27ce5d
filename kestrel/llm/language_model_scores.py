"""How much more a document sounds like a target collection than like the corpus.

Two n-gram models over one vocabulary, the 256 byte values, are counted from the
texts: one from the target documents and one from all.  They are matched: same
order, same smoothing, and the counts of the larger are scaled to the size of the
smaller.  A document's score is the mean difference of their losses per byte.

The counts grow with the corpus and never meet in one place.  Documents are dealt
into blocks of bounded size; a block asks for the loss differences of just the
n-grams that its documents hold.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from kestrel.llm.text_arrays import stretches
from kestrel.sources.scratch import Scratch

ORDER = 5
#: Occurrences of a context that weigh as much as the frequency of single bytes.
PRIOR = 50.0
BLOCK_BYTES = 16 << 20
#: Text of a block that is turned into numbers at once, which takes some forty times as much memory.
STRETCH_BYTES = 2 << 20


def byte_grams(texts: pa.Array, order: int = ORDER) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of the texts with the ``order - 1`` before it as one number, and the bytes of each text.

    Zeros stand before the first byte.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    _, offsets, data = texts.buffers()
    start = np.frombuffer(offsets, np.int64)[texts.offset] if len(texts) else 0
    said = np.frombuffer(data, np.uint8)[start:start + sizes.sum()] if sizes.sum() else np.zeros(0, np.uint8)
    at = np.arange(len(said)) + np.repeat((np.arange(len(sizes)) + 1) * (order - 1), sizes)
    padded = np.zeros(len(said) + len(sizes) * (order - 1), np.int64)
    padded[at] = said
    grams = padded[at]
    for back in range(1, order):
        grams |= padded[at - back] << (8 * back)
    return grams, sizes


def _counts(docs: pa.Table, target: pa.Table) -> pa.Table:
    """Occurrences of each n-gram of a block, in its target documents and in all."""
    found = []
    is_target = pc.is_in(docs["key"], target["key"].combine_chunks()).to_numpy()
    texts = docs["text"].combine_chunks()
    for start, length in stretches(texts, STRETCH_BYTES):
        grams, sizes = byte_grams(texts.slice(start, length))
        values, place = np.unique(grams, return_inverse=True)
        wanted = np.repeat(is_target[start:start + length], sizes)
        found.append(pd.DataFrame({"gram": values, "target": np.bincount(place[wanted], minlength=len(values)), "every": np.bincount(place, minlength=len(values))}))
    kind = pa.schema([("block", pa.int64()), ("gram", pa.int64()), ("target", pa.int64()), ("every", pa.int64())])
    if not found:
        return kind.empty_table()
    counts = pd.concat(found).groupby("gram", as_index=False).sum()
    return pa.Table.from_pandas(counts.assign(block=docs["block"][0].as_py()), kind, preserve_index=False)


def _score(docs: pa.Table, model: pa.Table) -> pa.Table:
    """Bytes and mean loss difference of each document of a block."""
    texts = docs["text"].combine_chunks()
    known, gain = pd.Index(model["gram"].to_numpy()), model["gain"].to_numpy()
    bytes_, scores = [np.zeros(0, np.int64)], [np.zeros(0)]
    for start, length in stretches(texts, STRETCH_BYTES):
        grams, sizes = byte_grams(texts.slice(start, length))
        owner = np.repeat(np.arange(length), sizes)
        total = np.bincount(owner, gain[known.get_indexer(grams)], length) if len(grams) else np.zeros(length)
        bytes_.append(sizes)
        scores.append(total / np.maximum(sizes, 1))
    return pa.table({"key": docs["key"], "n_tokens": np.concatenate(bytes_), "score": np.concatenate(scores)})


def loss_differences(counts: DataFrame, prior: float = PRIOR) -> DataFrame:
    """``(gram, gain)``: log-probability under the target model less that under the matched model of all."""
    grams = counts.groupBy("gram").agg(F.sum("target").alias("target"), F.sum("every").alias("every"))
    context, byte = F.shiftright("gram", 8), F.col("gram").bitwiseAND(255)
    contexts = grams.groupBy(context.alias("context")).agg(F.sum("target").alias("target_all"), F.sum("every").alias("every_all"))
    # At most 256 rows, and one.
    single = grams.groupBy(byte.alias("byte")).agg(F.sum("every").alias("single"))
    totals = grams.agg(F.sum("target").alias("target_size"), F.sum("every").alias("every_size"))
    joined = (
        grams.withColumns({"context": context, "byte": byte}).join(contexts, "context")
        .join(F.broadcast(single), "byte").join(F.broadcast(totals))
    )
    share = prior * F.col("single") / F.col("every_size")
    match = F.col("target_size") / F.col("every_size")
    target = (F.col("target") + share) / (F.col("target_all") + prior)
    every = (F.col("every") * match + share) / (F.col("every_all") * match + prior)
    return joined.select("gram", (F.log(target) - F.log(every)).alias("gain"))


def target_scores(docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: ``key``, ``n_tokens`` (bytes) and ``score``, higher for what resembles the target.

    ``target`` lists the keys of the target documents in column ``key``; repeats and
    nulls there say nothing.  A null or empty text has no tokens and score 0, and
    without any target document all scores are 0.  Repeated rows get equal scores.
    """
    scratch = Scratch(docs.sparkSession, "language-model")
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = F.lit(size // BLOCK_BYTES + 1)
    # The text decides on the block of rows without a key only, so a key finds its documents.
    block = F.pmod(F.coalesce(F.xxhash64(F.when(F.col("key").isNotNull(), F.col("key"))), F.xxhash64("text")), blocks)
    dealt = rows.withColumn("block", block)
    wanted = target.select(F.col(key).cast(rows.schema["key"].dataType).alias("key")).where("key is not null").distinct()
    counts = scratch.save(
        dealt.groupBy("block").cogroup(wanted.withColumn("block", F.pmod(F.xxhash64("key"), blocks)).groupBy("block"))
        .applyInArrow(_counts, "block long, gram long, target long, every long"),
        "counts",
    )
    model = counts.select("block", "gram").join(loss_differences(counts), "gram")
    schema = StructType([rows.schema["key"], StructField("n_tokens", LongType()), StructField("score", DoubleType())])
    scored = dealt.groupBy("block").cogroup(model.groupBy("block")).applyInArrow(_score, schema)
    return scored.withColumnRenamed("key", key)
