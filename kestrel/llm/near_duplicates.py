"""Groups of near-duplicate documents: MinHash bands, checked on full shingle sets.

Two documents are linked if the sets of their word 5-grams have a Jaccard
similarity of at least 0.75; a group is a connected component of links.

1. Every document gets the minima of many universal hash functions over its
   shingles.  Documents with equal sets form a class and go on as one.
2. Classes that agree on all minima of a band meet in a bucket.  Each is compared
   with one member of its bucket, on the signatures only and with a wide margin;
   those that fail are compared again in buckets of two bands, then three, and so on.
   What hangs together that way is a cluster that may hold links.
3. Clusters are cut into blocks, and each pair of blocks is checked on the full
   sets.  Of the links found, those are kept that connect something new.
4. Connected components of these links are the groups.

With 32 bands of 4 minima, a pair at 0.75 shares no band in 5 of a million cases.
"""

from __future__ import annotations

import hashlib
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.components import components
from kestrel.llm.text_arrays import SPACED, split_words, text_udf
from kestrel.sources.scratch import Scratch

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
BANDS, BAND_ROWS = 32, 4
#: Share of equal minima below which two members of a bucket met by chance.
CHANCE_AGREEMENT = 0.3
#: Documents and shingles of a block that is checked against another at once.
BLOCK_DOCUMENTS, BLOCK_SHINGLES = 1024, 1 << 19

_random = np.random.default_rng(20240229)
FACTORS = _random.integers(1, 1 << 63, BANDS * BAND_ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
SHIFTS = _random.integers(0, 1 << 63, BANDS * BAND_ROWS, dtype=np.uint64)
WORD_FACTORS = _random.integers(1, 1 << 63, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

SIGNED = pa.struct([("n_shingles", pa.int64()), ("set_key", pa.binary()), ("minima", pa.list_(pa.int32()))])


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """Sorted distinct 64-bit hashes of the shingles of each text.

    A text of fewer than five words has its whole word sequence as one shingle;
    a null text and one without words have none.
    """
    words = split_words(texts, SPACED)
    hashes, starts = words.hashes(), words.starts.tolist()
    windows = np.zeros(max(len(hashes) - SHINGLE_WORDS + 1, 0), np.uint64)
    for i, factor in enumerate(WORD_FACTORS):
        windows += hashes[i:i + len(windows)] * factor
    windows ^= windows >> np.uint64(32)
    sets = []
    for start, end in zip(starts, starts[1:]):
        if end - start >= SHINGLE_WORDS:
            sets.append(np.unique(windows[start:end - SHINGLE_WORDS + 1]))
        elif end > start:
            few = hashes[start:end] * WORD_FACTORS[:end - start]
            sets.append(few.sum(dtype=np.uint64, keepdims=True) + np.uint64(end - start))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def minima(sets: list[np.ndarray], most: int = 1 << 16) -> np.ndarray:
    """For each non-empty set the upper 32 bits of its least value under each hash function."""
    out = np.empty((len(sets), len(FACTORS)), np.uint32)
    sizes = np.array([len(s) for s in sets])
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // most)) + 1 if len(sets) else []
    for part in np.split(np.arange(len(sets)), cuts):
        if len(part):
            values = np.concatenate([sets[i] for i in part])
            starts = np.concatenate([[0], np.cumsum(sizes[part])[:-1]])
            hashed = np.empty_like(values)
            for k, (factor, shift) in enumerate(zip(FACTORS, SHIFTS)):
                np.multiply(values, factor, out=hashed)
                hashed += shift
                out[part, k] = np.minimum.reduceat(hashed, starts) >> np.uint64(32)
    return out


def _sign(texts: pa.Array) -> pa.Array:
    sets = shingle_sets(texts)
    sizes = np.array([len(s) for s in sets])
    empty = sizes == 0
    keys = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
    signatures = minima([s for s in sets if len(s)]).view(np.int32)
    ends = np.concatenate([[0], np.cumsum(~empty) * signatures.shape[1]]).astype(np.int32)
    lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(signatures.ravel()))
    return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), lists], fields=list(SIGNED))


def _hash_set(texts: pa.Array) -> pa.Array:
    return pa.array([s.view(np.int64) for s in shingle_sets(texts)], pa.list_(pa.int64()))


def _links(block: pa.Table) -> pa.Table:
    """Links among the documents of one or two blocks that join parts not yet joined."""
    block = block.sort_by("node")
    nodes, lists = block["node"].combine_chunks(), block["shingles"].combine_chunks()
    sizes = np.asarray(lists.value_lengths())
    values = lists.flatten().to_numpy(zero_copy_only=False)
    owner = np.repeat(np.arange(len(nodes)), sizes)
    order = np.argsort(values, kind="stable")
    grouped, owner_of = values[order], owner[order]
    first, last = np.searchsorted(grouped, values, "left"), np.searchsorted(grouped, values, "right")
    shared = last - first > 1
    part = np.arange(len(nodes))
    found = []
    starts = np.concatenate([[0], np.cumsum(sizes)])
    for i in range(len(nodes)):
        own = np.arange(starts[i], starts[i + 1])[shared[starts[i]:starts[i + 1]]]
        if not len(own):
            continue
        common = np.zeros(len(nodes), np.int64)
        for a, b in zip(first[own].tolist(), last[own].tolist()):
            common[owner_of[a:b]] += 1
        union = sizes[i] + sizes - common
        for j in np.flatnonzero((100 * common >= SIMILARITY_PERCENT * union) & (part != part[i])).tolist():
            if part[j] != part[i]:
                found.append((i, j))
                part[part == part[j]] = part[i]
    ends = np.array(found, np.int64).reshape(-1, 2)
    return pa.table({"u": nodes.take(pa.array(ends[:, 0])), "v": nodes.take(pa.array(ends[:, 1]))})


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: ``key``, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest ``key`` that can be reached over links, the
    row's own included; ``kept`` says that it is the row's own.  A text without words is
    linked with nothing.  A row without a key joins the groups of others but
    cannot name one: alone, it has a null component and is kept.  Rows with equal
    keys are documents of their own, all of them kept if their key names the group.
    """
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    rows = docs.select(F.col(key).alias("id"), F.col(text).cast("string").alias("text"))
    signed = scratch.save(
        rows.select("id", F.xxhash64("text").alias("text_hash"), text_udf(_sign, SIGNED)("text").alias("s"))
        .select("id", "text_hash", "s.*"),
        "signed",
    )
    classes = scratch.save(
        signed.where("set_key is not null").groupBy("set_key").agg(
            F.min("id").alias("least_id"), F.min(F.struct("id", "text_hash")).alias("sample"),
            F.first("n_shingles").alias("n_shingles"), F.first("minima").alias("minima"),
        ),
        "classes",
    )
    clusters = _candidate_clusters(classes, scratch)
    groups = components(_verified_links(rows, classes, clusters, scratch), scratch, "groups")
    named = classes.select("set_key", "least_id").join(
        groups.withColumnRenamed("node", "set_key"), "set_key", "left"
    ).select("set_key", "least_id", F.coalesce("component", "set_key").alias("component"))
    least = scratch.save(named.groupBy("component").agg(F.min("least_id").alias("component_id")), "least")
    labels = scratch.save(named.join(least, "component").select("set_key", "component_id"), "labels")
    return signed.select("id", "n_shingles", "set_key").join(labels, "set_key", "left").select(
        F.col("id").alias(key),
        "n_shingles",
        F.when(F.col("set_key").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col(key) == F.col("component_id"), F.col("component_id").isNull()))


def _narrower(members: DataFrame) -> DataFrame:
    """Each of ``members`` in every bucket that asks for one more band than its own; ``shared`` has a bit per band."""
    bands = F.transform(
        F.sequence(F.lit(0), F.lit(BANDS - 1)),
        lambda b: F.struct(
            F.call_function("shiftleft", F.lit(1).cast("long"), b).alias("bit"),
            F.xxhash64(b, F.slice("minima", b * BAND_ROWS + 1, BAND_ROWS)).alias("hash"),
        ),
    )
    more = F.col("more")
    return members.select("u", "bucket", "shared", F.explode(bands).alias("more")).where(
        F.col("shared").bitwiseAND(more.bit) == 0
    ).select("u", F.col("bucket").bitwiseXOR(more.hash).alias("bucket"), F.col("shared").bitwiseOR(more.bit).alias("shared"))


def _candidate_clusters(classes: DataFrame, scratch: Scratch) -> DataFrame:
    """``(node, component)`` of classes that hang together by buckets and similar signatures.

    Two members that belong together may both be strangers to the centre of their
    bucket.  Those that fail against it therefore meet again in narrower buckets,
    one for each further band, until no two are left in any.  That ends: members
    with enough bands in common agree on more than ``CHANCE_AGREEMENT``.
    """
    minima_of = classes.select("set_key", "minima")
    whole = F.lit(0).cast("long")
    buckets = _narrower(minima_of.select(F.col("set_key").alias("u"), "minima", whole.alias("bucket"), whole.alias("shared")))
    # A different member for each bucket, so that no class depends on a single comparison.
    centre = F.min(F.struct(F.xxhash64("u", "bucket"), F.col("u").alias("v"))).alias("centre")
    equal = F.size(F.filter(F.zip_with("minima_u", "minima_v", lambda a, b: a == b), lambda same: same))
    alike, step = [], 0
    while True:
        centres = scratch.save(
            buckets.groupBy("bucket").agg(centre, F.count("*").alias("n")).where("n > 1").select("bucket", "centre.v", "n"),
            f"centres-{step}",
        )
        if step and centres.isEmpty():
            break
        met = scratch.save(buckets.join(centres, "bucket").where("u != v"), f"met-{step}")
        one = met.select("u", "v").distinct().join(minima_of.toDF("u", "minima_u"), "u").join(minima_of.toDF("v", "minima_v"), "v")
        judged = scratch.save(
            one.select("u", "v", (equal >= CHANCE_AGREEMENT * BANDS * BAND_ROWS).alias("alike")), f"judged-{step}"
        )
        alike.append(judged.where("alike").select("u", "v"))
        # In a bucket of two, the one that failed has nobody left to meet.
        failed = met.where("n > 2").join(judged.where("not alike"), ["u", "v"]).select("u", "bucket", "shared")
        again = failed.join(minima_of.withColumnRenamed("set_key", "u"), "u")
        buckets = scratch.save(_narrower(again).distinct(), f"buckets-{step}")
        scratch.drop(f"centres-{step}", f"met-{step}", *([f"buckets-{step - 1}"] if step else []))
        step += 1
    clusters = components(reduce(DataFrame.union, alike), scratch, "clusters")
    scratch.drop(f"centres-{step}", f"buckets-{step - 1}", *(f"judged-{i}" for i in range(step)))
    return clusters


def _verified_links(rows: DataFrame, classes: DataFrame, clusters: DataFrame, scratch: Scratch) -> DataFrame:
    """Links ``(u, v)`` between classes that connect each cluster's true groups."""
    inside = scratch.save(
        clusters.join(classes.withColumnRenamed("set_key", "node").drop("minima"), "node"), "inside"
    )
    sizes = scratch.save(
        inside.groupBy("component").agg(
            F.ceil(F.greatest(F.count("*") / BLOCK_DOCUMENTS, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks")
        ),
        "sizes",
    )
    placed = inside.join(sizes, "component").select(
        F.col("sample.id").alias("id"), F.col("sample.text_hash").alias("text_hash"), "node", "component", "blocks",
        F.pmod(F.xxhash64("node"), "blocks").cast("int").alias("block"),
    )
    texts = rows.withColumn("text_hash", F.xxhash64("text"))
    same = texts["id"].eqNullSafe(placed["id"]) & (texts["text_hash"] == placed["text_hash"])
    one_each = placed.join(texts, same).select("node", "component", "blocks", "block", "text").dropDuplicates(["node"])
    shingles = text_udf(_hash_set, pa.list_(pa.int64()))("text").alias("shingles")
    sets = scratch.save(one_each.select("node", "component", "blocks", "block", shingles), "sets")
    cells = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda other: F.struct(F.least("block", other).alias("low"), F.greatest("block", other).alias("high")),
    )
    spread = sets.select("node", "component", "shingles", F.explode(cells).alias("cell"))
    return spread.groupBy("component", "cell").applyInArrow(_links, "u binary, v binary")
