"""Exact top-k inner products by reading sorted lists without random access.

Vectors are cut into blocks.  In a block every dimension is a list of its
components in order.  A query reads the lists one after another, those of its
largest components first, and adds up what they contribute to each vector's score.
What is still unread bounds the score from both sides: it cannot exceed the product
of the remaining lengths of query and vector, nor what the ends of the unread lists
allow.  Reading stops once few enough vectors can still reach the k-th best lower
bound; those that can have their scores resolved in full.

Many queries of a block read at once, so their sums and bounds are matrix products.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.sources.scratch import Scratch

SCALE = 64
K = 20
#: Vectors and queries of a block, and queries whose bounds are held at once.
BLOCK_VECTORS, BLOCK_QUERIES, AT_ONCE = 8192, 1024, 128
#: Shares of the lists after which bounds are drawn.
STOPS = (0.5, 0.7, 0.8, 0.9)
#: Contenders at which scores are resolved instead of reading on: per result, or as a share of the block.
CONTENDERS, CONTENDING_SHARE = 8, 1 / 16


def scaled(vector: Column) -> Column:
    """``floor(64 * x)`` of each component; null if one is null or not finite."""
    values = F.transform(vector, lambda x: x.cast("double"))
    finite = F.forall(values, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(values, lambda x: F.floor(x * SCALE).cast("long")))


class SortedLists:
    """The components of a block of vectors, one sorted list for each dimension."""

    def __init__(self, vectors: np.ndarray):
        self.vectors, self.squares = vectors, vectors * vectors
        self.lengths = self.squares.sum(axis=1)
        ends = np.sort(vectors, axis=0)[[0, -1]]
        self.least, self.most = ends

    def bounds(self, queries: np.ndarray, read: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest possible scores when each query has read the lists marked in its row of ``read``."""
        known = (queries * read) @ self.vectors.T
        rest = queries * ~read
        unread = np.sqrt(np.maximum(self.lengths - read.astype(queries.dtype) @ self.squares.T, 0))
        unread *= np.sqrt((rest * rest).sum(axis=1))[:, None] * 1.0001  # above any rounding
        at_ends = rest * self.least, rest * self.most
        low, high = np.minimum(*at_ends).sum(axis=1)[:, None], np.maximum(*at_ends).sum(axis=1)[:, None]
        return known + np.maximum(-unread, low), known + np.minimum(unread, high)


def best_of_block(queries: np.ndarray, query_ids: np.ndarray, lists: SortedLists, ids: np.ndarray,
                  k: int = K) -> list[tuple[np.ndarray, np.ndarray, int]]:
    """For each query the places and scores of its ``k`` best vectors, and how many lists it read.

    Equal scores go to the smaller id.
    """
    n, width = lists.vectors.shape
    enough = max(CONTENDERS * k, int(n * CONTENDING_SHARE))
    results: list = [None] * len(queries)
    turn = np.argsort(np.argsort(-np.abs(queries), axis=1, kind="stable"), axis=1, kind="stable")
    active = np.arange(len(queries))
    for stop in [*(int(width * share) for share in STOPS), width]:
        waiting = []
        for part in np.array_split(active, -(-len(active) // AT_ONCE)) if len(active) else []:
            if stop < width:
                lower, upper = lists.bounds(queries[part], turn[part] < stop)
            else:
                lower = upper = queries[part] @ lists.vectors.T
            own = query_ids[part, None] == ids
            lower[own] = -np.inf
            upper[own] = -np.inf
            kth = np.partition(lower, n - k, axis=1)[:, n - k] if n > k else np.full(len(part), -np.inf)
            for query, scores, reach, least in zip(part.tolist(), lower, upper, kth):
                contenders = np.flatnonzero((reach >= least) & (reach > -np.inf))
                if stop < width and len(contenders) > enough:
                    waiting.append(query)
                    continue
                final = scores[contenders] if stop == width else lists.vectors[contenders] @ queries[query]
                best = np.lexsort((ids[contenders], -final))[:k]
                results[query] = contenders[best], final[best], stop
        active = np.array(waiting, np.int64)
    return results


def _matrix(vectors: pa.ChunkedArray, width: int, kind: type) -> np.ndarray:
    """Rows of ``width`` components; shorter vectors end in zeros."""
    lists = vectors.combine_chunks()
    sizes = np.asarray(lists.value_lengths())
    out = np.zeros((len(lists), width), kind)
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def _search(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    names = ["query", "query_id", "vec_id", "score"]
    if not len(queries) or not len(vectors):
        return pa.table([pa.array([], pa.int64())] * 4, names)
    width = max(np.asarray(v.combine_chunks().value_lengths()).max() for v in (queries["asked"], vectors["vector"]))
    wide, all_ = _matrix(queries["asked"], width, np.float64), _matrix(vectors["vector"], width, np.float64)
    if width * max(np.abs(wide).max(initial=0), np.abs(all_).max(initial=0)) ** 2 < 1 << 24:
        wide, all_ = wide.astype(np.float32), all_.astype(np.float32)  # still exact
    ids, query_ids = vectors["id"].to_numpy(), queries["asking_id"].to_numpy()
    found = best_of_block(wide, query_ids, SortedLists(all_), ids, k)
    sizes = [len(places) for places, *_ in found]
    return pa.table([
        pa.array(np.repeat(queries["query"].to_numpy(), sizes)), pa.array(np.repeat(query_ids, sizes)),
        pa.array(ids[np.concatenate([places for places, *_ in found])]),
        pa.array(np.concatenate([scores for _, scores, _ in found]).astype(np.int64)),
    ], names)


def top_inner_products(vectors: DataFrame, is_query: Column, key: str = "vec_id", vector: str = "embedding",
                       k: int = K) -> DataFrame:
    """The ``k`` best rows for every row where ``is_query`` holds: ``query_id``, ``rank``, ``vec_id``, ``score``.

    All rows but those with the query's own key compete, all of them if there are
    fewer than ``k``.  Components count as ``floor(64 * x)``; scores are exact up to
    2^53.  Equal scores rank by key.  Rows with a null key take no part, nor do
    vectors that are null or hold a null or non-finite component; a missing tail
    counts as zeros.  Rows that repeat a key compete, and are searched for, one by
    one.
    """
    rows = vectors.select(
        F.col(key).cast("long").alias("id"), scaled(F.col(vector)).alias("vector"), is_query.alias("asks"),
        F.monotonically_increasing_id().alias("row"),
    ).where("id is not null and vector is not null")
    scratch = Scratch(vectors.sparkSession, "vector-search")
    rows = scratch.save(rows, "rows")
    n, n_asking = rows.select(F.count("*"), F.count_if("asks")).first()
    vector_blocks, query_blocks = -(-n // BLOCK_VECTORS), -(-n_asking // BLOCK_QUERIES)

    def spread(table: DataFrame, name: str, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return table.withColumns({
            own: F.pmod(F.xxhash64(name), F.lit(max(blocks, 1))),
            other: F.explode(F.sequence(F.lit(0), F.lit(max(others, 1) - 1)).cast("array<long>")),
        }).groupBy("vector_block", "query_block")

    # Names of their own: both sides come from one table, of which Spark would else prune columns that one side needs.
    asking = rows.where("asks").select(F.col("id").alias("asking_id"), F.col("vector").alias("asked"), F.col("row").alias("query"))
    asked = spread(asking, "query", "query_block", query_blocks, "vector_block", vector_blocks)
    every = spread(rows.drop("asks"), "row", "vector_block", vector_blocks, "query_block", query_blocks)
    found = asked.cogroup(every).applyInArrow(
        lambda queries, block: _search(queries, block, k), "query long, query_id long, vec_id long, score long"
    )
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
