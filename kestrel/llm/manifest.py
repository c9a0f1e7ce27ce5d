"""A Merkle manifest: one digest for a whole dataset, and for each row the proof that it belongs.

Every row is a leaf; the leaves of a group form a tree, and the groups' roots form
the tree above them.  The digests travel by time-forward processing.  Nodes are
labelled by level and position, and a node's digest is a message to its parent's
label.  Spark's shuffle is the external priority queue: it delivers each level's
messages sorted by label, up to ``ARITY`` to a node, which then sends its own
digest on.  A reversed sweep starts at the root and delivers to every node what its
proof has beyond itself; the leaves come last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.operators.ordering import PART, PLACE, in_order, with_index
from kestrel.sources.scratch import Scratch

#: Neighbours that share a parent.
ARITY = 16
#: Characters of a digest.
DIGITS = 64
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
PROOF = "array<struct<left:string,right:string>>"


def row_digest(*fields: Column | str) -> Column:
    """Digest of a row: each field as its length in bytes, a colon and its text; null is a dash."""

    def spelled(field: Column | str) -> Column:
        text = (F.col(field) if isinstance(field, str) else field).cast("string")
        return F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(spelled, fields)), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and the digests beside its path give; another root means another leaf."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(step["left"], digest, step["right"]), 256))


def proof_digest(proof: Column) -> Column:
    """Digest of all digests of a proof, from the leaf's level up and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def _parent(index: Column) -> Column:
    return F.floor(index / ARITY).cast("long")


def _beside(run: Column, index: Column) -> Column:
    """The digests of a run on either side of the child at ``index``, as one step of a proof."""
    start = ((index % ARITY) * DIGITS).cast("int")
    rest = F.lit(ARITY * DIGITS)
    return F.array(F.struct(
        F.substring(run, F.lit(1), start).alias("left"), F.substring(run, start + DIGITS + 1, rest).alias("right"),
    ))


def _rise(leaves: DataFrame, scratch: Scratch, name: str) -> list[DataFrame]:
    """All levels above ``leaves``, up to where each tree has one node.

    Leaves have ``tree``, ``index``, ``digest`` and ``n``, the nodes that their tree has
    on their level; the levels also have ``run``, the digests that a node received.
    """
    levels, nodes = [], leaves
    widest = leaves.agg(F.max("n")).first()[0] or 0
    while widest > 1:
        message = F.struct("index", "digest")
        inbox = nodes.where("n > 1").groupBy("tree", _parent(F.col("index")).alias("parent"), "n").agg(
            F.array_sort(F.collect_list(message)).alias("messages"))
        run = F.array_join(F.col("messages.digest"), "")
        nodes = scratch.save(inbox.select(
            "tree", F.col("parent").alias("index"), F.sha2(run, 256).alias("digest"),
            F.ceil(F.col("n") / ARITY).cast("long").alias("n"), run.alias("run"),
        ), f"{name}-{len(levels) + 1}")
        levels.append(nodes)
        widest = -(-widest // ARITY)
    return levels


def _roots(leaves: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """The last node of each tree, whatever its level."""
    roots = leaves.where("n = 1").select("tree", "digest")
    for nodes in levels:
        roots = roots.union(nodes.where("n = 1").select("tree", "digest"))
    return roots


def _descend(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """For each node of the lowest level its ``run`` and what its children's proofs have beyond that run.

    ``above`` holds what is beyond each tree's root: ``tree`` and ``proof``.
    """
    lower = None
    for nodes in reversed(levels):
        rest = nodes.where("n = 1").join(above, "tree").select("tree", "index", "run", "proof")
        if lower is not None:
            parents = lower.select("tree", F.col("index").alias("parent"), F.col("run").alias("beside"), F.col("proof").alias("rest"))
            inner = nodes.where("n > 1").withColumn("parent", _parent(F.col("index"))).join(parents, ["tree", "parent"])
            proof = F.concat(_beside(F.col("beside"), F.col("index")), "rest").alias("proof")
            rest = rest.union(inner.select("tree", "index", "run", proof))
        lower = rest
    return lower


def _with_proofs(leaves: DataFrame, levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """``leaves`` with their ``proof`` up to and beyond the root of their tree."""
    alone = leaves.where("n = 1").join(above, "tree")
    if not levels:
        return alone
    parents = _descend(levels, above).select("tree", F.col("index").alias("parent"), "run", F.col("proof").alias("rest"))
    inner = leaves.where("n > 1").withColumn("parent", _parent(F.col("index"))).join(parents, ["tree", "parent"])
    proof = F.concat(_beside(F.col("run"), F.col("index")), "rest")
    return alone.union(inner.withColumn("proof", proof).select(*alone.columns))


def merkle_manifest(docs: DataFrame, group: str = "source", key: str = "doc_id", fields: tuple[str, ...] = FIELDS,
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per row of ``docs``: ``key``, ``group``, ``leaf``, ``subroot``, ``root``, ``proof``, and columns ``keep``.

    ``leaf`` is the digest of ``fields``.  Leaves of a group stand in order of key, null
    first, equal keys by digest; groups in order of their name's bytes, null first.
    Runs of ``ARITY`` neighbours become one node, level by level, to the group's
    ``subroot``; the subroots become ``root`` likewise.  ``proof`` lists per level the
    digests left and right of the leaf's path: ``folded_root`` gets back to the root.
    Repeated rows are leaves of their own.  No rows, no result.
    """
    scratch = Scratch(docs.sparkSession, "manifest")
    rows = docs.select(
        F.struct(F.col(group).alias("name")).alias("tree"), F.col(key).alias("key"), row_digest(*fields).alias("digest"),
        F.struct(F.lit(0).alias("_"), *keep).alias("kept"),
    )
    placed = with_index(in_order(rows, scratch, "sorted", "tree", "key", "digest"), "tree", "index")
    sizes = placed.groupBy("tree").agg(F.count("*").alias("n"))
    leaves = scratch.save(placed.drop(PLACE, PART).join(sizes, "tree"), "leaves")
    levels = _rise(leaves, scratch, "level")

    roots = in_order(_roots(leaves, levels), scratch, "subroots", "tree").withColumn("all", F.lit(0))
    listed = with_index(roots, "all", "index").select(F.col("tree").alias("of"), "index", "digest", F.lit(0).alias("tree"))
    tops = scratch.save(listed.join(listed.groupBy("tree").agg(F.count("*").alias("n")), "tree"), "tops")
    top_levels = _rise(tops, scratch, "top-level")
    root = _roots(tops, top_levels).select("tree", F.col("digest").alias("root"))
    nothing = root.select("tree", F.array().cast(PROOF).alias("proof"))
    above = scratch.save(_with_proofs(tops, top_levels, nothing).join(root, "tree").select(
        F.col("of").alias("tree"), F.col("digest").alias("subroot"), "root", "proof"), "above")

    proved = _with_proofs(leaves, levels, above.select("tree", "proof")).join(above.drop("proof"), "tree")
    return proved.select(
        F.col("key").alias(key), F.col("tree.name").alias(group), F.col("digest").alias("leaf"), "subroot", "root", "proof",
        *(F.col("kept")[c].alias(c) for c in keep),
    )
