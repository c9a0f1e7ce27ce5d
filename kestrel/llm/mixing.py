"""Mix the sources of a corpus to target sizes by entropy balancing.

The mix stays as close to the corpus as its targets allow: among all document
rates that give every source its target number of words, take those with the
least relative entropy to the corpus.  They have the form ``exp(tilt)`` with one
tilt for each source, and the tilts minimise a convex dual whose gradient is the
words that the present rates give less the target.  Newton steps find them.  All
documents of a source share its tilt, so the steps need their total size alone, and
the sources stay a table of Spark's: there may be as many as there are web domains.

Rates are fractions, documents come whole.  Each document gets its rate rounded
down or up, in order of falling size, so that what the rounding of a long
document misses is made good by the shorter ones after it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from kestrel.operators.ordering import in_order, with_index
from kestrel.sources.scratch import Scratch

WEIGHTS = (5.0, 2.0, 1.0)
MOST_COPIES = 3
#: A tilt falls by at most one a step, and a few more steps make it exact.
NEWTON_STEPS = 100
#: Documents of one source that one group rounds together.
GROUP_ROWS = 500
#: Slack when a rate is compared with a whole number.
ROUNDING = 1e-6


def word_count(text: Column) -> Column:
    """Runs of characters other than space, tab, line feed, vertical tab, form feed and carriage return; null: 0."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, scratch: Scratch, weights: tuple[float, ...] = WEIGHTS, most: float = MOST_COPIES) -> DataFrame:
    """Add ``target``: all words shared among the sources by weight; none gets over ``most`` times its size.

    ``sources`` has one row for each ``source`` with its ``size``.  They take the weights in
    turn, ordered by code point with null last.  What a full source cannot take goes to the
    others by weight, so the share of one unit of weight grows until no further source is full.
    """
    placed = in_order(sources.withColumn("_all", F.lit(0)), scratch, "sources", "_all", F.asc_nulls_last("source"))
    turn = F.array(*(F.lit(float(w)) for w in weights))[(F.col("_turn") % len(weights)).cast("int")]
    room = (F.col("size") * most).cast("double").alias("_room")
    weighed = scratch.save(with_index(placed, "_all", "_turn").select(*sources.columns, turn.alias("_weight"), room), "weights")
    unit, full = 0.0, -1
    while True:
        is_full = F.col("_weight") * unit > F.col("_room")
        now = weighed.agg(
            F.count_if(is_full).alias("full"), F.sum("size").alias("words"),
            F.sum(F.when(is_full, F.col("_room")).otherwise(0.0)).alias("taken"), F.sum(F.when(~is_full, F.col("_weight"))).alias("free"),
        ).first()
        if now["full"] == full or not now["free"]:
            break
        unit, full = (now["words"] - now["taken"]) / now["free"], now["full"]
    return weighed.select(*sources.columns, F.least(F.col("_weight") * unit, "_room").alias("target"))


def balanced_rate(size: Column, target: Column, most: float = MOST_COPIES) -> Column:
    """The rate ``exp(tilt)`` at which a source of ``size`` words gives ``target`` words.

    A Newton step on the dual divides the excess of each source by its present words (the
    second derivative).  That matrix is diagonal, as sources do not overlap, so Spark takes
    the steps of all sources side by side; once at the optimum they stay there.
    """
    steps = F.sequence(F.lit(1), F.lit(NEWTON_STEPS))
    tilt = F.aggregate(steps, F.lit(0.0), lambda t, _: t - (1 - target / (size * F.exp(t))))
    return F.when((size > 0) & (target > 0), F.least(F.exp(tilt), F.lit(float(most)))).otherwise(0.0)


def _copies(group: pa.Table) -> pa.Table:
    """Round the rates of one group, largest document first."""
    group = group.sort_by([("size", "descending"), ("tie", "ascending")])
    rates, sizes = group["rate"].to_numpy(), group["size"].to_numpy()
    copies = np.floor(rates + ROUNDING).astype(np.int64)
    owed = 0.0
    for i, (size, share) in enumerate(zip(sizes.tolist(), (rates - copies).tolist())):
        owed += share * size
        if share > ROUNDING and owed >= size / 2:
            copies[i] += 1
            owed -= size
    return group.append_column("copies", pa.array(copies))


def with_copies(docs: DataFrame, text: str = "text", source: str = "source", columns: list[str] | None = None,
                into: str = "mix", weights: tuple[float, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """``columns`` of ``docs`` (default: all) with a struct ``into`` that says how often the mix takes each row.

    The struct holds ``size`` (words), ``source_size``, ``target`` (both of the
    row's source) and ``copies``.  A null or empty text has size 0 and adds
    nothing; null sources form a source of their own; repeated rows are rounded
    apart from each other, so they may get different copies.  Reruns over the
    same rows agree.  A column named ``into`` is replaced.
    """
    columns = [c for c in (docs.columns if columns is None else columns) if c != into]
    scratch = Scratch(docs.sparkSession, "mix")
    sized = scratch.save(
        docs.select(
            F.struct(*columns).alias("row"), F.col(source).cast("string").alias("source"),
            word_count(F.col(text)).alias("size"), F.xxhash64(*columns, text).alias("tie"),
        ),
        "sized",
    )
    sources = source_targets(sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")), scratch, weights, most)
    rates = scratch.save(sources.select(
        F.col("source").alias("of"), F.col("size").alias("source_size"), "target",
        balanced_rate(F.col("size"), F.col("target"), most).alias("rate"), F.ceil(F.col("n") / GROUP_ROWS).alias("groups"),
    ), "rates")
    rated = sized.join(rates, F.col("source").eqNullSafe(F.col("of"))).select(
        *sized.columns, "source_size", "target", "rate", F.pmod("tie", "groups").alias("part"))
    schema = StructType([*rated.schema.fields, StructField("copies", LongType())])
    rounded = rated.groupBy("source", "part").applyInArrow(_copies, schema)
    return rounded.select(
        *(F.col("row")[c].alias(c) for c in columns),
        F.struct("size", "source_size", "target", "copies").alias(into),
    )


def take_copies(mixed: DataFrame, mix: str = "mix") -> DataFrame:
    """The mix itself: each row as often as it is taken, without the column ``mix``."""
    return mixed.withColumn(mix, F.explode(F.array_repeat(F.lit(1), F.col(f"{mix}.copies").cast("int")))).drop(mix)
