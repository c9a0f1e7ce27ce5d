"""Repair conversations at least cost: one optional system turn, then user and assistant in turn.

Each turn is a symbol, made of its role and its fault.  Walking back from the end of a
conversation, a vector holds for each state of the target pattern what the rest costs at
least.  Less its minimum, such a vector takes few values, so for every block of
``BLOCK`` symbols and every vector a table holds the vector before the block and what
was taken off (the method of the Four Russians).  A conversation is read block by block
in that table.  The edits come from expanding each block again, back from the vector at
its end: walking forward, the first letter in ``EDITS`` that keeps to the least cost wins.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from kestrel.operators.ordering import PLACE, in_order
from kestrel.sources.scratch import Scratch

#: Invisible characters, and those that end a turn.
BLANKS, ENDINGS = " \t\n\x0b\x0c\r", ".!?"
ROLES = ("system", "user", "assistant")
BLANK, DUPLICATE, TRUNCATED = 1, 2, 3
DELETE, INSERT, CHANGE_ROLE, LEAVE_TRUNCATED = 2, 5, 1, 5

#: Edits in the order of their letters: delete, insert, keep, rerole.
EDITS = "DIKR"
#: In scripts, inserts and reroles name their role: u, a (insert) and U, A (rerole).
INITIALS = ("uaUA", "IIRR")

#: States: nothing yet, system, user, assistant.  For each the role that inserting or reroling gives, and the state then.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = (USER, USER, ASSISTANT, USER)
#: The cheapest ending from each state: inserts that complete a pair.
AT_END = (0, 2 * INSERT, INSERT, 0)

#: Turns that are stored as one string of symbols, and symbols that one table lookup reads.
SEGMENT, BLOCK = 256, 3
#: A turn that must go, and padding; the eight other kinds are a role's number twice, plus 1 if truncated.
GONE, NOTHING = 8, 9

Vector = tuple[int, int, int, int]
REPAIR = pa.struct([("cost", pa.int64()), ("illegal", pa.int64()), ("scripts", pa.list_(pa.string()))])


def _options(kind: int, state: int, after: Vector, before: list[int]) -> list[tuple[int, str, int]]:
    """Cost of the rest, letter and new state of each edit at a turn; an insert stays at the turn."""
    options = [(DELETE + after[state], "D", state), (INSERT + before[NEXT[state]], "I", NEXT[state])]
    if kind != GONE:
        role, price = kind // 2, LEAVE_TRUNCATED * (kind % 2)
        if NEXT[state] == role + 1 or (state, role) == (START, 0):
            options.append((price + after[role + 1], "K", role + 1))
        options.append((price + CHANGE_ROLE + after[NEXT[state]], "R", NEXT[state]))
    return options


def _before(kind: int, after: Vector) -> list[int]:
    """What each state costs before a turn, given what it costs after it."""
    if kind == NOTHING:
        return list(after)
    costs = [DELETE + cost for cost in after]
    for _ in range(3):  # inserting more than two turns in a row leads nowhere new
        costs = [min(option[0] for option in _options(kind, state, after, costs)) for state in range(4)]
    return costs


class BlockTable:
    """For every block of symbols and every vector of costs after it: the vector before it, and what was taken off."""

    def __init__(self) -> None:
        self.vectors: list[Vector] = [AT_END]
        number, steps = {AT_END: 0}, []
        for vector in self.vectors:  # grows while it is read
            row = []
            for kind in range(NOTHING + 1):
                costs = _before(kind, vector)
                least = min(costs)
                plain = tuple(cost - least for cost in costs)
                if plain not in number:
                    number[plain] = len(self.vectors)
                    self.vectors.append(plain)
                row.append((number[plain], least))
            steps.append(row)
        one = np.array(steps).transpose(2, 1, 0)
        self.vector, self.cost = one
        for _ in range(BLOCK - 1):
            first = one[:, :, self.vector]
            self.cost = (first[1] + self.cost).reshape(-1, len(self.vectors))
            self.vector = first[0].reshape(-1, len(self.vectors))

    def read(self, kinds: np.ndarray) -> tuple[int, str]:
        """Least cost of a whole conversation, and the script of its edits."""
        padded = np.full(-(-len(kinds) // BLOCK) * BLOCK, NOTHING)
        padded[:len(kinds)] = kinds
        blocks = (padded.reshape(-1, BLOCK) @ (NOTHING + 1) ** np.arange(BLOCK - 1, -1, -1)).tolist()
        vector, cost, ends = 0, 0, []
        for block in reversed(blocks):
            ends.append(vector)
            cost += int(self.cost[block, vector])
            vector = int(self.vector[block, vector])
        cost += self.vectors[vector][START]
        script, state = [], START
        for block, end in zip(blocks, reversed(ends)):
            letters, state = self.expand(block, end, state)
            script.append(letters)
        while AT_END[state]:
            state = NEXT[state]
            script.append(" ua"[state - 1])
        return cost, "".join(script)

    @lru_cache(maxsize=1 << 16)
    def expand(self, block: int, end: int, state: int) -> tuple[str, int]:
        """The edits of one block from ``state`` on, and the state after it."""
        kinds = [block // (NOTHING + 1) ** i % (NOTHING + 1) for i in range(BLOCK - 1, -1, -1)]
        costs = [self.vectors[end]]
        for kind in reversed(kinds):
            costs.insert(0, tuple(_before(kind, costs[0])))
        letters = []
        for kind, before, after in zip(kinds, costs, costs[1:]):
            edit = "" if kind != NOTHING else "D"
            while edit in ("", "I"):
                rest, edit, new = min(
                    (o for o in _options(kind, state, after, before) if o[0] == before[state]), key=lambda o: EDITS.index(o[1]))
                letters.append({"I": " ua", "R": " UA"}.get(edit, edit * 3)[new - 1] if edit != "D" else "D")
                state = new
        return "".join(letters), state


@lru_cache(maxsize=1)
def block_table() -> BlockTable:
    return BlockTable()


def repair(segments: list[str]) -> tuple[int, int, list[str]]:
    """Least cost, neighbours out of order, and the script of each segment of one conversation.

    A turn's symbol is the hexadecimal digit of four times its role (other roles: 3) and its fault.
    """
    codes = np.array([int(digit, 16) for digit in "".join(segments)], np.int64)
    role, fault = codes // 4, codes % 4
    pairs = role[:-1] * 4 + role[1:]
    kinds = np.where((fault == BLANK) | (fault == DUPLICATE), GONE, role * 2 + (fault == TRUNCATED))
    cost, script = block_table().read(kinds)
    letters = np.frombuffer(script.encode(), np.uint8)
    turns = np.flatnonzero((letters != ord("u")) & (letters != ord("a"))) + 1
    last = np.cumsum([len(s) for s in segments]) - 1
    cuts = [0, *turns[last[:-1]].tolist(), len(script)]
    return cost, int((~np.isin(pairs, (1, 6, 9))).sum()), [script[a:b] for a, b in itertools.pairwise(cuts)]


@F.arrow_udf(from_arrow_type(REPAIR))
def _repaired(conversations: pa.Array) -> pa.Array:
    return pa.array([dict(zip(("cost", "illegal", "scripts"), repair(c))) for c in conversations.to_pylist()], REPAIR)


def _code(role: Column, blank: Column, repeated: Column, truncated: Column) -> Column:
    """The symbol of a turn; its first fault counts."""
    fault = F.when(blank, BLANK).when(repeated, DUPLICATE).when(truncated, TRUNCATED).otherwise(0)
    initial = F.coalesce(F.substring(role, 1, 1), F.lit(""))
    number = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    return F.lower(F.hex(number * 4 + fault))


class Repair:
    """The repair of a table of turns: ``summary`` by conversation and repaired ``turns``.

    Turns of a conversation stand in order of ``turn`` (null first), then role and
    text.  A turn is blank without any visible character (so is a null text), duplicate
    if its role and text stood earlier in the conversation, and truncated if it does not
    end in ``.``, ``!`` or ``?``; its first fault counts.  Blank and duplicate turns go.
    The pattern to reach is nothing, or user and assistant in turn with a system turn
    before them at most.  Keeping a turn is free, a changed role costs 1, a deleted turn
    2, an inserted empty one 5, and a truncated turn that stays 5.  Among the cheapest
    repairs the one whose edits' initials (D, I, K, R) sort first is taken.

    Null conversations form one of their own.  Roles count by their first letter; null
    and other roles can't stay as they are.  Turns are sorted, compared and rewritten by
    Spark wherever they lie; of one conversation only its symbols, a byte a turn, meet in
    one task.
    """

    def __init__(self, rows: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"):
        self.name, self.scratch = conversation, Scratch(rows.sparkSession, "conversations")
        last = F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1))
        taken = rows.select(
            F.struct(F.col(conversation).alias("id")).alias("of"), F.col(turn).alias("turn"),
            F.col(role).cast("string").alias("role"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"),
        )
        self.placed = in_order(taken.withColumn("said", F.sha2("text", 256)), self.scratch, "turns",
                               "of", "turn", "role", F.left("text", F.lit(99)), "said")
        said = F.struct("of", "role", "said")  # compared as a whole, so nulls are equal
        first = self.placed.groupBy(said.alias("what")).agg(F.min(PLACE).alias("first"), F.count("*").alias("times")).where("times > 1")
        judged = self.placed.withColumn("what", said).join(first.drop("times"), "what", "left").select(
            "of", "turn", PLACE, _code(
                F.col("role"), last == "", F.coalesce(F.col(PLACE) > F.col("first"), F.lit(False)), ~last.isin(*ENDINGS),
            ).alias("code"),
        )
        part = F.floor(F.col(PLACE) / SEGMENT).alias("part")
        segments = judged.groupBy("of", part).agg(
            F.array_sort(F.collect_list(F.struct(PLACE, "code"))).alias("turns"),
        ).select("of", "part", F.col("turns")[0][PLACE].alias("first"), F.array_join("turns.code", "").alias("codes"))
        whole = segments.groupBy("of").agg(F.array_sort(F.collect_list(F.struct("part", "first", "codes"))).alias("segments"))
        self.repaired = self.scratch.save(whole.withColumn("repair", _repaired(F.col("segments.codes"))), "repairs")

    def turns(self) -> DataFrame:
        """The repaired turns: conversation, ``place`` and ``nth`` (their order), ``role`` and ``text``; inserted ones are empty."""
        script = self.repaired.select("of", F.explode(F.arrays_zip("segments.first", "repair.scripts")).alias("part"))
        edits = script.select(F.posexplode(F.regexp_extract_all("part.scripts", F.lit("[ua]*[DKUA](?:[ua]+$)?"), F.lit(0))), "part.first")
        edits = edits.select((F.col("first") + F.col("pos")).alias(PLACE), F.col("col").alias("edits")).where("edits != 'D'")
        each = self.placed.select("of", PLACE, "role", "text").join(edits, PLACE).select(
            "of", F.col(PLACE).alias("place"), "role", "text", F.posexplode(F.split("edits", "")).alias("nth", "edit"),
        ).where("edit not in ('D', '')")
        edit = F.col("edit")
        return each.select(
            F.col("of.id").alias(self.name), "place", "nth",
            F.when(edit == "K", F.col("role")).when(F.lower(edit) == "u", ROLES[1]).otherwise(ROLES[2]).alias("role"),
            F.when(edit.isin("u", "a"), "").otherwise(F.col("text")).alias("text"),
        )

    def summary(self) -> DataFrame:
        """Per conversation: ``gaps`` in the numbers of its turns, turns by fault, ``illegal`` neighbours, ``cost`` and ``audit``."""
        codes = F.array_join("segments.codes", "")
        faults = [F.length(F.regexp_replace(codes, f"[^{''.join(f'{r * 4 + f:x}' for r in range(4))}]", "")).cast("long").alias(n)
                  for f, n in ((BLANK, "blank"), (DUPLICATE, "duplicate"), (TRUNCATED, "truncated"))]
        numbers = self.placed.groupBy("of").agg(
            F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"))
        audit = F.translate(F.array_join("repair.scripts", ""), *INITIALS).alias("audit")
        return self.repaired.select("of", *faults, "repair.illegal", "repair.cost", audit).join(numbers, "of").select(
            F.col("of.id").alias(self.name), "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")


def text_digests(turns: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """``repaired_sha256`` of each conversation of ``Repair.turns``: a digest of its lines ``role:text`` in order.

    A digest chains all it reads, so the lines of a conversation pass through one task,
    a batch at a time.  Conversations without turns have no row.
    """
    lines = turns.select(F.struct(conversation).alias("of"), "place", "nth", F.concat_ws(":", "role", "text").alias("line"))
    ordered = lines.repartition("of").sortWithinPartitions("of", "place", "nth")
    numbered = ordered.select("of", "line")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, state, schema = None, None, None
        for batch in batches:
            schema, done = batch.schema.field("of"), []
            for of, line in zip(batch["of"].to_pylist(), batch["line"].to_pylist()):
                if of == now:
                    state.update(b"\n" + line.encode())
                    continue
                if state is not None:
                    done.append((now, state.hexdigest()))
                now, state = of, hashlib.sha256(line.encode())
            yield pa.record_batch([pa.array([d[0] for d in done], schema.type), pa.array([d[1] for d in done], pa.string())], ["of", "digest"])
        if state is not None:
            yield pa.record_batch([pa.array([now], schema.type), pa.array([state.hexdigest()])], ["of", "digest"])

    kind = numbered.schema["of"].dataType.simpleString()
    return numbered.mapInArrow(digest, f"of {kind}, digest string").select(
        F.col("of")[conversation].alias(conversation), F.col("digest").alias("repaired_sha256"))


def repair_report(rows: DataFrame, conversations: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """Summary and digest of the repair of ``rows`` for each of ``conversations``, those that have no turns left included."""
    repaired = Repair(rows, conversation)
    of = F.struct(conversation).alias("of")
    ids = conversations.select(conversation).distinct().select(conversation, of)
    summary, digests = (t.withColumn("of", of).drop(conversation) for t in (
        repaired.summary(), text_digests(repaired.turns(), conversation)))
    report = ids.join(summary, "of", "left").join(digests, "of", "left")
    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return report.select(
        conversation, *(F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in numbers),
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
