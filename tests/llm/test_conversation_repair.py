"""Conversation repair against plain searches over all edits.  All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

from kestrel.llm.conversation_repair import Repair, repair, repair_report, text_digests

PRICE = {"D": 2, "I": 5, "K": 0, "R": 1}


def _edits(role: str, fault: int):
    """Cost, letter and role left of each edit of one turn."""
    yield PRICE["D"], "D", ""
    if fault not in (1, 2):
        price = 5 * (fault == 3)
        yield price, "K", role
        yield from ((price + PRICE["R"], "R", new) for new in "ua")


def _every_repair(turns: list[tuple[str, int]]) -> tuple[int, str, str]:
    inserts = [(5 * len(i), "I" * len(i), i) for i in ("", "u", "a", "ua", "au")]
    steps = [inserts, *(x for t in turns for x in (list(_edits(*t)), inserts))]
    whole = (tuple(map("".join, list(zip(*way))[1:])) + (sum(c for c, *_ in way),) for way in itertools.product(*steps))
    return min((cost, letters, roles) for letters, roles, cost in whole if re.fullmatch("(s?(ua)+)?", roles))


def _least_repair(turns: list[tuple[str, int]]) -> tuple[int, str, str]:
    """The same by the best way into each state after each turn."""
    after = {"": "su", "s": "u", "u": "a", "a": "u"}
    best = {"": (0, "", "")}
    for turn in [*turns, None]:
        for _ in range(3):
            for state, (cost, letters, roles) in list(best.items()):
                for new in after[state].replace("s", ""):
                    best[new] = min(best.get(new, (999,)), (cost + 5, letters + "I", roles + new))
        if turn:
            ways = [(new or state, (cost + price, letters + letter, roles + new))
                    for state, (cost, letters, roles) in best.items() for price, letter, new in _edits(*turn)
                    if not new or new in after[state]]
            best = {s: min(way for state, way in ways if state == s) for s in {state for state, _ in ways}}
    return min(best[s] for s in ("", "a") if s in best)


def _repaired(turns: list[tuple[str, int]], segment: int) -> tuple[int, str, str]:
    codes = "".join(f"{'suax'.index(role) * 4 + fault:x}" for role, fault in turns)
    cost, _, scripts = repair([codes[i:i + segment] for i in range(0, len(codes), segment)])
    script, roles = "".join(scripts), ""
    pieces = [re.findall("[ua]*[DKUA](?:[ua]+$)?", s) for s in scripts]
    assert [len(p) for p in pieces] == [len(codes[i:i + segment]) for i in range(0, len(codes), segment)]
    kept = iter(turns)
    for letter in script:
        own = next(kept)[0] if letter not in "ua" else ""
        roles += own if letter == "K" else "" if letter == "D" else letter.lower()
    return cost, script.translate(str.maketrans("uaUA", "IIRR")), roles


def test_repairs_equal_the_search_over_all_edits():
    draw = random.Random(2)
    for n in [1, 2, 3] * 12:
        turns = [(draw.choice("suax"), draw.choice([0, 0, 1, 2, 3])) for _ in range(n)]
        assert _repaired(turns, 2) == _every_repair(turns) == _least_repair(turns)
    for _ in range(400):
        turns = [(draw.choice("suuaax"), draw.choice([0] * 6 + [1, 2, 3])) for _ in range(draw.randint(1, 40))]
        assert _repaired(turns, draw.choice([1, 7, 100])) == _least_repair(turns)


ROWS = [
    ("a", 1, "system", "Be kind."), ("a", 2, "user", "Hello there!"), ("a", 3, "user", "Hello there!"), ("a", 5, "assistant", "Hi. \n"),
    ("b", None, "tool", "Odd role."), ("b", 4, None, "No role?"), ("b", 4, "assistant", None), ("b", 9, "user", "\t "),
    (None, 1, "user", "Who am"), (None, 1, "user", "Who am"), ("c", 2, "assistant", "Alone."),
]


def test_faults_turns_and_digests_with_nulls_and_repeated_rows(spark):
    rows = spark.createDataFrame(ROWS, "conv_id string, turn long, role string, text string").withColumnRenamed("conv_id", "code")
    fixed = Repair(rows, "code")
    summary = {r["code"]: tuple(r)[1:] for r in fixed.summary().collect()}
    assert summary["a"] == (1, 0, 1, 0, 1, 2, "KKDK")
    assert summary["b"] == (4, 2, 0, 0, 2, 6, "RRDD")
    assert summary[None] == (0, 0, 1, 1, 1, 4, "DD")
    assert summary["c"] == (0, 0, 0, 0, 0, 2, "D")
    turns = {}
    for r in fixed.turns().orderBy("place", "nth").collect():
        turns.setdefault(r["code"], []).append(f"{r['role']}:{r['text']}")
    assert turns == {"a": ["system:Be kind.", "user:Hello there!", "assistant:Hi. \n"], "b": ["user:Odd role.", "assistant:No role?"]}
    digests = {r["code"]: r["repaired_sha256"] for r in text_digests(fixed.turns(), "code").collect()}
    assert digests == {c: hashlib.sha256("\n".join(lines).encode()).hexdigest() for c, lines in turns.items()}
    assert Repair(rows.limit(0), "code").summary().count() == 0


def test_long_conversations_are_mended_across_segments_and_empty_ones_are_reported(spark):
    turns = spark.range(0, 3000, 1, 6).selectExpr(
        "7L conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "concat('Turn ', id, if(id = 1500, '', '.')) text")
    known = turns.select("conv_id").union(spark.range(1).selectExpr("8L"))
    rows = {r["conv_id"]: r for r in repair_report(turns.where("turn != 700"), known).collect()}
    text = [f"{'assistant' if i % 2 else 'user'}:Turn {i}{'' if i == 1500 else '.'}" for i in range(3000) if i != 700]
    cost, audit, roles = _least_repair([("ua"[i % 2], 3 * (i == 1500)) for i in range(3000) if i != 700])
    assert (rows[7]["cost"], rows[7]["audit"], rows[7]["gaps"], rows[7]["illegal"], rows[7]["truncated"]) == (cost, audit, 1, 1, 1)
    kept = [line for line, edit in zip(text, audit) if edit != "D"]
    assert set(audit) == {"D", "K"} and rows[7]["repaired_sha256"] == hashlib.sha256("\n".join(kept).encode()).hexdigest()
    assert tuple(rows[8])[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
