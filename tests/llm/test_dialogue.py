"""Conversation repair against a plain dynamic program over all roles and edits.

All turns are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random

import pytest

from orderflow.llm.dialogue import conversation_faults, repair_summary, repair_turns, turns_with_faults

SCHEMA = "conv_id long, turn long, role string, text string, place string, edits int"
AFTER = {"-": "su", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def cheapest(turns: list[tuple[str, str]]) -> tuple[int, str, str]:
    """Cost, edits and repaired text of (role, text) turns in order."""

    def better(table, role, way):
        if role not in table or way[:2] < table[role][:2]:
            table[role] = way

    def with_insertions(table):
        for _ in range(4):
            for role, (cost, edits, kept) in list(table.items()):
                for to in AFTER[role].replace("s", ""):
                    better(table, to, (cost + 2, edits + "I", [*kept, f"{NAMES[to]}:"]))
        return table

    table, seen = {"-": (0, "", [])}, set()
    for role, text in turns:
        visible = text.strip(" \t\n\x0b\x0c\r")
        must_go = not visible or (role, text) in seen
        seen.add((role, text))
        extra, after = int(bool(visible) and visible[-1] not in ".!?"), {}
        for at, (cost, edits, kept) in with_insertions(table).items():
            better(after, at, (cost + 3, edits + "D", kept))
            for to in "" if must_go else AFTER[at]:
                if to == role[:1]:
                    better(after, to, (cost + extra, edits + "K", [*kept, f"{role}:{text}"]))
                if to != "s":
                    better(after, to, (cost + 2 + extra, edits + "R", [*kept, f"{NAMES[to]}:{text}"]))
        table = after
    cost, edits, kept = min((way for at, way in with_insertions(table).items() if at in "-a"), key=lambda way: way[:2])
    return cost, edits, hashlib.sha256("\n".join(kept).encode()).hexdigest()


def summaries(spark, rows):
    frame = spark.createDataFrame([(*row, "x", 1) for row in rows], SCHEMA)
    return {r[0]: tuple(r)[1:] for r in repair_summary(repair_turns(turns_with_faults(frame))).collect()}


def test_cheapest_repairs(spark):
    """Random short conversations, one longer than a block, one of users only, and a very long text."""
    rng = random.Random(3)
    texts = ["Yes.", "No", "", " \n", "Why?", "x" * 300_000 + "."]
    rows = []
    for conv_id in range(150):
        for turn in range(rng.randrange(1, 8)):
            rows.append((conv_id, turn, rng.choice(["user", "assistant", "system", "tool", " "]), rng.choice(texts[:5])))
    rows += [(1000, i, "user", f"Turn {i}.") for i in range(1200)]
    rows += [(1001, i, rng.choice(["user", "assistant"]), f"Turn {i}" + rng.choice(".?,")) for i in range(1100)]
    rows += [(None, 0, "user", texts[5]), (None, 1, "assistant", texts[5])]
    found = summaries(spark, rows)
    conversations = {}
    for conv_id, turn, role, text in rows:
        conversations.setdefault(conv_id, []).append((role, text))
    assert found == {conv_id: cheapest(turns) for conv_id, turns in conversations.items()}


def test_faults_and_odd_rows(spark):
    rows = [(1, None, None, None), (1, 2, "user", "Hi."), (1, 2, "user", "Hi."), (1, 5, "assistant", "So"), (2, None, "user", "A.")]
    turns = turns_with_faults(spark.createDataFrame([(*row, "x", 1) for row in rows], SCHEMA))
    faults = {r["conv_id"]: tuple(r)[1:] for r in conversation_faults(turns).collect()}
    # gaps, blank, duplicate, truncated, neighbours in a wrong order
    assert faults == {1: (2, 1, 1, 1, 2), 2: (0, 0, 0, 0, 0)}
    steps = repair_turns(turns).where("conv_id = 1").orderBy("place", "step").collect()
    assert [(r["edit"], r["role"], r["text"]) for r in steps] == [
        ("D", None, None), ("K", "user", "Hi."), ("D", None, None), ("K", "assistant", "So")
    ]


@pytest.mark.parametrize("step", [conversation_faults, lambda turns: repair_summary(repair_turns(turns))])
def test_no_conversations(spark, step):
    assert step(turns_with_faults(spark.createDataFrame([], SCHEMA))).count() == 0
