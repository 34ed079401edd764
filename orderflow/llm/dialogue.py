"""Repair of the turn structure of conversations.

A conversation should open with at most one system turn and then alternate user and
assistant turns, ending with the assistant. Each turn's first fault is noted: ``blank``
(nothing but white space), ``duplicate`` (role and text seen earlier) or ``truncated``
(the last visible character doesn't end a sentence). A repair edits turns: Keep (free),
Rerole to user or assistant (2), Delete (3), or Insert an empty turn (2); blank and
duplicate turns must go, and a truncated turn that stays costs 1 more.

The cheapest repair is found by Knuth's lightest-derivation method. The item (i, role)
says that the first i turns are repaired and end with that role. An item and an edit of
the next turn derive a further item, whose weight is the sum of their costs with their
edits in a row. Weights only grow along a derivation, so items taken from an agenda in
order of (cost, edits) are final, and the first final item that covers everything in a
good end state is the answer; equal costs are settled by the edits' initials.

Long conversations are derived in blocks of turns, and only the few items at a block's end
go on to the next. Choosing the edits needs no texts; they are joined on afterwards.

Defined results: an empty table gives an empty table; a null text or role counts as one
space; turns without a number come first; turns of equal number go by role and text;
rows without a conversation id form one conversation. Further columns are left out.
"""

from __future__ import annotations

import hashlib
import heapq
import os
from collections.abc import Iterator
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderflow.session import ship_code

WHITE_SPACE = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = ".!?"
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"

# Which role, by its initial, may follow which. A conversation ends at the start or after an assistant.
START = "-"
FOLLOWS = {START: ("s", "u"), "s": ("u",), "u": ("a",), "a": ("u",)}
GOOD_ENDS = (START, "a")
ROLES = {"u": "user", "a": "assistant"}
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED_COST = 1

# Whatever the rest of a conversation needs after one role costs at most this much more after another.
MOST_DIFFERENCE = 5
BLOCK_TURNS = 512


def _edits_of_turn(before: str, initial: str, fault: str | None) -> Iterator[tuple[str, str, int]]:
    """(edit, role after it, cost) for a turn with this initial and fault that comes after the role ``before``."""
    yield DELETE, before, COSTS[DELETE]
    if fault in (BLANK, DUPLICATE):
        return
    extra = TRUNCATED_COST if fault == TRUNCATED else 0
    if initial in FOLLOWS[before]:
        yield KEEP, initial, COSTS[KEEP] + extra
    for role in FOLLOWS[before]:
        if role in ROLES:
            yield REROLE, role, COSTS[REROLE] + extra


@dataclass(frozen=True)
class Item:
    """Repaired turns: their cost, and the edits so far that aren't settled yet with the role after each."""

    cost: int = 0
    edits: str = ""
    roles: str = ""
    role: str = START


def lightest_items(starts: list[Item], turns: list[tuple[str, str | None]], whole: bool) -> list[Item]:
    """The final items that cover all ``turns`` (initial and fault) after one of ``starts``, lightest first.

    ``starts`` come in the order of their edits. With ``whole`` the conversation ends
    here, and the one item returned ends it well. Otherwise insertions after the last
    turn are left to the next block.
    """
    agenda = [(item.cost, rank, "", 0, item.role, "") for rank, item in enumerate(starts)]
    heapq.heapify(agenda)
    final: set[tuple[int, str]] = set()
    found: list[Item] = []
    while agenda:
        cost, rank, edits, done, role, roles = heapq.heappop(agenda)
        if found and cost > found[0].cost + MOST_DIFFERENCE:
            break
        if (done, role) in final:
            continue
        final.add((done, role))
        if done == len(turns) and (not whole or role in GOOD_ENDS):
            found.append(Item(cost, starts[rank].edits + edits, starts[rank].roles + roles, role))
            if whole:
                break
            continue
        for to in FOLLOWS[role]:
            if to in ROLES:
                heapq.heappush(agenda, (cost + COSTS[INSERT], rank, edits + INSERT, done, to, roles + to))
        if done < len(turns):
            for edit, to, price in _edits_of_turn(role, *turns[done]):
                heapq.heappush(agenda, (cost + price, rank, edits + edit, done + 1, to, roles + to))
    return found


class _Repair:
    """The edits of one conversation, chosen while its turns come in and given out once they are certain."""

    def __init__(self, conv_id: int | None):
        self.conv_id = conv_id
        self.items = [Item()]
        self.turns: list[tuple[str, str | None]] = []
        self.place = 0
        self.edits = self.roles = ""

    def add(self, initial: str, fault: str | None) -> Iterator[tuple]:
        if len(self.turns) == BLOCK_TURNS:
            yield from self._derive(False)
        self.turns.append((initial, fault))

    def finish(self) -> Iterator[tuple]:
        yield from self._derive(True)
        yield self.conv_id, self.place + 1, self.edits, self.roles

    def _derive(self, whole: bool) -> Iterator[tuple]:
        items = lightest_items(sorted(self.items, key=lambda item: item.edits), self.turns, whole)
        self.turns = []
        same = len(os.path.commonprefix([item.edits for item in items]))
        self.edits += items[0].edits[:same]
        self.roles += items[0].roles[:same]
        self.items = [replace(item, edits=item.edits[same:], roles=item.roles[same:]) for item in items]
        # Insertions go with the turn after them. The last turn waits, as insertions may end the conversation.
        ends = [i + 1 for i, edit in enumerate(self.edits) if edit != INSERT][:-1]
        for start, end in zip([0, *ends], ends):
            self.place += 1
            yield self.conv_id, self.place, self.edits[start:end], self.roles[start:end]
        if ends:
            self.edits, self.roles = self.edits[ends[-1] :], self.roles[ends[-1] :]


CHOSEN = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("edits", pa.string()), ("roles", pa.string())])


def _choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edits of each turn, for turns (``conv_id``, ``initial``, ``fault``) sorted by conversation and place."""
    repair = None
    for batch in batches:
        out: list[tuple] = []
        for conv_id, initial, fault in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "initial", "fault"))):
            if repair is None or conv_id != repair.conv_id:
                out.extend(repair.finish() if repair else ())
                repair = _Repair(conv_id)
            out.extend(repair.add(initial, fault))
        yield _batch(out, CHOSEN)
    if repair:
        yield _batch(list(repair.finish()), CHOSEN)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def turns_with_faults(conversations: DataFrame) -> DataFrame:
    """Each turn (``conv_id``, ``turn``, ``role``, ``text``) with its ``place`` from 1 and its first ``fault``, or null."""
    turns = conversations.select(
        "conv_id", "turn", *[F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")]
    ).repartition("conv_id")
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    visible = F.rtrim("text", F.lit(WHITE_SPACE))
    fault = (
        F.when(visible == "", BLANK)
        .when(F.col("seen") > 1, DUPLICATE)
        .when(~F.right(visible, F.lit(1)).isin(*SENTENCE_ENDS), TRUNCATED)
    )
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text", "seen"))
    return turns.withColumn("seen", seen).select("conv_id", place.alias("place"), "turn", "role", "text", fault.alias("fault"))


def conversation_faults(turns: DataFrame) -> DataFrame:
    """Per conversation of ``turns_with_faults``: missing turn numbers, faults, and neighbours in a wrong order."""
    in_order = Window.partitionBy("conv_id").orderBy("place")
    initial = F.left("role", F.lit(1))
    pairs = [before + after for before, afters in FOLLOWS.items() for after in afters if before != START]
    marked = turns.select(
        "conv_id",
        "turn",
        "fault",
        (~F.concat(F.lag(initial).over(in_order), initial).isin(*pairs)).alias("wrong"),
        F.coalesce(F.col("turn") != F.lag("turn").over(in_order), F.col("turn").isNotNull()).alias("new"),
    )
    missing = F.max("turn") - F.min("turn") + 1 - F.count_if("new")
    return marked.groupBy("conv_id").agg(
        F.coalesce(missing, F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.col("fault") == name).alias(name) for name in (BLANK, DUPLICATE, TRUNCATED)],
        F.count_if("wrong").alias("illegal"),
    )


def repair_turns(turns: DataFrame) -> DataFrame:
    """The cheapest repair of ``turns_with_faults``: one row for each edit, in the order (``place``, ``step``).

    ``edit`` is the initial of Keep, Rerole, Delete or Insert and ``cost`` its price;
    ``role`` and ``text`` are those after the repair, null for a deleted turn.
    """
    ship_code()
    narrow = turns.select("conv_id", "place", F.left("role", F.lit(1)).alias("initial"), "fault")
    chosen = (
        narrow.repartition("conv_id")
        .sortWithinPartitions("conv_id", "place")
        .mapInArrow(_choose, "conv_id long, place long, edits string, roles string")
        .withColumnsRenamed({"conv_id": "of", "place": "at"})
    )
    joined = turns.join(chosen, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("place") == F.col("at")))
    steps = joined.select("*", F.posexplode(F.split("edits", "")).alias("step", "edit"))
    edit, stays = F.col("edit"), F.col("edit").isin(KEEP, REROLE)
    new_role = F.when(F.substr("roles", F.col("step") + 1, F.lit(1)) == "u", ROLES["u"]).otherwise(ROLES["a"])
    price = F.when(edit == KEEP, COSTS[KEEP]).when(edit == DELETE, COSTS[DELETE]).otherwise(COSTS[INSERT])
    return steps.select(
        "conv_id",
        "place",
        "step",
        "edit",
        F.when(edit == KEEP, F.col("role")).when(edit != DELETE, new_role).alias("role"),
        F.when(stays, F.col("text")).when(edit == INSERT, "").alias("text"),
        (price + F.when(stays & (F.col("fault") == TRUNCATED), TRUNCATED_COST).otherwise(0)).alias("cost"),
    )


SUMMARY = pa.schema([("conv_id", pa.int64()), ("cost", pa.int64()), ("audit", pa.string()), ("repaired_sha256", pa.string())])


def _summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The row of each conversation, for edits sorted by conversation and order. Texts go into the hash one by one."""
    current = None  # conversation, cost, edits, hash

    def row() -> tuple:
        conv_id, cost, edits, text = current
        return conv_id, cost, "".join(edits), text.hexdigest()

    for batch in batches:
        out = []
        for conv_id, edit, role, text, cost in zip(*(c.to_pylist() for c in batch.columns)):
            if current is None or conv_id != current[0]:
                if current:
                    out.append(row())
                current, first = [conv_id, 0, [], hashlib.sha256()], True
            current[1] += cost
            current[2].append(edit)
            if edit != DELETE:
                current[3].update(f"{'' if first else chr(10)}{role}:{text}".encode())
                first = False
        yield _batch(out, SUMMARY)
    if current:
        yield _batch([row()], SUMMARY)


def repair_summary(steps: DataFrame) -> DataFrame:
    """Per conversation of ``repair_turns``: the cost, the edits' initials in order, and the repaired text's SHA-256.

    The text is ``role:text`` for each turn, joined by line feeds.
    """
    ship_code()
    in_order = steps.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step")
    return in_order.select("conv_id", "edit", "role", "text", F.col("cost").cast("long")).mapInArrow(
        _summarise, "conv_id long, cost long, audit string, repaired_sha256 string"
    )
