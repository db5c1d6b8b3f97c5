"""Repairs the turn structure of conversations at the least cost.

A well-formed conversation is an optional system turn and pairs of a user and an assistant
turn. Turns are parsed by this grammar with several stacks at once, one for each way to
keep, rename, delete or insert turns so far. Stacks share what lies below, and of those with
the same top only the cheapest goes on, since the grammar allows the same turns after them
all. What all remaining stacks agree on is settled and leaves memory, so a conversation of
any length streams through its task.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

KEEP, RENAME, DELETE, INSERT = "K", "R", "D", "I"
RENAME_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
#: No stack can make up for being dearer than the cheapest by more than this: one inserted and one deleted turn.
LEAD = INSERT_COST + DELETE_COST
NAMES = {"u": "user", "a": "assistant"}
PAIR = "p"
#: What may follow the top of a stack, by the roles' initials.
FOLLOWS = {"": "su", "s": "u", "u": "a", PAIR: "u"}
#: What the two topmost symbols of a stack turn into.
REDUCE = {("u", "a"): PAIR, (PAIR, PAIR): PAIR}
ADJACENT = {"su", "ua", "au"}
_WORD, _SPACE = re.compile(r"[^\x20\x09-\x0D]"), " \t\n\x0b\x0c\r"
ROWS = 2000


class Turn(NamedTuple):
    turn: int | None
    role: str
    text: str
    fault: str | None


class Stack(NamedTuple):
    """A top symbol and the stack below it, with the price and the edits that led to it."""

    cost: int
    audit: str
    top: str
    below: Stack | None

    def push(self, role: str, cost: int, edit: str) -> Stack:
        top, below = role, self if self.top else None
        while below is not None and (below.top, top) in REDUCE:
            top, below = REDUCE[below.top, top], below.below
        return Stack(self.cost + cost, self.audit + edit, top, below)


def cheapest(stacks: Iterable[Stack]) -> dict[str, Stack]:
    """Merges stacks with the same top, then lets each insert a turn if that is cheaper."""
    tops: dict[str, Stack] = {}
    waiting = list(stacks)
    while waiting:
        s = waiting.pop()
        if s.top not in tops or s[:2] < tops[s.top][:2]:
            tops[s.top] = s
            waiting.append(s.push("a" if s.top == "u" else "u", INSERT_COST, INSERT))
    least = min(s.cost for s in tops.values())
    return {t: s for t, s in tops.items() if s.cost <= least + LEAD}


def fault(role: str, text: str, seen: bool) -> str | None:
    """The first fault of a turn; ``seen`` if an earlier one has the same role and text."""
    if not _WORD.search(text):
        return "blank"
    if seen:
        return "duplicate"
    return None if text.rstrip(_SPACE)[-1] in ".!?" else "truncated"


def edits(turns: Iterable[Turn]) -> Iterator[tuple[str, Turn | None, str]]:
    """The cheapest edits of one conversation in order: edit, turn (none if inserted) and role.

    Among equally cheap ones, those whose letters come first in ASCII order.
    """
    stacks = cheapest([Stack(0, "", "", None)])
    waiting: list[Turn] = []
    settled = ""  # the role before the next edit to settle

    def settle(audit: str) -> Iterator[tuple[str, Turn | None, str]]:
        nonlocal settled
        done = 0
        for edit in audit:
            turn = None if edit == INSERT else waiting[done]
            done += turn is not None
            role = turn.role if edit in (KEEP, DELETE) else NAMES["a" if settled == "u" else "u"]
            if edit != DELETE:
                settled = role[:1]
            yield edit, turn, role
        del waiting[:done]

    for turn in turns:
        waiting.append(turn)
        after = [s._replace(cost=s.cost + DELETE_COST, audit=s.audit + DELETE) for s in stacks.values()]
        if turn.fault not in ("blank", "duplicate"):
            extra = TRUNCATED_COST if turn.fault else 0
            for s in stacks.values():
                if turn.role[:1] and turn.role[:1] in FOLLOWS[s.top]:
                    after.append(s.push(turn.role[:1], extra, KEEP))
                if turn.role[:1] not in ("a" if s.top == "u" else "u",):
                    after.append(s.push("a" if s.top == "u" else "u", RENAME_COST + extra, RENAME))
        stacks = cheapest(after)
        common = os.path.commonprefix([s.audit for s in stacks.values()])
        if common:
            yield from settle(common)
            stacks = {t: s._replace(audit=s.audit[len(common):]) for t, s in stacks.items()}
    yield from settle(min(s[:2] for t, s in stacks.items() if t in ("", PAIR))[1])


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[Turn]]]:
    """Each conversation's id and turns, from rows that come sorted; read one after the other."""
    rows = (r for b in batches for r in zip(*(c.to_pylist() for c in b.columns), strict=True))
    row = next(rows, None)

    def turns(conv_id: object) -> Iterator[Turn]:
        nonlocal row
        while row is not None and row[0] == conv_id:
            _, turn, role, text, seen = row
            yield Turn(turn, role, text, fault(role, text, seen))
            row = next(rows, None)

    while row is not None:
        conv_id = row[0]
        rest = turns(conv_id)
        yield conv_id, rest
        for _ in rest:
            pass


def _sorted_turns(conversations: DataFrame) -> DataFrame:
    """Rows by conversation in order of turn, nulls first, each with whether it repeats an
    earlier one. Both sorts spill to disk, so a long conversation needs no memory."""
    turn = F.col("turn").cast("long")
    rows = conversations.select("conv_id", turn.alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    return rows.repartition("conv_id").withColumn("seen", F.row_number().over(same) > 1).sortWithinPartitions(
        "conv_id", F.col("turn").asc_nulls_first(), "role", "text")


def _in_batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += sum(len(v) for v in row if isinstance(v, str))
        if len(held) == ROWS or size > 1 << 24:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _arrow(conversations: DataFrame, columns: list[tuple[str, pa.DataType]]) -> tuple[pa.Schema, str]:
    kind = conversations.schema["conv_id"].dataType.simpleString()
    if kind not in ("bigint", "string"):
        raise ValueError("conv_id must be a long or a string")
    schema = pa.schema([("conv_id", pa.int64() if kind == "bigint" else pa.string()), *columns])
    return schema, f"conv_id {kind}, " + ", ".join(f"{n} {'long' if t == pa.int64() else 'string'}" for n, t in columns)


def repaired_turns(conversations: DataFrame) -> DataFrame:
    """The turns of each conversation after repair: ``conv_id``, ``place`` (from 1), ``role``,
    ``text``, the ``edit`` that made it (K kept, R renamed, I inserted with an empty text) and its old ``turn``.

    ``conversations`` has ``conv_id`` (long or text), ``turn``, ``role`` and ``text``; other
    columns are not read. Turns go by number, nulls first, then by role and text. A null role
    or text counts as one space. Blank turns and repeats of an earlier one are deleted, and
    roles are told by their initial. Conversations without a turn left have no rows.
    """
    schema, ddl = _arrow(conversations, [("place", pa.int64()), ("role", pa.string()), ("text", pa.string()), ("edit", pa.string()), ("turn", pa.int64())])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, turns in _conversations(batches):
            place = 0
            for edit, turn, role in edits(turns):
                if edit != DELETE:
                    place += 1
                    yield conv_id, place, role, turn.text if turn else "", edit, turn.turn if turn else None

    return _sorted_turns(conversations).mapInArrow(lambda b: _in_batches(rows(b), schema), ddl)


REPORT = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def summary(turns: Iterable[Turn]) -> tuple:
    """The values of ``REPORT``, the edits' letters and the SHA-256 of the repaired turns."""
    found = dict.fromkeys(REPORT, 0)
    first = last = None
    distinct = 0

    def counted() -> Iterator[Turn]:
        nonlocal first, last, distinct
        before = None
        for t in turns:
            if t.turn is not None and t.turn != last:
                first, last, distinct = t.turn if first is None else first, t.turn, distinct + 1
            if t.fault:
                found[t.fault] += 1
            found["illegal"] += before is not None and before + t.role[:1] not in ADJACENT
            before = t.role[:1]
            yield t

    audit, digest, between = [], hashlib.sha256(), ""
    price = {KEEP: 0, RENAME: RENAME_COST, DELETE: DELETE_COST, INSERT: INSERT_COST}
    for edit, turn, role in edits(counted()):
        audit.append(edit)
        found["cost"] += price[edit]
        if edit != DELETE:
            found["cost"] += TRUNCATED_COST if turn and turn.fault == "truncated" else 0
            digest.update(f"{between}{role}:{turn.text if turn else ''}".encode())
            between = "\n"
    if distinct:
        found["gaps"] = last - first + 1 - distinct
    return *found.values(), "".join(audit), digest.hexdigest()


def repair_report(conversations: DataFrame) -> DataFrame:
    """What was wrong with each conversation and how ``repaired_turns`` mends it.

    Returns ``conv_id``; ``gaps``, the turn numbers missing between the first and the last;
    how many turns are ``blank``, ``duplicate`` or ``truncated`` (without a sentence's end),
    each counted by its first fault; ``illegal``, adjacent turns whose roles may not follow
    each other; ``cost`` and ``audit``, the price and letters of the edits (K, R, D, I); and
    ``repaired_sha256`` of the repaired turns as ``role:text`` lines. An empty table gives none.
    """
    schema, ddl = _arrow(conversations, [*[(c, pa.int64()) for c in REPORT], ("audit", pa.string()), ("repaired_sha256", pa.string())])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, turns in _conversations(batches):
            yield conv_id, *summary(turns)

    return _sorted_turns(conversations).mapInArrow(lambda b: _in_batches(rows(b), schema), ddl)
