"""Repair the order of turns in conversations by the cheapest edits.

A repaired conversation may open with a system turn and then alternates between
user and assistant, each user turn answered.  Turns are kept, given another role or
deleted, and empty turns are inserted.  Blank and repeated turns have to go.

The edits are a shortest path.  Its weight is one integer: the high digits hold the
cost, the low ones the edits' letters from the first edit on, with zeros after the
last.  So the smallest integer is the cheapest repair and, among equals, the one
whose letters come first in the alphabet.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from hashlib import blake2b, sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seasonlens.llm.workers import ship_package

DELETE, INSERT, KEEP, REROLE = "D", "I", "K", "R"
COSTS = {DELETE: 4, INSERT: 3, KEEP: 0, REROLE: 3}
# What it costs to leave a turn in place that breaks off.
TRUNCATED_COST = 3
WHITE_SPACE = " \t\n\x0b\x0c\r"

_LETTERS = "\0" + "".join(sorted(COSTS))
_BITS = 3
# What a conversation ends with so far, and after what a user or assistant turn may follow.
_NOTHING, _SYSTEM, _USER, _ASSISTANT = range(4)
_BEFORE = {_SYSTEM: (_NOTHING,), _USER: (_NOTHING, _SYSTEM, _ASSISTANT), _ASSISTANT: (_USER,)}
_BY_INITIAL = {"s": _SYSTEM, "u": _USER, "a": _ASSISTANT}
# Whatever follows, a path can go on like any other one for at most this much more.
_DETOUR = COSTS[INSERT] + COSTS[DELETE]


class CheapestEdits:
    """The cheapest edits of one conversation, found turn by turn.

    ``add`` takes a turn and ``finish`` ends the conversation; both return the letters of
    the edits that are certain by then.  Only the letters on which the paths still
    differ are held, so long conversations take little memory.
    """

    def __init__(self, room: int = 64):
        self.room = room
        self.paths = {_NOTHING: (0, 0)}  # weight and number of letters

    def _step(self, path: tuple[int, int], edit: str, extra: int = 0) -> tuple[int, int]:
        weight, letters = path
        return weight + (COSTS[edit] + extra << _BITS * self.room) + (_LETTERS.index(edit) << _BITS * (self.room - 1 - letters)), letters + 1

    def _insert(self) -> None:
        for state in (_USER, _ASSISTANT):
            found = [self._step(self.paths[s], INSERT) for s in _BEFORE[state] if s in self.paths]
            self.paths[state] = min(found + [self.paths[state]] if state in self.paths else found)

    def add(self, initial: str, must_go: bool, truncated: bool) -> str:
        """A turn whose role begins with ``initial``."""
        settled = self._settle()
        self._insert()
        after = {state: [self._step(path, DELETE)] for state, path in self.paths.items()}
        if not must_go:
            own = _BY_INITIAL.get(initial)
            for edit, states in ((KEEP, (own,) if own else ()), (REROLE, (_USER, _ASSISTANT))):
                for state in states:
                    after.setdefault(state, []).extend(self._step(self.paths[s], edit, TRUNCATED_COST * truncated) for s in _BEFORE[state] if s in self.paths)
        self.paths = {state: min(found) for state, found in after.items() if found}
        return settled

    def finish(self) -> str:
        settled = self._settle()
        self._insert()
        weight, letters = min(self.paths[s] for s in (_NOTHING, _ASSISTANT) if s in self.paths)
        return settled + self._read(weight, letters)

    def _read(self, weight: int, letters: int) -> str:
        return "".join(_LETTERS[weight >> _BITS * (self.room - 1 - at) & 7] for at in range(letters))

    def _settle(self) -> str:
        """Make room for the letters of the next turn; returns those that all paths share."""
        if max(letters for _, letters in self.paths.values()) + 5 <= self.room:
            return ""
        size = _BITS * self.room
        least = min(weight >> size for weight, _ in self.paths.values())
        self.paths = {s: (w - (least << size), n) for s, (w, n) in self.paths.items() if (w >> size) - least <= _DETOUR}
        first, shortest = next(iter(self.paths.values()))[0], min(n for _, n in self.paths.values())
        differing = max((first ^ w) & (1 << size) - 1 for w, _ in self.paths.values()).bit_length()
        shared = min(shortest, self.room - -(-differing // _BITS))
        settled = self._read(first, shared)
        low = (1 << size - _BITS * shared) - 1
        self.paths = {s: ((w >> size << size) + ((w & low) << _BITS * shared), n - shared) for s, (w, n) in self.paths.items()}
        if shared < self.room // 2:
            self.paths = {s: (w << size, n) for s, (w, n) in self.paths.items()}
            self.room *= 2
        return settled


_EDITS = pa.schema(
    [("id", pa.int64()), ("step", pa.int64()), ("edit", pa.string()), ("fault", pa.string()), ("cost", pa.int64()), ("turn", pa.int64()), ("old_role", pa.string()), ("role", pa.string()), ("text", pa.string())]
)


class _Conversation:
    """The turns of one conversation whose edits aren't certain yet."""

    def __init__(self, conversation: int):
        self.id = conversation
        self.edits = CheapestEdits()
        self.waiting: deque[tuple] = deque()
        self.seen: set[bytes] = set()
        self.steps = 0
        self.last = _NOTHING

    def add(self, turn: int | None, role: str, text: str) -> list[tuple]:
        content = text.rstrip(WHITE_SPACE)
        mark = blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
        fault = "blank" if not content else "duplicate" if mark in self.seen else "truncated" if content[-1] not in ".!?" else None
        self.seen.add(mark)
        self.waiting.append((turn, role, text, fault))
        return self.edited(self.edits.add(role[:1], fault in ("blank", "duplicate"), fault == "truncated"))

    def edited(self, letters: str) -> list[tuple]:
        rows = []
        for edit in letters:
            turn, old, text, fault = (None, None, "", None) if edit == INSERT else self.waiting.popleft()
            role = old
            if edit == DELETE:
                role = text = None
            elif edit == KEEP:
                self.last = _BY_INITIAL[old[0]]
            else:
                self.last = _ASSISTANT if self.last == _USER else _USER
                role = "assistant" if self.last == _ASSISTANT else "user"
            cost = COSTS[edit] + TRUNCATED_COST * (fault == "truncated" and edit != DELETE)
            rows.append((self.id, self.steps, edit, fault, cost, turn, old, role, text))
            self.steps += 1
        return rows


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current = None
    for batch in batches:
        rows: list[tuple] = []
        for conversation, turn, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if current is None or current.id != conversation:
                if current:
                    rows += current.edited(current.edits.finish())
                current = _Conversation(conversation)
            rows += current.add(turn, role, text)
        yield _batch(rows, _EDITS)
    if current:
        yield _batch(current.edited(current.edits.finish()), _EDITS)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def repaired_turns(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """(id, step, edit, fault, cost, turn, old_role, role, text): every edit of every conversation, in order.

    ``edit`` is K for a turn that is kept, R for one with a new role, D for a deleted one
    (its new role and text are null) and I for an inserted, empty one.  ``fault`` is the
    first that a turn has: blank, duplicate (role and text were there before) or
    truncated (it doesn't end a sentence).

    Turns are taken by number, nulls first, equal numbers by role and text.  Null roles
    and texts count as empty; rows without an id take no part; other columns are ignored.
    A conversation stays in one partition, in order.
    """
    ship_package(turns.sparkSession)
    rows = turns.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(turn_col).cast("long").alias("turn"), *(F.coalesce(F.col(c), F.lit("")).alias(n) for c, n in ((role_col, "role"), (text_col, "text")))
    )
    ordered = rows.repartition("id").sortWithinPartitions("id", F.asc_nulls_first("turn"), "role", "text")
    return ordered.mapInArrow(_repair, "id long, step long, edit string, fault string, cost long, turn long, old_role string, role string, text string")


_REPORT = pa.schema(
    [("id", pa.int64()), *((name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")), ("audit", pa.string()), ("repaired_sha256", pa.string())]
)
_LEGAL_NEIGHBOURS = {"su", "ua", "au"}


class _Report:
    def __init__(self, conversation: int):
        self.id = conversation
        self.first = self.turn = self.initial = None
        self.different = self.illegal = self.cost = 0
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.audit: list[str] = []
        self.digest, self.empty = sha256(), True

    def add(self, edit: str, fault: str | None, cost: int, turn: int | None, old: str | None, role: str | None, text: str | None) -> None:
        self.audit.append(edit)
        self.cost += cost
        if fault:
            self.faults[fault] += 1
        if old is not None:
            self.illegal += self.initial is not None and self.initial + old[:1] not in _LEGAL_NEIGHBOURS
            self.initial = old[:1]
        if turn is not None:
            self.first = turn if self.first is None else self.first
            self.different += turn != self.turn
            self.turn = turn
        if role is not None:
            self.digest.update(f"{'' if self.empty else chr(10)}{role}:{text}".encode())
            self.empty = False

    def row(self) -> tuple:
        gaps = 0 if self.first is None else self.turn - self.first + 1 - self.different
        return (self.id, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest())


def _reported(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current = None
    for batch in batches:
        done = []
        for conversation, _, *edit in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if current is None or current.id != conversation:
                if current:
                    done.append(current.row())
                current = _Report(conversation)
            current.add(*edit)
        yield _batch(done, _REPORT)
    if current:
        yield _batch([current.row()], _REPORT)


def repair_reports(turns: DataFrame, conversations: DataFrame | None = None, id_col: str = "conv_id", **columns: str) -> DataFrame:
    """What was wrong with each conversation and how it was repaired.

    (id, gaps, blank, duplicate, truncated, illegal, cost, audit, repaired_sha256):
    missing turn numbers, turns by their first fault, neighbours whose roles can't follow
    each other, the cost and letters of the edits, and the digest of the repaired
    turns as lines of role, colon and text.  Ids of ``conversations`` without any turn
    have zeros, no edits and the digest of nothing.
    """
    found = repaired_turns(turns, id_col, **columns).mapInArrow(
        _reported, "id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
    )
    if conversations is not None:
        ids = conversations.select(F.col(id_col).cast("long").alias("id")).where("id is not null").distinct()
        found = ids.join(found, "id", "left").fillna(0).fillna({"audit": "", "repaired_sha256": sha256().hexdigest()})
    return found.withColumnRenamed("id", id_col)
