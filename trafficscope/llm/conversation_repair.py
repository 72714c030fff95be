"""Repairs conversations whose turns break the order system, user, assistant.

A conversation has the grammar

    conversation -> nothing | pairs | system pairs
    pairs -> user assistant | pairs user assistant

Damaged ones have no parse, so the parser reads each row in every way that an
edit allows: keep it, give it another role, delete it, or insert a missing
turn before it.  The stacks of all readings share one graph: stacks with
equal tops continue alike, so they merge into one, which keeps the link of the
cheapest reading (of equally cheap ones, that with the least edits as text).
There are never more than four tops, so a row costs a fixed number of steps,
and following the links back from the end gives the edits.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StringType, StructField, StructType

#: Stack tops after reduction, and the top that shifting a role's initial leads to.
EMPTY, SYSTEM, USER, PAIRS = range(4)
SHIFT = {(EMPTY, "s"): SYSTEM, (EMPTY, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): PAIRS, (PAIRS, "u"): USER}
COMPLETE = (EMPTY, PAIRS)
ROLES = {USER: "user", PAIRS: "assistant"}

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
#: What a truncated row costs if it stays.
TRUNCATED_COST = 3

_BLANKS = r"\x20\x09-\x0D"


class Move(NamedTuple):
    """One way past a row from a stack top: inserted turns, then the row's edit."""

    cost: int
    edits: str
    top: int


def _with_inserts(top: int) -> Iterator[Move]:
    """The tops that up to two inserted turns lead to; more would only come back to a top at a cost."""
    edits = ""
    while True:
        yield Move(len(edits) * COSTS[INSERT], edits, top)
        if len(edits) == 2:
            return
        edits, top = edits + INSERT, SHIFT[top, "a" if top == USER else "u"]


def _moves(top: int, initial: str, truncated: bool, must_go: bool) -> list[Move]:
    """The cheapest move to each top that the row can lead to."""
    found = []
    for cost, edits, here in _with_inserts(top):
        found.append(Move(cost + COSTS[DELETE], edits + DELETE, here))
        if must_go:
            continue
        cost += TRUNCATED_COST * truncated
        if (here, initial) in SHIFT:
            found.append(Move(cost, edits + KEEP, SHIFT[here, initial]))
        found += [Move(cost + COSTS[REROLE], edits + REROLE, SHIFT[here, role]) for role in "ua" if (here, role) in SHIFT]
    best: dict[int, Move] = {}
    for move in sorted(found, reverse=True):
        best[move.top] = move
    return list(best.values())


INITIALS = "sua?"
#: Kinds of rows: an initial (others count as "?"), twice for whole and truncated ones, and one kind that must go.
MUST_GO = 2 * len(INITIALS)
MOVES = [[_moves(top, initial, truncated, False) for top in range(4)]
         for truncated in (False, True) for initial in INITIALS] + [[_moves(top, "?", False, True) for top in range(4)]]
EDITS = sorted({move.edits for kind in MOVES for moves in kind for move in moves})
_EDIT_NO = {edits: k for k, edits in enumerate(EDITS)}


def parse(kinds: bytes) -> tuple[list[tuple[str, int]], str]:
    """For each row its edits (inserts before it first) and the top after it, and the inserts after the last row."""
    # Per top: its cost and the rank of its edits among the tops' edits.  Edits that cover equally many rows are never
    # the beginning of one another, so their order stays the same whatever follows.
    tops = {EMPTY: (0, 0)}
    links = bytearray()
    for kind in kinds:
        reached: dict[int, tuple] = {}
        for top, (cost, rank) in tops.items():
            for move in MOVES[kind][top]:
                reading = (cost + move.cost, rank, move.edits, top)
                if move.top not in reached or reading < reached[move.top]:
                    reached[move.top] = reading
        order = {key: k for k, key in enumerate(sorted({reading[1:3] for reading in reached.values()}))}
        link = bytearray(4)
        for top, reading in reached.items():
            link[top] = reading[3] | _EDIT_NO[reading[2]] << 2
        links += link
        tops = {top: (reading[0], order[reading[1:3]]) for top, reading in reached.items()}
    _, _, last, top = min((cost + move.cost, rank, move.edits, top) for top, (cost, rank) in tops.items()
                          for move in _with_inserts(top) if move.top in COMPLETE)
    path = []
    for row in range(len(kinds) - 1, -1, -1):
        link = links[4 * row + top]
        path.append((EDITS[link >> 2], top))
        top = link & 3
    return path[::-1], last


def repair_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> DataFrame:
    """One row per turn, inserted ones included, with the cheapest edits that put each conversation in order.

    Columns: the conversation id; `position` (from 0); `turn`, `role` and
    `text` as given (an inserted turn has no number and no role, and an empty
    text); `fault`, the first that holds of 'blank' (no character but white
    space), 'duplicate' (an earlier row has the same role and text) and
    'truncated' (the last such character is none of `.!?`), or null; `edit`:
    'K' keep, 'R' give another role, 'D' delete, 'I' insert; `new_role`, null
    if deleted; and `cost`.  Blank and duplicate rows are always deleted.
    Joined by position, the edits of a conversation are the least text among
    the cheapest.

    A role counts by its first letter; null roles and texts count as empty,
    and a null conversation id is a conversation of its own.  Turns are
    ordered by number (null first), role and text, so repeated rows lie
    together.  A conversation's rows pass one task twice, first without their
    texts; the task keeps some 20 bytes of each turn and no text.
    """
    kinds = {name: turns.schema[column].dataType for name, column in (("conversation", conversation), ("turn", turn))}
    given = turns.select(F.col(conversation).alias("conversation"), F.col(turn).alias("turn"),
                         F.coalesce(F.col(role), F.lit("")).alias("role"),
                         F.coalesce(F.col(text), F.lit("")).alias("text"))
    last = F.regexp_extract("text", rf"([^{_BLANKS}])[{_BLANKS}]*\z", 1)
    initial = F.instr(F.lit(INITIALS), F.substring("role", 1, 1))
    truncated = ~last.isin(*".!?")
    judged = given.select(
        "*", F.row_number().over(Window.partitionBy("conversation").orderBy("turn", "role", "text")).alias("row"),
        F.when(last == "", MUST_GO).otherwise(
            F.when((initial > 0) & (F.col("role") != ""), initial - 1).otherwise(len(INITIALS) - 1)
            + F.when(truncated, len(INITIALS)).otherwise(0)).alias("kind"),
        F.xxhash64("role", "text").alias("one"), F.xxhash64("text", "role").alias("two"))
    # The second pass lies beside the first: this sort moves no row to another task.
    twice = (judged.withColumn("again", F.explode(F.array(F.lit(False), F.lit(True))))
             .withColumn("text", F.when(F.col("again"), F.col("text")))
             .sortWithinPartitions("conversation", "again", "row"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, prints, repair = bytearray(), array("q"), None
        for batch in batches:
            out = []
            for key, number, speaker, said, kind, one, two, again in zip(*(c.to_pylist() for c in batch.columns)):
                if not again:
                    if repair:
                        seen, prints, repair = bytearray(), array("q"), None
                    seen.append(kind)
                    prints.extend((one, two))
                    continue
                repair = repair or _Repair(seen, prints)
                out += [(key, *row) for row in repair.rows(number, speaker, said)]
            columns = zip(*out) if out else [[]] * len(schema)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    output = StructType([StructField(conversation, kinds["conversation"]), StructField("position", LongType()),
                         StructField("turn", kinds["turn"]), *(StructField(name, StringType()) for name in (
                             "role", "text", "fault", "edit", "new_role")), StructField("cost", LongType())])
    schema = to_arrow_schema(output)
    return (twice.select("conversation", "turn", "role", "text", "kind", "one", "two", "again")
            .mapInArrow(run, output))


class _Repair:
    """The edits of one conversation, given out row by row."""

    def __init__(self, kinds: bytearray, prints: array):
        one, two = np.frombuffer(prints, np.int64).reshape(-1, 2).T
        order = np.lexsort((two, one))
        equal = (one[order[1:]] == one[order[:-1]]) & (two[order[1:]] == two[order[:-1]])
        self.kinds = np.frombuffer(bytes(kinds), np.uint8).copy()
        self.copies = np.zeros(len(kinds), bool)
        self.copies[order[1:][equal]] = True
        self.copies &= self.kinds != MUST_GO
        self.kinds[self.copies] = MUST_GO
        self.blank = ~self.copies & (self.kinds == MUST_GO)
        self.path, self.last = parse(self.kinds.tobytes())
        self.row, self.position, self.top = 0, 0, EMPTY

    def _next(self) -> int:
        self.position += 1
        return self.position - 1

    def _inserted(self, edits: str) -> Iterator[tuple]:
        for _ in edits:
            self.top = SHIFT[self.top, "a" if self.top == USER else "u"]
            yield self._next(), None, None, "", None, INSERT, ROLES[self.top], COSTS[INSERT]

    def rows(self, turn, role: str, text: str) -> Iterator[tuple]:
        """The next row with its edit, and the turns inserted around it."""
        row, (edits, top) = self.row, self.path[self.row]
        yield from self._inserted(edits[:-1])
        self.row, self.top, edit = row + 1, top, edits[-1]
        truncated = len(INITIALS) <= self.kinds[row] < MUST_GO
        fault = ("blank" if self.blank[row] else "duplicate" if self.copies[row] else "truncated" if truncated else None)
        cost = COSTS[edit] + TRUNCATED_COST * int(truncated and edit != DELETE)
        new_role = {KEEP: role, DELETE: None}.get(edit, ROLES.get(top))
        yield self._next(), turn, role, text, fault, edit, new_role, cost
        if self.row == len(self.path):
            yield from self._inserted(self.last)


def repair_report(repaired: DataFrame) -> DataFrame:
    """One row per conversation of `repair_conversations`, read as its rows stream by in their order.

    Columns: the conversation id; `gaps`, numbers missing between the first
    and the last turn; `blank`, `duplicate` and `truncated`, rows by fault;
    `illegal`, neighbouring rows whose roles may not follow each other;
    `cost`; `audit`, the edits in order; and `repaired_sha256`, a digest of
    what stays, as `role:text` lines.
    """
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    output = StructType([repaired.schema[0], *(StructField(name, LongType()) for name in names[:6]),
                         *(StructField(name, StringType()) for name in names[6:])])
    schema = to_arrow_schema(output)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = None
        for batch in batches:
            done = []
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if row[1] == 0:
                    done += [now.result()] if now else []
                    now = _Summary(row[0])
                now.add(*row[2:])
            yield table(done)
        if now:
            yield table([now.result()])

    def table(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [[]] * len(schema)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    return repaired.mapInArrow(run, output)


class _Summary:
    """What `repair_report` says of one conversation, gathered row by row."""

    def __init__(self, key):
        self.key, self.faults, self.illegal, self.cost = key, {"blank": 0, "duplicate": 0, "truncated": 0}, 0, 0
        self.first = self.latest = None
        self.numbers, self.initial = 0, None
        self.audit, self.kept, self.empty = bytearray(), hashlib.sha256(), True

    def add(self, turn, role, text, fault, edit, new_role, cost) -> None:
        self.audit += edit.encode()
        self.cost += cost
        if fault:
            self.faults[fault] += 1
        if edit != INSERT:
            if turn is not None and turn != self.latest:
                self.first = turn if self.first is None else self.first
                self.latest, self.numbers = turn, self.numbers + 1
            self.illegal += self.initial is not None and self.initial + role[:1] not in ("su", "ua", "au")
            self.initial = role[:1]
        if new_role is not None:
            self.kept.update(("" if self.empty else "\n").encode() + f"{new_role}:{text}".encode())
            self.empty = False

    def result(self) -> tuple:
        gaps = 0 if self.first is None else int(self.latest - self.first) + 1 - self.numbers
        return (self.key, gaps, *self.faults.values(), self.illegal, self.cost, self.audit.decode(), self.kept.hexdigest())
