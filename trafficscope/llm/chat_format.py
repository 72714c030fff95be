"""Formats conversations with any chat template and finds the trained text in the output.

A template is a function from a list of (role, text) turns to one string; how
it works is not known here.  It renders each prefix of a conversation in
turn: what the longer output adds is the new turn's span, and if the longer
output does not begin with the shorter one, the template rewrites history.
Rendering the last turn with two marker texts shows where its text lies
inside the span.

Rendering every prefix takes time that grows with the square of a
conversation's turns.  A template that formats each turn by itself can say so
with `each_turn_alone`; its turns are then rendered without a prefix.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]
Template = Callable[[list[Turn]], str]

_OPEN = re.compile(r"<(\\*)\|")
_ESCAPED = re.compile(r"<(\\*)\\\|")
_TURN = re.compile(r"<\|im_start\|>(.*?)<\|text\|>(.*?)<\|im_end\|>\n", re.DOTALL)

_COLUMNS = "position: bigint, role: string, output: string, text_start: bigint, text_end: bigint, rewrites: boolean"


def escape(text: str) -> str:
    """`text` without any `<|`, so it can hold no control string; `unescape` reverses it."""
    return _OPEN.sub(r"<\1\\|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def each_turn_alone(template: Template) -> Template:
    """Declares that the output of `template` is that of its single turns, joined."""
    template.each_turn_alone = True
    return template


def marked_template(turns: list[Turn]) -> str:
    """Each turn between control strings, with control strings inside roles and texts escaped."""
    return "".join(f"<|im_start|>{escape(role)}<|text|>{escape(text)}<|im_end|>\n" for role, text in turns)


def read_marked(output: str) -> list[Turn]:
    """The turns that `marked_template` was given."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(output)]


def _shared_start(one: str, two: str) -> int:
    """Length of the longest common prefix, by halving."""
    low, high = 0, min(len(one), len(two))
    while low < high:
        middle = (low + high + 1) // 2
        if one[low:middle] == two[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def locate_turn(template: Template, before: list[Turn], turn: Turn, old: str) -> tuple[str, str, int, int, bool]:
    """The output with `turn`, what it adds to `old`, where its text lies in that, and whether earlier output changed."""
    new = template([*before, turn])
    rewrites = not new.startswith(old)
    begin = _shared_start(old, new) if rewrites else len(old)
    one, two = (template([*before, (turn[0], mark)]) for mark in ("a", "b"))
    head = _shared_start(one, two)
    tail = _shared_start(one[:head:-1], two[:head:-1])
    return new, new[begin:], max(head - begin, 0), max(len(new) - tail - begin, 0), rewrites


def format_turns(turns: DataFrame, template: Template = marked_template, conversation: str = "conv_id",
                 turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per turn: its part of the formatted conversation and where its text lies in it.

    Columns: the conversation id, `position` (from 0), `role`, `output` (the
    parts of a conversation, joined by position, are its formatted text),
    `text_start` and `text_end` (code points within `output`) and `rewrites`
    (the template changed earlier output at this turn).  Null roles and texts
    count as empty.  Turns with the same number, and repeated rows, all stay,
    ordered by role and text; a null turn number goes first; a null
    conversation id is a conversation of its own.  A conversation's rows
    stream through one task, which holds all its turns so far, or only the
    present one if the template is declared with `each_turn_alone`.
    """
    alone = getattr(template, "each_turn_alone", False)
    kind = turns.schema[conversation].dataType
    ordered = (turns.select(F.col(conversation).alias("_conversation"), F.col(turn).alias("_turn"),
                            F.coalesce(F.col(role), F.lit("")).alias("_role"),
                            F.coalesce(F.col(text), F.lit("")).alias("_text"))
               .repartition("_conversation").sortWithinPartitions("_conversation", "_turn", "_role", "_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, before, position, old = object(), [], 0, ""
        for batch in batches:
            found = []
            for key, _, speaker, said in zip(*(c.to_pylist() for c in batch.columns)):
                if key != current:
                    current, before, position, old = key, [], 0, ""
                new, *added = locate_turn(template, before, (speaker, said), old)
                found.append((key, position, speaker, *added))
                if not alone:
                    before.append((speaker, said))
                    old = new
                position += 1
            columns = list(zip(*found)) or [[]] * 7
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], batch.column(0).type), pa.array(columns[1], pa.int64()),
                 pa.array(columns[2], pa.string()), pa.array(columns[3], pa.string()),
                 pa.array(columns[4], pa.int64()), pa.array(columns[5], pa.int64()), pa.array(columns[6], pa.bool_())],
                [conversation, "position", "role", "output", "text_start", "text_end", "rewrites"])

    return ordered.mapInArrow(run, f"`{conversation}` {kind.simpleString()}, {_COLUMNS}")
