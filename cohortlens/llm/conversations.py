"""Repair of conversations whose turns are blank, repeated, cut off or out of order.

A good conversation is one system turn at most, then pairs of a user's and an assistant's
turn.  The cheapest edits that lead there are found by dynamic programming over the turns.
Spark brings the turns of a conversation together and sorts them, once from last to first
and once from first to last.  On the first way a task carries the costs of the rest of the
conversation from batch to batch and notes one byte of choices for each turn.  On the
second way it follows the choices and hands the turns on.  So no conversation has to fit
into memory, whatever its length; the choices of very long ones go to a scratch file.
"""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: What an edit costs; keeping or giving a new role to a text that was cut off costs CUT_OFF more.
REROLE, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1
#: Edits in the order in which equally cheap repairs are preferred.
EDITS = "DIKR"
SPACE = " \t\n\v\f\r"

# Where a conversation stands: before the first turn, after the system's, the user's, the assistant's.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_ROLE = {_USER: "user", _ASSISTANT: "assistant"}
_EXPECTED = (_USER, _USER, _ASSISTANT, _USER)
_KEPT = {(_START, "s"): _SYSTEM, (_START, "u"): _USER, (_SYSTEM, "u"): _USER, (_USER, "a"): _ASSISTANT, (_ASSISTANT, "u"): _USER}
_NEVER = 1 << 30


def _choose(ways: list[dict[str, int]]) -> tuple[tuple[int, ...], int]:
    """Least costs from each standing, less the smallest of them, and the edits that reach them, two bits each."""
    least = [min(w.values(), default=_NEVER) for w in ways]
    for _ in range(4):
        least = [min(c, INSERT + least[_EXPECTED[k]]) for k, c in enumerate(least)]
    bits = 0
    for k, way in enumerate(ways):
        way["I"] = INSERT + least[_EXPECTED[k]]
        bits |= EDITS.index(min(e for e in way if way[e] == least[k])) << 2 * k
    low = min(least)
    return tuple(c - low for c in least), bits


@lru_cache(maxsize=100_000)
def _before(rest: tuple[int, ...], initial: str, fault: str | None) -> tuple[tuple[int, ...], int]:
    """Costs from before a turn on, given those from after it, and the choices at the turn."""
    ways = []
    for k in range(4):
        way = {"D": DELETE + rest[k]}
        if fault not in ("blank", "duplicate"):
            more = CUT_OFF if fault == "truncated" else 0
            way["R"] = REROLE + more + rest[_EXPECTED[k]]
            if (k, initial) in _KEPT:
                way["K"] = more + rest[_KEPT[k, initial]]
        ways.append(way)
    return _choose(ways)


# After the last turn: a conversation may end before its first turn or after an assistant's.
_END = (0, 2 * INSERT, INSERT, 0)
_ENDS = (_START, _ASSISTANT)


class _Choices:
    """A stack of bytes; all but the last of them go to a scratch file that only this task reads."""

    BLOCK = 1 << 24

    def __init__(self):
        self.last, self.file, self.blocks = bytearray(), None, 0

    def push(self, value: int) -> None:
        if len(self.last) == self.BLOCK:
            self.file = self.file or tempfile.TemporaryFile()
            self.file.seek(self.blocks * self.BLOCK)
            self.file.write(self.last)
            self.blocks, self.last = self.blocks + 1, bytearray()
        self.last.append(value)

    def pop(self) -> int:
        if not self.last:
            self.blocks -= 1
            self.file.seek(self.blocks * self.BLOCK)
            self.last = bytearray(self.file.read(self.BLOCK))
        return self.last.pop()

    def __bool__(self) -> bool:
        return bool(self.last) or self.blocks > 0


def _follow(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Edited turns from turns sorted last to first, then first to last, for each conversation."""
    choices, rest, at, position, forward = _Choices(), _END, _START, 0, False
    for batch in batches:
        columns = {n: batch.column(n) for n in batch.schema.names}
        roles = columns["role"].to_pylist()
        rows, edits, new_roles, positions = [], [], [], []

        def put(row: int, edit: str, role: str | None) -> None:
            rows.append(row)
            edits.append(edit)
            new_roles.append(role)
            positions.append(position)

        facts = zip(columns["forward"].to_pylist(), columns["initial"].to_pylist(), columns["fault"].to_pylist(), strict=True)
        for row, (onward, initial, fault) in enumerate(facts):
            if not onward:
                if forward:
                    rest = _END
                rest, bits = _before(rest, initial, fault)
                choices.push(bits)
            else:
                if not forward:
                    at, position = _START, 0
                bits = choices.pop()
                while (edit := EDITS[bits >> 2 * at & 3]) == "I":
                    at, position = _EXPECTED[at], position + 1
                    put(row, "I", _ROLE[at])
                position += 1
                if edit == "R":
                    at = _EXPECTED[at]
                elif edit == "K":
                    at = _KEPT[at, initial]
                put(row, edit, _ROLE[at] if edit == "R" else roles[row])
                while not choices and at not in _ENDS:
                    at, position = _EXPECTED[at], position + 1
                    put(row, "I", _ROLE[at])
            forward = onward
        if rows:
            taken = pa.array(rows)
            given = pa.array([None if e == "I" else r for r, e in zip(rows, edits, strict=True)], pa.int64())
            texts = pc.if_else(pc.equal(pa.array(edits), "I"), "", columns["text"].take(given))
            values = [
                columns["conv_id"].take(taken), pa.array(positions), pa.array(edits), columns["fault"].take(given),
                columns["turn"].take(given), columns["role"].take(given), pa.array(new_roles, pa.string()), texts,
            ]
            yield pa.RecordBatch.from_arrays([v.cast(f.type) for v, f in zip(values, schema, strict=True)], schema=schema)


def repair(conversations: DataFrame) -> DataFrame:
    """conversations(conv_id, turn, role, text) to its turns with the cheapest edits that make it good.

    Returns (conv_id, position, edit, fault, turn, given_role, role, text).  edit: K keeps the
    turn, R gives it the role of a user or assistant, D deletes it, I inserts one without text.
    Among equally cheap repairs, the one whose edits come first in the alphabet is taken.
    The turns without the deleted ones are the repaired conversation.  Rows of a conversation
    lie together, by position from 1 on.

    fault is the first that applies: 'blank' (no text but white space), 'duplicate' (role and
    text of an earlier turn), 'truncated' (does not end in . ! or ?).  The first two are always
    deleted.  A role counts by its first letter; null and unknown ones must change.  Null
    text is blank.  Turns come by number, null first, then by role and text; all rows without a
    conv_id are one conversation.  Other columns are ignored.  One task works on one
    conversation, in memory that does not grow with it.
    """
    turns = conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), "role", "text").repartition("conv_id")
    own = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    same = Window.partitionBy("conv_id", "role", "text").orderBy("place")
    upto = (Window.unboundedPreceding, Window.currentRow)
    # Both windows and the last sort use the one shuffle by conversation.
    turns = turns.withColumn("place", F.count(F.lit(1)).over(own.rowsBetween(*upto)))
    turns = turns.withColumn("again", F.count(F.lit(1)).over(same.rowsBetween(*upto)) > 1)
    body = F.rtrim("text", F.lit(SPACE))
    fault = (
        F.when(F.coalesce(body, F.lit("")) == "", "blank")
        .when(F.col("again"), "duplicate")
        .when(~F.right(body, F.lit(1)).isin(".", "!", "?"), "truncated")
    )
    facts = turns.withColumn("fault", fault).withColumn("initial", F.coalesce(F.left("role", F.lit(1)), F.lit("")))

    def way(forward: bool):
        def late(c: str):
            return F.col(c) if forward else F.lit(None).cast(conversations.schema[c].dataType)

        return F.struct(F.lit(forward).alias("forward"), (F.col("place") if forward else -F.col("place")).alias("key"), late("role").alias("role"), late("text").alias("text"))

    both = facts.select("conv_id", "turn", "initial", "fault", F.inline(F.array(way(False), way(True))))
    out = T.StructType([
        T.StructField("conv_id", conversations.schema["conv_id"].dataType), T.StructField("position", T.LongType()),
        T.StructField("edit", T.StringType()), T.StructField("fault", T.StringType()), T.StructField("turn", T.LongType()),
        T.StructField("given_role", T.StringType()), T.StructField("role", T.StringType()), T.StructField("text", T.StringType()),
    ])

    def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        types = [first.schema.field("conv_id").type, pa.int64(), pa.string(), pa.string(), pa.int64(), *[pa.string()] * 3]
        schema = pa.schema([pa.field(f.name, t) for f, t in zip(out.fields, types, strict=True)])
        yield from _follow(chain([first], batches), schema)

    return both.sortWithinPartitions("conv_id", "forward", "key").mapInArrow(edited, out)


class _Report:
    """Figures of one conversation, gathered turn by turn."""

    def __init__(self, conv_id):
        self.conv_id, self.faults = conv_id, dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.low = self.high = self.before = None
        self.turns = self.illegal = self.cost = 0
        self.audit, self.hash, self.joined = [], hashlib.sha256(), False

    def add(self, edit: str, fault: str | None, turn: int | None, given: str | None, role: str | None, text: str | None) -> None:
        self.audit.append(edit)
        if edit != "I":
            if turn is not None and turn != self.high:
                self.low, self.high, self.turns = turn if self.low is None else self.low, turn, self.turns + 1
            if fault:
                self.faults[fault] += 1
            initial = (given or "")[:1]
            self.illegal += self.before is not None and self.before + initial not in ("su", "ua", "au")
            self.before = initial
        if edit == "D":
            self.cost += DELETE
            return
        self.cost += {"K": 0, "R": REROLE, "I": INSERT}[edit] + CUT_OFF * (fault == "truncated")
        self.hash.update(f"{chr(10) * self.joined}{role}:{text}".encode())
        self.joined = True

    def row(self) -> tuple:
        gaps = 0 if self.low is None else self.high - self.low + 1 - self.turns
        return (self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.hash.hexdigest())


def report(repaired: DataFrame) -> DataFrame:
    """One row for each conversation of `repair`'s result, which must be passed as it is.

    gaps: turn numbers that are missing between the first and the last; blank, duplicate,
    truncated: turns with that fault; illegal: neighbouring turns whose roles do not follow
    each other; cost and audit: the edits; repaired_sha256: hash of the repaired turns as
    role:text, one a line.
    """
    numbers = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    out = T.StructType([
        T.StructField("conv_id", repaired.schema["conv_id"].dataType), *[T.StructField(n, T.LongType()) for n in numbers],
        T.StructField("audit", T.StringType()), T.StructField("repaired_sha256", T.StringType()),
    ])

    def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, schema = None, None
        for batch in batches:
            id_type = batch.schema.field("conv_id").type
            schema = pa.schema([("conv_id", id_type), *[(n, pa.int64()) for n in numbers], ("audit", pa.string()), ("repaired_sha256", pa.string())])
            done = []
            for conv_id, position, *turn in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                if position == 1:
                    if now:
                        done.append(now.row())
                    now = _Report(conv_id)
                now.add(*turn)
            if done:
                yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in done], schema)
        if now:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, now.row(), strict=True))], schema)

    return repaired.mapInArrow(gathered, out)
