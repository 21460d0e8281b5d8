"""Repair of conversations whose turns are blank, repeated, cut off or spoken by the wrong role.

A repaired conversation is empty, or has an optional system turn and then pairs of a
user and an assistant turn. Of all edits that lead there the cheapest are taken:
keep a turn (0), give it another role (1), delete it (2) or insert an empty one (5).
Blank and repeated turns must go; a turn that breaks off costs 5 more if it stays.

What an edit costs depends on the turn only by its symbol: its role and its fault. So
equal symbols in a row form a run, and a run of any length is passed by a few powers
of its symbol's transition matrix, in which costs add up and the least one counts.
The edits themselves are read off afterwards, from the first turn to the last.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

RELABEL, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
WHITE_SPACE = " \t\n\x0b\x0c\r"

# A conversation so far: nothing yet, a system turn, a user turn last, or an assistant turn last.
START, SYSTEM, USER, ASSISTANT = range(4)
_NEVER = 1 << 60
# Where a user or assistant turn leads, and the roles that may be kept.
_REPLY = (USER, USER, ASSISTANT, USER)
_KEPT = {(START, "s"): SYSTEM, (USER, "a"): ASSISTANT} | {(x, "u"): USER for x in (START, SYSTEM, ASSISTANT)}
# Least cost of a legal end after the last turn.
_END = (0, 2 * INSERT, INSERT, 0)

# Turns of a run whose edits are read off together.
_STRETCH = 64

Costs = tuple[int, ...]


def _edits(symbol: str, state: int) -> Iterator[tuple[str, int, int]]:
    """Edits that use up a turn, in the order of their initials, each with its cost and the state after it."""
    yield "D", DELETE, state
    if symbol == "-":
        return
    extra = CUT_OFF if symbol.isupper() else 0
    if (kept := _KEPT.get((state, symbol.lower()))) is not None:
        yield "K", extra, kept
    yield "R", RELABEL + extra, _REPLY[state]


@cache
def _power(symbol: str, exponent: int) -> tuple[Costs, ...]:
    """Least costs from state to state over ``2**exponent`` turns of ``symbol``, with turns inserted before each."""
    if exponent:
        half = _power(symbol, exponent - 1)
        return tuple(tuple(min(a + half[k][to] for k, a in enumerate(row)) for to in range(4)) for row in half)
    rows = []
    for state in range(4):
        row, paid = [_NEVER] * 4, 0
        for _ in range(3):
            for _, cost, to in _edits(symbol, state):
                row[to] = min(row[to], paid + cost)
            state, paid = _REPLY[state], paid + INSERT
        rows.append(tuple(row))
    return tuple(rows)


def _before(symbol: str, count: int, after: Costs) -> Costs:
    """Least cost to the end from each state before ``count`` turns of ``symbol``, given those after them."""
    exponent = 0
    while count:
        if count & 1:
            after = tuple(min(a + b for a, b in zip(row, after)) for row in _power(symbol, exponent))
        count, exponent = count >> 1, exponent + 1
    return after


def _read_off(symbol: str, count: int, state: int, after: Costs) -> Iterator[tuple[str, int]]:
    """Initials of the first cheapest edits of a run in alphabetical order, each with the state after it."""
    if count > _STRETCH:
        first = count // 2
        for edit, state in _read_off(symbol, first, state, _before(symbol, count - first, after)):
            yield edit, state
        yield from _read_off(symbol, count - first, state, after)
        return
    costs = [after]
    for _ in range(count):
        costs.append(_before(symbol, 1, costs[-1]))
    for left in range(count, 0, -1):
        here, later = costs[left], costs[left - 1]
        edit = ""
        while edit in ("", "I"):
            options = [(e, to, cost + later[to]) for e, cost, to in _edits(symbol, state)]
            options.append(("I", _REPLY[state], INSERT + here[_REPLY[state]]))
            edit, state = min((e, to) for e, to, total in options if total == here[state])
            yield edit, state


def cheapest_edits(symbols: Iterator[tuple[str, int]]) -> tuple[int, str]:
    """Cost and initials of the cheapest edits of a conversation given as runs ``(symbol, count)``.

    A symbol is the initial of a role (``x`` for others than s, u and a), in upper case
    if the turn is cut off, or ``-`` for a turn that must go. Of equally cheap edits the
    alphabetically first initials are returned.
    """
    runs = list(symbols)
    after = [_END]
    for symbol, count in reversed(runs):
        after.append(_before(symbol, count, after[-1]))
    state, edits = START, []
    cost = after.pop()[START]
    for symbol, count in runs:
        for edit, state in _read_off(symbol, count, state, after.pop()):
            edits.append(edit)
    while _END[state]:
        edits.append("I")
        state = _REPLY[state]
    return cost, "".join(edits)


def _ordered(prefix: list[str]) -> list[Column]:
    # Turns that share a number follow by role, then by a digest of the text, which is the same wherever they are sorted.
    return [*map(F.col, prefix), F.col("turn").asc_nulls_first(), F.col("role"), F.col("digest")]


def _turns(conversations: DataFrame) -> DataFrame:
    text, role = (F.coalesce(F.col(x).cast("string"), F.lit(" ")) for x in ("text", "role"))
    turns = conversations.select("conv_id", F.col("turn").cast("long"), role.alias("role"), text.alias("text"))
    return turns.withColumn("digest", F.md5(F.col("text").cast("binary")))


def _by_conversation(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[tuple]]]:
    """Rows grouped by their first column, read one batch at a time."""
    rows = (row for batch in batches for row in zip(*(x.to_pylist() for x in batch.columns)))
    return groupby(rows, key=lambda row: row[0])


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 2000, chars: int = 8_000_000) -> Iterator[pa.RecordBatch]:
    """``rows`` in batches of at most ``size`` rows and little more than ``chars`` characters of their last column."""
    held, weight = [], 0
    for row in rows:
        held.append(row)
        weight += len(row[-1] or "")
        if len(held) == size or weight > chars:
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*held), schema.types)], schema=schema)
            held, weight = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*held), schema.types)], schema=schema)


def _arrow(schema: T.StructType) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(schema)


def audit_conversations(conversations: DataFrame) -> DataFrame:
    """Faults and cheapest repair of each conversation of ``conversations(conv_id, turn, role, text)``.

    Turns are taken by number, those without one first. A turn counts by its first
    fault: ``blank`` (no text but white space), ``duplicate`` (role and text came
    before) or ``truncated`` (ends without ``.``, ``!`` or ``?``). ``gaps`` counts
    missing turn numbers, ``illegal`` neighbours other than system-user,
    user-assistant and assistant-user. ``audit`` holds the initials of the edits.
    Null roles and texts count as a space, rows without ``conv_id`` as one
    conversation. Texts stay where they are: only roles, faults and digests move, and
    of a long conversation a task holds its runs and its edits.
    """
    last = F.right(F.rtrim(F.col("text"), F.lit(WHITE_SPACE)), F.lit(1))
    turns = _turns(conversations).select("conv_id", "turn", "role", "digest", last.alias("last")).repartition("conv_id")
    # Conversations lie together already, so neither the window nor the order moves rows.
    copies = Window.partitionBy("conv_id", "role", "digest").orderBy(F.col("turn").asc_nulls_first())
    fault = F.when(F.col("last") == "", "b").when(F.row_number().over(copies) > 1, "d").when(~F.col("last").isin(".", "!", "?"), "t").otherwise("")
    marked = turns.withColumn("fault", fault)
    lines = marked.sortWithinPartitions(*_ordered(["conv_id"]), "fault").select("conv_id", "turn", F.left("role", F.lit(1)).alias("initial"), "fault")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    schema = T.StructType([turns.schema["conv_id"], *[T.StructField(x, T.LongType()) for x in counts], T.StructField("audit", T.StringType())])
    arrow = _arrow(schema)

    def audited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def results():
            for conv_id, rows in _by_conversation(batches):
                found = _Tally()
                cost, audit = cheapest_edits((symbol, sum(1 for _ in run)) for symbol, run in groupby(map(found.symbol, rows)))
                yield conv_id, found.gaps(), found.faults["b"], found.faults["d"], found.faults["t"], found.illegal, cost, audit

        return _batches(results(), arrow)

    return lines.mapInArrow(audited, schema)


class _Tally:
    """Counts over the turns of one conversation, taken while their symbols are read."""

    def __init__(self):
        self.faults = {"": 0, "b": 0, "d": 0, "t": 0}
        self.illegal = self.numbers = 0
        self.first = self.last = self.initial = None

    def symbol(self, row: tuple) -> str:
        _, turn, initial, fault = row
        self.faults[fault] += 1
        self.illegal += self.initial is not None and self.initial + initial not in ("su", "ua", "au")
        self.initial = initial
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.numbers, self.last = self.numbers + 1, turn
        if fault in ("b", "d"):
            return "-"
        role = initial if initial in ("s", "u", "a") else "x"
        return role.upper() if fault else role

    def gaps(self) -> int:
        return self.last - self.first + 1 - self.numbers if self.numbers else 0


def repair_conversations(conversations: DataFrame, audits: DataFrame) -> DataFrame:
    """The repaired turns: ``(conv_id, position, turn, edit, role, text)``.

    ``audits`` is what :func:`audit_conversations` returned for the same rows.
    ``edit`` is K (kept), R (other role) or I (inserted, without a turn number).
    The turns of a conversation come out one after another, in order and in one
    partition, and are passed on as they are read.
    """
    turns = _turns(conversations)
    none = {x: F.lit(None).cast("string") for x in ("role", "text", "digest")}
    plans = audits.select("conv_id", F.lit(None).cast("long").alias("turn"), *[c.alias(x) for x, c in none.items()], "audit")
    both = turns.withColumn("audit", F.lit(None).cast("string")).unionByName(plans).withColumn("is_turn", F.col("audit").isNull())
    lines = both.repartition("conv_id").sortWithinPartitions(*_ordered(["conv_id", "is_turn"])).select("conv_id", "turn", "role", "text", "audit")
    schema = T.StructType([
        turns.schema["conv_id"], T.StructField("position", T.LongType()), T.StructField("turn", T.LongType()),
        T.StructField("edit", T.StringType()), T.StructField("role", T.StringType()), T.StructField("text", T.StringType()),
    ])
    arrow = _arrow(schema)

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def results():
            for conv_id, rows in _by_conversation(batches):
                state, position = START, 0
                for edit in next(rows)[4]:
                    _, turn, role, text, _ = next(rows) if edit != "I" else (None, None, None, "", None)
                    if edit == "D":
                        continue
                    state = _KEPT[state, role[0]] if edit == "K" else _REPLY[state]
                    yield conv_id, position, turn, edit, role if edit == "K" else "user" if state == USER else "assistant", text
                    position += 1

        return _batches(results(), arrow)

    return lines.mapInArrow(repaired, schema)
