"""Repairing conversations with as few edits as possible.

A sound conversation is an optional system turn, then turns of user and assistant in pairs.
Turns are kept, given another role or deleted, and empty turns are inserted. The cheapest
edits are found turn by turn, from the last role so far. Every open course of edits is one
linked node per edit and shares its beginning with others. When two courses cost the same,
the one whose letters come first wins: nodes know their ancestors at distances of powers of
two and a hash of all letters so far, so the first difference is found in few steps.

Spark brings the turns of each conversation together in order; tasks read them one by one.
The first pass reads no texts, only what decides the edits. The second one streams the texts
past each conversation's edits, so no task holds a conversation's texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.llm.common import settle

KEEP, REROLE, DELETE, INSERT = "KRDI"
COST = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
CUT_OFF_COST = 3  # of a truncated turn that stays
ROLES = {"u": "user", "a": "assistant"}
# Initials of the last role that a turn may follow; "" is the start.
BEFORE = {"s": ("",), "u": ("", "s", "a"), "a": ("u",)}
ENDS = ("", "a")

AUDIT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


class Courses:
    """Strings of edits as linked nodes. Node 0 is the empty string."""

    BASE, MODULUS = 911_382_323, (1 << 61) - 1

    def __init__(self):
        self.letters, self.hashes, self.depths, self.above = [""], [0], [0], [[]]

    def extend(self, node: int, letter: str) -> int:
        above = [node]  # ancestors 1, 2, 4, ... steps up
        while len(above) <= len(self.above[above[-1]]):
            above.append(self.above[above[-1]][len(above) - 1])
        self.letters.append(letter)
        self.hashes.append((self.hashes[node] * self.BASE + ord(letter)) % self.MODULUS)
        self.depths.append(self.depths[node] + 1)
        self.above.append(above)
        return len(self.letters) - 1

    def text(self, node: int) -> str:
        found = []
        while node:
            found.append(self.letters[node])
            node = self.above[node][0]
        return "".join(reversed(found))

    def _lift(self, node: int, depth: int) -> int:
        while self.depths[node] > depth:
            node = self.above[node][(self.depths[node] - depth).bit_length() - 1]
        return node

    def _same(self, a: int, b: int) -> bool:
        """Whether nodes with equal hashes stand for equal strings."""
        while a != b:
            if self.letters[a] != self.letters[b]:
                return False
            a, b = self.above[a][0], self.above[b][0]
        return True

    def comes_first(self, a: int, b: int) -> bool:
        """Whether the string of ``a`` sorts before that of ``b``."""
        depth = min(self.depths[a], self.depths[b])
        x, y = self._lift(a, depth), self._lift(b, depth)
        if self.hashes[x] == self.hashes[y]:
            return self.depths[a] < self.depths[b] if self._same(x, y) else self.text(a) < self.text(b)
        for k in reversed(range(len(self.above[x]))):
            if k < len(self.above[x]) and self.hashes[self.above[x][k]] != self.hashes[self.above[y][k]]:
                x, y = self.above[x][k], self.above[y][k]
        if not self._same(self.above[x][0], self.above[y][0]):  # two strings with one hash
            return self.text(a) < self.text(b)
        return self.letters[x] < self.letters[y]


class Repair:
    """The cheapest edits of one conversation, whose turns are added in order."""

    def __init__(self):
        self.courses = Courses()
        self.open = {"": (0, 0)}  # last role's initial: cost and course
        self._insert()

    def _offer(self, ends: dict, last: str, cost: int, node: int, letter: str) -> None:
        if last in ends and ends[last][0] < cost:
            return
        node = self.courses.extend(node, letter)
        if last not in ends or cost < ends[last][0] or self.courses.comes_first(node, ends[last][1]):
            ends[last] = cost, node

    def _insert(self) -> None:
        for role in "ua":
            for last in BEFORE[role]:
                if last in self.open:
                    cost, node = self.open[last]
                    self._offer(self.open, role, cost + COST[INSERT], node, INSERT)

    def add(self, initial: str, must_go: bool, is_cut_off: bool) -> None:
        ends: dict[str, tuple[int, int]] = {}
        for last, (cost, node) in self.open.items():
            self._offer(ends, last, cost + COST[DELETE], node, DELETE)
            for role, before in BEFORE.items():
                if must_go or last not in before or (role != initial and role not in ROLES):
                    continue
                edit = KEEP if role == initial else REROLE
                self._offer(ends, role, cost + COST[edit] + CUT_OFF_COST * is_cut_off, node, edit)
        self.open = ends
        self._insert()

    def best(self) -> tuple[int, str]:
        """Cost and letters of the cheapest edits."""
        ends = [self.open[last] for last in ENDS if last in self.open]
        cost, node = ends[0]
        for other_cost, other in ends[1:]:
            if other_cost < cost or (other_cost == cost and self.courses.comes_first(other, node)):
                cost, node = other_cost, other
        return cost, self.courses.text(node)


def _in_order(turns: DataFrame, *first: Column) -> DataFrame:
    """The turns of each conversation in one partition, by turn, then role and text."""
    order = [F.asc_nulls_first("turn"), "role", F.substring("text", 1, 64), F.md5("text")]
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", *first, *order)


def _plain(turns: DataFrame) -> DataFrame:
    return turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"),
                        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")])


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bool, tuple]]:
    """Rows, and whether each is the first of its conversation."""
    known, last = False, None
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            yield not known or row[0] != last, row
            known, last = True, row[0]


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 1000) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def audit(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id``: missing turn numbers (``gaps``), turns that are ``blank``, a
    ``duplicate`` of an earlier one or ``truncated`` (the first that applies counts), neighbours
    in an ``illegal`` order, and the ``cost`` and letters (``audit``) of the cheapest edits:
    K for a turn that is kept, R for another role, D for a deleted and I for an inserted turn.

    Blank turns and duplicates have to go. A null text is blank; a null role is none that a
    sound conversation has. An empty table gives no row."""
    schema = pa.schema([("conv_id", pa.int64()), *[(c, pa.int64()) for c in "gaps blank duplicate truncated illegal cost".split()],
                        ("audit", pa.string())])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[tuple]:
            row = None
            for is_first, (conv_id, turn, initial, blank, cut_off, key) in _conversations(batches):
                if is_first:
                    if row:
                        yield row.finished()
                    row = Tally(conv_id)
                row.add(turn, initial, blank, cut_off, key)
            if row:
                yield row.finished()

        yield from _batches(found(), schema)

    ordered = _in_order(_plain(turns))
    blank = ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    cut_off = ~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")
    facts = ordered.select("conv_id", "turn", F.substring("role", 1, 1).alias("initial"), blank.alias("blank"), cut_off.alias("cut_off"),
                           F.unhex(F.md5(F.concat("role", F.lit("\n"), "text"))).alias("key"))
    return facts.mapInArrow(work, f"conv_id long, {AUDIT}")


class Tally:
    """Faults and edits of one conversation."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.repair, self.seen = conv_id, Repair(), set()
        self.turns, self.low, self.high = 0, None, None
        self.blank = self.duplicate = self.truncated = self.illegal = 0
        self.last = None

    def add(self, turn: int | None, initial: str, is_blank: bool, is_cut_off: bool, key: bytes) -> None:
        if turn is not None and turn != self.high:  # turns come in order
            self.turns, self.high = self.turns + 1, turn
            self.low = turn if self.low is None else self.low
        is_copy = not is_blank and key in self.seen
        is_cut_off = is_cut_off and not is_blank and not is_copy
        self.seen.add(key)
        self.blank, self.duplicate, self.truncated = self.blank + is_blank, self.duplicate + is_copy, self.truncated + is_cut_off
        self.illegal += self.last is not None and self.last + initial not in ("su", "ua", "au")
        self.last = initial
        self.repair.add(initial, is_blank or is_copy, is_cut_off)

    def finished(self) -> tuple:
        gaps = self.high - self.low + 1 - self.turns if self.turns else 0
        return (self.conv_id, gaps, self.blank, self.duplicate, self.truncated, self.illegal, *self.repair.best())


def apply_edits(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id``, ``place`` from 0, ``turn`` (null if inserted),
    ``role`` and ``text``. Those of one conversation stand together and in order."""
    schema = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string())])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def repaired() -> Iterator[tuple]:
            edits, at, place, last = "", 0, 0, ""
            for is_first, (conv_id, turn, role, text, audit) in _conversations(batches):
                if is_first:  # this row brings the edits
                    edits, at, place, last = audit, 0, 0, ""
                else:
                    edit, at = edits[at], at + 1
                    if edit != DELETE:
                        role = role if edit == KEEP else ROLES["a" if last == "u" else "u"]
                        yield conv_id, place, turn, role, text
                        place, last = place + 1, role[0]
                while edits[at:at + 1] == INSERT:
                    last = "a" if last == "u" else "u"
                    yield conv_id, place, None, ROLES[last], ""
                    at, place = at + 1, place + 1

        yield from _batches(repaired(), schema)

    none = F.lit(None)
    heads = audits.select(F.col("conv_id").cast("long"), none.cast("long").alias("turn"), F.lit("").alias("role"), F.lit("").alias("text"), "audit")
    rows = heads.unionByName(_plain(turns).withColumn("audit", none.cast("string")))
    return _in_order(rows, F.col("audit").isNull()).select("conv_id", "turn", "role", "text", "audit").mapInArrow(
        work, "conv_id long, place long, turn long, role string, text string")


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``audit`` of all conversations, and the conversations that its edits lead to."""
    audits = settle(audit(turns), "audits")
    return audits, apply_edits(turns, audits)
