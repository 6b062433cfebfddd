"""Cheapest repair of damaged conversations.

A sound conversation is empty or an optional system turn followed by pairs of user and
assistant turns. Each turn may be kept, given another speaker, or deleted, and empty turns may
be inserted. A lattice holds one node for each number of turns read and last speaker; its arcs
are the edits with their integer costs, and the cheapest way through is the repair.

An auction finds it: a path is extended along the arc that its end's price allows, or
contracted while the end's price rises to the cheapest onward offer. Later turns are auctioned
first, so each path ends soon at a node whose price is settled. Settled prices are exact
distances; the arcs that they make tight are the cheapest repairs, and of these the one whose
edits come first in the alphabet is traced.

Each task reads a conversation's turns twice in order, first as marks of a few bytes and then as
texts, so it never holds the texts of a conversation, however long.

Edge cases: a NULL role or text counts as one blank, and a NULL turn comes first; turns with
equal numbers are ordered by role and text; a NULL conversation id is one conversation; an empty
table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadastra.session import limit_batches

BLANKS = " \t\n\x0b\x0c\r"
DELETE, INSERT, KEEP, REROLE = "DIKR"
COSTS = {DELETE: 4, INSERT: 3, KEEP: 0, REROLE: 3}
TRUNCATED_COST = 3
# The last speaker so far: nobody, system, user, assistant; and who may speak next.
NOBODY, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {(NOBODY, "s"): SYSTEM, (NOBODY, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
NAMES = {USER: "user", ASSISTANT: "assistant"}
SOUND_PAIRS = {"su", "ua", "au"}

TURNS = pa.schema([("conv_id", pa.int64()), ("step", pa.int64()), ("edit", pa.string()), ("turn", pa.int64()),
                   ("role", pa.string()), ("text", pa.string())])
TURNS_DDL = "conv_id bigint, step bigint, edit string, turn bigint, role string, text string"
REPORT = pa.schema([("conv_id", pa.int64()), *[(n, pa.int64()) for n in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")],
                    ("audit", pa.string()), ("repaired_sha256", pa.string())])
REPORT_DDL = ("conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
              "audit string, repaired_sha256 string")


def _arcs(marks: str, row: int, last: int) -> list[tuple[str, int, int]]:
    """Edits possible after ``row`` turns, in alphabetical order: letter, node reached, cost.

    ``marks`` has two characters a turn: its speaker's initial and its fault.
    """
    reply = ASSISTANT if last == USER else USER
    insert = (INSERT, 4 * row + reply, COSTS[INSERT])
    if 2 * row == len(marks):
        return [insert]
    speaker, fault = marks[2 * row], marks[2 * row + 1]
    below = 4 * (row + 1)
    arcs = [(DELETE, below + last, COSTS[DELETE]), insert]
    if fault not in "bd":
        extra = TRUNCATED_COST if fault == "t" else 0
        kept = NEXT.get((last, speaker))
        if kept is not None:
            arcs.append((KEEP, below + kept, COSTS[KEEP] + extra))
        arcs.append((REROLE, below + reply, COSTS[REROLE] + extra))
    return arcs


def settle_prices(marks: str) -> array:
    """The price of every node: the cost of the cheapest repair from there on."""
    rows = len(marks) // 2
    price, settled = array("i", bytes(16 * (rows + 1))), bytearray(4 * (rows + 1))
    settled[4 * rows + NOBODY] = settled[4 * rows + ASSISTANT] = True  # a conversation may end here
    for origin in range(4 * rows + 3, -1, -1):
        path = [origin]
        while not settled[path[-1]]:
            node = path[-1]
            offer, onward = min((cost + price[to], to) for _, to, cost in _arcs(marks, *divmod(node, 4)))
            if price[node] < offer:
                price[node] = offer
                if len(path) > 1:
                    path.pop()
            else:
                path.append(onward)
        for node in path:
            settled[node] = True
    return price


def _cheapest_edits(marks: str) -> tuple[int, str]:
    """Cost and letters of the cheapest repair, the first in the alphabet among equals."""
    price, node, end, letters = settle_prices(marks), NOBODY, 2 * len(marks), []
    cost = price[node]
    while node < end or price[node]:
        letter, node = next((letter, to) for letter, to, cost in _arcs(marks, *divmod(node, 4)) if cost + price[to] == price[node])
        letters.append(letter)
    return cost, "".join(letters)


_remembered = lru_cache(maxsize=20_000)(_cheapest_edits)


def cheapest_edits(marks: str) -> tuple[int, str]:
    """As ``_cheapest_edits``; short conversations with the same marks are solved once."""
    return _remembered(marks) if len(marks) <= 64 else _cheapest_edits(marks)


class Conversation:
    """Marks of one conversation, read turn by turn, and the edits that follow from them."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.marks, self.edits, self.cost = conv_id, [], None, 0
        self.turns, self.first_turn, self.last_turn = 0, None, None
        self.row, self.step, self.last = 0, 0, NOBODY

    def read(self, turn: int | None, mark: str) -> None:
        self.marks.append(mark)
        if turn is not None and turn != self.last_turn:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn = turn
            self.turns += 1

    def repaired(self, turn: int | None = None, role: str | None = None, text: str | None = None) -> Iterator[tuple]:
        """Repaired turns up to and with the next one given, or the inserted ones that end the conversation."""
        if self.edits is None:
            self.marks = "".join(self.marks)
            self.cost, self.edits = cheapest_edits(self.marks)
        while self.step < len(self.edits):
            edit, step = self.edits[self.step], self.step
            if edit != INSERT and role is None:
                return
            self.step += 1
            if edit == DELETE:
                yield self.conv_id, step, edit, turn, None, None
                return
            self.last = NEXT[self.last, role[0]] if edit == KEEP else ASSISTANT if self.last == USER else USER
            if edit == INSERT:
                yield self.conv_id, step, edit, None, NAMES[self.last], ""
            else:
                yield self.conv_id, step, edit, turn, role if edit == KEEP else NAMES[self.last], text
                return

    def report(self, digest: str) -> tuple:
        speakers = self.marks[::2]
        illegal = sum(a + b not in SOUND_PAIRS for a, b in zip(speakers, speakers[1:]))
        gaps = self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0
        faults = [self.marks[1::2].count(fault) for fault in "bdt"]
        return self.conv_id, gaps, *faults, illegal, self.cost, self.edits, digest


def _turns(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Conversation, Iterator[tuple]]]:
    """Each conversation, once for every turn with what the repair makes of it, then once for its end."""
    current = None
    for batch in batches:
        for conv_id, again, turn, mark, role, text in zip(*[c.to_pylist() for c in batch.columns]):
            if current is None or (not again and current.edits is not None):
                if current is not None:
                    yield current, current.repaired(), True
                current = Conversation(conv_id)
            if again:
                yield current, current.repaired(turn, role, text), False
            else:
                current.read(turn, mark)
    if current is not None:
        yield current, current.repaired(), True


def _in_batches(rows: Iterator[tuple], schema: pa.Schema, characters: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 100 + len(row[-1] or "")
        if size > characters:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def _read_twice(turns: DataFrame, read: Callable, ddl: str) -> DataFrame:
    """Hand each conversation's turns to ``read`` in order: all marks first, then all texts."""
    limit_batches(turns.sparkSession)
    blank = F.lit(" ")
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                        F.coalesce("role", blank).alias("role"), F.coalesce("text", blank).alias("text")).repartition("conv_id")
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    rows = rows.withColumn("position", F.row_number().over(in_order))
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("position")) > 1
    trimmed = F.rtrim("text", F.lit(BLANKS))
    fault = (F.when(trimmed == "", "b").when(seen, "d").when(F.right(trimmed, F.lit(1)).isin(".", "!", "?"), "-").otherwise("t"))
    speaker = F.rpad(F.substring("role", 1, 1), 1, " ")
    rows = rows.withColumn("mark", F.concat(speaker, fault))
    nothing = F.lit(None).cast("string")
    twice = F.explode(F.array(
        F.struct(F.lit(False).alias("again"), F.col("mark"), nothing.alias("role"), nothing.alias("text")),
        F.struct(F.lit(True).alias("again"), nothing.alias("mark"), F.col("role"), F.col("text"))))
    return (rows.select("conv_id", "turn", "position", twice.alias("read")).sortWithinPartitions("conv_id", "read.again", "position")
            .select("conv_id", "read.again", "turn", "read.mark", "read.role", "read.text").mapInArrow(read, ddl))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """All turns of ``turns`` (``conv_id, turn, role, text``) after repair, in the order of ``step``.

    ``edit`` is K (kept), R (another speaker), I (inserted, without text) or D (deleted: role and text are NULL).
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _in_batches((row for _, repaired, _ in _turns(batches) for row in repaired), TURNS)

    return _read_twice(turns, read, TURNS_DDL)


def repair_report(turns: DataFrame) -> DataFrame:
    """Faults of each conversation, the cost and letters of its repair, and the digest of the repaired turns."""
    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        digest, empty = hashlib.sha256(), True
        for conversation, repaired, ends in _turns(batches):
            for _, _, edit, _, role, text in repaired:
                if edit != DELETE:
                    digest.update(f"{'' if empty else chr(10)}{role}:{text}".encode("utf-8", "surrogatepass"))
                    empty = False
            if ends:
                yield conversation.report(digest.hexdigest())
                digest, empty = hashlib.sha256(), True

    return _read_twice(turns, lambda batches: _in_batches(report(batches), REPORT), REPORT_DDL)
