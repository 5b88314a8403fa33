"""Finds and mends broken conversations: blank, repeated, cut off or wrongly assigned turns.

A sound conversation may open with a system turn and then alternates between
user and assistant, ending with the assistant.  The cheapest edits that make a
conversation sound are found by dynamic programming from its end.  Each value is
one integer: its high digits hold the cost, its low digits the letters of the
edits, first letter highest and zeros after the last.  Comparing two integers
so compares costs first and then the edits' letters, and a minimum of integers
decides everything.

No conversation is held as texts: faults and edits are found from one small row
a turn, and the texts then stream past their edits in order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Letters of the edits in ASCII order: delete, insert, keep, give another role.  A letter's digit is its place from 1.
LETTERS = "DIKR"
DELETE, INSERT, KEEP, REROLE = range(1, 5)
COST = {DELETE: 2, INSERT: 5, KEEP: 0, REROLE: 1}
#: Added when a turn that is cut off stays.
CUT_OFF = 5
#: States: nothing yet, after the system turn, after a user's, after an assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
LEGAL = {"su", "ua", "au"}
FAULTS = ("blank", "duplicate", "truncated")

#: What is reported of a conversation beside its id, and of its mended text.
COUNTS = ("gaps", *FAULTS, "illegal", "cost")
#: Results handed back at a time.
BATCH = 10_000


def cheapest_edits(initials: list[str], faults: list[str | None]) -> tuple[int, str]:
    """Cost and letters of the cheapest edits of a conversation; of equal costs the ASCII-least letters.

    Work grows with the square of the number of turns, at a few bits a turn:
    10,000 turns take about a tenth of a second.
    """
    n = len(initials)
    # Deleting all costs 2 a turn, so no cheapest suffix has more than 2/5 insertions a turn and a few at its end.
    digits = n + (2 * n + 10) // 5 + 4
    unit = 1 << 3 * digits
    low = unit - 1
    never = unit * (9 * n + 100)

    def prepend(letter: int, cost: int, value: int) -> int:
        return ((value & ~low) + cost * unit) | (value & low) >> 3 | letter << 3 * (digits - 1)

    def with_insertions(best: list[int]) -> list[int]:
        user = min(best[USER], prepend(INSERT, COST[INSERT], best[ASSISTANT]))
        assistant = min(best[ASSISTANT], prepend(INSERT, COST[INSERT], best[USER]))
        opened = prepend(INSERT, COST[INSERT], user)
        return [min(best[START], opened), min(best[SYSTEM], opened), min(user, prepend(INSERT, COST[INSERT], assistant)), min(assistant, prepend(INSERT, COST[INSERT], user))]

    values = with_insertions([0, never, never, 0])
    for initial, fault in zip(reversed(initials), reversed(faults)):
        best = [prepend(DELETE, COST[DELETE], v) for v in values]
        if fault not in ("blank", "duplicate"):
            extra = CUT_OFF if fault == "truncated" else 0
            for state in NEXT:
                best[state] = min(best[state], prepend(REROLE, COST[REROLE] + extra, values[NEXT[state]]))
                if (state, initial) in FOLLOWS:
                    best[state] = min(best[state], prepend(KEEP, extra, values[FOLLOWS[state, initial]]))
        values = with_insertions(best)
    letters = format(values[START] & low, "o").zfill(digits).rstrip("0")
    return values[START] // unit, letters.translate({ord(str(i)): letter for i, letter in enumerate(LETTERS, 1)})


def emit(rows: list[tuple], names: tuple[str, ...], id_type: pa.DataType) -> pa.RecordBatch:
    types = {"conv_id": id_type, "audit": pa.string(), "repaired_sha256": pa.string()}
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], types.get(name, pa.int64())) for i, name in enumerate(names)], list(names))


class Examined:
    """Faults of a conversation, gathered while its turns pass in order."""

    def __init__(self, conv_id) -> None:
        self.conv_id, self.initials, self.faults = conv_id, [], []
        self.first_turn = self.last_turn = None
        self.distinct = 0

    def turn(self, turn: int | None, initial: str, fault: str | None) -> None:
        self.initials.append(initial)
        self.faults.append(fault)
        if turn is not None and turn != self.last_turn:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn = turn
            self.distinct += 1

    def finish(self) -> tuple:
        gaps = self.last_turn - self.first_turn + 1 - self.distinct if self.distinct else 0
        illegal = sum(a + b not in LEGAL for a, b in zip(self.initials, self.initials[1:]))
        return self.conv_id, gaps, *(self.faults.count(f) for f in FAULTS), illegal, *cheapest_edits(self.initials, self.faults)


class Mended:
    """Applies a conversation's edits to its turns as they pass, and hashes what they leave."""

    def __init__(self, report: tuple) -> None:
        self.report, self.edits, self.at, self.state = report, report[-1], 0, START
        self.hash, self.said = hashlib.sha256(), False

    def say(self, role: str, text: str) -> None:
        self.hash.update(f"{chr(10) if self.said else ''}{role}:{text}".encode())
        self.said = True

    def insert(self) -> None:
        while self.at < len(self.edits) and self.edits[self.at] == "I":
            self.at, self.state = self.at + 1, NEXT[self.state]
            self.say(ROLES[self.state], "")

    def turn(self, role: str, text: str) -> None:
        self.insert()
        edit = self.edits[self.at]
        self.at += 1
        if edit == "K":
            self.state = FOLLOWS[self.state, role[:1]]
            self.say(role, text)
        elif edit == "R":
            self.state = NEXT[self.state]
            self.say(ROLES[self.state], text)

    def finish(self) -> tuple:
        self.insert()
        return *self.report, self.hash.hexdigest()


def examine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(conv_id, opens, turn, initial, fault) in order, each conversation opened by a row of its own, to reports with edits."""
    done, current, id_type = [], None, None
    for batch in batches:
        id_type = batch.schema.field(0).type
        for conv_id, opens, turn, initial, fault in zip(*(c.to_pylist() for c in batch.columns)):
            if not opens:
                current.turn(turn, initial, fault)
                continue
            done += [current.finish()] if current else []
            current = Examined(conv_id)
            if len(done) == BATCH:
                yield emit(done, ("conv_id", *COUNTS, "audit"), id_type)
                done = []
    if current:
        yield emit([*done, current.finish()], ("conv_id", *COUNTS, "audit"), id_type)


def mend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reports (with null role and text), each followed by its conversation's turns in order, to reports with the mended text's hash."""
    done, current, id_type = [], None, None
    names = ("conv_id", *COUNTS, "audit", "repaired_sha256")
    for batch in batches:
        id_type = batch.schema.field(0).type
        for *report, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if role is not None:
                current.turn(role, text)
                continue
            done += [current.finish()] if current else []
            current = Mended(tuple(report))
            if len(done) == BATCH:
                yield emit(done, names, id_type)
                done = []
    if current:
        yield emit([*done, current.finish()], names, id_type)


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Per conversation its faults, the cheapest edits that mend it and the SHA-256 of the mended text.

    ``turns`` has conv_id, turn, role and text; ``conversations`` may name further
    ids that are to be reported without turns.  Turns stand in order of ``turn``,
    nulls first; those with the same number in order of role and text hash.  A
    null role or text counts as one blank.  A turn has one fault at most: blank,
    else a duplicate of an earlier role and text, else truncated (no ``.!?`` at
    its end).  ``gaps`` are the turn numbers missing, ``illegal`` the neighbours
    whose roles cannot follow each other.  ``audit`` has a letter an edit: K keep,
    R another role, D delete, I insert an empty turn.
    """
    role, text = (F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text"))
    rows = turns.select("conv_id", F.lit(False).alias("opens"), F.col("turn").cast("long").alias("turn"), role, text).withColumn("text_id", F.unhex(F.sha2("text", 256)))
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    small = rows.select("conv_id", "opens", "turn", "role", "text_id", last.alias("last"))
    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(conversations.select("conv_id"))
    order = [F.col("conv_id").asc_nulls_first(), F.col("opens").desc(), F.col("turn").asc_nulls_first(), "role", "text_id"]
    # One shuffle by conversation serves the search for duplicates and the order of turns.
    together = small.unionByName(ids.distinct().withColumn("opens", F.lit(True)), allowMissingColumns=True).repartition("conv_id")
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "text_id").orderBy(F.col("opens").desc(), F.col("turn").asc_nulls_first()))
    fault = F.when(F.col("last") == "", "blank").when(F.col("copy") > 1, "duplicate").when(~F.col("last").isin(".", "!", "?"), "truncated")
    ordered = together.withColumn("copy", copy).sortWithinPartitions(*order, "copy").select(
        "conv_id", "opens", "turn", F.substring("role", 1, 1).alias("initial"), fault.alias("fault"),
    )
    id_type = turns.schema["conv_id"].dataType.simpleString()
    counts = ", ".join(f"{c} long" for c in COUNTS)
    reports = ordered.mapInArrow(examine, f"conv_id {id_type}, {counts}, audit string").withColumn("opens", F.lit(True))
    passing = reports.unionByName(rows, allowMissingColumns=True).repartition("conv_id").sortWithinPartitions(*order)
    return passing.select("conv_id", *COUNTS, "audit", "role", "text").mapInArrow(mend, f"conv_id {id_type}, {counts}, audit string, repaired_sha256 string")
