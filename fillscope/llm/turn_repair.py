"""Repair the structure of conversations with as few and cheap edits as possible.

A sound conversation is empty, or an optional system turn and then user and assistant turns
in strict alternation, the last of them an assistant's. Rows may be kept, given another role or deleted, and
empty turns inserted. The cheapest edits are found by dynamic programming over runs: equal
consecutive symbols (role and fault) collapse into one run, a run is crossed by the cached binary powers of
its min-plus transition, and the choices are unrolled afterwards.

Transitions combine like products, so a conversation of any length is cut into segments. Costs
travel backwards over one small matrix per segment, choices forwards over the segments.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillscope.llm.common import staged

BLANKS = " \t\n\x0b\f\r"
DELETE, REROLE, INSERT, CUT_SHORT = 3, 2, 2, 1
SEGMENT_CHARS = 1 << 20

# What the repaired turns end with so far, and the role an edit gives the turn after it.
START, SYSTEM, USER, ASSISTANT = range(4)
SPOKEN_NEXT = (USER, USER, ASSISTANT, USER)
NAMES = {USER: "user", ASSISTANT: "assistant"}
KEEPS = {
    (START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT,
}
AT_END = (0, 2 * INSERT, INSERT, 0)
LEGAL = {"su", "ua", "au"}

Costs = tuple[int, ...]
# A symbol is the role's initial and the fault; rows that must go share one symbol.
GONE = "--"


def relative(costs: Costs) -> Costs:
    """Only differences decide between edits, and there are few different ones."""
    least = min(costs)
    return tuple(c - least for c in costs)


@lru_cache(maxsize=10_000)
def edits(symbol: str, state: int) -> list[tuple[int, str, int]]:
    """What may become of a row: ``(cost, edit, state after it)``."""
    found = [(DELETE, "D", state)]
    if symbol != GONE:
        short = CUT_SHORT if symbol[-1] == "t" else 0
        found.append((REROLE + short, "R", SPOKEN_NEXT[state]))
        if (to := KEEPS.get((state, symbol[:-1]))) is not None:
            found.append((short, "K", to))
    return found


@lru_cache(maxsize=100_000)
def power(symbol: str, k: int) -> tuple[Costs, ...]:
    """Min-plus transition over ``2**k`` rows of one symbol, insertions before each included."""
    if k:
        half = power(symbol, k - 1)
        return product(half, half)
    table = []
    for start in range(4):
        row, state, paid = [1 << 60] * 4, start, 0
        for _ in range(3):
            for cost, _, to in edits(symbol, state):
                row[to] = min(row[to], paid + cost)
            state, paid = SPOKEN_NEXT[state], paid + INSERT
        table.append(tuple(row))
    return tuple(table)


def product(a: tuple[Costs, ...], b: tuple[Costs, ...]) -> tuple[Costs, ...]:
    return tuple(tuple(min(x + row[j] for x, row in zip(line, b, strict=True)) for j in range(4)) for line in a)


def before(transition: tuple[Costs, ...], after: Costs) -> Costs:
    return tuple(min(map(int.__add__, line, after)) for line in transition)


@lru_cache(maxsize=100_000)
def before_run(symbol: str, length: int, after: Costs) -> Costs:
    """Relative costs to the end from before a run, given those from after it."""
    for k in range(length.bit_length()):
        if length >> k & 1:
            after = relative(before(power(symbol, k), after))
    return after


@lru_cache(maxsize=100_000)
def unrolled(symbol: str, length: int, state: int, after: Costs) -> tuple[str, int]:
    """The edits of a run, first in ASCII order among the cheapest, and the state they lead to."""
    if length > 1:
        half = length // 2
        first, state = unrolled(symbol, length - half, state, before_run(symbol, half, after))
        second, state = unrolled(symbol, half, state, after)
        return first + second, state
    here, done = before(power(symbol, 0), after), ""
    while True:
        choices = [(cost + after[to], edit, to) for cost, edit, to in edits(symbol, state)]
        _, edit, state = min([*choices, (INSERT + here[SPOKEN_NEXT[state]], "I", SPOKEN_NEXT[state])])
        done += edit
        if edit != "I":
            return done, state


def runs(symbols: Iterator[tuple[str, int]]) -> list[tuple[str, int]]:
    """Collapse equal neighbours of ``(symbol, count)``."""
    return [(symbol, sum(n for _, n in same)) for symbol, same in groupby(symbols, key=lambda s: s[0])]


def symbols_of(lines: list[dict]) -> Iterator[tuple[str, int]]:
    """Symbols of lines; the copies of a line are duplicates of its first row."""
    for line in lines:
        gone = line["fault"] in ("b", "d")
        yield GONE if gone else (line["role"] or "")[:1] + (line["fault"] or "-"), 1
        if line["copies"] > 1:
            yield GONE, line["copies"] - 1


def segment_transition(segment: list[tuple[str, int]]) -> tuple[Costs, ...]:
    total = tuple(tuple(0 if i == j else 1 << 60 for j in range(4)) for i in range(4))
    for symbol, length in segment:
        for k in range(length.bit_length()):
            if length >> k & 1:
                total = product(total, power(symbol, k))
    return total


def edited(lines: list[dict], state: int, after: Costs, last: bool) -> tuple[str, int, int, list[dict]]:
    """Edits of a segment, their cost, the state they lead to, and the repaired turns."""
    found, costs = runs(symbols_of(lines)), [after]
    for symbol, length in reversed(found):
        costs.append(before_run(symbol, length, costs[-1]))
    audit, at = [], state
    for (symbol, length), onward in zip(found, costs[-2::-1], strict=True):
        piece, at = unrolled(symbol, length, at, onward)
        audit.append(piece)
    if last:
        audit.append("I" * (AT_END[at] // INSERT))
    audit = "".join(audit)
    rows = (line for line in lines for _ in range(line["copies"]))
    cost, turns = 0, []
    for edit in audit:
        row = None if edit == "I" else next(rows)
        if edit == "D":
            cost += DELETE
            continue
        cost += {"K": 0, "R": REROLE, "I": INSERT}[edit] + (CUT_SHORT if row and row["fault"] == "t" else 0)
        state = KEEPS[state, row["role"][:1]] if edit == "K" else SPOKEN_NEXT[state]
        turns.append({"role": row["role"] if edit == "K" else NAMES[state], "text": row["text"] if row else ""})
    return audit, cost, state, turns


def fault_of(text: Column, repeated: Column) -> Column:
    """``b`` without any character but blanks, ``d`` for a repeat, ``t`` without a final stop."""
    said = F.rtrim(text, F.lit(BLANKS))
    return (
        F.when(said == "", "b").when(repeated, "d").when(~F.right(said, F.lit(1)).isin(".", "!", "?"), "t").otherwise("")
    )


LINES = "array<struct<turn: long, role: string, text: string, copies: long, fault: string>>"
SEGMENTS = f"conv_id long, segment long, lines {LINES}, transition array<long>"
PIECES = (
    "conv_id long, segment long, audit string, cost long, turns array<struct<role: string, text: string>>, "
    "blank long, duplicate long, truncated long, illegal long, first_role string, last_role string, "
    "first_turn long, last_turn long, numbers long"
)


def arrow(schema: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    return to_arrow_schema(StructType.fromDDL(schema))


def faulty_lines(rows: DataFrame) -> DataFrame:
    """Rows ``(conv_id, turn, role, text)`` with their ``fault``; equal ones become one with ``copies``."""
    rows = rows.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"),
    )
    at, said = F.struct("turn"), F.md5(F.concat(F.length("role"), F.lit(":"), "role", "text").cast("binary"))
    repeats = staged(
        rows.select("conv_id", said.alias("said"), at.alias("at")).groupBy("conv_id", "said")
        .agg(F.min("at").alias("first"), F.max("at").alias("last")).where("first <> last")
        .select(F.col("conv_id").alias("in"), F.col("said").alias("again"), "first"),
        "turn_repair",
    )
    lines = rows.groupBy("conv_id", "turn", "role", "text").agg(F.count("*").alias("copies"))
    same = F.col("conv_id").eqNullSafe(F.col("in")) & (said == F.col("again"))
    repeated = F.coalesce(at > F.col("first"), F.lit(False))
    return lines.join(repeats, same, "left").select(*lines.columns, fault_of(F.col("text"), repeated).alias("fault"))


def segmented(lines: DataFrame, most_rows: int) -> DataFrame:
    """Conversations in order, cut into segments of bounded size that know their transition."""
    schema = arrow(SEGMENTS)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, current, held, size = TaskContext.get().partitionId() << 32, None, [], 0

        def segment() -> dict:
            nonlocal at
            at += 1
            flat = [cost for row in segment_transition(runs(symbols_of(held))) for cost in row]
            return {"conv_id": current, "segment": at, "lines": held, "transition": flat}

        for batch in batches:
            done = []
            for line in batch.to_pylist():
                conv = line.pop("conv_id")
                if held and (conv != current or len(held) >= most_rows or size >= SEGMENT_CHARS):
                    done.append(segment())
                    held, size = [], 0
                current = conv
                held.append(line)
                size += len(line["text"])
            yield pa.RecordBatch.from_pylist(done, schema)
        if held:
            yield pa.RecordBatch.from_pylist([segment()], schema)

    # Beginnings of texts split a conversation whose turns all have one number.
    ordered = lines.repartitionByRange("conv_id", "turn", "role", F.left("text", F.lit(64))).sortWithinPartitions(
        "conv_id", "turn", "role", "text"
    )
    return ordered.select("conv_id", "turn", "role", "text", "copies", "fault").mapInArrow(cut, SEGMENTS)


def costs_onward(segments: DataFrame) -> DataFrame:
    """For conversations of several segments, the relative costs from each one's end onward."""
    schema = arrow("at long, onward array<long>, last boolean")

    def back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, costs = (), AT_END
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                last = current != (row["conv_id"],)
                current, costs = (row["conv_id"],), AT_END if last else costs
                found.append({"at": row["segment"], "onward": list(costs), "last": last})
                flat = row["transition"]
                costs = relative(before(tuple(tuple(flat[i : i + 4]) for i in range(0, 16, 4)), costs))
            yield pa.RecordBatch.from_pylist(found, schema)

    long = segments.groupBy(F.col("conv_id").alias("of")).count().where("count > 1")
    parts = segments.join(long, F.col("conv_id").eqNullSafe(F.col("of")), "left_semi")
    return (
        parts.select("conv_id", "segment", "transition").repartition("conv_id")
        .sortWithinPartitions("conv_id", F.desc("segment")).mapInArrow(back, "at long, onward array<long>, last boolean")
    )


def repair(rows: DataFrame, segment_rows: int = 4096) -> DataFrame:
    """Repair conversations given as ``rows (conv_id, turn, role, text)``.

    Returns pieces: a conversation's pieces in order of ``segment`` hold its repaired ``turns`` and the
    ``audit`` of edits (Keep, Rerole, Delete, Insert); most have one. Rows are taken by turn, null first,
    then role and text. A null role or text counts as one blank. Of equal rows all but the first are
    duplicates. Rows without ``conv_id`` are one conversation. Other columns are ignored.
    """
    segments = staged(segmented(faulty_lines(rows), segment_rows), "turn_repair")
    onward = staged(costs_onward(segments), "turn_repair")
    schema = arrow(PIECES)

    def mend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = (), START
        for batch in batches:
            for row in batch.to_pylist():
                if current != (row["conv_id"],):
                    current, state = (row["conv_id"],), START
                lines, whole = row["lines"], row["onward"] is None
                costs = AT_END if whole else tuple(row["onward"])
                audit, cost, state, turns = edited(lines, state, costs, whole or row["last"])
                faults = {f: sum(x["fault"] == f for x in lines) for f in "bdt"}
                again = sum(x["copies"] - 1 for x in lines if x["fault"] != "b")
                faults["b"] += sum(x["copies"] - 1 for x in lines if x["fault"] == "b")
                initials = [x["role"][:1] for x in lines]
                numbers = {x["turn"] for x in lines} - {None}
                piece = {
                    "conv_id": row["conv_id"], "segment": row["segment"], "audit": audit, "cost": cost, "turns": turns,
                    "blank": faults["b"], "duplicate": faults["d"] + again, "truncated": faults["t"],
                    "illegal": sum(a + b not in LEGAL for a, b in zip(initials, initials[1:], strict=False))
                    + sum(x["copies"] - 1 for x in lines),
                    "first_role": initials[0], "last_role": initials[-1],
                    "first_turn": min(numbers, default=None), "last_turn": max(numbers, default=None),
                    "numbers": len(numbers),
                }
                yield pa.RecordBatch.from_pylist([piece], schema)

    parts = segments.drop("transition").join(onward, F.col("segment") == F.col("at"), "left").drop("at")
    several = parts.where("onward IS NOT NULL").repartition("conv_id").sortWithinPartitions("conv_id", "segment")
    return parts.where("onward IS NULL").mapInArrow(mend, PIECES).unionByName(several.mapInArrow(mend, PIECES))


REPORT = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
    "audit string, repaired_sha256 string"
)


def repair_report(pieces: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per ``conv_id`` of ``conversations``: faults found, edits, and a digest of the repaired turns.

    ``gaps`` counts the turn numbers missing between the smallest and the largest. The digest is over
    lines ``role:text``. A conversation without rows has zeros and an empty audit.
    """
    schema = arrow(REPORT)
    counts = ("blank", "duplicate", "truncated", "illegal", "cost")

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, digest, audit, before_it = None, None, [], None

        def row() -> pa.RecordBatch:
            gaps = 0 if total["first"] is None else total["last"] - total["first"] + 1 - total["numbers"]
            own = {k: total[k] for k in ("conv_id", *counts)}
            return pa.RecordBatch.from_pylist(
                [own | {"gaps": gaps, "audit": "".join(audit), "repaired_sha256": digest.hexdigest()}], schema
            )

        for batch in batches:
            for piece in batch.to_pylist():
                if total is None or total["conv_id"] != piece["conv_id"]:
                    if total is not None:
                        yield row()
                    total = {"conv_id": piece["conv_id"], "first": None, "last": None, "numbers": 0, **dict.fromkeys(counts, 0)}
                    digest, audit, before_it, started = hashlib.sha256(), [], None, False
                for name in counts:
                    total[name] += piece[name]
                if before_it is not None:
                    total["illegal"] += before_it + piece["first_role"] not in LEGAL
                before_it = piece["last_role"]
                if piece["numbers"]:
                    total["numbers"] += piece["numbers"] - (total["last"] == piece["first_turn"])
                    total["first"] = piece["first_turn"] if total["first"] is None else total["first"]
                    total["last"] = piece["last_turn"]
                audit.append(piece["audit"])
                for turn in piece["turns"]:
                    digest.update(f"{chr(10) if started else ''}{turn['role']}:{turn['text']}".encode("utf-8", "replace"))
                    started = True
        if total is not None:
            yield row()

    found = pieces.repartition("conv_id").sortWithinPartitions("conv_id", "segment").mapInArrow(report, REPORT)
    ids = conversations.select(F.col("conv_id").cast("long").alias("of")).distinct()
    joined = ids.join(found, F.col("of").eqNullSafe(F.col("conv_id")), "left")
    zeros = [F.coalesce(name, F.lit(0)).alias(name) for name in ("gaps", *counts)]
    return joined.select(
        F.col("of").alias("conv_id"), *zeros, F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"),
    )
