"""Repair of damaged conversations at the least cost.

A sound conversation is `(system)? (user assistant)+`, or empty. Each row is kept, given another role
or deleted, and empty turns are inserted. What may follow depends only on the last role, so four
states describe all that a repair has done so far: nothing, and a system, user or assistant turn last.

The cheapest edits are found by divide and conquer: the costs of reaching each state from the front
and of finishing from it from the back meet in the middle of the conversation, the best crossing is
chosen, and both halves are solved alike. Four costs are held at a time, so the space is linear.

Edits are written as one letter each: K keep, R rerole, D delete, I insert. Of equally cheap repairs
the one whose letters come first in ASCII order is taken. A stretch of letters ends with the row's own
letter, so none of the stretches that lead to a crossing begins another, and their order alone decides.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxstar.sources.tables import shared_root

NOTHING, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {USER: "user", ASSISTANT: "assistant"}
NEXT = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}  # what may be inserted or reroled
KEPT = {(NOTHING, "s"): SYSTEM, (NOTHING, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
SOUND_PAIRS = {"su", "ua", "au"}
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
END = {NOTHING: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}  # inserted after the last row

BLANKS = " \t\n\v\f\r"
AUDIT_DDL = (
    "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string"
)
TURN_DDL = "conv_id bigint, position bigint, edit string, role string, text string"
BATCH = 1000

Vector = dict[int, tuple[int, int]]  # by state: cost, and the place of its letters among the others'


@lru_cache(maxsize=None)
def steps(kind: str) -> list[tuple[int, int, int, str]]:
    """All ways over one row: (state before, state after, cost, letters).

    `kind` is the initial of the row's role, then `d` if it must be deleted or `t` if it is truncated.
    """
    ways = []
    for before in NEXT:
        at, letters, cost = before, "", 0
        for _ in range(3):  # more inserted turns lead round in a circle
            ways.append((before, at, cost + DELETE, letters + "D"))
            if kind[1:] != "d":
                extra = TRUNCATED if kind[1:] == "t" else 0
                ways.append((before, NEXT[at], cost + REROLE + extra, letters + "R"))
                if (at, kind[0]) in KEPT:
                    ways.append((before, KEPT[at, kind[0]], cost + extra, letters + "K"))
            at, letters, cost = NEXT[at], letters + "I", cost + INSERT
    return ways


def forward(kinds: tuple[str, ...], enter: int) -> Vector:
    """The least cost of each state after all rows, ranked by the letters that lead to it."""
    vector = {enter: (0, 0)}
    for kind in kinds:
        best: dict[int, tuple[int, int, str]] = {}
        for before, after, cost, letters in steps(kind):
            if before in vector:
                way = (vector[before][0] + cost, vector[before][1], letters)
                if after not in best or way < best[after]:
                    best[after] = way
        ranked = sorted(best, key=lambda state: best[state][1:])
        vector = {state: (best[state][0], rank) for rank, state in enumerate(ranked)}
    return vector


def backward(kinds: tuple[str, ...], leave: int) -> dict[int, int]:
    """The least cost from each state before all rows to the state `leave` after them."""
    costs = {leave: 0}
    for kind in reversed(kinds):
        best: dict[int, int] = {}
        for before, after, cost, _ in steps(kind):
            if after in costs:
                best[before] = min(best.get(before, costs[after] + cost), costs[after] + cost)
        costs = best
    return costs


def crossing(front: Vector, back: dict[int, int]) -> int:
    """The state in which the cheapest way crosses; of equal ones the one whose letters come first."""
    return min(front.keys() & back.keys(), key=lambda state: (front[state][0] + back[state], front[state][1]))


def letters_between(kinds: tuple[str, ...], enter: int, leave: int) -> str:
    """The letters of the cheapest way over the rows from one state to another."""
    if len(kinds) == 1:
        return min((cost, letters) for before, after, cost, letters in steps(kinds[0]) if (before, after) == (enter, leave))[1]
    middle = len(kinds) // 2
    state = crossing(forward(kinds[:middle], enter), backward(kinds[middle:], leave))
    return letters_between(kinds[:middle], enter, state) + letters_between(kinds[middle:], state, leave)


def cheapest_repair(kinds: tuple[str, ...]) -> tuple[int, str]:
    """Cost and letters of the cheapest repair of a conversation's rows."""
    front = forward(kinds, NOTHING)
    back = {state: INSERT * len(letters) for state, letters in END.items()}
    last = crossing(front, back)
    return front[last][0] + back[last], (letters_between(kinds, NOTHING, last) if kinds else "") + END[last]


remembered_repair = lru_cache(maxsize=100_000)(cheapest_repair)


def audit_rows(rows: Iterable[tuple]) -> tuple:
    """Faults, cost and edits of one conversation from its rows (turn, initial, blank, truncated, key) in order."""
    turns, seen, kinds = set(), set(), []
    blank = duplicate = truncated = illegal = 0
    before = None
    for turn, initial, is_blank, is_truncated, key in rows:
        if turn is not None:
            turns.add(turn)
        if is_blank:
            blank += 1
        elif key in seen:
            duplicate += 1
        elif is_truncated:
            truncated += 1
        deleted = is_blank or key in seen
        kinds.append((initial or " ") + ("d" if deleted else "t" if is_truncated else ""))
        seen.add(key)
        illegal += before is not None and before + initial not in SOUND_PAIRS
        before = initial
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    # Short conversations are damaged in few different ways; long ones would only fill the memory.
    cost, letters = (remembered_repair if len(kinds) <= 32 else cheapest_repair)(tuple(kinds))
    return gaps, blank, duplicate, truncated, illegal, cost, letters


def by_conversation(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, Iterator[tuple]]]:
    """The sorted rows of each conversation in turn, read batch by batch."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    return groupby(rows, key=itemgetter(0))


def in_batches(rows: Iterator[tuple], schema: pa.Schema, size: int = BATCH) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


AUDIT = pa.schema([("conv_id", pa.int64()), *[(c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")], ("audit", pa.string())])
TURN = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())])
DIGEST = pa.schema([("conv_id", pa.int64()), ("repaired_sha256", pa.string())])


def keyed(messages: DataFrame) -> DataFrame:
    """The messages with a 128-bit key of role and text; turns that share a number are ordered by role and key."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    key = F.struct(F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), role, text).alias("b"))
    return messages.select("conv_id", "turn", role.alias("role"), text.alias("text"), key.alias("key"))


def last_mark(text: Column) -> Column:
    return F.right(F.rtrim(text, F.lit(BLANKS)), F.lit(1))


def audit_conversations(messages: DataFrame) -> DataFrame:
    """Per conversation of (conv_id, turn, role, text): its faults, and the cheapest edits that make it sound.

    Null roles and texts count as empty; rows without a turn come first. Only marks and keys of the
    texts are shuffled. A conversation's edits are one value, so its marks meet in one task.
    """
    mark = last_mark(F.col("text"))
    marks = keyed(messages).select(
        "conv_id", "turn", "role", F.left("role", F.lit(1)).alias("initial"), (mark == "").alias("blank"),
        (~mark.isin(".", "!", "?")).alias("truncated"), "key",
    )
    rows = marks.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "key")
    rows = rows.select("conv_id", "turn", "initial", "blank", "truncated", F.concat_ws(" ", "key.a", "key.b").alias("key"))

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = ((conv_id, *audit_rows(row[1:] for row in group)) for conv_id, group in by_conversation(batches))
        return in_batches(found, AUDIT)

    return rows.mapInArrow(audit, AUDIT_DDL)


def edited(rows: Iterator[tuple], letters: str) -> Iterator[tuple[str, str, str]]:
    """Apply edits to (role, text) rows: the remaining turns as (edit, role, text)."""
    state = NOTHING
    for letter in letters:
        role, text = ("", "") if letter == "I" else next(rows)
        if letter == "D":
            continue
        state = KEPT[state, role[0]] if letter == "K" else NEXT[state]
        yield letter, role if letter == "K" else ROLES[state], text


def apply_edits(messages: DataFrame, audits: DataFrame) -> DataFrame:
    """The repaired conversations, one row per turn: conv_id, position from 0, edit, role, text.

    Each conversation's edits come first and its texts stream past them, so a task never holds more
    than a batch of texts. The rows of a conversation are returned together and in order.
    """
    edits = audits.select("conv_id", F.col("audit").alias("letters"))
    both = keyed(messages).unionByName(edits, allowMissingColumns=True).repartition("conv_id")
    rows = both.sortWithinPartitions("conv_id", F.col("letters").isNull(), "turn", "role", "key").select("conv_id", "letters", "role", "text")

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def turns() -> Iterator[tuple]:
            for conv_id, group in by_conversation(batches):
                letters = next(group)[1]
                for position, turn in enumerate(edited((row[2:] for row in group), letters)):
                    yield conv_id, position, *turn

        return in_batches(turns(), TURN, 100)

    return rows.mapInArrow(repair, TURN_DDL)


def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each conversation's `role:text` lines, read turn by turn."""

    def each() -> Iterator[tuple]:
        for conv_id, turns in by_conversation(batches):
            digest = hashlib.sha256()
            for _, position, _, role, text in turns:
                digest.update(f"{chr(10) if position else ''}{role}:{text}".encode())
            yield conv_id, digest.hexdigest()

    return in_batches(each(), DIGEST)


def repair_report(messages: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, edits and the digest of the repaired texts for every conv_id of `conversations`.

    A conversation without messages has no faults and no edits, and the digest of an empty text.
    """
    shared_root(messages.sparkSession)
    audits = audit_conversations(messages).checkpoint()
    repaired = apply_edits(messages, audits).mapInArrow(digests, "conv_id bigint, repaired_sha256 string")
    found = audits.join(repaired.withColumnRenamed("conv_id", "repaired_id"), F.col("conv_id").eqNullSafe(F.col("repaired_id")), "left").drop("repaired_id")
    ids = conversations.select(F.col("conv_id").alias("id")).distinct()
    report = ids.join(found, F.col("id").eqNullSafe(F.col("conv_id")), "left").drop("conv_id").withColumnRenamed("id", "conv_id")
    return report.fillna(0, ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]).fillna({"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()})
