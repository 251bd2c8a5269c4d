"""Repair the order of roles in conversations with the cheapest edits.

A conversation should be an optional system turn and then pairs of a user and an assistant turn. What has been
emitted so far leaves one of four states: nothing, system, user or assistant. The cheapest edits are found by divide and
conquer: cost vectors over these states run forward from the start and backward from the end and meet in the
middle. Where several states are optimal there, the first half's own least edits decide between them; then each
half is solved the same way. Besides one byte a turn and the edits themselves, nothing grows with a conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from capsight.llm.tables import stored

NOTHING, SYSTEM, USER, ASSISTANT = range(4)  # states; also the codes of a turn's role, with NOTHING for any other role
FOLLOWS = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}  # what an inserted or renamed turn becomes
ROLES = {USER: "user", ASSISTANT: "assistant"}
FINE, BLANK, DUPLICATE, TRUNCATED = range(4)  # a turn's fault; its code is 4 * fault + role
DELETE, RENAME, INSERT, CUT_OFF = 3, 2, 2, 1  # costs
NEVER = float("inf")
AT_END = [0, 2 * INSERT, INSERT, 0]  # cost of the turns still missing in each state
LEGAL = {(SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}
ORDER = ["turn", "role", "text"]  # nulls come first

AUDITS = pa.schema(
    [("conv_id", pa.int64()), *[(n, pa.int64()) for n in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")], ("audit", pa.string())]
)
TURNS = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("role", pa.string()), ("text", pa.string())])
DIGESTS = pa.schema([("conv_id", pa.int64()), ("repaired_sha256", pa.string())])


def moves(code: int) -> Iterator[tuple[int, int, int, str]]:
    """Ways to deal with one turn: state before, state after, cost, edits."""
    fault, role = divmod(code, 4)
    for state in range(4):
        yield state, state, DELETE, "D"
        if fault in (BLANK, DUPLICATE):
            continue
        for at, cost, edits in ((state, 0, ""), (FOLLOWS[state], INSERT, "I")):
            cost += CUT_OFF * (fault == TRUNCATED)
            if role == FOLLOWS[at] or (role == SYSTEM and at == NOTHING):
                yield state, role, cost, edits + "K"
            yield state, FOLLOWS[at], cost + RENAME, edits + "R"


MOVES = [list(moves(code)) for code in range(16)]


def forward(codes: memoryview, state: int) -> list[float]:
    """Least cost of reaching each state after the turns."""
    costs = [NEVER] * 4
    costs[state] = 0
    for code in codes:
        new = [NEVER] * 4
        for a, b, cost, _ in MOVES[code]:
            if costs[a] + cost < new[b]:
                new[b] = costs[a] + cost
        costs = new
    return costs


def backward(codes: memoryview, costs: list[float]) -> list[float]:
    """Least cost from each state before the turns, with ``costs`` due in each state after them."""
    for code in reversed(codes):
        new = [NEVER] * 4
        for a, b, cost, _ in MOVES[code]:
            if costs[b] + cost < new[a]:
                new[a] = costs[b] + cost
        costs = new
    return costs


def cheapest(codes: memoryview, state: int, at_end: list[float]) -> tuple[str, int]:
    """The least of the cheapest edits from ``state`` on, and the state they end in."""
    if len(codes) == 1:
        _, edits, end = min((cost + at_end[b], edits, b) for a, b, cost, edits in MOVES[codes[0]] if a == state)
        return edits, end
    half = len(codes) // 2
    due = backward(codes[half:], at_end)
    both = [a + b for a, b in zip(forward(codes[:half], state), due)]
    first, middle = cheapest(codes[:half], state, [d if b == min(both) else NEVER for d, b in zip(due, both)])
    second, end = cheapest(codes[half:], middle, at_end)
    return first + second, end


def repair(codes: bytes) -> tuple[int, str]:
    """Cost and edits of the cheapest repair; of equally cheap ones the least in ASCII order."""
    if not codes:
        return 0, ""
    view = memoryview(codes)
    edits, end = cheapest(view, NOTHING, AT_END)
    return int(backward(view, AT_END)[NOTHING]), edits + "I" * (AT_END[end] // INSERT)


def rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[column.to_pylist() for column in batch.columns])


def in_batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 1000) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(rows, size)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*chunk), schema)], schema=schema)


def audited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted turns (conv_id, turn, code) to one row per conversation."""

    def audit(conv_id, turns) -> tuple:
        codes, lowest, last, distinct = bytearray(), None, None, 0
        for _, turn, code in turns:
            codes.append(code)
            if turn is not None and turn != last:
                lowest, last, distinct = (turn if lowest is None else lowest), turn, distinct + 1
        counts = [sum(codes.count(4 * fault + role) for role in range(4)) for fault in (BLANK, DUPLICATE, TRUNCATED)]
        illegal = sum((a % 4, b % 4) not in LEGAL for a, b in zip(codes, islice(codes, 1, None)))
        return conv_id, last - lowest + 1 - distinct if distinct else 0, *counts, illegal, *repair(bytes(codes))

    yield from in_batches((audit(i, turns) for i, turns in groupby(rows_of(batches), itemgetter(0))), AUDITS)


def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each conversation's edits followed by its sorted turns (conv_id, audit, role, text) to its repaired turns."""

    def turns() -> Iterator[tuple]:
        for conv_id, rows in groupby(rows_of(batches), itemgetter(0)):
            state, position = NOTHING, 0
            for edit in next(rows)[1]:
                _, _, role, text = (None, None, None, "") if edit == "I" else next(rows)
                if edit == "D":
                    continue
                state = SYSTEM if edit == "K" and role[0] == "s" else FOLLOWS[state]
                yield conv_id, position, role if edit == "K" else ROLES[state], text
                position += 1

    yield from in_batches(turns(), TURNS)


def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted repaired turns to the digest of each conversation's ``role:text`` lines."""

    def digest(turns) -> str:
        whole = hashlib.sha256()
        for _, position, role, text in turns:
            whole.update(f"{chr(10) if position else ''}{role}:{text}".encode())
        return whole.hexdigest()

    yield from in_batches(((i, digest(turns)) for i, turns in groupby(rows_of(batches), itemgetter(0))), DIGESTS)


def conversation_audits(turns: DataFrame) -> DataFrame:
    """One row per conversation (conv_id, turn, role, text): what is wrong with it, and the cheapest edits that repair it.

    Turns are taken by turn number (null first), then role and text. ``gaps`` counts missing turn numbers; ``blank``,
    ``duplicate`` (role and text seen earlier) and ``truncated`` (no sentence end) count turns by their first fault; ``illegal``
    counts neighbours whose roles do not follow each other. ``audit`` has a letter per edit: Keep, Rename the role,
    Delete, Insert an empty turn. A null text is blank, a null or unknown role has to be renamed or deleted. No turns
    give no rows; other columns are ignored. A task reads a conversation's turns as a stream.
    """
    rows = turns.select("conv_id", "turn", "role", "text").repartition("conv_id")
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    end = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    fault = F.when(F.coalesce(end, F.lit("")) == "", BLANK).when(seen, DUPLICATE).when(~end.isin(".", "!", "?"), TRUNCATED).otherwise(FINE)
    letter = F.substring("role", 1, 1)
    role = F.when(letter == "s", SYSTEM).when(letter == "u", USER).when(letter == "a", ASSISTANT).otherwise(NOTHING)
    coded = rows.withColumn("code", 4 * fault + role).sortWithinPartitions("conv_id", *ORDER)
    return coded.select("conv_id", "turn", "code").mapInArrow(audited, from_arrow_schema(AUDITS))


def repaired_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The repaired conversations (conv_id, position, role, text), each whole and in order in one partition."""
    edits = audits.selectExpr("conv_id", "audit", "cast(null as long) turn", "cast(null as string) role", "cast(null as string) text")
    rows = edits.unionByName(turns.select("conv_id", "turn", "role", "text"), allowMissingColumns=True)
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *ORDER)
    return ordered.select("conv_id", "audit", "role", "text").mapInArrow(edited, from_arrow_schema(TURNS))


def conversation_repairs(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conversation_audits`` with the SHA-256 of each repaired conversation's ``role:text`` lines.

    ``conversations`` (conv_id) names conversations to report even if they have no turns: with zeros, no edits and the digest of nothing.
    """
    audits = stored(conversation_audits(turns), "conversation-audits")
    parts = [audits, repaired_turns(turns, audits).mapInArrow(digests, from_arrow_schema(DIGESTS))]
    if conversations is not None:
        parts.append(conversations.select("conv_id").distinct())
    every = parts[0]
    for part in parts[1:]:
        every = every.unionByName(part, allowMissingColumns=True)
    empty = {n: F.lit(0) for n in AUDITS.names[1:-1]} | {"audit": F.lit(""), "repaired_sha256": F.lit(hashlib.sha256(b"").hexdigest())}
    return every.groupBy("conv_id").agg(*[F.coalesce(F.max(n), default).alias(n) for n, default in empty.items()])
