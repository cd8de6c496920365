"""Find faults in conversations and repair them with the fewest edits.

A sound conversation may open with a system turn and then alternates between user and
assistant, ending with the assistant. Turns can be kept, given another role or deleted, and
empty turns can be inserted, each at a cost. The cheapest repair is a shortest path over four
states: nothing said yet, or who spoke last.

Equal turns in a row form a run. One turn's costs from state to state are a 4 x 4 table, and a
run's costs are its power in (min, +) arithmetic. Powers of two are kept, so a run is passed in
as many steps as its length has binary digits; the edits are then read off by halving."""

from __future__ import annotations

import functools
import hashlib
import itertools
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

INSERT, DELETE, REROLE, TRUNCATED = 5, 2, 1, 5
"""Costs of edits, and of leaving a truncated turn in place. Keeping a turn is free."""

BLANKS = " \t\n\v\f\r"
NEVER = 1 << 60
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
NEXT = (USER, USER, ASSISTANT, USER)
"""Who has to speak after each state, for inserted turns and those with a new role."""
SPEAKERS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
ENDINGS = (0, 2 * INSERT, INSERT, 0)
"""Cost of completing a conversation that stops in each state."""

Costs = tuple[int, ...]
Turn = tuple[str, str]


def edits(turn: Turn, state: int) -> list[tuple[str, int, int]]:
    """Ways to deal with a turn in a state: letter, cost and next state, by letter."""
    role, fault = turn
    found = [("D", DELETE, state)]
    if fault not in "bd":
        extra = TRUNCATED if fault == "t" else 0
        speaker = SPEAKERS.get(role)
        if speaker == NEXT[state] or (speaker == SYSTEM and state == NOTHING):
            found.append(("K", extra, speaker))
        found.append(("R", REROLE + extra, NEXT[state]))
    return found


@functools.cache
def power(turn: Turn, exponent: int) -> tuple[Costs, ...]:
    """Least cost from state to state over ``2 ** exponent`` such turns."""
    if exponent:
        half = power(turn, exponent - 1)
        columns = [before(half, column) for column in zip(*half)]
        return tuple(zip(*columns))
    table = []
    for start in range(4):
        row, state = [NEVER] * 4, start
        for inserted in range(3):
            for _, cost, after in edits(turn, state):
                row[after] = min(row[after], cost + inserted * INSERT)
            state = NEXT[state]
        table.append(tuple(row))
    return tuple(table)


def before(table: tuple[Costs, ...], after: Costs) -> Costs:
    """Cost to the end from each state before some turns, given the costs after them."""
    return tuple(min(map(int.__add__, row, after)) for row in table)


def read_off(turn: Turn, exponent: int, state: int, after: Costs, letters: list[str]) -> int:
    """Append the edits of ``2 ** exponent`` equal turns; returns the state after them."""
    if exponent:
        middle = before(power(turn, exponent - 1), after)
        state = read_off(turn, exponent - 1, state, middle, letters)
        return read_off(turn, exponent - 1, state, after, letters)
    here = before(power(turn, 0), after)
    while True:
        ways = [(letter, next_state) for letter, cost, next_state in edits(turn, state)
                if cost + after[next_state] == here[state]]
        if INSERT + here[NEXT[state]] == here[state]:
            ways.append(("I", NEXT[state]))
        letter, state = min(ways)
        letters.append(letter)
        if letter != "I":
            return state


def cheapest_edits(roles: str, faults: str) -> tuple[int, str]:
    """Cost and letters of the cheapest repair, ties to the least letters.

    ``roles`` holds each turn's first letter of the role, ``faults`` b(lank), d(uplicate),
    t(runcated) or a dash."""
    blocks, costs = [], [ENDINGS]
    for turn, same in itertools.groupby(zip(roles, faults)):
        length = sum(1 for _ in same)
        blocks += [(turn, k) for k in range(length.bit_length()) if length >> k & 1]
    for turn, exponent in reversed(blocks):
        costs.append(before(power(turn, exponent), costs[-1]))
    total, state, letters = costs.pop()[NOTHING], NOTHING, []
    for turn, exponent in blocks:
        state = read_off(turn, exponent, state, costs.pop(), letters)
    return total, "".join(letters) + "I" * (ENDINGS[state] // INSERT)


def _ordered(turns: DataFrame) -> DataFrame:
    """The columns in use; a null role or text counts as one space."""
    role, text = (F.coalesce(name, F.lit(" ")).alias(name) for name in ("role", "text"))
    return turns.select("conv_id", "turn", role, text).withColumn("digest", F.unhex(F.md5("text")))


ORDER = ["conv_id", "turn", "role", "digest"]


def _faults(turns: DataFrame) -> DataFrame:
    """Turns without their texts: first letter of the role, and the first fault that holds."""
    said = F.rtrim("text", F.lit(BLANKS))
    rows = _ordered(turns).select(
        "conv_id", "turn", "role", "digest", (said == "").alias("blank"),
        (~F.right(said, F.lit(1)).isin(".", "!", "?")).alias("truncated"))
    same = Window.partitionBy("conv_id", "role", "digest").orderBy("turn")
    fault = (F.when(F.col("blank"), "b").when(F.col("nth") > 1, "d").when(F.col("truncated"), "t").otherwise("-"))
    first = F.left("role", F.lit(1))
    return rows.withColumn("nth", F.row_number().over(same)).select(
        *["conv_id", "turn", "role", "digest", "nth"], fault.alias("fault"),
        F.when(first.isin(*SPEAKERS), first).otherwise("?").alias("speaker"))


def _strings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted turns to one row per conversation and batch: a letter per turn, and its turns' numbers."""
    for batch in batches:
        rows = []
        columns = (batch.column(name).to_pylist() for name in ("conv_id", "place", "turn", "speaker", "fault"))
        for conv_id, group in itertools.groupby(zip(*columns), key=lambda row: row[0]):
            _, places, turns, speakers, faults = zip(*group)
            numbers = sorted({t for t in turns if t is not None}) or [None]
            rows.append({"conv_id": conv_id, "place": places[0], "speakers": "".join(speakers),
                         "faults": "".join(faults), "first": numbers[0], "last": numbers[-1],
                         "numbers": len(numbers) if numbers[0] is not None else 0})
        yield pa.RecordBatch.from_pylist(rows, _schema(batch, "place speakers faults first last numbers"))


def _schema(batch: pa.RecordBatch, names: str) -> pa.Schema:
    texts = {"speakers", "faults", "audit", "role", "text", "edit", "sha256"}
    return pa.schema([("conv_id", batch.schema.field("conv_id").type)]
                     + [(name, pa.string() if name in texts else pa.int64()) for name in names.split()])


def _judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for conv in batch.to_pylist():
            parts = conv["parts"]
            speakers, faults = ("".join(p[name] for p in parts) for name in ("speakers", "faults"))
            numbered = [p for p in parts if p["numbers"]]
            split = sum(a["last"] == b["first"] for a, b in itertools.pairwise(numbered))
            gaps = (numbered[-1]["last"] - numbered[0]["first"] + 1 + split
                    - sum(p["numbers"] for p in numbered)) if numbered else 0
            illegal = sum(a + b not in ("su", "ua", "au") for a, b in itertools.pairwise(speakers))
            cost, audit = cheapest_edits(speakers, faults)
            rows.append({"conv_id": conv["conv_id"], "gaps": gaps, "blank": faults.count("b"),
                         "duplicate": faults.count("d"), "truncated": faults.count("t"),
                         "illegal": illegal, "cost": cost, "audit": audit})
        yield pa.RecordBatch.from_pylist(rows, _schema(batch, "gaps blank duplicate truncated illegal cost audit"))


def audit(turns: DataFrame) -> DataFrame:
    """Per conversation: missing turn numbers (``gaps``), ``blank``, ``duplicate`` and
    ``truncated`` turns, ``illegal`` neighbours, and ``cost`` and ``audit`` of its repair.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Turns
    are taken by number, nulls first, then by role and a digest of the text. A turn has one
    fault, the first that holds: blank, the same role and text as an earlier turn, or a text
    that does not end in ``.``, ``!`` or ``?``. ``audit`` has a letter per edit: D(elete),
    I(nsert), K(eep), R(ole changed); among equally cheap repairs the least. Null roles and
    texts count as one space, and a null ``conv_id`` as one conversation. An empty table gives
    an empty one.

    Texts are not moved. Turns are sorted over all tasks, however long one conversation is, and
    only two letters per turn are brought together."""
    key = turns.schema["conv_id"].dataType.simpleString()
    strings = "place long, speakers string, faults string, first long, last long, numbers long"
    slices = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (_faults(turns).repartitionByRange(slices, *ORDER).sortWithinPartitions(*ORDER, "nth")
            .select("conv_id", F.col("turn").cast("long"), "speaker", "fault",
                    F.monotonically_increasing_id().alias("place"))
            .mapInArrow(_strings, f"conv_id {key}, {strings}")
            .groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
                "place", "speakers", "faults", "first", "last", "numbers"))).alias("parts"))
            .mapInArrow(_judge, f"conv_id {key}, gaps long, blank long, duplicate long, truncated long, "
                                "illegal long, cost long, audit string"))


def _edited(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply each conversation's letters, which stand before its turns, as the turns pass by."""
    letters, place, state = iter(""), 0, NOTHING
    conv_id = None

    def inserted(rows: list[dict]) -> str | None:
        nonlocal place, state
        for letter in letters:
            if letter != "I":
                return letter
            state, place = NEXT[state], place + 1
            rows.append({"conv_id": conv_id, "place": place, "edit": "I", "text": "",
                         "role": "user" if state == USER else "assistant"})
        return None

    schema = None
    for batch in batches:
        rows: list[dict] = []
        schema = _schema(batch, "place role text edit")
        for row in batch.to_pylist():
            if row["audit"] is not None:
                inserted(rows)
                letters, place, state, conv_id = iter(row["audit"]), 0, NOTHING, row["conv_id"]
                continue
            letter = inserted(rows)
            if letter == "D":
                continue
            role = row["role"]
            state = SPEAKERS[role[0]] if letter == "K" else NEXT[state]
            if letter == "R":
                role = "user" if state == USER else "assistant"
            place += 1
            rows.append({"conv_id": conv_id, "place": place, "role": role, "text": row["text"], "edit": letter})
        yield pa.RecordBatch.from_pylist(rows, schema)
    if schema:
        rows = []
        inserted(rows)
        yield pa.RecordBatch.from_pylist(rows, schema)


def repair(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The repaired turns: ``conv_id``, ``place`` from 1, ``role``, ``text`` and the ``edit`` made.

    ``audits`` is the result of :func:`audit` for the same turns. A conversation's turns come in
    order and one after another within one partition. They pass through a task as a stream, so
    its memory does not depend on the length of a conversation's texts."""
    key = turns.schema["conv_id"].dataType.simpleString()
    rows = _ordered(turns).withColumn("audit", F.lit(None).cast("string")).unionByName(
        audits.select("conv_id", "audit"), allowMissingColumns=True)
    return (rows.repartition("conv_id")
            .sortWithinPartitions("conv_id", F.col("audit").isNull(), *ORDER[1:])
            .select("conv_id", "role", "text", "audit")
            .mapInArrow(_edited, f"conv_id {key}, place long, role string, text string, edit string"))


def _hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, digest, schema = None, None, None
    for batch in batches:
        rows, schema = [], _schema(batch, "sha256")
        for row in batch.to_pylist():
            if row["place"] == 1:
                if digest:
                    rows.append({"conv_id": current, "sha256": digest.hexdigest()})
                current, digest = row["conv_id"], hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(f"{row['role']}:{row['text']}".encode("utf-8", "surrogatepass"))
        yield pa.RecordBatch.from_pylist(rows, schema)
    if digest:
        yield pa.RecordBatch.from_pylist([{"conv_id": current, "sha256": digest.hexdigest()}], schema)


def digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each repaired conversation, its turns written as ``role:text`` on lines.

    Takes :func:`repair`'s result as it is, since the turns have to come in order."""
    key = repaired.schema["conv_id"].dataType.simpleString()
    return repaired.select("conv_id", "place", "role", "text").mapInArrow(
        _hashed, f"conv_id {key}, sha256 string")
