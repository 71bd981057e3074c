"""Cheapest repair of conversations whose turns are damaged.

A repaired conversation is empty, or an optional system turn followed by pairs of
a user and an assistant turn. Turns are kept, given another role, deleted or
inserted, each at a cost. Reading a conversation means moving between four states
(nothing yet, after the system, user or assistant turn), so the cheapest edits
follow from four-state cost vectors.

They are found by Hirschberg's divide and conquer: costs from the beginning and
costs from the end meet in the middle, the cheapest state there splits the
conversation in two, and each half is solved alike in linear space. Where costs
tie, the edits that come first in the alphabet win. Of the ways to reach the middle
none is the beginning of another, so that their order decides whatever follows.

Conversations are cut into slices of bounded length, and the same search runs over
the slices first, each summed up by its costs between any two states. So one very
long conversation is repaired by many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridecount.session import new_output_dir

# The states, and the state after the last turn. A conversation may end with nothing or after an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT, ENDED = STATES = range(5)
KEPT = {(NOTHING, "s"): SYSTEM, (NOTHING, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
NEXT = {NOTHING: USER, SYSTEM: USER, ASSISTANT: USER, USER: ASSISTANT}
ROLES = {USER: "user", ASSISTANT: "assistant"}
KEEP_COST, ROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 0, 2, 3, 2, 1
BLANK, DUPLICATE, TRUNCATED = FAULTS = ("blank", "duplicate", "truncated")
SPACE = "\t\n\x0b\f\r "
SLICE_BITS = 12

# For a step of a conversation and each state before it: the states it can lead to, with the cost and what orders equal costs.
Step = dict[int, dict[int, tuple]]


def steps_of_turn(role: str, fault: str | None) -> Step:
    """A turn by its role's initial and fault; the order is the edits' initials, insertions before the turn included."""
    found: Step = {}
    for start in (NOTHING, SYSTEM, USER, ASSISTANT):
        ways: dict[int, tuple] = {}
        state, inserted = start, 0
        while inserted < 3:
            moves = [(state, DELETE_COST, "D")]
            if fault not in (BLANK, DUPLICATE):
                extra = TRUNCATED_COST if fault == TRUNCATED else 0
                moves.append((NEXT[state], ROLE_COST + extra, "R"))
                if (state, role) in KEPT:
                    moves.append((KEPT[state, role], KEEP_COST + extra, "K"))
            for end, cost, edit in moves:
                way = (cost + INSERT_COST * inserted, "I" * inserted + edit)
                ways[end] = min(ways.get(end, way), way)
            state, inserted = NEXT[state], inserted + 1
        found[start] = ways
    return found


TURNS = {(role, fault): steps_of_turn(role, fault) for role in "sua-" for fault in (None, *FAULTS)}
END: Step = {NOTHING: {ENDED: (0, "")}, ASSISTANT: {ENDED: (0, "")}, USER: {ENDED: (INSERT_COST, "I")}, SYSTEM: {ENDED: (2 * INSERT_COST, "II")}}


def forward(steps: Sequence[Step], start: int) -> dict[int, tuple[int, int]]:
    """Cost and order of the best way from ``start`` over ``steps`` to each state that can be reached."""
    best = {start: (0, 0)}
    for step in steps:
        ways: dict[int, tuple] = {}
        for state, (cost, order) in best.items():
            for end, (more, edits) in step.get(state, {}).items():
                way = (cost + more, order, edits)
                if end not in ways or way < ways[end]:
                    ways[end] = way
        places = sorted(ways, key=lambda end: ways[end][1:])
        best = {end: (ways[end][0], place) for place, end in enumerate(places)}
    return best


def backward(steps: Sequence[Step], end: int) -> dict[int, int]:
    """Cost from each state over ``steps`` to ``end``."""
    left = {end: 0}
    for step in reversed(steps):
        left = {state: min(costs) for state, ways in step.items()
                if (costs := [cost + left[after] for after, (cost, _) in ways.items() if after in left])}
    return left


def crossings(steps: Sequence[Step], start: int, end: int) -> list[int]:
    """The state after each of ``steps`` on the best way from ``start`` to ``end``."""
    if len(steps) <= 1:
        return [end] * len(steps)
    middle = len(steps) // 2
    reached, left = forward(steps[:middle], start), backward(steps[middle:], end)
    state = min((s for s in reached if s in left), key=lambda s: (reached[s][0] + left[s], reached[s][1]))
    return crossings(steps[:middle], start, state) + crossings(steps[middle:], state, end)


def summary(steps: Sequence[Step]) -> Step:
    """All of ``steps`` as one step."""
    return {start: forward(steps, start) for start in (NOTHING, SYSTEM, USER, ASSISTANT)}


def with_faults(turns: DataFrame, folder: str) -> DataFrame:
    """``turns`` in order: conv_id, turn, role, text (null: one space), ``place``, ``slice``, ``initial`` and ``fault``.

    Turns are ordered by number (nulls first), role and text over all tasks, and ``place`` numbers them in this order.
    Texts that begin alike for long are ordered by a hash, and equal ones may be dealt to several tasks.
    """
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c)
    order = ["conv_id", "turn", "role", F.substring("text", 1, 64), F.xxhash64("text")]
    said = turns.select("conv_id", "turn", text("role"), text("text"))
    ordered = said.repartitionByRange(*order, F.monotonically_increasing_id()).sortWithinPartitions(*order)
    ordered.withColumn("place", F.monotonically_increasing_id()).write.parquet(f"{folder}/turns")
    rows = turns.sparkSession.read.parquet(f"{folder}/turns")
    rows = rows.withColumn("said", F.md5(F.concat(F.length("role"), F.lit(":"), "role", "text").cast("binary")))
    repeated = rows.groupBy("conv_id", "said").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    repeated = repeated.select(F.col("conv_id").alias("of"), F.col("said").alias("same"), "first")
    rows = rows.join(repeated, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("said") == F.col("same")), "left")
    ending = F.rtrim("text", F.lit(SPACE))
    fault = (F.when(ending == "", F.lit(BLANK)).when(F.col("place") > F.col("first"), F.lit(DUPLICATE))
             .when(~F.right(ending, F.lit(1)).isin(".", "!", "?"), F.lit(TRUNCATED)))
    initial = F.substring("role", 1, 1)
    return rows.select("conv_id", "turn", "role", "text", "place", F.shiftright("place", SLICE_BITS).alias("slice"),
                       F.when(initial.isin("s", "u", "a"), initial).otherwise("-").alias("initial"), fault.alias("fault"))


def runs(batches: Iterator[pa.RecordBatch], keys: Sequence[str]) -> Iterator[tuple[tuple, list[dict]]]:
    """Neighbouring rows with equal ``keys``."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for key, found in groupby(rows, key=lambda row: tuple(row[k] for k in keys)):
        yield key, found


def plan_slices(rows: DataFrame) -> DataFrame:
    """For each slice of a conversation the states before and after it: conv_id, slice, start, end, last, cost, illegal.

    ``last`` marks the slice after which turns may be inserted. A conversation's cost, and its neighbouring turns whose
    roles may not follow each other, are given with its last slice.
    """
    kind = rows.schema["conv_id"].dataType.simpleString()
    may_follow = {"su", "ua", "au"}
    flat = [(start, end) for start in (NOTHING, SYSTEM, USER, ASSISTANT) for end in (NOTHING, SYSTEM, USER, ASSISTANT)]

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = []
        for (conv_id, number), turns in runs(batches, ("conv_id", "slice")):
            turns = list(turns)
            initials = [turn["initial"] for turn in turns]
            whole = summary([TURNS[turn["initial"], turn["fault"]] for turn in turns])
            costs = [whole[start].get(end, (-1, -1)) for start, end in flat]
            out.append({"conv_id": conv_id, "slice": number, "first": initials[0], "final": initials[-1],
                        "illegal": sum(a + b not in may_follow for a, b in zip(initials, initials[1:])),
                        "costs": [c for c, _ in costs], "orders": [o for _, o in costs]})
            if len(out) == 1000:
                yield batch_of(out, summed)
                out = []
        if out:
            yield batch_of(out, summed)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (conv_id,), found in runs(batches, ("conv_id",)):
            slices = list(found)
            steps = []
            for part in slices:
                step: Step = {}
                for (start, end), cost, order in zip(flat, part["costs"], part["orders"]):
                    if cost >= 0:
                        step.setdefault(start, {})[end] = (cost, order)
                steps.append(step)
            states = [NOTHING, *crossings([*steps, END], NOTHING, ENDED)]
            cost = sum(step[a][b][0] for step, a, b in zip([*steps, END], states, states[1:]))
            illegal = sum(part["illegal"] for part in slices)
            illegal += sum(a["final"] + b["first"] not in may_follow for a, b in zip(slices, slices[1:]))
            yield batch_of([{
                "conv_id": conv_id, "slice": part["slice"], "start": start, "end": end, "last": at == len(slices) - 1,
                "cost": cost if at == len(slices) - 1 else 0, "illegal": illegal if at == len(slices) - 1 else 0}
                for at, (part, start, end) in enumerate(zip(slices, states, states[1:]))], planned)

    summed = f"conv_id {kind}, slice long, first string, final string, illegal long, costs array<long>, orders array<long>"
    planned = f"conv_id {kind}, slice long, start int, end int, last boolean, cost long, illegal long"
    codes = rows.select("conv_id", "slice", "place", "initial", "fault").repartition("conv_id", "slice")
    sums = codes.sortWithinPartitions("conv_id", "slice", "place").mapInArrow(sum_up, summed)
    return sums.repartition("conv_id").sortWithinPartitions("conv_id", "slice").mapInArrow(meet, planned)


def batch_of(rows: list[dict], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "bigint": pa.int64(), "int": pa.int32(), "string": pa.string(), "boolean": pa.bool_(),
             "array<long>": pa.list_(pa.int64())}
    fields = [field.split(" ") for field in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([row[name] for row in rows], kinds.get(kind)) for name, kind in fields],
                                      [name for name, _ in fields])


def repair_turns(turns: DataFrame, folder: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Repair each conversation of ``turns`` (conv_id, turn, role, text) at the least cost.

    Returns two tables. The edited turns: conv_id, ``place`` and ``step`` (their order), ``edit`` (K, R, D or I for
    keep, role, delete, insert), role and text; deleted turns have their old role. A report with a row per conversation: conv_id,
    ``gaps`` (turn numbers missing between the first and the last), ``blank``, ``duplicate``, ``truncated``
    (turns by their first fault), ``illegal`` (neighbours whose roles may not follow each other) and ``cost``.

    Null roles and texts count as one space, turns without a number come first, and those with equal numbers are
    ordered by role and text; whole rows that repeat are duplicates. A null ``conv_id`` is a conversation like others.
    Other columns are not used.
    """
    folder = folder or new_output_dir(turns.sparkSession, "turn-repair")
    spark = turns.sparkSession
    with_faults(turns, folder).write.parquet(f"{folder}/faults")
    rows = spark.read.parquet(f"{folder}/faults")
    plan_slices(rows).write.parquet(f"{folder}/plan")
    plan = spark.read.parquet(f"{folder}/plan")

    kind = rows.schema["conv_id"].dataType.simpleString()
    edited = f"conv_id {kind}, place long, step int, edit string, role string, text string"

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (conv_id, _), found in runs(batches, ("conv_id", "slice")):
            own = list(found)
            steps = [TURNS[turn["initial"], turn["fault"]] for turn in own]
            states = [own[0]["start"], *crossings(steps, own[0]["start"], own[0]["end"])]
            out = []

            def put(turn: dict, edits: str, state: int, first: int) -> None:
                for step, letter in enumerate(edits, start=first):
                    role, text = turn["role"], turn["text"]
                    if letter == "K":
                        state = KEPT[state, turn["initial"]]
                    elif letter in "RI":
                        state = NEXT[state]
                        role, text = ROLES[state], text if letter == "R" else ""
                    out.append({"conv_id": conv_id, "place": turn["place"], "step": step, "edit": letter, "role": role, "text": text})

            for turn, step, before, after in zip(own, steps, states, states[1:]):
                put(turn, step[before][after][1], before, 0)
            if own[0]["last"]:
                put(own[-1], END[states[-1]][ENDED][1], states[-1], 10)
            yield batch_of(out, edited)

    states = plan.select(F.col("conv_id").alias("of"), F.col("slice").alias("part"), "start", "end", "last")
    placed = rows.join(states, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("slice") == F.col("part"))).drop("of", "part", "turn")
    repaired = placed.repartition("conv_id", "slice").sortWithinPartitions("conv_id", "slice", "place").mapInArrow(edit, edited)

    counts = rows.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.col("fault") == fault).alias(fault) for fault in FAULTS])
    costs = plan.where("last").select(F.col("conv_id").alias("of"), "illegal", "cost")
    report = counts.join(costs, F.col("conv_id").eqNullSafe(F.col("of"))).drop("of")
    return repaired, report


def digests(repaired: DataFrame) -> DataFrame:
    """Per conversation of edited turns: conv_id, ``audit`` (the edits in order) and ``repaired_sha256``.

    The digest is of what is left, as ``role:text`` joined by line breaks. Turns are read one after the other, so
    that no conversation needs to fit in memory.
    """
    kind = repaired.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {kind}, audit string, repaired_sha256 string"

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = []
        for (conv_id,), turns in runs(batches, ("conv_id",)):
            edits, digest, between = [], hashlib.sha256(), b""
            for turn in turns:
                edits.append(turn["edit"])
                if turn["edit"] != "D":
                    digest.update(between + f"{turn['role']}:{turn['text']}".encode("utf-8", "surrogatepass"))
                    between = b"\n"
            out.append({"conv_id": conv_id, "audit": "".join(edits), "repaired_sha256": digest.hexdigest()})
            if len(out) == 1000:
                yield batch_of(out, schema)
                out = []
        if out:
            yield batch_of(out, schema)

    return repaired.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step").mapInArrow(digest, schema)


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The report of ``repair_turns`` with ``audit`` and ``repaired_sha256``.

    ``conversations`` (conv_id) may name some that have no turns left; they get zeros and the digest of nothing.
    """
    repaired, report = repair_turns(turns)
    found = digests(repaired).withColumnRenamed("conv_id", "of")
    found = report.join(found, F.col("conv_id").eqNullSafe(F.col("of"))).drop("of")
    if conversations is None:
        return found
    named = conversations.select(F.col("conv_id").alias("of")).distinct()
    empty = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    joined = named.join(found, F.col("conv_id").eqNullSafe(F.col("of")), "left")
    return joined.select(F.col("of").alias("conv_id"), *[F.coalesce(c, F.lit(empty.get(c, 0))).alias(c) for c in found.columns if c != "conv_id"])
