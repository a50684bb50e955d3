"""The cheapest edits that give every conversation a well-formed structure.

A well-formed conversation is empty, or has an optional system turn followed by
pairs of a user and an assistant turn. Turns may be kept, deleted or given
another role, and empty turns may be inserted. What an edit costs later on
depends only on the role before it, so the costs of a whole stretch of turns fit
a small table. Conversations are cut into blocks of about the square root of
all turns. Costs are stored only at the cuts, worked out from the end backward;
each block then works out its own inner costs again and walks forward through
them, taking the first edit in alphabetical order that stays cheapest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType

from stayscope.operators.ranking import global_positions
from stayscope.session import materialize

REROLE, DELETE, INSERT, LEFT_TRUNCATED = 2, 3, 2, 1
SOUND, TRUNCATED, BLANK, DUPLICATE = 0, 1, 2, 3
FAULTS = {SOUND: "sound", TRUNCATED: "truncated", BLANK: "blank", DUPLICATE: "duplicate"}

# States are named by the last turn: none, system, user, assistant.
STATES = range(4)
# The only turn that may be added in each state, and the state after it.
ADDED, NEXT = "uuau", (2, 2, 3, 2)
KEPT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
IMPOSSIBLE = 1 << 60
# Left after the last turn: a lone system turn lacks two turns, a user turn lacks its answer.
END = (0, 2 * INSERT, INSERT, 0)

REPAIRS = pa.schema([("conv_id", pa.int64()), ("gaps", pa.int64()), ("blank", pa.int64()), ("duplicate", pa.int64()),
                     ("truncated", pa.int64()), ("illegal", pa.int64()), ("cost", pa.int64()), ("audit", pa.string()),
                     ("repaired_sha256", pa.string())])


def edits_of(step: str, state: int) -> Iterator[tuple[str, int, int]]:
    """(edit, cost, next state) for one turn, in the order D, K, R; ``step`` is the role's initial and the fault.

    Edits are written D and K, and for a new role its initial, u or a.
    """
    initial, fault = step[0], int(step[1])
    yield "D", DELETE, state
    if fault < BLANK:
        left = LEFT_TRUNCATED * (fault == TRUNCATED)
        if initial in KEPT[state]:
            yield "K", left, KEPT[state][initial]
        yield ADDED[state], REROLE + left, NEXT[state]


def costs_before(step: str, after: tuple[int, ...]) -> tuple[int, ...]:
    """Least cost from each state on, given that after the turn ``step``; turns may be inserted before it."""
    own = [min(cost + after[state] for _, cost, state in edits_of(step, state)) for state in STATES]
    # One insertion leads to another state; two lead back to where one stood, or out of the first two states.
    user, assistant = min(own[2], own[3] + INSERT), min(own[3], own[2] + INSERT)
    return min(own[0], user + INSERT), min(own[1], user + INSERT), user, assistant


def steps_of(block: str) -> list[str]:
    return [block[start:start + 2] for start in range(0, len(block), 2)]


@lru_cache(100_000)
def crossing_costs(block: str) -> list[int]:
    """Least cost of crossing a block from each state to each state, as 16 numbers."""
    columns = []
    for last in STATES:
        costs = tuple(0 if state == last else IMPOSSIBLE for state in STATES)
        for step in reversed(steps_of(block)):
            costs = costs_before(step, costs)
        columns.append(costs)
    return [min(columns[last][state], IMPOSSIBLE) for state in STATES for last in STATES]


def checkpoint_costs(crossings: Iterable[list[int]]) -> list[tuple[int, ...]]:
    """Costs from the end of each block on."""
    found, costs = [], END
    for crossing in reversed(list(crossings)):
        found.append(costs)
        costs = tuple(min(crossing[4 * state + last] + costs[last] for last in STATES) for state in STATES)
    return found[::-1]


@lru_cache(100_000)
def walk(block: str, after: tuple[int, ...], state: int) -> tuple[str, int]:
    """Edits of a block entered in ``state``, comma-joined by turn, and the state behind it.

    Insertions stand before the edit of the turn that they precede, as U and A.
    """
    steps = steps_of(block)
    costs = [after]
    for step in reversed(steps):
        costs.append(costs_before(step, costs[-1]))
    costs.reverse()
    edits = []
    for index, step in enumerate(steps):
        edit = ""
        while not edit or edit[-1] in "UA":
            due = costs[index][state]
            ways = {name: target for name, cost, target in edits_of(step, state) if cost + costs[index + 1][target] == due}
            if "D" not in ways and INSERT + costs[index][NEXT[state]] == due:
                edit, state = edit + ADDED[state].upper(), NEXT[state]
            else:
                name = next(iter(ways))
                edit, state = edit + name, ways[name]
        edits.append(edit)
    return ",".join(edits), state


def closing(state: int) -> str:
    """Insertions after the last turn."""
    return ("", "UA", "A", "")[state]


@pandas_udf(ArrayType(LongType()))
def crossings(blocks: pd.Series) -> pd.Series:
    return blocks.map(crossing_costs)


@pandas_udf(ArrayType(ArrayType(LongType())))
def checkpoints(found: pd.Series) -> pd.Series:
    return found.map(checkpoint_costs)


@pandas_udf(ArrayType(IntegerType()))
def exits(blocks: pd.Series, after: pd.Series) -> pd.Series:
    """The state behind a block for each state in front of it."""
    return pd.Series([[walk(block, tuple(map(int, costs)), state)[1] for state in STATES] for block, costs in zip(blocks, after)])


@pandas_udf(ArrayType(IntegerType()))
def entries(found: pd.Series) -> pd.Series:
    """The state in front of each block, and the last one behind them all."""
    def follow(exits_of_blocks: Iterable[list[int]]) -> list[int]:
        states = [0]
        for leads_to in exits_of_blocks:
            states.append(int(leads_to[states[-1]]))
        return states

    return found.map(follow)


@pandas_udf(StringType())
def block_edits(blocks: pd.Series, after: pd.Series, entered: pd.Series, last: pd.Series) -> pd.Series:
    found = []
    for block, costs, state, is_last in zip(blocks, after, entered, last):
        edits, behind = walk(block, tuple(map(int, costs)), int(state))
        found.append(edits + closing(behind) * bool(is_last))
    return pd.Series(found)


def find_faults(turns: DataFrame) -> DataFrame:
    """Turns in their order, as ``place``, with the first ``fault`` that applies to each.

    Blank: no character but ASCII white space. Duplicate: role and text stood
    in the conversation before. Truncated: the last character that is not white
    space is none of ``.!?``.
    """
    known = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    placed = global_positions(known, [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")], "place")
    same = [F.col("conv_id"), F.col("role"), F.sha2(F.col("text").cast("binary"), 256)]
    first = placed.groupBy(*same).agg(F.min("place").alias("place")).select("place", F.lit(True).alias("is_first"))
    blank, ended = ~F.col("text").rlike("[^ \\t-\\r]"), F.col("text").rlike("[.!?][ \\t-\\r]*\\z")
    fault = F.when(blank, BLANK).when(F.col("is_first").isNull(), DUPLICATE).when(~ended, TRUNCATED).otherwise(SOUND)
    return placed.join(first, "place", "left").select("conv_id", "place", "turn", "role", "text", fault.alias("fault"))


def cheapest_edits(placed: DataFrame) -> DataFrame:
    """``place`` and ``edits`` for each row of (``conv_id``, ``place``, ``role``, ``fault``).

    Places are unique and ascend within a conversation.
    """
    size = max(1, int(placed.count() ** 0.5))
    initial = F.substring("role", 1, 1)
    step = F.concat(F.when(initial.isin("s", "u", "a"), initial).otherwise("-"), F.col("fault").cast("string"))
    block = F.floor(F.col("place") / size).alias("block")
    in_order = F.sort_array(F.collect_list(F.struct("place", step.alias("step"))))
    blocks = (placed.groupBy("conv_id", block).agg(F.min("place").alias("first"), in_order.alias("steps"))
              .select("conv_id", "block", "first", F.array_join("steps.step", "").alias("steps"))
              .withColumn("crossing", crossings("steps")))

    def along(column: str) -> DataFrame:
        """The blocks of each conversation in one row: two letters a turn, and some numbers a block."""
        return blocks.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("block", "first", "steps", column))).alias("blocks"))

    ends = along("crossing").withColumn("after", checkpoints("blocks.crossing"))
    blocks = (ends.select("conv_id", F.inline(F.arrays_zip("blocks", "after")))
              .select("conv_id", "blocks.block", "blocks.first", "blocks.steps", "after")
              .repartition("conv_id", "block").withColumn("exits", exits("steps", "after")))
    blocks = blocks.withColumn("found", F.struct("after", "exits"))
    starts = along("found").withColumn("entered", entries("blocks.found.exits"))
    entered = (starts.select("conv_id", F.size("blocks").alias("n"), F.posexplode(F.arrays_zip("blocks", F.slice("entered", 1, F.size("blocks")).alias("entered"))))
               .select("conv_id", "col.blocks.*", "col.entered", (F.col("pos") == F.col("n") - 1).alias("last")).repartition("conv_id", "block"))
    edits = entered.select("first", block_edits("steps", "found.after", "entered", "last").alias("edits"))
    return edits.select("first", F.posexplode(F.split("edits", ","))).select((F.col("first") + F.col("pos")).alias("place"), F.col("col").alias("edits"))


def edited_turns(turns: DataFrame) -> DataFrame:
    """Every edit that repairs the conversations of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``), in order.

    Columns: ``conv_id``, ``place`` and ``number`` (the order of the edits),
    ``edit`` (Keep, Rerole, Delete or Insert), ``role`` and ``text`` of the
    repaired turn, and of the original one ``turn``, ``old_role`` and
    ``fault``; these are null for insertions. Without the deleted turns, the
    rows are the repaired conversations.

    Turns are taken by number, missing numbers first; turns of one number by
    role and text. A null role or text counts as empty. Blank and repeated
    turns are always deleted. Of all cheapest edits, those whose initials come
    first in ASCII order are taken. Other columns are ignored.
    """
    faults = materialize(find_faults(turns), "turns")
    single = faults.join(cheapest_edits(faults), "place").select(
        "conv_id", "place", "turn", "role", "text", "fault", F.posexplode(F.split("edits", "")).alias("number", "letter"))
    own = F.col("letter").isin("K", "D", "u", "a")

    def names(values: dict[str, str]) -> Column:
        return F.create_map(*[F.lit(value) for pair in values.items() for value in pair])[F.col("letter")]

    return single.filter("letter != ''").select(
        "conv_id", "place", "number", names({"K": "Keep", "D": "Delete", "u": "Rerole", "a": "Rerole", "U": "Insert", "A": "Insert"}).alias("edit"),
        F.coalesce(names({"u": "user", "U": "user", "a": "assistant", "A": "assistant"}), "role").alias("role"),
        F.when(own, F.col("text")).otherwise("").alias("text"),
        F.when(own, F.col("turn")).alias("turn"), F.when(own, F.col("role")).alias("old_role"), F.when(own, F.col("fault")).alias("fault"))


def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation from its edits in order; texts are read one at a time."""
    def rows() -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(column.to_pylist() for column in batch.columns))

    found = []
    for conv_id, edits in groupby(rows(), key=lambda row: row[0]):
        digest, audit, turns, faults = hashlib.sha256(), [], [], dict.fromkeys(FAULTS, 0)
        before, illegal, cost, distinct, repaired = None, 0, 0, 0, 0
        for _, edit, role, text, turn, old_role, fault in edits:
            audit.append(edit[0])
            cost += {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}[edit[0]]
            if edit != "Delete":
                digest.update((("\n" if repaired else "") + f"{role}:{text}").encode("utf-8", "surrogatepass"))
                repaired += 1
                cost += LEFT_TRUNCATED * (fault == TRUNCATED)
            if edit != "Insert":
                faults[fault] += 1
                illegal += before is not None and before[:1] + old_role[:1] not in ("su", "ua", "au")
                before = old_role
                if turn is not None and turns[1:] != [turn]:
                    distinct, turns = distinct + 1, [turns[0] if turns else turn, turn]
        gaps = turns[1] - turns[0] + 1 - distinct if turns else 0
        found.append((conv_id, gaps, faults[BLANK], faults[DUPLICATE], faults[TRUNCATED], illegal, cost, "".join(audit), digest.hexdigest()))
        if len(found) == 10_000:
            yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*found), REPAIRS)], schema=REPAIRS)
            found = []
    if found:
        yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*found), REPAIRS)], schema=REPAIRS)


def conversation_repairs(turns: DataFrame) -> DataFrame:
    """One row for each conversation of ``turns``: its faults, the cheapest repair, and a digest of the result.

    ``gaps`` counts missing turn numbers, ``blank``, ``duplicate`` and
    ``truncated`` turns by their first fault, ``illegal`` neighbouring turns
    whose roles may not follow each other. ``audit`` holds the initials of all
    edits, ``cost`` their sum. See ``edited_turns`` for the rules.
    """
    edits = edited_turns(turns).repartition("conv_id").sortWithinPartitions("conv_id", "place", "number")
    return edits.select(F.col("conv_id").cast("long"), "edit", "role", "text", "turn", "old_role", "fault").mapInArrow(
        summarise, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string")
