"""Repairing conversations whose turns are missing, repeated, empty, cut off or misattributed.

A sound conversation is an optional system turn and then user and assistant turns in pairs,
or nothing at all. The cheapest edits that make a conversation sound are found by dynamic
programming over four states: nothing yet, after a system, a user or an assistant turn. A
turn is then a table of the least cost from each state to each other, and tables combine
by adding costs and taking the least. Equal turns in a row, alike in role and fault, share
one table, and powers of two of it are kept, so a run of any length takes few steps. Every
combined table remembers the state it went through, from which the edits are unrolled.

Texts never gather by conversation: the search sees one letter for each turn.
"""

from __future__ import annotations

import re
from functools import lru_cache
from math import inf
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sheetwise.functions.ids import assign_consecutive_ids
from sheetwise.llm.tables import sized, stored

DELETE, INSERT, REROLE, CUT_OFF = 4, 3, 3, 3  # costs; a turn left cut off has one too
START, SYSTEM, USER, ASSISTANT = STATES = range(4)
WHITE = "\t\n\x0b\x0c\r "
TURNS_PER_PIECE = 4096
RUNS_PER_PIECE = 256

# One letter for a turn: first the role's initial (s, u, a or another), then the fault.
MARKS = "abcdefghijklmnop"
FAULTS = "blank", "duplicate", "truncated", "none"
# One letter for an edit, in the order that breaks ties: delete, insert a user or an
# assistant turn, keep, make it a user's or an assistant's.
EDITS, INITIALS = "DIJKRS", "DIIKRR"


class Table(NamedTuple):
    """Least cost between states, and how the edits of that cost sort among those from one state.

    The edits between two states end in a turn's own, and lead from one state to one other
    only. So of two lists of equal cost, neither begins with the other, and their first
    halves tell which sorts first unless they are the same.
    """

    cost: list
    rank: list
    made: list  # the edits themselves, or the state in the middle
    parts: tuple


def _ranked(keys: list) -> list:
    order = sorted(keys)
    return [order.index(k) for k in keys]


@lru_cache(None)
def _single(mark: str) -> Table:
    """The table of one turn: turns inserted before it, then its own edit."""
    role, fault = divmod(MARKS.index(mark), 4)
    extra = CUT_OFF if FAULTS[fault] == "truncated" else 0
    found = [[(inf, "")] * 4 for _ in STATES]
    for start in STATES:
        state, cost, edits = start, 0, ""
        for _ in range(3):
            wanted = ASSISTANT if state == USER else USER
            ends = [(state, DELETE, "D")]
            if FAULTS[fault] in ("truncated", "none"):
                ends.append((wanted, REROLE + extra, "R" if wanted == USER else "S"))
                if role + 1 == wanted or (role + 1 == SYSTEM and state == START):
                    ends.append((role + 1, extra, "K"))
            for end, more, edit in ends:
                found[start][end] = min(found[start][end], (cost + more, edits + edit))
            state, cost, edits = wanted, cost + INSERT, edits + ("I" if wanted == USER else "J")
    return Table([[c for c, _ in row] for row in found], [_ranked([e for _, e in row]) for row in found],
                 [[e for _, e in row] for row in found], ())


def _joined(first: Table, second: Table) -> Table:
    cost, rank, made = [], [], []
    for costs, ranks in zip(first.cost, first.rank):
        best = [min((costs[m] + second.cost[m][end], ranks[m], m) for m in STATES) for end in STATES]
        cost.append([c for c, _, _ in best])
        made.append([m for _, _, m in best])
        rank.append(_ranked([(r, second.rank[m][end]) for end, (_, r, m) in enumerate(best)]))
    return Table(cost, rank, made, (first, second))


@lru_cache(None)
def _power(mark: str, doublings: int) -> Table:
    """The table of 2 ** ``doublings`` equal turns."""
    if not doublings:
        return _single(mark)
    half = _power(mark, doublings - 1)
    return _joined(half, half)


@lru_cache(256)
def _piece(runs: tuple) -> Table:
    whole = None
    for mark, length in runs:
        for k in range(length.bit_length()):
            if length >> k & 1:
                whole = _joined(whole, _power(mark, k)) if whole else _power(mark, k)
    return whole


def _unrolled(table: Table, start: int, end: int) -> list:
    """What a table was made of on the way from one state to another, in order."""
    out, ahead = [], [(table, start, end)]
    while ahead:
        table, start, end = ahead.pop()
        made = table.made[start][end]
        if table.parts:
            ahead += [(table.parts[1], made, end), (table.parts[0], start, made)]
        else:
            out.append(made)
    return out


@lru_cache(4096)
def _short_plan(marks: str) -> tuple[int, str]:
    return _plan(marks)


def _plan(marks: str) -> tuple[int, str]:
    """Least cost and edits, as letters of ``EDITS``, of a conversation given by its marks."""
    runs = [(m[0][0], len(m[0])) for m in re.finditer(r"(.)\1*", marks)]
    if not runs:
        return 0, ""
    pieces = [tuple(runs[at:at + RUNS_PER_PIECE]) for at in range(0, len(runs), RUNS_PER_PIECE)]
    # Of a piece only its costs are kept; its edits are found again, one piece at a time.
    whole = None
    for piece in pieces:
        table = _piece(piece)
        table = Table(table.cost, table.rank, [[(s, e) for e in STATES] for s in STATES], ())
        whole = _joined(whole, table) if whole else table
    tails = {START: "", SYSTEM: "IJ", USER: "J", ASSISTANT: ""}
    cost, _, end = min((whole.cost[START][s] + INSERT * len(tail), whole.rank[START][s], s)
                       for s, tail in tails.items())
    edits = [e for piece, bounds in zip(pieces, _unrolled(whole, START, end)) for e in _unrolled(_piece(piece), *bounds)]
    return int(cost), "".join(edits) + tails[end]


@F.arrow_udf(T.StructType([T.StructField("cost", T.LongType()), T.StructField("edits", T.StringType())]))
def cheapest_edits(marks: pa.Array) -> pa.Array:
    """Cost and edits (letters of ``EDITS``) that make each conversation sound, from its marks."""
    found = [(_short_plan if len(m) <= 64 else _plan)(m) for m in marks.to_pylist()]
    return pa.StructArray.from_arrays([pa.array([c for c, _ in found], pa.int64()),
                                       pa.array([e for _, e in found], pa.string())], ["cost", "edits"])


def _in_order(rows: DataFrame, by: list[str], place: str, value: str) -> DataFrame:
    """The strings ``value`` joined for each ``by``, ordered by ``place``."""
    parts = F.array_sort(F.collect_list(F.struct(place, value)))
    return rows.groupBy(*by).agg(F.array_join(F.transform(parts, lambda p: p[value]), "").alias(value))


def repair(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role",
           text: str = "text") -> tuple[DataFrame, DataFrame]:
    """Find the faults of every conversation, and repair it by the cheapest edits.

    Turns are taken by number, nulls first, then by role and text. One that has no visible
    character is blank; one whose role and text came before is a duplicate; one that ends in
    another character than ``.``, ``!`` or ``?`` is truncated. The first of these counts. Blank and
    duplicate turns are deleted. Null texts are blank, null roles unknown ones, and turns
    without a ``key`` are left out.

    Returns two tables. The first has a row for each conversation: ``key``, ``gaps`` (numbers
    missing between its first and last turn; null if they are too far apart to count), the
    number of ``blank``, ``duplicate`` and ``truncated`` turns, ``illegal`` (neighbours in a wrong
    order), ``cost``, and ``audit``, the edits as initials of Delete, Insert, Keep and Rerole; of
    equally cheap ones the first by letters. The second has the repaired turns: ``key``,
    ``role`` and ``text``, ordered by ``place`` and ``step``.
    """
    own = turns.filter(F.col(key).isNotNull()).select(
        F.col(key).alias("id"), F.col(turn).cast("bigint").alias("turn"), F.col(role).alias("role"),
        F.col(text).alias("text")).withColumn("copy", F.monotonically_increasing_id())
    placed = assign_consecutive_ids(own, [F.col(c).asc_nulls_first() for c in ("id", "turn", "role", "text", "copy")],
                                    "place")
    seen = F.rtrim(F.coalesce("text", F.lit("")), F.lit(WHITE))
    initial = F.instr(F.lit("sua"), F.substring(F.coalesce("role", F.lit("")), 1, 1))
    initial = F.when(F.coalesce("role", F.lit("")) == "", 3).otherwise((initial + 3) % 4)
    narrow = stored(placed.select(
        "id", "turn", "place", initial.alias("initial"), (seen == "").alias("blank"),
        (~F.right(seen, F.lit(1)).isin(*".!?")).alias("truncated"),
        F.sha2(F.concat_ws(":", F.coalesce(F.length("role"), F.lit(-1)), "role", "text"), 256).alias("said")), "turns")
    first = narrow.groupBy("id", "said").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("new"))
    fault = F.when(F.col("blank"), 0).when(F.col("new").isNull(), 1).when(F.col("truncated"), 2).otherwise(3)
    marks = narrow.join(first, "place", "left").select(
        "id", "place", F.floor(F.col("place") / TURNS_PER_PIECE).alias("piece"),
        F.substring(F.lit(MARKS), F.col("initial") * 4 + fault + 1, F.lit(1)).alias("marks"))
    marks = _in_order(_in_order(marks, ["id", "piece"], "place", "marks"), ["id"], "piece", "marks")
    numbers = narrow.groupBy("id").agg(
        F.min("place").alias("start"), F.count_distinct("turn").alias("numbers"),
        F.when(F.max("turn").isNull(), 0).otherwise(
            F.try_add(F.try_subtract(F.max("turn"), F.min("turn")), F.lit(1))).alias("span"))
    plans = stored(marks.join(numbers, "id").withColumn("plan", cheapest_edits("marks")), "repairs")

    def count(fault: str) -> Column:
        return F.regexp_count("marks", F.lit(f"[{MARKS[FAULTS.index(fault)::4]}]")).cast("bigint").alias(fault)

    initials = F.translate("marks", MARKS, "".join(c * 4 for c in "sua-"))
    legal = sum((F.regexp_count(initials, F.lit(pair)) for pair in ("su", "ua", "au")), F.lit(0))
    found = plans.select(
        F.col("id").alias(key), (F.col("span") - F.col("numbers")).alias("gaps"), *map(count, FAULTS[:3]),
        (F.length("marks") - 1 - legal).cast("bigint").alias("illegal"), F.col("plan.cost").alias("cost"),
        F.translate("plan.edits", EDITS, INITIALS).alias("audit"))

    # Each turn's edit goes back to it by its place, with the turns inserted before it or at the end.
    each = F.regexp_extract_all("plan.edits", F.lit("[IJ]*[DKRS]([IJ]+$)?"), F.lit(0))
    edits = (plans.select("start", F.posexplode(each).alias("at", "edits")).filter("edits != 'D'")
             .select((F.col("start") + F.col("at")).alias("place"), "edits"))
    edit = F.col("edit")
    repaired = (placed.join(sized(stored(edits, "edits")), "place")
                .select("*", F.posexplode(F.split("edits", "")).alias("step", "edit"))
                .filter(edit.isin(*"IJKRS"))
                .select(F.col("id").alias(key), "place", "step",
                        F.when(edit.isin("I", "R"), "user").when(edit.isin("J", "S"), "assistant")
                        .otherwise(F.col("role")).alias("role"),
                        F.when(edit.isin("I", "J"), "").otherwise(F.col("text")).alias("text")))
    return found, repaired
