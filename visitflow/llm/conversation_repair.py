"""The cheapest repair of conversations whose turns are out of order or damaged.

A sound conversation is empty, or it may begin with a system turn and then
alternates between user and assistant, who has the last word. Turns can be
kept (0), given the role that is due (2) or deleted (3), and a missing user or
assistant turn can be inserted with an empty text (2). Blank and repeated
turns have to go; a turn that breaks off costs 1 if it stays.

Edits are found by depth-first branch and bound. A node is the next turn and
the role before it. What the rest costs at least, worked out from the end,
bounds every branch; the best repair so far is the incumbent; a table of nodes
drops prefixes that reach a node no better than an earlier one. The search
ends when no branch is left, which proves the incumbent.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitflow.llm.conversations import by_first, in_batches, in_order, turn_rows

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
PRICE = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
#: The role that is due after each one; "" is before the first turn.
DUE = {"": "u", "s": "u", "u": "a", "a": "u"}
LAST = ("", "a")
ENDS = ".!?"
_ROLES = {"u": "user", "a": "assistant"}
_PLAN = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


class Turn(NamedTuple):
    """What a repair has to know of a turn: its role's initial, and whether it has to go or breaks off."""

    role: str
    must_go: bool = False
    truncated: bool = False


def _edits(turns: Sequence[Turn], i: int, before: str) -> Iterator[tuple[str, int, int, str]]:
    """Each edit possible at a node in ASCII order: (edit, cost, next turn, role before it)."""
    if i < len(turns):
        yield DELETE, PRICE[DELETE], i + 1, before
    yield INSERT, PRICE[INSERT], i, DUE[before]
    if i < len(turns) and not turns[i].must_go:
        turn = turns[i]
        if turn.role == DUE[before] or (turn.role == "s" and before == ""):
            yield KEEP, PRICE[KEEP] + turn.truncated, i + 1, turn.role
        yield REROLE, PRICE[REROLE] + turn.truncated, i + 1, DUE[before]


def _bounds(turns: Sequence[Turn]) -> list[dict[str, int]]:
    """For each turn and role before it, what the turns from there on cost at least."""
    far = PRICE[INSERT] * 2 + PRICE[DELETE] * (len(turns) + 1)
    bounds = [{r: 0 if r in LAST else far for r in DUE} for _ in range(len(turns) + 1)]
    for i in range(len(turns), -1, -1):
        own = bounds[i]
        if i < len(turns):
            for r in DUE:
                own[r] = min(c + bounds[j][q] for e, c, j, q in _edits(turns, i, r) if e != INSERT)
        for _ in range(2):  # No repair inserts more than two turns in one place.
            for r in DUE:
                own[r] = min(own[r], PRICE[INSERT] + own[DUE[r]])
    return bounds


def cheapest_edits(turns: Sequence[Turn]) -> tuple[int, str]:
    """Cost and edits of the cheapest repair; of equally cheap ones the first in ASCII order."""
    bounds = _bounds(turns)
    incumbent: tuple[int, str] | None = None
    reached: dict[tuple[int, str], int] = {}
    edits: list[str] = []
    stack = [(0, "", 0, 0, "")]
    while stack:
        depth, edit, cost, i, before = stack.pop()
        least = cost + bounds[i][before]
        # Branches are tried cheapest first, then in ASCII order: an equally cheap prefix that comes later is a later one in that order too.
        if (incumbent and least >= incumbent[0]) or reached.get((i, before), cost + 1) <= cost:
            continue
        reached[i, before] = cost
        del edits[max(depth - 1, 0) :]
        edits += edit
        if i == len(turns) and before in LAST:
            incumbent = cost, "".join(edits)
        branches = [(cost + c + bounds[j][q], e, cost + c, j, q) for e, c, j, q in _edits(turns, i, before)]
        stack += [(depth + 1, e, c, j, q) for _, e, c, j, q in sorted(branches, reverse=True)]
    return incumbent


def _plan(rows: Iterator[tuple]) -> tuple:
    numbers, seen, turns, counts = [], set(), [], dict.fromkeys(("blank", "duplicate", "truncated"), 0)
    for _, turn, role, _, digest, _, last, present in rows:
        if not present:
            continue
        if turn is not None:
            numbers.append(turn)
        fault = "blank" if not last else "duplicate" if (role, digest) in seen else "truncated" if last not in ENDS else None
        seen.add((role, digest))
        if fault:
            counts[fault] += 1
        turns.append(Turn(role[:1], fault in ("blank", "duplicate"), fault == "truncated"))
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a.role + b.role not in ("su", "ua", "au") for a, b in pairwise(turns))
    return gaps, *counts.values(), illegal, *cheapest_edits(turns)


def plan_repairs(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults of each conversation and the edits of its cheapest repair.

    ``turns`` has (conv_id, turn, role, text). Returns a row per conversation:
    conv_id; gaps, the turn numbers missing between the first and last; blank,
    duplicate and truncated, the turns whose first fault that is; illegal, the
    neighbours whose roles can't follow each other; cost and audit, the
    initials of the edits in order. A conversation of ``conversations``
    (conv_id) without turns has no faults and an empty audit.

    Null roles and texts count as empty, rows without conv_id for nothing;
    turns with the same number are ordered by role, then text. A task holds a
    few bytes for each turn of a conversation, never its texts.
    """
    names = ["conv_id", "turn", "role", "head", "digest", "chars", "last", "present"]
    types = {"conv_id": pa.int64(), "audit": pa.string()}
    schema = pa.schema([(x.split()[0], types.get(x.split()[0], pa.int64())) for x in _PLAN.split(", ")])
    rows = in_order(turn_rows(turns, conversations)).select(*names)
    return rows.mapInArrow(lambda b: in_batches(((key, *_plan(own)) for key, own in by_first(b)), schema), _PLAN)


def _repaired(conv_id: int, rows: Iterator[tuple]) -> Iterator[tuple]:
    """The turns that a repair leaves; the plan's row comes before the turns."""
    audit, before, place = next(rows)[-1], "", 0
    for edit in audit:
        role, text = (None, "") if edit == INSERT else next(rows)[2:4]
        if edit == DELETE:
            continue
        before = role[:1] if edit == KEEP else DUE[before]
        yield conv_id, place, role if edit == KEEP else _ROLES[before], text, edit
        place += 1


def apply_repairs(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations: (conv_id, place, role, text, edit), places from 0.

    ``plans`` is what ``plan_repairs`` returns for the same ``turns``. ``edit``
    says whether a turn was kept, got another role or was inserted. Texts pass
    through a task one by one.
    """
    marks = plans.select("conv_id", F.lit(False).alias("present"), "audit")
    rows = turn_rows(turns, None, F.coalesce("text", F.lit("")).alias("text")).unionByName(marks, allowMissingColumns=True)
    schema = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string()), ("edit", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for key, own in by_first(batches):
            yield from _repaired(key, own)

    ordered = in_order(rows).select("conv_id", "present", "role", "text", "audit")
    return ordered.mapInArrow(lambda b: in_batches(run(b), schema), "conv_id long, place long, role string, text string, edit string")
