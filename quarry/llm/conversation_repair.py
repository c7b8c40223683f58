"""Repairs broken conversations at the least cost, and says how.

A sound conversation is empty, or has an optional system turn and then one or
more exchanges of a user turn and an assistant turn.  Turns can be kept, given
another role, deleted or inserted, each at a price.

The cheapest repair is a lightest derivation.  An item says that the turns from
some place to the end can be repaired into a given part of the grammar; its
weight is the cost and the audit, the edits' initials in order.  A deduction
puts one edit before an item and so derives a longer one.  It never makes the
weight smaller and keeps the order of weights, so items leave the agenda with
their final weight, lightest first, until the whole conversation does.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.tables import stored

#: What each edit costs.  A truncated turn that stays costs ``MEND`` more.
REROLE, DELETE, INSERT, MEND = 3, 4, 3, 3
ROLES = {"u": "user", "a": "assistant"}
#: Grammar: a part, the role initial it begins with, and the part that follows.  ``whole`` and ``more`` may also be empty.
RULES = [("whole", "s", "exchanges"), ("whole", "u", "reply"), ("exchanges", "u", "reply"), ("reply", "a", "more"), ("more", "u", "reply")]
EMPTY_PARTS = ["whole", "more"]


class Audit:
    """Edits from an item's place to the end, as a list that shares its tail.

    ``runs[k]`` has a number that stands for the first 2**k initials, and the
    list after them.  Two audits are compared by skipping equal runs, so the
    time grows with the logarithm of their lengths.
    """

    __slots__ = ("edit", "rest", "length", "runs")

    def __init__(self, edit: tuple | None = None, rest: Audit | None = None, names: dict | None = None):
        self.edit, self.rest, self.length, self.runs = edit, rest, 0, []
        if rest is not None:
            self.length = rest.length + 1
            self.runs.append((ord(edit[0]), rest))
            while len(self.runs) <= len(self.runs[-1][1].runs):
                first, middle = self.runs[-1]
                second, after = middle.runs[len(self.runs) - 1]
                self.runs.append((names.setdefault((len(self.runs), first, second), len(names)), after))

    def __lt__(self, other: Audit) -> bool:
        a, b = self, other
        for k in reversed(range(min(len(a.runs), len(b.runs)))):
            if k < len(a.runs) and k < len(b.runs) and a.runs[k][0] == b.runs[k][0]:
                a, b = a.runs[k][1], b.runs[k][1]
        return b.length > 0 and (a.length == 0 or a.edit[0] < b.edit[0])

    def edits(self) -> Iterator[tuple]:
        while self.rest is not None:
            yield self.edit
            self = self.rest


def lightest_repair(roles: list[str], faults: list[str | None]) -> tuple[int, list[tuple[str, int | None, str | None]]]:
    """Cost and edits of the cheapest repair of turns with these role initials and faults; of equal costs, the least audit.

    An edit is (initial, number of its turn or None, new role or None).
    """
    names: dict = {}
    done: set[tuple[int, str]] = set()
    # The number of turns covered makes every deduction strictly heavier; it is the same for all derivations of an item.
    agenda = [(0, 0, Audit(), part) for part in EMPTY_PARTS]
    while agenda:
        cost, covered, audit, part = heapq.heappop(agenda)
        if (covered, part) in done:
            continue
        done.add((covered, part))
        at = len(roles) - covered - 1
        if at < 0 and part == "whole":
            return cost, list(audit.edits())
        found = [(DELETE, 1, ("D", at, None), part)] if at >= 0 else []
        for longer, initial, follows in RULES:
            if follows != part:
                continue
            if initial in ROLES:
                found.append((INSERT, 0, ("I", None, ROLES[initial]), longer))
            if at >= 0 and faults[at] not in ("blank", "duplicate"):
                mend = MEND if faults[at] == "truncated" else 0
                if roles[at] == initial:
                    found.append((mend, 1, ("K", at, None), longer))
                elif initial in ROLES:
                    found.append((mend + REROLE, 1, ("R", at, ROLES[initial]), longer))
        for price, turns, edit, longer in found:
            if (covered + turns, longer) not in done:
                heapq.heappush(agenda, (cost + price, covered + turns, Audit(edit, audit, names), longer))
    raise AssertionError("every conversation can be deleted")


@dataclass(frozen=True)
class Repairs:
    """``report``: a row per conversation; ``turns``: the repaired conversations."""

    report: DataFrame
    turns: DataFrame


def marked_turns(turns: DataFrame) -> DataFrame:
    """Turns numbered in order, with their first fault and whether the role may not follow the one before."""
    rows = turns.where("conv_id IS NOT NULL").select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = rows.withColumn("place", F.row_number().over(order) - 1).withColumn("initial", F.substring("role", 1, 1))
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("place")) > 1
    before = F.lag("initial").over(Window.partitionBy("conv_id").orderBy("place"))
    return rows.select(
        "*", F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank").when(seen, "duplicate")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated").alias("fault"),
        (~F.concat(before, "initial").isin("su", "ua", "au")).alias("illegal"))


def repair_conversations(turns: DataFrame, ids: DataFrame | None = None) -> Repairs:
    """Finds the faults of conversations (conv_id, turn, role, text) and repairs them.

    A turn is blank without any character but white space, else a duplicate
    if the conversation had its role and text before, else truncated unless it
    ends with ``.``, ``!`` or ``?``.  Blank and duplicate turns are deleted.

    The report has conv_id, gaps (turn numbers missing between the first and
    the last), the counts blank, duplicate, truncated and illegal (neighbours
    whose roles do not follow each other), cost, and audit: K (keep), R (new
    role), D (delete) and I (insert) in order.  The repaired turns have
    conv_id, position, role, text and edit; inserted ones are empty.

    Turns are ordered by number, those without one first, and then by role and
    text.  A null role or text is an empty one, and an empty role is never
    kept.  Turns without conv_id are ignored, and so are other columns.  ``ids`` names
    conversations to report even if no turn of theirs is left; they are sound.
    """
    marked = stored(marked_turns(turns), "marked-turns")
    counts = [F.count_if(F.col("fault") == kind).alias(kind) for kind in ("blank", "duplicate", "truncated")]
    # The audit that a conversation gets has one letter per turn, so its row has room for this list as well.
    found = marked.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"), *counts,
        F.count_if("illegal").alias("illegal"), F.array_sort(F.collect_list(F.struct("place", "initial", "fault"))).alias("turns"))
    edit = pa.struct([("edit", pa.string()), ("place", pa.int32()), ("new_role", pa.string())])

    def derive(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            costs, edits = [], []
            for own in batch.column(batch.num_columns - 1).to_pylist():
                cost, made = lightest_repair([t["initial"] for t in own], [t["fault"] for t in own])
                costs.append(cost)
                edits.append([dict(zip(("edit", "place", "new_role"), e)) for e in made])
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(costs, pa.int64()), pa.array(edits, pa.list_(edit))],
                                             names=[*batch.schema.names[:-1], "cost", "edits"])

    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in found.schema.fields[:-1])
    plans = stored(found.mapInArrow(derive, f"{columns}, cost long, edits array<struct<edit:string,place:int,new_role:string>>"), "repairs")
    report = plans.withColumn("audit", F.array_join("edits.edit", "")).drop("edits")
    if ids is not None:
        report = ids.select("conv_id").where("conv_id IS NOT NULL").distinct().join(report, "conv_id", "left").fillna(0).fillna("", "audit")
    steps = plans.select("conv_id", F.posexplode("edits").alias("position", "step")).select("conv_id", "position", "step.*").where("edit <> 'D'")
    repaired = steps.join(marked.select("conv_id", "place", "role", "text"), ["conv_id", "place"], "left").select(
        "conv_id", "position", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"), "edit")
    return Repairs(report, repaired)
