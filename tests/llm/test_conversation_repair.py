"""Conversation repair against all repairs of short conversations and a plain recurrence for longer ones.

All turns are made up for the tests.
"""

from __future__ import annotations

import random
import re
from itertools import product

from quarry.llm.conversation_repair import lightest_repair, repair_conversations

TURNS = "conv_id long, turn long, role string, text string"


def all_repairs(roles: list[str], faults: list[str | None], inserts: int = 2) -> tuple[int, str]:
    """The least (cost, audit) over every choice of edits with up to ``inserts`` new turns at each place."""
    found = []
    new = [("I" * n, 3 * n, r) for n in range(inserts + 1) for r in map("".join, product("ua", repeat=n))]
    choices = [new]
    for role, fault in zip(roles, faults):
        mend = 3 if fault == "truncated" else 0
        own = [("D", 4, "")]
        if fault not in ("blank", "duplicate"):
            own += [("K", mend, role)] * (role != "") + [("R", mend + 3, r) for r in "ua"]
        choices += [own, new]
    for steps in product(*choices):
        if re.fullmatch("(s?(ua)+)?", "".join(s[2] for s in steps)):
            found.append((sum(s[1] for s in steps), "".join(s[0] for s in steps)))
    return min(found)


def audit_of(edits: list[tuple]) -> str:
    return "".join(e[0] for e in edits)


def test_lightest_repair_is_the_least_of_all():
    rng = random.Random(5)
    for n in (0, 1, 2, 3):
        for _ in range(25):
            roles = rng.choices(["s", "u", "a", "x", ""], k=n)
            faults = rng.choices([None, None, None, "blank", "duplicate", "truncated"], k=n)
            cost, edits = lightest_repair(roles, faults)
            assert (cost, audit_of(edits)) == all_repairs(roles, faults), (roles, faults)


def test_a_very_long_conversation():
    cost, edits = lightest_repair(["u"] * 5_000, [None] * 5_000)
    assert cost == 7_500 and audit_of(edits) == "KR" * 2_500


def test_faults_and_repaired_turns(spark):
    turns = spark.createDataFrame([
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello.\n"),
        (2, 0, "user", "One."), (2, 0, "user", "One."), (2, 3, "assistant", "  \t"), (2, 4, "assistant", "Two"),
        (3, None, None, None), (None, 1, "user", "Nobody's.")], TURNS)
    ids = spark.createDataFrame([(1,), (4,), (4,), (None,)], "conv_id long")
    found = repair_conversations(turns.selectExpr("*", "1 AS place", "'x' AS fault"), turns.select("conv_id").union(ids))
    assert sorted(map(tuple, found.report.collect())) == [
        (1, 0, 0, 0, 0, 0, 0, "KKK"), (2, 2, 1, 1, 1, 2, 11, "KDDK"), (3, 0, 1, 0, 0, 0, 4, "D"), (4, 0, 0, 0, 0, 0, 0, "")]
    kept = [(r.conv_id, r.role, r.text, r.edit) for r in found.turns.orderBy("conv_id", "position").collect()]
    assert kept == [(1, "system", "Be brief.", "K"), (1, "user", "Hi!", "K"), (1, "assistant", "Hello.\n", "K"),
                    (2, "user", "One.", "K"), (2, "assistant", "Two", "K")]


def test_inserted_and_changed_turns(spark):
    turns = spark.createDataFrame([(1, 0, "system", "Go."), (1, 1, "user", "Hi."), (2, 0, "tool", "A."), (2, 1, "assistant", "B.")], TURNS)
    found = repair_conversations(turns)
    assert {r.conv_id: r.audit for r in found.report.collect()} == {1: "KKI", 2: "RK"}
    assert [(r.role, r.text) for r in found.turns.orderBy("conv_id", "position").collect()] == [
        ("system", "Go."), ("user", "Hi."), ("assistant", ""), ("user", "A."), ("assistant", "B.")]


def test_empty_table(spark):
    found = repair_conversations(spark.createDataFrame([(1, 0, "user", "Hi.")], TURNS).where("false"))
    assert found.report.count() == 0 and found.turns.count() == 0
