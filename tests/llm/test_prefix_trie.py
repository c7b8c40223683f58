"""The prefix trie against one built turn by turn.

All turns are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random

import pytest

from quarry.llm import prefix_trie as module
from quarry.llm.prefix_trie import prefix_trie

TURNS = "conv_id long, turn long, role string, text string"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """The expected rows, from the (role, text) turns of each conversation."""
    nodes: dict[tuple, list[int]] = {}
    for c, turns in conversations.items():
        for depth in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:depth]), []).append(c)
    children, leaves, saved = (dict.fromkeys(nodes, 0) for _ in range(3))
    for key in sorted(nodes, key=len, reverse=True):
        leaves[key] += children[key] == 0
        saved[key] += (len(nodes[key]) - 1) * len(key[-1][1]) if key else 0
        if key:
            children[key[:-1]] += 1
            leaves[key[:-1]] += leaves[key]
            saved[key[:-1]] += saved[key]
    ends = {key: ",".join(str(c) for c in sorted(m) if len(conversations[c]) == len(key)) for key, m in nodes.items()}
    return sorted((min(m), len(key), min(nodes[key[:-1]]) if key else None, len(m), children[key], leaves[key], saved[key],
                   hashlib.sha256(ends[key].encode()).hexdigest()) for key, m in nodes.items())


def found(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=lambda r: r[:2])


@pytest.mark.parametrize("band, block", [(2, 3), (3, 4096), (16, 7)])
def test_random_conversations(spark, monkeypatch, band, block):
    monkeypatch.setattr(module, "BLOCK_TURNS", block)
    rng = random.Random(band)
    talks = {c: [("user", rng.choice(["a", "a", "a", "a", "a", "a", "bc"])) for _ in range(rng.choice([0, 1, 5, 20]))]
             for c in range(-5, 30)}
    turns = spark.createDataFrame([(c, n, *turn) for c, own in talks.items() for n, turn in enumerate(own)], TURNS)
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    assert found(prefix_trie(turns, ids, band)) == plain_trie(talks)


def test_missing_values_ties_and_clashing_columns(spark):
    turns = spark.createDataFrame([
        (1, 2, "user", "b"), (1, None, None, None), (1, 2, "user", "a"), (1, 2, "user", "a"),
        (2, 0, "", ""), (2, 1, "user", "a"), (3, 0, "use", "ra"), (None, 0, "user", "a"), (4, 0, "user", "é" * 100_000),
        (5, 9, "user", "é" * 100_000)], TURNS).selectExpr("*", "1 AS node", "2 AS depth", "3 AS parent")
    talks = {1: [("", ""), ("user", "a"), ("user", "a"), ("user", "b")], 2: [("", ""), ("user", "a")], 3: [("use", "ra")],
             4: [("user", "é" * 100_000)], 5: [("user", "é" * 100_000)]}
    assert found(prefix_trie(turns)) == plain_trie(talks)


def test_empty_table(spark):
    assert prefix_trie(spark.createDataFrame([], TURNS)).count() == 0
