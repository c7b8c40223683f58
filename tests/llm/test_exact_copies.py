"""Exact copies against grouping by text, for any split into stored and new documents."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import exact_copies
from quarry.llm.exact_copies import PerfectHash, find_copies

from tests.llm.helpers import documents


def grouped(texts: dict[int, str | None]) -> list[tuple]:
    groups: dict[str, list[int]] = {}
    for i, t in texts.items():
        groups.setdefault(t or "", []).append(i)
    return sorted((i, max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g)


def test_perfect_hash_numbers_digests_without_gaps():
    for run, n in enumerate([0, 1, 5000, *[2] * 1000, *[3] * 1000]):
        words = np.frombuffer(b"".join(hashlib.sha256(b"%d %d" % (run, i)).digest() for i in range(n)), "<u8").reshape(-1, 4)
        built = PerfectHash.over(words)
        again = PerfectHash(built.sizes, np.packbits(built.marks).tobytes())
        assert sorted(again.numbers(words)) == list(range(n))
        assert (again.numbers(words + np.uint64(1)) < max(n, 1)).all()


@pytest.mark.parametrize("old", ["doc_id < 50", "doc_id >= 50", "doc_id % 2 = 0", "true", "false", "CAST(null AS boolean)"])
def test_groups_of_equal_texts(spark, monkeypatch, old):
    monkeypatch.setattr(exact_copies, "SHARD_DIGESTS", 20)
    texts = {i: [None, "", " ", "same", "Same", f"own {i}", "é" * 10_000][i * i % 7] for i in range(100)}
    assert sorted(map(tuple, find_copies(documents(spark, texts), F.expr(old)).collect())) == grouped(texts)


def test_repeated_rows_missing_ids_and_clashing_columns(spark):
    rows = [(1, "a", 5), (1, "a", 5), (None, "a", 5), (None, "b", 5), (None, "b", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest long").withColumns({"id": F.lit(1), "row": F.lit(2)})
    found = sorted(map(tuple, find_copies(docs, F.col("doc_id") > 0).select("doc_id", "keep_id", "group_size", "kept").collect()), key=str)
    assert found == [(1, 1, 3, False), (1, 1, 3, True), (None, 1, 3, False), (None, None, 2, False), (None, None, 2, True)]


def test_empty_table(spark):
    assert find_copies(documents(spark, {1: "a"}).where("false"), F.lit(True)).count() == 0
