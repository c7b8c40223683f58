"""Nearest neighbours against brute force, with ties, odd vectors and several blocks."""

from __future__ import annotations

import math

import numpy as np
import pytest

from quarry.llm import vectors
from tests.conftest import data_dir


def brute(rows: dict[int, list], k: int) -> dict[int, list[int]]:
    good = {i: np.array(v, float) for i, v in rows.items()
            if v and None not in v and all(map(math.isfinite, v)) and any(v)}
    out = {}
    for q in (i for i in good if i % 20 == 0):
        scores = [(-float(sum(a * b for a, b in zip(good[q], v))), i) for i, v in good.items() if i != q and len(v) == len(good[q])]
        out[q] = [i for _, i in sorted(scores)[:k]]
    return out


def test_recall_against_brute_force(spark):
    tables = data_dir("sf0.01")
    rows = {r.vec_id: r.embedding for r in spark.read.parquet(f"{tables}/embeddings.parquet").collect()}
    expected, found = brute(rows, 20), {}
    for r in sorted(vectors.neighbour_report(spark, tables).collect(), key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append(r.vec_id)
        assert r.score == pytest.approx(float(np.dot(np.array(rows[r.query_id], float), np.array(rows[r.vec_id], float))))
    assert found.keys() == expected.keys()
    assert np.mean([len(set(found[q]) & set(expected[q])) / len(expected[q]) for q in expected]) >= 0.99


def test_ties_odd_vectors_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(vectors, "QUERY_BLOCK", 3)
    monkeypatch.setattr(vectors, "CODE_BLOCK", 40)
    draw = np.random.default_rng(2)
    rows = {i: draw.normal(size=9).round(2).tolist() for i in range(1, 150)}
    rows |= {i: [3.0] * 9 for i in range(150, 220)} | {220: None, 240: [0.0] * 9, 260: [1.0, None], 280: [math.inf] * 9,
             300: [math.nan] * 9, 320: [1.0, 2.0], 321: [2.0, 1.0], 340: [5.0], 360: [], -20: [1e200] * 3, 361: [1e-200] * 3}
    table = spark.createDataFrame([(i, v, "x") for i, v in rows.items()] + [(None, [1.0] * 9, "x"), (20, rows[20], "x")],
                                  "vec_id long, embedding array<double>, score string")
    index = vectors.build_index(table)
    found: dict[int, list[int]] = {}
    for r in sorted(vectors.search(index, index.where("vec_id % 20 = 0"), 5).collect(), key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append(r.vec_id)
    expected = {q: v for q, v in brute(rows, 5).items() if v}
    assert found == expected


def test_error_bound_holds():
    draw = np.random.default_rng(3)
    v, q = draw.normal(size=(3_000, 64)), draw.normal(size=(50, 64))
    q /= vectors.lengths(q)[:, None]
    guess, error = vectors.estimate(*vectors.encode(v), q)
    assert np.mean(np.abs(guess - q @ v.T) <= error) > 0.98


def test_few_pairs_are_scored_exactly(monkeypatch):
    v, scored, exact = np.random.default_rng(4).normal(size=(4_000, 64)), [], vectors.inner_products
    monkeypatch.setattr(vectors, "inner_products", lambda *a: scored.append(len(x := exact(*a))) or x)
    ids = np.arange(len(v))
    assert len(vectors.nearest(ids[:200], v[:200], ids, v, vectors.encode(v), 20)[0]) == 200 * 20
    assert sum(scored) < 200 * 20 * 4


@pytest.mark.parametrize("scale", [1, 1e-170, 1e160])
def test_rounding_drops_no_candidate(scale):
    draw = np.random.default_rng(6)
    v = np.repeat(draw.normal(size=(40, 8)), 5, axis=0) * scale
    candidates = draw.random((30, len(v))) < 0.7
    largest = vectors.lengths(v[:30]) * vectors.lengths(v).max()
    left = vectors.possible_best(candidates, v[:30], v, largest, 6)
    for q, (some, kept) in enumerate(zip(candidates, left)):
        scores = np.array([vectors.inner_products(v[q:q + 1], x[None])[0] for x in v])
        assert not (kept & ~some).any()
        assert kept[some & (scores >= np.sort(scores[some])[-6])].all()


def test_empty_table(spark):
    index = vectors.build_index(spark.createDataFrame([], "vec_id long, embedding array<float>"))
    assert vectors.search(index, index).count() == 0
