"""Components of near copies against comparing all pairs."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest

from quarry.llm import near_duplicates as nd
from quarry.llm.components import connected_components
from tests.conftest import data_dir
from tests.llm.helpers import DOCUMENTS, documents


def components(nodes, links) -> dict[int, int]:
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {n: root(n) for n in nodes}


def plain(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    sets = {}
    for i, t in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[j:j + 5]) for j in range(max(1, len(w) - 4))} if w else set()
    lists = {}
    for i, s in sets.items():
        for x in s:
            lists.setdefault(x, []).append(i)
    pairs = {p for own in lists.values() for p in combinations(sorted(own), 2)}
    links = [(a, b) for a, b in pairs if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    return {i: (len(sets[i]), c) for i, c in components(texts, links).items()}


def found(docs) -> dict[int, tuple[int, int]]:
    return {r.doc_id: (r.n_shingles, r.component_id) for r in nd.link_near_duplicates(docs).collect()}


def test_documents_match_all_pairs(spark):
    path = f"{data_dir('sf0.01')}/documents.parquet"
    assert found(spark.read.parquet(path)) == plain({r.doc_id: r.text for r in spark.read.parquet(path).collect()})


@pytest.mark.parametrize(("seed", "small"), [(1, None), (2, 12), (3, 0)])
def test_edited_copies_match_all_pairs(spark, monkeypatch, seed, small):
    if small is not None:
        monkeypatch.setattr(nd, "choose_boundary", lambda sizes, counts: nd.Boundary(small))
    draw = random.Random(seed)
    word = lambda: draw.choice("abcdefghijklmnopqrstuvwxyz") + draw.choice("xyz")
    texts: dict[int, str | None] = {900: None, 901: "", 902: " \n", 903: "a", 904: "A", 905: "a b", 906: "é b c d e"}
    common = [word() for _ in range(12)]
    for group in range(12):
        base = [word() for _ in range(draw.choice([3, 5, 6, 8, 12, 25, 40, 90]))] + common * (group % 3 == 0)
        for i in range(8):
            copy = list(base)
            for _ in range(draw.randint(0, 2)):
                at = draw.randrange(len(copy))
                copy[at:at + draw.randint(0, 1)] = [word()]
            base = copy if draw.random() < 0.5 else base
            texts[group * 8 + i] = " ".join(copy)
    assert found(documents(spark, texts)) == plain(texts)


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    rows = [(3, "a b c d e f", 1), (3, "a b c d e f", 1), (None, "a b c d e f", 1), (4, "A b c d e f", 2), (5, None, 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, size long")
    assert sorted(map(str, map(tuple, nd.link_near_duplicates(docs).collect()))) == [
        "(3, 2, 3)", "(3, 2, 3)", "(4, 2, 3)", "(5, 0, 5)", "(None, 2, None)"]
    assert nd.link_near_duplicates(spark.createDataFrame([], DOCUMENTS)).count() == 0


def test_components_of_paths_and_stars(spark):
    draw = random.Random(4)
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [
        (draw.randint(200, 400), draw.randint(200, 400)) for _ in range(120)]
    real = [(a, b) for a, b in links if a != b]
    expected = components({n for pair in real for n in pair}, real)
    rows = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(rows) == len(expected) and {r.node: r.component for r in rows} == expected
