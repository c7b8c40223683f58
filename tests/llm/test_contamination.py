"""Text index against plain counting, and contamination against a brute-force search."""

from __future__ import annotations

import hashlib
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from quarry.llm import contamination as c
from tests.conftest import data_dir
from tests.llm.helpers import DOCUMENTS, documents


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_hits(text: str | None, items: dict, window: int = 13) -> tuple[int, int, list[str]]:
    own, hit, names = words(text), set(), set()
    places: dict[tuple, list[int]] = {}
    for n in {min(window, len(words(t))) for t in items.values()} - {0}:
        for i in range(len(own) - n + 1):
            places.setdefault(tuple(own[i:i + n]), []).append(i)
    for name, item in items.items():
        w = words(item)
        n = min(window, len(w))
        for j in range(len(w) - n + 1 if w else 0):
            for i in places.get(tuple(w[j:j + n]), ()):
                hit.update(range(i, i + n))
                names.add(str(name))
    return len(own), len(hit), sorted(names)


@pytest.mark.parametrize("seed", range(8))
def test_index_finds_every_occurrence(seed):
    draw = np.random.default_rng(seed)
    text = np.append(draw.integers(1, 2 + seed, 300), 0)
    start, length = draw.integers(0, 290, 50), draw.integers(1, 9, 50)
    index = c.TextIndex(text, 10)
    which, low, high = index.search(text, start, length)
    found = {int(w): sorted(index.locate(np.arange(a, b))) for w, a, b in zip(which, low, high)}
    for i, (s, n) in enumerate(zip(start, length)):
        assert found[i] == [p for p in range(300) if list(text[p:p + n]) == list(text[s:s + n])]


@pytest.mark.parametrize(("seed", "block_bytes"), [(0, 10**6), (1, 10**6), (2, 150), (3, 150)])
def test_random_texts_match_a_plain_search(spark, seed, block_bytes):
    draw = random.Random(seed)
    phrase = lambda n: " ".join(draw.choice("aábC") for _ in range(n))
    items = {i: phrase(draw.choice([1, 3, 5, 9])) for i in range(12)} | {50: None, 51: "", 52: "?"}
    items = {i: t for i, t in items.items() if not t or len(t) > 3 or seed % 2}
    texts = {i: phrase(draw.randint(0, 40)) for i in range(40)} | {90: None, 91: "", 92: "zz " * 50, 93: "z".join("ab" * 20)}
    bench = spark.createDataFrame(list(items.items()), "item_id long, text string")
    found = c.find_contamination(documents(spark, texts), bench, window=4, block_bytes=block_bytes)
    rows = found.withColumn("n_hit", c.hit_words()).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.n_words, r.n_hit, r.items) == plain_hits(texts[r.doc_id], items, 4)


def test_report_matches_a_plain_search(spark):
    tables = data_dir("sf0.001")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    items = {r.item_id: r.text for r in spark.read.parquet(f"{tables}/benchmark.parquet").collect()}
    rows = c.contamination_report(spark, tables).collect()
    assert len(rows) == len(texts) and any(r.contaminated for r in rows)
    for r in rows:
        n, hit, names = plain_hits(texts[r.doc_id], items)
        assert (r.n_words, r.n_hit, r.n_items, r.contaminated) == (n, hit, len(names), hit > 0 and 20 * hit >= n)
        assert r.items_sha256 == hashlib.sha256(",".join(names).encode()).hexdigest()


def test_empty_tables(spark):
    none, bench = spark.createDataFrame([], DOCUMENTS), spark.createDataFrame([], "item_id long, text string")
    assert c.find_contamination(none, bench).count() == 0
    assert c.find_contamination(documents(spark, {1: "a b"}), bench).first().spans == []


def test_numbering_words_takes_little_more_than_the_texts():
    texts = pa.array(["known other " * 2_500, None, ""] * 200)
    tracemalloc.start()
    numbers, ends = c.numbered_words(texts, {b"known": 2})
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 3 * texts.nbytes
    assert numbers.tolist() == [2, 0] * 500_000 and ends.tolist() == [5_000 * (1 + i // 3) for i in range(600)]
