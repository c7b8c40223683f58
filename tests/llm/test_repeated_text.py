"""Repeated passages against comparing every string of the length."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from quarry.llm import repeated_text as rt
from tests.conftest import data_dir
from tests.llm.helpers import DOCUMENTS, documents


def plain(texts: dict[int, str | None], length: int = 200) -> dict[int, tuple[int, int, int, str]]:
    own = {i: (t or "").encode() for i, t in texts.items()}
    count = Counter(t[p:p + length] for t in own.values() for p in range(len(t) - length + 1))
    out = {}
    for i, t in own.items():
        gone = np.zeros(len(t) + 2, int)
        for p in range(len(t) - length + 1):
            if count[t[p:p + length]] > 1:
                gone[p + 1] += 1
                gone[p + length + 1] -= 1
        gone = np.cumsum(gone) > 0
        out[i] = (len(t), int(gone.sum()), int((gone[1:] & ~gone[:-1]).sum()),
                  hashlib.sha256(bytes(b for b, g in zip(t, gone[1:]) if not g)).hexdigest())
    return out


def found(docs) -> dict[int, tuple[int, int, int, str]]:
    rows = rt.cut_repeats(docs).collect()
    return {r.doc_id: (r.n_bytes, sum(s.end - s.start for s in r.spans), len(r.spans), hashlib.sha256(r.kept).hexdigest())
            for r in rows}


def test_report_matches_all_strings(spark):
    path = data_dir("sf0.001")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{path}/documents.parquet").collect()}
    rows = rt.repeat_report(spark, path).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in rows} == plain(texts)
    assert len(rows) == len(texts) and any(r.n_removed for r in rows)


@pytest.mark.parametrize("seed", range(4))
def test_made_up_copies_match_all_strings(spark, monkeypatch, seed):
    draw = random.Random(seed)
    word = lambda n: "".join(draw.choice("abé \0") for _ in range(n))
    parts = [word(draw.choice([150, 180, 190, 199, 200, 201, 230, 500])) for _ in range(12)] + ["x" * 230, "ab" * 160]
    texts: dict[int, str | None] = {i: "".join(draw.choice([word(draw.randint(0, 60)), draw.choice(parts)]) for _ in range(6))
                                    for i in range(60)} | {90: None, 91: "", 92: "y" * 199, 93: "z" * 200, 94: "w" * 201}
    assert found(documents(spark, texts)) == plain(texts)


@pytest.mark.parametrize("crowd", [3, 20])
def test_common_lines_are_split_between_tasks(spark, monkeypatch, crowd):
    draw = random.Random(crowd)
    word = lambda n: "".join(draw.choice("abcdefgh ") for _ in range(n))
    lines = [word(n) for n in (70, 199, 260, 450)]
    texts = {i: word(draw.randint(150, 250)) + draw.choice(lines) + draw.choice("xy") + word(200) for i in range(160)}
    texts |= {1000 + i: texts[i][40:] for i in range(5)}

    def compare_few(batches, compare=rt.compare):
        seen = Counter()
        for batch in (batches := list(batches)):
            seen.update(batch["anchor"].to_pylist())
        assert max(seen.values(), default=0) <= crowd
        return compare(batches)

    monkeypatch.setattr(rt, "compare", compare_few)
    monkeypatch.setattr(rt, "CROWD", crowd)
    assert found(documents(spark, texts)) == plain(texts)


def test_blocks_keep_anchors_together():
    draw = np.random.default_rng(1)
    columns = draw.integers(1, 3, (50, rt.STARTS - 1 + rt.LENGTH), np.uint8)
    columns[10:20] = columns[9]
    columns[15, 250] += 5
    start, stop = draw.integers(0, 60, 50), draw.integers(60, rt.STARTS, 50)
    strings = [{p: columns[i, p:p + rt.LENGTH].tobytes() for p in range(start[i], stop[i] + 1)} for i in range(50)]
    count = Counter(x for s in strings for x in s.items())
    result = rt.repeated_strings(columns, start, stop, np.ones(50, int))
    assert [[p for p in range(rt.STARTS) if r[p]] for r in result] == [[p for p, x in s.items() if count[p, x] > 1] for s in strings]


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    text = "".join(map(str, range(200)))
    docs = spark.createDataFrame([(1, text, 1), (1, text, 1), (None, text, 1), (2, text[::-1], 1)], "doc_id long, text string, marks int")
    rows = sorted((r.doc_id or 0, len(r.kept)) for r in rt.cut_repeats(docs).collect())
    assert rows == [(0, 0), (1, 0), (1, 0), (2, len(text))]
    assert rt.cut_repeats(spark.createDataFrame([], DOCUMENTS)).count() == 0


def test_rows_that_share_an_id_keep_their_own_text(spark):
    draw = random.Random(2)
    word = lambda n: "".join(draw.choice("abcdefgh") for _ in range(n))
    shared, alone, nameless = word(400), word(400), word(400)
    docs = spark.createDataFrame([(1, shared), (1, alone), (2, shared), (None, nameless), (None, shared)], "doc_id long, text string")
    rows = sorted((r.doc_id or 0, r.kept.decode()) for r in rt.cut_repeats(docs).collect())
    assert rows == sorted([(0, ""), (0, nameless), (1, ""), (1, alone), (2, "")])


def test_a_long_uniform_text(spark, monkeypatch):
    monkeypatch.setattr(rt, "BATCH_ROWS", 999)
    texts = {1: "-" * 300_000, 2: "one of a kind " * 3}
    assert {i: n for i, (_, n, _, _) in found(documents(spark, texts)).items()} == {1: 300_000, 2: 0}


@pytest.mark.parametrize("block", [1, 7, 50])
def test_blocks_do_not_change_the_result(monkeypatch, block):
    draw = random.Random(block)
    texts = ["".join(draw.choice("ab") for _ in range(rt.LENGTH)).encode() for _ in range(8)]
    rows = sorted(((a, 1, s[1:] + bytes([a]) + draw.choice([b"", b"x"]), 1) for a in range(20) for s in draw.choices(texts, k=draw.randint(1, 12))),
                  key=lambda r: r[0])
    schema = pa.schema([("anchor", pa.int64()), ("lead", pa.int64()), ("string", pa.binary()), ("copies", pa.int64())])
    table = pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema=schema)
    whole = pa.Table.from_batches(rt.compare(table.to_batches())).to_pylist()
    monkeypatch.setattr(rt, "BLOCK_STRINGS", block)
    assert pa.Table.from_batches(rt.compare(table.to_batches(max_chunksize=9))).to_pylist() == whole != []
