"""Packing: exact round trip of token ids, gapless sequences, tight fit."""

from __future__ import annotations

import os
import random
import tracemalloc
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from quarry.llm import packing
from tests.llm.helpers import DOCUMENTS, documents

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXTS = {1: "Hello  World,\nthis isn't\ta test. " * 90, 2: "", 3: None, 4: "Σας ΟΔΟΣ é <|endoftext|>x y 'S",
         5: "short", 6: "short", 7: "x" * 3000, 8: "\n \n"}


def test_pieces_hold_the_tokenizer_ids_in_order(spark):
    rows = packing.pack(documents(spark, TEXTS), PATH, size=64, keep_ids=True).collect()
    tokenizer = Tokenizer.from_file(PATH)
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
    for i, text in TEXTS.items():
        own = sorted(by_doc[i], key=lambda r: r.start)
        ids = [t for r in own for t in r.ids]
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert [r.start for r in own] == list(np.cumsum([0] + [r.length for r in own[:-1]]))
        assert {r.doc_tokens for r in own} == {len(ids)}
    for own in by_sequence.values():
        at = 0
        for r in sorted(own, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 64


def test_odd_texts_get_the_ids_of_the_tokenizer():
    # Made up for the test: signs, letters and marks that a tokenizer may join or change.
    parts = [*" \n\t\v\x1c\x85\xa0\u3000'|<>,.!-=1٣²aBhHéÉß×÷ªµİıſKΣσςжИ漢각ᄀ가…’\u0301\u0331\u0338\u0307\0😀", "'s", "'Re", "ll",
             "the", "The", "Être", "<|endoftext|>", "<|ENDOFTEXT|>", "<|startoftext|>", "|>", "<|"]
    draw = random.Random(7)
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 12))) for _ in range(20_000)]
    tokenizer, encoder = Tokenizer.from_file(PATH), packing.WordEncoder(PATH, remembered=5_000)
    for at in range(0, len(texts), 1_000):
        some = texts[at:at + 1_000]
        found = encoder.encode([t.encode() for t in some])
        for text, ids, expected in zip(some, found, tokenizer.encode_batch(some, add_special_tokens=False), strict=True):
            assert ids.tolist() == expected.ids, text


def test_a_word_is_encoded_once_whatever_signs_stand_around_it():
    encoder = packing.WordEncoder(PATH)
    encoder.encode(["tree été".encode(), "(tree) [été]; tree&&& été%%% 7tree\tété,\n".encode()])
    assert {w.decode() for w in encoder.known if any(c.isalpha() for c in w.decode())} == {"tree", "été"}


@pytest.mark.parametrize("seed", range(5))
def test_each_piece_goes_to_the_tightest_open_sequence(seed):
    draw = random.Random(seed)
    size = draw.choice([1, 7, 64, 100])
    lengths = np.array([draw.randint(1, size) for _ in range(300)])
    sequence, offset = packing.best_fit_decreasing(lengths, size)
    room: list[int] = []
    for piece in np.argsort(-lengths, kind="stable"):
        n = lengths[piece]
        fits = [r for r in room if r >= n]
        if sequence[piece] == len(room):
            assert not fits
            room.append(size)
        else:
            assert room[sequence[piece]] == min(fits)
        assert offset[piece] == size - room[sequence[piece]]
        room[sequence[piece]] -= n


def test_empty_table_and_clashing_columns(spark):
    assert packing.pack(spark.createDataFrame([], DOCUMENTS), PATH).count() == 0
    odd = spark.createDataFrame([(None, "a b", 1), (2, "a b", 1), (2, "a b", 1)], "doc_id long, text string, length int")
    assert sorted((r.doc_id or 0, r.length) for r in packing.pack(odd, PATH).collect()) == [(0, 3), (2, 3), (2, 3)]


def test_encoding_many_texts_takes_little_more_memory_than_they_do(spark):
    class Rows:
        """Hands back the function that each task runs, so that it can be run here."""
        select = lambda self, *columns: self
        mapInArrow = lambda self, run, schema: run

    run = packing.pieces(Rows(), PATH, keep_ids=True)
    batch = pa.record_batch({"doc_id": range(3000), "text": ["a few plain words " * 150] * 3000})
    packing.worker_encoder(PATH, packing.REMEMBERED_WORDS)
    tracemalloc.start()
    lengths = sum(sum(part["length"].to_pylist()) for part in run([batch]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert lengths == 3000 * 601
    assert peak < 3 * batch.nbytes
