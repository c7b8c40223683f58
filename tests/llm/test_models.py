"""Held-out accuracy of the quality and language models, and their answers on odd rows."""

from __future__ import annotations

import zlib

import numpy as np
import pytest

from quarry.llm import language, samples
from tests.conftest import data_dir
from tests.llm.helpers import documents

ODD = {1: None, 2: "", 3: "12 34 !!", 4: "x" * 200_000}


def fold(i: int, n: int) -> int:
    return zlib.crc32(str(i).encode()) % n


def test_language_of_held_out_documents(spark):
    tables = data_dir("sf0.01")
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    rows = language.language_report(spark, tables).collect()
    assert len(rows) == len(truth) and all(r.held_out == (fold(r.doc_id, 4) == 2) for r in rows)
    assert np.mean([r.lang_pred == truth[r.doc_id] for r in rows if r.held_out]) >= 0.97
    accepted = [r for r in rows if r.accepted]
    assert len(accepted) > 0.8 * len(rows) and np.mean([r.lang_pred == truth[r.doc_id] for r in accepted]) >= 0.98


def test_texts_without_letters_are_undetermined(spark):
    docs = documents(spark, ODD | {5: "the thing and that", 6: "ß", 7: "€ 5"})
    labels = spark.createDataFrame([(5, "en"), (4, None)], "doc_id long, label string")
    model = language.learn_languages(docs, labels)
    found = {r.doc_id: (r.language, r.accepted) for r in language.identify_languages(docs, model).collect()}
    assert [i for i, (name, _) in sorted(found.items()) if name == "und"] == [1, 2, 3, 7]
    assert not any(accepted for name, accepted in found.values() if name == "und")
    none = language.learn_languages(docs, labels.where("false"))
    assert {r.language for r in language.identify_languages(docs, none).collect()} == {"und"}


def test_rare_languages_are_learned(spark):
    rows = [(i, "the cat and the dog", "en") for i in range(3000)] + [(i, "der Hund und die Katze", "de") for i in range(3000, 5000)]
    rows += [(i, "kissa ja koira sekä hyvää yötä", "fi") for i in range(5000, 5010)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label string")
    sample = samples.smallest_hashes_per_label(docs.select("doc_id", "label"), 100)
    assert {r.label: r["count"] for r in sample.groupBy("label").count().collect()} == {"en": 45, "de": 45, "fi": 10}
    model = language.learn_languages(docs, docs.select("doc_id", "label"), rows=100)
    found = language.identify_languages(docs.where("doc_id >= 4990"), model)
    assert {(r.doc_id >= 5000, r.language) for r in found.collect()} == {(False, "de"), (True, "fi")}
