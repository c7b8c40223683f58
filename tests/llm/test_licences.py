"""Licence phrases against a plain search, and notices with small edits."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from quarry.llm import licences
from tests.llm.helpers import DOCUMENTS, documents

TEXTS = {1: "CC-BY, all rights reserved. ALL RIGHTS RESERVED", 2: None, 3: "", 4: "all rights", 5: "reserved all rights cc",
         6: "by cc by", 7: "Permission is hereby granted, free of charge, to any human obtaining a copy of this software"
         " and associated documentation files", 8: "licensed under the Apache License, Version 2.0", 9: "é" * 9}


def plain_places(text: str) -> tuple[int, list[tuple[int, str]]]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    return len(words), sorted((i, t.label) for t in licences.PHRASES for i in range(len(words))
                              if words[i:i + len(t.text.split())] == t.text.split())


def test_phrases_stand_where_a_plain_search_finds_them(spark, tables):
    texts = {r.doc_id + 100: r.text for r in spark.read.parquet(f"{tables}/documents.parquet").collect()} | TEXTS
    rows = licences.find_licences(documents(spark, texts)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.n_words, sorted((x.start, x.label) for x in r.found if x.phrase)) == plain_places(texts[r.doc_id] or "")


def test_edited_notices_are_found_and_their_key_phrase_is_required(spark):
    found = {r.doc_id: r.found for r in licences.find_licences(documents(spark, TEXTS)).collect()}
    assert [x.label for x in found[7]] == ["mit"] and 0.9 < found[7][0].score < 1
    assert [(x.label, x.score) for x in found[8]] == [("apache", 1.0)]
    changed = documents(spark, {1: TEXTS[7].replace("hereby", "now")})
    assert licences.find_licences(changed).first().found == []


def test_notices_with_replaced_words_are_found_as_by_trying_every_place(spark):
    """Made-up texts: notices with random edits among other licence words."""
    choose = random.Random(5)
    other = sorted({w for t in licences.NOTICES for w in t.text.split()}) + ["house", "river"]
    texts = {}
    for i in range(300):
        words = []
        for t in choose.sample(licences.NOTICES, choose.randint(0, 3)):
            words += choose.choices(other, k=choose.randint(0, 12)) + [
                choose.choice(other) if choose.random() < 0.12 else w for w in t.text.split()]
        texts[i] = " ".join(words + choose.choices(other, k=5))

    def every_place(text: str) -> list[tuple[str, int, int]]:
        words, out = text.split(), []
        for t in licences.NOTICES + licences.PHRASES:
            own, key = t.text.split(), t.key or t.text
            edits = int(licences.EDITED * len(own)) if t.key else 0
            before = len(t.text[:f" {t.text} ".index(f" {key} ")].split())
            for start in range(len(words) - len(own) + 1):
                there = words[start:start + len(own)]
                if sum(a != b for a, b in zip(own, there)) <= edits and " ".join(there[before:before + len(key.split())]) == key:
                    out.append((t.label, start, len(own)))
        return sorted(out)

    found = {r.doc_id: sorted((x.label, x.start, x.length) for x in r.found)
             for r in licences.find_licences(documents(spark, texts)).collect()}
    assert found == {i: every_place(t) for i, t in texts.items()}
    assert sum(map(len, found.values())) > 150


def test_rows_without_an_id_and_repeated_ones_keep_their_row(spark):
    rows = documents(spark, {1: TEXTS[8]}).withColumn("found", F.lit("mine"))
    rows = rows.union(rows).union(rows.withColumn("doc_id", F.lit(None).cast("long")))
    assert sorted((r.doc_id or 0, r.found[0].label) for r in licences.find_licences(rows).collect()) == [
        (0, "apache"), (1, "apache"), (1, "apache")]


def test_report_columns_and_empty_tables(spark, odd_tables):
    report = licences.licence_report(spark, odd_tables)
    rows = report.collect()
    assert report.columns == ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    assert all((r.n_base == 0) == (r.first_word is None) and 0 <= r.score <= 1 for r in rows)
    assert licences.find_licences(spark.createDataFrame([], DOCUMENTS)).count() == 0
