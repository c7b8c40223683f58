"""Finds licence statements in documents through their rarest words.

Every licence template is indexed by word and position.  A document is looked
up by its own licence words, from the one with the highest inverse document
frequency on: each occurrence proposes the place where a template would start,
two words have to agree on it, and the template's key phrase has to stand there
word for word.  Up to a fifth of a notice's words may be replaced by others.

No such place is missed.  Template words that a document lacks are edits for
certain, and so many of its other words are looked up that two of them have to
be in place if the rest of the permitted edits fell on the others.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.batches import alphanumeric_words, map_texts
from quarry.sources.tables import read_table


@dataclass(frozen=True)
class Template:
    """A notice and the part of it that may not differ; a plain phrase is its own key phrase."""

    label: str
    text: str
    key: str = ""


#: Short phrases that name a licence by themselves.
PHRASES = (
    Template("cc-by", "cc by"),
    Template("gpl", "general public license"),
    Template("reserved", "all rights reserved"),
)
#: Passages of common public licences, their headers for source files, and the usual one-line notices.
NOTICES = (
    Template("apache", "licensed under the apache license version 2 0", "apache license"),
    Template("apache", "you may not use this file except in compliance with the license you may obtain a copy of the license at"
             " http www apache org licenses license 2 0", "in compliance with the license"),
    Template("apache", "unless required by applicable law or agreed to in writing software distributed under the license is"
             " distributed on an as is basis without warranties or conditions of any kind either express or implied",
             "distributed under the license"),
    Template("boost", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software"
             " and accompanying documentation covered by this license", "accompanying documentation"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted"
             " provided that the following conditions are met", "source and binary forms"),
    Template("bsd", "redistributions in binary form must reproduce the above copyright notice this list of conditions and the"
             " following disclaimer in the documentation and or other materials provided with the distribution",
             "reproduce the above copyright notice"),
    Template("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    Template("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    Template("gpl", "this program is free software you can redistribute it and or modify it under the terms of the"
             " gnu general public license as published by the free software foundation", "gnu general public license"),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee"
             " is hereby granted", "with or without fee"),
    Template("lgpl", "licensed under the gnu lesser general public license", "lesser general public license"),
    Template("lgpl", "this library is free software you can redistribute it and or modify it under the terms of the"
             " gnu lesser general public license as published by the free software foundation", "lesser general public license"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and"
             " associated documentation files", "permission is hereby granted free of charge"),
    Template("mit", "to deal in the software without restriction including without limitation the rights to use copy modify merge"
             " publish distribute sublicense and or sell copies of the software", "without restriction"),
    Template("mit", "released under the mit license", "mit license"),
    Template("mpl", "this source code form is subject to the terms of the mozilla public license",
             "mozilla public license"),
    Template("unlicense", "this is free and unencumbered software released into the public domain", "public domain"),
    Template("zlib", "this software is provided as is without any express or implied warranty in no event will the authors be held"
             " liable for any damages arising from the use of this software", "express or implied warranty"),
)
#: Share of a notice's words that may be replaced by others.
EDITED = 0.2
#: Looked-up words that have to agree on a template's start.
AGREE = 2


class Index:
    """Template words as numbers, with each template's positions ordered from its rarest word on."""

    def __init__(self, templates: tuple[Template, ...], rarity: dict[str, float] | None = None):
        words = sorted({w for t in templates for w in t.text.split()})
        self.number = {w.encode(): i for i, w in enumerate(words)}
        rarity = rarity or {}
        self.texts, self.keys, self.rarest_first = [], [], []
        self.edits = np.array([int(EDITED * len(t.text.split())) if t.key else 0 for t in templates])
        #: How many places each word (a row) has in each template (a column), and in its key phrase.
        self.postings, self.key_postings = np.zeros((2, len(words), len(templates)), np.float32)
        for number, t in enumerate(templates):
            text, key = t.text.split(), (t.key or t.text).split()
            at = next(i for i in range(len(text)) if text[i:i + len(key)] == key)
            own = np.array([self.number[w.encode()] for w in text])
            self.texts.append(own)
            self.keys.append(range(at, at + len(key)))
            self.rarest_first.append(np.array(sorted(range(len(text)), key=lambda i: (-rarity.get(text[i], 0.0), i))))
            np.add.at(self.postings[:, number], own, 1)
            np.add.at(self.key_postings[:, number], own[at:at + len(key)], 1)

    def numbers(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All words of the texts in a row as numbers (-1: not in any template), and where each text ends."""
        words = [alphanumeric_words(t) for t in texts]
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
        total = int(ends[-1]) if len(ends) else 0
        return np.fromiter(map(self.number.get, chain.from_iterable(words), repeat(-1)), np.int32, total), ends

    def places(self, numbers: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """(text, template, starts, shares of words in place) for every text that has places of a template."""
        size, begins = len(self.number), np.append(0, ends[:-1])
        at = np.flatnonzero(numbers >= 0)
        key = np.searchsorted(ends, at, side="right") * size + numbers[at]
        order = np.argsort(key, kind="stable")
        key, at = key[order], at[order]
        lacks = np.ones((len(ends), size), np.float32)
        lacks.flat[key] = 0
        missing = lacks @ self.postings
        for doc, t in np.argwhere((missing <= self.edits) & (lacks @ self.key_postings == 0)):
            text = self.texts[t]
            present = self.rarest_first[t][lacks[doc, text[self.rarest_first[t]]] == 0]
            looked_up = present[:self.edits[t] - int(missing[doc, t]) + AGREE]
            low, high = (np.searchsorted(key, doc * size + text[looked_up], side=side) for side in ("left", "right"))
            start, votes = np.unique(np.concatenate([at[a:b] - i for a, b, i in zip(low, high, looked_up)]), return_counts=True)
            start = start[(votes >= min(AGREE, len(text))) & (start >= begins[doc]) & (start + len(text) <= ends[doc])]
            for i in self.keys[t]:
                start = start[numbers[start + i] == text[i]]
            found = sum((numbers[start + i] == word for i, word in enumerate(text)), np.zeros(len(start)))
            good = found >= len(text) - self.edits[t]
            if good.any():
                yield int(doc), int(t), start[good] - begins[doc], found[good] / len(text)


def word_rarity(docs: DataFrame, templates: tuple[Template, ...], *, id_col: str = "doc_id",
                text_col: str = "text") -> dict[str, float]:
    """Inverse document frequency, over all documents, of every template word that occurs in them."""
    index = Index(templates)
    size = len(index.number)

    def count(ids: pa.Array, texts: list[bytes]) -> dict:
        numbers, ends = index.numbers(texts)
        at = np.flatnonzero(numbers >= 0)
        pairs = np.unique(np.searchsorted(ends, at, side="right") * size + numbers[at])
        n = np.append(np.bincount(pairs % size, minlength=size), len(texts))
        return {"word": pa.array(np.arange(size + 1)), "n": pa.array(n, pa.int64())}

    n = dict(map(tuple, map_texts(docs, id_col, text_col, "word long, n long", count).groupBy("word").sum("n").collect()))
    return {w.decode(): math.log((1 + n[size]) / n[i]) for w, i in index.number.items() if n.get(i)}


def find_licences(docs: DataFrame, templates: tuple[Template, ...] = PHRASES + NOTICES, *, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Licence statements per document: doc_id, n_words and the array ``found``.

    An entry of ``found`` has the label, the first word (from 0), the number of
    words, the share of them that agree, and whether the template is a plain
    phrase.  Words are runs of ASCII letters, digits and non-ASCII characters;
    A-Z count as a-z.  Null and empty texts have no words and nothing is found;
    each input row gives one row, repeated ones and those without an id too.
    Other columns are ignored.
    """
    index = Index(templates, word_rarity(docs, templates, id_col=id_col, text_col=text_col))
    entry = "struct<label:string,start:bigint,length:bigint,score:double,phrase:boolean>"
    kind = pa.struct([("label", pa.string()), ("start", pa.int64()), ("length", pa.int64()), ("score", pa.float64()),
                      ("phrase", pa.bool_())])

    def scan(ids: pa.Array, texts: list[bytes]) -> dict:
        numbers, ends = index.numbers(texts)
        found: list[list[dict]] = [[] for _ in texts]
        for doc, t, starts, scores in index.places(numbers, ends):
            found[doc] += [{"label": templates[t].label, "start": start, "length": len(index.texts[t]), "score": score,
                            "phrase": not templates[t].key} for start, score in zip(starts, scores)]
        return {"doc_id": ids.cast(pa.int64()), "n_words": pa.array(np.diff(ends, prepend=0)), "found": pa.array(found, pa.list_(kind))}

    return map_texts(docs, id_col, text_col, f"doc_id long, n_words long, found array<{entry}>", scan)


def licence_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence labels of every document, with the places of the plain licence phrases."""
    found = find_licences(read_table(spark, tables_dir, "documents"))
    phrases = F.filter("found", lambda x: x.phrase)
    labels = lambda entries: F.array_join(F.array_sort(F.array_distinct(F.transform(entries, lambda x: x.label))), ",")
    starts = F.transform(phrases, lambda x: x.start)
    return found.select(
        "doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels(phrases).alias("base_labels"), labels(F.col("found")).alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda x: x.score)), F.lit(0.0)).alias("score"))
