"""Finds secrets in documents: by their form, and by how hard a value is to guess.

Three forms are fixed: values assigned to names such as ``password`` or
``api_key``, access key ids and long hexadecimal strings.  Beyond them, every
value in a credential context is priced as a password cracker would: the
cheapest way to split it into common words, dates, repeats, keyboard walks and
characters tried one by one.  A value that stays expensive is a secret; a
placeholder such as ``password123`` is not.
"""

from __future__ import annotations

import json
import math
import os
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.batches import map_batches, map_texts, slices
from quarry.sources.tables import read_table

ASSIGNED = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS_KEY = re.compile("AKIA[A-Z0-9]+")
HEX = re.compile("[0-9a-f]{32,}")
#: Names before a value that may be a credential; the value ends at white space, a quote or a bracket.
CONTEXT = re.compile(r"""(?ai:pass(?:word|wd|phrase|code)?|pwd|secret|token|api[_-]?key|access[_-]?key|private[_-]?key|"""
                     r"""credentials?|auth|pin)["']?[\x20\t]*[:=][\x20\t]*["']?([^\s"'<>()\[\]{},;]{6,})""")
KINDS = ("assign", "access", "hex", "guess")
#: Powers of ten of guesses from which a value in a credential context is a secret.
HARD_TO_GUESS = 8.0
REPLACEMENT = "[secret]"

#: Words that crackers try first, most frequent first.
COMMON_WORDS = ("password", "admin", "letmein", "welcome", "monkey", "dragon", "master", "login", "secret", "test", "user",
                "guest", "root", "default", "changeme", "example", "sample", "hello", "love", "pass", "word", "token",
                "none", "null", "true", "false", "your", "my", "the", "here", "key", "api")
_DATE = re.compile(r"(?=((?:19|20)\d\d(?:[-/.]?(?:1[0-2]|0?[1-9])[-/.]?(?:3[01]|[0-2]?\d))?))", re.ASCII)
_REPEAT = re.compile(r"(.{1,16}?)\1+", re.DOTALL)
_WALKS = ("qwertyuiop", "asdfghjkl", "zxcvbnm", "1234567890", "abcdefghijklmnopqrstuvwxyz")
_STEPS = {pair for row in _WALKS for way in (row, row[::-1]) for pair in zip(way, way[1:])}
_HEX_AS_ZERO = bytes(48 if chr(b) in "0123456789abcdef" else 32 for b in range(256))


class Words:
    """Ranks of the words that a cracker tries: ``COMMON_WORDS``, and then any others by frequency."""

    def __init__(self, others: Iterable[str] = ()):
        self.rank = {w: i for i, w in enumerate(dict.fromkeys([*COMMON_WORDS, *others]), 1)}
        self.lengths = sorted(set(map(len, self.rank)))

    @classmethod
    def of_vocabulary(cls, tokenizer: str) -> Words:
        """Whole words of a tokenizer's vocabulary, which lists the frequent ones first."""
        with open(tokenizer, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        whole = (w.removesuffix("</w>") for w in sorted(vocabulary, key=vocabulary.get) if w.endswith("</w>"))
        return cls(w for w in whole if len(w) > 2 and w.isascii() and w.isalpha())


def patterns(value: str, words: Words) -> list[tuple[int, int, float]]:
    """Guessable spans of a value: start, end and the power of ten of guesses that find them."""
    low, found = value.lower() if value.isascii() else value, []
    for start in range(len(value)):
        for length in words.lengths:
            if start + length <= len(value) and (rank := words.rank.get(low[start:start + length])):
                plain = value[start:start + length] == low[start:start + length]
                found.append((start, start + length, math.log10(rank + 1) + (0 if plain else 0.3)))
    for m in _DATE.finditer(value):
        found.append((m.start(), m.end(1), 2.1 if len(m[1]) == 4 else 4.6))
    for m in _REPEAT.finditer(value):
        found.append((m.start(), m.end(), _tried(m[1]) + math.log10((m.end() - m.start()) / len(m[1]))))
    start = 0
    for end in range(1, len(value) + 1):
        if end == len(value) or (low[end - 1], low[end]) not in _STEPS:
            if end - start >= 3:
                found.append((start, end, math.log10(40) + math.log10(end - start)))
            start = end
    return found


def _tried(span: str) -> float:
    """Powers of ten of guesses to try every character of the span."""
    return sum(1.0 if c.isdigit() else 1.4 if c.isalpha() else 1.5 for c in span)


def guess_cost(value: str, words: Words) -> float:
    """Power of ten of the guesses that the cheapest segmentation of ``value`` needs."""
    ending: dict[int, list[tuple[int, float]]] = {}
    for start, end, cost in patterns(value, words):
        ending.setdefault(end, []).append((start, cost))
    least = [0.0]
    for end in range(1, len(value) + 1):
        least.append(min([least[end - 1] + _tried(value[end - 1]), *(least[s] + c for s, c in ending.get(end, ()))]))
    return least[-1]


def secret_spans(text: str, words: Words, hard: float = HARD_TO_GUESS) -> list[tuple[str, int, int, int]]:
    """Kind, start, end and start of the secret value, ordered by start and kind; ends are exclusive."""
    forms = [[("assign", m.start(), m.end(), m.start(2)) for m in ASSIGNED.finditer(text) if len(m[2]) >= 8],
             [("access", m.start(), m.end(), m.start()) for m in ACCESS_KEY.finditer(text) if len(m[0]) >= 16],
             [("hex", m.start(), m.end(), m.start()) for m in HEX.finditer(text)]]
    found = [s for form in forms for s in form]
    at = [0] * len(forms)
    for m in CONTEXT.finditer(text):
        inside = False
        for i, form in enumerate(forms):  # the spans of a form follow each other, like the values
            while at[i] < len(form) and form[at[i]][2] < m.end(1):
                at[i] += 1
            inside |= at[i] < len(form) and form[at[i]][3] <= m.start(1)
        if not inside and guess_cost(m[1], words) >= hard:
            found.append(("guess", m.start(), m.end(), m.start(1)))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def may_hold_secrets(text: bytes) -> bool:
    """Whether any form can occur at all: an assignment sign, an access key's start or enough hexadecimal digits."""
    return b"=" in text or b":" in text or b"AKIA" in text or b"0" * 32 in text.translate(_HEX_AS_ZERO)


def find_secrets(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                 words: Words = Words(), hard: float = HARD_TO_GUESS) -> DataFrame:
    """Secrets per document: doc_id and ``found``, an array of kind, start and end in characters.

    ``words`` are easy to guess; the more it ranks, the fewer harmless values count as secrets.

    Null and empty texts hold none.  Each input row gives one row, repeated
    ones and those without an id too; other columns are ignored.
    """
    kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def scan(ids: pa.Array, texts: list[bytes]) -> dict:
        found = [[{"kind": k, "start": a, "end": b} for k, a, b, _ in secret_spans(t.decode(), words, hard)]
                 if may_hold_secrets(t) else [] for t in texts]
        return {"doc_id": ids.cast(pa.int64()), "found": pa.array(found, pa.list_(kind))}

    return map_texts(docs, id_col, text_col, "doc_id long, found array<struct<kind:string,start:bigint,end:bigint>>", scan)


def redact(text: str, words: Words, hard: float = HARD_TO_GUESS) -> str:
    """The text with every secret value replaced; names before a value stay, and so do values that are a plain word."""
    out, at = [], 0
    for _, _, end, value in sorted(secret_spans(text, words, hard), key=lambda s: (s[3], s[2])):
        if text[value:end].rstrip(".").lower() in words.rank:
            continue
        if value >= at:
            out += [text[at:value], REPLACEMENT]
        at = max(at, end)
    return "".join(out) + text[at:]


def redact_secrets(docs: DataFrame, *, text_col: str = "text", words: Words = Words(),
                   hard: float = HARD_TO_GUESS) -> DataFrame:
    """The same rows and columns with the secrets in ``text_col`` replaced; a null text stays null."""
    at = docs.columns.index(text_col)

    def run(batches):
        for batch in slices(batches, at):
            column = batch.column(at)
            texts = [redact(t.decode(), words, hard).encode() if t is not None and may_hold_secrets(t) else t
                     for t in column.cast(pa.binary()).to_pylist()]
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, pa.binary()).cast(column.type))

    return map_batches(docs, run, docs.schema)


def secret_report(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Counts of each kind of secret per document, its spans, and a digest of those of fixed form."""
    words = Words.of_vocabulary(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    found = find_secrets(read_table(spark, tables_dir, "documents"), words=words)
    written = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x.kind, x.start, x.end)), ",")
    count = lambda kind: F.size(F.filter("found", lambda x: x.kind == kind)).cast("long").alias(f"n_{kind}")
    fixed = F.filter("found", lambda x: x.kind != "guess")
    return found.select("doc_id", *map(count, KINDS), F.sha2(written(fixed), 256).alias("base_sha256"),
                        written(F.col("found")).alias("spans"))
