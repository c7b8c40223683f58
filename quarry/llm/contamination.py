"""Finds benchmark passages in training documents with a compressed text index.

Each task indexes its share of the documents: the suffixes of the text are
sorted, the words before them form the Burrows-Wheeler transform, and a wavelet
tree over that transform counts any word up to any place.  With those counts,
every window of a benchmark item is searched backwards, all windows at once;
suffix positions kept for every few words tell where the matches stand.

Words that no benchmark item has cannot be part of a match.  They only separate
the stretches of text that are indexed, and a stretch shorter than the shortest
window is left out.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.batches import alphanumeric_words, map_batches, slices
from quarry.sources.tables import read_table

WINDOW_WORDS = 13
#: A document is contaminated from one hit word in this many.
HIT_RATIO = 20
#: Text of the documents indexed together.
SHARD_BYTES = 24_000_000
#: Benchmark text searched in one pass over the documents.
BLOCK_BYTES = 16_000_000
KEPT_POSITIONS = 8


class WaveletTree:
    """Counts of a symbol in any prefix of a sequence, one bit of the symbols per level."""

    def __init__(self, symbols: np.ndarray, size: int):
        self.levels = []
        for bit in reversed(range(max(1, (size - 1).bit_length()))):
            ones = (symbols >> bit) & 1 == 1
            before = np.append(np.int32(0), np.cumsum(~ones, dtype=np.int32))
            self.levels.append((bit, before))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each ``symbol`` occurs in the first ``end`` places."""
        start = np.zeros_like(end)
        for bit, zeros in self.levels:
            one = (symbol >> bit) & 1 == 1
            start = np.where(one, zeros[-1] + start - zeros[start], zeros[start])
            end = np.where(one, zeros[-1] + end - zeros[end], zeros[end])
        return end - start


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Starts of the text's suffixes in order, by doubling the length compared; its last symbol is unique."""
    rank, length, n = text.astype(np.int64), 1, len(text)
    while True:
        key = rank * (rank.max() + 1) + np.roll(rank, -length)
        order = np.argsort(key, kind="stable")
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(np.append(0, np.diff(key[order]) != 0))
        if rank[order[-1]] == n - 1:
            return order
        length *= 2


class TextIndex:
    """Backward search and location in a sequence of symbols that ends with the only 0."""

    def __init__(self, text: np.ndarray, size: int):
        order = suffix_order(text)
        self.transform = text[order - 1]
        self.tree = WaveletTree(self.transform, size)
        self.first = np.append(0, np.cumsum(np.bincount(text, minlength=size)))
        self.position = np.where(order % KEPT_POSITIONS == 0, order, -1)

    def step(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        return self.first[symbol] + self.tree.rank(symbol, row)

    def search(self, symbols: np.ndarray, start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which phrases ``symbols[start:start + length]`` occur, with the range of suffixes that begin with each."""
        left = np.arange(len(start))
        low, high = np.zeros(len(start), np.int64), np.full(len(start), len(self.transform))
        done = []
        for back in range(1, int(length.max(initial=0)) + 1):
            symbol = symbols[start[left] + length[left] - back]
            low, high = self.step(symbol, low), self.step(symbol, high)
            whole = (low < high) & (length[left] == back)
            done.append((left[whole], low[whole], high[whole]))
            go = (low < high) & ~whole
            left, low, high = left[go], low[go], high[go]
        return tuple(map(np.concatenate, zip(*done))) if done else (left, low, high)

    def locate(self, row: np.ndarray) -> np.ndarray:
        """Where the suffixes begin: steps back to the nearest kept position."""
        found, steps, left = np.zeros(len(row), np.int64), 0, np.arange(len(row))
        while len(left):
            at = self.position[row]
            known = at >= 0
            found[left[known]] = at[known] + steps
            left, row = left[~known], row[~known]
            row = self.step(self.transform[row], row)
            steps += 1
        return found


@dataclass(frozen=True)
class Phrases:
    """Windows of a block of benchmark items; words are numbered from 2."""

    vocabulary: dict[bytes, int]
    words: np.ndarray
    start: np.ndarray
    length: np.ndarray
    item: np.ndarray
    names: list[str]

    @classmethod
    def of(cls, items: Iterable[tuple[str, str]], window: int) -> Phrases:
        vocabulary: dict[bytes, int] = {}
        words, start, length, item, names = [], [], [], [], []
        for name, text in items:
            own = alphanumeric_words(text.encode())
            n = min(window, len(own))
            for at in range(len(own) - n + 1 if own else 0):
                start.append(len(words) + at)
                length.append(n)
                item.append(len(names))
            words += [vocabulary.setdefault(w, len(vocabulary) + 2) for w in own]
            names.append(name)
        return cls(vocabulary, *(np.array(x, np.int64) for x in (words, start, length, item)), names)


def numbered_words(texts: pa.Array, vocabulary: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of all texts' words in a row, 0 for an unknown one, and how many there are up to the end of each text.

    Only one text at a time is held as single words, which take many times its size.
    """
    found = []
    for text in texts.cast(pa.binary()):
        words = alphanumeric_words(text.as_py() or b"")
        found.append(np.fromiter(map(vocabulary.get, words, repeat(0)), np.int32, len(words)))
    return np.concatenate(found), np.cumsum([len(numbers) for numbers in found])


def indexed_text(numbers: np.ndarray, ends: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """Stretches of at least ``shortest`` known words, each followed by a 1, and the place of every symbol's word."""
    known = numbers > 0
    begins = known.copy()
    begins[1:] &= ~known[:-1]
    first = np.append(0, ends[:-1])
    first = first[first < len(known)]
    begins[first] = known[first]
    stretch = np.cumsum(begins)[known] - 1
    long = np.bincount(stretch)[stretch] >= shortest if len(stretch) else known[:0]
    place, stretch = np.flatnonzero(known)[long], stretch[long]
    at = np.arange(len(place)) + np.cumsum(np.append(0, np.diff(stretch) != 0))[:len(place)]
    text = np.ones(at[-1] + 3 if len(at) else 1, np.int64)
    text[at], text[-1] = numbers[place], 0
    words = np.full(len(text), -1)
    words[at] = place
    return text, words


def hits(phrases: Phrases, numbers: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which words lie in an occurrence of a window, and the distinct (document, item) pairs with one."""
    text, words = indexed_text(numbers, ends, int(phrases.length.min(initial=WINDOW_WORDS)))
    edges, pairs = np.zeros(len(numbers) + 1, np.int32), np.zeros((0, 2), np.int64)
    if len(text) > 1:
        index = TextIndex(text, len(phrases.vocabulary) + 2)
        which, low, high = index.search(phrases.words, phrases.start, phrases.length)
        n = high - low
        which = np.repeat(which, n)
        place = words[index.locate(np.arange(n.sum()) + np.repeat(low - np.cumsum(n) + n, n))]
        np.add.at(edges, place, 1)
        np.subtract.at(edges, place + phrases.length[which], 1)
        pairs = np.unique(np.stack([np.searchsorted(ends, place, side="right"), phrases.item[which]], axis=1), axis=0)
    return np.cumsum(edges, out=edges)[:-1] > 0, pairs


def spans_by_document(hit: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Maximal runs of hit words in each document, as words from its start; the end is exclusive."""
    first = np.append(0, ends[:-1])
    edge = np.zeros(len(hit) + 1, bool)
    edge[first], edge[-1] = True, True
    before, after = np.append(False, hit), np.append(hit, False)
    start, end = np.flatnonzero(after & (edge | ~before)), np.flatnonzero(before & (edge | ~after))
    doc = np.searchsorted(ends, start, side="right")
    offsets = np.searchsorted(doc, np.arange(len(ends) + 1))
    values = pa.StructArray.from_arrays([pa.array(start - first[doc]), pa.array(end - first[doc])], ["start", "end"])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def benchmark_blocks(benchmark: DataFrame, item_col: str, text_col: str, size: int) -> Iterator[list[tuple[str, str]]]:
    """The benchmark's items in blocks of about ``size`` bytes, one at a time on Spark's driver."""
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(text_col).alias("text")).dropna()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + total // size
    for block in range(blocks):
        yield [tuple(r) for r in items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()]


def find_contamination(docs: DataFrame, benchmark: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW_WORDS,
                       block_bytes: int = BLOCK_BYTES, carry: bool = False) -> DataFrame:
    """Benchmark passages in each document: doc_id, n_words, ``spans`` of hit words and the ``items`` they come from.

    A window is ``window`` consecutive words of an item; a shorter item is one
    window.  Words are runs of ASCII letters (A-Z count as a-z), digits and
    non-ASCII characters.  A null or empty text has no words and no hits, and
    an item without id or text has no windows.  Each input row gives one row,
    repeated ones and those without an id too; other columns are ignored, or
    come along in the struct ``document`` with ``carry``.

    A benchmark larger than ``block_bytes`` is searched block by block in the
    same pass, and the spans of all blocks are merged.
    """
    spans, items = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])), pa.list_(pa.string())
    schema = "doc_id {0}, text string, n_words long, spans array<struct<start:bigint,end:bigint>>, items array<string>"
    text = F.lit(None).cast("string") if carry else F.col(text_col)  # ``document`` holds it already
    found = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"), F.lit(0).cast("long").alias("n_words"),
                        F.expr("CAST(array() AS array<struct<start:bigint,end:bigint>>)").alias("spans"),
                        F.expr("CAST(array() AS array<string>)").alias("items"),
                        *[F.struct(*(docs[c] for c in docs.columns)).alias("document")] * carry)
    schema = schema.format(found.schema["doc_id"].dataType.simpleString())
    if carry:
        schema += f", document {found.schema['document'].dataType.simpleString()}"
    blocks = [docs.sparkSession.sparkContext.broadcast(Phrases.of(b, window))
              for b in benchmark_blocks(benchmark, item_col, item_text_col, block_bytes)]

    def search(block, last: bool):
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            phrases = block.value
            if carry:
                batches = (b.set_column(1, "text", b.column("document").field(text_col)) for b in batches)
            for part in slices(batches, 1, SHARD_BYTES):
                numbers, ends = numbered_words(part.column(1), phrases.vocabulary)
                hit, pairs = hits(phrases, numbers, ends)
                first = np.append(0, ends[:-1])
                for doc, own in enumerate(part.column(3).to_pylist()):
                    for s in own:
                        hit[first[doc] + s["start"]:first[doc] + s["end"]] = True
                names = part.column(4).to_pylist()
                for doc, item in pairs:
                    names[doc].append(phrases.names[item])
                text = pa.nulls(part.num_rows, pa.string()) if last or carry else part.column(1)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), text, pa.array(ends - first), spans_by_document(hit, ends).cast(spans), pa.array(names, items),
                     *part.columns[5:]],
                    names=part.schema.names)
        return run

    for i, block in enumerate(blocks):
        found = map_batches(found, search(block, i == len(blocks) - 1), schema)
    return found.select("doc_id", "n_words", "spans", F.array_sort(F.array_distinct("items")).alias("items"),
                        *["document"] * carry)


def hit_words(spans: str = "spans") -> Column:
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s.end - s.start)


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """The share of hit words from which a document counts as a copy of benchmark text."""
    return (n_hit > 0) & (HIT_RATIO * n_hit >= n_words)


def clean_documents(docs: DataFrame, benchmark: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows, with all their columns, that are not contaminated."""
    found = find_contamination(docs, benchmark, id_col=id_col, text_col=text_col, carry=True)
    return found.where(~is_contaminated(hit_words(), F.col("n_words"))).select("document.*")


def contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark overlap of every document, and whether it is enough to call the document contaminated."""
    found = find_contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.withColumn("n_hit", hit_words()).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"))
