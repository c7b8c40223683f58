"""Removes passages that stand in the corpus more than once, byte for byte.

Strings of ``LENGTH`` bytes are compared through the Burrows-Wheeler transform
of the collection, built column by column: each round puts the next symbol to
the left in front of every string at once, which sorts the strings anew by that
symbol and updates how many symbols neighbours have in common.  Where neighbours
share ``LENGTH`` symbols, the string is repeated.

Only text that can repeat is compared.  Every string of ``LENGTH`` bytes has an
anchor, the piece of ``ANCHOR`` bytes in it with the smallest hash, so equal
strings have equal anchors in equal places.  Anchors that occur once in the
corpus are left out.  The text around the others goes to one task per anchor,
lined up at the anchor, which puts equal strings in the same column.

An anchor in a very common line has too much text around it for one task.  Its
strings are split by where they start, in blocks, and by the bytes that every
string of the block covers.  Equal strings agree in both, so they stay together.
What is still too large is split start by start, where equal strings are counted.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.batches import map_texts, slices, texts_of
from quarry.sources.tables import read_table

LENGTH = 200
ANCHOR = 64
#: Strings that share an anchor may start at so many places before it.
STARTS = LENGTH - ANCHOR + 1
#: Strings sorted together; those of one anchor always are.
BLOCK_STRINGS = 8_000
#: Rows that a task hands on at once.
BATCH_ROWS = 50_000
#: An anchor that occurs more often is split.
CROWD = 100_000
#: How many starts stay together when an anchor is split, and when such a block is split again.
WIDTHS = (16, 1)

_DRAW = np.random.default_rng(3)
_BYTE_CODES = _DRAW.integers(1, 2**63, 256, np.uint64)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_PLACE = np.uint64(2**28 - 1)


def anchors(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of a text's strings: hash, place, and the first and last start of the strings they stand for."""
    count = len(text) - LENGTH + 1
    if count <= 0:
        return (np.zeros(0, np.int64),) * 4
    hashes, factor, size = _BYTE_CODES[np.frombuffer(text, np.uint8)], _FACTOR, 1
    while size < ANCHOR:
        hashes = hashes[:-size] * factor + hashes[size:]
        factor, size = factor * factor, 2 * size
    hashes = (hashes ^ (hashes >> np.uint64(31))) * _FACTOR
    least, size = (hashes & ~_PLACE) | (np.arange(len(hashes), dtype=np.uint64) & _PLACE), 1
    while 2 * size <= STARTS:
        least, size = np.minimum(least[:-size], least[size:]), 2 * size
    place = (np.minimum(least[:count], least[STARTS - size:]) & _PLACE).astype(np.int64)
    first = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
    return hashes[place[first]].view(np.int64), place[first], first, np.append(first[1:], count) - 1


def repeated_strings(columns: np.ndarray, start: np.ndarray, stop: np.ndarray, copies: np.ndarray) -> np.ndarray:
    """Which strings of ``LENGTH`` symbols occur twice, for rows lined up at their anchor.

    Row i holds strings that begin in the columns from ``start[i]`` up to
    ``stop[i]`` and stands for ``copies[i]`` equal rows.  The result has a row
    for each row and a column for each start.
    """
    rows, width = columns.shape
    order, common = np.arange(rows), np.zeros(rows + 1, np.int32)
    found = np.zeros((rows, STARTS), bool)
    for column in reversed(range(width)):
        transform = columns[order, column]
        moved = np.argsort(transform, kind="stable")
        same = np.flatnonzero(transform[moved[1:]] == transform[moved[:-1]])
        ranges = np.stack([moved[same] + 1, moved[same + 1] + 1], axis=1).ravel()
        common[-1] = 0
        least = np.minimum.reduceat(common, ranges)[::2] if len(ranges) else common[:0]
        common = np.zeros(rows + 1, np.int32)
        common[same + 1] = least + 1
        order = order[moved]
        if column < STARTS:
            equal = np.cumsum(common[:-1] < LENGTH) - 1
            here = (start[order] <= column) & (column <= stop[order])
            found[order, column] = here & (np.bincount(equal, copies[order] * here)[equal] >= 2)
    return found


def covered(found: np.ndarray) -> list[list[dict]]:
    """For each row, the runs of bytes that its repeated strings cover, counted from the anchor."""
    edge = np.zeros((len(found), 1), bool)
    change = np.diff(np.hstack([edge, found, edge]).astype(np.int8))
    row, begin = np.nonzero(change == 1)
    end = np.nonzero(change == -1)[1]
    out: list[list[dict]] = [[] for _ in found]
    for r, a, b in zip(row.tolist(), (begin - STARTS + 1).tolist(), (end - STARTS + LENGTH).tolist()):
        out[r].append({"start": a, "end": b})
    return out


def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (anchor, lead, string, copies) ordered by anchor to rows (anchor, lead, string, runs), if any repeat."""
    def decide(table: pa.Table) -> pa.RecordBatch:
        columns = np.zeros((table.num_rows, STARTS - 1 + LENGTH), np.uint8)
        start = STARTS - 1 - table["lead"].to_numpy()
        strings = table["string"].to_pylist()
        for row, (at, string) in enumerate(zip(start, strings)):
            columns[row, at:at + len(string)] = np.frombuffer(string, np.uint8)
        stop = start + np.fromiter(map(len, strings), np.int64, len(strings)) - LENGTH
        runs = covered(repeated_strings(columns, start, stop, table["copies"].to_numpy()))
        table = table.drop_columns(["copies", "string"]).append_column("digest", pa.array(map(digest, strings), pa.binary()))
        table = table.append_column("runs", pa.array(runs, _RUNS))
        return table.filter(pa.array([bool(r) for r in runs])).combine_chunks().to_batches()

    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting.append(batch)
        if sum(b.num_rows for b in waiting) >= BLOCK_STRINGS:
            table = pa.Table.from_batches(waiting)
            key = table["anchor"].to_numpy()
            whole = int(np.searchsorted(key, key[-1]))  # the last anchor may go on
            at = 0
            while at < whole:
                end = whole if whole - at <= BLOCK_STRINGS else int(np.searchsorted(key, key[at + BLOCK_STRINGS], side="left"))
                end = end if end > at else int(np.searchsorted(key, key[at], side="right"))
                yield from decide(table.slice(at, end - at))
                at = end
            waiting = table.slice(whole).to_batches()
    if waiting:
        yield from decide(pa.Table.from_batches(waiting))


def digest(string: bytes) -> bytes:
    return xxhash.xxh3_128_digest(string)


_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def lists(values: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, values)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(values)))


def strings_around(marked: DataFrame, schema: str, with_text: bool) -> DataFrame:
    """A row for each marked anchor of the (doc_id, text, marks) rows, with the text around it or only its digest."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns: list[list] = [[] for _ in names]
        for part in slices(batches, 1):
            for doc, text, marks in zip(part.column(0).to_pylist(), texts_of(part.column(1)), part.column(2)):
                if marks.is_valid:
                    key, place, first, last = anchors(text)
                    for i in np.flatnonzero(np.isin(key, marks.values.to_numpy())):
                        string = text[first[i]:last[i] + LENGTH]
                        row = (key[i], place[i] - first[i], string) if with_text else (key[i], digest(string), doc, place[i])
                        for column, value in zip(columns, row):
                            column.append(value)
                        if len(columns[0]) == BATCH_ROWS:  # a uniform text has an anchor for each of its bytes
                            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names=names)
                            columns = [[] for _ in names]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names=names)

    names = [f.split()[0] for f in schema.split(", ")]
    kinds = [{"long": pa.int64(), "binary": pa.binary()}[f.split()[1]] for f in schema.split(", ")]
    return marked.mapInArrow(run, schema)


def split_starts(strings: DataFrame, width: int) -> DataFrame:
    """Cuts (anchor, lead, string, copies) rows into a piece for each block of ``width`` starts.

    Columns: the row's anchor and ``digest``, and the piece's ``part``, lead,
    string, copies and own digest ``piece``.  Pieces with an equal string of
    ``LENGTH`` bytes in the same place have the same part.  A block of one start
    needs no string, as its digest tells it.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, "string"):
            columns: list[list] = [[] for _ in names]
            for anchor, lead, string, copies in zip(*(rows.column(n).to_pylist() for n in ("anchor", "lead", "string", "copies"))):
                own, start = digest(string), STARTS - 1 - lead
                stop = start + len(string) - LENGTH
                for block in range(start // width, stop // width + 1):
                    first, last = block * width, block * width + width - 1
                    common = string[last - start:first + LENGTH - start]
                    part = xxhash.xxh3_64_intdigest(common, seed=block) - 2**63
                    begin = max(first - start, 0)
                    piece = string[begin:min(last, stop) + LENGTH - start]
                    row = (anchor, own, part, lead - begin, piece if width > 1 else b"", copies, digest(piece))
                    for column, value in zip(columns, row):
                        column.append(value)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names=names)

    names = ["anchor", "digest", "part", "lead", "string", "copies", "piece"]
    kinds = [pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.binary()]
    return strings.mapInArrow(run, "anchor long, digest binary, part long, lead long, string binary, copies long, piece binary")


def find_repeats(strings: DataFrame, crowded: DataFrame, widths: tuple[int, ...] = WIDTHS) -> DataFrame:
    """(anchor, digest, runs) for the distinct (anchor, lead, string, copies) rows that hold repeated strings.

    The ``crowded`` anchors are split; a row of theirs can come several times,
    with other runs.  There is one in ``CROWD`` strings at most, so they are broadcast.
    """
    strings = strings.join(F.broadcast(crowded.select("anchor", F.lit(True).alias("crowded"))), "anchor", "left")
    whole = (strings.where("crowded IS NULL").drop("crowded").repartition("anchor").sortWithinPartitions("anchor")
             .mapInArrow(compare, "anchor long, lead long, digest binary, runs array<struct<start:bigint,end:bigint>>")
             .select("anchor", "digest", "runs"))

    width, *narrower = widths
    pieces = split_starts(strings.where("crowded").drop("crowded"), width)
    if narrower:
        distinct = pieces.groupBy(F.col("part").alias("anchor"), "lead", "string").agg(F.sum("copies").alias("copies"))
        large = distinct.groupBy("anchor").count().where(F.col("count") > CROWD)
        found = find_repeats(distinct, large, tuple(narrower)).select(
            F.col("anchor").alias("part"), F.col("digest").alias("piece"), "runs")
    else:
        run = F.struct((-F.col("lead")).alias("start"), (LENGTH - F.col("lead")).alias("end"))
        found = pieces.groupBy("part", "piece", "lead").agg(F.sum("copies").alias("copies")).where("copies > 1").select(
            "part", "piece", F.array(run).alias("runs"))
    return whole.union(pieces.select("anchor", "digest", "part", "piece").join(found, ["part", "piece"])
                       .select("anchor", "digest", "runs"))


def cut_repeats(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: doc_id, n_bytes, the ``spans`` of bytes removed, and the ``kept`` bytes.

    A byte goes if it lies in a string of ``LENGTH`` bytes that also starts
    elsewhere, in the same text or another; overlaps count, and no string
    crosses texts.  All copies of a string go, the first one too.  Spans are
    maximal, in order, with exclusive ends.

    A null text is empty.  Repeated rows are copies of each other, and so are
    rows with equal texts and other ids or none.  Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    given_id = "doc_id"
    if not texts.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL").isEmpty():
        # Spans are kept by id. Where ids are missing or repeated, a hash tells their rows apart by text as well.
        given_id = "given_id"
        texts = texts.withColumnRenamed("doc_id", given_id).withColumn("doc_id", F.xxhash64(given_id, "text"))

    def count_anchors(ids: pa.Array, own: list[bytes]) -> dict:
        found = [np.unique(anchors(t)[0], return_counts=True) for t in own]
        return {"doc_id": ids, "anchors": lists([a for a, _ in found]), "counts": lists([n for _, n in found])}

    found = map_texts(texts, "doc_id", "text", "doc_id long, anchors array<bigint>, counts array<bigint>", count_anchors)
    single = found.select("doc_id", F.explode(F.arrays_zip("anchors", "counts")).alias("x")).select(
        "doc_id", F.col("x.anchors").alias("anchor"), F.col("x.counts").alias("n"))
    shared = single.groupBy("anchor").agg(F.sum("n").alias("n"))
    marks = single.join(shared.where("n > 1").select("anchor"), "anchor").groupBy("doc_id").agg(F.collect_list("anchor").alias("marks"))

    texts = texts.repartition("doc_id")  # shuffled once for all three uses
    marked = texts.join(marks, "doc_id", "left").select("doc_id", "text", "marks")
    strings = strings_around(marked, "anchor long, lead long, string binary", True)
    repeats = find_repeats(strings.groupBy("anchor", "lead", "string").agg(F.count("*").alias("copies")),
                           shared.where(F.col("n") > CROWD))
    places = strings_around(marked, "anchor long, digest binary, doc_id long, place long", False)
    runs = (places.join(repeats, ["anchor", "digest"])
            .select("doc_id", F.transform("runs", lambda r: F.struct((r.start + F.col("place")).alias("start"),
                                                                     (r.end + F.col("place")).alias("end"))).alias("runs"))
            .groupBy("doc_id").agg(F.flatten(F.collect_list("runs")).alias("runs")))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 1):
            spans, kept = [], []
            for text, own in zip(texts_of(part.column(1)), part.column(2)):
                merged: list[dict] = []
                for run in sorted(own.as_py() or [], key=lambda r: r["start"]):
                    start, end = run["start"], min(run["end"], len(text))
                    if merged and start <= merged[-1]["end"]:
                        merged[-1]["end"] = max(end, merged[-1]["end"])
                    elif start < end:
                        merged.append({"start": start, "end": end})
                edges = [0, *(x for s in merged for x in (s["start"], s["end"])), len(text)]
                spans.append(merged)
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(spans, _RUNS), pa.array(kept, pa.binary())],
                                             names=["doc_id", "spans", "kept"])

    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s.end - s.start)
    return texts.join(runs, "doc_id", "left").select(given_id, "text", "runs").mapInArrow(
        cut, "doc_id long, spans array<struct<start:bigint,end:bigint>>, kept binary").select(
        "doc_id", (F.octet_length("kept") + removed).alias("n_bytes"), "spans", "kept")


def repeat_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is text that the corpus holds more than once, and a digest of the rest."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s.end - s.start)
    return cut_repeats(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))
