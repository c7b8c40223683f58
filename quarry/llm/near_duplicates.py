"""Links documents whose sets of word shingles overlap by three quarters or more.

The join treats sets by their size.  Two small similar sets share a whole
subset of fixed size among their rarest shingles, so all such subsets of a small
set are enumerated and meet as keys.  For large sets that would be far too many;
they scan the inverted lists of their rarest shingles instead.  The boundary is
where the estimated number of subsets and list entries is least.

Equal sets are joined first and count as one afterwards.  The sets on a list are
compared with its most central one and linked into components; only sets that
are then still in different components are compared pair by pair.  So a large
group of near copies needs about one comparison for each copy, and no link
between components is lost.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.batches import fold_words, map_batches, map_texts, slices, texts_of
from quarry.llm.components import connected_components
from quarry.llm.tables import stored
from quarry.sources.tables import read_table

SHINGLE_WORDS = 5
#: Least similarity of linked sets, as a fraction.
SHARE, OF = 3, 4
SUBSET = 2
#: Largest size considered for small sets.
SMALL_LIMIT = 48
#: Shingle frequencies are counted in this many cells, whatever the size of the corpus.
CELLS = 1 << 20
CELL_ROWS = 64
#: Text hashed at once; a longer word is not cut.
PIECE_BYTES = 1 << 17
#: Up to so many ids are broadcast to the scan of the texts; more are joined by a shuffle.
BROADCAST_IDS = 1_000_000


_DRAW = np.random.default_rng(5)
_FACTORS = _DRAW.integers(1, 2**63, SHINGLE_WORDS, np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_CODES = _DRAW.integers(1, 2**63, 256, np.uint64)
_BASE = int(_FACTORS[0])


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2 to the 64th."""
    return tuple(np.cumprod(np.append(np.uint64(1), np.full(size - 1, x, np.uint64)), dtype=np.uint64)
                 for x in (_BASE, pow(_BASE, -1, 2**64)))


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word between white space, from sums of byte codes weighted by place."""
    text, at, found = fold_words(text), 0, []
    while at < len(text):
        end = text.find(b" ", at + PIECE_BYTES) if at + PIECE_BYTES < len(text) else -1
        end = len(text) if end < 0 else end
        letters = np.frombuffer(text, np.uint8, end - at, at)
        up, down = _powers(PIECE_BYTES * -(-len(letters) // PIECE_BYTES))
        edges = np.flatnonzero(np.diff(letters != 32, prepend=False, append=False))
        start, stop = edges[::2], edges[1::2]
        sums = np.append(np.uint64(0), np.cumsum(_BYTE_CODES[letters] * up[:len(letters)]))
        mixed = (sums[stop] - sums[start]) * down[start]
        found.append((mixed ^ (mixed >> np.uint64(29))) * _FACTORS[1])
        at = end
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def shingles(text: bytes) -> np.ndarray:
    """The distinct shingles of a text as sorted 64-bit hashes; a shorter text is one shingle, one without words has none."""
    words = word_hashes(text)
    n = min(SHINGLE_WORDS, len(words))
    if not n:
        return words
    mixed = words[:len(words) - n + 1] * _FACTORS[0]
    for i in range(1, n):
        mixed += words[i:len(words) - n + 1 + i] * _FACTORS[i]
    mixed = np.sort((mixed ^ (mixed >> np.uint64(32))) * _FACTORS[0])
    return mixed[np.append(True, mixed[1:] != mixed[:-1])]


def least_overlap(size: int) -> int:
    """Shingles that a set of this size shares at least with a similar one of at most its size."""
    return -(-SHARE * size // OF)


@dataclass(frozen=True)
class Boundary:
    """Sets up to ``small`` shingles are joined by subsets, pairs with a larger one by inverted lists."""

    small: int

    def keys(self, rare: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Join keys of a set whose shingles are ordered from the rarest on, and which of them are early.

        A similar set that is as large or larger shares one of the early keys:
        the overlap is then at least twice the share of this set's size that
        sets of equal size need.
        """
        size, keys, early = len(rare), [], []
        first = size - least_overlap(size) + 1
        soonest = size - -(-2 * SHARE * size // (SHARE + OF)) + 1
        if size > self.small or size >= least_overlap(self.small + 1):
            keys.append(rare[:first])
            early.append(np.arange(first) < soonest)
        if SUBSET <= size <= self.small:
            chosen = np.array(list(combinations(range(min(size, first + SUBSET - 1)), SUBSET)))
            ordered = np.sort(rare[chosen], axis=1)
            keys.append((ordered * _FACTORS[1:1 + SUBSET]).sum(axis=1, dtype=np.uint64))
            early.append(chosen.max(axis=1) < soonest + SUBSET - 1)
        return (np.concatenate(keys), np.concatenate(early)) if keys else (rare[:0], np.zeros(0, bool))


def choose_boundary(sizes: dict[int, int], counts: np.ndarray) -> Boundary:
    """The boundary with the fewest subsets and list entries; ``sizes`` counts the sets of each size."""
    total = counts.sum()
    met = max(1.0, (np.square(counts, dtype=float).sum() - total**2 / len(counts)) / max(1, total))
    prefix = lambda n: n - least_overlap(n) + 1
    subsets = lambda n: (prefix(n) + 1) * prefix(n) / 2

    def cost(small: int) -> float:
        return sum(c * (subsets(n) * (n <= small) + prefix(n) * met * (n >= least_overlap(small + 1)))
                   for n, c in sizes.items())

    return Boundary(min(range(SMALL_LIMIT + 1), key=cost))


def cell(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(CELLS)).astype(np.int64)


def describe_sets(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """A row (doc_id, size, digest) per document, and rows (part, counts) with each task's shingle frequencies."""
    names = ["doc_id", "size", "digest", "part", "counts"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(CELLS, np.int32)
        for part in slices(batches, 1):
            sets = [shingles(t) for t in texts_of(part.column(1))]
            counts += np.bincount(cell(np.concatenate(sets)), minlength=CELLS).astype(np.int32)
            n = len(sets)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(list(map(len, sets)), pa.int64()),
                                              pa.array([xxhash.xxh3_128_digest(s) for s in sets], pa.binary()),
                                              pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary())], names=names)
        rows = [c.tobytes() for c in np.split(counts, CELL_ROWS)]
        empty = pa.nulls(CELL_ROWS, pa.int64())
        yield pa.RecordBatch.from_arrays([empty, empty, pa.nulls(CELL_ROWS, pa.binary()), pa.array(range(CELL_ROWS), pa.int32()),
                                          pa.array(rows, pa.binary())], names=names)

    return map_batches(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")),
                       run, "doc_id long, size long, digest binary, part int, counts binary")


def shingle_counts(described: DataFrame) -> np.ndarray:
    """Frequencies of all shingles, by cell."""
    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(c.as_py(), np.int32).astype(np.int64) for c in table["counts"])
        return pa.table({"part": table["part"][:1].cast(pa.int32()), "counts": pa.array([total.tobytes()], pa.binary())})

    rows = described.where("part IS NOT NULL").select("part", "counts").groupBy("part").applyInArrow(add, "part int, counts binary")
    found = {r.part: np.frombuffer(bytes(r.counts), np.int64) for r in rows.collect()}
    return np.concatenate([found[i] for i in range(CELL_ROWS)]) if found else np.zeros(CELLS, np.int64)


def similar(overlap: str, a: str, b: str) -> str:
    return f"{OF} * {overlap} >= {SHARE} * ({a} + {b} - {overlap})"


def both_sides(pairs: DataFrame, sets: DataFrame, values: str) -> DataFrame:
    """The pairs (a, b) with the sizes n and m of the sets, and how many of their ``values`` are common."""
    of = lambda name, size: sets.select(F.col("doc_id").alias(name), F.col("size").alias(size), F.col(values).alias(f"of_{name}"))
    return pairs.join(of("a", "n"), "a").join(of("b", "m"), "b").select(
        "a", "b", "n", "m", F.size(F.array_intersect("of_a", "of_b")).alias("both"))


def sets_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """(doc_id, shingles, size) of the documents (doc_id, text) with the given ids."""
    ids = F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids
    return map_texts(docs.join(ids, "doc_id", "left_semi"), "doc_id", "text", "doc_id long, shingles array<bigint>",
                     lambda ids, texts: {"doc_id": ids, "shingles": pa.array([shingles(t).view(np.int64) for t in texts],
                                                                             pa.list_(pa.int64()))}).withColumn("size", F.size("shingles"))


def verified(pairs: DataFrame, listed: DataFrame, docs: DataFrame, boundary: Boundary) -> DataFrame:
    """The pairs (a, b) of sets that are similar.

    Shingles that similar sets share are either among the listed rarest ones of
    both, or among the more frequent ones of one of them, whose number is known.
    Pairs with too few common listed ones are left out before the whole sets
    are compared.
    """
    needed = (f"({SHARE} * (n + m) + {SHARE + OF - 1}) div {SHARE + OF}"
              f" - ({SHARE} * greatest(n, m) + {OF - 1}) div {OF} + 1")
    likely = stored(both_sides(pairs, listed, "keys").where(f"greatest(n, m) <= {boundary.small} OR both >= {needed}")
                    .select("a", "b"), "likely")
    ids = likely.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = stored(sets_of(docs, ids), "shingles")
    return stored(both_sides(likely, sets, "shingles").where(similar("both", "n", "m")).select("a", "b"), "similar")


def shared_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows ordered by their first column, those whose value there occurs more than once."""
    last, told = None, True  # the row before, and whether it has been passed on
    for batch in batches:
        if not batch.num_rows:
            continue
        key = batch.column(0).to_numpy()
        again = key[1:] == key[:-1]
        goes_on = last is not None and last.column(0)[0].as_py() == key[0]
        if goes_on and not told:
            yield last
        keep = np.append(goes_on, again) | np.append(again, False)
        yield batch.filter(pa.array(keep))
        last, told = batch.slice(batch.num_rows - 1), bool(keep[-1])


def link_near_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id) per document.

    A shingle is five consecutive words between white space, with A-Z as a-z;
    a text of fewer words is one shingle.  The component is the smallest id
    that links lead to.  A null or empty text has no shingles and is alone in its component.
    Repeated rows of an id each give a row and share a component; a row without
    an id has no component and links with nothing.  Other columns are ignored.
    """
    spark = docs.sparkSession
    described = stored(describe_sets(docs, id_col, text_col), "sets")
    members = described.where("part IS NULL").select("doc_id", "size", "digest")
    known = members.where("doc_id IS NOT NULL AND size > 0")
    first = known.groupBy("digest").agg(F.min("doc_id").alias("same"))
    same = stored(known.join(first, "digest").select("doc_id", "same", "size"), "same")

    counts = shingle_counts(described)
    sizes = {r["size"]: r["count"] for r in members.where(f"size BETWEEN 1 AND {2 * SMALL_LIMIT}").groupBy("size").count().collect()}
    boundary, shared = choose_boundary(sizes, counts), spark.sparkContext.broadcast(counts)

    def keys(ids: pa.Array, texts: list[bytes]) -> dict:
        found = []
        for text in texts:
            own = shingles(text)
            found.append(boundary.keys(own[np.lexsort((own, shared.value[cell(own)]))]))
        ends = pa.array(np.cumsum([0, *(len(k) for k, _ in found)]), pa.int32())
        values = [np.concatenate([k.view(np.int64) for k, _ in found]), np.concatenate([e for _, e in found])]
        entries = pa.StructArray.from_arrays(list(map(pa.array, values)), ["key", "early"])
        return {"doc_id": ids, "keys": pa.ListArray.from_arrays(ends, entries)}

    posted = (map_texts(docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long"), text_col), id_col, text_col,
                        "doc_id long, keys array<struct<key:bigint,early:boolean>>", keys)
              .select("doc_id", F.explode("keys").alias("x")).select("x.key", "doc_id", "x.early"))
    posted = map_batches(posted.repartition("key").sortWithinPartitions("key"), shared_keys, "key long, doc_id long, early boolean")
    lists = stored(posted.join(same, "doc_id").select("key", F.col("same").alias("doc_id"), "size", "early").distinct(), "lists")
    listed = stored(lists.groupBy("doc_id", "size").agg(F.collect_list("key").alias("keys")), "listed")

    central = listed.select("doc_id", (-F.size("keys") / F.col("size")).alias("rank"))
    centre = lists.join(central, "doc_id").groupBy("key").agg(F.min(F.struct("rank", "doc_id", "size")).alias("centre"))
    compatible = f"{OF} * least(n, m) >= {SHARE} * greatest(n, m)"
    stars = stored(lists.join(centre, "key").where("doc_id <> centre.doc_id").select(
        F.least("doc_id", "centre.doc_id").alias("a"), F.greatest("doc_id", "centre.doc_id").alias("b"),
        F.col("size").alias("n"), F.col("centre.size").alias("m")).where(compatible).select("a", "b").distinct(), "stars")

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    links = verified(stars, listed, texts, boundary)
    groups = connected_components(links)

    grouped = lists.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id"))
    open_keys = grouped.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    left = stored(grouped.join(open_keys.select("key"), "key"), "open")
    smaller = left.where("early").select("key", F.col("doc_id").alias("a"), F.col("size").alias("n"), F.col("component").alias("of_a"))
    larger = left.select("key", F.col("doc_id").alias("b"), F.col("size").alias("m"), F.col("component").alias("of_b"), "early")
    rest = (smaller.join(larger, "key").where(f"of_a <> of_b AND (n < m OR n = m AND early AND a < b) AND {compatible}")
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().join(stars, ["a", "b"], "left_anti"))
    more = verified(rest, listed, texts, boundary)
    groups = connected_components(links.union(more))

    component = same.select("doc_id", F.col("same").alias("node")).distinct().join(groups, "node", "left").select(
        "doc_id", F.coalesce("component", "node").alias("component_id"))
    return members.join(component.groupBy("doc_id").agg(F.min("component_id").alias("component_id")), "doc_id", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def distinct_documents(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row, with all its columns, of each component: that of the smallest id. Rows without an id stay."""
    smallest = link_near_duplicates(docs, id_col=id_col, text_col=text_col).where("doc_id = component_id").select(
        F.col("doc_id").alias("_smallest")).distinct()
    by_id = Window.partitionBy("_id").orderBy("_id")
    return (docs.withColumn("_id", F.col(id_col).cast("long")).join(smallest, F.col("_id") == F.col("_smallest"), "left")
            .where("_id IS NULL OR _smallest IS NOT NULL").withColumn("_copy", F.row_number().over(by_id))
            .where("_id IS NULL OR _copy = 1").select(*(docs[c] for c in docs.columns)))


def near_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Component of near copies for every document."""
    return link_near_duplicates(read_table(spark, tables_dir, "documents"))
