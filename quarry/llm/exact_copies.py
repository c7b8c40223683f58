"""Groups documents with equal texts, looking new ones up in an index of those already stored.

The index covers the distinct SHA-256 digests of the stored documents.  It is
cut into shards by digest.  In each shard a minimal perfect hash numbers the
digests without gaps, and the slot of that number holds the whole digest and
where its winning document is.  A new digest belongs to the slot it hashes to
only if all its bytes agree; digests that the index lacks form groups of their
own.

Equal texts are counted before they are shuffled, so a text with a third of all
documents reaches its shard as one row per task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tables import stored
from quarry.sources.tables import read_table

#: Distinct digests that one shard of the index holds on average.
SHARD_DIGESTS = 200_000
#: What is known of a group of equal texts: its winner's id and row, and how many rows it has.
FACTS = ["id", "row", "copies"]


def words_of(digests: pa.Array) -> np.ndarray:
    """Each 32-byte digest as a row of four numbers."""
    return np.frombuffer(b"".join(digests.to_pylist()), "<u8").reshape(-1, 4)


class PerfectHash:
    """Numbers a set of distinct digests from 0 on, without gaps, in a few bits for each.

    A level has two places for each digest left and marks those to which
    exactly one digest hashes; the other digests go on to the next level.  A
    digest's number is the count of marks before its own.
    """

    def __init__(self, sizes: list[int], marks: bytes):
        self.sizes = sizes
        self.marks = np.unpackbits(np.frombuffer(marks, np.uint8), count=sum(sizes)).astype(bool)
        self.before = np.cumsum(self.marks) - self.marks

    @staticmethod
    def place(words: np.ndarray, level: int, size: int) -> np.ndarray:
        turn = np.uint64(level + 1)
        mixed = (words[:, 0] + turn * words[:, 1]) ^ (words[:, 2] + turn * words[:, 3])
        # The low bits of a product repeat after a few levels, so they would part some pairs never.
        return ((mixed >> np.uint64(20)) % np.uint64(size)).astype(np.int64)

    @classmethod
    def over(cls, words: np.ndarray) -> PerfectHash:
        levels: list[np.ndarray] = []
        while len(words):
            at = cls.place(words, len(levels), 2 * len(words))
            levels.append(np.bincount(at, minlength=2 * len(words)) == 1)
            words = words[~levels[-1][at]]
        return cls([len(marks) for marks in levels], np.packbits(np.concatenate([np.zeros(0, bool), *levels])).tobytes())

    def numbers(self, words: np.ndarray) -> np.ndarray:
        """The number of each digest; one outside the set gets any number, or -1."""
        found, left, start = np.full(len(words), -1), np.arange(len(words)), 0
        for level, size in enumerate(self.sizes):
            at = start + self.place(words[left], level, size)
            hit = self.marks[at]
            found[left[hit]] = self.before[at[hit]]
            left, start = left[~hit], start + size
        return found


def summed(digests: DataFrame, shards: int) -> DataFrame:
    """One row per distinct digest, with the largest id among its rows and their number."""
    best = F.max(F.struct("id", "row"))
    return digests.groupBy("digest").agg(best.alias("best"), F.count("*").alias("copies")).select(
        F.pmod(F.xxhash64("digest"), F.lit(shards)).alias("shard"), "digest", "best.id", "best.row", "copies")


def build_index(held: DataFrame) -> DataFrame:
    """One row per shard: its perfect hash, and digests and facts in the order of their slots."""
    kind = held.schema["id"].dataType.simpleString()
    schema = f"shard long, sizes array<int>, marks binary, digest array<binary>, id array<{kind}>, row array<long>, copies array<long>"

    def build(key: tuple, table: pa.Table) -> pa.Table:
        words = words_of(table["digest"])
        index = PerfectHash.over(words)
        table = table.take(pa.array(np.argsort(index.numbers(words))))
        columns = {"shard": [key[0].as_py()], "sizes": pa.array([index.sizes], pa.list_(pa.int32())),
                   "marks": pa.array([np.packbits(index.marks).tobytes()], pa.binary())}
        for name in ["digest", *FACTS]:
            values = table[name].combine_chunks()
            columns[name] = pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
        return pa.table(columns)

    return held.groupBy("shard").applyInArrow(build, schema)


def look_up(arrived: DataFrame, index: DataFrame) -> DataFrame:
    """Every group of equal texts: facts of its stored rows (``held``) and of its new rows (``arrived``)."""
    facts = ", ".join(f"{side}_{name} {arrived.schema[name].dataType.simpleString()}" for side in ("held", "new") for name in FACTS)

    def match(key: tuple, new: pa.Table, slots: pa.Table) -> pa.Table:
        new = new.combine_chunks()
        words, n = words_of(new["digest"]), 0
        member, slot = np.zeros(len(words), bool), np.full(len(words), -1)
        if slots.num_rows:
            held = {name: slots[name].combine_chunks().flatten() for name in ["digest", *FACTS]}
            n, own = len(held["digest"]), words_of(held["digest"])
            slot = PerfectHash(slots["sizes"][0].as_py(), slots["marks"][0].as_py()).numbers(words)
            member = (slot >= 0) & (own[slot] == words).all(axis=1)
        row = np.full(n, -1)
        row[slot[member]] = np.flatnonzero(member)
        others = np.flatnonzero(~member)
        row = np.append(row, others)
        row = pa.array(row, mask=row < 0)
        nothing = lambda name: pa.nulls(len(others), new.schema.field(name).type)
        old = {name: pa.concat_arrays([held[name], nothing(name)]) if n else nothing(name) for name in FACTS}
        digests = new["digest"].combine_chunks().take(pa.array(others))
        return pa.table({"digest": pa.concat_arrays([held["digest"], digests]) if n else digests,
                         **{f"held_{name}": values for name, values in old.items()},
                         **{f"new_{name}": new[name].combine_chunks().take(row) for name in FACTS}})

    return arrived.groupBy("shard").cogroup(index.groupBy("shard")).applyInArrow(match, f"digest binary, {facts}")


def find_copies(docs: DataFrame, already_stored: Column, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept and text_sha256.

    Documents whose texts are equal byte for byte form a group.  Its document
    with the largest id is kept, whether it was ``already_stored`` (a condition
    on the rows) or is new.  A null text counts as empty.  Of repeated rows
    with one id exactly one is kept.  A null id is smaller than any other, and
    a null condition means new.  Other columns are ignored, and an empty table
    gives no rows.
    """
    digests = stored(docs.select(
        F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"), F.coalesce(already_stored, F.lit(False)).alias("old"),
        F.unhex(F.sha2(F.coalesce(F.col(text_col), F.lit("")).cast("binary"), 256)).alias("digest")), "digests")
    shards = 1 + digests.count() // SHARD_DIGESTS
    groups = look_up(summed(digests.where("NOT old"), shards), build_index(summed(digests.where("old"), shards)))
    held, new = (F.when(F.col(f"{side}_row").isNotNull(), F.struct(F.col(f"{side}_id").alias("id"), F.col(f"{side}_row").alias("row")))
                 for side in ("held", "new"))
    groups = groups.select("digest", F.greatest(held, new).alias("best"),
                           (F.coalesce("held_copies", F.lit(0)) + F.coalesce("new_copies", F.lit(0))).alias("group_size"))
    return digests.join(groups, "digest").select(
        F.col("id").alias("doc_id"), F.col("best.id").alias("keep_id"), "group_size", (F.col("row") == F.col("best.row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def copy_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact copies in the ``documents`` table; the older half of its id range counts as stored, the rest as new."""
    docs = read_table(spark, tables_dir, "documents")
    first, last = docs.agg(F.min("doc_id"), F.max("doc_id")).first()
    return find_copies(docs, F.col("doc_id") <= ((first or 0) + (last or 0)) // 2)
