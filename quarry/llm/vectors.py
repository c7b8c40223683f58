"""Nearest neighbours by inner product, searched on one bit per dimension.

A vector is rotated at random and only the signs of its coordinates are kept,
packed into bits, with two numbers: its length and how well the signs agree
with its direction.  From these the inner product with any query follows up to
an error that is known in advance, because the rotation spreads it evenly.  The
original vectors are compared only where the estimate plus its error could
still reach the nearest ones of a query.  Queries are compared in groups: a
matrix product covers the vectors that any query of the group asks for, and only
what can be among the nearest after that is scored exactly.

Queries meet codes in blocks of bounded size, so every query sees every code
and no task holds more than one block of each.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

NEAREST = 20
#: Width of the error bound in standard deviations of the estimate's error.
ERROR_WIDTH = 2.5
QUERY_BLOCK, CODE_BLOCK = 2_000, 20_000
#: Queries compared with a block of codes at once.
AT_ONCE = 128


def rotation(dimensions: int, seed: int = 11) -> np.ndarray:
    """The same random rotation for all vectors of a length."""
    return np.linalg.qr(np.random.default_rng([seed, dimensions]).normal(size=(dimensions, dimensions)))[0]


def lengths(vectors: np.ndarray) -> np.ndarray:
    """Euclidean lengths, without overflow on the way."""
    largest = np.abs(vectors).max(axis=1)
    return np.linalg.norm(vectors / largest[:, None], axis=1) * largest


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs of the rotated vectors, their lengths, and the inner product of signs and direction."""
    length = lengths(vectors)
    turned = vectors / length[:, None] @ rotation(vectors.shape[1])
    return np.packbits(turned > 0, axis=1), length, np.abs(turned).sum(axis=1) / np.sqrt(vectors.shape[1])


def estimate(bits: np.ndarray, length: np.ndarray, agreement: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated inner products with queries of length 1 (a row for each), and the error of each code's estimate."""
    d = queries.shape[1]
    signs = np.unpackbits(bits, axis=1, count=d).astype(np.float32) * 2 - 1
    scale = (length / agreement).astype(np.float32)
    turned = (queries @ rotation(d) / np.sqrt(d)).astype(np.float32)
    spread = ERROR_WIDTH * np.sqrt(np.maximum(0, 1 - agreement**2) / max(1, d - 1)).astype(np.float32) * scale
    return turned @ signs.T * scale, spread


def inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Products of each query with the vector in the same row.

    They are added up in the order of dimensions, so that equal vectors score equally.
    """
    total = np.zeros(len(queries))
    for q, v in zip(queries.T, vectors.T):
        total += q * v
    return total


def possible_best(candidates: np.ndarray, queries: np.ndarray, vectors: np.ndarray, largest: np.ndarray, k: int) -> np.ndarray:
    """The candidates (a row of flags for each query) that can be among the query's k best.

    One matrix product serves all the queries.  It rounds otherwise than
    ``inner_products``, so all within both rounding errors of the k-th best stay.
    ``largest`` bounds each query's products; where they overflow, all stay.
    """
    asked = np.flatnonzero(candidates.any(axis=0))
    if len(asked) <= k:
        return candidates
    rough = np.where(candidates[:, asked], queries @ vectors[asked].T, -np.inf)
    rounding = 4 * queries.shape[1] * largest * np.finfo(float).eps + np.finfo(float).tiny
    worse = rough < (np.partition(rough, -k, axis=1)[:, -k] - rounding)[:, None]
    left = candidates.copy()
    left[:, asked] &= ~worse
    return left


def nearest(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, code: tuple,
            k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best candidates of each query as (query row, candidate row, score)."""
    bits, length, agreement = code
    found, longest, sizes = [], length.max(), lengths(queries)
    for at in range(0, len(queries), AT_ONCE):
        some, size = queries[at:at + AT_ONCE], sizes[at:at + AT_ONCE]
        asked = some / size[:, None]
        guess, error = estimate(bits, length / longest, agreement, asked)
        own = query_ids[at:at + AT_ONCE, None] == ids
        guess[own] = -np.inf
        least = floor = np.full(len(some), -np.inf)
        if len(ids) > k:  # the k best estimates tell which score and which estimate can still matter
            first = np.argpartition(-guess, k, axis=1)[:, :k]
            row, column = np.repeat(np.arange(len(some)), k), first.ravel()
            floor, least = (np.where(own[row, column], -np.inf, inner_products(q[row], v)).reshape(first.shape).min(axis=1)
                            for q, v in ((some, vectors[column]), (asked, vectors[column] / longest)))
        candidates = (guess + error >= least[:, None] - 1e-6) & ~own
        row, column = np.nonzero(possible_best(candidates, some, vectors, size * longest, k))
        parts = np.array_split(np.arange(len(row)), 1 + len(row) // 10_000)
        score = np.concatenate([inner_products(some[row[p]], vectors[column[p]]) for p in parts])
        good = score >= floor[row]
        row, column, score = row[good], column[good], score[good]
        order = np.lexsort((ids[column], -score, row))
        row = row[order]
        best = np.arange(len(row)) - np.searchsorted(row, row) < k
        found.append((row[best] + at, column[order][best], score[order][best]))
    return tuple(map(np.concatenate, zip(*found)))


def usable_vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(vec_id, vector): rows with an id and a finite vector other than zero, one for each id."""
    whole = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (table.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & whole & F.exists(vector_col, lambda x: x != 0))
            .groupBy(F.col(id_col).cast("long").alias("vec_id"))
            .agg(F.min(F.col(vector_col).cast("array<double>")).alias("vector")))


def build_index(table: DataFrame, *, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Codes of all usable vectors: vec_id, vector, bits, length and agreement."""
    def run(batches):
        for batch in batches:
            sizes = np.asarray(pa.compute.list_value_length(batch.column(1)))
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                bits, length, agreement = encode(matrix(part.column(1)))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(map(bytes, bits), pa.binary()), pa.array(length),
                                                  pa.array(agreement)], names=["vec_id", "vector", "bits", "length", "agreement"])

    return usable_vectors(table, id_col, vector_col).mapInArrow(
        run, "vec_id long, vector array<double>, bits binary, length double, agreement double")


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Lists of one length as the rows of a matrix."""
    return np.asarray(column.flatten() if isinstance(column, pa.Array) else pa.concat_arrays(
        [c.flatten() for c in column.chunks])).reshape(len(column), -1)


def search(index: DataFrame, queries: DataFrame, k: int = NEAREST) -> DataFrame:
    """The k indexed vectors with the largest inner product for each query: query_id, rank, vec_id and score.

    ``queries`` are rows of an index.  A query's own id is no candidate, and
    only vectors of the query's length are.  Equal scores are ranked by id; a
    query with fewer than k candidates gets them all, one without any has no rows.
    """
    n_queries, n_codes = queries.count(), index.count()
    query_blocks, code_blocks = 1 + n_queries // QUERY_BLOCK, 1 + n_codes // CODE_BLOCK
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = queries.select("vec_id", "vector", block(query_blocks).alias("q"), F.size("vector").alias("d")).withColumn("c", every(code_blocks))
    codes = index.select("*", block(code_blocks).alias("c"), F.size("vector").alias("d")).withColumn("q", every(query_blocks))
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])

    def compare(asked: pa.Table, codes: pa.Table) -> pa.Table:
        if not asked.num_rows or not codes.num_rows:
            return schema.empty_table()
        bits = np.frombuffer(b"".join(codes["bits"].to_pylist()), np.uint8).reshape(codes.num_rows, -1)
        ids, query_ids = codes["vec_id"].to_numpy(), asked["vec_id"].to_numpy()
        row, column, score = nearest(query_ids, matrix(asked["vector"]), ids, matrix(codes["vector"]),
                                     (bits, codes["length"].to_numpy(), codes["agreement"].to_numpy()), k)
        return pa.table([query_ids[row], ids[column], score], schema=schema)

    best = asked.groupBy("q", "c", "d").cogroup(codes.groupBy("q", "c", "d")).applyInArrow(
        compare, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def neighbour_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector among all vectors."""
    index = build_index(read_table(spark, tables_dir, "embeddings"))
    return search(index, index.where("vec_id % 20 = 0"))
