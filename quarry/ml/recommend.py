"""Recommendations from a factorization of ratings, for ids of any size.

``pyspark.ml`` takes ids up to 2**31 - 1 only.  Ids are therefore numbered
first, and a table of (id, number) leads back from the factors.

The top products of a vector are found exactly without multiplying all pairs.
Candidates are sorted by length and cut into blocks.  The first block, with the
longest vectors, gives every query a score that its top ones reach at least.
No product exceeds the product of the lengths, so later blocks are skipped from
the one on whose longest vector cannot reach that score.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.relational import global_positions
from quarry.storage import cut_lineage

#: Candidates that are scored together, and queries that meet a block in one task.
BLOCK_CANDIDATES = 4096
GROUP_QUERIES = 50_000


def numbered(rows: DataFrame, column: str) -> DataFrame:
    """(column, number) for the distinct values, numbered from 1 in their order."""
    return global_positions(rows.select(column).distinct(), [F.col(column)], "number").select(column, F.col("number").cast("int").alias("number"))


def inner_product(a: str, b: str) -> Column:
    parts = F.zip_with(F.col(a).cast("array<double>"), F.col(b).cast("array<double>"), lambda x, y: x * y)
    return F.aggregate(parts, F.lit(0.0), lambda total, x: total + x)


@dataclass(frozen=True)
class RatingModel:
    """Factors of users (user_id, features) and items (item_id, features)."""

    users: DataFrame
    items: DataFrame

    @classmethod
    def fit(cls, ratings: DataFrame, rank: int = 10, max_iter: int = 10, reg: float = 0.01, seed: int = 1) -> RatingModel:
        """Factors of ratings (user_id, item_id, rating); the ids may be any numbers or texts."""
        users, items = (cut_lineage(numbered(ratings, c)) for c in ("user_id", "item_id"))
        rows = ratings.join(users.withColumnRenamed("number", "user"), "user_id").join(items.withColumnRenamed("number", "item"), "item_id")
        model = ALS(rank=rank, maxIter=max_iter, regParam=reg, userCol="user", itemCol="item", ratingCol="rating", seed=seed).fit(
            rows.select("user", "item", "rating"))
        back = lambda factors, ids, c: factors.join(ids, factors["id"] == ids["number"]).select(c, "features")
        return cls(back(model.userFactors, users, "user_id"), back(model.itemFactors, items, "item_id"))

    def predict(self, rows: DataFrame) -> DataFrame:
        """The rows whose user and item are both known, with ``prediction``."""
        known = rows.join(self.users.withColumnRenamed("features", "_u"), "user_id").join(self.items.withColumnRenamed("features", "_i"), "item_id")
        return known.withColumn("prediction", inner_product("_u", "_i")).drop("_u", "_i")


def matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten(), np.float64).reshape(len(column), -1 if len(column) else 0)


@dataclass(frozen=True)
class ProductSearch:
    """Queries after the first block of candidates, and the blocks that the rest of the search needs."""

    first: DataFrame
    later: DataFrame
    kinds: dict[str, str]

    def pairs(self) -> int:
        """Products that the whole search computes after the first block."""
        scored = self.first.select("query", F.explode(F.sequence(F.lit(1), F.col("blocks"))).alias("block")).where("block > 1")
        return scored.join(self.later.groupBy("block").count(), "block").agg(F.sum("count")).first()[0] or 0


def plan_search(queries: DataFrame, candidates: DataFrame, k: int, block: int = BLOCK_CANDIDATES) -> ProductSearch:
    """Scores every query against the longest candidates; ``blocks`` says how many blocks it has to see in all."""
    query, candidate = queries.columns[0], candidates.columns[0]
    kinds = {"query": queries.schema[query].dataType.simpleString(), "candidate": candidates.schema[candidate].dataType.simpleString()}
    sized = candidates.select(F.col(candidate).alias("candidate"), F.col("features").cast("array<double>").alias("features")) \
        .withColumn("size", F.sqrt(inner_product("features", "features")))
    placed = cut_lineage(global_positions(sized, [F.desc("size"), F.asc("candidate")]).withColumn(
        "block", F.ceil(F.col("position") / block).cast("int")))
    # One number per block, and the first block itself, which the block size bounds.
    longest = np.array([r[1] for r in placed.groupBy("block").agg(F.max("size")).orderBy("block").collect()])
    head = placed.where("block = 1").orderBy("position").select("candidate", "features").toArrow().combine_chunks()
    top = queries.sparkSession.sparkContext.broadcast((longest, head["candidate"].combine_chunks(), matrix(head["features"].combine_chunks())))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        longest, ids, vectors = top.value
        for batch in batches:
            own = matrix(batch.column(1))
            if not len(own) or not len(ids):
                continue
            scores = own @ vectors.T
            n = min(k, len(ids))
            floor = -np.partition(-scores, n - 1, axis=1)[:, n - 1] if n == k else np.full(len(own), -np.inf)
            # A little more than the bound, as rounding may put a product slightly above it.
            reach = np.sqrt((own ** 2).sum(axis=1))[:, None] * longest * (1 + 1e-9) + 1e-12
            row, column = np.nonzero(scores >= floor[:, None])
            found = pa.StructArray.from_arrays([ids.take(pa.array(column)), pa.array(scores[row, column])], ["candidate", "score"])
            offsets = pa.array(np.searchsorted(row, np.arange(len(own) + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(floor), pa.array((reach >= floor[:, None]).sum(axis=1), pa.int32()),
                 pa.ListArray.from_arrays(offsets, found)], names=["query", "features", "floor", "blocks", "found"])

    rows = queries.select(F.col(query).alias("query"), F.col("features").cast("array<double>").alias("features"))
    schema = f"query {kinds['query']}, features array<double>, floor double, blocks int, found array<struct<candidate:{kinds['candidate']},score:double>>"
    return ProductSearch(cut_lineage(rows.mapInArrow(score, schema)), placed.where("block > 1").select("block", "candidate", "features"), kinds)


def top_products(queries: DataFrame, candidates: DataFrame, k: int, block: int = BLOCK_CANDIDATES) -> DataFrame:
    """(id of the query, rank, id of the candidate, score): the ``k`` largest inner products of each query, exactly.

    Both tables hold an id and its ``features``.  Equal scores are ranked by the candidate's id.
    """
    plan = plan_search(queries, candidates, k, block)
    groups = 1 + plan.first.count() // GROUP_QUERIES
    asked = plan.first.where("blocks > 1").select("query", "features", "floor", F.pmod(F.xxhash64("query"), F.lit(groups)).cast("int").alias("part"),
                                                  F.explode(F.sequence(F.lit(2), F.col("blocks"))).alias("block"))
    offered = plan.later.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))

    def score(key: tuple, asked: pa.Table, offered: pa.Table) -> pa.Table:
        asked, offered = asked.combine_chunks(), offered.combine_chunks()
        parts = []
        if asked.num_rows and offered.num_rows:
            vectors = matrix(offered["features"].combine_chunks())
            own, floor = matrix(asked["features"].combine_chunks()), asked["floor"].to_numpy()
            for at in range(0, len(own), 1024):
                scores = own[at:at + 1024] @ vectors.T
                row, column = np.nonzero(scores >= floor[at:at + 1024, None])
                parts.append((row + at, column, scores[row, column]))
        row, column, scores = (np.concatenate(x) for x in zip(*parts)) if parts else (np.zeros(0, int), np.zeros(0, int), np.zeros(0))
        return pa.table({"query": asked["query"].take(pa.array(row)), "candidate": offered["candidate"].take(pa.array(column)), "score": scores})

    later = asked.groupBy("block", "part").cogroup(offered.groupBy("block", "part")).applyInArrow(
        score, f"query {plan.kinds['query']}, candidate {plan.kinds['candidate']}, score double")
    found = plan.first.select("query", F.explode("found").alias("f")).select("query", "f.*").union(later)
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "candidate"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select(
        F.col("query").alias(queries.columns[0]), "rank", F.col("candidate").alias(candidates.columns[0]), "score")
