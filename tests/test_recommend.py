"""Rating factors for large ids, and the exact search for top products against all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.ml.recommend import RatingModel, plan_search, top_products


def vectors(spark, ids, rows):
    return spark.createDataFrame([(i, [float(x) for x in row]) for i, row in zip(ids, rows)], "id long, features array<float>")


def all_products(queries: np.ndarray, candidates: np.ndarray, k: int) -> list[tuple]:
    found = []
    for q, scores in enumerate(queries.astype(float) @ candidates.astype(float).T):
        best = sorted(range(len(scores)), key=lambda c: (-round(scores[c], 9), c))[:k]
        found += [(q, n + 1, c, pytest.approx(scores[c])) for n, c in enumerate(best)]
    return found


@pytest.mark.parametrize("block", [7, 50, 4096])
def test_top_products_equal_brute_force(spark, block):
    rng = np.random.default_rng(3)
    queries = rng.integers(-3, 4, (40, 5))
    queries[0] = 0
    candidates = (rng.integers(-3, 4, (300, 5)) * rng.choice([1, 1, 1, 5], 300)[:, None])
    found = top_products(vectors(spark, range(40), queries).withColumnRenamed("id", "a"), vectors(spark, range(300), candidates), 10, block)
    assert found.columns == ["a", "rank", "id", "score"]
    assert sorted(map(tuple, found.collect()), key=lambda r: r[:2]) == all_products(queries, candidates, 10)


def test_short_candidates_are_skipped(spark):
    rng = np.random.default_rng(4)
    candidates = rng.normal(size=(2000, 4)) * np.exp(rng.normal(size=2000))[:, None]
    plan = plan_search(vectors(spark, range(100), rng.normal(size=(100, 4))), vectors(spark, range(2000), candidates), 5, 100)
    assert plan.pairs() < 100 * 1900 / 2


def test_few_or_no_candidates(spark):
    queries = vectors(spark, [1, 2], [[1, 0], [0, 1]])
    two = vectors(spark, [5, 6], [[1, 1], [2, 1]])
    assert sorted(map(tuple, top_products(queries.withColumnRenamed("id", "q"), two, 10).collect())) == [
        (1, 1, 6, 2.0), (1, 2, 5, 1.0), (2, 1, 5, 1.0), (2, 2, 6, 1.0)]
    assert top_products(queries.withColumnRenamed("id", "q"), two.where("false"), 3).count() == 0


def test_ids_of_any_size(spark):
    ratings = spark.range(400).select((F.col("id") % 20 + 2**40).alias("user_id"), F.concat(F.lit("item "), F.floor(F.col("id") / 20)).alias("item_id"),
                                      (1 + F.col("id") % 5).cast("float").alias("rating"))
    model = RatingModel.fit(ratings)
    found = model.predict(ratings).agg(F.count("*"), F.avg(F.abs(F.col("prediction") - F.col("rating")))).first()
    assert found[0] == 400 and found[1] < 0.1
    assert top_products(model.users, model.items, 3).count() == 60
    assert model.predict(spark.createDataFrame([(1, "item 1")], "user_id long, item_id string")).count() == 0
