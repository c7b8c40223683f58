"""Bounded samples of labelled documents for fitting small models on Spark's driver.

A sample takes the labelled ids with the smallest hash, so it is the same on
every run and cluster, and its size is a parameter that does not grow with the
corpus.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.batches import map_texts


def smallest_hashes(labels: DataFrame, rows: int) -> DataFrame:
    """``rows`` rows of (doc_id, label), the same ones at every call."""
    return labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)


def smallest_hashes_per_label(labels: DataFrame, rows: int) -> DataFrame:
    """``rows`` rows of (doc_id, label), shared evenly among the labels; what a rare one leaves goes to the others."""
    sizes = labels.groupBy("label").agg(F.count("*").alias("size"))
    place = F.xxhash64("doc_id")
    # About twice the rows that a label can give, so that ranking a common label takes no more than that.
    near = labels.join(F.broadcast(sizes), "label").where((place / 2.0**64 + 0.5) * F.col("size") < 2 * rows + 50)
    turn = F.row_number().over(Window.partitionBy("label").orderBy(place, "doc_id"))
    return near.select("doc_id", "label", turn.alias("turn")).orderBy("turn", place, "doc_id").limit(rows).select("doc_id", "label")


def labelled_features(docs: DataFrame, sample: DataFrame, features: Callable[[bytes], np.ndarray], *,
                      id_col: str = "doc_id", text_col: str = "text") -> tuple[np.ndarray, np.ndarray]:
    """Feature rows and labels of the sampled documents, ordered by id.

    ``sample`` holds (doc_id, label) in as many rows as the caller's bound
    allows, so it is small enough to broadcast and to collect.
    """
    labels = {r.doc_id: r.label for r in sample.collect()}
    chosen = sample.sparkSession.createDataFrame([(i,) for i in labels], f"{id_col} long")

    def compute(ids: pa.Array, texts: list[bytes]) -> dict:
        return {"doc_id": ids.cast(pa.int64()),
                "features": pa.array([features(t).astype("<f4").tobytes() for t in texts], pa.binary())}

    found = map_texts(docs.select(id_col, text_col).join(F.broadcast(chosen), id_col, "left_semi"), id_col, text_col,
                      "doc_id long, features binary", compute)
    rows = sorted((r.doc_id, bytes(r.features)) for r in found.collect())
    x = np.array([np.frombuffer(f, "<f4") for _, f in rows])
    return x, np.array([labels[i] for i, _ in rows])
