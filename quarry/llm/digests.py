"""SHA-256 of many joined texts, without holding them together."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EMPTY_SHA256 = hashlib.sha256().hexdigest()


def joined_sha256(parts: DataFrame, key: str, order: str, text: str, separator: str) -> DataFrame:
    """(key, sha256) of each key's texts, joined by ``separator`` in the given order.

    The sorted texts stream through the hash, so a task's memory does not
    depend on how many a key has.  Neither the key nor a text may be null.
    """
    rows = parts.select(key, order, text).repartition(key).sortWithinPartitions(key, order).select(key, text)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest, type_ = None, None, None
        for batch in batches:
            type_ = batch.column(0).type
            keys, found = [], []
            for k, t in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()):
                if digest is None or k != current:
                    if digest is not None:
                        keys.append(current)
                        found.append(digest.hexdigest())
                    current, digest = k, hashlib.sha256(t)
                else:
                    digest.update(separator.encode())
                    digest.update(t)
            yield pa.RecordBatch.from_arrays([pa.array(keys, type_), pa.array(found, pa.string())], names=[key, "sha256"])
        if digest is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], type_), pa.array([digest.hexdigest()])], names=[key, "sha256"])

    return rows.mapInArrow(run, f"{key} {rows.schema[key].dataType.simpleString()}, sha256 string")
