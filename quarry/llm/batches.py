"""Whole texts as UTF-8 bytes inside Arrow tasks, and the ways to cut them into words.

``mapInArrow`` hands a task record batches of thousands of rows.  The helpers
here split them into slices of bounded size, so a task's memory depends on the
slice and on the longest single text, not on the table.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SLICE_BYTES = 4_000_000

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
#: Letters a-z (upper case folded), digits and every non-ASCII byte stay; all else separates words.
_ALPHANUMERIC = bytes(c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in _LOWER)
#: All ASCII white space becomes a plain space.
_SPACED = bytes(32 if 9 <= b <= 13 else c for b, c in enumerate(_LOWER))


def alphanumeric_words(text: bytes) -> list[bytes]:
    """Words of ASCII letters (folded to lower case), digits and non-ASCII characters."""
    return text.translate(_ALPHANUMERIC).split()


def fold_words(text: bytes) -> bytes:
    """The text with A-Z folded to lower case and every ASCII white space as a plain space."""
    return text.translate(_SPACED)


def texts_of(column: pa.Array) -> list[bytes]:
    """The column's texts as UTF-8 bytes; a null is an empty text."""
    return column.cast(pa.binary()).fill_null(b"").to_pylist()


def slices(batches: Iterable[pa.RecordBatch], text: int | str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose texts take about ``limit`` bytes; a longer text comes alone."""
    for batch in batches:
        column = batch.column(text)
        ends = np.cumsum(np.asarray(pa.compute.binary_length(column).fill_null(0), dtype=np.int64))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def release_memory() -> None:
    """Gives free memory back to the system: worker processes outlive their tasks and would keep it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
    if trim:
        trim(0)


def map_batches(df: DataFrame, work: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: str | StructType) -> DataFrame:
    """``mapInArrow`` with tasks that release what earlier ones left, and the memory of their own batches when they end."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        yield from work(batches)
        release_memory()

    return df.mapInArrow(run, schema)


def map_texts(docs: DataFrame, id_col: str, text_col: str, schema: str,
              work: Callable[[pa.Array, list[bytes]], dict | None], limit: int = SLICE_BYTES) -> DataFrame:
    """Runs ``work(ids, texts)`` over slices of about ``limit`` bytes of text; it returns the output columns in order."""
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 1, limit):
            columns = work(part.column(0), texts_of(part.column(1)))
            if columns is not None:
                yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in
                                                  (columns[n] for n in names)], names=names)

    return map_batches(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")), run, schema)


def bucket(id_col: str | Column, divisor: int) -> Column:
    """``crc32`` of the id written as text, modulo ``divisor``: a fold that never changes."""
    return F.crc32(F.col(id_col).cast("string") if isinstance(id_col, str) else id_col) % divisor
