"""Word vectors learned from the company words keep, with the vocabulary spread over the cluster.

Each round gives every word the mean vector of the words around its
occurrences, then centres and rescales all vectors so that they stay apart.
Words found in the same surroundings end up close together: the rounds are a
power iteration that finds the strongest directions of the co-occurrence table
without building it.

The corpus is stored once, compressed, in parts of bounded size.  In a round
each part fetches the vectors of its own words by a join and returns one sum for
each, so no task and no driver ever holds the vocabulary, and the result doesn't
depend on how the parts are cut.  Large parts share more of their words, which
keeps the joins small; their tokens are worked through a block at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.ml.features import TOKENS_AT_ONCE, numbered_tokens, tokens
from quarry.storage import cut_lineage

#: Words on either side that count as company; the word itself is counted too.
WINDOW = 5
ROUNDS = 6
PART_TOKENS = 32_000_000


def _packed(places: np.ndarray) -> bytes:
    """The numbers compressed, all first bytes before all second ones and so on, as high bytes are mostly zero."""
    return pa.compress(places.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True)


def _unpacked(packed: pa.Buffer, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed, 4 * n, "zstd"), np.uint8).reshape(4, n)
    return np.ascontiguousarray(planes.T).view("<i4").ravel()


def corpus_parts(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The stored corpus: part, keys and lengths of its documents, its distinct words, and each token's place among them."""
    texts = tokens(docs, text).select(key, "tokens")

    def joined(keys: list[pa.Array], lengths: list[np.ndarray], coded: list[pa.DictionaryArray]) -> pa.RecordBatch:
        shared = pa.chunked_array(coded).unify_dictionaries().chunks
        lists = [pa.concat_arrays(keys), pa.array(np.concatenate(lengths), pa.int32()), shared[0].dictionary]
        places = _packed(np.concatenate([c.indices.to_numpy() for c in shared]))
        return pa.RecordBatch.from_arrays([*(pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in lists),
                                           pa.array([places], pa.binary())], ["keys", "lengths", "words", "places"])

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for part, row, word, names in numbered_tokens(batches):
            if held and size + len(word) > PART_TOKENS:
                yield joined(*zip(*held))
                held, size = [], 0
            coded = pa.DictionaryArray.from_arrays(pa.array(word, pa.int32()), names)
            held.append((part.column(0), np.bincount(row, minlength=part.num_rows), coded))
            size += len(word)
        if held:
            yield joined(*zip(*held))

    schema = f"keys array<{texts.schema[key].dataType.simpleString()}>, lengths array<int>, words array<string>, places binary"
    return cut_lineage(texts.mapInArrow(cut, schema).withColumn("part", F.monotonically_increasing_id()))


def _items(part: pa.Table, name: str) -> pa.Array:
    return part[name].combine_chunks().flatten()


def _blocks(part: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Lengths of some of the part's documents and the places of their tokens, about ``TOKENS_AT_ONCE`` of them."""
    lengths = _items(part, "lengths").to_numpy()
    ends = np.cumsum(lengths, dtype=np.int64)
    places = _unpacked(part["places"][0].as_buffer(), int(ends[-1]))
    start = before = 0
    while start < len(lengths):
        stop = max(start + 1, int(np.searchsorted(ends, before + TOKENS_AT_ONCE, side="right")))
        yield lengths[start:stop], places[before:ends[stop - 1]]
        start, before = stop, int(ends[stop - 1])


def _fetched(part: pa.Table, vectors: pa.Table, names: list[str]) -> np.ndarray:
    """The vectors of the part's words, a row for each."""
    out = np.zeros((len(_items(part, "words")), len(names)))
    out[vectors["place"].to_numpy()] = np.stack([vectors[n].to_numpy() for n in names], axis=1)
    return out


def _with_vectors(parts: DataFrame, vectors: DataFrame | None, names: list[str]):
    """Each part beside the vectors of its words; without any yet, they are drawn from the words' hashes."""
    wanted = parts.select(F.col("part").alias("owner"), F.posexplode("words").alias("place", "word"))
    if vectors is None:
        drawn = [(F.xxhash64("word", F.lit(i)) / F.lit(2.0**63)).alias(n) for i, n in enumerate(names)]
        fetched = wanted.select("owner", "place", *drawn)
    else:
        fetched = wanted.join(vectors, "word").select("owner", "place", *names)
    return parts.groupBy("part").cogroup(fetched.groupBy("owner"))


def learn_vectors(parts: DataFrame, size: int = 3, rounds: int = ROUNDS) -> DataFrame:
    """A row for each word of the corpus: word and its vector in the columns v0, v1 and so on."""
    names = [f"v{i}" for i in range(size)]

    def company(part: pa.Table, vectors: pa.Table) -> pa.Table:
        known = _fetched(part, vectors, names)
        sums = np.zeros((1 + size, len(known)))
        for lengths, place in _blocks(part):
            end = np.repeat(np.cumsum(lengths), lengths)
            at = np.arange(len(place))
            low, high = np.maximum(at - WINDOW, end - np.repeat(lengths, lengths)), np.minimum(at + WINDOW + 1, end)
            before = np.vstack([np.zeros(size), np.cumsum(known[place], axis=0)])
            around = before[high] - before[low]
            for total, x in zip(sums, (high - low, *around.T)):
                total += np.bincount(place, x, len(known))
        return pa.table([_items(part, "words"), *map(pa.array, sums)], ["word", "n", *names])

    vectors = None
    for _ in range(rounds):
        summed = _with_vectors(parts, vectors, names).applyInArrow(company, "word string" + "".join(f", {c} double" for c in ["n", *names]))
        means = cut_lineage(summed.groupBy("word").agg(F.sum("n").alias("n"), *((F.sum(n) / F.sum("n")).alias(n) for n in names)))
        products = [F.sum(F.col("n") * F.col(a) * F.col(b)) for a in names for b in names]
        total, *figures = means.agg(F.sum("n"), *(F.sum(F.col("n") * F.col(n)) for n in names), *products).first()
        if not total:
            return means.drop("n")
        centre, spread = np.array(figures[:size]) / total, np.array(figures[size:]).reshape(size, size) / total
        strength, direction = np.linalg.eigh(spread - np.outer(centre, centre))
        kept = strength > 1e-12 * max(1.0, strength.max())
        scale = direction[:, kept] / np.sqrt(strength[kept]) @ direction[:, kept].T
        vectors = means.select("word", *(sum(((F.col(n) - float(centre[j])) * float(scale[j, i]) for j, n in enumerate(names)), F.lit(0.0))
                                         .alias(names[i]) for i in range(size)))
    return vectors


def document_vectors(docs: DataFrame, size: int = 3, rounds: int = ROUNDS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, vector): the mean vector of each document's tokens, zeros without any.

    Vectors are learned for all words of all documents, however rare.
    """
    parts = corpus_parts(docs, key, text)
    names = [f"v{i}" for i in range(size)]

    def average(part: pa.Table, vectors: pa.Table) -> pa.Table:
        known, means = _fetched(part, vectors, names), []
        for lengths, place in _blocks(part):
            row = np.repeat(np.arange(len(lengths)), lengths)
            sums = np.stack([np.bincount(row, x, len(lengths)) for x in known[place].T], axis=1)
            means.append(sums / np.maximum(1, lengths)[:, None])
        return pa.table([_items(part, "keys"), pa.FixedSizeListArray.from_arrays(np.concatenate(means).ravel(), size).cast(pa.list_(pa.float64()))],
                        [key, "vector"])

    return _with_vectors(parts, learn_vectors(parts, size, rounds), names).applyInArrow(
        average, f"{key} {docs.schema[key].dataType.simpleString()}, vector array<double>")
