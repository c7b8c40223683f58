"""Packs tokenized documents into training sequences of one fixed length.

A document longer than a sequence is first cut into full windows, which are
complete sequences by themselves.  The remaining piece of each document goes to
the open sequence with the least room that still holds it, longest pieces
first (best-fit decreasing).  A segment tree over the remaining room finds that
sequence in a logarithmic number of steps.

Pieces are dealt at random over shards and every shard is packed on its own, so
no task sees more than its share.  A shard leaves a few sequences partly empty,
which its size makes negligible.
"""

from __future__ import annotations

import os
import re
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm.batches import map_texts, release_memory
from quarry.sources.tables import read_table

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
#: Text whose pieces one shard holds on average.
SHARD_BYTES = 16_000_000
#: Distinct words whose ids a Python worker remembers from task to task; the memory is emptied when full,
#: and when all texts are encoded.
REMEMBERED_WORDS = 800_000
#: Text encoded at once, which takes about fifteen times its size in memory; a longer document is not cut.
ENCODED_BYTES = 1_000_000
#: New words encoded in one text.
WORDS_AT_ONCE = 20_000


class WordEncoder:
    """Token ids of whole texts for a tokenizer that never joins characters across white space.

    Such a tokenizer gives a text the ids of its words in order, so each
    distinct word is encoded once and looked up afterwards.  It also keeps
    letters apart from digits and punctuation, so words end there too, which
    leaves fewer distinct ones.  Apostrophes and the signs of special tokens are
    never cut off, as the tokenizer may read them together with letters.

    A word of Latin letters goes straight to the tokenizer's model, spelled as
    the tokenizer would hand it over.  Other new words are encoded in one text,
    with a bar after each to tell them apart.
    """

    BAR = "|"
    LATIN = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
    #: Kinds of bytes; only a letter and a sign next to each other add up to ``CUT``.
    OTHER, LETTER, SIGN, CUT, SPACE = range(5)

    def __init__(self, path: str, remembered: int = REMEMBERED_WORDS):
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.remembered = remembered
        prepare = self.tokenizer.normalizer.normalize_str if self.tokenizer.normalizer else str
        split = self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.spelling = {ord(c): split(prepare(c))[0][0] for c in map(chr, range(256)) if self.LATIN.match(c)}
        kept = "'" + "".join(t.content for t in self.tokenizer.get_added_tokens_decoder().values())
        self.kinds = np.array([self.SPACE if c.isspace() else self.LETTER if c.isalpha() else self.OTHER
                               if c in kept.encode() else self.SIGN for c in (bytes([b]) for b in range(128))]
                              + [self.OTHER] * 128, np.uint8)
        self.forget()

    def forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.ids, self.ends = np.zeros(0, "<u4"), np.zeros(1, np.int64)

    def lookup(self, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the numbered words in a row, and where each word's ids end."""
        start = self.ends[which]
        length = self.ends[which + 1] - start
        ends = np.cumsum(length)
        return self.ids[np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - ends + length, length)], ends

    def remember(self, words: list[bytes], ids: np.ndarray, ends: np.ndarray) -> None:
        self.known.update(zip(words, range(len(self.ends) - 1, len(self.ends) - 1 + len(words))))
        self.ids, self.ends = np.append(self.ids, ids), np.append(self.ends, ends + self.ends[-1])

    def encode_text(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def learn(self, words: list[bytes]) -> None:
        single, ids, ends, others = [], [], [], []
        for word in words:
            text = word.decode()
            if self.LATIN.fullmatch(text):
                ids += [token.id for token in self.model.tokenize(text.translate(self.spelling))]
            elif self.BAR in text:
                ids += self.encode_text(text).tolist()
            else:
                others.append(word)
                continue
            single.append(word)
            ends.append(len(ids))
        self.remember(single, np.array(ids, "<u4"), np.array(ends, np.int64))
        for at in range(0, len(others), WORDS_AT_ONCE):
            part = others[at:at + WORDS_AT_ONCE]
            found = self.encode_text(b" | ".join(part).decode() + " |")
            bars = np.flatnonzero(found == self.encode_text(self.BAR)[0])
            self.remember(part, np.delete(found, bars), bars - np.arange(len(bars)))

    def cut(self, texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
        """The words of all texts in a row, and how many there are up to the end of each text.

        Every white space character ends a word, which may be empty.
        """
        joined = np.frombuffer(b"".join([part for text in texts for part in (text, b" ")]), np.uint8)
        kind = self.kinds[joined]
        accented = np.flatnonzero(joined[:-1] == 0xC3)  # the first of two bytes for the letters À to ÿ, × and ÷
        accented = accented[(joined[accented + 1] | 0x20) != 0xB7]
        kind[accented] = kind[accented + 1] = self.LETTER
        space = kind == self.SPACE
        last = space.copy()
        last[:-1] |= kind[:-1] + kind[1:] == self.CUT
        ends = np.flatnonzero(last) + 1
        offsets = np.append(0, ends - np.cumsum(space[ends - 1])).astype(np.int32)
        words = pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(joined[~space])])
        return words, np.searchsorted(ends, np.cumsum([len(text) + 1 for text in texts])) + 1

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        if len(self.known) > self.remembered:
            self.forget()
        words, counts = self.cut(texts)
        words = words.dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        self.learn([word for word in distinct if word not in self.known])
        numbers = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))
        ids, ends = self.lookup(numbers[words.indices.to_numpy()])
        return np.split(ids, ends[counts[:-1] - 1])


@lru_cache(maxsize=1)
def worker_encoder(path: str, remembered: int) -> WordEncoder:
    """The encoder of this Python worker, which runs many tasks and knows most words after the first."""
    encoder = WordEncoder(path, remembered)
    release_memory()  # reading the tokenizer's file leaves about half its size
    return encoder


def pieces(docs: DataFrame, tokenizer: str, *, id_col: str = "doc_id", text_col: str = "text",
           size: int = SEQUENCE_TOKENS, end_id: int = END_OF_DOCUMENT, keep_ids: bool = False,
           remembered_words: int = REMEMBERED_WORDS) -> DataFrame:
    """Token windows of at most ``size`` ids per document, the end id included."""
    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long" + ", ids array<int>" * keep_ids

    def cut(ids: pa.Array, texts: list[bytes]) -> dict:
        rows, start, length, crc, total, kept = [], [], [], [], [], []
        for row, tokens in enumerate(worker_encoder(tokenizer, remembered_words).encode(texts)):
            tokens = np.append(tokens, np.array([end_id], "<u4"))
            for at in range(0, len(tokens), size):
                piece = tokens[at:at + size]
                rows.append(row)
                start.append(at)
                length.append(len(piece))
                crc.append(zlib.crc32(piece.tobytes()))
                total.append(len(tokens))
                if keep_ids:
                    kept.append(piece.astype(np.int32))
        return {"doc_id": ids.cast(pa.int64()).take(pa.array(rows, pa.int64())), "start": pa.array(start, pa.int64()),
                "length": pa.array(length, pa.int64()), "ids_crc32": pa.array(crc, pa.int64()),
                "doc_tokens": pa.array(total, pa.int64()), "ids": pa.array(kept, pa.list_(pa.int32()))}

    return map_texts(docs, id_col, text_col, schema, cut, ENCODED_BYTES)


def best_fit_decreasing(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, packed longest first into the tightest open sequence.

    ``has`` is a segment tree whose leaf ``r`` counts the open sequences with
    exactly ``r`` free positions.
    """
    width = 1 << size.bit_length()
    has = [0] * (2 * width)
    free: list[list[int]] = [[] for _ in range(size + 1)]
    used: list[int] = []
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)

    def change(room: int, by: int) -> None:
        node = width + room
        while node:
            has[node] += by
            node >>= 1

    for piece in np.argsort(-lengths, kind="stable"):
        n = int(lengths[piece])
        node = width + n
        if not has[node]:
            while node > 1 and (node & 1 or not has[node + 1]):  # up, until a right sibling has an open sequence
                node >>= 1
            if node > 1:
                node += 1
                while node < width:
                    node = 2 * node if has[2 * node] else 2 * node + 1
        if node > 1:
            room = node - width
            target = free[room].pop()
            change(room, -1)
        else:
            room, target = size, len(used)
            used.append(0)
        sequence[piece], offset[piece] = target, used[target]
        used[target] += n
        if room > n:
            free[room - n].append(target)
            change(room - n, 1)
    return sequence, offset


def pack(docs: DataFrame, tokenizer: str, *, id_col: str = "doc_id", text_col: str = "text",
         size: int = SEQUENCE_TOKENS, end_id: int = END_OF_DOCUMENT, shards: int | None = None,
         keep_ids: bool = False, remembered_words: int = REMEMBERED_WORDS) -> DataFrame:
    """One row per piece of a document, with its place in a training sequence.

    Columns: doc_id, start (ids of its document before it), length, ids_crc32
    (of the ids as little-endian unsigned 32-bit numbers), doc_tokens, ids (with
    ``keep_ids``), sequence_id and offset.  ``shards`` defaults to one per
    ``SHARD_BYTES`` of text; fewer ``remembered_words`` save memory and cost time.

    A null or empty text is a document of the end id alone.  A repeated row is
    packed once more, and a row without an id is packed with a null id.  Other
    columns are ignored.  An empty table gives no rows.
    """
    found = pieces(docs, tokenizer, id_col=id_col, text_col=text_col, size=size, end_id=end_id, keep_ids=keep_ids,
                   remembered_words=remembered_words)
    shards = shards or 1 + (docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0) // SHARD_BYTES
    schema = found.schema.add("sequence_id", "long").add("offset", "long")

    def fill(key: tuple, table: pa.Table) -> pa.Table:
        worker_encoder.cache_clear()  # all texts are encoded by now
        release_memory()
        table = table.combine_chunks().drop_columns(["shard"])
        lengths = table["length"].to_numpy()
        sequence, offset = best_fit_decreasing(lengths, size)
        return (table.append_column("sequence_id", pa.array(sequence * shards + key[0].as_py()))
                .append_column("offset", pa.array(offset)))

    shard = F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(shards))
    return found.withColumn("shard", shard).groupBy("shard").applyInArrow(fill, schema)


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Places every document of the ``documents`` table in a 2048-token training sequence."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(read_table(spark, tables_dir, "documents"), path)
