"""Identifies the language of documents by their subwords.

Every run of two to four bytes is a subword; it is hashed to one of a fixed
number of embedding vectors.  A text is the average of its subword vectors, and
a linear softmax layer turns that into language probabilities.  Both layers are
trained together by stochastic gradient descent.

Documents set aside during the fit calibrate the result: a temperature makes
the probabilities honest, and a text whose probability stays below the level
that keeps accepted errors rare is marked as not accepted.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.batches import bucket, map_texts
from quarry.llm.samples import labelled_features, smallest_hashes_per_label
from quarry.sources.tables import read_table

UNDETERMINED = "und"
#: Labelled documents that a fit uses at most, shared among the languages.
FITTING_ROWS = 4_000
SUBWORDS = 4_096
DIMENSIONS = 16
FOLDS, HELD_OUT_FOLD = 4, 2
#: Share of wrong languages tolerated among accepted documents.
ACCEPTED_ERROR = 0.01

#: Letters A-Z count as a-z, and all other ASCII signs as one space.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def subword_shares(text: bytes) -> np.ndarray:
    """How often each hashed subword occurs, with a total of 1; zeros for a text of less than two bytes."""
    code = np.frombuffer(b" " + text.translate(_LETTERS) + b" ", np.uint8).astype(np.uint32)
    counts, runs = np.zeros(SUBWORDS), code
    for n in (2, 3, 4):
        runs = (runs[:-1] << np.uint32(8)) | code[n - 1:]
        counts += np.bincount((runs * np.uint32(2654435761 + 2 * n)) >> np.uint32(20), minlength=SUBWORDS)
    return counts / max(1.0, counts.sum())


def has_letter(text: bytes) -> bool:
    return text.translate(_LETTERS, b" ").strip() != b"" and any(c.isalpha() for c in text.decode())


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    weights: np.ndarray  # of each subword for each language: embeddings times the softmax layer
    bias: np.ndarray
    temperature: float = 1.0
    accepted_from: float = 0.0

    def probabilities(self, shares: np.ndarray) -> np.ndarray:
        logits = (shares @ self.weights + self.bias) / self.temperature
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)


def fit_languages(x: np.ndarray, languages: np.ndarray, *, passes: int = 30, rate: float = 0.5, seed: int = 7) -> LanguageModel:
    """Trains embeddings and softmax layer on subword shares; a fifth of the rows is kept for calibration."""
    names, y = np.unique(languages, return_inverse=True)
    draw = np.random.default_rng(seed)
    order = draw.permutation(len(x))
    check, train = order[:len(x) // 5], order[len(x) // 5:]
    embeddings = draw.normal(0, 0.1, (SUBWORDS, DIMENSIONS))
    layer, bias = draw.normal(0, 0.1, (DIMENSIONS, len(names))), np.zeros(len(names))
    scale = 1 / max(1e-9, np.linalg.norm(x, axis=1).mean())  # shares are small numbers
    target = np.eye(len(names))
    for _ in range(passes):
        draw.shuffle(train)
        for at in range(0, len(train), 64):
            rows = train[at:at + 64]
            shares = x[rows] * scale
            text = shares @ embeddings
            odds = np.exp((z := text @ layer + bias) - z.max(axis=1, keepdims=True))
            error = (odds / odds.sum(axis=1, keepdims=True) - target[y[rows]]) / len(rows)
            back = error @ layer.T
            layer -= rate * text.T @ error
            bias -= rate * error.sum(axis=0)
            embeddings -= rate * shares.T @ back
    model = LanguageModel(tuple(map(str, names)), embeddings @ layer * scale, bias)
    return calibrated(model, x[check], y[check]) if len(check) else model


def calibrated(model: LanguageModel, x: np.ndarray, y: np.ndarray) -> LanguageModel:
    """The model with the temperature of least log loss, and the lowest level that keeps accepted errors rare."""
    def at(temperature: float) -> np.ndarray:
        return LanguageModel(model.languages, model.weights, model.bias, temperature).probabilities(x)

    temperature = min(np.geomspace(0.05, 20, 60), key=lambda t: -np.log(at(t)[np.arange(len(y)), y] + 1e-12).mean())
    p = at(temperature)
    best, wrong = p.max(axis=1), p.argmax(axis=1) != y
    order = np.argsort(-best)
    errors = np.cumsum(wrong[order]) / np.arange(1, len(y) + 1)
    good = np.flatnonzero(errors <= ACCEPTED_ERROR)
    level = 0.0 if errors[-1] <= ACCEPTED_ERROR else best[order][good[-1]] if len(good) else 1.0
    return LanguageModel(model.languages, model.weights, model.bias, float(temperature), float(level))


def learn_languages(docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                    rows: int = FITTING_ROWS) -> LanguageModel:
    """Fits a model on ``labels`` (doc_id, label: the language), on at most ``rows`` of them."""
    sample = smallest_hashes_per_label(labels.where("doc_id IS NOT NULL AND label IS NOT NULL"), rows)
    x, languages = labelled_features(docs, sample, subword_shares, id_col=id_col, text_col=text_col)
    return fit_languages(x, languages) if len(x) else LanguageModel((UNDETERMINED,), np.zeros((SUBWORDS, 1)), np.zeros(1))


def identify_languages(docs: DataFrame, model: LanguageModel, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, language, score, accepted) per input row.

    A null text or one without letters is ``und`` with score 0 and not
    accepted.  Repeated rows and rows without an id are judged like others;
    other columns are ignored.
    """
    def judge(ids: pa.Array, texts: list[bytes]) -> dict:
        p = model.probabilities(np.array([subword_shares(t) for t in texts]))
        best, known = p.argmax(axis=1), np.array([has_letter(t) for t in texts])
        score = np.where(known, p.max(axis=1), 0.0)
        return {"doc_id": ids.cast(pa.int64()), "score": score, "accepted": known & (score >= model.accepted_from),
                "language": pa.array([model.languages[b] if k else UNDETERMINED for b, k in zip(best, known)], pa.string())}

    return map_texts(docs, id_col, text_col, "doc_id long, language string, score double, accepted boolean", judge)


def language_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from documents outside one held-out fold."""
    docs = read_table(spark, tables_dir, "documents")
    labels = docs.where(bucket("doc_id", FOLDS) != HELD_OUT_FOLD).select("doc_id", F.col("lang").alias("label"))
    found = identify_languages(docs, learn_languages(docs, labels))
    return found.select("doc_id", (bucket("doc_id", FOLDS) == HELD_OUT_FOLD).alias("held_out"),
                        F.col("language").alias("lang_pred"), "score", "accepted")
