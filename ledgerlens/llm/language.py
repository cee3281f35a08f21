"""Language identification in two steps: the language family, then the language within it.

Both steps are one-versus-one linear support vector machines over the square
roots of hashed character n-gram shares of the whole text.  They are trained on
a bounded sample of labelled documents and applied where the texts are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.words import mix, text_bytes, text_slices

# Families of languages, by code; any other language is a family of its own.
FAMILIES = {
    "germanic": ("da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("bg", "cs", "hr", "pl", "ru", "sk", "sl", "sr", "uk"),
}
UNKNOWN = "und"

BUCKETS = 4096
SAMPLE_ROWS = 4_000
SAMPLE_PER_LANGUAGE = 750
_SEED = 11

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32
_LOWER[0x30:0x3A] = 0x30  # digits look alike
_CODES = [mix(np.arange(1, 257, dtype=np.uint64) << np.uint64(8 * k)).astype(np.uint32) for k in range(3)]


def features(texts: pa.Array) -> np.ndarray:
    """Square roots of the shares of hashed two- and three-byte sequences: unit rows, zero for short texts."""
    offsets, data = text_bytes(texts)
    out = np.zeros((len(texts), BUCKETS), np.float32)
    for row, (low, high) in enumerate(zip(offsets[:-1], offsets[1:])):
        counts = np.zeros(BUCKETS, np.int64)
        for at in range(low, high, 1 << 20):
            piece = _LOWER[data[at : min(high, at + (1 << 20) + 2)]]
            if len(piece) >= 3:
                pairs = _CODES[0][piece[:-2]] + _CODES[1][piece[1:-1]]
                triples = pairs + _CODES[2][piece[2:]]
                counts += np.bincount(pairs >> np.uint32(20), minlength=BUCKETS)
                counts += np.bincount(triples >> np.uint32(20), minlength=BUCKETS)
        if total := counts.sum():
            out[row] = np.sqrt(counts / total)
    return out


def fit_svm(rows: np.ndarray, signs: np.ndarray, penalty: float = 1e-4, steps: int = 80) -> np.ndarray:
    """Weights (and bias last) of a linear SVM with squared hinge loss, classes weighted equally."""
    rows = np.hstack([rows, np.ones((len(rows), 1), np.float32)])
    share = np.where(signs > 0, 0.5 / max(1, (signs > 0).sum()), 0.5 / max(1, (signs < 0).sum())).astype(np.float32)
    weights = ahead = np.zeros(rows.shape[1], np.float32)
    for step in range(steps):  # accelerated gradient descent; 4 bounds the loss's curvature
        slack = np.maximum(0, 1 - signs * (rows @ ahead))
        new = ahead - (penalty * ahead - 2 * rows.T @ (share * signs * slack)) / (4 + penalty)
        ahead, weights = new + step / (step + 3) * (new - weights), new
    return weights


class OneVersusOne:
    """A linear SVM for every pair of classes; the class winning most pairs is the prediction."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray):
        self.classes = sorted(set(labels.tolist()))
        self.pairs = list(combinations(range(len(self.classes)), 2))
        names = np.array(self.classes, object)
        weights = []
        for a, b in self.pairs:
            chosen = (labels == names[a]) | (labels == names[b])
            signs = np.where(labels[chosen] == names[a], 1, -1).astype(np.float32)
            weights.append(fit_svm(rows[chosen], signs))
        self.weights = np.array(weights, np.float32).reshape(len(self.pairs), rows.shape[1] + 1)

    def predict(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Class index and confidence (0 to 1, from the winner's closest duel) of each row."""
        margins = rows @ self.weights[:, :-1].T + self.weights[:, -1]
        wins = np.zeros((len(rows), len(self.classes)))
        closest = np.full(wins.shape, np.inf)
        for (a, b), margin in zip(self.pairs, margins.T):
            wins[:, a] += (margin >= 0) + 1e-3 * np.tanh(margin)
            wins[:, b] += (margin < 0) - 1e-3 * np.tanh(margin)
            closest[:, a] = np.minimum(closest[:, a], margin)
            closest[:, b] = np.minimum(closest[:, b], -margin)
        best = wins.argmax(1)
        margin = np.clip(closest[np.arange(len(rows)), best], -20, 20)
        return best, 1 / (1 + np.exp(-3 * margin))


class LanguageModel:
    """Family classifier and, for each family of several languages, a classifier within it."""

    def __init__(self, rows: np.ndarray, languages: np.ndarray):
        family = {code: name for name, codes in FAMILIES.items() for code in codes}
        families = np.array([family.get(code, code) for code in languages], object)
        self.family = OneVersusOne(rows, families)
        self.within = {f: OneVersusOne(rows[families == f], languages[families == f]) for f in self.family.classes}

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Language and score of each text; texts without letters are ``UNKNOWN`` with score 0."""
        rows = features(texts)
        languages, scores = np.full(len(rows), UNKNOWN, object), np.zeros(len(rows))
        if not self.family.classes:
            return languages.tolist(), scores
        best, confidence = self.family.predict(rows)
        for index, name in enumerate(self.family.classes):
            chosen = np.flatnonzero(best == index)
            if len(chosen):
                inner, more = self.within[name].predict(rows[chosen])
                languages[chosen] = np.array(self.within[name].classes, object)[inner]
                scores[chosen] = confidence[chosen] * more
        for row, text in enumerate(texts.to_pylist()):
            if not any(map(str.isalpha, text or "")):
                languages[row], scores[row] = UNKNOWN, 0.0
        return languages.tolist(), scores


def train(docs: DataFrame, text_column: str = "text", label_column: str = "lang", id_column: str = "doc_id") -> LanguageModel:
    """Fit on at most about ``SAMPLE_ROWS`` labelled documents, as many of each language as that allows.

    Rows without text or label are ignored; without any row, every text is ``UNKNOWN``.
    """
    known = docs.select(
        F.col(id_column).cast("string").alias("id"), F.col(text_column).alias("text"), F.col(label_column).alias("label")
    ).where(F.col("text").isNotNull() & F.col("label").isNotNull())
    counts = known.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    each = F.least(F.lit(SAMPLE_PER_LANGUAGE), F.lit(SAMPLE_ROWS) / F.count(F.lit(1)).over(Window.partitionBy(F.lit(0))))
    shares = counts.withColumn("share", each / F.col("n"))
    draw = F.pmod(F.xxhash64("id", F.lit(_SEED)), F.lit(1 << 30)) / F.lit(1 << 30)
    sample = known.join(F.broadcast(shares), "label").where(draw < F.col("share")).select("label", "text")

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, 1):
                rows = [row.astype(np.float16).tobytes() for row in features(part.column(1))]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(rows, pa.binary())], ["label", "row"])

    found = sample.mapInArrow(vectors, "label string, row binary").toArrow()
    rows = np.frombuffer(b"".join(found["row"].to_pylist()), np.float16).reshape(-1, BUCKETS).astype(np.float32)
    return LanguageModel(rows, np.array(found["label"].to_pylist(), object))


def identify(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, lang_pred, score)`` for every row of ``docs``, from its whole text alone.

    Null texts and texts without letters give ``UNKNOWN`` with score 0; rows with equal ids are judged one by one.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, 1):
                languages, scores = shared.value.predict(part.column(1))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(languages, pa.string()), pa.array(scores, pa.float64())],
                    ["id", "lang_pred", "score"],
                )

    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    return texts.mapInArrow(predict, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_column)


def keep_identified(docs: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text has letters, unchanged.

    Null texts and texts without letters go.  A text in a language that the model
    has not seen stays, since the model gives it the closest one it knows; a model
    trained without any labelled text keeps nothing.
    """
    column = docs.columns.index(text_column)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, column):
                languages, _ = shared.value.predict(part.column(column))
                yield part.filter(pa.array([name != UNKNOWN for name in languages]))

    return docs.mapInArrow(keep, docs.schema)
