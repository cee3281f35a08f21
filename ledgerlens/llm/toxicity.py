"""Toxicity scores from a small convolutional text classifier.

A word's vector is the sum of two hashed embeddings, of the whole word and of
its first four bytes.  Filters over one, two and three neighbouring words slide
over the whole text; each filter's maximum enters a logistic layer.  The network
is trained in numpy on a bounded, labelled sample.  Decision thresholds are
calibrated on all other labelled documents, for each language that the texts
themselves show, and scores are shifted so that 0.5 is the threshold everywhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.bundles import small_side
from ledgerlens.llm.language import LanguageModel
from ledgerlens.llm.words import ALPHANUMERIC, Words, mix, text_slices

BUCKETS = 1 << 15
DIMENSIONS = 8
WIDTHS = (1, 2, 3)
FILTERS = 8
SAMPLE_PER_CLASS = 1_500
SAMPLE_TEXT_BYTES = 32_768
STEPS = 600
BATCH = 32
PADDING = max(WIDTHS)
FITTED_SHARE = 0.75
LOGIT_STEPS = 64  # histogram steps per unit
LARGEST_LOGIT = 50
LEAST_PER_LANGUAGE = 10
_SEED = 23


def word_ids(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Embedding rows (whole word, prefix) of all words and the bounds of the documents.

    Every document is followed by ``PADDING`` empty words, so that filters never
    span two documents and an empty document has something to read.
    """
    words = Words(texts, ALPHANUMERIC, lower=True)
    prefix = np.zeros(len(words.hashes), np.uint64)
    for step in range(4):
        at = words.starts + step
        inside = at < words.ends
        letters = words.data[np.where(inside, at, words.starts)].astype(np.uint64)
        letters += np.uint64(32) * ((letters >= 65) & (letters <= 90)).astype(np.uint64)
        prefix += np.where(inside, letters + np.uint64(1), np.uint64(0)) << np.uint64(9 * step)
    shift = np.uint64(64 - BUCKETS.bit_length() + 1)
    starts = words.first[:-1] + PADDING * np.arange(len(words.first) - 1)
    ids = np.full((len(words.hashes) + PADDING * len(starts), 2), 2 * BUCKETS, np.int32)
    place = np.arange(len(words.hashes)) + PADDING * words.owners()
    ids[place, 0] = words.hashes >> shift
    ids[place, 1] = (mix(prefix) >> shift).astype(np.int32) + BUCKETS
    return ids, np.stack([starts, starts + np.maximum(1, words.counts)], 1)


class ConvolutionalClassifier:
    """The network: embeddings, filters of several widths, max pooling, logistic layer."""

    def __init__(self, seed: int = _SEED):
        random = np.random.default_rng(seed)

        def normal(*shape: int, scale: float) -> np.ndarray:
            return random.normal(0, scale, shape).astype(np.float32)

        self.embeddings = normal(2 * BUCKETS + 1, DIMENSIONS, scale=0.1)
        self.embeddings[-1] = 0
        self.filters = [normal(width * DIMENSIONS, FILTERS, scale=0.3) for width in WIDTHS]
        self.output = normal(len(WIDTHS) * FILTERS, scale=0.3)
        self.bias = np.zeros(1, np.float32)

    def _responses(self, ids: np.ndarray) -> list[np.ndarray]:
        vectors = self.embeddings[ids[:, 0]] + self.embeddings[ids[:, 1]]
        out = []
        for width, kernel in zip(WIDTHS, self.filters):
            count = len(vectors) - width + 1
            total = vectors[:count] @ kernel[:DIMENSIONS]
            for step in range(1, width):
                total += vectors[step : step + count] @ kernel[step * DIMENSIONS : (step + 1) * DIMENSIONS]
            out.append(total)
        return out

    def logits(self, ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        if not len(bounds):
            return np.zeros(0, np.float32)
        pooled = [np.maximum.reduceat(r, bounds.ravel())[::2] for r in self._responses(ids)]
        return np.maximum(0, np.hstack(pooled)) @ self.output + self.bias[0]

    def fit(self, documents: list[np.ndarray], labels: np.ndarray, seed: int = _SEED) -> None:
        """Adam on the logistic loss; ``documents`` are padded arrays of embedding rows."""
        random = np.random.default_rng(seed)
        weights = [self.embeddings, *self.filters, self.output, self.bias]
        first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        sides = [np.flatnonzero(labels == side) for side in (0, 1)]
        for step in range(1, STEPS + 1):  # every batch holds as many documents of either label
            chosen = np.concatenate([random.choice(side, BATCH // 2) for side in sides])
            gradients = self._gradients([documents[i] for i in chosen], labels[chosen])
            for w, g, m, v in zip(weights, gradients, first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-7)
            self.embeddings[-1] = 0

    def _gradients(self, documents: list[np.ndarray], labels: np.ndarray) -> list[np.ndarray]:
        ids = np.concatenate(documents)
        ends = np.cumsum([len(d) for d in documents])
        spans = list(zip(ends - [len(d) for d in documents], ends - PADDING))
        responses = self._responses(ids)
        best = [np.stack([low + r[low : max(high, low + 1)].argmax(0) for low, high in spans]) for r in responses]
        pooled = np.hstack([np.take_along_axis(r, b, 0) for r, b in zip(responses, best)])
        active = np.maximum(0, pooled)
        logits = active @ self.output + self.bias[0]
        error = (1 / (1 + np.exp(-logits)) - labels).astype(np.float32) / len(labels)
        back = error[:, None] * self.output * (pooled > 0)
        embeddings = np.zeros_like(self.embeddings)
        kernels = []
        for place, (width, kernel) in enumerate(zip(WIDTHS, self.filters)):
            flow, at = back[:, place * FILTERS : (place + 1) * FILTERS], best[place]
            gradient = np.zeros_like(kernel)
            for step in range(width):
                rows = ids[at + step]  # document, filter, (word, prefix)
                part = slice(step * DIMENSIONS, (step + 1) * DIMENSIONS)
                gradient[part] = np.einsum("df,dfk->kf", flow, self.embeddings[rows].sum(2))
                change = flow[:, :, None] * kernel[part].T
                for column in range(2):
                    np.add.at(embeddings, rows[:, :, column], change)
            kernels.append(gradient)
        return [embeddings, *kernels, active.T @ error, error.sum(keepdims=True)]


class ToxicityModel:
    """The classifier with one threshold per language, and the model that tells the language from the text."""

    def __init__(self, network: ConvolutionalClassifier, languages: LanguageModel, thresholds: dict[str, float], usual: float):
        self.network, self.languages, self.thresholds, self.usual = network, languages, thresholds, usual

    def score(self, texts: pa.Array) -> np.ndarray:
        """Scores from 0 to 1; 0.5 is the calibrated threshold of the text's language."""
        logits = self.network.logits(*word_ids(texts)).astype(np.float64)
        names, _ = self.languages.predict(texts)
        shift = np.array([self.thresholds.get(name, self.usual) for name in names])
        return 1 / (1 + np.exp(-np.clip(logits - shift, -50, 50)))


def best_threshold(logits: np.ndarray, toxic: np.ndarray, clean: np.ndarray) -> float:
    """The logit with the fewest errors, in the middle of the gap around it.

    ``logits`` are distinct and ascending; ``toxic`` and ``clean`` tell how many documents have each.
    """
    missed = np.concatenate([[0], np.cumsum(toxic - clean)])  # relative errors with the threshold before each position
    edges = np.concatenate([[logits[0] - 2], (logits[1:] + logits[:-1]) / 2, [logits[-1] + 2]])
    fewest = np.flatnonzero(missed <= missed.min() + 1e-9)
    gaps = np.diff(np.concatenate([[logits[0] - 2], logits, [logits[-1] + 2]]))
    return float(edges[fewest[np.argmax(gaps[fewest])]])


def _histogram(rows: DataFrame, network: ConvolutionalClassifier, languages: LanguageModel) -> pa.Table:
    """``(lang, label, drawable, step, n)``: how many texts of each kind have a logit in each step."""
    shared = rows.sparkSession.sparkContext.broadcast((network, languages))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, languages = shared.value
        for batch in batches:
            for part in text_slices(batch, 0):
                logits = np.clip(network.logits(*word_ids(part.column(0))), -LARGEST_LOGIT, LARGEST_LOGIT)
                steps = np.floor(logits * LOGIT_STEPS).astype(np.int32)
                names, _ = languages.predict(part.column(0))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names, pa.string()), *part.columns[1:], pa.array(steps)], ["lang", "label", "drawable", "step"]
                )

    judged = rows.select("text", "label", "drawable").mapInArrow(judge, "lang string, label int, drawable boolean, step int")
    return judged.groupBy("lang", "label", "drawable", "step").agg(F.count(F.lit(1)).alias("n")).toArrow()


def _thresholds(found: pa.Table, held_out: dict[int, float]) -> tuple[dict[str, float], float]:
    """Thresholds of the languages with enough documents of either label, and of all texts together.

    ``held_out`` is the share of either label's drawable documents that ``found`` counts.
    """
    names, label, step, n = (found[c].to_numpy() for c in ("lang", "label", "step", "n"))
    share = np.where(found["drawable"].to_numpy(), np.where(label == 1, held_out[1], held_out[0]), 1.0)

    def threshold(chosen: np.ndarray, least: int) -> float | None:
        if min(n[chosen & (label == side)].sum() for side in (0, 1)) < least:
            return None
        steps, place = np.unique(step[chosen], return_inverse=True)
        sides = [np.bincount(place, (n / share * (label == side))[chosen], len(steps)) for side in (1, 0)]
        return best_threshold((steps + 0.5) / LOGIT_STEPS, *sides)

    own = {name: threshold(names == name, LEAST_PER_LANGUAGE) for name in sorted(set(names.tolist()))}
    return {name: t for name, t in own.items() if t is not None}, threshold(np.ones(len(n), bool), 1) or 0.0


def train(
    docs: DataFrame,
    labels: DataFrame,
    languages: LanguageModel,
    label_column: str = "toxic",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ToxicityModel:
    """Fit on a sample of the labelled documents and calibrate on all others, however long.

    About ``SAMPLE_PER_CLASS`` documents of each label are drawn, or all if there
    are fewer; those of at most ``SAMPLE_TEXT_BYTES`` can train the network, and
    ``FITTED_SHARE`` of them do.  Documents without text or label are ignored.
    """
    known = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")).where(
        F.col("label").isin(0, 1) & F.col("id").isNotNull()
    )
    counts = {row.label: row.n for row in known.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    fitted = {side: FITTED_SHARE * min(1.0, SAMPLE_PER_CLASS / max(1, counts.get(side, 0))) for side in (0, 1)}
    draw = F.pmod(F.xxhash64("id", F.lit(_SEED)), F.lit(1 << 30)) / F.lit(1 << 30)
    known = known.withColumn("drawn", draw < F.when(F.col("label") == 1, fitted[1]).otherwise(fitted[0]))
    drawable = F.octet_length("text") <= SAMPLE_TEXT_BYTES
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    texts = texts.where(F.col("text").isNotNull()).withColumn("drawable", drawable)
    sample = texts.where("drawable").join(F.broadcast(known.where("drawn")), "id").select("id", "text", "label").toArrow()
    sample = sample.sort_by([("id", "ascending")]).combine_chunks()
    target = np.array(sample["label"].to_pylist(), np.float32)
    network = ConvolutionalClassifier()
    if not len(target) or target.min() == target.max():  # nothing to tell apart: everything gets the only known side
        return ToxicityModel(network, languages, {}, -50.0 if len(target) and target[0] else 50.0)
    ids, bounds = word_ids(pa.chunked_array(sample["text"]).combine_chunks())
    ends = np.append(bounds[1:, 0], len(ids))
    network.fit([ids[low:end] for (low, _), end in zip(bounds, ends)], target)
    others = texts.join(small_side(known), "id").where(~(F.col("drawable") & F.col("drawn")))
    found = _histogram(others, network, languages)
    return ToxicityModel(network, languages, *_thresholds(found, {side: 1 - share for side, share in fitted.items()}))


def score(docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, score)`` for every row of ``docs``, from its whole text alone.

    Null and empty texts get a score too; rows with equal ids are judged one by one.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, 1):
                scores = shared.value.score(part.column(1))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(scores, pa.float64())], ["id", "score"])

    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    return texts.mapInArrow(judge, f"id {kind}, score double").withColumnRenamed("id", id_column)
