"""Score documents by cross-entropy difference between a target and a background language model.

Both models are word bigram models over every word of the corpus, with the same
smoothing; one counts the target documents, the other the whole corpus.  A
document's score is the mean over its words of the target model's loss minus the
background model's, so lower scores are closer to the target.  A document's own
words are taken out of the counts before it is scored.

Words and bigrams are known by 64-bit hashes, and their counts grow with the
corpus: each bundle of documents sends its distinct ones to hash ranges, which
return their totals over all bundles in the order they came.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.bundles import bundled, ranges_of, small_side
from ledgerlens.llm.words import ALPHANUMERIC, BASE, Words, mix, text_slices

PRIOR_COUNT = 0.5
PRIOR_WEIGHT = 20.0
START = np.uint64(0)  # stands before the first word of a text


class _Counts:
    """Distinct words and bigrams of a bundle, sorted by hash, and how often each occurs.

    ``word``, ``history`` and ``bigram`` give every running word's place, its
    predecessor's and that of the two together among the distinct ``hashes``.
    """

    def __init__(self, table: pa.Table):
        words = Words(table["text"].combine_chunks(), ALPHANUMERIC, lower=True)
        self.owners, size = words.owners(), len(words.hashes)
        before = np.full(size, START)
        before[1:] = np.where(self.owners[1:] == self.owners[:-1], words.hashes[:-1], START)
        bigrams = mix(before * np.uint64(BASE) + words.hashes * np.uint64(pow(BASE, 3, 1 << 64)))
        self.opening = opening = np.flatnonzero(np.diff(self.owners, prepend=-1))
        self.holders = np.concatenate([self.owners, self.owners, self.owners[opening]])
        self.hashes, self.places = np.unique(np.concatenate([words.hashes, bigrams, before[opening]]), return_inverse=True)
        self.word, self.bigram = self.places[:size], self.places[size : 2 * size]
        self.history = np.zeros(size, np.int64)
        self.history[1:] = self.word[:-1]
        self.history[opening] = self.places[2 * size :]
        self.target = table["target"].to_numpy()
        self.every = np.bincount(self.places, minlength=len(self.hashes))
        self.inside = np.bincount(self.places, self.target[self.holders], len(self.hashes))

    def own(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """How often each running word, its predecessor and the two together occur in their own document."""
        pairs = (self.holders.astype(np.uint64) << np.uint64(32)) | self.places.astype(np.uint64)
        _, place, counts = np.unique(pairs, return_inverse=True, return_counts=True)
        counts, size = counts[place], len(self.word)
        history = np.roll(counts[:size], 1)
        history[self.opening] = 1
        return counts[:size], history, counts[size : 2 * size]


def _stored(values: np.ndarray) -> bytes:
    """Whole numbers in as few bytes as the largest needs (told first): all lowest bytes, then the next."""
    width = max(1, (int(values.max()).bit_length() + 7) // 8)
    return bytes([width]) + values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def _restored(column: pa.ChunkedArray) -> Iterator[np.ndarray]:
    for value in column:
        raw = np.frombuffer(value.as_buffer(), np.uint8)
        planes = raw[1:].reshape(raw[0], -1)
        out = np.zeros((planes.shape[1], 8), np.uint8)
        out[:, : len(planes)] = planes.T
        yield out.view("<u8").ravel()


def _sizes(texts: DataFrame) -> tuple[int, int, int]:
    """Distinct words of the corpus, and running words in target documents and in all."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, 0):
                words = Words(part.column(0), ALPHANUMERIC, lower=True)
                distinct, place = np.unique(words.hashes, return_inverse=True)
                target = part.column(1).to_numpy(zero_copy_only=False)[words.owners()]
                counts = [np.bincount(place, w, len(distinct)).astype(np.int64) for w in (target, None)]
                yield pa.RecordBatch.from_arrays([pa.array(a) for a in (distinct.view(np.int64), *counts)], ["word", "target", "every"])

    rows = texts.select("text", "target").mapInArrow(count, "word long, target long, every long")
    words = rows.groupBy("word").agg(F.sum("target").alias("target"), F.sum("every").alias("every"))
    found = words.agg(F.count("word"), F.sum("target"), F.sum("every")).first()
    return found[0], found[1] or 0, found[2] or 0


def cross_entropy_difference(
    docs: DataFrame, target: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``(id, n_words, target_loss, background_loss, score)`` for every row of ``docs``.

    ``target`` holds the ids of the target documents.  Losses are nats per word.
    Null texts and texts without words score 0.  Rows that repeat an id are
    scored one by one; without any target document both models are the prior
    and the background.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    chosen = target.select(F.col(id_column).alias("_target")).where(F.col("_target").isNotNull()).distinct()
    marked = docs.select(id_column, text_column).join(small_side(chosen), F.col(id_column) == F.col("_target"), "left")
    texts, ranges = bundled(
        marked.withColumn("target", F.col("_target").isNotNull()), id_column, text_column, "target"
    )
    vocabulary, *running = _sizes(texts)
    documents = texts.groupBy("bundle")

    def distinct(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        counts = _Counts(table)
        bounds = ranges_of(counts.hashes, ranges)
        parts = [(r, slice(low, high)) for r, (low, high) in enumerate(zip(bounds[:-1], bounds[1:])) if high > low]
        return pa.table(
            {
                "part": pa.array([r for r, _ in parts], pa.int32()),
                "bundle": pa.array([key[0].as_py()] * len(parts), pa.int32()),
                "steps": pa.array([_stored(np.diff(counts.hashes[p], prepend=np.uint64(0))) for _, p in parts], pa.binary()),
                "target": pa.array([_stored(counts.inside[p]) for _, p in parts], pa.binary()),
                "every": pa.array([_stored(counts.every[p]) for _, p in parts], pa.binary()),
            }
        )

    def summed(part: pa.Table) -> pa.Table:
        senders = [np.cumsum(steps, dtype=np.uint64) for steps in _restored(part["steps"])]
        ends = np.cumsum([len(hashes) for hashes in senders])[:-1]
        hashes = np.concatenate(senders)
        del senders
        order = np.argsort(hashes)
        hashes = hashes[order]
        first = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
        repeats = np.diff(first, append=len(hashes))
        del hashes
        out = {"part": part["part"], "bundle": part["bundle"]}
        for name in ("target", "every"):
            total = np.concatenate([*_restored(part[name])])
            total[order] = np.repeat(np.add.reduceat(total[order], first), repeats)
            out[name] = pa.array([_stored(t) for t in np.split(total, ends)], pa.binary())
        return pa.table(out)

    def scored(table: pa.Table, totals: pa.Table) -> pa.Table:
        counts = _Counts(table)
        owners, totals = counts.owners, totals.sort_by("part")
        size = np.bincount(owners, minlength=table.num_rows)
        own_word, own_history, own_bigram = counts.own()
        losses = []
        for name, words, inside in zip(("target", "every"), running, (counts.target, np.ones(len(size), bool))):
            total = np.concatenate([np.zeros(0, np.uint64), *_restored(totals[name])]).astype(np.int64)
            others, mine = words - inside * size, inside[owners]
            prior = (total[counts.word] - mine * own_word + PRIOR_COUNT) / (others[owners] + PRIOR_COUNT * vocabulary)
            context = total[counts.history] - mine * own_history
            likely = (total[counts.bigram] - mine * own_bigram + PRIOR_WEIGHT * prior) / (context + PRIOR_WEIGHT)
            losses.append(np.bincount(owners, -np.log(likely), table.num_rows))
        inner, outer = (loss / np.maximum(size, 1) for loss in losses)
        return pa.table(
            {"id": table["id"], "n_words": pa.array(size.astype(np.int64)), "target_loss": inner, "background_loss": outer, "score": inner - outer}
        )

    sent = documents.applyInArrow(distinct, "part int, bundle int, steps binary, target binary, every binary")
    totals = sent.groupBy("part").applyInArrow(summed, "part int, bundle int, target binary, every binary")
    ddl = f"id {kind}, n_words long, target_loss double, background_loss double, score double"
    return documents.cogroup(totals.groupBy("bundle")).applyInArrow(scored, ddl).withColumnRenamed("id", id_column)
