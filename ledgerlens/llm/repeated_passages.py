"""Remove passages that an earlier document already holds: seed, extend, keep the maximal repeats.

Every window of ``WINDOW`` words has an anchor, the smallest hash among its
``SEED_WORDS``-word sequences (winnowing), so equal windows have equal anchors
and a passage needs only about one anchor in five words.  Documents are joined
on the anchors.  Where an anchor recurs in another document, the match is
extended to all windows around it, in both directions; windows whose full word
sequence starts in a document with a smaller id are repeats, and neighbouring
ones merge into maximal passages.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerlens.llm.bundles import SENT, bundled, contains, numbers, repeated_elsewhere, sent
from ledgerlens.llm.words import NON_SPACE, Words, mix, windows

WINDOW = 13
SEED_WORDS = 5


class Passages:
    """The windows of a bundle of documents: hash, anchor, first word and document of each."""

    def __init__(self, table: pa.Table):
        self.ids = table["id"].cast(pa.int64()).fill_null(np.iinfo(np.int64).max).to_numpy()
        self.words = Words(table["text"].combine_chunks(), NON_SPACE)
        owners = self.words.owners()
        self.hashes, self.at = windows(self.words.hashes, owners, WINDOW)
        seeds = np.zeros(0, np.uint64)
        if len(self.at):
            seeds = _all_seeds(self.words.hashes)[: len(self.words.hashes) - SEED_WORDS + 1]
        self.anchors = _sliding_minimum(seeds, WINDOW - SEED_WORDS + 1)[self.at] if len(self.at) else seeds
        self.document = self.ids[owners[self.at]] if len(self.at) else np.zeros(0, np.int64)


def _all_seeds(hashes: np.ndarray) -> np.ndarray:
    return windows(hashes, np.zeros(len(hashes), np.int8), SEED_WORDS)[0]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours, by doubling."""
    lowest, done = values, 1
    while done < width:
        step = min(done, width - done)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        done += step
    return lowest


def _smallest_document(hashes: np.ndarray, documents: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashes in order, the smallest document of each, and whether several have it."""
    order = np.argsort(hashes, kind="stable")
    hashes, documents = hashes[order], documents[order]
    starts = np.flatnonzero(np.concatenate([[True], np.diff(hashes) != 0])) if len(hashes) else np.zeros(0, np.int64)
    if not len(starts):
        return hashes, documents, np.zeros(0, bool)
    low, high = np.minimum.reduceat(documents, starts), np.maximum.reduceat(documents, starts)
    return hashes[starts], low, high > low


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, n_words, n_removed, kept)`` for every row of ``docs``.

    Words are separated by ASCII white space and compared exactly.  A word is
    removed if a window of ``WINDOW`` words over it also starts in a document
    with a smaller id; ``kept`` joins the other words by single spaces.  Windows
    are judged on the input, not on what is left.  Null texts have no words.
    Ids are integers; rows that repeat an id count as one document, and rows
    without id as one document after all others.
    """
    texts, ranges = bundled(docs, id_column, text_column)
    kind = docs.schema[id_column].dataType.simpleString()

    def anchors(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        found = Passages(table)
        first = np.flatnonzero(np.concatenate([[True], (np.diff(found.anchors) != 0) | (np.diff(found.document) != 0)]))
        first = first[: len(found.anchors)]
        seeds, _, several = _smallest_document(mix(found.anchors[first]), found.document[first])
        return sent(key[0].as_py(), seeds, several, ranges)

    def in_several(group: np.ndarray, several: np.ndarray, _: np.ndarray) -> np.ndarray:
        count = np.bincount(group) + np.bincount(group, several)
        return count[group] > 1

    def extended(key: tuple[pa.Scalar, ...], table: pa.Table, seeds: pa.Table) -> pa.Table:
        if not table.num_rows or not seeds.num_rows:
            return sent(0, np.zeros(0, np.uint64), np.zeros(0, np.int64), ranges)
        found = Passages(table)
        joined = contains(np.sort(np.concatenate([*numbers(seeds["hashes"])])), mix(found.anchors))
        hashes, smallest, _ = _smallest_document(found.hashes[joined], found.document[joined])
        return sent(key[0].as_py(), hashes, smallest, ranges)

    def seen_earlier(group: np.ndarray, smallest: np.ndarray, _: np.ndarray) -> np.ndarray:
        starts = np.flatnonzero(np.concatenate([[True], np.diff(group) != 0]))
        return smallest > np.minimum.reduceat(smallest, starts)[group]

    def cleaned(_: tuple[pa.Scalar, ...], table: pa.Table, earlier: pa.Table) -> pa.Table:
        found = Passages(table)
        repeated = contains(np.sort(np.concatenate([np.zeros(0, np.uint64), *numbers(earlier["hashes"])])), found.hashes)
        if len(found.hashes):
            hashes, smallest, several = _smallest_document(found.hashes, found.document)
            hashes, smallest = hashes[several], smallest[several]
            inside = np.flatnonzero(contains(hashes, found.hashes))
            place = np.searchsorted(hashes, found.hashes[inside])
            repeated[inside] |= found.document[inside] > smallest[place]
        edges = np.zeros(len(found.words.hashes) + 1, np.int64)
        edges[found.at[repeated]] += 1
        np.subtract.at(edges, found.at[repeated] + WINDOW, 1)
        keep = np.cumsum(edges[:-1]) == 0
        removed, kept = [], []
        for text, low, high in zip(table["text"].cast(pa.binary()), found.words.first[:-1], found.words.first[1:]):
            words, use = (text.as_py() or b"").split(), keep[low:high]
            count = int(high - low - use.sum())
            removed.append(count)
            kept.append(b" ".join(compress(words, use.tolist()) if count else words))
        return pa.table(
            {
                "id": table["id"],
                "n_words": pa.array(found.words.counts, pa.int64()),
                "n_removed": pa.array(removed, pa.int64()),
                "kept": pa.array(kept, pa.binary()).cast(pa.string()),
            }
        )

    documents = texts.groupBy("bundle")
    shared = repeated_elsewhere(documents.applyInArrow(anchors, SENT), in_several)
    around = documents.cogroup(shared.groupBy("bundle")).applyInArrow(extended, SENT)
    earlier = repeated_elsewhere(around, seen_earlier)
    ddl = f"id {kind}, n_words long, n_removed long, kept string"
    return documents.cogroup(earlier.groupBy("bundle")).applyInArrow(cleaned, ddl).withColumnRenamed("id", id_column)
