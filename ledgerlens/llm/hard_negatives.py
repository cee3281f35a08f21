"""Mine hard negatives: rows of other labels that score close below an anchor's positives.

Vectors are dealt into ranges, and every range searches its own rows for a group
of anchors.  Inside, rows lie in buckets of similar length, each with its rows
sorted by every coordinate of their direction.  A score that still matters sets
the smallest useful angle between anchor and row; this bounds the row's
coordinates, so for the anchor's largest coordinates the sorted lists give one
range of rows each.  Only rows in all of these ranges are scored, and buckets of
vectors too short for any useful score end the search.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.vector_search import weight_matrix
from ledgerlens.sources.workspace import new_folder

RANGE_ROWS = 65_536
ANCHOR_ROWS = 8_192
BUCKET_ROWS = 1_024
FOCUS = 3
SLACK = 1e-9  # keeps rounding from excluding a row on the edge of a range

Wish = tuple[int, float, float]  # how many of the highest scores between two bounds


class LengthBuckets:
    """Rows by falling length, with sorted coordinate lists in every bucket."""

    def __init__(self, table: np.ndarray):
        self.table = table
        lengths = np.sqrt((table.astype(np.float64) ** 2).sum(1))
        order = np.argsort(-lengths, kind="stable")
        self.buckets = []
        for at in range(0, len(order), BUCKET_ROWS):
            rows = order[at : at + BUCKET_ROWS]
            directions = table[rows] / np.maximum(lengths[rows], 1e-300)[:, None]
            lists = np.argsort(directions, axis=0)
            self.buckets.append((rows, lengths[rows[0]], lists, np.take_along_axis(directions, lists, 0)))

    def candidates(self, anchor: np.ndarray, least: Callable[[], float]) -> Iterator[np.ndarray]:
        """Rows bucket by bucket, among them all that score ``least()`` or more with the anchor."""
        length = float(np.sqrt((anchor.astype(np.float64) ** 2).sum()))
        focus = np.argsort(-np.abs(anchor), kind="stable")[:FOCUS]
        angles = np.arccos(np.clip(anchor[focus] / max(length, 1e-300), -1, 1))
        for rows, longest, lists, values in self.buckets:
            needed = least()
            if needed <= 0:
                yield rows
                continue
            cosine = needed / max(length * longest, 1e-300)
            if cosine > 1 + SLACK:
                return
            spread = np.arccos(min(1.0, max(0.0, cosine - SLACK)))
            inside = np.zeros(len(rows), np.int8)
            for coordinate, angle in zip(focus, angles):
                low = np.cos(min(np.pi, angle + spread)) - SLACK
                high = np.cos(max(0.0, angle - spread)) + SLACK
                start, end = np.searchsorted(values[:, coordinate], (low, high))
                inside[lists[start:end, coordinate]] += 1
            yield rows[inside == len(focus)]

    def search(self, anchor: np.ndarray, usable: np.ndarray, ids: np.ndarray, wishes: list[Wish]) -> list[np.ndarray]:
        """For each wish its best usable rows: highest scores first, ties by smaller id."""
        best = [(np.zeros(0, np.int64), np.zeros(0, self.table.dtype)) for _ in wishes]
        bars = [low for _, low, _ in wishes]
        for rows in self.candidates(anchor, lambda: min(bars)):
            rows = rows[usable[rows]]
            scores = self.table[rows] @ anchor
            for i, (count, _, high) in enumerate(wishes):
                fits = (scores >= bars[i]) & (scores <= high)
                found, reached = (np.concatenate(pair) for pair in zip(best[i], (rows[fits], scores[fits])))
                order = np.lexsort((ids[found], -reached))[:count]
                best[i] = found[order], reached[order]
                if len(order) == count:
                    bars[i] = max(bars[i], reached[order[-1]])
        return [rows for rows, _ in best]


def _tables(rows: pd.DataFrame, anchors: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Both sides' weights; as floats where every product sum stays a whole number."""
    width = max(len(w) for w in [*rows["weights"], *anchors["weights"]])
    table, asked = weight_matrix(rows["weights"], width), weight_matrix(anchors["weights"], width)
    if float(np.abs(table).max(initial=0)) * float(np.abs(asked).max(initial=0)) * max(width, 1) < 2**53:
        return table.astype(np.float64), asked.astype(np.float64)
    return table, asked


def _positives(count: int):
    """Task function finding an anchor's best other rows of its label in one range."""

    def search(rows: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(rows) and len(anchors):
            table, asked = _tables(rows, anchors)
            buckets, ids, labels = LengthBuckets(table), rows["vec_id"].to_numpy(), rows["label"].to_numpy()
            for anchor, label, weights in zip(anchors["anchor_id"], anchors["label"], asked):
                usable = (labels == label) & (ids != anchor)
                for row in buckets.search(weights, usable, ids, [(count, -np.inf, np.inf)])[0]:
                    out.append((anchor, ids[row], int(table[row] @ weights)))
        return pd.DataFrame(out, columns=["anchor_id", "vec_id", "score"], dtype="int64")

    return search


def _negatives(count: int, low: int, high: int):
    """Task function finding rows of other labels that score ``low`` to ``high`` percent of each positive."""

    def search(rows: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(rows) and len(anchors):
            table, asked = _tables(rows, anchors)
            buckets, ids, labels = LengthBuckets(table), rows["vec_id"].to_numpy(), rows["label"].to_numpy()
            for anchor, label, positives, weights in zip(anchors["anchor_id"], anchors["label"], anchors["positives"], asked):
                scores = sorted({int(p) for p in positives if p >= 0})
                wishes = [(count, -(-low * p // 100), high * p // 100) for p in scores]
                found = buckets.search(weights, labels != label, ids, wishes) if wishes else []
                for positive, near in zip(scores, found):
                    out += [(anchor, positive, ids[row], int(table[row] @ weights)) for row in near]
        return pd.DataFrame(out, columns=["anchor_id", "positive_score", "negative_id", "negative_score"], dtype="int64")

    return search


def hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    Both tables have ``(vec_id, label, weights)`` with integer weights and no
    nulls.  An anchor's positives are the ``positives`` highest inner products
    among other ids of its label; each gets the ``negatives`` highest among
    other labels that lie between ``low`` and ``high`` percent of the positive's
    score.  Ties go to the smaller id, fewer rows give fewer results, and a
    positive below 0 has no negatives.  A repeated row is a candidate each time;
    an anchor id that is repeated is searched once, by its smallest label and
    weights.  Scores are exact while they fit in 64 bits.
    """
    ranges, groups = vectors.count() // RANGE_ROWS + 1, anchors.count() // ANCHOR_ROWS + 1

    def dealt(column: str, count: int):
        return F.pmod(F.xxhash64(column), F.lit(count)).cast("int")

    def every(count: int):
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    rows = vectors.select("vec_id", "label", "weights", dealt("vec_id", ranges).alias("r"), every(groups).alias("g"))
    asked = anchors.groupBy(F.col("vec_id").alias("anchor_id")).agg(F.min(F.struct("label", "weights")).alias("first"))
    asked = asked.select("anchor_id", "first.*", dealt("anchor_id", groups).alias("g"))

    def searched(wanted: DataFrame, search, schema: str) -> DataFrame:
        spread = wanted.withColumn("r", every(ranges))
        return rows.groupBy("r", "g").cogroup(spread.groupBy("r", "g")).applyInPandas(search, schema)

    near = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    found = searched(asked, _positives(positives), "anchor_id long, vec_id long, score long")
    found = found.withColumn("place", F.row_number().over(near)).where(F.col("place") <= positives)
    path = new_folder(vectors.sparkSession, "positives")  # used twice below, searched once
    found.groupBy("anchor_id").agg(F.collect_list(F.struct("vec_id", "score")).alias("chosen")).write.parquet(path)
    chosen = vectors.sparkSession.read.parquet(path)
    wanted = asked.join(chosen, "anchor_id").withColumn("positives", F.col("chosen.score"))
    schema = "anchor_id long, positive_score long, negative_id long, negative_score long"
    against = searched(wanted.drop("chosen"), _negatives(negatives, low, high), schema)
    order = Window.partitionBy("anchor_id", "positive_score").orderBy(F.desc("negative_score"), "negative_id")
    best = against.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    pairs = chosen.select("anchor_id", F.explode("chosen").alias("p"))
    pairs = pairs.select("anchor_id", F.col("p.vec_id").alias("positive_id"), F.col("p.score").alias("positive_score"))
    return pairs.join(best, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
