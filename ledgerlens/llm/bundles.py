"""Documents in bundles, and hashed facts about them in hash ranges.

Corpus-wide questions ("does this word sequence also occur elsewhere?") are
answered by sending sorted hash arrays from bundles of documents to hash ranges
and back.  A bundle holds a few megabytes of text; a range holds an even share
of all hashes.  A hash occurs once per bundle however often its documents repeat
it, so a passage that a third of the corpus shares weighs no more than others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUNDLE_BYTES = 4 << 20
RANGE_BYTES = 16 << 20
BROADCAST_ROWS = 1_000_000


def unused_name(table: DataFrame, purpose: str) -> str:
    """A name for a working column that ``table`` cannot already have."""
    return f"{max(table.columns, key=len, default='')}_{purpose}"


def small_side(table: DataFrame) -> DataFrame:
    """``table``, marked for broadcast if it has at most ``BROADCAST_ROWS`` rows; a larger one joins by a shuffle."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def bundled(docs: DataFrame, id_column: str, text_column: str, *more: str) -> tuple[DataFrame, int]:
    """``(id, text, *more, bundle)``, and the number of hash ranges that fits the amount of text."""
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"), *more)
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bundles = size // BUNDLE_BYTES + 1
    bundle = F.pmod(F.xxhash64("id", "text"), F.lit(bundles)).cast("int").alias("bundle")
    return texts.select("*", bundle), size // RANGE_BYTES + 1


def ranges_of(hashes: np.ndarray, ranges: int) -> np.ndarray:
    """Bounds of the hash ranges in a sorted array of hashes."""
    edges = np.array([(r << 64) // ranges for r in range(ranges)], np.uint64)
    return np.append(np.searchsorted(hashes, edges), len(hashes))


def numbers(column: pa.ChunkedArray, kind: type = np.uint64) -> Iterator[np.ndarray]:
    """The arrays in a binary column."""
    for value in column:
        yield np.frombuffer(value.as_buffer(), kind)


def contains(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which values occur in a sorted table."""
    if not len(table):
        return np.zeros(len(values), bool)
    return table[np.minimum(np.searchsorted(table, values), len(table) - 1)] == values


def repeated_elsewhere(
    facts: DataFrame, chosen: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]
) -> DataFrame:
    """``(bundle, hashes)``: what the ranges answer each bundle.

    ``facts`` has ``(part, bundle, hashes, values)``: sorted distinct hashes of a
    bundle in a range, and a 64-bit value of each.  ``chosen(group, values,
    bundles)`` gets all entries of a range, sorted by hash and numbered by group
    of equal hashes, and says which of them are sent back to their bundle.
    """

    def answer(part: pa.Table) -> pa.Table:
        hashes = [*numbers(part["hashes"])]
        sizes = [len(h) for h in hashes]
        every, values = np.concatenate(hashes), np.concatenate([*numbers(part["values"], np.int64)])
        sender = np.repeat(np.arange(len(sizes)), sizes)
        order = np.argsort(every, kind="stable")
        group = np.cumsum(np.concatenate([[False], np.diff(every[order]) != 0]))
        keep = np.zeros(len(every), bool)
        keep[order] = chosen(group, values[order], sender[order])
        back = [h[k] for h, k in zip(hashes, np.split(keep, np.cumsum(sizes)[:-1]))]
        rows = [i for i, h in enumerate(back) if len(h)]
        return pa.table(
            {"bundle": part["bundle"].take(pa.array(rows, pa.int64())), "hashes": pa.array([back[i].tobytes() for i in rows], pa.binary())}
        )

    return facts.groupBy("part").applyInArrow(answer, "bundle int, hashes binary")


def sent(bundle: int, hashes: np.ndarray, values: np.ndarray, ranges: int) -> pa.Table:
    """A bundle's facts as one row per hash range."""
    bounds = ranges_of(hashes, ranges)
    rows = [(p, low, high) for p, (low, high) in enumerate(zip(bounds[:-1], bounds[1:])) if high > low]
    return pa.table(
        {
            "part": pa.array([p for p, _, _ in rows], pa.int32()),
            "bundle": pa.array([bundle] * len(rows), pa.int32()),
            "hashes": pa.array([hashes[low:high].tobytes() for _, low, high in rows], pa.binary()),
            "values": pa.array([values[low:high].astype(np.int64).tobytes() for _, low, high in rows], pa.binary()),
        }
    )


SENT = "part int, bundle int, hashes binary, values binary"
