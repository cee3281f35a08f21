"""Words of many documents as 64-bit hashes, computed array-wise inside Spark tasks.

Operators that compare word sequences read each Arrow batch in slices of a few
megabytes of text and turn the UTF-8 bytes into one hash per word without
creating a Python object per word.  Equal words always get equal hashes, in any
task and on any machine; different words get different hashes except with
probability about 2^-64 a pair.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

MASK = (1 << 64) - 1
BASE = 0x9E3779B97F4A7C15
CHUNK_BYTES = 1 << 18
SLICE_BYTES = 4 << 20


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (a bijection whose high and low bits are both usable)."""
    out = values ^ (values >> np.uint64(32))
    out *= np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(29)
    out *= np.uint64(0xFF51AFD7ED558CCD)
    out ^= out >> np.uint64(32)
    return out


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """Membership table of the bytes in the given inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


# Bytes of words: all but space and the five control characters 0x09 to 0x0D.
NON_SPACE = ~byte_set((0x09, 0x0D), (0x20, 0x20))
# Bytes of words: ASCII digits and letters, and every non-ASCII character.
ALPHANUMERIC = byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))


@lru_cache(maxsize=4)
def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    def series(base: int) -> np.ndarray:
        out = np.full(count, base, np.uint64)
        out[0] = 1
        return np.cumprod(out, dtype=np.uint64)

    return series(BASE), series(pow(BASE, -1, 1 << 64))


@lru_cache(maxsize=2)
def _codes(lower: bool) -> np.ndarray:
    codes = BYTE_CODES.copy()
    if lower:
        codes[0x41:0x5B] = codes[0x61:0x7B]
    return codes


class Words:
    """Words of a slice of documents.

    ``hashes``, ``starts`` and ``ends`` (bytes into the slice's text data) have
    one entry per word; ``first[d]`` is the first word of document ``d`` and
    ``first[d + 1]`` its end.
    """

    def __init__(self, texts: pa.Array, members: np.ndarray, lower: bool = False):
        self.offsets, self.data = text_bytes(texts)
        hashes, starts, ends = [], [], []
        at, stop = int(self.offsets[0]), int(self.offsets[-1])
        size = CHUNK_BYTES
        while at < stop:
            end = min(at + size, stop)
            piece = self.data[at:end]
            inside = members[piece]
            if end < stop:
                cut = int(self.offsets[np.searchsorted(self.offsets, end, "right") - 1]) - at
                gaps = np.flatnonzero(~inside[max(cut, 0) :])
                cut = max(cut, max(cut, 0) + int(gaps[-1]) + 1 if len(gaps) else 0)
                if cut <= 0:  # one word longer than the chunk: read on until it ends
                    size *= 2
                    continue
                piece, inside, end = piece[:cut], inside[:cut], at + cut
            low, high = np.searchsorted(self.offsets, (at, end), "left")
            edges = self.offsets[low:high] - at
            before = np.empty(len(inside) + 1, bool)
            before[0], before[1:] = False, inside
            before[edges] = False
            begin = np.flatnonzero(inside & ~before[:-1])
            after = np.empty(len(inside) + 1, bool)
            after[:-1], after[-1] = inside, False
            after[edges] = False
            finish = np.flatnonzero(inside & ~after[1:]) + 1
            power, inverse = _powers(max(size, CHUNK_BYTES))
            sums = np.zeros(len(piece) + 1, np.uint64)
            np.cumsum(_codes(lower)[piece] * power[: len(piece)], out=sums[1:])
            hashes.append(mix((sums[finish] - sums[begin]) * inverse[begin]))
            starts.append(begin + at)
            ends.append(finish + at)
            at, size = end, CHUNK_BYTES
        none = np.zeros(0, np.int64)
        self.hashes = np.concatenate(hashes) if hashes else none.astype(np.uint64)
        self.starts = np.concatenate(starts) if starts else none
        self.ends = np.concatenate(ends) if ends else none
        self.first = np.searchsorted(self.starts, self.offsets, "left")

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owners(self) -> np.ndarray:
        """The document index of every word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and UTF-8 data of a string array; null counts as empty."""
    texts = texts.fill_null("") if texts.null_count else texts
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if offsets is None or not len(texts):
        return np.zeros(1, np.int64), np.zeros(0, np.uint8)
    offsets = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    return offsets, np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)


def word_counts(texts: pa.Array, members: np.ndarray) -> np.ndarray:
    """How many words each text has; words are runs of the bytes in ``members``."""
    offsets, data = text_bytes(texts)
    edges = offsets - offsets[0]
    inside = members[data[offsets[0] : offsets[-1]]]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    starts = edges[:-1][edges[:-1] < len(inside)]
    begins[starts] = inside[starts]
    return np.diff(np.concatenate([[0], np.cumsum(begins)])[edges])


def windows(hashes: np.ndarray, owners: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first word of every run of ``size`` consecutive words of one document."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(count, np.uint64)
    for step in range(size):
        total += hashes[step : step + count] * np.uint64(pow(BASE, 2 * step + 1, 1 << 64))
    at = np.flatnonzero(owners[:count] == owners[size - 1 :])
    return mix(total[at]), at


@lru_cache(maxsize=1)
def _trim():
    return getattr(ctypes.CDLL(None), "malloc_trim", lambda _: 0)


def release_memory() -> None:
    """Give freed memory back to the system: Spark keeps Python workers, so what one task leaves weighs on the next."""
    pa.default_memory_pool().release_unused()
    _trim()(0)


def text_slices(batch: pa.RecordBatch, column: int, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in row ranges of at most ``limit`` bytes of text (one longer text stands alone).

    Memory that the slices took is released once the last one is done.
    """
    offsets, _ = text_bytes(batch.column(column))
    at = 0
    while at < batch.num_rows:
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        yield batch.slice(at, end - at)
        at = end
    release_memory()
