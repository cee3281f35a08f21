"""Lossless counters of word-id n-grams in counting quotient filters.

An n-gram of up to three word ids of ``width`` bits is packed into ``3 * width``
bits and permuted by an invertible mixing, which spreads n-grams evenly.  The
first bits are its quotient, all others its remainder.  A filter lists entries
by quotient and remainder: a bit string says how many entries each quotient
has, so only remainders and counts take room, and since nothing of the
remainder is dropped, every n-gram can be read back.  Filters of several shards
merge in sorted order by adding the counts of equal entries.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from ledgerlens.llm.words import mix

QUOTIENT_BITS = 20
MAX_WIDTH = 32
_ROUNDS = 3


@dataclass(frozen=True)
class Entries:
    """Distinct permuted n-grams in order of quotient and remainder, with their counts."""

    quotients: np.ndarray
    remainders: np.ndarray
    counts: np.ndarray

    def between(self, low: int, high: int) -> Entries:
        """The entries with quotients from ``low`` up to ``high``, excluded."""
        at = slice(*np.searchsorted(self.quotients, np.array([low, high], np.uint64)))
        return Entries(self.quotients[at], self.remainders[at], self.counts[at])


class Layout:
    """How n-grams of word ids below ``2 ** width`` are split into quotient and remainder."""

    def __init__(self, width: int):
        if width > MAX_WIDTH:
            raise ValueError(f"word ids need {width} bits, more than {MAX_WIDTH}")
        self.width = width
        self.quotient_bits = max(3 * width - 64, min(QUOTIENT_BITS, width))
        self.remainder_bits = 3 * width - self.quotient_bits
        self.remainder_bytes = -(-self.remainder_bits // 8)
        self.quotients = 1 << self.quotient_bits

    def _mixed(self, first: np.ndarray, rest: np.ndarray, rounds: Iterable[int]) -> tuple[np.ndarray, np.ndarray]:
        """Alternately change one half by a hash of the other; the same steps backwards undo it."""
        for step in rounds:
            salt = np.uint64(2 * step + 1)
            if step % 2:
                rest = rest ^ (mix(first + salt) >> np.uint64(64 - 2 * self.width))
            else:
                first = first ^ (mix(rest + salt) >> np.uint64(64 - self.width))
        return first, rest

    def permuted(self, first: np.ndarray, second: np.ndarray, third: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Quotients and remainders of n-grams; shorter n-grams end in id 0."""
        first, second, third = (ids.astype(np.uint64) for ids in (first, second, third))
        head, tail = self._mixed(first, (second << np.uint64(self.width)) | third, range(2 * _ROUNDS))
        low = head & np.uint64((1 << self.width - self.quotient_bits) - 1)  # goes to the remainder
        return head >> np.uint64(self.width - self.quotient_bits), (low << np.uint64(2 * self.width)) | tail

    def ngrams(self, entries: Entries) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The word ids of every entry."""
        low = entries.remainders >> np.uint64(2 * self.width)
        head = (entries.quotients << np.uint64(self.width - self.quotient_bits)) | low
        tail = entries.remainders & np.uint64((1 << 2 * self.width) - 1)
        first, rest = self._mixed(head, tail, reversed(range(2 * _ROUNDS)))
        return first, rest >> np.uint64(self.width), rest & np.uint64((1 << self.width) - 1)

    def counted(self, quotients: np.ndarray, remainders: np.ndarray, counts: np.ndarray) -> Entries:
        """Sorted distinct entries with the sums of their counts."""
        if not len(quotients):
            return Entries(quotients, remainders, counts)
        if self.quotient_bits + self.remainder_bits <= 64:
            order = np.argsort((quotients << np.uint64(self.remainder_bits)) | remainders, kind="stable")
        else:
            order = np.lexsort((remainders, quotients))
        quotients, remainders = quotients[order], remainders[order]
        new = np.empty(len(order), bool)
        new[0], new[1:] = True, (np.diff(quotients) != 0) | (np.diff(remainders) != 0)
        starts = np.flatnonzero(new)
        return Entries(quotients[starts], remainders[starts], np.add.reduceat(counts[order], starts))

    def merged(self, filters: Iterable[Entries]) -> Entries:
        """One filter of several: their sorted runs are merged and equal entries added up."""
        parts = list(filters)
        return self.counted(*(np.concatenate([getattr(p, f) for p in parts]) for f in ("quotients", "remainders", "counts")))

    def encoded(self, entries: Entries, low: int, high: int) -> tuple[bytes, bytes, bytes]:
        """Filter of the quotients from ``low`` to ``high``: run lengths in unary bits, remainders, counts.

        Counts take a byte; from 255 on they follow in full after all others.
        """
        runs = np.bincount((entries.quotients - np.uint64(low)).astype(np.int64), minlength=high - low)
        bits = np.ones(len(entries.counts) + high - low, bool)
        bits[np.cumsum(runs + 1) - 1] = False  # a quotient's ones end in a zero
        remainders = entries.remainders.astype("<u8").view(np.uint8).reshape(-1, 8)[:, : self.remainder_bytes]
        large = entries.counts[entries.counts >= 255].astype("<i8")
        counts = np.minimum(entries.counts, 255).astype(np.uint8)
        return np.packbits(bits).tobytes(), remainders.tobytes(), counts.tobytes() + large.tobytes()

    def decoded(self, runs: bytes, remainders: bytes, counts: bytes, low: int, high: int) -> Entries:
        """The entries of an encoded filter."""
        size = len(remainders) // self.remainder_bytes
        bits = np.unpackbits(np.frombuffer(runs, np.uint8), count=size + high - low).astype(bool)
        quotients = (np.cumsum(~bits)[bits] + low).astype(np.uint64)
        wide = np.zeros((size, 8), np.uint8)
        wide[:, : self.remainder_bytes] = np.frombuffer(remainders, np.uint8).reshape(size, self.remainder_bytes)
        values = np.frombuffer(counts, np.uint8, size).astype(np.int64)
        values[values == 255] = np.frombuffer(counts, "<i8", offset=size)
        return Entries(quotients, wide.view("<u8").ravel().astype(np.uint64), values)
