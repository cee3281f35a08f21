"""A full-text index of one shard of symbols: backward search and location of occurrences."""

from __future__ import annotations

import numpy as np


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in lexicographic order (prefix doubling)."""
    _, rank = np.unique(text, return_inverse=True)
    rank, size, width = rank.astype(np.int64), len(text), 1
    while True:
        follow = np.zeros(size, np.int64)
        if width < size:
            follow[: size - width] = rank[width:] + 1
        key = rank * (size + 1) + follow
        order = np.argsort(key, kind="stable")
        steps = np.empty(size, np.int64)
        steps[0], steps[1:] = 0, np.diff(key[order]) != 0
        rank[order] = np.cumsum(steps)
        if rank[order[-1]] == size - 1:
            return order
        width *= 2


class WaveletRanks:
    """Occurrences of a symbol before a position, from one bit level per binary digit of the symbols."""

    def __init__(self, symbols: np.ndarray):
        self.levels = []
        for bit in reversed(range(max(1, int(symbols.max()).bit_length()))):
            ones = (symbols >> bit) & 1
            before = np.zeros(len(symbols) + 1, np.int32)
            np.cumsum(ones, out=before[1:])
            zeros = len(symbols) - int(before[-1])
            self.levels.append((bit, before, zeros))
            symbols = np.concatenate([symbols[ones == 0], symbols[ones == 1]])

    def rank(self, symbols: np.ndarray, *positions: np.ndarray) -> list[np.ndarray]:
        start = np.zeros(len(symbols), np.int64)
        at = [start, *positions]
        for bit, before, zeros in self.levels:
            ones = ((symbols >> bit) & 1).astype(bool)
            at = [np.where(ones, zeros + before[p], p - before[p]) for p in at]
        return [p - at[0] for p in at[1:]]


class FMIndex:
    """Index of a text of small non-negative integers; every ``sample``-th suffix position is stored."""

    def __init__(self, text: np.ndarray, sample: int = 8):
        text = np.append(text.astype(np.int64) + 1, 0)  # the end marker sorts first
        order = suffix_order(text)
        self.last = text[order - 1]
        self.ranks = WaveletRanks(self.last)
        self.below = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self.sampled = order % sample == 0
        self.stored = order[self.sampled]
        self.slot = np.cumsum(self.sampled) - 1
        self.size = len(text)

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges ``[low, high)`` of the suffixes that start with each row of ``patterns``."""
        low = np.zeros(len(patterns), np.int64)
        high = np.full(len(patterns), self.size, np.int64)
        live = np.arange(len(patterns))
        for column in reversed(range(patterns.shape[1])):
            symbols = patterns[live, column].astype(np.int64) + 1
            known = symbols < len(self.below) - 1
            high[live[~known]] = low[live[~known]]
            live, symbols = live[known], symbols[known]
            before_low, before_high = self.ranks.rank(symbols, low[live], high[live])
            low[live], high[live] = self.below[symbols] + before_low, self.below[symbols] + before_high
            live = live[low[live] < high[live]]
            if not len(live):
                break
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes: step back through the text to a stored position."""
        rows, found, steps = rows.copy(), np.zeros(len(rows), np.int64), 0
        live = np.arange(len(rows))
        while len(live):
            done = self.sampled[rows[live]]
            found[live[done]] = self.stored[self.slot[rows[live[done]]]] + steps
            live = live[~done]
            symbols = self.last[rows[live]]
            rows[live] = self.below[symbols] + self.ranks.rank(symbols, rows[live])[0]
            steps += 1
        return found
