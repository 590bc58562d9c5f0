"""FM-index over a sequence of small integers, searched for many phrases at once."""

from __future__ import annotations

import numpy as np

#: Every so many symbols of a run, the position in the sequence is stored.
SAMPLE_EVERY = 8


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by prefix doubling.

    Zeros separate runs; each counts as a symbol of its own, ordered by place,
    so no comparison goes on past the end of a run.
    """
    gaps = symbols == 0
    rank = np.where(gaps, np.cumsum(gaps) - 1, symbols.astype(np.int64) + gaps.sum())
    n, step = len(symbols), 1
    _, rank = np.unique(rank, return_inverse=True)
    while True:
        after = np.full(n, -1, np.int64)
        after[:-step] = rank[step:]
        key = rank * np.int64(n + 1) + after + 1
        order = np.argsort(key, kind="stable")
        key = key[order]
        new = np.empty(n, np.int64)
        new[order] = np.concatenate([[0], np.cumsum(key[1:] != key[:-1])])
        if new[order[-1]] == n - 1 or 2 * step >= n:
            return order
        rank, step = new, 2 * step


class FMIndex:
    """Backward search through the ranks of a wavelet tree over the transform.

    ``symbols`` are integers from 0 to ``largest``; 0 separates runs, starts
    the sequence and is never part of a phrase.
    """

    def __init__(self, symbols: np.ndarray, largest: int):
        order = suffix_order(symbols)
        transform = symbols[order - 1]
        counts = np.bincount(symbols, minlength=largest + 1)
        self.first = np.concatenate([[0], np.cumsum(counts)])
        self.bits = range(max(1, int(largest).bit_length()) - 1, -1, -1)
        self.ones, self.zeros = [], []
        level = transform
        for bit in self.bits:
            right = (level >> bit) & 1
            self.ones.append(np.concatenate([[0], np.cumsum(right)]))
            self.zeros.append(len(level) - int(self.ones[-1][-1]))
            level = np.concatenate([level[right == 0], level[right == 1]])
        self.transform = transform
        run_start = np.maximum.accumulate(np.where(symbols == 0, np.arange(len(symbols)), 0)) + 1
        sampled = (np.arange(len(symbols)) - run_start) % SAMPLE_EVERY == 0
        self.sampled = sampled[order]
        self.positions = np.where(self.sampled, order, -1)

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each symbol stands in the transform before each end."""
        begin = np.zeros_like(end)
        for bit, ones, zeros in zip(self.bits, self.ones, self.zeros):
            right = (symbol >> bit) & 1 == 1
            begin, end = (np.where(right, zeros + ones[x], x - ones[x]) for x in (begin, end))
        return end - begin

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of the sorted suffixes that begin with each phrase.

        A row of ``phrases`` is one phrase, filled up with zeros on the left.
        """
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.transform), np.int64)
        live = np.arange(len(phrases))
        for column in phrases.T[::-1]:
            live = live[(column[live] > 0) & (high[live] > low[live])]
            if not len(live):
                break
            symbol = column[live]
            low[live] = self.first[symbol] + self.rank(symbol, low[live])
            high[live] = self.first[symbol] + self.rank(symbol, high[live])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Positions of sorted suffixes: step back to the nearest sampled position."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        walking = np.flatnonzero(~self.sampled[rows])
        while len(walking):
            symbol = self.transform[rows[walking]]
            rows[walking] = self.first[symbol] + self.rank(symbol, rows[walking])
            steps[walking] += 1
            walking = walking[~self.sampled[rows[walking]]]
        return self.positions[rows] + steps
