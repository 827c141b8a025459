"""An FM-index over integer symbols, searched for many phrases at once.

The indexed sequence consists of runs; phrases never reach over the end of a
run. The index holds the Burrows-Wheeler transform in a wavelet matrix, whose
ranks drive the backward search, and the text positions of sampled suffixes.
"""

from __future__ import annotations

import numpy as np


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Suffixes in sorted order, by prefix doubling over the unsorted rest."""
    n = len(symbols)
    _, rank = np.unique(symbols, return_inverse=True)
    rank, step = rank.astype(np.int64), 1
    while True:
        after = np.zeros(n, np.int64)
        after[: n - step] = rank[step:] + 1
        key = rank * (n + 1) + after
        order = np.argsort(key, kind="stable")
        steps = np.diff(key[order]) != 0
        rank[order] = np.concatenate([[0], np.cumsum(steps)])
        if steps.all() or step >= n:
            return order
        step *= 2


class WaveletMatrix:
    """Ranks of any symbol at any position, one bit level at a time."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.bits, self.ones, self.zeros = bits, [], []
        for level in reversed(range(bits)):
            bit = (symbols >> level) & 1
            self.ones.append(np.concatenate([[0], np.cumsum(bit)]))
            self.zeros.append(len(symbols) - int(bit.sum()))
            symbols = np.concatenate([symbols[bit == 0], symbols[bit == 1]])

    def rank(self, symbol: np.ndarray, position: np.ndarray) -> np.ndarray:
        """How often each symbol stands before the position beside it."""
        start = np.zeros_like(position)
        for level, ones, zeros in zip(reversed(range(self.bits)), self.ones, self.zeros):
            one = ((symbol >> level) & 1).astype(bool)
            position = np.where(one, zeros + ones[position], position - ones[position])
            start = np.where(one, zeros + ones[start], start - ones[start])
        return position - start


class FMIndex:
    SAMPLE = 8

    def __init__(self, symbols: np.ndarray, run_starts: np.ndarray, n_symbols: int):
        """``symbols`` are 1 to ``n_symbols``; a run starts at each of ``run_starts``."""
        # Each run is followed by an end mark. For sorting, every mark differs;
        # in the transform all are 0, for no walk or phrase passes one.
        at = np.arange(len(symbols)) + np.searchsorted(run_starts, np.arange(len(symbols)), "right") - 1
        n = len(symbols) + len(run_starts)
        text, marks = np.zeros(n, np.int64), np.ones(n, bool)
        text[at], marks[at] = symbols, False
        order = suffix_order(np.where(marks, np.cumsum(marks), text + len(run_starts)))
        before = text[order - 1]
        self.matrix = WaveletMatrix(before, max(1, int(n_symbols).bit_length()))
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=n_symbols + 1))])
        self.before, self.n = before, n
        # Sampled: the first position of each run, and every eighth from there.
        source = np.full(n, -1)
        source[at] = np.arange(len(symbols))
        in_run = np.arange(len(symbols)) - np.repeat(run_starts, np.diff(np.append(run_starts, len(symbols))))
        sampled = np.zeros(n, bool)
        sampled[at[in_run % self.SAMPLE == 0]] = True
        rows = sampled[order]
        self.sampled, self.sample_rank = rows, np.cumsum(rows) - 1
        self.positions = source[order[rows]]

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rows from low up to high start with each phrase.

        ``phrases`` has a row per phrase, aligned at the right, so that the
        last column holds every last symbol; a symbol of 0 occurs nowhere.
        """
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.n)
        for back in range(1, phrases.shape[1] + 1):
            going = np.flatnonzero((lengths >= back) & (low < high))
            symbol = phrases[going, -back]
            low[going] = self.first[symbol] + self.matrix.rank(symbol, low[going])
            high[going] = self.first[symbol] + self.matrix.rank(symbol, high[going])
            high[going[symbol == 0]] = low[going[symbol == 0]]
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """The position in the indexed symbols of each row's suffix."""
        rows, steps, found = rows.copy(), 0, np.full(len(rows), -1)
        left = np.arange(len(rows))
        while len(left):
            done = self.sampled[rows[left]]
            hit = left[done]
            found[hit] = self.positions[self.sample_rank[rows[hit]]] + steps
            left = left[~done]
            symbol = self.before[rows[left]]
            rows[left] = self.first[symbol] + self.matrix.rank(symbol, rows[left])
            steps += 1
        return found
