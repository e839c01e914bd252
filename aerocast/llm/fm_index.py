"""A full-text index over word numbers: suffix order, wavelet matrix and sampled positions."""

from __future__ import annotations

import numpy as np

SAMPLE = 16  # positions kept for the first word of each text and every SAMPLE-th word


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order. Zeros end the texts and differ from each other."""
    ends = symbols == 0
    letters = np.where(ends, np.cumsum(ends) - 1, symbols.astype(np.int64) + ends.sum())
    bits = int(letters.max()).bit_length() or 1
    depth = max(1, 62 // bits)
    key = letters.copy()
    for k in range(1, depth):
        key <<= bits
        key[:max(0, len(letters) - k)] |= letters[k:]
    order = np.argsort(key)
    key = key[order]
    slots = np.arange(len(order))
    rank = np.empty(len(order), np.int64)
    while True:
        first = np.r_[True, key[1:] != key[:-1]]
        rank[order[slots]] = slots[np.maximum.accumulate(np.where(first, np.arange(len(first)), 0))]
        alone = first & np.r_[first[1:], True]
        slots = slots[~alone]
        if not len(slots):
            return order
        open_ = order[slots]
        key = rank[open_] << 31 | rank[open_ + depth]
        by_key = np.argsort(key)
        key, order[slots] = key[by_key], open_[by_key]
        depth *= 2


class PhraseIndex:
    """Finds phrases in texts of word numbers >= 1, each text ended by a 0."""

    def __init__(self, symbols: np.ndarray, n_symbols: int) -> None:
        order = suffix_order(symbols)
        letters = symbols[order - 1]
        kept = (order % SAMPLE == 0) | (letters == 0)
        self.kept = kept
        self.kept_before = np.r_[0, np.cumsum(kept, dtype=np.int32)]
        self.positions = order[kept]
        self.starts = np.searchsorted(np.sort(symbols), np.arange(n_symbols + 1)).astype(np.int64)
        self.levels = []
        for bit in reversed(range(max(1, int(n_symbols).bit_length()))):
            ones = (letters >> bit & 1).astype(bool)
            before = np.zeros(len(ones) + 1, np.int32)
            np.cumsum(ones, out=before[1:])
            self.levels.append((bit, len(ones) - int(before[-1]), before))
            letters = np.concatenate([letters[~ones], letters[ones]])
        self.first = self._descend(np.arange(n_symbols + 1), np.zeros(n_symbols + 1, np.int64))

    def _descend(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        for bit, zeros, before in self.levels:
            ones = before[rows]
            rows = np.where(symbols >> bit & 1, zeros + ones, rows - ones)
        return rows

    def _rank(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """How many of the first ``rows`` preceding words are ``symbols``."""
        return self._descend(symbols, rows) - self.first[symbols]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For phrases of one length, a row each: the range of suffixes that start with each phrase."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.kept), np.int64)
        live = np.arange(len(phrases))
        for word in phrases.T[::-1]:
            c = word[live]
            low[live] = self.starts[c] + self._rank(c, low[live])
            high[live] = self.starts[c] + self._rank(c, high[live])
            live = live[low[live] < high[live]]
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes, by walking back to the nearest kept one."""
        found = np.empty(len(rows), np.int64)
        todo, steps = np.arange(len(rows)), 0
        rows = rows.astype(np.int64)
        while len(todo):
            here = self.kept[rows]
            found[todo[here]] = self.positions[self.kept_before[rows[here]]] + steps
            todo, rows, steps = todo[~here], rows[~here], steps + 1
            at, word = rows, np.zeros(len(rows), np.int64)
            for _, zeros, before in self.levels:
                ones = before[at]
                bit = before[at + 1] - ones
                at = np.where(bit, zeros + ones, at - ones)
                word = word << 1 | bit
            rows = self.starts[word] + at - self.first[word]
        return found
