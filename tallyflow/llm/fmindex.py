"""A full-text index of word sequences, searched for many phrases at once.

The text is a string of word numbers from 1, with 0 between stretches that no
phrase may span.  The index keeps the Burrows-Wheeler transform in a wavelet
tree, whose levels answer how often a word occurs before a row, and the text
position of every few rows.
"""

from __future__ import annotations

import numpy as np

SAMPLED_EVERY = 8


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Positions of ``text`` in the order of what follows them, by prefix doubling.

    Each 0 counts as a symbol of its own, so no comparison goes beyond it.
    """
    gaps = np.flatnonzero(text == 0)
    rank = text.astype(np.int64) + len(gaps)
    rank[gaps] = np.arange(len(gaps))
    width, size = 1, len(text)
    while True:
        after = np.zeros(size, np.int64)
        after[:-width] = rank[width:] + 1
        key = rank * (int(after.max()) + 1) + after
        order = np.argsort(key, kind="stable")
        new = np.diff(key[order], prepend=-1) != 0
        if new.all():
            return order
        rank = np.empty(size, np.int64)
        rank[order] = np.cumsum(new) - 1
        width *= 2
        if width >= size:
            return order


class PhraseIndex:
    """Index of ``text``, which ends with 0."""

    def __init__(self, text: np.ndarray, words: int):
        order = suffix_order(text)
        self.last = text[order - 1]
        self.before = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=words + 1))))
        self.levels = []
        column = self.last
        for bit in reversed(range(max(1, int(words).bit_length()))):
            ones = column >> bit & 1 == 1
            self.levels.append((bit, np.concatenate(([0], np.cumsum(ones, dtype=np.int32)))))
            column = np.concatenate([column[~ones], column[ones]])
        # Starts of stretches are sampled too, so that no walk crosses a 0.
        sampled = (order % SAMPLED_EVERY == 0) | (self.last == 0)
        self.sample_of = np.where(sampled, np.cumsum(sampled) - 1, -1).astype(np.int32)
        self.samples = order[sampled]

    def _step(self, word: np.ndarray, row: np.ndarray) -> np.ndarray:
        """The row that ``row`` leads to when ``word`` is put in front."""
        start = np.zeros_like(row)
        for bit, ones in self.levels:
            zeros = len(ones) - 1 - ones[-1]
            up = word >> bit & 1 == 1
            row = np.where(up, zeros + ones[row], row - ones[row])
            start = np.where(up, zeros + ones[start], start - ones[start])
        return self.before[word] + row - start

    def occurrences(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Phrase number and text position of each occurrence.

        ``phrases`` has a row per phrase, its words at the right, 0 before them.
        """
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.last), np.int64)
        live = np.arange(len(phrases))
        for column in reversed(phrases.T):
            live = live[(column[live] > 0) & (high[live] > low[live])]
            if not len(live):
                break
            low[live] = self._step(column[live], low[live])
            high[live] = self._step(column[live], high[live])
        counts = high - low
        phrase = np.repeat(np.arange(len(phrases)), counts)
        row = np.arange(len(phrase)) + np.repeat(low - np.cumsum(counts) + counts, counts)
        position = np.zeros(len(phrase), np.int64)
        walking, back = np.arange(len(phrase)), 0
        while len(walking):
            sample = self.sample_of[row[walking]]
            found = sample >= 0
            position[walking[found]] = self.samples[sample[found]] + back
            walking, back = walking[~found], back + 1
            row[walking] = self._step(self.last[row[walking]], row[walking])
        return phrase, position
