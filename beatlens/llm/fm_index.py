"""A compressed FM-index over sequences of word numbers, searched for many patterns at once."""

from __future__ import annotations

import numpy as np


class WaveletMatrix:
    """Ranks of letters in a sequence: one packed bit row a level, with a running count every 64 bits."""

    def __init__(self, letters: np.ndarray, levels: int):
        self.levels, self.words, self.counts, self.zeros = levels, [], [], []
        for level in reversed(range(levels)):
            bits = (letters >> level) & 1
            packed = np.packbits(np.r_[bits, np.zeros(64 - len(bits) % 64, np.int64)].astype(np.uint8), bitorder="little").view(np.uint64)
            self.words.append(packed)
            self.counts.append(np.r_[0, np.cumsum(np.bitwise_count(packed), dtype=np.int64)[:-1]])
            self.zeros.append(int(len(bits) - bits.sum()))
            letters = np.concatenate([letters[bits == 0], letters[bits == 1]])
        self.starts = self._walk(np.arange(1 << levels), np.zeros(1 << levels, np.int64))

    def _walk(self, letters: np.ndarray, at: np.ndarray) -> np.ndarray:
        for k, level in enumerate(reversed(range(self.levels))):
            block, bit = at >> 6, (at & 63).astype(np.uint64)
            below = self.words[k][block] & ((np.uint64(1) << bit) - np.uint64(1))
            ones = self.counts[k][block] + np.bitwise_count(below)
            at = np.where((letters >> level) & 1, self.zeros[k] + ones, at - ones)
        return at

    def rank(self, letters: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each letter stands before each position."""
        return self._walk(letters, at) - self.starts[letters]


class FMIndex:
    """Finds patterns of ``length`` letters in ``text`` (whole numbers); an end mark below all letters closes it.

    Suffixes are sorted by doubling, as far as patterns reach. The rows of each
    gram of half that reach or more are kept as a table, from which backward search starts; the rest of a pattern
    is searched letter by letter through the wavelet matrix of the Burrows-Wheeler transform.
    """

    def __init__(self, text: np.ndarray, length: int):
        self.text, self.length = np.r_[text - text.min(initial=0) + 1, 0], length
        n, rank, reach, self.gram = len(self.text), self.text, 1, 1
        self.gram_rank = rank
        while reach <= length:
            if 2 * reach > length and reach <= length:
                self.gram, self.gram_rank = reach, rank
            after = np.r_[rank[reach:] + 1, np.zeros(min(reach, n), np.int64)][:n]
            _, rank = np.unique(rank * (int(rank.max(initial=0)) + 2) + after, return_inverse=True)
            reach *= 2
        self.suffixes = np.argsort(rank, kind="stable")
        self.gram_starts = np.searchsorted(self.gram_rank[self.suffixes], np.arange(int(self.gram_rank.max(initial=0)) + 2))
        top = int(self.text.max(initial=0))
        self.before = np.searchsorted(np.sort(self.text), np.arange(top + 1))
        self.matrix = WaveletMatrix(self.text[self.suffixes - 1], max(1, top.bit_length()))

    def rows(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and end rows of the suffixes that begin with the ``length`` letters at each position of the text."""
        gram = self.gram_rank[at + self.length - self.gram]
        low, high = self.gram_starts[gram], self.gram_starts[gram + 1]
        for k in reversed(range(self.length - self.gram)):
            letter = self.text[at + k]
            low, high = (self.before[letter] + self.matrix.rank(letter, row) for row in (low, high))
        return low, high

    def earliest(self, at: np.ndarray, place: np.ndarray) -> np.ndarray:
        """The lowest ``place`` (a value for each position of the text) at which the ``length`` letters at ``at`` occur."""
        low, high = self.rows(at)
        first, inverse = np.unique(low, return_inverse=True)
        ends = np.zeros(len(first), np.int64)
        ends[inverse] = high
        never = np.iinfo(np.int64).max
        ordered = np.r_[np.r_[place, never][self.suffixes], never]
        return np.minimum.reduceat(ordered, np.stack([first, ends], axis=1).ravel())[::2][inverse]
