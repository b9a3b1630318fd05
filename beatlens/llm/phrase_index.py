"""A bidirectional FM-index over word numbers: all phrases of a text up to a length, with how often each occurs."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np


def _transform(text: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The Burrows-Wheeler transform of ``text``, its suffixes sorted by ``depth`` letters, and where each row moves.

    A row's letter stands before the row's suffix; the row moves to the suffix that begins with that letter.
    """
    rank, reach = text.astype(np.int64), 1
    while reach < depth:
        step = min(reach, depth - reach)
        _, rank = np.unique(rank * (int(rank.max()) + 1) + np.r_[rank[step:], np.zeros(step, np.int64)], return_inverse=True)
        reach += step
    letters = text[np.argsort(rank, kind="stable") - 1]
    moves = np.empty(len(text), np.int64)
    moves[np.argsort(letters, kind="stable")] = np.arange(len(text))
    return letters, moves


@dataclass
class Phrases:
    """Phrases of one length: their letters, their first rows in both transforms, and their counts."""

    letters: np.ndarray
    rows: tuple[np.ndarray, np.ndarray]
    counts: np.ndarray


class PhraseIndex:
    """Finds phrases in ``text``, letters from 1 with a 0 between stretches, at the start and at the end.

    The transform of the text extends a phrase to the left, that of the text read backwards extends it to the right. An
    extension on one side narrows the phrase's rows on the other side too, so the sides can be used in any order.
    """

    def __init__(self, text: np.ndarray, depth: int):
        self.depth, self.text = depth, text
        self.sides = _transform(text, depth), _transform(text[::-1], depth)

    def words(self) -> Phrases:
        counts = np.bincount(self.text)
        rows = np.cumsum(counts) - counts
        found = np.flatnonzero(counts[1:]) + 1
        return Phrases(found[:, None], (rows[found], rows[found]), counts[found])

    def extend(self, phrases: Phrases, side: int) -> Phrases:
        """All phrases of one letter more to the left (``side`` 0) or to the right (1)."""
        letters, moves = self.sides[side]
        counts = phrases.counts
        starts = np.cumsum(counts) - counts
        owner = np.repeat(np.arange(len(counts)), counts)
        row = np.arange(len(owner)) + (phrases.rows[side] - starts)[owner]
        key = owner * (int(letters.max(initial=0)) + 1) + letters[row]
        order = np.argsort(key, kind="stable")
        first = np.flatnonzero(np.r_[True, np.diff(key[order]) > 0]) if len(order) else order
        count = np.diff(np.r_[first, len(order)])
        inside = letters[row[order[first]]] > 0
        first, count = first[inside], count[inside]
        at = order[first]
        grown, own = letters[row[at]][:, None], owner[at]
        here, there = moves[row[at]], phrases.rows[1 - side][own] + first - starts[own]
        sides = (phrases.letters[own], grown) if side else (grown, phrases.letters[own])
        return Phrases(np.concatenate(sides, axis=1), (there, here) if side else (here, there), count)

    def phrases(self) -> Iterator[Phrases]:
        """The phrases of two letters, of three, and so on up to the index's depth, grown to the right and left in turn."""
        grown = self.words()
        for length in range(2, self.depth + 1):
            grown = self.extend(grown, side=(length + 1) % 2)
            yield grown
