"""An index over a shard of words that lists phrases and how often they occur.

Words are numbered, and the places in the shard are sorted by the words that
follow them, so that each phrase owns a range of places. The word before each
place (the Burrows-Wheeler transform) leads from the range of a phrase to those
of the phrases one word longer on the left.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# The word number that ends a piece of text. No phrase holds it.
BREAK = 0


def _dense(keys: np.ndarray) -> np.ndarray:
    return np.unique(keys, return_inverse=True)[1]


@dataclass(frozen=True)
class PhraseIndex:
    """``starts`` has the first place of each word's range, and the end of the last one.

    ``before`` leads from each place to the one that begins a word earlier.
    """

    starts: np.ndarray
    before: np.ndarray

    @classmethod
    def build(cls, words: np.ndarray, longest: int) -> PhraseIndex:
        """Index word numbers for phrases of up to ``longest`` words.

        Every number from 0 to the largest must occur, and the last word must
        be a break.
        """
        ranks, known = words.astype(np.int64), 1
        while known < longest:
            step = min(known, longest - known)
            ranks = _dense(ranks * len(words) + np.roll(ranks, -step))
            known += step
        order = np.argsort(ranks, kind="stable")
        previous = np.roll(words, 1)[order]
        before = np.empty(len(words), np.int32)
        before[np.argsort(previous, kind="stable")] = np.arange(len(words), dtype=np.int32)
        return cls(np.concatenate([[0], np.cumsum(np.bincount(words))]).astype(np.int32), before)

    def extend(self, first: np.ndarray, count: np.ndarray, part: slice) -> tuple[np.ndarray, ...]:
        """Put every possible word before phrases of one length, given as ranges in ascending order.

        Only the phrases in ``part`` are continued.
        Returns the ranges of the longer phrases, the word put before each, and
        which of the given phrases it continues. A longer phrase is left out
        unless the phrase without its last word is among the given ones, too.
        """
        own = count[part]
        owner = np.repeat(np.arange(len(first))[part], own)
        inside = np.arange(len(owner)) - np.repeat(np.cumsum(own) - own, own)
        # Where the longer phrases are; each owns neighbouring places.
        places = self.before[first[owner] + inside]
        order = np.argsort(places)
        places, owner = places[order], owner[order]
        word = np.searchsorted(self.starts, places, side="right") - 1
        new = np.ones(len(places), bool)
        new[1:] = (word[1:] != word[:-1]) | (owner[1:] != owner[:-1])
        begin = np.flatnonzero(new)
        size = np.diff(begin, append=len(places))
        place, word, owner = places[begin], word[begin], owner[begin]
        around = np.searchsorted(first, place, side="right") - 1
        known = (around >= 0) & (place < first[around] + count[around]) & (word != BREAK)
        return place[known], size[known], word[known], owner[known]
