"""Suffix sorting one bucket at a time, with a difference cover for long ties.

The suffixes at the positions of a difference cover are ranked first. Any two
suffixes reach such a position after the same few bytes, so suffixes that start
alike for longer than a period are ordered by two ranks instead of by reading
on. Only one bucket of suffixes is held at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# A perfect difference set: every distance below the period is a difference of
# two of these numbers, modulo the period.
PERIOD = 31
COVER = (0, 1, 3, 8, 12, 18)

# Bytes compared directly before the cover decides.
HEAD = 32
# Suffixes sorted at once.
BUCKET = 250_000


def _meeting_distances() -> np.ndarray:
    """For two remainders, the first distance that takes both into the cover."""
    covered = np.isin(np.arange(PERIOD), COVER)
    at = np.arange(PERIOD)
    both = covered[(at[:, None, None] + at) % PERIOD] & covered[(at[None, :, None] + at) % PERIOD]
    return both.argmax(axis=2)


_MEETING = _meeting_distances()
_SLOT = np.full(PERIOD, -1)
_SLOT[list(COVER)] = np.arange(len(COVER))


def _windows(data: np.ndarray, kind: str) -> np.ndarray:
    """The bytes from each position on, as one value of dtype ``kind``."""
    return np.ndarray((len(data) - np.dtype(kind).itemsize + 1,), kind, buffer=data, strides=(1,))


def _dense(*keys: np.ndarray) -> np.ndarray:
    """Ranks of key tuples, from 0; equal tuples share a rank."""
    order = np.lexsort(keys[::-1]) if len(keys) > 1 else np.argsort(keys[0])
    new = np.zeros(len(order), bool)
    for key in keys:
        new[1:] |= key[order[1:]] != key[order[:-1]]
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(new)
    return ranks


class SuffixBlocks:
    """Orders chosen suffixes of ``text`` by at least their first ``depth`` bytes."""

    def __init__(self, text: bytes, depth: int):
        self.depth = depth
        self.data = np.frombuffer(text + bytes(depth + 2 * HEAD + PERIOD), np.uint8)
        self.heads = _windows(self.data, f"S{HEAD}")
        self.ranks = self._rank_cover(len(text) + PERIOD)

    def _rank_cover(self, size: int) -> np.ndarray:
        """Ranks of the suffixes in the cover, doubling the bytes they tell apart."""
        blocks = -(-size // PERIOD)
        places = (np.arange(blocks)[:, None] * PERIOD + np.array(COVER)).ravel()
        ranks = _dense(self.heads[np.minimum(places, len(self.heads) - 1)])
        known, ahead = HEAD, 1
        while known < self.depth:
            shift = ahead * len(COVER)
            later = np.concatenate([ranks[shift:], np.full(min(shift, len(ranks)), -1)])
            ranks = _dense(ranks * (len(ranks) + 1) + later + 1)
            known += ahead * PERIOD
            ahead *= 2
        return ranks

    def _rank_at(self, places: np.ndarray) -> np.ndarray:
        return self.ranks[places // PERIOD * len(COVER) + _SLOT[places % PERIOD]]

    def buckets(self, starts: np.ndarray) -> Iterator[np.ndarray]:
        """The suffixes of each bucket in order, bucket after bucket.

        Suffixes with the same first eight bytes share a bucket.
        """
        first = _windows(self.data, ">u8")[starts].astype(np.uint64)
        sample = np.sort(first[::max(1, len(first) // 10_000)])
        step = max(1, len(sample) * BUCKET // max(1, len(first)))
        bucket = np.searchsorted(sample[::step], first, side="right")
        order = np.argsort(bucket, kind="stable")
        for own in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
            if len(own):
                yield self._sort(starts[own])

    def _sort(self, starts: np.ndarray) -> np.ndarray:
        heads = self.heads[starts]
        order = np.argsort(heads)
        starts, heads = starts[order], heads[order]
        group = np.concatenate([[0], np.cumsum(heads[1:] != heads[:-1])])
        places = np.arange(len(starts))
        while True:
            sizes = np.bincount(group)
            open_ = sizes[group] > 1
            places, group = places[open_], group[open_]
            if not len(places):
                return starts
            tied = starts[places]
            begins = np.flatnonzero(np.diff(group, prepend=-1))
            sizes = np.diff(begins, append=len(group))
            pivot = np.repeat(tied[begins + sizes // 2], sizes)
            ahead = _MEETING[tied % PERIOD, pivot % PERIOD]
            side = np.sign(self._rank_at(tied + ahead) - self._rank_at(pivot + ahead)) + 1
            key = 3 * np.repeat(np.arange(len(sizes)), sizes) + side
            order = np.argsort(key, kind="stable")
            starts[places] = tied[order]
            # Suffixes that tie with the pivot are in their final place.
            rest = key[order] % 3 != 1
            places, group = places[rest], key[order][rest]
            group = np.cumsum(np.diff(group, prepend=group[:1]) != 0)

    def alike(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Whether suffixes agree in their first ``depth`` bytes."""
        result = np.ones(len(one), bool)
        words = _windows(self.data, "u8")
        for at in [*range(0, self.depth - 7, 8), self.depth - 8]:
            result[result] = words[one[result] + at] == words[other[result] + at]
        return result


def repeats(text: bytes, starts: np.ndarray, length: int) -> np.ndarray:
    """Which of the ascending ``starts`` begin ``length`` bytes that also begin at an earlier one."""
    found = np.zeros(len(text) + 1, bool)
    blocks = SuffixBlocks(text, length)
    for order in blocks.buckets(starts):
        new = np.concatenate([[True], ~blocks.alike(order[1:], order[:-1])])
        earliest = np.minimum.reduceat(order, np.flatnonzero(new))
        found[order] = order > earliest[np.cumsum(new) - 1]
    return found[starts]
