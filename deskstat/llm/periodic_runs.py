"""Finds stretches of text that repeat the same words over and over.

Positions that go on alike are joined into classes, those alike for longest
first. When two positions become neighbours in a class and their distance is no
more than what they have in common, the text repeats itself from the first one
on: a run with that distance as its period.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from deskstat.llm.text import text_udf

# Words searched at once; a longer text is searched alone.
SLICE_WORDS = 300_000

_MIX = np.uint64(0x9E3779B97F4A7C15)
_FOUND = "n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"


@dataclass(frozen=True)
class RunLimits:
    """A run has ``words`` words or more and repeats ``times`` times or more."""

    words: int = 6
    times: int = 4

    def __post_init__(self):
        if self.times < 2:
            raise ValueError("runs repeat at least twice")

    def alike(self, period):
        """How long positions a period apart go on alike at the start of a shortest run."""
        return np.maximum(self.words, self.times * period) - period


def periodic_runs(text: Column, limits: RunLimits = RunLimits()) -> Column:
    """A struct of a text's ``n_words``, its ``runs`` and the ``collapsed`` text.

    Words end at ASCII white space. A run is a stretch of words with a smallest
    ``period`` (words that far apart are equal) that no neighbouring word
    extends; it has its ``start`` (the number of its first word, from 0) and
    its ``length``. Runs are sorted by start, then period, and may overlap.

    The collapsed text keeps one period of each run, and has single spaces
    between words. A null or blank text has no words and collapses to an empty one.
    """
    def find(texts: pa.Array) -> pa.Array:
        counts, runs, collapsed = [], [], []
        held, size = [], 0
        for at, text in enumerate(texts, start=1):
            held.append((text.as_py() or "").encode().split())
            size += len(held[-1])
            if size >= SLICE_WORDS or at == len(texts):
                found = find_runs(held, limits)
                counts += map(len, held)
                runs += found
                collapsed += [collapse(words, own).decode() for words, own in zip(held, found, strict=True)]
                held, size = [], 0
        kind = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), pa.array(runs, pa.list_(kind)), pa.array(collapsed, pa.string())],
            ["n_words", "runs", "collapsed"])
    return text_udf(find, _FOUND)(text)


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words that no run repeats, joined by spaces."""
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period:start + length] = False
        words = [words[at] for at in np.flatnonzero(kept)]
    return b" ".join(words)


def find_runs(texts: list[list[bytes]], limits: RunLimits) -> list[list[tuple[int, int, int]]]:
    """The runs of each text as (start, length, period), sorted by start and period."""
    numbers: dict[bytes, int] = {}
    flat = np.fromiter((numbers.setdefault(word, len(numbers)) for word in chain.from_iterable(texts)), np.int64)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    # A number of its own before each text and after the last keeps texts apart.
    begins = np.cumsum(sizes + 1) - sizes
    words = np.arange(len(numbers), len(numbers) + len(flat) + len(texts) + 1)
    words[np.arange(len(flat)) + np.repeat(np.arange(1, len(texts) + 1), sizes)] = flat
    text_of = np.repeat(np.arange(len(texts) + 1), np.append(sizes + 1, 1))

    least = int(limits.alike(np.arange(1, limits.words + 1)).min())
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for at, period, alike in _new_neighbours(_Alike(words, text_of, least)):
        long_enough = alike + period >= limits.words and alike >= (limits.times - 1) * period
        if long_enough and words[at - 1] != words[at + period - 1]:
            text = np.searchsorted(begins, at, side="right") - 1
            found[text].append((int(at - begins[text]), alike + period, period))
    return [sorted(runs, key=lambda run: (run[0], run[2])) for runs in found]


class _Alike:
    """Positions of texts that go on like another one of the same text for ``least`` words."""

    def __init__(self, words: np.ndarray, text_of: np.ndarray, least: int):
        self.words = np.concatenate([words, np.full(2 * least, words[-1])])
        mixed = text_of.astype(np.uint64)
        for ahead in range(least):
            mixed = (mixed ^ self.words[ahead:ahead + len(words)].astype(np.uint64)) * _MIX
            mixed ^= mixed >> np.uint64(31)
        order = np.argsort(mixed)
        same = np.flatnonzero(mixed[order[1:]] == mixed[order[:-1]])
        marked = np.zeros(len(words) + least + 1, bool)
        # What follows decides the order, so positions just behind are ranked, too.
        for ahead in range(least + 1):
            marked[order[same] + ahead] = marked[order[same + 1] + ahead] = True
        self.places = np.flatnonzero(marked[:len(words)])
        self.slot = np.full(len(words), -1)
        self.slot[self.places] = np.arange(len(self.places))

        ranks = text_of[self.places]
        for ahead in range(least):
            ranks = np.unique(ranks * (words[-1] + 1) + self.words[self.places + ahead], return_inverse=True)[1]
        self.levels = [(least, ranks)]
        while len(ranks) and ranks.max() + 1 < len(ranks):
            reach = self.levels[-1][0]
            ranks = np.unique(ranks * (len(ranks) + 1) + self._rank(ranks, self.places + reach) + 1, return_inverse=True)[1]
            self.levels.append((2 * reach, ranks))

    def _rank(self, ranks: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Ranks at places, or -1 where nothing was ranked."""
        slots = np.where(places < len(self.slot), self.slot[np.minimum(places, len(self.slot) - 1)], -1)
        return np.where(slots >= 0, ranks[slots], -1)

    def neighbours(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Positions next to each other in sorted order, and how many words they go on alike."""
        order = self.places[np.argsort(self.levels[-1][1])]
        one, other = order[:-1], order[1:]
        alike = np.zeros(len(one), np.int64)
        for reach, ranks in reversed(self.levels):
            mine = self._rank(ranks, one + alike)
            alike += np.where((mine >= 0) & (mine == self._rank(ranks, other + alike)), reach, 0)
        going = np.ones(len(one), bool)
        for _ in range(self.levels[0][0]):
            going &= self.words[one + alike] == self.words[other + alike]
            alike += going
        return one, other, alike


def _new_neighbours(classes: _Alike) -> Iterator[tuple[int, int, int]]:
    """Join classes, and yield (position, distance, words alike) for positions that become neighbours."""
    if len(classes.places) < 2:
        return
    one, other, alike = classes.neighbours()
    joined = np.flatnonzero(alike >= classes.levels[0][0])
    joined = joined[np.argsort(-alike[joined], kind="stable")]
    members: dict[int, list[int]] = {}
    for a, b, common in zip(one[joined].tolist(), other[joined].tolist(), alike[joined].tolist(), strict=True):
        large, small = members.get(a) or [a], members.get(b) or [b]
        if len(large) < len(small):
            large, small = small, large
        # Neighbours from the same side have met before.
        last = -1
        for place, following in zip(small, [*small[1:], len(classes.words)], strict=True):
            at = bisect(large, place)
            if at and large[at - 1] != last:
                yield large[at - 1], place - large[at - 1], common
            if at < len(large) and large[at] < following:
                yield place, large[at] - place, common
            large.insert(at, place)
            last = place
        if len(large) == 2:
            members[large[0]] = members[large[1]] = large
        else:
            members.update(dict.fromkeys(small, large))
