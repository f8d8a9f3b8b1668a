"""Word-shingle sets as sorted hash arrays, and what MinHash keeps of them."""

from __future__ import annotations

import numpy as np
import xxhash

_MIX = np.uint64(0x9E3779B97F4A7C15)
_COLUMNS = 4096  # shingles hashed at once, so that the work stays in cache

BITS = 4  # low bits kept of each minimum
_PER_WORD = 64 // BITS
_LOW_BIT = np.uint64(0x1111111111111111)


def shingle_set(text: bytes, size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of ``size`` words in UTF-8 text.

    A-Z are lower-cased and words end at ASCII white space, as ``bytes`` does
    both. A text with fewer words gives its whole sequence as one shingle, and
    a text without words gives none.
    """
    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    count = len(words) - size + 1
    mixed = np.full(count, size, np.uint64)
    for shift in range(size):
        mixed = (mixed ^ hashes[shift:shift + count]) * _MIX
        mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed)


class MinHash:
    """Minima of ``bands`` x ``rows`` hash functions over a shingle set."""

    def __init__(self, bands: int, rows: int, seed: int = 7):
        draw = np.random.default_rng(seed)
        self.bands, self.rows = bands, rows
        self.factors = draw.integers(0, 2**31, (bands * rows, 1), np.uint32) * np.uint32(2) + np.uint32(1)
        self.masks = draw.integers(0, 2**32, (bands * rows, 1), np.uint32)
        self.band_seeds = draw.integers(0, 2**63, bands, np.uint64)

    def minima(self, shingles: np.ndarray) -> np.ndarray:
        keys = (shingles >> np.uint64(32)).astype(np.uint32)
        lowest = np.full(len(self.factors), 2**32 - 1, np.uint32)
        for start in range(0, len(keys), _COLUMNS):
            hashed = (keys[start:start + _COLUMNS] ^ self.masks) * self.factors
            np.minimum(lowest, hashed.min(axis=1), out=lowest)
        return lowest

    def band_keys(self, minima: np.ndarray) -> np.ndarray:
        """One 64-bit key a band; equal minima in a band give equal keys."""
        keys = self.band_seeds.copy()
        for column in minima.reshape(self.bands, self.rows).T.astype(np.uint64):
            keys = (keys ^ column) * _MIX
            keys ^= keys >> np.uint64(29)
        return keys.view(np.int64)


def pack(minima: np.ndarray) -> bytes:
    """The low bits of each minimum, sixteen minima to a 64-bit word."""
    low = np.zeros(-(-len(minima) // _PER_WORD) * _PER_WORD, np.uint64)
    low[:len(minima)] = minima & np.uint32(2**BITS - 1)
    shifts = np.arange(0, 64, BITS, dtype=np.uint64)
    return np.bitwise_or.reduce(low.reshape(-1, _PER_WORD) << shifts, axis=1).tobytes()


def estimated_similarity(one: np.ndarray, others: np.ndarray, functions: int) -> np.ndarray:
    """Jaccard estimates of one packed signature against rows of others.

    Different minima agree in their low bits once in 2**BITS times; the
    estimate takes that share out again.
    """
    differ = others ^ one
    differ |= differ >> np.uint64(2)
    differ |= differ >> np.uint64(1)
    agree = 1 - np.bitwise_count(differ & _LOW_BIT).sum(axis=1) / functions
    chance = 1 / 2**BITS
    return (agree - chance) / (1 - chance)
