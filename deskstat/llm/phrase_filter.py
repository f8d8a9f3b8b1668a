"""Tells which phrases can't be frequent, before any of them is spelled out.

Phrases are hashed to cells, and their counts are summed per cell over all
shards. A cell holds at least the count of each of its phrases, so a phrase in
a cell below the minimum is rare for certain. The others may be frequent or may
only share a cell, which exact counting then tells.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# One bit a cell is broadcast, so 128 MB at most.
MAX_CELLS = 1 << 30
TALLY = "block int, size int, entries binary"

# An average cell holds the minimum count divided by this.
_HEADROOM = 8
# Cells are summed in this many blocks, whose sums take 32 MB each at most.
_BLOCKS = 256
_MIX = np.uint64(0x9E3779B97F4A7C15)


def cell_count(occurrences: int, min_count: int) -> int:
    """Cells for so many occurrences of phrases; 0 if even the most allowed would reject few of them."""
    cells = min(occurrences * _HEADROOM // max(min_count, 1) + 1, MAX_CELLS)
    return cells if occurrences < cells * min_count else 0


def prefixed(word: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    """Hashes of phrases with a word put before each, from the hashes of both."""
    return (phrase ^ (phrase >> 32)) * _MIX + word


def cells_of(hashes: np.ndarray, n_cells: int) -> np.ndarray:
    return (hashes >> 32) * np.uint64(n_cells) >> 32


def _block_width(n_cells: int) -> int:
    """Cells in a block: whole bytes of bits."""
    return (n_cells // (8 * _BLOCKS) + 1) * 8


def tally(cells: np.ndarray, counts: np.ndarray, n_cells: int) -> pa.RecordBatch:
    """What some phrases add to their cells, one row a block: gaps between the cells, and counts, compressed."""
    packed = np.sort(cells << 32 | counts.astype(np.uint64))
    cells, counts = (packed >> 32).astype(np.int32), packed.astype(np.int32)
    width, codec = _block_width(n_cells), pa.Codec("zstd")
    edges = np.searchsorted(cells, np.arange(_BLOCKS + 1) * width)
    sizes = np.diff(edges)
    blocks = np.flatnonzero(sizes)
    gaps = np.diff(cells, prepend=np.int32(0))
    gaps[edges[blocks]] = cells[edges[blocks]] - blocks * width
    entries = [codec.compress(gaps[start:end].tobytes() + counts[start:end].tobytes(), asbytes=True)
               for start, end in zip(edges[blocks], edges[blocks + 1], strict=True)]
    return pa.RecordBatch.from_arrays(
        [pa.array(blocks, pa.int32()), pa.array(sizes[blocks], pa.int32()), pa.array(entries, pa.binary())],
        ["block", "size", "entries"])


def full_cells(tallies: DataFrame, n_cells: int, min_count: int) -> np.ndarray:
    """One bit a cell, set if its tallies add up to ``min_count``. A task holds one block at a time."""
    width = _block_width(n_cells)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd")
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
        for block, parts in groupby(rows, itemgetter(0)):
            sums = np.zeros(width, np.int64)
            for _, size, entries in parts:
                values = np.frombuffer(codec.decompress(entries, 8 * size, asbytes=True), np.int32).astype(np.int64)
                np.add.at(sums, values[:size].cumsum(), values[size:])
            full = np.packbits(sums >= min_count, bitorder="little").tobytes()
            yield pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([full])], ["block", "bits"])

    bits = np.zeros((_BLOCKS, width // 8), np.uint8)
    blocks = tallies.repartition("block").sortWithinPartitions("block").mapInArrow(add_up, "block int, bits binary")
    for block, full in blocks.collect():
        bits[block] = np.frombuffer(full, np.uint8)
    return bits.ravel()


def is_full(bits: np.ndarray, cells: np.ndarray) -> np.ndarray:
    return (bits[cells >> 3] >> (cells & 7) & 1).astype(bool)
