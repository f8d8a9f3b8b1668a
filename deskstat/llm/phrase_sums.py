"""Sums the counts that shards have of phrases, exactly, and keeps the frequent ones.

A frequent phrase stands in nearly every shard. Each task therefore sums its own
shards first, and hands on its phrases in compressed blocks chosen by their hash.
All counts of a phrase meet in one block, which returns it once.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCKS = "lang string, block int, size int, length int, entries binary"

# Counts that a task gathers before it sums them.
_HELD = 250_000
# A language has this many blocks, or more if each would stand for more occurrences than below.
_LEAST_BLOCKS = 256
_BLOCK_OCCURRENCES = 4_000_000


def block_count(occurrences: int) -> int:
    """Blocks for so many occurrences of phrases: one fits a task even if no phrase repeats."""
    return max(_LEAST_BLOCKS, occurrences // _BLOCK_OCCURRENCES)


def _summed(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
    """One row for each ``phrase``, with the sum of its ``count``; other columns follow from the phrase."""
    rows = pa.concat_batches(parts)
    numbers = pc.dictionary_encode(rows["phrase"]).indices.to_numpy()
    first = np.unique(numbers, return_index=True)[1]
    sums = np.zeros(len(first), np.int64)
    np.add.at(sums, numbers, rows["count"].to_numpy().astype(np.int64))
    return rows.drop_columns("count").take(first).append_column("count", pa.array(sums))


def in_blocks(counts: Iterator[pa.RecordBatch], n_blocks: int) -> Iterator[pa.RecordBatch]:
    """Sum batches of ``lang, phrase, hash, count``, each of one language, into rows of ``BLOCKS``."""
    held: dict[str, list[pa.RecordBatch]] = defaultdict(list)

    def blocks(lang: str) -> pa.RecordBatch:
        rows = _summed(held.pop(lang))
        block = (rows["hash"].to_numpy() >> 32) % n_blocks
        rows = rows.take(np.argsort(block, kind="stable"))
        found, sizes = np.unique(block, return_counts=True)
        edges = np.concatenate([[0], np.cumsum(sizes)])
        lines = pc.binary_join(pa.ListArray.from_arrays(pa.array(edges, pa.int32()), rows["phrase"]), "\n")
        sums, codec = rows["count"].to_numpy(), pa.Codec("zstd")
        plain = [sums[start:end].tobytes() + text.as_buffer().to_pybytes()
                 for (start, end), text in zip(pairwise(edges), lines, strict=True)]
        return pa.RecordBatch.from_arrays(
            [pa.repeat(lang, len(found)), pa.array(found, pa.int32()), pa.array(sizes, pa.int32()),
             pa.array(map(len, plain), pa.int32()), pa.array([codec.compress(part, asbytes=True) for part in plain])],
            ["lang", "block", "size", "length", "entries"])

    size = 0
    for batch in counts:
        held[batch["lang"][0].as_py()].append(batch.select(["phrase", "hash", "count"]))
        size += len(batch)
        while size >= _HELD:
            largest = max(held, key=lambda lang: sum(map(len, held[lang])))
            size -= sum(map(len, held[largest]))
            yield blocks(largest)
    yield from map(blocks, list(held))


def unpacked(row: dict) -> pa.RecordBatch:
    """The ``phrase`` and ``count`` of each entry in a row of ``BLOCKS``."""
    plain = pa.Codec("zstd").decompress(row["entries"], row["length"], asbytes=True)
    phrases = pc.split_pattern(pa.array([plain[8 * row["size"]:]], pa.string()), "\n").flatten()
    return pa.RecordBatch.from_arrays([phrases, pa.array(np.frombuffer(plain, np.int64, row["size"]))], ["phrase", "count"])


def frequent(blocks: DataFrame, min_count: int) -> DataFrame:
    """``lang, phrase, n_words, count`` of the phrases whose counts add up to ``min_count``.

    A task holds the different phrases of one block at a time.
    """
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for (lang, _), parts in groupby(rows, itemgetter("lang", "block")):
            held, added = [], 0
            for part in parts:
                held.append(unpacked(part))
                added += part["size"]
                if added >= max(_HELD, len(held[0])):
                    held, added = [_summed(held)], 0
            sums = _summed(held)
            sums = sums.filter(pc.greater_equal(sums["count"], min_count))
            if len(sums):
                yield sums.add_column(0, "lang", pa.repeat(lang, len(sums)))

    return (blocks.repartition("lang", "block").sortWithinPartitions("lang", "block")
            .mapInArrow(add_up, "lang string, phrase string, count bigint")
            .select("lang", "phrase", F.size(F.split("phrase", " ")).alias("n_words"), "count"))
