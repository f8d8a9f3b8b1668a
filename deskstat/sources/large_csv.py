"""Large CSV files with line breaks inside quoted fields, read by many tasks.

Spark gives each such file to one task, since a task that starts in the middle
cannot tell a line break in a field from the end of a record. The quotes before
it can: embedded quotes are doubled, so a line ends a record exactly if the file
holds an even number of quotes up to there.

The files are scanned as plain lines, which Spark does split, and kept as chunks
with their number of quotes. A running sum over these numbers says where each
chunk's whole records lie. They are parsed where they are; only the pieces of
records that cross from one chunk to the next are shuffled.
"""

from __future__ import annotations

import csv
import io
import re
import sys
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from deskstat.session import bounded_broadcast, cut_lineage

CHUNK_BYTES = 1024 * 1024

# A chunk's file, the start of its split in the file, and its place in the split.
_PLACE = ("_file", "_start", "_number")


def split_bytes(spark: SparkSession) -> int:
    """The most bytes that the session gives one task of a file it can split."""
    setting = spark.conf.get("spark.sql.files.maxPartitionBytes").strip().lower()
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


def _chunks(lines: DataFrame, keys: list[str]) -> DataFrame:
    """Consecutive lines of a file, joined into ``_text`` of about ``CHUNK_BYTES`` at most.

    ``_ends[p]`` holds the byte offsets at which the chunk's first and last
    record end if the number of quotes before the chunk is ``p`` modulo 2; it
    is NULL if no record ends in the chunk then.
    """
    placed = lines.select(
        *keys, F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.concat("value", F.lit("\n")).cast("binary").alias("_text"))

    def join_lines(batches):
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        number = 0
        for batch in batches:
            text, file = batch["_text"], batch["_file"]
            sizes = pc.binary_length(text).to_numpy().astype(np.int64)
            quotes = pc.count_substring(text, '"').to_numpy()
            breaks = (pc.not_equal(file[1:], file[:-1]).to_numpy(zero_copy_only=False)
                      | (np.diff(batch["_start"].to_numpy()) != 0)
                      | (np.diff(np.cumsum(sizes) // CHUNK_BYTES) != 0))
            cuts = np.r_[0, np.flatnonzero(breaks) + 1, len(text)].astype(np.int32)
            ends = []
            for a, b in pairwise(cuts):
                offsets, odd = np.cumsum(sizes[a:b]), np.cumsum(quotes[a:b]) % 2
                ends.append([found[[0, -1]].tolist() if len(found) else None
                             for found in (offsets[odd == 0], offsets[odd == 1])])
            yield pa.record_batch({
                **{c: batch[c].take(cuts[:-1]) for c in (*keys, "_file", "_start")},
                "_text": pc.binary_join(pa.ListArray.from_arrays(cuts, text), pa.scalar(b"", text.type)),
                "_number": np.arange(number, number + len(ends), dtype=np.int64),
                "_quotes": np.add.reduceat(quotes, cuts[:-1], dtype=np.int64),
                "_ends": pa.array(ends, pa.list_(pa.list_(pa.int32()))),
            })
            number += len(ends)

    added = StructType.fromDDL("_number long, _quotes long, _ends array<array<int>>")
    return placed.mapInArrow(join_lines, StructType([*placed.schema, *added]))


def _whole_records(chunks: DataFrame, keys: list[str]) -> DataFrame:
    """The chunks cut anew so that each ``_text`` holds whole records, headers left out.

    What follows a chunk's last record end, up to the next record end of the
    file, is one record: a seam. A file's seam 0 is its header.
    """
    earlier = (Window.partitionBy("_file").orderBy("_start", "_number")
               .rowsBetween(Window.unboundedPreceding, -1))
    odd = (F.coalesce(F.sum("_quotes").over(earlier), F.lit(0)) % 2).cast("int")
    bounds = (chunks.select(*_PLACE, F.col("_ends")[odd].alias("_bounds"))
              .withColumn("_seam", F.count("_bounds").over(earlier)))
    chunks = chunks.join(bounded_broadcast(bounds), list(_PLACE))

    text, seam = F.col("_text"), F.col("_seam")
    size = F.length(text)
    first, last = (F.coalesce(F.col("_bounds")[i], size) for i in (0, 1))
    inner = chunks.where(last > first).select(
        *keys, text.substr(first + 1, last - first).cast("string").alias("_text"))
    edges = F.inline(F.array(
        F.struct(seam.alias("_seam"), F.substring(text, 1, first).alias("_text")),
        F.struct((seam + 1).alias("_seam"), text.substr(last + 1, size - last).alias("_text"))))
    pieces = F.sort_array(F.collect_list(F.struct("_start", "_number", text.cast("string").alias("_text"))))
    seams = (chunks.select(*keys, *_PLACE, edges)
             .where((seam > 0) & (size > 0))
             .groupBy(*keys, "_file", "_seam")
             .agg(F.array_join(pieces["_text"], "").alias("_text")))
    return inner.unionByName(seams.select(*keys, "_text"))


def parse_lines(lines: DataFrame, names: list[str]) -> DataFrame:
    """The records of headed UTF-8 CSV files, as the text columns ``names``.

    ``lines`` is a scan of the files by Spark's text reader with ``lineSep`` LF;
    its columns other than ``value`` (from folder names) follow the fields. A
    field that holds a quote must be quoted, with that quote doubled. Empty and
    missing fields are NULL, and fields beyond ``names`` are left out.

    The files are scanned once, now, and their chunks kept in the shared
    folder: a second scan could be split at other places.
    """
    keys = [c for c in lines.columns if c != "value"]
    chunks = cut_lineage(_chunks(lines, keys), "csv_chunks", large_rows=True)
    records = _whole_records(chunks, keys).select(*keys, F.col("_text").cast("binary"))

    def parse(batches):
        import pyarrow as pa

        csv.field_size_limit(sys.maxsize)
        for batch in batches:
            for at, text in enumerate(batch["_text"]):
                source = io.StringIO(text.as_py().decode("utf-8", "replace"), newline="")
                rows = [row + [""] * (len(names) - len(row)) for row in csv.reader(source) if row]
                yield pa.record_batch({
                    **{name: pa.array([row[i] or None for row in rows], pa.string())
                       for i, name in enumerate(names)},
                    **{key: pa.repeat(batch[key][at], len(rows)) for key in keys},
                })

    fields = [StructField(name, StringType()) for name in names]
    return records.mapInArrow(parse, StructType([*fields, *(lines.schema[key] for key in keys)]))
