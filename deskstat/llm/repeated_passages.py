"""Removes passages that an earlier text already has, however they are cut.

A passage goes if it has at least a given number of bytes and also starts
earlier: in a document with a smaller id, or further up in the same one. Every
run of that many bytes has an anchor, a short string picked by its content
alone, so equal runs have equal anchors. Only anchors found twice are looked at
again: what surrounds them is gathered anchor by anchor, and suffix sorting
tells which of those runs are equal.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskstat.llm.suffix_blocks import repeats
from deskstat.llm.text import text_udf
from deskstat.session import bounded_broadcast, cut_lineage

ANCHOR = 32
# Distinct surroundings that a task sorts at once. An anchor with more than this
# is split by the exact runs around it.
SURROUNDINGS = 25_000
BROADCAST_BYTES = 64 * 1024 * 1024

_CHUNK = 1 << 18
_LOW = np.uint64(0xFFFFFFFF)
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)

_TEXT = ["key_a", "key_b"]
_RUNS = "array<struct<first: int, runs: int, anchor: bigint>>"


def drop_repeated_passages(docs: DataFrame, length: int = 100,
                           id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut passages of ``length`` bytes or more that start earlier in the documents.

    Returns for each row of ``docs`` its ``doc_id``, ``n_bytes`` of the UTF-8
    text, the ``removed`` spans (``start`` and ``length`` in bytes, in order and
    apart from each other) and the ``kept`` bytes. Passages are judged on the
    texts as given, and may overlap. Other columns are ignored.

    A null text is empty. Rows without an id come after all others; rows that
    repeat an id come in an order that their texts set, and rows that repeat
    both id and text are one document with one result.
    """
    if length < ANCHOR:
        raise ValueError(f"passages need at least {ANCHOR} bytes")
    text = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    texts = docs.select(F.col(id_col).alias("doc_id"), text.alias("text")).select(
        "doc_id", "text", F.xxhash64("text").alias("key_a"), F.xxhash64(F.lit(1), "text").alias("key_b"))

    anchored = cut_lineage(texts.select("doc_id", *_TEXT, text_udf(_anchors(length), _RUNS)("text").alias("found")),
                           "anchors")
    # Of equal texts only the first counts; the others go as a whole.
    owners = cut_lineage(anchored.groupBy(*_TEXT).agg(F.min("doc_id").alias("owner")), "owners")
    owners = bounded_broadcast(owners, max_bytes=BROADCAST_BYTES)
    own = F.col("doc_id").eqNullSafe(F.col("owner"))
    runs = (anchored.join(owners, _TEXT).where(own)
            .select("doc_id", *_TEXT, F.explode("found").alias("run")).select("doc_id", *_TEXT, "run.*"))
    twice = cut_lineage(runs.groupBy("anchor").count().where("count > 1").select("anchor"), "repeated-anchors")
    found = cut_lineage(runs.join(bounded_broadcast(twice, max_bytes=BROADCAST_BYTES), "anchor")
                        .groupBy("doc_id", *_TEXT).agg(F.collect_list(F.struct("first", "runs", "anchor")).alias("found")),
                        "repeated-anchors")

    passages = cut_lineage(_distinct(texts, found, length), "passages")
    later = (found.select(*_TEXT, F.inline("found")).join(passages, [*_TEXT, "first"], "left_anti")
             .select(*_TEXT, "first", "runs"))
    repeated = later.unionByName(_repeated_runs(passages, length))
    cuts = cut_lineage(repeated.groupBy(*_TEXT).agg(
        F.collect_list("first").alias("firsts"), F.collect_list("runs").alias("runs")), "cuts")

    whole = F.greatest(F.octet_length("text") - (length - 1), F.lit(0))
    marked = texts.join(owners, _TEXT).join(bounded_broadcast(cuts, max_bytes=BROADCAST_BYTES), _TEXT, "left").select(
        "doc_id", "text", F.when(own, F.col("firsts")).otherwise(F.array(F.lit(0))).alias("firsts"),
        F.when(own, F.col("runs")).otherwise(F.array(whole)).alias("runs"))
    cut = text_udf(_cutter(length), "kept binary, removed array<struct<start: int, length: int>>")
    return marked.select("doc_id", F.octet_length("text").cast("bigint").alias("n_bytes"),
                         cut("text", "firsts", "runs").alias("cut")).select("doc_id", "n_bytes", "cut.removed", "cut.kept")


def _distinct(texts: DataFrame, found: DataFrame, length: int) -> DataFrame:
    """The bytes around each repeated anchor, once each, with the first place that has them."""
    wanted = bounded_broadcast(found.select(F.col("doc_id").alias("owner"), *_TEXT, "found"), max_bytes=BROADCAST_BYTES)

    def around(run: Column) -> Column:
        return F.struct(run["anchor"].alias("anchor"), run["first"].alias("first"), F.substring(
            F.col("text"), run["first"] + 1, run["runs"] + (length - 1)).alias("passage"))
    places = (texts.join(wanted, _TEXT).where(F.col("doc_id").eqNullSafe(F.col("owner")))
              .select("doc_id", *_TEXT, F.explode(F.transform("found", around)).alias("run"))
              .select("doc_id", *_TEXT, "run.*"))
    place = F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", *_TEXT, "first")
    return (places.groupBy("passage").agg(F.min(place).alias("at"), F.any_value("anchor").alias("anchor"))
            .select("at.*", "anchor", "passage"))


def _repeated_runs(passages: DataFrame, length: int) -> DataFrame:
    """Runs inside distinct passages that an earlier one has, too."""
    # At most one anchor for every SURROUNDINGS passages.
    large = F.broadcast(passages.groupBy("anchor").agg(F.count("*").alias("n"))
                        .where(F.col("n") > SURROUNDINGS).select("anchor"))
    tasks = math.ceil(passages.count() / SURROUNDINGS) or 1
    sorted_ = (passages.join(large, "anchor", "left_anti")
               .groupBy(F.pmod(F.xxhash64("anchor"), F.lit(tasks)).alias("task"))
               .applyInArrow(_sorter(length), "key_a bigint, key_b bigint, first int, runs int"))

    offset = F.explode(F.sequence(F.lit(0), F.octet_length("passage") - length)).alias("offset")
    run = F.substring(F.col("passage"), F.col("offset") + 1, F.lit(length))
    single = (passages.join(large, "anchor")
              .select("no_id", "doc_id", *_TEXT, "first", "passage", offset)
              .select(F.struct("no_id", "doc_id", *_TEXT, (F.col("first") + F.col("offset")).alias("first")).alias("at"),
                      F.xxhash64(run).alias("run_a"), F.xxhash64(F.lit(1), run).alias("run_b")))
    first = (single.groupBy("run_a", "run_b").agg(F.min("at").alias("earliest"), F.count("*").alias("n"))
             .where("n > 1").drop("n"))
    return sorted_.unionByName(single.join(first, ["run_a", "run_b"]).where("at > earliest")
                               .select("at.key_a", "at.key_b", "at.first", F.lit(1).alias("runs")))


def _sorter(length: int):
    def find(table: pa.Table) -> pa.Table:
        # Passages that share their anchor with no other have no run in common with one.
        _, anchor, counts = np.unique(table["anchor"].to_numpy(), return_inverse=True, return_counts=True)
        table = table.filter(pa.array(counts[anchor] > 1))
        table = table.sort_by([(name, "ascending") for name in ("no_id", "doc_id", *_TEXT, "first")])
        sizes = pc.binary_length(table["passage"]).to_numpy().astype(np.int64)
        begins = np.cumsum(sizes) - sizes
        counts = sizes - (length - 1)
        which = np.repeat(np.arange(len(sizes)), counts)
        inside = np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts, counts)
        found = repeats(b"".join(table["passage"].to_pylist()), begins[which] + inside, length)
        which, inside = which[found], inside[found]
        new = np.ones(len(which), bool)
        new[1:] = (np.diff(which) != 0) | (np.diff(inside) != 1)
        starts = np.flatnonzero(new)
        rows = table.select([*_TEXT, "first"]).take(pa.array(which[starts]))
        return (rows.set_column(2, "first", pa.array(rows["first"].to_numpy() + inside[starts], pa.int32()))
                .append_column("runs", pa.array(np.diff(starts, append=len(which)), pa.int32())))
    return find


def _slide(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbouring values."""
    count, done = len(values) - width + 1, 1
    while 2 * done <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    return np.minimum(values[:count], values[width - done:][:count])


def _anchors(length: int):
    """For each text, its anchors in order and the runs of ``length`` bytes that each stands for.

    The anchor of a run is the leftmost of its strings with the smallest hash.
    """
    width = length - ANCHOR + 1

    def find(texts: pa.Array) -> pa.Array:
        offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
        offsets -= offsets[0]
        # Runs must end inside their text.
        change = np.zeros(len(data) + 1, np.int32)
        np.add.at(change, np.maximum(offsets[:-1], offsets[1:] - length + 1), 1)
        np.add.at(change, offsets[1:], -1)
        inside = np.cumsum(change[:-1]) == 0

        firsts, anchors, last = [], [], -1
        for start in range(0, len(data) - length + 1, _CHUNK):
            part = data[start:start + _CHUNK + length - 1]
            words = np.ndarray((len(part) - 7,), np.uint64, buffer=np.ascontiguousarray(part), strides=(1,))
            count = len(part) - ANCHOR + 1
            hashes = words[:count] * _MIX[0]
            for at in range(8, ANCHOR, 8):
                hashes ^= hashes >> np.uint64(29)
                hashes += words[at:at + count]
                hashes *= _MIX[at // 8]
            hashes ^= hashes >> np.uint64(32)
            hashes *= _MIX[1]
            lowest = _slide(hashes & ~_LOW | np.arange(count, dtype=np.uint64), width) & _LOW
            runs = np.flatnonzero(inside[start:start + len(lowest)])
            owner = lowest[runs].astype(np.int64)
            new = np.flatnonzero(np.diff(owner + start, prepend=last))
            firsts.append(runs[new] + start)
            anchors.append(hashes[owner[new]])
            last = owner[-1] + start if len(owner) else last
        first = np.concatenate([*firsts, np.empty(0, np.int64)])
        text = np.searchsorted(offsets, first, side="right") - 1
        # The runs of an anchor end where those of the next begin, or with the text.
        end = np.minimum(np.append(first[1:], len(data)), offsets[text + 1] - length + 1)
        found = pa.StructArray.from_arrays(
            [pa.array(first - offsets[text], pa.int32()), pa.array(end - first, pa.int32()),
             pa.array(np.concatenate([*anchors, np.empty(0, np.uint64)]).view(np.int64))], ["first", "runs", "anchor"])
        return pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(len(texts) + 1)), pa.int32()), found)
    return find


def _cutter(length: int):
    def cut(texts: pa.Array, firsts: pa.Array, runs: pa.Array) -> pa.Array:
        kept, removed = [], []
        for text, first, count in zip(texts, firsts, runs, strict=True):
            text, spans = text.as_py(), []
            if first.is_valid and len(first):
                begin = first.values.to_numpy()
                order = np.argsort(begin)
                begin = begin[order]
                end = np.maximum.accumulate((begin + count.values.to_numpy()[order] + length - 1)
                                            * (count.values.to_numpy()[order] > 0))
                apart = np.flatnonzero(begin[1:] > end[:-1]) + 1
                spans = [(b, e) for b, e in zip(begin[[0, *apart]].tolist(), end[[*(apart - 1), -1]].tolist(), strict=True)
                         if e > b]
            at, parts = 0, []
            for begin, end in spans:
                parts.append(text[at:begin])
                at = end
            kept.append(b"".join([*parts, text[at:]]) if spans else text)
            removed.append([{"start": b, "length": e - b} for b, e in spans])
        return pa.StructArray.from_arrays(
            [pa.array(kept, pa.binary()),
             pa.array(removed, pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32())])))], ["kept", "removed"])
    return cut
