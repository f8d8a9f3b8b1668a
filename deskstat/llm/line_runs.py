"""Lines that many documents share, found with levelled sorted runs of line hashes.

A run is a table of line hashes, sorted, each with the number of documents it
was seen in. Each batch of documents adds a run of its own, without the lines
that earlier runs have already settled as shared. When a level holds several
runs they are merged into one run of the next level, so a hash is rewritten
only as often as there are levels, and new batches can be added at any time.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskstat.llm.text import SPACES, ascii_lower
from deskstat.session import bounded_broadcast, cut_lineage

RUNS_PER_LEVEL = 3


class LineRuns:
    """Document counts of line hashes, kept in levels of sorted runs."""

    def __init__(self, min_docs: int):
        self.min_docs = min_docs
        self.levels: list[list[DataFrame]] = [[]]

    def add(self, counted: DataFrame) -> None:
        """Add a batch: ``line`` hashes with ``docs``, the documents of the batch that have them."""
        for run in (run for level in self.levels for run in level):
            settled = run.where(F.col("docs") >= self.min_docs).select("line")
            counted = counted.join(settled.hint("merge"), "line", "left_anti")
        self._write(counted, 0)

    def shared(self) -> DataFrame:
        """Hashes of the lines in at least ``min_docs`` documents so far."""
        runs = [run for level in self.levels for run in level]
        return _merged(runs).where(F.col("docs") >= self.min_docs).select("line")

    def _write(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(cut_lineage(run.sortWithinPartitions("line"), "line-run"))
        if len(self.levels[level]) == RUNS_PER_LEVEL:
            merged = _merged(self.levels[level])
            self.levels[level] = []
            self._write(merged, level + 1)


def _merged(runs: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, runs).groupBy("line").agg(F.sum("docs").alias("docs"))


def _line_hashes(text: Column) -> Column:
    """A hash for each line, null for blank ones; case of A-Z and outer spaces do not count."""
    def hashed(line: Column) -> Column:
        bare = F.btrim(line, F.lit(SPACES))
        return F.when(bare != "", F.xxhash64(ascii_lower(bare)))
    return F.transform(_lines(text), hashed)


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _without(lines: Column, cuts: Column) -> Column:
    """The lines between the cuts, which are positions in ascending order."""
    ends = F.concat(cuts, F.array(F.size(lines)))

    def between(end: Column, at: Column) -> Column:
        start = F.coalesce(F.get(ends, at - 1) + 1, F.lit(0))
        return F.slice(lines, start + 1, end - start)
    return F.flatten(F.transform(ends, between))


def drop_shared_lines(docs: DataFrame, min_docs: int = 10, batches: int = 4,
                      id_col: str = "doc_id", text_col: str = "text",
                      counts: tuple[str, str] | None = None) -> DataFrame:
    """Remove the lines that at least ``min_docs`` documents have, wherever they are.

    Returns ``docs`` with the remaining lines as text; ``counts`` names two more
    columns for the number of lines before and of those removed. Lines are
    compared without outer ASCII white space and without the case of A-Z.
    Blank lines always stay. A null text counts as one blank line and stays
    null. Each row is a document, also if it repeats another. Lines are known
    by a 64-bit hash.

    The documents are counted in ``batches``, as if they had come one after
    another; the result does not depend on their number.
    """
    own_key = (F.coalesce(F.col(id_col).cast("string"), F.lit("")), F.xxhash64(text_col))
    hashes = cut_lineage(docs.select(own_key[0].alias("id"), own_key[1].alias("content"),
                                     _line_hashes(F.col(text_col)).alias("lines")), "lines")
    runs = LineRuns(min_docs)
    batch = F.pmod(F.xxhash64("id", "content"), F.lit(batches))
    for number in range(batches):
        runs.add(hashes.where(batch == number)
                 .select(F.explode(F.array_distinct(F.array_compact("lines"))).alias("line"))
                 .groupBy("line").agg(F.count("*").alias("docs")))

    shared = bounded_broadcast(cut_lineage(runs.shared(), "shared-lines"))
    cuts = cut_lineage(
        hashes.select("id", "content", F.posexplode("lines").alias("at", "line"))
        .join(shared, "line", "left_semi").groupBy("id", "content")
        .agg(F.sort_array(F.collect_set("at")).alias("cuts")), "cuts")
    cuts = cuts.select(F.col("id").alias("__id"), F.col("content").alias("__content"), F.col("cuts").alias("__cuts"))

    joined = docs.join(bounded_broadcast(cuts), (own_key[0] == F.col("__id")) & (own_key[1] == F.col("__content")),
                       "left")
    lines = _lines(F.col(text_col))
    text = F.when(F.col("__cuts").isNull(), F.col(text_col)).otherwise(
        F.array_join(_without(lines, F.col("__cuts")), "\n"))
    result = [text.alias(name) if name == text_col else F.col(f"`{name}`") for name in docs.columns]
    if counts:
        result += [F.size(lines).cast("bigint").alias(counts[0]),
                   F.coalesce(F.size("__cuts"), F.lit(0)).cast("bigint").alias(counts[1])]
    return joined.select(result)
