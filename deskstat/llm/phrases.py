"""Finds phrases whose words occur together more often than chance has it.

Texts are indexed in shards. In each index phrases grow word by word, with their
counts, which are then summed over all shards. The indexes are walked twice:
first for hashes alone, which show the phrases that are rare for certain, then
to spell out and count the rest. No index is ever shuffled.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskstat.llm import phrase_filter, phrase_sums
from deskstat.llm.phrase_index import BREAK, PhraseIndex
from deskstat.llm.text import bound_batches
from deskstat.session import cut_lineage

# Words that a worker holds before it indexes those of one language.
SHARD_WORDS = 1_000_000

# The language of texts without one.
NO_LANGUAGE = "und"

_SLICE = 1 << 20
# Places in an index that are followed at once.
_PLACES = 500_000
# Phrases that a worker returns at once.
_ROWS = 50_000
# Parts in which the phrases of one language are ranked side by side.
_RANKING_PARTS = 256
# No UTF-8 text has this byte. It stands for the characters that end a piece.
_END = b"\xff"
_BREAKS = b".,;:!?\n\v\f\r"
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ" + _BREAKS, b"abcdefghijklmnopqrstuvwxyz" + _END * len(_BREAKS))

_RANGE = pa.struct([("phrase", pa.string()), ("first", pa.int32()), ("count", pa.int32())])


def collocations(docs: DataFrame, min_count: int = 100, longest: int = 5, top: int = 2000,
                 covered_percent: int = 100, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``top`` phrases of each language by how much their parts attract each other.

    Texts are lower-cased (A-Z only) and end a piece at ``. , ; : ! ?`` and at
    line ends; words end at spaces and tabs, and phrases stay within a piece.
    A phrase has 2 to ``longest`` words and occurs ``min_count`` times or more.
    Cut in two parts that occur l and r times among n words, its score is
    1000 * a * n / (l * r), rounded down; the lowest-scoring cut counts. A
    phrase inside a longer one goes if the longer one occurs at least
    ``covered_percent`` of a hundred times as often.

    Returns ``lang, rank, phrase, a, l, r, n, score``. Null texts are empty, and
    texts without a language count as ``und``. Repeated rows count each time.
    Other columns are ignored.
    """
    shards = _shards(docs, longest, text_col, lang_col)
    words = shards.select("lang", F.inline("words")).select("lang", "phrase", F.lit(1).alias("n_words"), "count")
    sizes = cut_lineage(shards.select("lang", F.explode("words.count").alias("count"))
                        .groupBy("lang").agg(F.sum("count").alias("n")), "language-sizes")
    total = sizes.agg(F.sum("n")).first()[0] or 0
    words = words.groupBy("lang", "phrase", "n_words").agg(F.sum("count").alias("count")).where(F.col("count") >= min_count)
    phrases = phrase_sums.frequent(_candidates(shards, total, min_count, longest), min_count)
    counts = cut_lineage(words.unionByName(phrases).withColumnRenamed("count", "a"), "phrase-counts")
    ranked = _strongest(_without_covered(_scores(counts, sizes), covered_percent), top)
    return ranked.select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def _strongest(scored: DataFrame, top: int) -> DataFrame:
    """The first ``top`` phrases of each language, with their ``rank``.

    Parts of a language are ranked first, so the task that ranks the language
    gets at most ``top`` phrases of each part, however many there are.
    """
    def first(rows: DataFrame, *group: Column | str) -> DataFrame:
        order = Window.partitionBy(*group).orderBy(F.desc("score"), F.desc("a"), "phrase")
        return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return first(first(scored, "lang", F.pmod(F.xxhash64("phrase"), F.lit(_RANKING_PARTS))), "lang")


def _candidates(shards: DataFrame, total: int, min_count: int, longest: int) -> DataFrame:
    """Blocks with each task's count of every phrase that may be frequent, among ``total`` words in all.

    In a corpus too large for the filter to reject much, all phrases are listed.
    """
    hashes = F.transform("words.phrase", lambda word: F.xxhash64("lang", word))
    shards = shards.select("lang", "words", "before", hashes.alias("hashes"))
    n_cells = phrase_filter.cell_count(total * (longest - 1), min_count)
    n_blocks = phrase_sums.block_count(total * (longest - 1))
    full = None
    if n_cells:
        tallies = shards.mapInArrow(lambda batches: _tallies(batches, longest, n_cells), phrase_filter.TALLY)
        full = shards.sparkSession.sparkContext.broadcast(phrase_filter.full_cells(tallies, n_cells, min_count))

    def may_be_frequent(hashes: np.ndarray) -> np.ndarray:
        return phrase_filter.is_full(full.value, phrase_filter.cells_of(hashes, n_cells))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return phrase_sums.in_blocks(_spelled(batches, longest, may_be_frequent if n_cells else None), n_blocks)

    return shards.mapInArrow(counted, phrase_sums.BLOCKS)


def _scores(counts: DataFrame, sizes: DataFrame) -> DataFrame:
    """Each phrase with its lowest-scoring cut; of equal ones, the first."""
    parts = counts.select("lang", "phrase", "a")
    cuts = (counts.where("n_words > 1").join(sizes, "lang")
            .withColumn("k", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)))
            .withColumn("left", F.expr("substring_index(phrase, ' ', k)"))
            .withColumn("right", F.expr("substring_index(phrase, ' ', k - n_words)")))
    cuts = (cuts.join(parts.toDF("lang", "left", "l"), ["lang", "left"])
            .join(parts.toDF("lang", "right", "r"), ["lang", "right"]))
    # Decimals hold the products, which may pass 64 bits.
    score = F.expr("cast(a as decimal(17)) * cast(n as decimal(17)) * 1000BD div (cast(l as decimal(18)) * cast(r as decimal(18)))")
    return (cuts.groupBy("lang", "phrase", "n_words", "a", "n")
            .agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
            .select("lang", "phrase", "n_words", "a", "n", "cut.score", "cut.l", "cut.r"))


def _without_covered(scored: DataFrame, covered_percent: int) -> DataFrame:
    """Leave out phrases that mostly occur inside one longer phrase."""
    scored = cut_lineage(scored, "phrase-scores")
    inner = F.expr("""
        flatten(transform(sequence(2, n_words - 1), size ->
            transform(sequence(1, n_words - size + 1), at -> array_join(slice(split(phrase, ' '), at, size), ' '))))""")
    covered = (scored.where("n_words > 2").select("lang", F.col("a").alias("around"), F.explode(inner).alias("phrase"))
               .groupBy("lang", "phrase").agg(F.max("around").alias("around")))
    return (scored.join(covered, ["lang", "phrase"], "left")
            .where(F.col("around").isNull() | (100 * F.col("around") < covered_percent * F.col("a"))))


def _shards(docs: DataFrame, longest: int, text_col: str, lang_col: str) -> DataFrame:
    """Indexes over all texts, each of one language: ``lang, words, before``."""
    bound_batches()
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit(NO_LANGUAGE)).alias("lang"),
                        F.col(text_col).cast("binary").alias("text")).where("text is not null")

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, _Words] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"], strict=True):
                held.setdefault(lang.as_py(), _Words()).add(text.as_py())
                if sum(len(words.numbers) for words in held.values()) >= SHARD_WORDS:
                    largest = max(held, key=lambda lang: len(held[lang].numbers))
                    yield _indexed(largest, held.pop(largest), longest)
                    _give_back()
        for lang in list(held):
            yield _indexed(lang, held.pop(lang), longest)
        _give_back()

    return cut_lineage(
        texts.mapInArrow(index, "lang string, words array<struct<phrase: string, first: int, count: int>>, before binary"),
        "phrase-shards", large_rows=True)


class _Numbers(dict):
    """Numbers words as they come."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


class _Words:
    """The words of many texts, as numbers."""

    def __init__(self):
        self.known = _Numbers({_END: BREAK})
        self.numbers = array("i", [BREAK])

    def add(self, text: bytes) -> None:
        text = text.translate(_PLAIN) + _END
        start = 0
        while start < len(text):
            end = text.index(_END, min(start + _SLICE, len(text) - 1)) + 1
            words = text[start:end].replace(_END, b" \xff ").split()
            self.numbers.extend(map(self.known.__getitem__, words))
            start = end


def _give_back() -> None:
    """Return freed memory, Arrow's and numpy's, to the system: a worker lives on between tasks."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _indexed(lang: str, words: _Words, longest: int) -> pa.RecordBatch:
    # The break stands first, and no phrase has it.
    names = pa.array(list(words.known)[1:], pa.binary()).cast(pa.string())
    words.known.clear()
    index = PhraseIndex.build(np.frombuffer(words.numbers, np.int32), longest)
    ranges = pa.StructArray.from_arrays(
        [names, pa.array(index.starts[1:-1]), pa.array(np.diff(index.starts[1:]))], fields=list(_RANGE))
    return pa.RecordBatch.from_arrays(
        [pa.array([lang], pa.string()), pa.ListArray.from_arrays(pa.array([0, len(ranges)], pa.int32()), ranges),
         pa.array([index.before.tobytes()], pa.binary())], ["lang", "words", "before"])


def _walk(shard: pa.RecordBatch, longest: int, wanted: Callable[[np.ndarray], np.ndarray] | None = None
          ) -> Iterator[tuple[np.ndarray, ...]]:
    """For each length from two words on: the count, hash, first word and rest of a shard's phrases.

    The rest is a position among the phrases of the length before. Phrases that
    aren't ``wanted``, by their hash, are left out with all that contain them.
    """
    words = shard["words"][0].values
    first, count = words.field("first").to_numpy(), words.field("count").to_numpy()
    before = np.frombuffer(shard["before"][0].as_buffer(), np.int32)
    index = PhraseIndex(np.concatenate([[0], first, [len(before)]]), before)
    hashes = word_hashes = shard["hashes"][0].values.to_numpy().view(np.uint64)
    for _ in range(1, longest):
        if not len(first):
            return
        step = np.cumsum(count, dtype=np.int64) // _PLACES
        edges = [0, *(np.flatnonzero(np.diff(step)) + 1).tolist(), len(step)]
        parts = [index.extend(first, count, slice(start, end)) for start, end in pairwise(edges)]
        first, count, word, rest = (np.concatenate(column) for column in zip(*parts, strict=True))
        del parts
        hashes = phrase_filter.prefixed(word_hashes[word - 1], hashes[rest])
        kept = np.argsort(first, kind="stable")
        if wanted:
            kept = kept[wanted(hashes[kept])]
        first, count, hashes = first[kept], count[kept], hashes[kept]
        yield count, hashes, word[kept] - 1, rest[kept]


def _each_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (batch.slice(at, 1) for at in range(len(batch)))
        _give_back()


def _tallies(batches: Iterator[pa.RecordBatch], longest: int, n_cells: int) -> Iterator[pa.RecordBatch]:
    for shard in _each_shard(batches):
        for count, hashes, _, _ in _walk(shard, longest):
            yield phrase_filter.tally(phrase_filter.cells_of(hashes, n_cells), count, n_cells)


def _spelled(batches: Iterator[pa.RecordBatch], longest: int, wanted: Callable[[np.ndarray], np.ndarray] | None
             ) -> Iterator[pa.RecordBatch]:
    for shard in _each_shard(batches):
        names = found = shard["words"][0].values.field("phrase")
        for count, hashes, word, rest in _walk(shard, longest, wanted):
            found = pc.binary_join_element_wise(names.take(pa.array(word)), found.take(pa.array(rest)), " ")
            for start in range(0, len(found), _ROWS):
                part = found.slice(start, _ROWS)
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(shard["lang"][0], len(part)), part, pa.array(hashes[start:start + _ROWS]),
                     pa.array(count[start:start + _ROWS], pa.int32())], ["lang", "phrase", "hash", "count"])
