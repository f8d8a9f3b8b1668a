"""Phrases and their counts against counting every run of words, on made-up rows."""

import collections
import random
import re
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from deskstat.llm import phrase_filter, phrase_sums, phrases
from deskstat.llm.phrases import collocations

DOCS = "doc_id bigint, text string, lang string, phrase string, n int"


def expected(rows, min_count, longest, top, covered_percent=100):
    counts, sizes = collections.Counter(), collections.Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lowered):
            words = re.findall(r"[^ \t]+", piece)
            sizes[lang] += len(words)
            for size in range(1, longest + 1):
                for at in range(len(words) - size + 1):
                    counts[lang, *words[at:at + size]] += 1
    found = {}
    for key, a in counts.items():
        lang, *words = key
        if len(words) > 1 and a >= min_count:
            score, _, l, r = min((1000 * a * sizes[lang] // (counts[lang, *words[:k]] * counts[lang, *words[k:]]), k,
                                  counts[lang, *words[:k]], counts[lang, *words[k:]]) for k in range(1, len(words)))
            found[key] = (a, l, r, sizes[lang], score)
    around = collections.Counter()
    for key, (a, *_) in found.items():
        lang, *words = key
        for size in range(2, len(words)):
            for at in range(len(words) - size + 1):
                inner = lang, *words[at:at + size]
                around[inner] = max(around[inner], a)
    result = []
    for lang in sizes:
        kept = [(-score, -a, " ".join(key[1:]).encode(), (a, l, r, n, score)) for key, (a, l, r, n, score) in found.items()
                if key[0] == lang and 100 * around[key] < covered_percent * a]
        result += [(lang, rank, phrase.decode(), *numbers)
                   for rank, (_, _, phrase, numbers) in enumerate(sorted(kept)[:top], start=1)]
    return sorted(result)


@pytest.mark.parametrize("shard_words, max_cells, covered", [(2_000_000, 2**30, 100), (150, 1, 60), (150, 8000, 100)])
def test_counts_and_scores_of_all_phrases(spark, monkeypatch, shard_words, max_cells, covered):
    monkeypatch.setattr(phrases, "SHARD_WORDS", shard_words)
    monkeypatch.setattr(phrase_filter, "MAX_CELLS", max_cells)
    monkeypatch.setattr(phrases, "_SLICE", 40)
    monkeypatch.setattr(phrases, "_PLACES", 30)
    draw = random.Random(shard_words)
    known = ["a", "B", "b", "É", "é", "new", "York", "new york", "x-y", "\U0001F600"]
    rows = [("".join(draw.choice(known) + draw.choice([" ", " ", "\t", "  ", ", ", ".", "\r\n", "\v"])
                     for _ in range(draw.randint(0, 60))), draw.choice(["en", "en", None, "und", "de"])) for _ in range(150)]
    rows += [(None, "en"), ("", None), ("a b " * 400, "en"), ("...", "fr"), ("a b " * 400, "en")]
    docs = spark.createDataFrame([(1, text, lang, "x", 1) for text, lang in rows], DOCS).repartition(3)
    found = collocations(docs, min_count=5, longest=5, top=150, covered_percent=covered).collect()
    wanted = expected(rows, 5, 5, 150, covered)
    assert len(wanted) > 150
    assert sorted(tuple(row) for row in found) == wanted


def test_no_texts(spark):
    assert collocations(spark.createDataFrame([], DOCS)).count() == 0
    assert collocations(spark.createDataFrame([(1, None, None, None, None)], DOCS)).count() == 0


def test_products_past_64_bits(spark):
    counts = spark.createDataFrame([("en", "a b", 2, 3 * 10**9), ("en", "a", 1, 5 * 10**12), ("en", "b", 1, 7 * 10**9)],
                                   "lang string, phrase string, n_words int, a bigint")
    sizes = spark.createDataFrame([("en", 9 * 10**15)], "lang string, n bigint")
    [row] = phrases._scores(counts, sizes).collect()
    assert row["score"] == 1000 * 3 * 10**9 * 9 * 10**15 // (5 * 10**12 * 7 * 10**9)


@pytest.mark.parametrize("min_count", [100, 70_000])
def test_filter_marks_the_cells_that_reach_the_minimum(spark, min_count):
    draw, n_cells = np.random.default_rng(1), 200_000
    parts = [(draw.integers(0, n_cells, 90_000).astype(np.uint64), draw.integers(1, min_count + 9, 90_000)) for _ in range(3)]
    rows = [tuple(row.values()) for part in parts for row in phrase_filter.tally(*part, n_cells).to_pylist()]
    bits = phrase_filter.full_cells(spark.createDataFrame(rows, phrase_filter.TALLY), n_cells, min_count)
    sums = sum(np.bincount(cells.astype(int), counts, n_cells) for cells, counts in parts)
    assert (phrase_filter.is_full(bits, np.arange(n_cells, dtype=np.uint64)) == (sums >= min_count)).all()


def test_an_index_walked_in_parts_lists_the_same(monkeypatch):
    draw = random.Random(2)
    words = phrases._Words()
    words.add(" ".join(draw.choice(["a", "b", "c", "d."]) for _ in range(2000)).encode())
    shard = phrases._indexed("en", words, 4)
    shard = shard.append_column("hashes", [[1, 2, 3, 4]])

    def listed():
        return [row for batch in phrases._spelled([shard], 4, None) for row in batch.to_pylist()]

    whole = listed()
    monkeypatch.setattr(phrases, "_PLACES", 30)
    monkeypatch.setattr(phrases, "_ROWS", 7)
    assert len(whole) > 100 and listed() == whole


def test_stored_indexes_are_read_a_few_at_a_time(spark):
    text = "array_join(transform(sequence(1, 20000), at -> conv(pmod(xxhash64(id, at), 3000), 10, 36)), ' ')"
    docs = spark.range(300, numPartitions=1).selectExpr(f"{text} as text", "'en' as lang")
    [file] = phrases._shards(docs, 2, "text", "lang").inputFiles()
    stored = pq.read_metadata(urlparse(file).path)
    sizes = [stored.row_group(at).total_byte_size for at in range(stored.num_row_groups)]
    assert sum(sizes) > 20e6 and max(sizes) < 14e6


def test_a_task_sums_its_shards_before_it_hands_them_on(spark, monkeypatch):
    monkeypatch.setattr(phrases, "SHARD_WORDS", 4)
    docs = spark.createDataFrame([(1, "a b c", "en", None, None)] * 40, DOCS).coalesce(1)
    shards = phrases._shards(docs, 3, "text", "lang")
    assert shards.count() == 40
    blocks = phrases._candidates(shards, 120, 5, 3).collect()
    assert sorted(tuple(entry.values()) for row in blocks for entry in phrase_sums.unpacked(row.asDict()).to_pylist()) == [
        ("a b", 40), ("a b c", 40), ("b c", 40)]


def test_phrases_summed_in_many_steps_keep_their_counts(spark, monkeypatch):
    monkeypatch.setattr(phrase_sums, "_HELD", 7)
    draw, sums, batches = random.Random(3), collections.Counter(), []
    for _ in range(60):
        lang, numbers = draw.choice(["en", "de"]), draw.sample(range(30), 5)
        sums.update({(lang, f"a {number}", 2): 2**30 for number in numbers})
        batches.append(pa.record_batch({
            "lang": [lang] * 5, "phrase": [f"a {number}" for number in numbers],
            "hash": np.array(numbers, np.uint64) << 32, "count": np.full(5, 2**30, np.int32)}))
    rows = [tuple(row.values()) for batch in phrase_sums.in_blocks(iter(batches), 3) for row in batch.to_pylist()]
    found = phrase_sums.frequent(spark.createDataFrame(rows, phrase_sums.BLOCKS), 5 * 2**30).collect()
    assert sorted(map(tuple, found)) == sorted((*key, count) for key, count in sums.items() if count >= 5 * 2**30)
