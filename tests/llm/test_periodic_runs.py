"""Periodic runs against trying every period at every word, on made-up rows."""

import random

import pytest
from pyspark.sql import functions as F

from deskstat.llm import periodic_runs as module
from deskstat.llm.periodic_runs import RunLimits, find_runs, periodic_runs


def expected(words, limits):
    runs = []
    for period in range(1, len(words) // limits.times + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            run = words[start:start + length]
            smaller = any(run[p:] == run[:-p] for p in range(1, period))
            if length >= max(limits.words, limits.times * period) and not smaller:
                runs.append((start, length, period))
            start = max(end, start + 1) if end > start else start + 1
    return sorted(runs, key=lambda run: (run[0], run[2]))


def looping_words(draw):
    words, size = [], draw.randint(0, 80)
    while len(words) < size:
        words += draw.choices("abc"[:draw.randint(1, 3)], k=draw.randint(1, 7)) * draw.randint(1, 7)
    return words


@pytest.mark.parametrize("limits", [RunLimits(), RunLimits(4, 2), RunLimits(9, 3), RunLimits(1, 5)])
def test_runs_of_all_periods(limits):
    draw = random.Random(limits.words)
    for _ in range(150):
        texts = [looping_words(draw) for _ in range(draw.randint(1, 5))]
        found = find_runs([[word.encode() for word in words] for words in texts], limits)
        assert found == [expected(words, limits) for words in texts]
    assert find_runs([], limits) == []


def test_texts_in_a_table(spark, monkeypatch):
    monkeypatch.setattr(module, "SLICE_WORDS", 50)
    draw = random.Random(2)
    texts = ["\t".join(looping_words(draw)) + "\n" for _ in range(40)]
    texts += [None, "", " \n", "é é é é é é é é é é", "x " * 20_000, "same", "same", "A a A a A a A a A a"]
    rows = spark.createDataFrame([(text, "x", 3) for text in texts], "text string, runs string, n_words int").coalesce(1)
    found = rows.select("text", periodic_runs(F.col("text")).alias("found")).select("text", "found.*").collect()
    for row in found:
        words = [word.decode() for word in (row["text"] or "").encode().split()]
        runs = [(0, 20_000, 1)] if len(words) == 20_000 else expected(words, RunLimits())
        repeated = {at for start, length, period in runs for at in range(start + period, start + length)}
        assert row["n_words"] == len(words)
        assert [tuple(run) for run in row["runs"]] == runs
        assert row["collapsed"] == " ".join(word for at, word in enumerate(words) if at not in repeated)
    assert rows.limit(0).select(periodic_runs(F.col("text"))).count() == 0


def test_runs_repeat_at_least_twice():
    with pytest.raises(ValueError):
        RunLimits(6, 1)
