"""Quality rules learned from labelled documents, as an ordered decision list.

Sequential covering: each rule is a conjunction of thresholds on text
statistics, grown to single out low-quality documents, cut back as far as
documents kept aside allow, and followed by a rule for what it leaves. Only
counts of labelled documents are gathered, one for each combination of a few
ranges of the statistics; the rules come out as a Spark conditional expression.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskstat.llm.text import SPACE_RUN, SPACES

REPEAT_WINDOW = 8  # words
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30

# Bits of a sorted window entry that hold its position.
_PLACE_BITS = 27

# Statistics a rule may test.
MEASURES = {
    "words": "n_words",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "repeated_share": "n_repeat_words / greatest(n_words, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
    "capitals_share": "n_capitals / greatest(word_chars, 1)",
}
# Ranges of each measure that counts are kept for, and thresholds they are chosen from.
RANGES = 5
_CANDIDATES = 32

# A rule must be right about this share of the documents kept aside, and find this many.
LEAST_PRECISION = 0.95
LEAST_FOUND = 5
MOST_RULES = 12
MOST_TESTS = 3


def text_statistics(text: str = "text") -> list[tuple[str, Column]]:
    """Steps of columns, in order, that count what the rules and base limits look at.

    Words are runs of anything but ASCII white space. A null text has none.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    windows = f"""CASE WHEN size(words) >= {REPEAT_WINDOW} THEN sort_array(transform(
        sequence(0, size(words) - {REPEAT_WINDOW}), i -> shiftleft(xxhash64(slice(words, i + 1, {REPEAT_WINDOW})),
        {_PLACE_BITS}) | cast(i AS bigint))) END"""
    # Windows whose hash has an equal neighbour; then those whose words have one.
    alike = f"""filter(windows, (x, i) ->
        shiftright(x, {_PLACE_BITS}) = shiftright(get(windows, i - 1), {_PLACE_BITS})
        OR shiftright(x, {_PLACE_BITS}) = shiftright(get(windows, i + 1), {_PLACE_BITS}))"""
    spelled = f"""sort_array(transform(alike, x -> struct(
        array_join(slice(words, cast(x & {2**_PLACE_BITS - 1} AS int) + 1, {REPEAT_WINDOW}), ' ') AS text,
        x & {2**_PLACE_BITS - 1} AS place)))"""
    places = """sort_array(transform(filter(spelled, (x, i) ->
        x.text = get(spelled, i - 1).text OR x.text = get(spelled, i + 1).text), x -> x.place))"""
    covered = f"""coalesce(aggregate(places, struct(0L AS words, -{REPEAT_WINDOW}L AS last), (sum, place) ->
        struct(sum.words + least({REPEAT_WINDOW}L, place - sum.last) AS words, place AS last), sum -> sum.words), 0L)"""
    return [
        ("bare", F.btrim(whole, F.lit(SPACES))),
        ("n_symbols", F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", ""))),
        ("n_capitals", F.length(F.regexp_replace(text, r"[^A-Z]+", ""))),
        ("lines", lines),
        ("n_lines", F.size("lines")),
        ("n_dup_lines", F.size("lines") - F.size(F.array_distinct("lines"))),
        ("words", F.when(F.col("bare") == "", F.array().cast("array<string>")).otherwise(F.split("bare", SPACE_RUN))),
        ("n_words", F.size("words")),
        ("word_chars", F.length("bare") - F.length(F.regexp_replace("bare", r"[^\x20\x09-\x0D]+", ""))),
        ("windows", F.expr(windows)), ("alike", F.expr(alike)), ("spelled", F.expr(spelled)),
        ("places", F.expr(places)), ("n_repeat_words", F.expr(covered)),
    ]


_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals"]


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Text statistics and the base limits of every document.

    Returns ``doc_id``, the counts and ``base_failed``: under ``LEAST_WORDS``
    words, or over ``MOST_REPEATED_PERCENT`` percent of its words in runs of
    ``REPEAT_WINDOW`` words that the text repeats. Null and empty texts count
    zero of everything and fail.
    """
    frame = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    steps = dict(text_statistics())
    for names in (["bare", "n_symbols", "n_capitals", "lines"],
                  ["n_lines", "n_dup_lines", "words", "word_chars"], ["n_words", "windows"], ["alike"],
                  ["spelled"], ["places"], ["n_repeat_words"]):
        frame = frame.withColumns({name: steps[name] for name in names})
        spent = {"lines": "n_lines", "text": "bare", "bare": "words", "windows": "alike", "words": "spelled",
                 "alike": "spelled", "spelled": "places", "places": "n_repeat_words"}
        frame = frame.drop(*(old for old, new in spent.items() if new in names))
    counts = [F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias(name) for name in _COUNTS]
    failed = (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return frame.select("doc_id", *counts).withColumn("base_failed", failed)


@dataclass(frozen=True)
class Test:
    """A threshold on one measure: over it, or not."""

    measure: str
    limit: float
    over: bool

    def column(self) -> Column:
        value = F.expr(MEASURES[self.measure])
        return value > self.limit if self.over else value <= self.limit


def learn_rules(measured: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                quality_col: str = "quality") -> list[list[Test]]:
    """Learn which documents to drop from labels of 1 (good) and 0 (low quality).

    ``measured`` comes from ``measure``; documents that fail the base limits
    teach nothing. Null labels and ids are left out, and repeated rows weigh
    as often as they come. Without labels of both kinds there are no rules.
    What reaches the driver is bounded by the number of ranges, whatever the
    number of documents.
    """
    marks = labels.where(F.col(quality_col).isin(0, 1)).select(
        F.col(id_col).alias("doc_id"), (F.col(quality_col) == 0).cast("int").alias("low"))
    known = (measured.where("not base_failed").join(marks, "doc_id")
             .select("low", F.pmod(F.xxhash64("doc_id"), F.lit(3)).alias("part"),
                     *(F.expr(value).cast("double").alias(name) for name, value in MEASURES.items())))
    steps = [n / _CANDIDATES for n in range(_CANDIDATES + 1)]
    quantiles = known.groupBy("low").agg(*(F.percentile_approx(m, steps, 1000).alias(m) for m in MEASURES)).collect()
    if len(quantiles) < 2:
        return []
    # A limit lies midway between two values seen, which leaves a margin for unseen texts on both sides.
    limits = {m: [(low + high) / 2 for low, high in pairwise(sorted({v for row in quantiles for v in row[m]}))]
              for m in MEASURES}

    def range_of(name: str, cuts: list[float]) -> Column:
        return sum(((F.col(name) > cut).cast("int") for cut in cuts), F.lit(0))

    places = F.explode(F.array(*(F.struct(F.lit(m).alias("measure"), range_of(m, limits[m]).alias("place"))
                                 for m in MEASURES)))
    curves = defaultdict(lambda: defaultdict(lambda: [0, 0]))
    for row in known.select("low", places.alias("at")).groupBy("at.measure", "at.place", "low").count().collect():
        curves[row["measure"]][row["place"]][row["low"]] += row["count"]
    cuts = {m: _best_cuts(curves[m], limits[m]) for m in MEASURES}

    cells = (known.select("low", (F.col("part") == 0).alias("aside"), *(range_of(m, cuts[m]).alias(m) for m in MEASURES))
             .groupBy("aside", *MEASURES).agg(F.sum("low").alias("low"), F.count("*").alias("all")).collect())
    return _cover([r for r in cells if not r["aside"]], [r for r in cells if r["aside"]], cuts)


def _entropy(good: float, low: float) -> float:
    return -sum(n * math.log2(n / (good + low)) for n in (good, low) if n)


def _best_cuts(curve: dict[int, list[int]], limits: list[float]) -> list[float]:
    """Up to RANGES-1 limits that part good from low-quality documents best."""
    spans, chosen = [(0, len(limits) + 1)], []
    counts = [curve.get(place, [0, 0]) for place in range(len(limits) + 1)]
    while len(chosen) < RANGES - 1:
        best = (1e-9, 0, (0, 0))
        for start, end in spans:
            whole = _entropy(*map(sum, zip(*counts[start:end], strict=True)))
            for cut in range(start + 1, end):
                sides = (counts[start:cut], counts[cut:end])
                gain = whole - sum(_entropy(*map(sum, zip(*side, strict=True))) for side in sides)
                best = max(best, (gain, cut, (start, end)))
        _, cut, span = best
        if not cut:
            break
        spans.remove(span)
        spans += [(span[0], cut), (cut, span[1])]
        chosen.append(limits[cut - 1])
    return sorted(chosen)


def _count(cells: list, rule: list[tuple[str, int, bool]]) -> tuple[int, int]:
    """Low-quality and other documents that a rule of (measure, range, over) tests finds."""
    found = [c for c in cells if all((c[m] > at) == over for m, at, over in rule)]
    low = sum(c["low"] for c in found)
    return low, sum(c["all"] for c in found) - low


def _cover(grow: list, aside: list, cuts: dict[str, list[float]]) -> list[list[Test]]:
    tests = [(m, at, over) for m in cuts for at in range(len(cuts[m])) for over in (True, False)]
    rules = []
    while len(rules) < MOST_RULES:
        rule: list[tuple[str, int, bool]] = []
        low, good = _count(grow, rule)
        while good and low and len(rule) < MOST_TESTS:
            def gain(test, rule=rule, low=low, good=good):
                found, wrong = _count(grow, [*rule, test])
                return found * (math.log2(found / (found + wrong)) - math.log2(low / (low + good))) if found else 0
            best = max(tests, key=gain)
            if gain(best) <= 0:
                break
            rule.append(best)
            low, good = _count(grow, rule)

        def worth(length: int, rule=rule) -> tuple[float, int]:
            found, wrong = _count(aside, rule[:length])
            return ((found - wrong) / (found + wrong) if found + wrong else -1, -length)
        if not rule:
            break
        rule = rule[:max(range(1, len(rule) + 1), key=worth)]
        found, wrong = _count(aside, rule)
        if found < LEAST_FOUND or found < LEAST_PRECISION * (found + wrong):
            break
        rules.append([Test(m, cuts[m][at], over) for m, at, over in rule])
        grow, aside = ([c for c in cells if not all((c[m] > at) == over for m, at, over in rule)]
                       for cells in (grow, aside))
    return rules


def kept(rules: list[list[Test]]) -> Column:
    """False for the first rule that fits a measured document, true if none does."""
    verdict = F.when(F.col("base_failed"), F.lit(False))
    for rule in rules:
        fits = rule[0].column()
        for test in rule[1:]:
            fits &= test.column()
        verdict = verdict.when(fits, F.lit(False))
    return verdict.otherwise(F.lit(True))
