"""Toxicity scores from gradient-boosted trees over a few dense features of a text.

The words that mark toxic texts are learned from labelled ones, next to a short
list of common English insults. Word beginnings count as well as whole words,
so inflected forms are found too. Trees weigh how densely such words stand, how
near they are to a second person, and capitals, punctuation and disguised
spellings; isotonic regression turns the trees' sum into a probability.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskstat.llm.text import held_out, text_udf
from deskstat.session import cut_lineage

# Common English insults.
INSULTS = frozenset({"idiot", "moron", "stupid", "loser", "scum", "trash", "pathetic", "disgusting", "worthless",
                     "clown", "dumb", "fool", "jerk", "ugly", "imbecile", "filth", "bastard", "bitch"})
# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = frozenset({"you", "your", "yours", "u", "du", "dich", "dir", "dein", "deine", "euch", "tu", "te",
                           "toi", "ton", "vous", "votre", "usted", "tú", "ti"})
NEAR = 4  # words between an insult and a second person
# Signs that stand for letters in disguised words.
DISGUISE = str.maketrans({"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"})
_EDGES = ".,;:!?\"'()[]|…*#%&"

BEGINNINGS = (4, 6)  # letters
# Learning reads at most this many texts of each label.
SAMPLE_TEXTS = 4_000
# A learned term has at least this many different contexts in toxic texts, and
# at most one in so many in others.
LEAST_CONTEXTS = 6
MOST_TERMS = 2_000

FEATURES = ("listed", "learned", "learned_count", "addressed", "capital_words", "exclamations", "questions",
            "disguised", "starred", "words")


def features(text: str, terms: frozenset[str]) -> list[float]:
    """The dense features of a text; all zero for one without words."""
    words = text.split()
    if not words:
        return [0.0] * len(FEATURES)
    listed = learned = addressed = disguised = 0
    short, long = BEGINNINGS
    lowered = text.lower().split()
    for at, word in enumerate(lowered):
        if not word.isalpha():
            word = word.strip(_EDGES)
            if not word.isalpha() and not word.isdigit() and word:
                plain = word.translate(DISGUISE).replace(".", "").replace("*", "").replace("-", "")
                disguised += plain in INSULTS or plain in terms
                word = plain
        hit = word in INSULTS
        listed += hit
        if word in terms or word[:short] + "*" in terms or word[:long] + "*" in terms:
            learned += 1
            hit = True
        if hit:
            around = lowered[max(0, at - NEAR):at + NEAR + 1]
            addressed += any(w.strip(_EDGES) in SECOND_PERSON for w in around)
    count = len(words)
    return [listed / count, learned / count, min(learned + listed, 50), addressed / count,
            sum(map(str.isupper, words)) / count, text.count("!") / count, text.count("?") / count,
            disguised / count, text.count("*") / count, min(count, 1000)]


@dataclass
class Trees:
    """Boosted regression trees of fixed depth: a feature and a limit for each inner node."""

    depth: int = 3
    rate: float = 0.2
    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=list)

    def margins(self, x: np.ndarray) -> np.ndarray:
        total = np.zeros(len(x))
        for columns, limits, leaves in self.trees:
            total += leaves[self._leaf(x, columns, limits)]
        return total

    def _leaf(self, x: np.ndarray, columns: np.ndarray, limits: np.ndarray) -> np.ndarray:
        node = np.zeros(len(x), int)
        for _ in range(self.depth):
            node = 2 * node + 1 + (x[np.arange(len(x)), columns[node]] > limits[node])
        return node - (2**self.depth - 1)

    def fit(self, x: np.ndarray, y: np.ndarray, weight: np.ndarray, rounds: int = 40) -> None:
        """Newton steps on the logistic loss, with limits at quantiles of each feature."""
        inner = 2**self.depth - 1
        limits = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, 33)[:-1])) for f in range(x.shape[1])]
        total = np.zeros(len(x))
        for _ in range(rounds):
            share = 1 / (1 + np.exp(-total))
            slope, bend = weight * (y - share), weight * share * (1 - share)
            columns, cuts = np.zeros(inner, int), np.full(inner, np.inf)
            node = np.zeros(len(x), int)
            for at in range(inner):
                inside = np.flatnonzero(node == at)
                best = 1e-6
                g, h = slope[inside].sum(), bend[inside].sum() + 1
                for f, own in enumerate(limits):
                    over = x[inside, f][:, None] > own
                    g1, h1 = slope[inside] @ over, bend[inside] @ over + 1
                    gain = g1**2 / h1 + (g - g1)**2 / (h - h1 + 1) - g**2 / h
                    if len(gain) and gain.max() > best:
                        best, columns[at], cuts[at] = gain.max(), f, own[gain.argmax()]
                node[inside] = 2 * at + 1 + (x[inside, columns[at]] > cuts[at])
            leaf = node - inner
            leaves = np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, bend, inner + 1) + 1) * self.rate
            self.trees.append((columns, cuts, leaves))
            total += leaves[leaf]


def isotonic(margins: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rising steps of probability over the margins, by pooling neighbours that fall."""
    pools: list[list[float]] = []
    for at in np.argsort(margins, kind="stable"):
        pools.append([margins[at], weight[at] * y[at], weight[at]])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            _, hits, size = pools.pop()
            pools[-1][1] += hits
            pools[-1][2] += size
    # All shares move away from 0 and 1 alike, so that they still rise.
    total = weight.sum()
    return np.array([p[0] for p in pools]), np.array([(p[1] / p[2] * total + 0.5) / (total + 1) for p in pools])


@dataclass
class ToxicityModel:
    terms: frozenset[str]
    trees: Trees
    steps: tuple[np.ndarray, np.ndarray]

    def scores(self, x: np.ndarray) -> np.ndarray:
        return np.interp(self.trees.margins(x), *self.steps)


def _sample(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str) -> DataFrame:
    """Up to about SAMPLE_TEXTS texts of each label, with the weight that makes up for the others."""
    marks = (labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull() & ~held_out(F.col(id_col)))
             .select(F.col(id_col).alias("doc_id"), F.col(label_col).alias("toxic")))
    counts = {row[0]: row[1] for row in marks.groupBy("toxic").count().collect()}
    share = {label: min(1.0, SAMPLE_TEXTS / count) for label, count in counts.items()}
    part = F.when(F.col("toxic") == 1, share.get(1, 1.0)).otherwise(share.get(0, 1.0))
    drawn = (marks.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < 1_000_000 * part)
             .select("doc_id", "toxic", (1 / part).alias("weight")).limit(3 * SAMPLE_TEXTS))
    texts = docs.where(F.col(text_col).isNotNull()).select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return cut_lineage(texts.join(F.broadcast(drawn), "doc_id"), "toxicity-sample")


def _learn_terms(sample: DataFrame) -> frozenset[str]:
    """Words and word beginnings that stand in many contexts of toxic texts and hardly any of others.

    A context is the word before. Copies of a text share their contexts, so a
    text that comes a hundred times makes none of its words a sign.
    """
    words = F.split(F.lower("text"), r"[^\p{L}]+")
    spoken = sample.select("toxic", words.alias("words")).select("toxic", F.explode(F.expr(
        "transform(words, (w, i) -> struct(w AS word, coalesce(get(words, i - 1), '') AS before))")).alias("at"))
    seen = spoken.select("toxic", "at.word", "at.before").where(F.length("word") >= min(BEGINNINGS)).distinct()
    forms = F.array(F.col("word"), *(F.concat(F.substring("word", 1, n), F.lit("*")) for n in BEGINNINGS))
    toxic, clean = F.sum("toxic"), F.sum(1 - F.col("toxic"))
    terms = (seen.select("toxic", F.explode(F.array_distinct(forms)).alias("term")).groupBy("term")
             .agg(toxic.alias("toxic"), clean.alias("clean"))
             .where(f"toxic >= {LEAST_CONTEXTS} and clean * {LEAST_CONTEXTS} <= toxic")
             .orderBy(F.desc("toxic"), "term").limit(MOST_TERMS))
    return frozenset(row["term"] for row in terms.collect())


def learn_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic") -> ToxicityModel | None:
    """Learn from a bounded sample of labelled texts that are not held out.

    Null texts, ids and labels teach nothing; without labels of both kinds
    there is no model.
    """
    sample = _sample(docs, labels, id_col, text_col, label_col)
    terms = _learn_terms(sample)
    measured = text_udf(lambda texts: pa.array([features(t.as_py(), terms) for t in texts], pa.list_(pa.float64())),
                           "array<double>")
    rows = sample.select("doc_id", "toxic", "weight", measured("text").alias("x")).orderBy("doc_id").collect()
    y = np.array([r["toxic"] for r in rows], float)
    if len(set(y)) < 2:
        return None
    x, weight = np.array([r["x"] for r in rows]), np.array([r["weight"] for r in rows], float)
    weight /= weight.mean()
    aside = np.random.default_rng(5).random(len(y)) < 0.3
    trees = Trees()
    trees.fit(x[~aside], y[~aside], weight[~aside])
    return ToxicityModel(terms, trees, isotonic(trees.margins(x[aside]), y[aside], weight[aside]))


def toxicity(text: Column, model: ToxicityModel | None) -> Column:
    """The probability that a text is toxic; a null text scores as an empty one, and 0 without a model."""
    if model is None:
        return F.lit(0.0)

    def score(texts: pa.Array) -> pa.Array:
        x = np.array([features(t.as_py() or "", model.terms) for t in texts]).reshape(len(texts), -1)
        return pa.array(model.scores(x), pa.float64())
    return text_udf(score, "double")(text)
