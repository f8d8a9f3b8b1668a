"""Language identification with a small convolutional network over bytes.

The network looks at runs of two, three and four bytes, keeps the strongest
response of each filter in a fixed-length window, and turns those into a
probability for each language. A text's languages are averaged over all its
windows, weighted by their letters.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskstat.llm.text import held_out, text_udf

WIDTHS = (2, 3, 4)
FILTERS = 8  # for each width
WINDOW = 256  # bytes
_WINDOWS_AT_ONCE = 32
UNKNOWN = "und"

# Learning reads at most this many texts, one window of each.
SAMPLE_TEXTS = 8_000
_EPOCHS = 12

_PREDICTED = "language string, score double"


def _byte_classes() -> np.ndarray:
    """Class of each byte: 0 for anything but a letter, then a-z, then the bytes of other letters."""
    classes = np.zeros(256, np.uint8)
    classes[ord("a"):ord("z") + 1] = classes[ord("A"):ord("Z") + 1] = np.arange(1, 27)
    classes[128:] = np.arange(27, 155)
    return classes


_CLASSES = _byte_classes()
_KINDS = 155


@dataclass
class ByteNetwork:
    """Filters (position x byte class x filter), biases and output weights."""

    languages: list[str]
    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    offset: np.ndarray

    def pair_tables(self) -> tuple[np.ndarray, np.ndarray]:
        """Responses to every first and second pair of classes, so that a window needs two look-ups a byte."""
        first, second = ((self.filters[at][:, None] + self.filters[at + 1][None]).reshape(_KINDS**2, -1)
                         for at in (0, 2))
        return first + self.bias, second

    def probabilities(self, strongest: np.ndarray) -> np.ndarray:
        logits = np.maximum(strongest, 0) @ self.weights + self.offset
        logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return logits / logits.sum(axis=1, keepdims=True)


def _windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Byte classes of all texts, each padded to whole windows; and each text's windows."""
    counts = np.array([(len(text) + len(WIDTHS)) // WINDOW + 1 for text in texts])
    joined = b"".join(text.ljust(count * WINDOW, b" ") for text, count in zip(texts, counts, strict=True))
    return _CLASSES[np.frombuffer(joined + b"    ", np.uint8)], counts


def predict(network: ByteNetwork, tables: tuple[np.ndarray, np.ndarray], texts: list[bytes]) -> np.ndarray:
    """Probability of each language for each text, over all of its windows."""
    classes, counts = _windows(texts)
    pairs = classes[:-1].astype(np.int32) * _KINDS + classes[1:]
    total = int(counts.sum())
    strongest = np.empty((total, len(network.bias)), np.float32)
    for start in range(0, total, _WINDOWS_AT_ONCE):
        end = min(start + _WINDOWS_AT_ONCE, total)
        response = tables[0].take(pairs[start * WINDOW:end * WINDOW], axis=0)
        response += tables[1].take(pairs[start * WINDOW + 2:end * WINDOW + 2], axis=0)
        strongest[start:end] = response.reshape(end - start, WINDOW, -1).max(axis=1)
    letters = np.count_nonzero(classes[:total * WINDOW].reshape(total, WINDOW), axis=1)
    weighted = network.probabilities(strongest) * (letters + 1e-3)[:, None]
    starts = np.concatenate([[0], np.cumsum(counts)[:-1]])
    summed = np.add.reduceat(weighted, starts)
    return summed / summed.sum(axis=1, keepdims=True)


def train(texts: list[bytes], labels: list[str], seed: int = 3) -> ByteNetwork:
    """Fit the network to one window a text; half of them are cut short, to learn short texts too."""
    draw = np.random.default_rng(seed)
    languages = sorted(set(labels))
    target = np.searchsorted(languages, labels)
    lengths = np.where(draw.random(len(texts)) < 0.5, WINDOW - 4, draw.integers(8, WINDOW - 4, len(texts)))
    data = np.stack([_CLASSES[np.frombuffer(text[:n].ljust(WINDOW + 4, b" ")[:WINDOW + 4], np.uint8)]
                     for text, n in zip(texts, lengths, strict=True)])
    size = FILTERS * len(WIDTHS)
    used = np.repeat(WIDTHS, FILTERS)[None] > np.arange(max(WIDTHS))[:, None]  # position x filter
    network = ByteNetwork(
        languages, (draw.normal(0, 0.3, (max(WIDTHS), _KINDS, size)) * used[:, None]).astype(np.float32),
        np.zeros(size, np.float32), draw.normal(0, 0.3, (size, len(languages))).astype(np.float32),
        np.zeros(len(languages), np.float32))
    parameters = [network.filters, network.bias, network.weights, network.offset]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]
    share = np.bincount(target, minlength=len(languages)) / len(target)
    columns, step = np.arange(size), 0
    for _ in range(_EPOCHS):
        order = draw.permutation(len(data))
        for batch in np.array_split(order, max(1, len(order) // 128)):
            x, y, step = data[batch], target[batch], step + 1
            response = sum(network.filters[at][x[:, at:at + WINDOW]] for at in range(max(WIDTHS))) + network.bias
            at_ = response.argmax(axis=1)
            strongest = np.take_along_axis(response, at_[:, None], axis=1)[:, 0]
            error = network.probabilities(strongest)
            error[np.arange(len(y)), y] -= 1
            error *= (1 / (share[y] * len(languages)) / len(y))[:, None]
            back = (error @ network.weights.T) * (strongest > 0)
            filters = np.zeros_like(network.filters)
            for at in range(max(WIDTHS)):
                np.add.at(filters[at], (np.take_along_axis(x, at_ + at, axis=1), columns), back * used[at])
            gradients = [filters, back.sum(axis=0), np.maximum(strongest, 0).T @ error, error.sum(axis=0)]
            for value, gradient, (mean, square) in zip(parameters, gradients, moments, strict=True):
                mean += 0.1 * (gradient - mean)
                square += 0.001 * (gradient**2 - square)
                value -= (0.01 * (mean / (1 - 0.9**step))
                          / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)).astype(np.float32)
    return network


def learn_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    lang_col: str = "lang") -> ByteNetwork | None:
    """Train on a bounded sample of labelled texts; None if there are none.

    Every language gets an equal part of ``SAMPLE_TEXTS``. Documents that are
    held out (see ``held_out``), and null texts and languages, are left out.
    Each sampled text gives one window from a place that its id decides.
    """
    known = docs.where(~held_out(F.col(id_col)) & F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    counts = {row[0]: row[1] for row in known.groupBy(lang_col).count().collect()}
    if not counts:
        return None
    each = SAMPLE_TEXTS / len(counts)
    draw = F.pmod(F.xxhash64(id_col), F.lit(1_000_000))
    wanted = F.lit(False)
    for language, count in counts.items():
        wanted |= (F.col(lang_col) == language) & (draw < int(1_000_000 * min(1.0, each / count)) + 1)
    length = F.greatest(F.length(text_col) - WINDOW, F.lit(0))
    start = F.pmod(F.xxhash64(F.lit(1), F.col(id_col)), length + 1).cast("int") + 1
    rows = (known.where(wanted)
            .select(draw.alias("draw"), F.col(text_col).substr(start, F.lit(WINDOW)).cast("binary").alias("text"),
                    F.col(lang_col).alias("lang"))
            .orderBy("draw", "text").limit(2 * SAMPLE_TEXTS).collect())
    return train([bytes(r["text"]) for r in rows], [r["lang"] for r in rows])


def language(text: Column, network: ByteNetwork | None) -> Column:
    """A struct of the likeliest ``language`` of a text and its ``score`` from 0 to 1.

    A text that is null or has no letter is ``und`` with score 0, and so is
    every text if no language has been learned.
    """
    unknown = F.struct(F.lit(UNKNOWN).alias("language"), F.lit(0.0).alias("score"))
    if network is None:
        return unknown
    tables = network.pair_tables

    def identify(texts: pa.Array) -> pa.Array:
        both = tables()
        best, scores = [], []
        for start in range(0, len(texts), 256):
            shares = predict(network, both, [t or b"" for t in texts[start:start + 256].to_pylist()])
            best.append(shares.argmax(axis=1))
            scores.append(shares.max(axis=1).astype(np.float64))
        names = pa.array(network.languages, pa.string()).take(pa.array(np.concatenate(best)))
        return pa.StructArray.from_arrays([names, pa.array(np.concatenate(scores))], ["language", "score"])

    found = text_udf(identify, _PREDICTED)(text.cast("binary"))
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), found).otherwise(unknown)
