"""Byte-pair encoding by speculation: guess tokens greedily, check them in bulk.

Longest-match segmentation is nearly always what the merge rules give, and it
is right exactly when every two neighbouring tokens could have come to stand
side by side. Those checks run over arrays of token pairs; only words that
fail one are merged step by step.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from deskstat.llm.text import text_udf

# Words up to this length are merged together in one array.
SHORT_WORD = 32
_NO_RANK = np.iinfo(np.int64).max

# Words a worker keeps when its memory is full, which is at twice as many, and
# characters of text it splits at once.
REMEMBERED_WORDS = 150_000
SLICE_CHARS = 250_000

_ENCODED = "ids array<int>, decoded string"
# Stands before special tokens among remembered words. No word has white space.
_SPECIAL = " "


def _byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = (b for b in range(256) if b not in set(plain))
    return {b: chr(b) for b in plain} | {b: chr(256 + n) for n, b in enumerate(others)}


_BYTE_CHARACTER = _byte_characters()


class Vocabulary:
    """Tokens and merge rules of a lower-casing word BPE with end-of-word marks.

    ``definition`` is the text of a tokenizer JSON file whose words are split
    by one pattern and mapped to byte characters.
    """

    def __init__(self, definition: str):
        tokenizer = json.loads(definition)
        model = tokenizer["model"]
        ids, self.end = model["vocab"], model["end_of_word_suffix"]
        split = next(p for p in tokenizer["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = split["pattern"]["Regex"]
        self.special = {t["content"]: t["id"] for t in tokenizer["added_tokens"]}

        names = {i: t for t, i in [*ids.items(), *self.special.items()]}
        size = max(names) + 1
        self.names = [names.get(i, "") for i in range(size)]
        self.ranks = {}
        self.rank = np.full(size, -1, np.int64)
        self.left, self.right = np.zeros(size, np.int64), np.zeros(size, np.int64)
        for rank, merge in enumerate(model["merges"]):
            one, other = merge.split(" ") if isinstance(merge, str) else merge
            pair, made = (ids[one], ids[other]), ids[one + other]
            self.ranks[pair] = (rank, made)
            self.rank[made], self.left[made], self.right[made] = rank, *pair
        keys = np.array([a * size + b for a, b in self.ranks], np.int64)
        order = np.argsort(keys)
        self.pair_keys, self.pair_ranks = keys[order], order
        self.made = np.array([made for _, made in self.ranks.values()], np.int64)

        usable = self._reachable()
        self.symbols = ids
        self.last = {t.removesuffix(self.end): i for t, i in ids.items() if t.endswith(self.end) and usable[i]}
        self.inner = {t: i for t, i in ids.items() if not t.endswith(self.end) and usable[i]}
        self.longest = max(map(len, [*self.inner, *self.last]), default=1)
        self.definition = definition

    def __reduce__(self):
        """Travel as the definition; a worker reads it once, however many tasks bring it."""
        return _vocabulary, (self.definition,)

    def _reachable(self) -> np.ndarray:
        """Tokens that merging their own text gives back."""
        made = np.flatnonzero(self.rank >= 0)
        usable = np.ones(len(self.rank), bool)
        usable[made] = self.compatible(self.left[made], self.right[made], 2 * self.rank[made])
        for token in made[np.argsort(self.rank[made])]:
            usable[token] &= usable[self.left[token]] and usable[self.right[token]]
        return usable

    def compatible(self, left: np.ndarray, right: np.ndarray, before: np.ndarray | None = None) -> np.ndarray:
        """Whether merging leaves each pair of tokens as it is.

        Undoes merges on both sides of the border, latest first. If a merge
        across the border would have come before the one undone, the rules
        would have taken it. Equal merges go from left to right, so a merge
        across the border also precedes an equal one on its right.
        """
        result = np.ones(len(left), bool)
        open_ = np.arange(len(left))
        limit = np.full(len(left), 2 * len(self.rank), np.int64) if before is None else before.copy()
        while len(open_):
            wanted = left * len(self.rank) + right
            at = np.minimum(np.searchsorted(self.pair_keys, wanted), len(self.pair_keys) - 1)
            crossed = (self.pair_keys[at] == wanted) & (2 * self.pair_ranks[at] < limit)
            result[open_[crossed]] = False
            rank_left, rank_right = self.rank[left], self.rank[right]
            undo_left = rank_left > rank_right
            limit = np.where(undo_left, 2 * rank_left, 2 * rank_right + 1)
            left, right = (np.where(undo_left, self.right[left], left),
                           np.where(undo_left, right, self.left[right]))
            going = ~crossed & (np.maximum(rank_left, rank_right) >= 0)
            open_, left, right, limit = open_[going], left[going], right[going], limit[going]
        return result

    def guess(self, word: str) -> list[int]:
        """Longest tokens first, from the left; the last one ends the word."""
        tokens, start, end = [], 0, len(word)
        while True:
            token = self.last.get(word[start:]) if end - start <= self.longest else None
            if token is not None:
                return [*tokens, token]
            stop = min(end - 1, start + self.longest)
            while stop > start and (token := self.inner.get(word[start:stop])) is None:
                stop -= 1
            if token is None:
                return self.merge(word)
            tokens.append(token)
            start = stop

    def _split(self, word: str) -> list[int]:
        return [*map(self.symbols.__getitem__, word[:-1]), self.symbols[word[-1] + self.end]]

    def merge(self, word: str) -> list[int]:
        """Apply the merge rules to one word of any length, best rank first."""
        tokens = self._split(word)
        count = len(tokens)
        after, before = list(range(1, count + 1)), list(range(-1, count - 1))
        queue = []

        def offer(at: int) -> None:
            if at >= 0 and after[at] < count and (rule := self.ranks.get((tokens[at], tokens[after[at]]))):
                heapq.heappush(queue, (rule[0], at, rule[1], tokens[at], tokens[after[at]]))

        for at in range(count - 1):
            offer(at)
        while queue:
            _, at, made, one, other = heapq.heappop(queue)
            gone = after[at]
            if tokens[at] != one or gone >= count or tokens[gone] != other:
                continue
            tokens[at], tokens[gone] = made, -1
            after[at] = after[gone]
            if after[at] < count:
                before[after[at]] = at
            offer(before[at])
            offer(at)
        return [token for token in tokens if token >= 0]

    def merge_all(self, words: list[str]) -> list[list[int]]:
        """Apply the merge rules to many short words, one merge a word at a time."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        width = int(lengths.max(initial=1))
        tokens = np.full((len(words), width + 1), -1, np.int64)
        tokens[np.arange(width + 1) < lengths[:, None]] = np.fromiter(
            chain.from_iterable(map(self._split, words)), np.int64)
        ranks = self._ranks(tokens[:, :-1], tokens[:, 1:])
        active, places = np.arange(len(words)), np.arange(width + 1)
        result = tokens.copy()
        while len(active):
            at = ranks.argmin(axis=1)
            rows = np.arange(len(active))
            best = ranks[rows, at]
            done = best == _NO_RANK
            result[active[done]] = tokens[done]
            active, tokens, ranks, at, best = (x[~done] for x in (active, tokens, ranks, at, best))
            rows = rows[:len(active)]
            from_ = np.minimum(places + (places > at[:, None]), width)
            tokens = np.take_along_axis(tokens, from_, axis=1)
            tokens[:, -1] = -1
            tokens[rows, at] = self.made[best]
            ranks = np.take_along_axis(ranks, np.minimum(from_[:, :-1], width - 1), axis=1)
            ranks[:, -1] = _NO_RANK
            ranks[rows, at] = self._ranks(tokens[rows, at], tokens[rows, at + 1])
            left = np.maximum(at - 1, 0)
            ranks[rows, left] = self._ranks(tokens[rows, left], tokens[rows, left + 1])
        counts = (result >= 0).sum(axis=1)
        return [row[:n] for row, n in zip(result.tolist(), counts.tolist(), strict=True)]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of merging each pair, or _NO_RANK."""
        wanted = np.where(right >= 0, left * len(self.rank) + right, -1)
        at = np.minimum(np.searchsorted(self.pair_keys, wanted), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == wanted, self.pair_ranks[at], _NO_RANK)

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Token ids of words that are written in byte characters."""
        guesses = [self.guess(word) for word in words]
        flat = np.fromiter(chain.from_iterable(guesses), np.int64)
        ends = np.cumsum(np.fromiter(map(len, guesses), np.int64, len(guesses)))
        inside = np.ones(max(len(flat) - 1, 0), bool)
        inside[ends[:-1] - 1] = False
        pairs = np.flatnonzero(inside)
        distinct, which = np.unique(flat[pairs] * len(self.rank) + flat[pairs + 1], return_inverse=True)
        good = self.compatible(distinct // len(self.rank), distinct % len(self.rank))
        failed = np.unique(np.searchsorted(ends, pairs[~good[which]], side="right")).tolist()
        short = [word for word in failed if len(words[word]) <= SHORT_WORD]
        for word, exact in zip(short, self.merge_all([words[w] for w in short]), strict=True):
            guesses[word] = exact
        for word in failed:
            if len(words[word]) > SHORT_WORD:
                guesses[word] = self.merge(words[word])
        return guesses


class Memory:
    """Token ids of words, in flat arrays. When it is full, the half that was used lately stays."""

    def __init__(self):
        self.numbers: dict[str, int] = {}
        self.used = np.zeros(2 * REMEMBERED_WORDS, np.int64)
        self.starts, self.ids = np.zeros(1, np.int64), np.empty(0, np.int32)
        self.time = 0

    def add(self, words: list[str], tokens: list[list[int]]) -> None:
        counts = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self.numbers.update(zip(words, range(len(self.numbers), len(self.numbers) + len(words)), strict=True))
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(counts)])
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(tokens), np.int32, int(counts.sum()))])
        if len(self.numbers) > len(self.used):
            self.used = np.append(self.used, np.zeros(len(self.numbers), np.int64))

    def read(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and how many each word has."""
        self.time += 1
        numbers = np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))
        self.used[numbers] = self.time
        return self._take(numbers)

    def _take(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        counts = self.starts[numbers + 1] - self.starts[numbers]
        places = np.repeat(self.starts[numbers] - np.cumsum(counts) + counts, counts)
        return self.ids[places + np.arange(len(places))], counts

    def make_room(self) -> None:
        if len(self.numbers) <= 2 * REMEMBERED_WORDS:
            return
        kept = np.sort(np.argsort(-self.used[:len(self.numbers)], kind="stable")[:REMEMBERED_WORDS])
        words = list(self.numbers)
        self.ids, counts = self._take(kept)
        self.starts = np.concatenate([[0], np.cumsum(counts)])
        self.numbers = {words[old]: new for new, old in enumerate(kept.tolist())}
        self.used = np.append(self.used[kept], np.zeros(REMEMBERED_WORDS, np.int64))


class Encoder:
    """Encodes texts with a vocabulary and remembers the words it has met."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.pattern = regex.compile(vocabulary.words)
        self.special = regex.compile("(" + "|".join(map(regex.escape, vocabulary.special)) + ")")
        self.names = pa.array(vocabulary.names, pa.string())
        self.memory = Memory()
        self.memory.add([_SPECIAL + token for token in vocabulary.special], [[i] for i in vocabulary.special.values()])

    def encode(self, texts: list[str]) -> pa.ListArray:
        """The token ids of each text."""
        found = [self._words(text) for text in texts]
        words = list(chain.from_iterable(found))
        new = list(set(words).difference(self.memory.numbers))
        self.memory.add(new, self._learn(new))
        ids, counts = self.memory.read(words)
        self.memory.make_room()
        ends = np.concatenate([[0], np.cumsum(counts)])[np.cumsum([0, *map(len, found)])]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Token texts with spaces between them, as a tokenizer without a decoder gives them."""
        return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, self.names.take(ids.values)), " ")

    def _words(self, text: str) -> list[str]:
        """The words of a text in lower case, and special tokens on their own."""
        if not self.special.search(text):
            return self._plain_words(text)
        words = []
        for part in self.special.split(text):
            words += [_SPECIAL + part] if part in self.vocabulary.special else self._plain_words(part)
        return words

    def _plain_words(self, text: str) -> list[str]:
        if not text.isascii():
            # One letter at a time: a final sigma stays an ordinary one.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return self.pattern.findall(text.lower())

    def _learn(self, words: list[str]) -> list[list[int]]:
        special = [self.vocabulary.special.get(word[1:]) if word[0] == _SPECIAL else None for word in words]
        written = [word if word.isascii() and word.isprintable() else "".join(map(_BYTE_CHARACTER.__getitem__, word.encode()))
                   for word in words]
        return [found if token is None else [token]
                for token, found in zip(special, self.vocabulary.encode_words(written), strict=True)]


@lru_cache(maxsize=1)
def _vocabulary(definition: str) -> Vocabulary:
    return Vocabulary(definition)


@lru_cache(maxsize=1)
def _encoder(vocabulary: Vocabulary) -> Encoder:
    """This worker's encoder, whose remembered words outlive a task."""
    return Encoder(vocabulary)


def tokens(text: Column, vocabulary: Vocabulary) -> Column:
    """Encode a text column and decode it again: a struct of ``ids`` and ``decoded``.

    A null or blank text has no ids and decodes to an empty text. Special
    tokens spelled out in a text become their own ids.
    """
    def encode(texts: pa.Array) -> pa.Array:
        encoder = _encoder(vocabulary)
        ids, decoded = [pa.array([], pa.list_(pa.int32()))], [pa.array([], pa.string())]
        held, size = [], 0
        for at, text in enumerate(texts, start=1):
            held.append(text.as_py() or "")
            size += len(held[-1])
            if size >= SLICE_CHARS or at == len(texts):
                ids.append(encoder.encode(held))
                decoded.append(encoder.decode(ids[-1]))
                held, size = [], 0
        return pa.StructArray.from_arrays([pa.concat_arrays(ids), pa.concat_arrays(decoded)], ["ids", "decoded"])

    return text_udf(encode, _ENCODED, expanding=True)(text)


def read_vocabulary(spark: SparkSession, path: str) -> Vocabulary:
    """Read a tokenizer file from this machine or from any store that Spark reads."""
    if "://" in path:
        return Vocabulary(spark.read.text(path, wholetext=True).first()[0])
    with open(path, encoding="utf-8") as file:
        return Vocabulary(file.read())
