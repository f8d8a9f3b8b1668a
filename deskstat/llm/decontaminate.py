"""Finds test items inside documents, up to a share of changed characters.

An item that may differ in k characters is cut into k+1 pieces; wherever it
occurs, one piece is unchanged. Exact hits of pieces point to the places to
look at, and the bit-parallel edit distance of Myers decides there. Between
piece and item lie halves, quarters and so on, each with its part of the
errors, so that most chance hits are thrown out after a few characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskstat.llm.text import text_udf
from deskstat.session import cut_lineage

ERROR_PERCENT = 10
# Items searched for in one pass over the documents, by count and length.
BLOCK_ITEMS = 5_000
BLOCK_CHARS = 2_000_000

_FOUND = "array<struct<item_id: bigint, errors: int>>"


def normalised(text: str) -> str:
    """Lower-case text with single spaces."""
    return " ".join(text.lower().split())


def edit_distance(pattern: str, text: str) -> int:
    """Fewest edits that turn the pattern into some part of the text (Myers 1999)."""
    masks: dict[str, int] = {}
    for at, char in enumerate(pattern):
        masks[char] = masks.get(char, 0) | 1 << at
    full, last = (1 << len(pattern)) - 1, 1 << (len(pattern) - 1)
    up, down, score = full, 0, len(pattern)
    best = score
    for char in text:
        equal = masks.get(char, 0)
        changed = equal | down
        equal |= ((equal & up) + up) ^ up
        plus = down | (~(equal | up) & full)
        minus = up & equal
        if plus & last:
            score += 1
        elif minus & last:
            score -= 1
            if score < best:
                best = score
        plus, minus = plus << 1 & full, minus << 1 & full
        up, down = minus | (~(changed | plus) & full), plus & changed
    return best


def whole_words(text: str, start: int, end: int) -> bool:
    """Whether a part of a text neither starts nor ends inside a word."""
    return not any(0 < at < len(text) and text[at - 1].isalnum() and text[at].isalnum() for at in (start, end))


@dataclass(frozen=True)
class Part:
    """A part of an item with its share of the errors, and the part it is half of."""

    item: int
    text: str
    start: int
    errors: int
    whole: Part | None


def pieces(item: int, text: str, errors: int) -> Iterator[Part]:
    """The errors+1 smallest parts of an item."""
    def halve(part: Part) -> Iterator[Part]:
        if part.errors == 0:
            yield part
            return
        count = part.errors + 1
        cut = len(part.text) * (count // 2) // count
        for text, start, own in ((part.text[:cut], part.start, count // 2),
                                 (part.text[cut:], part.start + cut, count - count // 2)):
            yield from halve(Part(item, text, start, own - 1, part))
    return halve(Part(item, text, 0, errors, None))


@dataclass(frozen=True)
class ItemFinder:
    """Searches texts for a block of items, given as (id, text) rows.

    Items under ``word_chars`` characters are found unchanged and as whole words only.
    """

    items: tuple[tuple[int, str], ...]
    error_percent: int
    word_chars: int = 0

    @lru_cache(maxsize=1)
    def automaton(self) -> ahocorasick.Automaton:
        """Built once by each worker, for all its batches."""
        parts: dict[str, list[Part]] = {}
        for item, text in self.items:
            errors = len(text) * self.error_percent // 100 if len(text) >= self.word_chars else 0
            for part in pieces(item, text, errors):
                parts.setdefault(part.text, []).append(part)
        found = ahocorasick.Automaton()
        for text, own in parts.items():
            found.add_word(text, own)
        found.make_automaton()
        return found

    def search(self, automaton: ahocorasick.Automaton, text: str) -> dict[int, int]:
        """The items in a text, each with its errors where it has the fewest."""
        text = normalised(text)
        found: dict[int, int] = {}
        tried: dict[tuple[int, int], int] = {}
        for end, parts in automaton.iter(text):
            for part in parts:
                if found.get(part.item) == 0:
                    continue
                begin = end + 1 - len(part.text) - part.start  # where the item would begin
                errors, step = 0, part.whole
                if step is None and len(part.text) < self.word_chars and not whole_words(text, begin, end + 1):
                    continue
                while step is not None:
                    place = (id(step), begin)
                    if place not in tried:
                        at = begin + step.start
                        near = text[max(0, at - step.errors):at + len(step.text) + step.errors]
                        tried[place] = edit_distance(step.text, near)
                    errors = tried[place]
                    if errors > step.errors:
                        break
                    step = step.whole
                else:
                    found[part.item] = min(errors, found.get(part.item, errors))
        return found


def _blocks(items: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple[int, str]]]:
    block, size = [], 0
    for row in items.select(id_col, text_col).where(f"`{text_col}` is not null").toLocalIterator():
        text = normalised(row[1])
        if row[0] is None or not text:
            continue
        block.append((row[0], text))
        size += len(text)
        if len(block) >= BLOCK_ITEMS or size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def items_in(text: Column, finder: ItemFinder) -> Column:
    """An array of the items in a text and their errors; empty for a null text."""
    def search(texts: pa.Array) -> pa.Array:
        automaton = finder.automaton()
        return pa.array([[{"item_id": item, "errors": errors} for item, errors in
                          sorted(finder.search(automaton, text.as_py() or "").items())] for text in texts],
                        pa.list_(pa.struct([("item_id", pa.int64()), ("errors", pa.int32())])))
    return text_udf(search, _FOUND)(text)


def find_items(docs: DataFrame, items: DataFrame, error_percent: int = ERROR_PERCENT,
               id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id",
               item_text_col: str = "text", word_chars: int = 0) -> DataFrame:
    """Every test item that a document holds, with its number of changed characters.

    Returns ``doc_id, item_id, errors``, one row for each document and item,
    with the errors of the best match.
    Case and white space do not count. Items under ``word_chars`` characters
    are found unchanged and as whole words only; by default all are searched
    for alike, inside words, too. Null texts hold nothing; null or blank items
    and items without an id are not searched for. Repeated rows are judged each
    on its own, so they repeat in the result. Items are taken in blocks of
    bounded size, each with a pass over the documents, so any number of them
    can be searched for.
    """
    found = None
    for number, block in enumerate(_blocks(items, item_id_col, item_text_col)):
        hits = (docs.select(F.col(id_col).alias("doc_id"), F.explode(
            items_in(F.col(text_col), ItemFinder(tuple(block), error_percent, word_chars))).alias("hit"))
            .select("doc_id", "hit.item_id", "hit.errors"))
        if number:
            hits = cut_lineage(hits, "items")
        found = hits if found is None else found.unionByName(hits)
    if found is None:
        return docs.where(F.lit(False)).select(
            F.col(id_col).alias("doc_id"), F.lit(0).cast("bigint").alias("item_id"), F.lit(0).alias("errors"))
    return found


def drop_contaminated(docs: DataFrame, items: DataFrame, error_percent: int = ERROR_PERCENT, text_col: str = "text",
                      item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` in which ``find_items`` finds nothing, with all their columns.

    Each row is judged by its own text, so ids may be null or repeat. Null texts stay.
    """
    for number, block in enumerate(_blocks(items, item_id_col, item_text_col)):
        if number:
            docs = cut_lineage(docs, "uncontaminated")
        docs = docs.where(F.size(items_in(F.col(text_col), ItemFinder(tuple(block), error_percent, 0))) == 0)
    return docs
