"""Repeated passages against a search over every run of bytes, on made-up rows."""

import random

import numpy as np
import pytest

from deskstat.llm import repeated_passages, suffix_blocks
from deskstat.llm.repeated_passages import drop_repeated_passages
from deskstat.llm.suffix_blocks import repeats

DOCS = "doc_id bigint, text string, kept string, first int"


def expected(rows, length):
    """The removed spans of each document, from all runs of ``length`` bytes."""
    seen, result = set(), {}
    for doc_id, text in sorted(rows):
        data = text.encode()
        gone = np.zeros(len(data) + 1, bool)
        for at in range(len(data) - length + 1):
            run = data[at:at + length]
            if run in seen:
                gone[at:at + length] = True
            seen.add(run)
        edges = np.flatnonzero(np.diff(gone.astype(int), prepend=0))
        result[doc_id] = list(zip(edges[::2].tolist(), (edges[1::2] - edges[::2]).tolist(), strict=True))
    return result


def made_up_rows(seed, count=60):
    draw = random.Random(seed)
    letters = "ab cdé😀"
    shared = ["".join(draw.choices(letters, k=draw.randint(60, 400))) for _ in range(6)]
    rows = []
    for doc_id in range(count):
        parts = [draw.choice(shared) if draw.random() < 0.5 else "".join(draw.choices(letters, k=draw.randint(0, 150)))
                 for _ in range(draw.randint(0, 5))]
        rows.append((doc_id, "".join(parts)))
    rows += [(1000, "x" * 700), (1001, "ab" * 300), (1002, rows[7][1]), (1003, ""), (1004, "short"), (1005, "short"),
             (1006, "x" * 99), (1007, "y" * 100 + "z" + "y" * 100)]
    draw.shuffle(rows)
    return rows


@pytest.mark.parametrize("surroundings, broadcast", [(25_000, 2**26), (3, 0)])
def test_removes_what_starts_earlier(spark, monkeypatch, surroundings, broadcast):
    monkeypatch.setattr(repeated_passages, "SURROUNDINGS", surroundings)
    monkeypatch.setattr(repeated_passages, "BROADCAST_BYTES", broadcast)
    monkeypatch.setattr(repeated_passages, "_CHUNK", 1000)
    rows = made_up_rows(surroundings)
    docs = spark.createDataFrame([(*row, "x", 1) for row in rows], DOCS)
    found = drop_repeated_passages(docs, 100).collect()
    wanted, texts = expected(rows, 100), dict(rows)
    assert len(found) == len(rows)
    assert sum(map(len, wanted.values())) > 40
    for row in found:
        data = texts[row["doc_id"]].encode()
        assert [tuple(span) for span in row["removed"]] == wanted[row["doc_id"]], row["doc_id"]
        assert row["n_bytes"] == len(data)
        kept = bytearray(data)
        for start, size in reversed(wanted[row["doc_id"]]):
            del kept[start:start + size]
        assert bytes(row["kept"]) == kept


def test_odd_rows(spark):
    long = "".join(random.Random(1).choices("abcdef", k=150))
    rows = [(None, long), (None, long), (5, long), (5, long), (6, None), (7, " "), (5, None), (None, None)]
    found = drop_repeated_passages(spark.createDataFrame([(*row, None, None) for row in rows], DOCS), 100).collect()
    assert sorted((r["doc_id"] or 0, r["n_bytes"], len(r["kept"])) for r in found) == [
        (0, 0, 0), (0, 150, 0), (0, 150, 0), (5, 0, 0), (5, 150, 150), (5, 150, 150), (6, 0, 0), (7, 1, 1)]
    assert drop_repeated_passages(spark.createDataFrame([], DOCS), 100).count() == 0
    with pytest.raises(ValueError):
        drop_repeated_passages(spark.createDataFrame([], DOCS), 10)


@pytest.mark.parametrize("bucket", [40, 10**6])
def test_suffix_blocks_find_every_repeat(monkeypatch, bucket):
    monkeypatch.setattr(suffix_blocks, "BUCKET", bucket)
    draw = np.random.default_rng(3)
    for letters in (1, 2, 3):
        for length in (33, 100, 140):
            base = draw.integers(0, letters, 600, np.uint8).tobytes()
            text = base + base[150:] + bytes([9]) + base[:200] * 2
            starts = np.arange(len(text) - length + 1)
            seen, wanted = set(), []
            for at in starts:
                wanted.append(text[at:at + length] in seen)
                seen.add(text[at:at + length])
            assert repeats(text, starts, length).tolist() == wanted


def test_every_distance_meets_in_the_cover():
    differences = {(a - b) % suffix_blocks.PERIOD for a in suffix_blocks.COVER for b in suffix_blocks.COVER}
    assert differences == set(range(suffix_blocks.PERIOD))
