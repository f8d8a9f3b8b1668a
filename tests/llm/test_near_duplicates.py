"""Near-duplicate groups against a comparison of all pairs."""

import random
from itertools import combinations

import pytest

from deskstat.llm import near_duplicates as module


@pytest.mark.parametrize("id_type, name", [("string", "doc-{:03}".format), ("bigint", lambda n: 2 ** 62 + n)])
def test_groups_match_all_pairs_when_split_into_blocks(spark, monkeypatch, id_type, name):
    monkeypatch.setattr(module, "BLOCK_DOCUMENTS", 4)
    draw = random.Random(8)
    texts = []
    for family in range(3):
        words = [f"w{family}-{n}" for n in range(90)]
        for _ in range(12):
            for at in draw.sample(range(90), draw.choice([0, 1, 1, 1, 3])):
                words[at] = f"x{draw.random()}"
            texts.append(list(words))
    sets = [{tuple(words[at:at + 5]) for at in range(len(words) - 4)} for words in texts]
    group = list(range(len(texts)))
    for one, other in combinations(range(len(texts)), 2):
        if 100 * len(sets[one] & sets[other]) >= 80 * len(sets[one] | sets[other]):
            low, high = sorted((group[one], group[other]))
            group = [low if label == high else label for label in group]
    docs = spark.createDataFrame([(name(n), " ".join(words)) for n, words in enumerate(texts)], f"doc_id {id_type}, text string")
    found = {row["doc_id"]: row["component_id"] for row in module.near_duplicates(docs).collect()}
    assert found == {name(n): name(label) for n, label in enumerate(group)}
