"""Connected components against union-find, on made-up links."""

import random

from deskstat.operators import graph
from deskstat.operators.graph import connected_components
from deskstat.session import cut_lineage


def test_components_match_union_find(spark):
    draw = random.Random(1)
    edges = [(draw.randrange(150), draw.randrange(150)) for _ in range(110)] + [(n, n + 1) for n in range(200, 240)]
    root = {n: n for e in edges for n in e}
    for _ in root:
        for a, b in edges:
            root[a] = root[b] = min(root[a], root[b])
    linked = {n for a, b in edges if a != b for n in (a, b)}
    frame = spark.createDataFrame([*edges, (None, 3)], "a bigint, b bigint")
    assert dict(map(tuple, connected_components(frame).collect())) == {n: root[n] for n in linked}
    assert connected_components(frame.limit(0)).count() == 0


def test_long_chains_take_few_rounds(spark, monkeypatch):
    rounds = []

    def counted(df, name):
        rounds.append(name)
        return cut_lineage(df, name)
    monkeypatch.setattr(graph, "cut_lineage", counted)
    chain = spark.range(10_000).selectExpr("id AS a", "id + 1 AS b")
    assert connected_components(chain).where("component != 0").isEmpty()
    assert len(rounds) <= 20
