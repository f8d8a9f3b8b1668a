"""Pointer doubling against following parents one at a time, on made-up forests."""

import random

import pytest

from deskstat.operators import tree


def links(spark, parents):
    return spark.createDataFrame(list(parents.items()), "node long, parent long")


def marks(spark, nodes):
    return spark.createDataFrame([(node,) for node in nodes], "node long")


def way_up(parents, node):
    while node in parents:
        yield node
        node = parents[node]


def test_random_forest(spark):
    draw = random.Random(5)
    parents = {node: draw.choice([None, -7, *[max(node - draw.randint(1, 9), 0)] * 20]) for node in range(1, 200)}
    marked = set(draw.sample(sorted(parents), 25))
    pairs = [(node, above, steps) for node in parents for steps, above in enumerate(way_up(parents, node))]
    assert sorted(map(tuple, tree.ancestors(links(spark, parents)).collect())) == sorted(pairs)
    nearest = {node: (node, above, steps) for node, above, steps in reversed(pairs) if steps and above in marked}
    found = tree.nearest_marked(links(spark, parents), marks(spark, marked))
    assert sorted(map(tuple, found.collect())) == sorted(nearest.values())


def test_joins_grow_with_the_logarithm_of_the_depth(spark, monkeypatch):
    rounds, write = [], tree.cut_lineage
    monkeypatch.setattr(tree, "cut_lineage", lambda df, name: rounds.append(name) or write(df, name))
    found = tree.nearest_marked(links(spark, {node: node - 1 for node in range(1, 1001)}), marks(spark, [0]))
    assert sorted(map(tuple, found.collect())) == [(node, 0, node) for node in range(1, 1001)]
    assert len(rounds) == 10


def test_circles_end(spark):
    circling = links(spark, {1: None, 2: 1, 3: 4, 4: 5, 5: 3, 6: 5})
    assert [tuple(row) for row in tree.nearest_marked(circling, marks(spark, [1])).collect()] == [(2, 1, 1)]
    with pytest.raises(ValueError, match="3 is its own ancestor"):
        tree.ancestors(circling)


def test_no_nodes(spark):
    assert tree.ancestors(links(spark, {})).count() == 0
    assert tree.nearest_marked(links(spark, {}), marks(spark, [])).count() == 0
