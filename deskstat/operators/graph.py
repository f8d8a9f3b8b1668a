"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskstat.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """Name each node's component by its smallest node.

    ``edges`` has two columns of one ordered type, in any direction, with
    repeats and loops allowed; edges with a null end are ignored. Returns
    ``node, component`` for every node of an edge between two different nodes.

    Each round links every node's larger neighbours to the smallest node in
    its neighbourhood, then its smaller ones, until all components are stars.
    Rounds are written as tables, so a lost executor never repeats them.
    """
    left, right = (F.col(f"`{name}`") for name in edges.columns)
    stars = cut_lineage(
        edges.select(F.greatest(left, right).alias("node"), F.least(left, right).alias("to"))
        .where(left.isNotNull() & right.isNotNull() & (left != right)).distinct(), "edges")
    while not _all_stars(stars):
        stars = cut_lineage(_link_smaller(_link_larger(stars)), "edges")
    roots = stars.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct()
    return stars.select("node", F.col("to").alias("component")).unionByName(roots)


def _all_stars(edges: DataFrame) -> bool:
    """True if every node has one edge down, to a node without one."""
    repeated = edges.groupBy("node").count().where("count > 1").select("node")
    chained = edges.join(edges.select(F.col("to").alias("node")).distinct(), "node", "left_semi")
    return repeated.unionByName(chained.select("node")).isEmpty()


def _link_larger(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node around it."""
    back = edges.select(F.col("to").alias("node"), F.col("node").alias("to"))
    both = edges.unionByName(back)
    lowest = both.groupBy("node").agg(F.min("to").alias("low"))
    return (back.join(lowest, "node")
            .select(F.col("to").alias("node"), F.least("node", "low").alias("to")).distinct())


def _link_smaller(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    lowest = edges.groupBy("node").agg(F.min("to").alias("low"))
    moved = (edges.join(lowest, "node").where("to > low")
             .select(F.col("to").alias("node"), F.col("low").alias("to")))
    return moved.unionByName(lowest.withColumnRenamed("low", "to")).distinct()
