"""Walks up a forest by pointer doubling.

A forest is given as ``node, parent`` rows, one for each node. Every round
joins what is known about a node with what is known about its farthest known
ancestor, so the distance covered doubles: a tree 1,000 levels deep takes ten
joins. Each round is written to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskstat.session import cut_lineage


def nearest_marked(links: DataFrame, marked: DataFrame) -> DataFrame:
    """``node, ancestor, steps`` for each node below a ``marked`` one, to the nearest such.

    A round holds one row for each node, however deep the tree. Nodes whose
    way up ends, or goes round in a circle, without a marked node have no row.
    """
    goals = marked.select(F.col("node").alias("ancestor"), F.lit(True).alias("arrived"))
    known = (links.select("node", F.col("parent").alias("ancestor"), F.lit(1).alias("steps"))
             .join(goals, "ancestor", "left").fillna(False, ["arrived"]).select("node", "ancestor", "steps", "arrived"))
    reach = 1
    while True:
        ahead = known.toDF("ancestor", "next", "more", "arrives")
        jumped = known.where(~F.col("arrived")).join(ahead, "ancestor").select(
            "node", "next", F.col("steps") + F.col("more"), "arrives")
        known = cut_lineage(known.where("arrived").union(jumped), "tree-pointers")
        reach *= 2
        # Whoever is further below a marked node has an ancestor exactly this far below it.
        on_the_way, farthest = known.agg(F.count_if(~F.col("arrived")), F.max(F.when(F.col("arrived"), F.col("steps")))).first()
        if not on_the_way or farthest != reach:
            return known.where("arrived").drop("arrived")


def ancestors(links: DataFrame) -> DataFrame:
    """``node, ancestor, steps`` for each node and everything above it, itself included at 0 steps.

    A parent that isn't a node is nobody's ancestor. Each pair is made once,
    and only a round's new pairs are written. Raises ``ValueError`` if a node
    is its own ancestor.
    """
    itself = links.select("node", F.col("node").alias("ancestor"), F.lit(0).alias("steps"))
    known = (links.select("node", F.col("parent").alias("ancestor"), F.lit(1).alias("steps"))
             .join(itself.select("ancestor"), "ancestor", "left_semi").select("node", "ancestor", "steps"))
    reach = 1
    while True:
        further = cut_lineage(
            known.where(F.col("steps") == reach).join(known.toDF("ancestor", "next", "more"), "ancestor")
            .select("node", F.col("next").alias("ancestor"), (F.col("steps") + F.col("more")).alias("steps")),
            "tree-ancestors")
        known, reach = known.union(further), reach * 2
        circling, farthest = further.agg(F.min(F.when(F.col("node") == F.col("ancestor"), F.col("node"))), F.max("steps")).first()
        if circling is not None:
            raise ValueError(f"{circling} is its own ancestor")
        if farthest != reach:
            return itself.union(known)
