"""Whole conversations: connected components of messages linked by shared ids.

Two messages of one mailbox are linked when they share a ticket id or a
conversation id. Messages with the same two ids always belong together, so
the search runs over the distinct (mailbox, ticket id, conversation id)
pairs, each labelled with its smallest message id, and messages are labelled
once at the end. A conversation holding a large share of the mail thus shrinks
to its few pairs before any join.

Every id links its pairs to the smallest of them, and the components of these
links are found in a number of rounds that grows with the logarithm of the
longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskstat.operators import graph
from deskstat.session import cut_lineage

IDS = ["mailbox", "ticket_id", "conversation_id"]


def id_links(pairs: DataFrame) -> DataFrame:
    """(mailbox, node, pair) edges; ticket and conversation ids are kept apart."""
    nodes = F.array(
        F.when(F.col("ticket_id").isNotNull(), F.concat(F.lit("t:"), F.col("ticket_id"))),
        F.when(F.col("conversation_id").isNotNull(),
               F.concat(F.lit("c:"), F.col("conversation_id"))),
    )
    return (pairs.select("mailbox", "pair", F.explode(nodes).alias("node"))
            .where(F.col("node").isNotNull()))


def connected_components(messages: DataFrame) -> DataFrame:
    """``message_id``, ``mailbox``, ``component_id`` (smallest member id), ``component_size``.

    A message with neither id is a component of its own.
    """
    messages = cut_lineage(messages.select("message_id", *IDS), "component_messages")
    linked = F.col("ticket_id").isNotNull() | F.col("conversation_id").isNotNull()
    # A pair is named by its smallest message id, which no other pair holds.
    pairs = cut_lineage(messages.where(linked).groupBy(*IDS).agg(
        F.min("message_id").alias("pair"), F.count("*").alias("messages")), "component_pairs")
    edges = cut_lineage(id_links(pairs), "component_edges")
    first = edges.groupBy("mailbox", "node").agg(F.min("pair").alias("first"))
    links = edges.join(first, ["mailbox", "node"]).select("pair", "first")
    found = graph.connected_components(links).select(F.col("node").alias("pair"), "component")
    labelled = pairs.join(found, "pair", "left").withColumn("label", F.coalesce("component", "pair"))
    sized = labelled.groupBy("label").agg(F.sum("messages").alias("component_size"))
    found = labelled.join(sized, "label").select(*IDS, "label", "component_size")
    same_ids = [messages[c].eqNullSafe(found[c]) for c in IDS]
    return messages.join(found, same_ids, "left").select(
        messages["message_id"], messages["mailbox"],
        F.coalesce("label", "message_id").alias("component_id"),
        F.coalesce("component_size", F.lit(1)).cast("long").alias("component_size"))
