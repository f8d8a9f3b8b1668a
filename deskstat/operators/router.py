"""Suggest the business area of unfiled mail from the words of filed mail.

A multinomial naive Bayes model of each mailbox over the distinct words of its
messages' subject and body, with add-one smoothing. Training counts, per
mailbox and area, the filed messages that contain each word; a map-side partial
aggregate absorbs frequent words before the shuffle. Scoring joins each unfiled
message's words to its mailbox's model (broadcast when the model is within the
checked size, shuffled otherwise, where adaptive execution splits skewed
words). A message's score for area ``a`` is

    prior(a) - k * log(words(a) + vocabulary) + sum of log(1 + count(word, a))

over its ``k`` known words, the sum running over the words that ``a`` has
seen. A mailbox's areas are leaf folders of its own tree, so their parameters
are one short array per mailbox, and only areas of the message's own mailbox
are ever suggested.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskstat.session import bounded_broadcast, cut_lineage


def message_words(messages: DataFrame, *keys: str) -> DataFrame:
    """``keys`` and ``word``: the distinct lower-case words of subject and body."""
    text = F.lower(F.concat_ws(" ", F.col("subject"), F.col("body")))
    words = F.array_remove(F.array_distinct(F.split(text, r"[^\p{L}\p{N}]+")), "")
    return messages.select(*keys, F.explode(words).alias("word"))


def train(filed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each mailbox's word weights, and the parameters of its areas.

    ``filed`` has ``message_id``, ``mailbox``, ``area``, ``subject`` and
    ``body``. Returns (``mailbox``, ``word``, ``seen``), where ``seen`` lists the
    areas with the word and log(1 + their messages with it), and (``mailbox``,
    ``areas``), where ``areas`` lists area, prior and smoothing denominator.
    """
    counts = cut_lineage(message_words(filed, "mailbox", "area")
                         .groupBy("mailbox", "area", "word").agg(F.count("*").alias("n")), "router_words")
    model = counts.groupBy("mailbox", "word").agg(
        F.collect_list(F.struct("area", F.log1p("n").alias("weight"))).alias("seen"))
    vocabulary = counts.groupBy("mailbox").agg(F.count_distinct("word").alias("vocabulary"))
    filed_messages = filed.groupBy("mailbox").agg(F.count("*").alias("all_messages"))
    area_words = counts.groupBy("mailbox", "area").agg(F.sum("n").alias("area_words"))
    smoothed = F.coalesce("area_words", F.lit(0)) + F.coalesce("vocabulary", F.lit(0))
    areas = (filed.groupBy("mailbox", "area").agg(F.count("*").alias("messages"))
             .join(area_words, ["mailbox", "area"], "left")
             .join(vocabulary, "mailbox", "left")
             .join(filed_messages, "mailbox")
             .groupBy("mailbox").agg(F.collect_list(F.struct(
                 "area", (F.log("messages") - F.log("all_messages")).alias("prior"),
                 F.log(F.greatest(smoothed, F.lit(1))).alias("log_denominator"))).alias("areas")))
    return model, areas


def suggest(unfiled: DataFrame, model: DataFrame, areas: DataFrame) -> DataFrame:
    """Best area per unfiled message: ``message_id``, ``suggested_area``, ``score``.

    Without a known word the most frequent area wins; in a mailbox without
    filed mail the suggestion is NULL. Of equal scores the last area by name wins.
    """
    words = message_words(unfiled, "mailbox", "message_id")
    # The entry without an area counts the message's known words.
    known = F.array(F.struct(F.lit(None).cast("string").alias("area"), F.lit(1.0).alias("weight")))
    sums = (words.join(bounded_broadcast(model), ["mailbox", "word"])
            .select("message_id", F.inline(F.concat("seen", known)))
            .groupBy("message_id", "area").agg(F.sum("weight").alias("weight")))
    no_area = F.col("area").isNull()
    evidence = sums.groupBy("message_id").agg(
        F.max(F.when(no_area, F.col("weight"))).alias("k"),
        F.map_from_entries(F.collect_list(F.when(~no_area, F.struct("area", "weight")))).alias("evidence"))
    scores = F.transform("areas", lambda a: F.struct(
        (a["prior"] - F.coalesce("k", F.lit(0.0)) * a["log_denominator"]
         + F.coalesce(F.element_at("evidence", a["area"]), F.lit(0.0))).alias("score"),
        a["area"].alias("area")))
    return (unfiled.select("message_id", "mailbox")
            .join(evidence, "message_id", "left")
            .join(bounded_broadcast(areas), "mailbox", "left")
            .withColumn("best", F.array_max(scores))
            .select("message_id", F.col("best.area").alias("suggested_area"), "best.score"))


def accuracy(predicted: DataFrame, truth: DataFrame) -> float:
    """Share of messages whose suggested area is their filed area."""
    row = (predicted.join(truth.select("message_id", "area"), "message_id")
           .agg(F.avg((F.col("suggested_area") == F.col("area")).cast("double")).alias("a"))
           .first())
    return float(row["a"]) if row and row["a"] is not None else 0.0


def accuracy_by_mailbox(filed: DataFrame) -> DataFrame:
    """How often suggestions for held-out messages are right, next to always naming the top area.

    ``filed`` also has ``held_out``; the model learns from the other rows only.
    In a mailbox without these, nothing is suggested and every share is 0.
    """
    trained, tested = filed.where(~F.col("held_out")), filed.where("held_out")
    suggested = suggest(tested, *train(trained)).select("message_id", "suggested_area")
    counts = trained.groupBy("mailbox", "area").agg(F.count("*").alias("n"))
    # The most frequent area, and the first by name among equals.
    top = counts.groupBy("mailbox").agg(
        F.sum("n").alias("trained"), F.max("n").alias("most")).join(counts, "mailbox").where(
        F.col("n") == F.col("most")).groupBy("mailbox", "trained").agg(F.min("area").alias("top_area"))
    return (tested.select("message_id", "mailbox", "area").join(suggested, "message_id")
            .join(bounded_broadcast(top), "mailbox", "left")
            .groupBy("mailbox").agg(
                F.coalesce(F.max("trained"), F.lit(0)).alias("trained"),
                F.count("*").alias("tested"),
                F.count_if(F.col("suggested_area") == F.col("area")).alias("correct"),
                F.count_if(F.col("top_area") == F.col("area")).alias("_top"))
            .select("mailbox", "trained", "tested", "correct",
                    (F.col("correct") / F.col("tested")).alias("accuracy"),
                    (F.col("_top") / F.col("tested")).alias("baseline")))
