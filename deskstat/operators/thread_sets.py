"""Distinct queries of any set of months, and what two periods have in common.

A query that runs over several months counts once, so each month keeps the set
of its threads, in a form that merges:

- as bitmaps over dense thread numbers, which give exact counts and take a bit a thread;
- as theta sketches, which need no numbering and have a fixed size, for estimates.

Periods are a table of ``period`` and month, one row for each month of a period.
Their months need not follow each other, and periods may overlap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskstat.session import bounded_broadcast, cut_lineage

# The new threads of one month are numbered in this many parts, each by a task of its own.
NUMBERING_PARTS = 64
# log2 of the hashes that a theta sketch keeps: it is exact below 2^14 threads,
# and its standard error is about 0.8% above.
THETA_LG_SIZE = 14

# Rows without a ticket id count as one query, which no thread's number stands for.
_NO_TICKET = 1


def number_threads(rows: DataFrame, keys: list[str], month: str, known: DataFrame | None = None) -> DataFrame:
    """``keys, thread_key, number`` of the threads in ``rows`` that ``known`` hasn't numbered.

    Numbers of each key go on from the last known one, or from 1, without gaps.
    They rise with a thread's first month, so a month's threads fall into few
    bitmaps. Each part is numbered alone and moved by the size of those before
    it: no task sorts all threads of a mailbox.
    """
    new = rows.where("thread_key is not null").groupBy(*keys, "thread_key").agg(F.min(month).alias("since"))
    if known is not None:
        new = new.join(known, [*keys, "thread_key"], "left_anti")
    new = cut_lineage(new.withColumn("part", F.pmod(F.xxhash64("thread_key"), F.lit(NUMBERING_PARTS))), "new_threads")
    part = [*keys, "since", "part"]
    so_far = F.sum("size").over(Window.partitionBy(*keys).orderBy("since", "part"))
    offsets = new.groupBy(*part).agg(F.count("*").alias("size")).select(*part, (so_far - F.col("size")).alias("offset"))
    if known is not None:
        last = known.groupBy(*keys).agg(F.max("number").alias("last"))
        offsets = offsets.join(last, keys, "left").select(
            *part, (F.col("offset") + F.coalesce("last", F.lit(0))).alias("offset"))
    within = F.row_number().over(Window.partitionBy(*part).orderBy("thread_key"))
    return (new.withColumn("within", within).join(offsets, part)
            .select(*keys, "thread_key", (F.col("offset") + F.col("within")).alias("number")))


def monthly_bitmaps(rows: DataFrame, numbers: DataFrame, keys: list[str], month: str) -> DataFrame:
    """``keys, month, kind, bucket, bitmap``: the numbered threads that count in each month.

    A bitmap holds one bucket of 32,768 numbers. Messages are folded into their
    thread's month first, so a thread with very many of them is one row of the join.
    """
    ticket = F.col("ticket_id").isNotNull()
    counts_as = {"threads": F.lit(True), "tickets": ticket, "media": F.col("is_media"),
                 "crm": ticket & F.col("is_final_reply") & F.col("is_crm")}
    seen = (rows.where("thread_key is not null").groupBy(*keys, "thread_key", month)
            .agg(*(F.bool_or(counts).alias(kind) for kind, counts in counts_as.items())))
    kinds = F.array_compact(F.array(*(F.when(F.col(kind), F.lit(kind)) for kind in counts_as)))
    members = seen.join(numbers, [*keys, "thread_key"]).select(*keys, month, F.explode(kinds).alias("kind"), "number")
    without_ticket = rows.where(~ticket).select(
        *keys, month, F.lit("no_ticket").alias("kind"), F.lit(_NO_TICKET).cast("bigint").alias("number")).distinct()
    return (members.unionByName(without_ticket)
            .groupBy(*keys, month, "kind", F.bitmap_bucket_number("number").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("bitmap")))


def distinct_counts(bitmaps: DataFrame, periods: DataFrame, keys: list[str], month: str) -> DataFrame:
    """Exact distinct counts of each period that has messages, as the yearly report defines them.

    Returns ``keys, period, threads, distinct_queries, distinct_tickets, media_queries, crm_queries``.
    """
    merged = (bitmaps.join(bounded_broadcast(periods.select("period", month)), month)
              .groupBy(*keys, "period", "kind", "bucket").agg(F.bitmap_count(F.bitmap_or_agg("bitmap")).alias("n")))

    def total(*kinds: str) -> Column:
        return F.sum(F.when(F.col("kind").isin(*kinds), F.col("n")).otherwise(0))
    return merged.groupBy(*keys, "period").agg(
        total("threads").alias("threads"), total("tickets", "no_ticket").alias("distinct_queries"),
        total("tickets").alias("distinct_tickets"), total("media").alias("media_queries"),
        total("crm").alias("crm_queries"))


def monthly_sketches(rows: DataFrame, keys: list[str], month: str, lg_size: int = THETA_LG_SIZE) -> DataFrame:
    """``keys, month, sketch``: a theta sketch of the threads that have messages in each month."""
    return (rows.where("thread_key is not null").groupBy(*keys, month)
            .agg(F.theta_sketch_agg("thread_key", lg_size).alias("sketch")))


def overlap(sketches: DataFrame, periods: DataFrame, pairs: DataFrame, keys: list[str], month: str,
            lg_size: int = THETA_LG_SIZE) -> DataFrame:
    """Estimated threads in both periods of each of ``pairs``, given as ``period, later_period``.

    Returns ``keys, period, later_period``, with ``continued`` (in both), ``ended``
    (in the first only) and ``started`` (in the later only). A period without
    threads counts as empty; a pair of two such has no row. Errors are a share
    of the threads in either period, so a very small overlap is told poorly.
    """
    merged = cut_lineage(sketches.join(bounded_broadcast(periods.select("period", month)), month)
                         .groupBy(*keys, "period").agg(F.theta_union_agg("sketch", lg_size).alias("sketch")),
                         "period_sketches")
    pairs = bounded_broadcast(pairs.select("period", "later_period").distinct())
    pair = [*keys, "period", "later_period"]
    both = (merged.toDF(*keys, "period", "earlier").join(pairs, "period")
            .join(merged.toDF(*keys, "later_period", "later").join(pairs, "later_period"), pair, "full_outer"))

    def size(*sketches: Column | str) -> Column:
        return F.coalesce(*map(F.theta_sketch_estimate, sketches), F.lit(0)).cast("bigint")
    return both.select(
        *pair, size(F.theta_intersection("earlier", "later")).alias("continued"),
        size(F.theta_difference("earlier", "later"), "earlier").alias("ended"),
        size(F.theta_difference("later", "earlier"), "later").alias("started"))
