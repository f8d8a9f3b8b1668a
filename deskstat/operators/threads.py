"""Thread spans and weekend-adjusted turnaround.

A thread is the set of report rows sharing a thread key within one archive
(or one mailbox archive). Spans are plain grouped aggregates, so partial
aggregation absorbs even a very large thread before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskstat.functions.timefmt import (
    business_days, days, duration_label, duration_text, turnaround_seconds,
    wall_elapsed_seconds,
)


def thread_spans(rows: DataFrame, keys: list[str], where: Column | None = None) -> DataFrame:
    """First and last sent time and message count per thread.

    Rows without a thread key, or outside ``where``, are left out.
    """
    kept = rows.where(F.col("thread_key").isNotNull())
    if where is not None:
        kept = kept.where(where)
    return kept.groupBy(*keys, "thread_key").agg(
        F.min("sent_at").alias("first_sent"),
        F.max("sent_at").alias("last_sent"),
        F.count("*").alias("messages"),
    )


def with_turnaround(spans: DataFrame) -> DataFrame:
    return spans.withColumn(
        "turnaround_seconds", turnaround_seconds(F.col("first_sent"), F.col("last_sent")))


def thread_business_days(spans: DataFrame, keys: list[str]) -> DataFrame:
    return spans.select(
        *keys, "thread_key",
        F.to_date("first_sent").alias("first_date"),
        F.to_date("last_sent").alias("last_date"),
        business_days(F.to_date("first_sent"), F.to_date("last_sent")).alias("business_days"),
    )


def thread_turnaround(spans: DataFrame, keys: list[str]) -> DataFrame:
    return spans.select(
        *keys, "thread_key",
        wall_elapsed_seconds(F.col("first_sent"), F.col("last_sent")).alias("elapsed_seconds"),
        business_days(F.to_date("first_sent"), F.to_date("last_sent")).alias("business_days"),
        turnaround_seconds(F.col("first_sent"), F.col("last_sent")).alias("turnaround_seconds"),
    )


def area_thread_spans(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Spans per (area, thread) over rows that are not direct replies.

    Media and ``Additional`` rows are included; a thread filed under two
    areas gives one span per area.
    """
    spans = thread_spans(rows, [*keys, "area"], where=~F.col("is_direct_reply"))
    return with_turnaround(spans).select(
        *keys, "area", "thread_key", "first_sent", "last_sent", "turnaround_seconds")


def media_turnaround(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Every media thread's turnaround, uncapped, zero-length threads included."""
    spans = with_turnaround(thread_spans(rows, keys, where=F.col("is_media")))
    return spans.select(
        *keys, "thread_key", "turnaround_seconds",
        duration_text(F.col("turnaround_seconds")).alias("turnaround_text"),
    )


def long_running_threads(rows: DataFrame, keys: list[str], scope: Column,
                         min_seconds: int) -> DataFrame:
    spans = with_turnaround(thread_spans(rows, keys, where=scope))
    return spans.where(F.col("turnaround_seconds") >= min_seconds).select(
        *keys, "thread_key", "first_sent", "last_sent", "turnaround_seconds")


def within_cap(turnaround: DataFrame, keys: list[str], caps: dict[str, int]) -> DataFrame:
    """Threads per band: all, zero-length, and strictly between 0 and each cap."""
    t = F.col("turnaround_seconds")
    return turnaround.groupBy(*keys).agg(
        F.count("*").alias("threads"),
        F.count_if(t == 0).alias("zero"),
        *[F.count_if((t > 0) & (t < cap)).alias(name) for name, cap in caps.items()],
    )


def reply_marks(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per thread: first and last inbound time, and the first final reply.

    Inbound messages are those that the desk did not send (``is_own``), so its
    notes to colleagues neither open nor reopen a thread. ``first_reply``
    is the earliest final reply's time and area; among replies sent in the
    same second, the first area by name wins, and a reply without an area
    only when no tied reply has one. One grouped aggregate, combined
    map-side, so a very large thread costs one partial row per task.
    """
    timed = rows.where(F.col("thread_key").isNotNull() & F.col("sent_at").isNotNull())
    final = F.col("is_final_reply")
    inbound = F.when(~final & ~F.col("is_own"), F.col("sent_at"))
    reply = F.struct(F.col("sent_at").alias("at"), F.col("area").isNull().alias("no_area"),
                     F.col("area").alias("area"))
    marks = timed.groupBy(*keys, "thread_key").agg(
        F.min(inbound).alias("first_inbound"),
        F.max(inbound).alias("last_inbound"),
        F.min(F.when(final, reply)).alias("_reply"),
    )
    return marks.select(*keys, "thread_key", "first_inbound", "last_inbound",
                        F.col("_reply.at").alias("first_reply_at"),
                        F.col("_reply.area").alias("reply_area"))


def reopen_rate(marks: DataFrame, keys: list[str]) -> DataFrame:
    """Answered threads per month of their first final reply, and how many reopened.

    A thread is reopened when an inbound message arrives after its first
    final reply.
    """
    answered = marks.where(F.col("first_reply_at").isNotNull())
    reopened = F.coalesce(F.col("last_inbound") > F.col("first_reply_at"), F.lit(False))
    out = answered.groupBy(*keys, F.month("first_reply_at").alias("month")).agg(
        F.count("*").cast("long").alias("answered_threads"),
        F.count_if(reopened).cast("long").alias("reopened_threads"),
    )
    return out.withColumn(
        "reopen_rate", F.col("reopened_threads").cast("double") / F.col("answered_threads"))


def response_times(marks: DataFrame, keys: list[str]) -> DataFrame:
    """Weekend-adjusted time from a thread's first inbound message to its first final reply.

    Only threads that an inbound message opens are measured: threads the
    desk started itself, or never answered, have no response time. Grouped
    by the area of the first reply.
    """
    opened = marks.where(F.col("first_reply_at").isNotNull()
                         & (F.col("first_inbound") <= F.col("first_reply_at")))
    t = turnaround_seconds(F.col("first_inbound"), F.col("first_reply_at"))
    out = opened.groupBy(*keys, F.col("reply_area").alias("area")).agg(
        F.count("*").cast("long").alias("threads"),
        F.floor(F.avg(t)).cast("long").alias("avg_seconds"),
        F.count_if(t <= days(1)).cast("long").alias("within_one_day"),
    )
    return out.withColumn("avg_label", duration_label(F.col("avg_seconds")))
