"""Queries that reach a desk: who sends them, which wait for its reply, and who answers.

All read one row per message with ``mailbox``, ``thread_key``, ``sent_at`` and
``is_own``, which marks the desk's own mail. A thread is all messages of one
mailbox with the same thread key, in whatever archive year they are filed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskstat.functions.timefmt import business_days, turnaround_seconds
from deskstat.session import bounded_broadcast

THREAD = ["mailbox", "thread_key"]


def open_queries(sent: DataFrame) -> DataFrame:
    """Threads with mail that came after the desk's last final reply, or with no reply at all.

    ``waiting_since`` is the earliest such message, which also gives the area
    and archive year; ``waiting_days`` counts weekdays from it up to the
    mailbox's latest message. A reply sent in the same second answers.
    """
    last_reply = (sent.where(F.col("is_final_reply") & F.col("thread_key").isNotNull())
                  .groupBy(*THREAD).agg(F.max("sent_at").alias("replied_at")))
    latest = bounded_broadcast(sent.where(F.col("thread_key").isNotNull())
                               .groupBy("mailbox").agg(F.max("sent_at").alias("latest")))
    waiting = (sent.where(~F.col("is_own") & F.col("thread_key").isNotNull())
               .join(last_reply, THREAD, "left")
               .where(F.col("replied_at").isNull() | (F.col("sent_at") > F.col("replied_at")))
               .groupBy(*THREAD).agg(
                   F.min(F.struct("sent_at", "message_id", "archive_year", "area")).alias("first"),
                   F.count("*").alias("unanswered")))
    days = business_days(F.to_date("first.sent_at"), F.to_date("latest"))
    return waiting.join(latest, "mailbox").select(
        *THREAD, "first.archive_year", "first.area", F.col("first.sent_at").alias("waiting_since"),
        "unanswered", days.alias("waiting_days"))


def queries_by_organisation(sent: DataFrame) -> DataFrame:
    """Threads per mail domain of whoever asked first, and how many the desk answered.

    A thread's query is its earliest message from outside the desk; case and
    outer spaces of addresses don't matter. Senders without ``@`` share the
    NULL domain. One aggregate per thread, so a huge thread costs one partial
    row per task.
    """
    final = F.col("is_final_reply")
    asked = F.struct("sent_at", "message_id", "archive_year", "sender")
    threads = sent.where(F.col("thread_key").isNotNull()).groupBy(*THREAD).agg(
        F.min(F.when(~F.col("is_own"), asked)).alias("query"),
        F.max(F.when(final, F.col("sent_at"))).alias("replied_at"),
        F.max(F.when(final & F.col("is_direct_reply"), F.col("sent_at"))).alias("direct_at"))
    requester = F.lower(F.trim("query.sender"))
    asked_at = F.col("query.sent_at")
    return (threads.where(F.col("query").isNotNull())
            .withColumn("requester", requester)
            .withColumn("domain", F.when(F.col("requester").contains("@"),
                                         F.substring_index("requester", "@", -1)))
            .groupBy("mailbox", F.col("query.archive_year").alias("archive_year"), "domain").agg(
                F.count("*").alias("queries"),
                F.count_distinct("requester").alias("requesters"),
                F.count_if(F.col("replied_at") >= asked_at).alias("answered"),
                F.count_if(F.col("direct_at") >= asked_at).alias("direct")))


def daily_backlog(sent: DataFrame) -> DataFrame:
    """Threads that start to wait, stop, and still wait, per mailbox and calendar day.

    A thread waits from a message from outside the desk to the next final
    reply; of messages sent in the same second, final replies come last.

    Messages of the same second and kind are one event, so a thread has a
    bounded number of events a day. Their order matters only within the day;
    between days, a thread's first and last event of each day tell the rest.
    So not even a thread with most of the mail is sorted in one task.
    """
    keyed = sent.where(F.col("thread_key").isNotNull())
    in_day = Window.partitionBy(*THREAD, "day").orderBy("sent_at", "is_final_reply")
    events = (keyed.where(~F.col("is_own") | F.col("is_final_reply"))
              .groupBy(*THREAD, F.to_date("sent_at").alias("day"), "sent_at", "is_final_reply").agg(F.count("*"))
              .withColumn("after_reply", F.lag("is_final_reply").over(in_day)))
    final = F.col("is_final_reply")
    order = F.struct("sent_at", "is_final_reply")
    days = events.groupBy(*THREAD, "day").agg(
        F.min(order)["is_final_reply"].alias("first_final"),
        F.max(order)["is_final_reply"].alias("last_final"),
        F.count_if(~final & F.col("after_reply")).alias("started"),
        F.count_if(final & ~F.col("after_reply")).alias("ended"))
    # Before its first event a thread doesn't wait, as after a final reply.
    earlier = F.coalesce(F.lag("last_final").over(Window.partitionBy(*THREAD).orderBy("day")), F.lit(True))
    changes = (days.withColumn("earlier_final", earlier).groupBy("mailbox", "day").agg(
        (F.sum("started") + F.count_if(~F.col("first_final") & F.col("earlier_final"))).alias("started"),
        (F.sum("ended") + F.count_if(F.col("first_final") & ~F.col("earlier_final"))).alias("ended")))
    calendar = (keyed.groupBy("mailbox").agg(F.to_date(F.min("sent_at")).alias("first"),
                                             F.to_date(F.max("sent_at")).alias("last"))
                .select("mailbox", F.explode(F.sequence("first", "last")).alias("day")))
    so_far = Window.partitionBy("mailbox").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (calendar.join(changes, ["mailbox", "day"], "left").fillna(0, ["started", "ended"])
            .withColumn("waiting", F.sum(F.col("started") - F.col("ended")).over(so_far)))


def area_answer_time(sent: DataFrame) -> DataFrame:
    """How long colleagues take to answer what a desk hands over, per archive and area.

    A handover is mail of the desk that isn't a final reply. Its answer is the
    thread's next later message from a colleague (``is_colleague``); handovers
    can share one. The search runs within the handover's day first, then over
    the first answers of the thread's later days, so no task sorts a whole
    thread. Sent times are whole seconds.
    """
    handover = F.col("is_own") & ~F.col("is_final_reply")
    second = F.hour("sent_at") * 3600 + F.minute("sent_at") * 60 + F.second("sent_at")
    # Latest first, so the frame of later messages only ever grows.
    later_in_day = (Window.partitionBy(*THREAD, "day").orderBy(F.desc("second"))
                    .rangeBetween(Window.unboundedPreceding, -1))
    later_days = (Window.partitionBy(*THREAD).orderBy(F.desc("day"))
                  .rowsBetween(Window.unboundedPreceding, -1))
    events = (sent.where(F.col("thread_key").isNotNull() & (handover | F.col("is_colleague")))
              .groupBy(*THREAD, F.to_date("sent_at").alias("day"), second.alias("second"), "sent_at",
                       "archive_year", "area")
              .agg(F.count_if(handover).alias("handovers"),
                   F.min(F.when(F.col("is_colleague"), F.col("sent_at"))).alias("answer"))
              .withColumn("same_day", F.min("answer").over(later_in_day)))
    next_days = (events.groupBy(*THREAD, "day").agg(F.min("answer").alias("answer"))
                 .select(*THREAD, "day", F.min("answer").over(later_days).alias("next_day")))
    answered_at = F.coalesce("same_day", "next_day")
    n = F.col("handovers")
    return (events.where(n > 0).join(next_days, [*THREAD, "day"])
            .withColumn("seconds", turnaround_seconds(F.col("sent_at"), answered_at))
            .groupBy("mailbox", "archive_year", "area").agg(
                F.sum(n).alias("handovers"),
                F.coalesce(F.sum(F.when(F.col("seconds").isNotNull(), n)), F.lit(0)).alias("answered"),
                F.sum(n * F.col("seconds")).alias("total"))
            .select("mailbox", "archive_year", "area", "handovers", "answered",
                    F.try_divide(F.col("total").cast("double"), F.col("answered")).alias("avg_seconds")))
