"""Since when each thread waits for the desk's reply, as it was known on each day.

Mail is often exported long after it was sent, so what is known of a thread
changes from day to day: a late message can show that it has waited longer, and
a late reply that it hasn't. ``asks`` (mail from outside the desk) and
``replies`` (final replies) both have ``mailbox, thread_key, sent_at, known_on``.

Messages are only joined and aggregated. Windows run over one row a day of a
thread, so even a thread with most of the mail is never sorted in one task.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskstat.operators.inbound import THREAD

ALERT_KEYS = [*THREAD, "waiting_since"]

_DAWN, _NEVER = date(1900, 1, 1), date(9999, 1, 1)


def waiting_periods(asks: DataFrame, replies: DataFrame) -> DataFrame:
    """``waiting_since`` of each thread on the days from ``start`` to before ``end``.

    It is the earliest known ask sent after the last known reply; a reply sent
    in the same second answers. Days on which a thread doesn't wait have no
    row. Repeated messages change nothing.
    """
    # Between two days that bring replies, the last known reply stays the same.
    by_day = Window.partitionBy(*THREAD).orderBy("since")
    unanswered_at_first = asks.select(*THREAD, F.lit(_DAWN).alias("since"))
    stretches = (replies.select(*THREAD, F.col("known_on").alias("since"), "sent_at")
                 .unionByName(unanswered_at_first, allowMissingColumns=True)
                 .groupBy(*THREAD, "since").agg(F.max("sent_at").alias("sent_at"))
                 .select(*THREAD, "since", F.coalesce(F.lead("since").over(by_day), F.lit(_NEVER)).alias("until"),
                         F.max("sent_at").over(by_day).alias("replied_at")))
    in_stretch = Window.partitionBy(*THREAD, "until").orderBy("start")
    return (asks.join(stretches, THREAD)
            .where((F.col("known_on") < F.col("until"))
                   & (F.col("replied_at").isNull() | (F.col("sent_at") > F.col("replied_at"))))
            .groupBy(*THREAD, "until", F.greatest("known_on", "since").alias("start"))
            .agg(F.min("sent_at").alias("sent_at"))
            .select(*THREAD, F.min("sent_at").over(in_stretch).alias("waiting_since"),
                    "start", F.least(F.lead("start").over(in_stretch), F.col("until")).alias("end")))


def overdue(periods: DataFrame, days: int, after: date | None, through: date) -> DataFrame:
    """Each wait that is ``days`` old on a day after ``after`` and up to ``through``; ``alerted_on`` is the first."""
    due = F.greatest(F.col("start"), F.date_add(F.to_date("waiting_since"), days),
                     F.date_add(F.lit(after).cast("date"), 1))
    return (periods.withColumn("due", due).where((F.col("due") < F.col("end")) & (F.col("due") <= F.lit(through)))
            .groupBy(*ALERT_KEYS).agg(F.min("due").alias("alerted_on")))


def unanswered(asks: DataFrame, replies: DataFrame, through: date) -> DataFrame:
    """The asks that no reply known by ``through`` answers, each once. No other can make a thread wait later."""
    last = replies.where(F.col("known_on") <= F.lit(through)).groupBy(*THREAD).agg(F.max("sent_at").alias("replied_at"))
    return (asks.join(last, THREAD, "left").where(F.col("replied_at").isNull() | (F.col("sent_at") > F.col("replied_at")))
            .groupBy(*THREAD, "sent_at").agg(F.min("known_on").alias("known_on")))
