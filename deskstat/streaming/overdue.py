"""Alerts for queries that have waited too long for the desk's reply, raised while mail streams in.

Items must arrive in order of ``exported_at``, which is the stream's clock. A
day is judged once a later day's item has arrived, since only then is all its
mail known; so it doesn't matter where batches begin and end. A wait falls due
by the clock alone, without new mail in its thread, and ``mark_time`` moves the
clock while nothing is exported.

From batch to batch only unanswered messages are carried on, beside a log of
each thread's last reply of a day. A batch reads what earlier ones wrote and
replaces nothing but its own rows, so running it again raises no alert twice.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from deskstat.config import DEFAULT_RULES, Rules
from deskstat.operators import waiting
from deskstat.operators.extract import extract, folder_map
from deskstat.operators.inbound import THREAD
from deskstat.operators.staged import narrow_report_rows
from deskstat.schemas import MAIL_ITEMS
from deskstat.session import bounded_broadcast, cut_lineage
from deskstat.sources.message_table import read_or_empty
from deskstat.streaming.extraction import StreamLayout, write_batch

OVERDUE_DAYS = 30

_MESSAGES = "mailbox string, thread_key string, sent_at timestamp_ntz, known_on date, batch_id int"
_ALERTS = "mailbox string, thread_key string, waiting_since timestamp_ntz, alerted_on date, batch_id int"


def start_alerts(spark: SparkSession, items: DataFrame, folders: DataFrame, book: DataFrame, desks: DataFrame,
                 layout: StreamLayout, days: int = OVERDUE_DAYS, rules: Rules = DEFAULT_RULES,
                 processing_time: str | None = None, scanned: DataFrame | None = None) -> StreamingQuery:
    """Watch the item stream ``items`` and write alerts into ``layout``'s folders.

    Without a ``processing_time`` the query takes what has arrived and stops.
    ``scanned`` is a ready folder map, if one exists.
    """
    if scanned is None:
        scanned = folder_map(spark, folders, rules)
    markers = bounded_broadcast(desks.select("mailbox", "desk_marker"))

    def judge(batch: DataFrame, batch_id: int) -> None:
        messages = extract(spark, batch, folders, book, desks, rules, scanned=scanned, texts=False).accepted
        known = batch.groupBy("message_id").agg(F.to_date(F.min("exported_at")).alias("known_on"))
        own = F.coalesce(F.col("sender").contains(F.col("desk_marker")), F.lit(False))
        sent = (narrow_report_rows(messages, ["message_id", "mailbox", "sender"], rules).join(known, "message_id")
                .join(markers, "mailbox", "left").withColumn("is_own", own))
        through = batch.agg(F.date_sub(F.to_date(F.max("exported_at")), 1)).first()[0]
        add_batch(spark, sent, through, layout, batch_id, days)

    writer = items.writeStream.foreachBatch(judge).option("checkpointLocation", layout.checkpoint)
    return (writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)).start()


def add_batch(spark: SparkSession, sent: DataFrame, through: date | None, layout: StreamLayout, batch_id: int,
              days: int = OVERDUE_DAYS) -> None:
    """Take in a batch's messages and judge the days up to ``through`` that earlier batches haven't.

    ``sent`` has ``mailbox, thread_key, sent_at, known_on, is_own, is_final_reply``;
    messages without a thread key are left out. A batch without ``through`` is empty.
    """
    def earlier(name: str, schema: str) -> DataFrame:
        return read_or_empty(spark, layout.output(name), schema).where(F.col("batch_id") < batch_id)

    if through is None:
        return
    judged, last_batch = earlier("judged_days", "day date, batch_id int").agg(F.max("day"), F.max("batch_id")).first()
    through = max(through, judged or through)
    sent = cut_lineage(sent.where(F.col("thread_key").isNotNull())
                       .select(*THREAD, "sent_at", "known_on", "is_own", "is_final_reply"), "sent_messages")
    new_replies = sent.where("is_final_reply").groupBy(*THREAD, "known_on").agg(F.max("sent_at").alias("sent_at"))
    asks = (earlier("unanswered", _MESSAGES).where(F.col("batch_id") == F.lit(last_batch)).drop("batch_id")
            .union(sent.where(~F.col("is_own")).select(*THREAD, "sent_at", "known_on")))
    replies = earlier("replies", _MESSAGES).drop("batch_id").unionByName(new_replies).join(asks, THREAD, "left_semi")
    due = waiting.overdue(waiting.waiting_periods(asks, replies), days, judged, through)
    write_batch(due.join(earlier("alerts", _ALERTS), waiting.ALERT_KEYS, "left_anti"), layout.output("alerts"), batch_id)
    write_batch(waiting.unanswered(asks, replies, through), layout.output("unanswered"), batch_id)
    write_batch(new_replies, layout.output("replies"), batch_id)
    write_batch(spark.range(1, numPartitions=1).select(F.lit(through).alias("day")), layout.output("judged_days"), batch_id)


def mark_time(spark: SparkSession, path: str, now: datetime) -> None:
    """Add a row that isn't mail to the stream's folder ``path``, telling that all exports before ``now`` have arrived."""
    clock = spark.range(1, numPartitions=1).select(F.lit(now.isoformat()).cast("timestamp_ntz").alias("exported_at"))
    spark.createDataFrame([], MAIL_ITEMS).unionByName(clock, allowMissingColumns=True).write.mode("append").parquet(path)


def alerts(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    """All alerts so far: one for each thread and ``waiting_since``, with the day it fell due."""
    return read_or_empty(spark, layout.output("alerts"), _ALERTS).drop("batch_id")
