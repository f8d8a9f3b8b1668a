"""The live thread table: every thread's span and turnaround as mail streams in.

Each batch writes the threads it changed, with their new values, under its
batch id, so whoever follows the table sees threads as they change. A batch
builds only on earlier ones and replaces nothing but its own rows, so running
it again after a failure counts no message twice. Every few batches all
threads are written together; no reader goes back further than that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskstat.functions.timefmt import turnaround_seconds
from deskstat.sources.message_table import read_or_empty

SPAN_KEYS = ["mailbox", "archive_year", "thread_key"]
_VALUES = ["first_sent", "last_sent", "messages", "turnaround_seconds"]
_SCHEMA = ("mailbox string, archive_year int, thread_key string, first_sent timestamp_ntz, "
           "last_sent timestamp_ntz, messages bigint, turnaround_seconds bigint, batch_id int")

# Batches from one writing of all threads to the next.
SNAPSHOT_EVERY = 20


def add_batch(spark: SparkSession, messages: DataFrame, path: str, batch_id: int,
              snapshot_every: int = SNAPSHOT_EVERY) -> None:
    """Count a batch's messages in their threads; those without a thread key are left out.

    Batches come in order of their ids, which count up from 0. ``snapshot_every``
    must stay the same for a table.
    """
    new = (messages.where(F.col("thread_key").isNotNull()).groupBy(*SPAN_KEYS)
           .agg(F.min("sent_at").alias("new_first"), F.max("sent_at").alias("new_last"),
                F.count("*").alias("new_messages")))
    earlier = _after(spark, path, batch_id - 1, snapshot_every)
    first, last = F.least("first_sent", "new_first"), F.greatest("last_sent", "new_last")
    changed = new.join(earlier, SPAN_KEYS, "left").select(
        *SPAN_KEYS, first.alias("first_sent"), last.alias("last_sent"),
        (F.coalesce("messages", F.lit(0)) + F.col("new_messages")).alias("messages"),
        turnaround_seconds(first, last).alias("turnaround_seconds"))
    _write(changed, f"{path}/changes", batch_id)
    if batch_id and batch_id % snapshot_every == 0:
        _write(_after(spark, path, batch_id, snapshot_every), f"{path}/all", batch_id)


def changed_threads(spark: SparkSession, path: str) -> DataFrame:
    """The threads that each batch changed, with their values after it and its ``batch_id``."""
    return read_or_empty(spark, f"{path}/changes", _SCHEMA)


def current_threads(spark: SparkSession, path: str, snapshot_every: int = SNAPSHOT_EVERY) -> DataFrame:
    """Every thread with its values after the latest batch."""
    latest = changed_threads(spark, path).agg(F.max("batch_id")).first()[0]
    return _after(spark, path, -1 if latest is None else latest, snapshot_every)


def _after(spark: SparkSession, path: str, batch_id: int, snapshot_every: int) -> DataFrame:
    """Every thread after a batch, from the last snapshot before that batch and the changes since."""
    snapshot = max(batch_id - 1, 0) // snapshot_every * snapshot_every
    since = changed_threads(spark, path).where(F.col("batch_id") <= batch_id)
    if snapshot:
        since = since.where(F.col("batch_id") > snapshot).unionByName(
            read_or_empty(spark, f"{path}/all", _SCHEMA).where(F.col("batch_id") == snapshot))
    return (since.groupBy(*SPAN_KEYS).agg(F.max(F.struct("batch_id", *_VALUES)).alias("latest"))
            .select(*SPAN_KEYS, *(f"latest.{name}" for name in _VALUES)))


def _write(threads: DataFrame, path: str, batch_id: int) -> None:
    (threads.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))
