"""Continuous extraction of mailbox items as they are exported.

The item stream is de-duplicated by ``message_id`` in the streaming state
store, so a copy that arrives again, in the same batch or a year later, is
dropped once and for all. Each micro-batch is then extracted with the batch
rules and written under its batch id: accepted messages, rejects, the batch's
final replies per (mailbox, sent day) and the threads it changed.

Every output folder of a batch is replaced when the batch runs again, and the
checkpoint records which batches have committed, so a restart after any
failure resumes after the last committed batch and repeats nothing. Daily
replies are sums of the small per-batch counts, so a late item simply adds to
an earlier day.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from deskstat.config import DEFAULT_RULES, Rules
from deskstat.functions.text import is_spam_path, thread_key
from deskstat.operators.extract import Extraction, extract, folder_map
from deskstat.schemas import MAIL_ITEMS, MESSAGES, REJECTS
from deskstat.session import cut_lineage
from deskstat.streaming import thread_table

STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


@dataclass(frozen=True)
class StreamLayout:
    """Folders of one continuous extraction under a shared base folder."""

    base: str

    @property
    def checkpoint(self) -> str:
        return f"{self.base}/_checkpoint"

    def output(self, name: str) -> str:
        return f"{self.base}/{name}"


def read_item_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None
                     ) -> DataFrame:
    """Exported item files arriving under ``landing`` as a stream, declared schema."""
    reader = spark.readStream.schema(MAIL_ITEMS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (df.withColumn("batch_id", F.lit(batch_id))
       .write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy("batch_id")
       .parquet(path))


def _batch_writer(spark: SparkSession, layout: StreamLayout, folders: DataFrame,
                  book: DataFrame, desks: DataFrame, rules: Rules):
    scanned = folder_map(spark, folders, rules)

    def write(batch: DataFrame, batch_id: int) -> None:
        result = extract(spark, batch, folders, book, desks, rules, scanned=scanned)
        result = Extraction(cut_lineage(result.items, "streamed"))
        messages = result.messages
        write_batch(messages, layout.output("messages"), batch_id)
        write_batch(result.rejects, layout.output("rejects"), batch_id)
        report = messages.where(~is_spam_path(F.col("folder_path"), rules))
        daily = (report.where(F.col("is_final_reply"))
                 .groupBy("mailbox", F.to_date("sent_at").alias("sent_date"))
                 .agg(F.count("*").alias("replies")))
        write_batch(daily, layout.output("daily_final_replies"), batch_id)
        keyed = report.withColumn("thread_key", thread_key(F.col("ticket_id"), F.col("conversation_id")))
        thread_table.add_batch(spark, keyed, layout.output("threads"), batch_id)
    return write


def start_extraction(spark: SparkSession, items: DataFrame, folders: DataFrame,
                     book: DataFrame, desks: DataFrame, layout: StreamLayout,
                     rules: Rules = DEFAULT_RULES, available_now: bool = True,
                     processing_time: str | None = None) -> StreamingQuery:
    """Start extracting the item stream ``items`` into ``layout``'s folders.

    The dimensions are fixed lookups, read as batch tables. With
    ``available_now`` the query processes what has arrived and stops; a
    ``processing_time`` keeps it running on that trigger instead.
    """
    if not spark.conf.get(STATE_STORE_KEY, None):
        spark.conf.set(STATE_STORE_KEY, ROCKSDB_PROVIDER)
    writer = (items.dropDuplicates(["message_id"])
              .writeStream
              .foreachBatch(_batch_writer(spark, layout, folders, book, desks, rules))
              .option("checkpointLocation", layout.checkpoint))
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _read_outputs(spark: SparkSession, path: str, schema_fields: list[str],
                  empty_schema) -> DataFrame:
    try:
        return spark.read.schema(empty_schema).parquet(path).select(*schema_fields)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], empty_schema)


def streamed_messages(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    """The message table the stream has committed so far."""
    return _read_outputs(spark, layout.output("messages"), MESSAGES.fieldNames(), MESSAGES)


def streamed_rejects(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    return _read_outputs(spark, layout.output("rejects"), REJECTS.fieldNames(), REJECTS)


def daily_final_replies(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    """Running final replies per (mailbox, sent day): the sum of all batch partials."""
    partials = _read_outputs(
        spark, layout.output("daily_final_replies"), ["mailbox", "sent_date", "replies"],
        "mailbox string, sent_date date, replies bigint")
    return partials.groupBy("mailbox", "sent_date").agg(
        F.sum("replies").cast("long").alias("replies"))


def thread_spans(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    """Current span and turnaround of every thread."""
    return thread_table.current_threads(spark, layout.output("threads"))
