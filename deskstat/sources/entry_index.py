"""An index from directory entries to the items that name them as sender or recipient.

It lets a directory change find its items without reading every item's
addresses. Rows lie in one folder for each bucket of entries, sorted by entry
within the files, so a lookup opens only the buckets of the entries asked for.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskstat.session import bounded_broadcast
from deskstat.sources.message_table import PARTITIONS, read_or_empty

ITEM = ["message_id", *PARTITIONS]
_SCHEMA = "entry_id string, message_id bigint, mailbox string, archive_year int, bucket int"


def named_entries() -> Column:
    """One row for each directory entry id that an item has as sender or recipient."""
    recipients = F.coalesce("recipient_entry_ids", F.array().cast("array<string>"))
    return F.explode(F.array_distinct(F.array_compact(F.concat(F.array("sender_entry_id"), recipients))))


@dataclass(frozen=True)
class EntryIndex:
    """The index in the folder ``path``, which must always be opened with the same number of ``buckets``."""

    spark: SparkSession
    path: str
    buckets: int = 32

    def add(self, items: DataFrame) -> None:
        """Index a batch of exported items. Adding an item again changes no lookup.

        Ids that the directory lacks are indexed too, since it may get them
        later. The bucket of a desk, which nearly every item names, is split
        over many writers by adaptive execution.
        """
        (items.select(*ITEM, named_entries().alias("entry_id")).withColumn("bucket", self._bucket())
         .hint("rebalance", "bucket").sortWithinPartitions("bucket", "entry_id")
         .write.mode("append").partitionBy("bucket").parquet(self.path))

    def items_naming(self, entries: DataFrame) -> DataFrame:
        """``message_id, mailbox, archive_year`` of the items that name one of ``entries``, each once."""
        wanted = [bucket for (bucket,) in entries.select(self._bucket()).distinct().collect()]
        return (read_or_empty(self.spark, self.path, _SCHEMA).where(F.col("bucket").isin(wanted))
                .join(bounded_broadcast(entries.select("entry_id")), "entry_id", "left_semi").select(*ITEM).distinct())

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64("entry_id"), F.lit(self.buckets)).cast("int")
