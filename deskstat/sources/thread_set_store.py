"""Keeps each month's threads, so that further periods need no reading of messages.

All three tables (thread numbers, bitmaps, sketches) are only appended to. Sets
merge by union, so late mail adds to its month, and a batch that is taken in
twice, or again after a failure, changes no count. One writer at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskstat.operators import thread_sets
from deskstat.session import cut_lineage
from deskstat.sources.message_table import read_or_empty

KEYS = ["mailbox"]
MONTH = "sent_month"

_SCHEMAS = {
    "numbers": "mailbox string, thread_key string, number bigint",
    "bitmaps": f"mailbox string, {MONTH} date, kind string, bucket bigint, bitmap binary",
    "sketches": f"mailbox string, {MONTH} date, sketch binary",
}


@dataclass(frozen=True)
class ThreadSets:
    """The store in the folder ``path``. Periods are tables of ``period`` and ``sent_month``."""

    spark: SparkSession
    path: str

    def take_in(self, rows: DataFrame) -> None:
        """Add report rows of any months. Rows without a sent time belong to no month and are left out."""
        rows = cut_lineage(rows.where("sent_at is not null").select(
            *KEYS, F.trunc("sent_at", "month").alias(MONTH), "thread_key", "ticket_id", "is_media", "is_final_reply",
            "is_crm"), "thread_rows")
        # Numbers come first: one that is written and never used costs a bit, but none is given twice.
        self._append("numbers", thread_sets.number_threads(rows, KEYS, MONTH, self.table("numbers")))
        self._append("bitmaps", thread_sets.monthly_bitmaps(rows, self.table("numbers"), KEYS, MONTH))
        self._append("sketches", thread_sets.monthly_sketches(rows, KEYS, MONTH))

    def months(self) -> DataFrame:
        """The months that have messages."""
        return self.table("bitmaps").select(MONTH).distinct()

    def distinct_counts(self, periods: DataFrame) -> DataFrame:
        """Exact distinct queries of each mailbox in each period."""
        return thread_sets.distinct_counts(self.table("bitmaps"), periods, KEYS, MONTH)

    def overlap(self, periods: DataFrame, pairs: DataFrame) -> DataFrame:
        """Estimated threads of each mailbox that continue, end or start between two periods."""
        return thread_sets.overlap(self.table("sketches"), periods, pairs, KEYS, MONTH)

    def table(self, name: str) -> DataFrame:
        """One of ``numbers``, ``bitmaps`` and ``sketches``, as stored."""
        return read_or_empty(self.spark, f"{self.path}/{name}", _SCHEMAS[name])

    def _append(self, name: str, rows: DataFrame) -> None:
        rows.write.mode("append").parquet(f"{self.path}/{name}")
