"""A message table kept in buckets by ``message_id``, for archives too large to rewrite.

Spark's catalog knows the buckets, so merging a batch, reading the table and
joining it by id never shuffle the stored rows, and a search by id reads only
that id's bucket. Nothing is rewritten: an upsert compares digests and appends
just the new and changed messages as the next revision, so its writes grow with
the batch, not with the archives it touches. Ids spread evenly over the buckets
even if one mailbox holds most of the mail. A table has one writer at a time.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskstat.schemas import MESSAGES
from deskstat.sources.message_table import message_digest, read_or_empty

# A bucket is read by one task: choose about one for each GB that the table will hold.
DEFAULT_BUCKETS = 16

_COLUMNS = MESSAGES.fieldNames()


@dataclass(frozen=True)
class BucketedMessages:
    """An open table; ``name`` is that of all its revisions in the session's catalog."""

    spark: SparkSession
    name: str
    buckets: int

    @classmethod
    def open(cls, spark: SparkSession, path: str, buckets: int = DEFAULT_BUCKETS) -> BucketedMessages:
        """The table at ``path``. ``buckets`` counts only for a new one; an existing table keeps its own."""
        layout = read_or_empty(spark, f"{path}/layout", "buckets int").first()
        if layout:
            buckets = layout["buckets"]
        else:
            spark.range(1, numPartitions=1).select(F.lit(buckets).alias("buckets")).write.mode("append").parquet(f"{path}/layout")
        name = f"messages_{hashlib.sha256(path.encode()).hexdigest()[:20]}"
        columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in MESSAGES.fields)
        location = f"{path}/rows".replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}, digest binary, revision int) USING parquet "
                  f"CLUSTERED BY (message_id) SORTED BY (message_id) INTO {buckets} BUCKETS LOCATION '{location}'")
        spark.catalog.refreshTable(name)
        return cls(spark, name, buckets)

    def revision(self) -> int:
        """The number of the last upsert that changed anything; 0 for an empty table."""
        return self.spark.table(self.name).agg(F.max("revision")).first()[0] or 0

    def read(self, revision: int | None = None) -> DataFrame:
        """Every message as it is now, or as it was after ``revision``."""
        return self._latest(revision).select(*_COLUMNS)

    def find(self, message_ids: list[int]) -> DataFrame:
        """The messages with these ids, read from their buckets alone."""
        return self.read().where(F.col("message_id").isin(message_ids))

    def changes(self, batch: DataFrame) -> DataFrame:
        """The messages of ``batch`` that the table lacks or holds with other values.

        Rows of a batch that share an id are copies, and count once; rows
        without an id are left out. Of the table, only ids and digests are read.
        """
        stored = self.spark.table(self.name).groupBy("message_id").agg(F.max_by("digest", "revision").alias("stored"))
        batch = batch.select(*(F.col(field.name).cast(field.dataType) for field in MESSAGES.fields))
        return (batch.where(F.col("message_id").isNotNull()).dropDuplicates(["message_id"])
                .withColumn("digest", message_digest()).repartition(self.buckets, "message_id")
                .join(stored.hint("merge"), "message_id", "left")
                .where(~F.col("digest").eqNullSafe(F.col("stored"))).drop("stored"))

    def upsert(self, batch: DataFrame) -> None:
        """Insert new messages and replace changed ones.

        Applying a batch again adds no row; after a failed write it adds the rows still missing.
        """
        self._append(self.changes(batch).withColumn("revision", F.lit(self.revision() + 1)))

    def compact(self, path: str) -> BucketedMessages:
        """A new table at ``path`` with the current messages alone, in one sorted file a bucket."""
        compacted = BucketedMessages.open(self.spark, path, self.buckets)
        if compacted.revision():
            raise ValueError(f"{path} already holds messages")
        compacted._append(self._latest())
        return compacted

    def _latest(self, revision: int | None = None) -> DataFrame:
        rows = self.spark.table(self.name)
        if revision is not None:
            rows = rows.where(F.col("revision") <= revision)
        newest_first = Window.partitionBy("message_id").orderBy(F.desc("revision"))
        return rows.withColumn("age", F.row_number().over(newest_first)).where(F.col("age") == 1).drop("age")

    def _append(self, rows: DataFrame) -> None:
        rows.select(*_COLUMNS, "digest", "revision").write.insertInto(self.name)
