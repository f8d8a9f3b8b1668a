"""The message table and its quarantine: partitioned Parquet kept by archive.

Both tables are partitioned by ``mailbox`` and ``archive_year``. Writes use
dynamic partition overwrite, so rebuilding an archive replaces that archive's
partition and nothing else, and running the same rebuild twice leaves the
same table. Upserts replace rows by ``message_id`` inside the partitions a
batch touches; untouched partitions are neither read nor rewritten, and a
touched one is rewritten only if one of its stored rows changes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from deskstat.schemas import MESSAGES, REJECTS
from deskstat.session import bounded_broadcast, cut_lineage

PARTITIONS = ["mailbox", "archive_year"]


def _write(df: DataFrame, path: str, archives: DataFrame | None = None, mode: str = "overwrite") -> None:
    """Write by archive partition, in few files of a good size.

    Adaptive execution splits a huge archive over many tasks and puts small
    ones together. A write replaces only partitions that it has rows for, so
    each of ``archives`` gets a row of nulls, which readers skip.
    """
    if archives is not None:
        df = df.unionByName(archives.select(*PARTITIONS).distinct(), allowMissingColumns=True)
    (df.hint("rebalance", *PARTITIONS)
       .write.mode(mode)
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*PARTITIONS)
       .parquet(path))


def write_messages(messages: DataFrame, path: str, archives: DataFrame | None = None) -> None:
    """Replace the partitions of the archives present in ``messages``, and of ``archives`` even if left empty."""
    _write(messages.select(*MESSAGES.fieldNames()), path, archives)


def write_rejects(rejects: DataFrame, path: str, archives: DataFrame | None = None) -> None:
    """Replace the quarantine partitions of the archives present in ``rejects``, and of ``archives`` even if left empty."""
    _write(rejects.select(*REJECTS.fieldNames()), path, archives)


def read_or_empty(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """A written table with the columns of ``schema``, or an empty one if nothing was written yet."""
    empty = spark.createDataFrame([], schema)
    try:
        return spark.read.schema(empty.schema).parquet(path).select(empty.columns)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return empty


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """The message table, or an empty one if nothing was written yet."""
    return read_or_empty(spark, path, MESSAGES).where(F.col("folder_path").isNotNull())


def read_rejects(spark: SparkSession, path: str) -> DataFrame:
    return read_or_empty(spark, path, REJECTS).where(F.col("message_id").isNotNull())


def replace_rows(current: DataFrame, new: DataFrame, ids: DataFrame, path: str) -> None:
    """Put ``new`` in place of the rows with one of ``ids`` in the table at ``path``, read as ``current``.

    Only the archives of these rows are rewritten, also those left without rows.
    """
    old = current.join(ids, "message_id", "left_semi")
    touched = cut_lineage(old.select(*PARTITIONS).unionByName(new.select(*PARTITIONS)).distinct(), "touched")
    kept = current.join(bounded_broadcast(touched), PARTITIONS, "left_semi").join(ids, "message_id", "left_anti")
    merged = cut_lineage(kept.unionByName(new.select(*current.columns)), "merged")
    emptied = touched.join(merged.select(*PARTITIONS).distinct(), PARTITIONS, "left_anti")
    _write(merged, path, emptied)


def message_digest() -> Column:
    """A digest of all values of a message, by which to compare rows without moving their texts."""
    values = F.to_json(F.struct(*MESSAGES.fieldNames()), {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"})
    return F.unhex(F.sha2(values, 256))


def _by_archive(rows: DataFrame, archives: DataFrame, how: str) -> DataFrame:
    """The rows in (``left_semi``) or outside (``left_anti``) some archives."""
    archives = bounded_broadcast(archives.select(*PARTITIONS).distinct().toDF("_mailbox", "_archive_year"))
    return rows.join(archives, [F.col(name).eqNullSafe(F.col(f"_{name}")) for name in PARTITIONS], how)


def _compared(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Id and archive of each stored row whose id the batch has, and whether it stays the ``same``.

    Ids are matched first, so that only the digests of these rows are shuffled.
    An id that is stored twice doesn't stay the same, as one row replaces both.
    """
    known = current.select("message_id").join(batch.select("message_id"), "message_id", "left_semi")
    known = bounded_broadcast(cut_lineage(known.groupBy("message_id").count(), "known"))
    stored = current.select("message_id", *PARTITIONS, message_digest().alias("stored")).join(known, "message_id")
    new = batch.select("message_id", message_digest().alias("new")).join(known.select("message_id"), "message_id")
    same = (F.col("stored") == F.col("new")) & (F.col("count") == 1)
    return cut_lineage(stored.join(new, "message_id").select("message_id", *PARTITIONS, same.alias("same")), "compared")


def upsert_messages(spark: SparkSession, batch: DataFrame, path: str) -> None:
    """Merge one batch into the table by ``message_id``.

    The batch is computed once and compared with the rows of the partitions it
    touches. A partition in which a stored row changes is rewritten; its merged
    rows are written aside first, so the rewrite never reads the files it
    replaces. All other partitions keep their files and get their new messages
    appended. Applying the same batch again leaves the table's files as they are.
    """
    batch = cut_lineage(batch.select(*MESSAGES.fieldNames()).dropDuplicates(["message_id"]), "batch")
    current = _by_archive(read_messages(spark, path), batch, "left_semi")
    compared = _compared(current, batch)
    changed = compared.where(~F.col("same"))
    if not changed.isEmpty():
        kept = _by_archive(current, changed, "left_semi").join(
            bounded_broadcast(compared.select("message_id")), "message_id", "left_anti")
        write_messages(cut_lineage(kept.unionByName(_by_archive(batch, changed, "left_semi")), "merged"), path)
        batch = _by_archive(batch, changed, "left_anti")
    unchanged = bounded_broadcast(compared.where("same").select("message_id"))
    _write(batch.join(unchanged, "message_id", "left_anti"), path, mode="append")


def partition_counts(spark: SparkSession, messages_path: str, rejects_path: str,
                     archives: DataFrame | None = None) -> DataFrame:
    """Rows per archive partition of the message table and of the quarantine."""
    msgs = read_messages(spark, messages_path).groupBy(*PARTITIONS).agg(
        F.count("*").alias("messages"))
    rej = read_rejects(spark, rejects_path).groupBy(*PARTITIONS).agg(
        F.count("*").alias("rejects"))
    out = msgs.join(rej, PARTITIONS, "full_outer")
    if archives is not None:
        out = out.join(bounded_broadcast(archives.select(*PARTITIONS).distinct()),
                       PARTITIONS, "left_semi")
    return out.select(*PARTITIONS,
                      F.coalesce("messages", F.lit(0)).cast("long").alias("messages"),
                      F.coalesce("rejects", F.lit(0)).cast("long").alias("rejects"))
