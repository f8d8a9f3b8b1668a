"""Jobs that write tables: de-duplicated items, the message table and its
quarantine, the message files, whole conversations, the area router and the
yearly report.

Each job writes under a new folder of the shared work folder
(``spark.checkpoint.dir``) and returns what it wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskstat.config import DEFAULT_RULES
from deskstat.functions.text import area_of, is_spam_path
from deskstat.operators import components, items as it, metrics, report, router, staged
from deskstat.plans import mailbox_reports, staged_reports
from deskstat.plans.raw_items import ARCHIVE, extraction
from deskstat.session import run_dir
from deskstat.sources import message_csv, message_table as M, report_sink
from deskstat.sources import tables as T
from deskstat.operators.extract import Extraction, folder_map
from deskstat.session import bounded_broadcast, cut_lineage

# Messages that one task writes into one message file, a few GB of text.
MESSAGE_FILE_ROWS = 2_000_000


def dedupe_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every mailbox item once with its copy count, written as Parquet."""
    path = run_dir(spark, "items")
    it.dedupe_items(T.mail_items(spark, base_dir)).write.parquet(path)
    return spark.read.parquet(path)


def _archives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every archive that extraction scans, with or without items."""
    return folder_map(spark, T.mail_folders(spark, base_dir)).select(*ARCHIVE)


def extract_messages(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Extract every archive into the message table and return what was written.

    ``path`` names the table; its archives are replaced, so running a year
    again changes nothing else, and one that now has no messages loses its old
    ones. By default it is a new folder.
    """
    replaced = _archives(spark, base_dir) if path else None
    path = path or run_dir(spark, "messages")
    M.write_messages(extraction(spark, base_dir).messages, path, replaced)
    return M.read_messages(spark, path)


def extract_rejects(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Write the items that extraction cannot process to the quarantine and return them."""
    replaced = _archives(spark, base_dir) if path else None
    path = path or run_dir(spark, "rejects")
    M.write_rejects(extraction(spark, base_dir, texts=False).rejects, path, replaced)
    return M.read_rejects(spark, path)


def rebuild_archive_partitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebuild every archive's partition of the message table and quarantine.

    Each (mailbox, archive_year) partition is replaced by that archive's
    extraction; the counts read back from the written tables.
    """
    base = run_dir(spark, "message_table")
    ext = Extraction(cut_lineage(extraction(spark, base_dir).items, "extracted"))
    M.write_messages(ext.messages, f"{base}/messages")
    M.write_rejects(ext.rejects, f"{base}/rejects")
    return M.partition_counts(spark, f"{base}/messages", f"{base}/rejects")


def messages_csv_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the message files and read them back typed.

    A mailbox archive year is one file, unless it has over ``MESSAGE_FILE_ROWS``
    messages; then several tasks write it as several headed files.
    """
    path = run_dir(spark, "message_files")
    messages = cut_lineage(extraction(spark, base_dir).messages, "extracted")
    message_csv.write_message_files(messages, path, rows_per_file=MESSAGE_FILE_ROWS)
    back = message_csv.read_message_files(spark, path)
    typed = staged.load_extracted_mail(message_csv.as_staged_rows(back))
    return typed.select("mailbox", *[c for c in typed.columns if c != "mailbox"])


def thread_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole conversations of every mailbox, across ticket and conversation ids."""
    return components.connected_components(extraction(spark, base_dir, texts=False).messages)


def _summary(saved: dict[str, DataFrame], keys: list[str]) -> DataFrame:
    parts = [table.groupBy(*keys).agg(F.count("*").alias("rows"))
             .select(F.lit(name).alias("table"), *keys, F.col("rows").cast("long"))
             for name, table in saved.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _write_sheets(saved: dict[str, DataFrame], path: str, keys: tuple[str, ...] = ()) -> None:
    """Write the labelled sheets of every archive year that the report covers."""
    years = saved["general_statistics"].select("archive_year").distinct().collect()
    for (year,) in sorted(years):
        report_sink.write_sheets(report.report_sheets(saved, year, keys), f"{path}/{year}")


def yearly_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The seven report tables of every staged archive year, as Parquet and as labelled sheets.

    Returns the rows written per table and year.
    """
    base = run_dir(spark, "report")
    rows = cut_lineage(staged_reports.rows(spark, base_dir), "report_rows")
    tables = report.annual_report(rows, ["archive_year"])
    saved = report_sink.read_report(spark, report_sink.write_report(tables, f"{base}/tables"), tables)
    _write_sheets(saved, f"{base}/sheets")
    return _summary(saved, ["archive_year"])


def yearly_report_from_raw(spark: SparkSession, base_dir: str, year: int | None = None
                           ) -> DataFrame:
    """Extract every mailbox's archive of ``year`` (all years when None), then report.

    The year's messages are written to the message table first (replacing
    that year's partitions), and the report reads them back with only the
    columns it needs, pruned to the year's partitions.
    """
    base = run_dir(spark, "yearly")
    ext = Extraction(cut_lineage(extraction(spark, base_dir, year).items, "extracted"))
    M.write_messages(ext.messages, f"{base}/messages")
    M.write_rejects(ext.rejects, f"{base}/rejects")
    messages = M.read_messages(spark, f"{base}/messages")
    if year is not None:
        messages = messages.where(F.col("archive_year") == year)
    rows = cut_lineage(staged.narrow_report_rows(messages, ARCHIVE), "report_rows")
    tables = report.annual_report(rows, ARCHIVE)
    written = report_sink.write_report(tables, f"{base}/report")
    saved = report_sink.read_report(spark, written, tables)
    _write_sheets(saved, f"{base}/sheets", ("mailbox",))
    return _summary(saved, ARCHIVE)


def area_router(spark: SparkSession, base_dir: str) -> DataFrame:
    """Suggested business area of every mail item not filed in an archive.

    Trained per mailbox on its accepted archive messages outside spam folders,
    by the words of their subject and body.
    """
    ext = extraction(spark, base_dir)
    # Training reads the filed messages several times; write them once.
    filed = cut_lineage(staged.report_rows(ext.messages)
                        .select("message_id", "mailbox", "area", "subject", "body")
                        .where(F.col("area").isNotNull()), "router_filed")
    model, areas = router.train(filed)
    archived = folder_map(spark, T.mail_folders(spark, base_dir)).select("folder_id")
    mail = T.mail_items(spark, base_dir).where(
        F.col("item_class") == DEFAULT_RULES.mail_item_class)
    unfiled = cut_lineage(mail.join(bounded_broadcast(archived), "folder_id", "left_anti")
                          .select("message_id", "mailbox", "folder_id", "subject", "body")
                          .dropDuplicates(["message_id"]), "router_unfiled")
    suggested = router.suggest(unfiled, model, areas)
    return unfiled.select("message_id", "mailbox", "folder_id").join(suggested, "message_id")


def area_router_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often the area suggestion is right, per mailbox, on queries that desks filed by hand.

    A fifth of the queries, by id, is held out; the model learns from the others.
    """
    folders = T.mail_folders(spark, base_dir).select("folder_id", area_of(F.col("path")).alias("area"))
    filed = T.filed_queries(spark, base_dir).join(bounded_broadcast(folders), "folder_id").select(
        F.col("query_id").alias("message_id"), "mailbox", "area", "subject", "body",
        (F.pmod("query_id", F.lit(5)) == 0).alias("held_out"))
    return router.accuracy_by_mailbox(cut_lineage(filed, "filed_queries"))


def service_history(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Each desk's yearly load and speed over its earlier message files and its mailbox exports.

    Messages of both sources, without spam, are kept in one message table at
    ``path`` (a new folder by default). An archive that was exported takes all
    its messages from the export. Message files name no mailbox, but their
    folder paths begin with it; those rows have no ``message_id``.
    """
    path = path or run_dir(spark, "history")
    spam = is_spam_path(F.col("folder_path"))
    M.write_messages(extraction(spark, base_dir).messages.where(~spam), path)
    exported = M.read_messages(spark, path).where(F.col("message_id").isNotNull()).select(*ARCHIVE).distinct()
    mailbox = F.get(F.split("folder_path", r"\\"), F.lit(2))
    earlier = (staged_reports.typed_messages(spark, base_dir).where(~spam)
               .withColumn("mailbox", mailbox).where(F.col("mailbox") != "")
               .join(bounded_broadcast(exported), ARCHIVE, "left_anti")
               .distinct().withColumn("message_id", F.lit(None).cast("long")))
    M.write_messages(earlier, path)
    rows = staged.narrow_report_rows(M.read_messages(spark, path), ARCHIVE)
    return metrics.yearly_history(cut_lineage(rows, "report_rows"))


def labelled_report(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """The yearly report of every mailbox archive as labelled sheets, one row per filled cell.

    ``path`` names the folder that keeps the reports; each run replaces those
    of the archives it covers. By default it is a new folder.
    """
    path = path or run_dir(spark, "labelled_report")
    rows = mailbox_reports.rows(spark, base_dir, reused=True)
    report_sink.write_cells(report.sheet_cells(report.annual_report(rows, ARCHIVE), ARCHIVE), path)
    return report_sink.read_cells(spark, path).where(F.col("line") > 0)
