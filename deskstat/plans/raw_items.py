"""Jobs over the raw mailbox export: per-item rules, extraction and its checks.

Each job takes a session and the folder holding ``mail_items``,
``mail_folders``, ``address_book`` and ``mail_desks`` and returns a lazy
DataFrame. Items repeated by the export count once everywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskstat.config import DEFAULT_RULES
from deskstat.functions.text import (
    clean_body as clean_body_text, clean_subject as clean_subject_text, is_direct_path,
    is_legacy_alias, is_media_path, legacy_alias as alias_of, normalize_path as normalized,
    parse_ticket as parse_ticket_struct,
)
from deskstat.functions.timefmt import format_sent
from deskstat.operators import extract as ex
from deskstat.operators import folders as fo
from deskstat.operators import items as it
from deskstat.session import bounded_broadcast
from deskstat.sources import tables as T

ARCHIVE = ["mailbox", "archive_year"]


def extraction(spark: SparkSession, base_dir: str, archive_year: int | None = None,
               texts: bool = True, exported: bool = False) -> ex.Extraction:
    """Extraction of every mailbox archive, or of one archive year's.

    Jobs that return no subject, body or CC text leave them out with ``texts``;
    those that follow the exports ask for their time with ``exported``.
    """
    return ex.extract(spark, T.mail_items(spark, base_dir), T.mail_folders(spark, base_dir),
                      T.address_book(spark, base_dir), T.mail_desks(spark, base_dir),
                      archive_year=archive_year, texts=texts, exported=exported)


def _distinct_items(spark: SparkSession, base_dir: str, *cols: str) -> DataFrame:
    """The given item columns, once per message_id (copies are identical)."""
    return T.mail_items(spark, base_dir).select("message_id", *cols).dropDuplicates(["message_id"])


def _mail(spark: SparkSession, base_dir: str, *cols: str) -> DataFrame:
    items = T.mail_items(spark, base_dir)
    return (items.where(F.col("item_class") == DEFAULT_RULES.mail_item_class)
            .select("message_id", *cols).dropDuplicates(["message_id"]))


def only_mail(spark: SparkSession, base_dir: str) -> DataFrame:
    return it.only_mail(T.mail_items(spark, base_dir))


def drop_system_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    return it.mark_notices(T.mail_items(spark, base_dir).select("message_id", "subject"))


def clean_subject(spark: SparkSession, base_dir: str) -> DataFrame:
    items = _distinct_items(spark, base_dir, "subject").where(F.col("subject").isNotNull())
    return items.select("message_id", clean_subject_text(F.col("subject")).alias("subject_clean"))


def parse_ticket(spark: SparkSession, base_dir: str) -> DataFrame:
    subjects = clean_subject(spark, base_dir)
    return subjects.select("message_id", parse_ticket_struct(F.col("subject_clean")).alias("t")).select(
        "message_id", "t.ticket_id", "t.subject_cut", "t.is_crm", "t.malformed")


def clean_body(spark: SparkSession, base_dir: str) -> DataFrame:
    items = _distinct_items(spark, base_dir, "body").where(F.col("body").isNotNull())
    return items.select("message_id", clean_body_text(F.col("body")).alias("body_clean"))


def legacy_alias(spark: SparkSession, base_dir: str) -> DataFrame:
    items = _distinct_items(spark, base_dir, "sender_address").where(
        F.col("sender_address").isNotNull())
    alias = alias_of(F.col("sender_address"))
    return items.select("message_id", alias.alias("alias"), is_legacy_alias(alias).alias("is_escm"))


def resolve_sender(spark: SparkSession, base_dir: str) -> DataFrame:
    mail = _mail(spark, base_dir, "sender_entry_id", "sender_address")
    resolved = ex.resolve_sender(mail, T.address_book(spark, base_dir))
    return resolved.select("message_id", "sender", F.col("sender_rule").alias("rule"))


def resolve_recipients(spark: SparkSession, base_dir: str) -> DataFrame:
    book = T.address_book(spark, base_dir)
    mail = (T.mail_items(spark, base_dir)
            .where(F.col("item_class") == DEFAULT_RULES.mail_item_class)
            .select("message_id", "sender_entry_id", "sender_address", "recipient_entry_ids",
                    "to_text"))
    deduped = ex.dedupe_with_addresses(mail, ex.directory_entries(book))
    out = ex.recipients_from_entries(ex.sender_from_entry(deduped))
    ok = F.col("sender").isNotNull() & ~(F.col("needs_to_text") & F.col("to_text").isNull())
    return out.where(ok).select("message_id", "recipients")


def classify_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flags of every mail item with a resolved sender, archived or not."""
    mail = _mail(spark, base_dir, "mailbox", "folder_id", "subject", "sender_entry_id",
                 "sender_address", "to_text")
    resolved = ex.resolve_sender(mail, T.address_book(spark, base_dir)).where(
        F.col("sender").isNotNull())
    desks = bounded_broadcast(T.mail_desks(spark, base_dir).select("mailbox", "desk_marker"))
    paths = bounded_broadcast(T.mail_folders(spark, base_dir).select("folder_id", "path"))
    joined = resolved.join(desks, "mailbox", "left").join(paths, "folder_id", "left")
    final = (F.coalesce(F.col("sender").contains(F.col("desk_marker")), F.lit(False))
             & F.coalesce(F.col("to_text").contains("@"), F.lit(False)))
    crm = parse_ticket_struct(clean_subject_text(F.col("subject")))["is_crm"]
    return joined.select(
        "message_id", final.alias("is_final_reply"),
        is_direct_path(F.col("path")).alias("is_direct_reply"),
        is_media_path(F.col("path")).alias("is_media"),
        F.coalesce(crm, F.lit(False)).alias("is_crm"))


def normalize_path(spark: SparkSession, base_dir: str) -> DataFrame:
    folders = T.mail_folders(spark, base_dir)
    return folders.select("folder_id", normalized(F.col("path")).alias("folder_path"))


def expand_folders(spark: SparkSession, base_dir: str) -> DataFrame:
    folders = T.mail_folders(spark, base_dir)
    roots = fo.archive_roots(folders)
    return fo.expand_folders(spark, folders, roots, DEFAULT_RULES.excluded_folders)


def select_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    scanned = ex.folder_map(spark, T.mail_folders(spark, base_dir))
    return it.select_archive(T.mail_items(spark, base_dir), scanned)


def folder_item_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return fo.folder_item_counts(
        spark, T.mail_items(spark, base_dir).select("message_id", "folder_id"),
        T.mail_folders(spark, base_dir))


def misfiled_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items per archive and sent year, and how many were exported late."""
    items = T.mail_items(spark, base_dir).select("message_id", "folder_id", "sent_at", "exported_at")
    scanned = bounded_broadcast(ex.folder_map(spark, T.mail_folders(spark, base_dir))
                                .select("folder_id", "mailbox", "archive_year"))
    archived = (items.where(F.col("sent_at").isNotNull()).join(scanned, "folder_id")
                .dropDuplicates(["message_id"]))
    late = (F.col("exported_at") - F.col("sent_at")).cast("long") > 30 * 86400
    return archived.groupBy(*ARCHIVE, F.year("sent_at").alias("sent_year")).agg(
        F.count("*").alias("items"), F.count_if(late).alias("late_items"))


def extract_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted message rows of every archive (lazy; see the table jobs to write)."""
    return extraction(spark, base_dir).messages


def extract_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    return extraction(spark, base_dir, texts=False).rejects


def time_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    msgs = extraction(spark, base_dir, texts=False).messages
    return msgs.select(
        "message_id", format_sent(F.col("sent_at")).alias("sent_text"), "month",
        F.lpad(F.col("month").cast("string"), 2, "0").alias("months_text"))


def sender_resolution_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    items = extraction(spark, base_dir, texts=False).items
    return items.groupBy(*ARCHIVE, F.col("sender_rule").alias("rule")).agg(
        F.count("*").alias("items"), F.count_if(F.col("sender").isNull()).alias("no_address"))


def reject_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejects per archive and reason, as a share of the archive's mail items.

    One aggregation over the classified items gives both the reason counts
    and, through a window over that tiny result, each archive's mail total.
    """
    items = extraction(spark, base_dir, texts=False).items
    counts = items.groupBy(*ARCHIVE, F.col("reject_reason").alias("reason")).agg(
        F.count("*").alias("rejects"))
    total = F.sum("rejects").over(Window.partitionBy(*ARCHIVE))
    return (counts.withColumn("share", F.col("rejects") / total)
            .where(F.col("reason").isNotNull())
            .select(*ARCHIVE, "reason", "rejects", "share"))
