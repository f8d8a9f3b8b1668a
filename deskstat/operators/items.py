"""Mailbox items: de-duplication, item classes, notices and archive selection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskstat.config import DEFAULT_RULES, Rules
from deskstat.functions.text import contains_any
from deskstat.session import bounded_broadcast


def dedupe_items(items: DataFrame) -> DataFrame:
    """One row per message_id with its columns unchanged and its copy count.

    Copies of an item are identical, so any copy's values stand for it; the
    aggregation combines copies map-side before the shuffle.
    """
    others = [c for c in items.columns if c != "message_id"]
    return items.groupBy("message_id").agg(
        *[F.any_value(c).alias(c) for c in others],
        F.count("*").alias("copies"),
    )


def only_mail(items: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return (items.where(F.col("item_class") == rules.mail_item_class)
            .select("message_id", "mailbox", "archive_year")
            .dropDuplicates(["message_id"]))


def notice_flag(subject: F.Column, rules: Rules = DEFAULT_RULES) -> F.Column:
    """Bounce and recall notices, found in the raw subject before cleaning."""
    return contains_any(subject, rules.notice_markers)


def mark_notices(items: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return (items.where(F.col("subject").isNotNull())
            .select("message_id", notice_flag(F.col("subject"), rules).alias("is_notice"))
            .dropDuplicates(["message_id"]))


def select_archive(items: DataFrame, scanned: DataFrame) -> DataFrame:
    """Items filed in a scanned folder, with the mailbox and year of its archive.

    The scanned-folder map is bounded by the folder tree, so it is broadcast
    after a size check and the item scan is never shuffled for it.
    """
    archive = bounded_broadcast(scanned.select("folder_id", "mailbox", "archive_year"))
    return (items.drop("mailbox", "archive_year")
            .join(archive, "folder_id")
            .select("message_id", "mailbox", "archive_year", "folder_id")
            .dropDuplicates(["message_id"]))
