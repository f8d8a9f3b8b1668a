"""Extraction: raw mailbox items to cleaned, classified message rows.

The folder map, the address directory and the desk list are bounded
dimensions and are broadcast after a size check. The item rows are read
once and shuffled once: one grouping by message_id both removes repeated
exports and gathers each message's looked-up sender and recipients. What the
subject and body tell (ticket, notice, missing text) is read before that
shuffle, so jobs that return no text send none through it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskstat.config import DEFAULT_RULES, Rules
from deskstat.functions.text import (
    clean_body, clean_subject, is_direct_path, is_legacy_alias, is_media_path, legacy_alias,
    parse_ticket, recipients_text,
)
from deskstat.operators.folders import scanned_folders
from deskstat.operators.items import notice_flag
from deskstat.schemas import MESSAGE_COLUMNS
from deskstat.session import bounded_broadcast, cut_lineage

# Position of the sender among the looked-up entries; recipients count from 0.
SENDER = -1

# Why extraction refuses an item, in the order the checks apply.
REJECT_REASONS = (
    "no_to_text", "no_sender_address", "no_body", "no_subject", "malformed_ticket",
    "no_to_text", "no_sent_at",
)


def directory_entries(book: DataFrame) -> DataFrame:
    """Every directory entry's id, kind and address, broadcast after a size check.

    Sender and recipient lookups share one join with this relation.
    """
    return bounded_broadcast(book.select(
        F.col("entry_id").alias("_entry_id"), F.col("kind").alias("_kind"),
        F.col("smtp").alias("_smtp")))


def resolve_sender(items: DataFrame, book: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Look the sender up in the directory and add ``sender`` and ``sender_rule``."""
    joined = items.join(directory_entries(book), F.col("sender_entry_id") == F.col("_entry_id"), "left")
    return sender_from_entry(joined, rules)


def sender_from_entry(items: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add ``sender`` and ``sender_rule``: the directory fallback chain of extraction.

    No sender: unknown. A user with an address: that address. A user without
    one: the legacy alias of the raw address when it has the legacy prefix,
    unknown without a raw address, else internal. A list: its address, even
    if empty. Not in the directory: the raw address (NULL fails the item).
    The sender's own directory entry is expected beside the item columns, as
    ``directory_entries`` names it.
    """
    alias = legacy_alias(F.col("sender_address"))
    user = F.col("_kind") == "user"
    has_smtp = F.coalesce(F.col("_smtp"), F.lit("")) != ""
    unknown, internal = F.lit(rules.unknown_sender), F.lit(rules.internal_sender)
    chain = [
        (F.col("sender_entry_id").isNull(), unknown, "none"),
        (user & has_smtp, F.col("_smtp"), "user"),
        (user & F.col("sender_address").isNull(), unknown, "unknown"),
        (user & is_legacy_alias(alias, rules), alias, "legacy"),
        (user, internal, "internal"),
        (F.col("_kind") == "list", F.col("_smtp"), "list"),
    ]
    sender = F.when(chain[0][0], chain[0][1])
    rule = F.when(chain[0][0], F.lit(chain[0][2]))
    for cond, value, name in chain[1:]:
        sender = sender.when(cond, value)
        rule = rule.when(cond, F.lit(name))
    sender = sender.when(F.col("_entry_id").isNull(), F.col("sender_address"))
    rule = rule.otherwise(F.lit("outside"))
    return (items.withColumn("sender", sender).withColumn("sender_rule", rule)
            .drop("_entry_id", "_kind", "_smtp"))


def dedupe_with_addresses(items: DataFrame, entries: DataFrame) -> DataFrame:
    """One row per message_id, with its sender and recipients looked up in the directory.

    Each item row becomes one element carrying the item's columns and small
    elements with an entry id to look up: one for the sender, one for each
    recipient. A single grouping by message_id then drops the copies (which
    are identical, so any one stands for the item) and gathers the looked-up
    entries, so the items are read once and shuffled once, and their columns
    are never repeated per recipient. The grouping combines map-side, so an
    item exported very many times reaches the shuffle about once per task.

    Elements with nothing to look up carry a key of their own that no entry
    has, so a directory too large to broadcast doesn't gather them in one task.

    ``entries`` is ``directory_entries(book)``. Adds the sender's entry under
    the names used there, and ``recipient_entries``: in order, a directory
    user's address (empty if it has none) or, for any other entry, NULL, which
    stands for the whole To text. Without recipients it is NULL.
    """
    others = [c for c in items.columns if c not in ("message_id", "recipient_entry_ids")]
    item = F.struct(*[F.col(c) for c in others])
    item_type = items.select(item.alias("item")).schema["item"].dataType
    no_item = F.lit(None).cast(item_type).alias("item")
    no_entry = F.concat(F.lit("\0"), F.col("message_id").cast("string"))
    ids = F.coalesce(F.col("recipient_entry_ids"), F.array().cast("array<string>"))
    elements = F.concat(
        F.array(
            F.struct(F.lit(None).cast("int").alias("pos"), no_entry.alias("entry"), item.alias("item")),
            F.struct(F.lit(SENDER).alias("pos"),
                     F.coalesce("sender_entry_id", no_entry).alias("entry"), no_item)),
        F.transform(ids, lambda e, i: F.struct(
            i.alias("pos"), F.coalesce(e, no_entry).alias("entry"), no_item)))
    parts = (items.select("message_id", F.inline(elements))
             .join(entries, F.col("entry") == F.col("_entry_id"), "left"))
    user_smtp = F.when(F.col("_kind") == "user", F.coalesce(F.col("_smtp"), F.lit("")))
    grouped = parts.groupBy("message_id").agg(
        F.any_value("item", ignoreNulls=True).alias("_item"),
        F.any_value(F.when(F.col("pos") == SENDER, F.struct("_entry_id", "_kind", "_smtp")),
                    ignoreNulls=True).alias("_sender"),
        F.sort_array(F.collect_set(F.when(
            F.col("pos") > SENDER, F.struct("pos", user_smtp.alias("smtp"))))).alias("_recipients"))
    return grouped.select(
        "message_id", "_item.*", "_sender.*",
        F.when(F.size("_recipients") > 0, F.col("_recipients")).alias("recipient_entries"))


def recipients_from_entries(items: DataFrame) -> DataFrame:
    """Add ``recipients`` and ``needs_to_text`` from the looked-up ``recipient_entries``."""
    pieces = F.transform(F.col("recipient_entries"),
                         lambda e: F.coalesce(e["smtp"], F.col("to_text")))
    needs_to_text = F.coalesce(
        F.exists(F.col("recipient_entries"), lambda e: e["smtp"].isNull()), F.lit(False))
    return (items
            .withColumn("needs_to_text", needs_to_text)
            .withColumn("recipients", recipients_text(pieces, F.col("sender")))
            .drop("recipient_entries"))


def reject_reason(rules: Rules = DEFAULT_RULES) -> F.Column:
    """The first check an item fails, or NULL when extraction can process it."""
    to_missing = F.col("to_text").isNull()
    desk_sender = F.coalesce(F.col("sender").contains(F.col("desk_marker")), F.lit(False))
    checks = [
        F.col("needs_to_text") & to_missing,
        F.col("sender").isNull(),
        F.col("no_body"),
        F.col("no_subject"),
        F.col("malformed"),
        desk_sender & to_missing,
        F.col("sent_at").isNull(),
    ]
    out = F.when(checks[0], F.lit(REJECT_REASONS[0]))
    for cond, reason in zip(checks[1:], REJECT_REASONS[1:]):
        out = out.when(cond, F.lit(reason))
    return out


@dataclass
class Extraction:
    """Classified archive items: accepted messages and quarantined rejects.

    Messages extracted without their texts lack the text columns.
    """

    items: DataFrame

    @property
    def accepted(self) -> DataFrame:
        """Accepted messages with all columns, also those that the message table leaves out."""
        return self.items.where(F.col("reject_reason").isNull() & ~F.col("is_notice"))

    @property
    def messages(self) -> DataFrame:
        return self.accepted.select(*[c for c in MESSAGE_COLUMNS if c in self.items.columns])

    @property
    def rejects(self) -> DataFrame:
        return (self.items.where(F.col("reject_reason").isNotNull())
                .select("message_id", "mailbox", "archive_year", "folder_id",
                        F.col("reject_reason").alias("reason")))


def folder_map(spark: SparkSession, folders: DataFrame, rules: Rules = DEFAULT_RULES,
               archive_year: int | None = None) -> DataFrame:
    """Scanned folders with their archive and written path, computed once.

    The map is a small dimension derived from the folder tree by walking
    it; it is written once to the shared folder so every later use (size
    check, broadcast, each micro-batch of a stream) reads the result instead
    of walking the tree again.
    """
    scanned = scanned_folders(spark, folders, rules)
    if archive_year is not None:
        scanned = scanned.where(F.col("archive_year") == archive_year)
    return cut_lineage(scanned.select("folder_id", "mailbox", "archive_year", "folder_path"),
                       "folder_map")


def archived_mail(spark: SparkSession, items: DataFrame, folders: DataFrame,
                  rules: Rules = DEFAULT_RULES, archive_year: int | None = None,
                  scanned: DataFrame | None = None, exported: bool = False) -> DataFrame:
    """Mail items of scanned archive folders with archive columns, copies kept.

    ``exported`` keeps ``exported_at``.

    With ``archive_year``, only that year's archive folders are scanned.
    ``scanned`` is a ready folder map (see ``folder_map``), if one exists.
    """
    if scanned is None:
        scanned = folder_map(spark, folders, rules, archive_year)
    scanned = bounded_broadcast(scanned)
    return (items.where(F.col("item_class") == rules.mail_item_class)
            .drop("mailbox", "archive_year", "item_class", *([] if exported else ["exported_at"]))
            .join(scanned, "folder_id"))


def read_texts(items: DataFrame, rules: Rules = DEFAULT_RULES, texts: bool = True) -> DataFrame:
    """Replace subject, body and CC text by what extraction needs of them.

    Adds the ticket's fields, ``is_notice``, ``no_subject`` and ``no_body``. The
    cleaned texts themselves are kept only with ``texts``.
    """
    ticket = parse_ticket(clean_subject(F.col("subject"), rules), rules)
    kept = [F.col("_ticket.subject_cut").alias("subject"), clean_body(F.col("body")).alias("body"),
            F.col("cc_text").alias("cc")] if texts else []
    others = [c for c in items.columns if c not in ("subject", "body", "cc_text")]
    return items.withColumn("_ticket", ticket).select(
        *others, "_ticket.ticket_id", "_ticket.is_crm", "_ticket.malformed",
        notice_flag(F.col("subject"), rules).alias("is_notice"),
        F.col("subject").isNull().alias("no_subject"), F.col("body").isNull().alias("no_body"),
        *kept)


def classify(items: DataFrame, book: DataFrame, desks: DataFrame,
             rules: Rules = DEFAULT_RULES, texts: bool = True) -> DataFrame:
    """Resolve addresses, clean text and set flags on archive mail, copies included."""
    markers = bounded_broadcast(desks.select("mailbox", "desk_marker"))
    deduped = dedupe_with_addresses(read_texts(items, rules, texts), directory_entries(book))
    out = (recipients_from_entries(sender_from_entry(deduped, rules))
           .join(markers, "mailbox", "left"))
    final = (F.coalesce(F.col("sender").contains(F.col("desk_marker")), F.lit(False))
             & F.coalesce(F.col("to_text").contains("@"), F.lit(False)))
    return out.select(
        "message_id", "mailbox", "archive_year", "folder_id", "sent_at", "ticket_id",
        "sender", "sender_rule", "recipients", *(["subject", "body", "cc"] if texts else []),
        "folder_path", "conversation_id",
        final.alias("is_final_reply"),
        is_direct_path(F.col("folder_path"), rules).alias("is_direct_reply"),
        is_media_path(F.col("folder_path"), rules).alias("is_media"),
        "is_crm", F.month("sent_at").alias("month"), "is_notice",
        reject_reason(rules).alias("reject_reason"), *[c for c in ("exported_at",) if c in out.columns],
    )


def extract(spark: SparkSession, items: DataFrame, folders: DataFrame, book: DataFrame,
            desks: DataFrame, rules: Rules = DEFAULT_RULES,
            archive_year: int | None = None, scanned: DataFrame | None = None,
            texts: bool = True, exported: bool = False) -> Extraction:
    """Whole extraction of every mailbox's archives (or one year's); see ``Extraction``.

    Without ``texts``, messages have no subject, body or CC text, and none of
    these is shuffled. With ``exported``, accepted messages have ``exported_at``.
    """
    archived = archived_mail(spark, items, folders, rules, archive_year, scanned, exported)
    return Extraction(classify(archived, book, desks, rules, texts))
