"""Typed message rows from the staged message file, and the report's row sets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskstat.config import DEFAULT_RULES, Rules
from deskstat.functions.text import area_of, in_regular_scope, is_spam_path, thread_key
from deskstat.functions.timefmt import parse_sent

_TEXT_COLUMNS = ("subject", "sender", "recipients", "body", "cc", "conversation_id")
_FLAGS = ("is_final_reply", "is_direct_reply", "is_media", "is_crm")


def load_extracted_mail(staged: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Type staged text rows as the report reads its message file.

    Missing ids (empty, ``NA``, ``nan``, ``NaN``) and empty text become NULL;
    any other text stays exactly as written, leading zeros and spaces too.
    Repeated rows stay repeated.
    """
    def nullify(name: str) -> F.Column:
        return F.nullif(F.col(name), F.lit(""))

    passthrough = [c for c in ("mailbox",) if c in staged.columns]
    return staged.select(
        *passthrough,
        F.col("archive_year"),
        parse_sent(F.col("received_time"), rules).alias("sent_at"),
        F.when(~F.col("id").isin(*rules.missing_ids), F.col("id")).alias("ticket_id"),
        *[nullify(c).alias(c) for c in _TEXT_COLUMNS[:5]],
        nullify("full_path").alias("folder_path"),
        nullify("conversation_id").alias("conversation_id"),
        *[F.coalesce(F.col(f) == "True", F.lit(False)).alias(f) for f in _FLAGS],
        F.col("months").cast("int").alias("month"),
    )


def report_rows(messages: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Rows the report counts: everything not filed in a spam folder.

    Adds the thread key (ticket id, else conversation id) and the business
    area (last path segment).
    """
    return (messages.where(~is_spam_path(F.col("folder_path"), rules))
            .withColumn("thread_key", thread_key(F.col("ticket_id"), F.col("conversation_id")))
            .withColumn("area", area_of(F.col("folder_path"))))


REPORT_COLUMNS = (
    "sent_at", "ticket_id", "recipients", "folder_path", "conversation_id",
    "is_final_reply", "is_direct_reply", "is_media", "is_crm", "month",
)


def narrow_report_rows(messages: DataFrame, keys: list[str],
                       rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Report rows with only the columns the report reads (no subject or body)."""
    return report_rows(messages.select(*keys, *REPORT_COLUMNS), rules)


def drop_spam_counts(messages: DataFrame, keys: list[str],
                     rules: Rules = DEFAULT_RULES) -> DataFrame:
    spam = is_spam_path(F.col("folder_path"), rules)
    return messages.groupBy(*keys).agg(
        F.count_if(~spam).alias("kept"),
        F.count_if(spam).alias("dropped"),
    )


def regular_scope_counts(rows: DataFrame, keys: list[str],
                         rules: Rules = DEFAULT_RULES) -> DataFrame:
    scope = in_regular_scope(F.col("folder_path"), rules)
    return rows.groupBy(*keys).agg(
        F.count_if(scope).alias("regular"),
        F.count_if(~scope).alias("excluded"),
    )


def message_areas(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.groupBy(*keys, "area").agg(
        F.count("*").alias("messages"),
        F.count_distinct("folder_path").alias("paths"),
    )


def thread_keys(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.groupBy(*keys, "ticket_id", "conversation_id").agg(
        F.first("thread_key").alias("thread_key"),
        F.count("*").alias("messages"),
    )
