"""Brings the message table and its quarantine up to date after the address directory has changed.

Only items that name a changed directory entry, as sender or recipient, are
extracted again. Their rows are replaced in both tables, and archives without
such items are not rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskstat.config import DEFAULT_RULES, Rules
from deskstat.operators.extract import Extraction, extract
from deskstat.session import bounded_broadcast, cut_lineage
from deskstat.sources import message_table as M
from deskstat.sources.entry_index import EntryIndex, named_entries

_ADDRESSED = ["sender", "recipients", "is_final_reply"]


def changed_entries(old: DataFrame, new: DataFrame) -> DataFrame:
    """``entry_id`` of entries that were added, removed, or changed in kind or address."""
    def entries(book: DataFrame, name: str) -> DataFrame:
        return book.select("entry_id", F.struct("kind", "smtp").alias(name))
    return (entries(old, "old").join(entries(new, "new"), "entry_id", "full_outer")
            .where(~F.col("old").eqNullSafe(F.col("new"))).select("entry_id"))


def items_naming(items: DataFrame, entries: DataFrame) -> DataFrame:
    """``message_id`` of items with one of the directory entries as sender or recipient."""
    return (items.select("message_id", named_entries().alias("entry_id"))
            .join(bounded_broadcast(entries), "entry_id", "left_semi").select("message_id").distinct())


def renew(spark: SparkSession, items: DataFrame, folders: DataFrame, old_book: DataFrame, new_book: DataFrame,
          desks: DataFrame, messages_path: str, rejects_path: str, rules: Rules = DEFAULT_RULES,
          index: EntryIndex | None = None) -> DataFrame:
    """Renew both tables, written with ``old_book``, for ``new_book``; return what changed.

    One row per item whose sender, recipients, final-reply flag or reject
    reason differs: ``was_accepted`` and ``accepted`` tell whether the message
    table had and has it, the other columns hold the new values. A second run
    changes nothing more.

    With an ``index`` that holds all ``items``, their addresses are not searched,
    and an export partitioned by archive is read only where it has such items.
    """
    changed = changed_entries(old_book, new_book)
    if index is None:
        ids = cut_lineage(items_naming(items, changed), "renewed_ids")
    else:
        found = cut_lineage(index.items_naming(cut_lineage(changed, "changed_entries")), "renewed_ids")
        ids = found.select("message_id")
        items = items.join(bounded_broadcast(found.select(*M.PARTITIONS).distinct()), M.PARTITIONS, "left_semi")
    again = extract(spark, items.join(ids, "message_id", "left_semi"), folders, new_book, desks, rules)
    again = Extraction(cut_lineage(again.items, "renewed_items"))
    messages, rejects = M.read_messages(spark, messages_path), M.read_rejects(spark, rejects_path)
    before = _outcomes(messages, rejects).join(ids, "message_id", "left_semi")
    changes = cut_lineage(_changes(before, _outcomes(again.messages, again.rejects)), "directory_changes")
    M.replace_rows(messages, again.messages, ids, messages_path)
    M.replace_rows(rejects, again.rejects, ids, rejects_path)
    return changes


def _outcomes(messages: DataFrame, rejects: DataFrame) -> DataFrame:
    accepted = messages.select("message_id", F.lit(True).alias("accepted"), *_ADDRESSED)
    refused = rejects.select("message_id", F.lit(False).alias("accepted"), "reason")
    return accepted.unionByName(refused, allowMissingColumns=True)


def _changes(before: DataFrame, after: DataFrame) -> DataFrame:
    compared = [*_ADDRESSED, "reason"]
    old = before.select("message_id", F.col("accepted").alias("was_accepted"),
                        *(F.col(name).alias(f"old_{name}") for name in compared))
    same = F.lit(True)
    for name in compared:
        same = same & F.col(name).eqNullSafe(F.col(f"old_{name}"))
    return old.join(after, "message_id", "full_outer").where(~same).select(
        "message_id", *(F.coalesce(name, F.lit(False)).alias(name) for name in ("was_accepted", "accepted")), *compared)
