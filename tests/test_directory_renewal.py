"""Which items a changed directory touches, and replacing their rows."""

import re

from deskstat.schemas import REJECTS
from deskstat.sources import directory_renewal as R
from deskstat.sources import message_table as M
from deskstat.sources.entry_index import EntryIndex

_BOOK = "entry_id string, kind string, display_name string, smtp string"


def test_only_items_naming_changed_entries(spark):
    old = spark.createDataFrame([("same", "user", "S", "s@x"), ("moved", "user", "M", "m@x"), ("left", "list", "L", None)], _BOOK)
    new = spark.createDataFrame([("same", "user", "Renamed", "s@x"), ("moved", "user", "M", "m@y"), ("new", "user", "N", "n@x")], _BOOK)
    entries = R.changed_entries(old, new)
    assert {r.entry_id for r in entries.collect()} == {"moved", "left", "new"}
    items = spark.createDataFrame(
        [(1, "same", ["same"]), (2, "moved", None), (2, "moved", None), (3, None, ["same", "left", None]), (4, None, None)],
        "message_id long, sender_entry_id string, recipient_entry_ids array<string>")
    assert sorted(r.message_id for r in R.items_naming(items, entries).collect()) == [2, 3]


def test_archive_left_without_rows_reads_as_empty(spark, tmp_path):
    def rejects(*rows):
        return spark.createDataFrame([dict(zip(("message_id", "mailbox", "archive_year", "folder_id", "reason"), r)) for r in rows], REJECTS)
    path = str(tmp_path / "rejects")
    M.write_rejects(rejects((1, "a@x", 2023, 7, "no_body"), (2, "b@x", 2023, 8, "no_body"), (3, "b@x", 2023, 8, "no_subject")), path)
    ids = spark.createDataFrame([(1,), (2,)], "message_id long")
    for _ in range(2):
        M.replace_rows(M.read_rejects(spark, path), rejects((2, "b@x", 2023, 8, "no_sent_at")), ids, path)
        assert {(r.message_id, r.reason) for r in M.read_rejects(spark, path).collect()} == {(2, "no_sent_at"), (3, "no_subject")}


def test_index_finds_what_a_search_of_all_items_finds(spark, tmp_path):
    rows = [(n, "a@x", 2020 + n % 3, f"e{n % 17}" if n % 5 else None, ["desk", None, f"e{n % 23}"] if n % 7 else None)
            for n in range(300)]
    items = spark.createDataFrame(
        rows, "message_id long, mailbox string, archive_year int, sender_entry_id string, recipient_entry_ids array<string>")
    index = EntryIndex(spark, str(tmp_path / "entries"), buckets=8)
    for batch in ("message_id < 200", "message_id >= 100"):
        index.add(items.where(batch))
    for names in (["e3", "e20", "unknown"], ["desk"], []):
        found = index.items_naming(spark.createDataFrame([(name,) for name in names], "entry_id string"))
        assert sorted(map(tuple, found.collect())) == [row[:3] for row in rows if {row[3], *(row[4] or [])} & set(names)]
    one = index.items_naming(spark.createDataFrame([("e3",)], "entry_id string"))
    assert re.search(r"PartitionFilters: \[[^\]]*bucket#\d+ = \d", one._jdf.queryExecution().executedPlan().toString())


def test_rebuilt_archive_without_rows_loses_its_old_ones(spark, tmp_path):
    def rejects(*rows):
        return spark.createDataFrame([dict(zip(("message_id", "mailbox", "archive_year", "folder_id", "reason"), r)) for r in rows], REJECTS)
    path = str(tmp_path / "rejects")
    M.write_rejects(rejects((1, "a@x", 2023, 7, "no_body"), (2, "b@x", 2023, 8, "no_body"), (3, "c@x", 2023, 9, "no_body")), path)
    rebuilt = spark.createDataFrame([("a@x", 2023), ("b@x", 2023)], "mailbox string, archive_year int")
    M.write_rejects(rejects((4, "b@x", 2023, 8, "no_subject")), path, rebuilt)
    assert sorted(r.message_id for r in M.read_rejects(spark, path).collect()) == [3, 4]
