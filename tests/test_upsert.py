"""Upserts into the message table, on made-up messages."""

from pyspark.sql import functions as F

from deskstat.schemas import MESSAGES
from deskstat.session import run_dir
from deskstat.sources import message_table as M

GIVEN = ["message_id", "archive_year", "body"]


def messages(spark, *rows):
    given = spark.createDataFrame(list(rows), "message_id bigint, archive_year int, body string").withColumns(
        {"mailbox": F.lit("a@x"), "folder_path": F.lit("Inbox")})
    return spark.createDataFrame([], MESSAGES).unionByName(given, allowMissingColumns=True).coalesce(1)


def stored(spark, path):
    table = M.read_messages(spark, path)
    return sorted(map(tuple, table.select(GIVEN).collect())), set(table.inputFiles())


def test_only_archives_with_a_changed_message_are_rewritten(spark):
    path = run_dir(spark, "upsert")
    M.write_messages(messages(spark, (1, 2022, "a"), (2, 2023, "b"), (3, 2023, "c"), (4, 2024, "d"), (4, 2024, "d"),
                              (5, 2021, "e")), path)
    _, before = stored(spark, path)
    batch = messages(spark, (1, 2022, "a"), (6, 2022, "new"), (2, 2023, None), (7, 2023, "new"), (4, 2024, "d"),
                     (5, 2022, "e"), (8, 2021, "new"), (9, None, "new"))
    M.upsert_messages(spark, batch, path)
    rows, files = stored(spark, path)
    assert rows == [(1, 2022, "a"), (2, 2023, None), (3, 2023, "c"), (4, 2024, "d"), (5, 2022, "e"), (6, 2022, "new"),
                    (7, 2023, "new"), (8, 2021, "new"), (9, None, "new")]
    assert before & files == {file for file in before if "archive_year=2022" in file}
    M.upsert_messages(spark, batch, path)
    assert stored(spark, path) == (rows, files)
