"""The bucketed message table: its rows after upserts, and plans that leave stored rows where they are."""

from datetime import datetime

import pytest

from deskstat.schemas import MESSAGES
from deskstat.sources.bucketed_messages import BucketedMessages


def batch(spark, bodies):
    """Made-up messages from (id, body) pairs."""
    fixed = dict.fromkeys(MESSAGES.fieldNames()) | {"mailbox": "desk", "archive_year": 2024, "sent_at": datetime(2024, 5, 6)}
    return spark.createDataFrame([tuple((fixed | {"message_id": i, "body": body}).values()) for i, body in bodies],
                                 ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in MESSAGES.fields))


def bodies(messages):
    return sorted((row.message_id, row.body) for row in messages.collect())


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def filled(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("messages"))
    table = BucketedMessages.open(spark, path, buckets=4)
    assert table.read().count() == 0
    table.upsert(batch(spark, [(1, "a"), (2, "b"), (2, "b"), (3, None), (None, "no id")]))
    for _ in range(2):
        table.upsert(batch(spark, [(2, "b"), (3, ""), (1, "changed"), (4, "d")]))
    table.upsert(batch(spark, [(1, "a")]))
    table.upsert(batch(spark, []))
    return path, table


def test_only_changes_are_written(spark, filled):
    _, table = filled
    assert table.read().columns == MESSAGES.fieldNames()
    assert bodies(table.read()) == [(1, "a"), (2, "b"), (3, ""), (4, "d")]
    assert table.revision() == 3 and spark.table(table.name).count() == 3 + 3 + 1


def test_earlier_revisions(filled):
    _, table = filled
    assert bodies(table.read(1)) == [(1, "a"), (2, "b"), (3, None)]
    assert bodies(table.read(2))[0] == (1, "changed")


def test_stored_rows_are_never_shuffled(spark, filled):
    _, table = filled
    assert "Exchange" not in plan(table.read())
    join, stored_side = plan(table.changes(batch(spark, [(1, "x")]))).rsplit("+- Sort [message_id", 1)
    assert "SortMergeJoin" in join and "Bucketed: true" in stored_side
    assert "Exchange" not in stored_side and "body" not in stored_side


def test_search_reads_one_bucket(filled):
    _, table = filled
    assert "SelectedBucketsCount: 1 out of 4" in plan(table.find([4]))
    assert bodies(table.find([1, 4, 9])) == [(1, "a"), (4, "d")]


def test_a_table_keeps_its_buckets_when_the_catalog_forgets_it(spark, filled):
    path, table = filled
    spark.sql(f"DROP TABLE {table.name}")
    again = BucketedMessages.open(spark, path, buckets=9)
    assert again.buckets == 4 and bodies(again.find([3])) == [(3, "")]


def test_compaction(spark, filled, tmp_path):
    _, table = filled
    compacted = table.compact(str(tmp_path))
    assert bodies(compacted.read()) == bodies(table.read())
    assert spark.table(compacted.name).count() == 4
    assert compacted.changes(table.read()).count() == 0
    with pytest.raises(ValueError):
        table.compact(str(tmp_path))
