"""Large message files: shared among tasks, and read back without change."""

import random
from collections import Counter
from contextlib import contextmanager
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from deskstat.config import MESSAGE_CSV_HEADER
from deskstat.session import run_dir
from deskstat.sources import large_csv, message_csv

SPLIT = "spark.sql.files.maxPartitionBytes"
MESSAGES = (
    "mailbox string, archive_year int, sent_at timestamp_ntz, ticket_id string, subject string, "
    "sender string, recipients string, body string, cc string, folder_path string, "
    "conversation_id string, is_final_reply boolean, is_direct_reply boolean, is_media boolean, "
    "is_crm boolean, month int")

# All mail below is made up for the tests, the record quoted inside a body too.
QUOTED_RECORD = "\n2020/01/02 03:04:05,NA,s,a,b,text,,Inbox,c,True,False,False,False,01\n"
PIECES = ['"', '""', ",", '","', "\n", "\n\n", "\r\n", "\r", '"\n"', " ", "\\", "#", "NA", "some words",
          QUOTED_RECORD, *map(chr, (0, 0xE9, 0x2028, 0xFEFF, 0xFFFF, 0x1F600))]


def _messages(spark, texts, archives=(("desk", 2020),)):
    rows = [(*archives[i % len(archives)], datetime(2020, 1, 2), None, subject, "a", "b", body, None,
             "Inbox", str(i), True, False, False, False, 1) for i, (subject, body) in enumerate(texts)]
    return spark.createDataFrame(rows, MESSAGES)


@contextmanager
def _settings(spark, values):
    before = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def _rows(df):
    columns = [f"`{c}`" for c in (*MESSAGE_CSV_HEADER, *message_csv.PARTITION_COLUMNS)]
    return Counter(tuple(value or None for value in row) for row in df.select(*columns).collect())


def test_large_file_is_shared_among_tasks(spark):
    body = F.concat_ws("\r\n", *[F.sha2(F.concat("conversation_id", F.lit(f'"{i}')), 512) for i in range(8)])
    messages = (_messages(spark, [('say "hi"', None)]).crossJoin(spark.range(2000))
                .withColumn("conversation_id", F.col("id").cast("string")).withColumn("body", body))
    path = run_dir(spark, "large_file")
    message_csv.write_message_files(messages, path)
    assert spark.read.format("binaryFile").load(path).count() == 1
    with _settings(spark, {SPLIT: "200k"}):
        back = message_csv.read_message_files(spark, path)
        per_task = back.groupBy(F.spark_partition_id()).count().collect()
        assert max(r["count"] for r in per_task) < 2000 / 4
        assert _rows(back) == _rows(message_csv.to_file_rows(messages))


@pytest.mark.parametrize("split_bytes, batch_lines", [(1499, 10_000), (3001, 3), (4999, 1)])
def test_records_survive_any_cut(spark, split_bytes, batch_lines):
    rng = random.Random(split_bytes)
    texts = [tuple("".join(rng.choices(PIECES, k=rng.randrange(8))) for _ in "sb") for _ in range(150)]
    texts += [("many lines", QUOTED_RECORD * 70), ("one line", "x" * 4000), (None, None)]
    messages = _messages(spark, texts, [("007", 2020), ("007", 2021), ("a/b c", 2020)])
    messages = messages.unionAll(messages.where("conversation_id = '5'")).unionAll(
        _messages(spark, [("small", "file\r\n")], [("other", 2019)]))
    path = run_dir(spark, "cut_files")
    message_csv.write_message_files(messages, path)
    with _settings(spark, {SPLIT: split_bytes, "spark.sql.execution.arrow.maxRecordsPerBatch": batch_lines}):
        back = message_csv.read_message_files(spark, path)
    assert back.schema == message_csv.read_message_files(spark, path).schema
    assert _rows(back) == _rows(message_csv.to_file_rows(messages))


def test_uneven_file_reads_as_it_does_whole(spark, tmp_path):
    # Deliberately damaged: short records, a blank line, a bad byte, no last line break.
    (tmp_path / "messages.csv").write_bytes(
        ",".join(MESSAGE_CSV_HEADER).encode() + b'\na,"b\nc",""\n\n' + b"x," * 13 + b'\xff\nz,"' + b"z" * 200_000 + b'"')
    whole = message_csv.read_message_files(spark, str(tmp_path))
    with _settings(spark, {SPLIT: "50k"}):
        shared = message_csv.read_message_files(spark, str(tmp_path))
    assert whole.count() == 3
    assert sorted(shared.collect()) == sorted(whole.collect())


@pytest.mark.parametrize("setting, size", [("1499", 1499), ("70b", 70), ("16m", 16 << 20), ("2GB", 2 << 30)])
def test_split_size_follows_the_session(spark, setting, size):
    with _settings(spark, {SPLIT: setting}):
        assert large_csv.split_bytes(spark) == size
