"""Numbers of runs of months and of growing archives, on made-up messages."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from deskstat.operators import metrics, periods, sketches
from deskstat.sources import report_store

ROWS = ("mailbox string, archive_year int, sent_at timestamp_ntz, ticket_id string, thread_key string, recipients string, "
        "folder_path string, is_final_reply boolean, is_direct_reply boolean, is_media boolean, is_crm boolean, "
        "export_month date")


@pytest.fixture(scope="module")
def rows(spark):
    draw = random.Random(4)
    made_up = []
    for _ in range(900):
        ticket = draw.choice([None, *"ABCDEFGHIJKLMNOPQRSTUVWXYZ"])
        sent = dt.datetime(2023, 1, 1) + dt.timedelta(seconds=draw.randrange(200 * 86400))
        month = (sent + dt.timedelta(days=draw.choice([0, 0, 0, 45]))).date().replace(day=1)
        made_up.append((draw.choice(["a@x", "b@x"]), draw.choice([2022, 2023]), sent, ticket, ticket or draw.choice(["c1", "c2", None]),
                        draw.choice([None, "r1", "r2"]), draw.choice(["\\in\\Tax", "\\in\\Media", "\\in\\Additional"]),
                        *(draw.random() < 0.5 for _ in range(4)), month))
    return spark.createDataFrame(made_up, ROWS).withColumn("month", F.trunc("sent_at", "month")).cache()


def numbers(part, keys):
    found = (metrics.kpi_counts(part, keys).join(metrics.follow_ups(part, keys), keys)
             .join(metrics.avg_close_time(part, keys).withColumnRenamed("avg_seconds", "avg_close_seconds"), keys))
    return {tuple(row[key] for key in keys): tuple(row[name] for name in periods.NUMBERS) for row in found.collect()}


def test_any_run_of_months_equals_its_messages(rows):
    contributed = periods.contributions(rows, ["mailbox"], "month").cache()
    amounts = periods.amounts(contributed, ["mailbox"], "month")
    found = periods.period_numbers(amounts, periods.all_periods(amounts, ["mailbox"]), ["mailbox"]).collect()
    assert len(found) == 2 * 7 * 8 // 2
    for first, last in [(1, 7), (2, 2), (3, 6), (1, 2)]:
        first, last = dt.date(2023, first, 1), dt.date(2023, last, 1)
        wanted = numbers(rows.where(F.col("month").between(first, last)), ["mailbox"])
        assert wanted == {(row["mailbox"],): tuple(row[name] for name in periods.NUMBERS) for row in found
                          if (row["first_month"], row["last_month"]) == (first, last)}


def test_store_follows_the_exports(spark, rows, tmp_path):
    store, month = str(tmp_path), F.col("export_month")
    only_a = rows.where((month != dt.date(2023, 5, 1)) | (F.col("mailbox") == "a@x"))
    report_store.take_in(spark, only_a.where(month < dt.date(2023, 4, 1)), store)
    early = sorted(map(tuple, report_store.report_numbers(spark, store).collect()), key=str)
    report_store.take_in(spark, only_a.where(month == dt.date(2023, 4, 1)), store)
    report_store.take_in(spark, only_a.where(month <= dt.date(2023, 5, 1)), store)
    found = report_store.report_numbers(spark, store).cache()
    report_store.take_in(spark, only_a.where(month == dt.date(2023, 4, 1)), store)
    assert sorted(map(tuple, report_store.report_numbers(spark, store).collect()), key=str) == sorted(map(tuple, found.collect()), key=str)
    assert set(early) <= set(map(tuple, found.collect()))

    months = {row["export_month"] for row in found.collect()}
    assert months == {dt.date(2023, n, 1) for n in range(1, 6)}
    assert {row["mailbox"] for row in found.where(month == dt.date(2023, 5, 1)).collect()} == {"a@x"}
    for taken in (dt.date(2023, 3, 1), dt.date(2023, 5, 1)):
        so_far = only_a.where(month <= taken)
        touched = {(r["mailbox"], r["archive_year"]): r["new_messages"] for r in found.where(month == taken).collect()}
        counts = so_far.where(month == taken).groupBy("mailbox", "archive_year").count().collect()
        assert touched == {tuple(row)[:2]: row["count"] for row in counts}
        wanted = numbers(so_far, ["mailbox", "archive_year"])
        assert {(r["mailbox"], r["archive_year"]): tuple(r[name] for name in periods.NUMBERS)
                for r in found.where(month == taken).collect()} == {key: wanted[key] for key in touched}


def test_older_months_come_first(spark, rows, tmp_path):
    late, early = (rows.where(F.month("export_month") == n) for n in (4, 3))
    report_store.take_in(spark, rows.limit(0), str(tmp_path))
    report_store.take_in(spark, late, str(tmp_path))
    with pytest.raises(ValueError):
        report_store.take_in(spark, early, str(tmp_path))


def test_merged_quantiles_stay_within_their_rank_error(spark):
    draw = random.Random(8)
    values = [(n % 6 + 1, int(draw.lognormvariate(9, 2))) for n in range(60_000)] + [(7, 5), (7, 9)]
    frame = spark.createDataFrame([("a", dt.date(2023, m, 1), v) for m, v in values], "mailbox string, month date, value bigint")
    monthly = sketches.monthly_quantile_sketches(frame, ["mailbox"], "month", "value")
    found = sketches.period_quantiles(monthly, ["mailbox"], "month", {"p50": 0.5, "p90": 0.9}).collect()
    assert len(found) == 28
    for row in found:
        inside = sorted(v for m, v in values if row["first_month"].month <= m <= row["last_month"].month)
        assert row["n"] == len(inside)
        for name, share in (("p50", 0.5), ("p90", 0.9)):
            ranks = [at for at, v in enumerate(inside, start=1) if v == row[name]]
            assert min(abs(rank - math.ceil(share * len(inside))) for rank in ranks) <= math.ceil(0.01 * len(inside))
