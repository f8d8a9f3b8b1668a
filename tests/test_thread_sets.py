"""Distinct counts and overlaps of periods against plain sets."""

import random
from collections import defaultdict
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from deskstat.operators import thread_sets
from deskstat.plans import mailbox_reports
from deskstat.session import run_dir
from deskstat.sources.thread_set_store import ThreadSets
from tests.conftest import data_dir

ROWS = ("mailbox string, sent_at timestamp_ntz, thread_key string, ticket_id string, is_media boolean, "
        "is_final_reply boolean, is_crm boolean")
PERIODS = {"odd": [1, 3, 5], "even": [2, 4, 6], "all": [1, 2, 3, 4, 5, 6], "march": [3], "empty": [12]}


def _periods(spark, periods):
    return spark.createDataFrame([(name, date(2024, month, 1)) for name, months in periods.items() for month in months],
                                 "period string, sent_month date")


@pytest.fixture(scope="module")
def filled(spark):
    """Random messages, taken in as two batches of mixed months, of which the second comes twice."""
    rng = random.Random(3)
    rows = []
    for _ in range(900):
        ticket = rng.choice([None, f"t{rng.randrange(200)}", f"t{rng.randrange(200)}"])
        thread = ticket or rng.choice([None, f"c{rng.randrange(80)}"])
        rows.append((rng.choice("ab"), datetime(2024, rng.randint(1, 6), rng.randint(1, 28)), thread, ticket,
                     rng.random() < 0.2, rng.random() < 0.5, rng.random() < 0.5))
    store = ThreadSets(spark, run_dir(spark, "thread_sets"))
    undated = [("a", None, "undated", "undated", True, True, True)]
    for batch in (rows[:400] + undated, rows[400:], rows[400:]):
        store.take_in(spark.createDataFrame(batch, ROWS))
    return store, rows


def _of(rows, mailbox, period):
    return [row[2:] for row in rows if row[0] == mailbox and row[1].month in PERIODS[period]]


def test_numbers_have_no_gaps_and_no_repeats(filled):
    store, rows = filled
    numbers = store.table("numbers").collect()
    for mailbox in "ab":
        threads = {row[0] for row in _of(rows, mailbox, "all")} - {None}
        assert sorted(r["number"] for r in numbers if r["mailbox"] == mailbox) == list(range(1, len(threads) + 1))


def test_counts_of_any_set_of_months_are_exact(spark, filled):
    store, rows = filled
    want = set()
    for mailbox in "ab":
        for period in PERIODS.keys() - {"empty"}:
            own = _of(rows, mailbox, period)
            tickets = {ticket for _, ticket, *_ in own}
            want.add((mailbox, period, len({thread for thread, *_ in own} - {None}), len(tickets), len(tickets - {None}),
                      len({thread for thread, _, media, *_ in own if media} - {None}),
                      len({ticket for _, ticket, _, final, crm in own if final and crm} - {None})))
    assert set(map(tuple, store.distinct_counts(_periods(spark, PERIODS)).collect())) == want


def test_small_overlaps_are_exact(spark, filled):
    store, rows = filled
    pairs = [("odd", "even"), ("march", "all"), ("march", "empty"), ("empty", "odd")]
    want = set()
    for mailbox in "ab":
        for pair in pairs:
            one, other = ({row[0] for row in _of(rows, mailbox, period)} - {None} for period in pair)
            want.add((mailbox, *pair, len(one & other), len(one - other), len(other - one)))
    found = store.overlap(_periods(spark, PERIODS), spark.createDataFrame(pairs, "period string, later_period string"))
    assert set(map(tuple, found.collect())) == want


def test_more_threads_than_a_bitmap_or_sketch_holds(spark):
    def threads(month, first, end):
        key = F.col("id").cast("string")
        return spark.range(first, end).select(
            F.lit("a").alias("mailbox"), F.lit(date(2024, month, 9)).cast("timestamp_ntz").alias("sent_at"),
            key.alias("thread_key"), key.alias("ticket_id"),
            *(F.lit(False).alias(flag) for flag in ("is_media", "is_final_reply", "is_crm")))
    store = ThreadSets(spark, run_dir(spark, "thread_sets"))
    store.take_in(threads(1, 0, 70_000).union(threads(2, 40_000, 100_000)))
    periods = _periods(spark, {"one": [1], "two": [2], "both": [1, 2]})
    counts = {row["period"]: row["distinct_queries"] for row in store.distinct_counts(periods).collect()}
    assert counts == {"one": 70_000, "two": 60_000, "both": 100_000}
    found = store.overlap(periods, spark.createDataFrame([("one", "two")], "period string, later_period string")).first()
    assert found[-3:] == pytest.approx((30_000, 40_000, 30_000), abs=3 * 100_000 / 2 ** (thread_sets.THETA_LG_SIZE / 2))


def test_an_empty_store_has_no_counts(spark):
    store = ThreadSets(spark, run_dir(spark, "thread_sets"))
    assert store.distinct_counts(_periods(spark, PERIODS)).isEmpty()


def test_quarterly_turnover_matches_plain_sets(spark):
    threads = defaultdict(set)
    for row in mailbox_reports.rows(spark, data_dir("odd")).where("thread_key is not null").collect():
        threads[row["mailbox"], row["sent_at"].year * 4 + (row["sent_at"].month - 1) // 3].add(row["thread_key"])

    def first_day(quarter):
        return date(quarter // 4, quarter % 4 * 3 + 1, 1)
    want = set()
    for mailbox, quarter in {(mailbox, quarter - back) for mailbox, quarter in threads for back in (0, 1)}:
        one, other = threads[mailbox, quarter], threads[mailbox, quarter + 1]
        want.add((mailbox, first_day(quarter), first_day(quarter + 1), len(one & other), len(one - other), len(other - one)))
    assert set(map(tuple, mailbox_reports.quarterly_turnover(spark, data_dir("odd")).collect())) == want
