"""Reopened threads and desk response times on hand-built threads."""

from datetime import datetime as dt

import pytest
from pyspark.sql import functions as F

from deskstat.operators import threads

SCHEMA = ("archive_year int, thread_key string, sent_at timestamp_ntz, "
          "is_final_reply boolean, area string")


@pytest.fixture(scope="module")
def marks(spark):
    rows = [
        # A: answered within the hour, then the customer writes again.
        (2024, "A", dt(2024, 1, 8, 9), False, "Inbox"),
        (2024, "A", dt(2024, 1, 8, 10), True, "Banks"),
        (2024, "A", dt(2024, 1, 9, 8), False, "Inbox"),
        (2024, "A", None, True, "Labour"),
        # B: the desk writes first; the later inbound message reopens it.
        (2024, "B", dt(2024, 1, 10, 12), True, "Labour"),
        (2024, "B", dt(2024, 1, 11, 12), False, "Inbox"),
        # C: asked on Friday evening, answered on Monday morning.
        (2024, "C", dt(2024, 1, 12, 17), False, "Inbox"),
        (2024, "C", dt(2024, 1, 15, 9), True, "Banks"),
        # D: never answered.
        (2024, "D", dt(2024, 1, 16, 8), False, "Inbox"),
        # E: three replies in the same second; the first named area wins.
        (2024, "E", dt(2024, 1, 17, 8), False, "Inbox"),
        (2024, "E", dt(2024, 1, 17, 9), True, "Zeta"),
        (2024, "E", dt(2024, 1, 17, 9), True, None),
        (2024, "E", dt(2024, 1, 17, 9), True, "Alpha"),
        # No thread key: left out.
        (2024, None, dt(2024, 1, 18, 8), False, "Inbox"),
        (2024, None, dt(2024, 1, 18, 9), True, "Banks"),
    ]
    # F: the desk's own notes to colleagues neither open nor reopen the thread.
    own = [
        (2024, "F", dt(2024, 1, 18, 8), False, "Inbox"),
        (2024, "F", dt(2024, 1, 18, 12), False, "Inbox"),
    ]
    rows += [
        (2024, "F", dt(2024, 1, 18, 9), False, "Inbox"),
        (2024, "F", dt(2024, 1, 18, 10), True, "Trade"),
    ]
    sent = (spark.createDataFrame(rows, SCHEMA).withColumn("is_own", F.col("is_final_reply"))
            .union(spark.createDataFrame(own, SCHEMA).withColumn("is_own", F.lit(True))))
    return threads.reply_marks(sent, ["archive_year"]).cache()


def test_reopen_rate(marks):
    got = [tuple(r) for r in threads.reopen_rate(marks, ["archive_year"]).collect()]
    assert got == [(2024, 1, 5, 2, 0.4)]


def test_response_times(marks):
    got = {r["area"]: tuple(r)[2:] for r in threads.response_times(marks, ["archive_year"]).collect()}
    # C spans a weekend: 2 days 16 hours elapsed, one business day, so 1 day 16 hours.
    assert got == {
        "Banks": (2, (3600 + 144000) // 2, 1, "0 days 20 hours"),
        "Alpha": (1, 3600, 1, "0 days 01 hours"),
        "Trade": (1, 3600, 1, "0 days 01 hours"),
    }
