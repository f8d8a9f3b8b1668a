"""Edge vectors of the column expressions: subjects, senders, recipients, times."""

import datetime as dt

import numpy as np
import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from deskstat.functions import text, timefmt
from deskstat.operators import extract
from deskstat.schemas import ADDRESS_BOOK


SUBJECTS = [
    # raw subject, cleaned and cut subject, ticket id, is_crm, malformed
    ("RE: [EXT] Rates, daily (#Case - 1001)", " Rates daily ", "1001", True, False),
    ("FW: Loans REQ-00000002 urgent", " Loans ", "REQ-00000002", False, False),
    ("EUR: rates", "EU rates", None, False, False),
    ("Fwd: re: hello", "Fwd: re: hello", None, False, False),
    ("R,E: x", " x", None, False, False),
    ("[EXT]: x", "x", None, False, False),
    ("A (#7) - tail", "A ", "tail", True, False),
    ("A (#x - 1- 2)", "A ", "1", True, False),
    ("A REQ-1 (#x - 9)", "A REQ-1 ", "9", True, False),
    ("A (#x - )", "A ", None, True, False),
    ("REQ-12REQ-34", "", "REQ-12", False, False),
    ("Broken (#1001)", None, None, True, True),
]


def test_subject_cleaning_and_tickets(spark):
    df = spark.createDataFrame([(s,) for s, *_ in SUBJECTS], "subject string")
    out = df.select("subject", text.parse_ticket(text.clean_subject(F.col("subject"))).alias("t"))
    got = {r.subject: (r.t.subject_cut, r.t.ticket_id, r.t.is_crm, r.t.malformed)
           for r in out.collect()}
    for raw, cut, ticket, crm, bad in SUBJECTS:
        assert got[raw] == (cut, ticket, crm, bad), raw


def test_body_and_path(spark):
    df = spark.createDataFrame([('say "hi"\r\nbye', "a%2Fb%2f%20\\c ")], "b string, p string")
    row = df.select(text.clean_body(F.col("b")).alias("b"),
                    text.normalize_path(F.col("p")).alias("p")).first()
    assert row.b == "say hi\r\nbye"
    assert row.p == "a|b%2f%20\\c "


def _book(spark):
    return spark.createDataFrame([
        ("u-ann", "user", "Ann", "ann@example.org"),
        ("u-old", "user", "Old", ""),
        ("u-s", "user", "Desk", "s@x"),
        ("u-a", "user", "A", "a@x"),
        ("u-b", "user", "B", "b@x"),
        ("u-ops", "user", "Ops", "ops@x"),
        ("l-team", "list", "Team", "team@example.org"),
    ], ADDRESS_BOOK)


def test_sender_chain(spark):
    items = spark.createDataFrame([
        (1, "u-ann", "whatever"),
        (2, "u-old", "/o=Org/cn=escm01ab"),
        (3, "u-old", "/o=Org/cn=other"),
        (4, "u-old", None),
        (5, "l-team", "anything"),
        (6, "x-out", "bob@example.com"),
        (7, "x-out", None),
        (8, None, None),
    ], "message_id long, sender_entry_id string, sender_address string")
    got = {r.message_id: (r.sender, r.sender_rule)
           for r in extract.resolve_sender(items, _book(spark)).collect()}
    assert got == {
        1: ("ann@example.org", "user"), 2: ("escm01ab", "legacy"), 3: ("internal", "internal"),
        4: ("unknown", "unknown"), 5: ("team@example.org", "list"),
        6: ("bob@example.com", "outside"), 7: (None, "outside"), 8: ("unknown", "none"),
    }


def test_recipient_text(spark):
    rows = [
        (1, ["u-a", "u-s", "u-b"], None, "a@x; b@x"),
        (2, ["u-s", "u-a"], None, "; a@x"),
        (3, ["u-a", "u-s"], None, "a@x; "),
        (4, ["u-ops"], None, "op"),
        (5, ["u-s"], None, None),
        (6, [], None, None),
        (7, None, None, None),
        (8, ["x-p", "x-q"], "p@y; q@y", "p@y; q@y; p@y; q@y"),
    ]
    items = spark.createDataFrame(
        [(i, "x-s", "s@x", r, t) for i, r, t, _ in rows for _ in range(2)],
        "message_id long, sender_entry_id string, sender_address string, "
        "recipient_entry_ids array<string>, to_text string")
    found = extract.dedupe_with_addresses(items, extract.directory_entries(_book(spark)))
    out = extract.recipients_from_entries(extract.sender_from_entry(found)).collect()
    assert len(out) == len(rows) and {r.sender for r in out} == {"s@x"}
    got = {r.message_id: r.recipients for r in out}
    assert got == {i: want for i, _, _, want in rows}


TURNAROUNDS = [
    # first, last, hours
    ("2024-01-08 23:00:00", "2024-01-09 01:00:00", 2),
    ("2024-01-05 10:00:00", "2024-01-08 16:00:00", 30),
    ("2024-01-05 16:00:00", "2024-01-08 10:00:00", 42),
    ("2024-01-05 16:00:00", "2024-01-08 15:00:00", 47),
    ("2024-01-05 16:00:00", "2024-01-08 16:00:00", 24),
    ("2024-01-06 10:00:00", "2024-01-07 09:00:00", 23),
    ("2024-01-06 10:00:00", "2024-01-07 10:00:00", 0),
    ("2024-01-01 09:00:00", "2024-02-12 09:00:00", 720),
]


def test_turnaround_vectors(spark):
    df = spark.createDataFrame(TURNAROUNDS, "a string, b string, h int").select(
        F.to_timestamp_ntz("a").alias("a"), F.to_timestamp_ntz("b").alias("b"), "h")
    for r in df.select("h", timefmt.turnaround_seconds(F.col("a"), F.col("b")).alias("t")).collect():
        assert r.t == r.h * 3600


@pytest.mark.parametrize("seconds,label,full", [
    (151 * 3600, "6 days 07 hours", "6 days 07:00:00"),
    ((12 * 24 + 15) * 3600, "12 days 1 hours", "12 days 15:00:00"),
    (543_600.7, "6 days 07 hours", "6 days 07:00:00"),
    (58_509, "0 days 16 hours", "0 days 16:15:09"),
])
def test_duration_text(spark, seconds, label, full):
    row = spark.range(1).select(
        timefmt.duration_label(F.lit(seconds)).alias("l"),
        timefmt.duration_text(F.floor(F.lit(seconds))).alias("f")).first()
    assert (row.l, row.f) == (label, full)


@pytest.mark.parametrize("share,text_value", [
    (100 * 2 / 12, "16.67 %"), (50.0, "50.0 %"), (100.0, "100.0 %"), (0.0, "0.0 %"),
    (3.125, "3.12 %"), (0.575, "0.57 %"),
])
def test_percent_text(spark, share, text_value):
    assert spark.range(1).select(timefmt.percent_text(F.lit(share)).alias("p")).first().p == text_value


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.dates(dt.date(2000, 1, 1), dt.date(2030, 12, 31)),
                          st.integers(0, 800)), min_size=1, max_size=40))
def test_business_days_match_numpy(spark, pairs):
    rows = [(d0, d0 + dt.timedelta(days=n)) for d0, n in pairs]
    df = spark.createDataFrame(rows, "d0 date, d1 date")
    got = [r.n for r in df.select(timefmt.business_days(F.col("d0"), F.col("d1")).alias("n")).collect()]
    want = [int(np.busday_count(a, b)) for a, b in rows]
    assert got == want


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 2_000_000_000), st.integers(0, 120 * 86400)),
                min_size=1, max_size=30))
def test_turnaround_bounds(spark, spans):
    rows = [(dt.datetime(1970, 1, 1) + dt.timedelta(seconds=a),
             dt.datetime(1970, 1, 1) + dt.timedelta(seconds=a + e)) for a, e in spans]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz").select(
        timefmt.wall_elapsed_seconds(F.col("a"), F.col("b")).alias("e"),
        timefmt.turnaround_seconds(F.col("a"), F.col("b")).alias("t"))
    for r in df.collect():
        assert 0 <= r.t <= r.e
        if r.e < 86400:
            assert r.t == r.e
