"""A hand-derived yearly report over sixteen messages of one desk."""

import datetime as dt

import pytest

from deskstat.operators import metrics, report, staged
from deskstat.schemas import MESSAGES

ROOT = "\\\\help@example.org\\Inbox\\* Archive 2024\\"
YEAR = ["archive_year"]

# sent (month-day hour), ticket id, recipients, folder under the archive, conversation, final, crm
GOLDEN = [
    ("01-05 16", "1001", "desk", "Prices", "c1", 0, 1),
    ("01-08 10", "1001", "ann", "Prices", "c1", 1, 1),
    ("01-09 09", "REQ-2", "desk", "Prices", "c2", 0, 0),
    ("01-10 12", "REQ-2", "bob", "Prices", "c2", 1, 0),
    ("02-01 09", "REQ-2", "bob", "Prices", "c2", 1, 0),
    ("02-05 08", None, "desk", "Direct Replies\\Prices", "c3", 0, 0),
    ("02-05 11", None, "cy", "Direct Replies\\Prices", "c3", 1, 0),
    ("03-04 09", None, "cy", "Direct Replies\\Banks", "c4", 1, 0),
    ("03-04 09", None, "desk", "Media", "c5", 0, 0),
    ("03-06 19", None, "dee", "Media", "c5", 1, 0),
    ("03-07 09", None, "desk", "Media", "c6", 0, 0),
    ("03-08 09", "1003", "eve", "Spam", "c7", 1, 1),
    ("03-11 09", "1004", "fay", "Additional", "c8", 1, 1),
    ("03-12 09", "1004", None, "Additional", "c8", 1, 1),
    ("03-12 10", "1004", None, "Additional", "c8", 1, 1),
    ("03-13 09", None, "gus", "Banks", "c9", 1, 0),
]


@pytest.fixture(scope="module")
def rows(spark):
    data = []
    for i, (when, ticket, rcpt, folder, conv, final, crm) in enumerate(GOLDEN, start=1):
        day, hour = when.split(" ")
        sent = dt.datetime(2024, int(day[:2]), int(day[3:]), int(hour))
        path = ROOT + folder
        data.append((i, "help@example.org", 2024, sent, ticket, "s", "help@example.org", rcpt,
                     "b", "", path, conv, bool(final), "Direct Replies" in path,
                     "Media" in path, bool(crm), sent.month))
    return staged.report_rows(spark.createDataFrame(data, MESSAGES)).cache()


def test_general_statistics(rows):
    got = [(r.position, r.value) for r in
           report.general_statistics(rows, YEAR).orderBy("position").collect()]
    assert got == [(1, "15"), (2, "4"), (3, "2"), (4, "2"), (5, "12"), (6, "2"),
                   (7, "16.67 %"), (8, "2"), (9, "6 days 07 hours")]


def test_close_time_mean(rows):
    r = metrics.avg_close_time(rows, YEAR).first()
    assert (r.threads, r.avg_seconds) == (3, 543_600)


def test_media_tables(rows):
    hist = {r.hours: r.queries for r in report.media_histogram(rows, YEAR).collect()}
    assert sorted(hist) == list(range(0, 58, 2))
    assert hist[56] == 1 and sum(hist.values()) == 1
    turn = {r.thread_key: r.turnaround_text for r in
            report.threads.media_turnaround(rows, YEAR).collect()}
    assert turn == {"c5": "2 days 10:00:00", "c6": "0 days 00:00:00"}
    s = report.media_summary(rows, YEAR).first()
    assert (s.mean_seconds, s.min_seconds, s.p25_seconds, s.p50_seconds, s.p75_seconds,
            s.max_seconds) == (208_800.0,) * 6
    assert s.std_seconds is None


def test_area_tables(rows):
    work = {r.area: (r.queries, r.avg_label) for r in report.area_workload(rows, YEAR).collect()}
    assert work == {"Additional": (3, "1 days 01 hours"), "Prices": (3, "9 days 09 hours")}
    direct = {r.area: r.direct_replies for r in report.direct_by_area(rows, YEAR).collect()}
    assert direct == {"Banks": 1, "Prices": 1}
    finals = {r.area: r.final_replies for r in report.final_replies_by_area(rows, YEAR).collect()}
    assert finals == {"Additional": 3, "Banks": 2, "Media": 1, "Prices": 4}


def test_month_tables(rows):
    matrix = {r.area: (r.m01, r.m02, r.m03, r.m04) for r in
              report.area_month_matrix(rows, YEAR).collect()}
    assert matrix == {"Additional": (None, None, 3, None), "Banks": (None, None, 2, None),
                      "Media": (None, None, 1, None), "Prices": (2, 2, None, None)}
    by_month = {r.month: r.replies for r in report.direct_by_month(rows, YEAR).collect()}
    assert by_month == {2: 1, 3: 1}


def test_report_laws(rows):
    kpi = metrics.kpi_counts(rows, YEAR).first()
    assert sum(r.direct_replies for r in report.direct_by_area(rows, YEAR).collect()) == kpi.direct_replies
    assert sum(r.replies for r in report.direct_by_month(rows, YEAR).collect()) == kpi.direct_replies
    cells = [v for r in report.area_month_matrix(rows, YEAR).collect()
             for k, v in r.asDict().items() if k.startswith("m") and v is not None]
    assert sum(cells) == kpi.final_replies - kpi.media_queries


def test_annual_report_has_seven_tables(rows):
    assert list(report.annual_report(rows, YEAR)) == [
        "general_statistics", "media_histogram", "media_turnaround", "area_workload",
        "direct_by_area", "area_month_matrix", "direct_by_month"]


def test_labelled_sheets(rows):
    sheets = report.report_sheets(report.annual_report(rows, YEAR), 2024)
    assert list(sheets) == ["General Statistics", "Media Statistics", "All media queries",
                            "Queries per BA", "Queries answered directly",
                            "Queries BA per month", "Direct replies over time"]
    assert sheets["Queries per BA"].columns == ["BA", "Number of queries", "Avg time needed"]
    assert sheets["General Statistics"].columns == ["Metric", "2024"]
    assert [r.BA for r in sheets["Queries per BA"].collect()] == ["Additional", "Prices"]
    months = sheets["Direct replies over time"].collect()
    assert [(r.months, r["N. replies"]) for r in months] == [(2, 1), (3, 1)]


def test_cohort_selects_by_flags(rows):
    from deskstat.operators import metrics as m
    assert m.cohort(rows, final=True, direct=True).count() == 2
    assert m.cohort(rows).count() == rows.count()


def test_month_sheet_keeps_observed_months(rows):
    sheet = report.report_sheets(report.annual_report(rows, YEAR), 2024)["Queries BA per month"]
    assert sheet.columns == ["BA", "1", "2", "3"]
