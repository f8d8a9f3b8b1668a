"""Labelled report sheets, their line numbers, and the accuracy of area suggestions."""

import pytest
from pyspark.sql import functions as F

from deskstat.operators import report, router
from deskstat.plans import mailbox_reports, table_jobs
from deskstat.sources import report_sink
from tests.conftest import data_dir

KEYS = ["mailbox", "archive_year"]


def test_sheets_hold_the_report_tables(spark, tmp_path):
    folder, path = data_dir("sf0.001"), str(tmp_path / "report")
    cells = table_jobs.labelled_report(spark, folder, path).collect()
    got = {(c.mailbox, c.archive_year, c.sheet, c.label, c.heading): c.value for c in cells}
    assert len(got) == len(cells)
    tables = report.annual_report(mailbox_reports.rows(spark, folder, reused=True), KEYS)
    want = {}
    for r in tables["general_statistics"].collect():
        want[(*r[:2], "General Statistics", r.metric, str(r.archive_year))] = r.value
    for r in tables["media_histogram"].collect():
        want[(*r[:2], "Media Statistics", str(r.hours), "Number of queries")] = str(r.queries)
    for r in tables["media_turnaround"].collect():
        want[(*r[:2], "All media queries", r.thread_key, "delta")] = r.turnaround_text
    for r in tables["area_workload"].collect():
        want[(*r[:2], "Queries per BA", r.area, "Number of queries")] = str(r.queries)
        want[(*r[:2], "Queries per BA", r.area, "Avg time needed")] = r.avg_label
    for r in tables["direct_by_area"].collect():
        want[(*r[:2], "Queries answered directly", r.area, "Direct replies")] = str(r.direct_replies)
    for r in tables["area_month_matrix"].collect():
        for m in range(1, 13):
            want[(*r[:2], "Queries BA per month", r.area, str(m))] = r[f"m{m:02d}"]
    for r in tables["direct_by_month"].collect():
        want[(*r[:2], "Direct replies over time", str(r.month), "N. replies")] = str(r.replies)
    assert got == {k: str(v) for k, v in want.items() if v is not None}
    headings = report_sink.read_cells(spark, path).where("line = 0")
    sheets = headings.groupBy(*KEYS).agg(F.count_distinct("sheet").alias("n")).collect()
    assert sheets and {r.n for r in sheets} == {7}


def test_a_run_replaces_only_its_archives(spark, tmp_path):
    path = str(tmp_path / "report")
    schema = "mailbox string, archive_year int, sheet string, line int, label string, heading string, value string"
    old = [("a", 2021, "s", 1, "x", "h", "1"), ("a", 2022, "s", 1, "x", "h", "2"), ("a", 2022, "s", 2, "y", "h", "3")]
    report_sink.write_cells(spark.createDataFrame(old, schema), path)
    report_sink.write_cells(spark.createDataFrame([("a", 2022, "s", 1, "x", "h", "9")], schema), path)
    assert sorted(map(tuple, report_sink.read_cells(spark, path).collect())) == [old[0], ("a", 2022, "s", 1, "x", "h", "9")]


@pytest.mark.parametrize("coalesced", ["true", "false"])
def test_lines_are_numbered_across_parts(spark, coalesced):
    names = [f"k{i * 37 % 500:03d}" for i in range(500)]
    df = spark.createDataFrame([(n[-1] > "7", n) for n in names], "key boolean, name string")
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, coalesced)
    try:
        got = report.numbered(df, ["key"], "name").collect()
    finally:
        spark.conf.set(setting, before)
    for key in (True, False):
        rows = sorted((r.line, r.name) for r in got if r.key == key)
        assert rows == list(enumerate(sorted(n for n in names if (n[-1] > "7") == key), 1))


def test_suggestions_beat_the_most_frequent_area(spark):
    for r in table_jobs.area_router_accuracy(spark, data_dir("sf0.01")).collect():
        assert r.correct == round(r.accuracy * r.tested)
        assert r.tested < 100 or r.accuracy >= (1 + r.baseline) / 2


def test_accuracy_of_a_mailbox_without_training_rows(spark):
    # Made-up queries: "b" has only a held-out one.
    rows = [(1, "a", "Prices", "index", None, False), (2, "a", "Banks", "loans", "", False),
            (3, "a", "Prices", "index", "", True), (4, "b", "Prices", "index", "", True)]
    filed = spark.createDataFrame(
        rows, "message_id long, mailbox string, area string, subject string, body string, held_out boolean")
    got = sorted(map(tuple, router.accuracy_by_mailbox(filed).collect()))
    assert got == [("a", 2, 1, 1, 1.0, 0.0), ("b", 0, 1, 0, 0.0, 0.0)]
