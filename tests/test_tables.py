"""Jobs that write tables: round trips, idempotent rebuilds, components, router."""

import pytest
from pyspark.sql import functions as F

from deskstat.operators import components, router, staged
from deskstat.plans import raw_items, table_jobs
from deskstat.session import run_dir
from deskstat.sources import message_csv, message_table as M, report_sink
from tests.conftest import data_dir

SMALL = "sf0.001"


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def extraction(spark):
    ext = raw_items.extraction(spark, data_dir("odd"))
    return ext.messages.cache(), ext.rejects.cache()


def test_message_files_round_trip(spark, extraction):
    messages, _ = extraction
    path = run_dir(spark, "files")
    message_csv.write_message_files(messages, path)
    back = staged.load_extracted_mail(
        message_csv.as_staged_rows(message_csv.read_message_files(spark, path)))
    text = [c for c, t in messages.dtypes if t == "string"]
    want = messages.drop("message_id").select(
        *[F.nullif(F.col(c), F.lit("")).alias(c) if c in text else F.col(c)
          for c in messages.drop("message_id").columns])
    assert _same(back.select(*want.columns), want)
    files = spark.read.text(path).select(F.input_file_name().alias("f")).distinct().count()
    assert files == messages.select("mailbox", "archive_year").distinct().count()


def test_large_archives_split_into_headed_files(spark, extraction):
    messages, _ = extraction
    path = run_dir(spark, "split_files")
    message_csv.write_message_files(messages, path, rows_per_file=3)
    back = message_csv.read_message_files(spark, path)
    assert back.count() == messages.count()
    assert back.where(F.col("`Received Time`") == "Received Time").count() == 0
    per_archive = messages.groupBy("mailbox", "archive_year").count().collect()
    lines = spark.read.text(path).select(F.input_file_name().alias("f"), "value")
    headers = lines.where(F.col("value").startswith("Received Time,")).groupBy("f").count()
    assert headers.where(F.col("count") != 1).count() == 0
    files = lines.select("f").distinct().count()
    assert headers.count() == files
    assert files >= sum(-(-r["count"] // 3) for r in per_archive)
    per_file = back.groupBy(F.input_file_name()).count()
    assert per_file.where(F.col("count") > 3).count() == 0
    staged_back = staged.load_extracted_mail(message_csv.as_staged_rows(back))
    plain = staged.load_extracted_mail(message_csv.as_staged_rows(
        message_csv.read_message_files(spark, _one_file_each(spark, messages))))
    assert _same(staged_back, plain)


def _one_file_each(spark, messages):
    path = run_dir(spark, "one_file_each")
    message_csv.write_message_files(messages, path)
    return path


def test_rebuild_replaces_only_its_partition(spark, extraction):
    messages, rejects = extraction
    base = run_dir(spark, "table")
    M.write_messages(messages, f"{base}/m")
    M.write_rejects(rejects, f"{base}/r")
    first = M.partition_counts(spark, f"{base}/m", f"{base}/r").cache()
    one = messages.select("mailbox", "archive_year").orderBy("mailbox", "archive_year").first()
    only = messages.where((F.col("mailbox") == one.mailbox) & (F.col("archive_year") == one.archive_year))
    M.write_messages(only, f"{base}/m")
    assert _same(M.read_messages(spark, f"{base}/m"), messages)
    M.write_messages(messages, f"{base}/m")
    assert _same(M.partition_counts(spark, f"{base}/m", f"{base}/r"), first)


def test_upsert_is_idempotent(spark, extraction):
    messages, _ = extraction
    path = run_dir(spark, "upsert")
    half = messages.where(F.col("message_id") % 2 == 0)
    M.upsert_messages(spark, half, path)
    M.upsert_messages(spark, messages, path)
    M.upsert_messages(spark, half, path)
    assert _same(M.read_messages(spark, path), messages)


def test_dedupe_keeps_every_item_once(spark):
    folder = data_dir("odd")
    out = table_jobs.dedupe_items(spark, folder)
    raw = spark.read.parquet(f"{folder}/mail_items.parquet")
    assert out.agg(F.sum("copies")).first()[0] == raw.count()
    assert out.count() == raw.select("message_id").distinct().count()
    assert _same(out.drop("copies"), raw.distinct())


def test_components_join_chains(spark):
    # Made-up ids: 1-2 share a ticket, 2-3 a conversation, 3-4 a ticket; 5 alone;
    # 6 shares 4's ticket but sits in another mailbox.
    msgs = spark.createDataFrame([
        (1, "a", "T1", "c1"), (2, "a", "T1", "c2"), (3, "a", "T3", "c2"),
        (4, "a", "T3", None), (5, "a", None, None), (6, "b", "T3", None),
    ], "message_id long, mailbox string, ticket_id string, conversation_id string")
    got = {r.message_id: (r.component_id, r.component_size)
           for r in components.connected_components(msgs).collect()}
    assert got == {1: (1, 4), 2: (1, 4), 3: (1, 4), 4: (1, 4), 5: (5, 1), 6: (6, 1)}


def _made_up_mail(spark, n):
    # Made-up messages: each area has its own words, mixed with shared noise
    # words, empty bodies and one message with no words at all.
    area_words = {"Prices": "inflation index hicp", "Banks": "loans deposits lending",
                  "Trade": "exports imports goods"}
    rows = []
    for i in range(n):
        area = list(area_words)[i % 3] if i % 7 else "Prices"
        words = area_words[area].split()
        subject = f"RE: {words[i % 3]} question"
        body = "" if i % 11 == 0 else f"the data for {words[(i + 1) % 3]}, thanks\r\nregards"
        rows.append((i, area, subject, body))
    rows.append((n, "Banks", "", None))
    return (spark.createDataFrame(rows, "message_id long, area string, subject string, body string")
            .withColumn("mailbox", F.lit("desk")))


def test_router_held_out_accuracy(spark):
    filed = _made_up_mail(spark, 400).cache()
    held = F.xxhash64("message_id") % 5 == 0
    model, areas = router.train(filed.where(~held))
    test = filed.where(held)
    acc = router.accuracy(router.suggest(test, model, areas), test)
    majority = test.groupBy("area").count().agg(F.max("count")).first()[0] / test.count()
    assert acc > 0.9 and acc > majority


def test_router_suggests_for_every_unfiled_item(spark):
    out = table_jobs.area_router(spark, data_dir(SMALL))
    assert out.where(F.col("suggested_area").isNull()).count() == 0
    assert out.count() == out.select("message_id").distinct().count()


def test_router_suggests_only_areas_of_the_same_mailbox(spark):
    # Made-up mail: the words of "a" all point to an area that only "b" has.
    schema = "message_id long, mailbox string, area string, subject string, body string"
    filed = spark.createDataFrame([
        (1, "a", "Prices", "inflation", "index"), (2, "a", "Prices", "hicp", None),
        (3, "a", "Banks", "loans", ""), (4, "b", "Trade", "exports", "imports"),
    ], schema)
    unfiled = spark.createDataFrame([
        (11, "a", None, "exports", "imports"), (12, "a", None, "loans", "loans"),
        (13, "b", None, "inflation", None), (14, "c", None, "loans", None), (15, "a", None, None, None),
    ], schema)
    got = {r.message_id: r.suggested_area
           for r in router.suggest(unfiled, *router.train(filed)).collect()}
    assert got == {11: "Prices", 12: "Banks", 13: "Trade", 14: None, 15: "Prices"}


def test_report_sink_writes_each_table(spark):
    tables = {"a": spark.range(3).withColumn("archive_year", F.lit(2024)),
              "b": spark.range(2).withColumn("archive_year", F.lit(2023))}
    written = report_sink.write_report(tables, run_dir(spark, "report"))
    back = report_sink.read_report(spark, written, tables)
    assert {k: v.count() for k, v in back.items()} == {"a": 3, "b": 2}


def test_components_match_union_find(spark):
    msgs = raw_items.extraction(spark, data_dir("odd")).messages.select(
        "message_id", "mailbox", "ticket_id", "conversation_id").cache()
    got = {r.message_id: (r.component_id, r.component_size)
           for r in components.connected_components(msgs).collect()}
    rows = msgs.collect()
    parent = {r.message_id: r.message_id for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first = {}
    for r in rows:
        for kind, value in (("t", r.ticket_id), ("c", r.conversation_id)):
            if value is None:
                continue
            key = (r.mailbox, kind, value)
            if key in first:
                a, b = find(first[key]), find(r.message_id)
                parent[max(a, b)] = min(a, b)
            else:
                first[key] = r.message_id
    members = {}
    for m in parent:
        members.setdefault(find(m), []).append(m)
    want = {m: (min(ms), len(ms)) for ms in members.values() for m in ms}
    assert got == want


def _rank_bounds(values, p):
    values = sorted(values)
    n = len(values)
    centre, slack = -(-p * n // 1), -(-0.01 * n // 1)
    lo = int(max(1, centre - slack))
    hi = int(min(n, centre + slack))
    return values[lo - 1], values[hi - 1]


def test_approx_quantiles_within_rank_error(spark):
    from deskstat.plans import staged_reports
    folder = data_dir("sf0.01")
    spans = staged_reports.area_thread_spans(spark, folder).where(
        "turnaround_seconds > 0 AND turnaround_seconds < 3456000").collect()
    groups = {}
    for r in spans:
        groups.setdefault((r.archive_year, r.area), []).append(r.turnaround_seconds)
    for r in staged_reports.approx_turnaround_quantiles(spark, folder).collect():
        values = groups[(r.archive_year, r.area)]
        assert r.threads == len(values)
        for p, got in ((0.5, r.p50_seconds), (0.9, r.p90_seconds)):
            lo, hi = _rank_bounds(values, p)
            assert lo <= got <= hi


def test_approx_media_summary_keeps_exact_moments(spark):
    from deskstat.plans import staged_reports
    folder = data_dir("sf0.01")
    exact = {r.archive_year: r for r in staged_reports.media_summary(spark, folder).collect()}
    media = staged_reports.media_turnaround(spark, folder).where(
        "turnaround_seconds > 0 AND turnaround_seconds < 1296000").collect()
    for r in staged_reports.approx_media_summary(spark, folder).collect():
        e = exact[r.archive_year]
        assert (r.min_seconds, r.max_seconds) == (e.min_seconds, e.max_seconds)
        assert r.mean_seconds == pytest.approx(e.mean_seconds)
        values = [m.turnaround_seconds for m in media if m.archive_year == r.archive_year]
        for p, got in ((0.25, r.p25_seconds), (0.5, r.p50_seconds), (0.75, r.p75_seconds)):
            lo, hi = _rank_bounds(values, p)
            assert lo <= got <= hi


def test_approx_distinct_threads_close_to_exact(spark):
    from deskstat.plans import mailbox_reports
    folder = data_dir("sf0.01")
    exact = {(r.mailbox, r.archive_year, r.month): r.threads
             for r in mailbox_reports.monthly_volume(spark, folder).collect()}
    est = {(r.mailbox, r.archive_year, r.month): r.threads_estimate
           for r in mailbox_reports.approx_distinct_threads(spark, folder).collect()}
    assert set(est) == set(exact)
    for k, n in exact.items():
        assert abs(est[k] - n) <= 0.10 * n


def test_yearly_report_writes_every_table(spark):
    from deskstat.operators import report
    from deskstat.plans import staged_reports
    folder = data_dir(SMALL)
    summary = {(r.table, r.archive_year): r.rows
               for r in table_jobs.yearly_report(spark, folder).collect()}
    tables = report.annual_report(staged_reports.rows(spark, folder), ["archive_year"])
    for name, df in tables.items():
        for r in df.groupBy("archive_year").count().collect():
            assert summary[(name, r.archive_year)] == r["count"]


def test_yearly_report_from_raw_for_one_year(spark):
    folder = data_dir(SMALL)
    out = table_jobs.yearly_report_from_raw(spark, folder, year=2023)
    assert {r.archive_year for r in out.collect()} == {2023}
    assert {r.table for r in out.collect()} >= {"general_statistics", "media_histogram"}


def test_report_reads_back_empty_tables(spark):
    empty = spark.range(0).withColumn("mailbox", F.lit("007")).withColumn("archive_year", F.lit(2024))
    tables = {"none": empty, "one": spark.range(1).withColumn("mailbox", F.lit("007"))}
    back = report_sink.read_report(spark, report_sink.write_report(tables, run_dir(spark, "report")), tables)
    assert back["none"].count() == 0
    assert back["one"].first()["mailbox"] == "007"


def test_extraction_writes_its_tables_again_without_change(spark):
    path = run_dir(spark, "messages")
    first = table_jobs.extract_messages(spark, data_dir("odd"), path).count()
    assert table_jobs.extract_messages(spark, data_dir("odd"), path).count() == first > 0
    expected = raw_items.extract_rejects(spark, data_dir("odd")).count()
    assert table_jobs.extract_rejects(spark, data_dir("odd")).count() == expected
