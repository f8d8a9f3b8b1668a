"""Plan shape: pruned scans, pushed filters, no Python evaluation."""

from deskstat.plans import mailbox_reports, staged_reports
from tests.conftest import data_dir


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_scan_reads_only_needed_columns(spark):
    plan = _plan(staged_reports.area_workload(spark, data_dir("sf0.001")))
    scans = [line for line in plan.splitlines() if "ReadSchema" in line or "FileScan" in line]
    assert scans
    for line in scans:
        assert "body" not in line and "subject" not in line and "sender" not in line


def test_no_python_evaluation_in_reports(spark):
    for job in (staged_reports.general_statistics, staged_reports.media_histogram,
                mailbox_reports.kpis_by_mailbox_year):
        plan = _plan(job(spark, data_dir("sf0.001")))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_mail_filter_reaches_the_scan(spark):
    plan = _plan(mailbox_reports.monthly_volume(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(item_class), EqualTo(item_class,43)" in plan


def test_extraction_reads_and_shuffles_items_once(spark):
    from deskstat.plans import raw_items
    plan = _plan(raw_items.extract_messages(spark, data_dir("sf0.001")))
    item_scans = [line for line in plan.splitlines()
                  if "FileScan" in line and "mail_items.parquet" in line]
    shuffles = [line for line in plan.splitlines()
                if "Exchange hashpartitioning" in line or "Exchange SinglePartition" in line]
    assert len(item_scans) == 1
    assert len(shuffles) == 1 and "message_id" in shuffles[0]


def test_mailbox_kpis_extract_once(spark):
    plan = _plan(mailbox_reports.kpis_by_mailbox_year(spark, data_dir("sf0.001")))
    assert "mail_items.parquet" not in plan


def test_broadcast_only_within_row_and_byte_bounds(spark):
    from deskstat.session import bounded_broadcast

    dim = spark.createDataFrame([(1, "x" * 100, [7]), (2, None, None)],
                                "k int, v string, a array<int>")

    def hinted(df):
        return "broadcast" in df._jdf.queryExecution().analyzed().toString()

    # Values take 8 + 100 + 9 bytes ({"a":[7]}) and 8 + 0 + 2 bytes ({}).
    assert hinted(bounded_broadcast(dim))
    assert hinted(bounded_broadcast(dim, max_bytes=127))
    assert not hinted(bounded_broadcast(dim, max_bytes=126))
    assert not hinted(bounded_broadcast(dim, max_rows=1))


def test_folder_walks_are_not_cut_by_the_recursion_row_limit(spark):
    from deskstat.operators import folders as fo

    # Made-up tree: a mailbox root, its Inbox, one archive root, and 30 chains
    # of five folders under the archive; far more rows than the limit below.
    rows = [(1, None, "desk", "desk"), (2, 1, "Inbox", "desk\\Inbox"),
            (3, 2, "* Archive 2024", "desk\\Inbox\\* Archive 2024")]
    fid = 4
    for c in range(30):
        parent, path = 3, "desk\\Inbox\\* Archive 2024"
        for d in range(5):
            path = f"{path}\\f{c}_{d}"
            rows.append((fid, parent, f"f{c}_{d}", path))
            parent, fid = fid, fid + 1
    tree = spark.createDataFrame(rows, "folder_id long, parent_id long, name string, path string")
    before = spark.conf.get("spark.sql.cteRecursionRowLimit")
    spark.conf.set("spark.sql.cteRecursionRowLimit", "50")
    try:
        walk = fo.expand_folders(spark, tree, fo.archive_roots(tree))
        assert walk.count() == 150
        assert walk.agg({"depth": "max"}).first()[0] == 5
        pairs = fo.folder_ancestors(spark, tree)
        assert pairs.count() == 3 + 2 + 1 + 30 * sum(4 + d for d in range(5))
    finally:
        spark.conf.set("spark.sql.cteRecursionRowLimit", before)


def test_counting_jobs_shuffle_no_texts(spark):
    plan = _plan(mailbox_reports.monthly_volume(spark, data_dir("sf0.001")))
    shuffled = plan[:plan.index("FileScan")]
    below_exchange = shuffled[shuffled.rindex("Exchange hashpartitioning(message_id"):]
    grouped = below_exchange.splitlines()[1]
    assert "no_body" in plan and "Aggregate" in grouped
    for text in ("body#", "subject#", "cc_text#"):
        assert text not in grouped


def test_extraction_without_broadcasts_gives_the_same(spark, monkeypatch):
    from deskstat.operators import extract
    from deskstat.plans import raw_items

    folder = data_dir("odd")
    want = raw_items.extraction(spark, folder).items.collect()
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    monkeypatch.setattr(extract, "bounded_broadcast", lambda df: df)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = raw_items.extraction(spark, folder).items.collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert sorted(map(repr, got)) == sorted(map(repr, want))
