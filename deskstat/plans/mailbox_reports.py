"""Report numbers for every mailbox archive at once, from extracted raw items.

The same operators as the single-desk report run with ``(mailbox,
archive_year)`` as the grouping key, over extraction's accepted messages
with spam folders left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskstat.config import DEFAULT_RULES
from deskstat.functions.timefmt import days
from deskstat.operators import folders, forecast, inbound, metrics, periods, report, sketches, staged, threads
from deskstat.plans.raw_items import ARCHIVE, extraction
from deskstat.session import bounded_broadcast, cut_lineage, run_dir
from deskstat.sources import report_store
from deskstat.sources.tables import mail_desks, mail_folders
from deskstat.sources.thread_set_store import MONTH as SENT_MONTH, ThreadSets


def rows(spark: SparkSession, base_dir: str, reused: bool = False) -> DataFrame:
    """Non-spam accepted messages of every archive, narrow, with thread key and area.

    A job that reads the rows more than once (``reused``) gets them written
    once to the shared folder, so the raw items are extracted once, not once
    per aggregate.
    """
    out = staged.narrow_report_rows(extraction(spark, base_dir, texts=False).messages, ARCHIVE)
    return cut_lineage(out, "report_rows") if reused else out


def kpis_by_mailbox_year(spark: SparkSession, base_dir: str) -> DataFrame:
    r = rows(spark, base_dir, reused=True)
    kpis = metrics.kpi_counts(r, ARCHIVE)
    close = metrics.avg_close_time(r, ARCHIVE).select(
        *ARCHIVE, F.col("avg_seconds").alias("avg_close_seconds"))
    return (kpis.join(metrics.follow_ups(r, ARCHIVE), ARCHIVE, "left")
            .join(close, ARCHIVE, "left"))


def area_workload_by_mailbox(spark: SparkSession, base_dir: str) -> DataFrame:
    return report.area_workload(rows(spark, base_dir, reused=True), ARCHIVE)


def monthly_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    final, direct = F.col("is_final_reply"), F.col("is_direct_reply")
    return rows(spark, base_dir).groupBy(*ARCHIVE, "month").agg(
        F.count("*").alias("messages"),
        F.count_if(final).alias("final_replies"),
        F.count_if(final & direct).alias("direct_replies"),
        F.count_distinct("thread_key").alias("threads"),
    )


def ticket_system_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    r = rows(spark, base_dir).where(F.col("is_final_reply"))
    system = (F.when(F.col("is_crm"), F.lit("crm"))
              .when(F.col("ticket_id").startswith(DEFAULT_RULES.request_marker), F.lit("request"))
              .otherwise(F.lit("none")))
    return r.groupBy(*ARCHIVE, "month", system.alias("system")).agg(
        F.count("*").alias("replies"), F.count_distinct("ticket_id").alias("tickets"))


def approx_distinct_threads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct threads per archive month from merged daily sketches.

    Every (archive, month) that has messages gets a row, even one whose
    messages all lack a thread key (estimate 0).
    """
    r = rows(spark, base_dir, reused=True)
    daily = sketches.daily_thread_sketches(r, ARCHIVE)
    months = sketches.rollup_estimate(daily, ARCHIVE, {"month": F.month("sent_date")})
    present = r.select(*ARCHIVE, "month").distinct()
    return (present.join(months, [*ARCHIVE, "month"], "left")
            .select(*ARCHIVE, "month",
                    F.coalesce(F.col("estimate"), F.lit(0)).cast("long").alias("threads_estimate")))


def _sent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report rows with ``is_own`` and ``is_colleague``.

    A mailbox's own mail carries its desk's marker. Colleagues are all others
    whose entry is in the address directory.
    """
    messages = extraction(spark, base_dir, texts=False).accepted
    desks = bounded_broadcast(mail_desks(spark, base_dir).select("mailbox", "desk_marker"))
    own = F.coalesce(F.col("sender").contains(F.col("desk_marker")), F.lit(False))
    in_directory = ~F.col("sender_rule").isin("none", "outside")
    return (staged.narrow_report_rows(messages, ["message_id", *ARCHIVE, "sender", "sender_rule"])
            .join(desks, "mailbox", "left").withColumn("is_own", own)
            .withColumn("is_colleague", ~F.col("is_own") & in_directory))


def thread_reopen_rate_by_mailbox(spark: SparkSession, base_dir: str) -> DataFrame:
    """Answered threads of every mailbox archive per month, and the share reopened."""
    return threads.reopen_rate(threads.reply_marks(_sent(spark, base_dir), ARCHIVE), ARCHIVE)


def desk_response_time_by_mailbox(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each desk's time from a thread's first inbound message to its first final reply, per area."""
    return threads.response_times(threads.reply_marks(_sent(spark, base_dir), ARCHIVE), ARCHIVE)


def open_queries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every query still waiting for a desk's reply, with its area and waiting time."""
    return inbound.open_queries(cut_lineage(_sent(spark, base_dir), "sent_messages"))


def queries_by_organisation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Queries of every mailbox archive per sender's mail domain, and how many were answered."""
    return inbound.queries_by_organisation(_sent(spark, base_dir))


def daily_backlog(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many queries wait for each desk's reply at the end of every day."""
    return inbound.daily_backlog(cut_lineage(_sent(spark, base_dir), "sent_messages"))


def area_answer_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long the business areas take to answer what each desk hands over to them."""
    return inbound.area_answer_time(_sent(spark, base_dir))


def query_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """New queries that each desk can expect on every day of its latest archive year and the next year."""
    return forecast.daily_forecast(forecast.new_queries(_sent(spark, base_dir)))


def folder_exclusion_effect(spark: SparkSession, base_dir: str) -> DataFrame:
    """Folders and messages that extraction would lose by excluding each folder name."""
    messages = extraction(spark, base_dir, texts=False).accepted
    return folders.exclusion_effect(spark, messages, mail_folders(spark, base_dir))


def _month_of(time: str) -> F.Column:
    return F.trunc(time, "month")


def monthly_report_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each archive's numbers after every month's export, kept in a report store.

    The months up to the last one are taken in together, as for a new store;
    the last one then finds what they left.
    """
    messages = extraction(spark, base_dir, texts=False, exported=True).accepted
    r = cut_lineage(staged.narrow_report_rows(messages, [*ARCHIVE, "exported_at"])
                    .withColumn(report_store.MONTH, _month_of("exported_at")), "exported_rows")
    store = run_dir(spark, "report_store")
    last = r.agg(F.max(report_store.MONTH).alias("month"))
    for part in ("left_anti", "left_semi"):
        report_store.take_in(spark, r.join(F.broadcast(last), r[report_store.MONTH] == last["month"], part), store)
    return report_store.report_numbers(spark, store).select(report_store.MONTH, *ARCHIVE, "new_messages", *(
        name for name in periods.NUMBERS if name not in ("distinct_tickets", "final_reply_messages")))


def any_period_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each mailbox's numbers for every run of months, from what each month contributes."""
    r = rows(spark, base_dir).withColumn("sent_month", _month_of("sent_at"))
    contributed = cut_lineage(periods.contributions(r, ["mailbox"], "sent_month"), "contributions")
    amounts = cut_lineage(periods.amounts(contributed, ["mailbox"], "sent_month"), "amounts")
    return periods.period_numbers(amounts, periods.all_periods(amounts, ["mailbox"]), ["mailbox"])


def thread_carryover(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many queries continue, end or start between any two months of a mailbox."""
    r = rows(spark, base_dir).withColumn("sent_month", _month_of("sent_at"))
    return periods.carryover(r, ["mailbox"], "sent_month")


def any_period_answer_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median and 90th-percentile time to close a query, for every run of months of a mailbox."""
    spans = threads.with_turnaround(threads.thread_spans(rows(spark, base_dir), ARCHIVE))
    seconds = F.col("turnaround_seconds")
    closed = spans.where((seconds > 0) & (seconds < days(DEFAULT_RULES.close_cap_days))).withColumn(
        "closed_month", _month_of("last_sent"))
    monthly = cut_lineage(sketches.monthly_quantile_sketches(closed, ["mailbox"], "closed_month", "turnaround_seconds"),
                          "quantile_sketches")
    return sketches.period_quantiles(monthly, ["mailbox"], "closed_month", {"p50_seconds": 0.5, "p90_seconds": 0.9}
                                     ).withColumnRenamed("n", "threads")


def _thread_sets(spark: SparkSession, base_dir: str) -> ThreadSets:
    """A new store with the threads of all report rows."""
    store = ThreadSets(spark, run_dir(spark, "thread_sets"))
    store.take_in(rows(spark, base_dir))
    return store


def seasonal_queries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each mailbox's exact distinct queries in every season, over all years together.

    A season is a month of the year (``Jan``), a quarter (``Q1``) or ``all``.
    """
    store = _thread_sets(spark, base_dir)
    names = F.array(F.date_format(SENT_MONTH, "MMM"), F.concat(F.lit("Q"), F.quarter(SENT_MONTH)), F.lit("all"))
    seasons = store.months().select(F.explode(names).alias("period"), SENT_MONTH)
    return store.distinct_counts(seasons).withColumnRenamed("period", "season")


def quarterly_turnover(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated threads of each mailbox that continue, end or start from one quarter to the next.

    Quarters are written as their first day. The threads of a mailbox's first
    quarter all start, and those of its last one all end.
    """
    store = _thread_sets(spark, base_dir)
    quarters = store.months().select(F.trunc(SENT_MONTH, "quarter").alias("period"), SENT_MONTH)
    pairs = (quarters.select(F.explode(F.array("period", F.add_months("period", -3))).alias("period"))
             .withColumn("later_period", F.add_months("period", 3)))
    return store.overlap(quarters, pairs).withColumnsRenamed({"period": "quarter", "later_period": "next_quarter"})
