"""Report jobs over the staged message rows of earlier archives.

Each job takes a session and the folder that holds the tables, reads
``extracted_mail`` with its declared schema, and returns a lazy DataFrame
keyed by archive year. Only the columns a job needs reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskstat.config import DEFAULT_RULES
from deskstat.functions.text import in_regular_scope
from deskstat.functions.timefmt import days
from deskstat.operators import metrics, report, staged, threads
from deskstat.sources.tables import extracted_mail, mail_desks

YEAR = ["archive_year"]


def typed_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return staged.load_extracted_mail(extracted_mail(spark, base_dir))


def rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report rows: typed, spam dropped, with thread key and area."""
    return staged.narrow_report_rows(typed_messages(spark, base_dir), YEAR)


def load_extracted_mail(spark: SparkSession, base_dir: str) -> DataFrame:
    return typed_messages(spark, base_dir)


def drop_spam(spark: SparkSession, base_dir: str) -> DataFrame:
    return staged.drop_spam_counts(typed_messages(spark, base_dir), YEAR)


def regular_scope(spark: SparkSession, base_dir: str) -> DataFrame:
    return staged.regular_scope_counts(rows(spark, base_dir), YEAR)


def message_areas(spark: SparkSession, base_dir: str) -> DataFrame:
    return staged.message_areas(rows(spark, base_dir), YEAR)


def thread_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return staged.thread_keys(rows(spark, base_dir), YEAR)


def cohort_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.cohort_counts(rows(spark, base_dir), YEAR)


def thread_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    return threads.thread_spans(rows(spark, base_dir), YEAR)


def business_days(spark: SparkSession, base_dir: str) -> DataFrame:
    return threads.thread_business_days(thread_spans(spark, base_dir), YEAR)


def thread_turnaround(spark: SparkSession, base_dir: str) -> DataFrame:
    return threads.thread_turnaround(thread_spans(spark, base_dir), YEAR)


def within_cap(spark: SparkSession, base_dir: str) -> DataFrame:
    r = DEFAULT_RULES
    return threads.within_cap(thread_turnaround(spark, base_dir), YEAR, {
        "under_15": days(r.media_cap_days),
        "under_30": days(r.close_cap_days),
        "under_40": days(r.area_cap_days),
    })


def area_thread_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    return threads.area_thread_spans(rows(spark, base_dir), YEAR)


def media_turnaround(spark: SparkSession, base_dir: str) -> DataFrame:
    return threads.media_turnaround(rows(spark, base_dir), YEAR)


def long_running_threads(spark: SparkSession, base_dir: str) -> DataFrame:
    scope = in_regular_scope(F.col("folder_path"))
    return threads.long_running_threads(
        rows(spark, base_dir), YEAR, scope, days(DEFAULT_RULES.close_cap_days))


def kpi_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.kpi_counts(rows(spark, base_dir), YEAR)


def follow_ups(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.follow_ups(rows(spark, base_dir), YEAR)


def direct_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.direct_share(kpi_counts(spark, base_dir), YEAR)


def avg_close_time(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.avg_close_time(rows(spark, base_dir), YEAR)


def general_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    return report.general_statistics(rows(spark, base_dir), YEAR)


def media_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return report.media_summary(rows(spark, base_dir), YEAR)


def media_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return report.media_histogram(rows(spark, base_dir), YEAR)


def to_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    """Turnaround in hours of the media threads that the histogram counts."""
    return report.media_hours(rows(spark, base_dir), YEAR)


def final_replies_by_area(spark: SparkSession, base_dir: str) -> DataFrame:
    return report.final_replies_by_area(rows(spark, base_dir), YEAR)


def assisted_by_area(spark: SparkSession, base_dir: str) -> DataFrame:
    return report.assisted_by_area(rows(spark, base_dir), YEAR)


def direct_by_area(spark: SparkSession, base_dir: str) -> DataFrame:
    return report.direct_by_area(rows(spark, base_dir), YEAR)


def avg_time_by_area(spark: SparkSession, base_dir: str) -> DataFrame:
    return report.avg_time_by_area(rows(spark, base_dir), YEAR)


def area_workload(spark: SparkSession, base_dir: str) -> DataFrame:
    return report.area_workload(rows(spark, base_dir), YEAR)


def area_month_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return report.area_month_counts(rows(spark, base_dir), YEAR)


def area_month_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return report.area_month_matrix(rows(spark, base_dir), YEAR)


def direct_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return report.direct_by_month(rows(spark, base_dir), YEAR)


def approx_media_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return report.approx_media_summary(rows(spark, base_dir), YEAR)


def approx_turnaround_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return report.approx_turnaround_quantiles(rows(spark, base_dir), YEAR)


def _reply_marks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reply marks of every thread; staged rows name no mailbox, so any desk's mail is own mail."""
    markers = mail_desks(spark, base_dir).agg(F.collect_set("desk_marker")).scalar()
    own = F.exists("markers", lambda marker: F.col("sender").contains(marker))
    sent = (staged.narrow_report_rows(typed_messages(spark, base_dir), [*YEAR, "sender"])
            .withColumn("markers", markers)
            .withColumn("is_own", F.coalesce(own, F.lit(False))))
    return threads.reply_marks(sent, YEAR)


def thread_reopen_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of answered threads that get a new inbound message after the first final reply."""
    return threads.reopen_rate(_reply_marks(spark, base_dir), YEAR)


def desk_response_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Time from a thread's first inbound message to the desk's first final reply, per area."""
    return threads.response_times(_reply_marks(spark, base_dir), YEAR)
