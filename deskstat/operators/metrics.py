"""Headline counts, follow-ups, shares and close times of the yearly report.

Each function takes report rows (see ``staged.report_rows``) and the grouping
keys: ``["archive_year"]`` for one desk's report, or ``["mailbox",
"archive_year"]`` for every desk at once. Every distinct count is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskstat.config import DEFAULT_RULES, Rules
from deskstat.functions.text import in_regular_scope
from deskstat.functions.timefmt import (
    days, duration_label, percent_rounded, percent_text, turnaround_seconds,
)

def _final() -> F.Column:
    return F.col("is_final_reply")


def _direct() -> F.Column:
    return F.col("is_direct_reply")


def _media() -> F.Column:
    return F.col("is_media")


def _crm() -> F.Column:
    return F.col("is_crm")


def _ticket() -> F.Column:
    return F.col("ticket_id")


def _has_no_id(cond: F.Column | None = None) -> F.Column:
    """1 when some row (meeting ``cond``) has no ticket id: "no id" counts once."""
    test = _ticket().isNull() if cond is None else (cond & _ticket().isNull())
    return F.coalesce(F.max(F.when(test, 1).otherwise(0)), F.lit(0))


def kpi_counts(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Emails, distinct queries and tickets, media queries, replies, CRM queries.

    ``distinct_queries`` counts all rows without a ticket id as one more
    value, as the report does; ``distinct_tickets`` does not. ``final_replies``
    adds the media queries to the final reply messages, so an answered media
    thread counts twice, as in the report.
    """
    agg = rows.groupBy(*keys).agg(
        F.count("*").alias("emails"),
        F.count_distinct(_ticket()).alias("distinct_tickets"),
        _has_no_id().alias("_no_id"),
        F.count_distinct(F.when(_media(), F.col("thread_key"))).alias("media_queries"),
        F.count_if(_final()).alias("final_reply_messages"),
        F.count_if(_final() & _direct()).alias("direct_replies"),
        F.count_distinct(F.when(_final() & _crm(), _ticket())).alias("_crm_tickets"),
        _has_no_id(_final() & _crm()).alias("_crm_no_id"),
    )
    return agg.select(
        *keys,
        F.col("emails").cast("long").alias("emails"),
        (F.col("distinct_tickets") + F.col("_no_id")).cast("long").alias("distinct_queries"),
        F.col("distinct_tickets").cast("long").alias("distinct_tickets"),
        F.col("media_queries").cast("long").alias("media_queries"),
        F.col("final_reply_messages").cast("long").alias("final_reply_messages"),
        (F.col("final_reply_messages") + F.col("media_queries")).cast("long").alias("final_replies"),
        F.col("direct_replies").cast("long").alias("direct_replies"),
        (F.col("_crm_tickets") + F.col("_crm_no_id")).cast("long").alias("crm_queries"),
    )


def follow_ups(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Extra final replies to the same recipients about the same ticket.

    Groups final rows by (recipients, ticket id) and sums size - 1. Rows
    without recipients are left out; all id-less rows form one ticket value.
    Every key with report rows gets a row, 0 when nothing repeats: other rows
    fall into one NULL group per key and add nothing.
    """
    group = F.when(_final() & F.col("recipients").isNotNull(),
                   F.struct(F.col("recipients"), _ticket()))
    sizes = rows.groupBy(*keys, group.alias("_group")).agg(F.count("*").alias("_n"))
    return sizes.groupBy(*keys).agg(
        F.coalesce(
            F.sum(F.when(F.col("_group").isNotNull(), F.col("_n") - 1)), F.lit(0)
        ).cast("long").alias("follow_ups"))


def direct_percentage() -> F.Column:
    """Direct replies as a percentage of final replies; NULL without final replies."""
    return F.when(F.col("final_replies") != 0,
                  F.col("direct_replies").cast("double") * 100 / F.col("final_replies"))


def direct_share(kpis: DataFrame, keys: list[str]) -> DataFrame:
    """The share of direct replies, with the report's text."""
    return kpis.select(*keys, direct_percentage().alias("share")).select(
        *keys, "share",
        percent_rounded(F.col("share")).alias("share_rounded"),
        percent_text(F.col("share")).alias("share_text"),
    )


def avg_close_time(rows: DataFrame, keys: list[str], rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Mean turnaround of regular-scope threads closed within the cap.

    Threads are spans over regular-scope rows only; out-of-scope and id-less
    rows collapse into one NULL group per key, so every key with report rows
    keeps its row even when no thread qualifies (then the mean is NULL).
    """
    scoped = in_regular_scope(F.col("folder_path"), rules) & F.col("thread_key").isNotNull()
    spans = rows.groupBy(*keys, F.when(scoped, F.col("thread_key")).alias("_thread")).agg(
        F.min("sent_at").alias("first_sent"), F.max("sent_at").alias("last_sent"))
    t = F.when(F.col("_thread").isNotNull(),
               turnaround_seconds(F.col("first_sent"), F.col("last_sent")))
    kept = (t > 0) & (t < days(rules.close_cap_days))
    out = spans.groupBy(*keys).agg(
        F.count_if(kept).cast("long").alias("threads"),
        F.floor(F.avg(F.when(kept, t))).cast("long").alias("avg_seconds"),
    )
    return out.withColumn("avg_label", duration_label(F.col("avg_seconds")))


def cohort_counts(rows: DataFrame, keys: list[str]) -> DataFrame:
    flags = ["is_final_reply", "is_direct_reply", "is_media", "is_crm"]
    return rows.groupBy(*keys, *flags).agg(
        F.count("*").alias("messages"),
        (F.count_distinct(_ticket()) + _has_no_id()).cast("long").alias("tickets"),
    )


def cohort(rows: DataFrame, final: bool | None = None, direct: bool | None = None,
           media: bool | None = None, crm: bool | None = None) -> DataFrame:
    """Rows whose flags equal every flag given; a flag left as None is not tested."""
    wanted = {"is_final_reply": final, "is_direct_reply": direct, "is_media": media,
              "is_crm": crm}
    cond = F.lit(True)
    for name, value in wanted.items():
        if value is not None:
            cond = cond & (F.col(name) == F.lit(value))
    return rows.where(cond)


def yearly_history(rows: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each mailbox's load and speed per archive year, and how its queries changed.

    ``carried_over`` counts the queries that an earlier archive year has too;
    ``queries_change`` is NULL unless the year just before has messages.
    """
    keys = ["mailbox", "archive_year"]
    totals = rows.groupBy(*keys).agg(
        F.count("*").alias("messages"), F.count_if(_final()).alias("final_replies"))
    first_year = F.min("archive_year").over(Window.partitionBy("mailbox", "thread_key"))
    queries = (rows.where(F.col("thread_key").isNotNull()).select(*keys, "thread_key").distinct()
               .withColumn("first_year", first_year)
               .groupBy(*keys).agg(F.count("*").alias("queries"),
                                   F.count_if(F.col("first_year") < F.col("archive_year")).alias("carried_over")))
    year_before = Window.partitionBy("mailbox").orderBy("archive_year").rangeBetween(-1, -1)
    close = avg_close_time(rows, keys, rules).select(*keys, F.col("avg_seconds").alias("avg_close_seconds"))
    return (totals.join(queries, keys, "left").fillna(0, ["queries", "carried_over"])
            .withColumn("queries_change", F.col("queries") - F.first("queries").over(year_before))
            .join(close, keys, "left")
            .select(*keys, "messages", "final_replies", "queries", "carried_over", "queries_change",
                    "avg_close_seconds"))
