"""Report numbers for any run of months, from what each month contributes.

A query found in several months counts once, so months can't just be added up.
Instead, what goes into a number is split into amounts that each belong to two
months, ``low`` and ``high``: a period has the amounts whose two months lie in
it. A ticket, for example, adds one for each of its months and takes one off
for every two that follow each other, which leaves one in every period that
has any of them. The amounts add up over all tickets, so a period's numbers
are sums over a table that only grows with the number of months.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskstat.config import DEFAULT_RULES, Rules
from deskstat.functions.text import in_regular_scope
from deskstat.functions.timefmt import days, turnaround_seconds

NUMBERS = ("emails", "distinct_queries", "distinct_tickets", "media_queries", "final_reply_messages", "final_replies",
           "direct_replies", "crm_queries", "follow_ups", "avg_close_seconds")

# What is counted: by message, once for each key, or for all messages of a key but one.
_BY_MESSAGE = ("email", "final", "direct")
_ONCE = ("ticket", "no_id", "media", "crm")
_CONTRIBUTION = ["kind", "key", "recipients"]


def contributions(rows: DataFrame, keys: list[str], month: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """What each month adds to the numbers of ``keys``, from report rows.

    One row for each thing counted (a ticket, a media query, a thread in regular
    scope, the recipients of a reply), with its ``messages`` of the month and
    their first and last sent time.
    """
    ticket, thread, none = F.col("ticket_id"), F.col("thread_key"), F.lit(None).cast("string")
    final, media = F.col("is_final_reply"), F.col("is_media")
    regular = in_regular_scope(F.col("folder_path"), rules)

    def count(kind: str, key: Column, where: Column, recipients: Column = none) -> Column:
        return F.when(where, F.struct(F.lit(kind).alias("kind"), key.alias("key"), recipients.alias("recipients")))
    counted = F.array_compact(F.array(
        count("email", none, F.lit(True)), count("final", none, final), count("direct", none, final & F.col("is_direct_reply")),
        count("ticket", ticket, ticket.isNotNull()), count("no_id", none, ticket.isNull()),
        count("media", thread, media & thread.isNotNull()), count("crm", ticket, final & F.col("is_crm")),
        count("follow_up", ticket, final & F.col("recipients").isNotNull(), F.col("recipients")),
        count("thread", thread, regular & thread.isNotNull())))
    return (rows.select(*keys, month, "sent_at", F.inline(counted))
            .groupBy(*keys, month, *_CONTRIBUTION)
            .agg(F.count("*").alias("messages"), F.min("sent_at").alias("first_sent"), F.max("sent_at").alias("last_sent")))


def _once(contributed: DataFrame, keys: list[str], month: str) -> DataFrame:
    """Amounts of all kinds but threads."""
    before = F.lag(month).over(Window.partitionBy(*keys, *_CONTRIBUTION).orderBy(month))
    kind, messages = F.col("kind"), F.col("messages")
    own = F.when(kind.isin(*_BY_MESSAGE), messages).when(kind.isin(*_ONCE), F.lit(1)).otherwise(messages - 1)
    common = F.when(kind.isin(*_ONCE), F.lit(-1)).when(kind == "follow_up", F.lit(1))
    amounts = F.array(F.struct(F.col(month).alias("low"), own.cast("bigint").alias("amount")),
                      F.struct(before.alias("low"), common.cast("bigint").alias("amount")))
    return (contributed.where(kind != "thread").select(*keys, "kind", F.col(month).alias("high"), amounts.alias("amounts"))
            .select(*keys, "kind", "high", F.inline("amounts")).where("low is not null and amount is not null"))


def _close_times(contributed: DataFrame, keys: list[str], month: str, rules: Rules) -> DataFrame:
    """Amounts of threads closed within the cap, and of their turnaround.

    A thread's turnaround depends on its first and its last month in a period.
    It has a row for every such pair, which counts until an earlier or a later
    month of the thread comes in.
    """
    seen = (contributed.where("kind = 'thread'").groupBy(*keys, "key")
            .agg(F.sort_array(F.collect_list(F.struct(F.col(month).alias("month"), "first_sent", "last_sent"))).alias("seen")))
    pairs = (seen.select(*keys, "seen", F.posexplode("seen").alias("from", "low"))
             .select(*keys, "seen", "from", F.explode(F.sequence(F.col("from"), F.size("seen") - 1)).alias("to"))
             .withColumn("within", F.slice("seen", F.col("from") + 1, F.col("to") - F.col("from") + 1)))
    seconds = turnaround_seconds(F.array_min("within.first_sent"), F.array_max("within.last_sent"))
    closed = pairs.withColumn("seconds", seconds).where(
        (F.col("seconds") > 0) & (F.col("seconds") < days(rules.close_cap_days)))

    def corner(low: Column, high: Column, sign: int) -> Column:
        return F.struct(F.get("seen", low)["month"].alias("low"), F.get("seen", high)["month"].alias("high"),
                        F.lit(sign).alias("sign"))
    first, last = F.col("from"), F.col("to")
    corners = F.array(corner(first, last, 1), corner(first - 1, last, -1), corner(first, last + 1, -1),
                      corner(first - 1, last + 1, 1))
    signed = closed.select(*keys, "seconds", F.inline(corners)).where("low is not null and high is not null")
    amounts = F.array(F.struct(F.lit("closed").alias("kind"), F.col("sign").cast("bigint").alias("amount")),
                      F.struct(F.lit("seconds").alias("kind"), (F.col("sign") * F.col("seconds")).alias("amount")))
    return signed.select(*keys, "low", "high", F.inline(amounts))


def amounts(contributed: DataFrame, keys: list[str], month: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Contributions as amounts: ``kind, low, high, amount`` for each of ``keys``."""
    both = _once(contributed, keys, month).unionByName(_close_times(contributed, keys, month, rules))
    return both.groupBy(*keys, "kind", "low", "high").agg(F.sum("amount").alias("amount"))


def period_numbers(amounts: DataFrame, periods: DataFrame, keys: list[str]) -> DataFrame:
    """The report numbers of each period, given as ``keys, first_month, last_month``."""
    inside = (periods.join(amounts, keys).where("low >= first_month and high <= last_month")
              .groupBy(*keys, "first_month", "last_month"))

    def total(*kinds: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("kind").isin(*kinds), F.col("amount"))), F.lit(0))
    return inside.agg(
        total("email").alias("emails"), total("ticket", "no_id").alias("distinct_queries"),
        total("ticket").alias("distinct_tickets"), total("media").alias("media_queries"),
        total("final").alias("final_reply_messages"), total("final", "media").alias("final_replies"),
        total("direct").alias("direct_replies"), total("crm").alias("crm_queries"), total("follow_up").alias("follow_ups"),
        total("closed").alias("closed"), total("seconds").alias("seconds"),
    ).withColumn("avg_close_seconds", F.expr("if(closed > 0, seconds div closed, null)")).select(
        *keys, "first_month", "last_month", *NUMBERS)


def all_periods(amounts: DataFrame, keys: list[str]) -> DataFrame:
    """Every run of months that starts and ends with a month that has messages."""
    months = amounts.where("kind = 'email'").select(*keys, "low").distinct()
    return (months.withColumnRenamed("low", "first_month").join(months.withColumnRenamed("low", "last_month"), keys)
            .where("first_month <= last_month"))


def thread_months(rows: DataFrame, keys: list[str], month: str) -> DataFrame:
    """The months in which each thread has messages, in order."""
    return (rows.where("thread_key is not null").groupBy(*keys, "thread_key")
            .agg(F.sort_array(F.collect_set(month)).alias("months")))


def carryover(rows: DataFrame, keys: list[str], month: str) -> DataFrame:
    """For every two months with threads: how many threads have messages in both, or in one only."""
    months = thread_months(rows, keys, month)
    later = F.expr("""flatten(transform(months, (month, at) ->
        transform(slice(months, at + 2, size(months)), later_month -> struct(month, later_month))))""")
    shared = months.select(*keys, F.inline(later)).groupBy(*keys, "month", "later_month").agg(F.count("*").alias("continued"))
    active = months.select(*keys, F.explode("months").alias("month")).groupBy(*keys, "month").agg(F.count("*").alias("n"))
    pairs = active.join(active.toDF(*keys, "later_month", "later_n"), keys).where("month < later_month")
    continued = F.coalesce("continued", F.lit(0))
    return pairs.join(shared, [*keys, "month", "later_month"], "left").select(
        *keys, "month", "later_month", continued.alias("continued"), (F.col("n") - continued).alias("ended"),
        (F.col("later_n") - continued).alias("started"))
