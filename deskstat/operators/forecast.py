"""How many new queries each desk can expect on every day of a year."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskstat.operators.inbound import THREAD
from deskstat.session import cut_lineage

# The same weekday a year earlier is 52 weeks back.
YEAR_DAYS = 364
# Weeks before and after that day that count, too.
NEAR_WEEKS = 8


def new_queries(sent: DataFrame) -> DataFrame:
    """The earliest message from outside the desk of every thread: ``mailbox``, ``archive_year`` and ``day``."""
    asked = (sent.where(~F.col("is_own") & F.col("thread_key").isNotNull()).groupBy(*THREAD)
             .agg(F.min(F.struct("sent_at", "message_id", "archive_year")).alias("query")))
    return asked.select("mailbox", "query.archive_year", F.to_date("query.sent_at").alias("day"))


def daily_forecast(queries: DataFrame, near_weeks: int = NEAR_WEEKS) -> DataFrame:
    """Expected new queries per mailbox and day of its latest archive year and the year after.

    The forecast is the mean of the same weekday in the weeks around the day a
    year earlier. Only days before the forecast year count, from the mailbox's
    first query on; without any, it is 0. In the latest archive year,
    ``queries`` has the real number and ``baseline`` that of 364 days earlier.
    """
    daily = cut_lineage(queries.groupBy("mailbox", "day").agg(
        F.count("*").alias("n"), F.max("archive_year").alias("archive_year")), "daily_queries")
    desks = daily.groupBy("mailbox").agg(F.max("archive_year").alias("latest"), F.min("day").alias("first"))
    one = F.lit(1)
    calendar = (desks.withColumn("year", F.explode(F.array("latest", F.col("latest") + 1)))
                .withColumn("begins", F.make_date("year", one, one))
                .withColumn("day", F.explode(F.sequence("begins", F.date_sub(F.make_date(F.col("year") + 1, one, one), 1)))))
    weeks = F.sequence(F.lit(-near_weeks), F.lit(near_weeks))
    past = (calendar.withColumn("week", F.explode(weeks))
            .withColumn("past_day", F.date_add("day", F.col("week") * 7 - YEAR_DAYS)))
    counts = daily.select("mailbox", F.col("day").alias("past_day"), "n")
    n = F.coalesce("n", F.lit(0))
    learned = (F.col("past_day") >= F.col("first")) & (F.col("past_day") < F.col("begins"))
    expected = (past.join(counts, ["mailbox", "past_day"], "left").groupBy("mailbox", "day", "year", "latest").agg(
        F.coalesce(F.avg(F.when(learned, n)), F.lit(0.0)).alias("forecast"),
        F.max(F.when(F.col("week") == 0, n)).alias("baseline")))
    known = F.col("year") == F.col("latest")
    return expected.join(daily.select("mailbox", "day", "n"), ["mailbox", "day"], "left").select(
        "mailbox", "day", F.when(known, n).alias("queries"), F.when(known, F.col("baseline")).alias("baseline"), "forecast")
