"""Forecasts of daily new queries on made-up histories."""

import datetime as dt
import random

from pyspark.sql import functions as F

from deskstat.operators.forecast import daily_forecast, new_queries

_QUERY = "mailbox string, archive_year int, day date"


def _history(rng):
    """Three years of a desk with busy Mondays and quiet weekends."""
    day = dt.date(2022, 1, 1)
    while day < dt.date(2025, 1, 1):
        usual = [9, 6, 5, 5, 4, 0, 0][day.weekday()]
        yield from [("busy", day.year, day)] * sum(rng.random() < 0.5 for _ in range(2 * usual))
        day += dt.timedelta(1)


def test_forecast_beats_the_day_a_year_earlier(spark):
    rows = daily_forecast(spark.createDataFrame(list(_history(random.Random(1))), _QUERY)).collect()
    assert len({r.day for r in rows}) == len(rows) == 366 + 365
    past = [r for r in rows if r.day.year == 2024]
    assert sum(abs(r.forecast - r.queries) for r in past) < 0.9 * sum(abs(r.baseline - r.queries) for r in past)
    assert all(r.queries is None and r.baseline is None and r.forecast >= 0 for r in rows if r.day.year == 2025)


def test_forecast_learns_nothing_from_its_own_year(spark):
    history = list(_history(random.Random(2)))
    later = [("busy", 2024, dt.date(2024, 5, 6))] * 500
    def forecast(rows):
        found = daily_forecast(spark.createDataFrame(rows, _QUERY)).where(F.year("day") == 2024)
        return {r.day: r.forecast for r in found.collect()}
    assert forecast(history) == forecast(history + later)


def test_desk_without_earlier_queries(spark):
    rows = daily_forecast(spark.createDataFrame([("new", 2024, dt.date(2024, 3, 4))], _QUERY))
    first = rows.where("day = '2024-03-04'").first()
    assert (first.queries, first.baseline, first.forecast) == (1, 0, 0.0)
    assert daily_forecast(spark.createDataFrame([], _QUERY)).count() == 0


def test_new_query_is_the_first_message_from_outside(spark):
    sent = spark.createDataFrame(
        [("d", "t", dt.datetime(2024, 1, 2), 1, 2024, True), ("d", "t", dt.datetime(2024, 1, 3), 3, 2024, False),
         ("d", "t", dt.datetime(2024, 1, 3), 2, 2023, False), ("d", None, dt.datetime(2024, 1, 1), 4, 2024, False)],
        "mailbox string, thread_key string, sent_at timestamp_ntz, message_id long, archive_year int, is_own boolean")
    assert [tuple(r) for r in new_queries(sent).collect()] == [("d", 2023, dt.date(2024, 1, 3))]
