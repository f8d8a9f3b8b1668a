"""Date, duration and number expressions of the report.

Turnaround follows the report's weekend rule: the whole days of the elapsed
time are capped at the number of Monday-to-Friday dates in between, and the
remainder of the last day is kept. It is not time spent on weekdays.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from deskstat.config import DAY_SECONDS, DEFAULT_RULES, Rules

# A Monday; business days are counted from here.
_MONDAY = "1970-01-05"


def _weekday_index(d: Column) -> Column:
    """Weekdays from the fixed Monday above up to (not including) date ``d``."""
    n = F.datediff(d, F.lit(_MONDAY).cast("date"))
    return F.floor(n / 7).cast("int") * 5 + F.least(F.pmod(n, F.lit(7)), F.lit(5))


def business_days(d0: Column, d1: Column) -> Column:
    """Monday-to-Friday dates ``d`` with ``d0 <= d < d1``; no holidays."""
    return (_weekday_index(d1) - _weekday_index(d0)).cast("int")


def wall_elapsed_seconds(first: Column, last: Column) -> Column:
    """``last - first`` in whole seconds, on the zone-less wall-clock values.

    Subtracting two zone-less timestamps gives a day-time interval, whose
    cast to a number counts its seconds with no time-zone rule applied.
    """
    return (last - first).cast("long")


def turnaround_seconds(first: Column, last: Column) -> Column:
    """Weekend-adjusted turnaround of a span, in seconds."""
    elapsed = wall_elapsed_seconds(first, last)
    days = F.least(
        F.floor(elapsed / DAY_SECONDS).cast("long"),
        business_days(F.to_date(first), F.to_date(last)).cast("long"),
    )
    return days * DAY_SECONDS + F.pmod(elapsed, F.lit(DAY_SECONDS))


def to_hours(seconds: Column) -> Column:
    """A duration in fractional hours: 5,400 seconds are 1.5."""
    return seconds / 3600


def duration_text(seconds: Column) -> Column:
    """``D days HH:MM:SS`` with unpadded days, as the report prints durations."""
    s = seconds.cast("long")
    return F.format_string(
        "%d days %02d:%02d:%02d",
        F.floor(s / DAY_SECONDS),
        F.floor(F.pmod(s, F.lit(DAY_SECONDS)) / 3600),
        F.floor(F.pmod(s, F.lit(3600)) / 60),
        F.pmod(s, F.lit(60)),
    )


def duration_label(seconds: Column) -> Column:
    """The report's label: the first nine characters of the text plus `` hours``.

    So 151 hours reads ``6 days 07 hours`` and 12 days 15 hours reads
    ``12 days 1 hours``.
    """
    return F.when(
        seconds.isNotNull(),
        F.concat(F.left(duration_text(F.floor(seconds)), F.lit(9)), F.lit(" hours")),
    )


def format_sent(ts: Column) -> Column:
    """Wall-clock text such as ``2024/03/31 02:30:00``, whatever the session's time zone."""
    return F.translate(ts.cast("timestamp_ntz").cast("string"), "-", "/")


def parse_sent(text: Column, rules: Rules = DEFAULT_RULES) -> Column:
    return F.to_timestamp_ntz(text, F.lit(rules.time_format))


def percent_text(share: Column) -> Column:
    """Round half to even on two decimals and append `` %``: ``16.67 %``, ``50.0 %``."""
    return F.when(share.isNotNull(), F.concat(percent_rounded(share).cast("string"), F.lit(" %")))


def percent_rounded(share: Column) -> Column:
    return F.rint(share * 100) / 100


def days(n: int) -> int:
    return n * DAY_SECONDS
