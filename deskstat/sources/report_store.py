"""Report numbers that follow the exports month by month.

The store keeps what each month's export contributes, and the numbers of every
archive after each month that touched it. A new month is added to what its
archives already have; their messages are not read again, and other archives
keep their numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskstat.config import DEFAULT_RULES, Rules
from deskstat.operators.periods import NUMBERS, amounts, contributions, period_numbers
from deskstat.session import bounded_broadcast, cut_lineage
from deskstat.sources.message_table import read_or_empty

ARCHIVE = ["mailbox", "archive_year"]
MONTH = "export_month"

_CONTRIBUTIONS = ("mailbox string, archive_year int, kind string, key string, recipients string, messages bigint, "
                  "first_sent timestamp_ntz, last_sent timestamp_ntz, export_month date")
_NUMBERS = f"mailbox string, archive_year int, new_messages bigint, {', '.join(f'{n} bigint' for n in NUMBERS)}, {MONTH} date"


def report_numbers(spark: SparkSession, path: str) -> DataFrame:
    """The numbers of each archive after every month that touched it."""
    return read_or_empty(spark, f"{path}/numbers", _NUMBERS)


def take_in(spark: SparkSession, rows: DataFrame, path: str, rules: Rules = DEFAULT_RULES) -> None:
    """Add the months of report rows that carry their ``export_month``.

    Months that the store already has are left out, so taking one in again
    changes nothing. Several months can come at once, but none that is older
    than what the store has, since later numbers build on earlier ones. A
    month counts as taken in once its numbers are written; one that was cut
    off before is written again as a whole.
    """
    taken = report_numbers(spark, path).select(MONTH).distinct()
    new = cut_lineage(contributions(rows.join(F.broadcast(taken), MONTH, "left_anti"), ARCHIVE, MONTH, rules), "contributions")
    latest = taken.agg(F.max(MONTH)).first()[0]
    if latest and not new.where(F.col(MONTH) < latest).isEmpty():
        raise ValueError(f"months before {latest:%Y-%m} must be taken in first")
    _write(new, f"{path}/contributions")

    touched = cut_lineage(new.where("kind = 'email'").select(*ARCHIVE, MONTH, F.col("messages").alias("new_messages")), "touched")
    kept = (read_or_empty(spark, f"{path}/contributions", _CONTRIBUTIONS)
            .join(bounded_broadcast(touched.select(*ARCHIVE).distinct()), ARCHIVE, "left_semi"))
    periods = touched.select(*ARCHIVE, F.lit("0001-01-01").cast("date").alias("first_month"), F.col(MONTH).alias("last_month"))
    numbers = period_numbers(amounts(kept, ARCHIVE, MONTH, rules), periods, ARCHIVE).withColumnRenamed("last_month", MONTH)
    _write(touched.join(numbers.drop("first_month"), [*ARCHIVE, MONTH]), f"{path}/numbers")


def _write(rows: DataFrame, path: str) -> None:
    (rows.hint("rebalance", MONTH).sortWithinPartitions(MONTH, *ARCHIVE).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(MONTH).parquet(path))
