"""Approximate counts and quantiles for archives too large to sort or dedupe exactly.

Distinct threads use HyperLogLog sketches, which merge: a day's sketch is
built once and any set of days (a month, a year) is the union of their
sketches, so roll-ups never revisit the messages. Quantiles of one set of rows
use Spark's bounded-memory approximate percentile, whose rank error is
1 / accuracy; those of any run of months merge a KLL sketch of each month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# log2 of the sketch's bucket count: 2^12 buckets, about 1.6% standard error.
HLL_LG_K = 12
# Approximate percentile accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# Size of a KLL sketch: it is exact below this count, and its rank error is
# about 0.1% above.
KLL_SIZE = 4096


def daily_thread_sketches(rows: DataFrame, keys: list[str]) -> DataFrame:
    """One HyperLogLog sketch of thread keys per key and sent day."""
    return (rows.where(F.col("thread_key").isNotNull())
            .groupBy(*keys, F.to_date("sent_at").alias("sent_date"))
            .agg(F.hll_sketch_agg("thread_key", HLL_LG_K).alias("sketch")))


def rollup_estimate(sketches: DataFrame, keys: list[str], by: dict[str, Column]) -> DataFrame:
    """Merge sketches over the derived columns ``by`` and estimate distinct counts."""
    return (sketches.withColumns(by)
            .groupBy(*keys, *by)
            .agg(F.hll_union_agg("sketch").alias("sketch"))
            .select(*keys, *by, F.hll_sketch_estimate("sketch").alias("estimate")))


def approx_percentiles(value: Column, probabilities: list[float]) -> Column:
    """Bounded-memory percentiles; each is an observed value within the rank error."""
    return F.percentile_approx(value, probabilities, QUANTILE_ACCURACY)


def monthly_quantile_sketches(rows: DataFrame, keys: list[str], month: str, value: str) -> DataFrame:
    """One mergeable quantile sketch of ``value`` per key and month, and its number of rows."""
    return rows.groupBy(*keys, month).agg(F.kll_sketch_agg_bigint(value, KLL_SIZE).alias("sketch"), F.count("*").alias("n"))


def period_quantiles(sketches: DataFrame, keys: list[str], month: str, quantiles: dict[str, float]) -> DataFrame:
    """Quantiles over every run of months that starts and ends with a month that has a sketch.

    Each is one of the values. A month's sketch is merged into a period at a
    time, so no more than two sketches are held for a period.
    """
    months = sketches.select(*keys, month)
    periods = (months.withColumnRenamed(month, "first_month").join(months.withColumnRenamed(month, "last_month"), keys)
               .where("first_month <= last_month"))
    merged = (periods.join(sketches, keys).where(F.col(month).between(F.col("first_month"), F.col("last_month")))
              .groupBy(*keys, "first_month", "last_month")
              .agg(F.kll_merge_agg_bigint("sketch", KLL_SIZE).alias("sketch"), F.sum("n").alias("n")))
    return merged.select(*keys, "first_month", "last_month", "n", *(
        F.kll_sketch_get_quantile_bigint("sketch", F.lit(at)).alias(name) for name, at in quantiles.items()))
