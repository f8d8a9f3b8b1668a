"""Sent times are wall-clock times: no session time zone may shift them."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from deskstat.functions.timefmt import format_sent, parse_sent


@pytest.mark.parametrize("zone", ["Europe/Berlin", "America/New_York"])
def test_times_inside_the_spring_clock_change(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    times = [dt.datetime(2024, 3, 31, 2, 30), dt.datetime(2024, 3, 10, 2, 30)]
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = spark.createDataFrame([(t,) for t in times], "sent timestamp_ntz").select(
            "sent", format_sent(F.col("sent")).alias("text")).withColumn("back", parse_sent(F.col("text"))).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [r["text"] for r in rows] == ["2024/03/31 02:30:00", "2024/03/10 02:30:00"]
    assert all(r["back"] == r["sent"] for r in rows)
