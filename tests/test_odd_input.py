"""Deeply nested values, session time zones and unusual line ends."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from quarry.functions.text import OUTER_SPACE
from quarry.operators.intervals import elapsed_seconds


def test_elapsed_seconds_ignore_the_session_zone(spark):
    times = [(dt.datetime(2026, 3, 8, h), dt.datetime(2026, 3, 8, h + 1, 0, 0, 250_000)) for h in (1, 2)]
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        df = spark.createDataFrame(times, "a timestamp_ntz, b timestamp_ntz").select(elapsed_seconds(F.col("a"), F.col("b")))
        for name in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", name)
            assert [float(r[0]) for r in df.collect()] == [3600.25, 3600.25]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_space_before_a_final_separator_is_not_outer(spark):
    df = spark.createDataFrame([("x \u2028",), ("x ",), (" x",)], "s string")
    assert [r[0] for r in df.select(F.col("s").rlike(OUTER_SPACE)).collect()] == [False, True, True]
