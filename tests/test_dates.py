"""Dates read the same in every session time zone, with line ends trimmed."""

from __future__ import annotations

import datetime as dt

import pytest

from trafficscope.functions import dates


@pytest.fixture(params=["UTC", "America/New_York", "Africa/Cairo"])
def zone(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", before)


def test_dates_in_every_zone(spark, zone):
    # The second value falls into New York's missing hour, the third onto Cairo's missing midnight.
    values = ["20250121\n", "2025-03-09 02:30:00", "20250425", " 20250121\r", "4/25/2025", "2025-02-30", "20250121.0"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    rows = df.select(dates.numeric_day("v"), dates.compact_date("v"), dates.text_timestamp("v"), "i").orderBy("i").collect()
    day, midnight = dt.date(2025, 1, 21), dt.datetime(2025, 1, 21)
    cairo = dt.datetime(2025, 4, 25)
    assert [tuple(r)[:3] for r in rows] == [
        (day, midnight, midnight), (None, None, dt.datetime(2025, 3, 9, 2, 30)), (cairo.date(), cairo, cairo),
        (day, midnight, midnight), (None, None, cairo), (None, None, None), (day, None, None)]
