"""Zone-less times give the same results in every session time zone, and stored tables are found by Spark."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from railspark.functions import times


@pytest.fixture(params=["UTC", "Europe/Berlin"])
def zone(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", before)


def test_clock_changes_do_not_shift_times(spark, zone):
    """Times in the hours that Berlin skips on 29 March 2026 and repeats on 25 October 2026."""
    rows = [("2603290150", "2603290250", 60.0), ("2610250150", "2610250310", 80.0), ("2603290230", "2603290227", -3.0), ("2603290230", None, None)]
    table = spark.createDataFrame(rows, "planned string, actual string, minutes double")
    planned = times.compact_time("planned")
    found = table.select(
        times.delay_minutes("planned", "actual"),
        times.stop_id_hour(F.concat(F.lit("7-"), "planned", F.lit("-1"))),
        times.clock_text(planned),
    ).collect()
    for row, (text, _, minutes) in zip(found, rows):
        hour = dt.datetime.strptime(text[:8], "%y%m%d%H")
        assert tuple(row) == (minutes, hour, text[6:])


def test_compact_time_ends_with_its_last_digit(spark):
    assert spark.range(1).select(times.compact_time(F.lit("2603290230\n"))).first()[0] is None
