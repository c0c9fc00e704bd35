"""Compact times, stop-id pieces and delays."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from railspark.functions import times


def _one(spark, expr, value):
    return spark.createDataFrame([(value,)], "x string").select(expr(F.col("x")).alias("y")).first()["y"]


def test_compact_time_valid_and_invalid(spark):
    assert _one(spark, times.compact_time, "2603231415") == dt.datetime(2026, 3, 23, 14, 15)
    # Spring clock change: wall-clock times in the gap still parse unchanged.
    assert _one(spark, times.compact_time, "2603290230") == dt.datetime(2026, 3, 29, 2, 30)
    for bad in ["260323141", "26032314150", "2602301200", "2603232400", "", None, "26O3231415", " 603231415"]:
        assert _one(spark, times.compact_time, bad) is None, bad


def test_stop_id_pieces(spark):
    assert _one(spark, times.stop_id_hour, "-595835081787399208-2603230411-2") == dt.datetime(2026, 3, 23, 4)
    assert _one(spark, times.stop_id_hour, "12-2603230411") is None
    assert _one(spark, times.stop_id_hour, "12-26032304xx-1") is None
    assert _one(spark, times.trip_of, "-5958-2603230411-2") == "-5958-2603230411"
    assert _one(spark, times.trip_of, "5958-2603230411") is None


def test_hours_start_at_full_hours_and_parse_a_time_once(spark):
    hours = {"2026-03-29 02:59:59.999999": "2026-03-29 02:00:00", "2026-03-23 04:00:00": "2026-03-23 04:00:00", "1969-12-31 23:30:00": "1969-12-31 23:00:00", None: None}
    for time, hour in hours.items():
        assert _one(spark, lambda c: times.floor_hour(c.cast("timestamp_ntz")).cast("string"), time) == hour
    ids = spark.createDataFrame([("1-2603230411-2",)], "id string").select(times.stop_id_hour("id").alias("hour"))
    assert ids._jdf.queryExecution().optimizedPlan().toString().count("RLIKE") == 1


def test_delays(spark):
    df = spark.createDataFrame(
        [("2603232358", "2603240003"), ("2603231000", "2603230955"), ("", "2603231000"), ("2603290159", "2603290301")],
        "p string, a string",
    )
    got = [r[0] for r in df.select(times.delay_minutes("p", "a")).collect()]
    # Across midnight, early, invalid, and across the spring change (wall clock).
    assert got == [5.0, -5.0, None, 62.0]
    digits = df.limit(1).select(times.digits_delay(F.lit("2603230758"), F.lit("2603230801"))).first()[0]
    assert abs(digits - 43 / 60) < 1e-12
