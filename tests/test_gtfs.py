"""The published GTFS feed: stop times equal DuckDB's, and its files agree with each other."""

from __future__ import annotations

import csv
import datetime as dt
from pathlib import Path

import pytest

from frames import diff, duckdb_rows
from railspark.operators import gtfs
from railspark.plans import service


def read_file(folder: str) -> list[dict]:
    parts = sorted(Path(folder).glob("part-*"))
    return list(csv.DictReader("".join(p.read_text() for p in parts).splitlines(keepends=True)))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_files_name_nothing_that_another_lacks(spark, data_root, workdir, folder):
    root = f"{data_root}/{folder}"
    rows = service.publish_gtfs_feed(spark, root, f"{workdir}/gtfs").collect()
    assert rows and diff(rows, duckdb_rows(root, service.PUBLISH_GTFS_FEED_SQL)[1]) == ""
    names = ("agency", "stops", "routes", "trips", "calendar_dates", "stop_times")
    feed = {name: read_file(f"{workdir}/gtfs/{name}.txt") for name in names}
    ids = {name: [r[key] for r in feed[name]] for name, key in (
        ("agency", "agency_id"), ("stops", "stop_id"), ("routes", "route_id"), ("trips", "trip_id"), ("calendar_dates", "service_id"),
    )}
    assert all(len(values) == len(set(values)) for values in ids.values())
    assert {r["stop_id"] for r in feed["stop_times"]} == set(ids["stops"])
    assert {r["trip_id"] for r in feed["stop_times"]} == set(ids["trips"])
    assert {r["route_id"] for r in feed["trips"]} == set(ids["routes"])
    assert {r["service_id"] for r in feed["trips"]} == set(ids["calendar_dates"])
    assert {r["agency_id"] for r in feed["routes"]} == set(ids["agency"])
    assert len(feed["stop_times"]) == len(rows)
    assert any(r["stop_lat"] for r in feed["stops"]) and all(r["stop_name"] for r in feed["stops"])


def test_times_run_on_past_midnight_and_odd_trips_are_left_out(spark):
    def at(day, hour, minute):
        return dt.datetime(2026, 3, day, hour, minute)

    # Made-up stops: a night train over the change to summer time, and trips without a proper start.
    stops = [
        ("-7-2603282350-1", at(27, 23, 59), at(28, 23, 50), "1"),
        ("-7-2603282350-2", at(29, 0, 10), None, "2"),
        ("-7-2603282350-3", at(29, 3, 5), at(29, 3, 6), None),
        ("-7-2603282350-4", at(30, 3, 5), at(30, 3, 6), "4"),
        ("8-26032823501-1", at(28, 1, 0), None, "1"),
        ("9-2613282350-1", at(28, 1, 0), None, "1"),
    ]
    outcomes = spark.createDataFrame(
        [(*s, "S", "S", "1", 0.0) for s in stops],
        "stop_id string, planned_arrival timestamp_ntz, planned_departure timestamp_ntz, eva string, "
        "station string, train_type string, line string, arrival_delay double",
    )
    rows = gtfs.stop_times(gtfs.timetable(outcomes)).orderBy("stop_sequence").collect()
    assert [tuple(r)[2:] for r in rows] == [(2, "2", "24:10:00", "24:10:00"), (4, "4", "51:05:00", "51:06:00")]


def test_text_keeps_commas_quotes_and_spaces(spark, tmp_path):
    table = spark.createDataFrame([("1", ' Bad "A", Süd '), ("2", None)], "stop_id string, stop_name string")
    gtfs.write_text(table, f"{tmp_path}/stops.txt")
    assert [r["stop_name"] for r in read_file(f"{tmp_path}/stops.txt")] == [' Bad "A", Süd ', ""]
    gtfs.write_text(table.limit(0), f"{tmp_path}/none.txt")
    assert read_file(f"{tmp_path}/none.txt") == []
