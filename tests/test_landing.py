"""Fetched files become landed tables, and other jobs run on them, also from the command line.

The documents are made up for the test; some are deliberately broken.
"""

from __future__ import annotations

from datetime import datetime

import pytest

from frames import normalised
from railspark import cli
from railspark.operators import analytics, status
from railspark.plans import ingest, landing, movements, outcomes
from railspark.workspace import table_path
from test_raw_sources import CATALOG, FILES

OVERRIDES = 'xml_station_name,matched_station\n"GMA, ""old""",Gamma\nGMA,Gammma\nGMA,Gamma\n'


@pytest.fixture()
def files(spark, tmp_path):
    """Writes a raw_files table and returns its root."""

    def write(content: dict[str, str | None]) -> str:
        spark.createDataFrame(list(content.items()), "file_path string, content string").write.parquet(f"{tmp_path}/raw_files.parquet")
        return str(tmp_path)

    return write


def test_documents_are_read_as_xml_defines_them(spark, files):
    folder = "plan/250902_250909/2509020700"
    root = files(
        {
            f"{folder}/a_timetable.xml": """<?xml version='1.0' encoding='ISO-8859-1'?>
<!-- <s id="hidden"/> --><timetable station=' B&#228;r &amp; Co ' eva="1"><s id="x"><m id="1"/><m id="2"/>
<conn><s id="inner"/></conn><ar ct=""/><ar ct="later"/><dp pt="2509020759"><m id="3"/></dp></s><s/></timetable>""",
            f"{folder}/cut_timetable.xml": '<timetable station="A"><s id="y"/>',
            f"{folder}/junk_timetable.xml": '<timetable station="A"><s id="y"/></timetable>junk',
            f"{folder}/other_timetable.xml": '<table station="A"><s id="y"/></table>',
            f"{folder}/none_timetable.xml": None,
            f"{folder}/blank_timetable.xml": " \n",
            f"{folder}/stopless_timetable.xml": "<timetable/>",
            f"{folder}/notes.txt": "no feed document",
        }
    )
    full, bare = sorted(landing.land_raw_files(spark, root).collect(), key=lambda r: r.stop_id is None)
    assert (full.feed, full.station, full.eva, full.stop_id, full.messages) == ("plan", " Bär & Co ", "1", "x", 2)
    assert (full.ar_ct, full.ar_pt, full.dp_pt, full.train_type) == ("", None, "2509020759", None)
    assert bare.stop_id is None and bare.messages == 0
    landed = table_path(spark, "landed")
    rejected = {r.file_path.split("/")[-1] for r in rejected_files(spark, landed)}
    assert rejected == {"cut_timetable.xml", "junk_timetable.xml", "other_timetable.xml"}
    assert spark.read.parquet(f"{landed}/station_catalog.parquet").isEmpty()


def rejected_files(spark, landed):
    listed = spark.read.parquet(f"{landed}/rejected_files.parquet").collect()
    assert {r.file_path for r in listed} == {r.file_path for r in ingest.rejected_files(spark, landed).collect()}
    return listed


def test_movements_and_reports_equal_those_of_the_landed_tables(spark, files):
    catalog = {"catalog/station_data.json": CATALOG, "catalog/station_manual_overrides.csv": OVERRIDES}
    root = files({**FILES, **catalog})
    moves = landing.raw_files_to_movements(spark, root).collect()
    assert len(moves) == 6 and {r.station_name for r in moves} == {"Alpha"}
    reports = {r.station: r for r in landing.raw_files_to_station_reports(spark, root).collect()}
    assert reports["Berlin Alpha"].avg_departures_peak_time == 2.0
    assert abs(reports["Berlin Alpha"].average_daily_delay - 0.733333) < 1e-6
    landing.land_raw_files(spark, root)
    landed = table_path(spark, "landed")
    overrides = spark.read.parquet(f"{landed}/name_overrides.parquet").collect()
    assert sorted(tuple(r) for r in overrides) == [(2, 'GMA, "old"', "Gamma"), (3, "GMA", "Gammma"), (4, "GMA", "Gamma")]
    assert normalised(movements.build_movements(spark, landed).collect()) == normalised(moves)


def test_a_catalogue_that_is_no_catalogue_is_an_error(spark, files):
    with pytest.raises(Exception, match="no result list"):
        landing.land_raw_files(spark, files({"catalog/station_data.json": "not a document"}))


def test_from_a_folder_of_files_on_the_command_line(spark, tmp_path):
    fetched = {**FILES, "catalog/station_data.json": CATALOG, "catalog/station_manual_overrides.csv": OVERRIDES}
    for path, text in fetched.items():
        (tmp_path / "fetched" / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "fetched" / path).write_text(text, encoding="utf-8")
    tables, out = f"{tmp_path}/tables", f"{tmp_path}/out"
    cli.main(["land_folder", f"{tmp_path}/fetched", "--param", f"folder={tables}", "--show", "0"])
    cli.main(["canceled_movements", tables, "--param", "hour=2025-09-02T06:00", "--show", "0", "--out", out])
    assert {r.stop_id for r in spark.read.parquet(out).collect()} == {"22-2509020655-1"}
    with pytest.raises(SystemExit):
        cli.main(["canceled_movements", tables, "--param", "minute=3"])


def test_versions_of_a_stop(spark):
    def record(snapshot: str, file: str, actual: str | None) -> tuple:
        return f"change/r/{snapshot}/{file}", "A", None, {"id": "x", "ar": [{"ct": actual}]}, None

    rows = [record("1", "a", "08"), record("2", "a", "08"), record("3", "a", "09"), record("3", "b", None), record("4", "a", "08")]
    from railspark import schemas

    changes = spark.createDataFrame(rows * 2, schemas.CHANGE_STOPS)
    got = sorted(tuple(r)[1:5] for r in status.status_history(changes).collect())
    assert got == [(1, "1", "3", "08"), (2, "3", "4", None), (3, "4", None, "08")]


def test_transfer_range_is_checked(spark, small):
    with pytest.raises(ValueError):
        outcomes.transfer_reliability(spark, small, min_minutes=9, max_minutes=3)


def test_an_arrival_meets_one_departure_of_a_line(spark):
    """A made-up station where two lines stop every minute, three trains at a time."""
    at = lambda minute: datetime(2026, 3, 25, 7, minute)
    rows = [
        (f"{line}-{m}-{k}", "A", line, at(m), at(m), at(m + k), None, m == 9, False)
        for line in ("S1", "S2") for m in range(40) for k in range(3)
    ]
    schema = (
        "stop_id string, station string, line string, planned_arrival timestamp_ntz, planned_departure timestamp_ntz, "
        "actual_arrival timestamp_ntz, actual_departure timestamp_ntz, arrival_canceled boolean, departure_canceled boolean"
    )
    stops = spark.createDataFrame(rows, schema)
    met = analytics.next_departures(stops, 25)
    assert met.count() == met.select("to_line", "minute").distinct().count() == 2 * (40 + 25)
    # The last arrivals find no departure; missed are the cancelled ones and those two minutes late.
    assert sorted(map(tuple, analytics.transfer_reliability(stops, 1, 26).collect())) == [
        ("A", "S1", "S2", 117, 3 + 38), ("A", "S2", "S1", 117, 3 + 38)
    ]
