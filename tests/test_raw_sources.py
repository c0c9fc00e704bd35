"""End to end from raw files: XML feeds, the JSON catalogue and the override CSV.

All files below are made up for the test: a tiny network with a malformed
file, repeated elements, an empty attribute and a one-name path.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest

from railspark.operators import matching, movements, network, reports, stations, status
from railspark.operators.flatten import changes, messages, planned_times, snapshot_stops
from railspark.sources import catalog_files, feeds, xml_feed

CATALOG = """{"result": [
  {"number": 1, "ifopt": "de:11000:900000001", "name": "Alpha", "evaNumbers": [
    {"number": 101, "isMain": true, "geographicCoordinates": {"coordinates": [13.0, 52.0]}},
    {"number": 102, "isMain": false}]},
  {"number": 2, "ifopt": "de:11000:900000002", "name": "Alpha Nord", "evaNumbers": [
    {"number": 201, "isMain": true, "geographicCoordinates": {"coordinates": [13.4, 52.3]}}]},
  {"number": 3, "ifopt": "de:11000:900000003", "name": "Beta Markt", "evaNumbers": [
    {"number": 301, "isMain": true}]},
  {"number": 4, "ifopt": "bad", "name": "Gamma"}]}"""

FILES = {
    "plan/250902_250909/2509020700/alpha_timetable.xml": """<timetable station="Berlin Alpha">
  <s id="-11-2509020650-3"><tl c="S" n="1"/>
    <ar pt="2509020758" pp="1" ppth="U|V"/><dp pt="2509020759" pp="1" ppth="W|X|Z"/></s>
  <s id="22-2509020655-1"><tl c="RE" n="2"/><dp pt="2509020859" pp="2" ppth="W|Y|Z"/></s>
  <s id="33-2509020900-1"><dp pt="2509020900" ppth="Q"/></s>
</timetable>""",
    "plan/250902_250909/2509031700/alpha_timetable.xml": """<timetable station="Berlin Alpha"><s id="44-2509031700-1"><dp pt="2509031700"/></s></timetable>""",
    "plan/250902_250909/2509031700/broken_timetable.xml": """<timetable station="Qx"><s id="55-2509031700-1"><dp pt="2509031705"/></s></timetable><oops""",
    "change/250902_250909/2509020700/alpha_change.xml": """<timetable station="Berlin Alpha">
  <s id="-11-2509020650-3">
    <m id="m1" t="d" c="43" ts="2509020801"/><m id="m2" t="h" cat="Info" ts="2509020803"/>
    <ar ct="2509020802"><m id="m3" t="d" ts="2509020804"/></ar><dp ct=""/></s>
  <s id="22-2509020655-1"><dp cs="c"/></s>
</timetable>""",
    "change/250902_250909/2509020715/alpha_change.xml": """<timetable station="Berlin Alpha">
  <s id="-11-2509020650-3"><ar ct="2509020806"/><ar ts="2509020700"/><dp ct="2509020807"/></s>
  <s id="22-2509020655-1"><dp cs="c"/></s>
</timetable>""",
}


@pytest.fixture(scope="module")
def corpus(tmp_path_factory):
    base = tmp_path_factory.mktemp("corpus")
    for rel, text in FILES.items():
        path = base / rel
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text, encoding="utf-8")
    (base / "station_data.json").write_text(CATALOG, encoding="utf-8")
    (base / "overrides.csv").write_text(
        "xml_station_name,matched_station\nGMA,Gammma\nGMA,Gamma\n", encoding="utf-8"
    )
    return str(base)


def test_xml_feeds_and_derived_tables(spark, corpus):
    plan_raw = xml_feed.read_plan_xml(spark, os.path.join(corpus, "plan"))
    change_raw = xml_feed.read_change_xml(spark, os.path.join(corpus, "change"))
    rejected = feeds.rejected_files(plan_raw, "plan").collect()
    assert [r.file_path for r in rejected] == ["plan/250902_250909/2509031700/broken_timetable.xml"]
    plan, change = feeds.accepted(plan_raw), feeds.accepted(change_raw)
    assert plan.count() == 4
    assert changes(change).count() == 4
    msgs = messages(change).collect()
    assert sorted(m.message_id for m in msgs) == ["m1", "m2"]
    assert {(r.snapshot_range, r.snapshot_time) for r in snapshot_stops(plan).collect()} == {
        ("250902_250909", "2509020700"),
        ("250902_250909", "2509031700"),
    }
    joined = movements.join_plan_changes(planned_times(plan), changes(change))
    assert joined.count() == 6
    enriched = movements.enrich_with_messages(snapshot_stops(plan), messages(change))
    assert enriched.count() == 5
    mapping = spark.createDataFrame([("Berlin Alpha", "Alpha")], "xml_station_name string, matched_station string")
    moves = movements.build_movements(plan, change, mapping)
    per_hour = reports.cancellations_per_hour(moves, dt.datetime(2025, 9, 2, 6)).collect()
    assert [(r.snapshot_time, r.total_canceled_trains) for r in per_hour] == [(dt.datetime(2025, 9, 2, 6), 2)]
    avg = reports.station_avg_delay(moves).collect()
    assert [(r.station_name, r.avg_arrival_delay, r.avg_departure_delay) for r in avg] == [("Alpha", 6.0, 8.0)]
    digits = reports.average_daily_delay(enriched, "Berlin Alpha").first().average_daily_delay
    assert abs(digits - 0.733333) < 1e-6
    assert reports.average_daily_delay(enriched, "Berlin Alpha", "minutes").first().average_daily_delay == 4.0
    daily = {(r.day, r.daily_peak_departures) for r in reports.daily_peak_departures(enriched).collect()}
    assert daily == {("250902", 3), ("250903", 1)}
    assert reports.average_peak_departures(enriched).first().avg_departures_peak_time == 2.0
    edges = network.network_edges(plan)
    pairs = {tuple(r) for r in edges.collect()}
    assert len(pairs) == 10 and not any("Q" in p for p in pairs)
    assert network.shortest_route(edges, "W", "Z").first().path == ["W", "X", "Z"]
    assert network.shortest_route(edges, "W", "U").count() == 0
    assert network.shortest_route(edges, "Q", "Q").first().hops == 0
    latest = {r.stop_id: r for r in status.latest_stop_status(change).collect()}
    assert latest["-11-2509020650-3"].arrival_time_actual == "2509020806"


def test_one_snapshot_folder(spark, corpus):
    rows = xml_feed.read_one_snapshot(spark, os.path.join(corpus, "plan"), "250902_250909", "2509031700")
    assert {r.file_path.split("/")[-1] for r in rows.collect()} == {"alpha_timetable.xml", "broken_timetable.xml"}


def test_catalogue_overrides_and_matching(spark, corpus):
    catalog = catalog_files.read_station_catalog(spark, os.path.join(corpus, "station_data.json"))
    assert [r.catalog_pos for r in catalog.orderBy("catalog_pos").collect()] == [0, 1, 2, 3]
    st = stations.flatten_stations(catalog)
    rows = {r.station_name: r for r in st.collect()}
    assert set(rows) == {"Alpha", "Alpha Nord", "Beta Markt"}
    assert rows["Beta Markt"].latitude is None
    assert [r.station_name for r in stations.lookup_station(st, "ALPHA").collect()] == ["Alpha"]
    near = stations.nearest_station(st, 52.03, 13.04).first()
    assert near.station_name == "Alpha" and abs(near.distance - 0.05) < 1e-9
    overrides = catalog_files.read_overrides_csv(spark, os.path.join(corpus, "overrides.csv"))
    assert sorted(tuple(r) for r in overrides.collect()) == [(2, "GMA", "Gammma"), (3, "GMA", "Gamma")]
    names = spark.createDataFrame([(n,) for n in ["Berlin Alpha", "Alpha Nord", "Beta-Markt", "ALPHA", "GMA"]], "xml_station_name string")
    got = {r.xml_station_name: (r.matched_station, r.similarity_score, r.match_type)
           for r in matching.match_with_overrides(names, catalog, overrides).collect()}
    assert got == {
        "Berlin Alpha": ("Alpha", 100.0, "auto"),
        "Alpha Nord": ("Alpha", 100.0, "auto"),
        "Beta-Markt": ("Beta Markt", 90.0, "auto"),
        "ALPHA": ("Alpha", 20.0, "auto"),
        "GMA": ("Gamma", 100.0, "manual"),
    }


def test_documents_round_trip(spark, small, tmp_path):
    from railspark.sources import tables

    plan = feeds.accepted(tables.plan_stops(spark, small))
    out = str(tmp_path / "docs")
    xml_feed.write_feed_documents(plan, out)
    back = xml_feed.read_feed_xml(spark, out, "plan", glob="*.xml")
    assert back.where("bad_record IS NOT NULL").count() == 0
    want = sorted(str(r.s) for r in plan.where("s IS NOT NULL").select("s").collect())
    got = sorted(str(r.s) for r in back.select("s").collect())
    assert got == want


def test_query_over_a_view(spark, small):
    from railspark.sources import sinks, tables

    overrides = tables.name_overrides(spark, small)
    overrides.createOrReplaceTempView("overrides_view")
    got = sinks.read_table_query(spark, "SELECT count(*) AS n FROM overrides_view").first().n
    assert got == overrides.count()


def test_compaction_profiles(spark, corpus, tmp_path):
    from pathlib import Path

    from railspark.operators import compaction

    plan = feeds.accepted(xml_feed.read_plan_xml(spark, os.path.join(corpus, "plan")))
    change = feeds.accepted(xml_feed.read_change_xml(spark, os.path.join(corpus, "change")))
    texts = {}
    for profile in ("minimal", "analytic"):
        out = tmp_path / profile
        for feed, rows in (("plan", plan), ("change", change)):
            compaction.write_xml_corpus(compaction.pruned_documents(rows, profile), f"{out}/feed={feed}")
        texts[profile] = "".join(p.read_text() for p in Path(out).rglob("*.xml"))
        assert (Path(out) / "feed=plan").is_dir() and (Path(out) / "feed=change").is_dir()
    assert "<tl" not in texts["minimal"] and "<m>" not in texts["minimal"] and "ppth" not in texts["minimal"]
    assert "2509020806" in texts["minimal"] and 'clt=""' in texts["minimal"]
    assert "<tl" in texts["analytic"] and "W|X|Z" in texts["analytic"] and "m1" in texts["analytic"]


def test_compacted_tables_can_be_read_back(spark, small, tmp_path):
    from frames import normalised
    from railspark.operators import flatten
    from railspark.plans import ingest, inputs

    out = str(tmp_path / "corpus")
    ingest.compact_feed_corpus(spark, small, out=out)
    for feed, rows, views in (
        ("plan", inputs.accepted_plan(spark, small), [flatten.snapshot_stops]),
        ("change", inputs.accepted_changes(spark, small), [flatten.messages, flatten.changes]),
    ):
        again = xml_feed.read_feed_xml(spark, f"{out}/feed={feed}", feed, glob="*.xml")
        for view in [lambda r: r.select("file_path", "station", "eva", "s.id"), *views]:
            assert normalised(view(again).collect()) == normalised(view(rows).collect())


def test_compacted_tables_are_stored_compressed_and_whole(spark, tmp_path):
    from railspark import schemas
    from railspark.plans import ingest

    # Made-up stops of 12 files in 3 folders; the stops of a file lie far apart.
    path = "|".join(f"Halt {n}" for n in range(40))
    stops = [
        dict(file_path=f"plan/250902_250909/25090207{n % 3:02d}/{n % 4}_timetable.xml", station="A", eva="1",
             s=dict(id=str(n), dp=[dict(pt="2509020700", ppth=path)]))
        for n in range(240)
    ]
    spark.createDataFrame(stops, schemas.PLAN_STOPS).write.parquet(f"{tmp_path}/plan_stops.parquet")
    spark.createDataFrame([], schemas.CHANGE_STOPS).write.parquet(f"{tmp_path}/change_stops.parquet")
    out = tmp_path / "corpus"
    assert ingest.compact_feed_corpus(spark, str(tmp_path), out=str(out)).count() == 240
    text = "".join(r.value for r in spark.read.text(f"{out}/feed=plan", wholetext=True).collect())
    assert (text.count("<timetable "), text.count("<s "), text.count(path)) == (12, 240, 240)
    assert sum(p.stat().st_size for p in out.rglob("part-*")) < len(text) / 5
