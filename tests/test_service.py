"""Journeys and service quality, against plain searches and DuckDB over the tables."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from frames import diff, duckdb_rows
from railspark.operators import journeys, service
from railspark.plans import service as jobs

START = datetime(2026, 3, 25, 7)


@pytest.mark.parametrize("name", ["slow_sections", "forecast_reliability", "disruption_impact", "platform_occupancy"])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_results_equal_duckdb(spark, data_root, name, folder):
    root = f"{data_root}/{folder}"
    df = getattr(jobs, name)(spark, root)
    columns, rows = duckdb_rows(root, getattr(jobs, f"{name.upper()}_SQL"))
    assert df.columns == columns and rows
    assert diff(df.collect(), rows) == ""


def relaxed(connections, source, start) -> dict:
    """Arrivals after trying every connection until nothing improves."""
    best, changed = {source: start}, True
    while changed:
        changed = False
        for a, leaves, b, arrives in connections:
            if a in best and best[a] <= leaves and (b not in best or arrives < best[b]):
                best[b], changed = arrives, True
    return best


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_earliest_arrivals_equal_trying_every_connection(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    connections = duckdb_rows(root, jobs.PLANNED_RIDES_SQL)[1]
    want = relaxed(sorted(connections, key=lambda c: c[1]), "9100000", START)
    assert dict(jobs.earliest_arrivals(spark, root).collect()) == want and len(want) > 5


def with_changes(trips: list[list[tuple]], source, start, change) -> dict:
    """Breadth-first over (station, train) states of a small timetable."""
    best, states, seen = {source: start}, [(source, None, 0, start)], set()
    while states:
        eva, trip, at, now = states.pop()
        for t, stops in enumerate(trips):
            for i in range(len(stops) - 1):
                leaves, (to, arrives, _) = stops[i][2], stops[i + 1]
                stays = (t, i) == (trip, at) and now <= leaves
                ready = now if trip is None else now + timedelta(minutes=change)
                state = (to, t, i + 1, arrives)
                if stops[i][0] == eva and (stays or ready <= leaves) and leaves <= arrives and state not in seen:
                    seen.add(state)
                    states.append(state)
                    best[to] = min(best.get(to, arrives), arrives)
    return best


@pytest.mark.parametrize("change", [0, 5])
def test_changing_takes_time_but_staying_seated_does_not(spark, change):
    rng = random.Random(change)
    trips = []
    for _ in range(40):
        now, stops = START + timedelta(minutes=rng.randint(-30, 200)), []
        for eva in rng.sample("ABCDEFGHIJ", rng.randint(2, 5)):
            arrives = now + timedelta(minutes=rng.randint(1, 30))
            now = arrives + timedelta(minutes=rng.randint(0, 3))
            stops.append((eva, arrives, now))
        trips.append(stops)
    rows = [(f"{t}-2603250700-{i}", *stop) for t, stops in enumerate(trips) for i, stop in enumerate(stops)]
    frame = spark.createDataFrame(rows, "stop_id string, eva string, planned_arrival timestamp_ntz, planned_departure timestamp_ntz")
    found = journeys.earliest_arrivals(frame, "A", START, change).collect()
    assert dict(found) == with_changes(trips, "A", START, change)
    assert dict(journeys.earliest_arrivals(frame, "nowhere", START).collect()) == {"nowhere": START}


def test_windows_are_cut_into_few_blocks_that_cover_them_once(spark):
    rng = random.Random(3)
    windows = [(i, a, a + rng.choice([-5, 0, 1, 7, 8, 9, 63, 500, 70_000])) for i, a in enumerate(rng.choices(range(5000), k=60))]
    frame = spark.createDataFrame([*windows, (99, 0, 8**8 - 1)], "id int, begins bigint, ends bigint")
    covered: dict[int, list[int]] = {}
    for row in service.blocks_of_windows(frame).where("id < 99").collect():
        size = service.BLOCK_BASE**row.level
        covered.setdefault(row.id, []).extend(range(row.block * size, (row.block + 1) * size))
    for i, begins, ends in windows:
        assert sorted(covered.get(i, [])) == list(range(begins, ends + 1))
    assert service.blocks_of_windows(frame).where("id = 99").count() == 1
