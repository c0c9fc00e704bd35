"""Stored daily summaries against all measured arrivals, and station operators inside SQL texts."""

from __future__ import annotations

from collections import defaultdict
from datetime import date

import pytest

from frames import duckdb_rows, normalised
from railspark.operators import summaries
from railspark.plans import movements, service, sql_functions, stations
from railspark.workspace import table_path

PERIODS = [(date(2026, 3, 30), date(2026, 4, 5)), (date(2026, 3, 1), date(2026, 5, 1)), (date(2026, 3, 25), date(2026, 3, 25))]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_any_period_is_answered_within_the_bounds(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    arrivals = duckdb_rows(root, service.MEASURED_ARRIVALS_SQL)[1]
    service.delay_summary_for_period(spark, root)
    stored = spark.read.parquet(table_path(spark, "daily_delay_summaries"))
    for first, last in PERIODS:
        delays, trips = defaultdict(list), defaultdict(set)
        for eva, day, delay, trip in arrivals:
            if first <= day <= last:
                delays[eva].append(delay)
                trips[eva] |= {trip} - {None}
        found = {r.eva: r for r in summaries.delay_summary_for_period(stored, first, last).collect()}
        assert found.keys() == delays.keys() and delays
        for eva, own in delays.items():
            row, n = found[eva], len(own)
            assert row.measured_stops == n
            assert abs(row.trips_approx - len(trips[eva])) <= 0.05 * len(trips[eva])
            for q, x in ((0.5, row.p50), (0.9, row.p90)):
                assert min(own) <= x <= max(own)
                assert sum(d <= x for d in own) >= (q - 0.01) * n and sum(d >= x for d in own) >= (1 - q - 0.01) * n


def test_summaries_stay_small(spark):
    stops = spark.range(300_000).selectExpr(
        "id || '-2603250700-1' stop_id", "'1' eva", "timestamp_ntz '2026-03-25 07:00' planned_arrival",
        "cast(id % 5000 as double) arrival_delay", "false arrival_canceled",
    )
    row = summaries.daily_delay_summaries(stops).selectExpr("length(delays) + length(trips) size").first()
    assert row.size < 60_000


def test_functions_in_sql_give_the_operators_rows(spark, small):
    sql_functions.register(spark, small)
    pairs = [
        ("SELECT * FROM lookup_station('%VELMAR%')", stations.lookup_station(spark, small, "%velmar%")),
        ("SELECT * FROM nearest_station(lon => 13.3D, lat => 52.45D, k => 7)", stations.nearest_station(spark, small, k=7)),
        ("SELECT * FROM station_avg_delay()", movements.station_avg_delay(spark, small)),
        ("SELECT * FROM station_avg_delay('Velmar Hauptbahnhof')", movements.station_avg_delay(spark, small, "Velmar Hauptbahnhof")),
    ]
    for text, operator in pairs:
        answer = spark.sql(text)
        assert answer.columns == operator.columns
        assert normalised(answer.collect()) == normalised(operator.collect()) != []


def test_delays_nearby_join_both_operators(spark, odd):
    near = stations.nearest_station(spark, odd, 52.531976, 13.209125, 10).collect()
    delays = {r[0]: tuple(r[1:]) for r in movements.station_avg_delay(spark, odd).collect()}
    want = [(r.station_name, r.station_number, r.distance, *delays.get(r.station_name, (None, None))) for r in near]
    assert normalised(sql_functions.sql_delays_nearby(spark, odd).collect()) == normalised(want) and len(want) == 10
