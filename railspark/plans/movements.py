"""Plan-versus-actual movements and the queries over them."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from railspark.operators import movements, reports
from railspark.plans import inputs
from railspark.sources import sinks
from railspark.workspace import table_path


def build_movements(spark: SparkSession, root: str) -> DataFrame:
    """Replace the movements table: planned stops × change records, delays, matched names."""
    return sinks.write_table_replace(inputs.movements_table(spark, root), table_path(spark, "movements"))


def canceled_movements(spark: SparkSession, root: str, hour: datetime | None = None) -> DataFrame:
    """Cancelled movements of one stop-id hour (every hour when ``hour`` is None)."""
    return reports.canceled_movements(inputs.movements_table(spark, root), hour)


def cancellations_per_hour(spark: SparkSession, root: str, hour: datetime | None = None) -> DataFrame:
    """Count of cancelled movement rows per stop-id hour; station names are not needed and not matched."""
    rows = movements.unnamed_movements(inputs.accepted_plan(spark, root), inputs.accepted_changes(spark, root))
    return reports.cancellations_per_hour(rows, hour)


def station_avg_delay(spark: SparkSession, root: str, station_name: str | None = None) -> DataFrame:
    """Mean arrival and departure delay per matched station."""
    return reports.station_avg_delay(inputs.movements_table(spark, root), station_name)


# DuckDB statements of the results given the accepted name mapping as a view
# ``station_name_mapping`` (xml_station_name, matched_station); the mapping
# itself is checked separately against brute-force scoring.

_CT = inputs.sql_compact_time

SQL_MOVEMENTS = f"""
planned AS (
  SELECT station AS station_name, s.id AS stop_id,
         CASE WHEN len(string_split(s.id, '-')) >= 3
              THEN date_trunc('hour', {_CT("left(string_split(s.id, '-')[-2], 10)")}) END AS snapshot_time,
         nullif(s.ar[1].pt, '') AS arrival_time_planned, nullif(s.dp[1].pt, '') AS departure_time_planned
  FROM plan_ok),
chg AS (
  SELECT s.id AS stop_id, nullif(s.ar[1].ct, '') AS arrival_time_actual,
         nullif(s.dp[1].ct, '') AS departure_time_actual,
         coalesce(s.ar[1].cs = 'c', false) AS arrival_canceled,
         coalesce(s.dp[1].cs = 'c', false) AS departure_canceled
  FROM change_ok),
movements AS (
  SELECT m.matched_station AS station_name, p.stop_id, p.snapshot_time, p.arrival_time_planned,
         p.departure_time_planned, c.arrival_time_actual, c.departure_time_actual,
         c.arrival_canceled, c.departure_canceled,
         date_diff('minute', {_CT("p.arrival_time_planned")}, {_CT("c.arrival_time_actual")})::DOUBLE
           AS arrival_delay,
         date_diff('minute', {_CT("p.departure_time_planned")}, {_CT("c.departure_time_actual")})::DOUBLE
           AS departure_delay
  FROM planned p LEFT JOIN chg c ON p.stop_id = c.stop_id
  LEFT JOIN station_name_mapping m ON p.station_name = m.xml_station_name)"""

_WITH_MOVEMENTS = "WITH" + inputs.SQL_ACCEPTED + "," + SQL_MOVEMENTS

BUILD_MOVEMENTS_GIVEN_MAPPING_SQL = _WITH_MOVEMENTS + """
SELECT * FROM movements"""

CANCELED_MOVEMENTS_GIVEN_MAPPING_SQL = _WITH_MOVEMENTS + """
SELECT * FROM movements
WHERE (arrival_canceled OR departure_canceled) AND snapshot_time IS NOT NULL"""

CANCELLATIONS_PER_HOUR_GIVEN_MAPPING_SQL = _WITH_MOVEMENTS + """
SELECT snapshot_time, count(*) AS total_canceled_trains FROM movements
WHERE (arrival_canceled OR departure_canceled) AND snapshot_time IS NOT NULL
GROUP BY snapshot_time"""

STATION_AVG_DELAY_GIVEN_MAPPING_SQL = _WITH_MOVEMENTS + """
SELECT station_name, avg(arrival_delay) AS avg_arrival_delay, avg(departure_delay) AS avg_departure_delay
FROM movements WHERE station_name IS NOT NULL GROUP BY station_name"""
