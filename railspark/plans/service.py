"""Jobs about journeys, forecasts, disruptions and platforms."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from railspark.operators import gtfs, journeys, service, status, summaries
from railspark.plans import inputs
from railspark.sources import tables
from railspark.sources.sinks import write_table_replace
from railspark.workspace import run_path, table_path


def _stops(spark: SparkSession, root: str) -> DataFrame:
    return journeys.with_eva(inputs.stop_outcomes(spark, root), inputs.accepted_plan(spark, root))


def _planned_stops(spark: SparkSession, root: str) -> DataFrame:
    """Planned times alone: the change feed is not read."""
    plan = inputs.accepted_plan(spark, root)
    return journeys.with_eva(status.latest_plan(plan), plan)


def earliest_arrivals(
    spark: SparkSession, root: str, source: str = "9100000", start: datetime = datetime(2026, 3, 25, 7), change_minutes: int = 0
) -> DataFrame:
    """Earliest planned arrival at every station reachable from ``source`` from ``start`` on."""
    return journeys.earliest_arrivals(_planned_stops(spark, root), source, start, change_minutes)


def slow_sections(spark: SparkSession, root: str) -> DataFrame:
    """Time lost between neighbouring stops, per pair of stations and direction."""
    return journeys.slow_sections(_stops(spark, root))


def forecast_reliability(spark: SparkSession, root: str, leads: tuple[int, ...] = service.LEADS) -> DataFrame:
    """Mean error of arrival forecasts per station and lead time."""
    return service.forecast_reliability(_stops(spark, root), inputs.accepted_changes(spark, root), leads)


def disruption_impact(spark: SparkSession, root: str) -> DataFrame:
    """Traffic at each disruption's stations while it was valid."""
    return service.disruption_impact(_stops(spark, root), inputs.accepted_changes(spark, root))


def platform_occupancy(spark: SparkSession, root: str) -> DataFrame:
    """Most trains at once per station, platform and day."""
    return service.platform_occupancy(_planned_stops(spark, root))


def delay_summary_for_period(
    spark: SparkSession, root: str, first_day: date = date(2026, 3, 30), last_day: date = date(2026, 4, 5)
) -> DataFrame:
    """Replace the stored daily summaries and answer a period from them alone.

    Later periods need no new summaries: read the table ``daily_delay_summaries``
    and use :func:`railspark.operators.summaries.delay_summary_for_period`.
    """
    daily = summaries.daily_delay_summaries(_stops(spark, root)).repartitionByRange("day", "eva")
    stored = write_table_replace(daily, table_path(spark, "daily_delay_summaries"))
    return summaries.delay_summary_for_period(stored, first_day, last_day)


def publish_gtfs_feed(
    spark: SparkSession, root: str, out: str | None = None, agency: gtfs.Agency = gtfs.Agency()
) -> DataFrame:
    """Write the planned timetable as a GTFS feed to ``out``, a new folder; return its stop times.

    The default is a fresh folder of the warehouse.  ``<table>.txt`` is a
    folder of parts; joined in the order of their names they are the file.
    """
    folder = out or run_path(spark, "gtfs")
    timetable = gtfs.timetable(_stops(spark, root))
    timetable.write.parquet(f"{folder}/timetable.parquet")
    stored = spark.read.schema(timetable.schema).parquet(f"{folder}/timetable.parquet")
    for name, table in gtfs.feed_tables(stored, tables.station_catalog(spark, root), agency).items():
        gtfs.write_text(table, f"{folder}/{name}.txt")
    return gtfs.stop_times(stored)


# DuckDB statements of the results (over the landed tables as views) --------------------------------------------

_CT = inputs.sql_compact_time

_WITH = "WITH" + inputs.SQL_OUTCOMES + """,
stops AS (
  SELECT o.*, e.eva, regexp_extract(o.stop_id, '^(.*)-[^-]*$', 1) AS trip,
         coalesce(planned_arrival, planned_departure) AS t
  FROM outcomes o JOIN (SELECT s.id AS stop_id, max(eva) AS eva FROM plan_ok GROUP BY 1) e USING (stop_id)),
rides AS (
  SELECT trip, row_number() OVER w AS seq, eva AS from_eva, lead(eva) OVER w AS to_eva,
         planned_departure AS leaves, lead(planned_arrival) OVER w AS arrives,
         actual_departure AS left_at, lead(actual_arrival) OVER w AS arrived_at,
         departure_canceled OR lead(arrival_canceled) OVER w AS off
  FROM stops WHERE len(string_split(stop_id, '-')) >= 3 AND t IS NOT NULL
  WINDOW w AS (PARTITION BY trip ORDER BY t, stop_id))"""

#: Connections that the search for earliest arrivals may use.
PLANNED_RIDES_SQL = _WITH + """
SELECT DISTINCT from_eva, leaves, to_eva, arrives FROM rides
WHERE from_eva IS NOT NULL AND to_eva IS NOT NULL AND leaves <= arrives"""

#: Every measured arrival, for checking summaries against it.
MEASURED_ARRIVALS_SQL = _WITH + """
SELECT eva, planned_arrival::DATE AS day, arrival_delay, nullif(trip, '') AS trip FROM stops
WHERE arrival_delay IS NOT NULL AND NOT arrival_canceled AND eva IS NOT NULL"""

SLOW_SECTIONS_SQL = _WITH + """,
runs AS (
  SELECT from_eva, to_eva, date_diff('minute', leaves, arrives) AS p, date_diff('minute', left_at, arrived_at) AS a
  FROM rides WHERE NOT off)
SELECT from_eva, to_eva, count(*) AS runs, avg(p) AS avg_planned_minutes, avg(a) AS avg_actual_minutes,
       avg(a - p) AS avg_lost_minutes
FROM runs WHERE from_eva IS NOT NULL AND to_eva IS NOT NULL AND p IS NOT NULL AND a IS NOT NULL
GROUP BY ALL"""

FORECAST_RELIABILITY_SQL = _WITH + f""",
wanted AS (
  SELECT stop_id, eva, planned_arrival, actual_arrival, unnest([0, 15, 30, 60])::INT AS lead_minutes FROM stops
  WHERE planned_arrival IS NOT NULL AND actual_arrival IS NOT NULL AND NOT arrival_canceled AND eva IS NOT NULL),
known AS (
  SELECT w.*, {_CT("r.arrival_time_actual")} AS forecast
  FROM wanted w LEFT JOIN status_rows r
    ON w.stop_id = r.stop_id AND {_CT("r.snapshot_time")} <= planned_arrival - to_minutes(lead_minutes)
  QUALIFY row_number() OVER (PARTITION BY w.stop_id, lead_minutes ORDER BY r.snapshot_time DESC NULLS LAST,
    r.file_path DESC NULLS LAST, r.station DESC NULLS LAST, r.arrival_time_actual DESC NULLS LAST,
    r.departure_time_actual DESC NULLS LAST, r.arrival_canceled DESC NULLS LAST,
    r.departure_canceled DESC NULLS LAST, r.changed_platform DESC NULLS LAST) = 1)
SELECT eva, lead_minutes, count(*) AS stops,
       avg(abs(date_diff('minute', coalesce(forecast, planned_arrival), actual_arrival))) AS mean_error
FROM known GROUP BY ALL"""

DISRUPTION_IMPACT_SQL = _WITH + f""",
h AS (
  SELECT m.id AS message_id, eva, station, m.cat AS cat, m."from" AS f, m."to" AS u, snap, file_path
  FROM (SELECT eva, station, file_path, split_part(file_path, '/', 3) AS snap, unnest(s.m) AS m FROM change_ok)
  WHERE m.t = 'h' AND m.id IS NOT NULL),
latest AS (
  SELECT message_id, {_CT("f")} AS f, {_CT("u")} AS u FROM h
  QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY snap DESC, file_path DESC, f DESC NULLS LAST,
    u DESC NULLS LAST, cat DESC NULLS LAST, station DESC NULLS LAST) = 1)
SELECT c.message_id, c.eva, count(stop_id) AS stops,
       count(stop_id) FILTER (WHERE arrival_canceled OR departure_canceled) AS canceled,
       avg(arrival_delay) AS avg_arrival_delay
FROM (SELECT DISTINCT message_id, eva FROM h WHERE eva IS NOT NULL) c JOIN latest USING (message_id)
LEFT JOIN stops s ON s.eva = c.eva AND (f IS NULL OR t >= f) AND (u IS NULL OR t <= u) AND t IS NOT NULL
GROUP BY ALL"""

PLATFORM_OCCUPANCY_SQL = _WITH + """,
minutes AS (
  SELECT eva, planned_platform AS platform, unnest(generate_series(coalesce(planned_arrival, planned_departure),
           coalesce(planned_departure, planned_arrival), INTERVAL 1 MINUTE)) AS minute
  FROM stops WHERE eva IS NOT NULL AND planned_platform IS NOT NULL),
trains AS (SELECT eva, platform, minute, count(*) AS n FROM minutes GROUP BY ALL)
SELECT eva, platform, minute::DATE AS date, n AS max_trains, minute AS busiest_from FROM trains
QUALIFY row_number() OVER (PARTITION BY eva, platform, minute::DATE ORDER BY n DESC, minute) = 1"""

PUBLISH_GTFS_FEED_SQL = _WITH + f""",
placed AS (
  SELECT trip AS trip_id, {_CT("string_split(trip, '-')[-1]")}::DATE AS service_date,
         row_number() OVER (PARTITION BY trip ORDER BY t, stop_id)::INT AS stop_sequence, eva AS stop_id,
         t AS arrives, coalesce(planned_departure, planned_arrival) AS leaves
  FROM stops WHERE len(string_split(stop_id, '-')) >= 3 AND t IS NOT NULL),
timed AS (
  SELECT *, date_diff('minute', service_date::TIMESTAMP, arrives) AS a,
         date_diff('minute', service_date::TIMESTAMP, leaves) AS d FROM placed)
SELECT trip_id, service_date, stop_sequence, stop_id, printf('%02d:%02d:00', a // 60, a % 60) AS arrival_time,
       printf('%02d:%02d:00', d // 60, d % 60) AS departure_time
FROM timed WHERE stop_id IS NOT NULL AND a >= 0 AND d >= 0"""
