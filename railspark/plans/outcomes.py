"""Stop status, stop outcomes and the analyses and models built on them."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from railspark.operators import analytics, models, status
from railspark.plans import inputs
from railspark.workspace import cut_lineage, run_path


def latest_stop_status(spark: SparkSession, root: str) -> DataFrame:
    """Each stop's change record from the latest snapshot mentioning it."""
    return status.latest_stop_status(inputs.accepted_changes(spark, root))


def stop_status_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each stop's forecast, with the snapshots between which it held."""
    return status.status_history(inputs.accepted_changes(spark, root))


def transfer_reliability(spark: SparkSession, root: str, min_minutes: int = 5, max_minutes: int = 30) -> DataFrame:
    """Planned and missed transfers per station and pair of lines."""
    return analytics.transfer_reliability(inputs.stop_outcomes(spark, root), min_minutes, max_minutes)


def stop_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """One deduplicated row per planned stop with actual times, cancellations and delays."""
    return inputs.stop_outcomes(spark, root)


def category_delay_summary(spark: SparkSession, root: str) -> DataFrame:
    return analytics.category_delay_summary(inputs.stop_outcomes(spark, root))


def delay_by_hour_of_day(spark: SparkSession, root: str) -> DataFrame:
    return analytics.delay_by_hour_of_day(inputs.stop_outcomes(spark, root))


def daily_station_traffic(spark: SparkSession, root: str) -> DataFrame:
    return analytics.daily_station_traffic(inputs.latest_plan(spark, root))


def first_last_service(spark: SparkSession, root: str) -> DataFrame:
    return analytics.first_last_service(inputs.latest_plan(spark, root))


def punctuality_per_station_day(spark: SparkSession, root: str, threshold: float = 6.0) -> DataFrame:
    return analytics.punctuality_per_station_day(inputs.stop_outcomes(spark, root), threshold)


def platform_changes(spark: SparkSession, root: str) -> DataFrame:
    return analytics.platform_changes(inputs.stop_outcomes(spark, root))


def station_delay_ranking(spark: SparkSession, root: str, k: int = 10, min_stops: int = 20) -> DataFrame:
    return analytics.station_delay_ranking(inputs.stop_outcomes(spark, root), k, min_stops)


def busiest_hours_rollup(spark: SparkSession, root: str) -> DataFrame:
    return analytics.busiest_hours_rollup(inputs.latest_plan(spark, root))


def cancellation_pivot_by_category(spark: SparkSession, root: str) -> DataFrame:
    return analytics.cancellation_pivot_by_category(inputs.stop_outcomes(spark, root))


def train_runs(spark: SparkSession, root: str) -> DataFrame:
    return analytics.train_runs(inputs.latest_plan(spark, root))


def trip_delay_progression(spark: SparkSession, root: str) -> DataFrame:
    return analytics.trip_delay_progression(inputs.stop_outcomes(spark, root))


def departure_headways(spark: SparkSession, root: str) -> DataFrame:
    return analytics.departure_headways(inputs.latest_plan(spark, root))


def approx_delay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_delay_quantiles(inputs.stop_outcomes(spark, root))


def approx_distinct_trains_per_day(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_distinct_trains_per_day(inputs.latest_plan(spark, root))


def sample_stop_outcomes(
    spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 42
) -> DataFrame:
    return analytics.sample_stop_outcomes(inputs.stop_outcomes(spark, root), fraction, seed)


def delay_forecast_model(
    spark: SparkSession, root: str, cutoff: datetime = models.DEFAULT_CUTOFF, model_path: str | None = None
) -> DataFrame:
    """Fit the delay model on stops before ``cutoff``, store it, forecast the rest."""
    path = model_path or run_path(spark, "delay_forecast_model")
    outcomes = cut_lineage(inputs.stop_outcomes(spark, root))
    return models.forecast_delays(outcomes, path, cutoff)


def cancellation_risk_model(
    spark: SparkSession, root: str, cutoff: datetime = models.DEFAULT_CUTOFF, model_path: str | None = None
) -> DataFrame:
    """Fit the cancellation model on stops before ``cutoff``, store it, score the rest."""
    path = model_path or run_path(spark, "cancellation_risk_model")
    outcomes = cut_lineage(inputs.stop_outcomes(spark, root))
    return models.cancellation_risk(outcomes, path, cutoff)


# DuckDB statements of the results (over the landed tables as views) for the exactly specified queries ------------

_WITH = "WITH" + inputs.SQL_OUTCOMES

LATEST_STOP_STATUS_SQL = _WITH + """
SELECT stop_id, station, snapshot_time, arrival_time_actual, departure_time_actual,
       arrival_canceled, departure_canceled, changed_platform
FROM status_latest"""

STOP_OUTCOMES_SQL = _WITH + """
SELECT * FROM outcomes"""

CATEGORY_DELAY_SUMMARY_SQL = _WITH + """
SELECT train_type, count(*) AS stops,
       count(*) FILTER (WHERE arrival_canceled OR departure_canceled) AS canceled_stops,
       avg(CASE WHEN NOT arrival_canceled THEN arrival_delay END) AS avg_arrival_delay,
       avg(CASE WHEN NOT departure_canceled THEN departure_delay END) AS avg_departure_delay
FROM outcomes GROUP BY train_type"""

DELAY_BY_HOUR_OF_DAY_SQL = _WITH + """
SELECT hour(planned_arrival)::INT AS hour, count(*) AS measured_stops,
       avg(arrival_delay) AS avg_arrival_delay
FROM outcomes WHERE arrival_delay IS NOT NULL AND NOT arrival_canceled
GROUP BY 1"""

DAILY_STATION_TRAFFIC_SQL = _WITH + """
SELECT station, date, sum(a)::BIGINT AS arrivals, sum(d)::BIGINT AS departures FROM (
  SELECT station, planned_arrival::DATE AS date, 1 AS a, 0 AS d FROM outcomes
  WHERE station IS NOT NULL AND planned_arrival IS NOT NULL
  UNION ALL
  SELECT station, planned_departure::DATE, 0, 1 FROM outcomes
  WHERE station IS NOT NULL AND planned_departure IS NOT NULL)
GROUP BY station, date"""

FIRST_LAST_SERVICE_SQL = _WITH + """
SELECT station, planned_departure::DATE AS date, min(planned_departure) AS first_departure,
       max(planned_departure) AS last_departure, count(*) AS departures
FROM outcomes WHERE station IS NOT NULL AND planned_departure IS NOT NULL
GROUP BY station, date"""

PUNCTUALITY_PER_STATION_DAY_SQL = _WITH + """
SELECT *, CASE WHEN measured > 0 THEN punctual / measured END AS punctual_share FROM (
  SELECT station, planned_arrival::DATE AS date, count(*) AS planned,
         count(*) FILTER (WHERE arrival_canceled) AS canceled,
         count(*) FILTER (WHERE arrival_delay IS NOT NULL AND NOT arrival_canceled) AS measured,
         count(*) FILTER (WHERE arrival_delay IS NOT NULL AND NOT arrival_canceled
                          AND arrival_delay < 6) AS punctual
  FROM outcomes WHERE station IS NOT NULL AND planned_arrival IS NOT NULL
  GROUP BY station, date)"""

PLATFORM_CHANGES_SQL = _WITH + """
SELECT stop_id, station, planned_platform, changed_platform FROM outcomes
WHERE planned_platform IS NOT NULL AND changed_platform IS NOT NULL
  AND planned_platform <> changed_platform"""

STATION_DELAY_RANKING_SQL = _WITH + """
SELECT row_number() OVER (ORDER BY avg_arrival_delay DESC, station ASC)::INT AS rank,
       station, avg_arrival_delay, measured_stops
FROM (SELECT station, avg(arrival_delay) AS avg_arrival_delay, count(*) AS measured_stops
      FROM outcomes
      WHERE station IS NOT NULL AND arrival_delay IS NOT NULL AND NOT arrival_canceled
      GROUP BY station HAVING count(*) >= 20)
QUALIFY rank <= 10"""

BUSIEST_HOURS_ROLLUP_SQL = _WITH + """,
d AS (SELECT station, hour(planned_departure)::INT AS hour FROM outcomes
      WHERE station IS NOT NULL AND planned_departure IS NOT NULL)
SELECT 'station_hour' AS level, station, hour, count(*) AS departures FROM d GROUP BY station, hour
UNION ALL SELECT 'station', station, NULL, count(*) FROM d GROUP BY station
UNION ALL SELECT 'total', NULL, NULL, count(*) FROM d"""

CANCELLATION_PIVOT_BY_CATEGORY_SQL = _WITH + """,
c AS (SELECT train_type, (arrival_canceled OR departure_canceled) AS x,
             isodow(coalesce(planned_departure, planned_arrival)) AS wd FROM outcomes)
SELECT train_type,
  count(*) FILTER (WHERE x AND wd = 1) AS mon, count(*) FILTER (WHERE x AND wd = 2) AS tue,
  count(*) FILTER (WHERE x AND wd = 3) AS wed, count(*) FILTER (WHERE x AND wd = 4) AS thu,
  count(*) FILTER (WHERE x AND wd = 5) AS fri, count(*) FILTER (WHERE x AND wd = 6) AS sat,
  count(*) FILTER (WHERE x AND wd = 7) AS sun
FROM c GROUP BY train_type"""

_TRIPS = """,
r AS (SELECT regexp_extract(stop_id, '^(.*)-[^-]*$', 1) AS trip, stop_id, station, arrival_delay,
             coalesce(planned_departure, planned_arrival) AS t_dep,
             coalesce(planned_arrival, planned_departure) AS t_arr
      FROM outcomes WHERE len(string_split(stop_id, '-')) >= 3)"""

TRAIN_RUNS_SQL = _WITH + _TRIPS + """,
x AS (SELECT trip, stop_id, station, t_dep AS t FROM r WHERE t_dep IS NOT NULL),
o AS (SELECT trip, station AS origin FROM x
      QUALIFY row_number() OVER (PARTITION BY trip ORDER BY t, stop_id) = 1),
d AS (SELECT trip, station AS destination FROM x
      QUALIFY row_number() OVER (PARTITION BY trip ORDER BY t DESC, stop_id ASC) = 1)
SELECT trip, count(*) AS stops, any_value(origin) AS origin, any_value(destination) AS destination,
       min(t) AS first_time, max(t) AS last_time
FROM x JOIN o USING (trip) JOIN d USING (trip) GROUP BY trip"""

TRIP_DELAY_PROGRESSION_SQL = _WITH + _TRIPS + """
SELECT stop_id, trip,
       row_number() OVER (PARTITION BY trip ORDER BY t_arr, stop_id)::INT AS seq, station,
       arrival_delay,
       arrival_delay - lag(arrival_delay) OVER (PARTITION BY trip ORDER BY t_arr, stop_id)
         AS delay_change
FROM r WHERE t_arr IS NOT NULL"""

DEPARTURE_HEADWAYS_SQL = _WITH + """
SELECT stop_id, station, line, planned_departure,
       date_diff('minute', lag(planned_departure) OVER (
         PARTITION BY station, line ORDER BY planned_departure, stop_id), planned_departure)::DOUBLE
         AS headway_minutes
FROM outcomes
WHERE station IS NOT NULL AND line IS NOT NULL AND planned_departure IS NOT NULL"""

STOP_STATUS_HISTORY_SQL = _WITH + """,
per_snapshot AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY stop_id, snapshot_time ORDER BY file_path DESC,
        station DESC NULLS LAST, arrival_time_actual DESC NULLS LAST, departure_time_actual DESC NULLS LAST,
        arrival_canceled DESC, departure_canceled DESC, changed_platform DESC NULLS LAST) AS place
    FROM status_rows) WHERE place = 1),
states AS (
  SELECT stop_id, snapshot_time, row(arrival_time_actual, departure_time_actual, arrival_canceled,
         departure_canceled, changed_platform)::VARCHAR AS state, arrival_time_actual, departure_time_actual,
         arrival_canceled, departure_canceled, changed_platform
  FROM per_snapshot),
begun AS (
  SELECT * FROM states
  QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY stop_id ORDER BY snapshot_time))
SELECT stop_id, row_number() OVER w AS version, snapshot_time AS valid_from,
       lead(snapshot_time) OVER w AS valid_to, arrival_time_actual, departure_time_actual,
       arrival_canceled, departure_canceled, changed_platform
FROM begun WINDOW w AS (PARTITION BY stop_id ORDER BY snapshot_time)"""

TRANSFER_RELIABILITY_SQL = _WITH + """
SELECT station, from_line, to_line, count(*) AS transfers, count(*) FILTER (missed) AS missed
FROM (
  SELECT a.station, a.line AS from_line, d.line AS to_line,
         a.arrival_canceled OR d.departure_canceled
           OR coalesce(d.actual_departure, d.planned_departure) < coalesce(a.actual_arrival, a.planned_arrival) AS missed
  FROM outcomes a JOIN outcomes d
    ON a.station = d.station AND a.line <> d.line
   AND d.planned_departure BETWEEN a.planned_arrival + INTERVAL 5 MINUTE AND a.planned_arrival + INTERVAL 30 MINUTE
  QUALIFY row_number() OVER (PARTITION BY a.stop_id, d.line ORDER BY d.planned_departure, d.stop_id) = 1)
GROUP BY station, from_line, to_line"""
