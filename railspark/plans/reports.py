"""Station delay and peak-traffic reports over enriched stops.

The enrichment is composed lazily into each report, so Catalyst prunes the
columns and pushes the station filter below the join into both scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railspark.operators import report_updates, reports
from railspark.plans import ingest, inputs
from railspark.sources import feeds, sinks, tables
from railspark.workspace import run_path, table_path


def daily_delay(
    spark: SparkSession, root: str, station: str | None = None, mode: str = "digits"
) -> DataFrame:
    """Mean message-based arrival delay per station and arrival day."""
    return reports.daily_delay(inputs.enriched_stops(spark, root), station, mode)


def report_average_daily_delay(
    spark: SparkSession, root: str, station: str | None = None, mode: str = "digits"
) -> DataFrame:
    """Write the average daily delay report and read it back."""
    report = reports.average_daily_delay(inputs.enriched_stops(spark, root), station, mode)
    return sinks.write_report_parquet(report, table_path(spark, "report_average_daily_delay"))


def daily_peak_departures(spark: SparkSession, root: str) -> DataFrame:
    """Peak-hour enriched rows per station and departure day."""
    return reports.daily_peak_departures(inputs.enriched_stops(spark, root))


def report_peak_departures(spark: SparkSession, root: str) -> DataFrame:
    """Write the mean daily peak departures report and read it back."""
    report = reports.average_peak_departures(inputs.enriched_stops(spark, root))
    return sinks.write_report_parquet(report, table_path(spark, "report_peak_departures"))


def refresh_station_reports(spark: SparkSession, root: str, workdir: str | None = None) -> DataFrame:
    """Take the feed files under ``root`` into the stored state of both reports, and write them anew.

    With ``workdir`` the files join those taken in there earlier.  Without it a
    fresh state takes the files of the first snapshot range, then all others.
    Files are withdrawn with :class:`railspark.operators.report_updates.StationReports`.
    """
    state = report_updates.StationReports(spark, workdir or run_path(spark, "refresh_station_reports"))
    plan, change = tables.plan_stops(spark, root), tables.change_stops(spark, root)
    if workdir:
        state.refresh(plan, change)
    else:
        earliest = plan.select(feeds.snapshot_range().alias("r")).agg(F.min("r")).first()[0]
        in_first = feeds.snapshot_range().eqNullSafe(F.lit(earliest))
        state.refresh(plan.where(in_first), change.where(in_first))
        state.refresh(plan.where(~in_first), change.where(~in_first))
    delay = sinks.write_report_parquet(state.average_daily_delay(), table_path(spark, "report_average_daily_delay"))
    peak = sinks.write_report_parquet(state.average_peak_departures(), table_path(spark, "report_peak_departures"))
    return reports.side_by_side(delay, peak)


# DuckDB statements of the results (over the landed tables as views), default parameters -------------------------

_WITH_ENRICHED = "WITH" + inputs.SQL_ACCEPTED + "," + ingest.SQL_SNAPSHOT_STOPS

_DAILY_DELAY = _WITH_ENRICHED + """,
k AS (SELECT station, left(arrival_time, 6) AS day,
             (TRY_CAST(message_timestamp AS BIGINT) - TRY_CAST(arrival_time AS BIGINT)) / 60.0 AS d
      FROM enriched
      WHERE station IS NOT NULL AND arrival_time IS NOT NULL AND message_timestamp IS NOT NULL),
dd AS (SELECT station, day, avg(d) AS avg_daily_delay FROM k GROUP BY station, day)"""

DAILY_DELAY_SQL = _DAILY_DELAY + """
SELECT * FROM dd"""

REPORT_AVERAGE_DAILY_DELAY_SQL = _DAILY_DELAY + """
SELECT station, avg(avg_daily_delay) AS average_daily_delay FROM dd GROUP BY station"""

_PEAK = _WITH_ENRICHED + """,
k AS (SELECT station, left(departure_time, 6) AS day FROM enriched
      WHERE departure_time IS NOT NULL
        AND TRY_CAST(substr(departure_time, 7, 2) AS INTEGER) IN (7, 8, 17, 18)),
dd AS (SELECT station, day, count(*) AS daily_peak_departures FROM k GROUP BY station, day)"""

DAILY_PEAK_DEPARTURES_SQL = _PEAK + """
SELECT * FROM dd"""

REPORT_PEAK_DEPARTURES_SQL = _PEAK + """
SELECT station, avg(daily_peak_departures) AS avg_departures_peak_time FROM dd GROUP BY station"""

REFRESH_STATION_REPORTS_SQL = f"""
SELECT coalesce(a.station, b.station) AS station, average_daily_delay, avg_departures_peak_time
FROM ({REPORT_AVERAGE_DAILY_DELAY_SQL}) a
FULL JOIN ({REPORT_PEAK_DEPARTURES_SQL}) b ON a.station IS NOT DISTINCT FROM b.station"""
