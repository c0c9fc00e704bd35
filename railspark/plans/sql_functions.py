"""Station operators as table functions for SQL texts.

``register(spark, root)`` offers ``lookup_station(pattern)``,
``nearest_station(lat, lon, k)`` and ``station_avg_delay(station)`` to every
SQL text of the session.  They can stand wherever a table can, also in joins
and with named arguments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railspark.operators import reports
from railspark.plans import inputs
from railspark.sources.sinks import read_table_query

FUNCTIONS = [
    r"""
    lookup_station(pattern STRING)
    RETURNS TABLE (station_name STRING, station_number INT, ifopt STRING, longitude DOUBLE, latitude DOUBLE)
    COMMENT 'Stations whose whole name matches a LIKE pattern, in any case'
    RETURN SELECT station_name, station_number, ifopt, longitude, latitude
           FROM railspark_stations WHERE station_name ILIKE pattern""",
    """
    nearest_station(lat DOUBLE, lon DOUBLE, k INT DEFAULT 1)
    RETURNS TABLE (station_name STRING, station_number INT, latitude DOUBLE, longitude DOUBLE, distance DOUBLE)
    COMMENT 'The k stations closest to a point by planar distance in degrees'
    RETURN SELECT station_name, station_number, latitude, longitude, distance FROM (
             SELECT *, row_number() OVER (ORDER BY distance NULLS LAST, station_number, eva_number) AS place FROM (
               SELECT *, sqrt(pow(latitude - lat, 2) + pow(longitude - lon, 2)) AS distance FROM railspark_stations))
           WHERE place <= k""",
    """
    station_avg_delay(station STRING DEFAULT NULL)
    RETURNS TABLE (station_name STRING, avg_arrival_delay DOUBLE, avg_departure_delay DOUBLE)
    COMMENT 'Mean delays of one matched station, or of every station'
    RETURN SELECT * FROM railspark_station_delays WHERE station IS NULL OR station_name = station""",
]


def register(spark: SparkSession, root: str) -> None:
    """Make the table functions known to the session, over the tables in ``root``."""
    inputs.stations_table(spark, root).createOrReplaceTempView("railspark_stations")
    reports.station_avg_delay(inputs.movements_table(spark, root)).createOrReplaceTempView("railspark_station_delays")
    for function in FUNCTIONS:
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {function}")


def sql_delays_nearby(spark: SparkSession, root: str, lat: float = 52.531976, lon: float = 13.209125, k: int = 10) -> DataFrame:
    """Mean delays at the ``k`` stations nearest to a point, asked in SQL."""
    register(spark, root)
    return read_table_query(
        spark,
        f"""
        SELECT n.station_name, n.station_number, n.distance, d.avg_arrival_delay, d.avg_departure_delay
        FROM nearest_station({float(lat)}D, {float(lon)}D, {int(k)}) n
        LEFT JOIN station_avg_delay() d ON n.station_name = d.station_name""",
    )
