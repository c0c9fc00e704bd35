"""Station lookups over the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railspark.operators import stations
from railspark.plans import inputs
from railspark.sources import tables


def lookup_station(spark: SparkSession, root: str, pattern: str = "%markt%") -> DataFrame:
    """Stations whose whole name matches ``pattern`` (LIKE syntax, any case)."""
    return stations.lookup_station(inputs.stations_table(spark, root), pattern)


def nearest_station(
    spark: SparkSession, root: str, lat: float = 52.45, lon: float = 13.30, k: int = 1
) -> DataFrame:
    """The ``k`` stations closest to a point by planar distance in degrees."""
    return stations.nearest_station(inputs.stations_table(spark, root), lat, lon, k)


def unlocatable_stations(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue entries without a main EVA entry or without usable coordinates."""
    return stations.unlocatable_stations(tables.station_catalog(spark, root))


# DuckDB statements of the results (over the landed tables as views), default parameters -------------------------

SQL_STATIONS = """
stations AS (
  SELECT number AS station_number, ifopt, name AS station_name, e.number AS eva_number,
         e.geographicCoordinates.coordinates[2] AS latitude,
         e.geographicCoordinates.coordinates[1] AS longitude
  FROM (SELECT number, ifopt, name, unnest(evaNumbers) AS e FROM station_catalog)
  WHERE e.isMain)"""

INGEST_STATION_CATALOG_SQL = "WITH" + SQL_STATIONS + """
SELECT * FROM stations"""

LOOKUP_STATION_SQL = "WITH" + SQL_STATIONS + """
SELECT station_name, station_number, ifopt, longitude, latitude FROM stations
WHERE station_name ILIKE '%markt%' ESCAPE '\\'"""

NEAREST_STATION_SQL = "WITH" + SQL_STATIONS + """
SELECT station_name, station_number, latitude, longitude,
       sqrt(pow(latitude - 52.45, 2) + pow(longitude - 13.30, 2)) AS distance
FROM stations ORDER BY distance ASC NULLS LAST, station_number, eva_number LIMIT 1"""

UNLOCATABLE_STATIONS_SQL = """
WITH m AS (
  SELECT catalog_pos, number, name,
         list_filter(coalesce(evaNumbers, []), lambda e: coalesce(e.isMain, false)) AS mains
  FROM station_catalog)
SELECT catalog_pos, number, name,
       CASE WHEN len(mains) = 0 THEN 'no_main_eva' ELSE 'no_coordinates' END AS reason
FROM m
WHERE len(mains) = 0
   OR len(list_filter(mains, lambda e: len(list_filter(
        coalesce(e.geographicCoordinates.coordinates, []), lambda c: c IS NOT NULL)) >= 2)) = 0"""
