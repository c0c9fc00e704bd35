"""Stations table from the catalogue, and lookups over it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railspark.functions.geo import planar_distance

STATION_COLUMNS = [
    "station_number",
    "ifopt",
    "station_name",
    "eva_number",
    "latitude",
    "longitude",
]


def flatten_stations(catalog: DataFrame) -> DataFrame:
    """One row per catalogue entry and main EVA entry, with ``[lon, lat]`` coordinates.

    Entries without a main EVA entry yield no row; two main entries yield two.
    Values are copied as stored.
    """
    mains = F.filter("evaNumbers", lambda e: e.getField("isMain"))
    coords = F.col("e.geographicCoordinates.coordinates")
    return (
        catalog.select("number", "ifopt", "name", F.explode(mains).alias("e"))
        .select(
            F.col("number").alias("station_number"),
            "ifopt",
            F.col("name").alias("station_name"),
            F.col("e.number").alias("eva_number"),
            F.get(coords, 1).alias("latitude"),
            F.get(coords, 0).alias("longitude"),
        )
    )


def lookup_station(stations: DataFrame, pattern: str) -> DataFrame:
    """Stations whose whole name matches a LIKE pattern, ignoring case.

    ``%`` matches any run of characters, ``_`` exactly one, and a backslash
    escapes.  Case folding is Unicode lower-casing only.
    """
    return stations.where(F.col("station_name").ilike(pattern)).select(
        "station_name", "station_number", "ifopt", "longitude", "latitude"
    )


def nearest_station(stations: DataFrame, lat: float, lon: float, k: int = 1) -> DataFrame:
    """The ``k`` stations closest to a point by planar distance in degrees.

    NULL distances sort last; ties go to the lower station and EVA number.
    Spark runs this as a distributed top-k (``TakeOrderedAndProject``).
    """
    d = planar_distance(F.col("latitude"), F.col("longitude"), lat, lon)
    return (
        stations.withColumn("distance", d)
        .orderBy(F.asc_nulls_last("distance"), F.asc("station_number"), F.asc("eva_number"))
        .limit(k)
        .select("station_name", "station_number", "latitude", "longitude", "distance")
    )


def unlocatable_stations(catalog: DataFrame) -> DataFrame:
    """Catalogue entries that cannot be put on a map, with the reason."""
    mains = F.filter("evaNumbers", lambda e: e.getField("isMain"))
    usable = F.exists(
        mains,
        lambda e: F.coalesce(
            F.size(F.filter(e.getField("geographicCoordinates").getField("coordinates"), lambda c: c.isNotNull()))
            >= 2,
            F.lit(False),
        ),
    )
    reason = F.when(F.coalesce(F.size(mains), F.lit(0)) <= 0, "no_main_eva").when(
        ~F.coalesce(usable, F.lit(False)), "no_coordinates"
    )
    return catalog.select("catalog_pos", "number", "name", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )
