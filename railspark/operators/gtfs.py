"""The planned timetable as a GTFS feed: six tables of text that transit tools load.

All other tables are derived from the stop times, so nothing is named in one
file that another one lacks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railspark.functions.times import compact_time, minutes_between
from railspark.operators.analytics import stop_time, trip_delay_progression

#: GTFS codes: rail services; a service that runs on the listed date.
RAIL, ADDED = 2, 1


@dataclass(frozen=True)
class Agency:
    """Who runs the trains; GTFS requires a name, a web address and a time zone."""

    name: str = "Railway"
    url: str = "https://example.org"
    timezone: str = "Europe/Berlin"


def _clock(day: Column, time: Column) -> Column:
    """HH:MM:SS from the start of ``day``, going on past 24 hours."""
    minutes = minutes_between(day.cast("timestamp_ntz"), time).cast("int")
    text = F.format_string("%02d:%02d:00", F.floor(minutes / 60).cast("int"), minutes % 60)
    return F.when(minutes.isNotNull(), text)


def timetable(outcomes: DataFrame) -> DataFrame:
    """Stop times with the station, train type and line of each stop.

    ``outcomes`` are stop outcomes with ``eva``.  Trips whose id does not end
    in the time of their start are left out, and so are stops planned before
    the day of that time; the others keep their place in the trip.
    """
    places = trip_delay_progression(outcomes).select("stop_id", "trip", "seq")
    start = compact_time(F.element_at(F.split("trip", "-"), -1))
    arrival, departure = stop_time(departure_first=False), stop_time()
    rows = places.join(outcomes, "stop_id").withColumn("service_date", start.cast("date"))
    midnight = F.col("service_date").cast("timestamp_ntz")
    return rows.where(F.col("eva").isNotNull() & (arrival >= midnight) & (departure >= midnight)).select(
        F.col("trip").alias("trip_id"),
        "service_date",
        F.col("seq").alias("stop_sequence"),
        F.col("eva").alias("stop_id"),
        _clock(F.col("service_date"), arrival).alias("arrival_time"),
        _clock(F.col("service_date"), departure).alias("departure_time"),
        "station",
        "train_type",
        "line",
    )


def stop_times(timetable: DataFrame) -> DataFrame:
    return timetable.drop("station", "train_type", "line")


def _catalog_places(catalog: DataFrame) -> DataFrame:
    """Name and coordinates of every EVA number of the catalogue, from its first entry there."""
    numbers = catalog.select("catalog_pos", "name", F.explode("evaNumbers").alias("e"))
    point = F.col("e.geographicCoordinates.coordinates")
    place = F.struct("name", F.get(point, F.lit(1)).alias("lat"), F.get(point, F.lit(0)).alias("lon"))
    return numbers.groupBy(F.col("e.number").cast("string").alias("stop_id")).agg(F.min_by(place, "catalog_pos").alias("place"))


def feed_tables(timetable: DataFrame, catalog: DataFrame, agency: Agency = Agency()) -> dict[str, DataFrame]:
    """The tables of the feed by name; the first columns of each are its key.

    Stops that the catalogue lacks keep the feed's name and have no
    coordinates.  A trip's route is the train type and line of its first stop.
    """
    spark = timetable.sparkSession
    day = F.date_format("service_date", "yyyyMMdd")
    stations = timetable.groupBy("stop_id").agg(F.max("station").alias("station"))
    stops = stations.join(_catalog_places(catalog), "stop_id", "left").select(
        "stop_id",
        F.coalesce("place.name", "station", "stop_id").alias("stop_name"),
        F.col("place.lat").alias("stop_lat"),
        F.col("place.lon").alias("stop_lon"),
    )
    label = F.coalesce(F.nullif(F.concat_ws(" ", "train_type", "line"), F.lit("")), F.lit("unnamed"))
    trips = timetable.groupBy("trip_id", day.alias("service_id")).agg(F.min_by(label, "stop_sequence").alias("route_id"))
    routes = trips.select("route_id").distinct().select(
        "route_id", F.lit("1").alias("agency_id"), F.col("route_id").alias("route_short_name"), F.lit(RAIL).alias("route_type")
    )
    times = stop_times(timetable).select("trip_id", "stop_sequence", "stop_id", "arrival_time", "departure_time")
    return {
        "agency": spark.createDataFrame(
            [("1", agency.name, agency.url, agency.timezone)],
            "agency_id string, agency_name string, agency_url string, agency_timezone string",
        ),
        "stops": stops,
        "routes": routes,
        "trips": trips.select("trip_id", "route_id", "service_id"),
        "calendar_dates": timetable.select(day.alias("service_id")).distinct().select(
            "service_id", F.col("service_id").alias("date"), F.lit(ADDED).alias("exception_type")
        ),
        "stop_times": times,
    }


def write_text(table: DataFrame, path: str) -> None:
    """Write a table as comma-separated text to a new folder, sorted by its first two columns, in parts.

    The header is the first line of the first part alone, so the parts joined
    in the order of their names are one GTFS file.
    """
    columns = table.columns
    options = {"quote": '"', "escape": '"', "emptyValue": "", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    lines = table.select(F.lit(1).alias("place"), *columns[:2], F.to_csv(F.struct(*columns), options).alias("value"))
    header = table.sparkSession.range(1).select(F.lit(0).alias("place"), F.lit(",".join(columns)).alias("value"))
    ordered = header.unionByName(lines, allowMissingColumns=True).orderBy("place", *columns[:2])
    ordered.select("value").write.text(path)
