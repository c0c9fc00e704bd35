"""Station reports over movements and enriched stops.

All of them are two-level aggregations (per station and day, then per
station).  Spark aggregates partially before each shuffle, so a hub station
holding a large share of the rows only sends one partial row per map task.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railspark.functions.times import compact_day, compact_hour, message_delay

PEAK_HOURS = (7, 8, 17, 18)


# Movements -------------------------------------------------------------------


def canceled_movements(movements: DataFrame, hour: datetime | None = None) -> DataFrame:
    """Movements in a stop-id hour with a cancelled arrival or departure.

    ``hour=None`` keeps every hour.  Rows with NULL flags or NULL hour drop out;
    repeated rows stay.
    """
    cond = F.col("arrival_canceled") | F.col("departure_canceled")
    if hour is None:
        cond = cond & F.col("snapshot_time").isNotNull()
    else:
        cond = cond & (F.col("snapshot_time") == F.lit(hour).cast("timestamp_ntz"))
    return movements.where(cond)


def cancellations_per_hour(movements: DataFrame, hour: datetime | None = None) -> DataFrame:
    """Cancelled movement rows per stop-id hour (rows, not distinct trains)."""
    return (
        canceled_movements(movements, hour)
        .groupBy("snapshot_time")
        .agg(F.count(F.lit(1)).alias("total_canceled_trains"))
    )


def station_avg_delay(movements: DataFrame, station_name: str | None = None) -> DataFrame:
    """Independent means of arrival and departure delay per matched station."""
    rows = movements.where(F.col("station_name").isNotNull())
    if station_name is not None:
        rows = rows.where(F.col("station_name") == F.lit(station_name))
    return rows.groupBy("station_name").agg(
        F.avg("arrival_delay").alias("avg_arrival_delay"),
        F.avg("departure_delay").alias("avg_departure_delay"),
    )


# Enriched stops --------------------------------------------------------------


def messaged_arrivals(enriched: DataFrame, station: str | None = None) -> DataFrame:
    """Rows of one station (or every non-NULL station) with arrival and message times."""
    rows = enriched.where(
        F.col("arrival_time").isNotNull() & F.col("message_timestamp").isNotNull()
    )
    if station is None:
        return rows.where(F.col("station").isNotNull())
    return rows.where(F.col("station") == F.lit(station))


def daily_delay(enriched: DataFrame, station: str | None = None, mode: str = "digits") -> DataFrame:
    """Mean message-based arrival delay per station and arrival day.

    ``mode="digits"`` subtracts the compact times as integers and divides by
    60, as the historical report did; ``mode="minutes"`` uses elapsed minutes.
    """
    rows = messaged_arrivals(enriched, station).select(
        "station",
        compact_day("arrival_time").alias("day"),
        message_delay(F.col("arrival_time"), F.col("message_timestamp"), mode).alias("delay"),
    )
    return rows.groupBy("station", "day").agg(F.avg("delay").alias("avg_daily_delay"))


def average_daily_delay(
    enriched: DataFrame, station: str | None = None, mode: str = "digits"
) -> DataFrame:
    """Unweighted mean over days of the daily mean delay, per station."""
    return (
        daily_delay(enriched, station, mode)
        .groupBy("station")
        .agg(F.avg("avg_daily_delay").alias("average_daily_delay"))
    )


def peak_departures(enriched: DataFrame, hours=PEAK_HOURS) -> DataFrame:
    """Rows departing in the peak hours, with their departure day and hour."""
    hour = compact_hour("departure_time")
    return (
        enriched.where(F.col("departure_time").isNotNull())
        .withColumn("hour", hour)
        .where(F.col("hour").isin(list(hours)))
        .withColumn("day", compact_day("departure_time"))
    )


def daily_peak_departures(enriched: DataFrame, hours=PEAK_HOURS) -> DataFrame:
    """Peak-hour rows per station and departure day; every message row counts."""
    return (
        peak_departures(enriched, hours)
        .groupBy("station", "day")
        .agg(F.count(F.lit(1)).alias("daily_peak_departures"))
    )


def average_peak_departures(enriched: DataFrame, hours=PEAK_HOURS) -> DataFrame:
    """Mean of the daily peak counts over the days that have any, per station."""
    return (
        daily_peak_departures(enriched, hours)
        .groupBy("station")
        .agg(F.avg("daily_peak_departures").alias("avg_departures_peak_time"))
    )


def side_by_side(delay: DataFrame, peak: DataFrame) -> DataFrame:
    """One row per station in either report; a station that a report does not list has no value there."""
    return (
        delay.unionByName(peak, allowMissingColumns=True)
        .groupBy("station")
        .agg(F.max("average_daily_delay").alias("average_daily_delay"), F.max("avg_departures_peak_time").alias("avg_departures_peak_time"))
    )
