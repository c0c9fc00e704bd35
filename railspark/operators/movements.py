"""Plan-versus-actual movements and message enrichment.

Both joins multiply rows on purpose: a planned stop with two change records
yields two movements, and a stop with three messages yields three enriched
rows.  Counts and means over these tables are therefore weighted by change
records or messages, which is what the historical reports computed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railspark.functions.times import delay_minutes
from railspark.operators.flatten import changes, planned_times
from railspark.operators.joins import join_checked

MOVEMENT_COLUMNS = [
    "station_name",
    "stop_id",
    "snapshot_time",
    "arrival_time_planned",
    "departure_time_planned",
    "arrival_time_actual",
    "departure_time_actual",
    "arrival_canceled",
    "departure_canceled",
    "arrival_delay",
    "departure_delay",
]

ENRICH_KEYS = ["station", "stop_id", "snapshot_range", "snapshot_time"]


def join_plan_changes(planned: DataFrame, change_records: DataFrame) -> DataFrame:
    """Left join on stop id alone, many-to-many; unmatched stops get NULL flags."""
    return planned.join(change_records, "stop_id", "left")


def canonicalize_names(df: DataFrame, mapping: DataFrame, col: str = "station_name") -> DataFrame:
    """Replace feed names by matched catalogue names; unmapped names become NULL.

    The mapping has one row per distinct feed name, so it is broadcast after a
    size check and the movements are not shuffled for it.
    """
    m = mapping.select(
        F.col("xml_station_name").alias("_feed_name"),
        F.col("matched_station").alias("_matched"),
    )
    joined = join_checked(df, m, F.col(col) == F.col("_feed_name"), "left")
    return joined.withColumn(col, F.col("_matched")).drop("_feed_name", "_matched")


def unnamed_movements(plan_rows: DataFrame, change_rows: DataFrame) -> DataFrame:
    """Planned stops joined to every change record, with signed delays in minutes and the feed's station names."""
    joined = join_plan_changes(planned_times(plan_rows), changes(change_rows))
    with_delays = joined.withColumn(
        "arrival_delay", delay_minutes("arrival_time_planned", "arrival_time_actual")
    ).withColumn("departure_delay", delay_minutes("departure_time_planned", "departure_time_actual"))
    return with_delays.select(*MOVEMENT_COLUMNS)


def build_movements(plan_rows: DataFrame, change_rows: DataFrame, mapping: DataFrame) -> DataFrame:
    """The same with matched catalogue names."""
    return canonicalize_names(unnamed_movements(plan_rows, change_rows), mapping).select(*MOVEMENT_COLUMNS)


def enrich_with_messages(stops: DataFrame, messages: DataFrame) -> DataFrame:
    """Attach messages of the same station, stop and snapshot; keep stops without any.

    A shuffle join on four keys that include the stop id, so no single key is
    hot; NULL keys never match.
    """
    msg = messages.select(
        *ENRICH_KEYS,
        "message_id",
        "message_code",
        "message_type",
        "message_category",
        "message_timestamp",
    )
    return stops.join(msg, ENRICH_KEYS, "left").select(
        *stops.columns,
        "message_id",
        "message_code",
        "message_type",
        "message_category",
        "message_timestamp",
    )
