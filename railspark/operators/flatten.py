"""Flatten feed rows into stop-, message- and change-level tables.

Of the repeated ``tl``, ``ar`` and ``dp`` elements only the first counts; an
absent element, or an attribute stored as ``""``, reads as NULL.  All
functions expect accepted rows (see :func:`railspark.sources.feeds.accepted`)
and are narrow projections, so they pipeline into the scan with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railspark.functions.times import (
    blank_to_null,
    compact_time,
    stop_id_hour,
)
from railspark.sources.feeds import snapshot_range, snapshot_time


def first(path: str) -> Column:
    """First element of an array column, NULL when the array is NULL or empty."""
    return F.get(F.col(path), 0)


def attr(element: Column, name: str) -> Column:
    """Attribute of a first element with ``""`` read as NULL."""
    return blank_to_null(element.getField(name))


def snapshot_stops(plan_rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per plan stop and snapshot folder, times kept as text.

    ``keep`` names input columns to carry along (such as ``file_path``).
    """
    tl, ar, dp = first("s.tl"), first("s.ar"), first("s.dp")
    return plan_rows.select(
        F.col("station"),
        F.col("s.id").alias("stop_id"),
        attr(tl, "c").alias("train_type"),
        attr(tl, "n").alias("train_number"),
        attr(ar, "pt").alias("arrival_time"),
        attr(ar, "pp").alias("arrival_platform"),
        attr(dp, "pt").alias("departure_time"),
        attr(dp, "pp").alias("departure_platform"),
        snapshot_range().alias("snapshot_range"),
        snapshot_time().alias("snapshot_time"),
        *keep,
    )


def stop_details(rows: DataFrame) -> DataFrame:
    """Stop details with train, planned times, platforms and unsplit paths.

    Works on either feed.  Change elements carry no ``pp``/``ppth``, so those
    columns are NULL for change rows.
    """
    tl, ar, dp = first("s.tl"), first("s.ar"), first("s.dp")
    ar_fields = set(rows.schema["s"].dataType["ar"].dataType.elementType.fieldNames())

    def optional(element: Column, name: str) -> Column:
        return attr(element, name) if name in ar_fields else F.lit(None).cast("string")

    return rows.select(
        F.col("station").alias("station_name"),
        F.col("s.id").alias("stop_id"),
        attr(tl, "c").alias("train_type"),
        attr(tl, "n").alias("train_number"),
        attr(ar, "pt").alias("arrival_time"),
        attr(dp, "pt").alias("departure_time"),
        optional(ar, "pp").alias("arrival_platform"),
        optional(dp, "pp").alias("departure_platform"),
        optional(ar, "ppth").alias("arrival_path"),
        optional(dp, "ppth").alias("departure_path"),
    )


def messages(change_rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per stop-level message (``s.m``), repeats included.

    Stops without messages yield nothing, and messages nested in ``ar`` or
    ``dp`` are not emitted.  ``keep`` names input columns to carry along.
    """
    m = F.col("m")
    # Projecting the message list before exploding it keeps nested-field
    # pruning intact: only s.id and s.m are read from the scan.
    lists = change_rows.select(
        "station",
        F.col("s.id").alias("stop_id"),
        F.col("s.m").alias("_messages"),
        snapshot_range().alias("snapshot_range"),
        snapshot_time().alias("snapshot_time"),
        *keep,
    )
    return (
        lists.select(
            "station",
            "stop_id",
            F.explode("_messages").alias("m"),
            "snapshot_range",
            "snapshot_time",
            *keep,
        )
        .select(
            "station",
            "stop_id",
            blank_to_null(m.getField("id")).alias("message_id"),
            blank_to_null(m.getField("c")).alias("message_code"),
            blank_to_null(m.getField("t")).alias("message_type"),
            blank_to_null(m.getField("cat")).alias("message_category"),
            blank_to_null(m.getField("ts")).alias("message_timestamp"),
            "snapshot_range",
            "snapshot_time",
            *keep,
        )
    )


def all_messages(change_rows: DataFrame) -> DataFrame:
    """Messages of ``s.m`` and of the first ``ar`` and ``dp`` element, with their list."""
    projected = change_rows.select(
        "file_path",
        "station",
        F.col("s.id").alias("stop_id"),
        F.col("s.m").alias("stop_m"),
        first("s.ar").getField("m").alias("arrival_m"),
        first("s.dp").getField("m").alias("departure_m"),
    )
    lists = F.array(
        F.struct(F.lit("stop").alias("list"), F.col("stop_m").alias("items")),
        F.struct(F.lit("arrival").alias("list"), F.col("arrival_m").alias("items")),
        F.struct(F.lit("departure").alias("list"), F.col("departure_m").alias("items")),
    )
    return (
        projected.select("file_path", "station", "stop_id", F.explode(lists).alias("l"))
        .select("file_path", "station", "stop_id", "l.list", F.explode("l.items").alias("m"))
    )


def planned_times(plan_rows: DataFrame) -> DataFrame:
    """Planned stop times with the hour of the trip start taken from the stop id."""
    ar, dp = first("s.ar"), first("s.dp")
    return plan_rows.select(
        F.col("station").alias("station_name"),
        F.col("s.id").alias("stop_id"),
        stop_id_hour(F.col("s.id")).alias("snapshot_time"),
        attr(ar, "pt").alias("arrival_time_planned"),
        attr(dp, "pt").alias("departure_time_planned"),
    )


def cancelled(element: Column) -> Column:
    """``cs`` equals ``c``; false when the element or attribute is absent."""
    return F.coalesce(element.getField("cs") == F.lit("c"), F.lit(False))


def changes(change_rows: DataFrame) -> DataFrame:
    """One row per change record with actual times and two cancel flags."""
    ar, dp = first("s.ar"), first("s.dp")
    return change_rows.select(
        F.col("s.id").alias("stop_id"),
        attr(ar, "ct").alias("arrival_time_actual"),
        attr(dp, "ct").alias("departure_time_actual"),
        cancelled(ar).alias("arrival_canceled"),
        cancelled(dp).alias("departure_canceled"),
    )


def valid_planned_times(plan_rows: DataFrame) -> DataFrame:
    """Every valid planned arrival and departure time (``pt``) as timestamps."""
    times = plan_rows.select(
        compact_time(attr(first("s.ar"), "pt")).alias("a"),
        compact_time(attr(first("s.dp"), "pt")).alias("d"),
    )
    return times.select(F.explode(F.array("a", "d")).alias("t")).where(F.col("t").isNotNull())
