"""Latest stop status and deduplicated stop outcomes.

Both keep one row per stop id, choosing the greatest row under a total order
(snapshot time, then file path, then the output columns).  The choice is a
``max`` over a struct, which Spark aggregates partially on the map side, so
a stop repeated across many snapshots is collapsed before the shuffle and a
hot station or stop cannot pile up in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railspark.functions.times import compact_time, minutes_between
from railspark.operators.flatten import attr, cancelled, first
from railspark.sources.feeds import snapshot_time

STATUS_COLUMNS = [
    "stop_id",
    "station",
    "snapshot_time",
    "arrival_time_actual",
    "departure_time_actual",
    "arrival_canceled",
    "departure_canceled",
    "changed_platform",
]

OUTCOME_COLUMNS = [
    "stop_id",
    "station",
    "train_type",
    "train_number",
    "line",
    "planned_arrival",
    "planned_departure",
    "planned_platform",
    "actual_arrival",
    "actual_departure",
    "arrival_canceled",
    "departure_canceled",
    "changed_platform",
    "arrival_delay",
    "departure_delay",
]


def greatest_per_key(df: DataFrame, key: str, order: list[str], keep: list[str]) -> DataFrame:
    """One row per ``key``: the row greatest by ``order`` (NULL lowest, false < true)."""
    fields = list(dict.fromkeys(order + keep))
    best = F.max(F.struct(*[F.col(c) for c in fields])).alias("best")
    return df.groupBy(key).agg(best).select(key, *[F.col(f"best.{c}").alias(c) for c in keep])


def status_rows(change_rows: DataFrame) -> DataFrame:
    """Per accepted change row: the status columns plus its file path."""
    ar, dp = first("s.ar"), first("s.dp")
    return change_rows.where(F.col("s.id").isNotNull()).select(
        F.col("s.id").alias("stop_id"),
        F.col("station"),
        snapshot_time().alias("snapshot_time"),
        F.col("file_path"),
        attr(ar, "ct").alias("arrival_time_actual"),
        attr(dp, "ct").alias("departure_time_actual"),
        cancelled(ar).alias("arrival_canceled"),
        cancelled(dp).alias("departure_canceled"),
        F.coalesce(attr(dp, "cp"), attr(ar, "cp")).alias("changed_platform"),
    )


STATUS_ORDER = ["snapshot_time", "file_path"] + STATUS_COLUMNS[1:]


def latest_stop_status(change_rows: DataFrame) -> DataFrame:
    """Each stop's change record from the latest snapshot that mentions it."""
    return greatest_per_key(status_rows(change_rows), "stop_id", STATUS_ORDER, STATUS_COLUMNS[1:])


def status_history(change_rows: DataFrame) -> DataFrame:
    """Versions of each stop's status, with the snapshots between which they held.

    Only the greatest row of a stop and snapshot counts, so the window over a
    stop holds one row per snapshot, however often rows repeat.
    """
    status = STATUS_COLUMNS[3:]
    best = F.max(F.struct(*[c for c in STATUS_ORDER if c != "snapshot_time"])).alias("best")
    per_snapshot = status_rows(change_rows).groupBy("stop_id", "snapshot_time").agg(best)
    in_order = Window.partitionBy("stop_id").orderBy("snapshot_time")
    state = F.struct(*[F.col(f"best.{c}").alias(c) for c in status])
    states = per_snapshot.select("stop_id", "snapshot_time", state.alias("state"))
    begins = ~F.col("state").eqNullSafe(F.col("before"))
    versions = states.withColumn("before", F.lag("state").over(in_order)).where(begins)
    return versions.select(
        "stop_id",
        F.row_number().over(in_order).alias("version"),
        F.col("snapshot_time").alias("valid_from"),
        F.lead("snapshot_time").over(in_order).alias("valid_to"),
        "state.*",
    )


def plan_outcome_rows(plan_rows: DataFrame, *more: Column) -> DataFrame:
    """Per accepted plan row: the planned side of a stop outcome plus its ordering keys and ``more`` columns."""
    tl, ar, dp = first("s.tl"), first("s.ar"), first("s.dp")
    return plan_rows.where(F.col("s.id").isNotNull()).select(
        F.col("s.id").alias("stop_id"),
        snapshot_time().alias("snapshot_time"),
        F.col("file_path"),
        F.col("station"),
        attr(tl, "c").alias("train_type"),
        attr(tl, "n").alias("train_number"),
        F.coalesce(attr(dp, "l"), attr(ar, "l")).alias("line"),
        compact_time(attr(ar, "pt")).alias("planned_arrival"),
        compact_time(attr(dp, "pt")).alias("planned_departure"),
        F.coalesce(attr(dp, "pp"), attr(ar, "pp")).alias("planned_platform"),
        *more,
    )


PLAN_SIDE = OUTCOME_COLUMNS[1:8]


def latest_plan(plan_rows: DataFrame) -> DataFrame:
    """Each planned stop's row from its latest plan snapshot."""
    return greatest_per_key(
        plan_outcome_rows(plan_rows), "stop_id", ["snapshot_time", "file_path"] + PLAN_SIDE, PLAN_SIDE
    )


def _delay(planned: Column, actual: Column) -> Column:
    return minutes_between(planned, actual)


def stop_outcomes(plan_rows: DataFrame, change_rows: DataFrame) -> DataFrame:
    """One row per planned stop: latest plan joined to latest change status.

    Both sides are aggregated by ``stop_id`` into the same hash partitioning,
    so the join between them adds no further exchange.  Change-only stops
    (added trains) are not part of the result.
    """
    return outcomes_from_rows(plan_outcome_rows(plan_rows), status_rows(change_rows))


def outcomes_from_rows(plan_side: DataFrame, status_side: DataFrame) -> DataFrame:
    """Stop outcomes from projected plan rows and status rows (see the two row builders)."""
    plan = greatest_per_key(
        plan_side, "stop_id", ["snapshot_time", "file_path"] + PLAN_SIDE, PLAN_SIDE
    )
    status = greatest_per_key(status_side, "stop_id", STATUS_ORDER, STATUS_COLUMNS[1:]).select(
        "stop_id",
        compact_time("arrival_time_actual").alias("actual_arrival"),
        compact_time("departure_time_actual").alias("actual_departure"),
        "arrival_canceled",
        "departure_canceled",
        "changed_platform",
    )
    joined = plan.join(status, "stop_id", "left")
    return joined.select(
        "stop_id",
        *PLAN_SIDE[:],
        "actual_arrival",
        "actual_departure",
        F.coalesce("arrival_canceled", F.lit(False)).alias("arrival_canceled"),
        F.coalesce("departure_canceled", F.lit(False)).alias("departure_canceled"),
        "changed_platform",
        _delay(F.col("planned_arrival"), F.col("actual_arrival")).alias("arrival_delay"),
        _delay(F.col("planned_departure"), F.col("actual_departure")).alias("departure_delay"),
    )
