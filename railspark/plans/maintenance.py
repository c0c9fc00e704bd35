"""Restartable, incremental jobs: snapshot ingest and the stop-status merge."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railspark import schemas
from railspark.functions.times import trip_day
from railspark.operators import flatten, status
from railspark.operators.joins import join_checked
from railspark.sources import feeds, tables
from railspark.sources.sinks import SNAPSHOT_PARTITIONS
from railspark.sources.tablelog import DayVersionedTable, append, distinct_days, overwrite_partitions, read_if_exists
from railspark.workspace import cut_lineage, run_path

LEDGER_SCHEMA = "snapshot_range string, snapshot_time string"


def _folder_filter(
    folders: DataFrame | Iterable[tuple[str, str]] | None, spark: SparkSession
) -> DataFrame | None:
    """Folder selection as a ``(snapshot_range, snapshot_time)`` frame."""
    if folders is None or isinstance(folders, DataFrame):
        return folders
    return spark.createDataFrame(list(folders), LEDGER_SCHEMA)


def ingest_new_snapshots(
    plan_raw: DataFrame,
    dataset_path: str,
    ledger_path: str,
    folders: DataFrame | Iterable[tuple[str, str]] | None = None,
) -> DataFrame:
    """Append the stops of plan snapshot folders not yet recorded as loaded.

    ``folders`` limits the run to some folders (all when None).  Each run
    overwrites exactly the folders it loads and records them afterwards, so a
    run stopped at any point is redone by the next run without losing or
    repeating rows.  Returns the whole dataset.
    """
    spark = plan_raw.sparkSession
    stops = flatten.snapshot_stops(feeds.accepted(plan_raw))
    present = stops.select(*SNAPSHOT_PARTITIONS).distinct()
    chosen = _folder_filter(folders, spark)
    if chosen is not None:
        present = present.join(chosen, SNAPSHOT_PARTITIONS, "left_semi")
    loaded = read_if_exists(spark, ledger_path, LEDGER_SCHEMA).distinct()
    pending = join_checked(present, loaded, SNAPSHOT_PARTITIONS, "left_anti").cache()
    if not pending.isEmpty():
        rows = join_checked(stops, pending, SNAPSHOT_PARTITIONS, "left_semi")
        overwrite_partitions(rows.hint("rebalance", *SNAPSHOT_PARTITIONS), dataset_path, SNAPSHOT_PARTITIONS)
        append(pending, ledger_path)
    pending.unpersist()
    return read_if_exists(spark, dataset_path, schemas.SNAPSHOT_STOPS).select(
        *[f.split()[0] for f in schemas.SNAPSHOT_STOPS.split(", ")]
    )


def incremental_snapshot_ingest(spark: SparkSession, root: str, workdir: str | None = None) -> DataFrame:
    """Load the plan snapshot dataset incrementally: the first week, then everything left."""
    base = workdir or run_path(spark, "incremental_snapshot_ingest")
    raw = tables.plan_stops(spark, root)
    dataset, ledger = f"{base}/plan_snapshots", f"{base}/loaded_folders"
    ingest_new_snapshots(raw, dataset, ledger, _folders_of_range(raw, F.min))
    return ingest_new_snapshots(raw, dataset, ledger)


def _folders_of_range(raw: DataFrame, pick) -> DataFrame:
    """Snapshot folders of the first or last snapshot range (``pick`` is min or max)."""
    folders = raw.select(
        feeds.snapshot_range().alias("snapshot_range"), feeds.snapshot_time().alias("snapshot_time")
    ).distinct()
    chosen = folders.agg(pick("snapshot_range").alias("snapshot_range"))
    return folders.join(F.broadcast(chosen), "snapshot_range", "left_semi")


STATUS_TABLE_SCHEMA = schemas.STOP_STATUS + ", file_path string, trip_day string"
def merge_stop_status(
    change_raw: DataFrame,
    table_root: str,
    folders: DataFrame | Iterable[tuple[str, str]] | None = None,
) -> DataFrame:
    """Merge the change records of some snapshot folders into the stop-status table.

    A stored row is replaced only by a row that wins under the latest-status
    ordering, new stops are inserted and nothing is deleted, so merging a
    folder twice, or folders in any order, gives the same table.  The table
    keeps each row's file path as a hidden tie-breaker and is partitioned by
    trip-start day: a merge reads and rewrites only the days present in the
    merged rows.  Rewritten days become new versions that count once they are
    recorded, so a merge stopped at any point loses nothing and can be
    repeated.
    """
    spark = change_raw.sparkSession
    rows = status.status_rows(feeds.accepted(change_raw))
    chosen = _folder_filter(folders, spark)
    if chosen is not None:
        rows = join_checked(
            rows.withColumn("snapshot_range", feeds.snapshot_range()),
            chosen,
            SNAPSHOT_PARTITIONS,
            "left_semi",
        ).drop("snapshot_range")
    rows = rows.withColumn("trip_day", trip_day(F.col("stop_id")))
    rows = cut_lineage(rows.select(*status.STATUS_COLUMNS, "file_path", "trip_day"))
    table, days = DayVersionedTable(spark, table_root, STATUS_TABLE_SCHEMA), distinct_days(rows)
    merged = status.greatest_per_key(
        table.read(days).unionByName(rows),
        "stop_id",
        status.STATUS_ORDER,
        status.STATUS_COLUMNS[1:] + ["file_path", "trip_day"],
    )
    table.replace_days(merged, days)
    return table.read().select(*status.STATUS_COLUMNS)


def upsert_stop_status(spark: SparkSession, root: str, workdir: str | None = None) -> DataFrame:
    """Merge the second week's folders, then every folder, into a fresh status table."""
    base = workdir or run_path(spark, "upsert_stop_status")
    raw = tables.change_stops(spark, root)
    merge_stop_status(raw, base, _folders_of_range(raw, F.max))
    return merge_stop_status(raw, base)
