"""Both station reports kept current while feed files arrive, are fetched again or are withdrawn.

A snapshot folder's enriched stops depend on the files of that folder alone.
So one table keeps for each folder the few columns of its accepted rows that
the reports need (kind ``files``), and its sums per station and day (kind
``sums``).  A run rewrites the folders that its files lie in, recorded in one
step, and the reports add up the small sums of all folders.
Sums are replaced, never subtracted, so no rounding error builds up.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railspark.functions.times import compact_day, message_delay
from railspark.operators import flatten
from railspark.operators.joins import join_checked
from railspark.operators.reports import messaged_arrivals, peak_departures
from railspark.sources import feeds
from railspark.sources.tablelog import DayVersionedTable, distinct_days
from railspark.workspace import cut_lineage

FILE_ROWS = (
    "feed string, file_path string, station string, stop_id string, "
    "arrival_time string, departure_time string, message_timestamp string"
)
SUMS = "report string, day string, stops bigint, delays bigint, total_delay double"


def _columns(ddl: str) -> list[str]:
    return [field.split()[0] for field in ddl.split(", ")]


def _snapshot() -> Column:
    """The snapshot folder of a file."""
    return F.concat_ws("/", feeds.snapshot_range(), feeds.snapshot_time())


def _folder_sums(rows: DataFrame) -> DataFrame:
    """Sums per snapshot folder, station and day, one set of them for each report."""
    stops = rows.where(F.col("feed") == "plan").drop("feed", "file_path", "message_timestamp")
    messages = rows.where(F.col("feed") == "change").select("snapshot", "station", "stop_id", "message_timestamp")
    enriched = stops.join(messages, ["snapshot", "station", "stop_id"], "left")
    delay = message_delay(F.col("arrival_time"), F.col("message_timestamp"))
    arrivals = messaged_arrivals(enriched).select(
        "snapshot", "station", F.lit("delay").alias("report"), compact_day("arrival_time").alias("day"), delay.alias("delay")
    )
    departures = peak_departures(enriched).select(
        "snapshot", "station", F.lit("peak").alias("report"), "day", F.lit(None).cast("double").alias("delay")
    )
    return arrivals.unionByName(departures).groupBy("snapshot", "station", "report", "day").agg(
        F.count(F.lit(1)).alias("stops"), F.count("delay").alias("delays"), F.sum("delay").alias("total_delay")
    )


class StationReports:
    """The stored state of both reports under ``root``, a folder of their own.  One writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        schema = f"{FILE_ROWS}, {SUMS}, snapshot string, kind string"
        self.table = DayVersionedTable(
            spark, root, schema, day="snapshot", sorted_by=("snapshot", "station", "stop_id"), folders=("kind",)
        )

    def refresh(
        self,
        plan_rows: DataFrame | None = None,
        change_rows: DataFrame | None = None,
        withdrawn: DataFrame | None = None,
    ) -> None:
        """Take in whole files of either feed and drop the files of ``withdrawn`` (``file_path``).

        A file replaces the earlier one of its path; a malformed one leaves the
        path without rows.  A file that is now empty has no rows to show, so
        its path belongs in ``withdrawn``.  A run that stops early changes
        nothing, and a repeated run gives the same state.
        """
        fresh, paths = [], []
        if plan_rows is not None:
            fresh.append(flatten.snapshot_stops(feeds.accepted(plan_rows), keep=("file_path",)).withColumn("feed", F.lit("plan")))
            paths.append(plan_rows.select("file_path"))
        if change_rows is not None:
            fresh.append(flatten.messages(feeds.accepted(change_rows), keep=("file_path",)).withColumn("feed", F.lit("change")))
            paths.append(change_rows.select("file_path"))
        if withdrawn is not None:
            paths.append(withdrawn.select("file_path"))
        if not paths:
            return
        touched = cut_lineage(reduce(DataFrame.union, paths).distinct())
        snapshots = distinct_days(touched.select(_snapshot().alias("snapshot")), "snapshot")
        names = [*_columns(FILE_ROWS), "snapshot"]
        stored = self.table.read(snapshots).where(F.col("kind") == "files").select(*names)
        kept = join_checked(stored, touched, "file_path", "left_anti")
        rows = reduce(
            lambda a, b: a.unionByName(b, allowMissingColumns=True),
            [kept, *(f.withColumn("snapshot", _snapshot()) for f in fresh)],
        )
        rows = cut_lineage(rows.select(*names))
        files, sums = rows.withColumn("kind", F.lit("files")), _folder_sums(rows).withColumn("kind", F.lit("sums"))
        self.table.replace_days(files.unionByName(sums, allowMissingColumns=True), snapshots)

    def _daily(self, report: str) -> DataFrame:
        sums = self.table.read().where((F.col("kind") == "sums") & (F.col("report") == report))
        return sums.groupBy("station", "day").agg(
            F.sum("stops").alias("stops"), F.try_divide(F.sum("total_delay"), F.sum("delays")).alias("delay")
        )

    def average_daily_delay(self) -> DataFrame:
        """The daily delay report over all files now present."""
        return self._daily("delay").groupBy("station").agg(F.avg("delay").alias("average_daily_delay"))

    def average_peak_departures(self) -> DataFrame:
        """The peak departures report over all files now present."""
        return self._daily("peak").groupBy("station").agg(F.avg("stops").alias("avg_departures_peak_time"))
