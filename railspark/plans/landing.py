"""From fetched raw files to the landed tables, and on to movements and reports.

``raw_files`` holds one row per fetched file: its path and its whole text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railspark import schemas
from railspark.operators import compaction, matching, movements, reports
from railspark.plans import inputs
from railspark.sources import raw_files, sinks
from railspark.sources.tables import table_location
from railspark.workspace import cut_lineage, run_path, table_path


def _read_raw_files(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(schemas.RAW_FILES).parquet(table_location(root, "raw_files"))


def _land(files: DataFrame, folder: str, mode: str = "errorifexists") -> DataFrame:
    """Write the four tables and the list of rejected files under ``folder``; return the stored stops of both feeds."""
    spark = files.sparkSession

    def store(df: DataFrame, name: str) -> DataFrame:
        df.write.mode(mode).parquet(table_location(folder, name))
        return spark.read.schema(df.schema).parquet(table_location(folder, name))

    # Documents are parsed once; both feed tables are cut from the stored stops.
    stops = store(raw_files.feed_stops(files), "raw_stops")
    for feed in ("plan", "change"):
        store(raw_files.feed_table(stops, feed), f"{feed}_stops")
    store(raw_files.station_catalog(files), "station_catalog")
    store(raw_files.name_overrides(files), "name_overrides")
    store(stops.where("bad_record IS NOT NULL").select("feed", "file_path"), "rejected_files")
    return stops


def _listed(stops: DataFrame) -> DataFrame:
    """The accepted stops with the first train label, arrival and departure of each."""
    events = [
        F.get(f"s.{event}", F.lit(0))[name].alias(f"{event}_{name}")
        for event in ("ar", "dp")
        for name in ("pt", "pp", "ppth", "ct", "cs")
    ]
    return stops.where("s IS NOT NULL").select(
        "feed",
        "file_path",
        "station",
        "eva",
        F.col("s.id").alias("stop_id"),
        F.get("s.tl", F.lit(0))["c"].alias("train_type"),
        F.get("s.tl", F.lit(0))["n"].alias("train_number"),
        *events,
        F.coalesce(F.when(F.col("s.m").isNotNull(), F.size("s.m")), F.lit(0)).cast("bigint").alias("messages"),
    )


def land_raw_files(spark: SparkSession, root: str) -> DataFrame:
    """Replace the landed tables in the warehouse by those of ``raw_files``; return every accepted stop.

    The folder ``landed`` of the warehouse can then be the root of every other job.
    """
    return _listed(_land(_read_raw_files(spark, root), table_path(spark, "landed"), "overwrite"))


def land_folder(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The same for a folder of fetched files.

    ``root`` holds ``plan``, ``change`` and ``catalog``.  The tables go to
    ``folder``, which must not hold any yet, or replace those in the warehouse.
    """
    files = raw_files.read_folder(spark, root)
    landed = _land(files, folder) if folder else _land(files, table_path(spark, "landed"), "overwrite")
    return _listed(landed)


def raw_files_to_movements(spark: SparkSession, root: str, threshold: float = 70.0) -> DataFrame:
    """Land ``raw_files``, match station names, and replace the movements table by the result.

    Names below the threshold are written as a list of unmatched names.
    """
    landed = run_path(spark, "raw_files_to_movements")
    _land(_read_raw_files(spark, root), landed)
    accepted, unmatched = matching.split_matches(cut_lineage(inputs.name_matches(spark, landed)), threshold)
    sinks.write_table_replace(unmatched, table_path(spark, "unmatched_station_names"))
    rows = movements.build_movements(inputs.accepted_plan(spark, landed), inputs.accepted_changes(spark, landed), accepted)
    return sinks.write_table_replace(rows, table_path(spark, "movements"))


def raw_files_to_station_reports(spark: SparkSession, root: str) -> DataFrame:
    """Land ``raw_files``, store the stops with their messages, and write both station reports from that store.

    One row per station in either report; a station that a report does not list has no value there.
    """
    landed = run_path(spark, "raw_files_to_station_reports")
    _land(_read_raw_files(spark, root), landed)
    stored = sinks.write_snapshot_parquet(inputs.enriched_stops(spark, landed), table_path(spark, "enriched_stops"))
    delay = sinks.write_report_parquet(reports.average_daily_delay(stored), table_path(spark, "report_average_daily_delay"))
    peak = sinks.write_report_parquet(reports.average_peak_departures(stored), table_path(spark, "report_peak_departures"))
    return reports.side_by_side(delay, peak)


def compact_raw_documents(spark: SparkSession, root: str, profile: str = "analytic") -> DataFrame:
    """Replace the compacted documents in the warehouse by those of ``raw_files``; return what they hold.

    Each accepted file gives one document with the fields of ``profile``.  One
    row per arrival, departure, connection and ``hd`` element, read from the
    stored documents.
    """
    parsed = raw_files.feed_documents(_read_raw_files(spark, root)).where("doc IS NOT NULL").drop("content")
    documents = cut_lineage(parsed)
    stored = []
    for feed in ("plan", "change"):
        folder = f"{table_path(spark, 'compacted_documents')}/feed={feed}"
        pruned = compaction.pruned_raw_documents(documents.where(F.col("feed") == feed), profile)
        compaction.write_xml_corpus(pruned, folder, "overwrite", compression="gzip")
        stored.append(compaction.stored_elements(spark, folder, feed))
    return stored[0].unionByName(stored[1])
