"""Loaders: stations, snapshot datasets, messages, stop details and enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railspark import schemas
from railspark.operators import compaction, flatten, movements
from railspark.plans import inputs
from railspark.sources import feeds, sinks, tables
from railspark.workspace import run_path, table_path


def ingest_station_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Replace the stations table: one row per station and main EVA entry."""
    return sinks.write_table_replace(inputs.stations_table(spark, root), table_path(spark, "stations"))


def rejected_files(spark: SparkSession, root: str) -> DataFrame:
    """Malformed files of both feeds with their bad and total row counts."""
    plan = feeds.rejected_files(tables.plan_stops(spark, root), "plan")
    change = feeds.rejected_files(tables.change_stops(spark, root), "change")
    return plan.unionByName(change)


def load_plan_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Write the plan snapshot dataset (partitioned by folder) and list rejected files."""
    raw = tables.plan_stops(spark, root)
    sinks.write_table_replace(
        feeds.rejected_files(raw, "plan"), table_path(spark, "plan_rejected_files")
    )
    stops = flatten.snapshot_stops(feeds.accepted(raw))
    return sinks.write_snapshot_parquet(stops, table_path(spark, "plan_snapshots"))


def load_change_messages(spark: SparkSession, root: str) -> DataFrame:
    """Write the stop-level message dataset, partitioned by snapshot folder."""
    raw = tables.change_stops(spark, root)
    sinks.write_table_replace(
        feeds.rejected_files(raw, "change"), table_path(spark, "change_rejected_files")
    )
    msgs = flatten.messages(feeds.accepted(raw))
    return sinks.write_snapshot_parquet(msgs, table_path(spark, "change_messages"))


def load_stop_details(spark: SparkSession, root: str) -> DataFrame:
    """Replace the stop details table from accepted plan files."""
    details = flatten.stop_details(inputs.accepted_plan(spark, root))
    return sinks.write_table_replace(details, table_path(spark, "stop_details"))


def load_change_stop_details(spark: SparkSession, root: str) -> DataFrame:
    """Replace the change stop details table (same flattening over change files)."""
    details = flatten.stop_details(inputs.accepted_changes(spark, root))
    return sinks.write_table_replace(details, table_path(spark, "change_stop_details"))


def enrich_stops_with_messages(spark: SparkSession, root: str) -> DataFrame:
    """Write planned stops joined to their same-snapshot messages, partitioned by folder."""
    enriched = movements.enrich_with_messages(
        inputs.snapshot_stops(spark, root), inputs.stop_messages(spark, root)
    )
    return sinks.write_snapshot_parquet(enriched, table_path(spark, "enriched_stops"))


def read_enriched(spark: SparkSession) -> DataFrame:
    """The stored enriched dataset, with its partition columns kept as text."""
    schema = schemas.SNAPSHOT_STOPS + ", " + ", ".join(
        f"{c} string"
        for c in ("message_id", "message_code", "message_type", "message_category", "message_timestamp")
    )
    return sinks.read_parquet_dataset(spark, table_path(spark, "enriched_stops"), schema)


def compact_feed_corpus(
    spark: SparkSession, root: str, profile: str = "analytic", out: str | None = None
) -> DataFrame:
    """Write both feeds as pruned XML documents, gzipped; return the minimal-profile rows.

    The feeds go to ``feed=plan`` and ``feed=change`` under ``out`` (default: a
    fresh folder of the warehouse), which must not hold them yet.
    """
    target = out or run_path(spark, f"compact_corpus_{profile}")
    plan, change = inputs.accepted_plan(spark, root), inputs.accepted_changes(spark, root)
    for feed, rows in (("plan", plan), ("change", change)):
        documents = compaction.pruned_documents(rows, profile)
        compaction.write_xml_corpus(documents, f"{target}/feed={feed}", compression="gzip")
    return compaction.minimal_rows(plan).unionByName(compaction.minimal_rows(change))


# DuckDB statements of the results (over the landed tables as views) --------------------------------------------

_WITH = "WITH" + inputs.SQL_ACCEPTED

SQL_SNAPSHOT_STOPS = """
stops AS (
  SELECT station, s.id AS stop_id, nullif(s.tl[1].c, '') AS train_type,
         nullif(s.tl[1].n, '') AS train_number, nullif(s.ar[1].pt, '') AS arrival_time,
         nullif(s.ar[1].pp, '') AS arrival_platform, nullif(s.dp[1].pt, '') AS departure_time,
         nullif(s.dp[1].pp, '') AS departure_platform,
         split_part(file_path, '/', 2) AS snapshot_range, split_part(file_path, '/', 3) AS snapshot_time
  FROM plan_ok),
msgs AS (
  SELECT station, stop_id, nullif(mm.id, '') AS message_id, nullif(mm.c, '') AS message_code,
         nullif(mm.t, '') AS message_type, nullif(mm.cat, '') AS message_category,
         nullif(mm.ts, '') AS message_timestamp, snapshot_range, snapshot_time
  FROM (SELECT station, s.id AS stop_id, unnest(s.m) AS mm,
               split_part(file_path, '/', 2) AS snapshot_range,
               split_part(file_path, '/', 3) AS snapshot_time
        FROM change_ok)),
enriched AS (
  SELECT stops.*, msgs.message_id, msgs.message_code, msgs.message_type, msgs.message_category,
         msgs.message_timestamp
  FROM stops LEFT JOIN msgs
    ON stops.station = msgs.station AND stops.stop_id = msgs.stop_id
   AND stops.snapshot_range = msgs.snapshot_range AND stops.snapshot_time = msgs.snapshot_time)"""

_WITH_STOPS = _WITH + "," + SQL_SNAPSHOT_STOPS

REJECTED_FILES_SQL = """
SELECT 'plan' AS feed, file_path, count(*) FILTER (WHERE bad_record IS NOT NULL) AS bad_records,
       count(*) AS total_rows
FROM plan_stops GROUP BY file_path HAVING bad_records > 0
UNION ALL
SELECT 'change', file_path, count(*) FILTER (WHERE bad_record IS NOT NULL), count(*)
FROM change_stops GROUP BY file_path HAVING count(*) FILTER (WHERE bad_record IS NOT NULL) > 0"""

LOAD_PLAN_SNAPSHOTS_SQL = _WITH_STOPS + """
SELECT * FROM stops"""

LOAD_CHANGE_MESSAGES_SQL = _WITH_STOPS + """
SELECT * FROM msgs"""

ENRICH_STOPS_WITH_MESSAGES_SQL = _WITH_STOPS + """
SELECT * FROM enriched"""

_DETAILS = """
SELECT station AS station_name, s.id AS stop_id, nullif(s.tl[1].c, '') AS train_type,
       nullif(s.tl[1].n, '') AS train_number, nullif(s.ar[1].pt, '') AS arrival_time,
       nullif(s.dp[1].pt, '') AS departure_time, {ar_pp} AS arrival_platform,
       {dp_pp} AS departure_platform, {ar_path} AS arrival_path, {dp_path} AS departure_path
FROM {table}"""

LOAD_STOP_DETAILS_SQL = _WITH + _DETAILS.format(
    ar_pp="nullif(s.ar[1].pp, '')",
    dp_pp="nullif(s.dp[1].pp, '')",
    ar_path="nullif(s.ar[1].ppth, '')",
    dp_path="nullif(s.dp[1].ppth, '')",
    table="plan_ok",
)

LOAD_CHANGE_STOP_DETAILS_SQL = _WITH + _DETAILS.format(
    ar_pp="NULL::VARCHAR", dp_pp="NULL::VARCHAR", ar_path="NULL::VARCHAR", dp_path="NULL::VARCHAR",
    table="change_ok",
)

COMPACT_FEED_CORPUS_SQL = _WITH + """
SELECT split_part(file_path, '/', 1) AS feed, file_path, station, s.id AS stop_id,
       CASE WHEN s.ar[1] IS NOT NULL THEN '' END AS ar_clt,
       CASE WHEN s.ar[1] IS NOT NULL THEN '' END AS ar_ct,
       CASE WHEN s.ar[1] IS NOT NULL THEN coalesce(s.ar[1].pt, '') END AS ar_pt,
       CASE WHEN s.dp[1] IS NOT NULL THEN '' END AS dp_clt,
       CASE WHEN s.dp[1] IS NOT NULL THEN '' END AS dp_ct,
       CASE WHEN s.dp[1] IS NOT NULL THEN coalesce(s.dp[1].pt, '') END AS dp_pt
FROM plan_ok
UNION ALL
SELECT split_part(file_path, '/', 1), file_path, station, s.id,
       CASE WHEN s.ar[1] IS NOT NULL THEN coalesce(s.ar[1].clt, '') END,
       CASE WHEN s.ar[1] IS NOT NULL THEN coalesce(s.ar[1].ct, '') END,
       CASE WHEN s.ar[1] IS NOT NULL THEN coalesce(s.ar[1].pt, '') END,
       CASE WHEN s.dp[1] IS NOT NULL THEN coalesce(s.dp[1].clt, '') END,
       CASE WHEN s.dp[1] IS NOT NULL THEN coalesce(s.dp[1].ct, '') END,
       CASE WHEN s.dp[1] IS NOT NULL THEN coalesce(s.dp[1].pt, '') END
FROM change_ok"""
