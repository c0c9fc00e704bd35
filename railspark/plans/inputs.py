"""Shared inputs of the jobs: accepted feed rows and derived tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railspark.operators import matching, movements, stations, status
from railspark.operators.flatten import messages, snapshot_stops as flatten_snapshot_stops
from railspark.sources import feeds, tables
from railspark.workspace import cut_lineage


def accepted_plan(spark: SparkSession, root: str) -> DataFrame:
    """Plan rows of files without unparseable records."""
    return feeds.accepted(tables.plan_stops(spark, root))


def accepted_changes(spark: SparkSession, root: str) -> DataFrame:
    """Change rows of files without unparseable records."""
    return feeds.accepted(tables.change_stops(spark, root))


def stations_table(spark: SparkSession, root: str) -> DataFrame:
    return stations.flatten_stations(tables.station_catalog(spark, root))


def latest_plan(spark: SparkSession, root: str) -> DataFrame:
    """One row per planned stop, for analyses that need no actual times."""
    return status.latest_plan(accepted_plan(spark, root))


def stop_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return status.stop_outcomes(accepted_plan(spark, root), accepted_changes(spark, root))


def name_matches(spark: SparkSession, root: str, plan: DataFrame | None = None) -> DataFrame:
    """Every distinct feed name with its override or best-similarity match (no threshold)."""
    plan = accepted_plan(spark, root) if plan is None else plan
    return matching.match_with_overrides(
        matching.feed_names(plan),
        tables.station_catalog(spark, root),
        tables.name_overrides(spark, root),
    )


def accepted_mapping(spark: SparkSession, root: str, plan: DataFrame | None = None) -> DataFrame:
    accepted, _ = matching.split_matches(name_matches(spark, root, plan))
    return accepted


def movements_table(spark: SparkSession, root: str) -> DataFrame:
    """Movements computed lazily (no table written)."""
    plan = accepted_plan(spark, root)
    mapping = cut_lineage(accepted_mapping(spark, root, plan))
    return movements.build_movements(plan, accepted_changes(spark, root), mapping)


def snapshot_stops(spark: SparkSession, root: str) -> DataFrame:
    return flatten_snapshot_stops(accepted_plan(spark, root))


def stop_messages(spark: SparkSession, root: str) -> DataFrame:
    return messages(accepted_changes(spark, root))


def enriched_stops(spark: SparkSession, root: str) -> DataFrame:
    """Enriched stops computed lazily, so report filters reach both scans."""
    return movements.enrich_with_messages(snapshot_stops(spark, root), stop_messages(spark, root))


# DuckDB statement fragments shared by the queries ---------------------


def sql_compact_time(expr: str) -> str:
    """A compact time as a timestamp in DuckDB: ten digits, 20yy, a real time, else NULL."""
    return (
        f"(CASE WHEN regexp_full_match({expr}, '[0-9]{{10}}') "
        f"THEN try_strptime('20' || {expr}, '%Y%m%d%H%M') END)"
    )


SQL_ACCEPTED = """
plan_ok AS (
  SELECT * FROM plan_stops
  WHERE file_path NOT IN (SELECT file_path FROM plan_stops WHERE bad_record IS NOT NULL)),
change_ok AS (
  SELECT * FROM change_stops
  WHERE file_path NOT IN (SELECT file_path FROM change_stops WHERE bad_record IS NOT NULL))"""


def _desc(cols: str) -> str:
    return ", ".join(f"{c.strip()} DESC NULLS LAST" for c in cols.split(","))


SQL_OUTCOMES = SQL_ACCEPTED + f""",
plan_rows AS (
  SELECT s.id AS stop_id, split_part(file_path, '/', 3) AS snap, file_path, station,
         nullif(s.tl[1].c, '') AS train_type, nullif(s.tl[1].n, '') AS train_number,
         coalesce(nullif(s.dp[1].l, ''), nullif(s.ar[1].l, '')) AS line,
         {sql_compact_time("nullif(s.ar[1].pt, '')")} AS planned_arrival,
         {sql_compact_time("nullif(s.dp[1].pt, '')")} AS planned_departure,
         coalesce(nullif(s.dp[1].pp, ''), nullif(s.ar[1].pp, '')) AS planned_platform
  FROM plan_ok WHERE s.id IS NOT NULL),
plan_latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY stop_id ORDER BY {_desc(
        "snap, file_path, station, train_type, train_number, line, planned_arrival, "
        "planned_departure, planned_platform")}) AS rn
    FROM plan_rows) WHERE rn = 1),
status_rows AS (
  SELECT s.id AS stop_id, station, split_part(file_path, '/', 3) AS snapshot_time, file_path,
         nullif(s.ar[1].ct, '') AS arrival_time_actual,
         nullif(s.dp[1].ct, '') AS departure_time_actual,
         coalesce(s.ar[1].cs = 'c', false) AS arrival_canceled,
         coalesce(s.dp[1].cs = 'c', false) AS departure_canceled,
         coalesce(nullif(s.dp[1].cp, ''), nullif(s.ar[1].cp, '')) AS changed_platform
  FROM change_ok WHERE s.id IS NOT NULL),
status_latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY stop_id ORDER BY {_desc(
        "snapshot_time, file_path, station, arrival_time_actual, departure_time_actual, "
        "arrival_canceled, departure_canceled, changed_platform")}) AS rn
    FROM status_rows) WHERE rn = 1),
outcomes AS (
  SELECT p.stop_id, p.station, p.train_type, p.train_number, p.line,
         p.planned_arrival, p.planned_departure, p.planned_platform,
         {sql_compact_time("l.arrival_time_actual")} AS actual_arrival,
         {sql_compact_time("l.departure_time_actual")} AS actual_departure,
         coalesce(l.arrival_canceled, false) AS arrival_canceled,
         coalesce(l.departure_canceled, false) AS departure_canceled,
         l.changed_platform,
         date_diff('minute', p.planned_arrival, {sql_compact_time("l.arrival_time_actual")})::DOUBLE
           AS arrival_delay,
         date_diff('minute', p.planned_departure, {sql_compact_time("l.departure_time_actual")})::DOUBLE
           AS departure_delay
  FROM plan_latest p LEFT JOIN status_latest l USING (stop_id))"""
