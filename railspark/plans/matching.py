"""Station name matching jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railspark.operators import matching
from railspark.plans import inputs
from railspark.sources import sinks, tables
from railspark.workspace import cut_lineage, table_path


def effective_overrides(spark: SparkSession, root: str) -> DataFrame:
    """One override target per feed name; the later line wins."""
    return matching.effective_overrides(tables.name_overrides(spark, root)).select(
        "xml_station_name", "matched_station"
    )


def dangling_override_targets(spark: SparkSession, root: str) -> DataFrame:
    """Effective overrides pointing at a name that is not in the catalogue."""
    return matching.dangling_override_targets(
        tables.name_overrides(spark, root), tables.station_catalog(spark, root)
    )


def best_catalog_match(spark: SparkSession, root: str) -> DataFrame:
    """Best catalogue name per feed name by similarity alone."""
    names = matching.feed_names(inputs.accepted_plan(spark, root))
    return matching.best_catalog_match(names, tables.station_catalog(spark, root))


def name_match_candidates(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The three best catalogue entries per feed name, for review."""
    names = matching.feed_names(inputs.accepted_plan(spark, root))
    return matching.match_candidates(names, tables.station_catalog(spark, root), k=k)


def match_station_names(spark: SparkSession, root: str, threshold: float = 70.0) -> DataFrame:
    """Replace the accepted name mapping; write names below the threshold as unmatched."""
    matches = cut_lineage(inputs.name_matches(spark, root))
    accepted, unmatched = matching.split_matches(matches, threshold)
    sinks.write_table_replace(unmatched, table_path(spark, "unmatched_station_names"))
    return sinks.write_table_replace(accepted, table_path(spark, "station_name_mapping"))


def station_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Feed spellings per matched catalogue name."""
    return matching.station_name_variants(inputs.accepted_mapping(spark, root))


# DuckDB statements of the results (over the landed tables as views) --------------------------------------------

EFFECTIVE_OVERRIDES_SQL = """
SELECT xml_station_name, arg_max(matched_station, line_no) AS matched_station
FROM name_overrides GROUP BY xml_station_name"""

DANGLING_OVERRIDE_TARGETS_SQL = """
SELECT line_no, xml_station_name, matched_station FROM (
  SELECT xml_station_name, max(line_no) AS line_no,
         arg_max(matched_station, line_no) AS matched_station
  FROM name_overrides GROUP BY xml_station_name)
WHERE matched_station NOT IN (SELECT name FROM station_catalog)"""
