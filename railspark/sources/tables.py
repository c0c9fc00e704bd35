"""Read the landed input tables with their explicit schemas.

``root`` is a folder holding ``<name>.parquet`` for each table (a file or a
folder of part files).  Column pruning and filters reach the Parquet scan, so
an operator that needs two columns reads two columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railspark import schemas


def table_location(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table by name with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_location(root, name))


def plan_stops(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "plan_stops")


def change_stops(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "change_stops")


def station_catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "station_catalog")


def name_overrides(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "name_overrides")
