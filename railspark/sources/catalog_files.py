"""Read the station catalogue (one JSON document) and the override list (CSV).

Both produce the shape of the landed ``station_catalog`` and
``name_overrides`` tables, so the same operators run on either source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from railspark import schemas


def _entry_type() -> StructType:
    fields = [f for f in StructType.fromDDL(schemas.STATION_CATALOG).fields if f.name != "catalog_pos"]
    return StructType(fields)


def read_station_catalog(spark: SparkSession, path: str) -> DataFrame:
    """One row per entry of the document's ``result`` list, with its list position.

    The position breaks ties in name matching (earlier entries win), so it is
    kept as ``catalog_pos``.
    """
    doc_schema = StructType.fromDDL(f"result array<{_entry_type().simpleString()}>")
    docs = spark.read.schema(doc_schema).option("multiLine", "true").option("mode", "FAILFAST").json(path)
    entries = docs.select(F.posexplode("result").alias("catalog_pos", "e"))
    return entries.select(F.col("catalog_pos").cast("bigint"), "e.*")


def read_overrides_csv(spark: SparkSession, path: str) -> DataFrame:
    """The override list with the line number of each data row (the header is line 1).

    ``multiLine`` keeps each file in one split, so the order of rows within
    the split is the order of lines; a window per file numbers them.
    """
    rows = (
        spark.read.schema("xml_station_name string, matched_station string")
        .option("header", "true")
        .option("multiLine", "true")
        .csv(path)
        .withColumn("_file", F.col("_metadata.file_path"))
        .withColumn("_ord", F.monotonically_increasing_id())
    )
    line = F.row_number().over(Window.partitionBy("_file").orderBy("_ord")) + F.lit(1)
    return rows.select(line.cast("bigint").alias("line_no"), "xml_station_name", "matched_station")
