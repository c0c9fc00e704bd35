"""Read fetched feed XML files into the landed row shape, and write them back.

A fetched file is one ``<timetable station=".." eva="..">`` document with
``<s>`` stop elements.  Reading produces one row per ``<s>`` with
``file_path`` (``<feed>/<snapshot_range>/<snapshot_time>/<file>``),
``station``, ``eva``, the stop struct ``s`` and ``bad_record`` — the same
shape as the landed ``plan_stops`` and ``change_stops`` tables, so every
operator runs unchanged on raw files.

Spark's XML reader keeps attributes under a ``_`` prefix and elements under
their names; the schema used for reading is derived from the landed schema by
that rule, and the parsed struct is cast back by position.  Repeated elements
(``tl``, ``ar``, ``dp``, ``m``, ``conn``, ``hd``) are declared as arrays,
because a repeated element read as a struct would keep only the last one.
A document that cannot be parsed yields one row with ``s`` NULL and the raw
text in ``bad_record``, which rejects its whole file downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from railspark import schemas

ATTRIBUTE_PREFIX = "_"
FEED_GLOBS = {"plan": "*timetable.xml", "change": "*change.xml"}


def _xml_type(dtype: DataType) -> DataType:
    """The XML-reader type of a landed type: scalar fields become ``_``-prefixed attributes."""
    if isinstance(dtype, StructType):
        return StructType(
            [
                StructField(
                    f.name if isinstance(f.dataType, (ArrayType, StructType)) else ATTRIBUTE_PREFIX + f.name,
                    _xml_type(f.dataType),
                    True,
                )
                for f in dtype.fields
            ]
        )
    if isinstance(dtype, ArrayType):
        return ArrayType(_xml_type(dtype.elementType), True)
    return dtype


def _landed_stop_type(feed: str) -> StructType:
    ddl = schemas.PLAN_STOPS if feed == "plan" else schemas.CHANGE_STOPS
    return StructType.fromDDL(ddl)["s"].dataType


def document_schema(feed: str) -> StructType:
    """Schema of one ``<timetable>`` document as read with ``rowTag=timetable``."""
    return StructType(
        [
            StructField(ATTRIBUTE_PREFIX + "station", StringType(), True),
            StructField(ATTRIBUTE_PREFIX + "eva", StringType(), True),
            StructField(ATTRIBUTE_PREFIX + "file", StringType(), True),
            StructField("s", ArrayType(_xml_type(_landed_stop_type(feed)), True), True),
            StructField("_corrupt_record", StringType(), True),
        ]
    )


def _relative_path(feed: str):
    """``<feed>/<range>/<time>/<file>`` from the file URI (spaces and ``+`` kept).

    Compacted documents name their fetched file themselves, and their folders
    carry the names of the partition columns.
    """
    uri = F.col("_metadata.file_path")
    decoded = F.try_url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    folder = F.regexp_replace(F.regexp_extract(decoded, r"([^/]+/[^/]+/)[^/]+$", 1), "snapshot_(range|time)=", "")
    file = F.coalesce(F.col(ATTRIBUTE_PREFIX + "file"), F.substring_index(decoded, "/", -1))
    return F.concat(F.lit(feed + "/"), folder, file)


def read_feed_xml(
    spark: SparkSession,
    root: str,
    feed: str = "plan",
    glob: str | None = None,
    recursive: bool = True,
    mode: str = "PERMISSIVE",
) -> DataFrame:
    """Read every matching XML file under ``root``, gzipped or not, into landed feed rows.

    ``root`` holds ``<snapshot_range>/<snapshot_time>/<file>``.  ``mode`` is
    ``PERMISSIVE`` (keep malformed documents as bad records) or ``FAILFAST``
    (abort on the first malformed document).
    """
    reader = (
        spark.read.format("xml")
        .schema(document_schema(feed))
        .option("rowTag", "timetable")
        .option("attributePrefix", ATTRIBUTE_PREFIX)
        .option("ignoreSurroundingSpaces", "false")
        .option("mode", mode)
        .option("columnNameOfCorruptRecord", "_corrupt_record")
        .option("pathGlobFilter", (glob or FEED_GLOBS[feed]) + "{,.gz}")
        .option("recursiveFileLookup", str(recursive).lower())
    )
    docs = reader.load(root)
    stop_type = _landed_stop_type(feed)
    rows = docs.select(
        _relative_path(feed).alias("file_path"),
        F.col(ATTRIBUTE_PREFIX + "station").alias("station"),
        F.col(ATTRIBUTE_PREFIX + "eva").alias("eva"),
        F.explode_outer("s").alias("s"),
        F.col("_corrupt_record").alias("bad_record"),
    )
    return rows.where(F.col("s").isNotNull() | F.col("bad_record").isNotNull()).select(
        "file_path", "station", "eva", F.col("s").cast(stop_type).alias("s"), "bad_record"
    )


def read_plan_xml(spark: SparkSession, root: str, glob: str = "*timetable.xml") -> DataFrame:
    return read_feed_xml(spark, root, "plan", glob)


def read_change_xml(spark: SparkSession, root: str, glob: str = "*change.xml") -> DataFrame:
    return read_feed_xml(spark, root, "change", glob)


def read_one_snapshot(
    spark: SparkSession, root: str, snapshot_range: str, snapshot_time: str, feed: str = "plan"
) -> DataFrame:
    """Every ``.xml`` file directly inside one snapshot folder (no recursion)."""
    folder = f"{root.rstrip('/')}/{snapshot_range}/{snapshot_time}"
    return read_feed_xml(spark, folder, feed, glob="*.xml", recursive=False)


def write_feed_documents(rows: DataFrame, out: str) -> None:
    """Write feed rows back as ``<timetable>`` documents, one per fetched file.

    Documents are grouped by file path (one fetched file is one document)
    and written partitioned by snapshot folder, many documents per file.
    ``out`` must not exist yet; nothing already there is replaced.
    """
    s_type = _xml_type(rows.schema["s"].dataType)
    docs = (
        rows.where(F.col("s").isNotNull())
        .groupBy("file_path")
        .agg(
            F.first("station").alias(ATTRIBUTE_PREFIX + "station"),
            F.first("eva").alias(ATTRIBUTE_PREFIX + "eva"),
            F.collect_list(F.col("s").cast(s_type)).alias("s"),
        )
        .withColumn("snapshot_range", F.split_part("file_path", F.lit("/"), F.lit(2)))
        .withColumn("snapshot_time", F.split_part("file_path", F.lit("/"), F.lit(3)))
        .drop("file_path")
    )
    (
        docs.write.mode("errorifexists")
        .format("xml")
        .option("rowTag", "timetable")
        .option("attributePrefix", ATTRIBUTE_PREFIX)
        .partitionBy("snapshot_range", "snapshot_time")
        .save(out)
    )
