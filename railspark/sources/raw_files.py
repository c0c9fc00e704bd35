"""Fetched files as rows (``file_path``, ``content``), parsed into the landed tables.

A feed document is parsed as a whole and strictly: one that is not well-formed,
or whose root is not ``timetable``, gives a single row with its text in
``bad_record`` and no stop.  Files without content give no rows.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from railspark import schemas
from railspark.functions import documents

# Executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(documents)

PLAN_SUFFIX, CHANGE_SUFFIX = "_timetable.xml", "_change.xml"
CATALOG_FILE = "catalog/station_data.json"
OVERRIDES_FILE = "catalog/station_manual_overrides.csv"


def read_folder(spark: SparkSession, root: str) -> DataFrame:
    """Every XML, JSON and CSV file below ``root``, with its path relative to ``root``."""
    files = spark.read.text(root, wholetext=True, recursiveFileLookup=True, pathGlobFilter="*.{xml,json,csv}")
    path = F.try_url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    # Feed files lie three folders deep, catalogue files one.
    relative = F.when(path.endswith(".xml"), F.substring_index(path, "/", -4)).otherwise(F.substring_index(path, "/", -2))
    return files.select(relative.alias("file_path"), F.col("value").alias("content"))


def _with_content(files: DataFrame) -> DataFrame:
    return files.where(F.col("content").rlike(r"\S"))


def feed_documents(files: DataFrame) -> DataFrame:
    """One row per feed document: feed, file_path, content and its parsed ``doc``, NULL for a malformed one."""
    document = StructType.fromDDL(f"station string, eva string, s array<{schemas.RAW_STOP}>")
    fields = documents.timetable_fields
    parse = F.udf(lambda content: fields(content, document), document)
    path = F.col("file_path")
    feed = F.when(path.endswith(PLAN_SUFFIX), "plan").when(path.endswith(CHANGE_SUFFIX), "change")
    return _with_content(files).where(feed.isNotNull()).select(feed.alias("feed"), path, "content", parse("content").alias("doc"))


def feed_stops(files: DataFrame) -> DataFrame:
    """One row per stop of every feed document: feed, file_path, station, eva, s, bad_record."""
    rows = feed_documents(files).select(
        "feed",
        "file_path",
        "doc.station",
        "doc.eva",
        F.explode_outer("doc.s").alias("s"),
        F.when(F.col("doc").isNull(), F.col("content")).alias("bad_record"),
    )
    return rows.where("s IS NOT NULL OR bad_record IS NOT NULL")


def _shaped(value: Column, dtype: DataType) -> Column:
    """``value`` with the fields of ``dtype`` alone."""
    if isinstance(dtype, ArrayType):
        return F.transform(value, lambda x: _shaped(x, dtype.elementType))
    if isinstance(dtype, StructType):
        return F.when(value.isNotNull(), F.struct(*[_shaped(value[f.name], f.dataType).alias(f.name) for f in dtype.fields]))
    return value


def feed_table(stops: DataFrame, feed: str) -> DataFrame:
    """The rows of one feed in the shape of its landed table."""
    schema = StructType.fromDDL(schemas.TABLES[f"{feed}_stops"])
    return stops.where(F.col("feed") == feed).select(*[_shaped(F.col(f.name), f.dataType).alias(f.name) for f in schema.fields])


def station_catalog(files: DataFrame) -> DataFrame:
    """The named entries of the catalogue's ``result`` list with their position; text that is not such a document is an error."""
    schema = StructType.fromDDL(schemas.STATION_CATALOG)
    entry = StructType([f for f in schema.fields if f.name != "catalog_pos"])
    found = F.from_json("content", StructType().add("result", ArrayType(entry)))["result"]
    wanted = (F.col("file_path") == CATALOG_FILE) & F.col("content").rlike(r"\S")
    # The condition stands in the check too, because Spark may run the check before the filter.
    error = F.raise_error(F.lit(f"{CATALOG_FILE} holds no result list"))
    checked = F.when(wanted & found.isNull(), error).otherwise(found)
    entries = files.where(wanted).select(F.posexplode(checked).alias("catalog_pos", "e"))
    return entries.where("e.name IS NOT NULL").select(F.col("catalog_pos").cast("bigint"), "e.*")


def name_overrides(files: DataFrame) -> DataFrame:
    """The records of the override list with their number."""
    records = documents.override_records
    parse = F.udf(lambda content: records(content), f"array<{StructType.fromDDL(schemas.NAME_OVERRIDES).simpleString()}>")
    of_list = _with_content(files.where(F.col("file_path") == OVERRIDES_FILE))
    rows = of_list.select(F.inline(parse("content")))
    return rows.where("xml_station_name IS NOT NULL AND matched_station IS NOT NULL")
