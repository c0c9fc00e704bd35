"""Prune feed documents to a field whitelist and write them back as XML.

Two profiles:

* ``minimal`` keeps the station, stop ids and the ``clt``, ``ct`` and ``pt``
  attributes of arrivals and departures (written as ``""`` when absent), the
  timestamp of connections and the times of ``hd`` elements;
* ``analytic`` (the default) also keeps every field the reports and loaders
  read: train labels, platforms, paths, lines, statuses, changed platforms
  and messages.

``conn`` and ``hd`` keep their own element names.  Every fetched file stays
one ``<timetable>`` document with its station; the analytic profile also keeps
``eva`` and the file's name, so that ``read_feed_xml`` gives the rows back.
Many documents share an output file, partitioned by snapshot folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from railspark.operators.flatten import first
from railspark.sources.feeds import feed_of, snapshot_range, snapshot_time

PROFILES = ("minimal", "analytic")
MINIMAL_COLUMNS = [
    "feed", "file_path", "station", "stop_id",
    "ar_clt", "ar_ct", "ar_pt", "dp_clt", "dp_ct", "dp_pt",
]


def _field(element: Column, name: str, fields: set[str]) -> Column:
    return element.getField(name) if name in fields else F.lit(None).cast("string")


def _event_fields(rows: DataFrame, which: str) -> set[str]:
    return set(rows.schema["s"].dataType[which].dataType.elementType.fieldNames())


def _time_attrs(element: Column, fields: set[str]) -> list[Column]:
    """``clt``, ``ct`` and ``pt`` of an element, ``""`` when the element exists but the value does not."""
    return [
        F.when(element.isNotNull(), F.coalesce(_field(element, a, fields), F.lit(""))).alias(f"_{a}")
        for a in ("clt", "ct", "pt")
    ]


def minimal_rows(rows: DataFrame) -> DataFrame:
    """The minimal profile as flat rows: feed, file, station, stop id and the six time attributes."""
    ar, dp = first("s.ar"), first("s.dp")
    ar_f, dp_f = _event_fields(rows, "ar"), _event_fields(rows, "dp")
    cols = []
    for prefix, element, fields in (("ar", ar, ar_f), ("dp", dp, dp_f)):
        for a in ("clt", "ct", "pt"):
            cols.append(
                F.when(element.isNotNull(), F.coalesce(_field(element, a, fields), F.lit(""))).alias(
                    f"{prefix}_{a}"
                )
            )
    return rows.select(
        feed_of().alias("feed"), "file_path", "station", F.col("s.id").alias("stop_id"), *cols
    )


def _pruned_stop(s: Column, stop: StructType, profile: str, fill: bool = False) -> Column:
    """A stop with the profile's fields alone; ``fill`` writes ids and times that it lacks as ``""`` everywhere."""
    if profile not in PROFILES:
        raise ValueError(f"unknown profile {profile!r}; use one of {PROFILES}")

    def value(x: Column, name: str) -> Column:
        return F.coalesce(x[name], F.lit("")) if fill else x[name]

    def event(which: str) -> Column:
        fields = set(stop[which].dataType.elementType.fieldNames())
        keep = ["pp", "ppth", "l", "cs", "cp", "cpth"] if profile == "analytic" else []

        def one(x: Column) -> Column:
            parts = _time_attrs(x, fields) + [x.getField(k).alias(f"_{k}") for k in keep if k in fields]
            if profile == "analytic" and "m" in fields:
                parts.append(_messages(x.getField("m")).alias("m"))
            return F.struct(*parts)

        return F.transform(s[which], one).alias(which)

    parts, names = [value(s, "id").alias("_id")], stop.fieldNames()
    if profile == "analytic":
        parts.append(F.transform(s["tl"], lambda t: F.struct(t["c"].alias("_c"), t["n"].alias("_n"))).alias("tl"))
        if "m" in names:
            parts.append(_messages(s["m"]).alias("m"))
    parts += [event("ar"), event("dp")]
    if "conn" in names:
        parts.append(F.transform(s["conn"], lambda c: F.struct(value(c, "ts").alias("_ts"))).alias("conn"))
    if "hd" in names:
        hd = F.transform(s["hd"], lambda h: F.struct(value(h, "ar").alias("_ar"), value(h, "dp").alias("_dp")))
        parts.append(hd.alias("hd"))
    return F.struct(*parts)


def pruned_documents(rows: DataFrame, profile: str = "analytic") -> DataFrame:
    """One ``<timetable>`` document per fetched file, its stops pruned to the profile's fields.

    Paths begin with their snapshot folder, so ranges of paths bring the stops
    of a file together and leave each folder to few tasks: the stops are
    shuffled once for both grouping and writing.  The number of tasks is given,
    because adaptive execution would merge them until documents spill.
    """
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    header = {"_station": F.col("station")}
    if profile == "analytic":
        header |= {"_eva": F.col("eva"), "_file": F.substring_index("file_path", "/", -1)}
    return (
        rows.select("file_path", "station", "eva", _pruned_stop(F.col("s"), rows.schema["s"].dataType, profile).alias("s"))
        .repartitionByRange(tasks, "file_path")
        .groupBy("file_path", "station", "eva")
        .agg(F.collect_list("s").alias("s"))
        .select(
            snapshot_range().alias("snapshot_range"),
            snapshot_time().alias("snapshot_time"),
            *[value.alias(name) for name, value in header.items()],
            "s",
        )
    )


def pruned_raw_documents(documents: DataFrame, profile: str = "analytic") -> DataFrame:
    """The same for parsed documents (``file_path``, ``doc``), which stay whole and in order.

    Every document names its file; one without stops stays as an empty one.
    """
    stop = documents.schema["doc"].dataType["s"].dataType.elementType
    eva = [F.col("doc.eva").alias("_eva")] if profile == "analytic" else []
    return documents.select(
        snapshot_range().alias("snapshot_range"),
        snapshot_time().alias("snapshot_time"),
        F.coalesce("doc.station", F.lit("")).alias("_station"),
        *eva,
        F.substring_index("file_path", "/", -1).alias("_file"),
        F.transform("doc.s", lambda s: _pruned_stop(s, stop, profile, fill=True)).alias("s"),
    ).hint("rebalance", "snapshot_range", "snapshot_time")


#: Elements of a stop that every profile keeps, with their attributes.
KEPT = {"ar": ("clt", "ct", "pt"), "dp": ("clt", "ct", "pt"), "conn": ("ts",), "hd": ("ar", "dp")}


def stored_elements(spark: SparkSession, corpus: str, feed: str) -> DataFrame:
    """Read the documents of one feed back: one row per kept element, and one for a stop without any."""
    kept = ",".join(f"{e}:array<struct<{','.join(f'_{a}:string' for a in names)}>>" for e, names in KEPT.items())
    schema = f"_station string, _file string, s array<struct<_id:string,{kept}>>, snapshot_range string, snapshot_time string"
    docs = (
        spark.read.format("xml").schema(schema).option("rowTag", "timetable").option("ignoreSurroundingSpaces", "false").load(corpus)
    )
    attributes = list(dict.fromkeys(a for names in KEPT.values() for a in names))

    def elements(element: str, names: tuple[str, ...]) -> Column:
        def one(x: Column) -> Column:
            values = [(x[f"_{a}"] if a in names else F.lit(None).cast("string")).alias(a) for a in attributes]
            return F.struct(F.lit(element).alias("element"), *values)

        return F.transform(f"s.{element}", one)

    stops = docs.select(
        F.concat_ws("/", F.lit(feed), "snapshot_range", "snapshot_time", "_file").alias("file_path"),
        F.col("_station").alias("station"),
        F.explode("s").alias("s"),
    )
    lists = F.flatten(F.array_compact(F.array(*[elements(e, names) for e, names in KEPT.items()])))
    found = stops.select("file_path", "station", F.col("s._id").alias("stop_id"), F.explode_outer(lists).alias("e"))
    return found.select("file_path", "station", "stop_id", "e.element", *[f"e.{a}" for a in attributes])


def _messages(items: Column) -> Column:
    return F.transform(
        items,
        lambda m: F.struct(
            *[m.getField(k).alias(f"_{k}") for k in ("id", "t", "c", "cat", "ts", "from", "to")]
        ),
    )


def write_xml_corpus(
    docs: DataFrame, out: str, mode: str = "errorifexists", compression: str = "none"
) -> None:
    """Write the pruned documents of one feed as XML, partitioned by snapshot folder.

    ``out`` must not exist yet or, with mode ``overwrite``, is replaced whole,
    so a corpus never mixes the folders of two runs.  With ``compression``
    ``gzip`` the files end in ``.xml.gz``, which Spark's XML reader opens too.
    """
    (
        docs.write.mode(mode)
        .format("xml")
        .option("compression", compression)
        .option("rowTag", "timetable")
        .option("rootTag", "timetables")
        .partitionBy("snapshot_range", "snapshot_time")
        .save(out)
    )
