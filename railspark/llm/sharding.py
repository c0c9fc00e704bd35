"""Deal documents into shards of near-equal bytes through fixed virtual slots.

Every record is hashed into one of a few thousand slots, the bytes of each
slot are added up, and a small versioned table says which shard holds which
slot.  Rebalancing writes a new version that moves only the slots that
overfull shards must give up; records never change their slot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railspark.workspace import cut_lineage, run_path

#: Virtual slots; fixed for the life of a data set and the bound of every map version.
SLOTS = 4096


def record_slot(*columns: str) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(SLOTS)).cast("int")


def slot_bytes(records: DataFrame) -> DataFrame:
    """Bytes and rows of each virtual slot; ``records`` needs virtual_slot and size."""
    return records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))


def assign_slots(slots: DataFrame, shards: int, previous: DataFrame | None = None, tolerance: float = 0.01) -> DataFrame:
    """Map slots to shards 0 to ``shards`` - 1, heaviest slot first into the lightest shard.

    With ``previous`` (virtual_slot, shard) a slot stays where it is, unless
    its shard exceeds the mean by more than ``tolerance``; new slots and those
    of removed shards are placed like the ones given up.  The slots, at most
    SLOTS, pass through one array.
    """
    none = slots.sparkSession.createDataFrame([], "virtual_slot int, shard int")
    known = slots.join((previous or none).select("virtual_slot", "shard"), "virtual_slot", "left")
    heaviest = Window.partitionBy("shard").orderBy(F.desc("bytes"), "virtual_slot")
    limit = F.sum("bytes").over(Window.partitionBy()) * (1 + tolerance) / shards
    known = known.withColumn("stays", (F.col("shard") < shards) & (F.sum("bytes").over(heaviest) <= limit))
    slot = F.struct((-F.col("bytes")).alias("weight"), "virtual_slot", "bytes", "rows")
    kept = F.col("stays") & F.col("shard").isNotNull()
    one = known.agg(
        F.sort_array(F.collect_list(F.when(~F.coalesce(kept, F.lit(False)), slot))).alias("freed"),
        F.array(*(F.coalesce(F.sum(F.when(kept & (F.col("shard") == i), F.col("bytes"))), F.lit(0)) for i in range(shards))).alias("loads"),
    )

    def place(state: Column, item: Column) -> Column:
        lightest = F.array_position(state["loads"], F.array_min(state["loads"])) - 1
        loads = F.transform(state["loads"], lambda load, i: load + F.when(i == lightest, item["bytes"]).otherwise(0))
        return F.struct(loads.alias("loads"), F.array_append(state["shards"], lightest.cast("int")).alias("shards"))

    start = F.struct(F.col("loads"), F.array().cast("array<int>").alias("shards"))
    placed = one.select("freed", F.aggregate("freed", start, place)["shards"].alias("shards"))
    moved = placed.select(F.explode(F.arrays_zip("freed", "shards")).alias("x")).select(
        "x.freed.virtual_slot", F.col("x.shards").alias("shard"), "x.freed.bytes", "x.freed.rows"
    )
    return known.where(kept).select("virtual_slot", "shard", "bytes", "rows").unionByName(moved)


def publish_map(slot_map: DataFrame, path: str, version: int) -> DataFrame:
    """Store a version of the map under ``path`` and read it back; a version is written once."""
    slot_map.coalesce(1).write.parquet(f"{path.rstrip('/')}/version={version}")
    return read_map(slot_map.sparkSession, path, version)


def read_map(spark: SparkSession, path: str, version: int) -> DataFrame:
    return spark.read.parquet(f"{path.rstrip('/')}/version={version}")


def place_records(records: DataFrame, slot_map: DataFrame) -> DataFrame:
    """Add ``shard`` and ``slot``, the record's place in its shard, counted from 0 without gaps.

    A shard's records follow each other by virtual slot, so each task numbers
    the records of single slots and adds the rows of the shard's earlier ones.
    """
    earlier = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = slot_map.select("virtual_slot", "shard", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("start"))
    own = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
    ranked = records.withColumn("rank", F.row_number().over(own))
    return ranked.join(F.broadcast(starts), "virtual_slot").withColumn("slot", (F.col("start") + F.col("rank") - 1).cast("long"))


def shard_documents(docs: DataFrame, shards: int = 16, map_path: str | None = None) -> DataFrame:
    """Shard all documents by the first version of a slot map, stored under ``map_path``.

    A record's size is its text's UTF-8 bytes plus one.  Rows that repeat a
    doc_id or a text, and null texts, are records like any other; without
    documents the result is empty.  By default the map goes to a new folder
    in the shared workspace.
    """
    text = F.coalesce("text", F.lit(""))
    records = cut_lineage(
        docs.select(
            F.col("doc_id"),
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            record_slot("doc_id", "text").alias("virtual_slot"),
        )
    )
    path = map_path or run_path(docs.sparkSession, "slot_map")
    slot_map = publish_map(assign_slots(slot_bytes(records), shards), path, 1)
    return place_records(records, slot_map).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "virtual_slot"
    )
