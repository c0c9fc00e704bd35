"""Small helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railspark.workspace import cut_lineage

#: ASCII white space, the separators of words and the margin of lines.
WORD = r"[^\x20\x09-\x0D]+"


#: Lower-cases A-Z and turns every ASCII character but letters and digits into a space.
PLAIN = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(256)).lower()


def terms(text: bytes) -> list[bytes]:
    """Maximal runs of ASCII letters, digits and all other characters beyond ASCII, A-Z lower-cased."""
    return text.translate(PLAIN).split()


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ``documents`` table under ``root``: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")


def crc32_of(col: Column) -> Column:
    """Unsigned CRC-32 of a value's text form (null counts as empty)."""
    return F.crc32(F.coalesce(col.cast("string"), F.lit("")).cast("binary"))


def slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that ``column`` holds about ``max_bytes`` at most in each.

    Batches are bounded in rows, not bytes; a run of very long texts would
    otherwise multiply a task's memory once its texts become Python objects.
    """
    for batch in batches:
        size = batch.column(batch.schema.get_field_index(column)).nbytes
        rows = max(1, batch.num_rows * max_bytes // max(size, 1))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def texts(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """A string column as UTF-8 bytes, null as empty."""
    values = batch.column(batch.schema.get_field_index(column))
    return [v or b"" for v in values.cast(pa.binary()).to_pylist()]


def components(edges: DataFrame) -> DataFrame:
    """Connected components of the pairs ``(a, b)``: one row ``(node, component)`` per node.

    The component is its smallest node.  Each round merges every node into its
    smallest neighbour's smallest neighbour and leaves only the edges between
    merged nodes, so the graph shrinks quickly.  Every round is checkpointed
    to the shared folder; the loop ends when no edge is left.
    """
    left = cut_lineage(edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    nodes = left.select(F.col("a").alias("node")).union(left.select("b")).distinct()
    labels = nodes.withColumn("component", F.col("node"))
    while not left.isEmpty():
        ends = left.select("a", "b").unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        near = cut_lineage(ends.groupBy("a").agg(F.least("a", F.min("b")).alias("near")))
        merged = cut_lineage(near.join(near.toDF("near", "into"), "near").select(F.col("a").alias("from"), "into"))
        moved = labels.join(merged, F.col("component") == F.col("from"), "left")
        labels = cut_lineage(moved.select("node", F.coalesce("into", "component").alias("component")))
        ends = left.join(merged.toDF("a", "x"), "a").join(merged.toDF("b", "y"), "b").where("x <> y")
        left = cut_lineage(ends.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct())
    return labels


def numbered(df: DataFrame, *order: Column) -> DataFrame:
    """Add ``number``, the row's place in a global order, counted from 0.

    The rows are sorted in ranges and stored, so that numbers hold whenever
    they are read; only the row count of each range reaches the driver.
    """
    stored = cut_lineage(df.repartitionByRange(*order).sortWithinPartitions(*order))
    placed = stored.withColumn("_at", F.monotonically_increasing_id())
    part = F.shiftright("_at", 33)
    counts = sorted(placed.groupBy(part.alias("part")).count().collect())
    starts, start = [], 0
    for row in counts:
        starts.append((row["part"], start))
        start += row["count"]
    offsets = df.sparkSession.createDataFrame(starts, "_part long, _start long")
    number = F.col("_start") + F.col("_at").bitwiseAND((1 << 33) - 1)
    joined = placed.join(F.broadcast(offsets), part == F.col("_part"))
    return joined.withColumn("number", number).drop("_at", "_part", "_start")
