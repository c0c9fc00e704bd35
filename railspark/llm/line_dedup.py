r"""Remove lines that many documents share.

A line's key is the line without ASCII white space at its ends and with A-Z
lower-cased.  Two Bloom filters are built over the whole corpus: one of keys
seen once, one of keys seen twice.  A key outside the second filter occurs in
one document only and is never shuffled; the others are counted exactly, by
128-bit hash, before any line is dropped.

The filters grow with the number of lines.  When they outgrow one broadcast,
the keys are split by their hash and each share has its own filters and its
own pass over the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from railspark.llm.common import slices, texts
from railspark.operators.joins import fits_broadcast
from railspark.workspace import cut_lineage

#: Bits of each filter for a line, at most; half of them at least.
BITS_PER_LINE = 16

#: Bits of the smallest filter, of the largest (128 MB packed), of what a task unpacks at once, and of the parts merged.
LEAST_BITS, MOST_BITS, BLOCK_BITS, SEGMENT_BITS = 1 << 16, 1 << 30, 1 << 25, 1 << 17

#: Keys that a task holds before it writes its filters.
TASK_KEYS = 4_000_000

#: Repeated keys that are broadcast (32 bytes each); beyond, a join drops the lines.
MAX_BROADCAST_KEYS = 1_000_000

#: Stands for a missing doc_id when the first document of a line is chosen.
LAST = (1 << 63) - 1


def line_key(line: bytes) -> bytes:
    return line.strip(b" \t\n\v\f\r").lower()


def _hashes(keys: list[bytes]) -> np.ndarray:
    """Two 64-bit halves of each key's hash; row (0, 0) stands for an empty key."""
    digests = b"".join(xxhash.xxh3_128_digest(k) if k else bytes(16) for k in keys)
    return np.frombuffer(digests, "<i8").reshape(-1, 2)


def _document_keys(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct non-empty keys of each document, and the document's row in the batch."""
    keys, rows = [], []
    for row, text in enumerate(texts(batch)):
        own = set(map(line_key, text.split(b"\n")))
        own.discard(b"")
        keys += own
        rows += [row] * len(own)
    return _hashes(keys), np.array(rows, np.int64)


def _places(low: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    return low & (bits - 1), (low >> 32) & (bits - 1)


def _in_share(keys: np.ndarray, share: int, shares: int) -> np.ndarray:
    return keys[:, 1].view(np.uint64) % np.uint64(shares) == share


def _task_filters(bits: int, share: int, shares: int):
    """Both filters over one task's documents, as packed segments."""
    size = min(bits, SEGMENT_BITS)

    def filters(keys: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        found, counts = np.unique(np.concatenate(keys), return_counts=True)
        places, again = np.concatenate(_places(found, bits)), np.tile(counts > 1, 2)
        for start in range(0, bits, BLOCK_BITS):
            inside = (places >= start) & (places < start + BLOCK_BITS)
            once, twice = np.zeros((2, min(bits, BLOCK_BITS)), bool)
            once[places[inside] - start] = True
            twice[places[inside & again] - start] = True
            parts = [np.packbits(x).reshape(-1, size // 8) for x in (once, twice)]
            used = np.flatnonzero(parts[0].any(axis=1))
            columns = [pa.array([p[i].tobytes() for i in used], pa.binary()) for p in parts]
            yield pa.record_batch([pa.array(used + start // size, pa.int32()), *columns], ["segment", "once", "twice"])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in slices(batches, "text"):
            keys = _document_keys(batch)[0]
            held.append(keys[_in_share(keys, share, shares), 0])
            n += len(held[-1])
            if n > TASK_KEYS:
                yield from filters(held)
                held, n = [], 0
        if n:
            yield from filters(held)

    return build


def _merge_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the tasks' filters; a bit set in two once-filters may be a key seen twice."""
    merged: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        for segment, *packed in zip(*(c.to_pylist() for c in batch.columns)):
            once, twice = (np.frombuffer(x, np.uint8) for x in packed)
            if segment in merged:
                o, t = merged[segment]
                once, twice = o | once, t | twice | (o & once)
            merged[segment] = once, twice
    yield pa.record_batch(
        [pa.array(list(merged), pa.int32()), pa.array([t.tobytes() for _, t in merged.values()], pa.binary())],
        ["segment", "twice"],
    )


def filter_size(docs: DataFrame) -> tuple[int, int]:
    """Bits of a filter for the lines of ``docs``, and the shares into which their keys are split."""
    breaks = F.length("text") - F.length(F.translate("text", "\n", ""))
    lines = docs.agg(F.sum(F.coalesce(breaks, F.lit(0)) + 1)).first()[0] or 0
    bits = max(LEAST_BITS, 1 << max(BITS_PER_LINE * lines, 1).bit_length() - 1)
    return min(bits, MOST_BITS), max(1, bits // MOST_BITS)


def seen_twice_filter(docs: DataFrame, bits: int, share: int = 0, shares: int = 1) -> np.ndarray:
    """Packed Bloom filter of the line keys of one share that may occur in two documents or more."""
    parts = docs.select("text").mapInArrow(_task_filters(bits, share, shares), "segment int, once binary, twice binary")
    merged = parts.repartition("segment").mapInArrow(_merge_filters, "segment int, twice binary")
    size = min(bits, SEGMENT_BITS)
    packed = np.zeros((bits // size, size // 8), np.uint8)
    for row in merged.toLocalIterator():
        packed[row.segment] = np.frombuffer(row.twice, np.uint8)
    return packed.reshape(-1)


def _has(packed: np.ndarray, places: np.ndarray) -> np.ndarray:
    return (packed[places >> 3] >> (7 - (places & 7)).astype(np.uint8) & 1).astype(bool)


def suspected_lines(docs: DataFrame, bits: int, share: int = 0, shares: int = 1) -> DataFrame:
    """Line keys of one share that pass the filter: hash halves and doc_id, once for each document."""
    shared = docs.sparkSession.sparkContext.broadcast(seen_twice_filter(docs, bits, share, shares))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            keys, rows = _document_keys(batch)
            a, b = _places(keys[:, 0], bits)
            hit = _in_share(keys, share, shares) & _has(shared.value, a) & _has(shared.value, b)
            ids = batch.column(0).fill_null(LAST).to_numpy(zero_copy_only=False)
            yield pa.record_batch([keys[hit, 0], keys[hit, 1], ids[rows[hit]]], ["low", "high", "doc_id"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(suspects, "low long, high long, doc_id long")


def repeated_lines(docs: DataFrame, min_docs: int = 10, size: tuple[int, int] | None = None) -> DataFrame:
    """Line keys found in at least ``min_docs`` documents: hash halves, documents, first doc_id."""
    bits, shares = size or filter_size(docs)
    found = reduce(DataFrame.union, [suspected_lines(docs, bits, i, shares) for i in range(shares)])
    counted = found.groupBy("low", "high").agg(F.count(F.lit(1)).alias("n_docs"), F.min("doc_id").alias("first_doc"))
    return counted.where(F.col("n_docs") >= min_docs)


def _without(lines: list[bytes], drop: np.ndarray) -> bytes:
    return b"\n".join(line for line, gone in zip(lines, drop) if not gone)


def _dropped(lines: list[bytes], doc_id: int, first: dict, keep_first: bool) -> np.ndarray:
    """Which lines go: those of repeated keys, but the first occurrence if it is kept."""
    drop, kept = np.zeros(len(lines), bool), set()
    for i, (low, high) in enumerate(_hashes([line_key(x) for x in lines]).tolist()):
        if (low, high) in first:
            stays = keep_first and first[low, high] == doc_id and (low, high) not in kept
            kept.add((low, high))
            drop[i] = not stays
    return drop


def drop_repeated_lines(
    docs: DataFrame,
    min_docs: int = 10,
    keep_first: bool = False,
    bits: int | None = None,
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Drop every line whose key occurs in at least ``min_docs`` documents.

    Returns the columns of ``docs`` with ``text`` replaced, and ``n_lines``
    (before) and ``n_dropped``; columns of these names are replaced.  With
    ``keep_first`` the document with the smallest doc_id keeps the first such
    line (rows that repeat this doc_id each keep theirs; a null doc_id comes
    last).  A null or empty text is one empty line and comes back as ``""``.
    Empty keys are never dropped.  Each row counts as one document.
    """
    repeated = cut_lineage(repeated_lines(docs, min_docs, bits and (bits, 1)))
    docs = docs.drop("n_lines", "n_dropped")
    schema = StructType([*docs.schema.fields, StructField("n_lines", LongType()), StructField("n_dropped", LongType())])
    if not fits_broadcast(repeated, max_broadcast_keys):
        return _drop_by_join(docs, repeated, keep_first, schema)
    first = docs.sparkSession.sparkContext.broadcast({(r.low, r.high): r.first_doc for r in repeated.toLocalIterator()})

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            ids = batch.column(batch.schema.get_field_index("doc_id")).cast(pa.int64()).fill_null(LAST).to_pylist()
            yield _rewritten(batch, [t.split(b"\n") for t in texts(batch)], lambda i, x: _dropped(x, ids[i], first.value, keep_first))

    return docs.mapInArrow(cut, schema)


def _rewritten(batch: pa.RecordBatch, lines: list[list[bytes]], gone) -> pa.RecordBatch:
    """``batch`` with the texts of the remaining lines and both counts."""
    drops = [gone(i, x) for i, x in enumerate(lines)]
    kept = pa.array([_without(x, d) for x, d in zip(lines, drops)], pa.binary()).cast(pa.string())
    at = batch.schema.get_field_index("text")
    columns = [*batch.columns[:at], kept, *batch.columns[at + 1 :]]
    counts = [pa.array([len(x) for x in lines], pa.int64()), pa.array([int(d.sum()) for d in drops], pa.int64())]
    return pa.record_batch([*columns, *counts], [*batch.schema.names, "n_lines", "n_dropped"])


def _drop_by_join(docs: DataFrame, repeated: DataFrame, keep_first: bool, schema: StructType) -> DataFrame:
    """The same for more repeated keys than fit a broadcast: join them to the lines, then the lines to their documents.

    A document is known by its doc_id and text; rows that repeat both lose the same lines.
    """
    own = {"_doc": F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)), "_text": F.xxhash64(F.coalesce("text", F.lit("")))}

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            lines = [t.split(b"\n") for t in texts(batch)]
            sizes = [len(x) for x in lines]
            keys = _hashes([line_key(x) for part in lines for x in part])
            columns = [np.repeat(batch.column(i).to_numpy(zero_copy_only=False), sizes) for i in (0, 1)]
            places = np.concatenate([np.arange(n) for n in sizes])
            yield pa.record_batch([*columns, places, keys[:, 0], keys[:, 1]], ["_doc", "_text", "line", "low", "high"])

    lines = docs.withColumns(own).select("_doc", "_text", "text").mapInArrow(numbered, "_doc long, _text long, line long, low long, high long")
    hits = lines.join(repeated, ["low", "high"]).groupBy("_doc", "_text", "low", "high", "first_doc").agg(
        F.sort_array(F.collect_set("line")).alias("lines")
    )
    if keep_first:
        later = F.expr("slice(lines, 2, size(lines))")
        hits = hits.withColumn("lines", F.when(F.col("_doc") == F.col("first_doc"), later).otherwise(F.col("lines")))
    gone = hits.groupBy("_doc", "_text").agg(F.flatten(F.collect_list("lines")).alias("_gone"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            gone_lines = batch.column(batch.schema.get_field_index("_gone")).to_pylist()

            def drop(i: int, part: list[bytes]) -> np.ndarray:
                mask = np.zeros(len(part), bool)
                mask[gone_lines[i] or []] = True
                return mask

            columns = [n for n in batch.schema.names if n != "_gone"]
            yield _rewritten(batch.select(columns), [t.split(b"\n") for t in texts(batch)], drop)

    return docs.withColumns(own).join(gone, ["_doc", "_text"], "left").drop("_doc", "_text").mapInArrow(cut, schema)


def kept_line_digests(docs: DataFrame, min_docs: int = 10) -> DataFrame:
    """Per document: its lines, the dropped ones, and the SHA-256 of the text that stays."""
    kept = drop_repeated_lines(docs.select("doc_id", "text"), min_docs)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


#: The same result for a table small enough for one machine.
KEPT_LINE_DIGESTS_SQL = r"""
WITH lines AS (
  SELECT doc_row, doc_id, unnest(parts) AS line, unnest(range(len(parts))) AS pos
  FROM (SELECT row_number() OVER () AS doc_row, doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), keyed AS (
  SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
  FROM lines
), repeated AS (
  SELECT key FROM keyed WHERE key <> '' GROUP BY key HAVING count(DISTINCT doc_row) >= 10
)
SELECT doc_id, count(*) AS n_lines, count(r.key) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY pos) FILTER (r.key IS NULL), '')) AS kept_sha256
FROM keyed LEFT JOIN repeated r USING (key)
GROUP BY doc_row, doc_id
"""
