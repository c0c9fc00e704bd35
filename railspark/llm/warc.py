"""Write web pages to WARC archives, and read archives in ranges of bytes.

``spark.read.format("warc")`` and ``df.write.format("warc")`` work after
``register(spark)``.  Every record is a gzip member of its own.  A reading task
gets a range of bytes of one file.  It looks for the first bytes of a gzip
member and decodes what follows; if that is no WARC header, the bytes were met
by chance and the search goes on.  A task reads every record that starts inside
its range, also if it ends beyond, so large archives are read in parallel and no
record is lost or read twice.

Archives are opened through Arrow's file systems: local and shared folders,
HDFS, S3 and Google Cloud Storage.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition, WriterCommitMessage
from pyspark.sql.types import StringType

from railspark.operators.joins import fits_broadcast
from railspark.workspace import cut_lineage

RECORD_SCHEMA = (
    "record_id string, record_type string, target_uri string, date string, "
    "payload_bytes long, payload_digest string, refers_to string, payload binary"
)
NAMES = [field.split()[0] for field in RECORD_SCHEMA.split(", ")]

#: First bytes of a gzip member, and of a record inside it.
GZIP, WARC = b"\x1f\x8b\x08", b"WARC/1."
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

#: Bytes read at once, and bytes of records in a batch.
BLOCK, BATCH = 1 << 20, 8 << 20

#: Parts of a hot group of equal pages when their originals are too many for a broadcast.
SALTS = 16


def _located(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder)


def digest_of(payload: bytes) -> str:
    """SHA-1 in upper-case base 32, as archives note it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def compressed(record: bytes) -> bytes:
    """One gzip member.

    Content that holds a gzip member itself is flushed in the middle of that
    member's first bytes, so that they never appear in the archive, where they
    would look like the start of a record.
    """
    packer, out = zlib.compressobj(6, zlib.DEFLATED, 31), []
    for i, piece in enumerate(re.split(b"(?<=\x1f)(?=\x8b\x08)", record)):
        if i:
            out.append(packer.flush(zlib.Z_SYNC_FLUSH))
        out.append(packer.compress(piece))
    return b"".join([*out, packer.flush()])


def record_bytes(record: dict) -> bytes:
    """A response with its payload, or a revisit without one; both keep the payload's size and digest."""
    payload = record["payload"] or b""
    revisit = record["record_type"] == "revisit"
    size = record["payload_bytes"] if revisit else len(payload)
    digest = record["payload_digest"] if revisit else digest_of(payload)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    body = http if revisit else http + payload
    fields = {
        "WARC-Type": record["record_type"],
        "WARC-Record-ID": f"<{record['record_id']}>",
        "WARC-Target-URI": record["target_uri"],
        "WARC-Date": record["date"],
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Refers-To": f"<{record['refers_to']}>" if revisit else None,
        "WARC-Profile": SAME_PAYLOAD if revisit else None,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(body),
    }
    # A line break inside a value would end its field.
    lines = [f"{k}: {' '.join(str(v).splitlines())}" for k, v in fields.items() if v is not None]
    head = "\r\n".join(["WARC/1.1", *lines, "", ""])
    return head.encode() + body + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, found, v in (line.partition(":") for line in lines) if found}


def parsed(record: bytes) -> dict:
    """The columns of a record.  Records without an HTTP head have their whole content as payload."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    payload = rest[: int(fields.get("content-length", len(rest)))]
    http = {}
    if fields.get("content-type", "").startswith("application/http"):
        top, _, payload = payload.partition(b"\r\n\r\n")
        http = _fields(top)
    revisit = fields.get("warc-type") == "revisit"
    return {
        "record_id": fields.get("warc-record-id", "").strip("<>"),
        "record_type": fields.get("warc-type"),
        "target_uri": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "payload_bytes": int(http.get("content-length", 0)) if revisit else len(payload),
        "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") if revisit else digest_of(payload),
        "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
        "payload": None if revisit else payload,
    }


def records_in_range(file, start: int, end: int) -> Iterator[bytes]:
    """Whole records of the gzip members that start from ``start`` up to ``end``."""
    file.seek(start)
    data, at = b"", start
    while at < end:
        found = data.find(GZIP)
        if found < 0:
            at, data = at + max(0, len(data) - 2), data[-2:]
            more = file.read(BLOCK)
            if not more:
                return
            data += more
            continue
        at, data = at + found, data[found:]
        if at >= end:
            return
        record, left = _member(file, data)
        if record is None:
            at, data = at + 1, left[1:]
        else:
            yield record
            at, data = file.tell() - len(left), left


def _member(file, data: bytes) -> tuple[bytes | None, bytes]:
    """The record that ``data`` starts with and the bytes read after it, or None and all bytes read so far."""
    unpacker, out, size, read, fresh = zlib.decompressobj(31), [], 0, data, data
    known = False
    while True:
        try:
            out.append(unpacker.decompress(fresh))
        except zlib.error:
            if known:
                raise
            return None, read
        size += len(out[-1])
        if not known and size >= len(WARC):
            if not b"".join(out).startswith(WARC):
                return None, read
            known = True
        if unpacker.eof:
            return (b"".join(out), unpacker.unused_data) if known else (None, read)
        fresh = file.read(BLOCK)
        if not known:
            read += fresh
        if not fresh:
            if known:
                raise EOFError("an archive ends inside a record")
            return None, read


@dataclass
class Range(InputPartition):
    path: str
    start: int
    end: int


class WarcReader(DataSourceReader):
    def __init__(self, options: dict):
        self.folder, self.split_bytes = options["path"], int(options.get("split_bytes", 64 << 20))

    def partitions(self) -> list[Range]:
        system, folder = _located(self.folder)
        files = [f for f in system.get_file_info(fs.FileSelector(folder, allow_not_found=True, recursive=True)) if f.is_file]
        shown = [f for f in files if f.base_name.endswith(".warc.gz") and f.base_name[0] not in "._"]
        cuts = [(f.path, at, min(at + self.split_bytes, f.size)) for f in shown for at in range(0, f.size, self.split_bytes)]
        return [Range(*cut) for cut in cuts] or [Range("", 0, 0)]

    def read(self, partition: Range) -> Iterator[pa.RecordBatch]:
        if not partition.path:
            return
        with _located(self.folder)[0].open_input_file(partition.path) as file:
            held, size = [], 0
            for record in records_in_range(file, partition.start, partition.end):
                held.append(parsed(record))
                size += len(record)
                if size > BATCH:
                    yield _batch(held)
                    held, size = [], 0
            if held:
                yield _batch(held)


def _batch(records: list[dict]) -> pa.RecordBatch:
    kinds = {"payload_bytes": pa.int64(), "payload": pa.binary()}
    return pa.record_batch([pa.array([r[n] for r in records], kinds.get(n, pa.string())) for n in NAMES], NAMES)


@dataclass
class Written(WriterCommitMessage):
    path: str | None


class WarcWriter(DataSourceArrowWriter):
    """One archive for each task, under a hidden name until the whole job has succeeded.

    An attempt that is lost with its executor leaves a hidden file at most,
    which no reader looks at.
    """

    def __init__(self, options: dict, overwrite: bool):
        if overwrite:
            raise ValueError("archives are added to a folder, never replaced: write with mode('append')")
        self.folder = options["path"]

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        system, folder = _located(self.folder)
        path, file = f"{folder}/.{uuid.uuid4().hex}.warc.gz", None
        for batch in iterator:
            if file is None:
                system.create_dir(folder)
                file = system.open_output_stream(path, compression=None)
            for i in range(batch.num_rows):
                file.write(compressed(record_bytes(batch.slice(i, 1).to_pylist()[0])))
        if file is None:
            return Written(None)
        file.close()
        return Written(path)

    def commit(self, messages: list[Written | None]) -> None:
        system = _located(self.folder)[0]
        for path in (m.path for m in messages if m and m.path):
            folder, _, name = path.rpartition("/")
            system.move(path, f"{folder}/{name[1:]}")

    def abort(self, messages: list[Written | None]) -> None:
        system = _located(self.folder)[0]
        for path in (m.path for m in messages if m and m.path):
            system.delete_file(path)


class WarcSource(DataSource):
    """Data source ``warc``: one row per record, in the columns of ``RECORD_SCHEMA``."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return RECORD_SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options)

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options, overwrite)


def register(spark: SparkSession) -> None:
    """Make the data source ``warc`` known to the session."""
    spark.dataSource.register(WarcSource)


@F.pandas_udf(StringType())
def base32(digests: pd.Series) -> pd.Series:
    return digests.map(lambda d: base64.b32encode(d).decode())


def page_records(pages: DataFrame, min_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """WARC records of ``pages`` (page_id, url, html), each payload kept once.

    Of pages with equal payloads of at least ``min_bytes`` bytes the one with
    the largest page_id is a response; the others revisit it.  Rows that repeat
    that page_id are all responses.  A null html is an empty payload; a null
    page_id counts as the smallest.  ``date`` stands for the unknown time of
    the fetch.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    held = pages.select(F.col("page_id").cast("long"), F.col("url").alias("target_uri"), payload.alias("payload"))
    held = held.withColumns({"payload_bytes": F.octet_length("payload").cast("long"), "digest": F.unhex(F.sha1("payload"))})
    large = held.where(F.col("payload_bytes") >= min_bytes)
    groups = large.groupBy("digest").agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("n"))
    repeated = groups.where((F.col("n") > 1) & F.col("original").isNotNull())
    originals = cut_lineage(repeated.select("digest", "original", base32("digest").alias("payload_digest")))
    if fits_broadcast(originals):
        joined = held.join(F.broadcast(originals), "digest", "left")
    else:
        parts = originals.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
        salt = F.pmod(F.xxhash64("page_id", "target_uri"), F.lit(SALTS)).cast("int")
        joined = held.withColumn("salt", salt).join(parts, ["digest", "salt"], "left")
    again = F.col("original").isNotNull() & ~F.col("original").eqNullSafe(F.col("page_id")) & (F.col("payload_bytes") >= min_bytes)

    def urn(page_id: str):
        return F.concat(F.lit("urn:page:"), F.coalesce(F.col(page_id).cast("string"), F.lit("")))

    return joined.select(
        urn("page_id").alias("record_id"),
        F.when(again, "revisit").otherwise("response").alias("record_type"),
        "target_uri",
        F.lit(date).alias("date"),
        "payload_bytes",
        "payload_digest",
        F.when(again, urn("original")).alias("refers_to"),
        F.when(~again, F.col("payload")).alias("payload"),
    )


def page_number(urn: str):
    """The page_id in a record's URN."""
    return F.regexp_extract(urn, "^urn:page:(-?[0-9]+)$", 1).try_cast("long")


def archive_pages(pages: DataFrame, folder: str, min_bytes: int = 0) -> DataFrame:
    """Write ``pages`` to archives in a new ``folder`` and list them from what the archives hold.

    Returns page_id, payload_bytes, payload_digest, record_type and refers_to.
    """
    spark = pages.sparkSession
    register(spark)
    page_records(pages, min_bytes).write.format("warc").mode("append").save(folder)
    read = spark.read.format("warc").load(folder)
    return read.select(
        page_number("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        page_number("refers_to").alias("refers_to"),
    )
