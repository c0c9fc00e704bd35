"""WARC archives: exact round trips, and reading in ranges of any size."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import random
from pathlib import Path

import pytest

from railspark.llm import warc

SCHEMA = "page_id long, url string, html string, digest string, payload string, original int"


def page(seed: int, size: int) -> str:
    rng = random.Random(seed)
    return "<html>" + "".join(rng.choices("abcdefgh <>é", k=size))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Invented pages: copies, repeated and null ids, null and empty payloads, odd URLs and a very long page."""
    found = [(i, f"http://x.example/{i}", page(i % 25, 500)) for i in range(60)]
    found += [(100, None, page(3, 500)), (100, "b\r\nWARC-Type: metadata", page(3, 500)), (None, "http://n.example/", page(4, 500)), (None, "u", "alone")]
    found += [(101, "", None), (102, "é", ""), (103, "x", ""), (-7, "x", "\r\n\r\n"), (104, "long", page(9, 3_000_000)), (105, "w", "WARC/1.1\r\n\r\n")]
    return [(*r, "x", "y", 1) for r in found]


@pytest.fixture(scope="module")
def pages(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def expected(rows: list[tuple], min_bytes: int) -> list[tuple]:
    found = []
    for page_id, _, html, *_ in rows:
        payload = (html or "").encode()
        same = [r[0] for r in rows if (r[2] or "") == (html or "") and r[0] is not None]
        again = len(payload) >= min_bytes and same and max(same) != page_id
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        found.append((page_id, len(payload), digest, "revisit" if again else "response", max(same) if again else None))
    return sorted(found, key=str)


@pytest.mark.parametrize(("min_bytes", "most"), [(0, None), (100, "0")])
def test_pages_come_back_from_their_archives(spark, pages, rows, workdir, min_bytes, most):
    if most:
        spark.conf.set("railspark.broadcast.maxRows", most)
    found = warc.archive_pages(pages, f"file://{workdir}/archives", min_bytes).collect()
    spark.conf.unset("railspark.broadcast.maxRows")
    assert sorted(map(tuple, found), key=str) == expected(rows, min_bytes)


def test_small_ranges_give_every_record_once(spark, pages, workdir):
    folder = f"{workdir}/archives"
    warc.archive_pages(pages, folder)
    whole, cut = (spark.read.format("warc").option("split_bytes", n).load(folder) for n in (1 << 40, 3000))
    assert sorted(cut.collect(), key=str) == sorted(whole.collect(), key=str)
    text = b"".join(gzip.decompress(p.read_bytes()) for p in Path(folder).glob("*.warc.gz"))
    assert text.count(b"WARC/1.1\r\nWARC-Type: re") == pages.count()


def test_every_cut_of_an_archive_inside_an_archive():
    """A payload that is itself an archive, and bytes that only look like the start of a record."""
    def record(payload: bytes) -> dict:
        return {"record_id": "a", "record_type": "response", "target_uri": "u", "date": "d", "refers_to": None, "payload": payload}

    noise = random.Random(1).randbytes(300)
    payloads = [noise + warc.compressed(warc.record_bytes(record(b"inner"))) + noise, warc.GZIP * 3, b""]
    parts = [warc.compressed(warc.record_bytes(record(p))) for p in payloads]
    archive = b"junk" + warc.GZIP + parts[0] + parts[1] + warc.GZIP + b"\0junk" + parts[2]
    for cut in range(len(archive) + 1):
        ranges = [(0, cut), (cut, len(archive))]
        found = [warc.parsed(r)["payload"] for a, b in ranges for r in warc.records_in_range(io.BytesIO(archive), a, b)]
        assert found == payloads, cut


def test_no_pages_and_no_replacement(spark, pages, workdir):
    assert warc.archive_pages(pages.limit(0), f"{workdir}/none").count() == 0
    with pytest.raises(Exception, match="never replaced"):
        warc.page_records(pages).write.format("warc").mode("overwrite").save(f"{workdir}/none")
