"""Document fingerprints from prefix polynomial hashes.

A text's prefix array holds, for every position, the polynomial hash of the
code points before it.  Two entries give the hash of any span, so spans of
two texts can be compared at once, and the longest common extension from a
pair of positions is found by binary search.  The fingerprint is the text's
length and whole hash; the likeness of two texts is the share of the longer
one that their common start, common end and equal spans between cover.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railspark.llm.common import slices

PRIME = (1 << 31) - 1
BASES = 1_372_383_749, 911_382_323

#: Code points of the spans that are sought anywhere in the other text.
SPAN = 32

#: Order key of a missing doc_id: after all others.
NO_ID = -(1 << 63)

_powers = np.ones((2, 1), np.int64)


def powers(count: int) -> np.ndarray:
    """At least ``count`` powers of both bases, kept for later texts."""
    global _powers
    while _powers.shape[1] < count:
        step = _powers[:, -1] * np.array(BASES) % PRIME
        _powers = np.hstack([_powers, _powers * step[:, None] % PRIME])
    return _powers


class PrefixHashes:
    """Prefix arrays of one text modulo a Mersenne prime, for two bases."""

    def __init__(self, prefix: np.ndarray):
        self.prefix = prefix
        self.size = prefix.shape[1] - 1

    @classmethod
    def of(cls, text: str) -> PrefixHashes:
        codes = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.int64) + 1
        terms = codes * powers(len(codes))[:, : len(codes)] % PRIME
        return cls(np.hstack([np.zeros((2, 1), np.int64), np.cumsum(terms, axis=1) % PRIME]))

    def joined(self, keep: int, other: PrefixHashes, take: int) -> PrefixHashes:
        """Hashes of the first ``keep`` code points followed by the first ``take`` of ``other``."""
        shift = powers(keep + 1)[:, keep, None]
        tail = (other.prefix[:, 1 : take + 1] * shift + self.prefix[:, keep, None]) % PRIME
        return PrefixHashes(np.hstack([self.prefix[:, : keep + 1], tail]))

    def same_span(self, start: int, other: PrefixHashes, other_start: int, length: int) -> bool:
        """Whether two spans of equal length hold the same text."""
        p = powers(max(start, other_start) + 1)
        mine = (self.prefix[:, start + length] - self.prefix[:, start]) * p[:, other_start]
        theirs = (other.prefix[:, other_start + length] - other.prefix[:, other_start]) * p[:, start]
        return not ((mine - theirs) % PRIME).any()

    def common_start(self, other: PrefixHashes) -> int:
        """Length of the longest common extension from both starts."""
        low, high = 0, min(self.size, other.size)
        while low < high:
            middle = (low + high + 1) // 2
            if (self.prefix[:, middle] == other.prefix[:, middle]).all():
                low = middle
            else:
                high = middle - 1
        return low

    def common_end(self, other: PrefixHashes, at_most: int) -> int:
        """Length of the longest common extension backwards from both ends."""
        low, high = 0, at_most
        while low < high:
            middle = (low + high + 1) // 2
            if self.same_span(self.size - middle, other, other.size - middle, middle):
                low = middle
            else:
                high = middle - 1
        return low

    def spans(self, start: int, stop: int, step: int = 1) -> np.ndarray:
        """Hashes of the spans of SPAN code points that begin in a range, free of their position."""
        at = np.arange(start, stop - SPAN + 1, step)
        # The inverse power of its position brings every span to the same exponents.
        level = (self.prefix[:, at + SPAN] - self.prefix[:, at]) % PRIME * _inverse(self.size)[:, at] % PRIME
        return level[0] << 31 | level[1]

    def likeness(self, other: PrefixHashes) -> float:
        """Share of the longer text, 0 to 1, that is found in the other; 1 for equal texts only."""
        longest, shortest = max(self.size, other.size), min(self.size, other.size)
        start = self.common_start(other)
        if start == longest:
            return 1.0
        end = self.common_end(other, shortest - start)
        a, b = (self, other) if self.size >= other.size else (other, self)
        blocks, between = a.spans(start, a.size - end, SPAN), b.spans(start, b.size - end)
        shared = int(np.isin(blocks, between).sum()) * SPAN if len(blocks) and len(between) else 0
        return min(start + end + shared, longest - 1) / longest

    def fingerprint(self) -> str:
        return "{:x}-{:08x}{:08x}".format(self.size, *self.prefix[:, -1].tolist())


_inverses = np.ones((2, 1), np.int64)


def _inverse(count: int) -> np.ndarray:
    """At least ``count`` powers of the bases' inverses."""
    global _inverses
    roots = np.array([pow(b, -1, PRIME) for b in BASES])
    while _inverses.shape[1] < count:
        _inverses = np.hstack([_inverses, _inverses * (_inverses[:, -1] * roots % PRIME)[:, None] % PRIME])
    return _inverses


def with_next(docs: DataFrame, ranges: int | None = None) -> DataFrame:
    """Rows dealt into ranges of falling doc_id, each range followed by the first row of the next one.

    Returns key, doc_id, text, range and ``ahead``.  A row with ``ahead`` only
    tells its range's last row what follows; after the last range comes the
    first row of all.  Rows of one doc_id are ordered by text, a null doc_id
    comes last.  The texts are shuffled once.
    """
    n = ranges or 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("key"), "doc_id", "text")
    cuts = docs.agg(F.percentile_approx("key", [i / n for i in range(1, n)] or [0.5], 10 * n).alias("cuts"), F.max("key").alias("last")).first()
    ends = np.unique([*(cuts.cuts or []), NO_ID if cuts.last is None else cuts.last])

    @F.pandas_udf("array<int>")
    def ranges_of(key: pd.Series) -> pd.Series:
        own = np.searchsorted(ends, key)
        after = np.where(ends[own] == key, (own + 1) % len(ends), -1)
        return pd.Series([[a] if b < 0 else [a, b] for a, b in zip(own.tolist(), after.tolist())])

    return docs.select("*", F.posexplode(ranges_of("key")).alias("ahead", "range")).withColumn("ahead", F.col("ahead") > 0)


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each text and an edited one, and rate both its edit and its successor.

    The successor is the next row by falling doc_id (after the last the
    first).  The edit replaces the last half of the text, rounded down, by as
    many code points from the successor's start, or by all it has.  Columns:
    doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next.  A null text counts as empty; two empty texts are
    equal.  Repeated rows each give a row.
    """
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def compare(doc_id, text: str, own: PrefixHashes, following: str, after: PrefixHashes) -> tuple:
        half = own.size // 2
        keep, take = own.size - half, min(half, after.size)
        edited = own.joined(keep, after, take)
        digest = hashlib.sha256((text[:keep] + following[:take]).encode()).hexdigest()
        return doc_id, own.size, digest, own.fingerprint(), edited.fingerprint(), own.likeness(edited), own.likeness(after)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, types = None, [pa.int64(), pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2]
        for batch in slices(batches, "text"):
            out = []
            for part, ahead, doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                text = text or ""
                hashes = PrefixHashes.of(text)
                if held and held[0] == part:
                    out.append(compare(*held[1:], text, hashes))
                held = None if ahead else (part, doc_id, text, hashes)
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 7, types)], names)

    dealt = with_next(docs)
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        dealt.repartition(n, "range")
        .sortWithinPartitions("range", "ahead", F.desc("key"), "text")
        .select("range", "ahead", F.col("doc_id").cast("long"), "text")
        .mapInArrow(
            run,
            "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
            "near_edited double, near_next double",
        )
    )
