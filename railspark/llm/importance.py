"""Draw documents that resemble a target text collection, by importance resampling.

Features are runs of consecutive words, hashed into a fixed number of buckets.
A bucket gains what the target holds more of than the corpus; a document's
weight is the sum of the gains of its features.  The highest weights after
adding Gumbel noise are a random draw in proportion to importance.

Line breaks separate words, so a text falls into lines.  The features inside a
line are worked out once for each distinct line that a task holds and count as
often as the line occurs; only runs across line ends are added for each text.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railspark.llm.common import numbered, slices, terms, texts
from railspark.workspace import cut_lineage

BUCKETS = 10_000

#: Bytes of texts whose distinct lines are held at once.
SHARE_BYTES = 8 << 20

#: Distinct words whose buckets a worker remembers before it starts anew.
MAX_WORDS = 500_000


class WordBuckets(dict):
    """Bucket of each word, worked out when it is first asked for."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= MAX_WORDS:
            self.clear()
        bucket = self[word] = zlib.crc32(word) % BUCKETS
        return bucket


def inner_features(words: list[bytes], longest: int, buckets: WordBuckets) -> list[int]:
    """Buckets of all runs of 1 to ``longest`` words inside a line."""
    found = list(map(buckets.__getitem__, words))
    for size in range(2, longest + 1):
        found += [zlib.crc32(b" ".join(words[i : i + size])) % BUCKETS for i in range(len(words) - size + 1)]
    return found


def crossing_features(lines: list[list[bytes]], longest: int) -> list[int]:
    """Buckets of the runs of up to ``longest`` words that reach over a line end."""
    found, words, start = [], [w for line in lines for w in line], 0
    for line in lines:
        end = start + len(line)
        for size in range(2, longest + 1):
            first, last = max(start, end - size + 1), min(end, len(words) - size + 1)
            found += [zlib.crc32(b" ".join(words[i : i + size])) % BUCKETS for i in range(first, last)]
        start = end
    return found


class Segments:
    """The distinct lines of some texts with their features, and the features across lines of each text."""

    def __init__(self, contents: list[bytes], longest: int, buckets: WordBuckets):
        places: dict[bytes, int] = {}
        lines = [[places.setdefault(line, len(places)) for line in text.split(b"\n")] for text in contents]
        words = [terms(line) for line in places]
        inner = [inner_features(w, longest, buckets) for w in words]
        crossing = [crossing_features([words[i] for i in own], longest) if longest > 1 else [] for own in lines]
        self.line_of, self.lines_per_text = np.array([i for own in lines for i in own], np.int64), [len(own) for own in lines]
        self.words = np.array([len(w) for w in words], np.int64)
        self.inner, self.inner_sizes = _flat(inner)
        self.crossing, self.crossing_sizes = _flat(crossing)

    def bucket_counts(self) -> np.ndarray:
        """Features of all texts per bucket: each distinct line times its occurrences, and the runs across lines."""
        times = np.bincount(self.line_of, minlength=len(self.words))
        counts = np.zeros(BUCKETS, np.int64)
        np.add.at(counts, self.inner, np.repeat(times, self.inner_sizes))
        return counts + np.bincount(self.crossing, minlength=BUCKETS)

    def per_text(self, gains: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Words, features and summed gains of every text."""
        sums = [self.words, self.inner_sizes, _sums(gains[self.inner], self.inner_sizes)]
        words, features, weight = (_sums(x[self.line_of], self.lines_per_text) for x in sums)
        return words, features + self.crossing_sizes, weight + _sums(gains[self.crossing], self.crossing_sizes)


def _flat(groups: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.array([x for group in groups for x in group], np.int64), np.array([len(group) for group in groups], np.int64)


def _sums(values: np.ndarray, sizes) -> np.ndarray:
    """Sums of consecutive groups of ``values``."""
    ends = np.cumsum(sizes, dtype=np.int64)
    totals = np.append(0, np.cumsum(values))
    return totals[ends] - totals[ends - sizes]


def count_features(docs: DataFrame, longest: int = 1) -> np.ndarray:
    """Features of all texts per bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, buckets = np.zeros(BUCKETS, np.int64), WordBuckets()
        for batch in slices(batches, "text", SHARE_BYTES):
            counts += Segments(texts(batch), longest, buckets).bucket_counts()
        used = np.flatnonzero(counts)
        yield pa.record_batch([used, counts[used]], ["bucket", "n"])

    parts = docs.select("text").mapInArrow(run, "bucket long, n long")
    counts = np.zeros(BUCKETS, np.int64)
    for row in parts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log ratio of each bucket's smoothed shares in target and corpus, rounded down."""
    held, wanted = float(corpus.sum()), float(target.sum())
    ratios = (target + 1.0) * (held + BUCKETS) / ((corpus + 1.0) * (wanted + BUCKETS))
    return np.array([math.floor(1000 * math.log(r)) for r in ratios.tolist()], np.int64)


def weigh(docs: DataFrame, target: DataFrame, longest: int = 1) -> DataFrame:
    """Words, features and importance weight of every document: (doc_id, n_words, n_features, weight)."""
    gains = bucket_gains(count_features(docs, longest), count_features(target, longest))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets = WordBuckets()
        for batch in slices(batches, "text", SHARE_BYTES):
            columns = Segments(texts(batch), longest, buckets).per_text(gains)
            yield pa.record_batch([batch.column(0), *columns], ["doc_id", "n_words", "n_features", "weight"])

    schema = "doc_id long, n_words long, n_features long, weight long"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def resample(
    docs: DataFrame, target: DataFrame, longest: int = 1, min_words: int = 20, percent: int = 10, seed: int = 2024
) -> DataFrame:
    """Draw ``percent`` of the documents of at least ``min_words`` words, by their likeness to ``target``.

    ``docs`` has doc_id and text, ``target`` has text; other columns are left
    out.  Returns one row per document: doc_id, n_features, weight, score and
    rank (1, 2, 3 ... by falling score, then rising doc_id, a null doc_id
    last; null if not drawn).  Null, empty and wordless texts have no features
    and weight 0.  The noise follows from ``seed`` and doc_id, so reruns draw
    the same documents, and rows that repeat a doc_id share it.  An empty
    target favours rare features.
    """
    weights = weigh(docs, target, longest)
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((draw.cast("double") + 0.5) / 4294967296.0)))
    scored = cut_lineage(weights.withColumn("score", F.col("weight") + noise).withColumn("_long", F.col("n_words") >= min_words))
    drawn = scored.where("_long").count() * percent // 100
    placed = numbered(scored, F.desc("_long"), F.desc("score"), F.asc_nulls_last("doc_id"))
    rank = F.when(F.col("number") < drawn, F.col("number") + 1)
    return placed.select("doc_id", "n_features", "weight", "score", rank.alias("rank"))
