"""Rank all documents for a set of queries by weighted, length-normalised term counts.

A document's vector holds the impact of each query term that it contains, a
query's vector the weights of its terms; a score is their inner product.  The
vectors are ordered by length and searched in buckets of similar length.  By
the Cauchy-Schwarz inequality a bucket whose longest vector cannot reach a
query's tenth best score is skipped.  Inside a bucket the largest impacts of
each coordinate bound what a query's lighter terms can add, so that only
documents with some of its heavier terms are looked at.  The survivors are
scored exactly, in integers.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railspark.llm.common import slices, terms, texts
from railspark.workspace import cut_lineage

#: Bytes of query texts that are searched at a time; more queries take more passes over the documents.
BLOCK_BYTES = 8 << 20

#: Bytes of vectors in a bucket, and the longest vectors that set the first limits.
BUCKET_BYTES, FIRST_VECTORS = 1 << 20, 2048

#: Vector entries in a range of vectors, on average, which keeps tasks small however many documents there are.
RANGE_ENTRIES = 1_000_000

#: Stands for a missing doc_id, which comes last among equal scores.
LAST = (1 << 63) - 1


def query_blocks(queries: DataFrame, block_bytes: int = BLOCK_BYTES) -> Iterator[list[tuple[int, list[bytes]]]]:
    """The queries as (item_id, distinct terms), in blocks of about ``block_bytes``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = pa.array([sorted(set(terms(text))) for text in texts(batch)], pa.list_(pa.binary()))
            yield pa.record_batch([batch.column(0), found], ["item_id", "terms"])

    split = queries.select(F.col("item_id").cast("long"), "text").mapInArrow(run, "item_id long, terms array<binary>")
    block, held = [], 0
    for row in split.toLocalIterator():
        block.append((row.item_id, [bytes(t) for t in row.terms]))
        held += sum(map(len, block[-1][1]))
        if held > block_bytes:
            yield block
            block, held = [], 0
    if block:
        yield block


def count_terms(docs: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """Per document: ``n`` terms in all, and the places in ``vocabulary`` and counts of those it holds."""
    places = {term: i for i, term in enumerate(vocabulary)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sizes, found = [], []
            for text in texts(batch):
                words = terms(text)
                sizes.append(len(words))
                found.append(Counter(filter(None.__ne__, map(places.get, words))))
            columns = [pa.array([list(part(f)) for f in found], pa.list_(pa.int32())) for part in (Counter.keys, Counter.values)]
            yield pa.record_batch([batch.column(0), pa.array(sizes, pa.int64()), *columns], ["doc_id", "n", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n long, terms array<int>, counts array<int>")


def term_weights(counted: DataFrame, n_docs: int, size: int) -> np.ndarray:
    """Weight of each vocabulary term: the rarer, the heavier."""
    weights = np.zeros(size, np.int64)
    for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[row.term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * row["count"] + 1)))
    return weights


def impact_vectors(counted: DataFrame, n_docs: int, n_terms: int) -> DataFrame:
    """Per document with query terms: their integer impacts, and the vector's length."""
    m = F.expr(f"100 - 90 + (90 * n * {n_docs}L) div {max(n_terms, 1)}L")
    impacts = F.expr("transform(counts, tf -> cast((1000000000L * tf) div (1000L * tf + 8 * m) as int))")
    squares = F.aggregate("impacts", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    held = counted.where(F.size("terms") > 0).withColumn("m", m).withColumn("impacts", impacts)
    return held.select("doc_id", "row", "terms", "impacts", F.sqrt(squares).alias("length"))


def _spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places of several ranges, one after the other."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class Bucket:
    """Document vectors of similar length, by document and by term."""

    def __init__(self, batch: pa.RecordBatch, size: int):
        lists, impacts = batch.column(1), batch.column(2)
        self.doc_ids = batch.column(0).fill_null(LAST).to_numpy(zero_copy_only=False)
        self.terms, self.impacts = (x.flatten().to_numpy().astype(np.int64) for x in (lists, impacts))
        self.sizes = lists.value_lengths().to_numpy().astype(np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.longest = batch.column(3).to_numpy().max()
        order = np.argsort(self.terms, kind="stable")
        self.docs_by_term = np.repeat(np.arange(len(self.sizes)), self.sizes)[order]
        self.impacts_by_term = self.impacts[order]
        self.term_sizes = np.bincount(self.terms, minlength=size)
        self.term_starts = np.cumsum(self.term_sizes) - self.term_sizes
        self.greatest = np.zeros(size, np.int64)
        np.maximum.at(self.greatest, self.terms, self.impacts)

    def candidates(self, query: np.ndarray, weights: np.ndarray, tails: np.ndarray, limit: int) -> np.ndarray:
        """Documents whose score may reach ``limit``.

        ``query`` lists the terms by falling weight, and ``tails`` has the
        length of the query's vector from each term on.
        """
        # Rounding of the bounds must never hide a document that just reaches the limit.
        least = limit * (1 - 1e-9)
        if tails[0] * self.longest < least:
            return np.empty(0, np.int64)
        rest = np.append(np.cumsum((weights * self.greatest[query])[::-1])[::-1], 0)
        rest = np.minimum(rest, tails * self.longest)
        leading = int(np.argmax(rest < least))
        heavy = query[:leading]
        sizes = self.term_sizes[heavy]
        at = _spans(self.term_starts[heavy], sizes)
        found = np.bincount(self.docs_by_term[at], self.impacts_by_term[at] * np.repeat(weights[:leading], sizes), len(self.sizes))
        return np.flatnonzero((found > 0) & (found + rest[leading] >= least))

    def scores(self, docs: np.ndarray, weight_of: np.ndarray) -> np.ndarray:
        """Exact scores of some documents."""
        at = _spans(self.starts[docs], self.sizes[docs])
        return np.add.reduceat(weight_of[self.terms[at]] * self.impacts[at], np.cumsum(self.sizes[docs]) - self.sizes[docs])


def _search(queries: list[tuple[int, np.ndarray]], weights: np.ndarray, limits: np.ndarray, k: int) -> Callable:
    """Best ``k`` documents of one task's buckets for every query, if they reach its limit."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(queries)
        least, weight_of = limits.copy(), np.zeros(len(weights), np.int64)
        own = [weights[terms] for _, terms in queries]
        tails = [np.append(np.sqrt(np.cumsum((w.astype(float) ** 2)[::-1])[::-1]), 0) for w in own]
        for batch in slices(batches, "terms", BUCKET_BYTES):
            bucket = Bucket(batch, len(weights))
            for i, (_, query) in enumerate(queries):
                docs = bucket.candidates(query, own[i], tails[i], least[i])
                if not len(docs):
                    continue
                weight_of[query] = own[i]
                ids, scores = (np.concatenate(x) for x in zip(best[i], (bucket.doc_ids[docs], bucket.scores(docs, weight_of))))
                weight_of[query] = 0
                order = np.lexsort((ids, -scores))[:k]
                best[i] = ids[order], scores[order]
                if len(order) == k:
                    least[i] = max(least[i], best[i][1][-1])
        numbers = np.repeat(np.arange(len(queries)), [len(ids) for ids, _ in best])
        ids, scores = (np.concatenate([*x, np.empty(0, np.int64)]) for x in (zip(*best) if best else ((), ())))
        good = scores > 0
        yield pa.record_batch([numbers[good], pa.array(ids[good], mask=ids[good] == LAST), scores[good]], ["query", "doc_id", "score"])

    return run


def _search_block(docs: DataFrame, block: list[tuple[int, list[bytes]]], k: int) -> DataFrame:
    vocabulary = sorted({term for _, own in block for term in own})
    counted = cut_lineage(count_terms(docs, vocabulary).withColumn("row", F.monotonically_increasing_id()))
    totals = F.count_if(F.col("n") > 0), F.sum("n"), F.sum(F.size("terms"))
    n_docs, n_terms, entries = (x or 0 for x in counted.agg(*totals).first())
    weights = term_weights(counted, n_docs, len(vocabulary))
    vectors = impact_vectors(counted, n_docs, n_terms)
    places = {term: i for i, term in enumerate(vocabulary)}
    queries = []
    for item_id, own in block:
        found = np.array([places[t] for t in own], np.int64)
        found = found[weights[found] > 0]
        queries.append((item_id, found[np.argsort(-weights[found], kind="stable")]))

    columns, schema = ["doc_id", "terms", "impacts", "length"], "query long, doc_id long, score long"
    limits = np.ones(len(queries), np.int64)
    longest = vectors.orderBy(F.desc("length"), "row").limit(FIRST_VECTORS).select(columns)
    first = longest.mapInArrow(_search(queries, weights, limits, k), schema)
    for row in first.groupBy("query").agg(F.min("score").alias("score"), F.count(F.lit(1)).alias("n")).where(F.col("n") == k).collect():
        limits[row.query] = row.score

    # A given number of ranges keeps all cores busy: the work lies in the search, not in the bytes.
    ranges = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), entries // RANGE_ENTRIES)
    order = F.desc("length"), F.asc("row")
    ordered = vectors.repartitionByRange(ranges, *order).sortWithinPartitions(*order).select(columns)
    best = ordered.mapInArrow(_search(queries, weights, limits, k), schema)
    items = docs.sparkSession.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(queries)], "query long, item_id long")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    ranked = best.withColumn("rank", rank).where(F.col("rank") <= k)
    return ranked.join(F.broadcast(items), "query").select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, queries: DataFrame, k: int = 10, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The ``k`` best documents for every query, with a score above 0.

    ``docs`` has doc_id and text, ``queries`` has item_id and text; other
    columns are left out.  Returns item_id, rank (from 1), doc_id and score.
    Equal scores rank by doc_id, a null doc_id last; rows that repeat a doc_id
    each count as a document.  Every row of ``queries`` is searched for
    itself, also if it repeats an item_id.  Null and termless texts match
    nothing, and a query without matches has no rows.
    """
    result = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for block in query_blocks(queries, block_bytes):
        result = result.unionByName(_search_block(docs, block, k))
    return result
