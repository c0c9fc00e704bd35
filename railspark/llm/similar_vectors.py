"""Link embeddings of high cosine similarity.

Vectors that share the signs of a few random projections meet in a group.
There each vector has a binary code, the signs of its coordinates after a
random rotation, and a correction factor, the cosine between vector and code.
The product of a code with another rotated vector, divided by the factor,
estimates the cosine of both without bias, and its error has a known bound.
Only pairs whose bound reaches the threshold are computed again in double
precision from the vectors themselves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railspark.llm.common import components
from railspark.operators.joins import join_checked
from railspark.workspace import cut_lineage

LEAST_COSINE = 0.95

#: Share of linked pairs, at the threshold itself, that no group may hold.
MISSED = 0.001

#: Vectors that share a group on average, if all directions are alike.
GROUP = 256

#: Rows of a group in one piece; larger groups are compared piece by piece.
PIECE = 2048

#: Standard errors of an estimate that its bound allows.
ERRORS = 4.5

#: Pairs computed exactly at a time.
EXACT = 1 << 16


def valid_vector(column: str = "embedding") -> Column:
    """Whether a vector has a direction: no null, NaN or infinity in it, and not all zero."""
    value = F.col(column)
    fine = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(fine & F.exists(value, lambda x: x != 0), F.lit(False))


def group_plan(count: int, least: float = LEAST_COSINE) -> tuple[int, int]:
    """Signs per group key, and how many keys each vector needs for the accepted share of misses."""
    signs = max(1, round(math.log2(max(count, 2) / GROUP)))
    together = (1 - math.acos(least) / math.pi) ** signs
    return signs, math.ceil(math.log(MISSED) / math.log(1 - together))


def rotation(dimensions: int, seed: int = 0) -> np.ndarray:
    """A random orthogonal matrix."""
    q, r = np.linalg.qr(np.random.default_rng(seed).normal(size=(dimensions, dimensions)))
    return q * np.sign(np.diag(r))


def binary_codes(rotated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed signs of rotated unit vectors, and the cosine between each vector and its code."""
    return np.packbits(rotated >= 0, axis=1), np.abs(rotated).sum(axis=1) / math.sqrt(rotated.shape[1])


def estimated_cosines(codes: np.ndarray, factors: np.ndarray, rotated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unbiased cosines of coded vectors (rows) with rotated ones (columns), and each row's standard error."""
    size = rotated.shape[1]
    signs = np.unpackbits(codes, axis=1, count=size).astype(np.float32) * 2 - 1
    estimates = signs @ rotated.T.astype(np.float32) / (math.sqrt(size) * factors[:, None])
    return estimates, np.sqrt(np.maximum(1 - factors**2, 0) / max(size - 1, 1)) / factors


def similar_pairs(left: np.ndarray, right: np.ndarray | None, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the pairs of unit vectors with a cosine of at least ``least``.

    Without ``right`` every pair within ``left`` is looked at once.
    """
    turn = rotation(left.shape[1])
    codes, factors = binary_codes(left @ turn)
    others = left if right is None else right
    turned = others @ turn
    found = [np.empty((2, 0), np.int64)]
    for start in range(0, len(left), 256):
        part = slice(start, start + 256)
        estimates, errors = estimated_cosines(codes[part], factors[part], turned)
        a, b = np.nonzero(estimates + ERRORS * errors[:, None] >= least)
        a += start
        if right is None:
            a, b = a[a < b], b[a < b]
        for i in range(0, len(a), EXACT):
            x, y = a[i : i + EXACT], b[i : i + EXACT]
            near = np.einsum("ij,ij->i", left[x], others[y]) >= least
            found.append(np.stack([x[near], y[near]]))
    a, b = np.hstack(found)
    return a, b


def spanning_edges(size: int, a: np.ndarray, b: np.ndarray) -> list[tuple[int, int]]:
    """Edges of search trees that connect all that the pairs connect."""
    order = np.argsort(np.r_[a, b], kind="stable")
    partners = np.r_[b, a][order]
    ends = np.searchsorted(np.r_[a, b][order], np.arange(size + 1))
    seen, edges = np.zeros(size, bool), []
    for root in np.unique(np.r_[a, b]).tolist():
        queue = [] if seen[root] else [root]
        seen[root] = True
        while queue:
            node = queue.pop()
            new = partners[ends[node] : ends[node + 1]]
            new = np.unique(new[~seen[new]])
            seen[new] = True
            queue += new.tolist()
            edges += [(node, x) for x in new.tolist()]
    return edges


def _unit(values: pa.Array, size: int) -> np.ndarray:
    vectors = values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _group_keys(signs: int, tables: int):
    """Add one group key per table to (node, copies, size, embedding)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column(2).to_numpy()
            keys = np.zeros((len(sizes), tables), np.int64)
            for size in np.unique(sizes).tolist():
                own = np.flatnonzero(sizes == size)
                planes = np.random.default_rng(size).normal(size=(size, tables * signs))
                side = _unit(batch.column(3).take(pa.array(own)), size) @ planes >= 0
                keys[own] = side.reshape(len(own), tables, signs) @ (1 << np.arange(signs))
            offsets = np.arange(0, keys.size + 1, tables, dtype=np.int32)
            yield pa.record_batch([*batch.columns, pa.ListArray.from_arrays(offsets, keys.reshape(-1))], [*batch.schema.names, "keys"])

    return run


GROUP_COLUMNS = ["size", "table", "key", "low", "high"]


def _compare_groups(least: float):
    """Links of every vector within its group, and edges that connect what is linked.

    A pair that shares several groups counts in the first of them alone.
    """

    def compare(group: pa.Table) -> pa.RecordBatch:
        size, table, _, low, high = (group.column(c)[0].as_py() for c in GROUP_COLUMNS)
        nodes, copies = (group.column(c).to_numpy() for c in ("node", "copies"))
        vectors = _unit(group.column("embedding").combine_chunks(), size)
        keys = group.column("keys").combine_chunks().flatten().to_numpy().reshape(len(nodes), -1)
        if low == high:
            a, b = similar_pairs(vectors, None, least)
        else:
            first = group.column("piece").to_numpy() == low
            x, y = np.flatnonzero(first), np.flatnonzero(~first)
            a, b = similar_pairs(vectors[x], vectors[y], least) if len(x) and len(y) else (x[:0], y[:0])
            a, b = x[a], y[b]
        new = np.ones(len(a), bool)
        for earlier in range(table):
            new &= keys[a, earlier] != keys[b, earlier]
        a, b = a[new], b[new]
        links = np.bincount(a, copies[b], len(nodes)) + np.bincount(b, copies[a], len(nodes))
        used = np.flatnonzero(links)
        edges = np.array(spanning_edges(len(nodes), a, b), np.int64).reshape(-1, 2)
        columns = np.r_[nodes[used], nodes[edges[:, 0]]], np.r_[nodes[used], nodes[edges[:, 1]]]
        counts = np.r_[links[used], np.zeros(len(edges))].astype(np.int64)
        return pa.record_batch([*map(pa.array, columns), pa.array(counts)], ["a", "b", "links"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        last = None
        for batch in batches:
            marks = list(zip(*(batch.column(c).to_pylist() for c in GROUP_COLUMNS)))
            start = 0
            for i, mark in enumerate(marks):
                if mark != last:
                    if i > start:
                        held.append(pa.Table.from_batches([batch.slice(start, i - start)]))
                    if sum(map(len, held)) > 1:
                        yield compare(pa.concat_tables(held))
                    held, last, start = [], mark, i
            held.append(pa.Table.from_batches([batch.slice(start)]))
        if sum(map(len, held)) > 1:
            yield compare(pa.concat_tables(held))

    return run


def link_vectors(vectors: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """Links and components of all vectors: (vec_id, n_links, component_id, kept).

    Equal vectors are compared once and linked with each other.  ``n_links``
    counts the other rows linked directly, ``component_id`` is the smallest
    vec_id that links reach, and ``kept`` marks the row with this id.  Vectors
    without a direction, and those of another length, link with nothing; a
    null vec_id is the component of a vector only if no other id is in it.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding").withColumn("valid", valid_vector())
    node = F.xxhash64("embedding")
    distinct = cut_lineage(
        rows.where("valid")
        .groupBy(node.alias("node"))
        .agg(F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("vec_id"), F.any_value("embedding").alias("embedding"))
    )
    signs, tables = group_plan(distinct.count(), least)
    keyed = cut_lineage(
        distinct.select("node", "copies", F.size("embedding").alias("size"), F.col("embedding").cast("array<float>"))
        .mapInArrow(_group_keys(signs, tables), "node long, copies long, size int, embedding array<float>, keys array<long>")
    )
    spread = keyed.select("*", F.posexplode("keys").alias("table", "key"))
    group = ["size", "table", "key"]
    large = keyed.select("size", F.posexplode("keys").alias("table", "key")).groupBy(*group).count().where(F.col("count") > PIECE)
    # A large group becomes pieces; every two of them meet once.
    pieces = F.coalesce(F.ceil(F.col("count") / PIECE), F.lit(1))
    placed = join_checked(spread, large, group, "left").withColumn("pieces", pieces).withColumn("piece", F.pmod("node", "pieces"))
    met = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("pieces") - 1)))
    met = met.withColumns({"low": F.least("piece", "other"), "high": F.greatest("piece", "other")})
    found = cut_lineage(
        met.select(*GROUP_COLUMNS, "piece", "node", "copies", "embedding", "keys")
        .repartition(*GROUP_COLUMNS)
        .sortWithinPartitions(*GROUP_COLUMNS)
        .mapInArrow(_compare_groups(least), "a long, b long, links long")
    )
    labels = components(found.where("a <> b").select("a", "b"))
    links = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    joined = (
        distinct.select("node", "copies", "vec_id")
        .join(links, "node", "left")
        .join(labels, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    smallest = joined.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    known = joined.join(smallest, "component").select(
        "node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), "component_id"
    )
    result = rows.select("vec_id", F.when(F.col("valid"), node).alias("node")).join(known, "node", "left")
    component = F.when(F.col("links").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return result.select(
        "vec_id",
        F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )
