"""Find near-duplicate documents by the weighted Jaccard similarity of their word shingles.

Equal texts are one node.  A node's signature comes from BagMinHash: each
shingle is a Poisson process over the levels below its count, split into
blocks of doubling width, and every slot of the signature keeps its earliest
point.  Two signatures agree in a slot with the probability of the weighted
Jaccard similarity.  Nodes whose signatures agree in a band of slots meet in a
group; there a short sketch of the signature picks the pairs that may be
similar enough, and the true multiset overlap of these pairs decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railspark.llm.common import components, slices, texts
from railspark.operators.joins import join_checked
from railspark.workspace import cut_lineage

SHINGLE_WORDS = 5
SIMILARITY = 0.8

#: A pair of similarity 0.8 misses all bands once in 30,000 times.
BANDS, ROWS = 26, 5
SLOTS = BANDS * ROWS

#: Estimates at 130 slots err by 0.035 at 0.8: below the first a pair is not similar, from the second on it is.
POSSIBLE, SURE = 0.69, 0.93

#: Nodes of a group in one piece.  Larger groups are cut into pieces, and every two of them are compared.
BLOCK = 1024

#: Uncertain partners outside its own cluster that a node is verified with at once, by falling estimate.
#: Groups with more of them are settled in one task each.
PARTNERS = 3


def _mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit mixer."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def shingles(text: bytes, words: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct runs of ``words`` lower-cased words, and their counts.

    A shorter text is one shingle, an empty one has none.
    """
    found = text.lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    size = max(len(hashes) - words + 1, min(len(hashes), 1))
    total = np.zeros(size, np.uint64)
    for i in range(min(words, len(hashes))):
        total = _mix(total + np.uint64(i + 1)) + hashes[i : i + size]
    return np.unique(total, return_counts=True)


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two shingle multisets; two empty ones are equal."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = int(np.minimum(a[1][i], b[1][j]).sum())
    every = int(a[1].sum() + b[1].sum()) - shared
    return shared / every if every else 1.0


def signatures(bags: list[tuple[np.ndarray, np.ndarray]], slots: int = SLOTS) -> np.ndarray:
    """BagMinHash signatures (one row per multiset) as the times of the earliest points."""
    owner = np.repeat(np.arange(len(bags)), [len(b[0]) for b in bags])
    element = np.concatenate([b[0] for b in bags]) if bags else np.empty(0, np.uint64)
    weight = np.concatenate([b[1] for b in bags]) if bags else np.empty(0, np.int64)
    # Block 0 is level 1; block k holds levels 2^(k-1)+1 to 2^k and has that many times the rate.
    blocks = np.ceil(np.log2(np.maximum(weight, 1))).astype(np.int64) + 1
    block = np.arange(blocks.sum()) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    owner, element, weight = (np.repeat(x, blocks) for x in (owner, element, weight))
    width = np.where(block > 0, 1 << np.maximum(block - 1, 0), 1).astype(np.uint64)
    below = np.where(block > 0, width, 0).astype(np.uint64)
    state = _mix(element + block.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    time = np.zeros(len(state))
    first = np.full(len(bags) * slots, np.inf)
    while len(state):
        state = _mix(state + np.uint64(0x9E3779B97F4A7C15))
        time = time - np.log(((state >> np.uint64(11)).astype(float) + 0.5) / 2.0**53) / width
        other = _mix(state ^ np.uint64(0xD1B54A32D192ED03))
        slot = ((other >> np.uint64(32)) * np.uint64(slots) >> np.uint64(32)).astype(np.int64)
        level = below + np.uint64(1) + (other & (width - np.uint64(1)))
        real = level <= weight.astype(np.uint64)
        np.minimum.at(first, (owner * slots + slot)[real], time[real])
        # A process goes on while it could still be the earliest in some slot of its owner.
        on = time < first.reshape(-1, slots).max(axis=1)[owner]
        state, time, owner, weight, width, below = (x[on] for x in (state, time, owner, weight, width, below))
    return first.reshape(-1, slots)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sketch (a byte per slot) and band keys of every text."""
    for batch in slices(batches, "text", 4 << 20):
        bits = _mix(signatures([shingles(t) for t in texts(batch)]).view(np.uint64))
        keys = np.zeros((len(bits), BANDS), np.uint64)
        for row in range(ROWS):
            keys = _mix(keys + bits[:, row::ROWS] + np.arange(BANDS, dtype=np.uint64))
        sketches = (bits & np.uint64(255)).astype(np.uint8)
        offsets = np.arange(0, len(bits) * BANDS + 1, BANDS, dtype=np.int32)
        yield pa.record_batch(
            [
                batch.column(0),
                batch.column(1),
                pa.array([x.tobytes() for x in sketches], pa.binary()),
                pa.ListArray.from_arrays(offsets, keys.reshape(-1).view(np.int64)),
            ],
            ["node", "doc_id", "sketch", "keys"],
        )


def _likely_pairs(sketches: np.ndarray) -> tuple[np.ndarray, np.ndarray, bool]:
    """Positions of the pairs to verify in one block of nodes, and whether more are possible.

    Surely similar nodes form clusters, each joined by the edges of a search
    tree; beyond its cluster a node gets its closest possible PARTNERS.
    """
    size = len(sketches)
    if size == 2:
        near = int((sketches[0] == sketches[1]).mean() >= POSSIBLE)
        return np.zeros(near, int), np.ones(near, int), False
    alike = np.array([(sketches == s).mean(axis=1, dtype=np.float32) for s in sketches])
    cluster, left, right = np.full(size, -1), [], []
    for start in range(size):
        if cluster[start] >= 0:
            continue
        cluster[start], queue = start, [start]
        while queue:
            node = queue.pop()
            new = np.flatnonzero((alike[node] >= SURE) & (cluster < 0))
            cluster[new] = start
            queue += new.tolist()
            left += [node] * len(new)
            right += new.tolist()
    alike[cluster[:, None] == cluster] = 0
    best = np.argsort(-alike, axis=1, kind="stable")[:, :PARTNERS]
    rows, columns = np.nonzero(np.take_along_axis(alike, best, 1) >= POSSIBLE)
    more = bool(((alike >= POSSIBLE).sum(axis=1) > PARTNERS).any())
    return np.r_[left, rows].astype(int), np.r_[right, best[rows, columns]].astype(int), more


MEETING = ["key", "low", "high"]


def _compare_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs to verify from rows sorted by MEETING, and a row without a pair for each block with more of them."""

    def pairs(keys: np.ndarray, nodes: np.ndarray, sketches: np.ndarray) -> pa.RecordBatch:
        cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        found, unfinished = [np.empty((2, 0), np.int64)], []
        for start, stop in zip(np.r_[0, cuts], np.r_[cuts, len(keys)]):
            if stop - start > 1:
                a, b, more = _likely_pairs(sketches[start:stop])
                found.append(np.stack([nodes[start + a], nodes[start + b]]))
                unfinished += [keys[start].tolist()] * more
        ends, none = np.hstack(found), [None] * len(unfinished)
        columns = [ends.min(axis=0).tolist() + none, ends.max(axis=0).tolist() + none]
        columns += [[None] * ends.shape[1] + list(x) for x in (zip(*unfinished) if unfinished else [()] * 3)]
        return pa.record_batch([pa.array(c, pa.int64()) for c in columns], ["a", "b", *MEETING])

    held = np.empty((0, 3), np.int64), np.empty(0, np.int64), np.empty((0, SLOTS), np.uint8)
    for batch in batches:
        if not batch.num_rows:
            continue
        *keys, nodes = (batch.column(i).to_numpy() for i in range(4))
        sketches = np.frombuffer(b"".join(batch.column(4).to_pylist()), np.uint8).reshape(-1, SLOTS)
        rows = [np.concatenate(x) for x in zip(held, (np.stack(keys, axis=1), nodes, sketches))]
        last = np.flatnonzero((rows[0] == rows[0][-1]).all(axis=1))[0]
        held = tuple(x[last:] for x in rows)
        if last:
            yield pairs(*(x[:last] for x in rows))
    if len(held[0]):
        yield pairs(*held)


def _settle_block(least: float):
    """Links between the components of one block: every possible pair is verified until both ends are connected."""

    def run(block: pa.Table) -> pa.Table:
        nodes, component = block.column("node").to_pylist(), block.column("component").to_numpy().copy()
        sketches = np.frombuffer(b"".join(block.column("sketch").to_pylist()), np.uint8).reshape(-1, SLOTS)
        contents, bags, links = block.column("text").cast(pa.binary()), {}, []
        alike = np.array([(sketches == s).mean(axis=1, dtype=np.float32) for s in sketches])
        alike[component[:, None] == component] = 0
        a, b = np.nonzero(np.triu(alike, 1) >= POSSIBLE)
        for i in np.argsort(-alike[a, b], kind="stable"):
            pair = a[i], b[i]
            if component[pair[0]] != component[pair[1]]:
                for x in pair:
                    if x not in bags:
                        bags[x] = shingles(contents[int(x)].as_py())
                if similarity(*(bags[x] for x in pair)) >= least:
                    component[component == component[pair[1]]] = component[pair[0]]
                    links.append([nodes[x] for x in pair])
        return pa.table([pa.array(x, pa.int64()) for x in (zip(*links) if links else [(), ()])], ["a", "b"])

    return run


def meetings(signed: DataFrame) -> DataFrame:
    """Nodes that share a band, by the group (or two pieces of a large one) in which they are compared."""
    bands = signed.select("node", F.explode("keys").alias("key"))
    sizes = bands.groupBy("key").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    pieces = F.ceil(F.col("members") / BLOCK)
    placed = bands.join(sizes, "key").withColumn("piece", F.pmod("node", pieces))
    met = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), pieces - 1)))
    return met.select("key", F.least("piece", "other").alias("low"), F.greatest("piece", "other").alias("high"), "node")


def candidate_pairs(met: DataFrame, signed: DataFrame) -> DataFrame:
    """Pairs (a, b) whose sketches allow the similarity, and MEETING of every group that has more of them."""
    return (
        met.join(signed.select("node", "sketch"), "node")
        .select(*MEETING, "node", "sketch")
        .repartition(*MEETING)
        .sortWithinPartitions(*MEETING, "node")
        .mapInArrow(_compare_blocks, "a long, b long, key long, low long, high long")
        .distinct()
    )


def _texts_of(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """One text of each wanted node, stored."""
    wanted = join_checked(rows, nodes.distinct(), "node", "left_semi")
    return cut_lineage(wanted.groupBy("node").agg(F.any_value("text").alias("text")))


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """True similarity of pairs of texts."""
    last, bag = None, None
    for batch in slices(batches, "text_b"):
        alike = []
        for a, text_a, text_b in zip(batch.column(0).to_pylist(), texts(batch, "text_a"), texts(batch, "text_b")):
            if a != last:
                last, bag = a, shingles(text_a)
            alike.append(similarity(bag, shingles(text_b)))
        yield pa.record_batch([batch.column(0), batch.column(1), pa.array(alike, pa.float64())], ["a", "b", "similarity"])


def similar_pairs(docs: DataFrame, least: float = SIMILARITY) -> tuple[DataFrame, DataFrame]:
    """Nodes (node, doc_id: the smallest of its equal texts) and verified pairs (a, b) of them.

    A node is the 64-bit hash of a text.  The pairs connect all texts that
    similarities of at least ``least`` connect, without listing every pair.
    """
    rows = docs.select(_node().alias("node"), F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    signed = cut_lineage(
        rows.mapInArrow(_sign, "node long, doc_id long, sketch binary, keys array<long>")
        .groupBy("node")
        .agg(F.min("doc_id").alias("doc_id"), F.any_value("sketch").alias("sketch"), F.any_value("keys").alias("keys"))
    )
    met = cut_lineage(meetings(signed))
    found = cut_lineage(candidate_pairs(met, signed))
    pairs = found.where("a IS NOT NULL").select("a", "b")
    own = _texts_of(rows, pairs.select(F.col("a").alias("node")).union(pairs.select("b")))
    links = cut_lineage(
        pairs.join(own.toDF("b", "text_b"), "b")
        .join(own.toDF("a", "text_a"), "a")
        .select("a", "b", "text_a", "text_b")
        .mapInArrow(_verify, "a long, b long, similarity double")
        .where(F.col("similarity") >= least)
        .select("a", "b")
    )
    # Groups with possible partners left are settled by themselves, across what is not connected yet.
    rest = cut_lineage(met.join(found.where("a IS NULL").select(*MEETING), MEETING, "left_semi"))
    if not rest.isEmpty():
        known = rest.join(components(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
        full = known.join(signed.select("node", "sketch"), "node").join(_texts_of(rows, rest.select("node")), "node")
        links = cut_lineage(links.unionByName(full.groupBy(*MEETING).applyInArrow(_settle_block(least), "a long, b long")))
    return signed.select("node", "doc_id"), links


def _node():
    return F.xxhash64(F.coalesce("text", F.lit("")))


def duplicate_classes(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """Class of every text: (node, class_id), the smallest doc_id of all connected texts.

    Texts with null doc_ids alone have a null class_id of their own.
    """
    nodes, links = similar_pairs(docs, least)
    labels = components(links)
    joined = nodes.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    ids = joined.groupBy("component").agg(F.min("doc_id").alias("class_id"))
    return joined.join(ids, "component").select("node", "component", "class_id")


def near_duplicates(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """One row per row of ``docs``: doc_id, class_id, and ``kept`` for the document that stands for its class.

    Null and empty texts are equal to each other.  Rows that repeat the
    doc_id of a class are all marked as kept; ``drop_near_duplicates`` leaves
    one row.
    """
    classes = cut_lineage(duplicate_classes(docs, least))
    rows = docs.select("doc_id", _node().alias("node"))
    return rows.join(classes, "node").select("doc_id", "class_id", F.col("doc_id").eqNullSafe(F.col("class_id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """The rows of ``docs`` with one document left of each class: the smallest doc_id, null last."""
    classes = duplicate_classes(docs, least)
    rows = docs.select(F.col("doc_id").alias("_id"), _node().alias("node")).groupBy("_id", "node").agg(F.count(F.lit(1)).alias("rows"))
    order = F.struct(F.col("_id").isNull(), "_id", "node")
    first = rows.join(classes, "node").groupBy("component").agg(F.min_by(F.struct("_id", "node", "rows"), order).alias("first"))
    first = cut_lineage(first.select("first.*").withColumnRenamed("node", "_node"))
    marked = docs.select(F.struct("*").alias("_doc"), "doc_id", _node().alias("_text"))
    kept = marked.join(first, (F.col("_text") == F.col("_node")) & F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi")
    if not first.where("rows > 1").isEmpty():
        kept = kept.dropDuplicates(["_text"])
    return kept.select("_doc.*")
