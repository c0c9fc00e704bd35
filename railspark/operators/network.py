"""The station network of planned paths, and searches over it.

Edges come from consecutive names of every planned arrival and departure
path (``ppth``), in both directions, de-duplicated with map-side combining.
The graph algorithms are level-synchronous DataFrame loops: each step is a
join of the current frontier (or rank vector) with the cached edge list and
an aggregation by destination.  The driver only sees one scalar per step to
decide whether to stop; vertices, paths and ranks stay distributed, and each
step's result is checkpointed in the shared checkpoint folder, so plans stay
short and a lost executor recomputes from the last step, not the first.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railspark.functions.paths import neighbour_pairs, route_stations
from railspark.operators.flatten import first
from railspark.operators.joins import fits_broadcast
from railspark.workspace import cut_lineage

def edges_of_paths(paths: DataFrame) -> DataFrame:
    """Distinct directed edges from a one-column frame of pipe-joined paths (``path``).

    Pairs are de-duplicated in one direction first (a map-side combined
    aggregation that shrinks millions of path steps to the network's size),
    then mirrored.
    """
    names = paths.where(F.col("path").isNotNull()).select(route_stations(F.col("path")).alias("n"))
    one_way = neighbour_pairs(names, "n").distinct()
    both = one_way.union(one_way.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return both.distinct().select(F.col("a").alias("src"), F.col("b").alias("dst"))


def network_edges(plan_rows: DataFrame) -> DataFrame:
    """Distinct directed edges ``(src, dst)`` between neighbouring path names.

    Paths are the ``ppth`` of the first arrival and first departure.  The
    row's own station is not linked to its paths, a one-name path adds
    nothing, and self-loops are kept.
    """
    paths = plan_rows.select(
        first("s.ar").getField("ppth").alias("a"), first("s.dp").getField("ppth").alias("d")
    )
    return edges_of_paths(paths.select(F.explode(F.array("a", "d")).alias("path")))


def network_edges_of_details(stop_details: DataFrame) -> DataFrame:
    """Edges from a stop-details table (``arrival_path``, ``departure_path``)."""
    paths = F.array("arrival_path", "departure_path")
    return edges_of_paths(stop_details.select(F.explode(paths).alias("path")))


def _materialise(df: DataFrame, step: int) -> DataFrame:
    """Materialise a step's result in the checkpoint folder.

    Each step's result is tiny next to the feeds, and a short plan keeps the
    per-step planning cost flat; a lost executor recomputes one step at most.
    """
    return cut_lineage(df)


class _Side:
    """Joins against a frame that is broadcast when a size check allows it."""

    def __init__(self, df: DataFrame, small: bool):
        self.df = df
        self.small = small

    @staticmethod
    def of(df: DataFrame) -> "_Side":
        df = cut_lineage(df)
        return _Side(df, fits_broadcast(df))

    def rhs(self, df: DataFrame | None = None) -> DataFrame:
        """``df`` (default: the edges), hinted for broadcast when the network is small."""
        target = self.df if df is None else df
        return F.broadcast(target) if self.small else target


def hop_distances(edges: DataFrame, source: str) -> DataFrame:
    """Fewest-hop distance from ``source`` to every reachable station.

    A source outside the network yields only its own row at 0 hops.  The
    visited set and frontier are bounded by the station count, so they are
    broadcast whenever the edge list itself is.
    """
    spark = edges.sparkSession
    net = _Side.of(edges.select("src", "dst"))
    visited = spark.createDataFrame([(source, 0)], "station string, hops int")
    frontier = visited.select("station")
    step = 0
    while True:
        step += 1
        new = (
            frontier.join(net.rhs(), frontier["station"] == net.df["src"])
            .select(F.col("dst").alias("station"))
            .join(net.rhs(visited.select("station")), "station", "left_anti")
            .distinct()
            .withColumn("hops", F.lit(step))
        )
        new = _materialise(new, step)
        if new.count() == 0:
            break
        visited = _materialise(visited.unionByName(new), step)
        frontier = new.select("station")
    return visited


def shortest_route(edges: DataFrame, source: str, target: str) -> DataFrame:
    """One fewest-edge route from ``source`` to ``target``; no row when unreachable.

    Among equally short routes the lexicographically smallest name array
    wins.  Every station keeps only its smallest path of the current level:
    all paths of one level have the same length, so the smallest extension of
    a station is its smallest predecessor path followed by the station.
    """
    spark = edges.sparkSession
    schema = "source string, target string, path array<string>, hops int"
    if source == target:
        return spark.createDataFrame([(source, target, [source], 0)], schema)
    net = _Side.of(edges.select("src", "dst"))
    frontier = spark.createDataFrame([(source, [source])], "station string, path array<string>")
    visited = frontier.select("station")
    step = 0
    while True:
        step += 1
        extended = (
            frontier.join(net.rhs(), frontier["station"] == net.df["src"])
            .select(F.col("dst").alias("station"), F.concat("path", F.array("dst")).alias("path"))
            .join(net.rhs(visited), "station", "left_anti")
            .groupBy("station")
            .agg(F.min("path").alias("path"))
        )
        extended = _materialise(extended, step)
        counts = extended.agg(
            F.count(F.lit(1)).alias("n"), F.count_if(F.col("station") == F.lit(target)).alias("hit")
        ).first()
        if counts["hit"]:
            return extended.where(F.col("station") == F.lit(target)).select(
                F.lit(source).alias("source"),
                F.lit(target).alias("target"),
                "path",
                (F.size("path") - 1).alias("hops"),
            )
        if counts["n"] == 0:
            return spark.createDataFrame([], schema)
        visited = _materialise(visited.unionByName(extended.select("station")), step)
        frontier = extended


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each station with the smallest name in its component and the component size.

    Min-label propagation with pointer jumping: each round every station
    takes the smallest label among itself and its neighbours, then the label
    of that label.  Jumping lets labels travel along chains of stations that
    already agree, so the number of rounds grows with the logarithm of the
    diameter instead of the diameter.  The loop ends when no label changes.
    """
    net = _Side.of(edges.select("src", "dst"))
    labels = (
        net.df.select(F.col("src").alias("station"))
        .union(net.df.select(F.col("dst").alias("station")))
        .distinct()
        .withColumn("component", F.col("station"))
    )
    labels = cut_lineage(labels)
    step = 0
    while True:
        step += 1
        offered = (
            labels.join(net.rhs(), labels["station"] == net.df["src"])
            .select(F.col("dst").alias("station"), F.col("component").alias("offer"))
            .groupBy("station")
            .agg(F.min("offer").alias("offer"))
        )
        hooked = labels.join(offered, "station", "left").select(
            "station",
            "component",
            F.least("component", F.coalesce("offer", "component")).alias("hooked"),
        )
        pointers = labels.select(F.col("station").alias("hooked"), F.col("component").alias("jump"))
        updated = hooked.join(pointers, "hooked", "left").select(
            "station",
            F.least("hooked", F.coalesce("jump", "hooked")).alias("new_component"),
            "component",
        )
        updated = _materialise(
            updated.select(
                "station",
                F.col("new_component").alias("component"),
                (F.col("new_component") < F.col("component")).alias("changed"),
            ),
            step,
        )
        changed = updated.agg(F.count_if("changed")).first()[0]
        labels = updated.select("station", "component")
        if changed == 0:
            break
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select("station", "component", "size")


def pagerank(
    edges: DataFrame, damping: float = 0.85, rel_tol: float = 1e-6
) -> DataFrame:
    """PageRank with uniform teleport over the stations of the edge list.

    Every station has an out-edge in an undirected network, so there is no
    dangling mass.  Power iteration stops once the L1 change of the rank
    vector bounds every rank's error below ``rel_tol`` of the smallest
    possible rank, ``(1 - damping) / N``; if the change stops shrinking before
    that, an error is raised.  Each iteration is one job: the new
    ranks and their change are computed together and cached.
    """
    pairs = edges.select("src", "dst").distinct()
    out_deg = pairs.groupBy("src").agg(F.count(F.lit(1)).alias("out"))
    weighted = pairs.join(out_deg, "src").select("src", "dst", (F.lit(1.0) / F.col("out")).alias("w"))
    net = _Side.of(weighted)
    stations = cut_lineage(
        pairs.select(F.col("src").alias("station")).union(pairs.select(F.col("dst").alias("station"))).distinct()
    )
    n = stations.count()
    if n == 0:
        return stations.withColumn("pagerank", F.lit(0.0))
    teleport = (1.0 - damping) / n
    # L1 change c bounds the remaining error by c * damping / (1 - damping).
    tol = rel_tol * teleport * (1.0 - damping) / damping
    ranks = cut_lineage(stations.withColumn("pagerank", F.lit(1.0 / n)))
    step, last = 0, math.inf
    while True:
        step += 1
        contrib = (
            ranks.join(net.rhs(), ranks["station"] == net.df["src"])
            .groupBy(F.col("dst").alias("station"))
            .agg(F.sum(F.col("pagerank") * F.col("w")).alias("c"))
        )
        new = (
            ranks.withColumnRenamed("pagerank", "old")
            .join(contrib, "station", "left")
            .select(
                "station",
                (F.lit(teleport) + F.lit(damping) * F.coalesce("c", F.lit(0.0))).alias("pagerank"),
                "old",
            )
            .withColumn("change", F.abs(F.col("pagerank") - F.col("old")))
        )
        new = _materialise(new, step)
        delta = new.agg(F.sum("change")).first()[0]
        ranks = new.select("station", "pagerank")
        if delta < tol:
            return ranks
        # Each step shrinks the change by the damping factor, until rounding errors are all that is left.
        if delta >= last:
            raise ArithmeticError(f"ranks did not converge: they still change by {delta}, more than {tol}")
        last = delta


def spanning_forest(links: DataFrame, roots: DataFrame) -> DataFrame:
    """Breadth-first trees from the given ``station`` rows: (station, parent, depth), a root having no parent."""
    net = _Side.of(links.select("src", "dst"))
    frontier = roots.select("station", F.lit(None).cast("string").alias("parent"), F.lit(0).alias("depth"))
    tree, step = cut_lineage(frontier), 0
    frontier = tree
    while True:
        step += 1
        frontier = _materialise(
            frontier.select(F.col("station").alias("src"))
            .join(net.rhs(), "src")
            .join(net.rhs(tree.select(F.col("station").alias("dst"))), "dst", "left_anti")
            .groupBy(F.col("dst").alias("station"))
            .agg(F.min("src").alias("parent"), F.lit(step).alias("depth")),
            step,
        )
        if frontier.isEmpty():
            return tree
        tree = _materialise(tree.unionByName(frontier), step)


def critical_links(edges: DataFrame) -> DataFrame:
    """Links whose closure cuts stations off, with the size of the smaller part they leave.

    Every component gets a breadth-first tree.  A link of the tree is critical
    exactly if no other link leads out of the part below it.  So the other
    links climb the trees from the deepest level up, both ends at a time,
    until their ends meet; each tree link that they pass has a way around it.
    Ends that meet on their way go on as one, so the climbing links only get
    fewer.  The result is exact, and the loop runs once per level.
    """
    links = cut_lineage(edges.where("src <> dst").select("src", "dst").distinct())
    parts = cut_lineage(connected_components(links))
    tree = spanning_forest(links, parts.where("station = component").select("station"))
    tree_links = tree.where("parent is not null").select(
        F.least("station", "parent").alias("a"), F.greatest("station", "parent").alias("b")
    )
    climbing = cut_lineage(links.where("src < dst").toDF("a", "b").join(tree_links, ["a", "b"], "left_anti"))
    below = edges.sparkSession.createDataFrame([], "station string, below bigint")
    found = edges.sparkSession.createDataFrame([], "station string, parent string, n bigint, passed boolean")
    for depth in range(tree.agg(F.max("depth")).first()[0] or 0, 0, -1):
        level = tree.where(F.col("depth") == depth).select("station", "parent")
        moves = climbing.join(level.toDF("a", "up_a"), "a", "left").join(level.toDF("b", "up_b"), "b", "left")
        ends = F.explode(F.array(F.when(F.col("up_a").isNotNull(), F.col("a")), F.when(F.col("up_b").isNotNull(), F.col("b"))))
        passed = moves.select(ends.alias("station")).dropna().distinct().withColumn("passed", F.lit(True))
        stations = cut_lineage(
            level.join(below, "station", "left")
            .join(passed, "station", "left")
            .select("station", "parent", (1 + F.coalesce("below", F.lit(0))).alias("n"), F.coalesce("passed", F.lit(False)).alias("passed"))
        )
        found = found.unionByName(stations.where("not passed"))
        below = stations.groupBy(F.col("parent").alias("station")).agg(F.sum("n").alias("below"))
        x, y = F.coalesce("up_a", "a"), F.coalesce("up_b", "b")
        climbing = cut_lineage(moves.select(F.least(x, y).alias("a"), F.greatest(x, y).alias("b")).where("a <> b").distinct())
    return found.join(parts, "station").select(
        F.least("station", "parent").alias("station_a"),
        F.greatest("station", "parent").alias("station_b"),
        F.least("n", F.col("size") - F.col("n")).alias("cut_off"),
    )
