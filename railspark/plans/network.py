"""Station network jobs: edges, routes, distances, components and centrality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railspark.operators import network
from railspark.plans import inputs
from railspark.sources.feeds import snapshot_range, snapshot_time
from railspark.workspace import cut_lineage

HUB = "Velmar Hbf"


def station_network_edges(spark: SparkSession, root: str) -> DataFrame:
    """Distinct directed edges of the planned-path network over all snapshots."""
    return network.network_edges(inputs.accepted_plan(spark, root))


def _last_name(edges: DataFrame) -> str | None:
    return edges.agg(F.max("src")).first()[0]


def shortest_route(
    spark: SparkSession, root: str, source: str = HUB, target: str | None = None
) -> DataFrame:
    """Fewest-hop route between two names; the default target is the greatest name."""
    edges = cut_lineage(network.network_edges(inputs.accepted_plan(spark, root)))
    target = _last_name(edges) if target is None else target
    return network.shortest_route(edges, source, target if target is not None else source)


def busiest_plan_folder(plan: DataFrame) -> tuple[str, str]:
    """The snapshot folder holding the most plan rows (ties to the smallest)."""
    row = (
        plan.groupBy(snapshot_range().alias("r"), snapshot_time().alias("t"))
        .count()
        .orderBy(F.desc("count"), "r", "t")
        .first()
    )
    return row["r"], row["t"]


def station_route(
    spark: SparkSession,
    root: str,
    snapshot_range_name: str | None = None,
    snapshot_time_name: str | None = None,
    source: str = HUB,
    target: str | None = None,
) -> DataFrame:
    """Fewest-hop route over the network of one plan snapshot folder.

    Without a folder the busiest one is used; without a target, the greatest
    station name of that folder's network.
    """
    plan = inputs.accepted_plan(spark, root)
    if snapshot_range_name is None or snapshot_time_name is None:
        snapshot_range_name, snapshot_time_name = busiest_plan_folder(plan)
    folder = plan.where(
        (snapshot_range() == F.lit(snapshot_range_name)) & (snapshot_time() == F.lit(snapshot_time_name))
    )
    edges = cut_lineage(network.network_edges(folder))
    target = _last_name(edges) if target is None else target
    return network.shortest_route(edges, source, target if target is not None else source)


def hop_distances_from_station(spark: SparkSession, root: str, source: str = HUB) -> DataFrame:
    """Fewest-hop distance from ``source`` to every reachable station."""
    return network.hop_distances(network.network_edges(inputs.accepted_plan(spark, root)), source)


def network_components(spark: SparkSession, root: str) -> DataFrame:
    """Connected component label and size per station."""
    return network.connected_components(network.network_edges(inputs.accepted_plan(spark, root)))


def station_centrality_rank(spark: SparkSession, root: str) -> DataFrame:
    """PageRank of every station of the planned-path network."""
    return network.pagerank(network.network_edges(inputs.accepted_plan(spark, root)))


def critical_links(spark: SparkSession, root: str) -> DataFrame:
    """Links of the planned-path network without which some stations are cut off."""
    return network.critical_links(network.network_edges(inputs.accepted_plan(spark, root)))


# DuckDB statements of the results (over the landed tables as views) --------------------------------------------

SQL_EDGES = """
paths AS (
  SELECT string_split(s.ar[1].ppth, '|') AS n FROM plan_ok WHERE s.ar[1].ppth IS NOT NULL
  UNION ALL
  SELECT string_split(s.dp[1].ppth, '|') FROM plan_ok WHERE s.dp[1].ppth IS NOT NULL),
idx AS (SELECT n, unnest(range(1, len(n))) AS i FROM paths),
pairs AS (SELECT n[i] AS a, n[i + 1] AS b FROM idx),
edges AS (SELECT a AS src, b AS dst FROM pairs UNION SELECT b, a FROM pairs)"""

STATION_NETWORK_EDGES_SQL = "WITH" + inputs.SQL_ACCEPTED + "," + SQL_EDGES + """
SELECT src, dst FROM edges"""

NETWORK_COMPONENTS_SQL = "WITH RECURSIVE" + inputs.SQL_ACCEPTED + "," + SQL_EDGES + """,
reach(a, b) AS (
  SELECT src, src FROM edges
  UNION
  SELECT r.a, e.dst FROM reach r JOIN edges e ON e.src = r.b)
SELECT a AS station, min(b) AS component, count(*) AS size FROM reach GROUP BY a"""

HOP_DISTANCES_FROM_STATION_SQL = "WITH RECURSIVE" + inputs.SQL_ACCEPTED + "," + SQL_EDGES + """,
bfs(station, hops) AS (
  SELECT 'Velmar Hbf', 0
  UNION
  SELECT e.dst, b.hops + 1 FROM bfs b JOIN edges e ON e.src = b.station
  WHERE b.hops < (SELECT count(DISTINCT src) FROM edges))
SELECT station, min(hops)::INT AS hops FROM bfs GROUP BY station"""
