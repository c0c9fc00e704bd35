"""Match feed station names to catalogue names.

Feed files spell stations in many ways (case, prefixes, hyphens, umlaut
transliteration, trailing spaces, Unicode form).  Each distinct feed name is
mapped to one catalogue name: a manual override wins; otherwise the catalogue
entry with the best token-set similarity, ties going to the earliest entry.

The catalogue is small next to the feeds.  It is read in blocks of bounded size;
each block becomes an inverted index that travels to the tasks, which look up
their share of the names (see :mod:`railspark.functions.name_index`).  Neither
catalogue entries nor pairs are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railspark.functions import name_index, similarity
from railspark.functions.name_index import NameIndex
from railspark.workspace import cut_lineage

# The scoring code travels to the Python workers inside the task, so
# executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(similarity)
cloudpickle.register_pickle_by_value(name_index)

#: Catalogue entries that are indexed and sent to the tasks at a time.
BLOCK_SIZE = 100_000

CANDIDATE_SCHEMA = (
    "xml_station_name string, catalog_pos bigint, matched_station string, similarity_score double"
)
MATCH_COLUMNS = ["xml_station_name", "matched_station", "similarity_score", "match_type"]


def feed_names(plan_rows: DataFrame) -> DataFrame:
    """Distinct non-NULL feed station names, compared as exact text."""
    return (
        plan_rows.select(F.col("station").alias("xml_station_name"))
        .where(F.col("xml_station_name").isNotNull())
        .distinct()
    )


def effective_overrides(overrides: DataFrame) -> DataFrame:
    """One override per feed name: the line with the highest line number wins."""
    best = F.max(F.struct("line_no", "matched_station")).alias("o")
    return overrides.groupBy("xml_station_name").agg(best).select(
        F.col("o.line_no").alias("line_no"),
        "xml_station_name",
        F.col("o.matched_station").alias("matched_station"),
    )


def dangling_override_targets(overrides: DataFrame, catalog: DataFrame) -> DataFrame:
    """Effective overrides whose target is not exactly any catalogue name."""
    names = catalog.select(F.col("name").alias("matched_station")).distinct()
    return effective_overrides(overrides).join(names, "matched_station", "left_anti").select(
        "line_no", "xml_station_name", "matched_station"
    )


def catalog_blocks(catalog: DataFrame, block_size: int = BLOCK_SIZE) -> Iterator[NameIndex]:
    """Indexes of at most ``block_size`` catalogue entries each."""
    entries = []
    for row in catalog.select("catalog_pos", "name").toLocalIterator():
        entries.append((row.catalog_pos, row.name))
        if len(entries) == block_size:
            yield NameIndex(entries)
            entries = []
    if entries:
        yield NameIndex(entries)


def _look_up(index: NameIndex, k: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(name, *match) for name in batch["xml_station_name"] for match in index.top_k(name, k)]
            yield pd.DataFrame(found, columns=["xml_station_name", "catalog_pos", "matched_station", "similarity_score"])

    return run


def match_candidates(names: DataFrame, catalog: DataFrame, k: int = 3, block_size: int = BLOCK_SIZE) -> DataFrame:
    """The ``k`` best catalogue entries per distinct feed name, ranked from 1.

    Ranking is by score descending, then catalogue position ascending.  An
    empty catalogue matches nothing.
    """
    spark = names.sparkSession
    # Looking up takes time, not memory: a given number of parts keeps all cores busy.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    names = cut_lineage(names.select("xml_station_name").repartition(parts, "xml_station_name"))
    scored = spark.createDataFrame([], CANDIDATE_SCHEMA)
    for index in catalog_blocks(catalog, block_size):
        scored = scored.unionByName(names.mapInPandas(_look_up(index, k), CANDIDATE_SCHEMA))
    rank = F.row_number().over(
        Window.partitionBy("xml_station_name").orderBy(
            F.col("similarity_score").desc(), F.col("catalog_pos").asc()
        )
    )
    return (
        scored.withColumn("rank", rank)
        .where(F.col("rank") <= k)
        .select("xml_station_name", "rank", "matched_station", "catalog_pos", "similarity_score")
    )


def best_catalog_match(names: DataFrame, catalog: DataFrame) -> DataFrame:
    """Single best catalogue name per feed name, with no override and no threshold."""
    return match_candidates(names, catalog, k=1).select(
        "xml_station_name", "matched_station", "similarity_score"
    )


def match_with_overrides(names: DataFrame, catalog: DataFrame, overrides: DataFrame) -> DataFrame:
    """Overrides first (score 100, ``manual``), best similarity for the rest (``auto``)."""
    eff = effective_overrides(overrides).select("xml_station_name", "matched_station")
    manual = names.join(eff, "xml_station_name").select(
        "xml_station_name",
        "matched_station",
        F.lit(100.0).alias("similarity_score"),
        F.lit("manual").alias("match_type"),
    )
    rest = names.join(eff, "xml_station_name", "left_anti")
    auto = best_catalog_match(rest, catalog).withColumn("match_type", F.lit("auto"))
    return manual.unionByName(auto).select(*MATCH_COLUMNS)


def split_matches(matches: DataFrame, threshold: float = 70.0) -> tuple[DataFrame, DataFrame]:
    """Accepted (score at least ``threshold``) and unmatched names."""
    ok = F.col("similarity_score") >= F.lit(threshold)
    return matches.where(ok), matches.where(~ok)


def station_name_variants(matches: DataFrame) -> DataFrame:
    """Feed spellings mapped to each catalogue name, sorted by code point."""
    return matches.groupBy("matched_station").agg(
        F.array_sort(F.collect_set("xml_station_name")).alias("variants"),
        F.count_distinct("xml_station_name").alias("n_variants"),
    )
