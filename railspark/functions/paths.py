"""Route paths: pipe-joined station names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def route_stations(path: Column) -> Column:
    """Split a route on ``|`` with no trimming; empty pieces are names too."""
    return F.split(path, r"\|", -1)


def neighbour_pairs(df: DataFrame, names: str) -> DataFrame:
    """One ``(a, b)`` row per pair of neighbouring names in the array column ``names``.

    ``posexplode`` emits each name with its position and the next name is
    looked up by index, so no higher-order function runs per element; a NULL
    or one-name array yields no row.
    """
    exploded = df.select(F.posexplode(names).alias("i", "a"), F.col(names).alias("_names"))
    return exploded.select(
        "a", F.try_element_at("_names", F.col("i") + F.lit(2)).alias("b")
    ).where(F.col("i") < F.size("_names") - 1)
