"""Joins against a side whose size is checked before it is broadcast.

Broadcasting removes the shuffle of the large side, but only a side with a
known bound may be shipped to every executor.  These helpers count the small
side first (it is checkpointed, so the count reads the small stored copy and
the join does not recompute it) and broadcast
it only under ``railspark.broadcast.maxRows``; above that they fall back to a
shuffle join, which adaptive execution may still turn into a broadcast or
split for skew at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railspark.workspace import cut_lineage

MAX_ROWS_CONF = "railspark.broadcast.maxRows"
DEFAULT_MAX_ROWS = 1_000_000


def broadcast_limit(df: DataFrame) -> int:
    value = df.sparkSession.conf.get(MAX_ROWS_CONF, None)
    return int(value) if value else DEFAULT_MAX_ROWS


def fits_broadcast(small: DataFrame, max_rows: int | None = None) -> bool:
    """Whether ``small`` has at most the limit of rows (stops counting past it)."""
    limit = broadcast_limit(small) if max_rows is None else max_rows
    return small.limit(limit + 1).count() <= limit


def join_checked(
    large: DataFrame,
    small: DataFrame,
    on,
    how: str = "inner",
    max_rows: int | None = None,
) -> DataFrame:
    """``large.join(small, on, how)``, broadcasting ``small`` only when it is small."""
    small = cut_lineage(small)
    if fits_broadcast(small, max_rows):
        return large.join(F.broadcast(small), on, how)
    return large.join(small, on, how)
