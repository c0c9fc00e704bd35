"""Whole-file rejection and snapshot lineage for feed rows.

A fetched file is one ``file_path``.  When any of its rows could not be
parsed (``bad_record`` set), the whole file is rejected, because the rows that
did parse may be a truncated view of it.  Paths look like
``<feed>/<snapshot_range>/<snapshot_time>/<name>.xml``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railspark.operators.joins import join_checked


def path_piece(n: int, col: str = "file_path") -> Column:
    """The n-th (1-based) ``/``-separated piece of a file path."""
    return F.split_part(F.col(col), F.lit("/"), F.lit(n))


def feed_of() -> Column:
    return path_piece(1)


def snapshot_range() -> Column:
    return path_piece(2)


def snapshot_time() -> Column:
    return path_piece(3)


def bad_files(rows: DataFrame) -> DataFrame:
    """Distinct paths of files holding at least one unparseable record."""
    return rows.where(F.col("bad_record").isNotNull()).select("file_path").distinct()


def accepted(rows: DataFrame) -> DataFrame:
    """Rows of files without any unparseable record; repeats are kept.

    The rejected-file set is tiny next to the rows, so after a size check it
    is broadcast into an anti-join and the feed itself is never shuffled.
    """
    return join_checked(rows, bad_files(rows), "file_path", "left_anti")


def rejected_files(rows: DataFrame, feed: str) -> DataFrame:
    """One row per malformed file with its count of bad and of all rows.

    Only rows of malformed files are counted: a semi-join against the small
    rejected set keeps the aggregation off the bulk of the feed.
    """
    of_bad = join_checked(rows, bad_files(rows), "file_path", "left_semi")
    per_file = of_bad.groupBy("file_path").agg(
        F.count_if(F.col("bad_record").isNotNull()).alias("bad_records"),
        F.count(F.lit(1)).alias("total_rows"),
    )
    return per_file.where(F.col("bad_records") > 0).select(
        F.lit(feed).alias("feed"), "file_path", "bad_records", "total_rows"
    )


def skip_bad_files(rows: DataFrame, feed: str) -> tuple[DataFrame, DataFrame]:
    """Split feed rows into accepted rows and the list of rejected files.

    Empty files contribute no rows at all; a malformed file is dropped whole
    and reported with its counts.
    """
    return accepted(rows), rejected_files(rows, feed)
