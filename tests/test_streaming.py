"""Streaming jobs: input arriving in pieces, a stop and a restart, late malformed rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from frames import diff, duckdb_rows
from railspark.sources import tables
from railspark.streaming import board


def _land(spark, rows, folder, pieces):
    """Append ``rows`` to ``folder`` as ``pieces`` separate files, in order of arrival."""
    for k in range(pieces):
        part = rows.where(F.pmod(F.xxhash64("file_path", "s.id", "s"), F.lit(pieces)) == k)
        part.coalesce(1).write.mode("append").parquet(folder)


def _phase(spark, root, name, inbox, phase):
    raw = tables.read_table(spark, root, name)
    good = raw.where(F.col("bad_record").isNull())
    bad = raw.where(F.col("bad_record").isNotNull())
    target = f"{inbox}/{name}.parquet"
    if phase == 0:
        _land(spark, good.where(F.pmod(F.xxhash64("file_path"), F.lit(2)) == 0), target, 2)
    else:
        _land(spark, good.where(F.pmod(F.xxhash64("file_path"), F.lit(2)) == 1), target, 2)
        # Unparseable rows arrive after the good rows of their files.
        _land(spark, bad, target, 1)


def test_departure_board_follows_files_in_any_order(spark, data_root, workdir):
    from railspark.plans import landing

    root, inbox, state = f"{data_root}/sf0.01", f"{workdir}/inbox", f"{workdir}/state"
    files = tables.read_table(spark, root, "raw_files")
    landing._land(files, f"{workdir}/landed")
    for turn in (2, 0, 1):
        part = files.where(F.pmod(F.xxhash64("file_path"), F.lit(3)) == turn)
        part.coalesce(1).write.mode("append").parquet(f"{inbox}/raw_files.parquet")
        result = board.stream_departure_board(spark, inbox, state)
    columns, expected = duckdb_rows(f"{workdir}/landed", board.DEPARTURE_BOARD_SQL)
    assert result.columns == columns and expected
    assert not diff(result.collect(), expected)
    assert not diff(board.stream_departure_board(spark, inbox, state).collect(), expected)
    rejected = spark.read.parquet(f"{workdir}/landed/rejected_files.parquet").select("feed", "file_path")
    assert sorted(board.rejected_documents(spark, state).collect()) == sorted(rejected.collect()) != []
