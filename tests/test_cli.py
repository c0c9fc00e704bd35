"""The command line runs a job and writes its result."""

from __future__ import annotations

from railspark import cli


def test_run_and_write(spark, small, tmp_path):
    out = str(tmp_path / "lookup")
    cli.main(["lookup_station", small, "--show", "0", "--out", out])
    rows = spark.read.parquet(out).collect()
    assert all("markt" in r.station_name.lower() for r in rows)
