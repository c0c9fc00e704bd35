"""Reports kept current by deltas equal those computed afresh from the files then present."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from frames import diff
from railspark.operators import flatten, movements, reports
from railspark.operators.report_updates import StationReports
from railspark.sources import feeds, tables


def afresh(plan, change):
    enriched = movements.enrich_with_messages(
        flatten.snapshot_stops(feeds.accepted(plan)), flatten.messages(feeds.accepted(change))
    )
    return reports.side_by_side(reports.average_daily_delay(enriched), reports.average_peak_departures(enriched))


def current(state):
    return reports.side_by_side(state.average_daily_delay(), state.average_peak_departures())


def same(state, plan, change):
    found = current(state).collect()
    assert diff(found, afresh(plan, change).collect()) == ""
    return found


def test_late_replaced_malformed_and_withdrawn_files(spark, odd, workdir):
    plan, change = tables.plan_stops(spark, odd), tables.change_stops(spark, odd)
    third = F.crc32("file_path") % 3
    state = StationReports(spark, workdir)
    # Messages arrive before most of the stops that they belong to.
    state.refresh(plan.where(third == 0), change)
    same(state, plan.where(third == 0), change)
    state.refresh(plan.where(third > 0))
    assert same(state, plan, change)
    # A second version of some files, one half of them malformed (made up for the test).
    later = plan.where(third == 1).withColumn("station", F.concat("station", F.lit(" neu"))).withColumn(
        "bad_record", F.when(F.crc32("file_path") % 2 == 0, "<cut").otherwise(F.col("bad_record"))
    )
    for _ in range(2):
        state.refresh(later)
    present = plan.where(third != 1).unionByName(later)
    same(state, present, change)
    gone = plan.where(third == 2).select("file_path").union(change.where(third == 0).select("file_path"))
    state.refresh(withdrawn=gone)
    same(state, present.where(third != 2), change.where(third != 0))
    state.refresh(withdrawn=plan.select("file_path"))
    assert current(state).collect() == []


def test_a_run_reads_the_folders_of_its_files_alone(spark, small, workdir, monkeypatch):
    plan, change = tables.plan_stops(spark, small), tables.change_stops(spark, small)
    state = StationReports(spark, workdir)
    state.refresh(plan, change)
    path = plan.agg(F.min("file_path")).first()[0]
    asked, read = [], state.table.read
    monkeypatch.setattr(state.table, "read", lambda days: asked.append(days) or read(days))
    state.refresh(plan.where(F.col("file_path") == path))
    assert asked == [["/".join(path.split("/")[1:3])]]
