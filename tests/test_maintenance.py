"""Incremental snapshot ingest and the stop-status merge survive stops and reruns."""

from __future__ import annotations

import pytest
from frames import normalised
from railspark.operators import flatten, status
from railspark.plans import maintenance
from railspark.sources import feeds, tables


def _folders(raw):
    return sorted(
        (r[0], r[1])
        for r in raw.select(feeds.snapshot_range(), feeds.snapshot_time()).distinct().collect()
    )


def test_status_merge_any_order_and_idempotent(spark, small, workdir):
    raw = tables.change_stops(spark, small)
    expected = normalised(status.latest_stop_status(feeds.accepted(raw)).collect())
    folders = _folders(raw)
    late_first = list(reversed(folders))
    table = f"{workdir}/status"
    for group in (late_first[:5], late_first[5:40], late_first[:10]):
        maintenance.merge_stop_status(raw, table, group)
    final = maintenance.merge_stop_status(raw, table, folders[40:] + folders[:45]).collect()
    assert normalised(final) == expected
    assert all(r.stop_id is not None for r in final)
    assert normalised(maintenance.merge_stop_status(raw, table, folders[:7]).collect()) == expected
