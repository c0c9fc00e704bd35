"""Reports built from stored datasets equal the ones composed from the raw feeds."""

from __future__ import annotations

from frames import diff
from railspark.operators import reports
from railspark.plans import ingest, inputs


def test_reports_from_stored_enrichment(spark, small):
    stored = ingest.enrich_stops_with_messages(spark, small)
    assert stored.columns == inputs.enriched_stops(spark, small).columns
    again = ingest.read_enriched(spark)
    for station in (None, "Velmar Hbf"):
        lazy = reports.average_daily_delay(inputs.enriched_stops(spark, small), station).collect()
        assert not diff(reports.average_daily_delay(again, station).collect(), lazy)
    lazy_peak = reports.average_peak_departures(inputs.enriched_stops(spark, small)).collect()
    assert not diff(reports.average_peak_departures(again).collect(), lazy_peak)
    one_folder = again.where("snapshot_range = '260323_260329' AND snapshot_time = '2603231700'")
    assert one_folder.count() == inputs.enriched_stops(spark, small).where(
        "snapshot_range = '260323_260329' AND snapshot_time = '2603231700'"
    ).count()
