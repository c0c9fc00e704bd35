"""Approximate, sampled and learned queries checked against exact or baseline answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from railspark.functions.times import trip_of
from railspark.operators import analytics, models
from railspark.plans import inputs, outcomes


def test_quantiles_within_rank_error(spark, odd):
    o = inputs.stop_outcomes(spark, odd).cache()
    got = {r.station: r for r in analytics.approx_delay_quantiles(o).collect()}
    measured = o.where(F.col("station").isNotNull() & analytics.measured_arrival())
    delays = {}
    for r in measured.select("station", "arrival_delay").collect():
        delays.setdefault(r.station, []).append(r.arrival_delay)
    assert set(got) == set(delays)
    for station, values in delays.items():
        n = len(values)
        assert got[station].measured_stops == n
        for q, x in ((0.5, got[station].p50), (0.9, got[station].p90)):
            assert sum(v <= x for v in values) >= (q - 0.01) * n
            assert sum(v >= x for v in values) >= (1 - q - 0.01) * n
            assert x in values


def test_distinct_trips_within_five_percent(spark, odd):
    o = inputs.stop_outcomes(spark, odd)
    got = {r.date: r.trips_approx for r in analytics.approx_distinct_trains_per_day(o).collect()}
    exact = {
        r.date: r.n
        for r in o.select(trip_of("stop_id").alias("trip"), F.to_date(analytics.stop_time()).alias("date"))
        .where("trip IS NOT NULL AND date IS NOT NULL")
        .groupBy("date")
        .agg(F.count_distinct("trip").alias("n"))
        .collect()
    }
    assert got.keys() == exact.keys()
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_sample_reproducible_and_bounded(spark, odd):
    o = inputs.stop_outcomes(spark, odd).cache()
    n = o.count()
    a = outcomes.sample_stop_outcomes(spark, odd, 0.05, 3)
    b = outcomes.sample_stop_outcomes(spark, odd, 0.05, 3)
    rows_a = sorted(r.stop_id for r in a.collect())
    assert rows_a == sorted(r.stop_id for r in b.collect())
    assert len(rows_a) == len(set(rows_a))
    assert abs(len(rows_a) - n * 0.05) <= 4 * math.sqrt(n * 0.05 * 0.95)
    assert a.columns == o.columns


def test_delay_model_beats_training_median(spark, data_root, workdir):
    root = f"{data_root}/sf0.01"
    o = inputs.stop_outcomes(spark, root).cache()
    pred = models.forecast_delays(o, f"{workdir}/model")
    cut = F.lit(models.DEFAULT_CUTOFF).cast("timestamp_ntz")
    train = o.where((F.col("planned_arrival") < cut) & F.col("arrival_delay").isNotNull() & ~F.col("arrival_canceled"))
    median = train.agg(F.percentile("arrival_delay", 0.5)).first()[0]
    test = o.where((F.col("planned_arrival") >= cut) & F.col("arrival_delay").isNotNull() & ~F.col("arrival_canceled"))
    scored = test.join(pred, "stop_id")
    mae = scored.agg(F.avg(F.abs(F.col("predicted_delay") - F.col("arrival_delay")))).first()[0]
    base = test.agg(F.avg(F.abs(F.lit(median) - F.col("arrival_delay")))).first()[0]
    assert mae <= 1.01 * base
    assert pred.count() == o.where(F.col("planned_arrival") >= cut).count()
    assert pred.where(F.col("predicted_delay").isNull() | F.isnan("predicted_delay")).count() == 0


def test_cancellation_model_beats_base_rate(spark, data_root, workdir):
    root = f"{data_root}/sf0.01"
    o = inputs.stop_outcomes(spark, root).cache()
    scored = models.cancellation_risk(o, f"{workdir}/lr")
    t = F.coalesce("planned_departure", "planned_arrival")
    cut = F.lit(models.DEFAULT_CUTOFF).cast("timestamp_ntz")
    label = (F.col("arrival_canceled") | F.col("departure_canceled")).cast("double")
    base = o.where(t < cut).agg(F.avg(label)).first()[0]
    test = o.where(t >= cut).select("stop_id", label.alias("y")).join(scored, "stop_id")

    def logloss(p):
        p = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
        return F.avg(-(F.col("y") * F.log(p) + (1 - F.col("y")) * F.log(1 - p)))

    model_loss = test.agg(logloss(F.col("p_cancel"))).first()[0]
    base_loss = test.agg(logloss(F.lit(base))).first()[0]
    assert model_loss <= 1.01 * base_loss
    assert scored.where((F.col("p_cancel") < 0) | (F.col("p_cancel") > 1)).count() == 0


def test_stops_alike_are_learned_from_as_one_row(spark):
    """Made-up stops of two lines; more stops of the same kind give no more rows, only higher counts."""
    def rows(n):
        stops = spark.range(n).select(F.col("id").cast("string").alias("stop_id"), (F.col("id") % 2).cast("string").alias("line"))
        same = {c: F.lit("x") for c in models.FEATURES if c != "line"}
        return models.alike_stops(stops.withColumns(same | {"label": F.lit(0.0)})).collect()

    for n in (200, 2000):
        assert len(rows(n)) == 4 and sum(r.stops for r in rows(n)) == n
