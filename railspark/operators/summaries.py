"""Daily summaries of fixed size that answer delay questions for any period.

Each station and day keeps a count, a KLL sketch of its arrival delays and a
HyperLogLog sketch of its trips.  Sketches of several days merge into one of
the same size and accuracy, so a period is answered without its stops.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railspark.functions.times import trip_of
from railspark.operators.analytics import measured_arrival

#: Sizes of the sketches: ranks are off by less than 1 %, numbers of trips by less than 5 %.
QUANTILE_SIZE, LOG_TRIP_SIZE = 1000, 14


def daily_delay_summaries(outcomes: DataFrame) -> DataFrame:
    """One row per station and planned arrival day, of a size that does not grow with its stops.

    ``outcomes`` are stop outcomes with ``eva``; stops without a measured
    arrival are left out.
    """
    stops = outcomes.where(measured_arrival() & F.col("planned_arrival").isNotNull() & F.col("eva").isNotNull())
    return stops.groupBy("eva", F.col("planned_arrival").cast("date").alias("day")).agg(
        F.count(F.lit(1)).alias("measured_stops"),
        F.kll_sketch_agg_double("arrival_delay", QUANTILE_SIZE).alias("delays"),
        F.hll_sketch_agg(trip_of("stop_id"), LOG_TRIP_SIZE).alias("trips"),
    )


def delay_summary_for_period(summaries: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Measured stops, delay quantiles and trips per station from ``first_day`` to ``last_day``, both included."""
    merged = (
        summaries.where(F.col("day").between(F.lit(first_day), F.lit(last_day)))
        .groupBy("eva")
        .agg(
            F.sum("measured_stops").alias("measured_stops"),
            F.kll_merge_agg_double("delays", QUANTILE_SIZE).alias("delays"),
            F.hll_union_agg("trips").alias("trips"),
        )
    )
    return merged.select(
        "eva",
        "measured_stops",
        F.kll_sketch_get_quantile_double("delays", F.lit(0.5)).alias("p50"),
        F.kll_sketch_get_quantile_double("delays", F.lit(0.9)).alias("p90"),
        F.hll_sketch_estimate("trips").alias("trips_approx"),
    )
