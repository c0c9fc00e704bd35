"""Rides between neighbouring stops of a trip, and journeys made of them.

A ride leaves one stop of a trip and reaches the next one.  The search for the
earliest arrivals works in rounds, like a traveller who changes once more in
each of them: every train that can be boarded somewhere carries its passengers
to all its later stops.  The number of rounds is the number of changes, not of
stops.  The rides stay partitioned by trip; only the best arrival of each
station travels, and is broadcast after a size check.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railspark.functions.times import minutes_between, trip_of
from railspark.operators.analytics import stop_time
from railspark.operators.joins import fits_broadcast
from railspark.workspace import cut_lineage


def with_eva(outcomes: DataFrame, plan_rows: DataFrame) -> DataFrame:
    """Add ``eva``, the greatest station number that the plan gives for each stop."""
    evas = plan_rows.groupBy(F.col("s.id").alias("stop_id")).agg(F.max("eva").alias("eva"))
    return outcomes.join(evas, "stop_id", "left")


def rides(outcomes: DataFrame) -> DataFrame:
    """Every stop of a trip with the next one, as ``from_<column>`` and ``to_<column>`` beside trip and seq.

    ``outcomes`` are stop outcomes with ``eva``.  Stops are ordered by planned
    arrival, else departure, then stop id.
    """
    columns = [c for c in outcomes.columns if c != "stop_id"]
    timed = outcomes.select("*", trip_of("stop_id").alias("trip"), stop_time(departure_first=False).alias("t"))
    order = Window.partitionBy("trip").orderBy("t", "stop_id")
    pairs = timed.where(F.col("trip").isNotNull() & F.col("t").isNotNull()).select(
        "trip",
        F.row_number().over(order).alias("seq"),
        F.struct(*columns).alias("a"),
        F.lead(F.struct(*columns)).over(order).alias("b"),
    )
    ends = [F.col(f"{side}.{c}").alias(f"{name}_{c}") for side, name in (("a", "from"), ("b", "to")) for c in columns]
    return pairs.where(F.col("b").isNotNull()).select("trip", "seq", *ends)


def slow_sections(outcomes: DataFrame) -> DataFrame:
    """Planned and actual running time between neighbouring stops, per pair of stations and direction."""
    runs = rides(outcomes).where(~F.col("from_departure_canceled") & ~F.col("to_arrival_canceled")).select(
        "from_eva",
        "to_eva",
        minutes_between(F.col("from_planned_departure"), F.col("to_planned_arrival")).alias("planned"),
        minutes_between(F.col("from_actual_departure"), F.col("to_actual_arrival")).alias("actual"),
    )
    return runs.dropna().groupBy("from_eva", "to_eva").agg(
        F.count(F.lit(1)).alias("runs"),
        F.avg("planned").alias("avg_planned_minutes"),
        F.avg("actual").alias("avg_actual_minutes"),
        F.avg(F.col("actual") - F.col("planned")).alias("avg_lost_minutes"),
    )


def timed_connections(outcomes: DataFrame, start: datetime) -> DataFrame:
    """Planned rides from ``start`` on, in chains on which a traveller can stay seated.

    A ride needs both stations and times and may not arrive before it leaves.
    A chain ends where a ride is missing or leaves before the last one arrives.
    """
    all_rides = rides(outcomes.select("stop_id", "eva", "planned_arrival", "planned_departure")).select(
        "trip",
        "seq",
        "from_eva",
        "to_eva",
        F.col("from_planned_departure").alias("leaves"),
        F.col("to_planned_arrival").alias("arrives"),
    )
    usable = all_rides.dropna().where((F.col("arrives") >= F.col("leaves")) & (F.col("leaves") >= F.lit(start)))
    order = Window.partitionBy("trip").orderBy("seq")
    joined = (F.lag("seq").over(order) == F.col("seq") - 1) & (F.lag("arrives").over(order) <= F.col("leaves"))
    breaks = usable.withColumn("breaks", F.when(joined, 0).otherwise(1))
    return breaks.withColumn("chain", F.sum("breaks").over(order)).drop("breaks")


def earliest_arrivals(outcomes: DataFrame, source: str, start: datetime, change_minutes: int = 0) -> DataFrame:
    """Earliest planned arrival at every station that a traveller can reach from ``source`` from ``start`` on.

    Changing to another train takes ``change_minutes``; boarding the first one
    and staying seated take none.  The source has a row with ``start``, even if
    no train stops there.
    """
    spark = outcomes.sparkSession
    connections = cut_lineage(timed_connections(outcomes, start).repartition("trip").sortWithinPartitions("trip", "chain", "seq"))
    seated = Window.partitionBy("trip", "chain").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    change = F.make_dt_interval(mins=F.lit(change_minutes))
    first = spark.createDataFrame([(source, start)], "eva string, at timestamp_ntz")
    best = cut_lineage(first.select("eva", "at", F.col("at").alias("ready"), F.lit(True).alias("better")))
    while True:
        stations = best.select(F.col("eva").alias("from_eva"), "ready")
        stations = F.broadcast(stations) if fits_broadcast(stations) else stations
        boarded = F.max(F.coalesce(F.col("ready") <= F.col("leaves"), F.lit(False))).over(seated)
        reached = connections.join(stations, "from_eva", "left").withColumn("boarded", boarded).where("boarded")
        offers = reached.groupBy(F.col("to_eva").alias("eva")).agg(F.min("arrives").alias("offer"))
        better = F.col("offer").isNotNull() & (F.col("at").isNull() | (F.col("offer") < F.col("at")))
        best = cut_lineage(
            best.drop("better").join(offers, "eva", "full").select(
                "eva",
                F.when(better, F.col("offer")).otherwise(F.col("at")).alias("at"),
                F.when(better, F.col("offer") + change).otherwise(F.col("ready")).alias("ready"),
                better.alias("better"),
            )
        )
        if best.where("better").isEmpty():
            return best.select("eva", F.col("at").alias("earliest_arrival"))
