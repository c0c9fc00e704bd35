"""Analyses over deduplicated stop outcomes.

Input is the table built by :func:`railspark.operators.status.stop_outcomes`
(one row per planned stop).  Aggregations run with map-side partial
aggregation; window functions are partitioned by keys whose groups stay
bounded as the data grows (a trip, or a station and line within one hour).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railspark.functions.times import floor_hour, minutes_between, trip_of

WEEKDAYS = ["mon", "tue", "wed", "thu", "fri", "sat", "sun"]
EPOCH_TEXT = "2000-01-01 00:00:00"


def stop_time(departure_first: bool = True) -> Column:
    """A stop's time: planned departure, else arrival (or the other way round)."""
    if departure_first:
        return F.coalesce("planned_departure", "planned_arrival")
    return F.coalesce("planned_arrival", "planned_departure")


def canceled() -> Column:
    return F.col("arrival_canceled") | F.col("departure_canceled")


def measured_arrival() -> Column:
    """Stops with a known arrival delay that were not cancelled on arrival."""
    return F.col("arrival_delay").isNotNull() & ~F.col("arrival_canceled")


# Summaries -------------------------------------------------------------------


def category_delay_summary(outcomes: DataFrame) -> DataFrame:
    """Stops, cancellations and mean delays per train category (NULL is a category)."""
    return outcomes.groupBy("train_type").agg(
        F.count(F.lit(1)).alias("stops"),
        F.count_if(canceled()).alias("canceled_stops"),
        F.avg(F.when(~F.col("arrival_canceled"), F.col("arrival_delay"))).alias(
            "avg_arrival_delay"
        ),
        F.avg(F.when(~F.col("departure_canceled"), F.col("departure_delay"))).alias(
            "avg_departure_delay"
        ),
    )


def delay_by_hour_of_day(outcomes: DataFrame) -> DataFrame:
    """Mean measured arrival delay by hour of the planned arrival."""
    return (
        outcomes.where(measured_arrival())
        .groupBy(F.hour("planned_arrival").alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("measured_stops"),
            F.avg("arrival_delay").alias("avg_arrival_delay"),
        )
        .where(F.col("hour").isNotNull())
    )


def daily_station_traffic(outcomes: DataFrame) -> DataFrame:
    """Planned arrivals and departures per feed station and calendar day."""
    events = F.array(
        F.struct(F.to_date("planned_arrival").alias("date"), F.lit(1).alias("a"), F.lit(0).alias("d")),
        F.struct(F.to_date("planned_departure").alias("date"), F.lit(0).alias("a"), F.lit(1).alias("d")),
    )
    return (
        outcomes.where(F.col("station").isNotNull())
        .select("station", F.explode(events).alias("e"))
        .where(F.col("e.date").isNotNull())
        .groupBy("station", F.col("e.date").alias("date"))
        .agg(F.sum("e.a").cast("bigint").alias("arrivals"), F.sum("e.d").cast("bigint").alias("departures"))
    )


def first_last_service(outcomes: DataFrame) -> DataFrame:
    """First and last planned departure per feed station and day."""
    return (
        outcomes.where(F.col("station").isNotNull() & F.col("planned_departure").isNotNull())
        .groupBy("station", F.to_date("planned_departure").alias("date"))
        .agg(
            F.min("planned_departure").alias("first_departure"),
            F.max("planned_departure").alias("last_departure"),
            F.count(F.lit(1)).alias("departures"),
        )
    )


def punctuality_per_station_day(outcomes: DataFrame, threshold: float = 6.0) -> DataFrame:
    """Share of measured arrivals less than ``threshold`` minutes late per station and day."""
    measured = measured_arrival()
    return (
        outcomes.where(F.col("station").isNotNull() & F.col("planned_arrival").isNotNull())
        .groupBy("station", F.to_date("planned_arrival").alias("date"))
        .agg(
            F.count(F.lit(1)).alias("planned"),
            F.count_if(F.col("arrival_canceled")).alias("canceled"),
            F.count_if(measured).alias("measured"),
            F.count_if(measured & (F.col("arrival_delay") < F.lit(threshold))).alias("punctual"),
        )
        .withColumn(
            "punctual_share",
            F.when(F.col("measured") > 0, F.col("punctual") / F.col("measured")),
        )
    )


def platform_changes(outcomes: DataFrame) -> DataFrame:
    """Stops whose latest changed platform differs from the planned one."""
    return outcomes.where(
        F.col("planned_platform").isNotNull()
        & F.col("changed_platform").isNotNull()
        & (F.col("planned_platform") != F.col("changed_platform"))
    ).select("stop_id", "station", "planned_platform", "changed_platform")


def station_delay_ranking(outcomes: DataFrame, k: int = 10, min_stops: int = 20) -> DataFrame:
    """The ``k`` stations with the highest mean measured arrival delay.

    Aggregation is distributed; the ordering is a top-k (each partition keeps
    its best ``k`` before the merge), and ranks are numbered on those rows.
    """
    per_station = (
        outcomes.where(F.col("station").isNotNull() & measured_arrival())
        .groupBy("station")
        .agg(
            F.avg("arrival_delay").alias("avg_arrival_delay"),
            F.count(F.lit(1)).alias("measured_stops"),
        )
        .where(F.col("measured_stops") >= F.lit(min_stops))
    )
    order = [F.col("avg_arrival_delay").desc(), F.col("station").asc()]
    top = per_station.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "station",
        "avg_arrival_delay",
        "measured_stops",
    )


def busiest_hours_rollup(outcomes: DataFrame) -> DataFrame:
    """Planned departures per station and hour, with station subtotals and a total."""
    rows = outcomes.where(
        F.col("station").isNotNull() & F.col("planned_departure").isNotNull()
    ).select("station", F.hour("planned_departure").alias("hour"))
    rolled = rows.rollup("station", "hour").agg(
        F.count(F.lit(1)).alias("departures"), F.grouping_id().alias("gid")
    )
    level = (
        F.when(F.col("gid") == 0, "station_hour").when(F.col("gid") == 1, "station").otherwise("total")
    )
    return rolled.select(level.alias("level"), "station", "hour", "departures")


def cancellation_pivot_by_category(outcomes: DataFrame) -> DataFrame:
    """Cancelled stops per train category, one column per weekday of the stop's time."""
    weekday = F.date_format(stop_time().cast("date"), "E").substr(1, 3)
    rows = outcomes.select(
        "train_type",
        F.when(canceled() & stop_time().isNotNull(), F.lower(weekday)).alias("weekday"),
    )
    pivoted = rows.groupBy("train_type").pivot("weekday", WEEKDAYS).agg(F.count(F.lit(1)))
    return pivoted.select(
        "train_type", *[F.coalesce(F.col(d), F.lit(0)).cast("bigint").alias(d) for d in WEEKDAYS]
    )


# Trips -------------------------------------------------------------------------


def _minutes_since_epoch(ts: Column) -> Column:
    return minutes_between(F.lit(EPOCH_TEXT).cast("timestamp_ntz"), ts).cast("bigint")


def train_runs(outcomes: DataFrame) -> DataFrame:
    """Each train run: stop count, origin, destination and first and last planned times.

    Origin and destination come from ``min`` over structs, which aggregate
    partially; the destination key negates the time so that the latest time
    wins while ties still go to the smaller stop id.
    """
    rows = outcomes.select(
        trip_of("stop_id").alias("trip"), "stop_id", "station", stop_time().alias("t")
    ).where(F.col("trip").isNotNull() & F.col("t").isNotNull())
    return rows.groupBy("trip").agg(
        F.count(F.lit(1)).alias("stops"),
        F.min(F.struct("t", "stop_id", "station")).getField("station").alias("origin"),
        F.min(F.struct((-_minutes_since_epoch(F.col("t"))).alias("k"), "stop_id", "station"))
        .getField("station")
        .alias("destination"),
        F.min("t").alias("first_time"),
        F.max("t").alias("last_time"),
    )


def trip_delay_progression(outcomes: DataFrame) -> DataFrame:
    """Stop-by-stop arrival delay of each run and its change from the previous stop."""
    rows = outcomes.select(
        "stop_id",
        trip_of("stop_id").alias("trip"),
        "station",
        "arrival_delay",
        stop_time(departure_first=False).alias("t"),
    ).where(F.col("trip").isNotNull() & F.col("t").isNotNull())
    w = Window.partitionBy("trip").orderBy("t", "stop_id")
    return rows.select(
        "stop_id",
        "trip",
        F.row_number().over(w).alias("seq"),
        "station",
        "arrival_delay",
        (F.col("arrival_delay") - F.lag("arrival_delay").over(w)).alias("delay_change"),
    )


def departure_headways(outcomes: DataFrame) -> DataFrame:
    """Minutes since the previous planned departure of the same line at the same station.

    The window runs per station, line and hour of departure, so even a very
    busy line at a hub is split into many small groups; the first departure
    of an hour takes its predecessor from a small per-hour table of last
    departures (equal times always share an hour, so the order by time, then
    stop id, is kept exactly).
    """
    rows = outcomes.where(
        F.col("station").isNotNull()
        & F.col("line").isNotNull()
        & F.col("planned_departure").isNotNull()
    ).select(
        "stop_id",
        "station",
        "line",
        "planned_departure",
        floor_hour(F.col("planned_departure")).alias("bucket"),
    )
    within = Window.partitionBy("station", "line", "bucket").orderBy("planned_departure", "stop_id")
    with_prev = rows.withColumn("prev", F.lag("planned_departure").over(within))
    last_per_bucket = rows.groupBy("station", "line", "bucket").agg(F.max("planned_departure").alias("last"))
    prev_bucket = last_per_bucket.select(
        "station",
        "line",
        "bucket",
        F.lag("last").over(Window.partitionBy("station", "line").orderBy("bucket")).alias("prev_bucket_last"),
    )
    joined = with_prev.join(prev_bucket, ["station", "line", "bucket"], "left")
    prev = F.coalesce("prev", "prev_bucket_last")
    return joined.select(
        "stop_id",
        "station",
        "line",
        "planned_departure",
        minutes_between(prev, F.col("planned_departure")).alias("headway_minutes"),
    )


# Approximate and sampled ------------------------------------------------------


def approx_delay_quantiles(outcomes: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of measured arrival delay per station.

    ``percentile_approx`` merges mergeable sketches per partition, so a hub
    station is summarised in parallel; rank error is at most ``1/accuracy``.
    """
    q = F.percentile_approx("arrival_delay", [0.5, 0.9], accuracy)
    return (
        outcomes.where(F.col("station").isNotNull() & measured_arrival())
        .groupBy("station")
        .agg(F.count(F.lit(1)).alias("measured_stops"), q.alias("q"))
        .select(
            "station",
            "measured_stops",
            F.col("q")[0].cast("double").alias("p50"),
            F.col("q")[1].cast("double").alias("p90"),
        )
    )


def approx_distinct_trains_per_day(outcomes: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct train runs with a stop on each day."""
    return (
        outcomes.select(trip_of("stop_id").alias("trip"), F.to_date(stop_time()).alias("date"))
        .where(F.col("trip").isNotNull() & F.col("date").isNotNull())
        .groupBy("date")
        .agg(F.approx_count_distinct("trip", rsd).alias("trips_approx"))
    )


def sample_stop_outcomes(outcomes: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Reproducible Bernoulli sample keyed on the stop id.

    Each stop is kept when a seeded 64-bit hash of its id falls below
    ``fraction``; the decision does not depend on partitioning or row order,
    so reruns on the same input return the same rows.
    """
    unit = (F.xxhash64(F.col("stop_id"), F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1))) / F.lit(
        float(1 << 53)
    )
    return outcomes.where(unit < F.lit(fraction))


# Transfers -------------------------------------------------------------------


def _minute_of(time: str) -> Column:
    return _minutes_since_epoch(F.col(time))


def next_departures(stops: DataFrame, wait: int) -> DataFrame:
    """For each station, line and minute, the line's first departure from then on, at most ``wait`` minutes later.

    A departure serves the minutes since the line's previous one, so no minute
    is listed twice for a line, however dense the timetable.
    """
    departure = F.struct("stop_id", F.coalesce("actual_departure", "planned_departure").alias("left"), "departure_canceled")
    departures = (
        stops.where("planned_departure IS NOT NULL")
        .groupBy("station", F.col("line").alias("to_line"), _minute_of("planned_departure").alias("leaves"))
        .agg(F.min(departure).alias("stop"))
    )
    previous = F.lag("leaves").over(Window.partitionBy("station", "to_line").orderBy("leaves"))
    since = departures.withColumn("since", F.greatest(F.col("leaves") - wait, previous + 1))
    return since.select("station", "to_line", F.explode(F.sequence("since", "leaves")).alias("minute"), "stop.left", "stop.departure_canceled")


def transfer_reliability(outcomes: DataFrame, min_minutes: int = 5, max_minutes: int = 30) -> DataFrame:
    """Planned and missed transfers per station and pair of lines.

    An arriving stop transfers to the first departure of each other line that
    leaves ``min_minutes`` to ``max_minutes`` later.  Arrivals that are alike
    are counted first; each then meets one departure of a line at most, and
    the transfers are summed up where they are found.
    """
    if not 0 <= min_minutes <= max_minutes:
        raise ValueError("min_minutes must lie between 0 and max_minutes")
    stops = outcomes.where("station IS NOT NULL AND line IS NOT NULL")
    arrivals = (
        stops.where("planned_arrival IS NOT NULL")
        .groupBy(
            "station",
            F.col("line").alias("from_line"),
            (_minute_of("planned_arrival") + min_minutes).alias("minute"),
            F.coalesce("actual_arrival", "planned_arrival").alias("arrived"),
            "arrival_canceled",
        )
        .agg(F.count(F.lit(1)).alias("stops"))
    )
    departures = next_departures(stops, max_minutes - min_minutes)
    transfers = arrivals.join(departures, ["station", "minute"]).where("from_line <> to_line")
    missed = F.col("arrival_canceled") | F.col("departure_canceled") | (F.col("left") < F.col("arrived"))
    return transfers.groupBy("station", "from_line", "to_line").agg(
        F.sum("stops").alias("transfers"), F.sum(F.when(missed, F.col("stops")).otherwise(0)).alias("missed")
    )
