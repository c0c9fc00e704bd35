"""How reliable, how disturbed and how crowded the service is.

All functions take stop outcomes with ``eva`` (see
:func:`railspark.operators.journeys.with_eva`), one row per planned stop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railspark.functions.times import compact_time, minutes_between
from railspark.operators.analytics import EPOCH_TEXT, canceled, stop_time
from railspark.operators.feed_quality import active_disruptions
from railspark.operators.status import STATUS_ORDER, greatest_per_key, status_rows

LEADS = (0, 15, 30, 60)

#: Blocks of time hold powers of this many minutes; the largest power covers a century.
BLOCK_BASE, BLOCK_LEVELS = 8, 9


def forecast_reliability(outcomes: DataFrame, change_rows: DataFrame, leads: tuple[int, ...] = LEADS) -> DataFrame:
    """Mean error of arrival forecasts per station, by how many minutes before the planned arrival they were known.

    The forecast for a lead is the stop's last change record fetched by then,
    or the plan if there is none or it has no arrival time.  Change records
    are first reduced to one per stop and snapshot, so that a stop repeated in
    many files stays small, and meet the stops on ``stop_id``, by which both
    sides are already partitioned.
    """
    keep = list(dict.fromkeys(STATUS_ORDER))
    per_snapshot = greatest_per_key(
        status_rows(change_rows).withColumn("key", F.struct("stop_id", "snapshot_time")), "key", keep, keep
    )
    known = per_snapshot.select(
        F.col("key.stop_id").alias("stop_id"), compact_time("snapshot_time").alias("known_at"), F.struct(*keep).alias("record")
    )
    stops = outcomes.where(
        F.col("planned_arrival").isNotNull() & F.col("actual_arrival").isNotNull() & ~F.col("arrival_canceled") & F.col("eva").isNotNull()
    ).select("stop_id", "eva", "planned_arrival", "actual_arrival")

    def last_known(lead: int) -> Column:
        in_time = F.col("known_at") <= F.col("planned_arrival") - F.make_dt_interval(mins=F.lit(lead))
        return F.max(F.when(in_time, F.col("record")))

    forecasts = F.array(*(F.struct(F.lit(n).alias("lead_minutes"), last_known(n).alias("record")) for n in leads))
    per_stop = stops.join(known, "stop_id", "left").groupBy("stop_id", "eva", "planned_arrival", "actual_arrival")
    each = per_stop.agg(forecasts.alias("forecasts")).withColumn("f", F.explode("forecasts"))
    forecast = F.coalesce(compact_time(F.col("f.record.arrival_time_actual")), F.col("planned_arrival"))
    return each.groupBy("eva", F.col("f.lead_minutes").alias("lead_minutes")).agg(
        F.count(F.lit(1)).alias("stops"), F.avg(F.abs(minutes_between(forecast, F.col("actual_arrival")))).alias("mean_error")
    )


def _minute(ts: Column) -> Column:
    return minutes_between(F.lit(EPOCH_TEXT).cast("timestamp_ntz"), ts).cast("bigint")


def _levels() -> Column:
    """One row per block size: its level and its minutes."""
    return F.explode(F.array(*(F.struct(F.lit(n).alias("level"), F.lit(BLOCK_BASE**n).cast("bigint").alias("size")) for n in range(BLOCK_LEVELS))))


def _numbers(first: Column, end: Column) -> Column:
    """The whole numbers from ``first`` up to, but not including, ``end``."""
    return F.when(first < end, F.sequence(first, end - 1)).otherwise(F.array().cast("array<bigint>"))


def blocks_of_windows(windows: DataFrame) -> DataFrame:
    """Cut each window of minutes (``begins`` to ``ends``, both included) into the fewest aligned blocks.

    A window of any length gives at most ``2 * (BLOCK_BASE - 1)`` blocks of
    each size: (level, block) beside the other columns.
    """
    size, end = F.col("l.size"), F.col("ends") + 1
    low, high = F.ceil(F.col("begins") / size).cast("bigint"), F.floor(end / size).cast("bigint")
    wide_low = F.ceil(F.col("begins") / (size * BLOCK_BASE)).cast("bigint") * BLOCK_BASE
    wide_high = F.floor(end / (size * BLOCK_BASE)).cast("bigint") * BLOCK_BASE
    # What larger blocks cover inside the window is left to them.
    covered = (wide_low < wide_high) & (F.col("l.level") < BLOCK_LEVELS - 1)
    own = F.when(covered, F.concat(_numbers(low, wide_low), _numbers(wide_high, high))).otherwise(_numbers(low, high))
    rest = [c for c in windows.columns if c not in ("begins", "ends")]
    cut = windows.withColumn("l", _levels()).select(*rest, F.col("l.level").alias("level"), F.explode(own).alias("block"))
    return cut


def disruption_impact(outcomes: DataFrame, change_rows: DataFrame) -> DataFrame:
    """Stops, cancellations and mean arrival delay at each disruption's stations while it was valid.

    Stops are summed per station and block of time, in blocks of several
    sizes.  A validity window is cut into blocks as well and adds up their
    sums, so that no stop is paired with a disruption, however long the
    windows are and however many overlap.
    """
    m = F.col("m")
    carriers = (
        change_rows.select("eva", F.explode("s.m").alias("m"))
        .where((m.getField("t") == "h") & m.getField("id").isNotNull() & F.col("eva").isNotNull())
        .select(m.getField("id").alias("message_id"), "eva")
        .distinct()
    )
    last = BLOCK_BASE ** (BLOCK_LEVELS - 1) - 1
    windows = carriers.join(active_disruptions(change_rows), "message_id").select(
        "message_id",
        "eva",
        F.coalesce(_minute(F.col("valid_from")), F.lit(0).cast("bigint")).alias("begins"),
        F.coalesce(_minute(F.col("valid_to")), F.lit(last).cast("bigint")).alias("ends"),
    )
    totals = [F.sum(c).alias(c) for c in ("stops", "canceled", "delay", "delayed")]
    per_minute = (
        outcomes.select("eva", _minute(stop_time(departure_first=False)).alias("minute"), canceled().alias("off"), "arrival_delay")
        .where(F.col("eva").isNotNull() & F.col("minute").isNotNull())
        .groupBy("eva", "minute")
        .agg(
            F.count(F.lit(1)).alias("stops"),
            F.count_if("off").alias("canceled"),
            F.coalesce(F.sum("arrival_delay"), F.lit(0.0)).alias("delay"),
            F.count("arrival_delay").alias("delayed"),
        )
    )
    block = F.floor(F.col("minute") / F.col("l.size")).cast("bigint")
    sums = per_minute.withColumn("l", _levels()).groupBy("eva", F.col("l.level").alias("level"), block.alias("block")).agg(*totals)
    hit = blocks_of_windows(windows).join(sums, ["eva", "level", "block"]).groupBy("message_id", "eva").agg(*totals)
    zero = F.lit(0).cast("bigint")
    return carriers.join(hit, ["message_id", "eva"], "left").select(
        "message_id",
        "eva",
        F.coalesce("stops", zero).alias("stops"),
        F.coalesce("canceled", zero).alias("canceled"),
        F.when(F.col("delayed") > 0, F.col("delay") / F.col("delayed")).alias("avg_arrival_delay"),
    )


def platform_occupancy(outcomes: DataFrame) -> DataFrame:
    """Most trains planned to stand at a platform in one minute, per station, platform and day.

    Trains add one when they arrive and take one away the minute after they
    leave.  The changes are summed per minute first, so the running total of a
    platform and day has 1,440 rows at most, however busy it is.
    """
    a, d = F.coalesce("planned_arrival", "planned_departure"), F.coalesce("planned_departure", "planned_arrival")
    stays = outcomes.select("eva", F.col("planned_platform").alias("platform"), a.alias("a"), d.alias("d"))
    stays = stays.dropna().where(F.col("a") <= F.col("d"))
    days = F.explode(F.sequence(F.col("a").cast("date"), F.col("d").cast("date")))
    daily = stays.withColumn("date", days).withColumn("midnight", F.col("date").cast("timestamp_ntz"))
    first = F.greatest(minutes_between(F.col("midnight"), F.col("a")), F.lit(0.0)).cast("int")
    after = F.least(minutes_between(F.col("midnight"), F.col("d")) + 1, F.lit(1440.0)).cast("int")
    steps = F.inline(F.array(F.struct(first.alias("minute"), F.lit(1).alias("step")), F.struct(after.alias("minute"), F.lit(-1).alias("step"))))
    keys = ["eva", "platform", "date"]
    changes = daily.select(*keys, steps).groupBy(*keys, "minute").agg(F.sum("step").alias("step"))
    so_far = Window.partitionBy(*keys).orderBy("minute")
    trains = changes.withColumn("trains", F.sum("step").over(so_far))
    most = trains.groupBy(*keys).agg(F.max(F.struct("trains", (-F.col("minute")).alias("earlier"))).alias("most"))
    busiest = F.col("date").cast("timestamp_ntz") + F.make_dt_interval(mins=-F.col("most.earlier"))
    return most.select(*keys, F.col("most.trains").alias("max_trains"), busiest.alias("busiest_from"))
