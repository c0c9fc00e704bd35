"""A star schema over the feeds: station, train, date and time dimensions and a stop fact.

Dimensions are distinct projections (aggregated map-side before the
shuffle); the fact joins movements to the small station table, which is
broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railspark.functions.times import clock_text, compact_time, stop_id_time_text
from railspark.operators.flatten import first, valid_planned_times
from railspark.operators.joins import join_checked
from railspark.operators.reports import PEAK_HOURS
from railspark.sources.feeds import snapshot_time

DAYS = ["monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday", "holiday"]
AVAILABILITY_GROUPS = ["DBinformation", "localServiceStaff"]
FACILITY_FLAGS = [
    "hasParking",
    "hasBicycleParking",
    "hasLocalPublicTransport",
    "hasPublicFacilities",
    "hasLockerSystem",
    "hasTaxiRank",
    "hasTravelNecessities",
    "hasSteplessAccess",
    "hasMobilityService",
    "hasWiFi",
    "hasTravelCenter",
    "hasRailwayMission",
    "hasDBLounge",
    "hasLostAndFound",
    "hasCarRental",
]


def opening_time_columns() -> list[str]:
    return [
        f"{g}_availability_{d}_{end}"
        for g in AVAILABILITY_GROUPS
        for d in DAYS
        for end in ("fromTime", "toTime")
    ]


def _flat(path: str) -> Column:
    return F.col(path).alias(path.replace(".", "_"))


def dim_station(catalog: DataFrame) -> DataFrame:
    """One row per catalogue entry, nested fields flattened to ``parent_child`` names.

    The EVA columns come from the first main EVA entry (NULL without one);
    ``ril100Identifiers`` stays nested.  The catalogue carries no EVA name or
    wireless-LAN field, so those columns are NULL.
    """
    main_eva = F.get(F.filter("evaNumbers", lambda e: e.getField("isMain")), 0)
    opening = [
        F.col(f"{g}.availability.{d}.{end}").alias(f"{g}_availability_{d}_{end}")
        for g in AVAILABILITY_GROUPS
        for d in DAYS
        for end in ("fromTime", "toTime")
    ]
    return catalog.select(
        "number",
        "ifopt",
        "name",
        _flat("mailingAddress.city"),
        _flat("mailingAddress.zipcode"),
        _flat("mailingAddress.street"),
        "category",
        "priceCategory",
        *FACILITY_FLAGS,
        "federalState",
        _flat("regionalbereich.number"),
        _flat("regionalbereich.name"),
        _flat("regionalbereich.shortName"),
        _flat("aufgabentraeger.shortName"),
        _flat("aufgabentraeger.name"),
        *opening,
        _flat("timeTableOffice.email"),
        _flat("timeTableOffice.name"),
        _flat("szentrale.number"),
        _flat("szentrale.publicPhoneNumber"),
        _flat("szentrale.name"),
        _flat("stationManagement.number"),
        _flat("stationManagement.name"),
        main_eva.getField("number").alias("evaNumbers_number"),
        F.lit(None).cast("string").alias("evaNumbers_name"),
        "ril100Identifiers",
        _flat("productLine.productLine"),
        _flat("productLine.segment"),
        F.lit(None).cast("string").alias("wirelessLan"),
    )


def dim_date(plan_rows: DataFrame) -> DataFrame:
    """One row per calendar day holding a valid planned arrival or departure."""
    days = valid_planned_times(plan_rows).select(F.to_date("t").alias("full_date")).distinct()
    return days.select(
        F.date_format("full_date", "yyMMdd").alias("date_id"),
        "full_date",
        F.year("full_date").alias("year"),
        F.month("full_date").alias("month"),
        F.dayofmonth("full_date").alias("day"),
    )


def dim_time(plan_rows: DataFrame, peak_hours=PEAK_HOURS) -> DataFrame:
    """One row per minute of the day holding a valid planned arrival or departure."""
    minutes = (
        valid_planned_times(plan_rows)
        .select(F.hour("t").alias("hour"), F.minute("t").alias("minute"))
        .distinct()
    )
    return minutes.select(
        F.format_string("%02d%02d", "hour", "minute").alias("time_id"),
        "hour",
        "minute",
        F.col("hour").isin(list(peak_hours)).alias("is_peak"),
    )


def fact_stops(movements: DataFrame, stations: DataFrame) -> DataFrame:
    """Distinct (station number, stop id, yyMMdd, HHmm) tuples of movements.

    A movement is timed by its planned departure, or by its planned arrival
    when it has no departure; invalid times drop the movement.
    """
    t = compact_time(F.coalesce("departure_time_planned", "arrival_time_planned"))
    timed = movements.select("station_name", F.col("stop_id").alias("trains"), t.alias("t")).where(
        F.col("t").isNotNull() & F.col("station_name").isNotNull()
    )
    numbers = stations.select("station_name", F.col("station_number").alias("station")).where(
        F.col("station").isNotNull()
    ).distinct()
    joined = join_checked(timed, numbers, "station_name", "inner")
    return (
        joined.select(
            "station",
            "trains",
            F.date_format(F.col("t").cast("date"), "yyMMdd").alias("date"),
            clock_text(F.col("t")).alias("time"),
        )
        .where(F.col("trains").isNotNull())
        .distinct()
    )


# Train dimension -----------------------------------------------------------------

TRAIN_COLUMNS = (
    "train_id eva m_c m_cat m_del m_dm_int m_dm_n m_dm_t m_dm_ts m_ec m_elnk m_ext m_from m_id "
    "m_int m_o m_pr m_t m_tl_c m_tl_f m_tl_n m_tl_o m_tl_t m_to m_ts s_ar_cde s_ar_clt s_ar_cp "
    "s_ar_cpth s_ar_cs s_ar_ct s_ar_dc s_ar_hi s_ar_l s_ar_m s_ar_pde s_ar_pp s_ar_ppth s_ar_ps "
    "s_ar_pt s_ar_tra s_ar_wings s_conn_cs s_conn_eva s_conn_id s_conn_ref s_conn_s s_conn_ts "
    "s_dp s_eva s_hd_ar s_hd_cod s_hd_dp s_hd_src s_hd_ts s_hpc_ar s_hpc_cot s_hpc_dp s_hpc_ts "
    "s_id s_m s_ref_rt s_ref_tl s_rtr_rt_c s_rtr_rt_ea_eva s_rtr_rt_ea_i s_rtr_rt_ea_n "
    "s_rtr_rt_ea_pt s_rtr_rt_id s_rtr_rt_rtl_c s_rtr_rt_rtl_n s_rtr_rt_sd s_rtr_rts s_tl station"
).split()

INT_TRAIN_COLUMNS = {
    "eva", "m_c", "m_del", "s_ar_dc", "s_ar_hi", "s_conn_eva", "s_eva", "s_rtr_rt_ea_eva",
    "s_rtr_rt_ea_i",
}
BOOL_TRAIN_COLUMNS = {"s_rtr_rt_c"}


def _versions(rows: DataFrame, feed: str, payload: Column) -> DataFrame:
    """The rows of stops with an id: the id, and ``payload`` behind its snapshot and file as column ``feed``."""
    version = F.struct(snapshot_time().alias("t"), F.col("file_path").alias("f"), payload.alias("p"))
    return rows.where(F.col("s.id").isNotNull()).select(F.col("s.id").alias("train_id"), version.alias(feed))


def dim_train(plan_rows: DataFrame, change_rows: DataFrame) -> DataFrame:
    """One row per stop id, columns named after XML paths.

    Each feed contributes its latest snapshot of the stop; change values win
    over plan values where both exist.  Of a repeated element the first
    counts; columns holding a whole element (``s_dp``, ``s_m``, ``s_tl``,
    ``s_ar_m``) hold it as JSON.  Paths the feeds never carry stay NULL.

    Both feeds are shuffled once, together, by ranges of the trip's start.  A
    snapshot holds trips of a few hours, so its rows stay side by side and
    compress well, and nothing is sorted before the shuffle.
    """
    plan = _versions(
        plan_rows,
        "plan",
        F.struct(
            F.col("station"), F.col("eva"), first("s.ar").alias("ar"), first("s.dp").alias("dp"),
            F.col("s.tl").alias("tl"),
        ),
    )
    change = _versions(
        change_rows,
        "chg",
        F.struct(
            F.col("station"), F.col("eva"), F.col("s.eva").alias("s_eva"),
            first("s.ar").alias("ar"), first("s.dp").alias("dp"), F.col("s.tl").alias("tl"),
            F.col("s.m").alias("m"), first("s.conn").alias("conn"), first("s.hd").alias("hd"),
        ),
    )
    tasks = int(plan_rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    latest = (
        plan.unionByName(change, allowMissingColumns=True)
        .withColumn("start", stop_id_time_text("train_id"))
        .repartitionByRange(tasks, "start", "train_id")
        .groupBy("start", "train_id")
        .agg(F.max("plan").getField("p").alias("plan"), F.max("chg").getField("p").alias("chg"))
    )

    def both(field: str, sub: str | None = None) -> Column:
        c = F.col(f"chg.{field}")
        p = F.col(f"plan.{field}")
        if sub is not None:
            c, p = c.getField(sub), p.getField(sub)
        return F.coalesce(F.nullif(c, F.lit("")), F.nullif(p, F.lit("")))

    def chg(field: str, sub: str | None = None) -> Column:
        c = F.col(f"chg.{field}")
        return F.nullif(c.getField(sub) if sub else c, F.lit(""))

    def message(sub: str) -> Column:
        return F.nullif(first("chg.m").getField(sub), F.lit(""))

    def plan_only(sub: str) -> Column:
        return F.nullif(F.col("plan.ar").getField(sub), F.lit(""))

    values = {
        "train_id": F.col("train_id"),
        "eva": both("eva"),
        "m_c": message("c"),
        "m_cat": message("cat"),
        "m_del": message("del"),
        "m_from": message("from"),
        "m_id": message("id"),
        "m_int": message("int"),
        "m_pr": message("pr"),
        "m_t": message("t"),
        "m_to": message("to"),
        "m_ts": message("ts"),
        "s_ar_clt": chg("ar", "clt"),
        "s_ar_cp": chg("ar", "cp"),
        "s_ar_cpth": chg("ar", "cpth"),
        "s_ar_cs": chg("ar", "cs"),
        "s_ar_ct": chg("ar", "ct"),
        "s_ar_hi": plan_only("hi"),
        "s_ar_l": both("ar", "l"),
        "s_ar_m": F.to_json(F.col("chg.ar").getField("m")),
        "s_ar_pp": plan_only("pp"),
        "s_ar_ppth": plan_only("ppth"),
        "s_ar_pt": both("ar", "pt"),
        "s_ar_tra": plan_only("tra"),
        "s_ar_wings": plan_only("wings"),
        "s_conn_cs": chg("conn", "cs"),
        "s_conn_eva": chg("conn", "eva"),
        "s_conn_id": chg("conn", "id"),
        "s_conn_ts": chg("conn", "ts"),
        "s_dp": F.coalesce(F.to_json(F.col("chg.dp")), F.to_json(F.col("plan.dp"))),
        "s_eva": chg("s_eva"),
        "s_hd_ar": chg("hd", "ar"),
        "s_hd_cod": chg("hd", "cod"),
        "s_hd_dp": chg("hd", "dp"),
        "s_hd_src": chg("hd", "src"),
        "s_hd_ts": chg("hd", "ts"),
        "s_id": F.col("train_id"),
        "s_m": F.to_json(F.col("chg.m")),
        "s_tl": F.to_json(F.coalesce(F.col("chg.tl"), F.col("plan.tl"))),
        "station": both("station"),
    }

    def typed(name: str) -> Column:
        v = values.get(name, F.lit(None))
        if name in INT_TRAIN_COLUMNS:
            return v.try_cast("int").alias(name)
        if name in BOOL_TRAIN_COLUMNS:
            return v.cast("boolean").alias(name)
        return v.cast("string").alias(name)

    return latest.select(*[typed(c) for c in TRAIN_COLUMNS])
