"""Star-schema jobs and their data-quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railspark.operators import quality, warehouse
from railspark.plans import inputs, movements, stations
from railspark.sources import tables
from railspark.workspace import cut_lineage


def dim_station(spark: SparkSession, root: str) -> DataFrame:
    return warehouse.dim_station(tables.station_catalog(spark, root))


def dim_train(spark: SparkSession, root: str) -> DataFrame:
    return warehouse.dim_train(inputs.accepted_plan(spark, root), inputs.accepted_changes(spark, root))


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    return warehouse.dim_date(inputs.accepted_plan(spark, root))


def dim_time(spark: SparkSession, root: str) -> DataFrame:
    return warehouse.dim_time(inputs.accepted_plan(spark, root))


def fact_stops(spark: SparkSession, root: str) -> DataFrame:
    return warehouse.fact_stops(inputs.movements_table(spark, root), inputs.stations_table(spark, root))


def check_station_rules(
    spark: SparkSession, root: str, constants: quality.StationConstants = quality.VELMAR
) -> DataFrame:
    """Violations per declared station rule, with the Velmar network's constants."""
    dim = warehouse.dim_station(tables.station_catalog(spark, root))
    return quality.check_row_rules(dim, quality.station_rules(dim, constants))


def check_primary_keys(spark: SparkSession, root: str) -> DataFrame:
    """Repeated or NULL keys of the dimensions and the fact."""
    plan = inputs.accepted_plan(spark, root)
    checks = [
        quality.check_primary_keys(dim_station(spark, root), ["number"], "dim_station"),
        quality.check_primary_keys(warehouse.dim_date(plan), ["date_id"], "dim_date"),
        quality.check_primary_keys(warehouse.dim_time(plan), ["time_id"], "dim_time"),
        quality.check_primary_keys(
            fact_stops(spark, root), ["station", "trains", "date", "time"], "fact_stops"
        ),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Keys present on one side of each fact-to-dimension link but not the other."""
    plan = inputs.accepted_plan(spark, root)
    fact = cut_lineage(fact_stops(spark, root))
    return (
        quality.check_foreign_keys(fact, "station", dim_station(spark, root), "number", "station")
        .unionByName(quality.check_foreign_keys(fact, "date", warehouse.dim_date(plan), "date_id", "date"))
        .unionByName(quality.check_foreign_keys(fact, "time", warehouse.dim_time(plan), "time_id", "time"))
    )


# DuckDB statements of the results (over the landed tables as views) --------------------------------------------

_PLANNED_TIMES = "WITH" + inputs.SQL_ACCEPTED + f""",
t AS (SELECT {inputs.sql_compact_time("nullif(s.ar[1].pt, '')")} AS t FROM plan_ok
      UNION ALL
      SELECT {inputs.sql_compact_time("nullif(s.dp[1].pt, '')")} FROM plan_ok)"""

DIM_DATE_SQL = _PLANNED_TIMES + """
SELECT DISTINCT strftime(t, '%y%m%d') AS date_id, t::DATE AS full_date, year(t)::INT AS year,
       month(t)::INT AS month, day(t)::INT AS day
FROM t WHERE t IS NOT NULL"""

DIM_TIME_SQL = _PLANNED_TIMES + """
SELECT DISTINCT strftime(t, '%H%M') AS time_id, hour(t)::INT AS hour, minute(t)::INT AS minute,
       hour(t) IN (7, 8, 17, 18) AS is_peak
FROM t WHERE t IS NOT NULL"""

FACT_STOPS_GIVEN_MAPPING_SQL = "WITH" + inputs.SQL_ACCEPTED + "," + movements.SQL_MOVEMENTS + "," + stations.SQL_STATIONS + f""",
timed AS (
  SELECT station_name, stop_id,
         {inputs.sql_compact_time("coalesce(departure_time_planned, arrival_time_planned)")} AS t
  FROM movements)
SELECT DISTINCT st.station_number AS station, timed.stop_id AS trains,
       strftime(t, '%y%m%d') AS date, strftime(t, '%H%M') AS time
FROM timed JOIN stations st ON timed.station_name = st.station_name
WHERE t IS NOT NULL AND timed.stop_id IS NOT NULL AND st.station_number IS NOT NULL"""

_OPENING = [
    f"{g}.availability.{d}.{end} AS {g}_availability_{d}_{end}"
    for g in ("DBinformation", "localServiceStaff")
    for d in ("monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday", "holiday")
    for end in ("fromTime", "toTime")
]

SQL_DIM_STATION = f"""
dim_station AS (
  SELECT number, ifopt, name,
         mailingAddress.city AS mailingAddress_city, mailingAddress.zipcode AS mailingAddress_zipcode,
         mailingAddress.street AS mailingAddress_street, category, priceCategory,
         hasParking, hasBicycleParking, hasLocalPublicTransport, hasPublicFacilities,
         hasLockerSystem, hasTaxiRank, hasTravelNecessities, hasSteplessAccess, hasMobilityService,
         hasWiFi, hasTravelCenter, hasRailwayMission, hasDBLounge, hasLostAndFound, hasCarRental,
         federalState,
         regionalbereich.number AS regionalbereich_number, regionalbereich.name AS regionalbereich_name,
         regionalbereich.shortName AS regionalbereich_shortName,
         aufgabentraeger.shortName AS aufgabentraeger_shortName,
         aufgabentraeger.name AS aufgabentraeger_name,
         {", ".join(_OPENING)},
         timeTableOffice.email AS timeTableOffice_email, timeTableOffice.name AS timeTableOffice_name,
         szentrale.number AS szentrale_number,
         szentrale.publicPhoneNumber AS szentrale_publicPhoneNumber, szentrale.name AS szentrale_name,
         stationManagement.number AS stationManagement_number,
         stationManagement.name AS stationManagement_name,
         list_filter(evaNumbers, lambda e: e.isMain)[1].number AS evaNumbers_number,
         NULL::VARCHAR AS evaNumbers_name, ril100Identifiers,
         productLine.productLine AS productLine_productLine, productLine.segment AS productLine_segment,
         NULL::VARCHAR AS wirelessLan
  FROM station_catalog)"""

DIM_STATION_SQL = "WITH" + SQL_DIM_STATION + """
SELECT * FROM dim_station"""

_NOT_NULL = (
    "number ifopt name mailingAddress_city mailingAddress_zipcode mailingAddress_street category "
    "priceCategory hasParking hasBicycleParking hasLocalPublicTransport hasPublicFacilities "
    "hasLockerSystem hasTaxiRank hasTravelNecessities hasSteplessAccess hasMobilityService hasWiFi "
    "hasTravelCenter hasRailwayMission hasDBLounge hasLostAndFound hasCarRental federalState "
    "regionalbereich_number regionalbereich_name regionalbereich_shortName aufgabentraeger_shortName "
    "aufgabentraeger_name timeTableOffice_email timeTableOffice_name szentrale_number "
    "szentrale_publicPhoneNumber szentrale_name stationManagement_number stationManagement_name "
    "evaNumbers_number evaNumbers_name productLine_productLine productLine_segment"
).split()

# The Velmar network's declared constants.
_EQUALS = {
    "mailingAddress_city": "Velmar",
    "federalState": "Velmar",
    "regionalbereich_name": "RB Velmar",
    "regionalbereich_shortName": "RB Velmar",
    "aufgabentraeger_shortName": "VVV Velmar",
    "aufgabentraeger_name": "Verkehrsverbund Velmar-Land GmbH für Velmar",
}

_RULES = (
    [(f"not_null:{c}", f"{c} IS NULL") for c in _NOT_NULL]
    + [
        ("max_length:ifopt", "length(ifopt) > 18"),
        ("max_length:mailingAddress_zipcode", "length(mailingAddress_zipcode) > 5"),
        ("regex:ifopt", "NOT regexp_full_match(ifopt, 'de:99000:900[0-9]{6}')"),
        ("regex:mailingAddress_zipcode", "NOT regexp_full_match(mailingAddress_zipcode, '[0-9]{5}')"),
    ]
    + [(f"equals:{c}", f"{c} <> '{v}'") for c, v in _EQUALS.items()]
    + [("in_set:hasSteplessAccess", "hasSteplessAccess NOT IN ('yes', 'partial', 'no')")]
    + [
        (
            f"before:{g}_{d}",
            f"NOT (TRY_CAST({g}_availability_{d}_fromTime AS TIME) < TRY_CAST({g}_availability_{d}_toTime AS TIME))",
        )
        for g in ("DBinformation", "localServiceStaff")
        for d in ("monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday", "holiday")
    ]
)

CHECK_STATION_RULES_SQL = "WITH" + SQL_DIM_STATION + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{rule}' AS rule, count(*) FILTER (WHERE coalesce({cond}, false)) AS violations FROM dim_station"
    for rule, cond in _RULES
)

SQL_KEY_TABLES = (
    inputs.SQL_ACCEPTED
    + ","
    + movements.SQL_MOVEMENTS
    + ","
    + stations.SQL_STATIONS
    + ","
    + SQL_DIM_STATION
    + f""",
times AS (SELECT {inputs.sql_compact_time("nullif(s.ar[1].pt, '')")} AS t FROM plan_ok
          UNION ALL
          SELECT {inputs.sql_compact_time("nullif(s.dp[1].pt, '')")} FROM plan_ok),
dim_date AS (SELECT DISTINCT strftime(t, '%y%m%d') AS date_id FROM times WHERE t IS NOT NULL),
dim_time AS (SELECT DISTINCT strftime(t, '%H%M') AS time_id FROM times WHERE t IS NOT NULL),
timed AS (
  SELECT station_name, stop_id,
         {inputs.sql_compact_time("coalesce(departure_time_planned, arrival_time_planned)")} AS t
  FROM movements),
fact AS (
  SELECT DISTINCT st.station_number AS station, timed.stop_id AS trains,
         strftime(t, '%y%m%d') AS date, strftime(t, '%H%M') AS time
  FROM timed JOIN stations st ON timed.station_name = st.station_name
  WHERE t IS NOT NULL AND timed.stop_id IS NOT NULL AND st.station_number IS NOT NULL)"""
)

CHECK_PRIMARY_KEYS_GIVEN_MAPPING_SQL = "WITH" + SQL_KEY_TABLES + """
SELECT 'dim_station' AS table_name, coalesce(CAST(number AS VARCHAR), '') AS key_value, count(*) AS n
FROM dim_station GROUP BY number HAVING count(*) > 1 OR number IS NULL
UNION ALL
SELECT 'dim_date', coalesce(date_id, ''), count(*) FROM dim_date GROUP BY date_id
HAVING count(*) > 1 OR date_id IS NULL
UNION ALL
SELECT 'dim_time', coalesce(time_id, ''), count(*) FROM dim_time GROUP BY time_id
HAVING count(*) > 1 OR time_id IS NULL
UNION ALL
SELECT 'fact_stops', concat_ws('|', coalesce(CAST(station AS VARCHAR), ''), coalesce(trains, ''),
                               coalesce(date, ''), coalesce(time, '')), count(*)
FROM fact GROUP BY station, trains, date, time
HAVING count(*) > 1 OR station IS NULL OR trains IS NULL OR date IS NULL OR time IS NULL"""

CHECK_FOREIGN_KEYS_GIVEN_MAPPING_SQL = "WITH" + SQL_KEY_TABLES + """,
links AS (
  SELECT 'station' AS link, CAST(station AS VARCHAR) AS f, NULL AS d FROM fact
  UNION ALL SELECT 'station', NULL, CAST(number AS VARCHAR) FROM dim_station
  UNION ALL SELECT 'date', date, NULL FROM fact
  UNION ALL SELECT 'date', NULL, date_id FROM dim_date
  UNION ALL SELECT 'time', time, NULL FROM fact
  UNION ALL SELECT 'time', NULL, time_id FROM dim_time)
SELECT DISTINCT link, 'fact_to_dim' AS direction, f AS key_value FROM links a
WHERE f IS NOT NULL AND NOT EXISTS (SELECT 1 FROM links b WHERE b.link = a.link AND b.d = a.f)
UNION ALL
SELECT DISTINCT link, 'dim_to_fact', d FROM links a
WHERE d IS NOT NULL AND NOT EXISTS (SELECT 1 FROM links b WHERE b.link = a.link AND b.f = a.d)"""
