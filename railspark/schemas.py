"""Explicit schemas of the landed input tables.

Every read goes through one of these, so a drifting file fails loudly at scan
time instead of silently changing column types downstream.
"""

from __future__ import annotations

# A stop-level or element-level message of the change feed.
MESSAGE = (
    "struct<id:string,t:string,c:string,cat:string,ts:string,`from`:string,"
    "`to`:string,pr:string,del:string,int:string>"
)

TRAIN_LABEL = "struct<c:string,n:string,f:string,t:string,o:string>"

PLAN_EVENT = (
    "struct<pt:string,pp:string,ppth:string,l:string,hi:string,wings:string,tra:string>"
)

CHANGE_EVENT = (
    "struct<pt:string,ct:string,cs:string,clt:string,cp:string,cpth:string,"
    f"l:string,m:array<{MESSAGE}>>"
)

PLAN_STOPS = (
    "file_path string, station string, eva string, "
    f"s struct<id:string,tl:array<{TRAIN_LABEL}>,ar:array<{PLAN_EVENT}>,"
    f"dp:array<{PLAN_EVENT}>>, bad_record string"
)

CHANGE_STOPS = (
    "file_path string, station string, eva string, "
    f"s struct<id:string,eva:string,tl:array<{TRAIN_LABEL}>,m:array<{MESSAGE}>,"
    f"ar:array<{CHANGE_EVENT}>,dp:array<{CHANGE_EVENT}>,"
    "conn:array<struct<id:string,ts:string,cs:string,eva:string>>,"
    "hd:array<struct<ar:string,dp:string,ts:string,src:string,cod:string>>>, "
    "bad_record string"
)

# A stop of either feed as it stands in a fetched document.
_RAW_EVENT = (
    "struct<pt:string,pp:string,ppth:string,l:string,hi:string,wings:string,tra:string,"
    f"ct:string,cs:string,clt:string,cp:string,cpth:string,m:array<{MESSAGE}>>"
)

RAW_STOP = (
    f"struct<id:string,eva:string,tl:array<{TRAIN_LABEL}>,m:array<{MESSAGE}>,"
    f"ar:array<{_RAW_EVENT}>,dp:array<{_RAW_EVENT}>,"
    "conn:array<struct<id:string,ts:string,cs:string,eva:string>>,"
    "hd:array<struct<ar:string,dp:string,ts:string,src:string,cod:string>>>"
)

RAW_FILES = "file_path string, content string"

_FROM_TO = "struct<fromTime:string,toTime:string>"
_AVAILABILITY = (
    "struct<availability:struct<"
    + ",".join(
        f"{d}:{_FROM_TO}"
        for d in (
            "monday", "tuesday", "wednesday", "thursday", "friday",
            "saturday", "sunday", "holiday",
        )
    )
    + ">>"
)
_COORDS = "struct<type:string,coordinates:array<double>>"

STATION_CATALOG = (
    "catalog_pos bigint, number int, ifopt string, name string, "
    "mailingAddress struct<city:string,zipcode:string,street:string>, "
    "category smallint, priceCategory smallint, "
    "hasParking boolean, hasBicycleParking boolean, hasLocalPublicTransport boolean, "
    "hasPublicFacilities boolean, hasLockerSystem boolean, hasTaxiRank boolean, "
    "hasTravelNecessities boolean, hasSteplessAccess string, hasMobilityService string, "
    "hasWiFi boolean, hasTravelCenter boolean, hasRailwayMission boolean, "
    "hasDBLounge boolean, hasLostAndFound boolean, hasCarRental boolean, "
    "federalState string, "
    "regionalbereich struct<number:smallint,name:string,shortName:string>, "
    "aufgabentraeger struct<shortName:string,name:string>, "
    f"DBinformation {_AVAILABILITY}, localServiceStaff {_AVAILABILITY}, "
    "timeTableOffice struct<email:string,name:string>, "
    "szentrale struct<number:smallint,publicPhoneNumber:string,name:string>, "
    "stationManagement struct<number:int,name:string>, "
    f"evaNumbers array<struct<number:int,isMain:boolean,geographicCoordinates:{_COORDS}>>, "
    "ril100Identifiers array<struct<rilIdentifier:string,isMain:boolean,"
    f"hasSteamPermission:boolean,steamPermission:string,geographicCoordinates:{_COORDS},"
    "primaryLocationCode:string>>, "
    "productLine struct<productLine:string,segment:string>"
)

NAME_OVERRIDES = "line_no bigint, xml_station_name string, matched_station string"

TABLES = {
    "plan_stops": PLAN_STOPS,
    "change_stops": CHANGE_STOPS,
    "station_catalog": STATION_CATALOG,
    "name_overrides": NAME_OVERRIDES,
    "raw_files": RAW_FILES,
}

# Output schemas shared by batch and streaming jobs.
SNAPSHOT_STOPS = (
    "station string, stop_id string, train_type string, train_number string, "
    "arrival_time string, arrival_platform string, departure_time string, "
    "departure_platform string, snapshot_range string, snapshot_time string"
)

MESSAGES = (
    "station string, stop_id string, message_id string, message_code string, "
    "message_type string, message_category string, message_timestamp string, "
    "snapshot_range string, snapshot_time string"
)

ENRICHED_STOPS = (
    SNAPSHOT_STOPS + ", message_id string, message_code string, message_type string, "
    "message_category string, message_timestamp string"
)

STOP_STATUS = (
    "stop_id string, station string, snapshot_time string, arrival_time_actual string, "
    "departure_time_actual string, arrival_canceled boolean, departure_canceled boolean, "
    "changed_platform string"
)
