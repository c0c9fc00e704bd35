"""Station rules, key checks and the stop fact on small hand-built rows."""

from __future__ import annotations

from railspark import schemas
from railspark.operators import quality, stations, warehouse
from railspark.sources import tables


def test_station_rules_count_planted_violations(spark, small):
    catalog = tables.station_catalog(spark, small)
    dim = warehouse.dim_station(catalog)
    assert len(dim.columns) == 74
    rules = dict(
        (r.rule, r.violations)
        for r in quality.check_row_rules(dim, quality.station_rules(dim, quality.VELMAR)).collect()
    )
    assert len(rules) == 67
    n = dim.count()
    assert rules["not_null:evaNumbers_name"] == n
    assert rules["not_null:number"] == 0
    assert all(v >= 0 for v in rules.values())


def test_station_rules_on_made_up_rows(spark):
    # Made-up catalogue entries for the test, each breaking one kind of rule.
    base = dict(
        catalog_pos=0, number=1, ifopt="de:99000:900000001", name="A",
        mailingAddress=dict(city="Velmar", zipcode="12345", street="S"),
        category=1, priceCategory=1, hasSteplessAccess="yes", hasMobilityService="no",
        federalState="Velmar", regionalbereich=dict(number=1, name="RB Velmar", shortName="RB Velmar"),
        aufgabentraeger=dict(shortName="VVV Velmar", name="Verkehrsverbund Velmar-Land GmbH für Velmar"),
        DBinformation=dict(availability=dict(monday=dict(fromTime="08:00", toTime="17:00"))),
    )
    rows = [
        base,
        {**base, "catalog_pos": 1, "ifopt": "de:99000:9001", "mailingAddress": dict(city="velmar", zipcode="1234", street="S")},
        {**base, "catalog_pos": 2, "hasSteplessAccess": "maybe",
         "DBinformation": dict(availability=dict(monday=dict(fromTime="18:00", toTime="07:00")))},
    ]
    catalog = spark.createDataFrame(rows, schemas.STATION_CATALOG)
    dim = warehouse.dim_station(catalog)
    got = {r.rule: r.violations for r in quality.check_row_rules(dim, quality.station_rules(dim, quality.VELMAR)).collect()}
    assert got["regex:ifopt"] == 1
    assert got["regex:mailingAddress_zipcode"] == 1
    assert got["equals:mailingAddress_city"] == 1
    assert got["in_set:hasSteplessAccess"] == 1
    assert got["before:DBinformation_monday"] == 1
    assert got["before:DBinformation_tuesday"] == 0
    assert got["not_null:hasParking"] == 3


def test_primary_and_foreign_keys(spark):
    fact = spark.createDataFrame(
        [(1, "t1", "260323", "0800"), (1, "t1", "260323", "0800"), (2, None, "260324", "0900")],
        "station int, trains string, date string, time string",
    )
    keys = {(r.key_value, r.n) for r in quality.check_primary_keys(fact, ["station", "trains", "date", "time"], "fact_stops").collect()}
    assert keys == {("1|t1|260323|0800", 2), ("2||260324|0900", 1)}
    dim = spark.createDataFrame([(1,), (3,)], "number int")
    fk = {(r.direction, r.key_value) for r in quality.check_foreign_keys(fact, "station", dim, "number", "station").collect()}
    assert fk == {("fact_to_dim", "2"), ("dim_to_fact", "3")}


def test_fact_stops_by_hand(spark):
    movements = spark.createDataFrame(
        [("A", "s1", None, "2603230800", None), ("A", "s1", None, "2603230800", "2603230802"),
         ("B", "s2", None, None, "bad"), ("A", "s3", None, "2603232359", None)],
        "station_name string, stop_id string, snapshot_time timestamp_ntz, "
        "arrival_time_planned string, departure_time_planned string",
    )
    st = spark.createDataFrame(
        [(1, "x", "A", 11, 0.0, 0.0), (2, "y", "A", 12, 0.0, 0.0), (3, "z", "B", 13, 0.0, 0.0)],
        ", ".join(f"{c} {t}" for c, t in zip(stations.STATION_COLUMNS, ["int", "string", "string", "int", "double", "double"])),
    )
    got = sorted(tuple(r) for r in warehouse.fact_stops(movements, st).collect())
    assert got == sorted(
        [(1, "s1", "260323", "0800"), (2, "s1", "260323", "0800"), (1, "s1", "260323", "0802"),
         (2, "s1", "260323", "0802"), (1, "s3", "260323", "2359"), (2, "s3", "260323", "2359")]
    )


def test_dim_train_by_hand(spark):
    # Made-up stops: one planned twice and changed twice, one only planned, one only changed, one without an id.
    def row(feed, time, station, **s):
        return dict(file_path=f"{feed}/250902_250909/{time}/a.xml", station=station, eva="7", s=s)

    stop, planned, added = "-11-2509020650-3", "22-2509020655-1", "odd"
    plan = [
        row("plan", "2509020700", "Old", id=stop, ar=[dict(pt="2509020758", pp="1", l="S1")]),
        row("plan", "2509020800", "New", id=stop, ar=[dict(pt="2509020759", pp="2", l="S1"), dict(pp="9")], tl=[dict(c="S")]),
        row("plan", "2509020700", "B", id=planned, dp=[dict(pt="2509020859")]),
        row("plan", "2509020700", "C", id=None),
    ]
    change = [
        row("change", "2509020900", "", id=stop, ar=[dict(ct="2509020803", l="")], m=[dict(id="m1", c="43"), dict(id="m2")]),
        row("change", "2509020800", "Older", id=stop, ar=[dict(ct="2509020801", cp="5")]),
        row("change", "2509020800", "D", id=added, eva="8", hd=[dict(ar="1")], m=[]),
    ]
    dim = warehouse.dim_train(spark.createDataFrame(plan, schemas.PLAN_STOPS), spark.createDataFrame(change, schemas.CHANGE_STOPS))
    # Whole stops are shuffled once, and sorted only where they arrive.
    above, *below = dim._jdf.queryExecution().executedPlan().toString().split("Exchange ")
    assert len(below) == 1 and "Sort " in above and "Sort " not in below[0]
    got = {
        r.train_id: {k: v for k, v in r.asDict().items() if v is not None and k not in ("train_id", "s_id")}
        for r in dim.collect()
    }
    assert got == {
        stop: dict(eva=7, station="New", m_id="m1", m_c=43, s_ar_ct="2509020803", s_ar_l="S1", s_ar_pp="2",
                   s_ar_pt="2509020759", s_m='[{"id":"m1","c":"43"},{"id":"m2"}]', s_tl='[{"c":"S"}]'),
        planned: dict(eva=7, station="B", s_dp='{"pt":"2509020859"}'),
        added: dict(eva=7, station="D", s_eva=8, s_hd_ar="1", s_m="[]"),
    }
