"""Movement-based queries and key checks against DuckDB statements, given the accepted name mapping."""

from __future__ import annotations

import pytest

from frames import diff, duckdb_rows
from railspark.plans import inputs, movements, warehouse

CASES = {
    "build_movements": (movements.build_movements, movements.BUILD_MOVEMENTS_GIVEN_MAPPING_SQL),
    "canceled_movements": (movements.canceled_movements, movements.CANCELED_MOVEMENTS_GIVEN_MAPPING_SQL),
    "cancellations_per_hour": (movements.cancellations_per_hour, movements.CANCELLATIONS_PER_HOUR_GIVEN_MAPPING_SQL),
    "station_avg_delay": (movements.station_avg_delay, movements.STATION_AVG_DELAY_GIVEN_MAPPING_SQL),
    "fact_stops": (warehouse.fact_stops, warehouse.FACT_STOPS_GIVEN_MAPPING_SQL),
    "check_primary_keys": (warehouse.check_primary_keys, warehouse.CHECK_PRIMARY_KEYS_GIVEN_MAPPING_SQL),
    "check_foreign_keys": (warehouse.check_foreign_keys, warehouse.CHECK_FOREIGN_KEYS_GIVEN_MAPPING_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_given_mapping(spark, data_root, scale, name):
    root = f"{data_root}/{scale}"
    mapping = inputs.accepted_mapping(spark, root).select("xml_station_name", "matched_station").toPandas()
    job, sql = CASES[name]
    df = job(spark, root)
    cols, expected = duckdb_rows(root, sql, {"station_name_mapping": mapping})
    assert list(df.columns) == list(cols)
    problem = diff(df.collect(), expected)
    assert not problem, problem
