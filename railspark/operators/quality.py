"""Declared table rules checked as reports instead of enforced on write.

Each check is one distributed aggregation (``count_if`` per rule, stacked
into rows) or a set difference, so it runs at the scale of the table and
returns only violations.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railspark.operators.warehouse import AVAILABILITY_GROUPS, DAYS, opening_time_columns


@dataclass(frozen=True)
class StationConstants:
    """Values every station row must carry, and the stop-place id pattern."""

    city: str = "Berlin"
    federal_state: str = "Berlin"
    regionalbereich_name: str = "RB Ost"
    regionalbereich_short_name: str = "RB Ost"
    aufgabentraeger_short_name: str = "VBB Berlin"
    aufgabentraeger_name: str = "Verkehrsverbund Berlin-Brandenburg GmbH für Berlin"
    ifopt_pattern: str = "^de:11000:900[0-9]{6}\\z"


# The declared constants for the Velmar network.
VELMAR = StationConstants(
    city="Velmar",
    federal_state="Velmar",
    regionalbereich_name="RB Velmar",
    regionalbereich_short_name="RB Velmar",
    aufgabentraeger_short_name="VVV Velmar",
    aufgabentraeger_name="Verkehrsverbund Velmar-Land GmbH für Velmar",
    ifopt_pattern="^de:99000:900[0-9]{6}\\z",
)

NOT_NULL_EXEMPT = set(opening_time_columns()) | {"ril100Identifiers", "wirelessLan"}
ZIPCODE_PATTERN = "^[0-9]{5}\\z"
STEPLESS_VALUES = ("yes", "partial", "no")


def _time_seconds(col: Column) -> Column:
    """``H:mm`` or ``HH:mm[:ss]`` text as seconds of the day, as a SQL ``TIME`` reads it.

    Hours 0-23 with minutes and seconds 0-59, or exactly 24:00; anything else
    is NULL, so its order rule passes.
    """
    ok = col.rlike(r"^([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?\z") | col.rlike(r"^24:00(:00)?\z")
    parts = F.split(col, ":")
    secs = (
        F.element_at(parts, 1).cast("int") * 3600
        + F.element_at(parts, 2).cast("int") * 60
        + F.coalesce(F.try_element_at(parts, F.lit(3)).cast("int"), F.lit(0))
    )
    return F.when(ok, secs)


def station_rules(dim: DataFrame, constants: StationConstants = StationConstants()) -> list[tuple[str, Column]]:
    """``(rule, violated)`` pairs; a rule whose check is NULL is not violated."""
    rules: list[tuple[str, Column]] = []
    for c in dim.columns:
        if c not in NOT_NULL_EXEMPT:
            rules.append((f"not_null:{c}", F.col(c).isNull()))
    rules.append(("max_length:ifopt", F.length("ifopt") > 18))
    rules.append(("max_length:mailingAddress_zipcode", F.length("mailingAddress_zipcode") > 5))
    rules.append(("regex:ifopt", ~F.col("ifopt").rlike(constants.ifopt_pattern)))
    rules.append(("regex:mailingAddress_zipcode", ~F.col("mailingAddress_zipcode").rlike(ZIPCODE_PATTERN)))
    equals = {
        "mailingAddress_city": constants.city,
        "federalState": constants.federal_state,
        "regionalbereich_name": constants.regionalbereich_name,
        "regionalbereich_shortName": constants.regionalbereich_short_name,
        "aufgabentraeger_shortName": constants.aufgabentraeger_short_name,
        "aufgabentraeger_name": constants.aufgabentraeger_name,
    }
    for c, v in equals.items():
        rules.append((f"equals:{c}", F.col(c) != F.lit(v)))
    rules.append(("in_set:hasSteplessAccess", ~F.col("hasSteplessAccess").isin(*STEPLESS_VALUES)))
    for g in AVAILABILITY_GROUPS:
        for d in DAYS:
            start = _time_seconds(F.col(f"{g}_availability_{d}_fromTime"))
            end = _time_seconds(F.col(f"{g}_availability_{d}_toTime"))
            rules.append((f"before:{g}_{d}", ~(start < end)))
    return rules


def check_row_rules(df: DataFrame, rules: list[tuple[str, Column]]) -> DataFrame:
    """Violations per rule, zero counts included, from one aggregation pass."""
    counts = df.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(f"r{i}") for i, (_, cond) in enumerate(rules)])
    stacked = F.stack(
        F.lit(len(rules)), *[x for i, (name, _) in enumerate(rules) for x in (F.lit(name), F.col(f"r{i}"))]
    )
    return counts.select(stacked.alias("rule", "violations"))


def check_primary_keys(df: DataFrame, keys: list[str], table_name: str) -> DataFrame:
    """Key groups (NULL counted as a value) that repeat or hold a NULL part."""
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    text = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys])
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n"))
        .where((F.col("n") > 1) | any_null)
        .select(F.lit(table_name).alias("table_name"), text.alias("key_value"), "n")
    )


def check_foreign_keys(
    child: DataFrame, child_key: str, parent: DataFrame, parent_key: str, link: str
) -> DataFrame:
    """Distinct non-NULL keys of either side with no equal key on the other side."""
    c = child.select(F.col(child_key).cast("string").alias("key_value")).where(F.col("key_value").isNotNull()).distinct()
    p = parent.select(F.col(parent_key).cast("string").alias("key_value")).where(F.col("key_value").isNotNull()).distinct()
    return (
        c.join(p, "key_value", "left_anti")
        .select(F.lit(link).alias("link"), F.lit("fact_to_dim").alias("direction"), "key_value")
        .unionByName(
            p.join(c, "key_value", "left_anti").select(
                F.lit(link).alias("link"), F.lit("dim_to_fact").alias("direction"), "key_value"
            )
        )
    )
