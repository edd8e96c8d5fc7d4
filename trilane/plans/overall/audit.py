"""Audit the stored tables against unique, not-null and foreign key constraints."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    count_if,
    lit,
    size,
    struct,
    to_json,
    when,
)

from trilane.operators.constraints import find_duplicate_keys
from trilane.operators.joins import lookup_join
from trilane.operators.unions import row_counts, tagged_union
from trilane.plans.overall.feeds import FEEDS, all_feeds_load
from trilane.plans.overall.tables import is_store_folder
from trilane.session import run_concurrently
from trilane.sources.scratch import new_folder
from trilane.sources.store import open_store

AUDIT_NAME = "audit"
VIOLATION_TYPES = ("repeated", "incomplete", "orphans")


class TableConstraints(NamedTuple):
    """A table's unique keys, other not-null columns, and foreign keys (column to parent table)."""

    keys: list[list[str]]
    required: tuple[str, ...] = ()
    parents: Mapping[str, str] = {}


CONSTRAINTS = {
    "aircraft": TableConstraints([["icao24"]]),
    "air_positions": TableConstraints(
        [["position_id"], ["icao24", "observed_at"]], (), {"icao24": "aircraft"}
    ),
    "highways": TableConstraints([["highway_id"], ["highway_name"]]),
    "road_runs": TableConstraints([["run_id"], ["run_at"]]),
    "road_warnings": TableConstraints(
        [["warning_id"]],
        ("highway_id", "title", "description", "event_type", "latitude", "longitude"),
        {"highway_id": "highways"},
    ),
    "road_sightings": TableConstraints(
        [["warning_id", "run_id"]],
        (),
        {"warning_id": "road_warnings", "run_id": "road_runs"},
    ),
    "ship_positions": TableConstraints([["mmsi", "reported_at"]], ("created_at",)),
    "destination_weather": TableConstraints(
        [["destination"]], ("weather", "provider", "updated_at")
    ),
}


def offending_rows(name: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return a table's invalid rows, with keys as JSON in ``row`` and violations in ``broken``.

    Duplicate and orphaned key values are computed first. These sets are small, so the full table
    only needs a lookup join against them.
    """
    constraints = CONSTRAINTS[name]
    key_columns = [column for key in constraints.keys for column in key]
    report_columns = list(dict.fromkeys([*key_columns, *constraints.parents]))
    df = flagged_df = tables[name].withColumn("row", struct(*report_columns))

    def flag_when(failed: Column, kind: str, columns: list[str]) -> Column:
        return when(
            failed, struct(lit(kind).alias("fault"), lit(columns).alias("columns"))
        )

    violations = [
        flag_when(col(c).isNull(), "incomplete", [c])
        for c in (*key_columns, *constraints.required)
    ]
    invalid_keys = [
        ("repeated", key, find_duplicate_keys(df, key).select(key))
        for key in constraints.keys
    ]
    for column, parent in constraints.parents.items():
        fk_values = df.select(column).dropna().distinct()
        invalid_keys.append(
            ("orphans", [column], fk_values.join(tables[parent], column, "left_anti"))
        )
    for i, (kind, columns, values) in enumerate(invalid_keys):
        lookup_df = values.withColumn(f"bad_{i}", lit(True))
        flagged_df = lookup_join(
            flagged_df, lookup_df, columns, "left", spread_by="row"
        )
        violations.append(flag_when(col(f"bad_{i}"), kind, columns))
    return flagged_df.select(
        to_json("row").alias("row"), array_compact(array(*violations)).alias("broken")
    ).filter(size("broken") > 0)


def audit_store(
    spark: SparkSession, store_dir: str, report_dir: str | None
) -> DataFrame:
    """Write the eight tables' invalid rows under ``report_dir`` and return counts per table."""
    tables = {}
    for name, feed in FEEDS.items():
        snapshot = open_store(spark, store_dir, name).snapshot()
        tables |= {table.name: snapshot.read(table) for table in feed.tables}
    violations = run_concurrently(
        spark, *(partial(offending_rows, name, tables) for name in CONSTRAINTS)
    )
    report = open_store(spark, report_dir, AUDIT_NAME).publish(
        {
            "offending_rows": tagged_union(
                "table_name", dict(zip(CONSTRAINTS, violations))
            )
        }
    )
    count_exprs = (
        count_if(array_contains("broken.fault", v)).alias(f"n_{v}")
        for v in VIOLATION_TYPES
    )
    violation_counts = (
        report.read("offending_rows").groupBy("table_name").agg(*count_exprs)
    )
    return (
        row_counts("table_name", tables, "n_rows")
        .join(violation_counts, "table_name", "left")
        .withColumn("passed", col("n_repeated").isNull())
        .fillna(0)
    )


def store_integrity_audit(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Check each of the eight stored tables for duplicate keys, missing values and orphaned rows.

    If ``data_dir`` is already a store directory, it is audited as is. Otherwise its raw feeds are
    loaded first.
    """
    if is_store_folder(spark, data_dir):
        return audit_store(spark, data_dir, store_dir)
    store_dir = store_dir or new_folder(spark, "store")
    all_feeds_load(spark, data_dir, store_dir)
    return audit_store(spark, store_dir, store_dir)
