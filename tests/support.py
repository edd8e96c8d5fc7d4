"""Helpers for building small inputs and comparing results. All test data is synthetic."""

import json
import math
import os
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from importlib import import_module
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trilane.sources.store import Transaction
from trilane.sources.tables import SCHEMAS, read_table

NOON = datetime(2025, 10, 24, 12, tzinfo=UTC)


def at(seconds=0, **more):
    """Return a timestamp offset from ``NOON``."""
    return NOON + timedelta(seconds=seconds, **more)


@contextmanager
def changed_settings(spark, values):
    """Temporarily override Spark session config, restoring it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class Stopped(Exception):
    """A failure injected by a test to interrupt a job."""


@contextmanager
def stopped_before_writing(table_name):
    """Inject ``Stopped`` before the named table is overwritten and expect the block to raise it."""
    original_replace = Transaction.replace

    def replace_or_fail(txn, table, *args, **kwargs):
        if table.name == table_name and table_name in txn.table_names():
            raise Stopped(table_name)
        original_replace(txn, table, *args, **kwargs)

    with patch.object(Transaction, "replace", replace_or_fail), pytest.raises(Stopped):
        yield


def to_arrow_table(schema, rows):
    """Build an Arrow table from tuples or dicts, filling missing columns with null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def frame(spark, schema, rows):
    """Create a DataFrame; ``schema`` is either an input table name or a DDL string."""
    return spark.createDataFrame(
        to_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def collect_dicts(df):
    """Collect DataFrame rows as dicts, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df, *columns):
    """Collect DataFrame rows as sorted tuples, optionally selecting only ``columns``."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        (tuple(row.values()) for row in collect_dicts(selected_df)), key=_sort_key
    )


def evaluate_column_function(spark, data_type, values, function):
    """Apply a column function to each value and return the results in input order."""
    df = frame(spark, f"position INT, value {data_type}", list(enumerate(values)))
    return [
        result
        for _, result in collect_sorted_tuples(
            df, "position", function(df["value"]).alias("out")
        )
    ]


def assert_same_rows(actual, expected):
    """Assert that two lists of tuples are equal as multisets, within floating-point tolerance."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _same(actual_row, expected_row), f"{actual_row} != {expected_row}"


def _sort_key(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list | tuple):
        return 1, [_sort_key(item) for item in value]
    if isinstance(value, float):
        return 1, round(value, 6)
    return (0, 0) if value is None else (1, value)


def _same(one, other):
    if isinstance(one, list | tuple) and isinstance(other, list | tuple):
        return len(one) == len(other) and all(map(_same, one, other))
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return type(one) is type(other) and one == other


def run_sql(data_dir, statement):
    """Run a DuckDB statement over the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
        return pa.table(connection.sql(statement).arrow())


def get_reference_sql(query):
    """Return the DuckDB reference SQL for a query, or None if it has none."""
    package = query.__module__.rpartition(".")[0]
    return getattr(import_module(f"{package}.duckdb_sql"), query.__name__.upper(), None)


def assert_matches_sql(df, data_dir, statement):
    """Assert that a DataFrame matches the DuckDB result for the same data directory."""
    expected = run_sql(data_dir, statement)
    assert df.columns == expected.column_names
    assert_same_rows(
        collect_sorted_tuples(df), [tuple(row.values()) for row in expected.to_pylist()]
    )


def haversine_km(latitude_a, longitude_a, latitude_b, longitude_b):
    sin_half_dlat = math.sin(math.radians(latitude_b - latitude_a) / 2)
    sin_half_dlon = math.sin(math.radians(longitude_b - longitude_a) / 2)
    cos_lat_product = math.cos(math.radians(latitude_a)) * math.cos(
        math.radians(latitude_b)
    )
    return (
        2
        * 6371
        * math.asin(
            min(1, math.sqrt(sin_half_dlat**2 + cos_lat_product * sin_half_dlon**2))
        )
    )


class LandingZone:
    """An input directory that tests add files to in order to simulate a feed."""

    def __init__(self, spark, directory):
        self.spark = spark
        self.dir = str(directory)
        self._n_files = 0

    def add(self, **tables):
        """Write one new Parquet file per table, with strictly increasing modification times."""
        for name, rows in tables.items():
            self._n_files += 1
            path = Path(self.dir, f"{name}.parquet", f"{self._n_files:05d}.parquet")
            path.parent.mkdir(parents=True, exist_ok=True)
            staging_path = path.with_name("_landing")
            pq.write_table(
                rows if isinstance(rows, pa.Table) else to_arrow_table(name, rows),
                staging_path,
            )
            os.utime(staging_path, (at(self._n_files).timestamp(),) * 2)
            staging_path.rename(path)
        return self

    def copy(self, source_dir, *names):
        """Copy the named tables from another data directory."""
        return self.add(
            **{name: pq.read_table(f"{source_dir}/{name}.parquet") for name in names}
        )

    def fill_up(self):
        """Write an empty Parquet file for every table that is still missing."""
        missing = [
            name for name in SCHEMAS if not Path(self.dir, f"{name}.parquet").exists()
        ]
        return self.add(**dict.fromkeys(missing, []))

    def read(self, name):
        return read_table(self.spark, self.dir, name)

    def checked(self, query, **kwargs):
        """Run a query on this directory, check it against its reference SQL and return the result."""
        result = query(self.spark, self.dir, **kwargs)
        assert_matches_sql(result, self.dir, get_reference_sql(query))
        return result


def split_into_batches(source_dir, name, sort_column, n_batches):
    """Read a table, sort it and split it into up to ``n_batches`` consecutive batches."""
    table = pq.read_table(f"{source_dir}/{name}.parquet").sort_by(sort_column)
    batch_size = math.ceil(len(table) / n_batches)
    return [
        table.slice(start, batch_size) for start in range(0, len(table), batch_size)
    ]


def ring(*vertices):
    """Build a closed polygon ring from (longitude, latitude) vertices."""
    return [{"lon": float(x), "lat": float(y)} for x, y in (*vertices, vertices[0])]


def square(west, south, east, north):
    return ring((west, south), (east, south), (east, north), (west, north))


# A multipolygon: one rectangle with a hole and one disjoint rectangle.
GERMANY = (
    "Germany",
    [[square(7, 48, 13, 53), square(9, 49, 10, 50)], [square(12, 54, 13, 56)]],
)


def state(state_id, icao24="abc123", seconds=0, **values):
    """Build an airborne state over ``GERMANY``, observed and fetched ``seconds`` after noon."""
    observed_at = None if seconds is None else at(seconds)
    defaults = {"fetched_at": observed_at or NOON, "longitude": 11.0, "latitude": 51.0}
    return (
        {"state_id": state_id, "icao24": icao24, "observed_at": observed_at}
        | defaults
        | values
    )


def flight(icao24, first_seen, last_seen, departure="AAAA", arrival="BBBB"):
    """Build a flight row from times given in seconds after noon."""
    epoch_seconds = (
        None if t is None else int(at(t).timestamp()) for t in (first_seen, last_seen)
    )
    return (icao24, *epoch_seconds, departure, arrival)


def make_position_report(mmsi, seconds, **values):
    """Build a ``ship_positions`` row."""
    defaults = {
        "latitude": 54.0,
        "longitude": 8.0,
        "sog": 10.0,
        "created_at": at(seconds),
    }
    return {"mmsi": mmsi, "reported_at": at(seconds)} | defaults | values


def make_ship_message(
    message_id, mmsi, position=None, static=None, received=None, **meta
):
    """Build a ship message, by default received ``message_id`` seconds after noon."""
    parts = {"PositionReport": position, "ShipStaticData": static}
    parts = {name: part for name, part in parts.items() if part is not None}
    body = {
        "MessageType": next(iter(parts), "Other"),
        "MetaData": {"MMSI": mmsi, **meta},
    }
    received_at = at(message_id if received is None else received)
    return (message_id, received_at, json.dumps(body | {"Message": parts}))


def make_road_event(identifier, **overrides):
    """Build an event in the road API's response format."""
    defaults = {
        "title": "Jam",
        "description": ["Slow"],
        "coordinate": {"lat": 50.0, "long": 8.0},
    }
    return {"identifier": identifier} | defaults | overrides


def make_api_response(response_id, service, request_key, body, run=0, status=200):
    """Build a response for the run ``run`` seconds after noon, nesting a list under ``service``."""
    body = {service: body} if isinstance(body, list) else body
    payload = json.dumps(body) if isinstance(body, dict) else body
    return (response_id, at(run), service, request_key, status, payload)
