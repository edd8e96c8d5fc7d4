"""Tests for physical plan properties that do not affect results but determine cost at scale."""

import re

import pytest
from pyspark.sql.functions import concat, lit

from tests.support import assert_same_rows, at, frame, state, collect_sorted_tuples
from trilane import queries
from trilane.operators.fuzzy import find_closest_matches
from trilane.plans.air.geofence import read_geofence
from trilane.plans.air.store import AIRCRAFT
from trilane.plans.air.tracks import flight_segments, trajectories
from trilane.sources.tables import read_table


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def measure_shuffle_bytes(df):
    """Run the query and return the total bytes shuffled. Adaptive execution must be disabled."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    total_bytes = 0
    while nodes:
        node = nodes.pop()
        nodes += map(node.children().apply, range(node.children().size()))
        if node.nodeName() == "Exchange":
            total_bytes += node.metrics().apply("dataSize").value()
    return total_bytes


def test_geofence_pushes_down_bounding_box_and_avoids_shuffle(spark, data_dir, plan_of):
    input_dir = data_dir("sf0.001")
    plan = plan_of(
        read_geofence(spark, input_dir).keep(read_table(spark, input_dir, "air_states"))
    )
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(longitude,5\.98", plan)
    assert "hashpartitioning" not in plan


def test_deduplication_preserves_column_pruning(spark, data_dir, plan_of):
    plan = plan_of(queries.air_position_jumps(spark, data_dir("sf0.001")))
    (read_schema,) = re.findall(r"ReadSchema: (.*)", plan)
    assert set(re.findall(r"(\w+):", read_schema)) == {
        "state_id",
        "icao24",
        "observed_at",
        "longitude",
        "latitude",
    }


def test_fuzzy_match_does_not_broadcast_exploded_rows(spark, plan_of):
    names_df = spark.range(5).select(concat(lit("port "), "id"))
    assert "Broadcast" not in plan_of(
        find_closest_matches(names_df.toDF("text"), names_df.toDF("entry"))
    )


def test_ship_cards_do_not_read_raw_payload(spark, data_dir, plan_of):
    assert "raw_payload" not in plan_of(queries.ship_cards(spark, data_dir("sf0.001")))


@pytest.mark.parametrize(
    "query",
    [
        queries.destination_heavy_hitters,
        queries.road_delay_by_highway,
        queries.road_run_validation,
    ],
)
def test_json_payload_is_parsed_once_across_filters(spark, data_dir, plan_of, query):
    assert plan_of(query(spark, data_dir("sf0.001"))).count("from_json(") == 1


@pytest.mark.parametrize(
    "build",
    [trajectories, lambda aircraft_df, positions_df: flight_segments(positions_df)],
    ids=["trajectories", "flights"],
)
def test_skew_handling_does_not_reshuffle_non_skewed_aircraft(spark, settings, build):
    aircraft_ids = ["hot" if n % 10 == 0 else f"a{n % 499}" for n in range(12_000)]
    states = [
        state(n, icao24, 10 * n, latitude=n / 1000)
        for n, icao24 in enumerate(aircraft_ids)
    ]
    positions_df = frame(spark, "air_states", states)
    aircraft_df = frame(
        spark, AIRCRAFT.schema, [{"icao24": icao24} for icao24 in set(aircraft_ids)]
    )
    settings({"spark.sql.adaptive.enabled": "false"})
    baseline_df = build(aircraft_df, positions_df)
    settings({"spark.trilane.minSliceRows": "4"})
    sliced_df = build(aircraft_df, positions_df)
    assert (
        1 < measure_shuffle_bytes(sliced_df) / measure_shuffle_bytes(baseline_df) < 1.3
    )
    assert_same_rows(
        collect_sorted_tuples(sliced_df), collect_sorted_tuples(baseline_df)
    )


def test_trajectories_join_aircraft_without_broadcast(spark, plan_of):
    aircraft_df = frame(
        spark, AIRCRAFT.schema, [{"icao24": icao24} for icao24 in ("a", "a", "b", None)]
    )
    positions_df = frame(
        spark, "air_states", [state(1, "a"), state(2, None), state(3, "unknown")]
    )
    tracks_df = trajectories(aircraft_df, positions_df)
    plan = plan_of(tracks_df)
    assert "Broadcast" not in plan and plan.count("Arguments: hashpartitioning") == 2
    assert (
        collect_sorted_tuples(tracks_df, "icao24", "observed_at")
        == [("a", [at(0)])] * 2
    )
