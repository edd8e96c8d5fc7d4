import pytest

from tests.support import (
    GERMANY,
    assert_matches_sql,
    at,
    flight,
    split_into_batches,
    state,
    stopped_before_writing,
    collect_sorted_tuples,
)
from trilane import queries
from trilane.plans.air import duckdb_sql
from trilane.plans.air.geofence import read_geofence
from trilane.plans.air.ingest import load_air
from trilane.plans.air.store import AIRCRAFT, KEYLESS_STATES, POSITIONS
from trilane.sources.store import open_store


def test_incremental_load_with_failure_and_reruns_matches_full_load(
    spark, data_dir, landing, store_dir
):
    input_dir = data_dir("sf0.001")
    landing.copy(input_dir, "country_borders", "flight_history")
    first_batch, second_batch = split_into_batches(
        input_dir, "air_states", "state_id", 2
    )
    store = open_store(spark, store_dir, "air")

    landing.add(air_states=first_batch).checked(queries.air_ingest, store_dir=store_dir)
    aircraft_before = collect_sorted_tuples(store.read(AIRCRAFT))
    with stopped_before_writing("air_positions"):
        queries.air_ingest(spark, landing.add(air_states=second_batch).dir, store_dir)
    assert collect_sorted_tuples(store.read(AIRCRAFT)) == aircraft_before

    for _ in range(2):
        landing.checked(queries.air_ingest, store_dir=store_dir)
    assert_matches_sql(
        store.read(AIRCRAFT).drop("state_id"), input_dir, duckdb_sql.AIR_AIRCRAFT_UPSERT
    )
    null_key_sql = "FROM air_states WHERE icao24 IS NULL OR observed_at IS NULL"
    assert_matches_sql(store.read(KEYLESS_STATES), input_dir, null_key_sql)


@pytest.mark.parametrize(
    ("keep_known_route", "route"), [(False, (None, None)), (True, ("AAAA", ""))]
)
def test_later_load_upserts_aircraft_but_keeps_existing_positions(
    spark, landing, store_dir, keep_known_route, route
):
    landing.add(
        country_borders=[GERMANY],
        flight_history=[flight("abc123", -99, -9, "AAAA", "")],
    )
    store = open_store(spark, store_dir, "air")
    geofence = read_geofence(spark, landing.dir)
    for new_state in (
        state(1, callsign="DLH1", squawk="0042"),
        state(2, callsign=None, squawk="7000", fetched_at=at(hours=5)),
    ):
        states = landing.add(air_states=[new_state]).read("air_states")
        load_air(
            store, states, landing.read("flight_history"), geofence, keep_known_route
        )
    assert collect_sorted_tuples(store.read(AIRCRAFT)) == [
        ("abc123", None, None, *route, at(), 2)
    ]
    assert collect_sorted_tuples(store.read(POSITIONS), "position_id", "squawk") == [
        (1, "0042")
    ]


def test_aircraft_are_stored_without_flight_history(spark, landing, store_dir):
    landing.add(country_borders=[GERMANY])
    for batch in ([state(1, callsign="A")], [state(2, seconds=600, callsign="B")], []):
        aircraft = queries.air_aircraft_upsert(
            spark, landing.add(air_states=batch).dir, store_dir
        )
    assert collect_sorted_tuples(aircraft) == [("abc123", "B", None, None, None, at())]


def test_dropped_states_are_stored_with_first_failed_check(spark, landing, store_dir):
    states = [
        state(1, None, longitude=None),
        state(2, seconds=None),
        state(3, latitude=None),
        state(4, longitude=12.5, latitude=55.5),
        state(5, longitude=9.5, latitude=49.5),
        state(6, longitude=7.0),
        state(7, longitude=12.5, latitude=54.5),
        state(8),
    ]
    landing.add(air_states=states, country_borders=[GERMANY])
    validation_counts = landing.checked(queries.air_run_validation, store_dir=store_dir)
    assert collect_sorted_tuples(validation_counts) == [(at(), 8, 2, 1, 1, 2, 1, 1)]
    dropped = open_store(spark, store_dir, "air_validation").read("dropped_states")
    assert dict(collect_sorted_tuples(dropped, "state_id", "verdict")) == {
        1: "no_key",
        2: "no_key",
        3: "no_position",
        4: "outside_box",
        5: "outside_country",
        6: "outside_country",
        8: "repeated",
    }


def test_incremental_loads_extend_and_close_callsign_versions(landing, store_dir):
    state_id = 0
    for callsigns in (["A", "A"], ["A", None], [None, "", "A"], [], ["B"]):
        batch = [
            state(state_id := state_id + 1, seconds=state_id, callsign=callsign)
            for callsign in callsigns
        ]
        landing.add(air_states=batch)
        history = landing.checked(
            queries.aircraft_callsign_history, store_dir=store_dir
        )
    assert collect_sorted_tuples(
        history, "version_no", "callsign", "valid_to", "n_states"
    ) == [
        (1, "A", at(4), 3),
        (2, None, at(6), 2),
        (3, "", at(7), 1),
        (4, "A", at(8), 1),
        (5, "B", None, 1),
    ]
