import json

import pytest

from tests.ship_traffic import COMPARED_COLUMNS, STORED_POSITIONS, generate_messages
from tests.support import (
    assert_matches_sql,
    at,
    make_ship_message,
    collect_dicts,
    make_position_report,
    make_api_response,
    stopped_before_writing,
    collect_sorted_tuples,
)
from trilane import queries
from trilane.plans.ship import duckdb_sql
from trilane.plans.ship.ingest import backfill_destinations, load_ships
from trilane.plans.ship.runs import RUN_LOG, load_strict_runs
from trilane.plans.ship.store import REPORTS, MALFORMED_MESSAGES, stored_positions
from trilane.plans.ship.weather import load_landed_ships
from trilane.sources.store import open_store
from trilane.sources.tables import MissingInput

UNDER_WAY = {"Latitude": 54, "Longitude": 8.5, "Sog": 9.5}


def place(response_id, destination, latitude, longitude=10.0, **kwargs):
    top_result = {
        "name": destination.title(),
        "country": "Norland",
        "latitude": latitude,
        "longitude": longitude,
    }
    return make_api_response(
        response_id,
        "geocode",
        destination,
        {"results": [top_result, {"name": "Second"}]},
        **kwargs,
    )


def test_incremental_loads_match_sequential_message_processing(
    spark, landing, store_dir
):
    messages, expected = generate_messages(seed=11)
    store = open_store(spark, store_dir, "ship")
    landing.add(ship_positions=STORED_POSITIONS, ship_messages=messages[:200])
    first_load_rows = collect_sorted_tuples(
        queries.ship_ingest(spark, landing.dir, store_dir)
    )

    with stopped_before_writing("ship_corrections"):
        queries.ship_ingest(
            spark, landing.add(ship_messages=messages[150:]).dir, store_dir
        )
    assert collect_sorted_tuples(stored_positions(store.snapshot())) == first_load_rows
    for _ in range(2):
        positions_df = landing.checked(queries.ship_ingest, store_dir=store_dir)
        assert collect_sorted_tuples(positions_df, *COMPARED_COLUMNS) == expected

    assert not backfill_destinations(store).isEmpty()
    assert collect_sorted_tuples(store.read(REPORTS), *COMPARED_COLUMNS) == expected


@pytest.mark.parametrize(
    ("drop_untimed", "times"), [(False, [at(-5), at(3)]), (True, [at(-5)])]
)
def test_load_returns_position_count_and_quarantines_malformed_messages(
    spark, landing, store_dir, drop_untimed, times
):
    timed = make_ship_message(
        1, "211", UNDER_WAY, time_utc="", timestamp=at(-5).isoformat()
    )
    untimed = make_ship_message(
        3, 211, UNDER_WAY, time_utc="n/a", timestamp=at(-9).isoformat()
    )
    # Intentionally truncated message payload.
    malformed = (2, at(2), timed[2][:-1])
    landing.add(
        ship_messages=[
            timed,
            timed,
            malformed,
            malformed,
            untimed,
            make_ship_message(4, None, UNDER_WAY),
        ]
    )
    store = open_store(spark, store_dir, "ship")
    assert load_ships(store, landing.read("ship_messages"), drop_untimed) == len(times)
    assert load_ships(store, landing.read("ship_messages"), drop_untimed) == 0
    stored_rows = collect_sorted_tuples(
        store.read(REPORTS), "reported_at", "raw_payload"
    )
    assert stored_rows == list(zip(times, [timed[2], untimed[2]]))
    assert collect_sorted_tuples(store.read(MALFORMED_MESSAGES)) == [malformed]


def test_malformed_message_invalidates_entire_run(spark, landing, store_dir):
    landing.add(
        ship_positions=[make_position_report(1, -60, destination="OLD")],
        ship_messages=[
            make_ship_message(0, 2, UNDER_WAY),
            make_ship_message(1800, 3, UNDER_WAY),
            make_ship_message(1801, 1, static={"Destination": "LOST"}),
            (3599, at(3599), None),
        ],
    ).checked(queries.ship_run_commits, store_dir=store_dir)
    landing.add(
        ship_messages=[make_ship_message(3600, 2, static={"destination": "KIEL"})]
    )
    assert collect_sorted_tuples(
        landing.checked(queries.ship_run_commits, store_dir=store_dir)
    ) == [
        (at(0), 1, True, 1, 0, 2),
        (at(1800), 3, False, 0, 0, 2),
        (at(3600), 1, True, 0, 1, 2),
    ]
    positions_df = stored_positions(open_store(spark, store_dir, "ship").snapshot())
    assert collect_sorted_tuples(positions_df, "mmsi", "destination") == [
        (1, "OLD"),
        (2, "KIEL"),
    ]


def test_incomplete_run_can_be_deferred(spark, landing, store_dir):
    landing.add(
        ship_messages=[
            make_ship_message(1799, 1, UNDER_WAY),
            make_ship_message(1800, 1, UNDER_WAY),
        ]
    )
    store = open_store(spark, store_dir, "ship")
    load_strict_runs(store, landing.read("ship_messages"), until=at(2000))
    assert collect_sorted_tuples(store.read(RUN_LOG), "run_start", "n_stored") == [
        (at(0), 1)
    ]


def test_backfill_rewrites_only_changed_partitions(spark, landing, store_dir):
    landing.add(
        ship_positions=[
            make_position_report(1, 0),
            make_position_report(1, -86400, destination="KIEL"),
            make_position_report(2, 0),
        ],
        ship_messages=[
            make_ship_message(
                2, 1, static={"Destination": "KIEL", "destination": "no"}
            ),
            make_ship_message(1, 1, static={"Destination": "EARLIER"}),
        ],
    )
    changes_df = landing.checked(queries.ship_destination_backfill, store_dir=store_dir)
    assert collect_sorted_tuples(changes_df) == [(1, at(0), None, "KIEL", 2)]
    assert queries.ship_destination_backfill(spark, landing.dir, store_dir).isEmpty()

    store = open_store(spark, store_dir, "ship")
    stored_rows = collect_sorted_tuples(store.read(REPORTS), "mmsi", "destination")
    assert stored_rows == [(1, "KIEL"), (1, "KIEL"), (2, None)]
    replaced_partitions = [
        path for path in store.unused_folders() if REPORTS.name in path
    ]
    assert [path.rpartition("=")[2] for path in replaced_partitions] == [
        "2025-10-24T12"
    ]


def test_weather_refresh_uses_only_latest_api_responses(spark, landing, store_dir):
    destinations = ["\tKIEL ", "kiel", "FAILED", "NOWHERE", "BARE", "VOID", "unknown"]
    landing.add(
        ship_positions=[
            make_position_report(n, 0, destination=name)
            for n, name in enumerate(destinations)
        ],
        destination_weather=[
            (name, 1.0, 1.0, "null", "other", at(-9)) for name in ("FAILED", "BARE")
        ],
        api_responses=[
            place(1, "KIEL", 54.5),
            place(2, "FAILED", 54.5),
            place(3, "FAILED", 54.5, status=429),
            place(4, "NOWHERE", None),
            place(5, "BARE", 1),
            place(6, "VOID", 2),
            place(7, "unknown", 54.5),
            make_api_response(
                8, "weather", "54.5,10.0", {"current": {"temperature_2m": -9}}
            ),
            make_api_response(
                9,
                "weather",
                "54.50,10",
                {"current": {"temperature_2m": 5.0, "x": None}},
                run=60,
            ),
            make_api_response(10, "weather", "1,10", {}),
            make_api_response(11, "weather", "2,10", {"current": None}),
        ],
    )
    initial_df = queries.destination_weather_refresh(spark, landing.dir, store_dir)
    rerun_df = queries.destination_weather_refresh(spark, landing.dir, store_dir)
    assert collect_sorted_tuples(initial_df) == collect_sorted_tuples(rerun_df)
    assert collect_sorted_tuples(initial_df.drop("weather", "longitude")) == [
        ("\tKIEL ", 54.5, "open-meteo", at(60), "Kiel", 5.0),
        ("BARE", 1.0, "open-meteo", at(0), "Bare", None),
        ("FAILED", 1.0, "other", at(-9), None, None),
        ("VOID", 2.0, "open-meteo", at(0), "Void", None),
    ]
    documents = {
        row["destination"]: json.loads(row["weather"])
        for row in collect_dicts(initial_df)
    }
    assert documents["\tKIEL "] == {
        "destination": "KIEL",
        "latitude": 54.5,
        "longitude": 10.0,
        "resolved_name": "Kiel",
        "country": "Norland",
        "admin1": None,
        "current": {"temperature_2m": 5.0, "x": None},
        "fetched_at": at(60).isoformat(timespec="microseconds"),
        "provider": "open-meteo",
    }
    assert (documents["BARE"]["current"], documents["VOID"]["current"]) == ({}, None)
    assert (
        open_store(spark, store_dir, "ship").snapshot().notes["destinations_written"]
        == 3
    )


def test_weather_refresh_destinations_match_reference_sql(spark, data_dir):
    input_dir = data_dir("sf0.01")
    assert_matches_sql(
        queries.destination_weather_refresh(spark, input_dir).select(
            "destination", "updated_at"
        ),
        input_dir,
        f"""WITH {duckdb_sql.fetched_weather_cte("ship_positions")}
        SELECT destination, coalesce(f.updated_at, w.updated_at) AS updated_at
        FROM fetched f FULL JOIN destination_weather w USING (destination)""",
    )


def test_positions_remain_committed_when_weather_refresh_fails(
    spark, landing, store_dir
):
    landing.add(
        ship_positions=[make_position_report(1, 0, destination="GONE")],
        ship_messages=[
            make_ship_message(1, 1, static={"Destination": "KIEL"}),
            make_ship_message(2, 1, UNDER_WAY),
        ],
        destination_weather=[],
    )
    with pytest.raises(MissingInput):
        queries.ship_ingest_with_weather(spark, landing.dir, store_dir)
    assert open_store(spark, store_dir, "ship").read(REPORTS).count() == 2

    landing.add(
        api_responses=[
            place(1, "KIEL", 54.5),
            make_api_response(2, "weather", "54.5,10", {}),
        ]
    )
    assert collect_sorted_tuples(
        landing.checked(queries.ship_ingest_with_weather, store_dir=store_dir)
    ) == [
        ("KIEL", 1, 1, "inserted", at(0)),
        ("UNKNOWN", 1, 1, "none", None),
    ]


def test_new_messages_or_api_responses_trigger_weather_refresh(
    spark, landing, store_dir
):
    store = open_store(spark, store_dir, "ship")

    def load_and_get_weather(**tables):
        load_landed_ships(store, landing.add(**tables).dir)
        return collect_sorted_tuples(
            store.read("destination_weather"), "destination", "updated_at"
        )

    responses = [place(1, "KIEL", 54.5), make_api_response(2, "weather", "54.5,10", {})]
    assert (
        load_and_get_weather(
            api_responses=responses, ship_messages=[make_ship_message(1, 1, UNDER_WAY)]
        )
        == []
    )
    destination_message = make_ship_message(2, 1, static={"Destination": "KIEL"})
    assert load_and_get_weather(ship_messages=[destination_message]) == [
        ("KIEL", at(0))
    ]
    newer_response = make_api_response(3, "weather", "54.5,10", {}, run=60)
    assert load_and_get_weather(api_responses=[newer_response]) == [("KIEL", at(60))]
