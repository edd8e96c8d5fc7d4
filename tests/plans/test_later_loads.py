"""Tests against a persistent store: out-of-order files and jobs that read other jobs' output."""

import json
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    GERMANY,
    LandingZone,
    to_arrow_table,
    at,
    make_ship_message,
    make_position_report,
    make_api_response,
    make_road_event,
    state,
    collect_sorted_tuples,
)
from trilane import cli, queries
from trilane.plans.air.flights import load_flight_files
from trilane.plans.air.store import AIRCRAFT
from trilane.plans.loading import claim_new_files
from trilane.sources.store import open_store
from trilane.sources.tables import MissingInput

UNDER_WAY = {"Latitude": 54, "Longitude": 8.5, "Sog": 9.5}
KIEL_RESPONSES = [
    make_api_response(
        91, "geocode", "KIEL", {"results": [{"latitude": 54.5, "longitude": 10.0}]}
    ),
    make_api_response(92, "weather", "54.5,10", {}),
]


def make_feed_batch(batch_id):
    """Build one file's rows per feed. The three batches share keys but have different values."""
    shared_timestamp = at(-60 * (batch_id > 1)).isoformat()
    return {
        "air_states": [
            state(
                10 * batch_id,
                seconds=600 * (batch_id > 1),
                callsign=f"C{batch_id % 2}",
                track=1.0 * batch_id,
            ),
            state(10 * batch_id + 1, f"only in {batch_id}", 600),
        ],
        "api_responses": [
            make_api_response(
                batch_id,
                "warning",
                "A1",
                [make_road_event(f"w{batch_id > 1}", title=f"{batch_id}")],
                batch_id,
            )
        ],
        "ship_messages": [
            make_ship_message(
                10 * batch_id,
                1,
                UNDER_WAY | {"Cog": batch_id},
                None,
                1000 * batch_id,
                time_utc=shared_timestamp,
            ),
            make_ship_message(
                10 * batch_id + 1, batch_id, UNDER_WAY, None, 1300 * batch_id
            ),
        ],
    }


INCREMENTAL_QUERIES = [
    "air_ingest",
    "air_aircraft_upsert",
    "air_dashboard_refresh",
    "aircraft_callsign_history",
    "air_distinct_estimates",
    "road_ingest",
    "ship_ingest",
    "ship_ingest_with_weather",
    "ship_run_commits",
    "all_feeds_load",
]


@pytest.fixture(scope="module")
def kept_and_fresh(spark, tmp_path_factory):
    """Run the jobs concurrently and return futures of their incremental and full load results."""

    def run_loads(name, base_dir):
        query = getattr(queries, name)
        landing = LandingZone(spark, base_dir / "data")
        landing.add(country_borders=[GERMANY]).fill_up()
        for batch_id in (1, 3, 2):
            incremental_df = query(
                spark,
                landing.add(**make_feed_batch(batch_id)).dir,
                str(base_dir / "store"),
            )
        return [
            collect_sorted_tuples(df.drop("n_before"))
            for df in (incremental_df, query(spark, landing.dir))
        ]

    with ThreadPoolExecutor(5) as pool:
        base_dirs = {
            name: tmp_path_factory.mktemp(name)
            for name in reversed(INCREMENTAL_QUERIES)
        }
        return {
            name: pool.submit(run_loads, name, base_dir)
            for name, base_dir in base_dirs.items()
        }


@pytest.mark.parametrize("name", INCREMENTAL_QUERIES)
def test_out_of_order_incremental_loads_match_full_load(kept_and_fresh, name):
    incremental_rows, full_load_rows = kept_and_fresh[name].result()
    assert incremental_rows == full_load_rows


def test_only_new_and_changed_files_are_read(spark, tmp_path, store_dir):
    landing = LandingZone(spark, tmp_path / "a b%c")
    store = open_store(spark, store_dir, "any")

    def claim_state_ids():
        with store.transaction() as txn:
            unprocessed_df = claim_new_files(txn, landing.read("air_states"), "test")
        return unprocessed_df and collect_sorted_tuples(unprocessed_df, "state_id")

    landing.add(air_states=[state(5)])
    assert claim_state_ids() == [(5,)]
    landing.add(air_states=[state(1)])
    assert (claim_state_ids(), claim_state_ids()) == ([(1,)], None)
    first_file = min(Path(landing.dir).glob("air_states.parquet/*"))
    pq.write_table(to_arrow_table("air_states", [state(5), state(6)]), first_file)
    assert claim_state_ids() == [(5,), (6,)]


def test_late_states_are_quarantined_when_source_history_is_missing(
    spark, tmp_path, store_dir
):
    for name, states in (
        ("cleared", [state(1), state(3)]),
        ("late", [state(2, callsign="X")]),
    ):
        input_dir = LandingZone(spark, tmp_path / name).add(air_states=states).dir
        history_df = queries.aircraft_callsign_history(spark, input_dir, store_dir)
    assert collect_sorted_tuples(history_df, "callsign", "n_states") == [(None, 2)]
    snapshot = open_store(spark, store_dir, "air_history").snapshot()
    assert collect_sorted_tuples(snapshot.read("unplaced_states"), "state_id") == [(2,)]
    assert snapshot.notes["states_unplaced"] == 1


def test_run_accepts_late_messages_unless_they_would_invalidate_it(
    spark, landing, store_dir
):
    def load_and_get_run_log(messages, **options):
        input_dir = landing.add(ship_messages=messages).dir
        return collect_sorted_tuples(
            queries.ship_run_commits(spark, input_dir, store_dir, **options)
        )

    first = make_ship_message(1, 1, UNDER_WAY)
    deferred = make_ship_message(1800, 4, UNDER_WAY)
    assert load_and_get_run_log([first, deferred], until=at(1900)) == [
        (at(0), 1, True, 1, 0, 1)
    ]
    expected_log = [(at(0), 2, True, 2, 0, 2), (at(1800), 1, True, 1, 0, 3)]
    assert (
        load_and_get_run_log([first, make_ship_message(2, 2, UNDER_WAY)])
        == expected_log
    )
    assert (
        load_and_get_run_log([(3, at(3), None), make_ship_message(4, 3, UNDER_WAY)])
        == expected_log
    )
    snapshot = open_store(spark, store_dir, "ship").snapshot()
    assert collect_sorted_tuples(snapshot.read("refused_messages"), "message_id") == [
        (3,),
        (4,),
    ]
    assert snapshot.notes["messages_refused"] == 2


def test_newly_announced_destination_is_enriched_with_weather(
    spark, landing, store_dir
):
    landing.add(
        ship_positions=[make_position_report(1, 0, destination="OLD")],
        ship_messages=[make_ship_message(1, 1, static={"Destination": "KIEL"})],
        api_responses=KIEL_RESPONSES,
        destination_weather=[],
    )
    queries.ship_ingest(spark, landing.dir, store_dir)
    weather_df = queries.destination_weather_refresh(spark, landing.dir, store_dir)
    assert collect_sorted_tuples(weather_df, "destination") == [("KIEL",)]
    ships_df = queries.ship_destination_weather_stream(spark, landing.dir, store_dir)
    assert collect_sorted_tuples(ships_df, "weather_destination") == [("KIEL",)]


def test_ship_ingest_reuses_api_responses_from_earlier_batches(
    spark, tmp_path, store_dir
):
    geocode_response, weather_response = KIEL_RESPONSES
    first = LandingZone(spark, tmp_path / "first").add(
        ship_positions=[make_position_report(1, 0, destination="KIEL")],
        ship_messages=[],
        api_responses=[geocode_response],
    )
    second = LandingZone(spark, tmp_path / "second").add(
        ship_messages=[], api_responses=[weather_response]
    )
    for landing, expected in [
        (first, "none"),
        (second, "inserted"),
        (second, "replaced"),
    ]:
        coverage_df = queries.ship_ingest_with_weather(spark, landing.dir, store_dir)
        assert collect_sorted_tuples(coverage_df, "destination", "weather_state") == [
            ("KIEL", expected)
        ]


class TestLoadedStore:
    @pytest.fixture(scope="class")
    @classmethod
    def platform(cls, spark, tmp_path_factory):
        base_dir = tmp_path_factory.mktemp("platform")
        landing = LandingZone(spark, base_dir / "data").add(
            country_borders=[GERMANY],
            airlines=[{"airline_name": "Crane", "icao": "CRN"}],
            air_states=[
                state(1, callsign="CRN1"),
                state(2, seconds=600, latitude=52.0, callsign="CRN1"),
            ],
            flight_history=[("abc123", None, int(at(0).timestamp()), "AAAA", "BBBB")],
            highways=[(1, "A1")],
            road_runs=[(1, at(-600))],
            road_warnings=[("old", 1, "Jam", "", "Warnung", 49.0, 7.0)],
            road_sightings=[("old", 1), ("old", 1), ("lost", 1)],
            api_responses=[
                make_api_response(1, "warning", "A2", [make_road_event("new")]),
                *KIEL_RESPONSES,
            ],
            ship_positions=[
                make_position_report(1, -60, destination="OLD", created_at=None)
            ],
            ship_messages=[
                make_ship_message(1, 1, UNDER_WAY),
                make_ship_message(2, 1, {"Latitude": 10, "Longitude": 10}),
                make_ship_message(3, 1, static={"Destination": "KIEL"}),
            ],
        )
        store_dir = str(base_dir / "store")
        return (
            landing.dir,
            store_dir,
            queries.feeds_to_pages_refresh(spark, landing.dir, store_dir),
        )

    def test_maps_show_loaded_records(self, platform):
        assert collect_sorted_tuples(platform[2]) == [
            ("air", "abc123", "Crane", at(600), 52.0, 11.0),
            ("road", "new", "A2", at(0), 50.0, 8.0),
            ("ship", "1", "Schiff", at(1), 54.0, 8.5),
            ("ship", "1", "Ziel", at(1), 54.5, 10.0),
        ]

    def test_individual_dashboards_do_not_fall_back_to_export(self, spark, platform):
        events_df = queries.road_dashboard_refresh(spark, *platform[:2])
        assert collect_sorted_tuples(events_df, "warning_id") == [("new",)]
        ships_df = queries.ship_dashboard_refresh(spark, *platform[:2])
        assert collect_sorted_tuples(
            ships_df, "reported_at", "weather_destination"
        ) == [(at(1), "KIEL")]

    def test_air_queries_read_the_store_without_deduplicating(
        self, spark, platform, capsys
    ):
        store_dir = platform[1]
        counts_df = queries.air_count_series(spark, store_dir, threshold=0)
        assert collect_sorted_tuples(counts_df) == [(at(0), 1, 1), (at(600), 1, 2)]
        assert collect_sorted_tuples(
            queries.air_latest_positions(spark, store_dir), "state_id"
        ) == [(2,)]
        tracks_df = queries.air_trajectories(spark, store_dir)
        airport_cols = ("departure_airport", "arrival_airport")
        assert collect_sorted_tuples(tracks_df, *airport_cols, "latitude") == [
            ("AAAA", "BBBB", [51.0, 52.0])
        ]
        totals = collect_sorted_tuples(
            queries.air_logbook_refresh(spark, store_dir), "n_flights", "distance_km"
        )
        assert totals == [(1, pytest.approx(111.195, abs=0.001))]
        queries.air_altitude_quantiles(spark, store_dir).explain()
        assert "Window" not in capsys.readouterr().out

    def test_checks_and_overviews_read_the_store(self, spark, platform):
        store_dir = platform[1]
        duplicates = collect_sorted_tuples(
            queries.key_uniqueness_check(spark, store_dir)
        )
        assert duplicates == [("road_sightings", "old", 1, None, 2)]
        failed_df = queries.required_field_check(spark, store_dir).filter("NOT passed")
        assert collect_sorted_tuples(failed_df, "table_name", "column_name") == [
            ("road_warnings", "description")
        ]
        hourly_df = queries.traffic_hourly_overview(spark, store_dir).drop("local_text")
        assert collect_sorted_tuples(hourly_df) == [
            (at(-3600), 0, 1, 2),
            (at(0), 1, 1, 1),
        ]
        cells_by_mode = queries.traffic_density_grid(spark, store_dir).groupBy(
            "traffic_mode"
        )
        assert collect_sorted_tuples(cells_by_mode.sum("n_points")) == [
            ("air", 6),
            ("road", 6),
            ("ship", 6),
        ]

    def test_audit_detects_injected_integrity_violations(self, spark, platform):
        air_store = open_store(spark, platform[1], "air")
        aircraft_df = air_store.read(AIRCRAFT)
        air_store.publish({AIRCRAFT.name: aircraft_df.limit(0)})
        try:
            findings = collect_sorted_tuples(
                queries.store_integrity_audit(spark, platform[1], platform[1])
            )
        finally:
            air_store.publish({AIRCRAFT.name: aircraft_df})
        assert findings == [
            ("air_positions", 2, 0, 0, 2, False),
            ("aircraft", 0, 0, 0, 0, True),
            ("destination_weather", 1, 0, 0, 0, True),
            ("highways", 2, 0, 0, 0, True),
            ("road_runs", 2, 0, 0, 0, True),
            ("road_sightings", 4, 2, 0, 1, False),
            ("road_warnings", 2, 0, 0, 0, True),
            ("ship_positions", 2, 0, 1, 0, False),
        ]
        assert (
            "road_sightings",
            '{"warning_id":"lost","run_id":1}',
            [{"fault": "orphans", "columns": ["warning_id"]}],
        ) in collect_sorted_tuples(
            open_store(spark, platform[1], "audit").read("offending_rows")
        )


def test_failing_feed_does_not_block_other_dashboard_refreshes(
    spark, landing, store_dir
):
    landing.add(
        api_responses=[make_api_response(1, "warning", "A2", [make_road_event("new")])]
    )
    with pytest.raises(MissingInput):
        queries.feeds_to_pages_refresh(spark, landing.dir, store_dir)
    dashboard_store = open_store(spark, store_dir, "road_page")
    assert collect_sorted_tuples(dashboard_store.read("map_rows"), "warning_id") == [
        ("new",)
    ]


def make_api_flight(icao24, hours_ago, **overrides):
    last_seen = int(at(hours=-hours_ago).timestamp())
    return {
        "icao24": icao24,
        "lastSeen": last_seen,
        "estArrivalAirport": "0042",
    } | overrides


def test_flight_load_deduplicates_and_populates_routes(
    spark, landing, store_dir, tmp_path
):
    flight = make_api_flight("abc123", 4, other=[1])
    untimed_flight = {"icao24": "abc123", "firstSeen": None}
    # The last two documents are intentionally malformed.
    documents = [
        json.dumps([flight, flight, untimed_flight, make_api_flight(None, 1)]),
        "[]",
        "{}",
        "[{",
    ]
    for name in ("first", "again"):
        (tmp_path / name).write_text("\n".join(documents))
        flights_df = load_flight_files(spark, str(tmp_path / name), store_dir)
    assert collect_sorted_tuples(flights_df) == [
        ("abc123", None, flight["lastSeen"], None, "0042", 2, flight["lastSeen"], True)
    ]
    store = open_store(spark, store_dir, "air")
    assert store.read("rejected_flights").count() == 2
    assert collect_sorted_tuples(
        store.read("unreadable_flight_documents"), "unreadable"
    ) == [("[{",), ("{}",)]

    landing.add(country_borders=[GERMANY], air_states=[state(1)])
    path_args = ["--input", landing.dir, "--store", store_dir]
    cli.main(["load", *path_args, "--feeds", "air", "--set", "lookback_hours=4.5"])
    assert collect_sorted_tuples(store.read(AIRCRAFT), "arrival_airport") == [("0042",)]


def test_route_lookup_accepts_flight_file_with_api_field_names(spark, landing):
    landing.add(air_states=[state(1)])
    Path(landing.dir, "flight_history.json").write_text(
        json.dumps([make_api_flight("abc123", 1)])
    )
    assert collect_sorted_tuples(
        queries.air_route_lookup(spark, landing.dir), "arrival_airport"
    ) == [("0042",)]


def test_cli_sets_bounding_boxes_and_boolean_options(spark, landing, store_dir):
    positions = [{"Latitude": degrees, "Longitude": degrees} for degrees in (1, 5, 9)]
    timed_messages = [
        make_ship_message(n, n, position, time_utc=at().isoformat())
        for n, position in enumerate(positions)
    ]
    landing.add(ship_messages=[*timed_messages, make_ship_message(7, 7, positions[0])])
    options = ["--set", "boxes=[[0,0,2,2],[8,8,10,10]]", "--set", "drop_untimed=true"]
    cli.main(
        ["query", "ship_ingest", "--input", landing.dir, "--store", store_dir, *options]
    )
    stored_df = open_store(spark, store_dir, "ship").read("ship_positions")
    assert collect_sorted_tuples(stored_df, "mmsi") == [(0,), (2,)]
