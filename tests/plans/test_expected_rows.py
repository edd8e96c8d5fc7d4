"""Test queries on small inputs against hand-computed expected results."""

from datetime import date

from pytest import approx

from tests.support import (
    at,
    flight,
    make_ship_message,
    make_position_report,
    make_api_response,
    make_road_event,
    square,
    state,
    collect_sorted_tuples,
)
from trilane import queries

TODAY = date(2025, 10, 24)
TOMORROW = date(2025, 10, 25)
KM_PER_DEGREE = 111.194927
UNDER_WAY = {"Latitude": 54, "Longitude": 8.5}
AIRLINES = [
    {"airline_name": "Crane", "icao": "CRN", "country": "Norland"},
    {"airline_name": "Crane Cargo", "icao": "CRN", "country": None},
]
FLEET = [
    state(1, "a", callsign="CHX1"),
    state(2, "a", 1, callsign="CRN1"),
    state(3, "b", callsign="CRN2"),
    state(4, "c", callsign="CHX2"),
    state(5, "d", callsign=None),
]


def weather(destination, seconds, latitude=55.0, document="null"):
    return (destination, latitude, 8.0, document, "test", at(seconds))


def warning(warning_id, highway_id=1, event_type="Warnung", description="Slow"):
    return (warning_id, highway_id, "Jam", description, event_type, 50.0, 8.0)


def test_country_traffic_splits_legs_at_borders_and_skips_outlier_legs(spark, landing):
    track = [(11.0, 50.75), (11.0, 51.75), (0.0, 0.0), (11.0, 52.5)]
    landing.add(
        country_borders=[
            ("South", [[square(10, 50, 12, 51)]]),
            ("North", [[square(10, 51, 12, 53)]]),
        ],
        air_states=[
            state(n, "a", 720 * n, longitude=x, latitude=y)
            for n, (x, y) in enumerate(track)
        ]
        + [state(9, "parked", onground=True)],
    )
    assert collect_sorted_tuples(queries.air_country_traffic(spark, landing.dir)) == [
        (None, TODAY, 1, 1, 0.0, 0.0),
        ("North", TODAY, 1, 2, approx(0.75 * KM_PER_DEGREE), approx(0.15)),
        ("South", TODAY, 1, 1, approx(0.25 * KM_PER_DEGREE), approx(0.05)),
    ]


def test_trajectories_preserve_null_elements_and_include_airports(spark, landing):
    states = [state(1, "a", 60, altitude=5.0), state(2, "a", 60, altitude=6.0)]
    states += [state(3, "a", 0, callsign="X"), state(4, "nowhere", longitude=None)]
    landing.add(air_states=states, flight_history=[flight("a", -900, -60)])
    result = queries.air_trajectories(spark, landing.dir)
    assert collect_sorted_tuples(result, *result.columns[:8], "altitude") == [
        ("a", "X", None, "AAAA", "BBBB", at(0), 1, [at(0), at(60)], [None, 5.0])
    ]


def test_port_calls_match_stops_to_nearest_port_within_radius(spark, landing):
    stationary_reports = [make_position_report(1, s, sog=0.0) for s in (0, 1800)] + [
        make_position_report(2, s, sog=0.0) for s in (0, 1799)
    ]
    stationary_reports += [
        make_position_report(3, s, sog=0.0, latitude=54.04) for s in (0, 1800)
    ]
    ports = [weather(" Near", 0, 54.01), weather("Further", 0, 53.985)]
    landing.add(ship_positions=stationary_reports, destination_weather=ports)
    port_calls = collect_sorted_tuples(queries.ship_port_calls(spark, landing.dir))
    assert port_calls == [(1, "near", at(0), at(1800), approx(0.01 * KM_PER_DEGREE))]


def test_latency_counts_rows_strictly_above_each_threshold(spark, landing):
    states = [
        state(n, seconds=-latency, fetched_at=at(0))
        for n, latency in enumerate([60, 61, 90_000])
    ]
    timestamped_message = make_ship_message(
        1, 1, UNDER_WAY, received=3700, time_utc=at(0).isoformat()
    )
    landing.add(
        air_states=[*states, state(7, seconds=None)],
        ship_messages=[
            timestamped_message,
            timestamped_message,
            make_ship_message(2, 1, UNDER_WAY),
        ],
    )
    assert collect_sorted_tuples(queries.feed_latency(spark, landing.dir)) == [
        ("air", at(0), 3, 2, 1, 1, 90_000),
        ("ship", at(3600), 1, 1, 1, 0, 3700),
    ]


def test_messages_are_classified_by_first_matching_rule(spark, landing):
    position_message = make_ship_message(
        1, 7, UNDER_WAY, time_utc="20251024T1154Z", Destination=" "
    )
    messages = [
        position_message,
        position_message,
        make_ship_message(2, 7, UNDER_WAY, {"Destination": "", "destination": "KIEL "}),
        make_ship_message(
            3, 7, UNDER_WAY, {"Destination": "\tUnknown"}, time_utc="soon"
        ),
        make_ship_message(4, None, UNDER_WAY),
        make_ship_message(5, 7, {}),
    ]
    # Deliberately corrupt the payloads by appending trailing data to valid JSON.
    suffixes = [',"x":1', ",{}", '],"x":[1', "}"]
    messages += [
        (n, at(n), position_message[2] + suffix) for n, suffix in enumerate(suffixes, 6)
    ]
    landing.add(ship_messages=messages)
    assert collect_sorted_tuples(queries.ship_message_dispatch(spark, landing.dir)) == [
        (1, "position", 7, " ", at(minutes=-6), False),
        (2, "correction", 7, "KIEL ", None, None),
        (3, "position", 7, "\tUnknown", at(3), True),
        (4, "no_mmsi", None, None, None, None),
        (5, "ignored", 7, "UNKNOWN", None, None),
        *((n, "broken", None, None, None, None) for n in range(6, 10)),
    ]


def test_weather_with_malformed_number_is_treated_as_missing(spark, landing):
    raw_temperatures = {"a": "1.50", "b": "1.2.3", "c": "01", "d": '1},"x":{2:3'}
    rows = [
        weather(n, 0, document='{"current":{"temperature_2m":%s}}' % v)
        for n, v in raw_temperatures.items()
    ]
    cards = queries.destination_weather_cards(
        spark, landing.add(destination_weather=rows).dir
    )
    assert collect_sorted_tuples(
        cards, "destination", "has_weather", "temperature_text"
    ) == [
        ("a", True, "1.50 °C"),
        *((name, False, None) for name in "bcd"),
    ]


def test_latest_positions_use_last_callsign_and_join_all_matching_airlines(
    spark, landing
):
    states = [state(1, "a", 599), state(2, "a", 600), state(3, "a", 600, altitude=9.0)]
    states += [
        state(4, "a", 700, callsign="CRN7", latitude=None),
        state(5, "b", 1199, altitude=3.0),
    ]
    landing.add(air_states=states, airlines=AIRLINES)
    columns = (
        "bucket_start",
        "state_id",
        "first_seen",
        "altitude_filled",
        "prefix",
        "airline_name",
    )
    assert collect_sorted_tuples(
        queries.air_latest_positions(spark, landing.dir), *columns
    ) == [
        (at(600), 2, at(599), 0.0, "CRN", "Crane"),
        (at(600), 2, at(599), 0.0, "CRN", "Crane Cargo"),
        (at(600), 5, at(1199), 3.0, None, None),
    ]
    assert (
        queries.air_latest_positions(spark, landing.dir, one_per_code=True).count() == 2
    )


def test_count_changes_skip_low_traffic_buckets(spark, landing):
    bucket_sizes = enumerate([101, 100, 105, 101])
    states = [
        state(1000 * bucket + n, f"a{n}", 600 * bucket)
        for bucket, size in bucket_sizes
        for n in range(size)
    ]
    assert collect_sorted_tuples(
        queries.air_count_change(spark, landing.add(air_states=states).dir)
    ) == [
        (at(0), 101, -4, None),
        (at(1200), 105, None, 4),
        (at(1800), 101, 0, -4),
    ]


def test_top_shares_keep_duplicate_codes_and_sum_remainder(spark, landing):
    shares = queries.airline_top_shares(
        spark, landing.add(air_states=FLEET, airlines=AIRLINES).dir, 3
    )
    assert collect_sorted_tuples(
        shares, "share_rank", "n_aircraft", "airline_country", "airline_label"
    ) == [
        (1, 2, "Norland", "Crane (CRN)"),
        (2, 2, "Unknown", "Crane Cargo (CRN)"),
        (3, 1, "Germany", "ADAC Luftrettung (CHX)"),
        (4, 1, "Others/unknown", "Others/unknown (-)"),
    ]


def test_country_shares_group_unknown_countries_under_null(spark, landing):
    landing.add(air_states=FLEET, airlines=AIRLINES)
    shares = collect_sorted_tuples(queries.airline_country_shares(spark, landing.dir))
    assert shares == [(None, 3), ("Germany", 1), ("Norland", 2)]


def test_route_flows_use_median_of_known_durations(spark, landing):
    flights = [
        flight("a", 0, 100),
        flight("a", 0, 100),
        flight("a", 0, 201),
        flight(None, 50, 0),
    ]
    flights += [
        flight("b", 43_200, None),
        flight("c", None, None),
        flight("d", 0, 9, arrival=""),
    ]
    assert collect_sorted_tuples(
        queries.air_route_flows(spark, landing.add(flight_history=flights).dir)
    ) == [
        (TODAY, "AAAA", "BBBB", 3, 1, 150.5),
        (TOMORROW, "AAAA", "BBBB", 1, 1, None),
    ]


def test_airport_location_is_median_of_ground_positions(spark, landing, tiny_slices):
    ground_positions = [
        ("a", -600, 1.0),
        ("a", 0, 2.0),
        ("b", 601, 4.0),
        ("b", 602, 99.0),
        ("b", 5, 8.0),
    ]
    states = [
        state(n, a, s, longitude=x, onground=True)
        for n, (a, s, x) in enumerate(ground_positions)
    ]
    flights = [
        flight("a", 0, None),
        flight("a", 30, 599),
        flight("b", -9000, 1, "", "AAAA"),
    ]
    landing.add(air_states=[*states, state(9, "a", 1)], flight_history=flights)
    assert collect_sorted_tuples(queries.airport_locations(spark, landing.dir)) == [
        ("AAAA", 4, 2, 3.0, 51.0),
        ("BBBB", 1, 1, 2.0, 51.0),
    ]


def test_highway_daily_load_groups_by_local_date_and_ranks_ties_equally(spark, landing):
    landing.add(
        highways=[(1, "A1"), (2, "A2")],
        road_runs=[(1, at(0)), (2, at(600)), (3, at(hours=10))],
        road_warnings=[
            warning("w"),
            warning("r", 1, "Baustelle"),
            warning("x", 2),
            warning("y", 9),
        ],
        road_sightings=[
            ("w", 1),
            ("w", 2),
            ("r", 2),
            ("x", 1),
            ("y", 1),
            ("w", 3),
            ("w", 8),
            ("z", 1),
        ],
    )
    assert collect_sorted_tuples(
        queries.road_highway_daily_load(spark, landing.dir)
    ) == [
        (TODAY, None, 1, 1, 0, 1, 2),
        (TODAY, "A1", 3, 1, 1, 2, 1),
        (TODAY, "A2", 1, 1, 0, 1, 2),
        (TOMORROW, "A1", 1, 1, 0, 1, 1),
    ]


def test_warnings_match_only_roadworks_on_same_highway_in_first_seen_run(
    spark, landing
):
    roadworks = [
        ("b", 1, 50.01),
        ("a", 1, 50.01),
        ("far", 1, 50.02),
        ("other", 2, 50.0),
        ("later", 1, 50.0),
    ]
    landing.add(
        road_runs=[(1, at(0)), (2, at(600))],
        road_warnings=[warning("w"), warning("alone", 3), warning("unsighted")]
        + [
            (warning_id, highway_id, "", "", "Baustelle", y, 8.0)
            for warning_id, highway_id, y in roadworks
        ],
        road_sightings=[("w", 1), ("w", 2), ("alone", 2), ("later", 2), ("a", 1)]
        + [(warning_id, 1) for warning_id, *_ in roadworks[:4]],
    )
    assert collect_sorted_tuples(
        queries.road_warnings_at_roadworks(spark, landing.dir)
    ) == [
        ("alone", 3, at(600), 0, None, None),
        ("w", 1, at(0), 2, "a", approx(0.01 * KM_PER_DEGREE)),
    ]


def test_revisions_count_changes_and_compare_with_stored_text(spark, landing):
    versions = [
        make_road_event("w", title=title)
        for title in ("Jam", "Jam", "Clear", None, "Jam")
    ]
    other_events = [
        make_road_event("same ", description=["a", "b"]),
        make_road_event("new"),
    ]
    landing.add(
        api_responses=[
            make_api_response(1, "warning", "A1", versions),
            make_api_response(2, "roadworks", "A1", other_events),
        ],
        road_warnings=[
            warning("w", description="Old"),
            warning("same", description="a\\nb"),
        ],
    )
    assert collect_sorted_tuples(queries.road_event_revisions(spark, landing.dir)) == [
        ("new", 0, "Jam", "Slow", 50.0, 8.0, None),
        ("same", 0, "Jam", "a\nb", 50.0, 8.0, False),
        ("w", 2, "Jam", "Slow", 50.0, 8.0, True),
    ]


def test_refresh_queues_sort_alphabetically_and_by_staleness(spark, landing):
    destinations = ["B", "\t", " Unknown ", "A", "a", "A", None]
    landing.add(
        ship_positions=[
            make_position_report(n, 0, destination=name)
            for n, name in enumerate(destinations)
        ],
        destination_weather=[weather("\t", 9), weather("A", 5), weather("B", 1)],
    )
    assert collect_sorted_tuples(
        queries.destination_refresh_queue(spark, landing.dir, length=2)
    ) == [
        ("alphabetical", 1, "\t", at(9)),
        ("alphabetical", 2, "A", at(5)),
        ("stalest", 1, "a", None),
        ("stalest", 2, "B", at(1)),
    ]


def add_ships_bound_for_kiel(landing):
    return landing.add(
        ship_positions=[
            make_position_report(1, 0, destination="EMDEN"),
            make_position_report(1, 60, destination="KIEL"),
            make_position_report(1, 120, destination="UNKNOWN"),
            make_position_report(2, 0, destination=" Kiel", sog=102.3),
            make_position_report(3, 0, destination="Nowhere"),
        ],
        destination_weather=[
            weather("kiel", 9, 56.0),
            weather("KIEL", 9, document='{"current":{"temperature_2m":4.5}}'),
            weather("Kiel", 5, 57.0),
        ],
    ).dir


def test_inbound_ships_are_counted_once_per_normalised_destination(spark, landing):
    assert collect_sorted_tuples(
        queries.destination_inbound_summary(spark, add_ships_bound_for_kiel(landing))
    ) == [
        ("kiel", 2, 1, 2, at(9), 4.5, None),
        ("nowhere", 1, 1, 1, None, None, None),
    ]


def test_arrival_estimates_require_destination_coordinates_and_valid_speed(
    spark, landing
):
    assert collect_sorted_tuples(
        queries.ship_arrival_estimates(spark, add_ships_bound_for_kiel(landing))
    ) == [
        (1, at(60), "KIEL", approx(KM_PER_DEGREE), approx(KM_PER_DEGREE / 18.52)),
        (2, at(0), "KIEL", approx(KM_PER_DEGREE), None),
    ]


def test_destination_as_of_join_uses_latest_preceding_correction(spark, landing):
    corrections = {2: (7, "KIEL "), 3: (7, "unknown"), 4: (8, "EMDEN"), 6: (7, "LATER")}
    messages = [
        make_ship_message(n, mmsi, static={"Destination": destination})
        for n, (mmsi, destination) in corrections.items()
    ]
    messages += [
        make_ship_message(n, 7, UNDER_WAY, Destination="OWN") for n in (1, 5, 5)
    ]
    result = queries.ship_destination_as_of(
        spark, landing.add(ship_messages=messages).dir
    )
    assert collect_sorted_tuples(result) == [
        (1, 7, None, None, None),
        (5, 7, 2, "KIEL ", at(2)),
    ]


def test_density_grid_floors_coordinates_at_every_resolution(spark, landing):
    states = [
        state(1, longitude=-0.01),
        state(2, longitude=5.0),
        state(3, seconds=1, longitude=-0.1),
    ]
    landing.add(
        air_states=states,
        road_warnings=[],
        ship_positions=[make_position_report(1, 0, latitude=91.0)],
    )
    assert collect_sorted_tuples(queries.traffic_density_grid(spark, landing.dir)) == [
        ("air", 1, -1, 51, 2, 1),
        ("air", 4, -1, 204, 2, 1),
        ("air", 16, -2, 816, 1, 1),
        ("air", 16, -1, 816, 1, 1),
    ]


def test_hourly_overview_has_no_gaps(spark, landing):
    landing.add(
        air_states=[
            state(1, "a"),
            state(2, "a", 60),
            state(3, "b"),
            state(4, "c", latitude=None),
        ],
        ship_positions=[make_position_report(1, 7200), make_position_report(1, 7260)],
        road_runs=[(1, at(3599)), (2, at(hours=9))],
        road_sightings=[("w", 1), ("lost", 7)],
    )
    assert collect_sorted_tuples(
        queries.traffic_hourly_overview(spark, landing.dir)
    ) == [
        (at(0), "24.10.2025 14:00", 2, 0, 1),
        (at(3600), "24.10.2025 15:00", 0, 0, 0),
        (at(7200), "24.10.2025 16:00", 0, 1, 0),
    ]


def test_required_field_check_counts_nulls_blanks_and_out_of_range_coordinates(
    spark, landing
):
    states = [
        state(1, callsign="  ", latitude=90.0),
        state(2, None, callsign="\t", longitude=-181.0),
    ]
    check_results = queries.required_field_check(
        spark, landing.add(air_states=states).fill_up().dir
    )
    assert check_results.count() == 18
    assert collect_sorted_tuples(check_results.filter("NOT passed")) == [
        ("air_states", "callsign", 2, 0, 1, False),
        ("air_states", "icao24", 2, 1, 0, False),
        ("air_states", "longitude", 2, 0, 1, False),
    ]


def test_outages_are_gaps_between_buckets_with_data(spark, landing):
    landing.add(
        air_states=[
            state(n, seconds=seconds) for n, seconds in enumerate([0, 1199, 2400])
        ],
        road_runs=[(1, at(0)), (2, at(600)), (3, at(1200))],
        road_sightings=[("w", 1), ("w", 3)],
        ship_messages=[(1, at(0), None), (2, at(3599), None)],
    )
    assert collect_sorted_tuples(queries.feed_outages(spark, landing.dir)) == [
        ("air", at(1200), at(2400), 2),
        ("road", at(600), at(1200), 1),
    ]
