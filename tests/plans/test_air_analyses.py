import random

import pytest

from tests import brute_force
from tests.support import (
    GERMANY,
    at,
    flight,
    split_into_batches,
    collect_dicts,
    run_sql,
    state,
    collect_sorted_tuples,
)
from trilane import queries
from trilane.plans.air import duckdb_sql


def test_flight_segments_end_on_ground_or_after_gap_over_30_minutes(landing):
    landing.add(
        air_states=[
            state(1, seconds=0),
            state(2, seconds=1800, callsign="", altitude=90.0),
            state(3, seconds=3600.000001, callsign="B"),
            state(4, seconds=3700, onground=True, altitude=5.0),
            state(5, seconds=3800, onground=False),
            state(6, seconds=3800, onground=True),
        ]
    )
    segments = landing.checked(queries.air_flight_segments)
    assert collect_sorted_tuples(
        segments, "started_at", "n_positions", "callsign", "max_altitude"
    ) == [
        (at(0), 2, "", 90.0),
        (at(3600.000001), 1, "B", None),
        (at(3800), 1, None, None),
    ]


def test_position_on_border_counts_as_exit(landing):
    observations = [(0, 8.0), (600, 7.0), (2400, 8.0), (4201, 6.0)]
    states = [
        state(n, seconds=time, longitude=x) for n, (time, x) in enumerate(observations)
    ]
    crossings = landing.add(air_states=states, country_borders=[GERMANY]).checked(
        queries.air_border_crossings
    )
    assert collect_sorted_tuples(crossings, "observed_at", "crossing") == [
        (at(600), "exit"),
        (at(2400), "entry"),
    ]


def test_route_lookup_uses_latest_flight_with_an_airport(landing):
    landing.add(
        air_states=[
            state(state_id, icao24)
            for state_id, icao24 in enumerate(["edge", "late", "tie"])
        ],
        flight_history=[
            flight("edge", -10800, None),
            flight("edge", -9, -5, "", None),
            flight("late", -20000, -10801),
            flight("late", -50, 1),
            flight("tie", -9, 0, None, "ZZZZ"),
            flight("tie", -8, 0, "", "AAAA"),
        ],
    )
    routes = landing.checked(queries.air_route_lookup)
    assert collect_sorted_tuples(
        routes, "icao24", "departure_airport", "arrival_airport"
    ) == [
        ("edge", "AAAA", "BBBB"),
        ("late", None, None),
        ("tie", "", "AAAA"),
    ]


def test_nearest_traffic_handles_aircraft_at_identical_coordinates(landing):
    rng = random.Random(9)
    states = [
        state(
            state_id,
            f"a{rng.randrange(60):02d}",
            rng.choice([0, 10, 20.000001, rng.randrange(40)]),
            longitude=rng.choice([0.0, 0.0, rng.uniform(-0.1, 0.1)]),
            latitude=0.0,
            altitude=rng.choice([0.0, 999.0, 1000.0, None]),
        )
        for state_id in range(400)
    ]
    assert (
        landing.add(air_states=states).checked(queries.air_nearest_traffic).count()
        > 150
    )


def test_airport_scores_match_page_rank_over_distinct_flights(spark, data_dir):
    input_dir = data_dir("sf0.01")
    routes = run_sql(
        input_dir,
        """SELECT est_departure_airport AS a, est_arrival_airport AS b, count(*) AS n
        FROM (SELECT DISTINCT * FROM flight_history) WHERE a <> '' AND b <> '' AND a <> b
        GROUP BY ALL""",
    )
    edges = [tuple(row.values()) for row in routes.to_pylist()]
    actual = collect_sorted_tuples(queries.airport_importance(spark, input_dir))
    assert {row[0]: row[3] for row in actual} == pytest.approx(
        brute_force.page_rank(edges), rel=1e-7
    )
    for airport, n_departures, n_arrivals, _ in actual:
        assert n_departures == sum(n for source, _, n in edges if source == airport)
        assert n_arrivals == sum(n for _, target, n in edges if target == airport)


def test_incremental_sketches_estimate_distinct_counts_at_all_levels(
    spark, data_dir, landing, store_dir
):
    for batch in split_into_batches(data_dir("sf0.1"), "air_states", "state_id", 2):
        result = queries.air_distinct_estimates(
            spark, landing.add(air_states=batch).dir, store_dir
        )
    exact_counts = run_sql(
        landing.dir,
        """SELECT ['day_country', 'day', 'country', 'total'][grouping(day, origin_country) + 1],
            day, origin_country, count(DISTINCT icao24)
        FROM (SELECT *, timezone('UTC', observed_at)::DATE AS day FROM air_states)
        WHERE icao24 IS NOT NULL AND day IS NOT NULL GROUP BY CUBE (day, origin_country)""",
    )
    expected = {
        tuple(group): n
        for *group, n in (row.values() for row in exact_counts.to_pylist())
    }
    estimates = {tuple(group): n for *group, n in collect_sorted_tuples(result)}
    assert estimates == pytest.approx(expected, rel=0.05, abs=2)


def test_altitude_quantile_rank_error_is_within_one_percent(spark, data_dir):
    input_dir = data_dir("sf0.1")
    hourly_altitudes = run_sql(
        input_dir,
        f"""WITH {duckdb_sql.POSITIONS}
        SELECT epoch(observed_at)::BIGINT // 3600 * 3600 AS start, list(altitude) AS altitudes
        FROM positions WHERE altitude IS NOT NULL AND onground IS NOT TRUE GROUP BY ALL""",
    )
    altitudes_by_hour = {
        row["start"]: row["altitudes"] for row in hourly_altitudes.to_pylist()
    }
    for row in collect_dicts(queries.air_altitude_quantiles(spark, input_dir)):
        altitudes = altitudes_by_hour.pop(row["hour_start"].timestamp())
        assert row["n_positions"] == (n := len(altitudes))
        for quantile, value in (
            (0.05, row["p05"]),
            (0.5, row["p50"]),
            (0.95, row["p95"]),
        ):
            assert value in altitudes
            assert sum(a < value for a in altitudes) <= (quantile + 0.01) * n + 1
            assert sum(a <= value for a in altitudes) >= (quantile - 0.01) * n - 1
    assert not altitudes_by_hour
