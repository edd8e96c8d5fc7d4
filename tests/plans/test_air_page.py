from collections import Counter

from tests.support import (
    GERMANY,
    assert_matches_sql,
    at,
    frame,
    collect_dicts,
    run_sql,
    state,
    collect_sorted_tuples,
)
from trilane import queries
from trilane.plans.air import duckdb_sql
from trilane.plans.air.airlines import airline_lookup
from trilane.sources.store import open_store

AIRLINES = [
    ("Old Dale", None, "DAL", None, "Norland", "N"),
    ("Dale Air", "DA", "DAL", "DALE", None, "Y"),
    ("Nameless", None, None, None, "Norland", "Y"),
]


def make_snapshots(*aircraft_counts):
    """Build state rows for snapshots ten minutes apart, with the given aircraft counts."""
    callsigns = [
        "DAL1",
        "CHX7",
        "dal2",
        "X",
        "",
        None,
        *(f"Q{n:02d}9" for n in range(12)),
    ]
    return [
        state(
            1000 * snapshot_index + n,
            f"a{n}",
            600 * snapshot_index,
            callsign=callsigns[n % 18],
            altitude=n * 10.0 or None,
        )
        for snapshot_index, n_aircraft in enumerate(aircraft_counts)
        for n in range(n_aircraft)
    ]


def test_headline_shows_earliest_peak_and_latest_bucket_above_threshold(landing):
    landing.add(air_states=make_snapshots(105, 105, 101, 100))
    assert collect_sorted_tuples(landing.checked(queries.air_count_headline)) == [
        ("latest", at(1200), 101, "24-10-2025 12:20:00"),
        ("peak", at(0), 105, "24-10-2025 12:00:00"),
    ]


def test_map_points_are_blue_when_all_altitudes_are_equal(landing):
    landing.add(
        air_states=[state(1, "a", altitude=500.0), state(2, "b", altitude=500.0)]
    )
    points = landing.checked(queries.air_altitude_map_points)
    assert collect_sorted_tuples(points, "color") == [([0, 50, 255],)] * 2


def test_airline_lookup_deduplication_prefers_active_airline(spark):
    lookup = airline_lookup(frame(spark, "airlines", AIRLINES), one_per_code=True)
    assert (
        dict(collect_sorted_tuples(lookup, "airline_icao_code", "airline_name"))["DAL"]
        == "Dale Air"
    )


def test_dashboard_refresh_overwrites_every_dataset(spark, landing, store_dir):
    states = make_snapshots(102, 110, 104)
    landing.add(country_borders=[GERMANY], airlines=AIRLINES)
    for batch in (states[:150], states[150:]):
        landing.add(air_states=batch).checked(
            queries.air_dashboard_refresh, store_dir=store_dir
        )

    dashboard_store = open_store(spark, store_dir, "air_page")
    for dataset, expected_sql in {
        "count_series": duckdb_sql.AIR_COUNT_SERIES,
        "count_headline": duckdb_sql.AIR_COUNT_HEADLINE,
        "count_change": duckdb_sql.AIR_COUNT_CHANGE,
        "latest_positions": duckdb_sql.AIR_LATEST_POSITIONS,
        "map_points": duckdb_sql.AIR_ALTITUDE_MAP_POINTS,
        "airline_shares": duckdb_sql.AIRLINE_TOP_SHARES,
        "country_shares": duckdb_sql.AIRLINE_COUNTRY_SHARES,
    }.items():
        assert_matches_sql(dashboard_store.read(dataset), landing.dir, expected_sql)


def test_dashboard_counts_are_zero_without_traffic_over_germany(landing):
    landing.add(air_states=[state(1, longitude=0.0)]).fill_up()
    assert {
        n
        for _, n in collect_sorted_tuples(
            landing.checked(queries.air_dashboard_refresh)
        )
    } == {0}


def test_map_sample_takes_up_to_twenty_source_positions_per_cell(spark, data_dir):
    input_dir = data_dir("sf0.01")
    positions = run_sql(
        input_dir,
        f"""WITH {duckdb_sql.POSITIONS}
        SELECT state_id, icao24, observed_at, longitude, latitude, altitude,
            floor(longitude)::INT AS cell_x, floor(latitude)::INT AS cell_y,
            count(*) OVER (PARTITION BY cell_x, cell_y) AS n_in_cell
        FROM positions""",
    ).to_pylist()
    positions_by_id = {row["state_id"]: row for row in positions}
    sample = collect_dicts(queries.air_map_sample(spark, input_dir))
    assert all(row == positions_by_id.pop(row["state_id"]) for row in sample)
    assert Counter((row["cell_x"], row["cell_y"]) for row in sample) == {
        (row["cell_x"], row["cell_y"]): min(row["n_in_cell"], 20) for row in positions
    }
