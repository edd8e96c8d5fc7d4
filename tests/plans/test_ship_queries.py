import random
from bisect import bisect
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_seconds

from tests.brute_force import find_closest_entry, douglas_peucker, segment_distance
from tests.support import (
    at,
    make_ship_message,
    make_position_report,
    run_sql,
    collect_sorted_tuples,
)
from trilane import queries
from trilane.plans.ship import duckdb_sql
from trilane.plans.ship.tracks import simplified_tracks
from trilane.sources.store import open_store


def test_ship_cards_show_dash_for_missing_values(landing):
    landing.add(
        ship_positions=[
            make_position_report(
                1, 0, destination="\t", ship_name="", sog=0.25, cog=1234.45
            ),
            make_position_report(1, 60, destination=" Unknown "),
            make_position_report(1, 120, destination="KIEL", latitude=None),
            make_position_report(
                2, 0, destination="KIEL", ship_name=" ", sog=None, navigational_status=0
            ),
        ]
    )
    assert collect_sorted_tuples(landing.checked(queries.ship_cards)) == [
        (1, "Unbekannt", "1", "\t", "24.10.2025 14:00", "0.2 kn", "1234.5°", "-"),
        (2, " ", "2", "KIEL", "24.10.2025 14:00", "-", "-", "0"),
    ]


def test_weather_cards_preserve_source_number_format(spark, landing):
    # The invalid payloads are synthetic test cases.
    payloads = [
        '{"current": {"temperature_2m": 5.0, "precipitation": 0.00010, "wind_speed_10m": 7}}',
        '{"current": {"time": null}}',
        '{"current": {}}',
        '{"current": {"temperature_2m": 5.0}',
        "null",
    ]
    rows = [
        (f"port {n}", None, None, payload, "sky", at())
        for n, payload in enumerate(payloads)
    ]
    cards = queries.destination_weather_cards(
        spark, landing.add(destination_weather=rows).dir
    )
    assert [card[1:] for card in collect_sorted_tuples(cards)] == [
        (
            True,
            "5.0 °C",
            "- °C",
            "7 km/h",
            "0.00010 mm",
            "-",
            "24.10.2025 14:00",
            "sky",
        ),
        (True, "- °C", "- °C", "- km/h", "- mm", "-", "24.10.2025 14:00", "sky"),
        *[(False, *[None] * 7)] * 3,
    ]


def test_dashboard_tables_match_individual_queries(spark, data_dir, store_dir):
    input_dir = data_dir("sf0.001")
    for source_dir in (data_dir("sf0.01"), input_dir):
        candidates = collect_sorted_tuples(
            queries.ship_dashboard_refresh(spark, source_dir, store_dir)
        )
    page_store = open_store(spark, store_dir, "ship_page")
    assert collect_sorted_tuples(page_store.read("cards")) == collect_sorted_tuples(
        queries.ship_cards(spark, input_dir)
    )
    assert collect_sorted_tuples(
        page_store.read("map_points")
    ) == collect_sorted_tuples(queries.ship_map_points(spark, input_dir))
    assert collect_sorted_tuples(
        page_store.read("weather_cards")
    ) == collect_sorted_tuples(queries.destination_weather_cards(spark, input_dir))

    picks = [
        collect_sorted_tuples(queries.ship_random_pick(spark, input_dir, seed))
        for seed in (1, 1, 2, 3)
    ]
    assert all(pick in candidates for (pick,) in picks)
    assert picks[0] == picks[1] and picks.count(picks[0]) < len(picks)


def test_destination_correction_handles_escaped_json_key(landing):
    message_id, received_at, payload = make_ship_message(
        1, 7, static={"Destination": "KIEL"}
    )
    escaped_message = (
        message_id,
        received_at,
        payload.replace("ShipStatic", "Ship\\u0053tatic"),
    )
    landing.add(ship_messages=[escaped_message])
    assert landing.checked(queries.ship_destination_history).count() == 1


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark, landing):
    names = [f"port {n}" for n in range(30_000)] + ["KIEL", "\tkiel "] * 2500
    names += ["Emden"] * 360 + ["Husum"] * 170
    random.Random(12).shuffle(names)
    messages = [
        make_ship_message(n, n, static={"Destination": name})
        for n, name in enumerate(names)
    ]
    duplicates = [messages[names.index("Husum")]] * 1000
    landing.add(ship_messages=messages + duplicates)
    heavy_hitters = dict(
        collect_sorted_tuples(queries.destination_heavy_hitters(spark, landing.dir))
    )
    assert heavy_hitters == pytest.approx(
        {"kiel": 5000, "emden": 360}, abs=0.005 * len(names)
    )


def test_destination_fuzzy_match_equals_brute_force(spark, data_dir):
    input_dir = data_dir("sf0.01")

    def count_by_destination(table, count_expr):
        statement = f"""SELECT {duckdb_sql.NAME} AS name, {count_expr} AS n
            FROM {table} WHERE {duckdb_sql.HAS_KNOWN_DESTINATION} GROUP BY ALL ORDER BY ALL"""
        return {
            row["name"]: row["n"] for row in run_sql(input_dir, statement).to_pylist()
        }

    known_places = count_by_destination("destination_weather", "count(*)")
    assert collect_sorted_tuples(queries.destination_fuzzy_match(spark, input_dir)) == [
        (name, n_ships, *find_closest_entry(name, known_places))
        for name, n_ships in count_by_destination(
            "ship_positions", "count(DISTINCT mmsi)"
        ).items()
        if name not in known_places
    ]


def test_stop_detection_uses_microsecond_precision(landing):
    speeds_by_mmsi = {
        1: [(0, 0.4), (900, None), (1800, 0.0)],
        2: [(0, 0.0), (1799.999999, 0.0)],
        3: [(0, 0.0), (3600, 0.0), (7200.000001, 0.0)],
        4: [(0, 0.0), (1000, 0.5), (2000, 0.0)],
    }
    reports = [
        make_position_report(mmsi, seconds, sog=sog)
        for mmsi, speeds in speeds_by_mmsi.items()
        for seconds, sog in speeds
    ]
    stops = landing.add(ship_positions=reports).checked(queries.ship_stops)
    assert collect_sorted_tuples(stops, "mmsi", "ended_at", "n_reports") == [
        (1, at(1800), 2),
        (3, at(3600), 2),
    ]


@pytest.mark.parametrize("min_slice_rows", ["50000", "500"])
def test_simplified_tracks_stay_within_tolerance_and_size_bound(
    spark, data_dir, settings, min_slice_rows
):
    settings({"spark.trilane.minSliceRows": min_slice_rows})
    input_dir = data_dir("sf0.1")
    tracks = run_sql(
        input_dir,
        """SELECT mmsi, list(reported_at ORDER BY reported_at) AS times,
            list([latitude, longitude] ORDER BY reported_at) AS places
        FROM ship_positions WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
        GROUP BY mmsi, timezone('UTC', reported_at)::DATE""",
    )
    actual_rows = collect_sorted_tuples(queries.ship_track_simplify(spark, input_dir))
    unmatched_counts = Counter(actual_rows)
    n_reference_points = 0
    for mmsi, timestamps, points in (track.values() for track in tracks.to_pylist()):
        retained_indices = [
            i
            for i, timestamp in enumerate(timestamps)
            if unmatched_counts.pop((mmsi, timestamp, *points[i]), 0) == 1
        ]
        assert (retained_indices[0], retained_indices[-1]) == (0, len(timestamps) - 1)
        for index in set(range(len(timestamps))) - set(retained_indices):
            insertion_index = bisect(retained_indices, index)
            start = points[retained_indices[insertion_index - 1]]
            end = points[retained_indices[insertion_index]]
            assert segment_distance(points[index], start, end) <= 0.001
        n_reference_points += len(douglas_peucker(points, 0.001))
    assert not unmatched_counts
    assert len(actual_rows) <= 1.25 * n_reference_points


def test_long_track_simplification_leaves_no_extra_points_at_slice_boundaries(
    spark, settings
):
    v_shaped_latitude = F.abs(col("id") - 1234) / 1000
    positions = spark.range(3000).select(
        lit(1).alias("mmsi"),
        timestamp_seconds("id").alias("reported_at"),
        v_shaped_latitude.alias("latitude"),
        (col("id") / 1000).alias("longitude"),
    )
    for slice_rows in ("100", "50000"):
        settings({"spark.trilane.minSliceRows": slice_rows})
        simplified_df = simplified_tracks(positions, piece_points=200)
        assert collect_sorted_tuples(simplified_df, "longitude") == [
            (0.0,),
            (1.234,),
            (2.999,),
        ]
