import textwrap

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.support import (
    assert_matches_sql,
    at,
    frame,
    collect_dicts,
    make_api_response,
    make_road_event,
    run_sql,
    collect_sorted_tuples,
)
from trilane import queries
from trilane.plans.road import duckdb_sql
from trilane.plans.road.durations import predict_durations
from trilane.sources.store import open_store


def warning(
    warning_id, event_type="Warnung", highway_id=1, description="Slow", latitude=50.0
):
    return (warning_id, highway_id, "Jam", description, event_type, latitude, 8.0)


def test_events_are_flattened_and_validated(landing):
    events = [
        make_road_event(
            "full  ",
            description=["Beginn: 14:42 Uhr", "", "Stau bei Süddorf"],
            future=False,
            geometry={"type": "LineString", "coordinates": [[8.0, 50.0], [8.1, 50.1]]},
        ),
        make_road_event(" bare", description=[], coordinate={"lat": "50.5", "long": 8}),
        make_road_event("gap", description=["one", None]),
        make_road_event("comma", coordinate={"lat": 50, "long": "9,41"}),
        None,
    ]
    parsed_df = landing.add(
        api_responses=[make_api_response(1, "roadworks", "A1", events)]
    ).checked(queries.road_event_parse)
    assert collect_sorted_tuples(
        parsed_df, "event_index", "warning_id", "description", "longitude", "accepted"
    ) == [
        (0, "full", "Beginn: 14:42 Uhr\n\nStau bei Süddorf", 8.0, True),
        (1, " bare", "", 8.0, True),
        (2, "gap", None, 8.0, False),
        (3, "comma", "Slow", None, False),
        (4, None, None, None, False),
    ]


def test_road_list_check_returns_first_matching_status(landing):
    main_highways = [f"A{number}" for number in range(1, 10)]
    landing.add(
        api_responses=[
            make_api_response(1, "roads", None, main_highways, status=500),
            make_api_response(2, "roads", None, {"roads": "A1"}),
            make_api_response(
                3, "roads", None, ["a1", "A2 ", *main_highways[2:], None]
            ),
            make_api_response(4, "roads", None, main_highways * 2),
        ]
    )
    assert collect_sorted_tuples(
        landing.checked(queries.road_list_check).drop("run_at")
    ) == [
        (1, "http_error", None, None),
        (2, "bad_document", None, None),
        (3, "missing_roads", 9, ["A1", "A2"]),
        (4, "ok", 9, []),
    ]


def test_delay_totals_include_only_valid_integer_minutes(landing):
    delays = ["5", "007", "5\n", " 5", "-5", "1.5", "1234567", "٥", ""]
    events = [
        make_road_event(f"w{n}", delayTimeValue=delay) for n, delay in enumerate(delays)
    ]
    landing.add(api_responses=[make_api_response(1, "warning", "A1", events)])
    totals_df = landing.checked(queries.road_delay_by_highway)
    assert collect_sorted_tuples(
        totals_df, "n_events", "n_delayed", "total_delay_minutes"
    ) == [(9, 2, 12)]


def test_failed_runs_and_duplicate_sightings_do_not_split_an_episode(landing):
    landing.add(
        road_runs=[
            (9, at(0)),
            (2, at(600)),
            (3, at(1200)),
            (4, at(1800)),
            (5, at(2400)),
        ],
        road_sightings=[("a", 9), ("a", 9), ("a", 3), ("b", 4), ("a", 5), ("a", 77)],
        road_warnings=[warning("a")],
    ).checked(queries.road_run_changes)
    assert collect_sorted_tuples(landing.checked(queries.road_event_episodes)) == [
        ("a", 1, at(0), at(1200), 2, at(1800)),
        ("a", 2, at(2400), at(2400), 1, None),
        ("b", 1, at(1800), at(1800), 1, at(2400)),
    ]


def test_dashboard_shows_latest_run_and_keeps_orphaned_rows(spark, landing, store_dir):
    landing.add(
        highways=[(1, "A1")],
        road_runs=[(7, at(0)), (2, at(600))],
        road_warnings=[
            warning("jam", description="one\\ntwo " + "x" * 75),
            warning("works", "Baustelle", highway_id=5, latitude=52.0),
            warning("other", "warnung"),
        ],
        road_sightings=[
            ("jam", 7),
            ("jam", 2),
            ("works", 2),
            ("other", 2),
            ("lost", 2),
        ],
    )
    dashboard_df = queries.road_dashboard_refresh(spark, landing.dir, store_dir)
    display_cols = (
        "warning_id",
        "description",
        "highway_name",
        "run_at",
        "color",
        "radius",
    )
    assert collect_sorted_tuples(dashboard_df, *display_cols) == [
        ("jam", "one\ntwo\n" + "x" * 75, "A1", at(600), [255, 0, 0], 5000),
        ("lost", None, None, at(600), [0, 255, 0], 5000),
        ("other", "Slow", "A1", at(600), [0, 255, 0], 5000),
        ("works", "Slow", None, at(600), [255, 165, 0], 1000),
    ]
    dashboard_store = open_store(spark, store_dir, "road_page")
    expected_rows = collect_sorted_tuples(
        dashboard_df.drop("warning_id", "color", "radius")
    )
    assert collect_sorted_tuples(dashboard_store.read("table_view")) == expected_rows
    assert (
        collect_sorted_tuples(queries.road_event_table(spark, landing.dir))
        == expected_rows
    )
    assert_matches_sql(
        dashboard_store.read("headline"), landing.dir, duckdb_sql.ROAD_HEADLINE
    )

    landing.add(road_runs=[(8, at(1200))])
    assert queries.road_dashboard_refresh(spark, landing.dir, store_dir).isEmpty()
    assert collect_sorted_tuples(dashboard_store.read("headline")) == [
        (at(1200), 0, 0, None, None, "24.10 (14:20)")
    ]


def test_description_wrapping_matches_textwrap(spark, data_dir):
    rows = collect_dicts(queries.road_description_wrap(spark, data_dir("sf0.1")))
    stored_rows = run_sql(data_dir("sf0.1"), "FROM road_warnings").to_pylist()
    assert {row["warning_id"]: row["unescaped"] for row in rows} == {
        row["warning_id"]: row["description"].replace("\\n", "\n")
        for row in stored_rows
    }
    for row in rows:
        assert row["pieces"] == textwrap.wrap(
            row["unescaped"], 80, replace_whitespace=False
        )
        assert row["wrapped"] == "\n".join(row["pieces"])


@pytest.mark.parametrize(("data_set", "allowed"), [("sf0.01", 1.0), ("sf0.1", 0.65)])
def test_duration_model_outperforms_median_baseline(spark, data_dir, data_set, allowed):
    input_dir = data_dir(data_set)
    events = run_sql(
        input_dir,
        """SELECT warning_id, highway_id, count(DISTINCT run_id) AS n_runs,
            max(run_at) = (SELECT max(run_at) FROM road_runs) AS is_open
        FROM road_warnings JOIN road_sightings USING (warning_id) JOIN road_runs USING (run_id)
        GROUP BY ALL""",
    ).to_pandas()
    train_mask = ~events.is_open & (events.highway_id % 5 != 0)
    predictions = queries.road_duration_model(spark, input_dir).toPandas()
    compared_cols = ["warning_id", "is_open", "n_runs"]
    assert sorted(predictions[compared_cols].to_numpy().tolist()) == sorted(
        events[~train_mask][compared_cols].to_numpy().tolist()
    )
    assert (predictions.predicted_runs >= 1).all()

    closed_events = predictions[~predictions.is_open]
    baseline_error = (
        np.log(events[train_mask].n_runs.median() / closed_events.n_runs).abs().mean()
    )
    assert (
        np.log(closed_events.predicted_runs / closed_events.n_runs).abs().mean()
        < allowed * baseline_error
    )


@pytest.mark.parametrize(("highway_id", "predicted"), [(5, 1.0), (1, 2.0)])
def test_duration_model_handles_zero_or_one_training_example(
    spark, landing, highway_id, predicted
):
    landing.add(
        road_runs=[(1, at(0)), (2, at(600)), (3, at(1200))],
        road_warnings=[
            warning("closed", highway_id=highway_id, description=""),
            warning("open"),
        ],
        road_sightings=[("closed", 1), ("closed", 2), ("open", 3)],
    )
    predictions_df = queries.road_duration_model(spark, landing.dir).where("is_open")
    assert collect_sorted_tuples(predictions_df) == [
        ("open", True, 1, pytest.approx(predicted))
    ]


def test_rare_predictive_token_affects_predicted_duration(spark):
    examples = [("landslide", 500)] * 3 + [("queue", 2 + n % 3) for n in range(1000)]
    rows = [
        (f"w{n}", False, title, n_runs) for n, (title, n_runs) in enumerate(examples)
    ]
    rows += [(title, True, title, 1) for title in ("landslide", "queue")]
    events_df = frame(
        spark, "warning_id STRING, is_open BOOLEAN, title STRING, n_runs BIGINT", rows
    )
    constant_features = {
        "description": "",
        "event_type": "Warnung",
        "latitude": 50.0,
        "longitude": 8.0,
    }
    events_df = events_df.withColumns(
        {name: lit(value) for name, value in constant_features.items()}
    )
    predictions = dict(
        collect_sorted_tuples(
            predict_durations(events_df, lit(False)), "warning_id", "predicted_runs"
        )
    )
    assert predictions["queue"] < 4 and predictions["landslide"] > 200
