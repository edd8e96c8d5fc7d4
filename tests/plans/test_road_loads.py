import pytest

from tests.support import (
    at,
    split_into_batches,
    make_api_response,
    make_road_event,
    stopped_before_writing,
    collect_sorted_tuples,
)
from trilane import queries
from trilane.operators.constraints import ConstraintViolation
from trilane.plans.overall.quality import find_orphans
from trilane.plans.road.ingest import load_roads
from trilane.plans.road.store import FAILED_RESPONSES, REJECTED_EVENTS, RUNS, RoadTables
from trilane.sources.store import open_store

EXPORT_TABLES = ("highways", "road_runs", "road_warnings", "road_sightings")


def test_incremental_load_is_idempotent_across_failures_and_reruns(
    spark, data_dir, landing, store_dir
):
    source_dir = data_dir("sf0.01")
    first_batch, second_batch = split_into_batches(
        source_dir, "api_responses", "response_id", 2
    )
    store = open_store(spark, store_dir, "road")

    queries.road_ingest(
        spark,
        landing.copy(source_dir, *EXPORT_TABLES).add(api_responses=first_batch).dir,
        store_dir,
    )
    runs_before = collect_sorted_tuples(store.read(RUNS))
    with stopped_before_writing("road_sightings"):
        queries.road_ingest(
            spark, landing.add(api_responses=second_batch).dir, store_dir
        )
    assert collect_sorted_tuples(store.read(RUNS)) == runs_before

    for _ in range(2):
        landing.checked(queries.road_ingest, store_dir=store_dir)
    runs = collect_sorted_tuples(store.read(RUNS))
    assert runs[: len(runs_before)] == runs_before
    assert (
        len(dict(runs)) == len(set(dict(runs).values())) == len(runs) > len(runs_before)
    )
    orphans_df = find_orphans(RoadTables.stored(store.snapshot()))
    assert set(collect_sorted_tuples(orphans_df)) <= set(
        collect_sorted_tuples(queries.foreign_key_check(spark, source_dir))
    )


def test_load_quarantines_invalid_input_and_keeps_first_event_text(
    spark, landing, store_dir
):
    landing.add(
        api_responses=[
            make_api_response(
                1,
                "warning",
                "A1",
                [make_road_event("w1", title=None), make_road_event("w1  ")],
            ),
            make_api_response(
                2, "roadworks", "A2", [make_road_event("w1", title="Later text")]
            ),
            make_api_response(3, "warning", "A3", [make_road_event("w2")], status=503),
            make_api_response(4, "warning", None, [make_road_event("w3")]),
            # Intentionally truncated JSON document.
            make_api_response(5, "warning", "A1", '{"warning": [', run=600),
        ]
    ).fill_up()
    warnings_df = landing.checked(queries.road_ingest, store_dir=store_dir)
    assert collect_sorted_tuples(warnings_df) == [
        ("w1", "A1", "Jam", "Slow", "Warnung", 50.0, 8.0, 1)
    ]

    store = open_store(spark, store_dir, "road")
    assert collect_sorted_tuples(store.read(RUNS)) == [(1, at(0)), (2, at(600))]
    assert collect_sorted_tuples(
        store.read(REJECTED_EVENTS), "response_id", "event_index"
    ) == [(1, 0), (4, 0)]
    failed_df = landing.read("api_responses").filter("response_id IN (3, 5)")
    assert collect_sorted_tuples(store.read(FAILED_RESPONSES)) == collect_sorted_tuples(
        failed_df
    )


def test_new_surrogate_keys_do_not_collide_with_orphaned_foreign_keys(landing):
    landing.add(
        highways=[(1, "A1")],
        road_runs=[(1, at(-600))],
        road_warnings=[("w1", 2, "Jam", "", "Warnung", 50.0, 8.0)],
        road_sightings=[("w1", 2)],
        api_responses=[make_api_response(1, "warning", "A2", [make_road_event("w1")])],
    )
    warnings_df = landing.checked(queries.road_ingest)
    assert collect_sorted_tuples(warnings_df, "highway_name", "n_sightings") == [
        (None, 2)
    ]


def test_strict_load_raises_on_duplicate_events(spark, landing, store_dir):
    landing.add(
        api_responses=[
            make_api_response(1, "warning", "A1", [make_road_event("w1")] * 2)
        ]
    )
    store = open_store(spark, store_dir, "road")
    with pytest.raises(ConstraintViolation, match="w1"):
        load_roads(store, landing.read("api_responses"), refuse_repeats=True)
    assert store.snapshot().table_names() == []


def test_highway_id_assignment_is_idempotent(spark, landing, store_dir):
    landing.add(
        highways=[(3, "A1"), (9, "A7")],
        api_responses=[
            make_api_response(1, "roads", None, ["B5"], status=500),
            make_api_response(2, "roads", None, ["A1", "A1 ", None, "a1"], run=600),
            make_api_response(3, "roads", None, ["a1", "a1"], run=1200),
        ],
    )
    initial_df = queries.assign_highway_ids(spark, landing.dir, store_dir)
    assert collect_sorted_tuples(initial_df.drop("highway_id")) == [
        ("A1", 3, at(600)),
        ("A1 ", None, at(600)),
        ("A7", 9, None),
        ("a1", None, at(600)),
    ]
    assert collect_sorted_tuples(initial_df, "highway_id") == [(3,), (9,), (10,), (11,)]
    rerun_df = queries.assign_highway_ids(spark, landing.dir, store_dir)
    assert collect_sorted_tuples(
        rerun_df, "highway_name", "stored_id"
    ) == collect_sorted_tuples(initial_df, "highway_name", "highway_id")


def test_cascade_delete_is_atomic_and_idempotent(spark, data_dir, landing, store_dir):
    landing.copy(data_dir("sf0.001"), *EXPORT_TABLES).add(api_responses=[])
    queries.road_ingest(spark, landing.dir, store_dir)
    with stopped_before_writing("road_sightings"):
        queries.road_cascade_delete(spark, landing.dir, store_dir)
    for name in EXPORT_TABLES:
        assert collect_sorted_tuples(
            open_store(spark, store_dir, "road").read(name)
        ) == collect_sorted_tuples(landing.read(name))
    for _ in range(2):
        landing.checked(queries.road_cascade_delete, store_dir=store_dir)


def test_deleting_old_runs_does_not_rewrite_recent_sighting_partitions(
    spark, data_dir, store_dir
):
    input_dir = data_dir("sf0.001")
    store = open_store(spark, store_dir, "road")
    queries.road_cascade_delete(
        spark, input_dir, store_dir, highway_name=None, keep_hours=1000
    )
    partitions_before = set(store.snapshot().folders("road_sightings"))
    queries.road_cascade_delete(spark, input_dir, store_dir, highway_name=None)
    unchanged_partitions = partitions_before.intersection(
        store.snapshot().folders("road_sightings")
    )
    assert 0 < len(unchanged_partitions) < len(partitions_before)
