"""Streaming results must match the batch query regardless of batch boundaries and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from tests.ship_traffic import COMPARED_COLUMNS, STORED_POSITIONS, generate_messages
from tests.support import Stopped, at, split_into_batches, state, collect_sorted_tuples
from trilane import queries
from trilane.sources.store import Transaction, open_store

AIR_SOURCE = ("air_states", "state_id")
ROAD_SOURCE = ("api_responses", "response_id")
SHIP_SOURCE = ("ship_messages", "message_id")

# Each stream's source and the arrival order of its three batches; a batch may be redelivered.
STREAM_INPUTS = {
    "air_positions_stream": (AIR_SOURCE, [0, 1, 2]),
    "air_count_stream": (AIR_SOURCE, [2, 0, 1]),
    "air_emergency_stream": (AIR_SOURCE, [2, 0, 1]),
    "air_live_map_stream": (AIR_SOURCE, [2, 0, 1]),
    "road_sightings_stream": (ROAD_SOURCE, [2, 0, 1]),
    "ship_subscription_stream": (SHIP_SOURCE, [1, 0, 1]),
    "ship_destination_weather_stream": (SHIP_SOURCE, [2, 0, 1]),
}


def stop_after_the_first_commit(query, landing, store_dir):
    """Fail a stream between the store commit and Spark's own commit to force a batch replay."""
    original_commit = Transaction.commit

    def commit_and_stop(txn):
        original_commit(txn)
        if "batch_id" in txn.notes:
            raise Stopped

    with patch.object(Transaction, "commit", commit_and_stop):
        with pytest.raises(StreamingQueryException, match="Stopped"):
            query(landing.spark, landing.dir, store_dir, files_per_batch=1)


@pytest.mark.parametrize("name", STREAM_INPUTS)
def test_stream_resumes_without_data_loss_or_duplicates(
    data_dir, landing, store_dir, name
):
    (table, sort_column), batch_order = STREAM_INPUTS[name]
    query = getattr(queries, name)
    source_dir = data_dir("sf0.01")
    batches = split_into_batches(source_dir, table, sort_column, 3)
    landing.copy(source_dir, "destination_weather").add(
        **{table: batches[batch_order[0]]}
    )
    stop_after_the_first_commit(query, landing, store_dir)
    for index in batch_order[1:]:
        landing.add(**{table: batches[index]})
    assert not landing.checked(query, store_dir=store_dir, files_per_batch=1).isEmpty()


def test_ship_ingest_handles_out_of_order_and_duplicate_messages(
    spark, landing, store_dir
):
    messages, expected = generate_messages(seed=13)
    landing.add(ship_positions=STORED_POSITIONS)
    for batch in (messages[250:], messages[:150], messages[100:300]):
        landing.add(ship_messages=batch)
    stop_after_the_first_commit(queries.ship_ingest_stream, landing, store_dir)
    positions = landing.checked(
        queries.ship_ingest_stream, store_dir=store_dir, files_per_batch=1
    )
    assert collect_sorted_tuples(positions, *COMPARED_COLUMNS) == expected
    metadata = open_store(spark, store_dir, "ship").snapshot().notes
    assert metadata["batch_id"] == 2 and metadata["positions_written"] > 0


def test_late_report_merges_two_alerts(landing, store_dir):
    def ingest_and_collect_alerts(*time_offsets):
        landing.add(
            air_states=[
                state(0, seconds=offset, squawk="7700") for offset in time_offsets
            ]
        )
        alerts = landing.checked(queries.air_emergency_stream, store_dir=store_dir)
        return collect_sorted_tuples(alerts, "started_at", "ended_at", "n_reports")

    separate_alert = (at(5400.300001), at(5400.300001), 1)
    assert ingest_and_collect_alerts(-0.4, 0.3, 3600.3, 5400.300001) == [
        (at(-0.4), at(0.3), 2),
        (at(3600.3), at(3600.3), 1),
        separate_alert,
    ]
    assert ingest_and_collect_alerts(1800.3, 0.3) == [
        (at(-0.4), at(3600.3), 4),
        separate_alert,
    ]


def test_only_watermark_stream_drops_late_data(spark, landing, store_dir):
    week_seconds = 7 * 86400
    for states in (
        [state(1, "a", 0), state(2, "a", week_seconds)],
        [
            state(3, "b", 0),
            state(4, "b", week_seconds),
            state(5, "a", week_seconds + 1),
        ],
    ):
        landing.add(air_states=states)
        exact_df = queries.air_count_stream(spark, landing.dir, store_dir)
        watermarked_df = queries.air_count_watermark_stream(
            spark, landing.dir, store_dir
        )
    assert collect_sorted_tuples(exact_df) == [
        (at(0), 2, False),
        (at(week_seconds), 2, False),
    ]
    assert collect_sorted_tuples(watermarked_df) == [
        (at(0), 1, False),
        (at(week_seconds), 2, False),
    ]

    landing.add(
        air_states=[state(n, "c", 0) for n in range(6, 9)]
        + [state(9, "c", week_seconds - 86400)]
    )
    watermarked_df = queries.air_count_watermark_stream(spark, landing.dir, store_dir)
    assert (at(week_seconds - 86400), 1, False) in collect_sorted_tuples(watermarked_df)
    dropped_df = open_store(spark, store_dir, "air_count_watermark_stream").read(
        "dropped_states"
    )
    assert [
        n_states for _, n_states in collect_sorted_tuples(dropped_df) if n_states
    ] == [1, 3]


def test_stream_with_trigger_interval_keeps_processing_new_files(
    spark, landing, store_dir, settings
):
    settings({"spark.trilane.triggerSeconds": "1"})
    store = open_store(spark, store_dir, "air_count_stream")

    def wait_for_batch(batch_id):
        deadline = time.monotonic() + 120
        while store.snapshot().notes.get("batch_id") != batch_id:
            assert time.monotonic() < deadline and not stream_future.done()
            time.sleep(0.2)

    landing.add(air_states=[state(1, "a")])
    with ThreadPoolExecutor(1) as pool:
        stream_future = pool.submit(
            queries.air_count_stream, spark, landing.dir, store_dir
        )
        try:
            wait_for_batch(0)
            landing.add(air_states=[state(2, "b")])
            wait_for_batch(1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert collect_sorted_tuples(store.read("bucket_counts")) == [(at(), 2)]
