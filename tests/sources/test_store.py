import time
from unittest.mock import Mock

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.support import assert_same_rows, frame, collect_sorted_tuples
from trilane.sources.store import Store, StoreBusy, Table

SCHEMA = "day INT, name STRING, value INT"
FACTS = Table("facts", SCHEMA, key=("day", "name"), partition=lambda: col("day"))
NOTES = Table("notes", SCHEMA, key=("day", "name"))
INITIAL_ROWS = [(1, "a", 1), (2, "a", 1), (2, "b", 1), (3, "a", 1)]


@pytest.fixture
def store(spark, store_dir):
    store = Store(spark, store_dir)
    with store.transaction() as txn:
        txn.create(FACTS, frame(spark, SCHEMA, INITIAL_ROWS))
    return store


def commit_metadata_update(store):
    with store.transaction() as txn:
        txn.notes["touches"] = txn.notes.get("touches", 0) + 1


def added_up(stored, rows):
    return (
        stored.unionByName(rows).groupBy(*FACTS.key).agg(F.sum("value").alias("value"))
    )


def test_insert_absent_skips_existing_keys(spark, store):
    with store.transaction() as txn:
        inserted_df = txn.insert_absent(
            FACTS, frame(spark, SCHEMA, [(1, "a", 2), (4, "a", 2)])
        )
    assert collect_sorted_tuples(inserted_df) == [(4, "a", 2)]
    assert collect_sorted_tuples(store.read(FACTS)) == [*INITIAL_ROWS, (4, "a", 2)]


def test_upsert_rewrites_only_partitions_with_updated_rows(spark, store):
    before = store.snapshot()
    with store.transaction() as txn:
        txn.upsert(FACTS, frame(spark, SCHEMA, [(2, "a", None), (3, "b", 2)]))
    assert collect_sorted_tuples(store.read(FACTS)) == [
        (1, "a", 1),
        (2, "a", None),
        *INITIAL_ROWS[2:],
        (3, "b", 2),
    ]
    assert store.unused_folders() == [
        store.folder.path(*before.folders("facts", ["2"]))
    ]
    assert (
        collect_sorted_tuples(store.snapshot(before.version).read("facts"))
        == INITIAL_ROWS
    )


def test_upsert_rewrites_only_file_containing_matched_key(spark, store, settings):
    settings({"spark.sql.files.maxRecordsPerFile": "10"})
    rows = [(4, f"name {n}", 1) for n in range(100)]
    with store.transaction() as txn:
        txn.append(FACTS, frame(spark, SCHEMA, rows))
    for row_index in (7, 20):
        files_before = set(store.read(FACTS).inputFiles())
        rows[row_index] = (4, f"name {row_index}", 2)
        with store.transaction() as txn:
            txn.upsert(FACTS, frame(spark, SCHEMA, [rows[row_index]]))
        assert len(files_before - set(store.read(FACTS).inputFiles())) == 1
        assert collect_sorted_tuples(store.read(FACTS)) == sorted(INITIAL_ROWS + rows)
    assert store.unused_folders() == []


def test_large_upsert_merges_only_rows_with_conflicting_keys(spark, store, settings):
    settings({"spark.trilane.maxBroadcastBytes": "1000"})
    unique_rows = [(2, f"name {n}", n) for n in range(200)]
    conflicting_rows = [(2, "a", 5), (4, "x", 1), (4, "x", 2)]
    merge = Mock(side_effect=added_up)
    with store.transaction() as txn:
        txn.upsert(FACTS, frame(spark, SCHEMA, unique_rows + conflicting_rows), merge)
    assert [collect_sorted_tuples(rows) for rows in merge.call_args.args] == [
        [(2, "a", 1)],
        conflicting_rows,
    ]
    merged_rows = [(2, "a", 6), (4, "x", 3)]
    assert collect_sorted_tuples(store.read(FACTS)) == sorted(
        [INITIAL_ROWS[0], *INITIAL_ROWS[2:], *merged_rows, *unique_rows]
    )


@pytest.mark.parametrize("broadcast_bytes", ["0", "1000000"])
def test_upsert_handles_null_keys_duplicates_and_empty_batches(
    spark, store, settings, broadcast_bytes
):
    settings({"spark.trilane.maxBroadcastBytes": broadcast_bytes})
    incoming_rows = [
        (2, None, 2),
        (2, None, 3),
        (3, None, 4),
        (2, "a", 5),
        (2, "c", 1),
        (2, "c", 1),
    ]
    with store.transaction() as txn:
        txn.replace(
            FACTS, frame(spark, SCHEMA, [(2, None, 1), (2, "a", 1), (2, "b", 1)] * 2)
        )
        for rows in (incoming_rows, [], [(9, "a", None)]):
            txn.upsert(FACTS, frame(spark, SCHEMA, rows), added_up)
    unchanged_rows = [(2, None, 1), (2, "b", 1)] * 2
    upserted_rows = [
        (2, None, 5),
        (3, None, 4),
        (2, "a", 7),
        (2, "c", 2),
        (9, "a", None),
    ]
    assert_same_rows(
        collect_sorted_tuples(store.read(FACTS)), unchanged_rows + upserted_rows
    )


def test_uncommitted_changes_are_invisible_outside_transaction(spark, store):
    with pytest.raises(AnalysisException), store.transaction() as txn:
        txn.replace(FACTS, frame(spark, SCHEMA, []))
        txn.notes["loaded"] = True
        assert txn.read(FACTS).isEmpty()
        assert collect_sorted_tuples(store.read(FACTS)) == INITIAL_ROWS
        txn.append(NOTES, frame(spark, "day INT", [(1,)]))
    assert collect_sorted_tuples(store.read(FACTS)) == INITIAL_ROWS
    assert store.snapshot().notes == {}
    assert store.read(NOTES).isEmpty()


def test_commit_fails_after_concurrent_commit(spark, store, store_dir):
    with pytest.raises(StoreBusy), store.transaction() as txn:
        txn.replace(FACTS, frame(spark, SCHEMA, []))
        commit_metadata_update(Store(spark, store_dir))
    assert collect_sorted_tuples(store.read(FACTS)) == INITIAL_ROWS


def test_snapshot_resolves_latest_commit(store):
    for n_commits in range(1, 20):
        commit_metadata_update(store)
        assert store.snapshot().notes["touches"] == n_commits


def test_compaction_merges_folders_within_partition(spark, store):
    with store.transaction() as txn:
        for table in (FACTS, NOTES):
            for rows in ([(3, "x", 5)], [], [(3, "y", 6)]):
                txn.append(table, frame(spark, SCHEMA, rows))
    before = store.snapshot()
    store.compact()
    after = store.snapshot()
    assert [len(snapshot.folders("notes")) for snapshot in (before, after)] == [2, 1]
    assert [len(snapshot.folders("facts", ["3"])) for snapshot in (before, after)] == [
        3,
        1,
    ]
    assert after.folders("facts", ["1", "2"]) == before.folders("facts", ["1", "2"])
    assert all(
        collect_sorted_tuples(after.read(table))
        == collect_sorted_tuples(before.read(table))
        for table in (FACTS, NOTES)
    )


def test_publish_overwrites_previous_outputs(spark, store):
    store.publish({"numbers": spark.range(5)})
    store.publish({"numbers": spark.range(2).withColumn("text", lit("new"))})
    assert collect_sorted_tuples(store.read("numbers")) == [(0, "new"), (1, "new")]


def test_lease_rejects_other_writers_until_released(spark, store, store_dir):
    other_writer = Store(spark, store_dir)
    with pytest.raises(ZeroDivisionError), store.exclusive():
        commit_metadata_update(store)
        with pytest.raises(StoreBusy):
            commit_metadata_update(other_writer)
        with pytest.raises(StoreBusy), other_writer.exclusive():
            pass
        raise ZeroDivisionError
    commit_metadata_update(other_writer)


def test_lease_takeover_rejects_writes_from_previous_holder(spark, store, store_dir):
    other_writer = Store(spark, store_dir)
    with store.exclusive():
        with other_writer.exclusive(take_over=True):
            commit_metadata_update(other_writer)
        with pytest.raises(StoreBusy):
            commit_metadata_update(store)


def test_active_job_renews_lease_and_keeps_open_transaction(
    spark, store, store_dir, settings
):
    settings({"spark.trilane.leaseSeconds": "3"})
    with store.exclusive(), store.transaction() as txn:
        txn.notes["slow"] = True
        time.sleep(5)
        with pytest.raises(StoreBusy):
            commit_metadata_update(Store(spark, store_dir))
    assert store.snapshot().notes == {"slow": True}


def test_expired_lease_allows_other_writers(spark, store, store_dir, settings):
    settings({"spark.trilane.leaseSeconds": "-1"})
    with store.exclusive():
        commit_metadata_update(Store(spark, store_dir))
