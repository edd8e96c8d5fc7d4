"""Atomic writes to Parquet tables.

Spark writes every change to a new folder. A versioned commit file then lists the folders that make
up each table, so multi-table changes are atomic and readers never see a partial load::

    STORE/commits/0000000007.json
    STORE/ship_positions/<write id>/part=2025-10-26/*.parquet

Nothing is overwritten or deleted; ``Store.unused_folders`` lists what can be cleaned up.
"""

from __future__ import annotations

import json
import threading
import time
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from trilane.session import run_concurrently
from trilane.settings import LEASE_SECONDS
from trilane.sources.files import Folder
from trilane.sources.scratch import (
    SizedFrame,
    checkpoint,
    checkpoint_with_size,
    new_folder,
)
from trilane.sources.tables import empty_frame, has_table, read_table

_UNPARTITIONED = "all"

Merge = Callable[[DataFrame, DataFrame], DataFrame]


class StoreBusy(RuntimeError):
    """Raised when another job is writing to the same store."""


@dataclass(frozen=True)
class Table:
    """A table definition. ``partition`` builds the partition column, which must be non-null."""

    name: str
    schema: str
    key: tuple[str, ...] = ()
    partition: Callable[[], Column] | None = None

    def part(self) -> Column:
        """Return the partition expression, aliased as ``part``."""
        return (self.partition() if self.partition else lit(_UNPARTITIONED)).alias(
            "part"
        )

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Return the names of the partitions that ``rows`` belong to."""
        return _collect_partition_names(rows.select(self.part()))


class Snapshot:
    """A store's tables and job metadata (``notes``) as of a given commit."""

    def __init__(self, spark: SparkSession, folder: Folder, version: int):
        self.spark = spark
        self.version = version
        self._folder = folder
        manifest = (
            json.loads(folder.read_text(_commit_path(version))) if version else {}
        )
        self._tables: dict[str, dict] = manifest.get("tables", {})
        self.notes: dict[str, Any] = manifest.get("notes", {})

    def table_names(self) -> list[str]:
        """List the names of all tables in the snapshot."""
        return sorted(self._tables)

    def partitions(self, name: str) -> list[str]:
        """List a table's non-empty partitions."""
        return sorted(self._tables.get(name, {}).get("partitions", {}))

    def folders(
        self, name: str, partitions: Collection[str] | None = None
    ) -> list[str]:
        """List a table's data folders, relative to the store root.

        A partially rewritten folder is listed as its remaining files.
        """
        by_part = self._tables.get(name, {}).get("partitions", {})
        parts = (
            by_part
            if partitions is None
            else [part for part in by_part if part in partitions]
        )
        return [folder for part in parts for folder in by_part[part]]

    def read(
        self, table: Table | str, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read a table or selected partitions. A ``Table`` not yet created reads as empty."""
        if isinstance(table, str):
            table = Table(table, self._tables[table]["schema"])
        return self._read_folders(table, self.folders(table.name, partitions))

    def _read_folders(self, table: Table, folders: list[str]) -> DataFrame:
        if not folders:
            return empty_frame(self.spark, table.schema)
        return self.spark.read.schema(table.schema).parquet(
            *map(self._folder.path, folders)
        )


class Transaction(Snapshot):
    """Pending changes to a store, visible only within the transaction until it commits."""

    def create(self, table: Table, rows: DataFrame | None = None) -> None:
        """Create a table if it does not exist. Columns missing from ``rows`` are set to null."""
        if table.name not in self._tables:
            self._declare(table)
            if rows is not None:
                self.append(table, rows.to(StructType.fromDDL(table.schema)))

    def append(self, table: Table, rows: DataFrame) -> DataFrame:
        """Append rows to a table and return them, read back from the written files."""
        existing = set(self.folders(table.name))
        self.replace(table, rows, partitions=())
        return self._read_folders(
            table, [f for f in self.folders(table.name) if f not in existing]
        )

    def replace(
        self, table: Table, rows: DataFrame, partitions: Collection[str] | None = None
    ) -> None:
        """Drop the given partitions (all by default) from a table and append ``rows``."""
        new_folders = self._write(table, rows)
        folders_by_part = self._declare(table)
        for part in list(folders_by_part if partitions is None else partitions):
            folders_by_part.pop(part, None)
        for part, folder in new_folders.items():
            folders_by_part.setdefault(part, []).append(folder)

    def insert_absent(self, table: Table, rows: DataFrame) -> DataFrame:
        """Insert only rows with new keys (first write wins). ``rows`` must be unique by key."""
        if self.folders(table.name):
            rows = rows.join(self.met_again(table, rows), list(table.key), "left_anti")
        return self.append(table, rows)

    def upsert(self, table: Table, rows: DataFrame, merge: Merge | None = None) -> None:
        """Upsert by key. Last write wins, unless ``merge(existing, rows)`` resolves conflicts.

        For a partitioned table, only files containing a matching key are rewritten, and ``merge``
        receives only the existing rows that match. An incoming row whose key matches no other row
        may bypass ``merge``, so ``merge`` must leave such rows unchanged. Unpartitioned and empty
        tables are merged in full.
        """
        key = list(table.key)
        if table.partition is None or not self.folders(table.name):
            existing_df = self.read(table)
            if merge is not None:
                self.replace(table, merge(existing_df, rows))
            else:
                unchanged_df = existing_df.join(rows, key, "left_anti")
                self.replace(
                    table, unchanged_df.unionByName(rows.select(existing_df.columns))
                )
            return

        batch_keys, pruned_df = self._neighbourhood(
            table, rows.groupBy(*key, table.part()).count()
        )
        key_files_df = pruned_df.select(*key, "_metadata.file_path")
        matched_df = checkpoint(
            key_files_df.join(batch_keys.hinted(), key, "left_semi")
        )
        stale_files = [
            _relative_file_path(path)
            for (path,) in matched_df.select("file_path").distinct().collect()
        ]
        # Only keys with multiple rows need conflict resolution, usually a small share of the batch.
        duplicates_df = batch_keys.frame.filter(col("count") > 1)
        conflict_keys = checkpoint_with_size(
            matched_df.select(key).union(duplicates_df.select(key)).distinct()
        )
        existing_df = self._read_folders(table, stale_files)
        merged_df = (
            _merge_conflicting_keys(existing_df, rows, conflict_keys, merge)
            if merge
            else rows
        )
        unchanged_df = existing_df.join(conflict_keys.hinted(), key, "left_anti")
        self.append(
            table, unchanged_df.unionByName(merged_df.select(existing_df.columns))
        )
        self._drop_files(table, stale_files)

    def met_again(self, table: Table, rows: DataFrame) -> DataFrame:
        """Return the existing rows whose key appears in ``rows``."""
        keys_df = rows.select(*table.key, table.part()).distinct()
        batch_keys, pruned_df = self._neighbourhood(table, keys_df)
        return pruned_df.join(batch_keys.hinted(), list(table.key), "left_semi")

    def commit(self) -> None:
        """Commit the transaction. Raise ``StoreBusy`` if another writer committed first."""
        manifest = json.dumps({"tables": self._tables, "notes": self.notes}, indent=1)
        try:
            self._folder.create_text(_commit_path(self.version + 1), manifest)
        except FileExistsError as error:
            raise StoreBusy(
                f"{self._folder.location} changed during the write"
            ) from error

    def _declare(self, table: Table) -> dict[str, list[str]]:
        """Register a table's schema and return its mutable partition-to-folders mapping."""
        entry = self._tables.setdefault(table.name, {"partitions": {}})
        entry["schema"] = " ".join(table.schema.split())
        return entry["partitions"]

    def _neighbourhood(
        self, table: Table, keys: DataFrame
    ) -> tuple[SizedFrame, DataFrame]:
        """Return the checkpointed ``keys`` and the table pruned to their partitions.

        ``keys`` must be distinct and include ``part``. For a typical batch the keys are small
        enough to broadcast, which avoids shuffling the existing rows.
        """
        batch_keys = checkpoint_with_size(keys)
        pruned_df = self.read(
            table,
            _collect_partition_names(batch_keys.frame) if table.partition else None,
        )
        return batch_keys, pruned_df

    def _drop_files(self, table: Table, files: list[str]) -> None:
        """Remove files from the manifest, listing their folders' remaining files individually."""
        for file in files:
            folder = file.rpartition("/")[0]
            paths = self._declare(table)[folder.rpartition("/part=")[2]]
            if folder in paths:
                paths.remove(folder)
                paths += [f"{folder}/{name}" for name in self._folder.names(folder)]
            paths.remove(file)

    def _write(self, table: Table, rows: DataFrame) -> dict[str, str]:
        target = f"{table.name}/{uuid.uuid4().hex}"
        schema = StructType.fromDDL(table.schema)
        rows = rows.select(schema.names).to(schema).select("*", table.part())
        if table.partition is not None:
            # Rebalancing gives a small partition one file and spreads a large one over many tasks.
            rows = rows.hint("rebalance", "part").sortWithinPartitions(
                "part", *table.key
            )
        rows.write.parquet(self._folder.path(target), partitionBy="part")
        return {
            name.removeprefix("part="): f"{target}/{name}"
            for name in self._folder.names(target)
            if name.startswith("part=")
        }


class Store:
    """A directory of tables that share a commit log and can be updated together atomically."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.folder = Folder(spark, location)
        self._lease_holder: str | None = None

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at ``version``, defaulting to the latest commit."""
        return Snapshot(
            self.spark, self.folder, self._newest() if version is None else version
        )

    def read(self, table: Table | str) -> DataFrame:
        """Read a table as of the latest commit."""
        return self.snapshot().read(table)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that commits on exit, or is discarded if the block raises."""
        txn = Transaction(self.spark, self.folder, self._newest())
        self._check_lease(txn)
        yield txn
        txn.commit()

    def publish(self, outputs: Mapping[str, DataFrame]) -> Snapshot:
        """Atomically overwrite a set of output tables."""
        with self.transaction() as txn:
            writes = (
                partial(
                    txn.replace, Table(name, rows.schema.toNullable().toDDL()), rows
                )
                for name, rows in outputs.items()
            )
            run_concurrently(self.spark, *writes)
        return txn

    @contextmanager
    def exclusive(self, take_over: bool = False) -> Iterator[None]:
        """Hold an exclusive write lease for the duration of the block.

        The lease is renewed while the job is alive and expires within ``LEASE_SECONDS`` if it
        dies. ``take_over`` revokes an existing lease immediately. This is safe: if the previous
        holder is still running, its next commit is rejected.
        """
        acquire_txn = Transaction(self.spark, self.folder, self._newest())
        if not take_over:
            self._check_lease(acquire_txn)
        holder = uuid.uuid4().hex
        ttl = LEASE_SECONDS.of(self.spark)
        acquire_txn.notes["lease"] = {"holder": holder, "until": time.time() + ttl}
        acquire_txn.commit()
        self._lease_holder = holder
        stopped = threading.Event()
        heartbeat = threading.Thread(
            target=self._renew, args=(holder, ttl, stopped), daemon=True
        )
        heartbeat.start()
        try:
            yield
        finally:
            stopped.set()
            heartbeat.join()
            self._lease_holder = None
            release_txn = Transaction(self.spark, self.folder, self._newest())
            if release_txn.notes.pop("lease", {}).get("holder") == holder:
                release_txn.commit()

    def compact(self, min_folders: int = 2) -> None:
        """Compact each partition with at least ``min_folders`` data paths into larger files."""
        with self.transaction() as txn:
            for name in txn.table_names():
                for part in txn.partitions(name):
                    if len(txn.folders(name, [part])) >= min_folders:
                        rows = txn.read(name, [part])
                        table = Table(
                            name, rows.schema.toDDL(), partition=partial(lit, part)
                        )
                        txn.replace(table, rows, [part])

    def unused_folders(self) -> list[str]:
        """List folders not referenced by the latest commit: replaced data and failed writes."""
        snapshot = self.snapshot()
        unused = []
        for name in filter(self.folder.exists, snapshot.table_names()):
            used = {"/".join(path.split("/")[:3]) for path in snapshot.folders(name)}
            for write_dir in (f"{name}/{entry}" for entry in self.folder.names(name)):
                parts = [
                    entry
                    for entry in self.folder.names(write_dir)
                    if entry.startswith("part=")
                ]
                folders = [f"{write_dir}/{part}" for part in parts] or [write_dir]
                unused += [
                    self.folder.path(folder) for folder in folders if folder not in used
                ]
        return unused

    def _renew(self, holder: str, ttl: int, stopped: threading.Event) -> None:
        """Renew the lease periodically by writing a marker file named after the new expiry time.

        Renewing through a commit would invalidate any open transaction.
        """
        while not stopped.wait(max(ttl, 1) / 3):
            self.folder.create_text(
                f"leases/{holder}/{time.time() + ttl:.3f}.until", ""
            )

    def _lease_end(self, lease: dict[str, Any]) -> float:
        renewals_dir = f"leases/{lease['holder']}"
        names = (
            self.folder.names(renewals_dir) if self.folder.exists(renewals_dir) else []
        )
        return max(
            [lease["until"], *(float(name.partition(".until")[0]) for name in names)]
        )

    def _check_lease(self, snapshot: Snapshot) -> None:
        lease = snapshot.notes.get("lease", {"holder": None, "until": 0})
        if lease["holder"] != self._lease_holder:
            if self._lease_holder is not None or self._lease_end(lease) > time.time():
                raise StoreBusy(f"another load is active in {self.folder.location}")

    def _newest(self) -> int:
        """Return the latest commit version.

        Versions are contiguous, so an exponential search finds it without a directory listing.
        """
        version, step = 0, 1
        while self.folder.exists(_commit_path(version + step)):
            version, step = version + step, step * 2
        while step := step // 2:
            if self.folder.exists(_commit_path(version + step)):
                version += step
        return version


def open_store(spark: SparkSession, store_dir: str | None, name: str) -> Store:
    """Open the store ``name`` under ``store_dir``, or a new scratch store if that is unset."""
    return Store(spark, f"{store_dir or new_folder(spark, 'store')}/{name}")


def read_current(
    snapshot: Snapshot,
    table: Table,
    data_dir: str,
    read_fn: Callable[[Snapshot], DataFrame] | None = None,
) -> DataFrame:
    """Read a table from the snapshot, falling back to its export in ``data_dir``.

    If given, ``read_fn`` overrides how the table is read from the snapshot.
    """
    spark = snapshot.spark
    if table.name in snapshot.table_names() or (
        snapshot.version and not has_table(spark, data_dir, table.name)
    ):
        return read_fn(snapshot) if read_fn else snapshot.read(table)
    return read_table(spark, data_dir, table.name)


def get_current_snapshot(
    spark: SparkSession, name: str, data_dir: str, store_dir: str | None
) -> Snapshot:
    """Return the latest snapshot of store ``name``, checking ``store_dir`` and then ``data_dir``.

    The snapshot is empty (version 0) if neither location has a commit.
    """
    snapshot = open_store(spark, store_dir or data_dir, name).snapshot()
    return (
        snapshot
        if snapshot.version or not store_dir
        else open_store(spark, data_dir, name).snapshot()
    )


def _merge_conflicting_keys(
    existing_df: DataFrame, rows: DataFrame, conflict_keys: SizedFrame, merge: Merge
) -> DataFrame:
    """Merge incoming and existing rows for ``conflict_keys``, keeping all other incoming ``rows``.

    Non-conflicting rows skip the merge's shuffle, unless the keys are too large to broadcast and
    separating the rows would itself require a shuffle.
    """
    keys_df = conflict_keys.hinted()
    matched_df = existing_df.join(keys_df, keys_df.columns, "left_semi")
    if not conflict_keys.fits_broadcast:
        return merge(matched_df, rows)
    # Null keys never match existing rows, but the merge groups incoming rows that have them.
    join_condition = [rows[name].eqNullSafe(keys_df[name]) for name in keys_df.columns]
    merged_df = merge(matched_df, rows.join(keys_df, join_condition, "left_semi"))
    inserts_df = rows.join(keys_df, join_condition, "left_anti")
    return inserts_df.select(existing_df.columns).union(
        merged_df.select(existing_df.columns)
    )


def _relative_file_path(file_path: str) -> str:
    """Return the path relative to the store root: ``table/write_id/partition/file``."""
    return "/".join(unquote(file_path).split("/")[-4:])


def _collect_partition_names(rows: DataFrame) -> set[str]:
    partitions_df = rows.select("part").distinct().select(col("part").cast("string"))
    return {name for (name,) in partitions_df.collect()}


def _commit_path(version: int) -> str:
    return f"commits/{version:010d}.json"
