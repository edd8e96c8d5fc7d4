"""Shared helpers for incremental loads: table initialization and processed-file tracking."""

from __future__ import annotations

import re
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from trilane.session import run_concurrently
from trilane.sources.store import Store, Table, Transaction
from trilane.sources.tables import has_table, read_table

# Size and modification time are part of the key to detect files overwritten at the same path.
_FILE_SCHEMA = "file_path STRING, file_size BIGINT, file_modification_time TIMESTAMP"
_FILE_KEY = ("file_path", "file_size", "file_modification_time")


def create_missing_tables(store: Store, data_dir: str, *tables: Table) -> None:
    """Create missing tables, seeding each from its export in ``data_dir`` if one exists."""
    spark = store.spark
    existing = store.snapshot().table_names()
    missing = [table for table in tables if table.name not in existing]
    if not missing:
        return

    def create_table(txn: Transaction, table: Table) -> None:
        has_export = has_table(spark, data_dir, table.name)
        txn.create(
            table, read_table(spark, data_dir, table.name) if has_export else None
        )

    with store.transaction() as txn:
        run_concurrently(
            spark, *(partial(create_table, txn, table) for table in missing)
        )


def claim_new_files(
    txn: Transaction, feed_df: DataFrame, consumer: str
) -> DataFrame | None:
    """Return the rows of files ``consumer`` has not processed, or ``None`` if no files are new.

    Processed files are tracked in ``<consumer>_files``, which commits in the same transaction as
    their rows. Files can therefore arrive in any order, and only new files are scanned. Modified
    files are read again, so the load must handle reprocessing.
    """
    paths = [
        re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(uri)) for uri in feed_df.inputFiles()
    ]
    if not paths:
        return None
    files = txn.spark.read.format("binaryFile").load(paths).select("_metadata.*")
    file_log = Table(f"{consumer}_files", _FILE_SCHEMA, _FILE_KEY)
    new_files_df = files.select(*_FILE_KEY).join(
        txn.read(file_log), list(_FILE_KEY), "left_anti"
    )
    new_files = new_files_df.toArrow()
    if not len(new_files):
        return None
    txn.append(file_log, txn.spark.createDataFrame(new_files).coalesce(1))
    if len(new_files) == len(paths):
        return feed_df
    return feed_df.filter(
        col("_metadata.file_path").isin(new_files["file_path"].to_pylist())
    )
