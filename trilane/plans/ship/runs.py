"""Load ship messages in all-or-nothing half-hour runs: one malformed message fails the whole run.

A run's messages may arrive across several loads, in any order. Each load merges its batch into the
run's log entry. The only unrecoverable case is a malformed message for a run that has already been
committed. That load's batch for the run is then quarantined and counted.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    stack,
    unix_seconds,
    when,
    zeroifnull,
)

from trilane.functions.times import (
    MINUTE,
    time_bucket_index,
    time_bucket_start,
    utc_day,
)
from trilane.operators.joins import lookup_join
from trilane.operators.ranking import time_slot_window
from trilane.plans.loading import claim_new_files
from trilane.plans.ship.ingest import open_with_positions
from trilane.plans.ship.store import REPORT_KEY, REPORTS, apply_messages
from trilane.session import run_concurrently
from trilane.sources.scratch import checkpoint, checkpoint_with_metrics
from trilane.sources.ship_messages import (
    BROKEN,
    CORRECTION,
    POSITION,
    is_kind,
    parse_messages,
)
from trilane.sources.store import Store, Table, Transaction
from trilane.sources.tables import SCHEMAS, read_for_parsing

RUN_SECONDS = 30 * MINUTE

RUN_LOG = Table(
    "ship_runs",
    """run_start TIMESTAMP, n_messages BIGINT, succeeded BOOLEAN, n_upserts BIGINT,
    n_corrections BIGINT, n_stored BIGINT, n_added BIGINT""",
    key=("run_start",),
)
PROCESSED_MESSAGES = Table(
    "judged_messages",
    "message_id BIGINT, received_at TIMESTAMP",
    key=("message_id",),
    partition=lambda: utc_day("received_at"),
)
PENDING_MESSAGES = Table("waiting_messages", SCHEMAS["ship_messages"])
REJECTED_MESSAGES = Table("refused_messages", SCHEMAS["ship_messages"])

_COUNT_COLUMNS = ("n_messages", "n_upserts", "n_corrections", "n_added")


def load_strict_runs(
    store: Store, messages: DataFrame, until: datetime | str | None = None
) -> None:
    """Load the unprocessed files of ``messages``, committing positions and run log atomically.

    Messages of runs that have not ended by ``until`` are stored as pending for a later load.
    """
    with store.transaction() as txn:
        due = _dequeue_due_messages(txn, messages, until)
        if due is None:
            return
        parsed = checkpoint(
            parse_messages(due).withColumn("run_start", _run_start("received_at"))
        )
        run_log = txn.read(RUN_LOG)
        batches, metrics = checkpoint_with_metrics(
            _validate_run_batches(parsed, run_log),
            first_run=F.min(unix_seconds("run_start")),
            refused=count_if("refused"),
        )
        if metrics["first_run"] is None:
            return

        def get_run_messages(runs: DataFrame) -> DataFrame:
            # An integer join key uses far less task memory than a timestamp key.
            run_index = time_bucket_index("run_start", RUN_SECONDS).alias("run")
            indexed = parsed.select("*", run_index)
            run_keys = runs.select(run_index)
            return lookup_join(
                indexed, run_keys, ["run"], "left_semi", spread_by="message_id"
            )

        accepted = get_run_messages(batches.filter("succeeded"))
        deltas = _compute_added_deltas(txn, accepted.filter(is_kind(POSITION)), run_log)
        run_concurrently(
            store.spark,
            lambda: apply_messages(txn, accepted),
            lambda: txn.append(PROCESSED_MESSAGES, parsed),
        )
        merged_log = _merge_run_log(run_log, batches.filter("NOT refused"), deltas)
        n_stored = txn.read(REPORTS).count()
        txn.replace(
            RUN_LOG, _with_table_sizes(merged_log, n_stored, metrics["first_run"])
        )
        if metrics["refused"]:
            txn.append(
                REJECTED_MESSAGES,
                get_run_messages(batches.filter("refused")).distinct(),
            )
            txn.notes["messages_refused"] = txn.read(REJECTED_MESSAGES).count()


def _run_start(time: Column | str) -> Column:
    return time_bucket_start(time, RUN_SECONDS)


def _dequeue_due_messages(
    txn: Transaction, messages: DataFrame, until: datetime | str | None
) -> DataFrame | None:
    """Return the new and pending messages of ended runs, excluding those already processed."""
    new_messages = claim_new_files(txn, messages, "runs")
    due = txn.read(PENDING_MESSAGES)
    has_pending = bool(txn.folders(PENDING_MESSAGES.name))
    if new_messages is not None:
        due = new_messages.unionByName(due)
    elif not has_pending:
        return None
    if until is not None or has_pending:
        in_open_run = col("received_at") >= _run_start(lit(until).cast("timestamp"))
        txn.replace(PENDING_MESSAGES, due.filter(in_open_run))
        due = due.filter(~in_open_run.eqNullSafe(True))
    if txn.folders(PROCESSED_MESSAGES.name):
        due = due.join(
            txn.met_again(PROCESSED_MESSAGES, due), "message_id", "left_anti"
        )
    return due


def _validate_run_batches(parsed: DataFrame, run_log: DataFrame) -> DataFrame:
    """Validate each run's new batch, marking it ``refused`` if it would fail a committed run."""
    run_statuses = run_log.select("run_start", col("succeeded").alias("committed"))
    well_formed = col("n_broken") == 0
    committed = col("committed")
    succeeded = well_formed & ~committed.eqNullSafe(False)
    return (
        parsed.select("message_id", "run_start", "kind")
        .distinct()
        .groupBy("run_start")
        .agg(
            count("*").alias("n_messages"),
            *(
                count_if(is_kind(k)).alias(f"n_{k}")
                for k in (BROKEN, POSITION, CORRECTION)
            ),
        )
        .join(run_statuses, "run_start", "left")
        .select(
            "run_start",
            "n_messages",
            succeeded.alias("succeeded"),
            when(succeeded, col(f"n_{POSITION}")).otherwise(0).alias("n_upserts"),
            when(succeeded, col(f"n_{CORRECTION}")).otherwise(0).alias("n_corrections"),
            (~well_formed & committed.eqNullSafe(True)).alias("refused"),
        )
    )


def _compute_added_deltas(
    txn: Transaction, positions: DataFrame, run_log: DataFrame
) -> DataFrame:
    """Return an ``n_added`` delta of 1 per report, for the earliest run that contains its key.

    If the report was previously credited to a later run, that run gets a delta of -1.
    """
    key = list(REPORT_KEY)
    committed_runs = run_log.filter("succeeded").select(
        col("run_start").alias("credited_run")
    )
    existing = txn.met_again(REPORTS, positions).join(
        committed_runs,
        col("created_by").isNotNull()
        & (_run_start("created_at") == col("credited_run")),
        "left",
    )
    is_earlier_run = col("run_start") < col("credited_run")
    earliest_runs = (
        positions.groupBy(key)
        .agg(F.min("run_start").alias("run_start"))
        .join(
            existing.select(*key, "credited_run", lit(True).alias("known")), key, "left"
        )
        .filter(col("known").isNull() | is_earlier_run)
    )
    deltas = stack(lit(2), "run_start", lit(1), "credited_run", lit(-1))
    return earliest_runs.select(deltas.alias("run_start", "n_added")).dropna()


def _merge_run_log(
    run_log: DataFrame, batches: DataFrame, deltas: DataFrame
) -> DataFrame:
    return (
        run_log.unionByName(batches, allowMissingColumns=True)
        .unionByName(deltas, allowMissingColumns=True)
        .groupBy("run_start")
        .agg(
            *(zeroifnull(F.sum(name)).alias(name) for name in _COUNT_COLUMNS),
            bool_and("succeeded").alias("succeeded"),
            F.max("n_stored").alias("n_stored"),
        )
    )


def _with_table_sizes(run_log: DataFrame, n_stored: int, first_run: int) -> DataFrame:
    """Recompute ``n_stored`` from the current row count, working back to the first changed run."""
    added_later = F.sum("n_added").over(time_slot_window(desc("run_start"))) - col(
        "n_added"
    )
    changed = unix_seconds("run_start") >= first_run
    return run_log.withColumn(
        "n_stored", coalesce(when(changed, n_stored - added_later), "n_stored")
    )


def ship_run_commits(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    until: datetime | str | None = None,
) -> DataFrame:
    """Load the vessel messages in all-or-nothing half-hour runs and return the run log.

    If messages are still arriving, pass the current time as ``until`` to load only complete runs.
    """
    store = open_with_positions(spark, data_dir, store_dir)
    load_strict_runs(store, read_for_parsing(spark, data_dir, "ship_messages"), until)
    return store.read(RUN_LOG).drop("n_added")
