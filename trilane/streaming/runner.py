"""Write a stream to a store with one commit per micro-batch."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from trilane.settings import TRIGGER_SECONDS
from trilane.sources.scratch import checkpoint
from trilane.sources.store import Store, Transaction

# Limit the files per micro-batch so that processing a backlog does not overload the cluster.
FILES_PER_BATCH = 1000


def write_stream_to_store(
    stream: DataFrame,
    store: Store,
    write_batch: Callable[[Transaction, DataFrame], object],
    output_mode: str = "append",
) -> None:
    """Call ``write_batch`` on each micro-batch in a transaction and wait for the query to end.

    ``write_batch`` must be idempotent: if the query stops after the store commits but before
    Spark does, Spark replays that batch on restart.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Checkpoint so the batch and any upstream stateful operators are evaluated exactly once.
        checkpointed_df = checkpoint(batch_df)
        with store.transaction() as changes:
            changes.notes["batch_id"] = batch_id
            write_batch(changes, checkpointed_df)

    interval = TRIGGER_SECONDS.of(store.spark)
    trigger = (
        {"processingTime": f"{interval} seconds"}
        if interval
        else {"availableNow": True}
    )
    query = (
        stream.writeStream.foreachBatch(commit_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", store.folder.path("checkpoint"))
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
