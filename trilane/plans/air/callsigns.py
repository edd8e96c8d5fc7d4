"""SCD Type 2 history of callsign and country per aircraft, which the aircraft table overwrites."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from trilane.operators.joins import lookup_join
from trilane.operators.versions import build_scd2_versions
from trilane.plans.loading import claim_new_files
from trilane.sources.scratch import checkpoint
from trilane.sources.store import Store, Table, Transaction, open_store
from trilane.sources.tables import SCHEMAS, read_table

_OPEN = "open"


def _version_status() -> Column:
    return when(col("valid_to").isNull(), _OPEN).otherwise("closed")


# Only late-arriving states change closed versions, so most loads rewrite just the open partition.
CALLSIGN_HISTORY = Table(
    "callsign_history",
    """icao24 STRING, version_no BIGINT, callsign STRING, origin_country STRING,
    valid_from TIMESTAMP, valid_to TIMESTAMP, n_states BIGINT, state_id BIGINT""",
    key=("icao24", "version_no"),
    partition=_version_status,
)
# Late-arriving states of aircraft whose earlier states have been purged from the feed.
UNVERSIONED_STATES = Table("unplaced_states", SCHEMAS["air_states"], key=("state_id",))


def extend_history(open_versions: DataFrame, states: DataFrame) -> DataFrame:
    """Return the open versions, extended or closed by later states, plus any new versions."""
    new_states = states.filter(col("icao24").isNotNull()).select(
        "icao24",
        "state_id",
        "callsign",
        "origin_country",
        col("fetched_at").alias("valid_from"),
        lit(1).alias("n_states"),
        lit(1).alias("version_no"),
    )
    # Treat each open version as one pre-aggregated row, ordered by the ID of its first state.
    return build_scd2_versions(
        open_versions.drop("valid_to").unionByName(new_states),
        key="icao24",
        arrival="state_id",
        attributes=["callsign", "origin_country"],
        time="valid_from",
        stands_for_rows=col("n_states"),
        stands_for_versions=col("version_no"),
    ).withColumnRenamed("n_rows", "n_states")


def load_callsign_history(store: Store, states: DataFrame) -> None:
    """Incrementally load new ``states`` files into the history. Files may arrive out of order."""
    with store.transaction() as txn:
        new_states = claim_new_files(txn, states, "history")
        if new_states is None:
            return
        min_state_id, max_state_id = new_states.agg(
            F.min("state_id"), F.max("state_id")
        ).first()
        if min_state_id is None:
            return
        high_watermark = txn.notes.get("history_loaded_up_to", min_state_id - 1)
        is_historical = col("state_id") <= high_watermark
        if min_state_id <= high_watermark:
            _rebuild_history(
                txn, new_states.filter(is_historical), states.filter(is_historical)
            )
        open_versions = txn.read(CALLSIGN_HISTORY, [_OPEN])
        updated_versions = extend_history(
            open_versions, new_states.filter(~is_historical)
        )
        txn.replace(CALLSIGN_HISTORY, updated_versions, [_OPEN])
        txn.notes["history_loaded_up_to"] = max(high_watermark, max_state_id)


def _rebuild_history(
    txn: Transaction, late_states: DataFrame, past_states: DataFrame
) -> None:
    """Recompute the versions of the aircraft in ``late_states`` from all their ``past_states``.

    This requires the first state of every stored version. If one has been purged from the feed,
    that aircraft's history is left unchanged and its late states are quarantined and counted.
    """
    history = txn.read(CALLSIGN_HISTORY)
    affected_keys = late_states.select("icao24").dropna().distinct()
    stale = history.join(affected_keys, "icao24", "left_semi")
    purged = checkpoint(
        stale.join(past_states, "state_id", "left_anti").select("icao24").distinct()
    )
    rebuild_keys = checkpoint(affected_keys.join(purged, "icao24", "left_anti"))
    to_replay = lookup_join(
        past_states, rebuild_keys, ["icao24"], "left_semi", spread_by="state_id"
    )
    rebuilt = extend_history(history.limit(0), to_replay)
    unchanged = history.join(rebuild_keys, "icao24", "left_anti")
    txn.replace(CALLSIGN_HISTORY, unchanged.unionByName(rebuilt))
    rejected = txn.insert_absent(
        UNVERSIONED_STATES, late_states.join(purged, "icao24", "left_semi")
    )
    txn.notes["states_unplaced"] = (
        txn.notes.get("states_unplaced", 0) + rejected.count()
    )


def aircraft_callsign_history(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Update and return the SCD Type 2 history of each aircraft's callsign and country."""
    store = open_store(spark, store_dir, "air_history")
    load_callsign_history(store, read_table(spark, data_dir, "air_states"))
    return store.read(CALLSIGN_HISTORY).drop("state_id")
