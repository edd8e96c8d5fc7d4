"""Ingest road API responses into the highways, runs, warnings and sightings tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    when,
    xxhash64,
    zeroifnull,
)

from trilane.operators.constraints import require_unique
from trilane.operators.keyed import first_per_key, new_surrogate_keys
from trilane.plans.loading import create_missing_tables, claim_new_files
from trilane.plans.road.store import (
    FAILED_RESPONSES,
    HIGHWAYS,
    REJECTED_EVENTS,
    ROAD_TABLES,
    RUNS,
    SIGHTINGS,
    STORE_NAME,
    WARNING_ORIGINS,
    WARNINGS,
    RoadTables,
)
from trilane.session import run_concurrently
from trilane.sources.road_documents import (
    DELIVERY_ORDER,
    EVENT_TYPES,
    LIST_SERVICE,
    flatten_events,
    has_failed,
    parse_documents,
)
from trilane.sources.scratch import checkpoint, checkpoint_with_metrics
from trilane.sources.store import Store, Table, Transaction, open_store
from trilane.sources.tables import read_for_parsing, read_table


def get_or_create_ids(
    txn: Transaction,
    table: Table,
    child_table: Table,
    natural_keys: DataFrame,
    rank_by: Column,
) -> DataFrame:
    """Insert missing ``natural_keys`` into a dimension table and return the full dimension.

    New surrogate keys also skip ids referenced by imported ``child_table`` rows. Otherwise an
    orphaned row whose parent was missing from an export would reference an unrelated new row.
    """
    (id_column,) = table.key
    max_id_key = f"highest_{id_column}"
    stored = txn.read(table)
    used_ids = stored.select(id_column)
    if max_id_key not in txn.notes:
        used_ids = used_ids.union(txn.read(child_table).select(id_column))
    max_id = max(
        used_ids.agg(F.max(id_column)).first()[0] or 0, txn.notes.get(max_id_key, 0)
    )
    if child_table.name in txn.table_names():
        txn.notes[max_id_key] = max_id
    txn.append(
        table, new_surrogate_keys(stored, natural_keys, id_column, max_id, rank_by)
    )
    return txn.read(table)


def register_highways(txn: Transaction, names: DataFrame) -> DataFrame:
    """Assign a stable surrogate key to each ``highway_name``."""
    return get_or_create_ids(txn, HIGHWAYS, WARNINGS, names, xxhash64("highway_name"))


def register_runs(txn: Transaction, timestamps: DataFrame) -> DataFrame:
    """Assign a surrogate key to each ``run_at``, in chronological order within a load."""
    return get_or_create_ids(txn, RUNS, SIGHTINGS, timestamps, col("run_at"))


def extract_highway_names(documents: DataFrame) -> DataFrame:
    """Extract highway names from the road lists or request keys of readable responses."""
    requested = when(col("service").isin(*EVENT_TYPES), array("request_key"))
    names = explode(coalesce("roads", requested))
    return documents.filter("readable").select(names.alias("highway_name"))


def upsert_warnings(txn: Transaction, accepted: DataFrame, highways: DataFrame) -> None:
    """Insert each new warning using the values of its earliest event.

    An existing warning is updated only when an earlier response containing it arrives late.
    """
    first_events = first_per_key(accepted, ["warning_id"], *DELIVERY_ORDER).join(
        highways, "highway_name"
    )
    batch_origins = accepted.groupBy("warning_id").agg(
        F.min("response_id").alias("response_id")
    )
    if txn.folders(WARNING_ORIGINS.name):
        stored_origins = txn.met_again(WARNING_ORIGINS, accepted).toDF(
            "warning_id", "origin"
        )
        late_arrivals, metrics = checkpoint_with_metrics(
            batch_origins.join(stored_origins, "warning_id").filter(
                "response_id < origin"
            ),
            rows=count("*"),
        )
        if metrics["rows"]:
            txn.upsert(
                WARNINGS, first_events.join(late_arrivals, "warning_id", "left_semi")
            )
            txn.upsert(WARNING_ORIGINS, late_arrivals)
    existing = txn.met_again(WARNINGS, accepted)
    run_concurrently(
        txn.spark,
        lambda: txn.append(
            WARNINGS, first_events.join(existing, "warning_id", "left_anti")
        ),
        lambda: txn.append(
            WARNING_ORIGINS, batch_origins.join(existing, "warning_id", "left_anti")
        ),
    )


def load_roads(
    store: Store, responses: DataFrame, refuse_repeats: bool = False
) -> None:
    """Load the unprocessed files of ``responses`` in a single commit, parent tables first.

    Failed responses and incomplete events go to quarantine tables. Duplicate events within a run
    produce a single sighting, or fail the load if ``refuse_repeats`` is set.
    """
    with store.transaction() as txn:
        new_responses = claim_new_files(txn, responses, "responses")
        if new_responses is None:
            return
        documents = parse_documents(new_responses).withColumns(
            {"failed": has_failed(), "payload": when(has_failed(), col("payload"))}
        )
        parsed = checkpoint(flatten_events(documents, keep_empty=True))
        accepted = parsed.filter("accepted")
        rejected = parsed.filter(col("event_index").isNotNull() & ~col("accepted"))
        if refuse_repeats:
            require_unique(accepted, ["run_at", "warning_id"])
        highways, runs, *_ = run_concurrently(
            store.spark,
            lambda: register_highways(txn, extract_highway_names(parsed)),
            lambda: register_runs(txn, parsed.select("run_at")),
            lambda: txn.insert_absent(FAILED_RESPONSES, parsed.filter("failed")),
            lambda: txn.insert_absent(REJECTED_EVENTS, rejected),
        )
        upsert_warnings(txn, accepted, highways)
        sightings = accepted.select("warning_id", "run_at").distinct()
        txn.insert_absent(SIGHTINGS, sightings.join(runs, "run_at"))


def load_landed_roads(
    store: Store, data_dir: str, refuse_repeats: bool = False
) -> None:
    """Create any missing road tables and load the API responses from ``data_dir``."""
    create_missing_tables(store, data_dir, *ROAD_TABLES)
    load_roads(
        store, read_for_parsing(store.spark, data_dir, "api_responses"), refuse_repeats
    )


def summarize_warnings(roads: RoadTables) -> DataFrame:
    """Return each warning with its highway name and the number of runs that listed it."""
    sighting_counts = roads.sightings.groupBy("warning_id").agg(
        count("*").alias("n_sightings")
    )
    return (
        roads.warnings.join(roads.highways, "highway_id", "left")
        .join(sighting_counts, "warning_id", "left")
        .select(
            "warning_id",
            "highway_name",
            "title",
            "description",
            "event_type",
            "latitude",
            "longitude",
            zeroifnull("n_sightings").alias("n_sightings"),
        )
    )


def road_ingest(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    refuse_repeats: bool = False,
) -> DataFrame:
    """Load road lists, warnings and roadworks, and return every stored warning."""
    store = open_store(spark, store_dir, STORE_NAME)
    load_landed_roads(store, data_dir, refuse_repeats)
    return summarize_warnings(RoadTables.stored(store.snapshot()))


def assign_highway_ids(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Get or create an id for every listed road; ``stored_id`` is null for new roads."""
    store = open_store(spark, store_dir, STORE_NAME)
    create_missing_tables(store, data_dir, HIGHWAYS)
    listed = checkpoint(
        parse_documents(read_table(spark, data_dir, "api_responses"), (LIST_SERVICE,))
        .select("run_at", explode("roads").alias("highway_name"))
        .groupBy("highway_name")
        .agg(F.min("run_at").alias("first_listed_at"))
    )
    with store.transaction() as txn:
        existing = txn.read(HIGHWAYS).withColumnRenamed("highway_id", "stored_id")
        highways = register_highways(txn, listed.select("highway_name"))
    return highways.join(existing, "highway_name", "left").join(
        listed, "highway_name", "left"
    )
