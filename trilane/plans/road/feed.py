"""Road feed queries: event parsing, change tracking and run validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_except,
    array_size,
    col,
    count,
    count_if,
    desc,
    lit,
    regexp_substr,
    size,
    struct,
    when,
    zeroifnull,
)

from trilane.functions.text import restore_line_breaks
from trilane.operators.keyed import first_per_key
from trilane.operators.ordered import KeyedOrder, next_row
from trilane.plans.road.store import WARNINGS, read_road_tables
from trilane.sources.road_documents import (
    CONTENT_COLUMNS,
    DELIVERY_ORDER,
    HTTP_OK,
    LIST_SERVICE,
    flatten_events,
    has_failed,
    parse_documents,
    parse_events,
)
from trilane.sources.scratch import checkpoint_with_metrics
from trilane.sources.tables import read_for_parsing, read_table

MAIN_ROADS = tuple(f"A{number}" for number in range(1, 10))

_WHOLE_MINUTES = r"\A[0-9]{1,6}\z"


def check_road_lists(
    responses: DataFrame, required: tuple[str, ...] = MAIN_ROADS
) -> DataFrame:
    """Validate each road list's HTTP status, schema and coverage of the required roads."""
    missing_roads = array_except(lit(sorted(required)), "roads")
    validation_status = (
        when(col("http_status") != HTTP_OK, "http_error")
        .when(col("roads").isNull(), "bad_document")
        .when(size(missing_roads) > 0, "missing_roads")
        .otherwise("ok")
    )
    return parse_documents(responses, (LIST_SERVICE,)).select(
        "response_id",
        "run_at",
        validation_status.alias("verdict"),
        array_size(array_distinct(array_compact("roads"))).alias("n_roads"),
        missing_roads.alias("missing_roads"),
    )


def validate_runs(responses: DataFrame) -> DataFrame:
    """Count the validation errors in each run that would fail a strict load."""
    documents = parse_documents(responses).withColumn("failed", has_failed())
    is_event = col("event_index").isNotNull()
    conditions = {
        "n_responses": zeroifnull("event_index") == 0,
        "n_failed": col("failed"),
        "n_events": is_event,
        "n_rejected": is_event & ~col("accepted"),
    }
    # Aggregate by accepted id first to detect duplicates without parsing the documents twice.
    counts_by_id = (
        flatten_events(documents, keep_empty=True)
        .groupBy(
            "run_at", when(col("accepted"), col("warning_id")).alias("accepted_id")
        )
        .agg(
            *(count_if(condition).alias(name) for name, condition in conditions.items())
        )
    )
    is_duplicate = col("accepted_id").isNotNull() & (col("n_events") > 1)
    counts_by_run = counts_by_id.groupBy("run_at").agg(
        *(F.sum(name).alias(name) for name in conditions),
        count_if(is_duplicate).alias("n_repeated_ids"),
    )
    n_errors = col("n_failed") + col("n_rejected") + col("n_repeated_ids")
    return counts_by_run.withColumn("loadable", n_errors == 0)


def event_revisions(events: DataFrame, warnings: DataFrame) -> DataFrame:
    """Return each event's change count, latest content and whether its stored row is stale."""
    accepted, metrics = checkpoint_with_metrics(
        events.filter("accepted").select(
            "warning_id", *DELIVERY_ORDER, *CONTENT_COLUMNS
        ),
        rows=count("*"),
    )
    order = KeyedOrder.fit(
        accepted, "warning_id", *DELIVERY_ORDER, n_rows=metrics["rows"]
    )
    content = struct(*CONTENT_COLUMNS)
    next_content = col("successor")
    latest = (
        order.scan(accepted, successor=next_row(*CONTENT_COLUMNS))
        .filter(~next_content.eqNullSafe(content))
        .groupBy("warning_id")
        .agg(
            count(next_content).alias("n_changes"),
            F.max(when(next_content.isNull(), content)).alias("content"),
        )
    )
    stored = warnings.withColumn("description", restore_line_breaks("description"))
    return latest.join(
        stored.select("warning_id", content.alias("stored")), "warning_id", "left"
    ).select(
        "warning_id",
        "n_changes",
        "content.*",
        (col("content") != col("stored")).alias("stored_is_stale"),
    )


def delays_by_highway(events: DataFrame) -> DataFrame:
    """Aggregate blockages and delays per run and highway, using each event's latest record."""
    delays = events.filter(col("warning_id").isNotNull()).select(
        "run_at",
        "highway_name",
        "warning_id",
        *DELIVERY_ORDER,
        (col("blocked_text") == "true").alias("blocked"),
        regexp_substr("delay_text", lit(_WHOLE_MINUTES)).cast("int").alias("minutes"),
    )
    latest_first = map(desc, DELIVERY_ORDER)
    return (
        first_per_key(delays, ["warning_id", "run_at", "highway_name"], *latest_first)
        .groupBy("run_at", "highway_name")
        .agg(
            count("*").alias("n_events"),
            count_if("blocked").alias("n_blocked"),
            count("minutes").alias("n_delayed"),
            zeroifnull(F.sum("minutes")).alias("total_delay_minutes"),
            F.max("minutes").alias("max_delay_minutes"),
        )
    )


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_events(read_for_parsing(spark, data_dir, "api_responses"))


def road_event_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all warnings and roadworks in the feed into typed rows, flagging invalid ones."""
    return _read_events(spark, data_dir).select(
        *DELIVERY_ORDER,
        "run_at",
        "highway_name",
        "event_type",
        "warning_id",
        *CONTENT_COLUMNS,
        "accepted",
    )


def road_list_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each landed road list for an OK status, a valid schema and the roads A1 to A9."""
    return check_road_lists(read_table(spark, data_dir, "api_responses"))


def road_run_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each road run for failed responses, invalid events and duplicate event ids."""
    return validate_runs(read_for_parsing(spark, data_dir, "api_responses"))


def road_event_revisions(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Summarize road event revisions in the feed and flag stale stored warnings."""
    (warnings,) = read_road_tables(spark, data_dir, WARNINGS, store_dir=store_dir)
    return event_revisions(_read_events(spark, data_dir), warnings)


def road_delay_by_highway(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate reported delays and blockages per highway and run."""
    return delays_by_highway(_read_events(spark, data_dir))
