"""Distinct aircraft counts per ten-minute bucket."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_distinct,
    desc,
    inline,
    lag,
    lit,
    max_by,
    row_number,
    struct,
    unix_seconds,
)

from trilane.functions.times import time_text
from trilane.operators.ranking import time_slot_window
from trilane.plans.air.states import bucket_start, located_states, read_states

# Buckets at or below this count hold only stray records or a broken snapshot, and are filtered out.
BUSY_THRESHOLD = 100
HEADLINE_TIME_FORMAT = "dd-MM-yyyy HH:mm:ss"


def busy_buckets(states: DataFrame, threshold: int = BUSY_THRESHOLD) -> DataFrame:
    """Return the buckets with more than ``threshold`` distinct aircraft.

    Duplicate states do not affect a distinct count, so no deduplication is needed.
    """
    return (
        located_states(states)
        .groupBy(bucket_start())
        .agg(count_distinct("icao24").alias("n_aircraft"))
        .filter(col("n_aircraft") > threshold)
    )


def _busiest_first_window() -> WindowSpec:
    return time_slot_window(desc("n_aircraft"), "bucket_start")


def count_series(buckets: DataFrame) -> DataFrame:
    """Rank the buckets by descending aircraft count."""
    return buckets.withColumn(
        "busy_rank", row_number().over(_busiest_first_window()).cast("bigint")
    )


def count_headline(buckets: DataFrame) -> DataFrame:
    """Return the 'peak' and 'latest' buckets with a UTC time label, or no rows for empty input."""

    def select_top_bucket(label: str, *order_by: Column | str) -> Column:
        row = struct(lit(label).alias("pick"), "bucket_start", "n_aircraft")
        return max_by(row, struct(*order_by))

    headlines = array(
        select_top_bucket("peak", "n_aircraft", -unix_seconds("bucket_start")),
        select_top_bucket("latest", "bucket_start"),
    )
    return (
        buckets.agg(array_compact(headlines).alias("picks"))
        .select(inline("picks"))
        .withColumn("time_text", time_text("bucket_start", HEADLINE_TIME_FORMAT, "UTC"))
    )


def count_change(buckets: DataFrame) -> DataFrame:
    """Add the count difference from the previous bucket, in rank order and in time order."""
    count = col("n_aircraft")
    previous_count = lag("n_aircraft")
    return buckets.withColumns(
        {
            "change_by_rank": count - previous_count.over(_busiest_first_window()),
            "change_by_time": count
            - previous_count.over(time_slot_window("bucket_start")),
        }
    )


def air_count_series(
    spark: SparkSession, data_dir: str, threshold: int = BUSY_THRESHOLD
) -> DataFrame:
    """Count distinct aircraft per ten-minute bucket and rank the buckets above the threshold."""
    return count_series(busy_buckets(read_states(spark, data_dir), threshold))


def air_count_headline(
    spark: SparkSession, data_dir: str, threshold: int = BUSY_THRESHOLD
) -> DataFrame:
    """Return the aircraft count and time of the peak and latest buckets above the threshold."""
    return count_headline(busy_buckets(read_states(spark, data_dir), threshold))


def air_count_change(
    spark: SparkSession, data_dir: str, threshold: int = BUSY_THRESHOLD
) -> DataFrame:
    """Return each busy bucket's count difference from the previous one, by rank and by time."""
    return count_change(busy_buckets(read_states(spark, data_dir), threshold))
