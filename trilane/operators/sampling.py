"""Deterministic sampling that depends on a seed and the data, not on row order or task retries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lit, row_number, xxhash64

_ESTIMATE_FRACTION = 1 / 128


def lot(id_columns: Sequence[str], seed: int = 0) -> Column:
    """Return a seeded 64-bit hash of ``id_columns``, for use as a pseudorandom sampling key."""
    return xxhash64(lit(seed).cast("bigint"), *id_columns)


def hash_sample(df: DataFrame, id_columns: Sequence[str], fraction: float) -> DataFrame:
    """Sample approximately ``fraction`` of the rows by hashing ``id_columns``.

    Unlike ``DataFrame.sample``, this is an ordinary filter, which Catalyst pushes below an
    aggregation on the same columns. Sampling after deduplication thus deduplicates only the sample.
    """
    return (
        df
        if fraction >= 1
        else df.filter(lot(id_columns) < int((fraction - 0.5) * 2**64))
    )


def estimate_row_count(df: DataFrame, id_columns: Sequence[str]) -> int:
    """Estimate the row count from a sample, accurately enough for task sizing."""
    return int(
        hash_sample(df, id_columns, _ESTIMATE_FRACTION).count() / _ESTIMATE_FRACTION
    )


def sample_one_row(df: DataFrame, id_columns: Sequence[str], seed: int) -> DataFrame:
    """Sample one row uniformly at random. Each task emits only its row with the lowest hash."""
    return df.orderBy(lot(id_columns, seed), *id_columns).limit(1)


def sample_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    id_columns: Sequence[str],
    sample_size: int,
    seed: int,
) -> DataFrame:
    """Sample exactly ``sample_size`` rows per group, or all rows of a smaller group.

    Spark applies a rank limit of up to 1000 in every task before the shuffle, so a large group
    shuffles at most ``sample_size`` rows per task.
    """
    window = Window.partitionBy(*group_by).orderBy(lot(id_columns, seed), *id_columns)
    ranked = df.withColumn("draw", row_number().over(window))
    return ranked.filter(col("draw") <= sample_size).drop("draw")
