"""Integrity constraint checks that databases enforce on write but file-based tables do not."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct


class ConstraintViolation(ValueError):
    """Raised when a strict load finds rows that violate a constraint of the target table."""


def find_duplicate_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their row count as ``n_rows``, ignoring keys containing nulls."""
    key_counts = (
        df.dropna(subset=list(key_cols))
        .groupBy(*key_cols)
        .agg(count("*").alias("n_rows"))
    )
    return key_counts.filter(col("n_rows") > 1)


def require_unique(df: DataFrame, key_cols: Sequence[str]) -> None:
    """Raise ``ConstraintViolation`` with an example key if any key is duplicated."""
    duplicate = find_duplicate_keys(df, key_cols).first()
    if duplicate is not None:
        raise ConstraintViolation(f"repeated key: {duplicate.asDict()}")


def orphans(child_df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Return the child rows whose foreign ``key`` has no match in ``parent_df``."""
    return child_df.join(parent_df.select(key), key, "left_anti")


def profile_columns(
    df: DataFrame, invalid_conditions: Mapping[str, Column]
) -> DataFrame:
    """Count rows, nulls and invalid values for several columns in a single scan.

    ``invalid_conditions`` maps each column name to a predicate that is true for invalid values.
    """
    profiles = (
        struct(
            lit(name).alias("column_name"),
            count("*").alias("n_rows"),
            count_if(col(name).isNull()).alias("n_null"),
            count_if(condition).alias("n_invalid"),
        )
        for name, condition in invalid_conditions.items()
    )
    return df.agg(array(*profiles).alias("profiles")).select(inline("profiles"))
