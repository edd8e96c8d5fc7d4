"""Deduplication by key and stable surrogate key generation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count, max_by, row_number, struct

from trilane.operators.ranking import with_global_rank
from trilane.sources.scratch import checkpoint_with_metrics


def first_per_key(
    rows: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Return the first row per key, sorted by ``order_by``. Tied rows must be exact duplicates.

    Spark applies the rank limit in every task before the shuffle (a partial ``WindowGroupLimit``),
    so even a heavily skewed key shuffles only one row per task.
    """
    row_num = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("_place", row_num).filter(col("_place") == 1).drop("_place")


def merge_per_key(
    rows: DataFrame, keys: Sequence[str], recency: Column | str, **aggregates: Column
) -> DataFrame:
    """Return the latest row per key by ``recency``, preserving nulls. Supports streaming input.

    ``aggregates`` are computed over all rows of the key and replace or add columns.
    """
    value_columns = [
        name for name in rows.columns if name not in keys and name not in aggregates
    ]
    merged = rows.groupBy(*keys).agg(
        max_by(struct(*value_columns), recency).alias("_winner"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    return merged.select(*keys, "_winner.*", *aggregates)


def new_surrogate_keys(
    existing: DataFrame,
    incoming: DataFrame,
    id_column: str,
    max_id: int,
    rank_by: Column,
) -> DataFrame:
    """Assign surrogate keys to the natural keys in ``incoming`` that are not in ``existing``.

    ``incoming`` must have exactly one column. IDs are consecutive from ``max_id + 1``, ordered by
    the numeric or timestamp expression ``rank_by``.
    """
    (natural_key,) = incoming.columns
    new_keys, metrics = checkpoint_with_metrics(
        incoming.dropna().distinct().join(existing, natural_key, "left_anti"),
        rows=count("*"),
    )
    ranked = with_global_rank(
        new_keys, rank_by, [natural_key], id_column, metrics["rows"]
    )
    return ranked.select((col(id_column) + max_id).alias(id_column), natural_key)
