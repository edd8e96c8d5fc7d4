"""Global ranks, top-k reports, and windows over a series of time slots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number, zeroifnull

from trilane.operators.ordered import KeyedOrder, sum_before


def time_slot_window(*order_by: Column | str) -> WindowSpec:
    """Build an unpartitioned window for a DataFrame with one row per time slot or scheduled run.

    Its size is bounded by the time range, not by traffic volume: a year has 52,560 ten-minute
    slots. For anything that grows with the data, use ``KeyedOrder`` or ``with_global_rank``.
    """
    return Window.orderBy(*order_by)


def with_global_rank(
    df: DataFrame,
    rank_by: Column,
    tiebreakers: Sequence[str],
    rank_column: str,
    n_rows: int | None = None,
) -> DataFrame:
    """Add a 1-based rank by numeric or timestamp ``rank_by``, then by the unique ``tiebreakers``.

    To scale to any input size, all rows are treated as one hot key and ranked in slices rather
    than in a single task.
    """
    keyed = df.withColumns({"_all": lit(0), "_by": rank_by})
    keyed_order = KeyedOrder.fit(keyed, "_all", "_by", *tiebreakers, n_rows=n_rows)
    ranked = keyed_order.scan(keyed, _ahead=sum_before(lit(1)))
    return ranked.select(*df.columns, (col("_ahead") + 1).alias(rank_column))


def top_k(
    df: DataFrame, k: int, order_by: Sequence[Column | str], rank_column: str
) -> DataFrame:
    """Return the top ``k`` rows with a 1-based ``rank_column``. Each task emits at most ``k``."""
    top_rows = df.orderBy(*order_by).limit(k)
    return top_rows.withColumn(
        rank_column, row_number().over(Window.orderBy(*order_by))
    )


def top_k_with_remainder(
    df: DataFrame,
    k: int,
    order_by: Sequence[Column | str],
    rank_column: str,
    measure: str,
) -> DataFrame:
    """Return ``top_k`` plus a row of rank ``k + 1`` that sums ``measure`` over all other rows.

    The remainder row is always included; its other columns are null.
    """
    top_rows = top_k(df, k, order_by, rank_column)
    signed_values = df.select(measure).unionByName(
        top_rows.select((-col(measure)).alias(measure))
    )
    remainder = signed_values.agg(zeroifnull(F.sum(measure)).alias(measure))
    return top_rows.unionByName(
        remainder.withColumn(rank_column, lit(k + 1)), allowMissingColumns=True
    )
