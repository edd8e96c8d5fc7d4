"""Type 2 slowly changing dimensions (SCD2) built from repeated observations of each key."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by

from trilane.operators.ordered import KeyedOrder, next_row, sum_before
from trilane.sources.scratch import checkpoint


def build_scd2_versions(
    df: DataFrame,
    key: str,
    arrival: str,
    attributes: Sequence[str],
    time: str,
    stands_for_rows: Column | int = 1,
    stands_for_versions: Column | int = 1,
) -> DataFrame:
    """Build one version per run of a key's rows with unchanged ``attributes`` (null-safe).

    Each version has its first row's ``arrival``, a 1-based ``version_no`` and ``n_rows``. It is
    valid from its first row's ``time`` (``valid_from``) to that of the next version (``valid_to``).
    To extend an existing history, include its current versions in ``df`` and pass the counts they
    represent as ``stands_for_rows`` and ``stands_for_versions``.
    """
    keyed_order = KeyedOrder.fit(df, key, arrival)
    is_unchanged = reduce(
        and_, (col(a).eqNullSafe(col("previous")[a]) for a in attributes)
    )
    versions = (
        keyed_order.stretches(df, attributes, is_unchanged)
        .groupBy(key, "stretch", *attributes)
        .agg(
            min_by(time, arrival).alias("valid_from"),
            F.sum(lit(stands_for_rows)).alias("n_rows"),
            F.max(lit(stands_for_versions)).alias("n_versions"),
        )
        .withColumnRenamed("stretch", arrival)
    )
    # Checkpoint when there are hot keys, because the scan then reads its input twice.
    windowed = keyed_order.scan(
        checkpoint(versions) if keyed_order.cuts else versions,
        earlier=sum_before(col("n_versions")),
        successor=next_row("valid_from"),
    )
    return windowed.select(
        key,
        (col("earlier") + col("n_versions")).alias("version_no"),
        *attributes,
        "valid_from",
        col("successor.valid_from").alias("valid_to"),
        "n_rows",
        arrival,
    )
