"""DataFrame unions that tag each row with its source."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit


def tagged_union(tag_column: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union ``dfs``, storing each source's name in ``tag_column``. Missing columns become null."""
    tagged = (df.select(lit(name).alias(tag_column), "*") for name, df in dfs.items())
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged)


def row_counts(
    tag_column: str, dfs: Mapping[str, DataFrame], count_column: str
) -> DataFrame:
    """Return one row per DataFrame with its name and row count, including empty DataFrames."""
    counts = {name: df.agg(count("*").alias(count_column)) for name, df in dfs.items()}
    return tagged_union(tag_column, counts)
