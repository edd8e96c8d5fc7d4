import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, xxhash64

from tests.support import frame, collect_sorted_tuples
from trilane.operators.constraints import (
    ConstraintViolation,
    find_duplicate_keys,
    require_unique,
)
from trilane.operators.keyed import first_per_key, merge_per_key, new_surrogate_keys

SCHEMA = "key STRING, arrival INT, value STRING"
ROWS = [
    ("a", 2, "x"),
    ("a", 1, None),
    ("a", 1, None),
    ("a", 3, None),
    (None, 4, "y"),
    (None, 5, "z"),
]


def test_first_per_key_returns_earliest_row_and_preserves_nulls(spark):
    result_df = first_per_key(frame(spark, SCHEMA, ROWS), ["key"], "arrival")
    assert collect_sorted_tuples(result_df) == [(None, 4, "y"), ("a", 1, None)]


def test_first_per_key_applies_group_limit_before_shuffle(spark, capsys):
    first_per_key(frame(spark, SCHEMA, ROWS), ["key"], "arrival").explain()
    pre_shuffle_plan = capsys.readouterr().out.partition("Exchange")[2]
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_merge_per_key_returns_latest_row_with_aggregates(spark):
    merged_df = merge_per_key(
        frame(spark, SCHEMA, ROWS), ["key"], "arrival", since=F.min("arrival")
    )
    assert collect_sorted_tuples(merged_df) == [(None, 5, "z", 4), ("a", 3, None, 1)]


def test_new_surrogate_keys_follow_existing_keys_without_gaps(spark, tiny_slices):
    existing_df = frame(spark, "id BIGINT, name STRING", [(7, "n0"), (40, "n1")])
    incoming_df = spark.range(4000).select(
        concat(lit("n"), col("id") % 2000).alias("name")
    )
    new_rows = collect_sorted_tuples(
        new_surrogate_keys(existing_df, incoming_df, "id", 40, xxhash64("name"))
    )
    assert [key for key, _ in new_rows] == list(range(41, 2039))
    assert {name for _, name in new_rows} == {f"n{number}" for number in range(2, 2000)}


def test_uniqueness_check_ignores_keys_containing_nulls(spark):
    df = frame(spark, SCHEMA, ROWS)
    assert collect_sorted_tuples(find_duplicate_keys(df, ["key"])) == [("a", 4)]
    require_unique(df, ["key", "value"])
    with pytest.raises(ConstraintViolation, match="'arrival': 1"):
        require_unique(df, ["key", "arrival"])
