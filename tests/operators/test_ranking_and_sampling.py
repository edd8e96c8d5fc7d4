from collections import Counter
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, floor

from tests.support import frame, collect_sorted_tuples
from trilane.operators.ranking import top_k_with_remainder, with_global_rank
from trilane.operators.sampling import (
    estimate_row_count,
    sample_one_row,
    sample_per_group,
)


@pytest.mark.parametrize(
    ("sizes", "expected"),
    [
        ({"a": 1, "b": 5, "c": 5, "d": 3}, [(1, "b", 5), (2, "c", 5), (3, None, 4)]),
        ({"a": 1}, [(1, "a", 1), (3, None, 0)]),
        ({}, [(3, None, 0)]),
    ],
)
def test_top_k_sums_other_rows_into_remainder(spark, sizes, expected):
    df = frame(spark, "name STRING, size BIGINT", list(sizes.items()))
    shares = top_k_with_remainder(df, 2, [desc("size"), "name"], "rank", "size")
    assert collect_sorted_tuples(shares, "rank", "name", "size") == expected


def test_global_ranks_are_consecutive_across_slices(spark, tiny_slices):
    ranked = with_global_rank(spark.range(3000), -(col("id") % 100), ["id"], "rank")
    expected = sorted(range(3000), key=lambda row_id: (-(row_id % 100), row_id))
    assert collect_sorted_tuples(ranked, "rank", "id") == list(enumerate(expected, 1))


def test_samples_depend_on_seed_but_not_on_row_order(spark):
    df = spark.range(203).withColumn("group", floor(col("id") / 100))

    def collect_sample(source_df, seed):
        return collect_sorted_tuples(
            sample_per_group(source_df, ["group"], ["id"], 5, seed)
        )

    assert Counter(group for _, group in collect_sample(df, 1)) == {0: 5, 1: 5, 2: 3}
    assert (
        collect_sample(df, 1)
        == collect_sample(df.orderBy(desc("id")).repartition(3), 1)
        != collect_sample(df, 2)
    )


def test_sample_one_row_selects_every_row_across_seeds(spark):
    samples = (
        sample_one_row(spark.range(3, numPartitions=1), ["id"], seed)
        for seed in range(60)
    )
    counts = Counter(collect_sorted_tuples(reduce(DataFrame.union, samples)))
    assert len(counts) == 3 and min(counts.values()) >= 10


def test_row_count_estimate_is_within_five_percent(spark):
    assert estimate_row_count(spark.range(1_000_000), ["id"]) == pytest.approx(
        1_000_000, rel=0.05
    )
