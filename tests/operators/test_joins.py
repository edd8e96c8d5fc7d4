import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit, spark_partition_id, when

from tests.support import at, frame, collect_sorted_tuples
from trilane.operators import joins
from trilane.operators.intervals import aggregate_over_intervals
from trilane.settings import MAX_BROADCAST_BYTES, MIN_SLICE_ROWS


def max_partition_fraction(df):
    partition_sizes = [
        n for _, n in collect_sorted_tuples(df.groupBy(spark_partition_id()).count())
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize(("text_bytes", "broadcast"), [(10, True), (1000, False)])
def test_lookup_join_broadcasts_only_below_size_threshold(
    spark, settings, capsys, text_bytes, broadcast
):
    settings({MAX_BROADCAST_BYTES.name: "1000"})
    lookup_df = spark.range(5).withColumn("texts", array(lit("x" * text_bytes)))
    joins.lookup_join(spark.range(100), lookup_df, ["id"], spread_by="id").explain()
    assert ("SortMergeJoin" not in capsys.readouterr().out) == broadcast


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_large_lookup_join_salts_hot_and_null_keys(spark, settings, how):
    settings({MAX_BROADCAST_BYTES.name: "0", MIN_SLICE_ROWS.name: "100"})
    settings({"spark.sql.adaptive.enabled": "false"})
    join_key = expr(
        "CASE id % 4 WHEN 0 THEN 7 WHEN 1 THEN 999 WHEN 2 THEN id % 401 END"
    )
    df = spark.range(20_000).withColumn("key", join_key)
    lookup_df = spark.range(250).select(
        (col("id") % 200).alias("key"), col("id").alias("value")
    )
    joined_df = joins.lookup_join(df, lookup_df, ["key"], how, spread_by="id")
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        df.join(lookup_df, "key", how)
    )
    assert max_partition_fraction(joined_df) < 0.25


def test_salted_join_matches_plain_join_and_limits_skew(spark):
    def create_skewed_df(name, size):
        join_key = when(col("id") % 2 == 0, 0).otherwise(col("id") % 41)
        return spark.range(size).select(join_key.alias("key"), col("id").alias(name))

    left_df = create_skewed_df("a", 400)
    right_df = create_skewed_df("b", 300)
    joined_df = joins.salted_join(left_df, right_df, "key", block_rows=16)
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        left_df.join(right_df, "key")
    )
    assert max_partition_fraction(joined_df) < 0.25


def test_asof_join_finds_latest_event_within_tolerance(spark):
    rng = random.Random(3)
    base_timestamp = int(at().timestamp())
    events = [
        (
            rng.choice("ab"),
            base_timestamp + rng.randrange(400),
            rng.choice([None, "", "x", "y"]),
        )
        for _ in range(50)
    ]
    events += [(key, timestamp, "z") for key, timestamp, _ in events[:5]] + events[:5]
    probes = [(key, at(step / 2)) for key in "abc" for step in range(850)]

    def find_latest_event(key, time):
        candidates = [
            e[1:] for e in events if e[0] == key and 0 <= time.timestamp() - e[1] <= 10
        ]
        return max(
            candidates,
            key=lambda e: (e[0], e[1] is not None, e[1]),
            default=(None, None),
        )

    joined_df = joins.asof_join(
        frame(spark, "key STRING, asked_at TIMESTAMP", probes),
        frame(spark, "key STRING, time BIGINT, detail STRING", events),
        "key",
        "asked_at",
        "time",
        seconds=10,
    )
    assert collect_sorted_tuples(joined_df) == [
        (*probe, *find_latest_event(*probe)) for probe in probes
    ]


def test_overlapping_intervals_each_aggregate_all_contained_points(spark, tiny_slices):
    rng = random.Random(4)
    points = [
        (
            rng.choice("aaab"),
            rng.randrange(600) / 2,
            1,
            rng.choice([None, rng.random()]),
        )
        for _ in range(900)
    ]
    starts = [rng.randrange(300) for _ in range(300)]
    intervals = [
        (rng.choice("aabc"), s, s + rng.choice([-3, 0, 1, 9, 250])) for s in starts
    ]

    def aggregate_interval(key, start, end):
        values = [
            value
            for point_key, time, _, value in points
            if point_key == key and start <= time <= end
        ]
        return len(values) or None, max(filter(None, values), default=None)

    result_df = aggregate_over_intervals(
        frame(spark, "key STRING, at DOUBLE, n INT, top DOUBLE", points),
        frame(spark, "key STRING, start BIGINT, end BIGINT", intervals + intervals[:9]),
        "key",
        {"n": F.sum, "top": F.max},
    )
    assert collect_sorted_tuples(result_df) == [
        (*interval, *aggregate_interval(*interval))
        for interval in sorted(set(intervals))
    ]
