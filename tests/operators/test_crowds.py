"""Tests that skewed keys give complete results, with pairwise work spread across partitions."""

import random
import string

import pytest
from pyspark.sql.functions import col, levenshtein, lit, spark_partition_id

from tests.support import frame, collect_sorted_tuples
from trilane.operators.chains import with_single_linkage_cluster
from trilane.operators.fuzzy import candidate_pairs, find_closest_matches
from trilane.operators.joins import salted_join
from trilane.operators.kmeans import k_means
from trilane.operators.proximity import proximity_join

DEGREES_PER_METRE = 1 / 111_194.927


def count_rows_per_partition(df):
    return [
        n for _, n in collect_sorted_tuples(df.groupBy(spark_partition_id()).count())
    ]


def create_dense_points(spark, size, owner):
    columns = {
        "latitude": 54 + col("id") * 1e-7,
        "longitude": lit(8.0),
        "owner": lit(owner),
    }
    return spark.range(size, numPartitions=1).withColumns(columns)


@pytest.mark.parametrize(("n_probes", "n_targets"), [(1500, 1500), (20_000, 5)])
def test_proximity_join_spreads_dense_cell_across_partitions(
    spark, settings, n_probes, n_targets
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    distant_df = create_dense_points(spark, 3, "c").withColumn("longitude", lit(9.0))
    probes_df = create_dense_points(spark, n_probes, "a")
    targets_df = create_dense_points(spark, n_targets, "b")
    partition_sizes = count_rows_per_partition(
        proximity_join(
            probes_df.union(distant_df),
            targets_df.union(distant_df),
            1.0,
            owner="owner",
        )
    )
    assert sum(partition_sizes) == n_probes * n_targets + 9
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_salted_join_spreads_hot_key_across_partitions(spark):
    left_df, right_df = (
        spark.range(1000).select(lit(1).alias("key"), col("id").alias(name))
        for name in "ab"
    )
    partition_sizes = count_rows_per_partition(
        salted_join(left_df, right_df, "key", 100, col("a") % 500 == col("b"))
    )
    assert sum(partition_sizes) == 1000 and max(partition_sizes) < 333


@pytest.mark.parametrize(
    ("bridged", "sizes"), [(False, [(1500,), (1500,)]), (True, [(3001,)])]
)
def test_dense_lines_just_beyond_threshold_merge_only_when_bridged(
    spark, bridged, sizes
):
    def to_lat_lon(along, across):
        return [
            (along + sign * across) * 0.5**0.5 * DEGREES_PER_METRE for sign in (1, -1)
        ]

    coordinates = [
        to_lat_lon(n / 10, across) for across in (0, 505) for n in range(1500)
    ]
    coordinates += [to_lat_lon(75.03, 5.001)] * bridged
    rows = [(n, *lat_lon) for n, lat_lon in enumerate(coordinates)]
    points_df = frame(spark, "id INT, latitude DOUBLE, longitude DOUBLE", rows)
    clusters_df = (
        with_single_linkage_cluster(points_df, "id", 0.5).groupBy("component").count()
    )
    assert collect_sorted_tuples(clusters_df, "count") == sizes


def create_shared_prefix_names(spark, n_names):
    rng = random.Random(n_names)
    suffixes = [
        "".join(rng.choices(string.ascii_lowercase, k=12)) for _ in range(n_names)
    ]
    entries = [
        f"waiting for orders at the anchorage off {suffix}" for suffix in suffixes
    ]

    def add_typos(name, n_edits):
        for _ in range(n_edits):
            pos = rng.randrange(len(name))
            name = name[:pos] + rng.choice(["", "#", "#" + name[pos]]) + name[pos + 1 :]
        return name

    texts = [(add_typos(entry, n % 4),) for n, entry in enumerate(entries)]
    return frame(spark, "text STRING", texts), frame(
        spark, "entry STRING", list(zip(entries))
    )


def test_shared_prefix_avoids_quadratic_candidate_pairs(spark):
    assert (
        candidate_pairs(*create_shared_prefix_names(spark, 300)).distinct().count()
        < 3 * 300
    )


def test_finds_all_fuzzy_matches_for_shared_prefix_names(spark):
    texts_df, entries_df = create_shared_prefix_names(spark, 120)
    all_pairs_df = texts_df.crossJoin(entries_df).withColumn(
        "edits", levenshtein("text", "entry")
    )
    assert collect_sorted_tuples(
        find_closest_matches(texts_df, entries_df)
    ) == collect_sorted_tuples(all_pairs_df.filter("edits <= 2"))


def test_k_means_raises_when_not_converged(spark):
    points_df = spark.range(50).select((col("id") / 25).alias("x"))
    with pytest.raises(RuntimeError, match="not settled"):
        k_means(points_df, ["x"], 3, unsettled=-1, max_passes=1)
