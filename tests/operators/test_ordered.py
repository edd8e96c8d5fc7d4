import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tests.support import frame, collect_sorted_tuples
from trilane.operators.ordered import (
    SLICE,
    KeyedOrder,
    next_row,
    last_non_null,
    previous,
    sum_before,
)
from trilane.operators.versions import build_scd2_versions

SCHEMA = "key STRING, step BIGINT, value INT"


@pytest.fixture(scope="module")
def series():
    """Return series for one hot key with long runs of equal values and nulls, and many small keys."""
    rng = random.Random(2)
    sizes = {"hot": 600} | {f"key{number}": rng.randint(1, 8) for number in range(60)}
    series_by_key = {}
    for key, size in sizes.items():
        values = [rng.choice([None, 1, 2])]
        while len(values) < size:
            values += [rng.choice([None, 1, 2])] * rng.choice([1, 1, 2, 70])
        series_by_key[key] = list(
            zip(sorted(rng.sample(range(-5000, 5000), size)), values)
        )
    return dict(sorted(series_by_key.items()))


@pytest.fixture(scope="module")
def rows(spark, series):
    return frame(
        spark,
        SCHEMA,
        [(key, *row) for key, key_rows in series.items() for row in key_rows],
    )


SPLIT_POINTS = tuple(map(float, range(-4000, 4000, 97)))
ORDERS = {
    "plain": KeyedOrder("key", ("step",)),
    "some keys cut": KeyedOrder(
        "key", ("step",), SPLIT_POINTS, hot_keys=("hot", "key3")
    ),
    "all keys cut": KeyedOrder("key", ("step",), SPLIT_POINTS),
}


@pytest.mark.parametrize("order", ORDERS.values(), ids=ORDERS)
def test_scans_carry_values_across_slice_boundaries(rows, series, order):
    scanned_df = order.scan(
        rows,
        before=previous("value"),
        after=next_row("step"),
        known=last_non_null(col("value")),
        total=sum_before(col("value")),
    )
    expected = []
    for key, key_rows in series.items():
        for index, (step, value) in enumerate(key_rows):
            prior_values = [v for _, v in key_rows[:index] if v is not None]
            lag_row = {"value": key_rows[index - 1][1]} if index else None
            lead_row = (
                {"step": key_rows[index + 1][0]} if index + 1 < len(key_rows) else None
            )
            last_value = prior_values[-1] if prior_values else None
            expected.append(
                (key, step, value, lag_row, lead_row, last_value, sum(prior_values))
            )
    assert collect_sorted_tuples(scanned_df) == expected


@pytest.mark.parametrize("order", ORDERS.values(), ids=ORDERS)
def test_run_of_equal_values_can_span_multiple_slices(rows, series, order):
    runs_df = order.stretches(
        rows, ["value"], col("value").eqNullSafe(col("previous.value"))
    )
    expected = []
    for key, key_rows in series.items():
        for _, run in groupby(key_rows, lambda row: row[1]):
            steps = [step for step, _ in run]
            expected += [(key, step, steps[0]) for step in steps]
    assert collect_sorted_tuples(runs_df, "key", "step", "stretch") == expected


@pytest.mark.parametrize("order", ORDERS.values(), ids=ORDERS)
def test_per_key_preserves_null_keys_and_duplicate_rows(rows, order):
    def add_row_index(keyed_order, df):
        return keyed_order.scan(df, earlier=sum_before(lit(1)))

    null_key_df = rows.filter("key = 'key3'").withColumn(
        "key", lit(None).cast("string")
    )
    edge_case_df = rows.union(rows.filter("step % 3 = 0")).union(null_key_df)
    assert collect_sorted_tuples(
        order.per_key(edge_case_df, add_row_index)
    ) == collect_sorted_tuples(add_row_index(order, edge_case_df))
    assert order.per_key(edge_case_df.limit(0), add_row_index).isEmpty()


def test_scd2_versions_are_numbered_and_closed_across_slices(rows, series, tiny_slices):
    expected = []
    for key, key_rows in series.items():
        runs = [list(run) for _, run in groupby(key_rows, lambda row: row[1])]
        starts = [run[0][0] for run in runs] + [None]
        for index, run in enumerate(runs):
            expected.append(
                (key, index + 1, run[0][1], *starts[index : index + 2], len(run))
            )
    versions_df = build_scd2_versions(
        rows.withColumn("time", col("step")), "key", "step", ["value"], "time"
    )
    assert collect_sorted_tuples(versions_df.drop("step")) == expected


def test_fit_splits_bursty_hot_key_evenly(spark, tiny_slices):
    is_hot = col("id").between(100_000, 199_999)
    df = spark.range(300_000).withColumn(
        "key", when(is_hot, -1).otherwise(col("id") % 997)
    )
    order = KeyedOrder.fit(df, "key", "id")
    max_slice_rows = (
        order.sliced(df).groupBy("key", SLICE).count().agg(F.max("count")).first()[0]
    )
    assert order.hot_keys == (-1,)
    assert max_slice_rows < 300_000 / 16


def test_many_large_keys_share_a_few_split_points(spark, settings, tiny_slices):
    settings({"spark.sql.shuffle.partitions": "300"})
    df = spark.range(300_000, numPartitions=2).withColumn("key", col("id") % 300)
    order = KeyedOrder.fit(df, "key", "id")
    assert order.hot_keys is None
    assert 3 <= len(order.cuts) <= 12


def test_small_inputs_are_not_sliced(rows):
    assert KeyedOrder.fit(rows, "key", "step") == ORDERS["plain"]
