"""Tests for rendezvous hashing: shard sizes follow the weights and resharding moves few records."""

import math
from collections import Counter
from zlib import crc32

import pyarrow.parquet as pq
import pytest
import xxhash

from tests.llm.corpus import (
    DOCS_SCHEMA,
    create_docs_df,
    make_edge_case_rows,
    read_table_rows,
)
from tests.support import to_arrow_table, assert_same_rows, collect_sorted_tuples
from trilane.llm.queries import document_shards
from trilane.llm.sharding import assign_shards, rendezvous_shard, write_shards


def reference_rendezvous_shard(key, weights):
    key_hash = 42 if key is None else xxhash.xxh64_intdigest(str(key).encode(), 42)
    seed = xxhash.xxh64_intdigest(key_hash.to_bytes(8, "little"), 42)

    def score(shard):
        bits = xxhash.xxh64_intdigest(shard.to_bytes(4, "little"), seed) >> 12
        return -weights[shard] / math.log((bits + 0.5) / 2**52)

    return max(range(len(weights)), key=score)


def shards(spark, *weight_lists):
    columns = (
        rendezvous_shard("id", w).alias(f"s{i}") for i, w in enumerate(weight_lists)
    )
    return collect_sorted_tuples(spark.range(20_000).select(*columns))


def assert_contiguous_slots(assigned_df):
    shard_slots = collect_sorted_tuples(assigned_df, "shard", "slot")
    sizes = Counter(shard for shard, _ in shard_slots)
    assert shard_slots == [
        (shard, slot) for shard in sorted(sizes) for slot in range(sizes[shard])
    ]


def test_shard_sizes_are_proportional_to_weights(spark):
    sizes = Counter(shard for (shard,) in shards(spark, [1, 0, 3, 4]))
    assert sizes == pytest.approx({0: 2500, 2: 7500, 3: 10_000}, rel=0.05)


def test_changing_one_shard_only_moves_records_to_or_from_it(spark):
    rows = shards(spark, [1] * 9, [1] * 10, [1, 1, 0, *[1] * 6], [2, *[1] * 8])
    assert all(
        after_add in (old, 9) and after_reweight in (old, 0)
        for old, after_add, _, after_reweight in rows
    )
    assert all((old == 2) == (old != after_remove) for old, _, after_remove, _ in rows)
    assert sum(old != after_add for old, after_add, *_ in rows) == pytest.approx(
        2000, rel=0.08
    )


@pytest.mark.parametrize("weights", [[], [0, 0], [1, -1], [math.nan], [math.inf]])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="weights"):
        rendezvous_shard("id", weights)


def test_slots_are_independent_of_partition_count(spark, settings, both_plans):
    df = spark.range(3000).selectExpr(
        "if(id % 3 = 0, 7, id) AS key", "id AS row", "0 AS slot"
    )
    baseline_df = assign_shards(df, "key", [1, 2], ties=["row"])
    assert baseline_df.columns == ["key", "row", "slot", "shard"]
    assert_contiguous_slots(baseline_df)
    expected = collect_sorted_tuples(baseline_df)
    settings({"spark.sql.shuffle.partitions": "3"})
    assert (
        collect_sorted_tuples(
            assign_shards(df.repartition(5), "key", [1, 2], ties=["row"])
        )
        == expected
    )


def test_output_files_contain_contiguous_slots(spark, tmp_path):
    docs_df = create_docs_df(spark, make_edge_case_rows())
    write_shards(
        assign_shards(docs_df, "doc_id", [1, 1, 1], ["text"]), str(tmp_path / "shards")
    )
    for path in tmp_path.glob("shards/shard=*/*.parquet"):
        slots = pq.ParquetFile(path).read()["slot"].to_pylist()
        assert slots == list(range(slots[0], slots[-1] + 1))
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "shards")), *docs_df.columns
    ) == collect_sorted_tuples(docs_df)


def test_document_shards_query_matches_reference(spark, data_dir, landing):
    rows = [*read_table_rows(data_dir("sf0.001")), *make_edge_case_rows()]
    result_df = document_shards(
        spark, landing.add(documents=to_arrow_table(DOCS_SCHEMA, rows)).dir
    )
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = [
        (
            i,
            len(text) + 16,
            crc32(text),
            "key",
            reference_rendezvous_shard(i, [1] * 40),
            reference_rendezvous_shard(i, [1] * 41),
        )
        for i, text in encoded_docs
    ]
    assert_same_rows(collect_sorted_tuples(result_df.drop("slot")), expected)
    assert_contiguous_slots(result_df)
