"""Tests for SimHash connected components against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import pytest
import xxhash

from tests.llm.corpus import (
    ascii_lower,
    create_docs_df,
    make_edge_case_rows,
    generate_words,
    read_table_rows,
    split_words,
)
from tests.support import assert_same_rows, frame, collect_sorted_tuples
from trilane.llm.components import compute_component_labels
from trilane.llm.queries import simhash_components
from trilane.llm.simhash import (
    build_similarity_edges,
    drop_near_duplicates,
    find_near_duplicates,
)


def reference_fingerprint(text):
    words = split_words(ascii_lower(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    bits = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return sum(
        (2 * votes.count("1") > len(bits)) << 63 - i
        for i, votes in enumerate(zip(*bits))
    )


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components.update(
                dict.fromkeys(
                    components[a] | components[b], components[a] | components[b]
                )
            )
    return components


def cluster_fingerprints(fingerprints, max_distance):
    pairs = combinations(set(fingerprints), 2)
    return find_connected_components(
        fingerprints,
        (pair for pair in pairs if hamming_distance(*pair) <= max_distance),
    )


def expected_components(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    components = cluster_fingerprints([value for _, value in fingerprints], 2)
    min_doc_ids = {}
    for doc_id, value in sorted(row for row in fingerprints if row[0] is not None):
        min_doc_ids.setdefault(components[value], doc_id)
    return [
        (doc_id, value, min_doc_ids.get(components[value]))
        for doc_id, value in fingerprints
    ]


def generate_fingerprint_walks(n_walks, n_steps):
    """Generate random fingerprints, then derive more by flipping 1-4 bits of an earlier one."""
    rng = random.Random(5)
    fingerprints = [rng.getrandbits(64) for _ in range(n_walks)]
    for _ in range(n_steps):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    return [value - 2**63 for value in set(fingerprints)]


@pytest.mark.parametrize(
    ("max_distance", "max_bucket"),
    [(1, 32), (2, 32), (2, 2), (2, 1), (3, 32), (3, 2), (4, 32)],
)
def test_similarity_edges_yield_same_components_as_brute_force(
    spark, max_distance, max_bucket
):
    fingerprints = generate_fingerprint_walks(5, 400)
    df = frame(spark, "fingerprint BIGINT", [(value,) for value in fingerprints])
    edges = collect_sorted_tuples(
        build_similarity_edges(df, max_distance, max_bucket).distinct()
    )
    assert all(hamming_distance(*edge) <= max_distance for edge in edges)
    assert find_connected_components(fingerprints, edges) == cluster_fingerprints(
        fingerprints, max_distance
    )


def test_skewed_bucket_avoids_quadratic_edge_count(spark, both_plans):
    edges_df = build_similarity_edges(spark.range(4096).toDF("fingerprint"), 2)
    assert edges_df.count() <= 65 * 4096
    assert collect_sorted_tuples(
        compute_component_labels(edges_df).groupBy("label").count(), "count"
    ) == [(4096,)]


def test_labels_path_and_star_components_in_small_batches(spark):
    edges = [(i, i + 1) for i in range(300)] + [(1000, i) for i in range(1001, 1100)]
    edges += [(-(2**63), 2**63 - 1), (5000, 5001), (5001, 5000)]
    labels = collect_sorted_tuples(
        compute_component_labels(
            frame(spark, "a BIGINT, b BIGINT", edges), links_per_batch=60
        )
    )
    nodes = {node for edge in edges for node in edge}
    assert len(labels) == len(nodes) and len({label for _, label in labels}) == 4
    assert find_connected_components(nodes, labels) == find_connected_components(
        nodes, edges
    )


def test_deduplicates_edge_case_rows_and_near_duplicates(spark, both_plans):
    words = generate_words("original", 1500)
    edited_texts = [
        " ".join([*words[:i], "EDIT", *words[i + 1 :]]) for i in range(0, 1500, 50)
    ]
    rows = [*make_edge_case_rows(), *enumerate(edited_texts, 200)]
    docs_df = create_docs_df(spark, rows)
    actual = collect_sorted_tuples(find_near_duplicates(docs_df))
    unsigned_rows = [
        (doc_id, value % 2**64, component) for doc_id, value, component, _ in actual
    ]
    assert_same_rows(unsigned_rows, expected_components(rows))
    retained_ids = [
        (doc_id,)
        for doc_id, _, component, is_retained in actual
        if is_retained and doc_id == component
    ]
    assert len(retained_ids) == len(
        set(cluster_fingerprints([row[1] for row in actual], 2).values())
    )
    assert (
        collect_sorted_tuples(drop_near_duplicates(docs_df), "doc_id") == retained_ids
    )


def test_simhash_components_query_matches_reference(spark, data_dir):
    input_dir = data_dir("sf0.01")
    expected = [
        (doc_id, f"{value:016x}", component, doc_id == component)
        for doc_id, value, component in expected_components(read_table_rows(input_dir))
    ]
    assert_same_rows(
        collect_sorted_tuples(simhash_components(spark, input_dir)), expected
    )
