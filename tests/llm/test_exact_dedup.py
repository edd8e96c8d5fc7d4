"""Test exact deduplication against reference SQL that groups by text rather than by hash."""

import pytest
from pyspark.sql.functions import length

from tests.llm.corpus import (
    DOCS_SCHEMA,
    create_docs_df,
    make_edge_case_rows,
    sha256,
    run_duckdb_query,
    read_table_rows,
)
from tests.support import to_arrow_table, assert_same_rows, frame, collect_sorted_tuples
from trilane.llm.duckdb_sql import EXACT_DUPLICATE_GROUPS
from trilane.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    md5_bytes,
)
from trilane.llm.queries import exact_duplicate_groups


def test_normalizes_only_whitespace(spark):
    rows = [
        (5, "a b"),
        (3, "a \t\r\n b"),
        (4, "a\nb"),
        (6, " a b"),
        (7, "A b"),
        (8, "a b"),
    ]
    assert collect_sorted_tuples(
        find_exact_duplicates(create_docs_df(spark, rows))
    ) == [
        (3, 3, 3, True, sha256("a b")),
        (4, 3, 3, False, sha256("a b")),
        (5, 3, 3, False, sha256("a b")),
        (6, 6, 1, True, sha256(" a b")),
        (7, 7, 1, True, sha256("A b")),
        (8, 8, 1, True, sha256("a b")),
    ]


@pytest.mark.parametrize(
    "content_hash", [md5_bytes, lambda text: length(text) % 3], ids=["md5", "colliding"]
)
def test_edge_cases_and_hot_key_match_duckdb(spark, both_plans, content_hash):
    rows = [
        *make_edge_case_rows(),
        (None, "hot"),
        *((doc_id, "hot") for doc_id in range(200, 300)),
    ]
    expected = run_duckdb_query(
        EXACT_DUPLICATE_GROUPS, to_arrow_table(DOCS_SCHEMA, rows)
    )
    assert_same_rows(
        collect_sorted_tuples(
            find_exact_duplicates(create_docs_df(spark, rows), content_hash)
        ),
        expected,
    )


def test_keeps_one_row_per_text_and_preserves_columns(spark, both_plans):
    rows = [
        (2, "a", "x"),
        (1, "a", "z"),
        (1, "a", "y"),
        (2, "b", "x"),
        (None, "b", "x"),
    ]
    rows += [(None, "c", None), (None, "c", None), (3, None, "x"), (4, "", "x")]
    docs = frame(spark, f"{DOCS_SCHEMA}, row STRING", rows)
    assert_same_rows(
        collect_sorted_tuples(drop_exact_duplicates(docs)),
        [(1, "a", "y"), (2, "b", "x"), (None, "c", None), (3, None, "x")],
    )


def test_exact_duplicate_groups_query_matches_duckdb(spark, data_dir):
    sf_dir = data_dir("sf0.01")
    expected = run_duckdb_query(
        EXACT_DUPLICATE_GROUPS, to_arrow_table(DOCS_SCHEMA, read_table_rows(sf_dir))
    )
    assert_same_rows(
        collect_sorted_tuples(exact_duplicate_groups(spark, sf_dir)), expected
    )
