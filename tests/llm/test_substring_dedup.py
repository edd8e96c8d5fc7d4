"""Tests for substring deduplication against a brute-force count of every sliding window."""

from collections import Counter

import pytest

from tests.llm.corpus import (
    DOCS_SCHEMA,
    create_docs_df,
    make_edge_case_rows,
    generate_words,
    run_duckdb_query,
    read_table_rows,
    generate_text,
    split_words,
)
from tests.support import to_arrow_table, assert_same_rows, collect_sorted_tuples
from trilane.llm.duckdb_sql import REPEATED_PASSAGES
from trilane.llm.queries import repeated_passages
from trilane.llm.substring_dedup import difference_cover, remove_repeated_passages


def brute_force_substring_dedup(rows, window):
    def get_ngrams(words):
        return [" ".join(words[i : i + window]) for i in range(len(words) - window + 1)]

    docs = [(doc_id, split_words(text)) for doc_id, text in rows]
    ngram_counts = Counter(ngram for _, words in docs for ngram in get_ngrams(words))
    for doc_id, words in docs:
        starts = [
            i for i, ngram in enumerate(get_ngrams(words)) if ngram_counts[ngram] > 1
        ]
        removed_indices = {start + i for start in starts for i in range(window)}
        deduplicated_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_indices
        )
        yield doc_id, len(words), len(removed_indices), deduplicated_text


@pytest.mark.parametrize(
    ("period", "size"), [(1, 1), (3, 2), (7, 3), (13, 4), (21, 5), (31, 6)]
)
def test_difference_cover_aligns_any_two_positions(period, size):
    cover = difference_cover(period)
    assert cover.sum() == size
    for shift in range(period):
        assert any(cover[i] and cover[(i + shift) % period] for i in range(period))


def test_detects_minimum_length_passage_at_every_alignment(spark):
    rows, expected = [], []
    for case in range(21 * 21):
        for length in (35, 34):
            for side, prefix_length in enumerate(divmod(case, 21)):
                passage = generate_words(f"{case} {length}", length)
                rows.append(
                    (len(rows), " ".join([f"side{side}"] * prefix_length + passage))
                )
                expected.append((len(expected), 35 * (length == 35)))
    assert (
        collect_sorted_tuples(
            remove_repeated_passages(create_docs_df(spark, rows)), "doc_id", "n_removed"
        )
        == expected
    )


@pytest.mark.parametrize("window", [1, 12, 17, 50])
def test_matches_brute_force_on_two_word_vocabulary(spark, window):
    rows = [
        (doc_id, generate_text(doc_id % 28, 10 * doc_id, vocabulary=2))
        for doc_id in range(36)
    ]
    expected = list(brute_force_substring_dedup(rows, window))
    assert (
        collect_sorted_tuples(
            remove_repeated_passages(create_docs_df(spark, rows), window)
        )
        == expected
    )


def test_handles_edge_case_rows_and_frequent_passage(spark, both_plans):
    frequent_passage = generate_text("frequent", 40)
    repeated_passage = generate_text("twice", 36)
    rows = [
        *make_edge_case_rows(),
        (-102, frequent_passage),
        (200, "la " * 36),
        (201, f"{repeated_passage} and\n{repeated_passage}"),
    ]
    rows += [
        (i, f"{generate_text(i, i % 30)} {frequent_passage} {generate_text(-i, 9)}")
        for i in range(300, 400)
    ]
    expected = list(brute_force_substring_dedup(rows, 35))
    assert_same_rows(
        collect_sorted_tuples(remove_repeated_passages(create_docs_df(spark, rows))),
        expected,
    )


def test_handles_corpus_without_words(spark):
    result_df = remove_repeated_passages(
        create_docs_df(spark, [(None, None), (1, " ")])
    )
    assert collect_sorted_tuples(result_df) == [(None, 0, 0, ""), (1, 0, 0, "")]


def test_repeated_passages_query_matches_duckdb(spark, data_dir):
    input_dir = data_dir("sf0.01")
    expected = run_duckdb_query(
        REPEATED_PASSAGES, to_arrow_table(DOCS_SCHEMA, read_table_rows(input_dir))
    )
    assert_same_rows(
        collect_sorted_tuples(repeated_passages(spark, input_dir)), expected
    )
