"""Test the unigram baseline against its formula and validate context-mixing probabilities."""

import math
import random
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import (
    ascii_lower,
    create_docs_df,
    make_edge_case_rows,
    read_table_rows,
    generate_text,
    split_words,
)
from tests.support import assert_same_rows, collect_dicts, collect_sorted_tuples
from trilane.llm.context_mixing import (
    compute_code_lengths,
    fit_predictors,
    compute_part_bits,
)
from trilane.llm.lm_scoring import score_documents
from trilane.llm.queries import language_model_scores

BASE_COLUMNS = ("doc_id", "n_tokens", "n_known", "train_tokens", "base_score")


def reference_base_scores(rows, train_rows):
    def tokenize(text):
        return [*split_words(ascii_lower(text)), None]

    counts = Counter(token for _, text in train_rows for token in tokenize(text))
    total = counts.total()
    for doc_id, text in rows:
        frequencies = [counts[token] for token in tokenize(text)]
        score = math.fsum(
            math.log10((n + 1) / (total + len(counts) + 1)) for n in frequencies
        )
        yield doc_id, len(frequencies), sum(map(bool, frequencies)), total, score


@pytest.fixture(scope="module")
def predictors(spark):
    docs = create_docs_df(spark, [(i, generate_text(i, 300)) for i in range(200)])
    frequent, rare = fit_predictors(docs, 16)
    assert rare is None
    return frequent


@pytest.mark.parametrize("length", [0, 5, 700])
def test_next_byte_probabilities_sum_to_one(predictors, length):
    prefix = generate_text("new", 200).encode()[:length]
    bits = compute_part_bits(
        [prefix, *(prefix + bytes([byte]) for byte in range(256))], predictors
    )
    assert np.exp2(bits[0] - bits[1:]).sum() == pytest.approx(1, abs=1e-3)


def test_scores_are_independent_of_batching(predictors):
    texts = [generate_text("one", 400), "", generate_text("other", 3000), "odd ☃"]
    batched_bits, _ = compute_code_lengths(pa.array(texts), predictors)
    individual_bits = [
        compute_code_lengths(pa.array([text]), predictors)[0][0] for text in texts
    ]
    assert batched_bits == pytest.approx(individual_bits, rel=1e-6)


def test_code_length_is_near_entropy_for_unseen_text_and_much_higher_for_noise(
    predictors,
):
    text = generate_text("new", 2000)
    # Deliberately corrupt the text by shuffling its characters.
    noise = "".join(random.Random(1).sample(text, len(text)))
    bits, _ = compute_code_lengths(pa.array([text, noise]), predictors)
    assert 0.99 < bits[0] / (2000 * math.log2(5000)) < 1.1
    assert bits[1] > 3 * bits[0]


def test_mixer_learns_to_downweight_wrong_predictions(predictors, monkeypatch):
    # Deliberately swap vowels so that every syllable differs from the training corpus.
    corrupted = pa.array(
        [generate_text("new", 4000, 10).translate(str.maketrans("aeiou", "eioua"))]
    )
    adaptive_bits, _ = compute_code_lengths(corrupted, predictors)
    for rate_name in ("_MIXER_RATE", "_MAP_RATE"):
        monkeypatch.setattr(f"trilane.llm.context_mixing.{rate_name}", 0)
    frozen_bits, _ = compute_code_lengths(corrupted, predictors)
    assert adaptive_bits < 0.9 * frozen_bits


def test_mixer_adapts_to_late_distribution_shift(predictors):
    prefix = generate_text("head", 26_000).encode()
    suffix = generate_text("new", 2000, 10).encode()
    prefix_bits, total_bits = compute_part_bits(
        [prefix, prefix + b" " + suffix], predictors
    )
    assert (total_bits - prefix_bits) / len(suffix) < 2.5


@pytest.mark.parametrize("frequent_words", [0, 20, 100_000])
def test_edge_cases_match_reference_and_have_finite_scores(spark, frequent_words):
    rows = make_edge_case_rows()
    train_rows = rows[::2]
    scored = score_documents(
        create_docs_df(spark, rows),
        create_docs_df(spark, train_rows),
        14,
        frequent_words,
    )
    assert_same_rows(
        collect_sorted_tuples(scored, *BASE_COLUMNS),
        list(reference_base_scores(rows, train_rows)),
    )
    assert all(
        -math.inf < score < 0 for (score,) in collect_sorted_tuples(scored, "score")
    )


def test_scores_are_independent_of_broadcast_model_size(spark):
    rows = [
        *((i, generate_text(i, 300)) for i in range(1000, 1060)),
        *make_edge_case_rows(),
    ]
    docs = create_docs_df(spark, rows)
    train_docs = create_docs_df(spark, rows[::2])
    join_scores, broadcast_scores = (
        collect_sorted_tuples(score_documents(docs, train_docs, bits))
        for bits in (10, 20)
    )
    assert_same_rows(join_scores, broadcast_scores)


def test_blocks_are_scored_with_corpus_wide_counts(spark, predictors):
    texts = [*(generate_text(i, 300) for i in range(230)), "", "odd ☃ 123"]
    docs = create_docs_df(spark, list(enumerate(texts)))
    scored = score_documents(docs, col("doc_id") < 200, 10).orderBy("doc_id")
    bits, _ = compute_code_lengths(pa.array(texts), predictors)
    scores = [row["score"] for row in collect_dicts(scored)]
    assert scores == pytest.approx(-bits * math.log10(2), rel=1e-6)


def test_unseen_contexts_fall_back_to_uniform_distribution(spark):
    train_docs = create_docs_df(spark, [(i, generate_text(i, 300)) for i in range(200)])
    digits = "".join(random.Random(5).choices("0123456789", k=2000))
    docs = create_docs_df(spark, [(1, digits[:1000]), (2, digits)])
    (_, prefix_score), (_, full_score) = collect_sorted_tuples(
        score_documents(docs, train_docs, 10), "doc_id", "score"
    )
    assert prefix_score - full_score == pytest.approx(1000 * math.log10(256), rel=1e-4)


def test_untrained_model_uses_eight_bits_per_byte(spark):
    scored = score_documents(
        create_docs_df(spark, [(1, "Ab  c")]), create_docs_df(spark, []), 10
    )
    assert collect_sorted_tuples(scored) == [
        pytest.approx((1, 3, 0, 0, 0, -48 * math.log10(2), 8), rel=1e-5)
    ]


def test_language_model_scores_query_matches_reference(spark, data_dir):
    sf_dir = data_dir("sf0.01")
    rows = read_table_rows(sf_dir)
    held_out_ids = {
        doc_id for doc_id, _ in rows if crc32(str(doc_id).encode()) % 7 == 2
    }
    scored = language_model_scores(spark, sf_dir)
    expected = reference_base_scores(
        rows, [row for row in rows if row[0] not in held_out_ids]
    )
    assert_same_rows(collect_sorted_tuples(scored, *BASE_COLUMNS), list(expected))
    held_out_rows = collect_dicts(scored.filter("held_out"))
    assert {row["doc_id"] for row in held_out_rows} == held_out_ids
    assert np.median([row["bits_per_byte"] for row in held_out_rows]) < 2.4
