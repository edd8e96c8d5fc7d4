"""Tests for the toxicity model on held-out labels. The insults and groups here are made up."""

import random
from zlib import crc32

import pyarrow as pa
import pytest

from tests.llm.corpus import (
    create_docs_df,
    make_edge_case_rows,
    generate_words,
    read_table_rows,
    generate_text,
)
from tests.support import assert_same_rows, frame, collect_sorted_tuples
from trilane.llm.queries import toxicity_scores
from trilane.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)

LABELS_SCHEMA = "doc_id BIGINT, toxic INT"


def held_out_accuracy(spark, texts, labels, config):
    docs_df = create_docs_df(spark, list(enumerate(texts)))
    n_train = len(texts) * 3 // 4
    model = fit_toxicity(
        docs_df, frame(spark, LABELS_SCHEMA, list(enumerate(labels[:n_train]))), config
    )
    scores = collect_sorted_tuples(score_toxicity(docs_df, model))[n_train:]
    return sum((score >= 0.5) == labels[i] for i, score in scores) / len(scores)


def test_learns_pairwise_interactions_that_linear_model_cannot(spark):
    # Each word is toxic with one group and harmless with the other, so no word is predictive alone.
    rng = random.Random(4)
    texts, labels = [], []
    for i in range(1200):
        insult, group = rng.randrange(2), rng.randrange(2)
        words = [
            ("grubby", "flaky")[insult],
            ("wizards", "dwarves")[group],
            *generate_words(i, 12, 60),
        ]
        texts.append(" ".join(rng.sample(words, len(words))))
        labels.append(int(insult == group))
    assert (
        held_out_accuracy(spark, texts, labels, TrainingConfig(shard_examples=450))
        >= 0.95
    )
    assert held_out_accuracy(spark, texts, labels, TrainingConfig(factors=0)) <= 0.7


def test_learns_interactions_between_unselected_terms(spark):
    # The stop words are more frequent than the interacting words, and none is predictive alone.
    stop_words = "a an as at be by he if in is it of".split()
    texts, labels = [], []
    for i in range(2400):
        insult, group = i % 2, i // 2 % 2
        pair = [("grubby", "flaky")[insult], ("wizards", "dwarves")[group]]
        texts.append(" ".join([*pair, *stop_words, *generate_words(i, 12, 300)]))
        labels.append(int(insult == group))
    assert held_out_accuracy(spark, texts, labels, TrainingConfig(max_terms=20)) >= 0.95


def test_handles_edge_case_rows_and_labels(spark):
    rows = [
        (i, f"{generate_text(i, 30)} {'Zorblak!' * (i % 4 == 0)}")
        for i in range(1000, 1400)
    ]
    labels = [(i, int(i % 4 == 0)) for i, _ in rows]
    labels += [
        (None, 1),
        (1001, None),
        (1000, 0),
        (0, 0),
        (103, 0),
        (103, 0),
        (77777, 1),
    ]
    toxic_suffix_doc = (2000, f"{generate_text('long', 150_000)} zorblakish")
    docs_df = create_docs_df(spark, [*rows, *make_edge_case_rows(), toxic_suffix_doc])
    model = fit_toxicity(docs_df, frame(spark, LABELS_SCHEMA, labels))
    scores = collect_sorted_tuples(score_toxicity(docs_df, model))
    assert len(scores) == docs_df.count() and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[0] == dict(scores)[1]
    non_toxic_rows = [row for row in rows if row[0] % 4] + make_edge_case_rows()
    assert_same_rows(
        collect_sorted_tuples(drop_toxic(docs_df, model), "doc_id", "text"),
        non_toxic_rows,
    )


def test_keeps_all_docs_when_labels_are_empty(spark):
    docs_df = create_docs_df(spark, [(1, "a"), (2, None)])
    assert (
        drop_toxic(
            docs_df, fit_toxicity(docs_df, frame(spark, LABELS_SCHEMA, []))
        ).count()
        == 2
    )


@pytest.mark.parametrize(("data_set", "least_f1"), [("sf0.01", 0.8), ("sf0.1", 0.95)])
def test_toxicity_scores_query_meets_min_f1_on_held_out_labels(
    spark, data_dir, data_set, least_f1
):
    input_dir = data_dir(data_set)
    labels = dict(read_table_rows(input_dir, "labels", ("doc_id", "toxic")))
    rows = collect_sorted_tuples(toxicity_scores(spark, input_dir))
    assert [(i, held_out) for i, held_out, *_ in rows] == [
        (i, crc32(str(i).encode()) % 5 == 0) for i, _ in read_table_rows(input_dir)
    ]
    assert all(predicted == (score >= 0.5) for *_, score, predicted in rows)
    pairs = [
        (labels[i], predicted)
        for i, held_out, _, predicted in rows
        if held_out and i in labels
    ]
    assert 2 * pairs.count((1, 1)) / sum(map(sum, pairs)) >= least_f1


def test_held_out_labels_do_not_affect_scores(spark, data_dir, landing):
    input_dir = data_dir("sf0.001")
    ids, labels = zip(*read_table_rows(input_dir, "labels", ("doc_id", "toxic")))
    flipped_labels = [
        label ^ (crc32(str(i).encode()) % 5 == 0) for i, label in zip(ids, labels)
    ]
    landing.copy(input_dir, "documents").add(
        labels=pa.table({"doc_id": ids, "toxic": flipped_labels})
    )
    assert collect_sorted_tuples(
        toxicity_scores(spark, landing.dir)
    ) == collect_sorted_tuples(toxicity_scores(spark, input_dir))
