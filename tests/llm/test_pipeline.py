"""End-to-end pipeline tests and checks shared by all corpus queries. The toxic term is made up."""

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import (
    DOCS_SCHEMA,
    create_docs_df,
    make_edge_case_rows,
    generate_words,
    generate_text,
)
from tests.support import LandingZone, to_arrow_table, collect_sorted_tuples
from trilane.llm import queries
from trilane.llm.inputs import get_tokenizer_path

NATIVE_QUERIES = [
    queries.benchmark_contamination,
    queries.exact_duplicate_groups,
    queries.document_shards,
]
ALL_QUERIES = [
    *NATIVE_QUERIES,
    queries.document_token_counts,
    queries.toxicity_scores,
    queries.language_model_scores,
    queries.simhash_components,
    queries.secret_spans,
    queries.repeated_passages,
    queries.bpe_round_trip,
    corpus_pipeline.run,
]

CLEAN_DOCS = [(doc_id, generate_text(doc_id, 80)) for doc_id in range(150)]
LONG_DOC_WORDS = generate_words("long original", 6000)
INJECTED_DOCS = [
    *((doc_id, f"{generate_text(doc_id, 80)} zorblak") for doc_id in range(200, 260)),
    (300, CLEAN_DOCS[7][1].replace(" ", "\n ")),
    (301, CLEAN_DOCS[8][1].upper()),
    (303, " ".join(["edited", *LONG_DOC_WORDS[1:]])),
    (304, f"{generate_text(304, 40)} {generate_text('item', 20)}"),
]


def create_data_dir(spark, directory, docs=(), labels=(), benchmark_items=()):
    tables = {
        "documents": to_arrow_table(DOCS_SCHEMA, docs),
        "labels": to_arrow_table("doc_id BIGINT, toxic INT", labels),
        "benchmark": to_arrow_table("item_id BIGINT, text STRING", benchmark_items),
    }
    return LandingZone(spark, directory).add(**tables).dir


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    labels = [
        (doc_id, int(doc_id >= 200)) for doc_id in [*range(120), *range(200, 245)]
    ]
    docs = [*CLEAN_DOCS, (302, " ".join(LONG_DOC_WORDS)), *INJECTED_DOCS]
    directory = tmp_path_factory.mktemp("planted")
    return create_data_dir(
        spark, directory, docs, labels, [(1, generate_text("item", 20))]
    )


def test_pipeline_drops_injected_docs_and_tokenizes_the_rest(spark, planted):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.WORD_BPE))
    expected = [
        (i, tokenizer.encode(text).ids)
        for i, text in [*CLEAN_DOCS, (302, " ".join(LONG_DOC_WORDS))]
    ]
    assert (
        collect_sorted_tuples(corpus_pipeline.run(spark, planted), "doc_id", "ids")
        == expected
    )


def test_stages_handle_edge_case_rows_and_preserve_schema(spark, planted, tmp_path):
    docs_df = original_df = create_docs_df(spark, make_edge_case_rows())
    row_counts = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == original_df.dtypes
        stage(spark, docs_df, planted).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        row_counts.append(docs_df.count())
    # Two extra empty texts, a blank text and a repeated row are exact duplicates.
    # Blank text is also a near-duplicate of empty text.
    assert row_counts == [
        len(make_edge_case_rows()) - n_dropped for n_dropped in (0, 4, 5, 5, 5)
    ]


@pytest.mark.parametrize("query", ALL_QUERIES)
def test_empty_tables_return_empty_result(spark, tmp_path, query):
    result_df = query(spark, create_data_dir(spark, tmp_path))
    assert result_df.columns[0] == "doc_id" and collect_sorted_tuples(result_df) == []


@pytest.mark.parametrize("query", NATIVE_QUERIES)
def test_native_queries_avoid_python_udfs_and_cross_joins(
    spark, planted, plans_of, query
):
    plans = plans_of(lambda: query(spark, planted))
    assert not any(
        operator in plans
        for operator in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
    )
