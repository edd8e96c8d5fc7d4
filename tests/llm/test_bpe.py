"""Test BPE token ids and decoded text against the ``tokenizers`` library."""

import json
import random
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import (
    create_docs_df,
    make_edge_case_rows,
    sha256,
    read_table_rows,
    generate_text,
)
from tests.support import assert_same_rows, frame, collect_sorted_tuples
from trilane.llm import bpe
from trilane.llm.inputs import get_tokenizer_path
from trilane.llm.queries import WORD_BPE, bpe_round_trip

BYTE_BPE = "byte_bpe_50k.json"


def make_bpe_edge_case_rows():
    """Return the synthetic edge-case rows plus very long words and fuzzed Unicode strings."""
    rng = random.Random(1)
    fragments = [
        *"aaeenst'  \n\t1.AΣİé́ \x1f\x85😀中",
        "'ll",
        "<|endoftext|>",
        "<|",
        "ing",
    ]
    texts = ["a" * 5001, "=" * 3000, "".join(rng.choices("etaonis", k=40_000))]
    texts += ["".join(rng.choices(fragments, k=30)) for _ in range(400)]
    texts += [
        "".join(chr(rng.randrange(1, 0xD800)) for _ in range(20)) for _ in range(100)
    ]
    return [*make_edge_case_rows(), *enumerate(texts, 1000)]


def reference_round_trips(name, rows):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    encoded = (
        (i, tokenizer.encode(text or "", add_special_tokens=False).ids)
        for i, text in rows
    )
    return [
        (i, ids, tokenizer.decode(ids, skip_special_tokens=False)) for i, ids in encoded
    ]


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
def test_edge_cases_match_reference_tokenizer(spark, name):
    encoded = bpe.encode(
        create_docs_df(spark, make_bpe_edge_case_rows()),
        get_tokenizer_path(name),
        with_decoded=True,
    )
    assert_same_rows(
        collect_sorted_tuples(encoded),
        reference_round_trips(name, make_bpe_edge_case_rows()),
    )


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
def test_new_words_are_merged_in_one_batch_and_cached_regardless_of_punctuation(
    name, monkeypatch
):
    codec = bpe._Codec(Path(get_tokenizer_path(name)).read_text(encoding="utf-8"))
    calls, original_apply = [], bpe.MergeTable.apply
    monkeypatch.setattr(
        bpe.MergeTable, "apply", lambda *args: calls.append(1) or original_apply(*args)
    )
    words = generate_text("new", 500).split()
    for punctuation in ("", ",", ".", "?"):
        text = "a, a. a?" + "".join(f" {word}{punctuation}" for word in words)
        ((_, ids, _),) = reference_round_trips(name, [(1, text)])
        assert codec.encode(pa.array([text])).to_pylist() == [ids]
    assert len(calls) == 1


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
def test_splitting_on_punctuation_and_spaces_preserves_token_ids(name):
    # Build synthetic strings from fragments that can occur on either side of a split boundary.
    rng = random.Random(2)
    fragments = [*"asZ.,;:!?'1  \n\xa0\u2003\u3000\u0301\u0338éà", "<|endoftext|>"]
    texts = ["".join(rng.choices(fragments, k=i % 20)) for i in range(3000)]
    codec = bpe._Codec(Path(get_tokenizer_path(name)).read_text(encoding="utf-8"))
    for batch in ([""], [" "], texts):
        expected = [ids for _, ids, _ in reference_round_trips(name, enumerate(batch))]
        assert codec.encode(pa.array(batch)).to_pylist() == expected


def test_byte_level_round_trip_is_lossless(spark):
    path = get_tokenizer_path(BYTE_BPE)
    decoded = bpe.decode(
        bpe.encode(create_docs_df(spark, make_bpe_edge_case_rows()), path), path
    )
    assert_same_rows(
        collect_sorted_tuples(decoded),
        [(doc_id, text or "") for doc_id, text in make_bpe_edge_case_rows()],
    )


def test_decode_skips_invalid_token_ids(spark):
    rows = [(1, [320, None, -1, 10**6, 49407]), (2, None), (3, []), (4, [320])]
    encoded = frame(spark, "doc_id BIGINT, ids ARRAY<INT>", rows).coalesce(1)
    assert collect_sorted_tuples(bpe.decode(encoded, get_tokenizer_path(WORD_BPE))) == [
        (1, "a</w> <|endoftext|>"),
        (2, None),
        (3, ""),
        (4, "a</w>"),
    ]


def test_rejects_tokenizer_with_bpe_dropout(spark, tmp_path):
    config = json.loads(Path(get_tokenizer_path(WORD_BPE)).read_text())
    config["model"]["dropout"] = 0.1
    (path := tmp_path / "dropout.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="not a plain"):
        bpe.encode(create_docs_df(spark, []), str(path))


def test_bpe_round_trip_query_matches_reference(spark, data_dir):
    sf_dir = data_dir("sf0.001")
    expected = [
        (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(decoded))
        for doc_id, ids, decoded in reference_round_trips(
            WORD_BPE, read_table_rows(sf_dir)
        )
    ]
    assert_same_rows(collect_sorted_tuples(bpe_round_trip(spark, sf_dir)), expected)
