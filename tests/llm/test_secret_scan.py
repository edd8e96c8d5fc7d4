"""Tests for secret detection by pattern and by token efficiency. All credentials are fake."""

import base64
import random
import re
from string import ascii_lowercase, ascii_uppercase

import pytest

from tests.llm.corpus import (
    DOCS_SCHEMA,
    create_docs_df,
    make_edge_case_rows,
    sha256,
    read_table_rows,
)
from tests.support import (
    to_arrow_table,
    assert_same_rows,
    collect_dicts,
    collect_sorted_tuples,
)
from trilane.llm.inputs import get_tokenizer_path
from trilane.llm.queries import BYTE_RANKS, secret_spans
from trilane.llm.secret_scan import RANDOM_KIND, find_secrets

FAKE_HEX = "0123456789abcdef" * 2
FAKE_KEY = "q7Xz9Kp2Vw4Jm8Rt5Yb3Nc6F"


def run_secret_scan(spark, texts, **options):
    docs_df = create_docs_df(spark, list(enumerate(texts)))
    return collect_dicts(
        find_secrets(docs_df, get_tokenizer_path(BYTE_RANKS), **options).orderBy(
            "doc_id"
        )
    )


def reference_secret_spans(text):
    name_pattern = "(password|passwd|secret|token|api_?key)"
    assignments = re.finditer(
        name_pattern + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        text,
        re.I | re.A,
    )
    spans = [(m.start(), 0, m.end()) for m in assignments if len(m[2]) >= 6]
    spans += [
        (m.start(), 1, m.end())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    spans += [
        (m.start(), 2, m.end())
        for m in re.finditer("[0-9a-f]+", text)
        if len(m[0]) >= 24
    ]
    return [
        (("assign", "access", "hex")[kind], start, end)
        for start, kind, end in sorted(spans)
    ]


def test_secret_spans_query_reports_known_patterns(spark, data_dir, landing):
    synthetic_texts = [
        f'😀 TOKEN" : "{FAKE_HEX}" and Api_Key=AKIA{"X" * 16}',
        f"password=short secret=token:abcdefgh AKIA{'X' * 15} {FAKE_HEX[:23]}",
        "paſſword=abcdefgh toKen=abcdefgh passwd\t=abcdefgh apikey='a.b-c_d'",
    ]
    rows = [
        *read_table_rows(data_dir("sf0.01")),
        *make_edge_case_rows(),
        *enumerate(synthetic_texts, 5000),
    ]
    expected = []
    for doc_id, text in rows:
        spans = reference_secret_spans(text or "")
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = (serialized.count(kind) for kind in ("assign", "access", "hex"))
        expected.append((doc_id, *counts, sha256(serialized), serialized))
    landing.add(documents=to_arrow_table(DOCS_SCHEMA, rows))
    assert_same_rows(collect_sorted_tuples(secret_spans(spark, landing.dir)), expected)


def test_detects_random_strings_without_known_pattern(spark):
    rng = random.Random(3)
    keys = [
        base64.b64encode(rng.randbytes(rng.randint(18, 48))).decode()
        for _ in range(300)
    ]
    results = run_secret_scan(spark, [f"é send {key} along" for key in keys])
    detected = [
        [(s["kind"], s["start"], s["end"]) for s in result["spans"]]
        == [(RANDOM_KIND, 7, 7 + len(key))]
        for key, result in zip(keys, results)
    ]
    assert sum(detected) >= 0.99 * len(keys)


@pytest.mark.parametrize("alphabet", [ascii_lowercase, ascii_uppercase])
def test_detects_single_case_random_strings_but_not_words(spark, alphabet):
    # Fake app passwords, half of them with a numeric suffix.
    rng = random.Random(3)
    keys = ["".join(rng.choices(alphabet, k=16)) + "47" * (i % 2) for i in range(600)]
    *results, words_result = run_secret_scan(
        spark, [*keys, "hydroxychloroquine HYDROXYCHLOROQUINE"]
    )
    detected = [
        [span["kind"] for span in result["spans"]] == [RANDOM_KIND]
        for result in results
    ]
    assert sum(detected) >= 0.85 * len(keys)
    assert words_result["spans"] == []


def test_digests_identifiers_and_words_are_not_flagged(spark):
    non_secrets = [
        "123e4567-e89b-12d3-a456-426614174000",
        sha256("x").upper(),
        "sha384-oqVuAfXRKap7fdgcCY5uykM6+R9GqQ8K/uxy9rx7HNQlGYl1kPzQho1wx4JwY8wC",
        "01ARZ3NDEKTSV4RRFFQ69G5FAV",
        "4146510152328576 2025-10-24T12-54-00Z",
        "AbstractSingletonProxyFactoryBean parseHTTPResponseHeaders MAX_RETRY_COUNT_V2",
        "/usr/lib/x86_64-linux-gnu/libssl3 Donaudampfschifffahrtsgesellschaft",
        "-" * 100_000 + " " + "xy" * 100_000,
    ]
    assert [result["spans"] for result in run_secret_scan(spark, non_secrets)] == [
        []
    ] * len(non_secrets)


def test_masking_replaces_overlapping_spans_once(spark):
    text = f"token = {FAKE_HEX} then {FAKE_KEY}, the end"
    (result,) = run_secret_scan(spark, [text], mask="***")
    assert [span["kind"] for span in result["spans"]] == ["assign", "hex", RANDOM_KIND]
    assert result["redacted"] == "token = *** then ***, the end"


def test_assignment_span_covers_name_and_value(spark):
    (result,) = run_secret_scan(spark, [f'😀 Token": "{FAKE_HEX}"'], mask="***")
    spans = [(s["kind"], s["start"], s["end"]) for s in result["spans"]]
    assert spans == [("assign", 2, 43), ("hex", 11, 43)]
    assert [span["secret_start"] for span in result["spans"]] == [11, 11]
    assert result["redacted"] == '😀 Token": "***"'
