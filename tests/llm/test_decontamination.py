"""Test benchmark overlap detection against a brute-force sliding-window reference."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
import regex

from tests.llm.corpus import (
    create_docs_df,
    make_edge_case_rows,
    generate_words,
    read_table_rows,
    generate_text,
)
from tests.support import assert_same_rows, frame, collect_sorted_tuples
from trilane.llm.decontamination import (
    OverlapRule,
    find_benchmark_overlaps,
    drop_contaminated,
)
from trilane.llm.queries import benchmark_contamination

ITEMS_SCHEMA = "item_id BIGINT, text STRING"


def brute_force_overlaps(rows, items):
    def tokenize(text):
        return regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())

    def get_match_threshold(length):
        return length if length < 8 else min(length - 1, 11)

    item_ids_by_window = defaultdict(set)
    for item_id, text in items:
        item_words = tokenize(text)
        for start in range(max(len(item_words) - 12, len(item_words) > 0)):
            item_ids_by_window[tuple(item_words[start : start + 13])] |= {item_id} - {
                None
            }
    inverted_index = defaultdict(list)
    for window in item_ids_by_window:
        for offset, word in enumerate(window):
            inverted_index[word].append((window, offset))
    for doc_id, text in rows:
        doc_words = tokenize(text)
        match_counts = Counter(
            (w, pos - offset)
            for pos, word in enumerate(doc_words)
            for w, offset in inverted_index[word]
        )
        hits = [
            (w, start)
            for (w, start), n in match_counts.items()
            if n >= get_match_threshold(len(w))
        ]
        covered_positions = {
            start + i for window, start in hits for i in range(len(window))
        }
        item_ids = sorted(
            {i for w, _ in hits for i in item_ids_by_window[w] if len(w) >= 8}
        )
        short_item_ids = sorted(
            {i for w, _ in hits for i in item_ids_by_window[w] if len(w) < 8}
        )
        yield doc_id, bool(hits), item_ids, len(
            covered_positions & set(range(len(doc_words)))
        ), short_item_ids


def changed(words, positions):
    return " ".join("other" if i in positions else word for i, word in enumerate(words))


def test_overlap_allows_at_most_two_substitutions(spark):
    item_words = generate_words("item", 13)
    edits = [positions for n in range(4) for positions in combinations(range(13), n)]
    rows = [
        (i, f"{generate_text(i, i % 7)} {changed(item_words, edit)} end")
        for i, edit in enumerate(edits)
    ]
    overlaps = find_benchmark_overlaps(
        create_docs_df(spark, rows),
        frame(spark, ITEMS_SCHEMA, [(9, " ".join(item_words))]),
    )
    assert collect_sorted_tuples(overlaps) == [
        (i, True, [9], 13, []) if len(edit) <= 2 else (i, False, [], 0, [])
        for i, edit in enumerate(edits)
    ]


def test_short_items_require_exact_match_and_longer_items_allow_one_substitution(spark):
    items = {n: [f"w{n}x{i}" for i in range(n)] for n in range(1, 13)}
    cases = [
        (n, edit) for n in items for k in range(3) for edit in combinations(range(n), k)
    ]
    rows = [
        (i, f"so {changed(items[n], edit)} end") for i, (n, edit) in enumerate(cases)
    ]
    benchmark = frame(
        spark, ITEMS_SCHEMA, [(n, " ".join(words)) for n, words in items.items()]
    )

    def get_expected_overlap(n, edit):
        if len(edit) > (n >= 8):
            return False, [], 0, []
        return (True, [n], n, []) if n >= 8 else (True, [], n, [n])

    overlaps = find_benchmark_overlaps(create_docs_df(spark, rows), benchmark)
    assert collect_sorted_tuples(overlaps) == [
        (i, *get_expected_overlap(*case)) for i, case in enumerate(cases)
    ]


def test_short_item_contamination_can_be_disabled(spark):
    docs = create_docs_df(spark, [(1, "oh yes")])
    items = frame(spark, ITEMS_SCHEMA, [(9, "Yes")])
    assert (
        drop_contaminated(
            docs, items, OverlapRule(short_items_contaminate=False)
        ).count()
        == 1
    )


def test_reports_all_items_sharing_a_passage(spark):
    passage = generate_text("shared", 13)
    items = [
        (1, passage),
        (2, passage),
        (3, f"{generate_text(3, 9)} {passage}"),
        (4, generate_text(4, 20)),
    ]
    overlaps = find_benchmark_overlaps(
        create_docs_df(spark, [(7, passage)]), frame(spark, ITEMS_SCHEMA, items)
    )
    assert collect_sorted_tuples(overlaps, "item_ids", "n_overlap_words") == [
        ([1, 2, 3], 13)
    ]


def test_rejects_masks_that_could_miss_overlaps():
    with pytest.raises(ValueError, match="masks miss"):
        OverlapRule(masks=("######",))


def test_edge_case_documents_and_items_match_reference(spark, both_plans):
    rng = random.Random(2)
    lengths = [3, 7, 8, 10, 11, 12, 13, 14, 30, 60]
    items = [(n, generate_text(f"item {n}", n)) for n in lengths]
    items += [
        (70, None),
        (71, ""),
        (72, items[-1][1]),
        items[-2],
        (None, generate_text("no id", 20)),
    ]
    items += [
        (73, generate_text("repeated", 20)),
        (74, generate_text("first", 20)),
        (75, "la " * 20),
    ]
    rows = [*make_edge_case_rows(), (199, "La, " * 50)]
    for doc_id in range(200, 400):
        item_words = generate_words(f"item {(n := rng.choice(lengths))}", n)[
            rng.choice([0, 0, 1, 2, 5]) :
        ]
        excerpt = changed(item_words, rng.sample(range(n), rng.randint(0, n // 4)))
        excerpt = excerpt.upper().replace(" ", rng.choice([" ", ",\n", " | "]))
        rows.append(
            (
                doc_id,
                f"{generate_text(doc_id, doc_id % 4)} {excerpt} {generate_text(0, doc_id % 3)}",
            )
        )
    docs = create_docs_df(spark, rows)
    benchmark = frame(spark, ITEMS_SCHEMA, items)
    expected = list(brute_force_overlaps(rows, items))
    assert_same_rows(
        collect_sorted_tuples(find_benchmark_overlaps(docs, benchmark)), expected
    )
    clean_rows = [
        row for row, (_, contaminated, *_) in zip(rows, expected) if not contaminated
    ]
    assert 50 < len(clean_rows) < len(rows) - 50
    assert_same_rows(
        collect_sorted_tuples(drop_contaminated(docs, benchmark), "doc_id", "text"),
        clean_rows,
    )


def test_empty_benchmark_keeps_all_rows(spark):
    docs = create_docs_df(spark, [(1, "a"), (1, "a"), (None, None)])
    assert collect_sorted_tuples(
        drop_contaminated(docs, frame(spark, ITEMS_SCHEMA, []))
    ) == collect_sorted_tuples(docs)


def test_benchmark_contamination_query_matches_reference(spark, data_dir):
    sf_dir = data_dir("sf0.001")
    items = read_table_rows(sf_dir, "benchmark", ("item_id", "text"))
    expected = list(brute_force_overlaps(read_table_rows(sf_dir), items))
    assert any(contaminated for _, contaminated, *_ in expected)
    assert_same_rows(
        collect_sorted_tuples(benchmark_contamination(spark, sf_dir)), expected
    )
