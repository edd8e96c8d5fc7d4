import random
import textwrap

from pyspark.sql.functions import array, lit

from tests.support import evaluate_column_function
from trilane.functions import text
from trilane.functions.destinations import (
    normalize_destination,
    is_known_destination,
    normalize_place_name,
)


def wrapped(spark, texts, width):
    return evaluate_column_function(
        spark, "STRING", texts, lambda value: text.wrap_lines(value, width)
    )


def test_wrap_lines_matches_textwrap(spark):
    rng = random.Random(1)
    words = [
        "a",
        "Weg",
        "Brücke",
        "Nord-Süd",
        "x-y",
        "12-34",
        "🚧",
        "Bau-stellen-ende",
        "(B7),",
    ]
    separators = [" ", " ", " ", "  ", "\n", "\n\n", "\t", " \r\n", " " * 30]
    texts = [
        "".join(
            rng.choice(words) + rng.choice(separators) for _ in range(rng.randrange(25))
        )
        for _ in range(500)
    ]
    texts += ["  " + sample for sample in texts[:50]]
    expected = [textwrap.wrap(sample, 20, replace_whitespace=False) for sample in texts]
    assert wrapped(spark, texts, 20) == expected


def test_wrap_lines_splits_only_words_longer_than_width(spark):
    cases = {
        None: None,
        "": [],
        " \n\t ": [],
        "ab 0123456789": ["ab", "0123456789"],
        "ab 0123456789X": ["ab 0123456", "789X"],
        "x" * 25: ["x" * 10, "x" * 10, "x" * 5],
        "123456789 \xa0": ["123456789", "\xa0"],
    }
    assert wrapped(spark, cases, 10) == list(cases.values())


def test_wrap_lines_does_not_truncate_long_text(spark):
    long_text = "Umleitung über die Nebenstrecke\t" * 20_000
    (lines,) = wrapped(spark, [long_text], 80)
    assert " ".join(lines).split() == long_text.split()


def test_expand_tabs_matches_str_expandtabs(spark):
    texts = [
        "\t",
        "a\tb\t\tc",
        "12345678\tx",
        "long line\nab\tc",
        "abc\rd\te",
        "🚧\tx",
        "none",
    ]
    assert evaluate_column_function(spark, "STRING", texts, text.expand_tabs) == [
        t.expandtabs() for t in texts
    ]


def test_parse_decimal_accepts_only_decimal_literals(spark):
    cases = {"9.41": 9.41, " -.5 ": -0.5, "+7.": 7.0, "1E-3": 0.001}
    cases |= dict.fromkeys(
        ["9,41", "", "k. A.", "NaN", "inf", "1d", "0x1p3", "1 2", None]
    )
    assert evaluate_column_function(spark, "STRING", cases, text.parse_decimal) == list(
        cases.values()
    )


def test_one_decimal_matches_python_float_rounding(spark):
    numbers = [step / 20 for step in range(2100)] + [1234567.25, -0.04]
    assert evaluate_column_function(spark, "DOUBLE", numbers, text.one_decimal) == [
        f"{n:.1f}" for n in numbers
    ]


def test_first_non_empty_keeps_whitespace_only_strings(spark):
    actual = evaluate_column_function(
        spark, "STRING", [None, "", " "], lambda t: text.first_non_empty(t, lit("x"))
    )
    assert actual == ["x", "x", " "]


def test_place_name_and_destination_normalization_differ_on_non_space_whitespace(spark):
    cases = {
        " Kiel ": [True, True],
        " UnKnown ": [False, False],
        "  ": [False, False],
        "\t": [True, False],
        "\xa0unknown　": [True, False],
        None: [None, None],
    }

    def check_both_normalizations(value):
        return array(
            is_known_destination(normalize_place_name(value)),
            is_known_destination(normalize_destination(value)),
        )

    assert evaluate_column_function(
        spark, "STRING", cases, check_both_normalizations
    ) == list(cases.values())
