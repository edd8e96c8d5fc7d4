import json

from pyspark.sql.functions import lit, struct

from tests.support import evaluate_column_function, frame, collect_sorted_tuples
from trilane.functions.documents import (
    to_json_object,
    numbers_as_text,
    with_parsed_json,
)


def test_parses_only_well_formed_json_objects(spark):
    # The malformed inputs are synthetic.
    cases = {
        '{"a": 1, "b": {"c": "x"}}': {"a": 1, "b": {"c": "x"}},
        " {} ": {"a": None, "b": None},
        '{"A": 1}': {"a": None, "b": None},
        '{"a": "text", "b": {"c": "x"}}': {"a": None, "b": {"c": "x"}},
        '{"b": [1], "a": 2}': {"a": 2, "b": None},
    }
    truncated = ['{"a": 1, "b": {"c": "x"}', '{"a": 1, "b": {"c": "x', '{"a": 1,', "{"]
    trailing_content = ['{"a": 1} and more', '{"a": 1}{"a": 2}', '{"a": 1}}']
    other_invalid = [
        "[{}]",
        "null",
        "5",
        '"text"',
        "{'a': 1}",
        '{"a": NaN}',
        "<html>",
        "",
        None,
    ]
    cases |= dict.fromkeys(truncated + trailing_content + other_invalid)
    df = frame(spark, "text STRING", [(text,) for text in cases])
    assert (
        dict(
            collect_sorted_tuples(
                with_parsed_json(df, "text", "a: INT, b: STRUCT<c: STRING>")
            )
        )
        == cases
    )


def test_numbers_as_text_preserves_number_formatting(spark):
    document = r'{"a": 5.0, "b": [1.50, -1e-7], "c 1": "say \"2\" \\", "d": null}'
    (quoted,) = evaluate_column_function(spark, "STRING", [document], numbers_as_text)
    assert json.loads(quoted) == json.loads(document, parse_float=str)


def test_to_json_object_keeps_nulls_and_embeds_raw_json(spark):
    def serialize(name):
        return to_json_object(struct(name.alias("name")), extra=lit('{"x":5.0}'))

    assert evaluate_column_function(spark, "STRING", [None, 'a "}"'], serialize) == [
        '{"name":null,"extra":{"x":5.0}}',
        r'{"name":"a \"}\"","extra":{"x":5.0}}',
    ]
