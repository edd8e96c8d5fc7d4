"""Parse and serialize JSON documents stored in string columns."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_json,
    get,
    inline,
    left,
    length,
    lit,
    regexp_replace,
    to_json,
    try_parse_json,
    when,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_faulty",
}

# Envelope field names are randomized so that input documents cannot spoof them.
_PARTS, _ENDED = (f"_{secrets.token_hex(6)}" for _ in range(2))

_STRING_OR_NUMBER_PATTERN = r'"((?:[^"\\]++|\\.)*+)"|(-?\d[\d.eE+-]*+)'


def with_parsed_json(
    df: DataFrame, text: Column | str, schema: str, many: bool = False
) -> DataFrame:
    """Parse JSON into ``document``: a struct, or an array of structs if ``many``; null if invalid.

    ``from_json`` alone returns partial results for truncated documents and ignores trailing text.
    Wrapping the document in an array, followed by an end marker, detects both cases. A field of
    the wrong type becomes null without affecting the rest of the document.
    """
    element_type = f"STRUCT<{schema}, {_ENDED}: BOOLEAN>"
    end_marker = f'{{"{_ENDED}":true}}'
    payload = get(_PARTS, 0)
    trailer = get(_PARTS, 1)
    if many:
        element_type = f"ARRAY<{element_type}>"
        end_marker = f"[{end_marker}]"
        trailer = get(trailer, 0)
    else:
        payload = payload.dropFields(_ENDED)
    wrapped_json = concat(lit(f'{{"{_PARTS}":['), text, lit(f",{end_marker}]}}"))
    envelope = from_json(
        wrapped_json,
        f"{_PARTS} ARRAY<{element_type}>, _faulty STRING",
        _STRICT_JSON_OPTIONS,
    )
    is_well_formed = col("_faulty").isNull() | try_parse_json("_faulty").isNotNull()
    # Catalyst would inline a plain expression into every filter on it, re-parsing the JSON each
    # time. A generator prevents that, and this one yields exactly one row per input row.
    return df.select("*", inline(array(envelope))).select(
        *df.columns, when(trailer[_ENDED] & is_well_formed, payload).alias("document")
    )


def numbers_as_text(document: Column | str) -> Column:
    """Quote the numeric literals in valid JSON so that parsing preserves their exact text."""
    return regexp_replace(document, _STRING_OR_NUMBER_PATTERN, '"$1$2"')


def to_json_object(fields: Column, **raw_json_fields: Column) -> Column:
    """Serialize a struct as a JSON object, including nulls, and append pre-serialized fields."""
    serialized = to_json(fields, {"ignoreNullFields": "false"})
    extra_fields = [
        concat(lit(f',"{name}":'), value) for name, value in raw_json_fields.items()
    ]
    return concat(left(serialized, length(serialized) - 1), *extra_fields, lit("}"))
