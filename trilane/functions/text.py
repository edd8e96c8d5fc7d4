"""Column expressions for cleaning, parsing and formatting text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    btrim,
    coalesce,
    format_number,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    repeat,
    replace,
    rtrim,
    split,
    substring_index,
    transform,
    when,
)

# The characters with Unicode's White_Space property.
UNICODE_WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009"
    "\u200a\u2028\u2029\u202f\u205f\u3000"
)

_DECIMAL_PATTERN = r"\A\s*([+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?)\s*\z"

# Allowed line break positions: on either side of a run of ASCII whitespace, after a hyphen
# between two syllables, or at the end of the text.
_LETTER_PATTERN = r"[\p{L}_]"
_AFTER_HYPHEN_PATTERN = rf"(?<={_LETTER_PATTERN}-?{_LETTER_PATTERN}-)(?={_LETTER_PATTERN}-?{_LETTER_PATTERN})"
_LINE_BREAK_PATTERN = (
    rf"(?:\z|(?=\s)(?<!\s)|(?<=\s)(?!\s)|(?<=-){_AFTER_HYPHEN_PATTERN})"
)


def strip_white_space(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace, including tabs and non-breaking spaces."""
    return btrim(text, lit(UNICODE_WHITE_SPACE))


def first_non_empty(*texts: Column | str) -> Column:
    """Return the first non-null, non-empty string. Whitespace-only strings count as non-empty."""
    return coalesce(*(nullif(text, lit("")) for text in texts))


def parse_decimal(text: Column | str) -> Column:
    """Parse a decimal as a double. Return null for '9,41' and, unlike a cast, 'NaN' and '1d'."""
    return regexp_extract(text, _DECIMAL_PATTERN, 1).try_cast("double")


def one_decimal(number: Column | str) -> Column:
    """Format a double to one decimal place, rounding its exact binary value half to even."""
    return replace(format_number(number, 1), lit(","))


def restore_line_breaks(text: Column | str) -> Column:
    """Unescape newlines by replacing each backslash followed by ``n`` with a line feed."""
    return replace(text, lit("\\n"), lit("\n"))


def expand_tabs(text: Column, tab_size: int = 8) -> Column:
    """Replace each tab with spaces up to the next tab stop on its line."""

    def expand_segment(segment: Column) -> Column:
        # Every segment starts on a tab stop, so the padding depends only on its last line.
        last_line = substring_index(substring_index(segment, "\n", -1), "\r", -1)
        padding = tab_size - (length(last_line) - 1) % tab_size
        return replace(segment, lit("\t"), repeat(lit(" "), padding))

    expanded = array_join(transform(split(text, r"(?<=\t)"), expand_segment), "")
    return when(text.contains("\t"), expanded).otherwise(text)


def wrap_lines(text: Column, width: int) -> Column:
    """Greedily wrap text into an array of lines of at most ``width`` characters.

    Whitespace at a break is dropped; newlines within a line are kept and count as one character.
    A word longer than ``width`` fills the current line and continues on the next.
    """
    whole_words_pattern = rf"(?>.{{1,{width}}}{_LINE_BREAK_PATTERN})(?=\z|\s|.{{1,{width}}}?{_LINE_BREAK_PATTERN})"
    line_pattern = rf"(?s)\G(?:\A|\s*+)({whole_words_pattern}|.{{1,{width}}})"
    lines = regexp_extract_all(expand_tabs(text), lit(line_pattern), 1)
    trimmed = transform(lines, lambda line: rtrim(line, lit(" \n\x0b\x0c\r")))
    return array_remove(trimmed, "")
