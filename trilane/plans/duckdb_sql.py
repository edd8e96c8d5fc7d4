"""Shared SQL fragments for the DuckDB reference queries that independently verify the results.

Each package's ``duckdb_sql`` module reimplements its queries in the simplest possible SQL,
over views named after the landed tables. The statements favour readability over performance.
"""

IN_GERMAN_BOX = """longitude BETWEEN 5.98865807458::DOUBLE AND 15.0169958839::DOUBLE
    AND latitude BETWEEN 47.3024876979::DOUBLE AND 54.983104153::DOUBLE"""

ON_GLOBE = "abs(latitude) <= 90 AND abs(longitude) <= 180"


def slot(time: str, seconds: int) -> str:
    """Return SQL for the start of the epoch-aligned bucket containing ``time``."""
    return f"to_timestamp(floor(epoch({time}) / {seconds}) * {seconds})"


def km(start_prefix: str, end_prefix: str) -> str:
    """Return SQL for the great-circle distance between two points, given their column prefixes."""
    return f"""(2 * 6371 * asin(sqrt(
        pow(sin(radians({end_prefix}latitude - {start_prefix}latitude) / 2), 2)
        + cos(radians({start_prefix}latitude)) * cos(radians({end_prefix}latitude))
        * pow(sin(radians({end_prefix}longitude - {start_prefix}longitude) / 2), 2))))"""


def json_object(text: str) -> str:
    """Return SQL that casts ``text`` to JSON if it is a valid JSON object, or else yields null."""
    return f"""CASE WHEN json_valid({text}) THEN
        CASE WHEN json_type({text}) = 'OBJECT' THEN {text}::JSON END END"""


def format_berlin_time(time: str, pattern: str = "%d.%m.%Y %H:%M") -> str:
    """Return SQL that formats a timestamp in the Europe/Berlin time zone."""
    return f"strftime(timezone('Europe/Berlin', {time}), '{pattern}')"
