from datetime import UTC, date, datetime

from tests.support import at, evaluate_column_function
from trilane.functions import times


def test_time_bucket_start_is_inclusive_and_handles_pre_epoch_timestamps(spark):
    cases = {
        at(0): at(0),
        at(599.999999): at(0),
        at(600): at(600),
        datetime.fromtimestamp(-0.5, UTC): datetime.fromtimestamp(-600, UTC),
    }
    bucket_starts = evaluate_column_function(
        spark, "TIMESTAMP", cases, lambda ts: times.time_bucket_start(ts, 600)
    )
    assert bucket_starts == list(cases.values())


def test_time_text_repeats_hour_when_dst_ends(spark):
    timestamps = [datetime(2025, 10, 26, hour, 30, tzinfo=UTC) for hour in range(3)]
    assert evaluate_column_function(
        spark, "TIMESTAMP", timestamps, times.time_text
    ) == [
        "26.10.2025 02:30",
        "26.10.2025 02:30",
        "26.10.2025 03:30",
    ]


def test_local_day_starts_before_utc_day(spark):
    timestamps = [datetime(2025, 10, 24, 22, 30, tzinfo=UTC)]
    assert evaluate_column_function(spark, "TIMESTAMP", timestamps, times.utc_day) == [
        date(2025, 10, 24)
    ]
    assert evaluate_column_function(
        spark, "TIMESTAMP", timestamps, times.local_day
    ) == [date(2025, 10, 25)]


def test_parse_instant_requires_utc_offset(spark):
    cases = {
        "2025-10-24 12:00:01.25 +0000 UTC": at(1.25),
        "2025-10-24 12:00:01 +0000 UTC": at(1),
        "2025-10-24 12:00:01.000002999 +0000 UTC": at(1.000002),
        "2025-10-24T12:00:01Z": at(1),
        "2025-10-24T13:00:01.5+01:00": at(1.5),
        "2025-10-24T06:30:01-0530": at(1),
        "2025-10-24T12:54Z": at(minutes=54),
        "20251024T125400Z": at(minutes=54),
        "2025-10-24T12:54:00,5Z": at(0.5, minutes=54),
        "20251024T14+02": at(0),
        "2025-10-24T12:00:00.1234567891Z": at(0.123456),
    }
    unparseable = [
        "2025-13-45 99:00:00 +0000 UTC",
        "2025-02-30T12:00:00Z",
        "2025-10-24T12:00:01",
    ]
    cases |= dict.fromkeys([*unparseable, "2025", "now", "n/a", "", None])
    assert evaluate_column_function(
        spark, "STRING", cases, times.parse_instant
    ) == list(cases.values())


def test_iso_timestamp_round_trips(spark):
    timestamps = [at(0), at(0.000001)]
    parsed = evaluate_column_function(
        spark,
        "TIMESTAMP",
        timestamps,
        lambda ts: times.parse_instant(times.format_iso_timestamp(ts)),
    )
    assert parsed == timestamps
