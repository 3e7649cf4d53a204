from datetime import datetime, timedelta, timezone

import pytest

from rowtide.functions import instants, text
from rowtide.functions.instants import OPEN_END
from tests.support import frame


def evaluate(spark, expression, data_type, values):
    return [
        row[0]
        for row in frame(spark, [(value,) for value in values], f"x {data_type}")
        .select(expression)
        .collect()
    ]


def assert_maps(spark, expression, data_type, cases):
    assert (
        dict(zip(cases, evaluate(spark, expression, data_type, cases), strict=True))
        == cases
    )


@pytest.mark.parametrize("unit", instants.MICROS_PER_UNIT)
def test_column_and_scalar_truncation_match(spark, unit):
    times = [
        datetime(2026, 3, 8, 2, 30, 59, 999_999),
        datetime(1969, 12, 31, 23, 59, 59, 500_001),
        OPEN_END,
    ]
    truncated = evaluate(spark, instants.truncate("x", unit), "timestamp_ntz", times)
    assert truncated == [instants.to_datetime(time, unit) for time in times]
    unit_duration = timedelta(microseconds=instants.MICROS_PER_UNIT[unit])
    assert all(
        timedelta(0) <= time - floor < unit_duration
        for time, floor in zip(times, truncated, strict=True)
    )


def test_timezone_aware_datetime_is_converted_to_utc():
    assert instants.to_datetime(
        datetime(2026, 1, 1, 1, tzinfo=timezone(timedelta(hours=2)))
    ) == datetime(2025, 12, 31, 23)


def test_unknown_precision_raises():
    with pytest.raises(ValueError, match="precision"):
        instants.to_datetime("2026-01-01", "fortnight")


def test_months_before_clamps_to_end_of_shorter_month():
    assert instants.months_before("2026-08-31 05:00:00", 18) == datetime(2025, 2, 28, 5)


def test_parse_iso(spark):
    cases = {
        "2026-03-08T02:15:02.123Z": datetime(2026, 3, 8, 2, 15, 2, 123_000),
        "2026-03-08T02:15:02": datetime(2026, 3, 8, 2, 15, 2),
        "2026-11-01T08:15:02+02:00": datetime(2026, 11, 1, 6, 15, 2),
        **dict.fromkeys(["2026-02-30T00:00:00Z", "2026", "now", "", None]),
    }
    assert_maps(spark, instants.parse_iso("x"), "string", cases)


def test_format_with_zone_offset_preserves_wall_clock_time(spark):
    cases = {
        datetime(2026, 3, 29, 2, 30): "2026-03-29 02:30:00 +01:00",
        datetime(2026, 10, 25, 2, 30): "2026-10-25 02:30:00 +02:00",
        OPEN_END: "9999-12-31 23:59:59 +01:00",
        None: None,
    }
    assert_maps(
        spark,
        instants.format_with_zone_offset("x", "Europe/Warsaw"),
        "timestamp_ntz",
        cases,
    )
    negative_offset_cases = {datetime(2026, 1, 1): "2026-01-01 00:00:00 -03:30"}
    assert_maps(
        spark,
        instants.format_with_zone_offset("x", "America/St_Johns"),
        "timestamp_ntz",
        negative_offset_cases,
    )


def test_to_local_respects_dst_and_preserves_open_end(spark):
    cases = {
        datetime(2026, 1, 1): datetime(2026, 1, 1, 1),
        datetime(2026, 7, 1): datetime(2026, 7, 1, 2),
        OPEN_END: OPEN_END,
    }
    assert_maps(spark, instants.to_local("x", "Europe/Warsaw"), "timestamp_ntz", cases)


def test_partial_mask(spark):
    # These phone numbers are synthetic test data.
    cases = {
        "0555-1234567": "05xxx34567",
        "12345678": "12xxx45678",
        "1234567": "xxx",
        "": "xxx",
        None: None,
    }
    assert_maps(spark, text.partial_mask("x", 2, "xxx", 5), "string", cases)
    assert_maps(spark, text.partial_mask("x", 1, "*", 0), "string", {"abc": "a*"})


def test_alphabetic_ranges_follow_dictionary_order(spark):
    cases = {
        **dict.fromkeys(["", " z", "9", "Émile", "hz"], "A-H"),
        **dict.fromkeys(["i", "I", "Øyvind", "pz"], "I-P"),
        **dict.fromkeys(["q", "Ωμέγα", None], "Q-Z"),
    }
    assert_maps(
        spark,
        text.alphabetic_range_label("x", {"A-H": "I", "I-P": "Q"}, "Q-Z"),
        "string",
        cases,
    )


def test_quote_name(spark):
    assert_maps(spark, text.quote_name("x"), "string", {"a]b[c": "[a]]b[c]", "": "[]"})
