"""Instants as UTC readings of type `timestamp_ntz`.

Spark's `date_trunc`, `date_format` and `timestampdiff` pass such a reading through the session's
time zone, which moves the readings that the zone skips in spring. Nothing here depends on that zone.
"""

from __future__ import annotations

from calendar import monthrange
from collections.abc import Callable
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowtide.functions.columns import ColumnOrName, column

Instant = datetime | str

OPEN_END = datetime(9999, 12, 31, 23, 59, 59)
EPOCH = datetime(1970, 1, 1)

MICROS_PER_UNIT = {
    "microsecond": 1,
    "millisecond": 1_000,
    "second": 1_000_000,
    "minute": 60_000_000,
    "hour": 3_600_000_000,
    "day": 86_400_000_000,
}

_ISO_DATETIME_PATTERN = r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?"


def to_datetime(instant: Instant, precision: str = "microsecond") -> datetime:
    """Convert a datetime or ISO string to naive UTC, truncated to `precision`. Naive input is treated as UTC."""
    value = datetime.fromisoformat(instant) if isinstance(instant, str) else instant
    if value.tzinfo is not None:
        value = value.astimezone(timezone.utc).replace(tzinfo=None)
    return value - (value - EPOCH) % timedelta(microseconds=_micros_per(precision))


def months_before(instant: Instant, months: int) -> datetime:
    """Subtract calendar months, clamping the day to the last day of the resulting month."""
    value = to_datetime(instant)
    year, month = divmod(value.year * 12 + value.month - 1 - months, 12)
    return value.replace(
        year=year, month=month + 1, day=min(value.day, monthrange(year, month + 1)[1])
    )


def literal(instant: Instant, precision: str = "microsecond") -> Column:
    return F.lit(to_datetime(instant, precision).isoformat()).cast("timestamp_ntz")


def open_end() -> Column:
    """Return the sentinel end timestamp used for live rows."""
    return literal(OPEN_END)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of whole seconds from `start` to `end`."""
    return (column(end) - column(start)).cast("bigint")


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return (
        (column(end) - column(start)).cast("decimal(18,6)") * MICROS_PER_UNIT["second"]
    ).cast("bigint")


def epoch_seconds(timestamp: ColumnOrName) -> Column:
    return seconds_between(literal(EPOCH), timestamp)


def truncate(timestamp: ColumnOrName, unit: str, multiple: int = 1) -> Column:
    """Round a timestamp down to an epoch-aligned interval of `multiple` units."""
    remainder_micros = F.pmod(
        micros_between(literal(EPOCH), timestamp), F.lit(_micros_per(unit) * multiple)
    )
    return F.timestamp_add("MICROSECOND", -remainder_micros, column(timestamp))


def month_number(timestamp: ColumnOrName) -> Column:
    """Return the year and month as a yyyyMM integer, such as 202610."""
    day = column(timestamp).cast("date")
    return F.year(day) * 100 + F.month(day)


def format_month(year_month: ColumnOrName) -> Column:
    """Format a `month_number` value as yyyy-MM."""
    return F.format_string(
        "%04d-%02d", F.floor(column(year_month) / 100), column(year_month) % 100
    )


def format_timestamp(timestamp: ColumnOrName) -> Column:
    """Format as yyyy-MM-dd HH:mm:ss plus any fraction. Reports use strings because `OPEN_END` overflows in pandas."""
    return column(timestamp).cast("string")


def parse_iso(text: ColumnOrName) -> Column:
    """Parse an ISO timestamp like 2026-11-01T08:15:02.123Z. The zone defaults to UTC; invalid input gives null."""
    text = column(text)
    zoned_text = F.when(
        text.rlike(_ISO_DATETIME_PATTERN + r"(Z|[+-]\d\d:\d\d)\z"), text
    ).when(text.rlike(_ISO_DATETIME_PATTERN + r"\z"), F.concat(text, F.lit("Z")))
    return F.timestamp_add(
        "MICROSECOND",
        F.unix_micros(zoned_text.try_cast("timestamp_ltz")),
        literal(EPOCH),
    )


def to_local(timestamp: ColumnOrName, zone: str) -> Column:
    """Convert UTC to local time in `zone`, using the daylight saving rules at that time. `OPEN_END` is unchanged."""
    timestamp = column(timestamp)
    offset = _zone_offset_seconds(timestamp, zone, F.from_utc_timestamp)
    return F.when(timestamp >= open_end(), timestamp).otherwise(
        F.timestamp_add("SECOND", offset, timestamp)
    )


def format_with_zone_offset(timestamp: ColumnOrName, zone: str) -> Column:
    """Format a timestamp, unconverted, with the offset of `zone` at that local time, like 2026-07-01 08:00:00 +02:00.

    A timestamp in a daylight saving gap or overlap gets the offset from before the transition.
    """
    offset = -_zone_offset_seconds(timestamp, zone, F.to_utc_timestamp)
    minutes = F.floor(F.abs(offset) / 60)
    return F.concat(
        format_timestamp(timestamp),
        F.when(offset < 0, " -").otherwise(" +"),
        F.lpad(F.floor(minutes / 60).cast("string"), 2, "0"),
        F.lit(":"),
        F.lpad((minutes % 60).cast("string"), 2, "0"),
    )


def _zone_offset_seconds(
    timestamp: ColumnOrName, zone: str, convert: Callable[[Column, str], Column]
) -> Column:
    """Return the shift in seconds that `convert` applies. Avoids `convert_timezone`, which parses the zone per row."""
    seconds = epoch_seconds(timestamp)
    return F.unix_seconds(convert(F.timestamp_seconds(seconds), zone)) - seconds


def _micros_per(unit: str) -> int:
    if unit not in MICROS_PER_UNIT:
        raise ValueError(
            f"precision must be one of {', '.join(MICROS_PER_UNIT)}, not {unit!r}"
        )
    return MICROS_PER_UNIT[unit]
