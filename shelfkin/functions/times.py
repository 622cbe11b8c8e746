"""Timestamp parsing and field extraction. All results are independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

TimestampLike = datetime | date | str


def to_datetime(value: TimestampLike | None) -> datetime | None:
    """Parse a date, datetime or ISO string, defaulting to UTC. Return ``None`` for ``None`` and ``''``."""
    if not value:
        return None
    parsed = datetime.fromisoformat(str(value))
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def in_range(
    timestamp: Column,
    start: TimestampLike | None = None,
    end: TimestampLike | None = None,
) -> Column:
    """Check whether ``start <= timestamp < end``. A missing or empty bound leaves that side unbounded."""
    condition = F.lit(True)
    if start:
        condition &= timestamp >= F.lit(to_datetime(start))
    if end:
        condition &= timestamp < F.lit(to_datetime(end))
    return condition


def parse_invoice_time(text: Column | str) -> Column:
    """Parse ``M/d/yy H:mm`` as UTC. Return null for other formats and invalid dates."""
    # Rearranging into ISO format and casting is twice as fast as parsing with a format pattern.
    year = F.left(F.substring_index(text, "/", -1), F.lit(2))
    month_and_day = F.replace(F.substring_index(text, "/", 2), F.lit("/"), F.lit("-"))
    iso = F.concat(
        F.lit("20"),
        year,
        F.lit("-"),
        month_and_day,
        F.lit(" "),
        F.substring_index(text, " ", -1),
    )
    return _cast_timestamp_if_matches(
        text, r"\d\d?/\d\d?/\d\d \d\d?:\d\d", F.concat(iso, F.lit(":00Z"))
    )


def parse_iso_time(text: Column | str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss``, with optional fractional seconds, as UTC. Return null for anything else."""
    return _cast_timestamp_if_matches(
        text, r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?", F.concat(text, F.lit("Z"))
    )


def _cast_timestamp_if_matches(text: Column | str, pattern: str, iso: Column) -> Column:
    return F.when(
        F.regexp_like(text, F.lit(rf"\A{pattern}\z")), iso.try_cast("timestamp")
    )


def to_local_timestamp(timestamp: Column | str, time_zone: str = "UTC") -> Column:
    """Convert a timestamp to local time in ``time_zone``, as a ``timestamp_ntz``."""
    utc = F.timestamp_add(
        "MICROSECOND",
        F.unix_micros(timestamp),
        F.lit("1970-01-01").cast("timestamp_ntz"),
    )
    return (
        utc
        if time_zone == "UTC"
        else F.convert_timezone(F.lit("UTC"), F.lit(time_zone), utc)
    )


def to_local_date(timestamp: Column | str, time_zone: str = "UTC") -> Column:
    return to_local_timestamp(timestamp, time_zone).cast("date")


def month_id(timestamp: Column | str) -> Column:
    """Return the UTC month in ``yyyy-MM`` format, such as ``2022-01``."""
    return F.date_format(to_local_date(timestamp), "yyyy-MM")


def weekday(timestamp: Column | str, time_zone: str = "UTC") -> Column:
    """Return the day of the week, from 0 (Monday) to 6 (Sunday)."""
    return F.weekday(to_local_date(timestamp, time_zone))


def hour(timestamp: Column | str, time_zone: str = "UTC") -> Column:
    return F.hour(to_local_timestamp(timestamp, time_zone))


def is_weekend(timestamp: Column | str, time_zone: str) -> Column:
    """Return 1 if the timestamp falls on a Saturday or Sunday in ``time_zone``, otherwise 0."""
    return (weekday(timestamp, time_zone) >= 5).cast("int")


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed difference ``end - start`` in fractional minutes, with microsecond precision."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 60_000_000


def floor_time(timestamp: Column | str, step: timedelta) -> Column:
    """Round ``timestamp`` down to a multiple of ``step`` since the epoch."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        micros - F.pmod(micros, F.lit(step // timedelta(microseconds=1)))
    )
