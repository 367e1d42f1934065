"""Timestamp parsing, bucketing and formatting.

All functions use UTC epoch time, so results do not depend on the session time zone.
"""

import re
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    date_from_unix_date,
    floor,
    lit,
    lpad,
    pmod,
    replace,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY
MICROS = 1_000_000

# The Unix epoch was a Thursday, so the first Monday is four days later.
FIRST_MONDAY = 4 * DAY

# Spark's cast validates dates but accepts many other formats, so match the format with a regex first.
_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME = r"\d\d:\d\d:\d\d"
_LOCAL_TIME = rf"{_DATE}[T ]{_TIME}(?:\.\d{{1,6}})?"
_ZONE = r"(?:Z|[+-]\d\d:\d\d)"
_BOUND = f"{_DATE} {_TIME}"


def _full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 date and time, returning null for any other input.

    Fractional seconds (up to six digits) and the offset are optional; the offset defaults to UTC.
    """
    with_offset = when(_full_match(text, _LOCAL_TIME), concat(text, lit("Z")))
    return with_offset.when(_full_match(text, _LOCAL_TIME + _ZONE), text).try_cast(
        "timestamp"
    )


def parse_bound_column(text: Column) -> Column:
    """Parse a column in strict ``yyyy-MM-dd HH:mm:ss`` format as UTC, returning null if invalid."""
    return when(_full_match(text, _BOUND), concat(text, lit("Z"))).try_cast("timestamp")


def parse_bound(text: str) -> datetime:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` parameter as UTC; raise ``ValueError`` if it is invalid."""
    if not isinstance(text, str) or not re.fullmatch(_BOUND, text, re.ASCII):
        raise ValueError(f"{text!r} is not a time written as yyyy-MM-dd HH:mm:ss")
    return datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=timezone.utc)


def timestamp_literal(text: str) -> Column:
    """Convert a ``yyyy-MM-dd HH:mm:ss`` parameter to a timestamp literal."""
    return timestamp_seconds(lit(int(parse_bound(text).timestamp())))


def from_micros(micros: int | None) -> Column:
    """Convert epoch microseconds to a timestamp literal; ``None`` becomes null."""
    return timestamp_micros(lit(micros).cast("long"))


def floor_time(ts: Column | str, seconds: Column | int, origin: int = 0) -> Column:
    """Round ``ts`` down to the start of its ``seconds``-long bucket, aligned to ``origin``."""
    if isinstance(seconds, int) and seconds < 1:
        raise ValueError(f"a period must last at least one second, not {seconds}")
    unix_ts = unix_seconds(ts)
    return timestamp_seconds(
        unix_ts - pmod(unix_ts - origin if origin else unix_ts, seconds)
    )


def add_seconds(ts: Column | str, seconds: Column | int) -> Column:
    """Add a whole number of seconds to ``ts``."""
    return timestamp_micros(unix_micros(ts) + lit(seconds).cast("long") * MICROS)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed difference ``end - start`` in microseconds."""
    return unix_micros(end) - unix_micros(start)


def day_number(ts: Column | str) -> Column:
    """Return the number of days from the epoch to the UTC date of ``ts``."""
    return floor(unix_seconds(ts) / DAY)


def utc_day(ts: Column | str) -> Column:
    """Return the UTC date of ``ts``."""
    return date_from_unix_date(day_number(ts).cast("int"))


def format_bound(ts: Column | str) -> Column:
    """Format ``ts`` as ``yyyy-MM-dd HH:mm:ss`` in UTC, truncated to the second."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return (epoch + unix_seconds(ts).cast("interval second")).cast("string")


def format_iso_timestamp(ts: Column | str) -> Column:
    """Format ``ts`` as a post's ISO ``timestamp`` in UTC, with a six-digit fraction if non-zero."""
    micros = pmod(unix_micros(ts), MICROS)
    fraction = when(micros > 0, lpad(micros.cast("string"), 6, "0"))
    return concat_ws(".", replace(format_bound(ts), lit(" "), lit("T")), fraction)
