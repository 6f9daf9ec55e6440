"""Time bucketing, and parsers for the timestamp formats used by clients and the gateway.

All functions assume the UTC session time zone set by ``eventlake.session.configure``.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    dayofmonth,
    floor,
    lit,
    month,
    regexp_replace,
    substring,
    timestamp_seconds,
    translate,
    try_to_timestamp,
    unix_micros,
    unix_seconds,
    when,
    year,
)

from eventlake.functions.text import full_match
from eventlake.schemas import CALENDAR_KEYS

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000

# Timestamp format declared by the serving table.
DECLARED_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"

_DATE = r"\d{4}-\d\d-\d\d"
_ISO_TIME = r"T\d\d:\d\d(:\d\d([.,]\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?"
_DECLARED_TIME = r"T\d\d:\d\d:\d\d\.\d{3}Z"
_ACCESS_TIME = r"\d\d/[A-Z][a-z]{2}/\d{4}:\d\d:\d\d:\d\d [+-]([01]\d|2[0-3])[0-5]\d"

# Epoch seconds of the first second of year 1 and the last second of year 9999.
_MIN_EPOCH_SECONDS = -62_135_596_800
_MAX_EPOCH_SECONDS = 253_402_300_799


def time_bucket(timestamp: Column | str, seconds: int | Column) -> Column:
    """Return the index of the epoch-aligned bucket of width ``seconds`` for ``timestamp``."""
    return floor(unix_seconds(timestamp) / seconds)


def period_start(timestamp: Column | str, seconds: int | Column) -> Column:
    """Truncate ``timestamp`` to the start of its epoch-aligned bucket of width ``seconds``."""
    return timestamp_seconds(time_bucket(timestamp, seconds) * seconds)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in microseconds."""
    return unix_micros(end) - unix_micros(start)


def calendar_keys(timestamp: Column | str = "timestamp") -> dict[str, Column]:
    """Derive the lake's year, month and day columns. All are null for a null ``timestamp``."""
    return dict(
        zip(CALENDAR_KEYS, (year(timestamp), month(timestamp), dayofmonth(timestamp)))
    )


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp.

    Returns null outside years 1 to 9999, for example when a client sends milliseconds.
    """
    return timestamp_seconds(
        when(seconds.between(_MIN_EPOCH_SECONDS, _MAX_EPOCH_SECONDS), seconds)
    )


def parse_iso(text: Column, *, allow_bare_date: bool = False) -> Column:
    """Parse an extended ISO-8601 timestamp, or return null. A missing offset means UTC."""
    pattern = f"{_DATE}({_ISO_TIME})?" if allow_bare_date else _DATE + _ISO_TIME
    # Spark's cast requires a dot as the decimal separator, and seconds before an offset.
    normalized = regexp_replace(
        translate(text, ",", "."), r"(?<=T\d\d:\d\d)(?=[Z+-])", ":00"
    )
    timestamp = coalesce(text.try_cast("timestamp"), normalized.try_cast("timestamp"))
    # An offset can shift a timestamp near either boundary outside years 1 to 9999.
    is_in_range = text.between("0002", "9999") | year(timestamp).between(1, 9999)
    return when(full_match(text, pattern) & is_in_range, timestamp)


def parse_declared(text: Column) -> Column:
    """The instant of a real time written exactly like ``2024-12-09T09:13:36.173Z``, or null."""
    return when(
        full_match(text, f"(?!0000){_DATE}{_DECLARED_TIME}"), text.try_cast("timestamp")
    )


def parse_access_time(text: Column) -> Column:
    """The instant of a real time written exactly like ``09/Dec/2024:11:13:50 +0000``, or null."""
    local_time = try_to_timestamp(substring(text, 1, 20), lit("dd/MMM/yyyy:HH:mm:ss"))
    sign = when(substring(text, 22, 1) == "-", -1).otherwise(1)
    hours, minutes = (substring(text, start, 2).try_cast("int") for start in (23, 25))
    epoch_seconds = unix_seconds(local_time) - sign * (hours * HOUR + minutes * MINUTE)
    return when(full_match(text, _ACCESS_TIME), timestamp_seconds(epoch_seconds))
