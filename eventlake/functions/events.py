"""Column expressions for event types and attributes."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    lit,
    size,
    split,
    struct,
    when,
)

from eventlake.functions.text import full_match, null_if_empty, parse_unsigned_int

# The allowed event types. A client may also send a type's index in this list.
EVENT_TYPES = ("Error", "Trace", "Performance")


def has_type(name: str, raw_type: Column | None = None) -> Column:
    """Check whether the type matches ``name`` (ASCII case-insensitive) or its index. Never null."""
    raw_type = col("type") if raw_type is None else raw_type
    return coalesce(
        full_match(raw_type, f"(?i){name}|{EVENT_TYPES.index(name)}"), lit(False)
    )


def is_error() -> Column:
    """Check whether the event is an error."""
    return has_type("Error")


def normalized_type(raw_type: Column | None = None) -> Column:
    """Return the canonical event type, or null if unrecognized. Whitespace is not trimmed."""
    return coalesce(*(when(has_type(name, raw_type), name) for name in EVENT_TYPES))


def get_attribute(key: str) -> Column:
    """Return the value for ``key`` in the event's ``data`` map, or null if missing."""
    return col("data")[key].alias(key)


def identifier(key: str) -> Column:
    """Return an ID attribute, such as session or device, treating empty strings as null."""
    return null_if_empty(col("data")[key]).alias(key)


def duration_ms() -> Column:
    """Return a performance event's duration, or null for other types and unparseable values."""
    duration = parse_unsigned_int(col("data")["duration_ms"])
    return when(has_type("Performance"), duration).alias("duration_ms")


def lacks_data() -> Column:
    """Check whether the attribute map is null or empty."""
    return col("data").isNull() | (size("data") == 0)


def empty_data_marker() -> Column:
    """Return the sentinel map used in place of a null or empty attribute map."""
    return create_map(lit("__empty"), lit("true"))


def data_or_marker() -> Column:
    """Return the attribute map, or the sentinel map if it is null or empty."""
    return when(lacks_data(), empty_data_marker()).otherwise(col("data"))


def release_sort_key() -> Column:
    """Return a version sort key for ``release`` (1.9.0 < 1.10.0), or null unless it is X.Y.Z."""
    release = col("release")
    version_parts = split(release, r"\.").try_cast("array<int>")
    return when(
        full_match(release, r"\d{1,9}(\.\d{1,9}){2}"), struct(version_parts, release)
    )
