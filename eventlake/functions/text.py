"""Helpers for parsing and escaping untrusted strings."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    octet_length,
    replace,
    try_url_decode,
    when,
)


def full_match(text: Column, pattern: str) -> Column:
    """Check whether all of ``text`` matches ``pattern``. A trailing newline fails the match."""
    return text.rlike(rf"\A(?:{pattern})\z")


def null_if_empty(text: Column) -> Column:
    """Convert empty strings to null."""
    return when(text != "", text)


def parse_unsigned_int(text: Column) -> Column:
    """Parse one to nine ASCII digits as a bigint; return null for signs, units or anything else."""
    return when(full_match(text, "[0-9]{1,9}"), text.try_cast("bigint"))


def byte_length(text: Column | str) -> Column:
    """Return the length of ``text`` in UTF-8 bytes, or 0 for null."""
    return coalesce(octet_length(text), lit(0)).cast("bigint")


def percent_decode(text: Column) -> Column:
    """Decode ``%XX`` escapes, returning ``text`` unchanged if any are malformed."""
    plus_escaped = replace(text, lit("+"), lit("%2B"))
    return coalesce(try_url_decode(plus_escaped), text)


def sql_literal(value: str) -> str:
    """Quote ``value`` as a Spark SQL string, escaping ``$`` to prevent ``${...}`` substitution."""
    return "'" + re.sub(r"['\\]", r"\\\g<0>", value).replace("$", r"\u0024") + "'"


def sql_name(*parts: str) -> str:
    """Build a quoted, optionally qualified, Spark SQL identifier."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)
