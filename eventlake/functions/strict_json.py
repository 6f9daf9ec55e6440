"""Strict RFC 8259 JSON parsing on top of Spark's lenient parsers.

Spark stops reading after the first value, so it accepts ``{"a":1} x``. To detect this, the input is
wrapped in an array with a sentinel containing its digest. An input cannot contain its own digest,
so finding the sentinel at the expected position proves that the input was exactly one value.

Spark's parser also has limits that the JSON spec does not. The few inputs that might exceed them
fall back to ``json_tokens``; for all other rows, the Python UDF receives only a null.
"""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    from_json,
    get,
    length,
    lit,
    map_entries,
    md5,
    octet_length,
    regexp_count,
    schema_of_variant,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from eventlake.functions import json_tokens
from eventlake.functions.text import full_match

# Disable the non-standard JSON extensions that ``from_json`` accepts by default.
STRICT_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def evaluate_once(expression: Column) -> Column:
    """Evaluate ``expression`` once per row, regardless of how it is used downstream.

    Catalyst inlines a column's expression into each filter on that column, which repeats an
    expensive parse. It cannot inline through a generator.
    """
    return explode(array(expression))


def may_exceed_limits(text: Column) -> Column:
    """Check whether the input's size, nesting or number length may exceed Spark's parser limits."""
    size = octet_length(text)
    return (size > 2 * json_tokens.SAFE_DEPTH) & (
        (size > json_tokens.SAFE_NAME_LENGTH)
        | (regexp_count(text, lit(r"[\[{]")) > json_tokens.SAFE_DEPTH)
        | text.rlike(f"[0-9]{{{json_tokens.SAFE_DIGITS}}}")
    )


def parse_with_fallback_tokenizer(
    text: Column,
    convert: Callable[[json_tokens.JsonTokens], object],
    data_type: str,
    *,
    alone: bool = True,
) -> Column:
    """Apply ``convert`` to the result of ``json_tokens.tokenize_first_value``; null if invalid."""
    result_type = DataType.fromDDL(data_type)
    arrow_type = to_arrow_type(result_type)

    def parse_value(data: bytes | None) -> object:
        tokens = data and json_tokens.tokenize_first_value(
            data.decode(errors="replace"), alone=alone
        )
        return convert(tokens) if tokens else None

    @arrow_udf(result_type)
    def parse_batch(texts: pa.Array) -> pa.Array:
        if texts.null_count == len(texts):
            return pa.nulls(len(texts), arrow_type)
        return pa.array([parse_value(data) for data in texts.to_pylist()], arrow_type)

    return parse_batch(text.cast("binary"))


def trim_to_parser_limits(text: Column) -> Column:
    """Apply ``json_tokens.trimmed`` only to valid JSON that may exceed Spark's parser limits."""
    fallback_text = when(may_exceed_limits(text), text)
    return coalesce(
        parse_with_fallback_tokenizer(fallback_text, json_tokens.trimmed, "string"),
        text,
    )


def is_json(text: Column) -> Column:
    """Check whether ``text`` is exactly one JSON value. Never null."""
    fallback_text = when(may_exceed_limits(text) & ~parses_as_json(text), text)
    return parse_with_fallback_tokenizer(
        fallback_text, bool, "boolean"
    ).isNotNull() | parses_as_json(text)


def parses_as_json(text: Column) -> Column:
    """Like ``is_json``, for input within Spark's parser limits; see ``trim_to_parser_limits``."""
    wrapped = concat(lit("["), text, lit(',"'), md5(text), lit('"]'))
    parsed_digest = try_variant_get(try_parse_json(wrapped), "$[1]", "string")
    return coalesce(parsed_digest == md5(text), lit(False))


def with_strictly_parsed_json(
    df: DataFrame, text: Column, target: str, data_type: str
) -> DataFrame:
    """Add ``target``, which is null unless Spark parses ``text`` as exactly one ``data_type``.

    The type must be a map, a struct with a ``_seal`` field, or an array of such structs. Validation
    and parsing share one pass. The leading sentinel stops the input reopening the wrapper array.
    """
    is_array = data_type.startswith("array")
    sentinel = concat(
        lit("[" * is_array + '{"_seal":"'), "_digest", lit('"}' + "]" * is_array)
    )
    wrapped = concat(
        lit('{"value":['), concat_ws(",", sentinel, text, sentinel), lit("]}")
    )
    # Without a corrupt record column, ``from_json`` silently skips fields with syntax errors.
    options = {**STRICT_OPTIONS, "columnNameOfCorruptRecord": "fault"}
    parsed = from_json(wrapped, f"value array<{data_type}>, fault string", options)
    leading_sentinel, value, trailing_sentinel = (
        get(col(target)["value"], index) for index in range(3)
    )
    is_valid = col(target)["fault"].isNull()
    for parsed_sentinel in (leading_sentinel, trailing_sentinel):
        parsed_digest = (get(parsed_sentinel, 0) if is_array else parsed_sentinel)[
            "_seal"
        ]
        is_valid &= parsed_digest.try_cast("string") == col("_digest")
    return (
        df.withColumn("_digest", md5(text))
        .withColumn(target, evaluate_once(parsed))
        .withColumn(target, when(is_valid, value))
        .drop("_digest")
    )


def with_json_object(
    df: DataFrame, source: str, target: str, members: Sequence[str] = ()
) -> DataFrame:
    """Add ``target``, which is null unless ``source`` is exactly one JSON object.

    The column is a struct of the given ``members`` as variants. Duplicate keys keep the last value.
    """
    fields = "".join(f", `{name}` variant" for name in members)
    return with_strictly_parsed_json(
        df, trim_to_parser_limits(col(source)), target, f"struct<_seal string{fields}>"
    )


def with_json_members(df: DataFrame, source: str, target: str) -> DataFrame:
    """Add ``target``, which is null unless ``source`` is exactly one JSON object.

    The column is an array of each member's ``key`` and variant ``value``, in input order.
    """
    parsed = with_strictly_parsed_json(
        df, trim_to_parser_limits(col(source)), target, "map<string,variant>"
    )
    return parsed.withColumn(target, evaluate_once(map_entries(target)))


def last_member(members: Column, name: str, *, any_case: bool = False) -> Column:
    """Return the last value for key ``name`` in a ``with_json_members`` column, or null."""

    def has_name(member: Column) -> Column:
        if not any_case:
            return member.key == name
        return (length(member.key) == len(name)) & full_match(member.key, f"(?i){name}")

    return try_element_at(F.filter(members, has_name), lit(-1))["value"]


def is_blank(text: Column) -> Column:
    """Check whether ``text`` is empty or contains only JSON whitespace."""
    return full_match(text, r"[ \t\r\n]*+")


def string_value(value: Column) -> Column:
    """Return the variant's value if it is a JSON string, otherwise null."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def integer_value(value: Column) -> Column:
    """Return the variant's value if it is a JSON integer, otherwise null."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))
