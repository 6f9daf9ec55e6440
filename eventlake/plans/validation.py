"""Validate message bodies and decode them into typed events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, inline, struct, when

from eventlake.functions.events import normalized_type
from eventlake.functions.strict_json import (
    evaluate_once,
    integer_value,
    last_member,
    parses_as_json,
    string_value,
    with_json_members,
    with_strictly_parsed_json,
    trim_to_parser_limits,
)
from eventlake.functions.times import parse_iso
from eventlake.schemas import LAKE_EVENT_FIELDS, MESSAGE_SCHEMA
from eventlake.sources.file_table import FileTable, append_split

CHECKED_MESSAGE_SCHEMA = f"{MESSAGE_SCHEMA}, verdict string"
TYPED_EVENT_SCHEMA = "message_id bigint, received_at timestamp, application string, timestamp timestamp, type string"
UNDECODED_MESSAGE_SCHEMA = f"{TYPED_EVENT_SCHEMA}, status string, body string"


def open_checked_messages(spark: SparkSession, path: str) -> FileTable:
    """Open a table of accepted or quarantined messages with their validation ``verdict``."""
    return FileTable(spark, path, CHECKED_MESSAGE_SCHEMA)


def open_typed_events(spark: SparkSession, path: str) -> FileTable:
    """Open the table of events that have a valid timestamp and type."""
    return FileTable(spark, path, TYPED_EVENT_SCHEMA)


def open_undecoded_messages(spark: SparkSession, path: str) -> FileTable:
    """Open the quarantine table for messages that could not be decoded into typed events."""
    return FileTable(spark, path, UNDECODED_MESSAGE_SCHEMA)


def classify_messages(messages: DataFrame) -> DataFrame:
    """Add each body's ``verdict`` (object, non_object or malformed) and an ``accepted`` flag.

    Only JSON objects are accepted, because any other body would corrupt the batch containing it.
    """
    verdict = (
        when(col("_object").isNotNull(), "object")
        .when(parses_as_json(col("_text")), "non_object")
        .otherwise("malformed")
    )
    trimmed_df = messages.withColumn(
        "_text", evaluate_once(trim_to_parser_limits(col("body")))
    )
    return (
        with_strictly_parsed_json(
            trimmed_df, col("_text"), "_object", "struct<_seal string>"
        )
        .select(*messages.columns, verdict.alias("verdict"))
        .withColumn("accepted", col("verdict") == "object")
    )


def split_messages(
    messages: DataFrame, accepted: FileTable, quarantine: FileTable, load_id: str
) -> None:
    """Append messages, bodies unchanged, to ``accepted`` or ``quarantine``. Idempotent per load."""
    classified_df = classify_messages(messages).drop("accepted")
    append_split(
        classified_df, col("verdict") == "object", accepted, quarantine, load_id
    )


def decode_events(messages: DataFrame) -> DataFrame:
    """Parse ``application``, ``timestamp`` and ``type`` from each body, and add a ``status``.

    JSON keys are matched case-insensitively (ASCII only), using the last match. The status is the
    first applicable value of not_object, bad_timestamp, bad_type and ok.
    """
    members = col("_members")
    raw_cols = [
        last_member(members, name, any_case=True).alias(name)
        for name in LAKE_EVENT_FIELDS
    ]
    string_fields = struct(
        string_value(col("_sent.application")).alias("application"),
        string_value(col("_sent.timestamp")).alias("timestamp"),
        coalesce(
            string_value(col("_sent.type")),
            integer_value(col("_sent.type")).cast("string"),
        ).alias("type"),
    )
    status = (
        when(members.isNull(), "not_object")
        .when(col("timestamp").isNull(), "bad_timestamp")
        .when(col("type").isNull(), "bad_type")
        .otherwise("ok")
    )
    return (
        with_json_members(messages, "body", "_members")
        .withColumn("_sent", evaluate_once(struct(*raw_cols)))
        .select(*messages.columns, "_members", inline(array(string_fields)))
        .withColumns(
            {"timestamp": parse_iso(col("timestamp")), "type": normalized_type()}
        )
        .withColumn("status", status)
        .drop("_members")
    )


def ingest_events(
    messages: DataFrame, events: FileTable, quarantine: FileTable, load_id: str
) -> None:
    """Write decodable messages to ``events`` and the rest, with raw bodies, to ``quarantine``."""
    is_ok = col("status") == "ok"
    decoded_df = decode_events(messages).withColumn("body", when(~is_ok, col("body")))
    append_split(decoded_df, is_ok, events, quarantine, load_id)
