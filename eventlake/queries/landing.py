"""Queue-to-staging queries: landing, replaying, validating and archiving messages."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from eventlake.functions.events import get_attribute, identifier
from eventlake.plans import replay, validation
from eventlake.plans.erasure import erase_users
from eventlake.plans.restore import restore_days
from eventlake.queries import sql_parts as sql
from eventlake.session import new_workspace
from eventlake.sources.file_table import FileTable
from eventlake.sources.inputs import read_input, read_input_in_parallel, stream_input
from eventlake.sources.lake import open_lake, summarize_partitions
from eventlake.sources.staging import read_objects_with_metadata
from eventlake.streaming import landing

RESTORED_DAYS = (date(2024, 12, 25), date(2024, 12, 31))

# A visit to this route is treated as an erasure request from that user.
ERASURE_ROUTE = "/settings"


def land_messages_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Land the message stream and return each delivery with its batch key or quarantine status.

    Bodies are validated before batching because one malformed body would corrupt the whole JSON
    array. A batch has at most 1,000 messages, all from one five-minute window.
    """
    workspace = new_workspace(spark)
    quarantine = validation.open_checked_messages(spark, f"{workspace}/quarantine")
    receipts = landing.open_receipts(spark, f"{workspace}/receipts")
    messages = stream_input(spark, sf_dir, "queue_messages")
    landing.land_messages(
        messages,
        f"{workspace}/staging",
        quarantine,
        f"{workspace}/checkpoint",
        receipts=receipts,
    )
    outcome = when(col("batch_key").isNull(), "quarantined").otherwise("staged")
    return (
        landing.read_staged_messages(receipts, f"{workspace}/staging")
        .unionByName(quarantine.read(), allowMissingColumns=True)
        .select(
            "message_id", "received_at", "body", outcome.alias("outcome"), "batch_key"
        )
    )


def land_messages_replay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay all stored messages to staging and return each batch's key, message count and payload.

    This reproduces the output of a consumer that skips validation. Batching is deterministic, by
    time window and delivery order, so the same messages always produce the same files.
    """
    workspace = new_workspace(spark)
    audit = replay.open_batch_audit(spark, f"{workspace}/audit")
    replay.replay_messages(
        read_input(spark, sf_dir, "queue_messages"), f"{workspace}/staging", audit
    )
    batches = audit.read().withColumn("object_key", col("batch_key"))
    return read_objects_with_metadata(batches, f"{workspace}/staging").select(
        "window_start", "batch_seq", "batch_key", "message_count", "payload"
    )


LAND_MESSAGES_REPLAY_SQL = f"""
SELECT window_start, batch_seq,
    printf('replay-%d-%05d.json', epoch(window_start)::BIGINT, batch_seq) AS batch_key,
    count(*) AS message_count,
    '[' || string_agg(coalesce(body, ''), ',' ORDER BY received_at, message_id) || ']' AS payload
FROM {sql.BATCHED_MESSAGES} GROUP BY window_start, batch_seq
"""


def validate_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split deliveries into accepted and quarantine tables and return each validation result.

    The endpoint does no validation, so this is the first stage that detects faulty clients. A body
    is accepted only if it is exactly one JSON object.
    """
    workspace = new_workspace(spark)
    accepted = validation.open_checked_messages(spark, f"{workspace}/accepted")
    quarantine = validation.open_checked_messages(spark, f"{workspace}/quarantine")
    messages = read_input_in_parallel(spark, sf_dir, "queue_messages")
    validation.split_messages(messages, accepted, quarantine, "queue_messages")
    return (
        accepted.read()
        .withColumn("accepted", lit(True))
        .unionByName(quarantine.read().withColumn("accepted", lit(False)))
        .drop("body")
    )


VALIDATE_MESSAGES_SQL = f"""
SELECT message_id, received_at,
    CASE WHEN parsed IS NULL THEN 'malformed' WHEN value IS NULL THEN 'non_object'
        ELSE 'object' END AS verdict,
    value IS NOT NULL AS accepted
FROM {sql.PARSED_MESSAGES}
"""


def ingest_typed_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decode bodies into typed events, quarantine failures and return each delivery with its status.

    This is for consumers that require a valid timestamp and one of the three event types. Field
    names are case-insensitive.
    """
    workspace = new_workspace(spark)
    events = validation.open_typed_events(spark, f"{workspace}/events")
    quarantine = validation.open_undecoded_messages(spark, f"{workspace}/quarantine")
    messages = read_input_in_parallel(spark, sf_dir, "queue_messages")
    validation.ingest_events(messages, events, quarantine, "queue_messages")
    decoded_df = events.read().withColumn("status", lit("ok"))
    return decoded_df.unionByName(quarantine.read().drop("body"))


INGEST_TYPED_EVENTS_SQL = f"""
WITH members AS (
    SELECT *, {sql.json_field("value", "application", "lower")} AS sent_application,
        {sql.json_field("value", "timestamp", "lower")} AS sent_time,
        {sql.json_field("value", "type", "lower")} ->> '$' AS type
    FROM {sql.PARSED_MESSAGES}),
decoded AS (
    SELECT message_id, received_at, value, {sql.json_string("sent_application")} AS application,
        {sql.iso_timestamp(sql.json_string("sent_time"))} AS timestamp, {sql.NORMALIZED_TYPE} AS type
    FROM members)
SELECT * EXCLUDE (value),
    CASE WHEN value IS NULL THEN 'not_object' WHEN timestamp IS NULL THEN 'bad_timestamp'
        WHEN type IS NULL THEN 'bad_type' ELSE 'ok' END AS status
FROM decoded
"""


def _create_archive(spark: SparkSession, sf_dir: str) -> FileTable:
    workspace = new_workspace(spark)
    archive = landing.open_message_archive(spark, f"{workspace}/archive")
    messages = stream_input(spark, sf_dir, "queue_messages")
    landing.archive_messages(messages, archive, f"{workspace}/checkpoint")
    return archive


def archive_raw_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive the message stream by arrival date and return all archived deliveries.

    Bodies are stored byte for byte so that any downstream stage can be rerun after a fix.
    """
    return landing.read_archive(_create_archive(spark, sf_dir))


ARCHIVE_RAW_MESSAGES_SQL = """
SELECT strftime(received_at, '%Y/%m/%d') AS day_prefix, * FROM queue_messages
"""


def erase_user_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply user erasure requests to the raw archive and return the remaining deliveries.

    An unparseable body may still identify a user, so it is deleted if it contains the user's name.
    """
    visits = read_input(spark, sf_dir, "app_events").filter(
        get_attribute("route") == ERASURE_ROUTE
    )
    archive = _create_archive(spark, sf_dir)
    erase_users(archive, visits.select(identifier("user")))
    return landing.read_archive(archive)


ERASE_USER_MESSAGES_SQL = f"""
WITH users AS (
    SELECT DISTINCT data['user'] AS name FROM app_events
    WHERE data['route'] = '{ERASURE_ROUTE}' AND name <> ''),
senders AS (
    SELECT *, CASE WHEN json_type(data) = 'OBJECT' THEN {sql.json_field("data", "user", "lower")}
        END AS sender
    FROM (SELECT *, {sql.json_field("value", "data", "lower")} AS data FROM {sql.PARSED_MESSAGES}))
SELECT strftime(received_at, '%Y/%m/%d') AS day_prefix, message_id, received_at, body FROM senders
WHERE coalesce({sql.json_string("sender")}, '') NOT IN (FROM users)
    AND NOT EXISTS (FROM users WHERE value IS NULL AND contains(body, name))
"""


def restore_lake_from_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Restore a week from the raw archive and return each partition's event count and time range.

    The full archive is scanned to include late events that arrived after the week ended.
    """
    lake = open_lake(spark, new_workspace(spark))
    restore_days(lake, archive_raw_messages(spark, sf_dir), *RESTORED_DAYS)
    return summarize_partitions(lake.read())


RESTORE_LAKE_FROM_ARCHIVE_SQL = f"""
SELECT nullif(application, '') AS application, {sql.CALENDAR_COLUMNS}, count(*) AS events,
    min(timestamp) AS first_time, max(timestamp) AS last_time
FROM {sql.events_of(sql.PARSED_MESSAGES)}
WHERE timestamp::DATE BETWEEN '{RESTORED_DAYS[0]}' AND '{RESTORED_DAYS[1]}' GROUP BY ALL
"""
