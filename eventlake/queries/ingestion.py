"""Reports on queue messages: batching, cost, arrival delay and payload structure."""

from pyspark.sql import DataFrame, SparkSession

from eventlake.analytics import ingestion
from eventlake.operators.queue_batches import queue_batches
from eventlake.queries import sql_parts as sql
from eventlake.sources.inputs import read_input, read_input_in_parallel

_MESSAGE_FIELDS = f"""(SELECT *, {sql.json_string(sql.json_field("value", "application"))} AS application,
        {sql.json_string(sql.json_field("value", "timestamp"))} AS timestamp_text
    FROM {sql.PARSED_MESSAGES})"""


def _read_queue_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_input_in_parallel(spark, sf_dir, "queue_messages")


def declared_timestamp_parse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse client timestamps with the declared format, returning null for those that do not match.

    A strict reader of that format (milliseconds and a Z suffix) would drop the non-matching events.
    """
    return ingestion.round_trip_timestamps(_read_queue_messages(spark, sf_dir))


DECLARED_TIMESTAMP_PARSE_SQL = f"""
SELECT message_id, timestamp_text,
    CASE WHEN timestamp_text LIKE '____-__-__T__:__:__.___Z'
        THEN {sql.iso_timestamp("timestamp_text")} END AS parsed,
    CASE WHEN parsed IS NOT NULL THEN timestamp_text END AS formatted
FROM (SELECT message_id, timestamp_text FROM {_MESSAGE_FIELDS}) WHERE timestamp_text IS NOT NULL
"""


def ingest_bytes_by_application(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return daily ingested message and byte counts per application.

    The shares are used for cost allocation, so redeliveries are included. Unparseable bodies are
    grouped under a null application.
    """
    return ingestion.bytes_by_application(_read_queue_messages(spark, sf_dir))


INGEST_BYTES_BY_APPLICATION_SQL = f"""
SELECT *, body_bytes / nullif(sum(body_bytes) OVER (PARTITION BY arrival_day), 0) AS day_share
FROM (SELECT application, received_at::DATE AS arrival_day, count(*) AS deliveries,
        count(DISTINCT message_id) AS messages,
        coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes
    FROM {_MESSAGE_FIELDS} GROUP BY ALL)
"""


def arrival_lateness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each application's arrival delays and count of events arriving after their event date.

    This shows how long to wait before treating a day as complete. Redeliveries are excluded.
    """
    return ingestion.arrival_delays(_read_queue_messages(spark, sf_dir))


ARRIVAL_LATENESS_SQL = f"""
WITH firsts AS (
    SELECT application, received_at, {sql.iso_timestamp("timestamp_text")} AS sent_at FROM {_MESSAGE_FIELDS}
    QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY received_at) = 1)
SELECT application, count(*) AS messages, count(*) FILTER (delay < 0) AS early,
    count(*) FILTER (sent_at::DATE < received_at::DATE) AS earlier_day,
    list(delay ORDER BY delay)[(count(*) * 50 + 99) // 100] AS p50_delay_us,
    list(delay ORDER BY delay)[(count(*) * 99 + 99) // 100] AS p99_delay_us,
    max(delay) AS max_delay_us
FROM (SELECT *, epoch_us(received_at) - epoch_us(sent_at) AS delay FROM firsts)
WHERE delay IS NOT NULL GROUP BY application
"""


def redelivery_delays(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize the delay between each message's first and last delivery, by arrival day.

    A deduplicating consumer must retain message IDs for at least this long.
    """
    return ingestion.redeliveries(read_input(spark, sf_dir, "queue_messages"))


REDELIVERY_DELAYS_SQL = """
SELECT arrival_day, count(*) AS redelivered,
    list(delay ORDER BY delay)[(count(*) * 50 + 99) // 100] AS p50_delay_us,
    list(delay ORDER BY delay)[(count(*) * 99 + 99) // 100] AS p99_delay_us,
    max(delay) AS max_delay_us
FROM (SELECT min(received_at)::DATE AS arrival_day,
        epoch_us(max(received_at)) - epoch_us(min(received_at)) AS delay
    FROM queue_messages GROUP BY message_id)
WHERE delay > 0 GROUP BY arrival_day
"""


def fast_device_clocks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find devices with forward clock skew and count their future-dated events.

    Events are partitioned by client timestamp, so these devices distort the latest partitions.
    """
    return ingestion.detect_fast_clocks(_read_queue_messages(spark, sf_dir))


FAST_DEVICE_CLOCKS_SQL = f"""
SELECT application, device, count(*) AS deliveries, count(*) FILTER (lead > 60000000) AS ahead,
    count(*) FILTER (sent_at::DATE > received_at::DATE) AS later_day, max(lead) AS max_lead_us
FROM (SELECT *, {sql.json_string(sql.json_field("data", "device"))} AS device,
        {sql.iso_timestamp("timestamp_text")} AS sent_at,
        epoch_us(sent_at) - epoch_us(received_at) AS lead
    FROM (SELECT *, {sql.json_field("value", "data")} AS data FROM {_MESSAGE_FIELDS}))
WHERE device <> '' AND sent_at IS NOT NULL GROUP BY ALL HAVING ahead > 0
"""


def lake_field_losses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the fields of accepted messages that become null in the lake, by day, field and cause.

    This distinguishes missing fields from those sent in a format that the lake build ignores.
    """
    return ingestion.null_field_causes(_read_queue_messages(spark, sf_dir))


LAKE_FIELD_LOSSES_SQL = " UNION ALL ".join(f"""
    SELECT received_at::DATE AS arrival_day, '{field}' AS field,
        CASE WHEN {sql.json_field("value", field, "lower")} IS NULL THEN 'absent'
            WHEN {sql.json_field("value", field)} IS NULL THEN 'wrong_case'
            WHEN json_type({sql.json_field("value", field)}) = 'NULL' THEN 'null'
            ELSE 'unreadable' END AS cause,
        count(*) AS deliveries
    FROM {sql.events_of(sql.PARSED_MESSAGES)}
    WHERE value IS NOT NULL AND {field} IS NULL GROUP BY ALL
    """ for field in ("application", "timestamp", "type"))


def batch_policy_costs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the number and size of staged files under four batching policies.

    Storage is billed per file, so shorter windows improve freshness at the cost of more files.
    """
    return ingestion.estimate_policy_costs(read_input(spark, sf_dir, "queue_messages"))


BATCH_POLICY_COSTS_SQL = """
WITH placed AS (
    SELECT *, floor(epoch(received_at) / window_seconds) AS window_no
    FROM (SELECT received_at, coalesce(strlen(body), 0) AS size,
            unnest([1000, 1000, 10, 1000]) AS max_messages,
            unnest([300, 1, 1, 3600]) AS window_seconds
        FROM queue_messages)),
files AS (
    SELECT max_messages, window_seconds, min(received_at)::DATE AS arrival_day,
        count(*) AS messages, sum(size) + count(*) - 1 + 2 AS size
    FROM (SELECT *, (row_number() OVER (PARTITION BY max_messages, window_seconds, window_no) - 1)
        // max_messages AS file_no FROM placed)
    GROUP BY max_messages, window_seconds, window_no, file_no)
SELECT max_messages, window_seconds, arrival_day, sum(messages)::BIGINT AS messages,
    count(*) AS files, count(*) FILTER (messages = max_messages) AS full_files,
    sum(size)::BIGINT AS total_bytes
FROM files GROUP BY ALL
"""


def batch_by_size_or_age(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute queue batches, each closing at 1,000 messages or five minutes after its first one.

    Unlike tumbling windows, each batch depends on where the previous batch ended.
    """
    return queue_batches(read_input(spark, sf_dir, "queue_messages"))


def spoiled_batch_losses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the valid messages lost each day when bodies are batched without validation.

    One invalid message causes its whole batch to be lost, which is why validation should run first.
    """
    return ingestion.unchecked_batching_losses(_read_queue_messages(spark, sf_dir))


SPOILED_BATCH_LOSSES_SQL = f"""
SELECT window_start::DATE AS arrival_day, sum(size)::BIGINT AS messages,
    sum(size - good)::BIGINT AS bad_messages, count(*) AS batches,
    count(*) FILTER (good < size) AS spoiled_batches,
    coalesce(sum(good) FILTER (good < size), 0)::BIGINT AS good_lost,
    good_lost / nullif(sum(good), 0) AS loss_share
FROM (SELECT window_start, batch_seq, count(*) AS size, count(value) AS good
    FROM {sql.BATCHED_MESSAGES} GROUP BY ALL)
GROUP BY arrival_day
"""


def body_path_census(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile the JSON paths and value types in message bodies to detect schema drift.

    The lake build ignores unknown fields, so new fields and type changes are only visible here.
    """
    return ingestion.profile_json_paths(_read_queue_messages(spark, sf_dir))
