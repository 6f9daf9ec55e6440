"""Streaming queries. Each processes all available input and returns its output table."""

from pyspark.sql import DataFrame, SparkSession

from eventlake.queries import sql_parts as sql
from eventlake.session import new_workspace
from eventlake.sources.inputs import stream_input
from eventlake.streaming import counts, deliveries, devices, slow_calls

_DEVICE_EVENTS = """(SELECT *, data['device'] AS device FROM app_events
    WHERE timestamp IS NOT NULL AND data['device'] <> '')"""


def stream_first_deliveries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate messages, returning the first body and the delivery count for each.

    The queue has at-least-once delivery. Duplicates are detected by ID, however late they arrive.
    """
    work_dir = new_workspace(spark)
    tables = deliveries.open_first_deliveries(spark, f"{work_dir}/messages")
    messages = stream_input(spark, sf_dir, "queue_messages")
    deliveries.maintain_first_deliveries(messages, tables, f"{work_dir}/checkpoint")
    return tables.read()


STREAM_FIRST_DELIVERIES_SQL = """
SELECT message_id, min(received_at) AS first_received, max(received_at) AS last_received,
    count(*) AS deliveries, first(body ORDER BY received_at) AS body
FROM queue_messages GROUP BY message_id
"""


def stream_daily_counts_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert event counts by application, day and type, updating past days for late events.

    Dashboards read this small aggregate instead of the raw events. There is no lateness cutoff.
    """
    work_dir = new_workspace(spark)
    table = counts.open_daily_counts(spark, f"{work_dir}/counts")
    events = stream_input(spark, sf_dir, "app_events")
    counts.maintain_daily_counts(events, table, f"{work_dir}/checkpoint")
    return table.read().drop("bucket")


STREAM_DAILY_COUNTS_UPSERT_SQL = """
SELECT application, timestamp::DATE AS event_day, type, count(*) AS events,
    max(timestamp) AS last_time
FROM app_events GROUP BY ALL
"""


def stream_error_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 15-minute sliding windows in which an application has a high error rate.

    A window triggers an alert if it has at least 3 errors and an error rate of at least 25%.
    """
    work_dir = new_workspace(spark)
    table = counts.open_error_alerts(spark, f"{work_dir}/alerts")
    events = stream_input(spark, sf_dir, "app_events")
    counts.maintain_error_alerts(events, table, f"{work_dir}/checkpoint")
    return table.read()


STREAM_ERROR_ALERTS_SQL = f"""
SELECT application, window_start, count(*) AS events, count(*) FILTER ({sql.IS_ERROR}) AS errors,
    errors / events AS error_rate
FROM (SELECT application, type,
        time_bucket(INTERVAL 5 MINUTE, timestamp) - to_minutes(unnest([0, 5, 10])) AS window_start
    FROM app_events WHERE timestamp IS NOT NULL)
GROUP BY application, window_start HAVING errors >= 3 AND 4 * errors >= events
"""


def stream_device_state_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert each device's latest release and last-seen timestamp.

    Updates are ordered by event time, so a late event cannot overwrite a more recent release.
    """
    work_dir = new_workspace(spark)
    table = devices.open_device_states(spark, f"{work_dir}/devices")
    events = stream_input(spark, sf_dir, "app_events")
    devices.maintain_device_states(events, table, f"{work_dir}/checkpoint")
    return table.read().drop("release_seen", "bucket")


STREAM_DEVICE_STATE_UPSERT_SQL = f"""
SELECT application, device, count(*) AS events, min(timestamp) AS first_seen,
    max(timestamp) AS last_seen,
    last(data['release'] ORDER BY timestamp, data['release']) FILTER (data['release'] <> '')
        AS release
FROM {_DEVICE_EVENTS} GROUP BY ALL
"""


def stream_device_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sessionize each device's events, splitting on inactivity gaps longer than 30 minutes.

    Sessions are derived from timestamps alone, so they also cover clients that send no session ID.
    """
    work_dir = new_workspace(spark)
    partial_sessions = devices.open_session_pieces(spark, f"{work_dir}/sessions")
    events = stream_input(spark, sf_dir, "app_events")
    devices.maintain_sessions(events, partial_sessions, f"{work_dir}/checkpoint")
    return devices.read_sessions(partial_sessions)


STREAM_DEVICE_SESSIONS_SQL = f"""
WITH gaps AS (
    SELECT *, epoch_us(timestamp) - lag(epoch_us(timestamp)) OVER (
        PARTITION BY application, device ORDER BY timestamp) > 1800000000 AS opens
    FROM {_DEVICE_EVENTS})
SELECT application, device, min(timestamp) AS session_start, max(timestamp) AS session_end,
    count(*) AS events, count(*) FILTER ({sql.IS_ERROR}) AS errors
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY application, device ORDER BY timestamp)
    AS session_no FROM gaps)
GROUP BY application, device, session_no
"""


def stream_slow_call_errors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join each slow call to the errors that follow it within one minute in the same session.

    A call is slow if it takes at least one second. Matches suggest errors caused by timeouts.
    """
    work_dir = new_workspace(spark)
    table = slow_calls.open_slow_call_errors(spark, f"{work_dir}/pairs")
    events = stream_input(spark, sf_dir, "app_events")
    slow_calls.match_slow_calls(events, table, f"{work_dir}/checkpoint")
    return table.read()


STREAM_SLOW_CALL_ERRORS_SQL = f"""
SELECT application, session, slow_time, duration_ms, error_time, error_code
FROM (SELECT application, data['session'] AS session, timestamp AS slow_time, duration_ms
    FROM {sql.TIMINGS} WHERE duration_ms >= 1000)
JOIN (SELECT application, data['session'] AS session, timestamp AS error_time,
        data['code'] AS error_code
    FROM app_events WHERE {sql.IS_ERROR}) USING (application, session)
WHERE session <> '' AND epoch_us(error_time) - epoch_us(slow_time) BETWEEN 0 AND 60000000
"""
