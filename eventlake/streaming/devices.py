"""Per-device state and session tables maintained from an out-of-order event stream."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    pmod,
    struct,
    to_date,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from eventlake.functions.events import identifier, is_error
from eventlake.functions.times import (
    MICROS_PER_SECOND,
    MINUTE,
    micros_between,
    time_bucket,
)
from eventlake.sources.file_table import FileTable
from eventlake.streaming.runner import run_stream

SESSION_GAP_SECONDS = 30 * MINUTE
DEVICE_BUCKETS = 64

DEVICE_STATE_SCHEMA = (
    "application string, device string, events bigint, first_seen timestamp, last_seen timestamp,"
    " release string, release_seen timestamp, bucket int"
)
PARTIAL_SESSION_SCHEMA = (
    "application string, device string, session_start timestamp, session_end timestamp,"
    " events bigint, errors bigint, event_day date"
)
_DEVICE_KEYS = ("application", "device")
_DEVICE_DAY_KEYS = ("event_day", *_DEVICE_KEYS)


def open_device_states(spark: SparkSession, path: str) -> FileTable:
    """Open the device state table, which has one row per application and device.

    ``release_seen`` is the event time at which the device's release was reported.
    """
    return FileTable(spark, path, DEVICE_STATE_SCHEMA, ["bucket"], keep_replaced=False)


def maintain_device_states(
    events: DataFrame,
    table: FileTable,
    checkpoint: str,
    *,
    buckets: int = DEVICE_BUCKETS,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert each device's event count, first and last event, and latest release by event time.

    Devices are hash-partitioned into ``buckets``, and a micro-batch reads and rewrites only the
    buckets of its own devices. Size ``buckets`` for the number of devices, and do not change it
    once the table exists.
    """

    def upsert_batch(batch_df: DataFrame, load_id: str) -> None:
        table.upsert(
            _merge_device_states(batch_df),
            [*_DEVICE_KEYS, "bucket"],
            lambda existing, updates: _merge_device_states(
                existing.unionByName(updates)
            ),
            load_id,
        )

    event_time = col("timestamp")
    release = identifier("release")
    state_updates = _device_events(events).select(
        *_DEVICE_KEYS,
        pmod(xxhash64(*_DEVICE_KEYS), lit(buckets)).cast("int").alias("bucket"),
        lit(1).alias("events"),
        event_time.alias("first_seen"),
        event_time.alias("last_seen"),
        release,
        when(release.isNotNull(), event_time).alias("release_seen"),
    )
    return run_stream(state_updates, checkpoint, upsert_batch, every)


def open_session_pieces(spark: SparkSession, path: str) -> FileTable:
    """Open the table of partial device sessions, which ``read_sessions`` merges.

    Sessions are split at midnight and when a file is full, so a late event rewrites little data.
    """
    return FileTable(
        spark, path, PARTIAL_SESSION_SCHEMA, ["event_day"], keep_replaced=False
    )


def maintain_sessions(
    events: DataFrame,
    pieces: FileTable,
    checkpoint: str,
    *,
    gap_seconds: int = SESSION_GAP_SECONDS,
    every: str | None = None,
) -> StreamingQuery:
    """Sessionize each device's events incrementally. A late event can merge two sessions."""

    def merge_batch(batch_df: DataFrame, load_id: str) -> None:
        # Pre-aggregate: all events in a time bucket of gap_seconds belong to the same session.
        intervals = batch_df.groupBy(
            *_DEVICE_DAY_KEYS, time_bucket("timestamp", gap_seconds)
        ).agg(
            F.min("timestamp").alias("session_start"),
            F.max("timestamp").alias("session_end"),
            count("*").alias("events"),
            count_if("is_error").alias("errors"),
        )
        pieces.top_up(
            intervals.select(*pieces.columns),
            lambda existing, updates: _merge_intervals(
                existing.unionByName(updates), _DEVICE_DAY_KEYS, gap_seconds
            ),
            load_id,
        )

    activity = _device_events(events).select(
        *_DEVICE_KEYS,
        "timestamp",
        to_date("timestamp").alias("event_day"),
        is_error().alias("is_error"),
    )
    return run_stream(activity, checkpoint, merge_batch, every)


def read_sessions(
    pieces: FileTable, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Return all sessions, including open ones, merging partial sessions across days and files."""
    return _merge_intervals(pieces.read(), _DEVICE_KEYS, gap_seconds)


def _device_events(events: DataFrame) -> DataFrame:
    return events.withColumn("device", identifier("device")).dropna(
        subset=["device", "timestamp"]
    )


def _merge_device_states(states: DataFrame) -> DataFrame:
    latest_release = F.max(struct("release_seen", "release"))
    return states.groupBy(*_DEVICE_KEYS, "bucket").agg(
        F.sum("events").alias("events"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        latest_release["release"].alias("release"),
        latest_release["release_seen"].alias("release_seen"),
    )


def _merge_intervals(
    intervals: DataFrame, keys: Sequence[str], gap_seconds: int
) -> DataFrame:
    """Merge each key's intervals that are at most ``gap_seconds`` apart.

    Time bucketing bounds the number of intervals per key, regardless of event volume.
    """
    window_spec = Window.partitionBy(*keys).orderBy("session_start")
    max_prior_end = F.max("session_end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = (
        micros_between(max_prior_end, "session_start") > gap_seconds * MICROS_PER_SECOND
    )
    return (
        intervals.withColumn("_after_gap", is_new_session)
        .withColumn("_session", count_if("_after_gap").over(window_spec))
        .groupBy(*keys, "_session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("events").alias("events"),
            F.sum("errors").alias("errors"),
        )
        .drop("_session")
    )
