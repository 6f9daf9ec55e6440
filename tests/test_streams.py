"""Test that streaming results are independent of arrival order, batch boundaries and restarts."""

import random
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, timestamp_micros, when

from eventlake.queries import streams as expected
from eventlake.schemas import EVENT_SCHEMA, MESSAGE_SCHEMA
from eventlake.sources import file_table
from eventlake.sources.inputs import INPUT_SCHEMAS, stream_files
from eventlake.streaming import counts, deliveries, devices, slow_calls
from tests.support import (
    assert_same_rows,
    list_data_files,
    write_stream_input,
    list_stored_files,
    collect_tuples,
    utc,
)

NOON = utc("2025-01-01T12:00:00")

# Stream name -> (input name, table factory, streaming job, result reader, reference SQL).
STREAMS = {
    "first deliveries": (
        "queue_messages",
        deliveries.open_first_deliveries,
        deliveries.maintain_first_deliveries,
        lambda table: table.read(),
        expected.STREAM_FIRST_DELIVERIES_SQL,
    ),
    "daily counts": (
        "app_events",
        counts.open_daily_counts,
        counts.maintain_daily_counts,
        lambda table: table.read().drop("bucket"),
        expected.STREAM_DAILY_COUNTS_UPSERT_SQL,
    ),
    "error alerts": (
        "app_events",
        counts.open_error_alerts,
        counts.maintain_error_alerts,
        lambda table: table.read(),
        expected.STREAM_ERROR_ALERTS_SQL,
    ),
    "device states": (
        "app_events",
        devices.open_device_states,
        devices.maintain_device_states,
        lambda table: table.read().drop("release_seen", "bucket"),
        expected.STREAM_DEVICE_STATE_UPSERT_SQL,
    ),
    "sessions": (
        "app_events",
        devices.open_session_pieces,
        devices.maintain_sessions,
        devices.read_sessions,
        expected.STREAM_DEVICE_SESSIONS_SQL,
    ),
    "slow calls": (
        "app_events",
        slow_calls.open_slow_call_errors,
        slow_calls.match_slow_calls,
        lambda table: table.read(),
        expected.STREAM_SLOW_CALL_ERRORS_SQL,
    ),
}


def iter_states_after_each_load(spark, tmp_path, stream_name, *loads):
    _, open_table, run_job, read_result, _ = STREAMS[stream_name]
    table = open_table(spark, f"{tmp_path}/table")
    for rows in loads:
        write_stream_input(tmp_path / "input", EVENT_SCHEMA, rows)
        run_job(
            stream_files(spark, f"{tmp_path}/input", EVENT_SCHEMA),
            table,
            f"{tmp_path}/checkpoint",
        )
        yield collect_tuples(read_result(table))


def test_late_events_retract_alert(spark, tmp_path):
    error = ("a", NOON, "Error", None)
    trace = ("a", NOON, "Trace", None)
    far_future = ("a", utc("2099-01-01T00:00:00"), "Trace", None)
    loads = ([error] * 3 + [trace] * 9 + [far_future], [trace])
    assert list(
        map(len, iter_states_after_each_load(spark, tmp_path, "error alerts", *loads))
    ) == [3, 0]


@pytest.mark.parametrize(
    ("full_bytes", "files"), [(file_table.FULL_FILE_BYTES, 1), (1, 2)]
)
def test_late_event_merges_two_sessions(
    spark, tmp_path, monkeypatch, full_bytes, files
):
    monkeypatch.setattr(file_table, "FULL_FILE_BYTES", full_bytes)
    start, middle, end = (
        ("a", NOON + timedelta(minutes=minutes), "0", {"device": "d"})
        for minutes in (0, 30, 60)
    )
    unmerged, merged = iter_states_after_each_load(
        spark, tmp_path, "sessions", [start, end], [middle]
    )
    assert len(unmerged) == 2
    assert merged == [("a", "d", start[1], end[1], 3, 3)]
    assert len(list_data_files(tmp_path / "table")) == files


def test_deduplicates_messages_without_rewriting_bodies(spark, tmp_path):
    tables = deliveries.open_first_deliveries(spark, f"{tmp_path}/table")
    earlier = NOON - timedelta(1)
    later = NOON + timedelta(1)

    def ingest_and_list_files(*rows):
        write_stream_input(tmp_path / "input", MESSAGE_SCHEMA, list(rows))
        messages = stream_files(spark, f"{tmp_path}/input", MESSAGE_SCHEMA)
        deliveries.maintain_first_deliveries(messages, tables, f"{tmp_path}/checkpoint")
        return list_data_files(tables.bodies.path)

    initial_files = ingest_and_list_files((1, NOON, "a"), (2, NOON, "b"))
    assert ingest_and_list_files((1, later, "again"), (2, NOON, "b")) == initial_files
    assert ingest_and_list_files((1, earlier, None)) > initial_files
    assert_same_rows(
        tables.messages.read().select("message_id", "deliveries"), [(1, 3), (2, 2)]
    )
    assert_same_rows(
        tables.read(), [(1, earlier, later, 3, None), (2, NOON, NOON, 2, "b")]
    )


@pytest.mark.parametrize("name", ["first deliveries", "device states"])
def test_single_row_batch_reads_only_its_bucket(spark, tmp_path, name):
    source, open_table, run_job, _, _ = STREAMS[name]
    schema = INPUT_SCHEMAS[source]
    table = open_table(spark, f"{tmp_path}/table")
    table_dir = Path(getattr(table, "messages", table).path)
    messages = [(n * deliveries.IDS_PER_RANGE, NOON, "{}") for n in range(4)]
    rows = (
        messages
        if schema == MESSAGE_SCHEMA
        else [("a", NOON, None, {"device": n}) for n in "wxyz"]
    )

    def ingest_and_list_files(batch_rows):
        write_stream_input(tmp_path / "input", schema, batch_rows)
        run_job(
            stream_files(spark, f"{tmp_path}/input", schema),
            table,
            f"{tmp_path}/checkpoint",
        )
        return list_data_files(table_dir)

    bucket_files = ingest_and_list_files(rows[:1])
    other_files = ingest_and_list_files(rows[1:]) - bucket_files
    for path in other_files:
        (table_dir / path).write_text("deliberately corrupt, so that opening it fails")
    assert len(other_files) == 3
    assert len(ingest_and_list_files(rows[:1]) - other_files - bucket_files) == 1
    assert len(list_stored_files(table_dir)) == 4


def test_call_error_pairs_in_skewed_minute_span_multiple_tasks(spark):
    signals = spark.range(2000).select(
        lit("a").alias("application"),
        lit("s").alias("session"),
        timestamp_micros("id").alias("timestamp"),
        when(col("id") < 1000, 5000).alias("duration_ms"),
        lit("E").alias("code"),
        lit(1).alias("count"),
        lit(True).alias("is_new"),
    )
    pairs = slow_calls.find_new_call_error_pairs(signals, 60)
    rows_per_partition = dict(pairs.groupBy(spark_partition_id()).count().collect())
    assert sum(rows_per_partition.values()) == 1_000_000
    assert max(rows_per_partition.values()) < 500_000
