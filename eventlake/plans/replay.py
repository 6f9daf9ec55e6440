"""Replay stored messages into the staging folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, count, lit

from eventlake.operators.batching import (
    DEFAULT_POLICY,
    BatchPolicy,
    batch_key,
    attach_bodies,
    pack_batches,
    plan_batch_assignments,
)
from eventlake.sources.file_table import FileTable
from eventlake.sources.staging import object_relative_path, write_objects

BATCH_AUDIT_SCHEMA = (
    "window_start timestamp, batch_seq bigint, batch_key string, message_count bigint,"
    " destination string"
)
_BATCH_KEYS = ("window_start", "batch_seq", "batch_key")


def open_batch_audit(spark: SparkSession, path: str) -> FileTable:
    """Open the audit table that records each replayed batch's message count and destination."""
    return FileTable(spark, path, BATCH_AUDIT_SCHEMA)


def replay_messages(
    messages: DataFrame,
    staging: str,
    audit: FileTable,
    policy: BatchPolicy = DEFAULT_POLICY,
    prefix: str = "replay",
) -> None:
    """Stage every message without validation and record each batch in ``audit``.

    File names and contents are deterministic, so reruns and task retries are idempotent. Staged
    files are never overwritten, so different messages for the same windows need a new ``prefix``.
    Batches are planned without the message bodies, which are then shuffled only once.
    """
    assignments = plan_batch_assignments(messages, policy).withColumn(
        "batch_key", batch_key(lit(prefix))
    )
    batches = pack_batches(
        attach_bodies(assignments, messages, policy), [*_BATCH_KEYS, "lane"]
    )
    write_objects(batches.withColumnRenamed("batch_key", "object_key"), staging)

    destination = concat_ws(
        "/", lit(staging.rstrip("/")), object_relative_path(col("batch_key"))
    )
    records = assignments.groupBy(*_BATCH_KEYS).agg(count("*").alias("message_count"))
    audit.upsert(
        records.withColumn("destination", destination),
        ["batch_key"],
        lambda stored, new: stored.unionByName(new).distinct(),
    )
