"""Audit staged files for corrupt and duplicate payloads before a build."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sha2, struct, when

from eventlake.functions.strict_json import evaluate_once, is_blank, is_json
from eventlake.operators.joins import join_lookup
from eventlake.session import materialize
from eventlake.sources.staging import count_events, write_objects

CORRUPT_STATES = ("malformed", "wrong_shape")


def with_payload_state(objects: DataFrame) -> DataFrame:
    """Add each payload's ``state`` and its ``events`` count, which is null for corrupt payloads.

    A payload is ``ok`` if it is a JSON object or an array of objects, ``wrong_shape`` if it is any
    other JSON value, ``blank`` if it is only whitespace, and otherwise ``malformed``.
    """
    payload = col("payload")
    is_valid = col("_valid")
    events = col("events")
    event_count = when(is_valid, count_events(payload)).when(is_blank(payload), 0)
    state = (
        when(is_valid & events.isNotNull(), "ok")
        .when(is_valid, "wrong_shape")
        .when(events.isNotNull(), "blank")
        .otherwise("malformed")
    )
    return (
        objects.withColumn("_valid", evaluate_once(is_json(payload)))
        .withColumn("events", evaluate_once(event_count.cast("bigint")))
        .select(*objects.columns, state.alias("state"), events)
    )


def audit_objects(objects: DataFrame, quarantine_dir: str) -> DataFrame:
    """Copy corrupt files to ``quarantine_dir`` and return an audit row for every file.

    Each row has the file's ``state`` and ``events`` count. If a file contains events and is a
    byte-for-byte duplicate of an earlier file, ``copy_of`` holds the key of the earliest one.
    """
    is_corrupt = col("state").isin(*CORRUPT_STATES)
    audit_df = materialize(
        with_payload_state(objects).select(
            "object_key",
            "modified_at",
            "state",
            "events",
            sha2("payload", 256).alias("digest"),
            when(is_corrupt, col("payload")).alias("payload"),
        )
    )
    write_objects(audit_df.filter(is_corrupt), quarantine_dir)

    earliest_key = F.min(struct("modified_at", "object_key"))["object_key"]
    originals_df = (
        audit_df.groupBy("digest")
        .agg(earliest_key.alias("original"), count("*").alias("files"))
        .filter("files > 1")
    )
    is_duplicate = (col("events") > 0) & (col("original") != col("object_key"))
    copy_of = when(is_duplicate, col("original"))
    return join_lookup(audit_df, originals_df, ["digest"], "files", "left").select(
        "object_key", "state", "events", copy_of.alias("copy_of")
    )
