"""Queries that list, scan, audit and ingest staged files, and build the lake from them."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    count,
    lit,
    map_entries,
    percentile_approx,
    sha2,
    sort_array,
    transform,
    unix_micros,
    when,
)

from eventlake.plans import salvage
from eventlake.plans.build import rebuild_lake
from eventlake.plans.staging_audit import audit_objects
from eventlake.queries import sql_parts as sql
from eventlake.schemas import CALENDAR_KEYS
from eventlake.session import new_workspace
from eventlake.sources.folders import Folder
from eventlake.sources.inputs import read_input, read_input_in_parallel
from eventlake.sources.lake import open_lake, summarize_partitions
from eventlake.sources.staging import (
    list_objects,
    parse_events,
    read_objects,
    stage_objects,
    write_objects,
)
from eventlake.streaming.staging import (
    build_incrementally,
    consume_and_archive,
    open_consumed_objects,
)

# Parses each payload's JSON objects into ``elements``, which is null for blank or corrupt payloads.
_PAYLOADS = f"""(SELECT *, regexp_full_match(payload, '[ \\t\\r\\n]*') AS is_blank, CASE
        WHEN json_type(parsed) = 'OBJECT' THEN [parsed]
        WHEN json_type(parsed) = 'ARRAY'
            AND len(list_filter(json_type(parsed, '$[*]'), lambda t: t <> 'OBJECT')) = 0
        THEN json_extract(parsed, '$[*]') END AS elements
    FROM (SELECT *, {sql.strict_json("payload")} AS parsed FROM staged_objects))"""

_STAGED_EVENTS = sql.events_of(
    f"""(SELECT object_key, unnest(coalesce(elements, ['{{}}'::JSON])) AS value
        FROM {_PAYLOADS} WHERE NOT is_blank)"""
)


def _write_staging_folder(spark: SparkSession, sf_dir: str, work_dir: str) -> str:
    """Write the ``staged_objects`` table as files in a staging directory and return its path."""
    write_objects(
        read_input_in_parallel(spark, sf_dir, "staged_objects"), f"{work_dir}/staging"
    )
    return f"{work_dir}/staging"


def _split_into_loads(objects: DataFrame) -> Iterator[tuple[str, DataFrame]]:
    """Split objects into two loads at the approximate median modification time, oldest first."""
    modified_micros = unix_micros("modified_at")
    median_micros = lit(objects.agg(percentile_approx(modified_micros, 0.5)).first()[0])
    yield "older", objects.filter(modified_micros <= median_micros)
    yield "newer", objects.filter(modified_micros > median_micros)


def staging_inventory(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the name and size of every file in the staging directory.

    Shows the backlog for the next build. Empty files are included.
    """
    return list_objects(
        spark, _write_staging_folder(spark, sf_dir, new_workspace(spark))
    )


STAGING_INVENTORY_SQL = (
    "SELECT object_key, strlen(payload) AS size_bytes FROM staged_objects"
)


def staging_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each staged event with its source file and its attributes as ``key=value;...``.

    Use this to trace an event back to its batch. A corrupt file yields one event with null fields.
    """
    events = parse_events(
        read_objects(spark, _write_staging_folder(spark, sf_dir, new_workspace(spark)))
    )
    entries = transform(
        sort_array(map_entries("data")),
        lambda entry: concat_ws("=", entry.key, entry.value),
    )
    return events.withColumn("data_text", array_join(entries, ";")).drop("data")


STAGING_SCAN_SQL = f"""
SELECT object_key, application, timestamp, type,
    CASE WHEN json_type(data) = 'OBJECT' THEN coalesce(array_to_string(list_transform(
        list_sort(list_zip(json_keys(data), json_extract_string(data, '$.*'))),
        lambda entry: concat_ws('=', entry[1], entry[2])), ';'), '') END AS data_text
FROM {_STAGED_EVENTS}
"""


def staging_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine corrupt files; return each file's state, event count and the file it duplicates.

    Run this before a build to find staged files that would cause missing or duplicate events.
    """
    objects = read_input_in_parallel(spark, sf_dir, "staged_objects")
    return audit_objects(objects, f"{new_workspace(spark)}/quarantine")


STAGING_QUARANTINE_SQL = f"""
SELECT object_key,
    CASE WHEN is_blank THEN 'blank' WHEN elements IS NOT NULL THEN 'ok'
        WHEN parsed IS NOT NULL THEN 'wrong_shape' ELSE 'malformed' END AS state,
    CASE WHEN is_blank THEN 0 ELSE len(elements) END AS events,
    CASE WHEN len(elements) > 0 THEN nullif(first(object_key) OVER (
        PARTITION BY payload ORDER BY modified_at, object_key), object_key) END AS copy_of
FROM {_PAYLOADS}
"""


def staging_salvage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Restage valid events from corrupt batches; return recovered events and quarantined fragments.

    One malformed body makes the build drop up to 999 valid ones. The result has one row per segment
    of each corrupt file, with its raw text.
    """
    work_dir = new_workspace(spark)
    objects = read_input_in_parallel(spark, sf_dir, "staged_objects")
    fragments = salvage.open_fragments(spark, f"{work_dir}/fragments")
    segments = salvage.salvage_objects(
        objects, f"{work_dir}/staging", fragments, "staged_objects"
    )
    return parse_events(
        segments.select(
            "object_key",
            "piece_no",
            when(col("recovered"), "recovered")
            .otherwise("quarantined")
            .alias("outcome"),
            "text",
            when(col("recovered"), col("text")).otherwise("{}").alias("payload"),
        ),
        keep_data=False,
        carry=["object_key", "piece_no", "outcome", "text"],
    )


def staging_consume_and_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Consume and archive staged files in two runs; return each file's read count and location.

    A file is archived only after its content is persisted, so files left in staging are pending.
    """
    work_dir = new_workspace(spark)
    staging_dir = f"{work_dir}/staging"
    archive_dir = f"{work_dir}/archive"
    Folder.at(spark, archive_dir).create()
    sink = open_consumed_objects(spark, f"{work_dir}/consumed")
    for load_id, batch in _split_into_loads(
        read_input(spark, sf_dir, "staged_objects")
    ):
        stage_objects(batch, staging_dir, load_id)
        consume_and_archive(
            staging_dir, sink, archive_dir, f"{work_dir}/checkpoint", discover=False
        )

    def read_file_hashes(location: str, path: str) -> DataFrame:
        digest = sha2("payload", 256).alias("content_sha256")
        files = read_objects(spark, path)
        return files.select("object_key", lit(location).alias("location"), digest)

    files = read_file_hashes("archive", archive_dir).unionByName(
        read_file_hashes("staging", staging_dir)
    )
    read_counts = (
        sink.read().groupBy("object_key").agg(count("*").alias("times_consumed"))
    )
    return read_counts.join(files, "object_key", "full").fillna(0, ["times_consumed"])


STAGING_CONSUME_AND_ARCHIVE_SQL = """
SELECT object_key, 1::BIGINT AS times_consumed, 'archive' AS location,
    sha256(payload) AS content_sha256
FROM staged_objects WHERE payload <> ''
"""


def build_lake(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the partitioned lake from all staged files and return its rows.

    Partitioning by application and UTC day enables partition pruning. Attributes are dropped.
    """
    work_dir = new_workspace(spark)
    lake = rebuild_lake(
        spark, _write_staging_folder(spark, sf_dir, work_dir), f"{work_dir}/lake"
    )
    return lake.read().select("application", "timestamp", "type", *CALENDAR_KEYS)


BUILD_LAKE_SQL = f"""
SELECT nullif(application, '') AS application, timestamp, type, {sql.CALENDAR_COLUMNS}
FROM {_STAGED_EVENTS}
"""


def build_lake_incremental(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the lake in two incremental runs; return each partition's event count and time range.

    Each run reads only new staged files. Late events go to the partition for their event date.
    """
    work_dir = new_workspace(spark)
    lake = open_lake(spark, f"{work_dir}/lake")
    for load_id, batch in _split_into_loads(
        read_input(spark, sf_dir, "staged_objects")
    ):
        stage_objects(batch, f"{work_dir}/staging", load_id)
        build_incrementally(
            f"{work_dir}/staging", lake, f"{work_dir}/checkpoint", discover=False
        )
    return summarize_partitions(lake.read())


BUILD_LAKE_INCREMENTAL_SQL = f"""
SELECT {sql.PARTITION_COLUMNS}, count(*) AS events, min(timestamp) AS first_time, max(timestamp) AS last_time
FROM ({BUILD_LAKE_SQL}) GROUP BY ALL
"""
