"""Lake maintenance queries. Each starts from ``lake_rows``, partitioned by its stored keys."""

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    json_object_keys,
    lit,
    to_json,
)

from eventlake.functions.events import empty_data_marker
from eventlake.plans import maintenance
from eventlake.plans.reruns import drop_rerun_files
from eventlake.queries import sql_parts as sql
from eventlake.schemas import PARTITION_KEYS
from eventlake.session import new_workspace
from eventlake.sources.file_table import FileTable
from eventlake.sources.inputs import read_input
from eventlake.sources.lake import open_lake, to_lake_rows, normalize_empty_application
from eventlake.sources.purge import purge

BACKFILL_DAYS = (date(2024, 12, 16), date(2024, 12, 22))
ROLL_UP_CUTOFF = datetime(2024, 12, 16, tzinfo=timezone.utc)


def load_history(lake: FileTable, sf_dir: str) -> FileTable:
    """Append the ``lake_rows`` table to ``lake`` using its stored partition keys."""
    lake.append(
        normalize_empty_application(read_input(lake.spark, sf_dir, "lake_rows")),
        "lake_rows",
    )
    return lake


def _create_history_lake(spark: SparkSession, sf_dir: str) -> FileTable:
    return load_history(open_lake(spark, new_workspace(spark)), sf_dir)


def lake_append_late_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append events, including late arrivals, and return partition row counts before and after.

    Existing files are not modified. Events have no ID, so identical rows are not deduplicated.
    """
    events = read_input(spark, sf_dir, "app_events")
    return maintenance.append_events(
        _create_history_lake(spark, sf_dir), events, "app_events"
    )


LAKE_APPEND_LATE_EVENTS_SQL = f"""
SELECT {sql.PARTITION_COLUMNS}, count(*) FILTER (NOT is_new) AS rows_before,
    count(*) FILTER (is_new) AS rows_added, count(*) AS rows_after
FROM (SELECT {sql.PARTITION_COLUMNS}, false AS is_new FROM {sql.STORED_ROWS}
    UNION ALL SELECT {sql.PARTITION_COLUMNS}, true FROM {sql.NEW_ROWS})
GROUP BY ALL
"""


def lake_backfill_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill a week from re-parsed events and return the action taken on each partition.

    This applies a parsing fix to historical data. Partitions with no new rows are left unchanged.
    """
    events = read_input(spark, sf_dir, "app_events")
    return maintenance.backfill_days(
        _create_history_lake(spark, sf_dir), events, *BACKFILL_DAYS
    )


LAKE_BACKFILL_DAYS_SQL = f"""
WITH counts AS (
    SELECT {sql.PARTITION_COLUMNS}, count(*) FILTER (NOT is_new) AS rows_before, count(*) FILTER (is_new) AS new
    FROM (SELECT {sql.PARTITION_COLUMNS}, false AS is_new FROM {sql.STORED_ROWS}
        UNION ALL SELECT {sql.PARTITION_COLUMNS}, true FROM {sql.NEW_ROWS}
        WHERE timestamp::DATE BETWEEN '{BACKFILL_DAYS[0]}' AND '{BACKFILL_DAYS[1]}')
    GROUP BY ALL)
SELECT {sql.PARTITION_COLUMNS},
    CASE WHEN new = 0 THEN 'kept' WHEN rows_before = 0 THEN 'created' ELSE 'replaced' END AS action,
    rows_before, CASE WHEN new = 0 THEN rows_before ELSE new END AS rows_after
FROM counts
"""


def lake_compact_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compact small files and return each partition's event stats and file counts before and after.

    Every run and every late event adds a file, and each file opened adds query overhead.
    """
    history_df = normalize_empty_application(read_input(spark, sf_dir, "lake_rows"))
    lake = open_lake(spark, new_workspace(spark))
    # Rebalance by source file so that multiple tasks write to each partition and fragment it.
    lake.append(
        history_df.hint("rebalance", *PARTITION_KEYS, "file_name"),
        "lake_rows",
        cluster=False,
    )
    maintenance.compact(lake)

    old_files_df = history_df.select(
        *PARTITION_KEYS, col("file_name").alias("old_file")
    ).distinct()
    return (
        lake.read_with_file()
        .unionByName(old_files_df, allowMissingColumns=True)
        .groupBy(*PARTITION_KEYS)
        .agg(
            count("old_file").alias("files_before"),
            count_distinct("file_name").alias("files_after"),
            count("file_name").alias("events"),
            F.min("timestamp").alias("first_time"),
            F.max("timestamp").alias("last_time"),
        )
    )


LAKE_COMPACT_FILES_SQL = f"""
SELECT {sql.PARTITION_COLUMNS}, count(DISTINCT file_name) AS files_before,
    ceil(count(*) / {maintenance.ROWS_PER_COMPACTED_FILE})::BIGINT AS files_after,
    count(*) AS events, min(timestamp) AS first_time, max(timestamp) AS last_time
FROM {sql.STORED_ROWS} GROUP BY ALL
"""


def lake_repair_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Move rows from local-date to UTC-date partitions and return the counts moved in and out.

    Partition pruning uses the stored date, so a query for a misplaced row's UTC date would miss it.
    """
    return maintenance.repair_days(_create_history_lake(spark, sf_dir))


LAKE_REPAIR_DAYS_SQL = f"""
WITH stored AS (
    SELECT *, timestamp_year IS DISTINCT FROM year(timestamp)
        OR timestamp_month IS DISTINCT FROM month(timestamp)
        OR timestamp_day IS DISTINCT FROM day(timestamp) AS moves
    FROM {sql.STORED_ROWS})
SELECT {sql.PARTITION_COLUMNS}, count(*) FILTER (NOT repaired) AS rows_before,
    count(*) FILTER (moves AND NOT repaired) AS moved_out,
    count(*) FILTER (moves AND repaired) AS moved_in, count(*) FILTER (repaired) AS rows_after
FROM (SELECT {sql.PARTITION_COLUMNS}, moves, false AS repaired FROM stored
    UNION ALL SELECT application, {sql.CALENDAR_COLUMNS}, moves, true FROM stored)
GROUP BY ALL
"""


def lake_drop_rerun_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write a lake without files duplicated by reruns and list each file with any superseding file.

    Duplicate files inflate every count. Identical rows within a file are kept because they may be
    distinct events.
    """
    history_df = read_input(spark, sf_dir, "lake_rows")
    return drop_rerun_files(history_df, open_lake(spark, new_workspace(spark)))


LAKE_DROP_RERUN_FILES_SQL = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY {sql.PARTITION_COLUMNS}, file_name, timestamp, type) AS copy
    FROM lake_rows),
files AS (
    SELECT {sql.PARTITION_COLUMNS}, file_name, max(written_at) AS written_at, count(*) AS events,
        list(json_array(epoch_us(timestamp), type, copy)::VARCHAR) AS content,
        dense_rank() OVER (ORDER BY {sql.PARTITION_COLUMNS}) AS partition_no
    FROM numbered GROUP BY {sql.PARTITION_COLUMNS}, file_name)
SELECT {sql.PARTITION_COLUMNS}, file_name, events, (
    SELECT arg_max(later.file_name, (later.written_at, later.file_name)) FROM files AS later
    WHERE later.partition_no = files.partition_no AND list_has_all(later.content, files.content)
        AND (later.written_at, later.file_name) > (files.written_at, files.file_name)
    ) AS superseded_by
FROM files
"""


def lake_add_data_column(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append events with a new JSON ``data`` column and return its coverage per partition.

    The schema evolves without rewriting existing files, where the new column reads as null.
    """
    lake = _create_history_lake(spark, sf_dir)
    lake.append(
        to_lake_rows(read_input(spark, sf_dir, "app_events"), keep_data=True),
        "app_events",
    )
    key_count = array_size(json_object_keys("data"))
    return (
        lake.read()
        .groupBy(*PARTITION_KEYS)
        .agg(
            count("*").alias("events"),
            count_if(col("data").isNull()).alias("without_data"),
            count_if(col("data") == to_json(empty_data_marker())).alias("marked_empty"),
            coalesce(F.sum(key_count), lit(0)).alias("entries"),
        )
    )


LAKE_ADD_DATA_COLUMN_SQL = f"""
SELECT {sql.PARTITION_COLUMNS}, count(*) AS events, count(*) FILTER (members IS NULL) AS without_data,
    count(*) FILTER (is_marker) AS marked_empty, coalesce(sum(members), 0)::BIGINT AS entries
FROM (
    SELECT {sql.PARTITION_COLUMNS}, greatest(cardinality(data), 1) AS members,
        coalesce(cardinality(data), 0) = 0 OR data = MAP {{'__empty': 'true'}} AS is_marker
    FROM {sql.NEW_ROWS}
    UNION ALL SELECT {sql.PARTITION_COLUMNS}, NULL, false FROM {sql.STORED_ROWS})
GROUP BY ALL
"""


def lake_roll_up_old_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replace old raw events with hourly counts and return the summary table.

    Old data is mostly used for trend analysis, which counts support at a fraction of the storage.
    """
    workspace = new_workspace(spark)
    summary = maintenance.open_hourly_summary(spark, f"{workspace}/hourly_summary")
    lake = open_lake(spark, workspace)
    lake.append(read_input(spark, sf_dir, "lake_rows"), "lake_rows")
    maintenance.roll_up(lake, summary, ROLL_UP_CUTOFF)
    purge(spark, lake.path)
    return summary.read()


LAKE_ROLL_UP_OLD_DAYS_SQL = f"""
SELECT application, type, date_trunc('hour', timestamp) AS hour_start, count(*) AS events
FROM lake_rows WHERE timestamp < TIMESTAMPTZ '{ROLL_UP_CUTOFF}' GROUP BY ALL
"""
