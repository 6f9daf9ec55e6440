"""Maintenance jobs for an existing lake.

Each job is a single ``Change``: it can be interrupted at any point and rerun, rewrites only the
affected files, and retires the replaced files for later deletion by ``sources.purge``.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, lit, some, struct, when

from eventlake.functions.times import HOUR, calendar_keys, period_start
from eventlake.operators.joins import join_on, outer_join_counts
from eventlake.operators.ordered import with_position
from eventlake.schemas import CALENDAR_KEYS, PARTITION_KEYS
from eventlake.session import materialize
from eventlake.sources.changes import Change
from eventlake.sources.file_table import FileTable
from eventlake.sources.lake import (
    count_rows_per_partition,
    to_lake_rows,
    with_date_columns,
)

ROWS_PER_COMPACTED_FILE = 1_000_000

HOURLY_SUMMARY_SCHEMA = (
    "application string, type string, hour_start timestamp, events bigint"
)
_SUMMARY_KEYS = ("application", "type", "hour_start")


def append_events(
    lake: FileTable, events: DataFrame, load_id: str, *, keep_data: bool = False
) -> DataFrame:
    """Append events as new files to their event-date partitions, however late they arrive.

    Returns each partition's ``rows_before``, ``rows_added`` and ``rows_after``. The append is
    idempotent per ``load_id``.
    """
    change = Change(lake.spark, lake.path, load_id)
    rows = to_lake_rows(
        events.limit(0) if change.applied else events, keep_data=keep_data
    )
    before = materialize(count_rows_per_partition(lake.read(), "rows_before"))
    if not change.applied:
        lake.add(change, lake.clustered(rows))
        change.commit()
    after = count_rows_per_partition(lake.read(), "rows_after")
    return outer_join_counts(
        PARTITION_KEYS, before, count_rows_per_partition(rows, "rows_added"), after
    )


def backfill_days(
    lake: FileTable,
    events: DataFrame,
    start_date: date,
    end_date: date,
    *,
    keep_data: bool = False,
) -> DataFrame:
    """Overwrite the partitions for which ``events`` has rows in the inclusive date range.

    Returns each partition's ``action`` (replaced, created or kept), ``rows_before`` and
    ``rows_after``.
    """
    change = Change(lake.spark, lake.path, exclusive=True)
    in_range = col("timestamp").cast("date").between(start_date, end_date)
    rows = to_lake_rows(events.filter(in_range), keep_data=keep_data)
    before = materialize(count_rows_per_partition(lake.read(), "rows_before"))
    uncommitted = lake.add(change, lake.clustered(rows))
    written = materialize(count_rows_per_partition(uncommitted.read(), "new"))
    lake.retire(change, lake.files_in(lake.as_stored(written)))
    change.commit()

    action = (
        when(col("new") == 0, "kept")
        .when(col("rows_before") == 0, "created")
        .otherwise("replaced")
    )
    after = count_rows_per_partition(lake.read(), "rows_after")
    return outer_join_counts(PARTITION_KEYS, before, written, after).select(
        *PARTITION_KEYS, action.alias("action"), "rows_before", "rows_after"
    )


def compact(lake: FileTable, rows_per_file: int = ROWS_PER_COMPACTED_FILE) -> None:
    """Compact each partition into the fewest files of at most ``rows_per_file`` rows each.

    New files are sorted by timestamp, so a query over a few hours can skip most of a day's data.
    """
    change = Change(lake.spark, lake.path)
    files = materialize(lake.read_with_file().groupBy(*PARTITION_KEYS, "file").count())
    partitions = files.groupBy(*PARTITION_KEYS).agg(
        count("*").alias("files"),
        ceil(F.sum("count") / rows_per_file).alias("needed"),
        some(col("count") > rows_per_file).alias("overfull"),
    )
    partitions_to_compact = partitions.filter("files != needed OR overfull")
    affected_files = materialize(join_on(files, partitions_to_compact, PARTITION_KEYS))

    # Row numbers are needed only to split multi-file partitions at exact row counts.
    rows = lake.read_files(affected_files.filter("needed = 1")).withColumn(
        "position", lit(0)
    )
    large_partition_files = affected_files.filter("needed > 1")
    if not large_partition_files.isEmpty():
        large_partition_rows = lake.read_files(large_partition_files)
        rows = rows.unionByName(
            with_position(large_partition_rows, PARTITION_KEYS, ["timestamp"])
        )
    repartitioned = rows.repartition(
        *PARTITION_KEYS, floor(col("position") / rows_per_file)
    )
    sorted_rows = lake.as_stored(repartitioned).sortWithinPartitions(
        *PARTITION_KEYS, "timestamp"
    )
    lake.add(change, sorted_rows, rows_per_file)
    lake.retire(change, affected_files)
    change.commit()


def repair_days(lake: FileTable) -> DataFrame:
    """Move rows stored in the wrong date partition to the partition for their UTC date.

    Returns ``rows_before``, ``moved_out``, ``moved_in`` and ``rows_after`` for each partition that
    has rows before or after the repair.
    """
    change = Change(lake.spark, lake.path)
    utc_day = struct(*(column.alias(key) for key, column in calendar_keys().items()))
    row_counts = materialize(
        lake.read_with_file()
        .groupBy(*PARTITION_KEYS, "file", utc_day.alias("utc_day"))
        .count()
    )
    mismatched = row_counts.filter(struct(*CALENDAR_KEYS) != col("utc_day"))
    affected_files = mismatched.select("file").distinct()
    lake.add(change, lake.clustered(with_date_columns(lake.read_files(affected_files))))
    lake.retire(change, affected_files)
    change.commit()

    return outer_join_counts(
        PARTITION_KEYS,
        row_counts.select(*PARTITION_KEYS, col("count").alias("rows_before")),
        mismatched.select(*PARTITION_KEYS, col("count").alias("moved_out")),
        mismatched.select("application", "utc_day.*", col("count").alias("moved_in")),
        count_rows_per_partition(lake.read(), "rows_after"),
    )


def open_hourly_summary(spark: SparkSession, path: str) -> FileTable:
    """Open the table of hourly counts that replace rolled-up events."""
    return FileTable(spark, path, HOURLY_SUMMARY_SCHEMA)


def roll_up(lake: FileTable, summary: FileTable, cutoff: datetime) -> None:
    """Replace events older than ``cutoff`` with hourly counts in ``summary``.

    Both tables are updated in one change, which publishes the counts before retiring any raw file.
    Late-arriving events are added to their hourly counts by the next run.
    """
    change = Change(lake.spark, lake.path)
    is_expired = col("timestamp") < cutoff
    affected_files = materialize(
        lake.read_with_file().filter(is_expired).select("file").distinct()
    )
    if affected_files.isEmpty():
        return
    rows = lake.read_files(affected_files)
    hour_start = period_start("timestamp", HOUR).alias("hour_start")
    expired = rows.filter(is_expired).select(
        "application", "type", hour_start, lit(1).alias("events")
    )
    summary.add(change, outer_join_counts(_SUMMARY_KEYS, summary.read(), expired))
    if not summary.is_new():
        summary.retire(change, summary.files())
    lake.add(change, lake.clustered(rows.filter(~is_expired.eqNullSafe(True))))
    lake.retire(change, affected_files)
    change.commit()
