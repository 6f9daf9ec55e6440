"""Build the lake from the files in the staging folder."""

from pyspark.sql import DataFrame, SparkSession

from eventlake.session import configure
from eventlake.sources.changes import Change
from eventlake.sources.file_table import FileTable
from eventlake.sources.lake import DEFAULT_TABLE, open_lake, to_lake_rows
from eventlake.sources.staging import parse_events, read_objects, snapshot_staged_files


def staged_lake_rows(objects: DataFrame, *, keep_data: bool = False) -> DataFrame:
    """Convert staged objects to lake rows, parsing attributes only if ``keep_data`` is set."""
    return to_lake_rows(parse_events(objects, keep_data=keep_data), keep_data=keep_data)


def rebuild_lake(
    spark: SparkSession,
    staging: str,
    lake_root: str,
    table: str = DEFAULT_TABLE,
    *,
    keep_data: bool = False,
) -> FileTable:
    """Rebuild the table's partitions from all staged files, with one scan and one shuffle.

    Each partition with staged events is overwritten, so reruns are idempotent. The staging folder
    must therefore still contain all events for those days; for incremental loads, use
    ``drain_staging``.
    """
    lake = open_lake(configure(spark), lake_root, table)
    lake.replace_partitions(
        staged_lake_rows(read_objects(spark, staging), keep_data=keep_data)
    )
    return lake


def drain_staging(
    staging: str, lake: FileTable, archive: str, *, keep_data: bool = False
) -> None:
    """Append the events from all staged files to the lake and move the files to ``archive``.

    Both steps commit in one change, so staging contains only unprocessed files and processed files
    need no tracking. The cost of a run depends only on the pending files.
    """
    change = Change(lake.spark, lake.path)
    files = snapshot_staged_files(lake.spark, staging)
    if files.isEmpty():
        return
    rows = staged_lake_rows(
        read_objects(lake.spark, staging, files), keep_data=keep_data
    )
    lake.add(change, lake.clustered(rows))
    change.retire(files, staging, archive)
    change.commit()
